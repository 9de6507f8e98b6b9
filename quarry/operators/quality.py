"""Data-quality operators: rule rejection counts and column profiles, each in one pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def passes(test: Column) -> Column:
    """A rule's test as a definite boolean: NULL rejects the row, never keeps it."""
    return F.coalesce(test, F.lit(False))


def first_failed_rule(rules: Sequence[tuple[str, Column]]) -> Column:
    """The position (1, 2, ...) of the first rule a row fails, 0 when it passes them all."""
    out = F.lit(0)
    for i in range(len(rules), 0, -1):
        out = F.when(~passes(rules[i - 1][1]), F.lit(i)).otherwise(out)
    return out


def count_violations(df: DataFrame, rules: Sequence[tuple[str, Column]], by: str, groups: Sequence[str],
                     group_alias: str | None = None) -> DataFrame:
    """Per group and rule, applied in order: rows reaching the rule and rows it removes.

    Each row is tagged with the first rule it fails and one global aggregate counts the tags per
    group, so every listed group appears (with zeros when it has no rows) and the data is read once.
    Laws: the first rule's ``rows_in`` is the group's row count and each later ``rows_in`` is the
    previous ``rows_in - rows_rejected``.
    """
    tagged = df.select(F.col(by).alias("__g"), first_failed_rule(rules).alias("__fail"))
    g, fail = F.col("__g"), F.col("__fail")
    aggs, rows = [], []
    for gi, group in enumerate(groups):
        for order, (name, _) in enumerate(rules, start=1):
            reach, rej = f"__{gi}_{order}_in", f"__{gi}_{order}_out"
            aggs.append(F.count_if((g == group) & ((fail == 0) | (fail >= order))).alias(reach))
            aggs.append(F.count_if((g == group) & (fail == order)).alias(rej))
            rows.append(F.struct(F.lit(group).alias(group_alias or by), F.lit(order).alias("rule_order"),
                                 F.lit(name).alias("rule"), F.col(reach).alias("rows_in"),
                                 F.col(rej).alias("rows_rejected")))
    return tagged.agg(*aggs).select(F.inline(F.array(*rows)))


def profile_columns(df: DataFrame, columns: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """Row count, minimum, maximum, mean and approximate median of numeric columns, one row per column.

    All columns are profiled in a single aggregate (one pass), then reshaped to rows. The median is
    a value of the column within ``1 / accuracy`` of the middle rank.
    """
    aggs, rows = [F.count(F.lit(1)).alias("__rows")], []
    for i, c in enumerate(columns):
        v = F.col(c).cast("double")
        aggs += [F.min(v).alias(f"mn{i}"), F.max(v).alias(f"mx{i}"), F.avg(v).alias(f"av{i}"),
                 F.percentile_approx(v, 0.5, accuracy).alias(f"md{i}")]
        rows.append(F.struct(F.lit(c).alias("column_name"), F.col("__rows").alias("rows"),
                             F.col(f"mn{i}").alias("min_value"), F.col(f"mx{i}").alias("max_value"),
                             F.col(f"av{i}").alias("mean_value"), F.col(f"md{i}").alias("median_value")))
    return df.agg(*aggs).select(F.inline(F.array(*rows)))
