"""Joins, rankings and set operations that take more than one built-in call."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

def lookup_by_role(df: DataFrame, dim: DataFrame, dim_key: str, roles: dict[str, str],
                   columns: dict[str, str]) -> DataFrame:
    """Left-join one dimension once per role.

    ``roles`` maps a role prefix to the fact column holding its key (``{"pickup": "PULocationID"}``);
    ``columns`` maps a dimension column to the suffix of its output name (``{"Zone": "zone"}``).
    The dimension is reduced to one row per key first, so the fact's row count never changes.
    """
    dim_one = dim.groupBy(dim_key).agg(*[F.min(c).alias(c) for c in columns])
    out = df
    for role, fact_key in roles.items():
        side = dim_one.select(F.col(dim_key).alias(f"__{role}_key"),
                              *[F.col(c).alias(f"{role}_{suffix}") for c, suffix in columns.items()])
        out = out.join(side, out[fact_key] == side[f"__{role}_key"], "left").drop(f"__{role}_key")
    return out


def top_n_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str | None = None) -> DataFrame:
    """First ``n`` rows per group under a total order (extend ``order`` to break every tie)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    rk = rank_col or "__rk"
    out = df.withColumn(rk, F.row_number().over(w)).filter(F.col(rk) <= n)
    return out if rank_col else out.drop(rk)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row per key under ``order`` (newest first when ordered descending)."""
    return top_n_per_group(df, keys, order, 1)


def find_duplicates(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Every row but the first per key under ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") > 1).drop("__rn")


def rank_with_ties(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """Global RANK <= n over already aggregated rows; ties can give more than ``n`` rows."""
    w = Window.orderBy(*order)
    return df.withColumn("__rank", F.rank().over(w)).filter(F.col("__rank") <= n).drop("__rank")


def period_change(df: DataFrame, keys: Sequence[str], period_order: Column, value: str, out: str) -> DataFrame:
    """``100 * (x - prev) / prev`` to 2 places, prev being the group's previous row by period;
    NULL when there is no previous row or it is 0."""
    w = Window.partitionBy(*keys).orderBy(period_order)
    prev = F.lag(F.col(value)).over(w)
    return df.withColumn(out, F.round(F.try_divide((F.col(value) - prev) * F.lit(100.0), prev.cast("double")), 2))


def top_bottom_k(df: DataFrame, value: str, tie: Sequence[str], k: int) -> DataFrame:
    """The ``k`` highest and ``k`` lowest rows by ``value`` (NULL last both ways), unioned; a row in
    both lists appears twice."""
    best = df.orderBy(F.col(value).desc_nulls_last(), *[F.col(t).asc_nulls_last() for t in tie]).limit(k)
    worst = df.orderBy(F.col(value).asc_nulls_last(), *[F.col(t).asc_nulls_last() for t in tie]).limit(k)
    return best.unionByName(worst)


def as_of_join(rows: DataFrame, versions: DataFrame, key: str, time: Column, since: str) -> DataFrame:
    """Left-join to each row the version of its ``key`` in force at ``time``: the latest whose ``since`` is not later.

    Before the first version, that one is taken. Each version becomes an interval up to the next, so a row meets exactly
    one and rows are neither lost nor multiplied; a row without a time or with an unknown key gets NULLs. Of versions with
    equal ``since``, one is taken.
    """
    order = Window.partitionBy(key).orderBy(since)
    spans = versions.withColumns({"__from": F.when(F.row_number().over(order) > 1, F.col(since)), "__until": F.lead(since).over(order)})
    spans = spans.withColumnRenamed(key, "__key")
    timed = rows.withColumn("__time", time)
    held = ((F.col(key) == F.col("__key")) & F.col("__time").isNotNull() & (F.col("__from").isNull() | (F.col("__time") >= F.col("__from")))
            & (F.col("__until").isNull() | (F.col("__time") < F.col("__until"))))
    return timed.join(spans, held, "left").drop("__time", "__key", "__from", "__until")


def union_aligned(frames: Iterable[DataFrame]) -> DataFrame:
    """Union by name; columns missing from a frame are NULL."""
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def normalized_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str, how: str = "left") -> DataFrame:
    """Equi-join ignoring letter case and outer spaces."""
    cond = F.lower(F.trim(left[left_key])) == F.lower(F.trim(right[right_key]))
    return left.join(right, cond, how)


def resolve_key(fact: DataFrame, fact_col: str, dim: DataFrame, dim_col: str, default) -> DataFrame:
    """Keep ``fact_col`` when its value occurs in ``dim_col`` of the dimension, else ``default``.

    The dimension is reduced to its distinct keys first, so the fact's row count never changes.
    """
    keys = dim.select(F.col(dim_col).alias("__known")).where(F.col("__known").isNotNull()).distinct()
    keys = keys.withColumn("__hit", F.lit(True))
    joined = fact.join(keys, fact[fact_col] == keys["__known"], "left")
    return (joined.withColumn(fact_col, F.when(F.col("__hit"), F.col(fact_col)).otherwise(F.lit(default)))
                  .drop("__known", "__hit"))
