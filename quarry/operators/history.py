"""Table changes and type-2 history on plain Parquet.

Parquet tables cannot be updated in place, so each operator returns the next state of a table as a
DataFrame; callers write it to a new folder.

Two ways to build slowly changing dimension (SCD2) history are offered:

* :func:`scd2_merge` applies one load to an existing history (the classic per-run merge), and
* :func:`scd2_from_loads` derives the history of many loads in one pass with window functions.

For sources rebuilt from all rows landed so far (a running maximum per key), both give the same
history; the one-pass form avoids re-reading earlier loads once per run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


FAR_PAST = "1900-01-01 00:00:00"


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Remove rows where ``predicate`` is true; a NULL predicate keeps the row (SQL DELETE)."""
    return df.filter(~F.coalesce(predicate, F.lit(False)))


def delete_using(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Remove rows whose key occurs in ``other`` (DELETE ... USING)."""
    return df.join(other.select(*keys).distinct(), list(keys), "left_anti")


def backfill_from_lookup(df: DataFrame, lookup: DataFrame, key: str, column: str) -> DataFrame:
    """UPDATE ... FROM that fills only NULLs of ``column`` from a lookup reduced to one (smallest)
    value per key; the row count is unchanged."""
    one = lookup.where(F.col(key).isNotNull() & F.col(column).isNotNull()) \
                .groupBy(key).agg(F.min(column).alias("__fill"))
    return df.join(one, key, "left").withColumn(column, F.coalesce(column, "__fill")).drop("__fill") \
             .select(*df.columns)


def scd2_merge(history: DataFrame | None, source: DataFrame, key: str, updated_at: str,
               as_of: str | None = None, hard_deletes: bool = False) -> DataFrame:
    """Apply one load of ``source`` to an SCD2 ``history``; a key that the load repeats raises an error.

    An unseen key (no open version) opens a version at its ``updated_at``. A strictly newer
    ``updated_at`` closes the open version at that time and opens another, even with equal
    attributes; older, equal or absent rows change nothing. With ``hard_deletes`` an open key missing
    from the source is closed at ``as_of`` and reopens with a new version if it returns.
    Intervals are ``[valid_from, valid_to)``; the open version has ``valid_to`` NULL.
    """
    cols = source.columns
    repeats = F.count(F.lit(1)).over(Window.partitionBy(key))
    failure = F.raise_error(F.concat(F.lit(f"the load repeats {key} "), F.col(key).cast("string")))
    source = source.withColumn(key, F.when(repeats > 1, failure.cast(source.schema[key].dataType)).otherwise(F.col(key)))
    if history is None:
        return source.select(*cols, F.col(updated_at).alias("valid_from"),
                             F.lit(None).cast("timestamp_ntz").alias("valid_to"))
    closed = history.filter(F.col("valid_to").isNotNull())
    open_ = history.filter(F.col("valid_to").isNull())
    o = open_.select(*[F.col(c).alias(f"o__{c}") for c in open_.columns])
    s = source.select(*[F.col(c).alias(f"s__{c}") for c in cols])
    j = o.join(s, o[f"o__{key}"] == s[f"s__{key}"], "full_outer")
    in_o, in_s = F.col(f"o__{key}").isNotNull(), F.col(f"s__{key}").isNotNull()
    newer = in_o & in_s & (F.col(f"s__{updated_at}") > F.col(f"o__{updated_at}"))
    opens = (in_s & ~in_o) | newer
    if hard_deletes:
        close_at = F.when(newer, F.col(f"s__{updated_at}")).when(in_o & ~in_s, F.lit(as_of).cast("timestamp_ntz"))
    else:
        close_at = F.when(newer, F.col(f"s__{updated_at}"))
    kept_open = j.filter(in_o).select(*[F.col(f"o__{c}").alias(c) for c in cols], F.col("o__valid_from").alias("valid_from"),
                                      close_at.alias("valid_to"))
    opened = j.filter(opens).select(*[F.col(f"s__{c}").alias(c) for c in cols],
                                    F.col(f"s__{updated_at}").alias("valid_from"),
                                    F.lit(None).cast("timestamp_ntz").alias("valid_to"))
    return closed.select(*cols, "valid_from", "valid_to").unionByName(kept_open).unionByName(opened)


def scd2_from_loads(rows: DataFrame, key: str, updated_at: str, attrs: Sequence[str], runs: DataFrame,
                    last_run: int | None = None) -> DataFrame:
    """SCD2 history of a source rebuilt after every load from all rows landed so far.

    ``rows`` holds cleaned rows tagged with ``run`` (the load that brought them, 1, 2, ...) and
    ``updated_at`` (NULL when unknown); ``runs`` maps each run to its ``as_of`` time (``last_run`` is
    its largest run number, read from ``runs`` when not given). At run k the
    source row of a key is the greatest ``(updated_at, attrs...)`` among its rows of runs <= k, an
    unknown time counting as ``as_of`` of run k. A version opens whenever that time strictly grows.

    The work is one aggregate per (key, run), a window per key over at most one row per run, and a
    bounded expansion only for keys with unknown times, so ``rows`` are read once.
    """
    runs = runs.select(F.col("run").cast("int").alias("run"), F.col("as_of").cast("timestamp_ntz").alias("as_of"))
    dated = F.col(updated_at).isNotNull()
    per = rows.groupBy(key, "run").agg(
        F.max(F.when(dated, F.struct(F.col(updated_at).alias("t"), *attrs))).alias("d"),
        F.max(F.when(~dated, F.struct(F.lit(True).alias("__present"), *attrs))).alias("u"))
    if last_run is None:
        last_run = runs.agg(F.max("run").alias("last")).first()["last"] or 0
    in_order = Window.partitionBy(key).orderBy("run")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cells = per.select(key, "run", F.max("d").over(so_far).alias("d_run"), F.max("u").over(so_far).alias("u_run"),
                       (F.lead("run", 1, last_run + 1).over(in_order) - 1).alias("until"))
    # Keys with an unknown time change at every later run (their time is that run's as_of), so from
    # then on they get a cell for each run, also for those that do not bring them.
    runs_held = F.when(F.col("u_run").isNotNull() & (F.col("until") > F.col("run")), F.sequence("run", "until")).otherwise(F.array("run"))
    cells = cells.select(key, "d_run", "u_run", F.explode(runs_held).alias("run")).join(F.broadcast(runs), "run")
    u_struct = F.struct(F.col("as_of").alias("t"), *[F.col(f"u_run.{a}").alias(a) for a in attrs])
    eff = F.when(F.col("u_run").isNull(), F.col("d_run")).when(F.col("d_run").isNull(), u_struct) \
           .otherwise(F.greatest(F.col("d_run"), u_struct))
    cells = cells.withColumn("eff", eff)
    cells = cells.withColumn("__prev_t", F.lag(F.col("eff.t")).over(in_order))
    versions = cells.filter(F.col("__prev_t").isNull() | (F.col("eff.t") > F.col("__prev_t")))
    return versions.select(
        key, *[F.col(f"eff.{a}").alias(a) for a in attrs], F.col("eff.t").alias(updated_at),
        F.col("eff.t").alias("valid_from"), F.lead(F.col("eff.t")).over(in_order).alias("valid_to"))


def backdate_first_version(dim: DataFrame, floor: str = FAR_PAST) -> DataFrame:
    """Move every version whose ``valid_from`` equals the smallest ``valid_from`` of the whole table
    (not per key) to ``floor``."""
    # As text, so that the time zone of the driver's clock has no say in it.
    first = dim.agg(F.min("valid_from").cast("string").alias("m")).first()["m"]
    if first is None:
        return dim
    return dim.withColumn("valid_from", F.when(F.col("valid_from") == F.lit(first).cast("timestamp_ntz"), F.lit(floor).cast("timestamp_ntz"))
                          .otherwise(F.col("valid_from")))


def add_unknown_member(dim: DataFrame, values: dict) -> DataFrame:
    """Append the one row that unresolved facts point to; ``values`` gives each column's value."""
    row = dim.sparkSession.range(1).select(
        *[F.lit(values.get(f.name)).cast(f.dataType).alias(f.name) for f in dim.schema.fields])
    return dim.unionByName(row)


def open_versions(dim: DataFrame) -> DataFrame:
    return dim.filter(F.col("valid_to").isNull())


def fold_source_state(state: DataFrame | None, rows: DataFrame, key: str, updated_at: str,
                      attrs: Sequence[str]) -> DataFrame:
    """Add one load's rows to a running per-key summary of every row seen so far.

    The summary keeps, per key, the greatest ``(updated_at, attrs...)`` among rows with a time
    (``d``) and the greatest ``attrs`` among rows without one (``u``). It is all that
    :func:`source_from_state` needs to rebuild the source of any later load, so a monthly run reads
    only its own file and the summary, never the earlier loads.
    """
    present = F.lit(True).alias("__present")
    part = rows.groupBy(key).agg(
        F.max(F.when(F.col(updated_at).isNotNull(), F.struct(F.col(updated_at).alias("t"), *attrs))).alias("d"),
        F.max(F.when(F.col(updated_at).isNull(), F.struct(present, *attrs))).alias("u"))
    if state is None:
        return part
    return state.unionByName(part).groupBy(key).agg(F.max("d").alias("d"), F.max("u").alias("u"))


def source_from_state(state: DataFrame, key: str, updated_at: str, attrs: Sequence[str], as_of: str) -> DataFrame:
    """The source of a load from the running summary: per key the greatest row, a missing time
    counting as ``as_of``. Equal to reducing every row seen so far directly."""
    undated = F.struct(F.lit(as_of).cast("timestamp_ntz").alias("t"), *[F.col(f"u.{a}").alias(a) for a in attrs])
    eff = (F.when(F.col("u").isNull(), F.col("d")).when(F.col("d").isNull(), undated)
            .otherwise(F.greatest(F.col("d"), undated)))
    return state.select(key, eff.alias("e")).select(
        key, *[F.col(f"e.{a}").alias(a) for a in attrs], F.col("e.t").alias(updated_at))
