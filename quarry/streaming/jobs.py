"""Structured Streaming jobs over landed files.

Both jobs keep their aggregation state in a checkpoint and write, per micro-batch, only the keys that
changed (update mode) to an append-only log tagged with the batch id. The current result is the
latest logged row per key. A stop at any point followed by a restart on the same checkpoint replays
at most the unfinished batch, whose rows are identical to the first attempt's, so nothing is counted
twice or lost; the log is never rewritten.

No watermark is set: late rows (a pickup days before its neighbours, a better copy of a video row
arriving later) must update their own group, so group state is kept for every key.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans import trips as T
from quarry.plans import videos as V
from quarry.session import new_run_dir


def _source(spark: SparkSession, folder: str, table: str, max_files: int | None) -> DataFrame:
    """A file stream over the Parquet files of ``table`` in ``folder`` (a ``<table>.parquet`` file or
    folder, or any ``<table>*.parquet`` parts), in file order."""
    stored = spark.read.parquet(f"{folder.rstrip('/')}/{table}*.parquet")
    if any(f"/{table}.parquet/" in file for file in stored.inputFiles()):
        folder = f"{folder.rstrip('/')}/{table}.parquet"
        reader = spark.readStream.schema(spark.read.parquet(folder).schema)
        return (reader.option("maxFilesPerTrigger", max_files) if max_files else reader).parquet(folder)
    schema = stored.schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", f"{table}*.parquet")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def _log_updates(log_path: str):
    """A ``foreachBatch`` writer appending a batch's changed rows under ``batch_id=<id>``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
              .write.mode("append").parquet(f"{log_path}/attempt-{uuid.uuid4().hex[:12]}"))
    return write


def latest_per_key(log: DataFrame, keys: list[str]) -> DataFrame:
    """The newest logged row per key (rows of one batch id are identical across attempts)."""
    cols = [c for c in log.columns if c not in keys and c != "batch_id"]
    best = log.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("r"))
    return best.select(*keys, *[F.col(f"r.{c}").alias(c) for c in cols])


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def disk_backed_state(spark: SparkSession):
    """Streams started inside keep their state in RocksDB, on the executors' disks instead of their heaps."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ON_DISK)
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, before)


def _run(query_df: DataFrame, checkpoint: str, log_path: str, available_now: bool, max_batches: int | None):
    writer = (query_df.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(_log_updates(log_path)))
    if available_now and max_batches is None:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
        return
    q = writer.start()
    try:
        if max_batches is None:
            q.processAllAvailable()
        else:
            while (q.lastProgress is None or q.lastProgress["batchId"] < max_batches - 1) and q.isActive:
                q.awaitTermination(0.2)
    finally:
        q.stop()


# ---------------------------------------------------------------------------------------------
# Live monthly trip totals
# ---------------------------------------------------------------------------------------------

def trip_month_totals(stream: DataFrame) -> DataFrame:
    """Kept trips and revenue per fleet and pickup month, from standardized feed rows."""
    kept = T.clean_trips_rows(stream)
    return (kept.groupBy("taxi_type", F.date_format("pickup_datetime", "yyyy-MM").alias("year_month"))
                .agg(F.count(F.lit(1)).alias("total_trips"), F.sum("total_amount").alias("revenue")))


def stream_monthly_trips(spark: SparkSession, folder: str, root: str, max_files: int | None = None,
                         max_batches: int | None = None) -> DataFrame:
    """Run (or resume) the monthly trip stream with state under ``root`` and return the current totals."""
    feeds = []
    for taxi_type, (table, pickup, dropoff) in T.FEEDS.items():
        feeds.append(T.standardize_feed(_source(spark, folder, table, max_files), taxi_type, pickup, dropoff))
    agg = trip_month_totals(feeds[0].unionByName(feeds[1]))
    _run(agg, f"{root}/checkpoint", f"{root}/updates", available_now=True, max_batches=max_batches)
    return monthly_totals(spark, root)


def monthly_totals(spark: SparkSession, root: str) -> DataFrame:
    log = spark.read.parquet(f"{root}/updates/attempt-*")
    cur = latest_per_key(log, ["taxi_type", "year_month"])
    return cur.select("taxi_type", "year_month", "total_trips", F.round("revenue", 2).alias("total_amount_paid"))


def trips_stream_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return stream_monthly_trips(spark, folder, new_run_dir(spark, "trips_stream_monthly"))


# ---------------------------------------------------------------------------------------------
# Streaming video deduplication
# ---------------------------------------------------------------------------------------------

DEDUPE_COLUMNS = ["video_id", "country", "trending_date", "published_at", "title", "view_count", "likes",
                  "comment_count"]


def best_video_rows(stream: DataFrame) -> DataFrame:
    """One best row per (video, country, trending date) as rows arrive; corrupt ids dropped."""
    typed = stream.select(*V.TRENDING_FIELDS, "file_name", F.lit("").alias("source_row"))
    rows = V.drop_corrupt(V.type_trending(typed).drop("id"))
    order = F.struct(*V.keep_order(DEDUPE_COLUMNS))
    return rows.groupBy(*V.GROUP_KEYS).agg(F.max(order).alias("k")).select(
        *V.GROUP_KEYS, *[F.col(f"k.{c}").alias(c) for c in DEDUPE_COLUMNS if c not in V.GROUP_KEYS])


def stream_video_dedupe(spark: SparkSession, folder: str, root: str, max_files: int | None = None,
                        max_batches: int | None = None) -> DataFrame:
    best = best_video_rows(_source(spark, folder, "trending_videos", max_files))
    # Late rows may replace any earlier one, so state grows with the number of videos.
    with disk_backed_state(spark):
        _run(best, f"{root}/checkpoint", f"{root}/updates", available_now=True, max_batches=max_batches)
    return deduplicated_videos(spark, root)


def deduplicated_videos(spark: SparkSession, root: str) -> DataFrame:
    log = spark.read.parquet(f"{root}/updates/attempt-*")
    return latest_per_key(log, V.GROUP_KEYS).select(*DEDUPE_COLUMNS)


def videos_stream_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    return stream_video_dedupe(spark, folder, new_run_dir(spark, "videos_stream_dedupe"))
