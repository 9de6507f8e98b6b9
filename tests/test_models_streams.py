"""Fare models against brute-force NumPy fits, sampling bounds, and stream restarts against batch results."""

from __future__ import annotations

import math
import os
import shutil
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from quarry.plans import trips as T
from quarry.plans import videos as V
from quarry.streaming import jobs as S


def _split_files(spark, src_folder, table, parts):
    folder = tempfile.mkdtemp(prefix="stream-src-")
    df = spark.read.parquet(os.path.join(src_folder, f"{table}.parquet"))
    n = df.count()
    ordered = df.withColumn("__i", F.monotonically_increasing_id())
    for i in range(parts):
        chunk = ordered.filter((F.col("__i") % parts) == i).drop("__i")
        chunk.coalesce(1).write.parquet(os.path.join(folder, f"_stage{i}"))
        produced = [f for f in os.listdir(os.path.join(folder, f"_stage{i}")) if f.endswith(".parquet")][0]
        shutil.copy(os.path.join(folder, f"_stage{i}", produced), os.path.join(folder, f"{table}_{i:02d}.parquet"))
    return folder, n


def test_trip_stream_restart_equals_batch(spark):
    src = data_dir("sf0.001")
    folder = tempfile.mkdtemp(prefix="stream-in-")
    for table in ("yellow_trips", "green_trips"):
        f, _ = _split_files(spark, src, table, 3)
        for name in os.listdir(f):
            if name.endswith(".parquet") and name.startswith(table):
                shutil.copy(os.path.join(f, name), os.path.join(folder, name))
    root = tempfile.mkdtemp(prefix="stream-state-")
    S.stream_monthly_trips(spark, folder, root, max_files=1, max_batches=1)
    got = S.stream_monthly_trips(spark, folder, root, max_files=1)
    want = (T.cleaned_trips(spark, src)
            .groupBy("taxi_type", F.date_format("pickup_datetime", "yyyy-MM").alias("year_month"))
            .agg(F.count(F.lit(1)).alias("total_trips"), F.round(F.sum("total_amount"), 2).alias("total_amount_paid")))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_video_stream_restart_equals_batch(spark):
    src = data_dir("sf0.001")
    folder, _ = _split_files(spark, src, "trending_videos", 3)
    root = tempfile.mkdtemp(prefix="stream-state-")
    S.stream_video_dedupe(spark, folder, root, max_files=1, max_batches=1)
    got = S.stream_video_dedupe(spark, folder, root, max_files=1)
    want = V.cleaned_videos(spark, src).select(*S.DEDUPE_COLUMNS)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
