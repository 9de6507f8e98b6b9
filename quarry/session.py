"""Session and working-folder helpers.

Jobs that must persist state (saved tables, stream checkpoints, run progress) keep it under one
working root: the shared folder that ``spark.checkpoint.dir`` names when the session starts. A local
session without that setting uses a folder in its warehouse.
"""

from __future__ import annotations

import re
import time
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "quarry", shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with adaptive execution, UTC time and the web UI off."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The working root: ``spark.checkpoint.dir``, else ``<warehouse>/quarry-work`` of a local session.

    A cluster without the setting raises an error, as its executors may share no other folder. The root
    also becomes the folder of ``DataFrame.checkpoint()`` if none is set.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share when the session starts")
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/quarry-work"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path for one run of job ``name``; nothing is ever written there before."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{work_root(spark)}/quarry/{name}/run-{stamp}-{uuid.uuid4().hex[:10]}"
