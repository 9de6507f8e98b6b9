"""Reading input tables and saving job outputs.

Inputs are Parquet tables in one folder (``<folder>/<name>.parquet``). Outputs are written to a new
folder per run and published under a session view of the same name, so a later run replaces what
readers of the view see without ever deleting or rewriting earlier files.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from quarry.session import new_run_dir

log = logging.getLogger(__name__)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_record(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A small table that a job appends its progress to; empty before the first entry."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def save_table(df: DataFrame, name: str, path: str | None = None, fmt: str = "parquet",
               partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as table ``name`` and return the table read back.

    Without ``path`` the table goes to a fresh folder under the working root. The session view
    ``name`` then points at the new files, replacing any earlier version for its readers.
    """
    spark = df.sparkSession
    target = path or new_run_dir(spark, name)
    writer = df.write.format(fmt).mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(target)
    out = spark.read.format(fmt).load(target)
    out.createOrReplaceTempView(name)
    log.info("saved table %s at %s", name, target)
    return out


def export_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a CSV folder: one header line, NULL as an empty field, quoting as needed.

    Floating-point numbers are written in plain decimals, never with an exponent.
    """
    plain = {c: F.regexp_replace(F.col(c).cast("decimal(38,12)").cast("string"), r"\.?0+$", "")
             for c, kind in df.dtypes if kind in ("double", "float")}
    (df.withColumns(plain).write.mode("errorifexists")
       .option("header", True)
       .option("nullValue", "")
       .option("emptyValue", '""')
       .option("escape", '"')
       .csv(path))
