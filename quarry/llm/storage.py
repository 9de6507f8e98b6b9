"""Intermediate tables of the training-data operators, kept in the shared working folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quarry.session import new_run_dir


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder under the working root and read it back.

    This cuts the lineage: a later failure of an executor rereads the files instead of redoing the
    work, and every reader of the result sees the same rows.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
