"""Tables that later sessions find by name, and jobs whose finished stages are remembered.

Every save writes the whole table to a new folder and then records the folder as the name's newest version. Readers of
the session catalog see the old version until then, so a stop while writing leaves the table as it was. Earlier versions
stay on disk. A session whose catalog does not outlive it (no metastore) gets the tables back with ``attach``.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.session import work_root
from quarry.sources.tables import read_record

VERSIONS = "version bigint, table_name string, path string, job string, run string, source string"


class NamedTables:
    """Named tables under ``root``, by default a folder of the working root that all sessions share."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or f"{work_root(spark)}/quarry/tables").rstrip("/")

    def versions(self) -> DataFrame:
        return read_record(self.spark, f"{self.root}/_versions", VERSIONS)

    def save(self, df: DataFrame, name: str, job: str = "", run: str = "", source: str = "") -> DataFrame:
        """Replace table ``name`` as a whole by ``df``; ``job``, ``run`` and ``source`` say what made it."""
        path = f"{self.root}/{name}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        last = self.versions().agg(F.coalesce(F.max("version"), F.lit(0))).first()[0]
        entry = self.spark.createDataFrame([(last + 1, name, path, job, run, source)], VERSIONS)
        entry.coalesce(1).write.mode("append").parquet(f"{self.root}/_versions")
        self._point(name, path, df.schema)
        return self.table(name)

    def table(self, name: str) -> DataFrame:
        return self.spark.table(f"default.`{name}`")

    def newest(self, name: str) -> DataFrame:
        """The newest version of a table, read from its own folder: later saves don't change it."""
        path = self.versions().filter(F.col("table_name") == name).agg(F.max_by("path", "version")).first()[0]
        return self.spark.read.parquet(path)

    def attach(self) -> None:
        """Make the newest version of every table known to the session's catalog."""
        newest = self.versions().groupBy("table_name").agg(F.max_by("path", "version").alias("path"))
        for row in newest.collect():
            self._point(row.table_name, row.path, self.spark.read.parquet(row.path).schema)

    def _point(self, name: str, path: str, schema: StructType) -> None:
        full = f"default.`{name}`"
        if self.spark.catalog.tableExists(full):
            held = self.spark.sql(f"DESCRIBE EXTENDED {full}").filter("col_name = 'Location'").first()
            if held is None or f"/{name}/" not in held.data_type or self.root.split(":")[-1].lstrip("/") not in held.data_type:
                raise ValueError(f"table {name} exists and was not saved here: {held and held.data_type}")
            if [(f.name, f.dataType) for f in self.table(name).schema] == [(f.name, f.dataType) for f in schema]:
                self.spark.sql(f"ALTER TABLE {full} SET LOCATION '{path}'")
                self.spark.catalog.refreshTable(full)
                return
            # The table is external: only its entry goes, no file.
            self.spark.sql(f"DROP TABLE {full}")
        self.spark.catalog.createTable(full, path=path, source="parquet", schema=schema)


def run_stages(tables: NamedTables, job: str, source: str, stages: dict[str, Callable[[], DataFrame]],
               keep_finished: bool = False) -> None:
    """Save the table of each stage in turn, under the stage's name.

    If the job's last run over the same ``source`` was stopped, it is resumed at its first unfinished stage; otherwise all
    tables are made anew, unless that run was finished and ``keep_finished`` is set.
    """
    tables.attach()
    last = tables.versions().filter(F.col("job") == job).orderBy(F.desc("version")).limit(len(stages)).collect()
    done = {r.table_name for r in last if r.run == last[0].run and r.source == source}
    if keep_finished and done.issuperset(stages):
        return
    resumed = bool(done) and not done.issuperset(stages)
    run = last[0].run if resumed else uuid.uuid4().hex
    for name, stage in stages.items():
        if not resumed or name not in done:
            tables.save(stage(), name, job, run, source)
