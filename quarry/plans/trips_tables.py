"""The trips work as named tables: cleaned trips, trips beside their fare baseline, and the eight reports."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans import trips as T
from quarry.sources.named_tables import NamedTables, run_stages

CLEANED, BASELINE = "cleaned_taxi_data", "taxi_with_baseline"


def with_baseline(trips: DataFrame) -> DataFrame:
    """Trips with both boroughs known, each with the mean total of its baseline group.

    The means of a fleet, borough pair and month are one row with an array over the hours of the week. There are few such
    rows however many trips there are, so they go to the trips, which are not shuffled.
    """
    month = [k for k in T.BASELINE_KEYS if k not in ("day_of_week", "hour_of_day")]
    hour_of_week = (F.col("day_of_week") - 1) * 24 + F.col("hour_of_day") + 1
    means = F.map_from_entries(F.collect_list(F.struct(hour_of_week, "avg_amount_per_trip")))
    weeks = (T.fare_baseline(trips).groupBy(*month).agg(means.alias("means"))
             .select(*month, F.transform(F.sequence(F.lit(1), F.lit(168)), lambda h: F.try_element_at("means", h)).alias("week")))
    return (T.with_calendar(T.known_boroughs(trips)).join(F.broadcast(weeks), month)
            .select(*trips.columns, F.element_at("week", hour_of_week).alias("avg_amount_per_trip")))


def full_run(spark: SparkSession, folder: str, tables: NamedTables) -> DataFrame:
    """Make all ten tables and count the rows that a new session finds in each.

    Only the first table is made from the raw feeds. A stopped run resumes at the first table it had not saved.
    """
    stages = {CLEANED: lambda: T.cleaned_trips(spark, folder),
              BASELINE: lambda: with_baseline(tables.table(CLEANED))}
    stages |= {name: partial(lambda report: report(tables.table(CLEANED)), report) for name, report in T.REPORTS.items()}
    run_stages(tables, "trips_full_run", folder, stages)
    later = NamedTables(spark.newSession(), tables.root)
    return spark.createDataFrame([(name, later.table(name).count()) for name in stages], "table_name string, rows bigint")


def trips_full_run(spark: SparkSession, folder: str) -> DataFrame:
    return full_run(spark, folder, NamedTables(spark))
