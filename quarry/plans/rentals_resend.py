"""A monthly listing file that comes again: its rows are replaced and every later layer is brought up to date.

The raw listings are kept file by file, so a complete copy of a file that was cut short replaces only that file's rows.
Each later layer is a named table. They are made anew when the raw rows have changed, and a stopped update resumes at
the first table it had not saved.
"""

from __future__ import annotations

from dataclasses import replace
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.plans import rentals as R
from quarry.sources.landing import RawTable, as_text
from quarry.sources.named_tables import NamedTables, run_stages

MART = "rentals_mart_listing_area"
MART_KEYS = ["listing_neighbourhood", "month_year"]


def _content(rows: DataFrame) -> tuple:
    """Number of rows and two sums over their hashes: equal for equal rows in any order."""
    hashed = rows.select(F.xxhash64(F.lit(1), *rows.columns).alias("a"), F.xxhash64(F.lit(2), *rows.columns).alias("b"))
    return tuple(hashed.agg(F.count("*"), F.sum(F.col("a").cast("decimal(38,0)")), F.sum(F.col("b").cast("decimal(38,0)"))).first())


def deliver(raw: RawTable, incoming: DataFrame) -> list[str]:
    """Land every file of ``incoming`` that is new or differs from its landed copy, which it then replaces."""
    columns = [*R.LISTING_COLUMNS, "source_file"]
    landed, changed = raw.landed(), []
    for load in R.landed_files(incoming):
        this_file = F.col("source_file") == load.source_file
        rows = as_text(incoming.filter(this_file), columns)
        if load.source_file not in landed or _content(rows) != _content(raw.table().filter(this_file).select(*columns)):
            raw.land(rows, load.source_file)
            changed.append(load.source_file)
    return changed


def update_layers(raw: RawTable, tables: NamedTables, suburbs: DataFrame, lgas: DataFrame) -> DataFrame:
    """Bring bronze, silver, histories, facts and marts in line with the raw listings; returns the listing-area mart.

    Nothing is written if they already are.
    """
    listings, table = raw.table(), tables.table
    loads = R.landed_files(listings)
    runs = R.runs_frame(tables.spark, loads)

    @cache
    def dimensions() -> R.Star:
        # Backdating reads a whole history, so all facts and marts of an update share the dimensions.
        return R.Star(R.dim_host(table("rentals_history_host")), R.dim_listing(table("rentals_history_listing")),
                      R.dim_area(table("rentals_history_host_area"), "host_neighbourhood"),
                      R.dim_area(table("rentals_history_listing_area"), "listing_neighbourhood"))

    def star() -> R.Star:
        return replace(dimensions(), facts=table("rentals_listing_facts"), reviews=table("rentals_review_facts"))

    stages = {
        "rentals_bronze": lambda: R.bronze_listings(listings),
        "rentals_silver": lambda: R.silver_listings(table("rentals_bronze")),
        "rentals_history_host": lambda: R.history_host(listings, runs, len(loads)),
        "rentals_history_listing": lambda: R.history_listing(listings, runs, len(loads)),
        "rentals_history_host_area": lambda: R.history_host_area(listings, runs, suburbs, lgas, len(loads)),
        "rentals_history_listing_area": lambda: R.history_listing_area(listings, runs, lgas, len(loads)),
        "rentals_listing_facts": lambda: R.fact_listing(table("rentals_silver"), dimensions()),
        "rentals_review_facts": lambda: R.fact_reviews(table("rentals_silver"), dimensions()),
        "rentals_mart_property_type": lambda: R.mart_property_type(star()),
        "rentals_mart_host_area": lambda: R.mart_host_area(star()),
        MART: lambda: R.mart_listing_area(star()),
    }
    run_stages(tables, "rentals_layers", raw.state(), stages, keep_finished=True)
    return tables.newest(MART)


def changed_values(before: DataFrame, after: DataFrame, keys: list[str]) -> DataFrame:
    """``*keys, measure, before, after``: every value that differs between two tables with one row per ``keys``."""
    measures = [c for c in after.columns if c not in keys]

    def values(df: DataFrame, side: str) -> DataFrame:
        numbers = df.select(*keys, *(F.col(c).cast("double").alias(c) for c in measures))
        return numbers.unpivot(keys, measures, "measure", side)

    # Grouping, unlike a join, takes NULL keys for equal.
    both = values(before, "before").unionByName(values(after, "after"), allowMissingColumns=True)
    return (both.groupBy(*keys, "measure").agg(F.max("before").alias("before"), F.max("after").alias("after"))
            .filter(~F.col("before").eqNullSafe(F.col("after"))))


def resend(raw: RawTable, tables: NamedTables, complete: DataFrame, suburbs: DataFrame, lgas: DataFrame) -> DataFrame:
    """Take in a file that comes again and return what that changes in the listing-area mart.

    The mart is the last table of an update, so after a stop a new call still compares with the mart before the file.
    A file that has not changed, or has no rows, changes nothing.
    """
    before = tables.newest(MART)
    deliver(raw, complete)
    return changed_values(before, update_layers(raw, tables, suburbs, lgas), MART_KEYS)
