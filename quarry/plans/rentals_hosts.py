"""Hosts and listings over time: facts beside the host of their day, mortgages of single-listing hosts, and retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.scalar import safe_divide, surrogate_key
from quarry.operators.relational import as_of_join
from quarry.plans import rentals as R
from quarry.sources.named_tables import NamedTables
from quarry.sources.tables import read_table, save_table


def fact_as_of(facts: DataFrame, hosts: DataFrame) -> DataFrame:
    """Each listing fact with the version of its host that was in force when the day of the scrape began.

    A scrape from before a host's first version takes that version; one without a date takes none.
    """
    versions = hosts.select("host_id", F.col("valid_from").alias("host_valid_from"), "host_name", "is_superhost",
                            F.col("host_neighbourhood").alias("host_area"))
    rows = facts.select("id", "listing_id", "host_id", "scraped_date", "availability_30", "price")
    return as_of_join(rows, versions, "host_id", F.col("scraped_date").cast("timestamp_ntz"), "host_valid_from")


def host_mortgage(silver: DataFrame, listings: DataFrame, lgas: DataFrame, medians: DataFrame) -> DataFrame:
    """Each host with exactly one listing: its revenue beside twelve median mortgage payments of the listing's latest area.

    Revenue adds up the nights taken times the price over distinct scrapes, and is 0 for a listing that never was
    available. Hosts of areas without a code or mortgage drop out before the area's share of covering hosts is taken.
    """
    days_ago = F.coalesce(-F.unix_date("scraped_date"), F.lit(2**31 - 1))
    scrapes = (silver.filter(F.col("listing_id").isNotNull() & F.col("host_id").isNotNull())
               .groupBy("host_id", "listing_id", "scraped_date", "availability_30", "price")
               .agg(F.min(F.trim("listing_neighbourhood")).alias("area")))
    hosts = (scrapes.groupBy("host_id").agg(
        F.min("listing_id").alias("listing_id"), F.max("listing_id").alias("last_listing"),
        F.sum((30 - F.col("availability_30")) * F.col("price")).alias("revenue"),
        F.min(F.when(F.col("area").isNotNull(), F.struct(days_ago, "area"))).alias("latest"))
        .filter("listing_id = last_listing").select("host_id", "listing_id", "revenue", F.col("latest.area").alias("lga_name")))
    ever_active = listings.filter("has_availability").select("listing_id").distinct().withColumn("active", F.lit(True))
    mortgages = medians.select(F.col("lga_code").alias("census_code"), (F.lit(12).cast("bigint") * F.col("median_mortgage_repay")).alias("annual_mortgage"))
    rows = (hosts.join(R.area_codes(lgas), "lga_name").withColumn("census_code", F.expr("try_cast(lga_code as int)"))
            .join(mortgages.filter("annual_mortgage is not null"), "census_code").join(ever_active, "listing_id", "left")
            .withColumn("estimated_revenue", F.when(F.col("active"), F.col("revenue")).otherwise(0).cast("decimal(20,2)"))
            .withColumn("can_cover", F.col("estimated_revenue") >= F.col("annual_mortgage")))
    shares = rows.groupBy("lga_code").agg(F.round(safe_divide(F.count_if("can_cover") * 100.0, F.count("*")), 2).alias("area_percentage_can_cover"))
    return rows.join(shares, "lga_code").select("host_id", "listing_id", "lga_code", "estimated_revenue", "annual_mortgage", "can_cover",
                                                "area_percentage_can_cover")


def listing_retention(silver: DataFrame) -> DataFrame:
    """Of the listings first scraped in each month, how many are scraped in each month from then to the latest one."""
    months = (silver.filter(F.col("listing_id").isNotNull() & F.col("scraped_date").isNotNull())
              .select("listing_id", F.trunc("scraped_date", "month").alias("month")).distinct())
    cells = (months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("listing_id")))
             .groupBy("cohort_month", "month").agg(F.count("*").alias("listed")))
    # From here on there is one row per pair of months.
    grid = (cells.withColumn("last", F.max("month").over(Window.partitionBy())).filter("month = cohort_month")
            .select("cohort_month", F.col("listed").alias("cohort_listings"), F.explode(F.expr("sequence(cohort_month, last, interval 1 month)")).alias("month")))
    still = F.coalesce("listed", F.lit(0))
    return grid.join(cells, ["cohort_month", "month"], "left").select(
        "cohort_month", "month", "cohort_listings", still.alias("still_listed"),
        F.round(still * 100.0 / F.col("cohort_listings"), 2).alias("retention_percentage"))


def bronze_lookups(tables: NamedTables, lookups: dict[str, DataFrame]) -> DataFrame:
    """Save every lookup under ``bronze_<name>`` and return the suburb map, whose rows get a key made of their two texts."""
    for name, rows in lookups.items():
        if name == "lga_suburbs":
            rows = rows.select(surrogate_key("LGA_NAME", "SUBURB_NAME").alias("id"), "LGA_NAME", "SUBURB_NAME")
        tables.save(rows, f"bronze_{name}")
    return tables.table("bronze_lga_suburbs")


def rentals_fact_as_of(spark: SparkSession, folder: str) -> DataFrame:
    star = R.build_star(R.read_inputs(spark, folder), dims=("host", "listing"))
    return save_table(fact_as_of(star.facts, star.host), "rentals_fact_as_of")


def rentals_host_mortgage(spark: SparkSession, folder: str) -> DataFrame:
    bronze = R.rentals_bronze_listings(spark, folder)
    return host_mortgage(R.silver_listings(bronze), R.silver_listing_dim(bronze, R.FAR_PAST), read_table(spark, folder, "lga_codes"),
                         R.rentals_census_medians(spark, folder))


def rentals_listing_retention(spark: SparkSession, folder: str) -> DataFrame:
    return listing_retention(R.silver_listings(R.rentals_bronze_listings(spark, folder)))


def rentals_bronze_lookups(spark: SparkSession, folder: str) -> DataFrame:
    names = ("census_g01", "census_g02", "lga_codes", "lga_suburbs")
    return bronze_lookups(NamedTables(spark), {name: read_table(spark, folder, name) for name in names})
