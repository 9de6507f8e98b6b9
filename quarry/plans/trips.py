"""Taxi trips: clean two raw feeds, merge them, add zones, and answer the trip reports.

The raw feeds (street-hail ``yellow_trips`` and ``green_trips``) differ in their time column names
and in a few optional columns. Cleaning applies seven rules in a fixed order; the reports all read
the cleaned trips. Every report is a single aggregate over the cleaned rows, so at scale each is one
scan with pushed-down time filters plus one shuffle of partial aggregates.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.scalar import KM_PER_MILE, safe_divide, seconds_between
from quarry.operators.quality import count_violations, profile_columns
from quarry.operators.relational import lookup_by_role, rank_with_ties
from quarry.session import new_run_dir
from quarry.sources.tables import export_csv, read_table, save_table

log = logging.getLogger(__name__)

# The cleaned time span and the test cutoff of the fare models.
SPAN_START = "2014-01-01 00:00:00"
SPAN_END = "2024-12-31 23:59:59"
TEST_CUTOFF = "2024-10-01 00:00:00"

# Columns of the cleaned trips table, in order.
BASE_COLUMNS = [
    "VendorID", "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag", "RatecodeID", "PULocationID",
    "DOLocationID", "passenger_count", "trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount",
    "tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount", "payment_type", "trip_type",
    "congestion_surcharge", "airport_fee",
]
CLEANED_COLUMNS = BASE_COLUMNS + [
    "trip_duration_hours", "speed_mph", "taxi_type", "pickup_zone", "pickup_borough", "dropoff_zone", "dropoff_borough",
]
DOUBLE_COLUMNS = ["trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
                  "improvement_surcharge", "total_amount", "trip_type", "congestion_surcharge", "airport_fee"]
LONG_COLUMNS = ["VendorID", "RatecodeID", "PULocationID", "DOLocationID", "passenger_count", "payment_type"]

# Per feed: the raw pickup and dropoff column names.
FEEDS = {
    "yellow": ("yellow_trips", "tpep_pickup_datetime", "tpep_dropoff_datetime"),
    "green": ("green_trips", "lpep_pickup_datetime", "lpep_dropoff_datetime"),
}


# ---------------------------------------------------------------------------------------------
# Cleaning
# ---------------------------------------------------------------------------------------------

def standardize_feed(raw: DataFrame, taxi_type: str, pickup: str, dropoff: str) -> DataFrame:
    """Rename the feed's time columns, add the columns it lacks as NULL and tag its fleet."""
    df = raw.withColumnsRenamed({pickup: "pickup_datetime", dropoff: "dropoff_datetime"})
    cols = []
    for c in BASE_COLUMNS:
        if c in df.columns:
            cols.append(F.col(c))
        else:
            cols.append(F.lit(None).cast("double" if c in DOUBLE_COLUMNS else "bigint").alias(c))
    return df.select(*cols, F.lit(taxi_type).alias("taxi_type"))


def with_measures(df: DataFrame) -> DataFrame:
    """Fill numeric NULL and NaN with 0 (text stays NULL), then add the trip's hours and speed."""
    filled = df.na.fill(0, subset=DOUBLE_COLUMNS + LONG_COLUMNS)
    hours = seconds_between("pickup_datetime", "dropoff_datetime") / F.lit(3600.0)
    return (filled.withColumn("trip_duration_hours", hours)
                  .withColumn("speed_mph", safe_divide(F.col("trip_distance"), F.col("trip_duration_hours"))))


@dataclass(frozen=True)
class Rule:
    order: int
    name: str
    keep: Column  # true keeps the row; false or NULL rejects it


def cleaning_rules(span_start: str = SPAN_START, span_end: str = SPAN_END) -> list[Rule]:
    """The seven cleaning rules, in the order they are applied."""
    p, d = F.col("pickup_datetime"), F.col("dropoff_datetime")
    start, end = F.lit(span_start).cast("timestamp_ntz"), F.lit(span_end).cast("timestamp_ntz")
    hours, speed = F.col("trip_duration_hours"), F.col("speed_mph")
    return [
        Rule(1, "dropoff_before_pickup", d >= p),
        Rule(2, "outside_time_span", p.between(start, end) & d.between(start, end)),
        Rule(3, "duration_or_speed", (hours > 0) & speed.between(0, 200)),
        Rule(4, "duration_distance_range", hours.between(0.0167, 5) & F.col("trip_distance").between(0.1, 100)),
        Rule(5, "fare_range", (F.col("fare_amount") > 3) & (F.col("fare_amount") < 1000)),
        Rule(6, "passenger_range", F.col("passenger_count").between(1, 6)),
        Rule(7, "charges", F.col("tip_amount").between(0, 50) & (F.col("extra") >= 0)
             & F.col("mta_tax").between(0, 0.5) & F.col("improvement_surcharge").between(0, 1)),
    ]


def raw_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Both raw feeds, standardized and unioned (a narrow union: no shuffle)."""
    frames = []
    for taxi_type, (table, pickup, dropoff) in FEEDS.items():
        frames.append(standardize_feed(read_table(spark, folder, table), taxi_type, pickup, dropoff))
    return frames[0].unionByName(frames[1])


def clean_trips_rows(feeds: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Rows of the standardized feeds that pass every rule, with hours and speed."""
    # A plain filter rejects NULL by itself and lets the time span reach the scan.
    return with_measures(feeds).filter(reduce(and_, (r.keep for r in rules or cleaning_rules())))


def add_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Pickup and dropoff zone and borough by location id; unknown ids give NULL."""
    out = lookup_by_role(trips, zones, "LocationID", {"pickup": "PULocationID", "dropoff": "DOLocationID"},
                         {"Zone": "zone", "Borough": "borough"})
    return out.select(*CLEANED_COLUMNS)


def cleaned_trips(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned, merged and zoned trips (lazy; nothing is written)."""
    return add_zones(clean_trips_rows(raw_feeds(spark, folder)), read_table(spark, folder, "taxi_zones"))


def rule_rejections(feeds: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Per feed and rule: rows reaching the rule and rows it removes, rules applied in order; both
    feeds always appear. One pass over the raw rows."""
    rules = rules or cleaning_rules()
    return count_violations(with_measures(feeds), [(r.name, r.keep) for r in rules], "taxi_type", list(FEEDS))


def clean_load(spark: SparkSession, folder: str, path: str | None = None) -> tuple[DataFrame, dict]:
    """Clean both feeds, add zones and save the cleaned trips table.

    Returns the saved table and the row counts per feed before and after cleaning, which are
    measured while the table is written (no extra pass over the data).
    """
    from pyspark.sql import Observation

    raw = raw_feeds(spark, folder)
    before = Observation("raw_rows")
    after = Observation("clean_rows")
    raw_obs = raw.observe(before, *[F.count_if(F.col("taxi_type") == t).alias(t) for t in FEEDS])
    cleaned = clean_trips_rows(raw_obs)
    cleaned = cleaned.observe(after, *[F.count_if(F.col("taxi_type") == t).alias(t) for t in FEEDS])
    zoned = add_zones(cleaned, read_table(spark, folder, "taxi_zones"))
    # Rows are written as they are read, so a task's memory doesn't grow with its share of the feeds.
    saved = save_table(zoned, "cleaned_trips", path)
    counts = {t: {"before": before.get.get(t, 0), "after": after.get.get(t, 0)} for t in FEEDS}
    for t, c in counts.items():
        log.info("%s trips: %d raw, %d after cleaning", t, c["before"], c["after"])
    return saved, counts


# ---------------------------------------------------------------------------------------------
# Reports over the cleaned trips
# ---------------------------------------------------------------------------------------------

def _minutes() -> Column:
    return seconds_between("pickup_datetime", "dropoff_datetime") / F.lit(60.0)


def monthly_summary(trips: DataFrame) -> DataFrame:
    """Per pickup month: trips, mean passengers, mean paid, mean paid per passenger and the busiest
    (weekday, hour) cell, ties to the earlier weekday (Sunday first) and hour.

    The month measures are rolled up from one aggregate at (month, weekday, hour) grain, so the data
    is scanned and shuffled once.
    """
    cells = (trips
             .select(F.date_format("pickup_datetime", "yyyy-MM").alias("year_month"),
                     F.dayofweek("pickup_datetime").alias("dow"),
                     F.hour("pickup_datetime").alias("busiest_hour"),
                     "passenger_count", "total_amount",
                     safe_divide(F.col("total_amount"), F.col("passenger_count")).alias("per_passenger"))
             .groupBy("year_month", "dow", "busiest_hour")
             .agg(F.count(F.lit(1)).alias("n"),
                  F.sum("passenger_count").alias("s_pass"), F.sum("total_amount").alias("s_total"),
                  F.sum("per_passenger").alias("s_per"), F.count("per_passenger").alias("n_per")))
    w = Window.partitionBy("year_month")
    ranked = cells.withColumn("__rk", F.row_number().over(w.orderBy(F.col("n").desc(), "dow", "busiest_hour")))
    month = (ranked.groupBy("year_month")
             .agg(F.sum("n").alias("total_trips"), F.sum("s_pass").alias("s_pass"), F.sum("s_total").alias("s_total"),
                  F.sum("s_per").alias("s_per"), F.sum("n_per").alias("n_per"),
                  F.min_by(F.struct("dow", "busiest_hour"), F.col("__rk")).alias("cell")))
    return month.select(
        "year_month", "total_trips",
        F.round(F.col("s_pass") / F.col("total_trips"), 0).alias("avg_passenger_count"),
        F.round(F.col("s_total") / F.col("total_trips"), 2).alias("avg_amount_paid"),
        F.round(safe_divide(F.col("s_per"), F.col("n_per")), 2).alias("avg_amount_per_passenger"),
        # 2023-01-01 was a Sunday, day 1 of the week.
        F.date_format(F.date_add(F.lit("2023-01-01").cast("date"), F.col("cell.dow") - 1), "EEEE").alias("busiest_day"),
        F.col("cell.busiest_hour").cast("int").alias("busiest_hour"),
    )


def fleet_stats(trips: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per fleet: mean, approximate median, minimum and maximum of minutes, km and km/h."""
    measures = {
        "duration_min": _minutes(),
        "trip_distance_km": F.col("trip_distance") * KM_PER_MILE,
        "speed_km": F.col("speed_mph") * KM_PER_MILE,
    }
    df = trips.select("taxi_type", *[e.alias(n) for n, e in measures.items()])
    aggs = []
    for n in measures:
        aggs += [F.round(F.avg(n), 2).alias(f"avg_{n}"),
                 F.round(F.percentile_approx(n, 0.5, accuracy), 2).alias(f"median_{n}"),
                 F.round(F.min(n), 2).alias(f"min_{n}"),
                 F.round(F.max(n), 2).alias(f"max_{n}")]
    return df.groupBy("taxi_type").agg(*aggs)


def route_time_summary(trips: DataFrame) -> DataFrame:
    """Per fleet, borough pair, month, weekday and hour: trips, mean km, mean and total paid."""
    p = F.col("pickup_datetime")
    return (trips
            .groupBy("taxi_type", "pickup_borough", "dropoff_borough",
                     F.date_format(p, "yyyy-MM").alias("year_month"), F.date_format(p, "MMM").alias("month"),
                     F.date_format(p, "EEEE").alias("day_of_week"), F.hour(p).alias("hour_of_day"))
            .agg(F.count(F.lit(1)).alias("total_trips"),
                 F.round(F.avg(F.col("trip_distance") * KM_PER_MILE), 2).alias("avg_distance_km"),
                 F.round(F.avg("total_amount"), 2).alias("avg_amount_per_trip"),
                 F.round(F.sum("total_amount"), 2).alias("total_amount_paid")))


def _year_range(year: int) -> Column:
    """Pickup within the calendar year, as a range the Parquet scan can prune on."""
    p = F.col("pickup_datetime")
    return (p >= F.lit(f"{year}-01-01 00:00:00").cast("timestamp_ntz")) & \
           (p < F.lit(f"{year + 1}-01-01 00:00:00").cast("timestamp_ntz"))


def top_route_share(trips: DataFrame, year: int = 2024, n: int = 10) -> DataFrame:
    """The borough pairs with the most revenue in ``year`` (RANK <= n, ties kept), each with its share
    of the revenue of all pairs that year."""
    routes = (trips.filter(_year_range(year))
              .groupBy("pickup_borough", "dropoff_borough")
              .agg(F.sum("total_amount").alias("total_revenue")))
    total = F.sum("total_revenue").over(Window.partitionBy())
    shared = routes.withColumn("revenue_share_percent",
                               F.round(safe_divide(F.col("total_revenue") * 100.0, total), 2))
    return rank_with_ties(shared, [F.col("total_revenue").desc()], n)


def tip_rate(trips: DataFrame) -> DataFrame:
    """Percentage of trips with any tip; NULL without trips."""
    return trips.agg(F.round(safe_divide(F.count_if(F.col("tip_amount") > 0) * 100.0, F.count(F.lit(1))), 2)
                     .alias("tip_percentage"))


def large_tip_rate(trips: DataFrame, at_least: float = 15) -> DataFrame:
    """Among tipped trips, the percentage whose tip is at least ``at_least``; NULL without tips."""
    tip = F.col("tip_amount")
    return trips.agg(F.round(safe_divide(F.count_if(tip >= at_least) * 100.0, F.count_if(tip > 0)), 2)
                     .alias("15_plus_tip_percentage"))


def duration_band(minutes: Column, last_label: str) -> Column:
    """Duration band of a trip, first match wins."""
    return (F.when(minutes < 5, "Under 5 mins")
             .when(minutes <= 10, "5-10 mins")
             .when(minutes <= 20, "10-20 mins")
             .when(minutes <= 30, "20-30 mins")
             .when(minutes <= 60, "30-60 mins")
             .otherwise(last_label))


def duration_efficiency(trips: DataFrame) -> DataFrame:
    """Per duration band, over trips with a positive total: mean km/h and mean km per dollar."""
    df = trips.filter(F.col("total_amount") > 0)
    return (df.groupBy(duration_band(_minutes(), "60+ min").alias("trip_duration_category"))
              .agg(F.round(F.avg(F.col("speed_mph") * KM_PER_MILE), 2).alias("avg_speed_kmh"),
                   F.round(F.avg(F.col("trip_distance") * KM_PER_MILE / F.col("total_amount")), 2)
                   .alias("avg_distance_per_dollar")))


def hourly_income(trips: DataFrame) -> DataFrame:
    """Per duration band, over trips with a positive total: trips, mean fare, mean minutes and
    ``60 * mean fare / mean minutes``, highest income first."""
    df = trips.filter(F.col("total_amount") > 0).select(
        duration_band(_minutes(), "60+ mins").alias("trip_duration_category"), "total_amount",
        _minutes().alias("minutes"))
    out = (df.groupBy("trip_duration_category")
             .agg(F.count(F.lit(1)).alias("num_trips"), F.avg("total_amount").alias("fare"),
                  F.avg("minutes").alias("minutes")))
    return (out.select("trip_duration_category", "num_trips",
                       F.round("fare", 2).alias("avg_fare_per_trip"),
                       F.round("minutes", 2).alias("avg_duration_min"),
                       F.round(safe_divide(F.col("fare") * 60.0, F.col("minutes")), 2).alias("estimated_income_per_hour"))
               .orderBy(F.col("estimated_income_per_hour").desc_nulls_last(), "trip_duration_category"))


PROFILE_COLUMNS = ["passenger_count", "trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
                   "improvement_surcharge", "total_amount", "congestion_surcharge", "airport_fee",
                   "trip_duration_hours", "speed_mph"]


def column_profile(trips: DataFrame, columns: list[str] | None = None, accuracy: int = 10000) -> DataFrame:
    """Minimum, maximum, mean and approximate median of the numeric trip columns, one row per column."""
    return profile_columns(trips, columns or PROFILE_COLUMNS, accuracy)


BASELINE_KEYS = ["taxi_type", "pickup_borough", "dropoff_borough", "year_month", "day_of_week", "hour_of_day"]


def with_calendar(trips: DataFrame) -> DataFrame:
    """Add the baseline's grouping keys: ``yyyy-MM``, weekday number (Sunday = 1) and hour."""
    p = F.col("pickup_datetime")
    return trips.withColumns({"year_month": F.date_format(p, "yyyy-MM"), "day_of_week": F.dayofweek(p),
                              "hour_of_day": F.hour(p)})


def known_boroughs(trips: DataFrame) -> DataFrame:
    return trips.filter(F.col("pickup_borough").isNotNull() & F.col("dropoff_borough").isNotNull())


def fare_baseline(trips: DataFrame) -> DataFrame:
    """Mean total per fleet, borough pair, month, weekday and hour, to 2 places: the group-mean
    baseline. It is fitted on all trips, test months included (an in-sample baseline)."""
    return (with_calendar(known_boroughs(trips))
            .groupBy(*BASELINE_KEYS)
            .agg(F.count(F.lit(1)).alias("trips"), F.round(F.avg("total_amount"), 2).alias("avg_amount_per_trip")))


def baseline_split_errors(trips: DataFrame, split: Column, splits: list[str]) -> DataFrame:
    """RMSE of the group-mean baseline per split label, without joining predictions back to trips.

    The baseline is fitted on all trips with both boroughs known; ``split`` labels the rows to score
    (NULL: not scored). Per (group, split) one aggregate keeps the count, sum, mean and centred sum
    of squares of the total; since ``sum (p - y)^2 = m2 + n (mean - p)^2`` each split's error follows
    from those and the group's prediction ``p``. Splits with no rows are present with NULL rmse.
    """
    df = with_calendar(known_boroughs(trips)).withColumn("split", split)
    per = (df.groupBy(*BASELINE_KEYS, "split")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("s"),
                  F.avg("total_amount").alias("mean"), F.var_pop("total_amount").alias("var")))
    g = Window.partitionBy(*BASELINE_KEYS)
    pred = F.round(F.sum("s").over(g) / F.sum("n").over(g), 2)
    sq = F.col("var") * F.col("n") + F.col("n") * F.pow(F.col("mean") - pred, 2)
    errs = (per.withColumn("sq", sq).filter(F.col("split").isNotNull())
               .groupBy("split").agg(F.sum("n").alias("rows"), F.sum("sq").alias("sq")))
    names = trips.sparkSession.createDataFrame([(s,) for s in splits], "split string")
    return (names.join(errs, "split", "left")
                 .select("split", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                         F.sqrt(safe_divide(F.col("sq"), F.col("rows"))).alias("rmse")))


def baseline_rmse(trips: DataFrame, cutoff: str = TEST_CUTOFF) -> DataFrame:
    """RMSE of the baseline before ('trainval') and from ('test') the cutoff."""
    split = F.when(F.col("pickup_datetime") >= F.lit(cutoff).cast("timestamp_ntz"), "test").otherwise("trainval")
    out = baseline_split_errors(trips, split, ["trainval", "test"])
    return out.select("split", F.col("rows").alias("trips"), "rmse")


def baseline_backtest(trips: DataFrame) -> DataFrame:
    """Error of the group-mean baseline per month, each month predicted from trips of earlier months only.

    A group's running count and sum stop before the month, so no trip of a later month can change an earlier row.
    Trips whose group has no earlier trips are counted but not scored.
    """
    group = [k for k in BASELINE_KEYS if k != "year_month"]
    cells = (with_calendar(known_boroughs(trips)).groupBy(*BASELINE_KEYS)
             .agg(F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("s"), F.avg("total_amount").alias("mean"),
                  F.var_pop("total_amount").alias("var")))
    earlier = Window.partitionBy(*group).orderBy("year_month").rowsBetween(Window.unboundedPreceding, -1)
    scored = (cells.withColumn("predicted", F.round(F.sum("s").over(earlier) / F.sum("n").over(earlier), 2))
              .withColumn("sq", F.col("n") * (F.col("var") + F.pow(F.col("mean") - F.col("predicted"), 2)))
              .groupBy("year_month").agg(F.sum("n").alias("trips"), F.sum("sq").alias("sq"),
                                         F.coalesce(F.sum(F.when(F.col("predicted").isNotNull(), F.col("n"))), F.lit(0)).alias("scored_trips")))
    return scored.select("year_month", "trips", "scored_trips", F.sqrt(safe_divide(F.col("sq"), F.col("scored_trips"))).alias("rmse"))


# ---------------------------------------------------------------------------------------------
# Query entry points: each takes the session and the folder of input tables.
# ---------------------------------------------------------------------------------------------

def trips_clean_load(spark: SparkSession, folder: str) -> DataFrame:
    """Clean, merge and zone both feeds and save the cleaned trips table."""
    return clean_load(spark, folder)[0]


def trips_rule_rejections(spark: SparkSession, folder: str) -> DataFrame:
    return rule_rejections(raw_feeds(spark, folder))


def trips_monthly_summary(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_summary(cleaned_trips(spark, folder))


def trips_fleet_stats(spark: SparkSession, folder: str) -> DataFrame:
    return fleet_stats(cleaned_trips(spark, folder))


def trips_route_time_summary(spark: SparkSession, folder: str) -> DataFrame:
    return route_time_summary(cleaned_trips(spark, folder))


def trips_top_route_share(spark: SparkSession, folder: str) -> DataFrame:
    return top_route_share(cleaned_trips(spark, folder))


def trips_tip_rate(spark: SparkSession, folder: str) -> DataFrame:
    return tip_rate(cleaned_trips(spark, folder))


def trips_large_tip_rate(spark: SparkSession, folder: str) -> DataFrame:
    return large_tip_rate(cleaned_trips(spark, folder))


def trips_duration_efficiency(spark: SparkSession, folder: str) -> DataFrame:
    return duration_efficiency(cleaned_trips(spark, folder))


def trips_hourly_income(spark: SparkSession, folder: str) -> DataFrame:
    return hourly_income(cleaned_trips(spark, folder))


REPORTS = {
    "trips_monthly_summary": monthly_summary,
    "trips_fleet_stats": fleet_stats,
    "trips_route_time_summary": route_time_summary,
    "trips_top_route_share": top_route_share,
    "trips_tip_rate": tip_rate,
    "trips_large_tip_rate": large_tip_rate,
    "trips_duration_efficiency": duration_efficiency,
    "trips_hourly_income": hourly_income,
}


def export_reports(trips: DataFrame, output: str) -> DataFrame:
    """Write the eight trip reports as CSV folders ``<output>/<report>`` (header line, NULL as an
    empty field) and return each report's data line count, read back from the files.

    ``output`` should be a new folder per run; the newest run's folders replace earlier ones for
    their readers, and no earlier file is deleted.
    """
    spark = trips.sparkSession
    rows = []
    for name, report in REPORTS.items():
        path = f"{output.rstrip('/')}/{name}"
        export_csv(report(trips), path)
        rows.append((name, spark.read.option("header", True).csv(path).count()))
    return spark.createDataFrame(rows, "report string, rows bigint")


def trips_report_export(spark: SparkSession, folder: str) -> DataFrame:
    """Clean and save the trips once, then export the eight reports from the saved table to a fresh
    folder under the working root."""
    saved, _ = clean_load(spark, folder)
    return export_reports(saved, new_run_dir(spark, "trips_reports"))


def trips_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return column_profile(cleaned_trips(spark, folder))


def trips_fare_baseline(spark: SparkSession, folder: str) -> DataFrame:
    return fare_baseline(cleaned_trips(spark, folder))


def trips_baseline_rmse(spark: SparkSession, folder: str) -> DataFrame:
    return baseline_rmse(cleaned_trips(spark, folder))


def trips_fare_backtest(spark: SparkSession, folder: str) -> DataFrame:
    return baseline_backtest(cleaned_trips(spark, folder))
