"""Where and when taxis are needed: demand per zone and hour, its forecast, and trips that could share a taxi."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.plans import trips as T
from quarry.sources.tables import read_table


def full_hour(time: str) -> Column:
    """The time cut to its full hour, in no time zone."""
    return F.expr(f"cast(cast({time} as date) as timestamp_ntz) + make_dt_interval(0, hour({time}))")


def zone_demand(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Pickups and dropoffs per location and hour, and the day's dropoffs minus pickups up to that hour.

    Each trip is one event where it began and one where it ended. Events are counted before anything else, so a busy
    zone brings one row per hour to the running balance. Locations that ``zones`` lacks keep their rows without names.
    """
    events = trips.select(F.inline(F.array(
        F.struct(F.col("PULocationID").alias("location_id"), full_hour("pickup_datetime").alias("hour"), F.lit(1).alias("pickup"), F.lit(0).alias("dropoff")),
        F.struct(F.col("DOLocationID").alias("location_id"), full_hour("dropoff_datetime").alias("hour"), F.lit(0).alias("pickup"), F.lit(1).alias("dropoff")))))
    hours = events.groupBy("location_id", "hour").agg(F.sum("pickup").alias("pickups"), F.sum("dropoff").alias("dropoffs"))
    day = Window.partitionBy("location_id", F.to_date("hour")).orderBy("hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    names = (zones.groupBy(F.col("LocationID").cast("bigint").alias("location_id"))
             .agg(F.min("Zone").alias("zone"), F.min("Borough").alias("borough")))
    return (hours.withColumn("balance_since_midnight", F.sum(F.col("dropoffs") - F.col("pickups")).over(day))
            .join(names, "location_id", "left")
            .select("location_id", "hour", "zone", "borough", "pickups", "dropoffs", "balance_since_midnight"))


def trips_zone_demand(spark: SparkSession, folder: str) -> DataFrame:
    return zone_demand(T.clean_trips_rows(T.raw_feeds(spark, folder)), read_table(spark, folder, "taxi_zones"))


def _merged(spans: DataFrame, gap: Column, *keys: str) -> DataFrame:
    """Join the time spans (``first, last, trips``) of each key that follow each other within ``gap``."""
    order = Window.partitionBy(*keys).orderBy("first")
    new = F.coalesce(F.col("first") - F.lag("last").over(order) > gap, F.lit(True))
    return (spans.withColumn("new", new.cast("int")).withColumn("run", F.sum("new").over(order))
            .groupBy(*keys, "run").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("trips").alias("trips")))


def row_digest(rows: DataFrame) -> list[Column]:
    """128 bits over all values of a row, as two columns: equal rows have equal digests, and others practically never do.

    The hashes pass over NULLs, so which values are NULL is hashed too.
    """
    values = [*rows.columns, *(F.isnull(f.name) for f in rows.schema if f.nullable)]
    return [F.xxhash64(F.lit(seed), *values).alias(f"digest_{seed}") for seed in (1, 2)]


def shared_rides(trips: DataFrame, minutes: int = 10, most_passengers: int = 3) -> DataFrame:
    """Per pickup and dropoff location, the most pairs of trips that could have shared a taxi.

    Two trips can share if their pickups lie at most ``minutes`` apart; each shares with one other at most. Rows equal in
    every column count once. In a run of pickups that follow each other within that time, neighbours pair up, so a run of n
    trips gives n / 2 pairs, rounded down. Pickups of one moment are counted first and joined to runs within each hour; runs are
    then joined across hours. So a route that holds much of all trips is still spread over many tasks, and what it brings to
    one task depends on the hours covered, not on its trips.
    """
    gap = F.expr(f"make_dt_interval(0, 0, {int(minutes)})")
    route = ["PULocationID", "DOLocationID"]
    # A route's trips of an hour meet once: for comparing rows, counting moments and joining runs. Digests stand in for the
    # columns that are only compared, as these are most of what would be shuffled. The number of tasks is
    # fixed, as rows compress so well that tasks merged by the bytes they read would hold far too many.
    tasks = int(trips.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    zones = ["pickup_zone", "dropoff_zone"]
    met = (trips.filter(F.col("passenger_count") <= most_passengers)
           .select(*route, *zones, "pickup_datetime", full_hour("pickup_datetime").alias("hour"), *row_digest(trips))
           .repartition(tasks, *route, "hour").distinct())
    moments = (met.groupBy(*route, "hour", F.col("pickup_datetime").alias("first"))
               .agg(F.count("*").alias("trips"), F.min("pickup_zone").alias("pickup_zone"), F.min("dropoff_zone").alias("dropoff_zone")))
    spans = moments.withColumn("last", F.col("first"))
    runs = _merged(_merged(spans, gap, *route, *zones, "hour").repartition(tasks, *route), gap, *route, *zones)
    pairs = runs.groupBy(*route, *zones).agg(F.sum("trips").alias("trips"), F.sum(F.floor(F.col("trips") / 2)).alias("shared_pairs"))
    return pairs.select(*route, *zones, "trips", "shared_pairs", F.round(F.col("shared_pairs") * 200 / F.col("trips"), 2).alias("shared_percentage"))


def demand_forecast(trips: DataFrame, zones: DataFrame, start: str = T.SPAN_START, cutoff: str = T.TEST_CUTOFF, end: str = T.SPAN_END,
                    half_life_days: float = 182, level_trips: float = 500, pattern_trips: float = 2000) -> DataFrame:
    """Pickups of every zone in each hour from ``cutoff`` to ``end``, and their forecast from the trips before ``cutoff``.

    A forecast is the zone's present level times the weight of the weekday and hour in its week. The level is the city's rate
    of trips, in which a trip counts half as much for every ``half_life_days`` of age, times the zone's share of them. Zones with
    few trips lean on what is known better: the share as if ``level_trips`` more had come at the zone's share of all years, the week as
    if ``pattern_trips`` more had followed the city's. Trips are counted per zone, day and hour first; all that follows is small.
    """
    cut = F.lit(cutoff).cast("timestamp_ntz")
    known = zones.select(F.col("LocationID").cast("bigint").alias("location_id")).distinct()
    hours = (trips.groupBy(F.col("PULocationID").alias("location_id"), full_hour("pickup_datetime").alias("hour")).agg(F.count("*").alias("pickups"))
             .join(known, "location_id", "left_semi"))

    age = F.datediff(cut, "hour") / F.lit(half_life_days)
    week = [F.dayofweek("hour").alias("weekday"), F.hour("hour").alias("hour_of_day")]
    cells = (hours.filter(F.col("hour") < cut).groupBy("location_id", *week)
             .agg(F.sum("pickups").alias("n"), F.sum(F.col("pickups") * F.pow(F.lit(0.5), age)).alias("recent")))
    city_week = cells.groupBy("weekday", "hour_of_day").agg(F.sum("n").alias("city_n"))
    levels = cells.groupBy("location_id").agg(F.sum("n").alias("zone_n"), F.sum("recent").alias("zone_recent"))
    city = levels.agg(F.sum("zone_n").alias("all_n"), F.sum("zone_recent").alias("all_recent"))

    slots = (known.withColumn("hour", F.explode(F.sequence(cut, F.lit(end).cast("timestamp_ntz"), F.expr("interval 1 hour"))))
             .select("location_id", "hour", *week))
    # The hours before the cutoff, weighted like their trips.
    days = F.datediff(cut, F.lit(start).cast("timestamp_ntz"))
    weighted_hours = (1 - F.pow(F.lit(0.5), days / F.lit(half_life_days))) * (24 * half_life_days / math.log(2))
    share = (F.col("zone_recent") + level_trips * F.col("zone_n") / F.col("all_n")) / (F.col("all_recent") + level_trips)
    pattern = (F.coalesce("n", F.lit(0)) + pattern_trips * F.coalesce("city_n", F.lit(0)) / F.col("all_n")) / (F.col("zone_n") + pattern_trips)
    forecast = F.col("all_recent") / weighted_hours * share * pattern * 168
    return (slots.join(cells.drop("recent"), ["location_id", "weekday", "hour_of_day"], "left")
            .join(city_week, ["weekday", "hour_of_day"], "left").join(levels, "location_id", "left").crossJoin(F.broadcast(city))
            .join(hours, ["location_id", "hour"], "left")
            .select("location_id", "hour", F.coalesce("pickups", F.lit(0)).cast("bigint").alias("actual_pickups"),
                    F.coalesce(forecast, F.lit(0.0)).alias("forecast_pickups")))


def trips_shared_rides(spark: SparkSession, folder: str) -> DataFrame:
    return shared_rides(T.cleaned_trips(spark, folder))


def trips_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return demand_forecast(T.clean_trips_rows(T.raw_feeds(spark, folder)), read_table(spark, folder, "taxi_zones"))
