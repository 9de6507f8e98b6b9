"""Trip cleaning and reports, checked against independent DuckDB statements and hand-built rows."""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import assert_same_rows, data_dir
from quarry.plans import trips as T
from quarry.plans import trips_demand
from quarry.plans import trips_sql as Q

TABLES = ["yellow_trips", "green_trips", "taxi_zones"]

REPORTS = [
    (T.trips_monthly_summary, Q.MONTHLY_SUMMARY_SQL),
    (T.trips_route_time_summary, Q.ROUTE_TIME_SUMMARY_SQL),
    (T.trips_top_route_share, Q.TOP_ROUTE_SHARE_SQL),
    (T.trips_tip_rate, Q.TIP_RATE_SQL),
    (T.trips_large_tip_rate, Q.LARGE_TIP_RATE_SQL),
    (T.trips_duration_efficiency, Q.DURATION_EFFICIENCY_SQL),
    (T.trips_hourly_income, Q.HOURLY_INCOME_SQL),
    (T.trips_fare_baseline, Q.FARE_BASELINE_SQL),
    (T.trips_baseline_rmse, Q.BASELINE_RMSE_SQL),
    (T.trips_rule_rejections, Q.RULE_REJECTIONS_SQL),
    (trips_demand.trips_shared_rides, Q.SHARED_RIDES_SQL),
]


@pytest.mark.parametrize("query,sql", REPORTS, ids=[q.__name__ for q, _ in REPORTS])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_report_matches_sql(spark, query, sql, scale):
    folder = data_dir(scale)
    assert_same_rows(query(spark, folder), sql, folder, TABLES)


def test_cleaned_rows_match_sql(spark):
    folder = data_dir("sf0.01")
    df = T.cleaned_trips(spark, folder)
    assert df.columns == T.CLEANED_COLUMNS
    assert_same_rows(df.drop("pickup_datetime", "dropoff_datetime"),
                     f"SELECT * EXCLUDE (pickup_datetime, dropoff_datetime) FROM ({Q.CLEANED_TRIPS_SQL})",
                     folder, TABLES, abs_tol=1e-9)


def test_clean_load_saves_and_counts(spark):
    folder = data_dir("sf0.001")
    saved, counts = T.clean_load(spark, folder)
    assert saved.count() == sum(c["after"] for c in counts.values())
    rej = {(r.taxi_type, r.rule_order): r for r in T.trips_rule_rejections(spark, folder).collect()}
    for fleet, c in counts.items():
        assert rej[(fleet, 1)].rows_in == c["before"]
        last = rej[(fleet, 7)]
        assert last.rows_in - last.rows_rejected == c["after"]
        for k in range(1, 7):
            assert rej[(fleet, k + 1)].rows_in == rej[(fleet, k)].rows_in - rej[(fleet, k)].rows_rejected


def _trip(spark, rows):
    schema = ("VendorID bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
              "passenger_count bigint, trip_distance double, fare_amount double, tip_amount double")
    df = spark.createDataFrame(rows, schema)
    from pyspark.sql import functions as F
    for c in ["extra", "mta_tax", "tolls_amount", "improvement_surcharge", "total_amount"]:
        df = df.withColumn(c, F.lit(1.0) if c == "total_amount" else F.lit(0.0))
    for c in ["RatecodeID", "PULocationID", "DOLocationID", "payment_type"]:
        df = df.withColumn(c, F.lit(1).cast("bigint"))
    return T.standardize_feed(df.withColumn("store_and_fwd_flag", F.lit("N")), "yellow",
                              "tpep_pickup_datetime", "tpep_dropoff_datetime")


def test_duration_fare_and_passenger_bounds(spark):
    t0 = dt.datetime(2020, 3, 1, 12, 0, 0)
    rows = [(1, t0, t0 + dt.timedelta(seconds=s), 1, 1.0, 10.0, 0.0) for s in (-1, 0, 60, 61, 18000, 18001)]
    rows += [(2, t0, t0 + dt.timedelta(seconds=600), 1, 1.0, f, 0.0) for f in (3.0, 3.01, 1000.0)]
    rows += [(3, t0, t0 + dt.timedelta(seconds=600), p, 1.0, 10.0, 0.0) for p in (None, 1, 6, 7)]
    kept = T.clean_trips_rows(_trip(spark, rows)).collect()
    secs = sorted(round(r.trip_duration_hours * 3600) for r in kept if r.VendorID == 1)
    assert secs == [61, 18000]
    assert [r.fare_amount for r in kept if r.VendorID == 2] == [3.01]
    assert sorted(r.passenger_count for r in kept if r.VendorID == 3) == [1, 6]


def test_busiest_cell_is_one_weekday_hour(spark):
    # Mondays carry most trips overall, but the largest single cell is Friday 19:00.
    monday = [dt.datetime(2021, 3, 1, h, 5) for h in range(8, 12)]
    friday = [dt.datetime(2021, 3, 5, 19, m) for m in (1, 2)]
    rows = [(p, 1, 10.0) for p in monday + friday]
    df = spark.createDataFrame(rows, "pickup_datetime timestamp_ntz, passenger_count bigint, total_amount double")
    out = T.monthly_summary(df).collect()[0]
    assert (out.busiest_day, out.busiest_hour, out.total_trips) == ("Friday", 19, 6)


def test_rank_ties_keep_extra_rows(spark):
    rows = [(f"b{i}", "x", dt.datetime(2024, 5, 1), float(100 - i)) for i in range(9)]
    rows += [("t1", "x", dt.datetime(2024, 5, 1), 50.0), ("t2", "x", dt.datetime(2024, 5, 1), 50.0)]
    df = spark.createDataFrame(rows, "pickup_borough string, dropoff_borough string, pickup_datetime timestamp_ntz, "
                                     "total_amount double")
    assert T.top_route_share(df).count() == 11


def test_duration_bands_at_edges(spark):
    from pyspark.sql import functions as F
    df = spark.createDataFrame([(5.0,), (10.0,), (60.0,), (60.5,)], "m double")
    got = [r[0] for r in df.select(T.duration_band(F.col("m"), "60+ min")).collect()]
    assert got == ["5-10 mins", "5-10 mins", "30-60 mins", "60+ min"]


def test_column_profile_median_within_one_percent(spark):
    folder = data_dir("sf0.01")
    trips = T.cleaned_trips(spark, folder)
    prof = {r.column_name: r for r in T.column_profile(trips).collect()}
    vals = sorted(r[0] for r in trips.select("fare_amount").collect())
    n = len(vals)
    med = prof["fare_amount"].median_value
    lo = sum(1 for v in vals if v < med)
    hi = sum(1 for v in vals if v <= med)
    assert lo <= n * 0.5 + 0.01 * n and hi >= n * 0.5 - 0.01 * n
    assert prof["fare_amount"].rows == n


def test_report_export_round_trip(spark, tmp_path):
    trips = T.cleaned_trips(spark, data_dir("sf0.001"))
    out = {r.report: r.rows for r in T.export_reports(trips, str(tmp_path / "reports")).collect()}
    assert set(out) == set(T.REPORTS)
    for name, report in T.REPORTS.items():
        expected = report(trips)
        back = spark.read.option("header", True).csv(str(tmp_path / "reports" / name))
        assert back.columns == expected.columns
        assert out[name] == expected.count() == back.count()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_saved_stream_and_export_match_sql(spark, scale):
    from quarry.streaming import jobs as S
    folder = data_dir(scale)
    assert_same_rows(T.trips_clean_load(spark, folder), Q.CLEAN_LOAD_SQL, folder, TABLES, abs_tol=1e-9)
    assert_same_rows(S.trips_stream_monthly(spark, folder), Q.STREAM_MONTHLY_SQL, folder, TABLES)
    assert_same_rows(T.trips_report_export(spark, folder), Q.REPORT_EXPORT_SQL, folder, TABLES)
