"""Named tables and the full trips run, the baseline tested month by month, zone demand and resumed training."""

from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest
from conftest import data_dir
from pyspark.sql import functions as F
from quarry.plans import trips as T
from quarry.plans import trips_demand, trips_tables
from quarry.sources.named_tables import NamedTables, run_stages
from quarry.sources.tables import read_table


@pytest.fixture(scope="module")
def trips(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("trips") / "cleaned")
    T.cleaned_trips(spark, data_dir("sf0.001")).write.parquet(path)
    return spark.read.parquet(path)


def test_full_run_resumes_where_it_stopped_and_later_replaces_all(spark, tmp_path, monkeypatch):
    folder, root = data_dir("sf0.001"), str(tmp_path / "tables")
    stopped = dict(T.REPORTS, trips_tip_rate=lambda trips: 1 / 0)
    with monkeypatch.context() as m:
        m.setattr(T, "REPORTS", stopped)
        with pytest.raises(ZeroDivisionError):
            trips_tables.full_run(spark, folder, NamedTables(spark, root))
    before = {r.table_name: r.path for r in NamedTables(spark, root).versions().collect()}
    assert list(before) == sorted(before, key=list(before).index) and len(before) == 6
    rows = {r.table_name: r.rows for r in trips_tables.full_run(spark, folder, NamedTables(spark, root)).collect()}
    after = NamedTables(spark, root).versions().collect()
    assert len(after) == 10 and {r.table_name: r.path for r in after}.items() >= before.items()
    cleaned = T.cleaned_trips(spark, folder)
    assert rows["cleaned_taxi_data"] == cleaned.count()
    assert rows["taxi_with_baseline"] == T.known_boroughs(cleaned).count()
    assert rows["trips_monthly_summary"] == T.monthly_summary(cleaned).count() and len(rows) == 10
    # Another run over the same input replaces every table.
    again = trips_tables.full_run(spark.newSession(), folder, NamedTables(spark, root)).collect()
    assert {r.table_name: r.rows for r in again} == rows
    assert NamedTables(spark, root).versions().count() == 20


def test_cleaned_trips_are_saved_without_sorting_them(spark, monkeypatch):
    plans = []

    def keep(df, name, path=None):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        df.write.format("noop").mode("overwrite").save()
        return df

    monkeypatch.setattr(T, "save_table", keep)
    T.clean_load(spark, data_dir("sf0.001"))
    assert len(plans) == 1 and "Sort [pickup_datetime" not in plans[0]


def test_baseline_means_reach_every_trip_without_a_shuffle_of_trips(spark, trips):
    got = trips_tables.with_baseline(trips)
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert "strategy=broadcast" in plan
    keys = T.BASELINE_KEYS
    known = T.with_calendar(T.known_boroughs(trips))
    want = known.join(T.fare_baseline(trips).drop("trips"), keys).select(*trips.columns, "avg_amount_per_trip")
    assert want.count() == got.count() > 0
    assert want.exceptAll(got).count() == 0


def test_named_tables_replace_whole_tables_and_spare_those_of_others(spark, tmp_path):
    tables = NamedTables(spark, str(tmp_path / "named"))
    tables.save(spark.range(5), "numbers_by_name")
    tables.save(spark.range(3), "numbers_by_name")
    assert spark.newSession().table("default.numbers_by_name").count() == 3
    tables.save(spark.range(3).withColumn("more", F.lit("x")), "numbers_by_name")
    assert spark.table("default.numbers_by_name").columns == ["id", "more"]
    # A catalog that has forgotten its tables gets them back.
    spark.sql("DROP TABLE default.numbers_by_name")
    NamedTables(spark, str(tmp_path / "named")).attach()
    assert spark.table("default.numbers_by_name").count() == 3
    with pytest.raises(ValueError, match="was not saved here"):
        NamedTables(spark, str(tmp_path / "elsewhere")).save(spark.range(1), "numbers_by_name")


def test_stages_of_another_source_are_not_resumed(spark, tmp_path):
    tables, made = NamedTables(spark, str(tmp_path / "staged")), []

    def stages(fail: bool) -> dict:
        def second():
            if fail:
                raise InterruptedError
            return spark.range(2)
        return {"stage_one": lambda: made.append(1) or spark.range(1), "stage_two": second}

    with pytest.raises(InterruptedError):
        run_stages(tables, "job", "a", stages(True))
    run_stages(tables, "job", "b", stages(False))
    assert len(made) == 2


def test_backtest_knows_only_earlier_months(trips):
    rows = T.with_calendar(T.known_boroughs(trips)).orderBy("year_month").select(*T.BASELINE_KEYS, "total_amount").collect()
    seen, expected = defaultdict(list), {}
    for month in sorted({r.year_month for r in rows}):
        own = [((r.taxi_type, r.pickup_borough, r.dropoff_borough, r.day_of_week, r.hour_of_day), r.total_amount)
               for r in rows if r.year_month == month]
        errors = [(np.mean(seen[g]) - y) ** 2 for g, y in own if seen[g]]
        expected[month] = (len(own), len(errors), np.sqrt(np.mean(errors)) if errors else None)
        for g, y in own:
            seen[g].append(y)
    got = {r.year_month: (r.trips, r.scored_trips, r.rmse) for r in T.baseline_backtest(trips).collect()}
    assert got.keys() == expected.keys()
    for month, (n, scored, error) in expected.items():
        assert got[month][:2] == (n, scored)
        assert got[month][2] == (None if error is None else pytest.approx(error, abs=0.01))
    cut = T.baseline_backtest(trips.filter("pickup_datetime < '2019-01-01'")).collect()
    assert all(got[r.year_month] == pytest.approx((r.trips, r.scored_trips, r.rmse)) for r in cut if r.rmse is not None)


def test_zone_demand_counts_every_trip_at_both_ends(spark, trips):
    got = trips_demand.zone_demand(trips, read_table(spark, data_dir("sf0.001"), "taxi_zones")).collect()
    expected = defaultdict(lambda: [0, 0])
    for r in trips.select("PULocationID", "DOLocationID", "pickup_datetime", "dropoff_datetime").collect():
        expected[r[0], r[2].replace(minute=0, second=0, microsecond=0)][0] += 1
        expected[r[1], r[3].replace(minute=0, second=0, microsecond=0)][1] += 1
    assert {(r.location_id, r.hour): [r.pickups, r.dropoffs] for r in got} == expected
    assert len(got) == len(expected)
    for r in got:
        assert r.balance_since_midnight == sum(d - p for (i, h), (p, d) in expected.items()
                                               if i == r.location_id and h.date() == r.hour.date() and h <= r.hour)
    assert {r.zone for r in got if r.location_id == 300} <= {None}


def test_shared_rides_pair_neighbours_across_hours_and_days(spark):
    start = datetime(2024, 1, 31, 23, 50)

    def pairs(*minutes: float) -> tuple[int, int]:
        rows = [(1, 2, "a", None, 1, start + timedelta(minutes=m), float(i)) for i, m in enumerate(minutes)]
        trips = spark.createDataFrame(rows, "PULocationID long, DOLocationID long, pickup_zone string, dropoff_zone string, "
                                            "passenger_count long, pickup_datetime timestamp_ntz, total_amount double")
        # A repeated row is one trip, and a full taxi takes nobody else in.
        full = trips.withColumn("passenger_count", F.lit(4).cast("long"))
        row, = trips_demand.shared_rides(trips.unionByName(trips).unionByName(full)).collect()
        assert row.shared_percentage == pytest.approx(200 * row.shared_pairs / row.trips, abs=0.005)
        return row.trips, row.shared_pairs

    assert pairs(0, 8, 16) == (3, 1)
    assert pairs(0, 8, 16, 24) == (4, 2)
    assert pairs(0, 10) == (2, 1) and pairs(0, 10 + 1 / 60) == (2, 0)
    assert pairs(5, 5, 5, 30, 75, 84) == (6, 2)


def test_shared_rides_shuffle_trips_once_before_comparing_them(trips):
    plan = trips_demand.shared_rides(trips)._jdf.queryExecution().executedPlan().toString()
    # One shuffle brings an hour's trips together, one the runs of a route; no task compares rows before the first.
    assert plan.count("Exchange hashpartitioning") == plan.count("REPARTITION_BY_NUM") == 2
    assert "Aggregate" not in plan[plan.rindex("Exchange hashpartitioning"):]


def test_shared_rides_shuffle_only_what_pairing_needs(trips):
    plan = trips_demand.shared_rides(trips)._jdf.queryExecution().optimizedPlan().toString()
    shuffled = plan[plan.rindex("RepartitionByExpression"):].split("\n")[1].partition("xxhash64")[0]
    assert "pickup_datetime" in shuffled and "total_amount" not in shuffled and "speed_mph" not in shuffled


def test_shared_rides_tell_rows_apart_as_distinct_does(spark):
    start = datetime(2024, 5, 1, 12)
    rows = [(None, 1.0), (1.0, None), (None, None), (None, None), (0.0, 2.0), (-0.0, 2.0), (float("nan"), 2.0), (float("nan"), 2.0), (2.0, 0.0)]
    trips = spark.createDataFrame([(None, 2, None, "b", 1, start, *r) for r in rows],
                                  "PULocationID long, DOLocationID long, pickup_zone string, dropoff_zone string, passenger_count long, "
                                  "pickup_datetime timestamp_ntz, extra double, tolls_amount double")
    row, = trips_demand.shared_rides(trips).collect()
    assert row.trips == trips.distinct().count() == 6 and row.shared_pairs == 3
    assert trips_demand.shared_rides(trips.limit(0)).count() == 0


def test_demand_forecast_beats_zone_means_and_sees_no_later_trip(spark):
    folder = data_dir("sf0.01")
    trips = T.clean_trips_rows(T.raw_feeds(spark, folder)).select("PULocationID", "pickup_datetime").cache()
    zones = read_table(spark, folder, "taxi_zones")
    got = trips_demand.demand_forecast(trips, zones).toPandas()
    ids = {r[0] for r in zones.select("LocationID").collect()}
    assert len(got) == len(ids) * 92 * 24 == len(got.drop_duplicates(["location_id", "hour"]))
    assert (got.forecast_pickups >= 0).all()
    cutoff = F.lit(T.TEST_CUTOFF).cast("timestamp_ntz")
    before, after = trips.filter(F.col("pickup_datetime") < cutoff), trips.filter(F.col("pickup_datetime") >= cutoff)
    assert got.actual_pickups.sum() == after.filter(F.col("PULocationID").isin(*ids)).count()
    hours = (datetime(2024, 10, 1) - datetime(2014, 1, 1)).days * 24
    means = {r[0]: r[1] / hours for r in before.groupBy("PULocationID").count().collect()}
    plain = got.location_id.map(means).fillna(0)
    assert ((got.forecast_pickups - got.actual_pickups) ** 2).sum() < ((plain - got.actual_pickups) ** 2).sum()
    alone = trips_demand.demand_forecast(before, zones).toPandas()
    both = got.merge(alone, on=["location_id", "hour"])
    assert np.allclose(both.forecast_pickups_x, both.forecast_pickups_y, rtol=1e-9) and not alone.actual_pickups.any()
    none = trips_demand.demand_forecast(trips.limit(0), zones)
    assert none.agg(F.count("forecast_pickups"), F.sum("forecast_pickups")).first() == (len(got), 0)


def test_time_span_reaches_the_scan(spark):
    import io
    from contextlib import redirect_stdout

    out = io.StringIO()
    with redirect_stdout(out):
        T.fleet_stats(T.cleaned_trips(spark, data_dir("sf0.001"))).explain("formatted")
    assert "GreaterThanOrEqual(tpep_pickup_datetime,2014-01-01T00:00)" in out.getvalue()
