"""Plan checks: no Python UDFs, no Cartesian products, filters reach the Parquet scans and only the
needed columns are read."""

from __future__ import annotations

import pytest

from conftest import data_dir
from quarry.plans import rentals as R
from quarry.plans import trips as T
from quarry.plans import videos as V

QUERIES = [T.trips_monthly_summary, T.trips_top_route_share, T.trips_baseline_rmse, T.trips_rule_rejections,
           V.videos_dominant_category, V.videos_duplicates, V.videos_top_viewed,
           R.rentals_silver_host, R.rentals_snapshot_host]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_python_udf_or_cartesian_product(spark, query):
    plan = _plan(query(spark, data_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_year_filter_and_columns_reach_the_scan(spark):
    # Plans shorten their lists of filters and columns unless told otherwise.
    spark.conf.set("spark.sql.maxMetadataStringLength", 10000)
    try:
        plan = _plan(T.trips_top_route_share(spark, data_dir("sf0.001")))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "GreaterThanOrEqual(tpep_pickup_datetime,2024-01-01T00:00)" in plan
    assert "congestion_surcharge" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_facts_are_not_broadcast_to_their_scrapes(spark):
    plan = _plan(R.rentals_best_listing_type(spark, data_dir("sf0.001")))
    assert "SortMergeJoin [id#" in plan
