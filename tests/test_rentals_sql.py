"""Rental bronze and silver layers and census medians against independent DuckDB statements."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, data_dir
from quarry.plans import rentals as R
from quarry.plans import rentals_sql as Q

TABLES = ["listing_scrapes", "lga_codes", "lga_suburbs", "census_g02"]

CASES = [
    (R.rentals_bronze_listings, Q.BRONZE_LISTINGS_SQL),
    (R.rentals_silver_listings, Q.SILVER_LISTINGS_SQL),
    (R.rentals_silver_listing_dim, Q.SILVER_LISTING_DIM_SQL),
    (R.rentals_silver_host, Q.SILVER_HOST_SQL),
    (R.rentals_silver_listing_area, Q.SILVER_LISTING_AREA_SQL),
    (R.rentals_silver_host_area, Q.SILVER_HOST_AREA_SQL),
    (R.rentals_census_medians, Q.CENSUS_MEDIANS_SQL),
    (R.rentals_snapshot_listing_area, Q.SNAPSHOT_LISTING_AREA_SQL),
    (R.rentals_snapshot_host_area, Q.SNAPSHOT_HOST_AREA_SQL),
    (R.rentals_dim_listing_area, Q.DIM_LISTING_AREA_SQL),
    (R.rentals_dim_host_area, Q.DIM_HOST_AREA_SQL),
    (R.rentals_snapshot_host, Q.SNAPSHOT_HOST_SQL),
    (R.rentals_dim_host, Q.DIM_HOST_SQL),
    (R.rentals_snapshot_listing, Q.SNAPSHOT_LISTING_SQL),
    (R.rentals_dim_listing, Q.DIM_LISTING_SQL),
    (R.rentals_fact_listing, Q.FACT_LISTING_SQL),
    (R.rentals_fact_reviews, Q.FACT_REVIEWS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_layer_matches_sql(spark, query, sql, scale):
    folder = data_dir(scale)
    assert_same_rows(query(spark, folder), sql, folder, TABLES, abs_tol=1e-9)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_listing_area_mart_matches_sql(spark, scale):
    folder = data_dir(scale)
    assert_same_rows(R.rentals_mart_listing_area(spark, folder), Q.MART_LISTING_AREA_SQL, folder, TABLES)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_host_area_mart_matches_sql(spark, scale):
    folder = data_dir(scale)
    assert_same_rows(R.rentals_mart_host_area(spark, folder), Q.MART_HOST_AREA_SQL, folder, TABLES)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_property_type_mart_matches_sql(spark, scale):
    folder = data_dir(scale)
    assert_same_rows(R.rentals_mart_property_type(spark, folder), Q.MART_PROPERTY_TYPE_SQL, folder, TABLES)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_area_questions_match_sql(spark, scale):
    folder = data_dir(scale)
    tables = TABLES + ["census_g01"]
    assert_same_rows(R.rentals_age_vs_revenue(spark, folder), Q.AGE_VS_REVENUE_SQL, folder, tables)
    assert_same_rows(R.rentals_top_bottom_demographics(spark, folder), Q.TOP_BOTTOM_DEMOGRAPHICS_SQL, folder, tables)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_best_listing_type_matches_sql(spark, scale):
    folder = data_dir(scale)
    assert_same_rows(R.rentals_best_listing_type(spark, folder), Q.BEST_LISTING_TYPE_SQL, folder, TABLES)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_host_concentration_matches_sql(spark, scale):
    folder = data_dir(scale)
    assert_same_rows(R.rentals_host_concentration(spark, folder), Q.HOST_CONCENTRATION_SQL, folder, TABLES)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_mortgage_coverage_matches_sql(spark, scale):
    folder = data_dir(scale)
    assert_same_rows(R.rentals_mortgage_coverage(spark, folder), Q.MORTGAGE_COVERAGE_SQL, folder,
                     TABLES + ["census_g01"])
