"""Rental layers: history laws, agreement of the one-pass history with per-load merges, unknown
members, fact row counts and the hand-computed edge cases of the marts and questions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from quarry.operators.history import scd2_merge
from quarry.plans import rentals as R


@pytest.fixture(scope="module")
def inputs(spark):
    return R.read_inputs(spark, data_dir("sf0.01"))


def _no_overlap(hist, key):
    rows = hist.select(key, "valid_from", "valid_to").collect()
    by = {}
    for r in rows:
        by.setdefault(r[0], []).append((r[1], r[2]))
    for versions in by.values():
        versions.sort()
        assert sum(1 for _, to in versions if to is None) <= 1
        for (f1, t1), (f2, _) in zip(versions, versions[1:]):
            assert t1 is not None and t1 <= f2


def test_history_laws(inputs):
    _no_overlap(R.history_host(inputs.raw, inputs.runs), "host_id")
    _no_overlap(R.history_listing(inputs.raw, inputs.runs), "id")
    _no_overlap(R.history_listing_area(inputs.raw, inputs.runs, inputs.lgas), "listing_neighbourhood")
    _no_overlap(R.history_host_area(inputs.raw, inputs.runs, inputs.suburbs, inputs.lgas), "host_neighbourhood")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_one_pass_history_equals_per_load_merges(spark, scale):
    inp = R.read_inputs(spark, data_dir(scale))
    hist = None
    for load in inp.loads:
        files = [ld.source_file for ld in inp.loads if ld.run <= load.run]
        bronze = R.bronze_listings(inp.raw.filter(F.col("source_file").isin(files)))
        src = R.silver_host(bronze, load.as_of)
        hist = scd2_merge(hist, src, "host_id", "scraped_date", as_of=load.as_of, hard_deletes=True).checkpoint()
    one_pass = R.history_host(inp.raw, inp.runs)
    stepwise = hist.select(*R.HOST_HISTORY_COLUMNS)
    assert one_pass.exceptAll(stepwise).count() == 0
    assert stepwise.exceptAll(one_pass).count() == 0


def test_merge_only_newer_adds_a_version(spark):
    schema = "k string, t timestamp_ntz, a string"
    t = dt.datetime(2020, 5, 1)
    h = scd2_merge(None, spark.createDataFrame([("x", t, "1")], schema), "k", "t")
    for ts in (t - dt.timedelta(days=1), t):
        h = scd2_merge(h, spark.createDataFrame([("x", ts, "2")], schema), "k", "t")
    assert h.count() == 1
    h = scd2_merge(h, spark.createDataFrame([("x", t + dt.timedelta(days=1), "2")], schema), "k", "t")
    assert sorted((r.a, r.valid_to is None) for r in h.collect()) == [("1", False), ("2", True)]


def test_hard_delete_closes_and_reopens(spark):
    schema = "k string, t timestamp_ntz"
    t = dt.datetime(2020, 5, 1)
    h = scd2_merge(None, spark.createDataFrame([("x", t)], schema), "k", "t")
    h = scd2_merge(h, spark.createDataFrame([], schema), "k", "t", as_of="2020-06-01 00:00:00", hard_deletes=True)
    assert [r.valid_to for r in h.collect()] == [dt.datetime(2020, 6, 1)]
    h = scd2_merge(h, spark.createDataFrame([("x", dt.datetime(2020, 6, 5))], schema), "k", "t",
                   as_of="2020-07-01 00:00:00", hard_deletes=True)
    assert sorted(r.valid_from for r in h.collect()) == [t, dt.datetime(2020, 6, 5)]


def test_dimensions_have_one_unknown_member_and_backdating(inputs):
    dim = R.dim_host(R.history_host(inputs.raw, inputs.runs))
    unknown = dim.filter(F.col("host_id") == 0).collect()
    assert len(unknown) == 1 and unknown[0].is_superhost and unknown[0].valid_to is None
    assert dim.agg(F.min("valid_from")).first()[0] == dt.datetime(1900, 1, 1)


def test_facts_keep_row_count_and_resolve(spark, inputs):
    star = R.build_star(inputs, checkpoint=False)
    silver = R.silver_listings(R.bronze_listings(inputs.raw))
    assert star.facts.count() == silver.count()
    known_hosts = {r[0] for r in star.host.select("host_id").distinct().collect()}
    assert all(r[0] in known_hosts for r in star.facts.select("host_id").distinct().collect())


def test_surrogate_key_separates_null_from_text(spark):
    df = spark.createDataFrame([(None, "1", "d"), ("NaN", "1", "d"), ("", "1", "d"), (None, "1", "d")],
                               "LISTING_ID string, HOST_ID string, SCRAPED_DATE string")
    ids = [r[0] for r in df.select(R.surrogate_key("LISTING_ID", "HOST_ID", "SCRAPED_DATE")).collect()]
    assert ids[0] == ids[3] and len({ids[0], ids[1], ids[2]}) == 3


def test_mixed_dates(spark):
    df = spark.createDataFrame([("2020-05-11",), ("7/5/2020",), ("07/05/2020",), ("NaN",), (None,)], "d string")
    got = [r[0] for r in df.select(R.parse_mixed_date("d")).collect()]
    assert got == [dt.date(2020, 5, 11), dt.date(2020, 5, 7), dt.date(2020, 5, 7), None, None]


def test_period_change_uses_previous_present_month(spark):
    from quarry.operators.relational import period_change
    df = spark.createDataFrame([("a", dt.date(2020, 5, 1), 0), ("a", dt.date(2020, 6, 1), 4),
                                ("a", dt.date(2020, 8, 1), 6)], "k string, m date, x bigint")
    got = [r.c for r in period_change(df, ["k"], F.col("m"), "x", "c").orderBy("m").collect()]
    assert got == [None, None, 50.0]


def _tiny_star(spark):
    """A made-up star: host 1 has two listings of equal price and availability in one month."""
    ts = dt.datetime(2020, 5, 1)
    listing = spark.createDataFrame(
        [("a", 10, 1, 1, ts, "house", "entire", True, "area x", ts, None),
         ("b", 11, 1, 1, ts, "house", "entire", True, "area x", ts, None),
         ("c", 12, 2, 1, ts, "house", "entire", False, "area y", ts, None)],
        "id string, listing_id bigint, host_id bigint, scrape_id bigint, scraped_date timestamp_ntz, "
        "property_type string, room_type string, has_availability boolean, listing_neighbourhood string, "
        "valid_from timestamp_ntz, valid_to timestamp_ntz")
    host = spark.createDataFrame([(1, True), (2, False)], "host_id bigint, is_superhost boolean")
    area = spark.createDataFrame([("suburb", "lga one", "1", None), ("suburb", "lga one", "1", ts)],
                                 "host_neighbourhood string, lga_name string, lga_code string, valid_to timestamp_ntz")
    d = dt.date(2020, 5, 3)
    facts = spark.createDataFrame(
        [("a", 10, 1, "suburb", "area x", d, 2, 20, 100.0), ("b", 11, 1, "suburb", "area x", d, 2, 20, 100.0),
         ("c", 12, 2, "suburb", "area y", d, 2, 10, 50.0)],
        "id string, listing_id bigint, host_id bigint, host_neighbourhood string, listing_neighbourhood string, "
        "scraped_date date, accommodates int, availability_30 int, price double") \
        .withColumn("price", F.col("price").cast("decimal(10,2)"))
    return R.Star(host, listing, area, None, facts=facts)


def test_host_area_mart_counts_equal_listings_once(spark):
    out = R.mart_host_area(_tiny_star(spark)).collect()
    assert len(out) == 1
    r = out[0]
    assert r.distinct_hosts == 2 and float(r.total_estimated_revenue) == 1000.0 and r.estimated_revenue_per_host == 500.0


def test_census_names(spark):
    assert R.census_column_name("Age_20_24_yr_P") == "age_20_24_p"
    assert R.census_column_name("Tot_P_M") == "total_persons_m"
    assert R.census_column_name("Age_85ov_F") == "age_85_plus_f"


def _star_for_marts(spark):
    """A made-up star: listing 10 is active in its May scrape and inactive in June; listing 11 has
    three open-area versions' worth of history rows; hosts 1 and 2 each own two listings in one code."""
    may, june = dt.datetime(2020, 5, 1), dt.datetime(2020, 6, 1)
    listing = spark.createDataFrame(
        [("m10", 10, 1, 1, may, "house", "entire", True, "area x", may, june),
         ("j10", 10, 1, 2, june, "house", "entire", False, "area x", june, None),
         ("m11", 11, 1, 1, may, "flat", "private", True, "area x", may, None),
         ("m12", 12, 2, 1, may, "flat", "private", True, "area y", may, None),
         ("m13", 13, 2, 1, may, "flat", "private", True, "area y", may, None)],
        "id string, listing_id bigint, host_id bigint, scrape_id bigint, scraped_date timestamp_ntz, "
        "property_type string, room_type string, has_availability boolean, listing_neighbourhood string, "
        "valid_from timestamp_ntz, valid_to timestamp_ntz")
    host = spark.createDataFrame([(1, False), (2, True)], "host_id bigint, is_superhost boolean")
    listing_area = spark.createDataFrame(
        [("area x", "100", "lga a", may, june), ("area x", "100", "lga a", june, dt.datetime(2020, 7, 1)),
         ("area x", "100", "lga a", dt.datetime(2020, 7, 1), None), ("area y", "100", "lga a", may, None)],
        "listing_neighbourhood string, lga_code string, lga_name string, valid_from timestamp_ntz, "
        "valid_to timestamp_ntz")
    d5, d6 = dt.date(2020, 5, 3), dt.date(2020, 6, 3)
    facts = spark.createDataFrame(
        [("m10", 10, 1, "s", "area x", d5, 2, 20, 100.0), ("j10", 10, 1, "s", "area x", d6, 2, 20, 100.0),
         ("m11", 11, 1, "s", "area x", d5, 2, 10, 50.0), ("m12", 12, 2, "s", "area y", d5, 2, 0, 10.0),
         ("m13", 13, 2, "s", "area y", d5, 2, 0, 10.0)],
        "id string, listing_id bigint, host_id bigint, host_neighbourhood string, listing_neighbourhood string, "
        "scraped_date date, accommodates int, availability_30 int, price double") \
        .withColumn("price", F.col("price").cast("decimal(10,2)"))
    reviews = facts.select("id", "listing_id", F.lit(90).cast("decimal(5,2)").alias("review_scores_rating"))
    return R.Star(host, listing, None, listing_area, facts=facts, reviews=reviews)


def test_active_is_ever_in_area_mart_and_this_scrape_in_type_mart(spark):
    star = _star_for_marts(spark)
    area = {(r.listing_neighbourhood, r.month_year): r for r in R.mart_listing_area(star).collect()}
    assert area[("area x", "06-2020")].total_active_listings == 1
    types = {(r.property_type, r.month_year): r for r in R.mart_property_type(star).collect()}
    assert types[("house", "06-2020")].active_listing_rate == 0.0
    assert types[("house", "05-2020")].active_listing_rate == 100.0


def test_marts_count_hosts_without_repeating_their_rows(spark):
    star = _star_for_marts(spark)
    for mart in (R.mart_listing_area(star), R.mart_property_type(star)):
        assert "Expand" not in mart._jdf.queryExecution().executedPlan().toString()
    twice = R.Star(star.host, star.listing, star.host_area, star.listing_area, star.facts.unionAll(star.facts), star.reviews)
    columns = ["listing_neighbourhood", "month_year", "distinct_hosts", "superhost_rate"]
    once, again = (sorted(map(str, R.mart_listing_area(x).select(columns).collect())) for x in (star, twice))
    assert once and once == again


def test_area_versions_do_not_multiply_stays(spark):
    out = R.best_listing_type(_star_for_marts(spark), k=5).collect()
    stays = {r.listing_neighbourhood: r.total_stays for r in out}
    assert stays["area x"] == 20 and stays["area y"] == 60


def test_concentrated_hosts_counted_without_distributed(spark):
    r = R.host_concentration(_star_for_marts(spark)).collect()[0]
    assert (r.total_concentrated_hosts, r.total_distributed_hosts) == (2, 0)


def test_overseas_host_area_resolves_to_unknown(spark, inputs):
    star = R.build_star(inputs, checkpoint=False)
    silver = R.silver_listings(R.bronze_listings(inputs.raw))
    overseas = silver.filter(F.col("host_neighbourhood") == "overseas").select("id")
    resolved = star.facts.join(overseas, "id").select("host_neighbourhood").distinct().collect()
    assert [r[0] for r in resolved] in ([], ["unknown"])


def test_listing_area_mart_matches_a_pandas_computation(spark):
    import math

    import pandas as pd

    inp = R.read_inputs(spark, data_dir("sf0.001"))
    star = R.build_star(inp, checkpoint=False)
    facts, reviews = star.facts.toPandas(), star.reviews.toPandas()
    active = star.listing.select("listing_id", "has_availability").toPandas().groupby("listing_id")["has_availability"].any()
    superhost = star.host.select("host_id", "is_superhost").toPandas().groupby("host_id")["is_superhost"].any()
    rating = reviews.assign(r=reviews.review_scores_rating.astype(float)).groupby("listing_id")["r"].mean()
    f = facts.assign(active=facts.listing_id.map(active).fillna(False).astype(bool),
                     superhost=facts.host_id.map(superhost).fillna(False).astype(bool),
                     rating=facts.listing_id.map(rating), price=facts.price.astype(float),
                     month_year=pd.to_datetime(facts.scraped_date).dt.strftime("%m-%Y"),
                     stays=30 - facts.availability_30)
    f["rev"] = f.stays * f.price
    want = {}
    for (area, my), g in f.groupby(["listing_neighbourhood", "month_year"], dropna=False):
        a = g[g.active]
        hosts = g.host_id.nunique()
        want[(area, None if isinstance(my, float) else my)] = {
            "total_active_listings": len(a), "total_inactive_listings": len(g) - len(a),
            "min_price": a.price.min() if len(a) else None, "max_price": a.price.max() if len(a) else None,
            "median_price": a.price.median() if len(a) else None, "avg_price": a.price.mean() if len(a) else None,
            "distinct_hosts": hosts,
            "superhost_rate": 100.0 * g[g.superhost].host_id.nunique() / hosts if hosts else None,
            "avg_review_scores_rating": a.rating.mean() if len(a) else None,
            "total_stays": int(a.stays.sum()), "avg_estimated_revenue_per_active_listing": a.rev.mean() if len(a) else None,
            "active_listing_rate": 100.0 * len(a) / len(g)}
    got = {(r.listing_neighbourhood, r.month_year): r.asDict() for r in R.mart_listing_area(star).collect()}
    assert set(got) == set(want)
    for k, exp in want.items():
        for col, v in exp.items():
            g = got[k][col]
            if v is None or (isinstance(v, float) and math.isnan(v)):
                assert g is None, (k, col, g)
            else:
                assert math.isclose(float(g), float(v), abs_tol=0.0051), (k, col, g, v)


def _question_star(spark):
    """A made-up star for the area questions: host 1 has one listing scraped once in area x; host 2's
    listing has two dimension versions, so its pair is not single; area z maps to code 'unknown'."""
    ts = dt.datetime(2020, 5, 1)
    listing = spark.createDataFrame(
        [("a", 10, 1, "area x", ts), ("b", 11, 2, "area x", ts), ("c", 11, 2, "area x", ts), ("d", 12, 3, "area z", ts)],
        "id string, listing_id bigint, host_id bigint, listing_neighbourhood string, valid_from timestamp_ntz")
    facts = spark.createDataFrame([("a", 10, 1), ("b", 11, 2), ("d", 12, 3)], "id string, listing_id bigint, host_id bigint")
    area = spark.createDataFrame(
        [("area x", "100", "lga a", None), ("area y", "100", "lga a", None), ("area z", "unknown", None, None),
         ("area x", "100", "lga a", ts)],
        "listing_neighbourhood string, lga_code string, lga_name string, valid_to timestamp_ntz")
    medians = spark.createDataFrame([(100, 40, 100, 2000)],
                                    "lga_code int, median_age int, median_mortgage_repay int, median_household_income int")
    mart = spark.createDataFrame(
        [("area x", "05-2020", 1000.0), ("area x", "06-2020", 500.0), ("area y", "05-2020", None),
         ("area z", "05-2020", 90.0)],
        "listing_neighbourhood string, month_year string, avg_estimated_revenue_per_active_listing double")
    return mart, R.Star(None, listing, None, area, facts=facts, medians=medians)


def test_mortgage_coverage_counts_single_listing_hosts(spark):
    mart, star = _question_star(spark)
    out = [tuple(r) for r in R.mortgage_coverage(mart, star).collect()]
    assert out == [("lga a", 1, 1, 100.0)]


def test_age_vs_revenue_sums_area_means_per_code(spark):
    mart, star = _question_star(spark)
    out = [tuple(r) for r in R.age_vs_revenue(mart, star).collect()]
    assert out == [("100", 750.0, 40)]


def test_top_bottom_lists_repeat_groups_and_drop_missing_census(spark):
    mart, star = _question_star(spark)
    from decimal import Decimal
    star.medians = spark.createDataFrame([(100, 40, 100, 2000, Decimal("1.1"), Decimal("2.5"))],
                                         "lga_code int, median_age int, median_mortgage_repay int, "
                                         "median_household_income int, average_persons_per_bedroom decimal(3,1), "
                                         "average_household_size decimal(3,1)")
    star.population = spark.createDataFrame([(100, 1, 2, 3, 4)], "lga_code int, age_20_24_p int, age_25_34_p int, "
                                                                  "age_35_44_p int, age_45_54_p int")
    out = [(r.listing_neighbourhood, r.avg_revenue_per_active_listing) for r in
           R.top_bottom_demographics(mart, star, k=2).collect()]
    # Best two: x (750), z (90, no census); worst two: z, x (y has no revenue and sorts last).
    assert out == [("area x", 750.0), ("area x", 750.0)]
