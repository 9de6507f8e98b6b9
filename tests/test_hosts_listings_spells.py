"""As-of joins, host mortgages, listing retention, trending spells and files of videos, against brute-force versions."""

import csv
import datetime as dt
import json
from collections import defaultdict
from decimal import Decimal

import pytest
from conftest import data_dir, data_root
from pyspark.sql import functions as F

from quarry.operators.relational import as_of_join
from quarry.plans import rentals as R
from quarry.plans import rentals_hosts, videos
from quarry.sources.named_tables import NamedTables
from quarry.sources.tables import read_table

DAY = dt.timedelta(days=1)


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request):
    return f"{data_root()}/{request.param}"


def test_as_of_join_takes_one_version_per_row(spark):
    versions = spark.createDataFrame([(1, 10, "a"), (1, 20, "b"), (1, 20, "b"), (1, 30, "c"), (2, 5, "d")], "k int, since int, name string")
    rows = spark.createDataFrame([(1, 9), (1, 10), (1, 19), (1, 20), (1, 99), (1, None), (2, 1), (3, 7), (None, 7), (1, 9)], "k int, t int")
    got = [(r.k, r.t, r.name) for r in as_of_join(rows, versions, "k", F.col("t"), "since").collect()]
    assert sorted(got, key=str) == sorted([(1, 9, "a"), (1, 9, "a"), (1, 10, "a"), (1, 19, "a"), (1, 20, "b"), (1, 99, "c"), (1, None, None),
                                           (2, 1, "d"), (3, 7, None), (None, 7, None)], key=str)


def test_every_fact_keeps_its_row_and_the_host_of_its_day(spark, folder):
    star = R.build_star(R.read_inputs(spark, folder), dims=("host", "listing"))
    versions = defaultdict(list)
    for r in star.host.collect():
        versions[r.host_id].append((r.valid_from, r.host_name, r.is_superhost, r.host_neighbourhood))
    expected = []
    for f in star.facts.collect():
        held = (None,) * 4
        if f.scraped_date:
            known = sorted(versions[f.host_id], key=lambda v: v[0])
            held = ([v for v in known if v[0].date() <= f.scraped_date] or known[:1])[-1]
        expected.append((f.id, f.listing_id, f.host_id, f.scraped_date, f.availability_30, f.price, *held))
    got = rentals_hosts.fact_as_of(star.facts, star.host)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected, key=str)


def test_host_mortgages(spark, folder):
    bronze = R.rentals_bronze_listings(spark, folder)
    silver, listings = R.silver_listings(bronze), R.silver_listing_dim(bronze, R.FAR_PAST)
    codes = {r.listing_neighbourhood: r.lga_code for r in R.rentals_silver_listing_area(spark, folder).collect()}
    mortgage = {str(r.lga_code): 12 * r.median_mortgage_repay for r in R.rentals_census_medians(spark, folder).collect() if r.median_mortgage_repay}
    active = {r.listing_id for r in listings.collect() if r.has_availability}
    hosts = defaultdict(list)
    for r in silver.collect():
        if r.listing_id is not None and r.host_id is not None:
            hosts[r.host_id].append(r)
    expected, areas = {}, defaultdict(list)
    for host, rows in hosts.items():
        if len({r.listing_id for r in rows}) > 1:
            continue
        named = [((r.scraped_date or dt.date.min), r.listing_neighbourhood.strip()) for r in rows if r.listing_neighbourhood is not None]
        area = min((a for d, a in named if d == max(named)[0]), default=None)
        code = codes.get(area)
        if code not in mortgage:
            continue
        revenue = sum((30 - a) * p for _, a, p in {(r.scraped_date, r.availability_30, r.price) for r in rows})
        revenue = revenue if rows[0].listing_id in active else Decimal(0)
        expected[host] = (rows[0].listing_id, code, revenue, mortgage[code], revenue >= mortgage[code])
        areas[code].append(revenue >= mortgage[code])
    got = rentals_hosts.rentals_host_mortgage(spark, folder).collect()
    assert {r.host_id: tuple(r)[1:6] for r in got} == expected and len(got) == len(expected) > 0
    for r in got:
        assert r.area_percentage_can_cover == pytest.approx(100 * sum(areas[r.lga_code]) / len(areas[r.lga_code]), abs=0.0051)


def test_retention_follows_each_cohort_to_the_latest_month(spark, folder):
    silver = R.silver_listings(R.rentals_bronze_listings(spark, folder))
    months = defaultdict(set)
    for r in silver.select("listing_id", "scraped_date").collect():
        if r.listing_id is not None and r.scraped_date:
            months[r.listing_id].add(r.scraped_date.replace(day=1))
    last = max(max(m) for m in months.values())
    got = {(r.cohort_month, r.month): r for r in rentals_hosts.listing_retention(silver).collect()}
    for cohort in {min(m) for m in months.values()}:
        own, month = [m for m in months.values() if min(m) == cohort], cohort
        while month <= last:
            row, listed = got.pop((cohort, month)), sum(month in m for m in own)
            assert (row.cohort_listings, row.still_listed) == (len(own), listed)
            assert row.retention_percentage == pytest.approx(100 * listed / len(own), abs=0.0051)
            month = (month + 31 * DAY).replace(day=1)
    assert not got


def test_bronze_lookups_keep_all_rows_and_key_the_suburb_map(spark, tmp_path):
    pairs = [("A-B", "C"), ("A", "B-C"), ("a", "B-C"), ("A", "B-C "), ("A", "B-C")]
    lookups = {"lga_suburbs": spark.createDataFrame(pairs, "LGA_NAME string, SUBURB_NAME string"),
               "lga_codes": read_table(spark, data_dir("sf0.001"), "lga_codes")}
    tables = NamedTables(spark, str(tmp_path / "bronze"))
    first = rentals_hosts.bronze_lookups(tables, lookups).collect()
    again = rentals_hosts.bronze_lookups(tables, dict(lookups, lga_suburbs=lookups["lga_suburbs"].orderBy("SUBURB_NAME"))).collect()
    assert sorted(first) == sorted(again) and len(first) == 5
    assert len({r.id for r in first}) == len({(r.LGA_NAME, r.SUBURB_NAME) for r in first}) == 4
    assert tables.table("bronze_lga_codes").count() == lookups["lga_codes"].count()


def test_spells_break_at_every_missing_day(spark, folder):
    rows = videos.cleaned_videos(spark, folder, *videos.GROUP_KEYS, "view_count")
    days = defaultdict(dict)
    for r in rows.collect():
        if r.video_id is not None and r.trending_date:
            days[r.video_id, r.country][r.trending_date] = r.view_count
    expected = set()
    for (video, country), views in days.items():
        for first in (d for d in views if d - DAY not in views):
            last = first
            while last + DAY in views:
                last += DAY
            seen = [views[first + i * DAY] for i in range((last - first).days + 1)]
            known = [v for v in seen if v is not None]
            gained = None if None in (seen[0], seen[-1]) else seen[-1] - seen[0]
            expected.add((video, country, first, last, len(seen), max(known, default=None), gained))
    got = [tuple(r) for r in videos.trending_spells(rows).collect()]
    assert set(got) == expected and len(got) == len(expected)


def test_country_spread(spark, folder):
    rows = videos.cleaned_videos(spark, folder, *videos.GROUP_KEYS)
    start = defaultdict(dict)
    for r in rows.collect():
        if r.video_id is not None and r.trending_date:
            start[r.video_id][r.country] = min(r.trending_date, start[r.video_id].get(r.country, dt.date.max))
    leads = defaultdict(list)
    for days in start.values():
        for a in days:
            for b in days:
                if a != b:
                    leads[a, b].append((days[b] - days[a]).days)
    got = {(r.leader, r.follower): r for r in videos.country_spread(rows).collect()}
    assert got.keys() == leads.keys()
    for pair, found in leads.items():
        r, led = got[pair], [x for x in found if x > 0]
        assert (r.shared_videos, r.led_videos, r.same_day_videos) == (len(found), len(led), found.count(0))
        assert r.mean_lead_days == (pytest.approx(sum(led) / len(led), abs=0.0051) if led else None)


def test_videos_load_from_a_mixed_folder(spark, tmp_path):
    """Rows and titles are made up for this test."""
    titles = ['plain', '  padded, "quoted"\nsecond line  ', "видео 動画 🎬", "", None]
    rows = [[f"video{i}", t, "2024-03-30T10:00:00Z", "c", "channel", "20", "2024-04-01T00:00:00Z", str(10 * i), "1", "0", "2"]
            for i, t in enumerate(titles)]
    rows += [["video0", "plain", "2024-03-30T10:00:00Z", "c", "channel", "20", "2024-04-01T00:00:00Z", "99", "1", "0", "2"],
             ["#NAME?", "x", "2024-03-30T10:00:00Z", "c", "channel", "20", "2024-04-01T00:00:00Z", "9", "1", "0", "2"]]
    for name, part in (("US_trending_videos.csv", rows[:3]), ("US_more.csv", rows[3:]), ("GB_trending_videos.csv", rows[:1])):
        with open(tmp_path / name, "w", newline="", encoding="utf-8") as f:
            csv.writer(f).writerows([videos.TRENDING_FIELDS, *part])
    for country, title in (("US", "Gaming"), ("GB", "Games")):
        items = [{"kind": "k", "etag": "e", "id": "20", "snippet": {"title": title, "assignable": True, "channelId": "c"}}]
        (tmp_path / f"{country}_category_id.json").write_text(json.dumps({"kind": "k", "etag": "e", "items": items}, indent=2))
    got = {(r.country, r.video_id): (r.title, r.view_count, r.category_title) for r in videos.videos_from_folder(spark, str(tmp_path)).collect()}
    assert got == {("US", f"video{i}"): (t or None, 99 if i == 0 else 10 * i, "Gaming") for i, t in enumerate(titles)} | {("GB", "video0"): ("plain", 0, "Games")}


def test_a_load_that_repeats_a_key_is_refused(spark):
    from quarry.operators.history import scd2_merge

    load = spark.createDataFrame([("x", dt.datetime(2020, 5, 1)), ("y", dt.datetime(2020, 5, 1))], "k string, t timestamp_ntz")
    history = scd2_merge(None, load, "k", "t")
    assert history.count() == 2
    for held in (None, history):
        with pytest.raises(Exception, match="the load repeats k x"):
            scd2_merge(held, load.unionByName(load.filter("k = 'x'")), "k", "t").collect()


def test_like_ratios_of_huge_counts(spark):
    rows = spark.createDataFrame([(9 * 10**18, 9 * 10**18), (2, 3), (29, 100), (1, 0), (None, 5)], "likes long, views long")
    assert [str(r[0]) for r in rows.select(videos.likes_ratio("likes", "views")).collect()] == ["100.00", "66.66", "29.00", "None", "None"]
