"""Video loading, cleaning and reports, checked against DuckDB statements and hand-built rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from conftest import data_dir
from quarry.plans import videos as V

TABLES = ["trending_videos", "video_categories"]


def test_cleaning_law(spark):
    final, surplus, counts = V.run_cleaning(spark, data_dir("sf0.01"))
    corrupt = V.videos_corrupt_ids(spark, data_dir("sf0.01")).collect()[0].corrupt_rows
    assert counts["final"] + counts["surplus"] + corrupt == counts["loaded"]
    assert final.select(*V.GROUP_KEYS).distinct().count() == counts["final"]


def test_ids_repeat_across_runs(spark):
    a = sorted(r.id for r in V.loaded_videos(spark, data_dir("sf0.001")).collect())
    b = sorted(r.id for r in V.loaded_videos(spark, data_dir("sf0.001")).collect())
    assert a == b


def test_likes_ratio_truncates_exactly(spark):
    df = spark.createDataFrame([(2, 3), (29, 100), (1, 0), (None, 5), (5, None)], "likes bigint, view_count bigint")
    got = [r[0] for r in df.select(V.likes_ratio("likes", "view_count")).collect()]
    assert [None if g is None else str(g) for g in got] == ["66.66", "29.00", None, None, None]


def _videos(spark, rows):
    schema = ("id string, video_id string, title string, published_at date, channel_id string, channel_title string, "
              "categoryid string, category_title string, trending_date date, view_count bigint, likes bigint, "
              "dislikes bigint, comment_count bigint, country string")
    return spark.createDataFrame(rows, schema)


def test_corrupt_rows_are_removed_from_the_saved_videos(spark):
    counts = V.videos_corrupt_ids(spark, data_dir("sf0.01")).first()
    saved = spark.table("videos_without_corrupt")
    assert counts.corrupt_rows > 0 and saved.count() == counts.remaining_rows
    assert saved.filter("video_id = '#NAME?'").count() == 0


def test_corrupt_and_null_ids(spark):
    d = dt.date(2024, 1, 1)
    rows = [("1", "#NAME?", "a", d, "c", "ch", "1", "t", d, 1, 1, 0, 1, "US"),
            ("2", None, "b", d, "c", "ch", "1", "t", d, 1, 1, 0, 1, "US")]
    out = V.drop_corrupt(_videos(spark, rows)).collect()
    assert [r.id for r in out] == ["2"]


def test_three_identical_rows_keep_one(spark):
    d = dt.date(2024, 1, 1)
    base = ("x", "t", d, "c", "ch", "1", "t", d, 10, 1, 0, 1, "US")
    df = _videos(spark, [(str(i),) + base for i in range(3)] + [("9", "x", "t", d, "c", "ch", "1", "t", d, 12, 0, 0, 0,
                                                                  "US")])
    kept = V.deduplicate(df).collect()
    assert len(kept) == 1 and kept[0].view_count == 12
    assert V.duplicates(df).count() == 3


def test_backfill_uses_other_country(spark):
    d = dt.date(2024, 1, 1)
    vids = _videos(spark, [("1", "x", "t", d, "c", "ch", "29", None, d, 1, 1, 0, 1, "US")])
    flat = spark.createDataFrame([("CA", "29", "Nonprofits")], "country string, categoryid string, category_title string")
    out = V.backfill_titles(vids, flat).collect()
    assert len(out) == 1 and out[0].category_title == "Nonprofits"


def test_csv_and_json_sources(spark):
    folder = tempfile.mkdtemp(prefix="videos-src-")
    # Made-up trending rows for the test: a quoted title with a comma, doubled quotes and a newline.
    with open(os.path.join(folder, "US_trending.csv"), "w", encoding="utf-8") as f:
        f.write("video_id,title,published_at,channel_id,channel_title,categoryid,trending_date,view_count,likes,"
                "dislikes,comment_count\n")
        f.write('abc,"Hello, ""world""\nagain",2024-01-01T10:00:00Z,ch1,\\N,20,2024-01-02T00:00:00Z,10,NULL,NUL,\n')
    with open(os.path.join(folder, "US_category_id.json"), "w", encoding="utf-8") as f:
        f.write('{"kind": "k", "etag": "e", "items": [{"kind": "k", "etag": "e", "id": "20", '
                '"snippet": {"title": "Gaming", "assignable": true, "channelId": "c"}}]}')
    raw = V.read_trending_csv(spark, folder)
    cats = V.read_categories_json(spark, folder)
    out = V.load_videos(raw, cats).collect()
    assert len(out) == 1
    r = out[0]
    assert r.title == 'Hello, "world"\nagain'
    assert r.channel_title is None and r.likes is None and r.dislikes is None and r.comment_count is None
    assert r.category_title == "Gaming" and r.country == "US" and r.view_count == 10
