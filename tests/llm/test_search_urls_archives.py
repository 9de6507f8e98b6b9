"""Vector search against brute force, URL rules case by case, and web archives read back."""

import hashlib
import re
import uuid

import numpy as np
from pyspark.sql import functions as F

from quarry.llm import nearest, url_rules, warc
from quarry.session import new_run_dir


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = np.floor(rng.normal(size=(400, 12)) * 40)
    vectors[100:220] = vectors[100]  # a large group of equal vectors, so that ties decide
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [1.0, None]), (902, [float("nan")] * 12), (950, [float("inf")] * 12)]
    table = spark.createDataFrame(rows + odd, "id long, components array<double>")
    got = {tuple(r) for r in nearest.exact_top_k(table, "id % 50 = 0", k=5, pivots=6, sample_rows=50).collect()}
    want = set()
    for q in range(0, 400, 50):
        score = vectors @ vectors[q]
        others = [i for i in range(400) if i != q]
        best = sorted(others, key=lambda i: (-score[i], i))[:5]
        want |= {(q, n + 1, i, int(score[i])) for n, i in enumerate(best)}
    assert got == want


def test_top_k_search_is_spread_over_tasks_by_comparisons(spark, monkeypatch):
    monkeypatch.setattr(nearest, "SHELF", 32)
    monkeypatch.setattr(nearest, "SHELVES_PER_SLOT", 2)
    rng = np.random.default_rng(5)
    vectors = np.floor(rng.normal(size=(1200, 8)) * 40)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, components array<double>")
    top = nearest.exact_top_k(table, "id % 50 = 0", k=3, pivots=4, sample_rows=40)
    want = set()
    for q in range(0, 1200, 50):
        score = vectors @ vectors[q]
        best = sorted((i for i in range(1200) if i != q), key=lambda i: (-score[i], i))[:3]
        want |= {(q, n + 1, i, int(score[i])) for n, i in enumerate(best)}
    assert {tuple(r) for r in top.collect()} == want
    # 1,200 vectors fill at least 38 shelves, so at least 19 tasks compare them, however few bytes those read.
    shuffles = re.findall(r"hashpartitioning\(slot#\d+, (\d+)\), REPARTITION_BY_NUM", top._jdf.queryExecution().toString())
    assert shuffles and min(map(int, shuffles)) >= 19


def test_top_k_of_few_and_no_vectors(spark):
    schema = "id long, components array<double>"
    two = spark.createDataFrame([(0, [1.0, 2.0]), (7, [3.0])], schema)
    assert [tuple(r) for r in nearest.exact_top_k(two, "id = 0").collect()] == [(0, 1, 7, 3)]
    assert nearest.exact_top_k(spark.createDataFrame([], schema), "id = 0").count() == 0


def test_url_rules(spark):
    cases = {
        "http://www.Example.ORG/es/1": ("www.example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org/en/12?x=/es/": ("example.org", "/en/12", "example.org/en/1", "block"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://a.net/x.org/es/": ("a.net", "/x.org/es/", None, "allow"),
        "http://a.org": ("a.org", "", None, "allow"),
        "http://a.com/de/x#y": ("a.com", "/de/x", "com/de/", "block"),
        "http://my-casino.net/": ("my-casino.net", "/", None, "block"),
        "https://a.com?u=http://b.org/": ("a.com", "", None, "allow"),
        "no scheme": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
        "http://a.org/" + "y" * 50_000: ("a.org", "/" + "y" * 50_000, "org/", "allow"),
    }
    pages = spark.createDataFrame([(u, "old", 1) for u in cases], "url string, verdict string, extra int")
    got = url_rules.judge_urls(pages, url_rules.CRAWL_RULES, url_rules.UNWANTED).collect()
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in got} == cases


def test_archives_keep_every_page(spark):
    page = "<p>" + "é" * 900
    rows = [(1, "http://a/%0D", page), (2, None, page), (5, "http://b/", page), (3, "http://c/", "short"),
            (4, "http://d/", "short"), (6, "line\nbreak", None), (7, "http://e/", "x" * 200_000)]
    pages = spark.createDataFrame(rows, "id long, target_uri string, html string")
    path = f"{new_run_dir(spark, 'archive-test')}-{uuid.uuid4().hex}"
    warc.write_archives(warc.mark_revisits(pages.select("id", "target_uri", F.encode("html", "UTF-8").alias("payload"))), path)
    got = {int(r.record_id.split(":")[-1]): r for r in warc.read_archives(spark, path).collect()}
    for i, uri, html in rows:
        raw = (html or "").encode()
        assert got[i].target_uri == uri and got[i].payload_bytes == len(raw)
        assert got[i].payload_digest == "sha1:" + hashlib.sha1(raw).hexdigest().upper()
        revisit = i in (1, 2)
        assert (got[i].record_type, got[i].refers_to) == (("revisit", "urn:page:5") if revisit else ("response", None))
        assert got[i].payload == (None if revisit else raw)
    found = warc.read_archives(spark, path, payload=False).filter("record_type = 'revisit' AND target_uri LIKE 'http:%'")
    assert [r.record_id for r in found.collect()] == ["urn:page:1"]
