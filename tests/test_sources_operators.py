"""Sources and generic operators on small hand-built inputs, odd rows included."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from quarry.operators import history as H
from quarry.operators import relational as Rel


def _write(path, text):
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_delete_where_keeps_null_predicates(spark):
    df = spark.createDataFrame([(1,), (None,), (3,)], "x int")
    assert sorted((r.x is None, r.x) for r in H.delete_where(df, F.col("x") > 2).collect()) == [(False, 1), (True, None)]


def test_delete_using_and_backfill(spark):
    df = spark.createDataFrame([(1, None), (2, "b"), (3, None), (None, None)], "k int, v string")
    lookup = spark.createDataFrame([(1, "z"), (1, "a"), (3, None)], "k int, v string")
    filled = {r.k: r.v for r in H.backfill_from_lookup(df, lookup, "k", "v").collect()}
    assert filled == {1: "a", 2: "b", 3: None, None: None}
    assert sorted(r.k for r in H.delete_using(df.filter(F.col("k").isNotNull()), lookup, ["k"]).collect()) == [2]


def test_top_bottom_repeats_rows_when_few(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", None)], "name string, v double")
    out = Rel.top_bottom_k(df, "v", ["name"], 3).collect()
    assert [r.name for r in out] == ["a", "b", "a", "b"]


def test_normalized_join_ignores_case_and_spaces(spark):
    left = spark.createDataFrame([(" North Sydney ",), (None,)], "a string")
    right = spark.createDataFrame([("north sydney", 1)], "b string, code int")
    out = Rel.normalized_join(left, right, "a", "b").collect()
    assert sorted((r.code is None) for r in out) == [False, True]


def test_resolve_key_keeps_row_count(spark):
    fact = spark.createDataFrame([(1,), (2,), (None,), (1,)], "k bigint")
    dim = spark.createDataFrame([(1,), (1,), (5,)], "k bigint")
    out = sorted(r.k for r in Rel.resolve_key(fact, "k", dim, "k", 0).collect())
    assert out == [0, 0, 1, 1]


def test_union_aligned_pads_missing_columns(spark):
    a = spark.createDataFrame([(1, "x")], "k int, a string")
    b = spark.createDataFrame([(2, 3.0)], "k int, b double")
    out = {r.k: (r.a, r.b) for r in Rel.union_aligned([a, b]).collect()}
    assert out == {1: ("x", None), 2: (None, 3.0)}


def test_count_violations_rejects_null_tests_and_keeps_empty_groups(spark):
    from quarry.operators.quality import count_violations
    df = spark.createDataFrame([("a", 1), ("a", None), ("a", 5), ("a", 20)], "g string, x int")
    rules = [("not_null", F.col("x").isNotNull()), ("small", F.col("x") < 10), ("positive", F.col("x") > 0)]
    out = {(r.g, r.rule_order): (r.rows_in, r.rows_rejected) for r in count_violations(df, rules, "g", ["a", "b"]).collect()}
    assert out[("a", 1)] == (4, 1) and out[("a", 2)] == (3, 1) and out[("a", 3)] == (2, 0)
    assert out[("b", 1)] == (0, 0)


def test_profile_of_no_rows_is_null_with_zero_rows(spark):
    from quarry.operators.quality import profile_columns
    r = profile_columns(spark.createDataFrame([], "x double"), ["x"]).collect()[0]
    assert r.rows == 0 and r.min_value is None and r.median_value is None
