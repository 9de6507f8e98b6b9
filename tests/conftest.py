"""Shared fixtures: one local Spark session and DuckDB comparison helpers.

The folder holding the sf0.001, sf0.01 and sf0.1 table sets comes from ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import math
import os
import tempfile

import pytest


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    from quarry.session import build_session

    scratch = tempfile.mkdtemp(prefix="quarry-tests-")
    s = build_session("local[4]", app_name="quarry-tests", shuffle_partitions=4,
                      extra={"spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
                             "spark.driver.memory": "4g"})
    s.sparkContext.setLogLevel("ERROR")
    yield s


def duckdb_rows(sql: str, folder: str, tables: list[str]) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    for t in tables:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    import datetime
    import decimal

    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v) if not isinstance(v, float) else f"{v:.1f}") for v in row)


def assert_same_rows(spark_df, sql: str, folder: str, tables: list[str], abs_tol: float = 0.0101,
                     rel_tol: float = 1e-6, ordered: bool = False) -> None:
    """The Spark result and the DuckDB statement hold the same multiset of rows (same column order);
    floats agree within a small tolerance that allows a last-digit rounding difference."""
    cols, expected = duckdb_rows(sql, folder, tables)
    got_rows = spark_df.collect()
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    got = [tuple(_norm(v) for v in r) for r in got_rows]
    exp = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(exp), (len(got), len(exp))
    if not ordered:
        got, exp = sorted(got, key=_key), sorted(exp, key=_key)
    for g, e in zip(got, exp):
        for a, b in zip(g, e):
            if isinstance(a, float) or isinstance(b, float):
                if a is None or b is None:
                    assert a is None and b is None, (g, e)
                else:
                    assert math.isclose(float(a), float(b), rel_tol=rel_tol, abs_tol=abs_tol), (g, e)
            else:
                assert a == b, (g, e)
