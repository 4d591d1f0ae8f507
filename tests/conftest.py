"""Shared fixtures: one local Spark session and DuckDB views over the same tables."""

from __future__ import annotations

import math
import os
from datetime import date, datetime

import duckdb
import pytest

from riskloom.session import build_session

TABLES = ("price_bars", "download_runs", "universe", "company_names")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4, app_name="riskloom-tests")
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _key(row):
    return tuple((v is None, str(v) if not isinstance(v, (int, float, date)) else v) for v in row)


def _close(a, b, rel, abs_):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_rows_match(actual, expected, rel=1e-9, abs_=1e-12, ordered=False, sort_cols=None):
    """Compare row lists with float tolerance; sorted unless ``ordered``."""
    a = [tuple(_norm(v) for v in r) for r in actual]
    e = [tuple(_norm(v) for v in r) for r in expected]
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    if not ordered:
        idx = sort_cols if sort_cols is not None else range(len(a[0]) if a else 0)

        def k(r):
            return _key([r[i] for i in idx])

        a, e = sorted(a, key=k), sorted(e, key=k)
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        for x, y in zip(ra, re_):
            assert _close(x, y, rel, abs_), f"{ra} != {re_}"
