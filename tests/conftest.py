"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import glob
import datetime
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="larkspur-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("larkspur-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def medium(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    """Small tables with NULLs, repeated rows and repeated keys."""
    return os.path.join(data_root, "odd")


def duck_rows(folder: str, sql: str):
    """Columns and rows of ``sql`` run by DuckDB over the folder's tables as views."""
    con = duckdb.connect()
    for p in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(p)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def _norm(v, places=6):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, places) + 0.0
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, places)) for k, x in v.items()))
    return v


def normalized(rows, places=6):
    return sorted((tuple(_norm(v, places) for v in r) for r in rows), key=repr)


def _close(a, b, places):
    """Equal values; floats within 10**-places (or 1e-9 relative), so summation order does not matter."""
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=10.0**-places)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, places) for x, y in zip(a, b))
    return _norm(a, places) == _norm(b, places)


def _sorted_raw(rows, places):
    """Rows in the order of their rounded form, unrounded, so they pair up for a tolerant comparison."""
    return [r for _, r in sorted(((repr(tuple(_norm(v, places) for v in r)), r) for r in rows), key=lambda t: t[0])]


def assert_matches_sql(df, folder, sql, places=6):
    cols, expected = duck_rows(folder, sql)
    assert df.columns == cols
    got = _sorted_raw([tuple(r) for r in df.collect()], places)
    want = _sorted_raw([tuple(r) for r in expected], places)
    assert len(got) == len(want)
    bad = [(g, w) for g, w in zip(got, want) if not _close(g, w, places)]
    assert not bad, bad[:3]
