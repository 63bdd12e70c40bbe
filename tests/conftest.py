"""Shared fixtures: one local Spark session, the table folders, DuckDB views."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from aerotide.session import configure

FEED_TABLES = (
    "locations", "feed_metrics", "payloads", "topic_messages", "run_manifest",
    "current_weather_metrics", "hourly_weather_metrics", "air_quality_metrics",
    "hourly_weather_lake",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="aerotide-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("aerotide-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "4g")
        .config("spark.checkpoint.dir", scratch + "/checkpoints")
        .config("spark.sql.warehouse.dir", scratch + "/warehouse")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext._jsc.sc().getCheckpointDir().isEmpty():
        session.sparkContext.setCheckpointDir(scratch + "/checkpoints")
    configure(session)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def table_dir(request) -> str:
    return os.path.join(data_root(), request.param)


def duck_for(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in FEED_TABLES:
        path = os.path.join(base, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return _norm(a) == _norm(b)


def rows_of_spark(df):
    return [tuple(r) for r in df.collect()]


def assert_same_rows(actual, expected, ordered=False):
    """Compare two row lists as multisets (or in order), floats with a tolerance."""
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    if not ordered:
        key = lambda r: tuple((x is None, str(_norm(x))) for x in r)
        actual = sorted(actual, key=key)
        expected = sorted(expected, key=key)
    for a, e in zip(actual, expected):
        assert len(a) == len(e)
        for x, y in zip(a, e):
            assert (x is None and y is None) or (x is not None and y is not None and _close(x, y)), (a, e)


def assert_matches_sql(spark_df, base: str, sql: str, ordered=False):
    expected = [tuple(r) for r in duck_for(base).execute(sql).fetchall()]
    assert_same_rows(rows_of_spark(spark_df), expected, ordered=ordered)


def exchanges_by_key(df) -> int:
    """How many times the plan of ``df`` deals rows out by a key."""
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")
