"""Shared fixtures: one local Spark session, the data folders and DuckDB views over them."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["athlete_events", "noc_regions", "medal_standings", "posts", "post_pages", "sentiment_lexicon", "topic_rules"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(scale: str = "sf0.001") -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="podium-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("podium-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="podium-run-")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def normalise(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return value
    if hasattr(value, "isoformat") and not isinstance(value, str):
        return value.isoformat()[:26].replace("T", " ")
    return value


def rows_of(records) -> list[tuple]:
    """Rows in an order that the last digits of floats don't change."""
    order = lambda row: repr([f"{v:.6g}" if isinstance(v, float) else v for v in row])
    return sorted((tuple(normalise(v) for v in r) for r in records), key=order)


def same(x: tuple, y: tuple) -> bool:
    both_float = lambda a, b: isinstance(a, float) and isinstance(b, float)
    return all(math.isclose(a, b, rel_tol=1e-8, abs_tol=1e-300) if both_float(a, b) else a == b for a, b in zip(x, y))


def assert_same_rows(actual, expected, label=""):
    a, e = rows_of(actual), rows_of(expected)
    assert len(a) == len(e), f"{label}: {len(a)} rows vs {len(e)} expected"
    diff = [(x, y) for x, y in zip(a, e) if not same(x, y)]
    assert not diff, f"{label}: first differences {diff[:3]}"
