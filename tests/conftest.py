"""Shared fixtures: one local Spark session, the test-data folders and DuckDB views."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest

from martworks.session import build_session
from martworks.sources.raw import RAW_TABLES


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="martworks-tests-")
    session = build_session(
        "local[4]", app_name="martworks-tests", shuffle_partitions=8,
        extra_conf={"spark.sql.warehouse.dir": f"{scratch}/warehouse",
                    "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def duck(raw_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each raw feed as a view under its own name."""
    con = duckdb.connect()
    for name in (*RAW_TABLES, "raw_product_extracts", "raw_product2_extracts"):
        path = os.path.join(raw_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value, float_digits: int):
    if value is None:
        return (0, "")
    if isinstance(value, bool):
        return (1, str(value))
    if isinstance(value, float):
        if math.isnan(value):
            return (2, "nan")
        return (2, f"{round(value, float_digits):.{float_digits}f}")
    if isinstance(value, decimal.Decimal):
        return (3, f"{value.normalize():f}" if value == value.to_integral() else f"{value:f}".rstrip("0"))
    if isinstance(value, int):
        return (3, str(value))
    if isinstance(value, dt.datetime):
        return (4, value.isoformat(sep=" "))
    if isinstance(value, dt.date):
        return (5, value.isoformat())
    return (6, str(value))


def normalize_rows(rows, float_digits: int = 6) -> list[tuple]:
    return sorted(tuple(_norm(v, float_digits) for v in row) for row in rows)


def assert_same_rows(spark_df, duck_rows, float_digits: int = 6) -> None:
    """Compare a Spark result with DuckDB rows as multisets, column by position."""
    got = normalize_rows([tuple(r) for r in spark_df.collect()], float_digits)
    want = normalize_rows(duck_rows, float_digits)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if got != want:
        got_set, want_set = set(got), set(want)
        missing = [r for r in want if r not in got_set][:5]
        extra = [r for r in got if r not in want_set][:5]
        raise AssertionError(f"rows differ; missing {missing}; extra {extra}")
