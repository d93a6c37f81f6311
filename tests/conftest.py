"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def data_root() -> str:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="riskbook-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("riskbook-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


def normalize(value):
    """A comparable form of a result cell."""
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(normalize(v) for v in value)
    return value


def _sort_key(row):
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float):
            key.append((1, "nan" if math.isnan(v) else f"{round(v, 4):030.4f}"))
        elif isinstance(v, (int, bool)):
            key.append((1, f"{v:030d}"))
        elif isinstance(v, (dt.date, dt.datetime)):
            key.append((1, v.isoformat()))
        else:
            key.append((1, str(v)))
    return key


def same_value(a, b, tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same_value(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, (float, int)) and isinstance(b, (float, int)) and not isinstance(a, bool):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=tol)
    return a == b


def assert_same_rows(actual, expected, tol=1e-6):
    """Compare two results as multisets of rows, floats within ``tol``."""
    left = sorted((tuple(normalize(v) for v in r) for r in actual), key=_sort_key)
    right = sorted((tuple(normalize(v) for v in r) for r in expected), key=_sort_key)
    assert len(left) == len(right), f"{len(left)} rows != {len(right)} rows"
    for i, (a, b) in enumerate(zip(left, right)):
        assert len(a) == len(b), f"row {i}: {len(a)} columns != {len(b)}"
        for j, (x, y) in enumerate(zip(a, b)):
            assert same_value(x, y, tol), f"row {i} column {j}: {x!r} != {y!r}\n{a}\n{b}"


def duckdb_rows(folder: str, sql: str):
    import duckdb

    con = duckdb.connect()
    for name in ("loan_applications", "served_loan_scores", "served_kpi_summary", "score_factors", "risk_bands"):
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()
