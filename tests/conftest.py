"""Shared fixtures: one local Spark session and the stored table sets.

The folder holding sf0.001, sf0.01, sf0.1 (and the ``odd`` set with NULLs,
repeated rows and repeated keys) is read from the TEST_DATA_DIR environment
variable.
"""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import duckdb
import pytest

from adlens.session import build_session

TABLES = ("adlog_typed", "adlog_lines", "appdict_lines", "appdict_updates")


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-tests-")
    session = build_session(
        "local[*]", "adlens-tests",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": f"{scratch}/checkpoint",
            "spark.adlens.workDir": f"{scratch}/work",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="run-test-")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(v)
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return a == b or abs(a - b) <= 1e-6 * max(1.0, abs(a), abs(b))
    return a == b


def assert_same_rows(got: list[tuple], expected: list[tuple]) -> None:
    """Compare two row lists as multisets, doubles to a relative 1e-6."""
    def key(r):
        return tuple((x is None, str(x)) for x in r)

    g = sorted((tuple(_norm(x) for x in r) for r in got), key=key)
    e = sorted((tuple(_norm(x) for x in r) for r in expected), key=key)
    assert len(g) == len(e), f"{len(g)} rows, expected {len(e)}"
    for a, b in zip(g, e):
        assert all(_close(x, y) for x, y in zip(a, b)), f"{a} != {b}"


def rows(df) -> list[tuple]:
    cols = df.columns
    return [tuple(r[c] for c in cols) for r in df.collect()]
