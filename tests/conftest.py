"""Shared fixtures: one local Spark session, the landed test tables and a
DuckDB connection with the same tables as views.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import numpy as np
import pandas as pd
import pytest

from starforge.session import build_session
from starforge.sources.tables import TABLE_NAMES, table_path


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-")
    session = build_session("starforge-tests", master="local[*]", shuffle_partitions=8,
                            checkpoint_dir=os.path.join(scratch, "checkpoints"),
                            driver_memory="6g")
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return scale_dir("sf0.001")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = table_path(folder, name)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _canon(value):
    if value is None or value is pd.NaT:
        return None
    if isinstance(value, float | np.floating):
        if math.isnan(value):
            return None
        return round(float(value), 6) + 0.0
    if isinstance(value, bool | np.bool_):
        return bool(value)
    if isinstance(value, int | np.integer):
        return int(value)
    if isinstance(value, pd.Timestamp | dt.datetime):
        ts = pd.Timestamp(value)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        # Dates arrive as midnight timestamps from one engine and as dates
        # from the other; both print as the date.
        return ts.date().isoformat() if ts == ts.normalize() else ts.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, list | tuple | np.ndarray):
        return tuple(_canon(v) for v in value)
    if value is pd.NA:
        return None
    return value


def canonical_rows(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = [tuple(_canon(v) for v in row) for row in frame[columns].itertuples(index=False)]
    return sorted(rows, key=repr)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    pdf = pd.DataFrame([r.asDict() for r in df.collect()], columns=df.columns)
    return df.columns, canonical_rows(pdf, df.columns)


def duck_rows(con, sql: str, columns: list[str]) -> list[tuple]:
    pdf = con.execute(sql).df()
    missing = [c for c in columns if c not in pdf.columns]
    assert not missing, f"reference SQL lacks columns {missing}"
    return canonical_rows(pdf, columns)


def assert_same_rows(left: list[tuple], right: list[tuple]) -> None:
    assert len(left) == len(right), f"row counts differ: {len(left)} != {len(right)}"
    for i, (a, b) in enumerate(zip(left, right, strict=True)):
        assert a == b, f"first difference at sorted row {i}:\n  spark: {a}\n  sql:   {b}"
