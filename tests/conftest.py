"""Shared fixtures: one local Spark session, the test tables, DuckDB views."""

from __future__ import annotations

import math
import os
from decimal import Decimal
import tempfile

import duckdb
import pandas as pd
import pytest

from fundlens.session import build_session
from fundlens.tables import SOURCE_SCHEMAS

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    """A test table folder: 'sf0.001', 'sf0.01', 'sf0.1' or 'odd'."""
    return os.path.join(DATA_ROOT, name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="fundlens-test-")
    session = build_session(
        "fundlens-tests", master="local[4]",
        conf={"spark.sql.shuffle.partitions": "8", "spark.default.parallelism": "8",
              "spark.driver.memory": "4g",
              "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse")})
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with every fund table of ``folder`` as a view."""
    con = duckdb.connect()
    for name in SOURCE_SCHEMAS:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if not isinstance(v, (list, tuple, dict)) and pd.api.types.is_scalar(v) and pd.isna(v):
        return None
    if isinstance(v, Decimal):
        return float(v)
    if hasattr(v, "isoformat"):
        return pd.Timestamp(v)
    if hasattr(v, "item"):
        return v.item()
    return v


def frame_rows(df: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_norm(v) for v in r) for r in df.astype(object).itertuples(index=False)]
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same_rows(spark_df, expected: pd.DataFrame, rel: float = 1e-9):
    """Compare a Spark result with expected rows as multisets, doubles within ``rel``."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    a, b = frame_rows(got), frame_rows(expected)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                if u is None or v is None:
                    assert u is None and v is None, (x, y)
                else:
                    assert math.isclose(float(u), float(v), rel_tol=rel, abs_tol=1e-12), (x, y)
            else:
                assert u == v, (x, y)
