"""Shared fixtures: a local Spark session, the test tables and a DuckDB
connection with the same tables registered as views."""

from __future__ import annotations

import datetime
import os
import tempfile
from decimal import Decimal

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import SparkSession

TABLES = ["txn_topic", "alert_topic", "payment_requests", "dashboard_requests", "txn_archive", "events"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("fraudlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="fraudlens-tests-"))
    yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    path = os.path.join(os.path.dirname(data_root().rstrip("/")), "odd")
    alt = os.path.join(data_root(), "odd")
    for p in (alt, path):
        if os.path.isdir(p):
            return p
    pytest.skip("odd tables not found")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


@pytest.fixture(scope="session")
def duck(small_dir):
    return duck_for(small_dir)


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float):
        if v != v:
            return None
        return Decimal(repr(v)).normalize()
    if isinstance(v, Decimal):
        return v.normalize()
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return (v - datetime.date(1970, 1, 1)).days * 86_400_000_000
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert(None)
        return v.value // 1000
    if hasattr(v, "tolist"):
        return tuple(v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(v)
    return v


def normalise(df: pd.DataFrame) -> list[tuple]:
    rows = []
    for rec in df.itertuples(index=False):
        rows.append(tuple(_norm_value(x) for x in rec))
    return rows


def assert_same_rows(spark_df, con: duckdb.DuckDBPyConnection, sql: str, float_cols: tuple[str, ...] = ()) -> int:
    """Spark result and DuckDB result hold the same multiset of rows."""
    s = spark_df.toPandas()
    d = con.execute(sql).df()
    assert list(d.columns) == list(s.columns), (list(s.columns), list(d.columns))
    for c in s.columns:
        if str(s[c].dtype).startswith("datetime"):
            s[c] = pd.to_datetime(s[c], utc=True)
        if str(d[c].dtype).startswith("datetime"):
            d[c] = pd.to_datetime(d[c], utc=True)
    for c in float_cols:
        s[c] = s[c].astype(float).round(9)
        d[c] = d[c].astype(float).round(9)
    left = sorted(normalise(s), key=repr)
    right = sorted(normalise(d), key=repr)
    if left != right:
        lset, rset = set(left), set(right)
        missing = [r for r in right if r not in lset][:5]
        extra = [r for r in left if r not in rset][:5]
        raise AssertionError(f"spark={len(left)} duck={len(right)} only-duck={missing} only-spark={extra}")
    return len(left)
