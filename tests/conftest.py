"""Shared fixtures: a local Spark session, the test data folders and a
DuckDB connection with the raw tables registered under their own names."""

from __future__ import annotations

import math
import os
import tempfile
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import SparkSession

from basketflow.session import build_session
from basketflow.sources.schemas import SOURCE_TABLES

DATA_ROOT = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("local[4]", "basketflow-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": tempfile.mkdtemp(prefix="basketflow-test-ckpt-"),
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(DATA_ROOT, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(DATA_ROOT, "odd")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for table in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) if abs(v) < 1e9 else float(f"{v:.9e}")
    if isinstance(v, Decimal):
        return _norm(float(v))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def normalize_rows(rows) -> list:
    return [tuple(_norm(v) for v in r) for r in rows]


def sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same_rows(spark_df, con, sql, ordered=False):
    """Compare a Spark result with a DuckDB statement: column names, row count
    and rows (as a multiset unless ``ordered``)."""
    got = normalize_rows(spark_df.collect())
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    want = normalize_rows(cur.fetchall())
    assert spark_df.columns == names
    assert len(got) == len(want)
    if ordered:
        assert got == want
    else:
        assert sorted(got, key=sort_key) == sorted(want, key=sort_key)
