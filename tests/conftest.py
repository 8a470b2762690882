"""Shared fixtures: one local Spark session, the test-data folders, and a comparison of a
Spark result with an equivalent DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile
from collections import Counter

import duckdb
import pytest
from pyspark.sql import SparkSession

LANDING = ("circuits", "races", "constructors", "drivers", "race_results", "sprint_results",
           "nationality_region", "telemetry")


def data_dir(scale: str) -> str:
    """Folder of one scale (sf0.001, sf0.01, sf0.1) below TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (SparkSession.builder.master("local[4]").appName("pitwall-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="pitwall-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def small() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium() -> str:
    return data_dir("sf0.01")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in LANDING:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    return v


def normalised(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def assert_matches_sql(df, root: str, sql: str, digits: int = 6, drop=()) -> int:
    """The Spark DataFrame and the DuckDB query return the same multiset of rows, with
    columns matched by name. Returns the row count."""
    cols = [c for c in df.columns if c not in drop]
    got = normalised([tuple(r) for r in df.select(*cols).collect()], digits)
    rel = duck(root).sql(sql)
    assert set(cols) <= set(rel.columns), f"columns {cols} vs {rel.columns}"
    want = normalised(rel.select(*[f'"{c}"' for c in cols]).fetchall(), digits)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(f"spark-only rows {extra}\nsql-only rows {missing}\n"
                             f"sizes {sum(got.values())} vs {sum(want.values())}")
    return sum(got.values())
