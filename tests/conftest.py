from __future__ import annotations

import math
import os
import tempfile
from datetime import date, datetime, timezone
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["access_messages", "probes", "mbean_readings", "catalog_updates", "documents",
          "lineitem", "orders", "customer"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def folder(scale: str = "sf0.01") -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[8]")
               .appName("logmetrics-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.driver.memory", "8g")
               .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="logmetrics-tests-"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck(path: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        file = os.path.join(path, f"{name}.parquet")
        if os.path.exists(file):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{file}')")
    return con


def normalise(value):
    """A comparable, hashable form of one result value."""
    if value is None:
        return None
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            value = value.astimezone(timezone.utc).replace(tzinfo=None)
        return ("ts", value.isoformat())
    if isinstance(value, date):
        return ("date", value.isoformat())
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return round(value, 9)
    if isinstance(value, Decimal):
        return round(float(value), 9)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normalise(v)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return normalise(value.asDict())
    return value


def spark_rows(df) -> list[tuple]:
    return sorted((tuple(normalise(v) for v in row) for row in df.collect()), key=repr)


def duck_rows(con, sql: str) -> list[tuple]:
    return sorted((tuple(normalise(v) for v in row) for row in con.execute(sql).fetchall()),
                  key=repr)


def assert_same(df, con, sql: str) -> None:
    got = spark_rows(df)
    want = duck_rows(con, sql)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    if got != want:
        from collections import Counter
        g, w = Counter(got), Counter(want)
        missing = list((w - g).elements())[:3]
        extra = list((g - w).elements())[:3]
        raise AssertionError(f"missing {missing} extra {extra}")
