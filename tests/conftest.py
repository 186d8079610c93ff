"""Shared fixtures: one local Spark session, the table folders, and a DuckDB runner."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import tempfile
from collections import Counter
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession

LIBRARY = Path(__file__).resolve().parent.parent / "sheetfold"
TABLES = ["sheet_rows", "hand_map", "category_slots", "inbox_files", "stored_rows", "batch_rows"]


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("sheetfold-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(autouse=True)
def fresh_cache(request):
    """Drop what a test cached, so that one long session does not fill the heap."""
    yield
    if "spark" in request.fixturenames:
        request.getfixturevalue("spark").catalog.clearCache()


@pytest.fixture(scope="session")
def folder_small() -> str:
    return str(data_root() / "sf0.001")


def stored_sql(name: str) -> str | None:
    """The DuckDB statement stored beside a query's code, if there is one."""
    found = sorted(LIBRARY.rglob(f"{name}.sql"))
    return found[0].read_text() if found else None


def queries_with_sql() -> list[str]:
    return sorted(p.stem for p in LIBRARY.rglob("*.sql"))


def run_duckdb(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = Path(folder) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def normal(v):
    """A comparable form of a cell: exact decimals, rounded floats, tuples for lists."""
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f") if v == v else "nan"
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(normal(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def as_bag(rows, columns: list[str], order: list[str]) -> Counter:
    idx = [columns.index(c) for c in order]
    return Counter(tuple(normal(r[i]) for i in idx) for r in rows)


def spark_bag(df) -> tuple[list[str], Counter]:
    cols = df.columns
    return cols, as_bag([tuple(r) for r in df.collect()], cols, cols)


def assert_same_bag(expected: Counter, actual: Counter, label: str = "") -> None:
    if expected != actual:
        missing = list((expected - actual).items())[:5]
        extra = list((actual - expected).items())[:5]
        raise AssertionError(
            f"{label}: {sum(expected.values())} expected rows, {sum(actual.values())} actual;"
            f" missing {missing}; unexpected {extra}"
        )
