"""Every job with a stored SQL statement gives the same rows as DuckDB running that statement."""

from __future__ import annotations

import pytest

from conftest import as_bag, assert_same_bag, data_root, queries_with_sql, stored_sql, run_duckdb, spark_bag
from sheetfold import jobs

STREAMED: set[str] = set()
NAMES = [n for n in queries_with_sql() if n not in STREAMED]


def check(spark, name: str, folder: str) -> None:
    df = getattr(jobs, name)(spark, folder)
    cols, actual = spark_bag(df)
    ref_cols, rows = run_duckdb(stored_sql(name), folder)
    assert sorted(ref_cols) == sorted(cols), (ref_cols, cols)
    assert_same_bag(as_bag(rows, ref_cols, cols), actual, name)


@pytest.mark.parametrize("name", NAMES)
def test_small(spark, name):
    check(spark, name, str(data_root() / "sf0.001"))


@pytest.mark.parametrize("name", [n for n in NAMES if n != "repair_dictionary"])
def test_odd(spark, name):
    """The copy with NULLs, repeated rows and repeated keys."""
    check(spark, name, str(data_root() / "odd"))
