"""Properties that only show on tables of many files, rows or small datasets."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import spark_bag
from sheetfold import jobs
from sheetfold.operators.inbox import files_since_cutoff
from sheetfold.operators.quality import approx_distinct_ids
from sheetfold.plans import joins
from sheetfold.plans.ordering import with_prior_max, with_row_number
from sheetfold.sources import files


@pytest.fixture(scope="module")
def folder_of_parts(spark, folder_small):
    """The small tables, each written as a folder of several files."""
    out = files.new_work_dir(spark, "test-parts")
    for name in ("sheet_rows", "hand_map", "category_slots", "inbox_files", "stored_rows", "batch_rows"):
        spark.read.parquet(f"{folder_small}/{name}.parquet").repartition(3).write.parquet(f"{out}/{name}.parquet")
    return out


@pytest.mark.parametrize("name", ["stream_row_counts", "stream_merge_batches", "stream_validate_datasets", "consolidate_incremental"])
def test_streams_read_tables_of_one_or_many_files(spark, folder_small, folder_of_parts, name):
    _, one = spark_bag(getattr(jobs, name)(spark, folder_small))
    _, many = spark_bag(getattr(jobs, name)(spark, folder_of_parts))
    assert one and many == one


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_numbering_many_rows(spark, reuse):
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        rows = spark.range(0, 400_000, 1, 7).select(F.sha2(F.col("id").cast("string"), 256).alias("name"), "id")
        numbered = with_row_number(rows, ["name"])
        found = numbered.agg(F.count_distinct("seq"), F.min("seq"), F.max("seq"), F.max("name")).first()
        assert tuple(found)[:3] == (400_000, 1, 400_000)
        # Row n has seen the ids 0 to n - 1 before, as ids and order agree.
        prior = with_prior_max(rows, "id", "id")
        assert prior.filter("id > 0 and prior_max = id - 1").count() == 399_999
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_many_small_datasets_are_estimated_within_five_percent(spark):
    sheets = spark.range(20_000 * 15).selectExpr("concat('s', id % 20000) AS source", "concat('Id', id) AS id")
    empty = spark.createDataFrame([("none", None)], "source string, id string")
    off = approx_distinct_ids(sheets.union(empty)).filter("abs(approx_ids - if(source = 'none', 0, 15)) > 0.75")
    assert off.count() == 0


def test_cutoff_does_not_depend_on_the_session_zone(spark):
    rows = [("a.mdb", "2026-06-30 23:59:59"), ("b.mdb", "2026-07-01 00:00:00"), ("c.mdb", "2026-06-30 20:30:00")]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        inbox = spark.createDataFrame(rows, "source string, at string").selectExpr("source", "CAST(at AS timestamp_ntz) AS landed_at")
        found = files_since_cutoff(inbox, dt.datetime(2026, 7, 1)).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [r["source"] for r in found] == ["b.mdb"]


def test_few_very_long_names_are_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 10_000)
    plans = {}
    for length in (10, 5_000):
        side = spark.range(5).select("id", F.repeat(F.lit("x"), length).alias("name"))
        plans[length] = joins.broadcast_if_small(side)._jdf.queryExecution().logical().toString()
    assert "broadcast" in plans[10] and "broadcast" not in plans[5_000]
