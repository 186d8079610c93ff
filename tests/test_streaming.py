"""Streams that stop, find new deliveries, and start again from the same checkpoint."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import spark_bag
from sheetfold.operators import merge, quality
from sheetfold.plans import consolidate as plan
from sheetfold.sources import files, tables
from sheetfold.streaming import incremental


@pytest.fixture
def base(spark) -> str:
    return files.new_work_dir(spark, "test_streams")


@pytest.fixture
def paths(base) -> incremental.StreamPaths:
    return incremental.StreamPaths(checkpoint=f"{base}/checkpoint", output=f"{base}/output")


def halves(table, column: str):
    """The table in two parts, by the middle value of a column."""
    values = sorted(r[0] for r in table.select(column).collect())
    cut = F.lit(values[len(values) // 2])
    return table.filter(F.col(column) < cut), table.filter(F.col(column) >= cut)


def land(rows, landing: str) -> None:
    rows.coalesce(1).write.mode("append").parquet(landing)


def store_landed(spark, sheets, delivered, path: str) -> None:
    """The sheets of a delivery, stored by dataset, beside one that nobody can read."""
    files.write_by_dataset(sheets.join(delivered.select("source").distinct(), "source", "left_semi"), path)
    spark.createDataFrame([("no Parquet file",)], "value string").write.mode("overwrite").text(f"{path}/dataset=later.mdb")


def test_consolidation_reads_only_what_landed(spark, folder_small, base, paths):
    inbox, sheets = tables.inbox_files(spark, folder_small), tables.sheet_rows(spark, folder_small)
    prepared = incremental.prepare(tables.hand_map(spark, folder_small), tables.category_slots(spark, folder_small))

    def run() -> None:
        stream = incremental.read_stream(spark, f"{base}/landing", tables.INBOX_SCHEMA)
        incremental.start_consolidation(stream, f"{base}/sheets", prepared, paths)

    def batch_result(delivered):
        names = files.accepted_datasets(delivered.select("source")).distinct()
        rows = sheets.join(names, "source", "left_semi")
        return plan.consolidate_prepared(rows, prepared.dictionary, prepared.index).result

    early, late = halves(inbox, "landed_at")
    land(early, f"{base}/landing")
    store_landed(spark, sheets, early, f"{base}/sheets")
    run()
    _, after_first = spark_bag(incremental.published(spark, paths))
    _, want_first = spark_bag(batch_result(early))
    assert after_first == want_first
    assert sum(after_first.values()) > 0

    land(late, f"{base}/landing")
    store_landed(spark, sheets, late, f"{base}/sheets")
    run()
    _, final = spark_bag(incremental.published(spark, paths))
    _, want = spark_bag(batch_result(inbox))
    assert final == want
    assert sum(final.values()) > sum(after_first.values())

    # A third run with nothing new changes nothing.
    run()
    _, again = spark_bag(incremental.published(spark, paths))
    assert again == want


def test_screening_judges_each_landed_dataset_once(spark, folder_small, base, paths):
    inbox, sheets = tables.inbox_files(spark, folder_small), tables.sheet_rows(spark, folder_small)
    # Every dataset whose name has a 1 gets a row without id, which makes it unusable.
    faults = sheets.select("source").distinct().filter("source like '%1%'")
    sheets = sheets.unionByName(faults, allowMissingColumns=True)
    key_map = tables.hand_map(spark, folder_small)
    for part in halves(inbox, "landed_at"):
        land(part, f"{base}/landing")
        store_landed(spark, sheets, part, f"{base}/sheets")
        stream = incremental.read_stream(spark, f"{base}/landing", tables.INBOX_SCHEMA)
        incremental.start_screening(stream, f"{base}/sheets", key_map, paths)
    landed = files.accepted_datasets(inbox.select("source")).distinct()
    want = quality.validate_datasets(sheets.join(landed, "source", "left_semi"), key_map)
    assert spark_bag(incremental.screened(spark, paths)) == spark_bag(want)
    assert spark.read.parquet(f"{paths.output}/verdicts").count() == want.count()
    rejected = sheets.join(want.filter("status = 'rejected'").select("source", "reason"), "source")
    aside = spark.read.parquet(f"{paths.output}/rejected").select(rejected.columns)
    assert spark_bag(aside) == spark_bag(rejected)
    assert aside.count() > 0


def test_row_counts_go_on(spark, folder_small, base, paths):
    sheets = tables.sheet_rows(spark, folder_small)
    for part in halves(sheets.withColumn("order", F.xxhash64("source", "id")), "order"):
        land(part.drop("order"), f"{base}/landing")
        incremental.start_row_counts(incremental.read_stream(spark, f"{base}/landing", sheets.schema), paths)
    counts = incremental.row_counts(spark, paths)
    want = sheets.groupBy("source").count()
    assert spark_bag(counts.select("source", F.col("n_rows").alias("count"))) == spark_bag(want)


def test_merged_batches_equal_one_merge(spark, folder_small, base, paths):
    stored, batch = tables.stored_rows(spark, folder_small), tables.batch_rows(spark, folder_small)
    # Later rows first, so that a key's first row may come in the second run.
    for part in reversed(halves(batch, "pk")):
        land(part, f"{base}/landing")
        incremental.start_merge(incremental.read_stream(spark, f"{base}/landing", batch.schema), stored, paths)
    merged = incremental.merged(spark, stored, batch.schema, paths)
    assert spark_bag(merged) == spark_bag(merge.merge_staged_rows(stored, batch))
