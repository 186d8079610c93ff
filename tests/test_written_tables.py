"""Tables that jobs leave behind: written, read back, and unchanged by a second run.  All rows are made up."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from conftest import data_root
from sheetfold import jobs
from sheetfold.operators import merge
from sheetfold.operators.pack import CategoryError, read_categories
from sheetfold.sources import files, tables

VALUES = [f"valeur{k}" for k in range(1, 7)]
SHEET = "source string, id string, " + ", ".join(f"{c} string" for c in VALUES)


def rows_of(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def sheet(*pairs: tuple[str, str | None, str]) -> list[tuple]:
    """Rows of a dataset, an id and a first value."""
    return [(source, key, value, *[None] * 5) for source, key, value in pairs]


def test_datasets_are_named_after_their_files(spark, tmp_path):
    names = ["a+b c%.mdb", "run_1.accdb", "run_1.MDB", "run_2.accdb.bak", "notes.csv"]
    for k, name in enumerate(names):
        table = pa.table({"id": [f"h{k}", None], **{c: pa.array([str(k), None], pa.string()) for c in VALUES}})
        pq.write_table(table, tmp_path / name)
    found = files.scan_datasets(spark, str(tmp_path))
    assert found.columns == ["source", "id", *VALUES]
    assert {(r["source"], r["id"], r["valeur6"]) for r in found.collect()} == {
        ("a+b c%.mdb", "h0", "0"), ("a+b c%.mdb", None, None), ("run_1.accdb", "h1", "1"), ("run_1.accdb", None, None)
    }


@pytest.mark.parametrize("end", ["", "\n", "\r\n"])
def test_category_lines(spark, tmp_path, end):
    path = tmp_path / "categories.txt"
    path.write_bytes(("WET\nDRY\r\n\nWET\nPaired " + end).encode())
    index = read_categories(files.category_lines(spark, str(path)))
    assert index.n_slots == 5
    assert {(r["category"], r["slot"]) for r in index.table.collect()} == {("WET", 0), ("DRY", 1), ("", 2), ("Paired ", 4)}


def test_empty_category_file_stops_the_run(spark, tmp_path):
    (tmp_path / "categories.txt").write_text("")
    with pytest.raises(CategoryError):
        jobs.publish_results(spark, str(data_root() / "sf0.001"), str(tmp_path / "categories.txt"))


def test_merge_writes_reports_and_counts(spark, tmp_path):
    stored = spark.createDataFrame(sheet(("a", "K1", "old"), ("a", "K1", "old"), ("a", None, "old")), SHEET)
    batch = [(5, "a", "k1"), (4, "a", "k2"), (3, "a", "K2"), (2, "b", "k1"), (1, "a", None), (6, "a", None)]
    batch = spark.createDataFrame([(pk, source, key, f"{pk}", *[None] * 5) for pk, source, key in batch], f"pk long, {SHEET}")
    out = str(tmp_path / "first")
    merged = merge.write_merge(stored, batch, out)
    expected = Counter(sheet(("a", "K1", "old"), ("a", "K1", "old"), ("a", None, "old"), ("a", "K2", "3"), ("b", "k1", "2")))
    assert rows_of(merged) == expected == rows_of(merge.merge_staged_rows(stored, batch))
    assert rows_of(spark.read.parquet(f"{out}/duplicate_keys")) == {("a", "k2", 2): 1}
    assert rows_of(spark.read.parquet(f"{out}/existing_keys")) == {("a", "k1"): 1}
    assert rows_of(spark.read.parquet(f"{out}/row_counts")) == {(3, 6, 2, 5): 1}
    again = str(tmp_path / "second")
    assert rows_of(merge.write_merge(merged, batch, again)) == expected
    assert rows_of(spark.read.parquet(f"{again}/row_counts")) == {(5, 6, 0, 5): 1}


def test_merge_into_nothing(spark, tmp_path):
    none = spark.createDataFrame([], SHEET)
    batch = spark.createDataFrame([], f"pk long, {SHEET}")
    assert merge.write_merge(none, batch, str(tmp_path / "out")).count() == 0
    assert rows_of(spark.read.parquet(str(tmp_path / "out/row_counts"))) == {(0, 0, 0, 0): 1}


def test_append_parts_the_new_table_from_the_skipped_rows(spark, tmp_path):
    folder = str(data_root() / "odd")
    stored, batch = tables.stored_rows(spark, folder), tables.batch_rows(spark, folder)
    merge.write_append(stored, batch, str(tmp_path / "out"))
    kept, skipped = (spark.read.parquet(str(tmp_path / f"out/kept={k}")) for k in ("true", "false"))
    columns = ["source", "id", *VALUES]
    assert rows_of(kept.select(columns)) == rows_of(merge.merge_staged_rows(stored, batch))
    assert rows_of(kept.select(columns)) + rows_of(skipped.select(columns)) == rows_of(stored.union(batch.select(columns)))
    assert skipped.filter("origin = 'stored'").count() == 0 < skipped.count()


def test_results_are_replaced_by_dataset(spark, tmp_path):
    path = str(tmp_path / "results")
    first = spark.createDataFrame(sheet(("a", "x", "1"), ("a", "x", "1"), ("", "y", "2"), ("7", "z", "3")), SHEET)
    second = spark.createDataFrame(sheet(("a", "x", "9"), ("c", None, "4")), SHEET)
    files.write_results(first, path)
    for _ in range(2):
        files.write_results(second, path)
        expected = Counter(sheet(("a", "x", "9"), ("", "y", "2"), ("7", "z", "3"), ("c", None, "4")))
        assert rows_of(files.read_by_dataset(spark, path, first.schema)) == expected


def test_sorted_table_gives_wanted_datasets(spark, tmp_path):
    path = str(tmp_path / "sheets")
    rows = spark.createDataFrame(sheet(("a", "x", "1"), ("a", "x", "1"), ("", "y", "2"), ("7", None, "3")), SHEET)
    files.write_sorted(rows, path)
    assert rows_of(files.read_by_dataset(spark, path, rows.schema)) == rows_of(rows)
    only = spark.createDataFrame([("a",), ("",), ("none",)], "source string")
    wanted = Counter(sheet(("a", "x", "1"), ("a", "x", "1"), ("", "y", "2")))
    assert rows_of(files.read_by_dataset(spark, path, rows.schema, only)) == wanted
    assert not [p for p in (tmp_path / "sheets").iterdir() if p.is_dir()]


def test_scan_that_fills_most_cores_is_not_shuffled(spark):
    cores = spark.sparkContext.defaultParallelism
    busy = spark.range(0, 100, 1, max(1, cores - 1))
    assert tables.spread(busy) is busy
    assert tables.spread(spark.range(0, 100, 1, 1)).rdd.getNumPartitions() == cores


def test_each_dataset_gets_its_rows_file_alone(spark, tmp_path):
    """Checksum files would double the number of files, and each takes longer to make than a small dataset."""
    path = tmp_path / "results"
    files.write_results(spark.createDataFrame(sheet(("a", "k", "1"), ("b", "k", "1")), SHEET), str(path))
    files.write_results(spark.createDataFrame(sheet(("b", "k", "2")), SHEET), str(path))
    assert [f.suffix for name in "ab" for f in (path / f"dataset={name}").iterdir()] == [".parquet"] * 2
    found = files.read_by_dataset(spark, str(path), tables.sheet_schema())
    assert rows_of(found) == Counter(sheet(("a", "k", "1"), ("b", "k", "2")))
