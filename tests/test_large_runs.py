"""Whole runs go over their rows once, and small lists are taken out of them directly."""

from __future__ import annotations

from sheetfold.operators import merge, unpack
from sheetfold.plans.consolidate import consolidate
from test_consolidate import frames


def test_result_is_computed_once_for_its_changes(spark):
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    columns = ", ".join(f"{c} string" for c in merge.sheet_columns())
    stored = spark.createDataFrame([("a", "k1", *"123456"), ("a", None, *"123456")], columns)
    rows = [("a", "K1", *"123456"), ("a", "k2", *"123456"), ("b", None, *"123456")]
    result = spark.createDataFrame(rows, columns).mapInArrow(counted, columns)
    assert {tuple(r) for r in merge.publish_changes(stored, result).collect()} == {("a", 1, 0, 0, 1)}
    assert seen.value == len(rows)


def test_unmapped_rows_come_from_the_pass_that_checks(spark, tmp_path):
    sheets, key_map, categories = frames(spark)
    sheets.write.parquet(str(tmp_path / "sheets"))
    run = consolidate(spark.read.parquet(str(tmp_path / "sheets")), key_map, categories)
    assert run.result.filter("row_kind = 'unmapped'").count() > 0
    assert not [f for f in run.result.inputFiles() if f"{tmp_path.name}/sheets" in f]


def test_only_dropped_places_are_unpacked(spark):
    lines = [[(k, c) for k, c in enumerate(x)] for x in ("ABCA", "CAB")]
    old, new = (spark.createDataFrame(x, "slot int, category string") for x in lines)
    stored = spark.createDataFrame([("a", "k", "1_2__4", "5", None, "_2_3_", "1_2_3_04", "x")], "source string, id string, " + ", ".join(f"valeur{k} string" for k in range(1, 7)))
    lost = unpack.dropped_values(stored, old, new)
    assert [tuple(r) for r in lost.collect()] == [("a", "k", 1, 3, "A", 4)]
    assert "posexplode" not in lost._jdf.queryExecution().optimizedPlan().toString()
    moved = unpack.relayout_results(stored, old, new).first()
    assert tuple(moved) == ("a", "k", "_1_2", "5", None, "3__2", "1_2_3_04", "x")
