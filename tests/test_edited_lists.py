"""Stored results and dictionaries after an edit, on small rows made up for the tests."""

from __future__ import annotations

from sheetfold.operators import mapping, unpack

STORED = "source string, id string, " + ", ".join(f"valeur{k} string" for k in range(1, 7))


def lines(spark, *categories):
    return spark.createDataFrame(list(enumerate(categories)), "slot int, category string")


def test_relayout_moves_packed_values_and_reports_the_rest(spark, tmp_path):
    stored = spark.createDataFrame(
        [("a", "k", "22_7_4", "__", "1_2", "01_2_3", None, "32768_1_1"), ("a", "k", "_7_\n", "raise", "0__32767", "", "5", "-1_2_3")],
        STORED,
    )
    old, new = lines(spark, "DRY", "AIR", "WET"), lines(spark, "NEW", "WET", "DRY")
    got = unpack.write_relayout(stored, old, new, str(tmp_path / "out"))
    assert sorted(tuple(r[2:]) for r in got.collect() if r["valeur5"]) == [("_7_\n", "raise", "_32767_0", "", "5", "-1_2_3")]
    assert [tuple(r[2:]) for r in got.collect() if not r["valeur5"]] == [("_4_22", "__", "1_2", "01_2_3", None, "32768_1_1")]
    dropped = spark.read.parquet(str(tmp_path / "out/dropped_values")).collect()
    assert [tuple(r) for r in dropped] == [("a", "k", 1, 1, "AIR", 7)]
    unfit = spark.read.parquet(str(tmp_path / "out/unfit_cells")).collect()
    assert sorted(r["cell"] for r in unfit) == ["-1_2_3", "01_2_3", "1_2", "32768_1_1", "_7_\n"]


def test_repeated_categories_move_in_order(spark):
    stored = spark.createDataFrame([("a", "k", "1_2_3", None, None, None, None, None)], STORED)
    moved = unpack.relayout_results(stored, lines(spark, "A", "B", "A"), lines(spark, "A", "A", "A", "B"))
    assert moved.first()["valeur1"] == "1_3__2"


def test_equal_dictionaries_change_nothing(spark):
    sheets = spark.createDataFrame([("s", "X1"), ("s", "x1"), ("s", "x2"), ("s", None), ("t", "x3")], "source string, id string")
    old = spark.createDataFrame([("x1", "A"), ("x2", "B"), ("x3", None)], "id string, name string")
    new = spark.createDataFrame([("x1", "b"), ("x2", "B"), ("x3", None)], "id string, name string")
    assert mapping.dictionary_change_impact(sheets, old, old).count() == 0
    got = {tuple(r) for r in mapping.dictionary_change_impact(sheets, old, new).collect()}
    assert got == {("s", "a", 0, 2, 0), ("s", "b", 2, 0, 1)}
