"""The whole consolidation on a small hand-made dataset and one-change variants of it.

The expected rows were worked out by hand from the rules: families fold by
prefix, means round half to even, names pack by category, unmapped rows
pass through unchanged.
"""

from __future__ import annotations

import dataclasses

import pytest

from sheetfold.config import DEFAULT
from sheetfold.operators.mapping import DictionaryError
from sheetfold.operators.pack import CategoryError
from sheetfold.plans.consolidate import consolidate

SRC = "golden.accdb"
HEADER = ("Flop_hand", "RAISE 50", "RAISE 100", "CALL", "FOLD", None, None)
ROWS = [
    ("h1", "10", "20", "30", "40", None, None),
    ("h2", "5", "10", "41", "45", None, None),
    ("h3", "1.25", "2.25", "96.5", None, None, None),
    ("h4", "0", "0", "100", "0", None, None),
    ("h5", "7", "1", "2", "90", None, None),
    ("h6", "3", "3", "4", "90", None, None),
    ("u1", "-1", "x", "3", "4", None, None),
]
KEY_MAP = [
    ("h1", "AA_A"),
    ("h2", "AA_A"),
    ("h2", "ZZ_A"),
    ("h3", "AA_C"),
    ("h4", "K_Q_B"),
    ("h5", "solo"),
    ("h6", "JJ_Z"),
    ("h9", "QQ_A"),
]
EXPECTED = {
    ("Flop_hand", "RAISE", "CALL", "FOLD", None, None, None, "header"),
    ("AA", "22__4", "36__96", "42__", None, None, None, "packed"),
    ("K_Q", "_0_", "_100_", "_0_", None, None, None, "packed"),
    ("solo", "8", "2", "90", None, None, None, "as_is"),
    ("JJ_Z", "6", "4", "90", None, None, None, "as_is"),
    ("u1", "-1", "x", "3", "4", None, None, "unmapped"),
}
SHEET = "source string, id string, valeur1 string, valeur2 string, valeur3 string, valeur4 string, valeur5 string, valeur6 string"


def frames(spark, header=HEADER, rows=ROWS, key_map=KEY_MAP, categories=("A", "B", "C"), source=SRC, extra=()):
    sheet = [(source, *header)] if header else []
    sheet += [(source, *r) for r in rows] + list(extra)
    return (
        spark.createDataFrame(sheet, SHEET),
        spark.createDataFrame(key_map, "id string, name string"),
        spark.createDataFrame(list(enumerate(categories)), "slot int, category string"),
    )


def run(spark, settings=DEFAULT, **kw):
    out = consolidate(*frames(spark, **kw), settings=settings)
    result = {tuple(r)[1:] for r in out.result.collect()}
    verdicts = {r["source"]: (r["status"], r["reason"]) for r in out.verdicts.collect()}
    return result, verdicts, out


def replace_row(rid, **cells):
    rows = []
    for r in ROWS:
        if r[0] == rid:
            r = list(r)
            for k, v in cells.items():
                r[int(k[-1])] = v
            r = tuple(r)
        rows.append(r)
    return rows


def test_golden(spark):
    result, verdicts, _ = run(spark)
    assert verdicts == {SRC: ("accepted", None)}
    assert result == EXPECTED


def test_keep_source_header(spark):
    result, _, _ = run(spark, dataclasses.replace(DEFAULT, keep_source_header=True))
    assert result == EXPECTED | {("Flop_hand", "RAISE 50", "RAISE 100", "CALL", "FOLD", None, None, "unmapped")}


@pytest.mark.parametrize(
    "change, reason",
    [
        ({"rows": ROWS + [("h1", "10", "20", "30", "40", None, None)]}, "duplicate_key"),
        ({"rows": ROWS + [("H1", "10", "20", "30", "40", None, None)]}, "duplicate_key"),
        ({"rows": ROWS + [(None, "1", "1", "1", "1", None, None)]}, "null_key"),
        ({"rows": ROWS + [("Flop_Turn_hand", "BET 1", None, None, None, None, None)]}, "multiple_headers"),
        ({"header": None}, "missing_header"),
        ({"header": ("Flop_hand", None, None, None, None, None, None)}, "empty_header"),
        ({"rows": replace_row("h1", v1="-3")}, "negative"),
        ({"rows": replace_row("h1", v1="-0")}, "negative"),
        ({"rows": replace_row("h1", v1="1e-3")}, "negative"),
        ({"rows": replace_row("h1", v1="abc")}, "not_numeric"),
        ({"rows": replace_row("h1", v1="NaN")}, "not_numeric"),
        ({"rows": replace_row("h1", v1="1d")}, "not_numeric"),
        ({"rows": replace_row("h1", v1="")}, "not_numeric"),
        ({"rows": replace_row("h1", v6="abc")}, "not_numeric"),
        ({"rows": replace_row("h1", v1=None)}, "null_family_value"),
        ({"rows": replace_row("h5", v3="32767.5")}, "overflow"),
        ({"rows": replace_row("h5", v3="1e20")}, "overflow"),
        ({"rows": replace_row("h1", v1="1e400")}, "overflow"),
        ({"rows": replace_row("h1", v1="9e18", v2="9e18")}, "overflow"),
        ({"header": ("Flop_hand", "RAISE 50", "FOLD", "CALL", "FOLD", None, None)}, "duplicate_label"),
        ({"key_map": KEY_MAP[:5] + [("h5", "AA")] + KEY_MAP[6:]}, "key_collision"),
    ],
)
def test_rejections(spark, change, reason):
    result, verdicts, _ = run(spark, **change)
    assert verdicts == {SRC: ("rejected", reason)}
    assert result == set()


def test_null_as_zero(spark):
    settings = dataclasses.replace(DEFAULT, null_as_zero=True)
    result, verdicts, _ = run(spark, settings, rows=replace_row("h1", v1=None))
    assert verdicts[SRC] == ("accepted", None)
    assert ("AA", "18__4", "36__96", "42__", None, None, None, "packed") in result


def test_overflow_boundary(spark):
    result, verdicts, _ = run(spark, rows=replace_row("h5", v3="32767.4"))
    assert verdicts[SRC] == ("accepted", None)
    assert ("solo", "8", "32767", "90", None, None, None, "as_is") in result


def test_null_label_drops_column(spark):
    result, _, _ = run(spark, header=("Flop_hand", "RAISE 50", None, "CALL", "FOLD", None, None))
    assert ("solo", "7", "2", "90", None, None, None, "as_is") in result


def test_prefix_is_case_sensitive(spark):
    result, _, _ = run(spark, header=("Flop_hand", "RAISE 50", "Raise 100", "CALL", "FOLD", None, None))
    assert ("Flop_hand", "RAISE", "Raise 100", "CALL", "FOLD", None, None, "header") in result
    assert ("solo", "7", "1", "2", "90", None, None, "as_is") in result


def test_first_null_measure_ends_row(spark):
    header = ("Flop_hand", "RAISE 50", "CHECK", "CALL", "FOLD", None, None)
    rows = replace_row("h5", v2=None)
    result, _, _ = run(spark, header=header, rows=rows)
    assert ("solo", "7", None, None, None, None, None, "as_is") in result
    keep = dataclasses.replace(DEFAULT, stop_at_null=False)
    result, _, _ = run(spark, keep, header=header, rows=rows)
    assert ("solo", "7", None, "2", "90", None, None, "as_is") in result


def test_packed_key_equal_to_unmapped_id_is_kept(spark):
    rows = [r if r[0] != "u1" else ("AA", *r[1:]) for r in ROWS]
    result, verdicts, out = run(spark, rows=rows)
    assert verdicts[SRC] == ("accepted", None)
    assert sum(1 for r in result if r[0] == "AA") == 2
    warnings = {(r["subject"], r["warning"]) for r in out.warnings.collect()}
    assert ("AA", "result_vs_unmapped") in warnings
    assert ("solo", "no_underscore") in warnings and ("JJ_Z", "unknown_category") in warnings


def test_repeated_category_takes_first_slot(spark):
    result, _, _ = run(spark, categories=("A", "B", "C", "A"))
    assert ("AA", "22__4_", "36__96_", "42___", None, None, None, "packed") in result


def test_long_name_is_cut(spark):
    long_name = "n" * 300
    key_map = KEY_MAP[:5] + [("h5", long_name)] + KEY_MAP[6:]
    sheets, km, cats = frames(spark, key_map=key_map)
    out = consolidate(sheets, km, cats)
    ids = {r["id"] for r in out.result.collect()}
    assert "n" * 255 in ids
    assert {r["name"] for r in km.collect()} >= {long_name}


def test_bad_dataset_leaves_others_unchanged(spark):
    other = [("bad.accdb", "Flop_hand", "RAISE 1", None, None, None, None, None), ("bad.accdb", "h1", "-5", None, None, None, None, None)]
    out = consolidate(*frames(spark, extra=other))
    verdicts = {r["source"]: r["reason"] for r in out.verdicts.collect()}
    assert verdicts == {SRC: None, "bad.accdb": "negative"}
    assert {tuple(r)[1:] for r in out.result.collect()} == EXPECTED
    assert {r["source"] for r in out.result.collect()} == {SRC}
    bad = [(r["source"], r["id"], r["column"], r["reason"]) for r in out.bad_cells.collect()]
    assert bad == [("bad.accdb", "h1", "valeur1", "negative")]


def test_empty_category_list_stops(spark):
    with pytest.raises(CategoryError):
        consolidate(*frames(spark, categories=()))


def test_unnamed_dictionary_id_stops(spark):
    with pytest.raises(DictionaryError):
        consolidate(*frames(spark, key_map=KEY_MAP + [("h7", None)]))
