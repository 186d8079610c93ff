"""Column functions: exact half-to-even rounding of means, the numeric-cell pattern, packing slots."""

from __future__ import annotations

import decimal
import random

from pyspark.sql import functions as F
from pyspark.sql import types as T

from sheetfold.functions.cells import LARGEST_CELL, LARGEST_MEAN, cell_number, with_rounded_means
from sheetfold.operators.pack import CategoryIndex, pack_categories

D = decimal.Decimal


def exact_half_even(total: D | None, count: int) -> int | None:
    if total is None or count == 0:
        return None
    return int((total / D(count)).quantize(D(1), rounding=decimal.ROUND_HALF_EVEN))


def sums_frame(spark, rows):
    schema = T.StructType(
        [T.StructField("total", T.DecimalType(38, 9)), T.StructField("n", T.LongType())]
    )
    return spark.createDataFrame(rows, schema)


def test_rounding_matches_exact_arithmetic(spark):
    decimal.getcontext().prec = 60
    rng = random.Random(7)
    rows = [
        (D("45"), 2),  # 22.5 -> 22
        (D("71"), 2),  # 35.5 -> 36
        (D("0.000000001"), 2),
        (D("2.499999999"), 1),
        (D("2.500000001"), 1),
        (D("4999999999.5"), 1),  # beyond the double-precision range: exact path
        (D("1.5"), 1),
        (D("2.5"), 1),
        (D("0"), 3),
        (None, 0),
        (D("99999999999999999999.999999999"), 3),
        (D("1000000000.5"), 1),
        (D("999999999.5"), 1),
        (D("333333333.166666667"), 1),
    ]
    for _ in range(3000):
        n = rng.randint(1, 50)
        # Sums of n values with up to three decimals, many of them exact ties.
        total = sum(D(rng.randint(0, 100000)) / D(rng.choice([1, 2, 4, 8, 1000])) for _ in range(n))
        rows.append((total.quantize(D("0.000000001")), n))
    df = sums_frame(spark, rows)
    staged = with_rounded_means(df, [("total", "n", "r")]).select("total", "n", "r")
    want = {(t, n): exact_half_even(t, n) for t, n in rows}
    for row in staged.collect():
        expected = want[(row["total"], row["n"])]
        if expected is not None and expected >= 2**63:
            expected = LARGEST_MEAN
        assert row["r"] == expected, (row, expected)


def test_numeric_cells(spark):
    # Cell texts as delivered, including the malformed ones the checks must catch.
    cells = ["12", "33.5", " 61.250", "7.50", ".5", "1e3", "+4", "-3", "-0", "1e-3", "abc", "NaN", "1d", "12,5", "$4", "", None]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = {r["c"]: r["v"] for r in df.select("c", cell_number(F.col("c")).alias("v")).collect()}
    assert got["12"] == D("12")
    assert got["33.5"] == D("33.5")
    assert got[" 61.250"] == D("61.25")
    assert got[".5"] == D("0.5")
    assert got["1e3"] == D("1000")
    assert got["+4"] == D("4")
    large = df.limit(1).select(cell_number(F.lit("1e20")).alias("v")).first()["v"]
    assert large == D(LARGEST_CELL)
    for bad in ["-3", "-0", "1e-3", "abc", "NaN", "1d", "12,5", "$4", "", None]:
        assert got[bad] is None, bad


def test_packing_at_any_list_length(spark):
    """A list of three categories and one of 3,000 place the same texts."""
    means = spark.createDataFrame(
        [
            ("s", 3, "K1_A", 1, 5, None, 7, None, None, None),
            ("s", 3, "K1_C", 1, 6, 8, 9, None, None, None),
            ("s", 3, "K2_B", 1, 10, 11, 12, None, None, None),
            ("s", 3, "Alone", 1, 1, 2, 3, None, None, None),
            ("s", 3, "K3_Z", 1, 4, 4, 4, None, None, None),
            ("t", 1, "K1_A", 1, 22, None, None, None, None, None),
        ],
        "source string, n_labels int, name string, n_rows long, r1 long, r2 long, r3 long, r4 long, r5 long, r6 long",
    )
    cats = spark.createDataFrame([(0, "A"), (1, "B"), (2, "C")], "slot int, category string")
    small = CategoryIndex(n_slots=3, table=cats)
    # The same list with further categories that no name uses.
    wide_rows = [(0, "A"), (1, "B"), (2, "C")] + [(i, f"X{i}") for i in range(3, 3_000)]
    wide_cats = spark.createDataFrame(wide_rows, "slot int, category string")
    wide = CategoryIndex(n_slots=len(wide_rows), table=wide_cats)
    a = {tuple(r) for r in pack_categories(means, small).collect()}
    # K1_A is (5, NULL, 7): after its first empty measure the row is blank.
    assert ("s", "K1", "packed", "5__6", "__8", "__9", None, None, None) in a
    assert ("s", "Alone", "as_is", "1", "2", "3", None, None, None) in a
    assert ("s", "K3_Z", "as_is", "4", "4", "4", None, None, None) in a
    assert ("t", "K1", "packed", "22__", None, None, None, None, None) in a
    b = {tuple(r) for r in pack_categories(means, wide).collect()}
    pad = "_" * (len(wide_rows) - 3)
    trimmed = {tuple(v[: -len(pad)] if isinstance(v, str) and v.endswith(pad) and r[2] == "packed" else v for v in r) for r in b}
    assert trimmed == a


def test_caches_are_released_with_their_block(spark):
    from sheetfold.plans.joins import broadcast_if_small, keep, released_caches

    df = spark.range(10)
    with released_caches():
        held = keep(df.selectExpr("id * 2 AS x"))
        small = broadcast_if_small(df.selectExpr("id + 1 AS y"))
        assert held.is_cached
        assert small.count() == 10
    assert not held.is_cached
