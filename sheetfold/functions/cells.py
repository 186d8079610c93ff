"""Cell-level expressions: what counts as a number, keys, header ids, rounding.

Everything here is a Spark Column built from built-in functions, so it stays
inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A cell is a number when it matches this pattern: optional spaces and '+',
# digits with an optional fraction (or a bare fraction), an optional exponent.
# A minus sign is never accepted: negative values are rejected on their own.
NUMERIC_PATTERN = r"^\s*\+?([0-9]+\.?[0-9]*|\.[0-9]+)([eE]\+?[0-9]+)?\s*$"

# Exact type of a cell value and of a folded measure.
CELL_DECIMAL = "decimal(28,9)"
# A number beyond that type counts as the largest value it holds.  That is far out of the range
# of the result's integers, so every sum and mean with it is found too large and none is lost.
LARGEST_CELL = "9999999999999999999.999999999"
LARGEST_MEAN = (1 << 63) - 1
# Wider type for sums of cells, large enough for any fold of six cells.
SUM_DECIMAL = "decimal(30,9)"
# Means below this, more than this margin away from a tie, are rounded in double precision.
FAST_LIMIT = 1e9
FAST_MARGIN = 1e-6


def is_numeric_text(cell: Column) -> Column:
    """True when the text is a number by ``NUMERIC_PATTERN``; NULL for NULL."""
    return cell.rlike(NUMERIC_PATTERN)


def cell_number(cell: Column) -> Column:
    """The exact value of a numeric cell, at most ``LARGEST_CELL``; NULL for other text and NULL."""
    return F.when(is_numeric_text(cell), fitting(cell))


def fitting(value: Column) -> Column:
    """``value`` (never negative) as a cell's exact type; ``LARGEST_CELL`` if it does not fit, NULL for NULL."""
    largest = F.when(value.isNotNull(), F.lit(LARGEST_CELL).cast(CELL_DECIMAL))
    return F.coalesce(value.try_cast(CELL_DECIMAL), largest)


def id_key(col: Column) -> Column:
    """Join and grouping key of an id: ids compare ignoring letter case."""
    return F.lower(col)


def is_header_id(col: Column, header_ids: Iterable[str]) -> Column:
    """True for a header row id (ignoring case); False, never NULL, otherwise."""
    return F.coalesce(F.lower(col).isin([h.lower() for h in header_ids]), F.lit(False))


def ends_with_any(col: Column, suffixes: Iterable[str]) -> Column:
    """True when the text ends with one of the suffixes, case-sensitively."""
    cond = F.lit(False)
    for s in suffixes:
        cond = cond | col.endswith(s)
    return F.coalesce(cond, F.lit(False))


def with_rounded_means(df: DataFrame, pairs: list[tuple[str, str, str]]) -> DataFrame:
    """Add, for each ``(total, count, out)``, ``out`` = ``total / count`` as an integer, ties to even.

    Most means are far from a tie, and for them the quotient in double
    precision rounds to the right integer: below ``FAST_LIMIT`` its error is
    under 1e-6 of a unit, so a fraction more than ``FAST_MARGIN`` away from
    one half decides the rounding on its own.  The rest takes exact integers:
    ``total = q * count + r`` with ``0 <= r < count``, and the result is ``q`` or
    ``q + 1`` by comparing ``2r`` with ``count``; each intermediate has a projection
    of its own so that it is computed once.  Totals are never negative.  A mean
    beyond the integer type gives ``LARGEST_MEAN``; a group without values gives NULL.
    """
    tmp = [f"_rm{i}" for i in range(len(pairs))]
    step = df.select(
        "*",
        *[F.col(t).try_cast(SUM_DECIMAL).alias(f"{x}_s") for x, (t, _, _) in zip(tmp, pairs)],
        *[F.col(c).cast("decimal(20,0)").alias(f"{x}_n") for x, (_, c, _) in zip(tmp, pairs)],
        *[
            F.when(F.col(c) > 0, F.col(t).cast("double") / F.col(c).cast("double")).alias(f"{x}_d")
            for x, (t, c, _) in zip(tmp, pairs)
        ],
    )
    second = []
    for x in tmp:
        s, n, d = F.col(f"{x}_s"), F.col(f"{x}_n"), F.col(f"{x}_d")
        clear = (d < F.lit(FAST_LIMIT)) & (F.abs(d - F.floor(d) - F.lit(0.5)) > F.lit(FAST_MARGIN))
        fast = F.when(clear, F.rint(d).cast("bigint"))
        fits = s.cast("double") < F.lit(9e18) * n.cast("double")
        second.append(fast.alias(f"{x}_f"))
        second.append(F.when(~F.coalesce(clear, F.lit(False)) & fits & (n > 0), F.call_function("div", s, n)).alias(f"{x}_q"))
    step = step.select("*", *second)
    remainders = []
    for x in tmp:
        s, n, q = F.col(f"{x}_s"), F.col(f"{x}_n"), F.col(f"{x}_q")
        remainders.append(F.when(q.isNotNull(), s - (q.cast("decimal(20,0)") * n).cast("decimal(21,0)")).alias(f"{x}_r"))
    step = step.select("*", *remainders)
    outs = []
    for x, (_, _, out) in zip(tmp, pairs):
        n, f, q, r = F.col(f"{x}_n"), F.col(f"{x}_f"), F.col(f"{x}_q"), F.col(f"{x}_r")
        twice = r + r
        exact = (
            F.when(q.isNull(), F.lit(None).cast("bigint"))
            .when(twice > n, q + 1)
            .when(twice < n, q)
            .otherwise(q + (q % 2))
            .cast("bigint")
        )
        too_large = F.when(n > 0, F.lit(LARGEST_MEAN))
        outs.append(F.coalesce(f, exact, too_large).alias(out))
    drop = [f"{x}_{p}" for x in tmp for p in "sndfqr"]
    return step.select("*", *outs).drop(*drop)
