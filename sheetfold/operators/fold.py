"""Folding value columns into measures by each dataset's plan.

Measure k of a row is the sum of the values of the input columns that the
dataset's plan assigns to output label k.  The plan arrives on every row as
small integers (a bit set of input columns per output), so the fold is plain
arithmetic inside generated code, with no per-row array work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetfold.config import DEFAULT, Settings
from sheetfold.functions.cells import CELL_DECIMAL, cell_number, fitting
from sheetfold.plans.joins import broadcast_if_small


def plan_columns(settings: Settings = DEFAULT) -> list[str]:
    cols = ["source", "n_labels"]
    for k in range(1, settings.width + 1):
        cols += [f"mask_{k}", f"family_{k}"]
    return cols


def _parsed(c: str) -> str:
    return f"_num_{c}"


def _measure(k: int, settings: Settings, null_as_zero: bool) -> Column:
    """Sum of the parsed cells of output k's input columns (``_num_*`` columns)."""
    mask = F.col(f"mask_{k}")
    total = None
    single = None
    for j, c in enumerate(settings.value_columns, start=1):
        value = F.col(_parsed(c))
        if null_as_zero:
            value = F.when(F.col(f"family_{k}") & F.col(c).isNull(), F.lit(0).cast(CELL_DECIMAL)).otherwise(value)
        term = F.when((mask.bitwiseAND(F.lit(1 << (j - 1)))) != 0, value).otherwise(F.lit(0).cast(CELL_DECIMAL))
        total = term if total is None else total + term
        # An output fed by one column (a lone label, or a family with one
        # column) is that column's value: no decimal additions are needed.
        alone = mask == F.lit(1 << (j - 1))
        single = F.when(alone, value) if single is None else single.when(alone, value)
    return F.when(F.lit(k) <= F.col("n_labels"), single.otherwise(fitting(total)))


def _null_family_cell(settings: Settings) -> Column:
    """True when a cell of a family column is NULL in this row."""
    cond = F.lit(False)
    for j, c in enumerate(settings.value_columns, start=1):
        in_family = F.lit(False)
        for k in range(1, settings.width + 1):
            in_family = in_family | (
                F.col(f"family_{k}") & (F.col(f"mask_{k}").bitwiseAND(F.lit(1 << (j - 1))) != 0)
            )
        cond = cond | (in_family & F.col(c).isNull())
    return cond


def attach_plans(rows: DataFrame, plans: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Join data rows to their dataset's plan; the plan side is one row per dataset.

    The plan table is broadcast when its row count is within the bound
    checked by ``broadcast_if_small``; beyond that it is a shuffle join on
    ``source``, where adaptive execution splits a dominant dataset.
    """
    return rows.join(broadcast_if_small(plans.select(*plan_columns(settings))), "source")


def fold_planned(planned: DataFrame, settings: Settings = DEFAULT, null_as_zero: bool = False) -> DataFrame:
    """Measures ``m1..mN`` of rows that already carry their plan columns.

    Keeps every other column, adds ``null_family`` (a family cell is NULL),
    and drops the plan columns except ``n_labels``.
    """
    # Each cell is parsed once, in a projection of its own: every measure
    # reads the parsed value, so the pattern test and the decimal cast run
    # once per cell rather than once per cell and measure.
    parsed = planned.select("*", *[cell_number(F.col(c)).alias(_parsed(c)) for c in settings.value_columns])
    measures = [_measure(k, settings, null_as_zero).alias(f"m{k}") for k in range(1, settings.width + 1)]
    keep = [c for c in planned.columns if c not in plan_columns(settings) or c in ("source", "n_labels")]
    keep = [c for c in keep if c not in settings.value_columns]
    return parsed.select(*keep, *measures, _null_family_cell(settings).alias("null_family"))


def fold_families(
    rows: DataFrame, plans: DataFrame, settings: Settings = DEFAULT, null_as_zero: bool = False
) -> DataFrame:
    """Fold data rows (header rows already removed) by their dataset's plan."""
    return fold_planned(attach_plans(rows, plans, settings), settings, null_as_zero)


def null_family_values(planned: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """One row per planned data row and family column whose cell is NULL."""
    entries = []
    for j, c in enumerate(settings.value_columns, start=1):
        in_family = F.lit(False)
        for k in range(1, settings.width + 1):
            in_family = in_family | (
                F.col(f"family_{k}") & (F.col(f"mask_{k}").bitwiseAND(F.lit(1 << (j - 1))) != 0)
            )
        entries.append(F.when(in_family & F.col(c).isNull(), F.lit(c)))
    found = F.filter(F.array(*entries), lambda x: x.isNotNull())
    return (
        planned.select("source", F.col(settings.key_column), F.explode(found).alias("column"))
    )
