"""Header rows: telling them apart, turning each into a fold plan, checking them.

A dataset's header row names its value columns.  Labels that start with a
family prefix (``RAI``, ``CAL``, ``BET`` by default) fold into one output
label; any other label stands alone.  The plan of a dataset is computed in
one row per dataset with higher-order array functions, so all datasets are
planned at once with no loop on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetfold.config import DEFAULT, Settings
from sheetfold.functions.cells import is_header_id


def with_header_flag(sheets: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    return sheets.withColumn("is_header", is_header_id(F.col(settings.key_column), settings.header_ids))


def split_header(sheets: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Every input row, unchanged, flagged ``is_header`` (False for NULL ids)."""
    return with_header_flag(sheets, settings)


def header_rows(sheets: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    return sheets.filter(is_header_id(F.col(settings.key_column), settings.header_ids))


def data_rows(sheets: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    return sheets.filter(~is_header_id(F.col(settings.key_column), settings.header_ids))


def _header_struct(settings: Settings) -> Column:
    labels = F.array(*[F.col(c) for c in settings.value_columns])
    return F.struct(F.col(settings.key_column).alias("id"), labels.alias("labels"))


def header_summary(sheets: DataFrame, settings: Settings = DEFAULT, all_sources: bool = True) -> DataFrame:
    """One row per dataset: ``n_headers`` and ``header`` (id and labels).

    ``header`` is the header row when the dataset has exactly one, else NULL.
    With ``all_sources`` every dataset appears, also those without a header;
    otherwise only header rows are read, which is far less to shuffle.
    """
    flag = is_header_id(F.col(settings.key_column), settings.header_ids)
    if all_sources:
        grouped = sheets.groupBy("source").agg(
            F.count_if(flag).alias("n_headers"),
            F.first(F.when(flag, _header_struct(settings)), ignorenulls=True).alias("header"),
        )
    else:
        grouped = (
            sheets.filter(flag)
            .groupBy("source")
            .agg(F.count(F.lit(1)).alias("n_headers"), F.first(_header_struct(settings)).alias("header"))
        )
    return grouped.withColumn("header", F.when(F.col("n_headers") == 1, F.col("header")))


def _family_of(label: Column, settings: Settings) -> Column:
    """Family label for a header label, NULL when it stands alone or is NULL."""
    out = None
    for prefix, family in settings.families:
        cond = label.startswith(prefix)
        out = F.when(cond, F.lit(family)) if out is None else out.when(cond, F.lit(family))
    return out


def plan_table(summary: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Fold plan per dataset with exactly one header row having some label.

    Columns: ``source``, ``header_id``, ``n_labels`` and ``plan``, an array
    of ``(position, label, is_family, columns)`` in output order; ``columns``
    lists the 1-based input columns that feed the label.  Also ``mask_k`` and
    ``family_k`` for k = 1..width: the input columns of output k as a bit set
    and whether output k is a family, which the fold applies per row with
    plain arithmetic.
    """
    width = settings.width
    labels = F.col("header.labels")
    entries = F.transform(
        labels,
        lambda x: F.when(
            x.isNotNull(),
            F.struct(
                F.coalesce(_family_of(x, settings), x).alias("label"),
                _family_of(x, settings).isNotNull().alias("is_family"),
            ),
        ),
    )
    distinct = F.array_distinct(F.filter(entries, lambda e: e.isNotNull()))
    plan = F.transform(
        distinct,
        lambda e, i: F.struct(
            (i + 1).alias("position"),
            e["label"].alias("label"),
            e["is_family"].alias("is_family"),
            F.filter(
                F.sequence(F.lit(1), F.lit(width)),
                lambda j: F.coalesce(F.get(entries, j - 1) == e, F.lit(False)),
            ).alias("columns"),
        ),
    )
    planned = (
        summary.filter(F.col("header").isNotNull())
        .select("source", F.col("header.id").alias("header_id"), plan.alias("plan"))
        .withColumn("n_labels", F.size("plan"))
        .filter(F.col("n_labels") > 0)
    )
    extra = []
    for k in range(1, width + 1):
        entry = F.get(F.col("plan"), k - 1)
        mask = F.aggregate(entry["columns"], F.lit(0), lambda acc, j: acc.bitwiseOR(F.call_function("shiftleft", F.lit(1), j - 1)))
        extra.append(F.coalesce(mask, F.lit(0)).alias(f"mask_{k}"))
        extra.append(F.coalesce(entry["is_family"], F.lit(False)).alias(f"family_{k}"))
    return planned.select("source", "header_id", "n_labels", "plan", *extra)


def header_plan(plans: DataFrame) -> DataFrame:
    """One row per dataset and output label, in output order."""
    return plans.select("source", F.explode("plan").alias("p")).select(
        "source",
        F.col("p.position").alias("position"),
        F.col("p.label").alias("label"),
        F.col("p.is_family").alias("is_family"),
        F.col("p.columns").alias("columns"),
    )


def rewrite_header(plans: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """The result header row per dataset: its id, the output labels, NULL padding."""
    vals = [F.get(F.col("plan"), k - 1)["label"].alias(c) for k, c in enumerate(settings.value_columns, start=1)]
    return plans.select("source", F.col("header_id").alias(settings.key_column), *vals)


def header_problems(summary: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """The header fault of each dataset that has one; at most one per dataset.

    missing_header, multiple_headers, empty_header (every label NULL) or
    duplicate_label (a lone label used in two or more columns).
    """
    labels = F.col("header.labels")
    named = F.filter(labels, lambda x: x.isNotNull())
    lone = F.filter(labels, lambda x: x.isNotNull() & _family_of(x, settings).isNull())
    fault = (
        F.when(F.col("n_headers") == 0, F.lit("missing_header"))
        .when(F.col("n_headers") > 1, F.lit("multiple_headers"))
        .when(F.size(named) == 0, F.lit("empty_header"))
        .when(F.size(lone) != F.size(F.array_distinct(lone)), F.lit("duplicate_label"))
    )
    return summary.select("source", fault.alias("fault")).filter(F.col("fault").isNotNull())


def label_census(plans: DataFrame) -> DataFrame:
    """Per output label: datasets whose plan has it, and input columns feeding it."""
    return (
        header_plan(plans)
        .groupBy("label")
        .agg(
            F.count_distinct("source").alias("n_sources"),
            F.sum(F.size("columns")).cast("bigint").alias("n_columns"),
        )
    )
