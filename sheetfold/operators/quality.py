"""Checks on datasets before they are processed, and per-dataset profiles.

Violations come back as DataFrames, not log lines.  Per-dataset counts are
taken in two steps, first by (source, lower-case id) and then by source, so
a dataset holding a large share of the rows is still spread over many
tasks, and repeated ids are counted without a distinct aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetfold.config import DEFAULT, PRE_CHECK_REASONS, Settings
from sheetfold.functions.cells import id_key, is_header_id, is_numeric_text
from sheetfold.operators.mapping import dictionary_index
from sheetfold.plans.joins import broadcast_if_small

# Largest dictionary (ids) joined to the rows by broadcast; a dictionary row
# is an id and a name of at most a few hundred bytes.
DICTIONARY_BROADCAST_ROWS = 100_000


def bad_cell_reason(cell: Column) -> Column:
    """'negative' when the text holds a minus sign, 'not_numeric' when it is no number."""
    return F.when(cell.isNull(), F.lit(None).cast("string")).when(cell.contains("-"), F.lit("negative")).when(
        ~is_numeric_text(cell), F.lit("not_numeric")
    )


def flag_rows(sheets: DataFrame, index: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Sheet rows with ``id_key``, ``is_header``, ``mapped`` and the new ``name``.

    ``index`` is ``dictionary_index`` of the dictionary: one row per id, so
    the left join keeps every input row exactly once.  ``mapped`` says the
    dictionary has the id of a data row; ``name`` is its repaired name (NULL
    when unmapped or when all its names are NULL).  One join serves the
    checks, the fold and the pass-through of unmapped rows.

    Header rows are not looked up.  Every dataset has the same few header
    ids, and may have many rows without id; so that these do not meet in a
    few tasks, they are joined by dataset (``look_up``) and match nothing.
    """
    extra = [c for c in ("spelling",) if c in index.columns]
    # A dictionary of checked size is broadcast so the rows keep their
    # partitioning; a larger one is left to the planner (a shuffle join that
    # adaptive execution may split where an id is hot).
    keys = index.select(F.col("id_key").alias("look_up"), "name", *extra, F.lit(True).alias("mapped"))
    keys = broadcast_if_small(keys, DICTIONARY_BROADCAST_ROWS)
    key = F.col(settings.key_column)
    is_header = is_header_id(key, settings.header_ids)
    alone = is_header | key.isNull()
    # The key is part of the join's condition and no column, so that rows are not shuffled with copies of their id.
    look_up = F.when(alone, F.concat(F.lit("\0"), "source")).otherwise(id_key(key))
    return sheets.join(keys, look_up == F.col("look_up"), "left").select(
        *sheets.columns,
        id_key(key).alias("id_key"),
        is_header.alias("is_header"),
        (~alone & F.coalesce(F.col("mapped"), F.lit(False))).alias("mapped"),
        *(F.when(~alone, F.col(c)).alias(c) for c in ("name", *extra)),
    )


def _any_cell(settings: Settings, pred) -> Column:
    cond = F.lit(False)
    for c in settings.value_columns:
        cond = cond | F.coalesce(pred(F.col(c)), F.lit(False))
    return cond


def check_unique_key(sheets: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per dataset: rows, NULL ids and surplus repeated ids (ignoring case)."""
    per_key = sheets.groupBy("source", id_key(F.col(settings.key_column)).alias("k")).agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        per_key.groupBy("source")
        .agg(
            F.sum("n").alias("n_rows"),
            F.coalesce(F.sum(F.when(F.col("k").isNull(), F.col("n"))), F.lit(0)).alias("n_null_keys"),
            F.coalesce(F.sum(F.when(F.col("k").isNotNull(), F.col("n") - 1)), F.lit(0)).alias("n_duplicate_keys"),
        )
        .withColumn("is_key", (F.col("n_null_keys") == 0) & (F.col("n_duplicate_keys") == 0))
    )


def check_header_count(sheets: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per dataset: header rows over all header ids, and whether there are too many."""
    flag = is_header_id(F.col(settings.key_column), settings.header_ids)
    return (
        sheets.groupBy("source")
        .agg(F.count_if(flag).alias("n_headers"))
        .withColumn("too_many", F.col("n_headers") > 1)
    )


def check_values(mapped_data: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Every bad cell of mapped data rows: source, id, column, value, reason."""
    cells = F.array(
        *[
            F.struct(F.lit(c).alias("column"), F.col(c).alias("value"), bad_cell_reason(F.col(c)).alias("reason"))
            for c in settings.value_columns
        ]
    )
    bad = F.filter(cells, lambda x: x["reason"].isNotNull())
    return mapped_data.select("source", F.col(settings.key_column), F.explode(bad).alias("b")).select(
        "source",
        settings.key_column,
        F.col("b.column").alias("column"),
        F.col("b.value").alias("value"),
        F.col("b.reason").alias("reason"),
    )


def pre_check_stats(flagged: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per dataset, the facts behind the checks a file gets before processing.

    ``flagged`` comes from ``flag_rows``.  Columns: n_rows, n_null_keys,
    n_duplicate_keys, n_headers, header (the row when there is exactly one),
    has_negative and has_not_numeric (in mapped data rows).
    """
    checked = F.col("mapped") & ~F.col("is_header")
    neg = checked & _any_cell(settings, lambda c: c.contains("-"))
    nonnum = checked & _any_cell(settings, lambda c: c.isNotNull() & ~is_numeric_text(c))
    # Every buffer here is a count or a flag, so both steps are hash
    # aggregations that combine map-side.
    per_key = flagged.groupBy("source", "id_key").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("is_header")).alias("h"),
        F.max(neg).alias("neg"),
        F.max(nonnum).alias("nonnum"),
    )
    counts = per_key.groupBy("source").agg(
        F.sum("n").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("id_key").isNull(), F.col("n"))), F.lit(0)).alias("n_null_keys"),
        F.coalesce(F.sum(F.when(F.col("id_key").isNotNull(), F.col("n") - 1)), F.lit(0)).alias("n_duplicate_keys"),
        F.sum("h").alias("n_headers"),
        F.max("neg").alias("has_negative"),
        F.max("nonnum").alias("has_not_numeric"),
    )
    # The header row itself is taken from header rows only, a few per dataset.
    labels = F.array(*[F.col(c) for c in settings.value_columns])
    header = F.struct(F.col(settings.key_column).alias("id"), labels.alias("labels"))
    headers = (
        flagged.filter(F.col("is_header"))
        .groupBy("source")
        .agg(F.count(F.lit(1)).alias("_nh"), F.first(header).alias("header"))
        .select("source", F.when(F.col("_nh") == 1, F.col("header")).alias("header"))
    )
    return counts.join(headers, "source", "left").select(
        "source", "n_rows", "n_null_keys", "n_duplicate_keys", "n_headers", "header", "has_negative", "has_not_numeric"
    )


def pre_check_reason(stats: DataFrame) -> Column:
    """First failing pre-processing check, in the order the source tests them."""
    tests = {
        "null_key": F.col("n_null_keys") > 0,
        "duplicate_key": F.col("n_duplicate_keys") > 0,
        "multiple_headers": F.col("n_headers") > 1,
        "negative": F.col("has_negative"),
        "not_numeric": F.col("has_not_numeric"),
    }
    out = None
    for reason in PRE_CHECK_REASONS:
        cond = tests[reason]
        out = F.when(cond, F.lit(reason)) if out is None else out.when(cond, F.lit(reason))
    return out


def verdict_columns(reason: Column) -> list[Column]:
    return [
        F.when(reason.isNull(), F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"),
        reason.alias("reason"),
    ]


def validate_datasets(sheets: DataFrame, key_map: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """One verdict per dataset from the checks a new file gets before processing."""
    stats = pre_check_stats(flag_rows(sheets, dictionary_index(key_map, settings), settings), settings)
    return stats.select("source", *verdict_columns(pre_check_reason(stats)))


def source_profile(sheets: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per dataset: rows, headers, distinct ids (ignoring case) and cell kinds."""
    flag = is_header_id(F.col(settings.key_column), settings.header_ids)
    data = ~flag
    null_cells = sum(F.when(data & F.col(c).isNull(), 1).otherwise(0) for c in settings.value_columns)
    num_cells = sum(F.when(data & F.coalesce(is_numeric_text(F.col(c)), F.lit(False)), 1).otherwise(0) for c in settings.value_columns)
    text_cells = sum(
        F.when(data & F.col(c).isNotNull() & ~is_numeric_text(F.col(c)), 1).otherwise(0) for c in settings.value_columns
    )
    per_key = sheets.groupBy("source", id_key(F.col(settings.key_column)).alias("k")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(flag).alias("h"),
        F.sum(null_cells).alias("nc"),
        F.sum(num_cells).alias("nn"),
        F.sum(text_cells).alias("nt"),
    )
    return per_key.groupBy("source").agg(
        F.sum("n").alias("n_rows"),
        F.sum("h").alias("n_headers"),
        F.count("k").alias("n_ids"),
        F.sum("nc").cast("bigint").alias("n_null_cells"),
        F.sum("nn").cast("bigint").alias("n_numeric_cells"),
        F.sum("nt").cast("bigint").alias("n_text_cells"),
    )


def approx_distinct_ids(sheets: DataFrame, settings: Settings = DEFAULT, precision: int = 14) -> DataFrame:
    """Estimate of distinct ids per dataset, ignoring case, by a sketch of 2 ** ``precision`` registers.

    The sketch lists few ids exactly, so small datasets are counted as well as large ones.
    """
    sketch = F.hll_sketch_agg(id_key(F.col(settings.key_column)), precision)
    estimate = F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0))
    return sheets.groupBy("source").agg(estimate.cast("double").alias("approx_ids"))


def mapping_coverage(flagged: DataFrame) -> DataFrame:
    """Per dataset: data rows, mapped and unmapped ones, and the mapped share."""
    data = ~F.col("is_header")
    return (
        flagged.groupBy("source")
        .agg(F.count_if(data).alias("n_data"), F.count_if(data & F.col("mapped")).alias("n_mapped"))
        .withColumn("n_unmapped", F.col("n_data") - F.col("n_mapped"))
        .withColumn(
            "share_mapped",
            F.when(F.col("n_data") > 0, F.col("n_mapped").cast("double") / F.col("n_data").cast("double")),
        )
        .select("source", "n_data", "n_mapped", "n_unmapped", "share_mapped")
    )


def unmapped_id_ranking(unmapped_data: DataFrame, settings: Settings = DEFAULT, top: int = 100) -> DataFrame:
    """The ``top`` unmapped ids found in the most datasets, then the most rows.

    ``unmapped_data`` holds non-header rows the dictionary lacks.  Only the
    top rows reach the final ranking window, so its single partition stays
    at ``top`` rows whatever the data size.
    """
    per_id = (
        unmapped_data.filter(F.col(settings.key_column).isNotNull())
        .groupBy(id_key(F.col(settings.key_column)).alias("id_lower"))
        .agg(F.count_distinct("source").alias("n_sources"), F.count(F.lit(1)).alias("n_rows"))
    )
    order = [F.col("n_sources").desc(), F.col("n_rows").desc(), F.col("id_lower").asc()]
    best = per_id.orderBy(*order).limit(top)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "id_lower", "n_sources", "n_rows"
    )
