"""The whole consolidation over all datasets at once.

Steps: repair the dictionary, check every dataset, fold each dataset's
action families by its header, re-key rows through the dictionary, average
and round per new name, pack names into category slots, append the rows the
dictionary does not know, and publish only the datasets that pass.

All datasets share one plan.  One pass over the sheet rows, joined to the
dictionary, yields headers, checks and means (see ``tally``), which are
stored in the shared checkpoint folder, as are the rows that the dictionary
lacks; a narrow one counts repeated ids.  Only datasets with bad cells are
read again, to list these.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetfold.config import ALL_REASONS, DEFAULT, Settings
from sheetfold.functions.cells import id_key
from sheetfold.operators.fold import attach_plans, fold_planned
from sheetfold.operators.headers import header_problems, header_summary, plan_table, rewrite_header
from sheetfold.operators.mapping import dictionary_index, repair_dictionary, spelling_ranks
from sheetfold.operators.pack import (
    CategoryIndex,
    as_is_vs_packed,
    category_warnings,
    result_vs_unmapped,
    mean_by_key,
    pack_categories,
    read_categories,
)
from sheetfold.operators.quality import check_values, flag_rows
from sheetfold.plans.joins import broadcast_if_small, keep
from sheetfold.plans.tally import dataset_stats, folded_means, tally, unmapped_rows
from sheetfold.sources.files import path_exists, stored, write_results


@dataclass
class Staged:
    """Intermediate tables shared by the result, the verdicts and the reports."""

    sheets: DataFrame
    dictionary: DataFrame
    flagged: DataFrame
    # Header rows and those that the dictionary lacks, with ``is_header``.
    unmapped: DataFrame
    headers: DataFrame
    plans: DataFrame
    means: DataFrame
    index: CategoryIndex
    # Header ids that the dictionary lists, in lower case.
    listed: list[str]

    def rows_of(self, datasets: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
        """The ``flagged`` rows of the ``datasets`` alone, which are chosen before ids are looked up."""
        return flag_rows(self.sheets.join(datasets, "source", "left_semi"), self.dictionary, settings)


def result_columns(settings: Settings = DEFAULT) -> list[str]:
    return ["source", settings.key_column] + settings.value_columns + ["row_kind"]


def _looked_up(sheets: DataFrame, dictionary: DataFrame, settings: Settings) -> tuple[DataFrame, DataFrame, list[str]]:
    """The rows joined to the dictionary, the spellings of its names, and the header ids that it lists."""
    spellings = spelling_ranks(dictionary)
    numbers = broadcast_if_small(spellings.select("name", "spelling"))
    flagged = flag_rows(sheets, dictionary.join(numbers, "name", "left"), settings)
    listed = dictionary.filter(F.col("id_key").isin([h.lower() for h in settings.header_ids])).select("id_key")
    return flagged, spellings, [r["id_key"] for r in listed.collect()]


def stage_checked(sheets: DataFrame, dictionary: DataFrame, index: CategoryIndex, settings: Settings = DEFAULT) -> Staged:
    """Checks, plans and means of all datasets from one pass; the means hold for datasets that pass the checks.

    ``dictionary`` is a ``dictionary_index`` (one row per id).
    """
    flagged, spellings, listed = _looked_up(sheets, dictionary, settings)
    tallied = stored(tally(flagged, settings), "tally")
    stats = keep(dataset_stats(tallied, sheets, settings))
    plans = plan_table(stats.select("source", "n_headers", "header"), settings)
    means = stored(folded_means(tallied, plans, spellings, settings), "means")
    return Staged(sheets, dictionary, flagged, unmapped_rows(tallied, settings), stats, plans, means, index, listed)


def stage_unchecked(sheets: DataFrame, dictionary: DataFrame, index: CategoryIndex, settings: Settings = DEFAULT) -> Staged:
    """Plans and means of all datasets with one labelled header, also of those that fail checks.

    A row with an empty cell in a family has no sum and is left out of the mean, so rows are folded one by one.
    """
    flagged, spellings, listed = _looked_up(sheets, dictionary, settings)
    headers = header_summary(sheets, settings, all_sources=False)
    plans = plan_table(headers, settings)
    named = flagged.filter(F.col("name").isNotNull()).select("source", *settings.value_columns, "name", "spelling")
    folded = fold_planned(attach_plans(named, plans, settings), settings, settings.null_as_zero)
    means = mean_by_key(folded, settings, spellings)
    return Staged(sheets, dictionary, flagged, flagged.filter("not mapped"), headers, plans, means, index, listed)


def assemble(
    staged: Staged, settings: Settings = DEFAULT, keep_source_header: bool = True, only: DataFrame | None = None
) -> DataFrame:
    """Result rows of every planned dataset, or those in ``only``: header, packed and as-is, unmapped.

    Repeats are kept.  With ``keep_source_header`` the input header row is
    carried with the unmapped rows when the dictionary lacks it, as the
    source does; otherwise only the rewritten header appears.
    """
    cols = result_columns(settings)
    key = settings.key_column
    plans = staged.plans.select("source", "header_id", "plan")
    wanted = broadcast_if_small(plans.select("source") if only is None else plans.join(only, "source", "left_semi").select("source"))
    header = rewrite_header(plans, settings).withColumn("row_kind", F.lit("header"))
    packed = (
        pack_categories(staged.means.join(wanted, "source", "left_semi"), staged.index, settings)
        .withColumnRenamed("key", key)
        .withColumnRenamed("kind", "row_kind")
    )
    carried = ~id_key(F.col(key)).isin(staged.listed) if keep_source_header else F.lit(False)
    rows = staged.unmapped.join(wanted, "source", "left_semi")
    unmapped = rows.filter(~F.col("is_header") | carried).withColumn("row_kind", F.lit("unmapped"))
    header = header.select(*cols).join(wanted, "source", "left_semi")
    return header.unionByName(packed.select(*cols)).unionByName(unmapped.select(*cols))


def _first_reason(tests: dict[str, Column]) -> Column:
    out = None
    for reason in ALL_REASONS:
        if reason in tests:
            cond = F.coalesce(tests[reason], F.lit(False))
            out = F.when(cond, F.lit(reason)) if out is None else out.when(cond, F.lit(reason))
    return out


def verdicts(staged: Staged, settings: Settings = DEFAULT) -> DataFrame:
    """One verdict per dataset of ``stage_checked``: accepted, or rejected with the first failing reason.

    Reasons in order: null_key, duplicate_key, multiple_headers, negative,
    not_numeric, missing_header, empty_header, duplicate_label,
    null_family_value, overflow, key_collision.
    """
    means = staged.means
    out_of_range = F.lit(False)
    for k in range(1, settings.width + 1):
        r = F.col(f"r{k}")
        out_of_range = out_of_range | F.coalesce((r < settings.min_value) | (r > settings.max_value), F.lit(False))
    per_source = means.groupBy("source").agg(
        F.max("null_family").alias("null_family"), F.max(out_of_range).alias("overflow")
    )
    clashes = (
        as_is_vs_packed(means, staged.index, settings)
        .select("source")
        .distinct()
        .withColumn("key_collision", F.lit(True))
    )
    faults = header_problems(staged.headers.select("source", "n_headers", "header"), settings)
    joined = (
        staged.headers.join(faults, "source", "left")
        .join(per_source, "source", "left")
        .join(clashes, "source", "left")
    )
    fault = F.col("fault")
    tests = {
        "null_key": F.col("n_null_keys") > 0,
        "duplicate_key": F.col("n_duplicate_keys") > 0,
        "multiple_headers": F.col("n_headers") > 1,
        "negative": F.col("has_negative"),
        "not_numeric": F.col("has_not_numeric"),
        "missing_header": fault == "missing_header",
        "empty_header": fault == "empty_header",
        "duplicate_label": fault == "duplicate_label",
        "overflow": F.col("overflow"),
        "key_collision": F.col("key_collision"),
    }
    if not settings.null_as_zero:
        tests["null_family_value"] = F.col("null_family")
    reason = _first_reason(tests)
    return joined.select(
        "source",
        F.when(reason.isNull(), F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"),
        reason.alias("reason"),
    )


@dataclass
class Consolidation:
    """Outputs of one consolidation run; all are lazy DataFrames."""

    result: DataFrame
    verdicts: DataFrame
    bad_cells: DataFrame
    warnings: DataFrame


def consolidate(
    sheets: DataFrame,
    key_map: DataFrame,
    categories: DataFrame,
    settings: Settings = DEFAULT,
) -> Consolidation:
    """Run the whole job over every dataset in ``sheets``.

    An unusable dictionary or category list stops the run before anything
    is computed for a dataset.  ``result`` holds the rows of accepted
    datasets only (with ``row_kind``); ``verdicts`` one row per dataset;
    ``bad_cells`` the quarantine report of bad mapped values; ``warnings``
    the names kept as they are and result keys equal to unmapped ids.
    """
    repaired = repair_dictionary(key_map, settings, strict=True)
    index = read_categories(categories, settings)
    return consolidate_prepared(sheets, repaired, index, settings)


def consolidate_prepared(
    sheets: DataFrame, repaired: DataFrame, index: CategoryIndex, settings: Settings = DEFAULT
) -> Consolidation:
    """``consolidate`` with a dictionary already repaired and checked, and a loaded category list."""
    staged = stage_checked(sheets, repaired, index, settings)
    verdict = keep(verdicts(staged, settings))
    accepted = verdict.filter(F.col("status") == "accepted").select("source")
    result = assemble(staged, settings, settings.keep_source_header, accepted)
    suspects = broadcast_if_small(staged.headers.filter("has_negative or has_not_numeric").select("source"))
    mapped = staged.flagged.join(suspects, "source", "left_semi").filter("mapped")
    bad = check_values(mapped.select("source", settings.key_column, *settings.value_columns), settings)
    named = staged.flagged.filter(F.col("name").isNotNull()).select("source", "name")
    unmapped_ids = staged.unmapped.filter("not is_header").select("source", settings.key_column)
    warn_names = category_warnings(named, index, settings).select(
        "source", F.col("name").alias("subject"), F.col("warning")
    )
    warn_keys = result_vs_unmapped(staged.means, index, unmapped_ids, settings).select(
        "source", F.col("key").alias("subject"), F.col("kind").alias("warning")
    )
    return Consolidation(
        result=result, verdicts=verdict, bad_cells=bad, warnings=warn_names.unionByName(warn_keys)
    )


def publish(run: Consolidation, sheets: DataFrame, path: str, settings: Settings = DEFAULT) -> None:
    """Write a run: results per accepted dataset, verdicts, and what was found in each judged dataset.

    Only the datasets of this run are replaced.  A rejected dataset keeps the
    result published for it before; all its rows are set aside in ``rejected``
    with the reason.  Results have a folder per dataset, the other tables one
    per run; ``read_reports`` gives the latest of each dataset.
    """
    number = _next_run(sheets.sparkSession, f"{path}/verdicts")
    rejected = run.verdicts.filter(F.col("status") == "rejected").select("source", "reason")
    _write_reports(sheets.join(broadcast_if_small(rejected), "source"), run.verdicts, f"{path}/rejected", number)
    _write_reports(run.bad_cells, run.verdicts, f"{path}/quarantine", number)
    _write_reports(run.warnings, run.verdicts, f"{path}/warnings", number)
    # The verdicts come last, as they tell that the reports of this run are whole.
    _write_reports(run.verdicts, run.verdicts, f"{path}/verdicts", number)
    write_results(run.result, f"{path}/results", settings)


def _next_run(spark: SparkSession, path: str) -> int:
    """One more than the number of the latest run whose verdicts are in ``path``."""
    if not path_exists(spark, path):
        return 1
    return (spark.read.parquet(path).agg(F.max("run")).first()[0] or 0) + 1


def _write_reports(rows: DataFrame, verdicts: DataFrame, path: str, number: int) -> None:
    """Write the ``rows`` of a run, which replace the earlier ones of every judged dataset, also where it has none now.

    To tell which datasets were judged, each gets one more row, marked ``filler``.
    """
    fillers = verdicts.select("source", F.lit(True).alias("filler"))
    marked = rows.withColumn("filler", F.lit(False)).unionByName(fillers, allowMissingColumns=True)
    marked.write.mode("overwrite").parquet(f"{path}/run={number}")


def read_reports(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a table that ``publish`` wrote beside the results: for each dataset those of its latest run."""
    rows = spark.read.parquet(path)
    latest = rows.filter("filler").groupBy("source").agg(F.max("run").alias("run"))
    return rows.filter("not filler").join(latest, ["source", "run"], "left_semi").drop("filler", "run")


def route_datasets(sheets: DataFrame, key_map: DataFrame, categories: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """The verdict of every dataset, including checks known only after averaging."""
    repaired = repair_dictionary(key_map, settings, strict=True)
    return verdicts(stage_checked(sheets, repaired, read_categories(categories, settings), settings), settings)


def assemble_result(sheets: DataFrame, key_map: DataFrame, categories: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Result rows of every dataset with one labelled header, without checks."""
    dictionary = dictionary_index(key_map, settings)
    return assemble(stage_unchecked(sheets, dictionary, read_categories(categories, settings), settings), settings)


def result_row_counts(result: DataFrame) -> DataFrame:
    """Result rows per dataset and row kind."""
    return result.groupBy("source", "row_kind").agg(F.count(F.lit(1)).alias("n_rows"))


def verdict_summary(verdicts: DataFrame, sheets: DataFrame) -> DataFrame:
    """Per status and reason: datasets and sheet rows it covers.

    Shows which check stops the most data.  Row counts are taken per dataset
    first, so the join with the verdicts is one row per dataset on each side.
    """
    rows = sheets.groupBy("source").agg(F.count(F.lit(1)).alias("n_rows"))
    return (
        verdicts.join(rows, "source", "left")
        .groupBy("status", "reason")
        .agg(F.count(F.lit(1)).alias("n_datasets"), F.coalesce(F.sum("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"))
    )
