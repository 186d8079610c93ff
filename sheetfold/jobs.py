"""Ready-to-run jobs over a folder of stored tables.

Each function takes a Spark session and the folder holding the tables
(``sheet_rows``, ``hand_map``, ``category_slots``, ``inbox_files``,
``stored_rows``, ``batch_rows`` as ``<name>.parquet``) and returns the
job's result as a DataFrame.  The work itself lives in ``operators``,
``plans``, ``sources`` and ``streaming``.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetfold.config import DEFAULT, Settings
from sheetfold.operators import fold, headers, inbox, mapping, merge, pack, quality, unpack
from sheetfold.plans import compare
from sheetfold.plans import consolidate as plan
from sheetfold.plans.joins import released_caches
from sheetfold.sources import files, tables
from sheetfold.streaming import incremental
from sheetfold.streaming.incremental import StreamPaths

# Start of the incremental run reported by ``files_since_cutoff``.
DEFAULT_CUTOFF = dt.datetime(2026, 7, 1, 0, 0, 0)


def _sheets(spark: SparkSession, folder: str) -> DataFrame:
    return tables.sheet_rows(spark, folder)


def _plans(sheets: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    return headers.plan_table(headers.header_summary(sheets, settings, all_sources=False), settings)


def _planned_rows(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    sheets = _sheets(spark, folder)
    return fold.attach_plans(headers.data_rows(sheets, settings), _plans(sheets, settings), settings)


def _means(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    sheets = _sheets(spark, folder)
    index = mapping.dictionary_index(tables.hand_map(spark, folder), settings)
    spellings = mapping.spelling_ranks(index)
    rows = quality.flag_rows(
        headers.data_rows(sheets, settings), index.join(spellings.select("name", "spelling"), "name", "left"), settings
    )
    named = rows.filter(F.col("name").isNotNull()).select(
        "source", settings.key_column, *settings.value_columns, "name", "spelling"
    )
    folded = fold.fold_families(named, _plans(sheets, settings), settings)
    return pack.mean_by_key(folded, settings, spellings)


def _index(spark: SparkSession, folder: str) -> pack.CategoryIndex:
    return pack.read_categories(tables.category_slots(spark, folder))


def _delivery(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The sheets of datasets with accepted endings, the dictionary and the category list."""
    sheets = files.accepted_datasets(_sheets(spark, folder))
    return sheets, tables.hand_map(spark, folder), tables.category_slots(spark, folder)


# Headers and folding


def split_header(spark: SparkSession, folder: str) -> DataFrame:
    return headers.split_header(_sheets(spark, folder))


def header_plan(spark: SparkSession, folder: str) -> DataFrame:
    return headers.header_plan(_plans(_sheets(spark, folder)))


def rewrite_header(spark: SparkSession, folder: str) -> DataFrame:
    return headers.rewrite_header(_plans(_sheets(spark, folder)))


def header_problems(spark: SparkSession, folder: str) -> DataFrame:
    return headers.header_problems(headers.header_summary(_sheets(spark, folder)))


def label_census(spark: SparkSession, folder: str) -> DataFrame:
    return headers.label_census(_plans(_sheets(spark, folder)))


def fold_families(spark: SparkSession, folder: str) -> DataFrame:
    s = DEFAULT
    folded = fold.fold_planned(_planned_rows(spark, folder, s), s)
    return folded.select("source", s.key_column, *s.measure_columns)


def null_family_values(spark: SparkSession, folder: str) -> DataFrame:
    s = DEFAULT
    sheets = _sheets(spark, folder)
    mapped = mapping.filter_mapped(headers.data_rows(sheets, s), tables.hand_map(spark, folder), s)
    return fold.null_family_values(fold.attach_plans(mapped, _plans(sheets, s), s), s)


# Dictionary


def repair_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    return mapping.repair_dictionary(tables.hand_map(spark, folder)).select("id", "name")


def rekey(spark: SparkSession, folder: str) -> DataFrame:
    return mapping.rekey_data_rows(_sheets(spark, folder), tables.hand_map(spark, folder))


def filter_mapped(spark: SparkSession, folder: str) -> DataFrame:
    return mapping.filter_mapped(_sheets(spark, folder), tables.hand_map(spark, folder))


def passthrough_unmapped(spark: SparkSession, folder: str) -> DataFrame:
    return mapping.passthrough_unmapped(_sheets(spark, folder), tables.hand_map(spark, folder))


def dictionary_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return mapping.dictionary_conflicts(tables.hand_map(spark, folder))


def unused_dictionary_entries(spark: SparkSession, folder: str) -> DataFrame:
    return mapping.unused_dictionary_entries(tables.hand_map(spark, folder), _sheets(spark, folder))


def dictionary_fanin(spark: SparkSession, folder: str) -> DataFrame:
    return mapping.dictionary_fanin(tables.hand_map(spark, folder))


def unmapped_id_ranking(spark: SparkSession, folder: str) -> DataFrame:
    sheets = headers.data_rows(_sheets(spark, folder))
    return quality.unmapped_id_ranking(mapping.passthrough_unmapped(sheets, tables.hand_map(spark, folder)))


def mapping_coverage(spark: SparkSession, folder: str) -> DataFrame:
    index = mapping.dictionary_index(tables.hand_map(spark, folder))
    return quality.mapping_coverage(quality.flag_rows(_sheets(spark, folder), index))


# Averaging and packing


def mean_by_key(spark: SparkSession, folder: str) -> DataFrame:
    means = _means(spark, folder)
    return means.select("source", "name", "n_rows", *DEFAULT.rounded_columns)


def overflow_report(spark: SparkSession, folder: str) -> DataFrame:
    return pack.overflow_report(_means(spark, folder))


def split_key(spark: SparkSession, folder: str) -> DataFrame:
    return pack.split_key(tables.hand_map(spark, folder), _index(spark, folder))


def pack_categories(spark: SparkSession, folder: str) -> DataFrame:
    return pack.pack_categories(_means(spark, folder), _index(spark, folder))


def slot_fill_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per category line, the share of packed keys with a name in its slot."""
    return pack.slot_fill_rate(_means(spark, folder), _index(spark, folder), tables.category_slots(spark, folder))


def category_warnings(spark: SparkSession, folder: str) -> DataFrame:
    pairs = mapping.rekey_data_rows(_sheets(spark, folder), tables.hand_map(spark, folder))
    return pack.category_warnings(pairs, _index(spark, folder))


def key_collision_report(spark: SparkSession, folder: str) -> DataFrame:
    s = DEFAULT
    unmapped = mapping.passthrough_unmapped(headers.data_rows(_sheets(spark, folder), s), tables.hand_map(spark, folder), s)
    return pack.key_collisions(_means(spark, folder), _index(spark, folder), unmapped, s)


def read_categories(spark: SparkSession, folder: str) -> DataFrame:
    return _index(spark, folder).as_table()


# Checks and profiles


def check_unique_key(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_unique_key(_sheets(spark, folder))


def check_header_count(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_header_count(_sheets(spark, folder))


def check_values(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantine table of bad cells, written to a fresh shared folder."""
    data = headers.data_rows(_sheets(spark, folder))
    bad = quality.check_values(mapping.filter_mapped(data, tables.hand_map(spark, folder)))
    path = files.new_work_dir(spark, "quarantine")
    bad.write.parquet(path)
    return spark.read.schema(bad.schema).parquet(path)


def validate_datasets(spark: SparkSession, folder: str) -> DataFrame:
    return quality.validate_datasets(_sheets(spark, folder), tables.hand_map(spark, folder))


def source_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.source_profile(_sheets(spark, folder))


def approx_distinct_ids(spark: SparkSession, folder: str) -> DataFrame:
    return quality.approx_distinct_ids(_sheets(spark, folder))


# Whole runs


def route_datasets(spark: SparkSession, folder: str) -> DataFrame:
    return plan.route_datasets(_sheets(spark, folder), tables.hand_map(spark, folder), tables.category_slots(spark, folder))


def verdict_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Datasets and rows per verdict reason, to see which check stops the most data."""
    sheets = _sheets(spark, folder)
    return plan.verdict_summary(route_datasets(spark, folder), sheets)


def assemble_result(spark: SparkSession, folder: str) -> DataFrame:
    """The result table of each dataset, unchecked, written to a fresh shared folder."""
    path = files.new_work_dir(spark, "results")
    with released_caches():
        result = plan.assemble_result(
            _sheets(spark, folder), tables.hand_map(spark, folder), tables.category_slots(spark, folder)
        )
        files.write_results(result, path)
    return files.read_by_dataset(spark, path, result.schema)


def result_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return plan.result_row_counts(assemble_result(spark, folder))


def consolidate(spark: SparkSession, folder: str) -> DataFrame:
    """Result rows of the accepted datasets among the deliveries with accepted endings."""
    return plan.consolidate(*_delivery(spark, folder)).result


def publish_results(spark: SparkSession, folder: str, category_file: str) -> DataFrame:
    """The stored result table after a run: accepted datasets are replaced, all others stay as they were.

    ``category_file`` is a text file with a category on each line.  The
    stored rows are copied to a fresh shared folder first, which also
    receives the verdicts and the rows of rejected datasets.
    """
    settings = dataclasses.replace(DEFAULT, keep_source_header=True)
    sheets = files.accepted_datasets(_sheets(spark, folder))
    out, stored = files.new_work_dir(spark, "publish"), tables.stored_rows(spark, folder)
    with released_caches():
        run = plan.consolidate(sheets, tables.hand_map(spark, folder), files.category_lines(spark, category_file), settings)
        files.write_results(stored, f"{out}/results", settings)
        plan.publish(run, sheets, out, settings)
    return files.read_by_dataset(spark, f"{out}/results", stored.schema)


def compare_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Per new name and action, how many accepted datasets have a result, and which lie lowest and highest."""
    return compare.compare_datasets(*_delivery(spark, folder))


def dictionary_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Per new name and action, how far apart the rows lie that are averaged under it."""
    return compare.dictionary_fit(*_delivery(spark, folder))


# Merging into the stored result table


def report_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    return merge.report_duplicate_keys(tables.batch_rows(spark, folder))


def keep_first(spark: SparkSession, folder: str) -> DataFrame:
    return merge.keep_first(tables.batch_rows(spark, folder))


def report_existing_keys(spark: SparkSession, folder: str) -> DataFrame:
    return merge.report_existing_keys(tables.batch_rows(spark, folder), tables.stored_rows(spark, folder))


def merge_staged_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The merged table, written to a fresh shared folder with its reports and row counts."""
    stored, batch = tables.stored_rows(spark, folder), tables.batch_rows(spark, folder)
    return merge.write_merge(stored, batch, files.new_work_dir(spark, "merge"))


def append_batch_skip_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Stored and staged rows, written to a fresh shared folder: the new table apart from the skipped rows."""
    stored, batch = tables.stored_rows(spark, folder), tables.batch_rows(spark, folder)
    return merge.write_append(stored, batch, files.new_work_dir(spark, "append"))


def replace_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The stored table after a publish, in a fresh shared folder: only the batch's datasets are overwritten."""
    stored, path = tables.stored_rows(spark, folder), files.new_work_dir(spark, "replace_sources")
    files.write_results(stored, path)
    files.write_results(tables.batch_rows(spark, folder).select(*stored.columns), path)
    return files.read_by_dataset(spark, path, stored.schema)


def merge_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return merge.merge_row_counts(tables.stored_rows(spark, folder), tables.batch_rows(spark, folder))


def publish_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What publishing this consolidation would change in the stored result table."""
    result = consolidate(spark, folder)
    return merge.publish_changes(tables.stored_rows(spark, folder), result)


def unpack_results(spark: SparkSession, folder: str) -> DataFrame:
    """The stored packed values, one per row; cells that do not fit the category list are written as a report."""
    stored, categories = tables.stored_rows(spark, folder), tables.category_slots(spark, folder)
    unpack.unfit_cells(stored, categories).write.parquet(files.new_work_dir(spark, "unfit_cells"))
    return unpack.unpack_results(stored, categories)


def stored_key_check(spark: SparkSession, folder: str) -> DataFrame:
    return merge.stored_key_check(tables.stored_rows(spark, folder))


def late_batch_rows(spark: SparkSession, folder: str) -> DataFrame:
    return merge.late_batch_rows(tables.batch_rows(spark, folder))


# Inbox


def inbox_queue(spark: SparkSession, folder: str) -> DataFrame:
    return inbox.inbox_queue(tables.inbox_files(spark, folder))


def empty_inbox_files(spark: SparkSession, folder: str) -> DataFrame:
    return inbox.empty_inbox_files(tables.inbox_files(spark, folder), _sheets(spark, folder))


def redelivered_files(spark: SparkSession, folder: str) -> DataFrame:
    return inbox.redelivered_files(tables.inbox_files(spark, folder))


def arrivals_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return inbox.arrivals_by_day(tables.inbox_files(spark, folder))


def stored_without_delivery(spark: SparkSession, folder: str) -> DataFrame:
    return inbox.stored_without_delivery(tables.stored_rows(spark, folder), tables.inbox_files(spark, folder))


def files_since_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    return inbox.files_since_cutoff(tables.inbox_files(spark, folder), DEFAULT_CUTOFF)


# Files


def csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Export the sheets as quoted delimited text in a fresh shared folder, read them back."""
    out = files.new_work_dir(spark, "csv_round_trip")
    files.write_delimited(_sheets(spark, folder), out)
    return files.read_delimited(spark, out, tables.sheet_schema())


# Incremental runs


def _stream_paths(spark: SparkSession, name: str) -> StreamPaths:
    base = files.new_work_dir(spark, name)
    return StreamPaths(checkpoint=f"{base}/checkpoint", output=f"{base}/output")


def _table_stream(spark: SparkSession, folder: str, name: str, schema) -> DataFrame:
    """A stream of one table, be it a single file or a folder of parts.

    A file stream takes a folder or a pattern, not a single file; the pattern matches this table's path alone.
    """
    return incremental.read_stream(spark, tables.table_path(folder, name)[:-1] + "[t]", schema)


def stream_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running counts per dataset while sheet rows stream in; the final counts."""
    paths = _stream_paths(spark, "stream_row_counts")
    rows = _table_stream(spark, folder, "sheet_rows", tables.sheet_schema())
    incremental.start_row_counts(rows, paths)
    return incremental.row_counts(spark, paths)


def _sorted_sheets(spark: SparkSession, folder: str) -> str:
    """A fresh shared folder with the sheet rows sorted by dataset, as incremental runs read them."""
    path = files.new_work_dir(spark, "sheets")
    files.write_sorted(_sheets(spark, folder), path)
    return path


def stream_validate_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Pre-processing verdicts of datasets as their files land in the inbox."""
    paths = _stream_paths(spark, "stream_validate_datasets")
    inbox_stream = _table_stream(spark, folder, "inbox_files", tables.INBOX_SCHEMA)
    incremental.start_screening(inbox_stream, _sorted_sheets(spark, folder), tables.hand_map(spark, folder), paths)
    return incremental.screened(spark, paths)


def stream_merge_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Insert-only merge of staged rows as they arrive; the final table."""
    paths = _stream_paths(spark, "stream_merge_batches")
    schema = tables.batch_schema()
    staged = _table_stream(spark, folder, "batch_rows", schema)
    stored = tables.stored_rows(spark, folder)
    incremental.start_merge(staged, stored, paths)
    return incremental.merged(spark, stored, schema, paths)


def consolidate_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Consolidate the datasets of the files that landed in the inbox; the published rows."""
    paths = _stream_paths(spark, "consolidate_incremental")
    prepared = incremental.prepare(tables.hand_map(spark, folder), tables.category_slots(spark, folder))
    inbox_stream = _table_stream(spark, folder, "inbox_files", tables.INBOX_SCHEMA)
    incremental.start_consolidation(inbox_stream, _sorted_sheets(spark, folder), prepared, paths)
    return incremental.published(spark, paths)
