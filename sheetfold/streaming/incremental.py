"""Incremental runs: Structured Streaming over landing folders, checkpointed.

Every stream here is a file stream read with ``trigger(availableNow=True)``:
it processes what has landed since the last run, then stops.  Progress is
kept in the checkpoint folder, so a restart neither loses nor repeats a
file.  Each micro-batch writes its output to a folder named after its epoch
and overwrites it, so a micro-batch replayed after a failure leaves the same
files; readers combine the epochs with an associative rule (latest running
count, smallest pk, latest verdict), which makes the final table independent
of how the input was split into micro-batches.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sheetfold.config import DEFAULT, Settings
from sheetfold.functions.cells import ends_with_any, id_key, is_header_id
from sheetfold.operators import merge
from sheetfold.operators.mapping import dictionary_index, repair_dictionary
from sheetfold.operators.pack import CategoryIndex, read_categories
from sheetfold.operators.quality import check_values, flag_rows, pre_check_reason, pre_check_stats, verdict_columns
from sheetfold.plans import consolidate as plan
from sheetfold.plans.joins import broadcast_if_small, keep, released_caches
from sheetfold.sources.files import path_exists, read_by_dataset, write_results
from sheetfold.sources.tables import sheet_schema


@dataclass(frozen=True)
class StreamPaths:
    """Where a stream keeps its progress and its output."""

    checkpoint: str
    output: str


def read_stream(
    spark: SparkSession, path: str, schema: T.StructType, file_glob: str | None = None, max_files: int | None = None
) -> DataFrame:
    """A Parquet file stream over a landing folder; ``file_glob`` selects file names."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(path)


def _epoch_writer(output: str, part: str | None = None):
    def write(df: DataFrame, epoch: int) -> None:
        target = f"{output}/{part}" if part else output
        df.write.mode("overwrite").parquet(f"{target}/epoch={epoch}")

    return write


def _run(writer, paths: StreamPaths, name: str, wait: bool) -> StreamingQuery:
    query = (
        writer.option("checkpointLocation", f"{paths.checkpoint}/{name}")
        .trigger(availableNow=True)
        .start()
    )
    if wait:
        query.awaitTermination()
    return query


def _read_epochs(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All epochs written under ``path``, with their ``epoch`` number."""
    full = T.StructType(list(schema.fields) + [T.StructField("epoch", T.LongType())])
    if not path_exists(spark, path):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(path)


# Running row counts per dataset


COUNT_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("n_headers", T.LongType()),
        T.StructField("n_null_ids", T.LongType()),
    ]
)


def start_row_counts(
    rows: DataFrame, paths: StreamPaths, settings: Settings = DEFAULT, wait: bool = True
) -> StreamingQuery:
    """Running counts per dataset, kept in the streaming state store.

    Each micro-batch emits the datasets whose counts changed (update mode).
    """
    key = F.col(settings.key_column)
    counts = rows.groupBy("source").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(is_header_id(key, settings.header_ids)).alias("n_headers"),
        F.count_if(key.isNull()).alias("n_null_ids"),
    )
    writer = counts.writeStream.outputMode("update").foreachBatch(_epoch_writer(paths.output))
    return _run(writer, paths, "row_counts", wait)


def row_counts(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Final counts: the latest emitted row of each dataset."""
    epochs = _read_epochs(spark, paths.output, COUNT_SCHEMA)
    latest = epochs.groupBy("source").agg(F.max_by(F.struct("n_rows", "n_headers", "n_null_ids"), "epoch").alias("c"))
    return latest.select("source", "c.n_rows", "c.n_headers", "c.n_null_ids")


# Screening landed files


VERDICT_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)


def _landed(batch: DataFrame, settings: Settings) -> DataFrame:
    """The accepted names among a micro-batch's deliveries, each once."""
    return batch.filter(ends_with_any(F.col("source"), settings.accepted_suffixes)).select("source").distinct()


def start_screening(
    inbox: DataFrame,
    sheets: str,
    key_map: DataFrame,
    paths: StreamPaths,
    settings: Settings = DEFAULT,
    wait: bool = True,
) -> StreamingQuery:
    """Give each newly landed dataset its pre-processing verdict, once.

    ``inbox`` is a stream of deliveries; their rows lie in the folder
    ``sheets``, stored by dataset, of which only the landed datasets are
    read.  Names already screened in an earlier micro-batch are skipped.
    Beside the verdicts, all rows of rejected datasets are set aside with
    the reason (``rejected``), and bad cells are listed (``quarantine``).
    """
    index = dictionary_index(key_map, settings)
    verdict_dir = f"{paths.output}/verdicts"
    spark = inbox.sparkSession

    def screen(batch: DataFrame, epoch: int) -> None:
        with released_caches():
            screen_batch(batch, epoch)

    def screen_batch(batch: DataFrame, epoch: int) -> None:
        earlier = _read_epochs(spark, verdict_dir, VERDICT_SCHEMA).filter(F.col("epoch") < epoch)
        names = broadcast_if_small(_landed(batch, settings).join(earlier, "source", "left_anti"))
        rows = read_by_dataset(spark, sheets, sheet_schema(settings), names)
        flagged = flag_rows(rows, index, settings)
        stats = pre_check_stats(flagged, settings)
        verdicts = keep(stats.select("source", *verdict_columns(pre_check_reason(stats))))
        rejected = broadcast_if_small(verdicts.filter("status = 'rejected'").select("source", "reason"))
        rows.join(rejected, "source").write.mode("overwrite").parquet(f"{paths.output}/rejected/epoch={epoch}")
        mapped = flagged.filter(F.col("mapped") & ~F.col("is_header")).select(
            "source", settings.key_column, *settings.value_columns
        )
        check_values(mapped, settings).write.mode("overwrite").parquet(f"{paths.output}/quarantine/epoch={epoch}")
        verdicts.write.mode("overwrite").parquet(f"{verdict_dir}/epoch={epoch}")

    writer = inbox.select("source").writeStream.foreachBatch(screen)
    return _run(writer, paths, "screening", wait)


def screened(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """One verdict per screened dataset (its first)."""
    epochs = _read_epochs(spark, f"{paths.output}/verdicts", VERDICT_SCHEMA)
    first = epochs.groupBy("source").agg(F.min_by(F.struct("status", "reason"), "epoch").alias("v"))
    return first.select("source", "v.status", "v.reason")


# Insert-only merge of staged rows


def start_merge(
    staged: DataFrame, stored: DataFrame, paths: StreamPaths, settings: Settings = DEFAULT, wait: bool = True
) -> StreamingQuery:
    """Merge staged rows as they arrive: per micro-batch, the first row of each new key.

    Keys already stored are reported in ``skipped``.  A key seen in several
    micro-batches keeps its smallest pk when the epochs are combined.
    """
    keys = merge.stored_keys(stored, settings)

    def apply(batch: DataFrame, epoch: int) -> None:
        firsts = merge.keep_first(batch, settings)
        keyed = firsts.withColumn("id_lower", id_key(F.col(settings.key_column)))
        keyed.join(keys, ["source", "id_lower"], "left_anti").drop("id_lower").write.mode("overwrite").parquet(
            f"{paths.output}/added/epoch={epoch}"
        )
        merge.report_existing_keys(batch, stored, settings).write.mode("overwrite").parquet(
            f"{paths.output}/skipped/epoch={epoch}"
        )

    writer = staged.writeStream.foreachBatch(apply)
    return _run(writer, paths, "merge", wait)


def merged(spark: SparkSession, stored: DataFrame, schema: T.StructType, paths: StreamPaths, settings: Settings = DEFAULT) -> DataFrame:
    """The final table: every stored row plus the smallest-pk row of each added key."""
    added = _read_epochs(spark, f"{paths.output}/added", schema).drop("epoch")
    cols = merge.sheet_columns(settings)
    return stored.select(*cols).unionByName(merge.keep_first(added, settings).select(*cols))


# Incremental consolidation


@dataclass
class Prepared:
    """Dictionary and categories checked once, before any file is processed."""

    dictionary: DataFrame
    index: CategoryIndex


def prepare(key_map: DataFrame, categories: DataFrame, settings: Settings = DEFAULT) -> Prepared:
    return Prepared(repair_dictionary(key_map, settings, strict=True), read_categories(categories, settings))


def start_consolidation(
    inbox: DataFrame,
    sheets: str,
    prepared: Prepared,
    paths: StreamPaths,
    settings: Settings = DEFAULT,
    wait: bool = True,
) -> StreamingQuery:
    """Consolidate the datasets of newly landed files, then stop.

    Per micro-batch: the accepted names that landed are consolidated, the
    results of accepted datasets are written partitioned by dataset
    (replacing only those datasets), and verdicts and bad cells are written
    for the epoch.  A landed name without rows is rejected as
    missing_header.  ``sheets`` is the folder of sheet rows stored by
    dataset; only the landed datasets are read, so a run costs what has
    arrived, however much lies there.
    """
    spark = inbox.sparkSession

    def apply(batch: DataFrame, epoch: int) -> None:
        with released_caches():
            consolidate_batch(batch, epoch)

    def consolidate_batch(batch: DataFrame, epoch: int) -> None:
        names = broadcast_if_small(_landed(batch, settings))
        rows = read_by_dataset(spark, sheets, sheet_schema(settings), names)
        run = plan.consolidate_prepared(rows, prepared.dictionary, prepared.index, settings)
        write_results(run.result, f"{paths.output}/results", settings)
        empty = names.join(run.verdicts, "source", "left_anti").select(
            "source", F.lit("rejected").alias("status"), F.lit("missing_header").alias("reason")
        )
        run.verdicts.unionByName(empty).write.mode("overwrite").parquet(f"{paths.output}/verdicts/epoch={epoch}")
        run.bad_cells.write.mode("overwrite").parquet(f"{paths.output}/quarantine/epoch={epoch}")

    writer = inbox.select("source").writeStream.foreachBatch(apply)
    return _run(writer, paths, "consolidation", wait)


def published(spark: SparkSession, paths: StreamPaths, settings: Settings = DEFAULT) -> DataFrame:
    """The published result rows of every dataset consolidated so far."""
    cols = plan.result_columns(settings)
    target = f"{paths.output}/results"
    if not path_exists(spark, target):
        schema = T.StructType([T.StructField(c, T.StringType()) for c in cols])
        return spark.createDataFrame([], schema)
    return spark.read.parquet(target).select(*cols)
