"""Loading the stored tables by name from a folder of Parquet tables.

Each table is ``<folder>/<name>.parquet``.  Only the columns a step needs
are selected, so Parquet column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sheetfold.config import DEFAULT, Settings


def sheet_schema(settings: Settings = DEFAULT, with_source: bool = True) -> T.StructType:
    """All-text schema of a sheet: dataset name, key, then the value columns."""
    fields = [T.StructField("source", T.StringType())] if with_source else []
    fields.append(T.StructField(settings.key_column, T.StringType()))
    fields += [T.StructField(c, T.StringType()) for c in settings.value_columns]
    return T.StructType(fields)


KEY_MAP_SCHEMA = T.StructType([T.StructField("id", T.StringType()), T.StructField("name", T.StringType())])
CATEGORY_SCHEMA = T.StructType([T.StructField("slot", T.IntegerType()), T.StructField("category", T.StringType())])
INBOX_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("n_bytes", T.LongType()),
    ]
)


def batch_schema(settings: Settings = DEFAULT) -> T.StructType:
    """Staged rows: staging order, the sheet columns, staging time."""
    return T.StructType(
        [T.StructField("pk", T.LongType())]
        + list(sheet_schema(settings).fields)
        + [T.StructField("staged_at", T.TimestampNTZType())]
    )


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over every core when it has splits for less than half of them.

    A table stored as one or a few large row groups is read by one or a few
    tasks, and all per-row work before the first shuffle (parsing, folding)
    would run on those alone.  Such a scan is redistributed round-robin to
    the default parallelism.  A scan with more splits, which is the case for
    any large table, is returned unchanged: a shuffle of all its rows costs
    more than a few idle cores.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def sheet_rows(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    cols = ["source", settings.key_column] + settings.value_columns
    return spread(read_table(spark, folder, "sheet_rows").select(*cols))


def hand_map(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "hand_map").select("id", "name")


def category_slots(spark: SparkSession, folder: str) -> DataFrame:
    df = read_table(spark, folder, "category_slots")
    return df.select(df["slot"].cast("int").alias("slot"), "category")


def inbox_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "inbox_files").select("file_id", "source", "landed_at", "n_bytes")


def stored_rows(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    cols = ["source", settings.key_column] + settings.value_columns
    return read_table(spark, folder, "stored_rows").select(*cols)


def batch_rows(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    cols = ["pk", "source", settings.key_column] + settings.value_columns + ["staged_at"]
    return read_table(spark, folder, "batch_rows").select(*cols)
