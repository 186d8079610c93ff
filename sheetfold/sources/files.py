"""Reading delivered sheet files and category lists; writing delimited text and results."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sheetfold.config import DEFAULT, Settings
from sheetfold.functions.cells import ends_with_any
from sheetfold.sources.tables import sheet_schema


# Partition column of tables stored by dataset.
DATASET = "dataset"
# On local and mounted disks, Hadoop starts a process for each new file to set its permissions, and as
# many again for checksums; both take far longer than a small file. Other file systems ignore these options.
PLAIN_LOCAL_FILES = {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem", "fs.file.impl.disable.cache": "true"}
# Names of datasets, of at most some hundred bytes, that a filter lists.
LISTED_DATASETS = 100_000


class WorkDirError(RuntimeError):
    """No shared folder is configured for intermediate tables."""


def work_root(spark: SparkSession) -> str:
    """The shared folder the session names in ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise WorkDirError("set spark.checkpoint.dir to a folder every executor can reach")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared root for one run of ``purpose``."""
    return f"{work_root(spark)}/sheetfold/{purpose}/{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared root and return the table read back.

    This runs the plan once, cuts its lineage, and leaves the rows where every
    executor finds them after another one is lost.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def accepted_datasets(sheets: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Rows of datasets whose file name has an accepted ending (case-sensitive)."""
    return sheets.filter(ends_with_any(F.col("source"), settings.accepted_suffixes))


def suffix_glob(settings: Settings = DEFAULT) -> str:
    """File-name glob matching the accepted endings, such as ``*.{mdb,accdb}``."""
    exts = ",".join(s.lstrip(".") for s in settings.accepted_suffixes)
    return f"*.{{{exts}}}"


def scan_datasets(
    spark: SparkSession, path: str, fmt: str = "parquet", settings: Settings = DEFAULT, **options: str
) -> DataFrame:
    """Read every delivered file with an accepted ending, one dataset per file.

    Each file holds one sheet (key plus value columns, read with an
    explicit all-text schema); its file name becomes ``source``.  Names are
    filtered by a glob before listing, so other files are never opened.
    """
    reader = spark.read.format(fmt).schema(sheet_schema(settings, with_source=False))
    reader = reader.option("pathGlobFilter", suffix_glob(settings))
    for k, v in options.items():
        reader = reader.option(k, v)
    df = reader.load(path)
    cols = [settings.key_column] + settings.value_columns
    # Spark gives the name as in a URL, where a plus sign stands for itself.
    name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    return df.select(name.alias("source"), *cols)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def write_by_dataset(df: DataFrame, path: str) -> None:
    """Write rows in one folder per dataset, replacing earlier rows of the datasets in ``df`` only.

    Dynamic partition overwrite keeps every other dataset.  The rebalance
    hint lets adaptive execution split a dominant dataset over several
    writers and merge small ones, instead of one task each.  The folders are
    named by a copy of the name, so that ``source`` comes back exactly, also
    when it is empty.
    """
    writer = df.hint("rebalance", "source").withColumn(DATASET, F.col("source")).write.partitionBy(DATASET)
    # Each task moves its own files; otherwise the driver moves those of all datasets, one after another.
    writer = writer.option("mapreduce.fileoutputcommitter.algorithm.version", "2").options(**PLAIN_LOCAL_FILES)
    # Moving each folder into place takes time, which a new table does not need.
    if path_exists(df.sparkSession, path):
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def write_sorted(df: DataFrame, path: str) -> None:
    """Write rows to a new table that ``read_by_dataset`` reads, in few large files sorted by dataset.

    Parquet skips the parts of a file that hold none of the wanted datasets.
    This suits a table that is written once; a single dataset cannot be replaced.
    """
    copied = df.hint("rebalance", "source").withColumn(DATASET, F.col("source"))
    copied.sortWithinPartitions(DATASET).write.option("compression", "zstd").parquet(path)


def read_by_dataset(spark: SparkSession, path: str, schema: T.StructType, only: DataFrame | None = None) -> DataFrame:
    """The rows that ``write_by_dataset`` or ``write_sorted`` wrote; with ``only`` those of its ``source`` names.

    Up to ``LISTED_DATASETS`` names become a filter on the folders, so that
    no file of another dataset is opened; more are joined with the rows.
    """
    rows = spark.read.schema(T.StructType([*schema.fields, T.StructField(DATASET, T.StringType())])).parquet(path)
    if only is not None:
        names = [r["source"] for r in only.select("source").limit(LISTED_DATASETS + 1).collect()]
        if len(names) <= LISTED_DATASETS:
            rows = rows.filter(F.col(DATASET).isin(names))
        rows = rows.join(only.select("source"), "source", "left_semi")
    return rows.select(*schema.names)


def category_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a category list text file: one category per line, slot = line number.

    A final line break does not start another line; a blank line takes a
    slot with the category ''.  An empty file gives no rows.
    """
    text = spark.read.text(path, wholetext=True)
    body = F.regexp_replace(F.col("value"), r"(\r\n|\n|\r)$", "")
    lines = F.when(F.col("value") == "", F.array().cast("array<string>")).otherwise(F.split(body, r"\r\n|\n|\r"))
    return text.select(F.posexplode(lines).alias("slot", "category")).select(
        F.col("slot").cast("int").alias("slot"), "category"
    )


CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_delimited(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Comma-separated text with a header line; every text field quoted."""
    df.write.mode(mode).options(**CSV_OPTIONS).option("quoteAll", "true").csv(path)


def read_delimited(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read delimited text with a header line and an explicit schema.

    Quoted fields may span lines.  A short row is padded with NULL; an empty
    field, quoted or not, reads as NULL.
    """
    return spark.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", "true").option("mode", "PERMISSIVE").csv(
        path
    )


def write_results(df: DataFrame, path: str, settings: Settings = DEFAULT) -> None:
    """Write result rows, one table per dataset, replacing only the datasets written."""
    cols = ["source", settings.key_column] + settings.value_columns
    write_by_dataset(df.select(*cols, *[c for c in df.columns if c not in cols]), path)
