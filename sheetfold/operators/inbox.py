"""The inbox listing: which delivered files to process, and delivery reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetfold.config import DEFAULT, Settings
from sheetfold.functions.cells import ends_with_any
from sheetfold.plans.ordering import with_row_number


def accepted_files(inbox: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Deliveries whose file name has an accepted ending (case-sensitive)."""
    return inbox.filter(ends_with_any(F.col("source"), settings.accepted_suffixes))


def latest_deliveries(inbox: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """One row per accepted name: its latest delivery and number of deliveries."""
    return (
        accepted_files(inbox, settings)
        .groupBy("source")
        .agg(F.max(F.struct("landed_at", "file_id")).alias("latest"), F.count(F.lit(1)).alias("n_deliveries"))
        .select(
            "source",
            F.col("latest.file_id").alias("file_id"),
            F.col("latest.landed_at").alias("landed_at"),
            "n_deliveries",
        )
    )


def inbox_queue(inbox: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Files to process, latest delivery per name, numbered in name order."""
    latest = latest_deliveries(inbox, settings)
    return with_row_number(latest, ["source"], "seq").select("source", "file_id", "landed_at", "n_deliveries", "seq")


def empty_inbox_files(inbox: DataFrame, sheets: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Accepted deliveries with no sheet rows at all: rejected as missing_header."""
    seen = sheets.select("source").distinct()
    return (
        accepted_files(inbox, settings)
        .join(seen, "source", "left_anti")
        .groupBy("source")
        .agg(F.count(F.lit(1)).alias("n_deliveries"))
        .select("source", F.lit("rejected").alias("status"), F.lit("missing_header").alias("reason"), "n_deliveries")
    )


def redelivered_files(inbox: DataFrame) -> DataFrame:
    """Names delivered two or more times, whatever their ending."""
    return (
        inbox.groupBy("source")
        .agg(
            F.count(F.lit(1)).alias("n_deliveries"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
        .filter(F.col("n_deliveries") >= 2)
    )


def arrivals_by_day(inbox: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per landing date: deliveries, accepted ones, known bytes, unknown sizes."""
    return inbox.groupBy(F.to_date("landed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count_if(ends_with_any(F.col("source"), settings.accepted_suffixes)).alias("n_accepted"),
        F.sum("n_bytes").cast("bigint").alias("total_bytes"),
        F.count_if(F.col("n_bytes").isNull()).alias("n_unknown_size"),
    )


def files_since_cutoff(inbox: DataFrame, cutoff: dt.datetime, settings: Settings = DEFAULT) -> DataFrame:
    """Accepted names with a delivery at or after ``cutoff``: one incremental run."""
    # As text: a timestamp literal would be shifted by the session's time zone.
    at = F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz")
    return (
        accepted_files(inbox, settings)
        .groupBy("source")
        .agg(
            F.count_if(F.col("landed_at") >= at).alias("n_new"),
            F.max("landed_at").alias("last_landed_at"),
            (F.count_if(F.col("landed_at") < at) > 0).alias("redelivered"),
        )
        .filter(F.col("n_new") > 0)
    )


def stored_without_delivery(stored: DataFrame, inbox: DataFrame) -> DataFrame:
    """Datasets of the stored result table that no inbox delivery names.

    Such results outlive their source file (withdrawn or renamed) and will
    never be refreshed by an incremental run.  Per dataset: its stored rows.
    Names compare exactly, as file names do.
    """
    delivered = inbox.select("source").distinct()
    return (
        stored.groupBy("source")
        .agg(F.count(F.lit(1)).alias("n_stored_rows"))
        .join(delivered, "source", "left_anti")
    )
