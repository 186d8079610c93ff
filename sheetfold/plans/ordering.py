"""Running numbers and running maxima over a global order, without one big task.

A window with an ORDER BY but no PARTITION BY sends every row to a single
task.  Here the rows are range-partitioned on the order instead; each range
is numbered (or scanned) on its own, and the small table of per-range totals
(one row per range) supplies the offset of each range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _ranges(df: DataFrame, order: list[str], n_ranges: int | None) -> DataFrame:
    spark = df.sparkSession
    n = n_ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).withColumn("_range", F.spark_partition_id())
    # The boundaries come from a sample, a new one each time the plan runs.  Written to the
    # shared checkpoint folder once, rows and totals agree on them.
    return ranged.checkpoint(eager=True)


def with_row_number(df: DataFrame, order: list[str], name: str = "seq", n_ranges: int | None = None) -> DataFrame:
    """Add ``name``: 1, 2, ... in ascending ``order`` (which must be unique)."""
    ranged = _ranges(df, order, n_ranges)
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_range").orderBy(*order)))
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_range",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    return (
        local.join(F.broadcast(offsets), "_range")
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("int"))
        .drop("_range", "_local", "_offset")
    )


def with_prior_max(
    df: DataFrame, order: str, value: str, name: str = "prior_max", n_ranges: int | None = None
) -> DataFrame:
    """Add ``name``: the greatest ``value`` among rows earlier in ``order`` (unique)."""
    ranged = _ranges(df, [order], n_ranges)
    before = Window.partitionBy("_range").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local_max", F.max(value).over(before))
    tops = ranged.groupBy("_range").agg(F.max(value).alias("_top"))
    carried = tops.select(
        "_range",
        F.max("_top").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"),
    )
    return (
        local.join(F.broadcast(carried), "_range")
        .withColumn(name, F.greatest(F.col("_local_max"), F.col("_carry")))
        .drop("_range", "_local_max", "_carry")
    )
