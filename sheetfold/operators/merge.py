"""Merging staged rows into a keyed result table.

A key is (source, id) with the id compared ignoring case.  The earliest
staged row of a key is the one with the smallest ``pk``; it is found with a
``min`` of ``pk`` per key, which combines map-side, so a key repeated in a
large share of the batch does not land in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from sheetfold.config import DEFAULT, Settings
from sheetfold.functions.cells import id_key
from sheetfold.plans.joins import broadcast_if_small
from sheetfold.plans.ordering import with_prior_max
from sheetfold.sources.files import stored as written


def _keyed(df: DataFrame, settings: Settings) -> DataFrame:
    return df.withColumn("id_lower", id_key(F.col(settings.key_column)))


def sheet_columns(settings: Settings = DEFAULT) -> list[str]:
    return ["source", settings.key_column] + settings.value_columns


def stored_keys(stored: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    return _keyed(stored, settings).select("source", "id_lower").filter(F.col("id_lower").isNotNull())


def report_duplicate_keys(batch: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Keys with a non-NULL id that occur in two or more staged rows."""
    return (
        _keyed(batch, settings)
        .filter(F.col("id_lower").isNotNull())
        .groupBy("source", "id_lower")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") >= 2)
    )


def keep_first(batch: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """The staged row with the smallest pk for each key; NULL ids dropped.

    ``pk`` is unique in a staged batch, so the first rows are found with a
    hash aggregation of ``min(pk)`` per key (small buffers, combined
    map-side) and a semi join back on ``pk``; no full row is sorted or
    carried through the aggregation.
    """
    firsts = (
        _keyed(batch, settings)
        .filter(F.col("id_lower").isNotNull())
        .groupBy("source", "id_lower")
        .agg(F.min("pk").alias("pk"))
        .select("pk")
    )
    return batch.join(firsts, "pk", "left_semi").select(*batch.columns)


def report_existing_keys(batch: DataFrame, stored: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Distinct staged keys (non-NULL id) that the stored table already has."""
    staged = _keyed(batch, settings).select("source", "id_lower").filter(F.col("id_lower").isNotNull()).distinct()
    return staged.join(stored_keys(stored, settings), ["source", "id_lower"], "left_semi")


def new_rows(batch: DataFrame, stored: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """The first staged row of every key the stored table lacks, sheet columns only."""
    firsts = _keyed(keep_first(batch, settings), settings)
    return firsts.join(stored_keys(stored, settings), ["source", "id_lower"], "left_anti").select(
        *sheet_columns(settings)
    )


def staged_keys(batch: DataFrame, stored: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Every key of the batch: its rows ``n``, its smallest ``pk`` and whether it ``is_stored``.

    Rows without id are counted under a NULL ``id_lower``, once per dataset;
    these are no keys.
    """
    keys = _keyed(batch, settings).groupBy("source", "id_lower").agg(F.count(F.lit(1)).alias("n"), F.min("pk").alias("pk"))
    known = stored_keys(stored, settings).distinct().withColumn("is_stored", F.lit(True))
    return keys.join(known, ["source", "id_lower"], "left").withColumn("is_stored", F.coalesce("is_stored", F.lit(False)))


def write_merge(stored: DataFrame, batch: DataFrame, path: str, settings: Settings = DEFAULT) -> DataFrame:
    """Merge a staged batch into a new table under ``path``, with its reports; returns the merged table.

    ``merged`` is what ``merge_staged_rows`` gives.  ``duplicate_keys`` lists
    the keys repeated in the batch with their counts, ``existing_keys`` those
    that were stored already, and ``row_counts`` has the rows before, staged,
    added and after.  The batch is grouped once, and rows are counted while
    the tables are written.
    """
    spark = batch.sparkSession
    counts = {name: Observation(name) for name in ("n_before", "n_staged", "n_added")}
    keys = staged_keys(batch, stored, settings)
    keys.observe(counts["n_staged"], F.sum("n").alias("n")).write.parquet(f"{path}/staged_keys")
    keys = spark.read.schema(keys.schema).parquet(f"{path}/staged_keys")
    named = keys.filter("id_lower is not null")
    named.filter("n > 1").select("source", "id_lower", "n").write.parquet(f"{path}/duplicate_keys")
    named.filter("is_stored").select("source", "id_lower").write.parquet(f"{path}/existing_keys")

    cols, one = sheet_columns(settings), F.count(F.lit(1)).alias("n")
    added = batch.join(named.filter("not is_stored").select("pk"), "pk", "left_semi").select(*cols)
    merged = stored.select(*cols).observe(counts["n_before"], one).unionByName(added.observe(counts["n_added"], one))
    merged.write.parquet(f"{path}/merged")
    before, staged, new = (o.get.get("n") or 0 for o in counts.values())
    row = spark.range(1).select(*(F.lit(n).cast("bigint").alias(c) for c, n in (("n_before", before), ("n_staged", staged), ("n_added", new), ("n_after", before + new))))
    row.write.parquet(f"{path}/row_counts")
    return spark.read.schema(merged.schema).parquet(f"{path}/merged")


def merge_staged_rows(stored: DataFrame, batch: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Insert-only merge: every stored row, plus the first staged row of each new key."""
    return stored.select(*sheet_columns(settings)).unionByName(new_rows(batch, stored, settings))


def append_batch_skip_duplicates(stored: DataFrame, batch: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Every stored and staged row with ``origin`` and ``kept``.

    Stored rows are all kept.  A staged row is kept when its id is not NULL,
    its key is not stored, and it has the smallest pk of its key; the other
    staged rows are the skipped report.
    """
    cols = sheet_columns(settings)
    keyed = _keyed(batch, settings)
    winners = (
        keyed.filter(F.col("id_lower").isNotNull())
        .groupBy("source", "id_lower")
        .agg(F.min("pk").alias("first_pk"))
        .join(stored_keys(stored, settings), ["source", "id_lower"], "left_anti")
    )
    staged = keyed.join(winners, ["source", "id_lower"], "left").select(
        F.lit("batch").alias("origin"),
        "pk",
        *cols,
        F.coalesce(F.col("pk") == F.col("first_pk"), F.lit(False)).alias("kept"),
    )
    kept_stored = stored.select(
        F.lit("stored").alias("origin"), F.lit(None).cast("bigint").alias("pk"), *cols, F.lit(True).alias("kept")
    )
    return kept_stored.unionByName(staged)


def write_append(stored: DataFrame, batch: DataFrame, path: str, settings: Settings = DEFAULT) -> DataFrame:
    """Append a batch into a new table under ``path``: kept rows in ``kept=true``, skipped ones in ``kept=false``.

    Every row is classified once (``append_batch_skip_duplicates``) and goes
    to one of the two.  Returns all rows read back.
    """
    rows = append_batch_skip_duplicates(stored, batch, settings)
    rows.write.partitionBy("kept").parquet(path)
    return batch.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)


def merge_row_counts(stored: DataFrame, batch: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """One row: stored rows before, staged rows, keys added, rows after."""
    tagged = (
        stored.select(F.lit("before").alias("what"))
        .unionByName(batch.select(F.lit("staged").alias("what")))
        .unionByName(new_rows(batch, stored, settings).select(F.lit("added").alias("what")))
    )
    counts = tagged.groupBy().agg(
        F.count_if(F.col("what") == "before").alias("n_before"),
        F.count_if(F.col("what") == "staged").alias("n_staged"),
        F.count_if(F.col("what") == "added").alias("n_added"),
    )
    return counts.withColumn("n_after", F.col("n_before") + F.col("n_added"))


def stored_key_check(stored: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per dataset: rows and surplus rows over distinct keys; a clash is only reported."""
    per_key = _keyed(stored, settings).groupBy("source", "id_lower").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_key.groupBy("source")
        .agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_keys"))
        .select(
            "source",
            "n_rows",
            (F.col("n_rows") - F.col("n_keys")).alias("n_duplicate_keys"),
            (F.col("n_rows") == F.col("n_keys")).alias("is_key"),
        )
    )


def late_batch_rows(batch: DataFrame) -> DataFrame:
    """Staged rows staged earlier than some row with a smaller pk."""
    prior = with_prior_max(batch.select("pk", "staged_at"), "pk", "staged_at")
    return prior.filter(F.col("staged_at") < F.col("prior_max")).select("pk", "staged_at", "prior_max")


def _fingerprints(df: DataFrame, side: str, settings: Settings) -> DataFrame:
    """Per key: row count and an order-free fingerprint of its value rows; rows without id share a NULL ``id_lower``.

    Each row hashes its value cells together with their NULL flags (so a
    NULL never looks like a shifted value); the hash is summed as two 32-bit
    halves, which combine map-side and cannot overflow.  Two keys whose rows
    are the same multiset get equal fingerprints.
    """
    values = [F.col(c) for c in settings.value_columns]
    h = F.xxhash64(*values, *[v.isNull() for v in values])
    low = h.bitwiseAND(F.lit(0xFFFFFFFF))
    high = F.shiftrightunsigned(h, 32)
    return _keyed(df, settings).groupBy("source", "id_lower").agg(
        F.count(F.lit(1)).alias(f"n_{side}"),
        F.sum(low).alias(f"lo_{side}"),
        F.sum(high).alias(f"hi_{side}"),
    )


def publish_changes(stored: DataFrame, result: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """How publishing ``result`` would change ``stored``, per dataset of the result.

    Publishing replaces every stored row of a dataset in the result.  Per
    such dataset and key (id ignoring case): ``added`` when only the result
    has it, ``dropped`` when only the stored table has it, ``changed`` when
    both have it with different rows (compared as multisets by fingerprint),
    else ``unchanged``.  Columns: source, n_added, n_dropped, n_changed,
    n_unchanged.

    The fingerprints of ``result`` are written to a shared folder, so that
    its plan runs once although its datasets are needed first.
    """
    cols = sheet_columns(settings)
    after = written(_fingerprints(result.select(*cols), "new", settings), "fingerprints")
    sources = broadcast_if_small(after.select("source").distinct())
    before = _fingerprints(stored.select(*cols).join(sources, "source", "left_semi"), "old", settings)
    has_id = F.col("id_lower").isNotNull()
    both = after.filter(has_id).join(before.filter(has_id), ["source", "id_lower"], "full")
    same = (
        (F.col("n_old") == F.col("n_new")) & (F.col("lo_old") == F.col("lo_new")) & (F.col("hi_old") == F.col("hi_new"))
    )
    kind = (
        F.when(F.col("n_old").isNull(), F.lit("added"))
        .when(F.col("n_new").isNull(), F.lit("dropped"))
        .when(same, F.lit("unchanged"))
        .otherwise(F.lit("changed"))
    )
    per_key = both.select("source", kind.alias("kind"))
    return per_key.groupBy("source").agg(
        *[F.count_if(F.col("kind") == k).alias(f"n_{k}") for k in ("added", "dropped", "changed", "unchanged")]
    )
