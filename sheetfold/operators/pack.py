"""Averaging by new name and packing the means into category slots.

A new name ``<key>_<category>`` is packed: its means go into the slot of
its category in one row per key.  A name without the separator, or with an
unknown category, is kept as it is, in a row of its own.  A packing group
holds at most one entry per slot, so its size is bounded by the category
list, never by the data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetfold.config import DEFAULT, Settings
from sheetfold.functions.cells import id_key, with_rounded_means
from sheetfold.plans.joins import broadcast_if_small, keep


class CategoryError(ValueError):
    """The category list cannot be used."""


@dataclass(frozen=True)
class CategoryIndex:
    """Slot of each distinct category text (its first line) and the list length."""

    n_slots: int
    table: DataFrame

    def as_table(self) -> DataFrame:
        """category, slot (its first line) and n_slots, the list length."""
        return self.table.select("category", "slot", F.lit(self.n_slots).alias("n_slots"))


def read_categories(categories: DataFrame, settings: Settings = DEFAULT) -> CategoryIndex:
    """Load the category list; an empty list stops the run."""
    n = categories.count()
    if n == 0:
        raise CategoryError("the category list is empty")
    firsts = categories.groupBy("category").agg(F.min("slot").cast("int").alias("slot"))
    return CategoryIndex(n_slots=n, table=firsts)


def split_names(df: DataFrame, index: CategoryIndex, settings: Settings = DEFAULT, name_col: str = "name") -> DataFrame:
    """Add ``key``, ``slot``, ``kind`` and ``warning`` for the name column.

    Packed: the text after the last separator is a category (exactly), the
    key is the text before it.  As-is: the key is the whole name.
    """
    sep = settings.separator
    name = F.col(name_col)
    has_sep = name.contains(sep)
    suffix = F.substring_index(name, sep, -1)
    cats = broadcast_if_small(index.table.select(F.col("category").alias("_cat"), F.col("slot").alias("_slot")))
    with_slot = df.withColumn("_suffix", F.when(has_sep, suffix)).join(cats, F.col("_suffix") == F.col("_cat"), "left")
    packed = F.col("_slot").isNotNull()
    key = F.when(packed, F.left(name, F.length(name) - F.length(suffix) - F.lit(len(sep)))).otherwise(name)
    warning = F.when(packed, F.lit(None).cast("string")).when(~has_sep, F.lit("no_underscore")).otherwise(
        F.lit("unknown_category")
    )
    return with_slot.select(
        *[c for c in df.columns],
        key.alias("key"),
        F.col("_slot").alias("slot"),
        F.when(packed, F.lit("packed")).otherwise(F.lit("as_is")).alias("kind"),
        warning.alias("warning"),
    )


def split_key(key_map: DataFrame, index: CategoryIndex, settings: Settings = DEFAULT) -> DataFrame:
    """Each distinct non-NULL dictionary name with its key, slot, kind and warning."""
    names = key_map.select("name").filter(F.col("name").isNotNull()).distinct()
    return split_names(names, index, settings).select("name", "key", "slot", "kind", "warning")


def mean_by_key(folded: DataFrame, settings: Settings = DEFAULT, spellings: DataFrame | None = None) -> DataFrame:
    """Per dataset and name (ignoring case): row count and rounded means.

    ``folded`` holds re-keyed, folded rows: source, n_labels, name, m1..mN
    and null_family.  ``name`` of a group is its smallest spelling.  Each
    ``rk`` is the exact mean of the non-NULL ``mk``, rounded half to even.
    Sums and counts combine map-side, so a dominant name costs no more than
    any other.

    With ``spellings`` (``spelling_ranks`` of the dictionary) and a
    ``spelling`` column on the rows, the group keeps the smallest spelling
    number instead of the smallest string and looks the name up afterwards;
    every buffer is then fixed-width and the aggregation is a compiled hash
    aggregation instead of a sort.
    """
    by_number = spellings is not None and "spelling" in folded.columns
    first = F.min("spelling").alias("_spelling") if by_number else F.min("name").alias("name")
    aggs = [first, F.count(F.lit(1)).alias("n_rows"), F.max("null_family").alias("null_family")]
    for k in range(1, settings.width + 1):
        aggs += [F.sum(f"m{k}").alias(f"_s{k}"), F.count(f"m{k}").alias(f"_c{k}")]
    grouped = folded.groupBy("source", "n_labels", id_key(F.col("name")).alias("name_key")).agg(*aggs)
    if by_number:
        names = spellings.select("name_key", F.col("spelling").alias("_spelling"), "name")
        grouped = grouped.join(names, ["name_key", "_spelling"])
    pairs = [(f"_s{k}", f"_c{k}", f"r{k}") for k in range(1, settings.width + 1)]
    rounded = with_rounded_means(grouped, pairs)
    return rounded.select("source", "n_labels", "name", "n_rows", "null_family", *settings.rounded_columns)


def _truncated(k: int, settings: Settings) -> Column:
    """Measure k after the first NULL measure of the row blanks the rest."""
    value = F.col(f"r{k}")
    if not settings.stop_at_null:
        return value
    cond = F.lit(True)
    for i in range(1, k):
        cond = cond & F.col(f"r{i}").isNotNull()
    return F.when(cond, value)


def pack_categories(means: DataFrame, index: CategoryIndex, settings: Settings = DEFAULT) -> DataFrame:
    """One row per dataset, key and kind, each measure packed into N slots.

    Packed: valeur k joins N slot texts with the separator, '' for an empty
    slot, so every packed cell has N-1 separators.  As-is: valeur k is the
    mean as text.  Beyond the dataset's number of output labels, NULL.

    A key's filled slots are collected once, in slot order, and each text is
    written with the separators between it and the slot before; the work
    follows the filled slots, however long the list is.
    """
    width, n, sep = settings.width, index.n_slots, settings.separator
    split = split_names(means, index, settings)
    entry = F.struct("slot", *[_truncated(k, settings).cast("string").alias(f"t{k}") for k in range(1, width + 1)])
    grouped = split.groupBy("source", "n_labels", "key", "kind").agg(F.sort_array(F.collect_list(entry)).alias("_e"))

    def cell(k: int) -> Column:
        def text(e: Column, i: Column) -> Column:
            before = F.when(i > 0, F.get(F.col("_e"), i - 1)["slot"]).otherwise(0)
            return F.concat(F.repeat(F.lit(sep), e["slot"] - before), F.coalesce(e[f"t{k}"], F.lit("")))

        after = F.repeat(F.lit(sep), F.lit(n - 1) - F.element_at("_e", -1)["slot"])
        packed = F.concat(F.array_join(F.transform("_e", text), ""), after)
        value = F.when(F.col("kind") == "packed", packed).otherwise(F.get("_e", F.lit(0))[f"t{k}"])
        return F.when(F.lit(k) <= F.col("n_labels"), value).alias(f"{settings.value_prefix}{k}")

    return grouped.select("source", "key", "kind", *[cell(k) for k in range(1, width + 1)])


def category_warnings(pairs: DataFrame, index: CategoryIndex, settings: Settings = DEFAULT) -> DataFrame:
    """Distinct (source, name) pairs whose name is as-is, with the reason."""
    split = split_names(pairs.select("source", "name").distinct(), index, settings)
    return split.filter(F.col("kind") == "as_is").select("source", "name", "warning")


def _result_keys(means: DataFrame, index: CategoryIndex, settings: Settings) -> DataFrame:
    return split_names(means.select("source", "name"), index, settings).select("source", "key", "kind")


def as_is_vs_packed(means: DataFrame, index: CategoryIndex, settings: Settings = DEFAULT) -> DataFrame:
    """Keys that are, in one dataset, both a whole as-is name and a packed key."""
    split = _result_keys(means, index, settings)
    as_is = split.filter(F.col("kind") == "as_is").select("source", "key")
    packed = split.filter(F.col("kind") == "packed").select("source", "key")
    return (
        as_is.join(packed, ["source", "key"], "left_semi")
        .select("source", "key", F.lit("as_is_vs_packed").alias("kind"))
        .distinct()
    )


def result_vs_unmapped(
    means: DataFrame, index: CategoryIndex, unmapped: DataFrame, settings: Settings = DEFAULT
) -> DataFrame:
    """Result keys equal (exactly) to the id of an unmapped data row of the same dataset."""
    keys = _result_keys(means, index, settings).select("source", "key").distinct()
    ids = unmapped.select("source", F.col(settings.key_column).alias("key"))
    return keys.join(ids, ["source", "key"], "left_semi").select(
        "source", "key", F.lit("result_vs_unmapped").alias("kind")
    )


def key_collisions(means: DataFrame, index: CategoryIndex, unmapped: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Result keys that clash within a dataset, of both kinds."""
    return as_is_vs_packed(means, index, settings).unionByName(result_vs_unmapped(means, index, unmapped, settings))


def overflow_report(means: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Rounded means outside the stored integer range: one row per measure."""
    cells = F.array(
        *[F.struct(F.lit(k).alias("measure"), F.col(f"r{k}").alias("value")) for k in range(1, settings.width + 1)]
    )
    out = F.filter(cells, lambda c: (c["value"] < settings.min_value) | (c["value"] > settings.max_value))
    return means.select("source", "name", F.explode(out).alias("c")).select(
        "source", "name", F.col("c.measure").alias("measure"), F.col("c.value").alias("value")
    )


def slot_fill_rate(means: DataFrame, index: CategoryIndex, categories: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per line of the category list: how many packed keys have a name in its slot.

    A packed key is a (dataset, key) pair with at least one packed name; its
    slot s is filled when one of its names has the category of line s.  A
    repeated category fills only its first line, so later copies show 0.
    Columns: slot, category, n_filled, n_packed_keys, share_filled.
    """
    packed = split_names(means.select("source", "name"), index, settings).filter(F.col("kind") == "packed")
    # Read twice (the count and the per-slot groups), so kept after the first.
    pairs = keep(packed.select("source", "key", "slot").distinct())
    # The number of packed keys is one scalar, counted once and used as a literal.
    n_keys = pairs.select("source", "key").distinct().count()
    filled = pairs.groupBy("slot").agg(F.count(F.lit(1)).alias("n_filled"))
    lines = categories.select(F.col("slot").cast("int").alias("slot"), "category")
    n_filled = F.coalesce(F.col("n_filled"), F.lit(0))
    return lines.join(filled, "slot", "left").select(
        "slot",
        "category",
        n_filled.alias("n_filled"),
        F.lit(n_keys).cast("bigint").alias("n_packed_keys"),
        (n_filled / F.lit(n_keys) if n_keys else F.lit(None).cast("double")).alias("share_filled"),
    )
