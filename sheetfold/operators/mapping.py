"""The dictionary from old ids to new names: repair, joins and reports.

Ids compare ignoring letter case everywhere, so every join and grouping on
an id uses its lower-case form.  The dictionary grows with the data, so it
is never broadcast by force; the planner picks the join from its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheetfold.config import DEFAULT, Settings
from sheetfold.functions.cells import id_key, is_header_id
from sheetfold.plans.joins import broadcast_if_small


class DictionaryError(ValueError):
    """The dictionary cannot be used: an id is left without a name."""


def dictionary_index(key_map: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """One row per old id (ignoring case): ``id_key``, ``id`` and the repaired ``name``.

    ``id`` is the smallest spelling of the id.  Names are cut to
    ``max_name_length``; the winner is the smallest cut name comparing
    lower-case forms first and exact text next.  NULL names never win, so
    ``name`` is NULL only for an id whose names are all NULL.  ``min`` over
    a struct combines map-side, so a name shared by many ids costs nothing
    extra.
    """
    cut = F.substring(F.col("name"), 1, settings.max_name_length)
    ranked = F.when(cut.isNotNull(), F.struct(F.lower(cut).alias("folded"), cut.alias("name")))
    return key_map.groupBy(id_key(F.col("id")).alias("id_key")).agg(
        F.min("id").alias("id"), F.min(ranked)["name"].alias("name")
    ).filter(F.col("id_key").isNotNull())


def spelling_ranks(index: DataFrame) -> DataFrame:
    """Each distinct name with ``name_key`` (lower case) and ``spelling``.

    ``spelling`` numbers the names sharing one ``name_key`` from 1 in
    code-point order, so the smallest spelling of a group of names is the
    one with the smallest number.  An integer combines in a hash
    aggregation where a string minimum cannot; the window only spans the
    letter-case variants of one name.
    """
    names = index.select("name").filter(F.col("name").isNotNull()).distinct()
    keyed = names.select("name", id_key(F.col("name")).alias("name_key"))
    return keyed.withColumn("spelling", F.row_number().over(Window.partitionBy("name_key").orderBy("name")))


def repair_dictionary(key_map: DataFrame, settings: Settings = DEFAULT, strict: bool = True) -> DataFrame:
    """The repaired dictionary: one name per old id; the input is never changed.

    With ``strict`` the repaired table is materialised once in the shared
    checkpoint folder and checked again: an id whose names are all NULL, or
    an id left twice, stops the run with ``DictionaryError``.  Without it,
    ids without a name are left out.  Columns: id_key, id, name.
    """
    repaired = dictionary_index(key_map, settings)
    if not strict:
        return repaired.filter(F.col("name").isNotNull())
    checked = repaired.checkpoint(eager=True)
    problems = (
        checked.groupBy("id_key")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("name").isNull()).alias("n_null"))
        .filter((F.col("n") > 1) | (F.col("n_null") > 0))
    )
    bad = problems.limit(5).collect()
    if bad:
        ids = ", ".join(repr(r["id_key"]) for r in bad)
        raise DictionaryError(f"dictionary unusable after repair; ids without a single name: {ids}")
    return checked


def mapped_keys(key_map: DataFrame) -> DataFrame:
    """The lower-case ids the dictionary knows (one column ``id_key``)."""
    return key_map.select(id_key(F.col("id")).alias("id_key")).filter(F.col("id_key").isNotNull())


def filter_mapped(sheets: DataFrame, key_map: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Rows whose id the dictionary knows, each exactly once (semi join)."""
    keys = mapped_keys(key_map)
    return sheets.join(keys, id_key(sheets[settings.key_column]) == keys["id_key"], "left_semi")


def passthrough_unmapped(sheets: DataFrame, key_map: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Rows the dictionary does not know, verbatim, NULL ids included (anti join)."""
    keys = mapped_keys(key_map)
    return sheets.join(keys, id_key(sheets[settings.key_column]) == keys["id_key"], "left_anti")


def rekey(rows: DataFrame, repaired: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Attach the new ``name`` to each row whose id is in the repaired dictionary.

    ``repaired`` has one row per ``id_key``, so an input row gives at most
    one output row.  Rows the dictionary lacks drop out.
    """
    names = repaired.select("id_key", "name").filter(F.col("name").isNotNull())
    return rows.join(names, id_key(rows[settings.key_column]) == names["id_key"], "inner").drop("id_key")


def rekey_data_rows(sheets: DataFrame, key_map: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Non-header rows re-keyed through the repaired dictionary: source, id, name."""
    data = sheets.filter(~is_header_id(F.col(settings.key_column), settings.header_ids))
    repaired = repair_dictionary(key_map, settings, strict=False)
    return rekey(data.select("source", settings.key_column), repaired, settings)


def dictionary_conflicts(key_map: DataFrame) -> DataFrame:
    """Ids (ignoring case) that occur in two or more dictionary rows."""
    return (
        key_map.groupBy(id_key(F.col("id")).alias("id_lower"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("name").alias("n_names"),
            F.max(F.col("name").isNull()).alias("has_null_name"),
        )
        .filter(F.col("n_rows") >= 2)
    )


def unused_dictionary_entries(key_map: DataFrame, sheets: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Dictionary rows whose id no sheet row has (ignoring case), verbatim."""
    used = sheets.select(id_key(F.col(settings.key_column)).alias("used_key")).filter(F.col("used_key").isNotNull())
    used = used.distinct()
    return key_map.join(used, id_key(key_map["id"]) == used["used_key"], "left_anti")


def dictionary_fanin(key_map: DataFrame) -> DataFrame:
    """Per exact name: distinct ids (ignoring case) and rows that carry it."""
    return (
        key_map.filter(F.col("name").isNotNull())
        .groupBy("name")
        .agg(F.count_distinct(id_key(F.col("id"))).alias("n_ids"), F.count(F.lit(1)).alias("n_rows"))
    )


def dictionary_change_impact(sheets: DataFrame, old: DataFrame, new: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per dataset and name (ignoring case), the data rows it gains, loses and keeps when ``new`` replaces ``old``.

    Only names that some row of the dataset gains or loses are listed.  The
    two dictionaries are compared first, so that the sheets are joined only
    with the ids of names that change; after a small edit these are few and
    are broadcast.
    """
    was, now = (
        repair_dictionary(key_map, settings, strict=False).select("id_key", id_key(F.col("name")).alias(column))
        for key_map, column in ((old, "was"), (new, "now"))
    )
    both = was.join(now, "id_key", "full")
    same = F.col("was").eqNullSafe(F.col("now"))
    gained = F.struct(F.col("now").alias("name_lower"), (~same).cast("int").alias("gained"), F.lit(0).alias("lost"))
    lost = F.struct(F.col("was").alias("name_lower"), F.lit(0).alias("gained"), F.lit(1).alias("lost"))
    moves = both.select("id_key", F.inline(F.when(same, F.array(gained)).otherwise(F.array(gained, lost))))
    moves = moves.filter(F.col("name_lower").isNotNull())
    changed = moves.filter("gained + lost > 0").select("name_lower").distinct()
    moves = broadcast_if_small(moves.join(changed, "name_lower", "left_semi"))

    key = F.col(settings.key_column)
    rows = sheets.filter(~is_header_id(key, settings.header_ids)).select("source", id_key(key).alias("id_key"))
    counts = rows.join(moves, "id_key").groupBy("source", "name_lower").agg(
        F.sum("gained").alias("n_gained"),
        F.sum("lost").alias("n_lost"),
        F.sum(1 - F.col("gained") - F.col("lost")).alias("n_kept"),
    )
    return counts.filter("n_gained + n_lost > 0")
