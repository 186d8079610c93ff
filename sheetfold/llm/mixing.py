"""Mixing sources to target weights over the course of training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetfold.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
#: How often a document may be repeated in the mix.
MOST_COPIES = 3
#: Documents per group within which places are counted one by one.
GROUP_ROWS = 256

# A schedule gives a source's weight at points of training time from 0 to 1, linear in between.
Schedule = tuple[tuple[float, float], ...]
STEADY: Schedule = ((0.0, 1.0), (1.0, 1.0))
FADING: Schedule = ((0.0, 1.5), (0.5, 1.2), (1.0, 0.3))
RISING: Schedule = ((0.0, 0.5), (0.7, 1.0), (1.0, 2.0))
#: Weight and schedule by a source's place in code point order, repeating: heavy sources come late.
DEFAULT_MIX: tuple[tuple[float, Schedule], ...] = ((1.0, FADING), (2.0, STEADY), (3.0, RISING))


def training_time(share: Column, schedule: Schedule) -> Column:
    """When a source has used ``share`` (0 to 1) of its words: its integrated schedule, inverted.

    Within a segment the weight runs linearly from v0 to v1, so the demand is a
    quadratic of the time since the segment's start.
    """
    segments = list(zip(schedule, schedule[1:], strict=False))
    areas = [(t1 - t0) * (v0 + v1) / 2 for (t0, v0), (t1, v1) in segments]
    result, before = F.lit(1.0), sum(areas)
    for ((t0, v0), (t1, v1)), area in reversed(list(zip(segments, areas, strict=True))):
        before -= area
        need = F.greatest(share * sum(areas) - before, F.lit(0.0))
        root = F.sqrt(F.greatest(F.lit(v0 * v0) + need * (2 * (v1 - v0) / (t1 - t0)), F.lit(0.0)))
        at = F.when(need <= 0, t0).otherwise(t0 + 2 * need / (v0 + root))
        result = F.when(share * sum(areas) <= before + area, F.least(at, F.lit(t1))).otherwise(result)
    return result


def source_targets(sizes: DataFrame, mix=DEFAULT_MIX, most_copies: int = MOST_COPIES) -> DataFrame:
    """Words to take from each source, given ``source``, ``source_size`` and ``docs`` of every source.

    All words are shared out by weight.  No target exceeds ``most_copies`` times its
    source's size; what is cut off there is shared out again by weight.  So there is one
    level, words per unit of weight, that all sources below their limit reach.  In
    order of limit per weight, it follows from running sums.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    ranked = sizes.withColumn("source_no", F.row_number().over(order) - 1)
    weights = F.array(*(F.lit(float(w)) for w, _ in mix))
    ranked = ranked.withColumn("weight", F.get(weights, F.col("source_no") % len(mix)))
    ranked = ranked.withColumn("_limit", F.col("source_size") * float(most_copies))
    everything = Window.partitionBy()
    earlier = Window.orderBy(F.col("_limit") / F.col("weight"), "source_no").rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("_limit").over(earlier), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    ranked = ranked.withColumn("_level", left / weight_left)
    reached = F.when(F.col("_level") * F.col("weight") <= F.col("_limit"), F.col("_level"))
    ranked = ranked.withColumn("_common", F.max(reached).over(everything))
    target = F.least("_limit", F.col("_common") * F.col("weight"))
    return ranked.withColumn("target", F.coalesce(target, F.lit(0.0))).drop("_limit", "_level", "_common")


def mix_sources(docs: DataFrame, mix=DEFAULT_MIX, most_copies: int = MOST_COPIES) -> DataFrame:
    """``docs`` with its part in the mix: what is taken of each document, and when.

    Adds ``size`` (words of ``text``), ``source_size``, ``target`` (words to take from its
    source), ``taken`` (words taken of it, repeats counted) and ``uses``, an array with
    ``time`` (0 to 1) and ``words`` of each use.  Every source puts its documents into a random
    but fixed order and goes through them until its target is met, again from the start if
    need be; only the use that meets the target can be shorter than its document.  A use's
    time is when the source's schedule has called for all words before it.

    Null texts have no words and are never taken; null sources form one source, the
    last; repeated rows count each.  Columns with the added names are replaced.

    A running sum over a source would gather all its documents in one task.  They are summed
    in groups of about ``GROUP_ROWS`` by hash, and the groups' totals give each group's start.
    """
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long")
    docs = docs.withColumns({"size": words, "_hash": F.xxhash64("doc_id", "text")})
    small = stored(docs.select("source", "size", "_hash"), "mix-sizes")
    sizes = small.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("rows"))
    sources = stored(source_targets(sizes, mix, most_copies), "mix-sources")
    sources = sources.select(
        F.col("source").alias("_source"), F.col("source_no").alias("_no"), "source_size", "target", F.ceil(F.col("rows") / GROUP_ROWS).alias("_groups")
    )

    def grouped(df: DataFrame) -> DataFrame:
        df = df.drop("source_size", "target").join(sources, F.col("source").eqNullSafe(F.col("_source")))
        group = F.floor((F.col("_hash") / 2.0**64 + 0.5) * F.col("_groups"))
        return df.withColumn("_group", F.least(group, F.col("_groups") - 1))

    earlier = Window.partitionBy("_no").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = grouped(small).groupBy("_no", "_group").agg(F.sum("size").alias("_words"))
    starts = stored(starts.select("_no", "_group", F.coalesce(F.sum("_words").over(earlier), F.lit(0)).alias("_start")), "mix-groups")

    within = Window.partitionBy("_no", "_group").orderBy("_hash", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = grouped(docs).join(starts, ["_no", "_group"])
    placed = placed.withColumn("_start", F.col("_start") + F.coalesce(F.sum("size").over(within), F.lit(0)))

    def use(k: Column) -> Column:
        start = F.col("_start") + k * F.col("source_size")
        share = start / F.col("target")
        time = F.lit(None).cast("double")
        for n, (_, schedule) in enumerate(mix):
            time = F.when(F.col("_no") % len(mix) == n, training_time(share, schedule)).otherwise(time)
        left = F.round("target").cast("long") - start
        return F.struct(time.alias("time"), F.greatest(F.lit(0), F.least("size", left)).cast("long").alias("words"))

    uses = F.filter(F.transform(F.sequence(F.lit(0), F.lit(most_copies - 1)), use), lambda u: u["words"] > 0)
    placed = placed.withColumn("uses", uses)
    taken = F.aggregate("uses", F.lit(0).cast("long"), lambda total, u: total + u["words"])
    kept = [c for c in docs.columns if c not in ("_hash", "size", "source_size", "target", "taken", "uses")]
    return placed.withColumn("taken", taken).select(*kept, "size", "source_size", "target", "taken", "uses")


def training_order(mixed: DataFrame) -> DataFrame:
    """One row per use of a document, sorted by training time: the mix as it is read in training.

    ``mixed`` comes from ``mix_sources``.  ``time`` and ``words`` replace ``uses``; a document that
    is used twice appears twice, one that is never used does not appear.
    """
    used = mixed.drop("time", "words").withColumn("_use", F.explode("uses"))
    used = used.withColumns({"time": F.col("_use.time"), "words": F.col("_use.words")}).drop("_use", "uses")
    return used.repartitionByRange("time", "doc_id").sortWithinPartitions("time", "doc_id")
