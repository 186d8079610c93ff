"""Near-duplicate documents: MinHash signatures joined over all pairs within a Hamming distance."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetfold.llm.components import connected_components
from sheetfold.llm.storage import id_and_text, stored
from sheetfold.llm.words import mixed, portions, shingle_sets

# A signature has 8 chunks of 4 values of 16 bits; a chunk is one long.
CHUNKS, VALUES, BITS = 8, 4, 16
CHUNK_NAMES = [f"chunk{k}" for k in range(CHUNKS)]
#: Two signatures that differ in up to 15 of their 32 values have a chunk in which at most one differs.
SURE_DISTANCE = CHUNKS * 2 - 1
#: Pairs further apart than this are dropped without comparing their texts.  At a similarity of 0.8
#: a distance above 20 has a probability of 2e-8.
MOST_DISTANCE = 20
#: Buckets up to this size are compared pair by pair.
SMALL_BUCKET = 16

FINGERPRINT = "doc_id long, n_shingles long, set_a long, set_b long, " + ", ".join(f"{c} long" for c in CHUNK_NAMES)


def _fingerprints(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    seeds = mixed(np.arange(1, 2 * CHUNKS * VALUES + 1, dtype=np.uint64))
    for batch in portions(batches):
        hashes, firsts = shingle_sets(batch.column("text"), width)
        sizes = np.diff(firsts)
        some = np.flatnonzero(sizes)
        columns = np.zeros((2 + CHUNKS, len(sizes)), np.uint64)
        if len(some):
            at = firsts[some]
            columns[0, some] = np.add.reduceat(mixed(hashes), at)
            columns[1, some] = np.bitwise_xor.reduceat(mixed(hashes + np.uint64(1)), at)
            for k in range(CHUNKS * VALUES):
                least = np.minimum.reduceat((hashes ^ seeds[2 * k]) * (seeds[2 * k + 1] | np.uint64(1)), at)
                value = mixed(least) >> np.uint64(64 - BITS)
                columns[2 + k // VALUES, some] |= value << np.uint64(BITS * (k % VALUES))
        data = [batch.column("doc_id"), pa.array(sizes.astype(np.int64)), *map(pa.array, columns.view(np.int64))]
        yield pa.RecordBatch.from_arrays(data, names=["doc_id", "n_shingles", "set_a", "set_b", *CHUNK_NAMES])


def _sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in portions(batches):
        hashes, firsts = shingle_sets(batch.column("text"), width)
        sets = pa.ListArray.from_arrays(pa.array(firsts.astype(np.int32)), pa.array(hashes.view(np.int64)))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), sets], names=["doc_id", "shingles"])


def _keys() -> Column:
    """Every chunk with one of its values left out, in whose place stands which one it was."""
    keys = []
    for c, name in enumerate(CHUNK_NAMES):
        for v in range(VALUES):
            lane, tag = ((1 << BITS) - 1) << (BITS * v), (c * VALUES + v + 1) << (BITS * v)
            lane, tag = (x - (1 << 64) if x >> 63 else x for x in (lane, tag))
            keys.append(F.col(name).bitwiseAND(F.lit(~lane)).bitwiseOR(F.lit(tag)))
    return F.array(*keys)


def _distance(a: str, b: str) -> Column:
    """In how many values two signatures differ."""
    lane = (1 << BITS) - 1
    differ = []
    for name in CHUNK_NAMES:
        x = F.col(f"{a}.{name}").bitwiseXOR(F.col(f"{b}.{name}"))
        differ += [(F.shiftrightunsigned(x, BITS * v).bitwiseAND(F.lit(lane)) != 0).cast("int") for v in range(VALUES)]
    return reduce(Column.__add__, differ)


def _pair_up(rows: DataFrame, key: str, fits: str = "true") -> DataFrame:
    """Pairs of ``node`` with the same ``key`` that ``fits`` and no links found so far connect (``label`` differs)."""
    a, b = rows.alias("a"), rows.alias("b")
    condition = F.expr(f"a.{key} = b.{key} and a.node < b.node and a.label <> b.label and {fits}")
    return a.join(b, condition).select(F.col("a.node").alias("a"), F.col("b.node").alias("b"))


def _rare_pairs(nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Candidates among ``nodes`` (``node``, ``label``) by their rarest shingles, missing no link.

    Two sets that share ``percent`` of their union share a shingle among the first
    n - ceil(n * percent / 100) + 1 of each, in any order that is the same for both.  With the
    rarest first, passages that many documents share do not bring those together.  The first shared shingle
    also bounds what follows: from there on, both sets must hold as many shingles as a link needs.
    """
    rows = nodes.join(sets, nodes["node"] == sets["doc_id"]).select("node", "label", F.explode("shingles").alias("shingle"))
    counts = stored(rows.groupBy("shingle").agg(F.count(F.lit(1)).alias("frequency")).filter("frequency > 1"), "shingle-counts")
    rarest = Window.partitionBy("node").orderBy(F.col("frequency").asc_nulls_first(), "shingle")
    ranked = rows.join(counts, "shingle", "left").withColumn("place", F.row_number().over(rarest))
    size = F.count(F.lit(1)).over(Window.partitionBy("node"))
    first = ranked.withColumn("size", size).filter(F.col("place") <= F.col("size") - F.ceil(F.col("size") * percent / 100) + 1)
    needed = f"(a.size + b.size) * {percent} / {100 + percent}"
    enough = f"least(a.size - a.place, b.size - b.place) + 1.000001 >= {needed}"
    return _pair_up(first.filter("frequency > 1"), "shingle", enough)


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents that links of near-equal texts connect.

    A document's set is its distinct shingles of ``width`` words, A-Z in lower case, of the
    whole text; two documents are linked if their sets share ``percent`` of their union or
    more.  Returns one row per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest ``doc_id`` reachable over links, itself included) and ``kept`` (whether that is its own).

    Documents with equal sets are one class, represented by the smallest id.  Each class
    has a MinHash signature of 32 values, cut into 8 chunks; the keys of a chunk allow
    one wrong value, so that any two signatures with a distance of 15 or less meet in
    a bucket.  Every member of a bucket is compared with its first; buckets whose members these
    links do not connect are compared pair by pair if small, otherwise by their rarest
    shingles.  Every candidate is confirmed on the full sets.

    Texts that are null, empty or without words have no shingles and no links.  Rows that
    share an id count as one document with all their texts.  Rows without an id are kept
    and get no component.  An empty table gives an empty result.
    """
    docs = id_and_text(docs)
    prints = stored(docs.mapInArrow(partial(_fingerprints, width=width), FINGERPRINT), "fingerprints")
    same_set = ["set_a", "set_b", "n_shingles"]
    known = prints.filter("n_shingles > 0 and doc_id is not null")
    classes = known.groupBy(*same_set).agg(F.min("doc_id").alias("node"), *(F.max(c).alias(c) for c in CHUNK_NAMES))
    classes = stored(classes, "shingle-classes")

    keyed = classes.select("node", F.explode(_keys()).alias("key"))
    buckets = keyed.groupBy("key").agg(F.min("node").alias("first"), F.count(F.lit(1)).alias("members")).filter("members > 1")
    members = stored(keyed.join(stored(buckets, "buckets"), "key"), "bucket-members")
    wanted = stored(members.select(F.col("node").alias("doc_id")).distinct(), "compared-documents")
    sets = docs.join(wanted, "doc_id").mapInArrow(partial(_sets, width=width), "doc_id long, shingles array<long>")
    sets = stored(sets, "shingle-sets")

    def confirmed(pairs: DataFrame) -> DataFrame:
        near = pairs.distinct().join(classes.alias("x"), F.col("a") == F.col("x.node")).join(classes.alias("y"), F.col("b") == F.col("y.node"))
        smaller, larger = (f("x.n_shingles", "y.n_shingles") for f in (F.least, F.greatest))
        near = near.filter((_distance("x", "y") <= MOST_DISTANCE) & (smaller * 100 >= larger * percent)).select("a", "b")
        near = stored(near.distinct(), "near-pairs")
        a, b = (sets.select(F.col("doc_id").alias(x), F.col("shingles").alias(f"set_{x}")) for x in "ab")
        both = near.join(a, "a").join(b, "b").withColumn("shared", F.size(F.array_intersect("set_a", "set_b")))
        union = F.size("set_a") + F.size("set_b") - F.col("shared")
        return stored(both.filter(F.col("shared") * 100 >= union * percent).select("a", "b"), "links")

    links = confirmed(members.filter("node <> first").select(F.col("first").alias("a"), F.col("node").alias("b")))
    groups = connected_components(links)
    labelled = members.filter("members > 2").join(groups, "node", "left").withColumn("label", F.coalesce("component", "node"))
    labelled = stored(labelled.select("key", "node", "label", "members"), "labelled-members")
    apart = labelled.groupBy("key").agg(F.min("label").alias("least"), F.max("label").alias("most")).filter("least < most")
    rest = stored(labelled.join(stored(apart, "unsettled-buckets"), "key", "left_semi"), "unsettled-members")
    small = _pair_up(rest.filter(F.col("members") <= SMALL_BUCKET), "key")
    large = _rare_pairs(rest.filter(F.col("members") > SMALL_BUCKET).select("node", "label").distinct(), sets, percent)
    more = confirmed(small.union(large))
    groups = connected_components(links.union(more))

    classes = stored(classes.join(groups, "node", "left").select(*same_set, F.coalesce("component", "node").alias("component_id")), "classes")
    found = prints.join(classes, same_set, "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    found = found.select("doc_id", "n_shingles", component.alias("component_id"))
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def one_of_each(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without near-duplicates: of each group the document with the smallest id stays, unchanged.

    Of rows that repeat both id and text, one stays.  See ``near_duplicates``.
    """
    surplus = near_duplicates(docs, width, percent).filter("not kept").select("doc_id").distinct()
    rest = docs.join(stored(surplus, "surplus-documents"), "doc_id", "left_anti")
    return rest.withColumn("_text", F.xxhash64("text")).dropDuplicates(["doc_id", "_text"]).select(*docs.columns)
