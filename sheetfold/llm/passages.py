"""Removing passages that also occur earlier, within a document or in another one."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetfold.llm.storage import id_and_text, stored
from sheetfold.llm.words import mixed, portions, prefix_hashes, span_hashes, text_bytes

#: Bytes of an anchor: long enough that texts seldom share one by chance.
GRAM = 55
#: Bytes of the marks whose hashes decide where the anchors are.
MARK = 9
# Byte values for a second, independent hash of the same strings.
_SECOND_VALUES = mixed(np.arange(1001, 1257, dtype=np.uint64))

#: Different surroundings of an anchor that one task compares; beyond, the strings around it are spread.
COMPARED = 10_000

ANCHORS = "anchor long, surroundings long, doc_id long, place int, copy boolean"
AROUND = "anchor long, doc_id long, place int, around binary"
STRINGS = "string long, check long, doc_id long, place int"
SPANS = "doc_id long, low int, high int"


def _anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the anchors of a text's strings of ``length`` bytes are, and their hashes.

    A string's anchor is ``GRAM`` bytes inside it, at a distance from its start that only its own bytes decide:
    the distance of the mark with the smallest hash, modulo the number of places an anchor
    can have.  So equal strings have equal anchors, and successive strings mostly the same one.
    """
    prefixes = prefix_hashes(data)
    at = np.arange(len(data) - MARK + 1)
    low = np.uint64((1 << 32) - 1)
    # The place in the low bits, inverted, so that of equal hashes the last one is the smallest.
    ranked = (span_hashes(prefixes, at, at + MARK) & ~low) | (low - at.astype(np.uint64))
    least, width, span = ranked, 1, length - MARK + 1
    while 2 * width <= span:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    starts = np.arange(len(data) - length + 1)
    least = np.minimum(least[: len(starts)], least[span - width :])
    marks = (low - (least & low)).astype(np.int64)
    places = np.unique(starts + (marks - starts) % (length - GRAM + 1))
    return places, span_hashes(prefixes, places, places + GRAM)


def _bounds(places: np.ndarray, size: int | np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The bytes that the strings of an anchor can cover, from the first string's start to the last one's end."""
    return np.maximum(places - (length - GRAM), 0), np.minimum(places + length, size)


def _record(columns: Iterable[np.ndarray | pa.Array], names: str) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names=[x.split()[0] for x in names.split(", ")])


def _all_anchors(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The anchors of all texts, with a hash of all bytes that their strings can cover.

    Copies of surroundings seen nearby need no further comparison.  They get an anchor of their own, so that those of
    a frequent passage do not gather in one task.
    """
    for portion in portions(batches):
        columns: list[list[np.ndarray]] = [[np.zeros(0, t)] for t in (np.int64, np.int64, np.int64, np.int32)]
        ids = portion.column("doc_id").to_numpy(zero_copy_only=False)
        texts, offsets = text_bytes(portion.column("text"))
        for k in np.flatnonzero(np.diff(offsets) >= length):
            data = texts[offsets[k] : offsets[k + 1]]
            places, grams = _anchors(data, length)
            low, high = _bounds(places, len(data), length)
            around = mixed(span_hashes(prefix_hashes(data), low, high) + (places - low).astype(np.uint64))
            for c, new in zip(columns, (grams.view(np.int64), around.view(np.int64), np.full(len(places), ids[k]), places.astype(np.int32)), strict=True):
                c.append(new)
        anchor, around, doc, place = map(np.concatenate, columns)
        keys = mixed(anchor.view(np.uint64) + mixed(around.view(np.uint64)))
        order = np.lexsort((place, doc, keys))
        new = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
        first = np.repeat(order[new], np.diff(np.append(new, len(order))))
        copy = np.zeros(len(order), bool)
        copy[order] = (doc[order] != doc[first]) | (place[order] != place[first])
        alone = mixed(keys + mixed(doc.view(np.uint64)) + place.astype(np.uint64)).view(np.int64)
        yield _record([np.where(copy, alone, anchor), around, doc, place, copy], ANCHORS)


def _around(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The anchors listed in ``edges``, each with the bytes that its strings can cover."""
    for batch in portions(batches):
        data, offsets = text_bytes(batch.column("text"))
        edges = batch.column("edges")
        owner = np.repeat(np.arange(len(edges)), edges.value_lengths().to_numpy())
        anchor, place = edges.flatten().flatten()
        low, high = _bounds(place.to_numpy(), np.diff(offsets)[owner], length)
        ends = np.concatenate([[0], np.cumsum(high - low)])
        around = data[np.arange(ends[-1]) + np.repeat(offsets[owner] + low - ends[:-1], high - low)]
        around = pa.Array.from_buffers(pa.binary(), len(low), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(around)])
        yield _record([anchor, batch.column("doc_id").take(pa.array(owner)), place, around], AROUND)


@dataclass
class Strings:
    """All strings of ``length`` bytes around some anchors: the row and start of each, and its distance from the anchor."""

    rows: pa.RecordBatch
    length: int

    def __post_init__(self) -> None:
        self.data, offsets = text_bytes(self.rows.column("around"))
        counts = np.diff(offsets) - self.length + 1
        self.row = np.repeat(np.arange(len(counts)), counts)
        nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        self.at = offsets[self.row] + nth
        place = self.rows.column("place").to_numpy()
        self.distance = np.minimum(place, self.length - GRAM)[self.row] - nth
        self.start = place[self.row] - self.distance

    def hashes(self, *values: np.ndarray) -> np.ndarray:
        return span_hashes(prefix_hashes(self.data, *values), self.at, self.at + self.length)


def _later(rows: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """What strings cover that also occur around an earlier row; ``rows`` are all of some anchors, in order."""
    strings = Strings(rows, length)
    # Equal strings have their anchor at the same distance, so they start in the order of the rows.
    keys = mixed(strings.hashes() + strings.distance.astype(np.uint64))
    columns = [rows.column(c).to_numpy() for c in ("anchor", "doc_id", "place")]
    position = np.cumsum(np.any([np.diff(c, prepend=c[:1]) != 0 for c in columns], axis=0))[strings.row]
    order = np.argsort(keys, kind="stable")
    new = np.diff(keys[order], prepend=~keys[order[:1]]) != 0
    later = np.zeros(len(keys), bool)
    later[order] = position[order] > position[order[new]][np.cumsum(new) - 1]
    # Successive strings make one stretch.
    found = np.flatnonzero(later)
    breaks = (np.diff(found) != 1) | (np.diff(strings.row[found]) != 0)
    first, last = found[np.append(True, breaks)[: len(found)]], found[np.append(breaks, True)[: len(found)]]
    return _record([columns[1][strings.row[first]], strings.start[first].astype(np.int32), (strings.start[last] + length).astype(np.int32)], SPANS)


def _compared(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """``_later`` for rows sorted by anchor; those of the last one wait for the next batch."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        anchors = batch.column("anchor").to_numpy()
        if not len(anchors):
            continue
        cut = int(np.searchsorted(anchors, anchors[-1]))
        if cut or (waiting and waiting[-1].column("anchor")[-1].as_py() != anchors[-1]):
            yield _later(pa.concat_batches([*waiting, batch.slice(0, cut)]), length)
            waiting = []
        waiting.append(batch.slice(cut))
    if waiting:
        yield _later(pa.concat_batches(waiting), length)


def _strings(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Every string around the anchors, as two hashes."""
    for batch in batches:
        strings = Strings(batch, length)
        hashes = (strings.hashes(*values).view(np.int64) for values in ((), (_SECOND_VALUES,)))
        yield _record([*hashes, batch.column("doc_id").to_numpy()[strings.row], strings.start.astype(np.int32)], STRINGS)


def _is_first(*keys: str) -> Column:
    """Whether no row with the same ``keys`` has a smaller position (document, then place)."""
    return F.rank().over(Window.partitionBy(*keys).orderBy("doc_id", "place")) == 1


def repeated_spans(docs: DataFrame, length: int = 100) -> DataFrame:
    """The bytes of each text that strings of ``length`` bytes cover which also start earlier: ``doc_id``, ``low``, ``high``.

    Earlier means in a document with a smaller id, or further ahead in the same one.

    Every string contains an anchor, equal strings the same one at the same distance; anchors that occur once drop
    out.  Where all bytes around an anchor occur earlier too, they are covered at once.  Of different
    surroundings of an anchor, the first occurrences are brought together with their bytes, and the strings in
    them compared there.  Sending the strings themselves would multiply the data, so this is done only
    for anchors with more than ``COMPARED`` different surroundings, which one task could not hold.
    """
    anchors = docs.mapInArrow(partial(_all_anchors, length=length), ANCHORS).repartition("anchor")
    anchors = anchors.withColumn("first", ~F.col("copy") & _is_first("anchor", "surroundings"))
    anchors = anchors.withColumn("kinds", F.count_if("first").over(Window.partitionBy("anchor")))
    repeated = anchors.filter("not first or kinds > 1").select(F.when(F.col("first"), F.col("anchor")).alias("anchor"), "doc_id", "place", "first", "kinds")
    shared = stored(repeated, "repeated-anchors")
    whole = shared.filter("not first").select("doc_id", (F.col("place") - (length - GRAM)).alias("low"), (F.col("place") + length).alias("high"))

    def around(kinds: Column) -> DataFrame:
        edges = shared.filter(F.col("first") & kinds).groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "place")).alias("edges"))
        return docs.join(edges, "doc_id").mapInArrow(partial(_around, length=length), AROUND)

    few = around(F.col("kinds") <= COMPARED).repartition("anchor").sortWithinPartitions("anchor", "doc_id", "place")
    many = around(F.col("kinds") > COMPARED).mapInArrow(partial(_strings, length=length), STRINGS)
    many = many.withColumn("first", _is_first("string", "check")).filter("not first")
    return whole.union(few.mapInArrow(partial(_compared, length=length), SPANS)).union(many.select("doc_id", "place", F.col("place") + length))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_bytes(batch.column("text"))
        removed, spans, digests = [], [], []
        for k, places in enumerate(batch.column("spans")):
            text = data[offsets[k] : offsets[k + 1]]
            covered = np.zeros(len(text) + 1, np.int64)
            if places.is_valid:
                low, high = (x.to_numpy() for x in places.values.flatten())
                np.add.at(covered, np.maximum(low, 0), 1)
                np.add.at(covered, np.minimum(high, len(text)), -1)
            gone = np.cumsum(covered)[:-1] > 0
            removed.append(int(gone.sum()))
            spans.append(int(np.diff(gone.astype(np.int8), prepend=0).clip(0).sum()))
            digests.append(text[~gone].tobytes())
        columns = [batch.column("doc_id"), pa.array(np.diff(offsets)), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(digests, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Each text without the passages that occur earlier; the first occurrence of a passage stays.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed stretches that do not touch) and ``kept``, the
    remaining UTF-8 bytes.  A byte goes if a string of ``length`` bytes covers it that also
    starts earlier in the input; matches never cross documents.

    Null texts count as empty ones.  Rows with the same id are one document: of equal rows, none is earlier.
    Missing ids come after all others.  An empty table gives an empty result.
    """
    docs = id_and_text(docs)
    placed = docs.withColumn("doc_id", F.coalesce("doc_id", F.lit((1 << 63) - 1)))
    spans = repeated_spans(placed, length).groupBy("doc_id").agg(F.collect_list(F.struct("low", "high")).alias("spans"))
    joined = placed.join(spans, "doc_id", "left").select("doc_id", "text", "spans")
    cut = joined.mapInArrow(_cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return cut.withColumn("doc_id", F.nullif("doc_id", F.lit((1 << 63) - 1)))
