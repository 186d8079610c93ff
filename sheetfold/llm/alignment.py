"""Which tokens of one tokenizer cover the same characters as which tokens of another."""

from __future__ import annotations

import gc
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sheetfold.llm.storage import id_and_text, stored
from sheetfold.llm.token_counts import byte_letters
from sheetfold.llm.words import portions

#: Pairs of ids whose counts every worker gets: the most frequent ones, at 17 bytes each.
SHARED_PAIRS = 1 << 20
#: Chunks whose tokens a worker remembers; beyond, it starts anew.
REMEMBERED = 1_000_000
SPACE = "▁"
# A space after anything but white space: no token of either tokenizer reaches across its start.
_STARTS = re.compile(r"(?<=\S)(?= )")
_WIDE = re.compile(r"\s ").search

PAIRS = "a int, b int, docs long"
ALIGNED = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string, "
    "rare array<struct<a: int, b: int, times: int>>"
)


def common_groups(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the smallest runs of tokens end that cover the same bytes, as numbers of tokens of either list.

    The arguments are cumulative lengths in bytes.
    """
    # The second list's tokens by where they end; 0 where none does.
    at_b = np.zeros(1 + max(ends_a.max(initial=0), ends_b.max(initial=0)), np.int32)
    at_b[ends_b] = np.arange(1, len(ends_b) + 1)
    found = at_b[ends_a]
    return np.flatnonzero(found) + 1, found[found > 0]


def overlaps(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of tokens whose bytes overlap, as places in either list.

    What two tokens share lies between two successive ends, of whichever list, and no other pair shares it.
    """
    marks = np.zeros((2, 1 + max(ends_a.max(initial=0), ends_b.max(initial=0))), np.int32)
    marks[0, ends_a] = marks[1, ends_b] = 1
    ends = np.flatnonzero(marks[0] | marks[1])
    return tuple((np.cumsum(m) - m)[ends] for m in marks)


def flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all lists in a row, and how many each has."""
    sizes = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter(chain.from_iterable(lists), np.int64, sizes.sum()), sizes


class Ragged:
    """Lists of numbers in a row."""

    def __init__(self) -> None:
        self.values, self.ends = np.zeros(0, np.int64), np.zeros(1, np.int64)

    def add(self, values: np.ndarray, sizes: np.ndarray) -> None:
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])
        self.values = np.concatenate([self.values, values])

    def take(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The values of some lists in a row, and how many each has."""
        sizes = np.diff(self.ends)[numbers]
        before = np.cumsum(sizes) - sizes
        return self.values[np.arange(sizes.sum()) + np.repeat(self.ends[numbers] - before, sizes)], sizes


def spelled_texts(values: np.ndarray, sizes: np.ndarray, strings: list[bytes], texts: list[bytes]) -> np.ndarray:
    """Which texts are exactly what their tokens spell; ``sizes`` says how many of the ``values`` each text has."""
    parts = [*map(strings.__getitem__, values.tolist())]
    stops = np.append(0, np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts))))[np.cumsum(sizes)]
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    found, wanted = b"".join(parts), b"".join(texts)
    if found == wanted:
        return np.diff(stops, prepend=0) == lengths
    starts = (stops - np.diff(stops, prepend=0)).tolist()
    return np.array([found[a:b] == t for a, b, t in zip(starts, stops.tolist(), texts, strict=True)], bool)


class Chunks(dict):
    """The tokens of texts, looked up chunk by chunk.

    Both tokenizers start a new token at a space that follows other characters, whatever stands around it, so a
    text's tokens are those of its chunks from one such space to the next.  Maps each known chunk, without its
    first space, to its number in the lists.
    """

    def __init__(self, byte_level_json: str, piece_model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a = Tokenizer.from_str(byte_level_json)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=piece_model)
        bytes_of = {letter: byte for byte, letter in byte_letters().items()}
        vocabulary = self.a.get_vocab(with_added_tokens=False)
        self.bytes_a = [b""] * (max(vocabulary.values()) + 1)
        for token, k in vocabulary.items():
            self.bytes_a[k] = bytes(bytes_of.get(c, ord(c)) for c in token)
        pieces = [self.b.id_to_piece(k) for k in range(self.b.get_piece_size())]
        if any(SPACE in p.lstrip(SPACE) for p in pieces):
            raise ValueError("pieces with a space after other characters cannot be aligned chunk by chunk")
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(k) else p.replace(SPACE, " ").encode() for k, p in enumerate(pieces)]
        self.sizes_a, self.sizes_b = (np.array([*map(len, strings)]) for strings in (self.bytes_a, self.bytes_b))
        # Each id as text: within a group, and at its end.
        names = [[f"{k}{end}" for k in range(len(strings))] for strings, ends in ((self.bytes_a, ",|"), (self.bytes_b, ",;")) for end in ends]
        self.names = np.array(list(chain.from_iterable(names)), object)
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.new: list[str] = []
        self.ids_a, self.ids_b, self.spelled = Ragged(), Ragged(), np.zeros(0, bool)

    def __missing__(self, chunk: str) -> int:
        """The number of a new chunk, whose tokens ``learn`` looks up with those of all others."""
        number = self[chunk] = len(self)
        self.new.append(chunk)
        return number

    def encoded(self, texts: list[str], sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A's ids of all texts, which start with a space, and how many each has; ``sizes`` are the texts' in bytes.

        The texts are encoded in a row, which takes far less time than one by one; only white space at the end of one
        could join the next.
        """
        stops = [k for k, t in enumerate(texts, 1) if t[-1].isspace() or k == len(texts)]
        rows = ["".join(texts[a:b]) for a, b in zip([0, *stops], stops, strict=False)]
        ids = np.fromiter(chain.from_iterable(e.ids for e in self.a.encode_batch_fast(rows, add_special_tokens=False)), np.int64)
        ends, wanted = np.append(0, np.cumsum(self.sizes_a[ids])), np.cumsum(sizes)
        last = np.searchsorted(ends, wanted)
        if ends[-1] == wanted[-1] and np.array_equal(ends[last], wanted):
            return ids, np.diff(last, prepend=0)
        # Some text is not what its tokens spell, so that their lengths do not tell where the next one starts.
        return flat([e.ids for e in self.a.encode_batch_fast(texts, add_special_tokens=False)])

    def learn(self) -> None:
        chunks = self.new
        # A chunk of nothing but its first space is a piece of its own; alone, B would skip it.
        ids_b = [ids if c else [self.b.piece_to_id(SPACE)] for c, ids in zip(chunks, self.b.encode(chunks, num_threads=1), strict=True)]
        texts = [f" {c}" for c in chunks]
        wanted, spelled = [t.encode() for t in texts], np.ones(len(chunks), bool)
        found_a = self.encoded(texts, np.fromiter(map(len, wanted), np.int64, len(wanted)))
        for known, found, strings in (self.ids_a, found_a, self.bytes_a), (self.ids_b, flat(ids_b), self.bytes_b):
            spelled &= spelled_texts(*found, strings, wanted)
            known.add(*found)
        self.spelled = np.concatenate([self.spelled, spelled])
        self.new = []

    def tokens(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """The ids of all texts in a row, for A and B, and which text each token is in.

        Empty texts, and those that the tokens do not spell, have none.
        """
        if len(self) > REMEMBERED:
            self.forget()
        cut = [[c[1:] for c in _STARTS.split(f" {t}")] if _WIDE(f" {t}") else t.split(" ") if t else [] for t in texts]
        counts = np.fromiter(map(len, cut), np.int64, len(cut))
        numbers = np.fromiter(map(self.__getitem__, chain.from_iterable(cut)), np.int64, counts.sum())
        if self.new:
            self.learn()
        owners = np.repeat(np.arange(len(cut)), counts)
        bad = np.bincount(owners, ~self.spelled[numbers], len(cut)) > 0
        numbers, owners = numbers[~bad[owners]], owners[~bad[owners]]
        found = [ids.take(numbers) for ids in (self.ids_a, self.ids_b)]
        return [ids for ids, _ in found], [np.repeat(owners, sizes) for _, sizes in found]


@lru_cache(1)
def _chunks(shared: Broadcast) -> Chunks:
    """One for all tasks of a worker."""
    chunks = Chunks(*shared.value)
    # Garbage collections would go through all known chunks again and again.
    gc.freeze()
    return chunks


@dataclass
class Aligned:
    """Some texts' tokens in a row, and all pairs of them that overlap."""

    chunks: Chunks
    texts: list[str]

    def __post_init__(self) -> None:
        (self.a, self.b), (self.owners_a, self.owners_b) = self.chunks.tokens(self.texts)
        # Where A spells the same as B, both lists stay in step from text to text.
        self.ends_a, self.ends_b = np.cumsum(self.chunks.sizes_a[self.a]), np.cumsum(self.chunks.sizes_b[self.b])
        at_a, at_b = overlaps(self.ends_a, self.ends_b)
        self.owners = self.owners_a[at_a]
        self.links = self.key(self.a[at_a], self.b[at_b])

    def key(self, a: np.ndarray | int, b: np.ndarray | int) -> np.ndarray | int:
        """One number for a pair of ids."""
        return a * len(self.chunks.bytes_b) + b

    def count(self, owners: np.ndarray) -> np.ndarray:
        return np.bincount(owners, minlength=len(self.texts))

    def distinct(self, chosen: np.ndarray | slice) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray], np.ndarray]:
        """Of the chosen links, each text's different pairs: text, ids, and how often they occur there."""
        width = self.key(len(self.chunks.bytes_a), 0)
        found, times = np.unique(self.owners[chosen] * width + self.links[chosen], return_counts=True)
        return found // width, np.divmod(found % width, len(self.chunks.bytes_b)), times

    def groups(self) -> tuple[np.ndarray, list[str]]:
        """How many groups each text has, and the groups as text."""
        stops = common_groups(self.ends_a, self.ends_b)
        names, first = np.zeros(len(self.a) + len(self.b), np.int64), 0
        # In each group, A's tokens follow B's of the groups before it, and B's follow A's of this one as well.
        before = np.append(0, stops[1]), stops[0]
        for ids, ends, others, vocabulary in zip((self.a, self.b), stops, before, (self.chunks.bytes_a, self.chunks.bytes_b), strict=True):
            last = np.zeros(len(ids), np.int64)
            last[ends - 1] = 1
            names[np.arange(len(ids)) + others[np.cumsum(last) - last]] = first + last * len(vocabulary) + ids
            first += 2 * len(vocabulary)
        words = self.chunks.names[names].tolist()
        stop = np.cumsum(self.count(self.owners_a) + self.count(self.owners_b)).tolist()
        texts = ["".join(words[a:b])[:-1] for a, b in zip([0, *stop], stop, strict=False)]
        return self.count(self.owners_a[stops[0] - 1]), texts


def _count(batches: Iterator[pa.RecordBatch], shared: Broadcast) -> Iterator[pa.RecordBatch]:
    """How many texts hold each pair of linked ids, for a few texts at a time."""
    for batch in portions(batches):
        found = Aligned(_chunks(shared), batch.column("text").to_pylist())
        _, (a, b), _ = found.distinct(slice(None))
        keys, docs = np.unique(found.key(a, b), return_counts=True)
        columns = [*(x.astype(np.int32) for x in np.divmod(keys, len(found.chunks.bytes_b))), docs]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["a", "b", "docs"])


def _align(batches: Iterator[pa.RecordBatch], shared: Broadcast, frequent: Broadcast) -> Iterator[pa.RecordBatch]:
    """The rows of ``ALIGNED``: counts of frequent pairs are summed, the others listed."""
    a, b, docs, best = frequent.value
    for batch in portions(batches):
        found, n = Aligned(_chunks(shared), batch.column("text").to_pylist()), batch.num_rows
        # A last key that no link has, so that every search ends in the list.
        known = np.append(found.key(a.astype(np.int64), b), np.iinfo(np.int64).max)
        # Few pairs are different, so each is searched for once.
        links, place = np.unique(found.links, return_inverse=True)
        at = np.searchsorted(known, links)[place]
        hit = known[at] == found.links
        # Links are in the order of their texts.
        stops = np.searchsorted(found.owners[hit], np.arange(n + 1))
        sums = [np.diff(np.append(0, np.cumsum(values[at[hit]], dtype=np.int64))[stops]) for values in (best, docs)]
        owners, ids, times = found.distinct(~hit)
        rare = pa.StructArray.from_arrays([pa.array(x.astype(np.int32)) for x in (*ids, times)], names=["a", "b", "times"])
        rare = pa.ListArray.from_arrays(np.searchsorted(owners, np.arange(n + 1)).astype(np.int32), rare)
        n_groups, groups = found.groups()
        columns = [batch.column("doc_id"), *map(found.count, (found.owners_a, found.owners_b)), n_groups, found.count(found.owners), *sums, groups, rare]
        names = [c.split()[0] for c in ALIGNED.split(", ")[: len(columns)]]
        yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names=names)


def linked_pairs(docs: DataFrame, shared: Broadcast) -> DataFrame:
    """Every pair of ids linked anywhere: how many documents hold it, and whether no pair of its first id is in more."""
    pairs = docs.mapInArrow(lambda batches: _count(batches, shared), PAIRS).groupBy("a", "b").agg(F.sum("docs").alias("docs"))
    # A first id has as many pairs as the second vocabulary has ids, at most.
    return stored(pairs.withColumn("best", F.col("docs") == F.max("docs").over(Window.partitionBy("a"))), "linked-pairs")


def align_tokens(
    docs: DataFrame, byte_level_json: str, piece_model: bytes, keep: Column | None = None, shared_pairs: int = SHARED_PAIRS
) -> DataFrame:
    """The tokens of each text under two tokenizers, aligned where both end, and how usual their links are.

    The arguments are the contents of a byte-level tokenizer file (A) and of a piece model (B); A reads each text with
    a space before it, which B adds by itself.  Special strings are plain text.  Returns for each row
    ``doc_id``, ``n_a`` and ``n_b`` (tokens), ``groups`` (ids as ``a1,a2|b1;a3|b2,b3``) and ``n_groups``.  Tokens of
    one group whose bytes overlap are linked: ``n_links``.  A link is as frequent as there are documents that link its
    two ids: ``count_sum`` adds this up, and ``n_best`` counts the links that are the most frequent of their A id, also
    if others are equally frequent.

    The groups take more space than the text.  ``keep`` is an expression over ``groups`` to return in their place, such
    as a digest.  Counts of the most frequent pairs, ``shared_pairs`` at most, go to every worker; the others are joined.
    Null and empty texts, and texts that the tokens of A or B do not spell exactly, have no tokens: zeros and no groups.
    Very long texts are aligned whole.  Rows with the same or no ``doc_id`` count as documents of their own;
    other columns are ignored, and an empty table gives an empty result.
    """
    docs, context = id_and_text(docs), docs.sparkSession.sparkContext
    shared = context.broadcast((byte_level_json, piece_model))
    pairs = linked_pairs(docs, shared)
    # Of all links, a pair with this many has at least one in ``shared_pairs``, so there are no more such pairs.
    least = (pairs.agg(F.sum("docs")).first()[0] or 0) / shared_pairs
    top = pairs.filter(F.col("docs") >= least).sort("a", "b").toArrow()
    frequent = context.broadcast(tuple(top.column(c).to_numpy() for c in ("a", "b", "docs", "best")))

    rows = docs.mapInArrow(lambda batches: _align(batches, shared, frequent), ALIGNED)
    rows = rows.withColumn("groups", F.col("groups") if keep is None else keep).withColumn("row", F.monotonically_increasing_id())
    rows = stored(rows, "aligned-texts")
    rare = rows.select("row", F.inline("rare")).join(pairs.filter(F.col("docs") < least), ["a", "b"])
    sums = rare.groupBy("row").agg(F.sum(F.col("docs") * F.col("times")).alias("more"), F.sum(F.col("best").cast("int") * F.col("times")).alias("more_best"))
    return rows.join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more", F.lit(0))).alias("count_sum"),
        "groups",
    )
