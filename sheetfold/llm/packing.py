"""Packing documents into training sequences of a fixed length, with few cuts and no padding."""

from __future__ import annotations

import gc
import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sheetfold.llm.storage import id_and_text
from sheetfold.llm.token_counts import byte_letters
from sheetfold.llm.words import portions

#: Tokens that a task packs at once; also the memory it needs, at 4 bytes each.
TOKENS_AT_ONCE = 1 << 23
#: Runs of characters, and words, whose ids a worker remembers; beyond, it starts anew.
REMEMBERED = 1_000_000
# How the accepted tokenizers cut texts into words; all white space is dropped.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# The same cut, for lower-cased runs of ASCII characters and Western European letters.
_PLAIN = re.compile(r"[!-~À-ÖØ-öø-ÿ]+").fullmatch
_CUT = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+").findall
# Characters at which Python splits texts, but the tokenizers do not.
_NOT_SPACES = re.compile("[\x1c-\x1f]").search

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
#: A stretch of a document's tokens: document, start, length.
Piece = tuple[int, int, int]


class PieceIds(dict):
    """The ids of single words, in lower case, as the bytes of an array: Python's garbage collector skips these."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenize, self.letters = tokenizer.model.tokenize, byte_letters()

    def __missing__(self, text: str) -> bytes:
        # Visible ASCII characters stand for their own bytes.
        letters = text if text.isascii() else text.encode().decode("latin-1").translate(self.letters)
        self[text] = ids = array("I", [t.id for t in self.tokenize(letters)]).tobytes()
        return ids


class WordIds(dict):
    """The ids of texts, looked up by runs between white space; equal to what the tokenizer library gives.

    Maps each known run to its number; its ids lie at that number's place in ``ids``.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        config = json.loads(tokenizer_json)
        cuts = (config["pre_tokenizer"] or {}).get("pretokenizers", [{}])
        if cuts[0].get("pattern") != {"Regex": WORDS} or {"type": "Lowercase"} not in (config["normalizer"] or {}).get("normalizers", []):
            raise ValueError("only tokenizers that lower-case texts and cut them into words without spaces are supported")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.special = re.compile("|".join(re.escape(t["content"]) for t in config["added_tokens"]) or "(?!)").search
        self.pieces = PieceIds(self.tokenizer)
        self.ids, self.ends = array("I"), array("q", [0])

    def whole(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def __missing__(self, run: str) -> int:
        if _PLAIN(run) and not self.special(run):
            for piece in _CUT(run.lower()):
                self.ids.frombytes(self.pieces[piece])
        else:
            self.ids.extend(self.whole(run))
        self.ends.append(len(self.ids))
        self[run] = number = len(self.ends) - 2
        return number

    def encode(self, texts: list[str], last: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, each followed by ``last``, and how many each text has."""
        if len(self) > REMEMBERED:
            self.clear()
            self.ids, self.ends = array("I"), array("q", [0])
        if len(self.pieces) > REMEMBERED:
            self.pieces.clear()
        odd = {k: np.array(self.whole(t), np.uint32) for k, t in enumerate(texts) if _NOT_SPACES(t)}
        runs = [[] if k in odd else t.split() for k, t in enumerate(texts)]
        numbers = np.fromiter(map(self.__getitem__, chain.from_iterable(runs)), np.int64)
        ends = np.array(self.ends)
        sizes = np.diff(ends)[numbers]
        first = np.concatenate([[0], np.cumsum(sizes)])
        ids = np.array(self.ids, np.uint32)[np.arange(first[-1]) + np.repeat(ends[numbers] - first[:-1], sizes)]
        after = first[np.cumsum([len(r) for r in runs], dtype=np.int64)]
        counts = np.diff(after, prepend=0) + 1
        ids = np.insert(ids, after, last)
        if odd:
            parts = np.split(ids, np.cumsum(counts)[:-1])
            parts = [np.append(odd[k], np.uint32(last)) if k in odd else p for k, p in enumerate(parts)]
            ids, counts = np.concatenate(parts), np.array([len(p) for p in parts])
        return ids, counts


@lru_cache(1)
def _word_ids(shared: Broadcast) -> WordIds:
    """One for all tasks of a worker."""
    words = WordIds(shared.value)
    # Garbage collections would go through all known words again and again.
    gc.freeze()
    return words


class OpenWindows:
    """Windows by the room that they have left, under a segment tree that finds the tightest one."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.open = bytearray(2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(size + 1)]

    def put(self, window: int, room: int) -> None:
        self.windows[room].append(window)
        node = room + self.leaves
        while node and not self.open[node]:
            self.open[node] = 1
            node >>= 1

    def take(self, length: int) -> tuple[int, int] | None:
        """A window with the least room that is at least ``length``, and its room; it is no longer open."""
        node = length + self.leaves
        while not self.open[node]:
            # On to the next subtree on the right, up where there is none.
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.open[2 * node] else 2 * node + 1
        room = node - self.leaves
        window = self.windows[room].pop()
        if not self.windows[room]:
            self.open[node] = 0
            while node > 1 and not self.open[node ^ 1]:
                node >>= 1
                self.open[node] = 0
        return window, room


def _laid(pieces: list[Piece], rooms: Iterator[int]) -> Iterator[list[Piece]]:
    """The pieces in order, cut so that they fill one room after the other; the last one may stay partly empty."""
    now, left = [], next(rooms, 0)
    for doc, start, length in pieces:
        while length:
            part = min(length, left)
            now.append((doc, start, part))
            start, length, left = start + part, length - part, left - part
            if not left:
                yield now
                now, left = [], next(rooms, 0)
    if now:
        yield now


def pack_lengths(lengths: list[int], size: int) -> list[list[Piece]]:
    """Windows of pieces of documents that have ``lengths`` tokens: all hold ``size`` tokens or a power of two.

    Documents longer than a window are first cut into full windows.  What remains of each is placed by decreasing
    length into the window that it fills best.  Only then are gaps closed: the emptiest windows are
    cut up to fill the others, and the last one is split into powers of two.
    """
    windows: list[list[Piece]] = [[(k, at, size)] for k, n in enumerate(lengths) for at in range(0, n - size + 1, size)]
    rests = [(k, n - n % size, n % size) for k, n in enumerate(lengths) if n % size]
    tree = OpenWindows(size)
    for piece in sorted(rests, key=lambda p: -p[2]):
        window, room = tree.take(piece[2]) or (len(windows), size)
        if window == len(windows):
            windows.append([])
        windows[window].append(piece)
        tree.put(window, room - piece[2])
    gaps = [(room, w) for room in range(1, size) for w in tree.windows[room]]
    while gaps:
        _, emptiest = gaps.pop()
        spare, windows[emptiest] = windows[emptiest], []
        left = sum(length for _, _, length in spare)
        filled = []
        while gaps and left:
            room, window = gaps[0] if gaps[0][0] <= left else (left, gaps[0][1])
            filled.append((room, window))
            left -= room
            if room == gaps[0][0]:
                gaps.pop(0)
            else:
                gaps[0] = (gaps[0][0] - room, window)
        powers = [1 << k for k in reversed(range(size.bit_length())) if left >> k & 1]
        parts = list(_laid(spare, iter([room for room, _ in filled] + powers)))
        for (_, window), part in zip(filled, parts, strict=False):
            windows[window] += part
        windows += parts[len(filled) :]
    return [w for w in windows if w]


def _packed(ids: np.ndarray, counts: np.ndarray, doc_ids: pa.Array, size: int, first: int) -> tuple[pa.RecordBatch, int]:
    """The pieces of all windows as rows, and how many windows there are; ``first`` is the first one's number."""
    windows = pack_lengths(counts.tolist(), size)
    doc, start, length = np.array(list(chain.from_iterable(windows)), np.int64).reshape(-1, 3).T
    sizes = np.array([len(w) for w in windows], np.int64)
    ends = np.cumsum(length)
    before = np.repeat((ends - length)[np.cumsum(sizes) - sizes], sizes)
    at = (np.cumsum(counts) - counts)[doc] + start
    binary = [ids[a:b].tobytes() for a, b in zip(at, at + length, strict=True)]
    numbers = first + np.repeat(np.arange(len(windows)), sizes)
    columns = [doc_ids.take(pa.array(doc)), start, length, pa.array(binary, pa.binary()), counts[doc], numbers, ends - length - before]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=[c.split()[0] for c in PIECES.split(", ")]), len(windows)


def pack_documents(docs: DataFrame, tokenizer_json: str, end_id: int, size: int = 4096) -> DataFrame:
    """The pieces into which documents are cut to fill sequences of ``size`` tokens.

    ``tokenizer_json`` is the content of a tokenizer file; every document ends with ``end_id``.  Returns for each piece
    ``doc_id``, ``start`` (tokens of the document before it), ``length``, ``ids`` (unsigned 32-bit numbers, lowest
    byte first), ``doc_tokens``, ``sequence_id`` and ``offset`` (its place in the sequence).  Each token is in
    exactly one piece.  A sequence has ``size`` tokens or a power of two, which needs no padding.

    Every task packs the documents that it reads, some million tokens at a time, so nothing is shuffled, and a
    task that runs again gives whole sequences.  Each such portion leaves at most one sequence for each power
    of two below ``size``.

    Null and empty texts are documents of the one token ``end_id``.  A very long text is read whole and fills
    sequences of its own.  Rows with the same or no ``doc_id`` are packed as documents of their own; other columns are
    ignored, and an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, number = _word_ids(shared), TaskContext.get().partitionId() << 40
        held: list[tuple[np.ndarray, np.ndarray, pa.Array]] = []

        def packed() -> pa.RecordBatch:
            nonlocal number
            ids, counts, names = zip(*held, strict=True)
            rows, windows = _packed(np.concatenate(ids), np.concatenate(counts), pa.concat_arrays(names), size, number)
            number += windows
            held.clear()
            return rows

        for batch in portions(batches):
            held.append((*words.encode(batch.column("text").to_pylist(), end_id), batch.column("doc_id")))
            if sum(len(ids) for ids, _, _ in held) >= TOKENS_AT_ONCE:
                yield packed()
        if held:
            yield packed()

    return id_and_text(docs).mapInArrow(pack, PIECES)


def sequences(pieces: DataFrame) -> DataFrame:
    """The sequences themselves: ``sequence_id``, ``ids`` (as in the pieces) and ``ends``, the place after each piece."""
    ordered = F.array_sort(F.collect_list(F.struct("offset", "length", "ids")))
    whole = pieces.groupBy("sequence_id").agg(ordered.alias("parts"))
    return whole.select(
        "sequence_id",
        F.aggregate("parts", F.lit(b""), lambda ids, part: F.concat(ids, part["ids"])).alias("ids"),
        F.transform("parts", lambda part: part["offset"] + part["length"]).alias("ends"),
    )
