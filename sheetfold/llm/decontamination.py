"""Finding test items of benchmarks inside documents, also where some characters differ."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetfold.llm.storage import id_and_text
from sheetfold.llm.words import portions

#: Edits allowed per 100 characters of an item.
EDITS_PERCENT = 5
#: Characters of items that are searched for in one pass over the documents.
BLOCK_CHARACTERS = 4_000_000

LEAKS = "doc_id long, item_id long, distance int"


def normal(text: str) -> str:
    """Lower case, with every run of white space as one space."""
    return " ".join(text.lower().split())


def edit_distance_within(pattern: str, text: str, most: int) -> tuple[int, int] | None:
    """The least edit distance of ``pattern`` to any part of ``text``, and where the best part ends.

    None if it exceeds ``most``.  Myers' bit-parallel algorithm: a column of the distance table is
    kept as two integers, whose bits say in which rows it rises and in which it falls by one.
    """
    places: defaultdict[str, int] = defaultdict(int)
    for k, c in enumerate(pattern):
        places[c] |= 1 << k
    top, mask = 1 << (len(pattern) - 1), (1 << len(pattern)) - 1
    rising, falling, distance, best = mask, 0, len(pattern), None
    for end, c in enumerate(text, 1):
        equal = places.get(c, 0)
        level = (((equal & rising) + rising) ^ rising) | equal
        more, fewer = (falling | ~(level | rising)) & mask, rising & level
        distance += bool(more & top) - bool(fewer & top)
        # A match may start anywhere, so the first row stays 0 and nothing is shifted in.
        more, fewer, level = more << 1, fewer << 1, equal | falling
        rising, falling = (fewer | ~(level | more)) & mask, more & level & mask
        if distance <= most:
            best, most = (distance, end), distance - 1
    return best


@dataclass(frozen=True)
class Item:
    item_id: int
    text: str
    edits: int
    #: Too short to tell by itself: it counts only where it stands as a sentence or line of its own.
    short: bool = False

    def pieces(self) -> Iterator[tuple[int, str]]:
        """``edits`` + 1 pieces of equal length: edits that few leave one of them whole."""
        cuts = [len(self.text) * k // (self.edits + 1) for k in range(self.edits + 2)]
        return ((a, self.text[a:b]) for a, b in zip(cuts, cuts[1:], strict=False))


def stands_alone(text: str, start: int, end: int) -> bool:
    """Whether ``text[start:end]`` begins and ends where a sentence or line does; spaces beside it do not count."""
    before, after = text[max(0, start - 2) : start].rstrip(" ")[-1:], text[end : end + 2].lstrip(" ")[:1]
    return not before.isalnum() and (not after.isalnum() or not text[end - 1].isalnum())


def _automaton(items: list[Item]) -> ahocorasick.Automaton | None:
    found: defaultdict[str, list[tuple[int, Item]]] = defaultdict(list)
    for item in items:
        for at, piece in item.pieces():
            found[piece].append((at, item))
    automaton = ahocorasick.Automaton()
    for piece, owners in found.items():
        automaton.add_word(piece, (len(piece), owners))
    automaton.make_automaton()
    return automaton if found else None


class _Finder:
    def __init__(self, items: list[Item]):
        self.automaton = _automaton([i for i in items if not i.short])
        self.short = _automaton([i for i in items if i.short])

    def leaks(self, text: str) -> dict[int, int]:
        """The items that ``text`` holds, each with the least edit distance found."""
        found: dict[int, int] = {}
        if self.short:
            lines = "\n".join(normal(line) for line in text.splitlines())
            for last, (length, owners) in self.short.iter(lines):
                new = [item.item_id for _, item in owners if item.item_id not in found]
                if new and stands_alone(lines, last + 1 - length, last + 1):
                    found |= dict.fromkeys(new, 0)
        if not self.automaton:
            return found
        text = normal(text)
        checked: set[tuple[int, int]] = set()
        for last, (length, owners) in self.automaton.iter(text):
            for at, item in owners:
                start = last + 1 - length - at
                if found.get(item.item_id) == 0 or (item.item_id, start) in checked:
                    continue
                checked.add((item.item_id, start))
                if start >= 0 and text.startswith(item.text, start):
                    found[item.item_id] = 0
                    continue
                window = text[max(0, start - item.edits) : start + len(item.text) + item.edits]
                match = edit_distance_within(item.text, window, found.get(item.item_id, item.edits + 1) - 1)
                if match:
                    found[item.item_id] = match[0]
        return found


@lru_cache(1)
def _finder(shared: Broadcast) -> _Finder:
    return _Finder(shared.value)


def _item_blocks(benchmark: DataFrame, edits_percent: int, least_characters: int) -> Iterator[Broadcast]:
    """The test items in blocks of bounded size, each for one pass over the documents."""
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").dropna().distinct()
    characters = items.agg(F.sum(F.char_length("text"))).first()[0] or 0
    blocks = -(-characters // BLOCK_CHARACTERS)
    for k in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect()
        texts = [(r.item_id, normal(r.text)) for r in rows]
        long = [Item(i, t, len(t) * edits_percent // 100) for i, t in texts if len(t) >= least_characters]
        short = [Item(i, t, 0, short=True) for i, t in texts if len(t) < least_characters and any(c.isalnum() for c in t)]
        block = long + short
        yield benchmark.sparkSession.sparkContext.broadcast(block)


def find_leaks(docs: DataFrame, benchmark: DataFrame, edits_percent: int = EDITS_PERCENT, least_characters: int = 20) -> DataFrame:
    """Every test item that occurs in a document: ``doc_id``, ``item_id`` and the edit ``distance``.

    ``benchmark`` has ``item_id`` and ``text``.  Letter case and white space do not count; otherwise up to
    ``edits_percent`` characters in a hundred may be wrong, missing or added.  An item is cut into one piece
    more than the edits it may have, so one piece is unharmed: all pieces are searched for at once, and the
    surroundings of each hit are compared in full.

    Items shorter than ``least_characters`` would match by chance inside other sentences: they count only
    without edits and as a sentence or line of their own.  Items without text or id are left out; texts that share an ``item_id`` count as one item.  Null or empty texts
    hold nothing; repeated rows are reported each; without leaks the result is empty.
    """

    def search(block: Broadcast, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            ids, texts = (batch.column(c).to_pylist() for c in ("doc_id", "text"))
            rows = [(d, i, n) for d, t in zip(ids, texts, strict=True) for i, n in _finder(block).leaks(t).items()]
            columns = zip(*rows, strict=True) if rows else ([], [], [])
            types = (pa.int64(), pa.int64(), pa.int32())
            data = [pa.array(list(c), t) for c, t in zip(columns, types, strict=True)]
            yield pa.RecordBatch.from_arrays(data, names=["doc_id", "item_id", "distance"])

    texts = id_and_text(docs)
    found = docs.sparkSession.createDataFrame([], LEAKS)
    for block in _item_blocks(benchmark, edits_percent, least_characters):
        found = found.union(texts.mapInArrow(partial(search, block), LEAKS))
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame, edits_percent: int = EDITS_PERCENT, least_characters: int = 20) -> DataFrame:
    """The rows of ``docs``, unchanged, whose text holds no test item; see ``find_leaks``."""

    def clean(block: Broadcast, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            yield batch.filter(pa.array([not (t and _finder(block).leaks(t)) for t in batch.column("text").to_pylist()]))

    for block in _item_blocks(benchmark, edits_percent, least_characters):
        docs = docs.mapInArrow(partial(clean, block), docs.schema)
    return docs
