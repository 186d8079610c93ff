"""Words and shingles of whole Arrow batches as 64-bit hashes, without a Python object per word."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
LOWERED = np.arange(256, dtype=np.uint8)
LOWERED[65:91] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
# Bytes of text handled at once; a longer document is handled alone.
BATCH_BYTES = 1 << 21


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64); equal stays equal, different stays different."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03))


@lru_cache(4)
def _powers(size: int, base: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(n: int, base: np.uint64 = _BASE) -> np.ndarray:
    """base ** 0, 1, ..., n - 1 modulo 2 ** 64."""
    return _powers(max(2 * BATCH_BYTES, 1 << n.bit_length()), int(base))[:n]


def prefix_hashes(data: np.ndarray, values: np.ndarray = _BYTE_VALUES) -> np.ndarray:
    """Polynomial hashes of every prefix of ``data``, from the empty one on; see ``span_hashes``."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * powers(len(data)), out=out[1:])
    return out


def span_hashes(prefixes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes of each span that does not depend on where the span lies."""
    return mixed((prefixes[ends] - prefixes[starts]) * powers(len(prefixes), _INVERSE)[starts])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts, with the end of the last."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def portions(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``BATCH_BYTES`` of text, so that memory does not follow the row count."""
    for batch in batches:
        if batch.num_rows:
            _, offsets = text_bytes(batch.column(column))
            cuts = np.flatnonzero(np.diff(offsets[:-1] // BATCH_BYTES)) + 1
            for a, b in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
                yield batch.slice(a, b - a)


def word_spans(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words, and for each text (and the end) the number of words before it.

    A word is a run of bytes that are not ``breaks``; it never crosses texts.
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~breaks[data]
    begins = inside[1:] & ~inside[:-1]
    stops = inside[:-1] & ~inside[1:]
    # Two texts can meet without a space between them.
    joints = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    joints = joints[inside[joints] & inside[joints + 1]]
    begins[joints] = stops[joints] = True
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(stops), np.searchsorted(starts, offsets)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingles of every text, in a row, and where each text's set starts.

    A shingle is ``width`` successive words, A-Z in lower case, as a hash.  A text with
    fewer words has its whole sequence as its only shingle, a text without words none.
    """
    data, offsets = text_bytes(texts)
    data = LOWERED[data]
    starts, ends, firsts = word_spans(data, offsets)
    words = span_hashes(prefix_hashes(data), starts, ends)
    counts = np.diff(firsts)
    sizes = np.where(counts == 0, 0, np.maximum(counts - width + 1, 1))
    owner = np.repeat(np.arange(len(sizes)), sizes)
    at = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(firsts[:-1], sizes)
    last = firsts[1:][owner]
    hashes = np.zeros(len(at), np.uint64)
    for k in range(width):
        there = at + k < last
        word = words[np.minimum(at + k, max(len(words) - 1, 0))] if len(words) else words
        hashes = mixed(hashes * _BASE + np.where(there, word, np.uint64(0)) + np.uint64(k + 1))
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.searchsorted(owner[new], np.arange(len(sizes) + 1))
