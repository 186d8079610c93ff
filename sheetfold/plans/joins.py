"""Join helpers that keep broadcasts bounded.

A side is broadcast only after its row count has been measured and found
within a bound; beyond it the join stays a shuffle join, which adaptive
query execution may still convert or split for skew at run time.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bytes of a small table (plans, verdicts, names) that may be broadcast; long names count as they are.
MAX_BROADCAST_BYTES = 50_000_000

# Its rows: narrow ones take some tens of bytes, to which the hash table of a join adds about as much again.
MAX_BROADCAST_ROWS = 1_000_000


# Tables cached by the library inside each open ``released_caches`` block.
_scopes: list[list[DataFrame]] = []


def keep(df: DataFrame) -> DataFrame:
    """``df.cache()``, released when the enclosing ``released_caches`` block ends.

    Outside such a block the cache lives as long as the session, which suits
    a batch job; a long-running stream opens a block per micro-batch so that
    caches do not pile up across batches.
    """
    cached = df.cache()
    if _scopes:
        _scopes[-1].append(cached)
    return cached


@contextmanager
def released_caches() -> Iterator[None]:
    """Unpersist, on leaving the block, every table ``keep`` cached inside it."""
    _scopes.append([])
    try:
        yield
    finally:
        for df in _scopes.pop():
            df.unpersist()


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows and ``MAX_BROADCAST_BYTES`` bytes, else ``df``.

    Measuring runs the side once; it is cached so that the join reads the
    measured rows instead of computing them again.  A side that turns out too
    large gives its cache up at once.
    """
    cached = df.cache()
    texts = [c for c, kind in df.dtypes if kind == "string"]
    width = sum((F.coalesce(F.octet_length(c), F.lit(0)) for c in texts), F.lit(8 * len(df.columns)))
    rows, size = cached.limit(max_rows + 1).agg(F.count(F.lit(1)), F.sum(width)).first()
    if rows <= max_rows and (size or 0) <= MAX_BROADCAST_BYTES:
        return F.broadcast(keep(cached))
    cached.unpersist()
    return df
