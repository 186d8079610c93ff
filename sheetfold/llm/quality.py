"""Scoring the quality of texts without labels: rules of thumb vote, and a linear model learns from their verdicts."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetfold.llm.storage import id_and_text, stored
from sheetfold.llm.words import SPACES, portions, prefix_hashes, span_hashes, text_bytes, word_spans

#: Documents that the linear model learns from; of more, a fixed random choice.
TRAINING_ROWS = 10_000
#: Numbers that describe a text to the linear model; words are dealt to them by hash.
BINS = 1 << 10

CAPITAL, SMALL, DIGIT = (np.zeros(256, bool) for _ in range(3))
CAPITAL[0x41:0x5B] = SMALL[0x61:0x7B] = SMALL[0x80:] = DIGIT[0x30:0x3A] = True
ENDS = np.zeros(256, bool)
ENDS[list(b".!?")] = True
LINE_BREAKS = np.zeros(256, bool)
LINE_BREAKS[list(b"\r\n")] = True
# What a word looks like: letters of either case and digits by kind, all else as it is.
SHAPES = np.where(CAPITAL, ord("A"), np.where(SMALL, ord("a"), np.where(DIGIT, ord("0"), np.arange(256)))).astype(np.uint8)


def _rate(flags: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(flags)])
    return (sums[ends] - sums[starts]) / np.maximum(ends - starts, 1)


@dataclass(frozen=True)
class Labeller:
    """Votes on one measure of a text: good within ``good``, bad outside ``fair``, else not at all."""

    measure: str
    good: tuple[float, float]
    fair: tuple[float, float]


LABELLERS = (
    Labeller("symbols", (0.0, 0.05), (0.0, 0.12)),
    Labeller("capitals", (0.0, 0.12), (0.0, 0.3)),
    Labeller("short_words", (0.2, 0.7), (0.08, 0.9)),
    Labeller("word_length", (3.5, 8.5), (2.5, 12.0)),
    Labeller("sentence_ends", (0.04, 0.25), (0.01, 0.4)),
    Labeller("repeated_lines", (0.0, 0.05), (0.0, 0.3)),
    Labeller("bare_symbols", (0.0, 0.01), (0.0, 0.05)),
    Labeller("words", (60, float("inf")), (15, float("inf"))),
)


def measures(texts: pa.Array) -> dict[str, np.ndarray]:
    """What the labellers look at, for each text."""
    data, offsets = text_bytes(texts)
    starts, ends, firsts = word_spans(data, offsets)
    n = np.diff(firsts)
    owner, per = np.repeat(np.arange(len(n)), n), np.maximum(n, 1)
    last = data[ends - 1] if len(ends) else data[:0]
    plain = _rate(CAPITAL[data] | SMALL[data] | DIGIT[data], starts, ends)
    lines_from, lines_to, first_lines = word_spans(data, offsets, LINE_BREAKS)
    line_owner = np.repeat(np.arange(len(n)), np.diff(first_lines))
    lines = np.stack([line_owner, span_hashes(prefix_hashes(data), lines_from, lines_to).view(np.int64)], 1)
    distinct = np.bincount(np.unique(lines, axis=0)[:, 0], minlength=len(n))
    return {
        "symbols": _rate(~(CAPITAL | SMALL | DIGIT | SPACES)[data], offsets[:-1], offsets[1:]),
        "capitals": _rate(CAPITAL[data], offsets[:-1], offsets[1:]),
        "short_words": np.bincount(owner, ends - starts <= 3, len(n)) / per,
        "word_length": np.bincount(owner, ends - starts, len(n)) / per,
        "sentence_ends": np.bincount(owner, ENDS[last], len(n)) / per,
        "repeated_lines": 1 - distinct / np.maximum(np.diff(first_lines), 1) * (np.diff(first_lines) > 0),
        "bare_symbols": np.bincount(owner, plain == 0, len(n)) / per,
        "words": n,
    }


def votes(texts: pa.Array) -> np.ndarray:
    """All votes on each text as one number with a digit for each labeller: 0 none, 1 bad, 2 good."""
    found, total = measures(texts), np.zeros(len(texts), np.int64)
    for labeller in LABELLERS:
        x = found[labeller.measure]
        good = (labeller.good[0] <= x) & (x <= labeller.good[1])
        fair = (labeller.fair[0] <= x) & (x <= labeller.fair[1])
        total = total * 3 + np.where(good, 2, np.where(fair, 0, 1))
    return total


def judge_labellers(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The probability that a text with each pattern of votes is good, by expectation-maximisation.

    Each labeller has its own chances of every vote on good and on bad texts; these are
    estimated from the expected quality of the texts, and that again from them, until it
    settles.  The majority of the votes is the start, which fixes which side is the good one.
    """
    digits = patterns[:, None] // 3 ** np.arange(len(LABELLERS) - 1, -1, -1) % 3
    good = ((digits == 2).sum(1) + 0.5) / ((digits > 0).sum(1) + 1)
    while True:
        weights = np.stack([(1 - good) * counts, good * counts])
        chances = np.stack([weights @ (digits == vote) + 1 for vote in range(3)])
        chances /= chances.sum(0)
        prior = (weights.sum(1) + 1) / (counts.sum() + 2)
        logs = np.log(prior) + sum(np.log(chances[digits[:, k], :, k]) for k in range(len(LABELLERS)))
        new = 1 / (1 + np.exp(np.clip(logs[:, 0] - logs[:, 1], -500, 500)))
        if np.abs(new - good).max(initial=0) < 1e-4:
            return new
        good = new


def hashed(texts: pa.Array) -> np.ndarray:
    """Each text as ``BINS`` numbers of length 1: how often words, and shapes of words, fall into each bin."""
    data, offsets = text_bytes(texts)
    starts, ends, firsts = word_spans(data, offsets)
    owner = np.repeat(np.arange(len(texts)), np.diff(firsts))
    words = span_hashes(prefix_hashes(data), starts, ends)
    # A shape has one sign for each run of the same kind: "Hello!!" and "Oh!" are both "Aa!".
    shapes = SHAPES[data]
    kept = np.ones(len(shapes), bool)
    kept[1:] = shapes[1:] != shapes[:-1]
    kept[starts] = True
    place = np.concatenate([[0], np.cumsum(kept)])
    forms = span_hashes(prefix_hashes(shapes[kept]), place[starts], place[ends])
    half = np.uint64(BINS // 2)
    bins = np.concatenate([words % half, forms % half + half]).astype(np.int64)
    counts = np.bincount(np.tile(owner, 2) * BINS + bins, minlength=len(texts) * BINS).reshape(-1, BINS)
    values = np.sqrt(counts)
    return values / np.maximum(np.linalg.norm(values, axis=1, keepdims=True), 1e-9)


def fit_linear(rows: np.ndarray, good: np.ndarray, steps: int = 200) -> np.ndarray:
    """Weights, and last the constant, of a logistic regression on probabilities instead of labels."""
    rows = np.concatenate([rows, np.ones((len(rows), 1), rows.dtype)], 1)
    good = good.astype(rows.dtype)
    weights, speed = np.zeros((2, rows.shape[1]), rows.dtype)
    for _ in range(steps):
        error = 1 / (1 + np.exp(-rows @ weights)) - good
        speed = 0.9 * speed - 2.0 * (error @ rows / len(rows) + 1e-5 * weights)
        weights += speed
    return weights


def _portion_rows(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """At most some hundred texts at a time, as each becomes ``BINS`` numbers."""
    return (batch.slice(k, 512) for k in range(0, batch.num_rows, 512))


def score_quality(docs: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """The quality of every text from 0 to 1: ``doc_id``, ``weak_label`` and ``score``.

    ``weak_label`` is what the labellers' votes say, each weighed by how reliable it proves over all
    texts.  ``score`` comes from a linear model over hashed words, trained on the weak labels of at most
    ``training_rows`` texts, the first by hash; it also tells texts apart on which the labellers agree.
    Null texts count as empty ones; repeated rows and missing ids stay; an empty table stays empty.
    """
    texts = id_and_text(docs)

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            yield pa.RecordBatch.from_arrays([pa.array(votes(batch.column("text")))], names=["votes"])

    counted = texts.mapInArrow(vote, "votes long").groupBy("votes").count().toArrow()
    patterns, counts = (counted.column(c).to_numpy() for c in ("votes", "count"))
    good = judge_labellers(patterns, counts)
    order = np.argsort(patterns)
    patterns, good = patterns[order], good[order]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            for part in _portion_rows(batch):
                rows = hashed(part.column("text")).astype(np.float32)
                label = good[np.searchsorted(patterns, votes(part.column("text")))]
                yield pa.RecordBatch.from_arrays([pa.array(label), pa.array([r.tobytes() for r in rows], pa.binary())], names=["good", "row"])

    share = min(1.0, training_rows / max(int(counts.sum()), 1))
    chosen = texts.filter(F.xxhash64("doc_id", "text") / 2.0**64 + 0.5 < share)
    examples = stored(chosen.mapInArrow(describe, "good double, row binary"), "quality-training").toArrow()
    rows = np.frombuffer(b"".join(examples.column("row").to_pylist()), np.float32).reshape(-1, BINS)
    weights = fit_linear(rows, examples.column("good").to_numpy())

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            for part in _portion_rows(batch):
                label = good[np.searchsorted(patterns, votes(part.column("text")))]
                value = 1 / (1 + np.exp(-(hashed(part.column("text")) @ weights[:-1] + weights[-1])))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(label), pa.array(value)], names=["doc_id", "weak_label", "score"])

    return texts.mapInArrow(score, "doc_id long, weak_label double, score double")
