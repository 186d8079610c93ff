"""Scoring texts for toxicity: boosted trees over a dozen counts per text, calibrated to probabilities."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetfold.llm.storage import stored
from sheetfold.llm.words import LOWERED, portions, text_bytes, word_spans

#: Labelled rows that the model learns from; of more, a fixed random choice.
TRAINING_ROWS = 20_000
#: Word stems that are learned from the labels.
LEARNED_STEMS = 300
#: A stem is the first so many bytes of a word, enough to join its forms.
STEM_BYTES = 6

# Common insults in English, German, French and Spanish.
INSULTS = """
idiot idiots idiotic moron morons stupid dumb fool loser losers scum trash garbage filth vermin pathetic
worthless disgusting clown pig pigs bastard jerk creep freak ugly
dumm dummkopf trottel depp abschaum versager dreckig widerlich
imbécile crétin connard salaud minable ordure débile
imbécil estúpido estúpida basura escoria asqueroso patético inútil
""".split()
# Words that address the reader, in the same languages.
SECOND_PERSON = """
you your yours yourself u ur
du dich dir dein deine ihr euch euer
tu te toi ton ta tes vous votre vos
tú ti tus usted ustedes vosotros
""".split()
#: Words between an address and an insult that still belong together.
NEAR = 5

FEATURES = (
    "insults", "learned", "learned_weight", "address", "aimed", "capitals", "shouted",
    "exclamations", "questions", "symbols", "obfuscated", "words",
)

LETTERS = np.zeros(256, bool)
LETTERS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def _table(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


CAPITALS = _table(bytes(range(0x41, 0x5B)))
SYMBOLS = _table(b"*#$%&@~^|<>=+_\\")


def stem(word: str) -> int:
    """The stem of one word as a number; the same as ``_stems`` gives."""
    return int.from_bytes(word.lower().encode()[:STEM_BYTES].ljust(STEM_BYTES, b"\0"), "big")


def _stems(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    out = np.zeros(len(starts), np.int64)
    for k in range(STEM_BYTES):
        at = starts + k
        out = (out << 8) | np.where(at < ends, LOWERED[data[np.minimum(at, len(data) - 1)]], 0) if len(starts) else out
    return out


def _texts_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``toxic``, ``stem`` and how often it occurs, for every text and each of its stems."""
    for batch in portions(batches):
        data, offsets = text_bytes(batch.column("text"))
        starts, ends, firsts = word_spans(data, offsets, ~LETTERS)
        owner = np.repeat(np.arange(batch.num_rows), np.diff(firsts))
        pairs = np.stack([owner, _stems(data, starts, ends)], 1)
        found, counts = np.unique(pairs, axis=0, return_counts=True)
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False)[found[:, 0]]
        yield pa.RecordBatch.from_arrays([pa.array(toxic), pa.array(found[:, 1]), pa.array(counts)], names=["toxic", "stem", "times"])


@dataclass(frozen=True)
class Lexicon:
    """Stems that mark toxic texts, in ascending order, with the log of how much likelier they are there."""

    stems: tuple[int, ...]
    weights: tuple[float, ...]


def _find(stems: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each stem would stand in ``known`` (ascending), and whether it does."""
    if not len(known):
        return np.zeros(len(stems), np.int64), np.zeros(len(stems), bool)
    at = np.minimum(np.searchsorted(known, stems), len(known) - 1)
    return at, known[at] == stems


def features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """One row of ``FEATURES`` for each text: rates per word or per byte, and the log of its length."""
    data, offsets = text_bytes(texts)
    n = len(texts)
    starts, ends, firsts = word_spans(data, offsets, ~LETTERS)
    words = np.diff(firsts)
    owner = np.repeat(np.arange(n), words)
    stems = _stems(data, starts, ends)
    _, insult = _find(stems, np.unique([stem(w) for w in INSULTS]))
    at, learned = _find(stems, np.array(lexicon.stems, np.int64))
    weight = np.where(learned, np.array([*lexicon.weights, 0.0])[at], 0.0)
    _, address = _find(stems, np.unique([stem(w) for w in SECOND_PERSON]))

    # Insults near an address: the last and the next address are at most NEAR words away, in the same text.
    place, marked = np.arange(len(stems)), np.flatnonzero(address)
    aimed = np.zeros(len(stems), bool)
    if len(marked):
        after = np.searchsorted(marked, place)
        for near in (marked[np.minimum(after, len(marked) - 1)], marked[np.maximum(after - 1, 0)]):
            aimed |= (np.abs(near - place) <= NEAR) & (owner[near] == owner)
    aimed &= insult | learned

    def upto(flags: np.ndarray) -> np.ndarray:
        return np.concatenate([[0], np.cumsum(flags)])

    capitals, letters = upto(CAPITALS[data]), upto(LETTERS[data])
    shouted = (capitals[ends] - capitals[starts] == ends - starts) & (ends - starts > 1)
    # A symbol right between or behind letters hides a word: "id*ot", "st%pid".
    inside = SYMBOLS[data]
    inside[1:] &= LETTERS[data[:-1]]
    inside[:1] = False

    per_word = [np.bincount(owner, x, n) for x in (insult, learned, weight, address, aimed, shouted)]
    per_byte = [upto(x) for x in (CAPITALS[data], data == ord("!"), data == ord("?"), SYMBOLS[data], inside)]
    capital, exclaimed, asked, symbol, hidden = (x[offsets[1:]] - x[offsets[:-1]] for x in per_byte)
    insults, learned_n, weights, address_n, aimed_n, shouted_n = (x / np.maximum(words, 1) for x in per_word)
    size = np.maximum(np.diff(offsets), 1)
    letter = np.maximum(letters[offsets[1:]] - letters[offsets[:-1]], 1)
    columns = (insults, learned_n, weights, address_n, aimed_n, capital / letter, shouted_n)
    return np.stack([*columns, exclaimed / size, asked / size, symbol / size, hidden / np.maximum(words, 1), np.log1p(words)], 1)


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    trees: GBTClassificationModel
    calibration: IsotonicRegressionModel

    def _scored(self, docs: DataFrame) -> DataFrame:
        """Each row of ``docs`` as ``row``, so that its columns can have any names, and its ``score``."""
        rows = docs.select(F.struct("*").alias("row"), F.coalesce("text", F.lit("")).alias("text"))
        scored = self.calibration.transform(_margins(self.trees, with_features(rows, self.lexicon)))
        return scored.withColumn("score", F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0)))

    def score(self, docs: DataFrame) -> DataFrame:
        """``docs`` with ``toxicity``, the probability from 0 to 1 that the text is toxic.

        Null texts count as empty ones, which get a score too.  A column of that name is replaced.
        """
        others = [F.col("row")[c].alias(c) for c in docs.columns if c != "toxicity"]
        return self._scored(docs).select(*others, F.col("score").alias("toxicity"))

    def accept(self, docs: DataFrame, limit: float = 0.7) -> DataFrame:
        """The rows of ``docs`` whose text has a toxicity below ``limit``, unchanged."""
        return self._scored(docs).filter(F.col("score") < limit).select("row.*")


def with_features(rows: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``rows`` with the text's features as one vector in place of its ``text``."""
    others = [c for c in rows.columns if c != "text"]

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            values = map(pa.array, features(batch.column("text"), lexicon).T)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), *values], names=[*others, *FEATURES])

    schema = rows.select(*others, *(F.lit(0.0).alias(c) for c in FEATURES)).schema
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows.mapInArrow(compute, schema)).drop(*FEATURES)


def _margins(trees: GBTClassificationModel, rows: DataFrame) -> DataFrame:
    """``rows`` with ``margin``, the trees' own probability, still to be calibrated."""
    return trees.transform(rows).withColumn("margin", vector_to_array("probability")[1])


def learn_lexicon(rows: DataFrame, size: int = LEARNED_STEMS) -> Lexicon:
    """The stems whose share of toxic texts' words most clearly exceeds that in the other texts."""
    counts = rows.mapInArrow(_texts_stems, "toxic double, stem long, times long").groupBy("stem").agg(
        F.sum("toxic").alias("texts"),
        F.sum(F.col("times") * F.col("toxic")).alias("toxic"),
        F.sum(F.col("times") * (1 - F.col("toxic"))).alias("clean"),
    )
    counts = stored(counts, "stems")
    toxic, clean = counts.agg(F.sum("toxic"), F.sum("clean")).first()
    if not toxic or not clean:
        return Lexicon((), ())
    likelier = F.log((F.col("toxic") + 0.5) / toxic) - F.log((F.col("clean") + 0.5) / clean)
    # Poisson deviation: how surprising the count would be at the clean texts' rate.
    expected = (F.col("clean") + 0.5) * (toxic / clean)
    surprise = (F.col("toxic") - expected) / F.sqrt(expected)
    best = counts.filter("texts >= 3").select("stem", likelier.alias("weight"), surprise.alias("surprise"))
    best = best.filter("weight > 1 and surprise > 3").orderBy(F.desc("surprise"), "stem").limit(size).collect()
    best = sorted((r.stem, r.weight) for r in best)
    return Lexicon(tuple(s for s, _ in best), tuple(w for _, w in best))


def train(docs: DataFrame, labels: DataFrame, usable: Column, training_rows: int = TRAINING_ROWS) -> ToxicityModel | None:
    """Learn from the labelled documents for which ``usable``, a condition on ``doc_id``, holds.

    ``labels`` has ``doc_id`` and ``toxic``.  Rows without an id or a label are passed over; of repeated labels
    the highest counts.  At most ``training_rows`` documents are read, the first by a hash of their ids.  Two models, each
    trained on one half, score the other half; isotonic regression turns those scores into
    probabilities.  The final trees learn from all.  None if only one label occurs.
    """
    known = labels.filter(usable).dropna(subset=["doc_id", "toxic"]).groupBy("doc_id").agg(F.max("toxic").cast("double").alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows)
    # At most training_rows rows of two numbers are broadcast.
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
    rows = stored(rows.withColumn("half", F.xxhash64("doc_id", F.lit("half")) % 2 == 0), "toxicity-training")
    if rows.select("toxic").distinct().count() < 2:
        return None
    lexicon = learn_lexicon(rows.select("toxic", "text"))
    examples = stored(with_features(rows.select("toxic", "half", "text"), lexicon), "toxicity-features")
    learner = GBTClassifier(labelCol="toxic", maxIter=20, maxDepth=3, stepSize=0.3, minInstancesPerNode=5, seed=1)
    halves = [examples.filter("half"), examples.filter("not half")]
    judged = [_margins(learner.fit(a), b) for a, b in (halves, halves[::-1])]
    calibration = IsotonicRegression(featuresCol="margin", labelCol="toxic", predictionCol="score")
    return ToxicityModel(lexicon, learner.fit(examples), calibration.fit(judged[0].union(judged[1])))
