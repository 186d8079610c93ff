"""Counting the tokens of texts: whole-token pieces are looked up, only the rest is merged."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sheetfold.llm.storage import id_and_text
from sheetfold.llm.words import portions

#: Pieces whose token count a worker remembers besides the vocabulary; beyond, it starts anew.
REMEMBERED = 1_000_000
# Characters above this are rare enough that their texts go to the tokenizer as they are.
LAST_CHARACTER = 0xFFFF


@dataclass(frozen=True)
class Shortcut:
    """What a worker needs to count: the tokenizer's file, how it cuts texts, and its whole-token strings."""

    tokenizer: str
    pattern: str
    special: tuple[str, ...]
    whole: frozenset[str] = field(repr=False)


def _pattern(tokenizer: Tokenizer) -> str:
    """The byte-level split as a pattern whose character classes are those the tokenizer itself uses.

    Unicode tables differ between versions, so each character is shown to the tokenizer
    after a letter, before a digit and after a mark; what it sticks to tells its class.
    """
    kinds: dict[str, list[int]] = {"letter": [], "number": [], "space": [0x20], "other": []}
    points = [c for c in range(LAST_CHARACTER + 1) if c != 0x20 and not 0xD800 <= c < 0xE000]
    shown = "".join(f"a{chr(c)}1!{chr(c)}a" for c in points)
    starts = {a for _, (a, _) in tokenizer.pre_tokenizer.pre_tokenize_str(shown)}
    for k, c in enumerate(points):
        at = 6 * k
        kind = "letter" if at + 1 not in starts else "number" if at + 2 not in starts else "other" if at + 4 not in starts else "space"
        kinds[kind].append(c)

    def ranges(points: list[int]) -> str:
        out, points = [], sorted(points)
        first = last = points[0]
        for c in [*points[1:], None]:
            if c != last + 1:
                out.append(f"\\u{first:04x}-\\u{last:04x}")
                first = c
            last = c
        return "".join(out)

    letter, number, space, other = (ranges(kinds[k]) for k in ("letter", "number", "space", "other"))
    return rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{number}]+| ?[{other}]+|[{space}]+(?![^{space}])|[{space}]+"


def prove_shortcut(tokenizer_json: str) -> Shortcut:
    """Find the vocabulary strings that the split leaves whole and that encode alone as one token.

    A piece's tokens depend on the piece alone, so wherever such a string is a whole piece
    it is one token.  Only byte-level BPE tokenizers that split by the usual
    pattern and do not alter texts are accepted.
    """
    config = json.loads(tokenizer_json)
    split = config["pre_tokenizer"] or {}
    if config["normalizer"] or split.get("type") != "ByteLevel" or split["add_prefix_space"] or not split["use_regex"]:
        raise ValueError("only byte-level BPE without a normalizer or prefix space can be counted piece by piece")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    special = tuple(t["content"] for t in config["added_tokens"])
    pattern = _pattern(tokenizer)
    cut = re.compile(pattern)
    strings = [tokenizer.decode([k], skip_special_tokens=False) for k in range(tokenizer.get_vocab_size())]
    pieces = [s for s in strings if s not in special and cut.findall(s) == [s]]
    encoded = tokenizer.encode_batch(pieces, add_special_tokens=False)
    return Shortcut(tokenizer_json, pattern, special, frozenset(s for s, e in zip(pieces, encoded, strict=True) if len(e.ids) == 1))


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if printable, else from 256 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(256 + k) for k, b in enumerate(hidden)}


class _Counter:
    """Counts texts in a worker and remembers the pieces that it had to merge."""

    def __init__(self, shortcut: Shortcut):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(shortcut.tokenizer)
        self.cut = re.compile(shortcut.pattern).findall
        self.special = re.compile("|".join(map(re.escape, shortcut.special)) or r"(?!)").search
        self.whole = dict.fromkeys(shortcut.whole, 1)
        self.known = dict(self.whole)
        self.letters = byte_letters()

    def piece(self, text: str) -> int:
        """Tokens of one piece, merged by the model alone."""
        return len(self.tokenizer.model.tokenize(text.encode().decode("latin-1").translate(self.letters)))

    def merged(self, texts: list[str]) -> list[int]:
        return [len(e.ids) for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]

    def count(self, texts: list[str]) -> list[int]:
        plain = [self.special(t) is None and (t.isascii() or max(t) <= chr(LAST_CHARACTER)) for t in texts]
        pieces = [self.cut(t) if ok else [] for t, ok in zip(texts, plain, strict=True)]
        if len(self.known) > REMEMBERED:
            self.known = dict(self.whole)
        self.known.update((p, self.piece(p)) for p in set().union(*pieces).difference(self.known))
        rest = iter(self.merged([t for t, ok in zip(texts, plain, strict=True) if not ok]))
        return [sum(map(self.known.__getitem__, p)) if ok else next(rest) for p, ok in zip(pieces, plain, strict=True)]


@lru_cache(1)
def _counter(shared: Broadcast) -> _Counter:
    return _Counter(shared.value)


def count_tokens(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Tokens of every whole text, equal to what the tokenizer library gives.

    ``tokenizer_json`` is the content of a tokenizer file; begin, end or other special tokens
    are not added, but special strings inside a text are single tokens, as is the
    library's default.  Returns ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each row;
    null and empty texts have 0 of both; repeated rows and missing ids stay.

    The proven strings are as many as the vocabulary at most, and go to the workers once.
    """
    shared = docs.sparkSession.sparkContext.broadcast(prove_shortcut(tokenizer_json))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            tokens = _counter(shared).count(batch.column("text").to_pylist())
            columns = [batch.column("doc_id"), batch.column("n_bytes"), pa.array(tokens, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_bytes", "n_tokens"])

    texts = id_and_text(docs).withColumn("n_bytes", F.octet_length("text").cast("long"))
    return texts.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
