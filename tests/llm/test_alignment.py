"""Aligned tokens against a version that compares every token with every other."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sheetfold.llm.alignment import Chunks, align_tokens

# Made-up pieces of text that tokenizers treat in special ways.
PARTS = [" ", "  ", "\n", " \n", "a", "the", "é", "中", "▁", "</s>", "<|endoftext|>", "\x1c", "\x00", ".", "\xa0", "\x85", "'s", "12", "😀", "é", "<0x0A>"]


@pytest.fixture(scope="module")
def files() -> tuple[str, bytes]:
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
        return a.read(), b.read()


def plain(text: str | None, files: tuple[str, bytes], parts: Chunks) -> tuple[int, int, str, list[tuple[int, int]]]:
    """Tokens of both, the groups, and the linked ids."""
    if not text:
        return 0, 0, "", []
    a = Tokenizer.from_str(files[0])
    a.encode_special_tokens = True
    ids = a.encode(f" {text}", add_special_tokens=False).ids, SentencePieceProcessor(model_proto=files[1]).encode(text)
    strings = [parts.bytes_a[k] for k in ids[0]], [parts.bytes_b[k] for k in ids[1]]
    if not b"".join(strings[0]) == b"".join(strings[1]) == f" {text}".encode():
        return 0, 0, "", []
    spans = [[(k, sum(map(len, s[:n])), sum(map(len, s[: n + 1]))) for n, k in enumerate(i)] for i, s in zip(ids, strings, strict=True)]
    groups, low = [], 0
    for end in sorted({e for _, _, e in spans[0]} & {e for _, _, e in spans[1]}):
        groups.append("|".join(",".join(str(k) for k, a, b in side if low <= a and b <= end) for side in spans))
        low = end
    links = [(i, j) for i, a, b in spans[0] for j, c, d in spans[1] if a < d and c < b]
    return len(ids[0]), len(ids[1]), ";".join(groups), links


@pytest.mark.parametrize("shared_pairs", [1 << 20, 7])
def test_alignment_and_counts(spark, files, shared_pairs):
    rng = random.Random(3)
    texts = [None, "", " ", "The cat, the hat.", "The cat, the hat."] + ["".join(rng.choices(PARTS, k=rng.randint(1, 7))) for _ in range(60)]
    chunks = Chunks(*files)
    expected = [plain(t, files, chunks) for t in texts]
    docs_with = Counter(pair for *_, links in expected for pair in set(links))
    highest = {a: max(n for (x, _), n in docs_with.items() if x == a) for a, _ in docs_with}
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, groups string").repartition(3)
    rows = align_tokens(docs, *files, shared_pairs=shared_pairs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        n_a, n_b, groups, links = expected[r.doc_id]
        best = sum(docs_with[pair] == highest[pair[0]] for pair in links)
        assert r[1:] == (n_a, n_b, groups.count(";") + bool(groups), len(links), best, sum(docs_with[p] for p in links), groups), texts[r.doc_id]


def test_chunks_in_a_row_have_the_tokens_of_each_alone(files):
    chunks, texts = Chunks(*files), [f" {p}" for p in ["the", "", "hat\n", *PARTS, "cat's", "12"]]
    sizes = np.array([len(t.encode()) for t in texts])
    alone = [chunks.a.encode(t, add_special_tokens=False).ids for t in texts]
    # Where lengths do not fit, as with tokens that spell something else, texts are encoded one by one.
    for given in sizes, sizes + 1:
        ids, counts = chunks.encoded(texts, given)
        assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == alone


def test_no_documents(spark, files):
    assert align_tokens(spark.createDataFrame([], "doc_id long, text string"), *files).count() == 0
