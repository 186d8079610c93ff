"""Packed sequences against the tokenizer library and plain bookkeeping."""

import os
import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from sheetfold.llm.packing import WordIds, pack_documents, pack_lengths, sequences

# Made-up texts with characters that cut or change words in unusual ways.
ODD = ["", "a\x1cb c", "<|endoftext|>x <|startoftext|>", "é É İ ŉ Σας ΟΔΟΣ ﬁ n²½", "don't I'LL X'S '", "中文 字", "é", "\xa0x y\x85z", "ß×÷", " \n", "word " * 3000]


def tokenizer_json() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def is_full(tokens: int, size: int) -> bool:
    return tokens == size or tokens & (tokens - 1) == 0


def test_ids_equal_the_library():
    ids, counts = WordIds(tokenizer_json()).encode(ODD, 2)
    library = Tokenizer.from_str(tokenizer_json())
    parts = np.split(ids, np.cumsum(counts)[:-1])
    assert [p.tolist() for p in parts] == [library.encode(t, add_special_tokens=False).ids + [2] for t in ODD]


def test_lengths_fill_windows_and_keep_every_token():
    rng = random.Random(1)
    for _ in range(500):
        size, lengths = rng.choice([1, 2, 8, 12, 16]), [rng.randint(1, 40) for _ in range(rng.randint(0, 12))]
        windows = pack_lengths(lengths, size)
        places = sorted((doc, start + k) for w in windows for doc, start, n in w for k in range(n))
        assert places == [(doc, k) for doc, n in enumerate(lengths) for k in range(n)]
        assert all(is_full(sum(n for _, _, n in w), size) for w in windows)


def test_documents_that_fit_are_not_cut():
    windows = pack_lengths([10, 6, 9, 7, 8, 8], 16)
    assert sorted(sorted(n for _, _, n in w) for w in windows) == [[6, 10], [7, 9], [8, 8]]


def test_tightest_window_comes_first():
    # 13 leaves 3 and 12 leaves 4; the document of 3 fits both and goes where nothing remains.
    windows = pack_lengths([12, 13, 3, 4], 16)
    assert sorted(sorted(n for _, _, n in w) for w in windows) == [[3, 13], [4, 12]]


def test_pieces_make_up_documents_and_sequences(spark):
    rows = [(k, t, "x") for k, t in enumerate(ODD)] + [(3, "again", None), (None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(2)
    found = pack_documents(docs, tokenizer_json(), end_id=2, size=64)
    pieces = found.collect()
    library, whole, places = Tokenizer.from_str(tokenizer_json()), defaultdict(list), defaultdict(list)
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        places[p.sequence_id].append((p.offset, p.length, bytes(p.ids)))
    for p in sorted(pieces, key=lambda p: (p.doc_id or 0, p.start)):
        assert p.length == len(p.ids) // 4
        if rows[p.doc_id or 0][0] not in (0, 3):
            whole[p.doc_id] += np.frombuffer(p.ids, "<u4").tolist()
    for doc_id, ids in whole.items():
        assert ids == library.encode(ODD[doc_id], add_special_tokens=False).ids + [2]
    for parts in places.values():
        assert [offset for offset, _, _ in parts] == [sum(n for _, n, _ in parts[:k]) for k in range(len(parts))]
        assert is_full(sum(n for _, n, _ in parts), 64)
    assert sum(p.length for p in pieces if p.doc_id is None) == 1
    made = {s.sequence_id: (bytes(s.ids), s.ends) for s in sequences(found).collect()}
    assert made == {k: (b"".join(i for _, _, i in v), [o + n for o, n, _ in v]) for k, v in places.items()}


def test_no_documents(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), tokenizer_json(), end_id=2).count() == 0
