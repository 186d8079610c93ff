"""Each operator against a plain version of the same rules, on small rows that include odd ones."""

from __future__ import annotations

import os
import random
import re
import string

import numpy as np
import pytest
from pyspark.sql import functions as F

from sheetfold.llm import decontamination, mixing, near_dedup, passages, quality, secrets, token_counts, toxicity, url_filter, vector_dedup
from sheetfold.llm.components import connected_components

DOCS = "doc_id long, text string, source string, size string"


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdeé", k=rng.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    """Originals, exact copies, near copies, a shared passage, and null, empty, short and long texts."""
    rng = random.Random(5)
    base = [words(rng, rng.randint(5, 120)) for _ in range(25)]
    rows = [*base, base[3], base[3], base[7].upper()]
    for text in base[:12]:
        parts = text.split()
        parts[len(parts) // 2] = "changed"
        rows.append("  ".join(parts))
    passage = words(rng, 40)
    rows += [f"{words(rng, 12)} {passage} {words(rng, 9)}" for _ in range(5)]
    rows += [None, "", " \n", "one", "one", "a b c", words(rng, 4000), passage * 3]
    return [*enumerate(rows), (None, base[0]), (4, base[4])]


def frame(spark, texts):
    """With a column whose name an operator also uses."""
    return spark.createDataFrame([(d, t, f"s{(d or 0) % 3}", "clash") for d, t in texts], DOCS)


def smallest_reachable(ids, links) -> dict:
    group = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return group


def test_components(spark):
    rng = random.Random(2)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)] + [(0, k) for k in range(400, 460)] + [(k, k + 1) for k in range(500, 560)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    ids = {x for a, b in links if a != b for x in (a, b)}
    assert found == smallest_reachable(ids, [x for x in links if x[0] != x[1]])
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_block_reaches_aliases_but_not_allowed_pages(spark):
    link = '<link href="{}" rel="canonical">'
    pages = [
        (1, "https://x.example.org/es/a", ""),
        (2, "http://free.net/b", link.format("https://X.example.org/es/a")),
        (3, "http://free.net/c?q=1#top", link.format("/b")),
        (4, "http://y.com/fr/d", link.format("//free.net/b")),
        (5, "http://other.net/e", '<META HTTP-EQUIV="refresh" content="0; URL=http://free.net/c?q=1">'),
        (6, "http://other.net/f", "<link rel=stylesheet href=/b>"),
        (7, None, None),
        (8, "no address", ""),
        (9, "http://sub.EXAMPLE.org/en/12", ""),
    ]
    found = {r["page_id"]: r for r in url_filter.judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert {k: r["verdict"] for k, r in found.items()} == {1: "block", 2: "block", 3: "block", 4: "allow", 5: "block", 6: "allow", 7: "allow", 8: "allow", 9: "block"}
    assert (found[9]["host"], found[9]["path"], found[9]["rule"]) == ("sub.example.org", "/en/12", "example.org/en/1")
    assert (found[7]["host"], found[7]["path"], found[7]["rule"]) == ("", "", None)


def test_secrets(spark):
    # Invented credentials, made for this test only.
    rng = random.Random(4)
    blob = "".join(rng.sample(string.ascii_letters + string.digits, 40))
    key = "AKIA" + "Q7" * 9
    text = f"é😀 token = 'abc' Secret: {blob[:12]}; {key} and {'0f3a9c' * 5} then {blob} but example{blob}"
    rows = [(1, text), (2, None), (3, ""), (4, "plain prose only"), (1, text)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = secrets.find_secrets(docs).collect()
    assert len(found) == len(rows)
    spans = next(r["spans"] for r in found if r["doc_id"] == 1)
    assert [s["kind"] for s in spans] == ["assign", "access", "hex", "random_text"]
    assert all(text[s["start"] : s["end"]] == s["value"] for s in spans)
    masked = {r["doc_id"]: r["text"] for r in secrets.mask_secrets(docs).collect()}
    assert masked[1].startswith("é😀 token = 'abc' [secret]; [secret] and [secret] then [secret]")
    assert masked[2] is None and masked[4] == "plain prose only"


def test_masking_keeps_columns_of_any_name(spark):
    # A made-up password.
    docs = spark.createDataFrame([(1, "password = hunter2hunter2", "kept", 25, "x")], "doc_id long, text string, spans string, n_chars int, row string")
    assert [tuple(r) for r in secrets.mask_secrets(docs).collect()] == [(1, "[secret]", "kept", 8, "x")]


def test_random_keys_of_small_alphabets(spark):
    # Random strings made for this test only.
    rng = random.Random(11)
    small = [string.ascii_lowercase + string.digits, string.ascii_uppercase + "234567"]
    keys = ["".join(rng.choices(small[k % 2], k=32)) for k in range(100)]
    harmless = ["donaudampfschifffahrtsgesellschaft", "NeedCurrentDirectoryForExePath", "/usr/lib/python3/site-packages/pyspark/sql"]
    docs = spark.createDataFrame([*enumerate(f"see {x} here" for x in [*keys, *harmless])], "doc_id long, text string")
    masked = {r["doc_id"]: r["text"] for r in secrets.mask_secrets(docs).collect()}
    assert sum(masked[k] == "see [secret] here" for k in range(100)) >= 97
    assert [masked[100 + k] for k in range(3)] == [f"see {x} here" for x in harmless]


def test_allowed_word_excuses_only_its_own_piece(spark):
    # Random strings made for this test only.
    rng = random.Random(12)
    key = "".join(rng.sample(string.ascii_letters + string.digits, 40))
    texts = [f"example_key={key}", f"/example/{key}", f"example{key}", f"sha256-{key[:20]}/{key}"]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    masked = {r["doc_id"]: r["text"] for r in secrets.mask_secrets(docs).collect()}
    assert key[-30:] not in masked[0] + masked[1]
    assert [masked[2], masked[3]] == texts[2:]


@pytest.mark.parametrize("compared", [passages.COMPARED, 2])
def test_repeated_passages(spark, texts, monkeypatch, compared):
    monkeypatch.setattr(passages, "COMPARED", compared)
    rows = [(d, t) for d, t in texts if d is not None and not (d == 4 and t is texts[-1][1])]
    seen, want = set(), {}
    for d, t in sorted(rows):
        data = (t or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            part = data[k : k + 100]
            if part in seen:
                gone[k : k + 100] = b"\1" * 100
            seen.add(part)
        want[d] = bytes(b for b, g in zip(data, gone, strict=True) if not g)
    found = {r["doc_id"]: bytes(r["kept"]) for r in passages.remove_repeats(frame(spark, rows)).collect()}
    assert found == want
    assert passages.remove_repeats(frame(spark, [(1, None)]).limit(0)).count() == 0


def test_repeats_are_found_as_stretches(spark):
    """Around a changed word, the repeated strings are not sent one by one."""
    parts = words(random.Random(9), 400).split()
    changed = [" ".join([*parts[:k], "changed", *parts[k + 1 :]]) for k in range(50, 350, 10)]
    docs = spark.createDataFrame([*enumerate([" ".join(parts), *changed])], "doc_id long, text string")
    size = sum(map(len, changed))
    assert 0 < passages.repeated_spans(docs).count() < size / 20


def test_mix_meets_targets(spark, texts):
    mixed = mixing.mix_sources(frame(spark, texts))
    rows = mixed.collect()
    assert len(rows) == len(texts)
    targets = {r["source"]: r["target"] for r in rows}
    for source, target in targets.items():
        assert abs(sum(r["taken"] for r in rows if r["source"] == source) - target) <= 1
    assert all(0 <= r["taken"] <= 3 * r["size"] for r in rows)
    assert abs(sum(targets.values()) - sum(r["size"] for r in rows)) < 1e-6
    used = [(r["time"], r["words"]) for r in mixing.training_order(mixed).collect()]
    assert all(0 <= t <= 1 for t, _ in used) and sum(w for _, w in used) == sum(r["taken"] for r in rows)


def test_schedule_is_inverted(spark):
    for _, schedule in mixing.DEFAULT_MIX:
        times, weights = zip(*schedule, strict=True)
        grid = np.linspace(0, 1, 20_001)
        used = np.concatenate([[0], np.cumsum(np.interp((grid[1:] + grid[:-1]) / 2, times, weights))])
        shares = spark.range(11).select((F.col("id") / 10).alias("share"))
        for share, time in shares.select("share", mixing.training_time(F.col("share"), schedule)).collect():
            assert abs(np.interp(time, grid, used / used[-1]) - share) < 1e-4


def test_near_duplicates(spark, texts):
    rows = [(d, t) for d, t in texts if d is not None]
    sets = {}
    for d, t in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate({c: c + 32 for c in range(65, 91)}))
        sets[d] = {tuple(w[k : k + 4]) for k in range(max(1, len(w) - 3))} if w else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] & sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = smallest_reachable(sets, links)
    found = near_dedup.near_duplicates(frame(spark, texts), width=4).collect()
    assert len(found) == len(texts)
    assert {r["doc_id"]: (r["component_id"], r["n_shingles"]) for r in found if r["doc_id"] is not None} == {d: (want[d], len(sets[d])) for d in sets}
    assert all(r["kept"] and r["component_id"] is None for r in found if r["doc_id"] is None)


def test_vectors(spark):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((300, 16))
    near = base[:40] + rng.standard_normal((40, 16)) * 0.15
    rows = [[float(x) for x in v] for v in (*base, *near, *base[:5])]
    odd = [None, [], [0.0] * 16, [None, *[1.0] * 15], [float("nan")] * 16, [1.0, 2.0]]
    unit = np.array(rows) / np.linalg.norm(rows, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    want = smallest_reachable(range(len(rows)), list(zip(*np.nonzero(linked), strict=True)))
    frame = spark.createDataFrame([*enumerate([*rows, *odd])], "vec_id long, embedding array<double>")
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in vector_dedup.near_duplicate_vectors(frame).collect()}
    assert found == {k: (int(linked[k].sum()) - 1, want[k]) if k < len(rows) else (0, k) for k in range(len(rows) + len(odd))}


def test_large_group_does_not_hide_missed_pairs(spark, monkeypatch):
    # One order at a time and no help from neighbours: a single order misses about a third of the pairs.
    monkeypatch.setattr(vector_dedup, "ORDERS", 1)
    monkeypatch.setattr(vector_dedup, "_refined", lambda graph, nodes, threshold: graph.limit(0))
    rng = np.random.default_rng(7)
    base = rng.standard_normal((4000, 64))
    pairs = base[:200] + rng.standard_normal((200, 64)) * 0.28
    cosines = (base[:200] * pairs).sum(1) / np.linalg.norm(base[:200], axis=1) / np.linalg.norm(pairs, axis=1)
    linked = np.flatnonzero(cosines >= 0.95)
    group = base[-1] + rng.standard_normal((200, 64)) * 0.01
    rows = np.concatenate([base, pairs, group]).tolist()
    frame = spark.createDataFrame([*enumerate(rows)], "vec_id long, embedding array<double>")
    found = {r["vec_id"]: r["component_id"] for r in vector_dedup.near_duplicate_vectors(frame).collect()}
    assert sum(found[4000 + k] == k for k in linked) >= 0.98 * len(linked)
    assert {found[4200 + k] for k in range(200)} == {3999}


def test_tokens_equal_the_library(spark, texts):
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        content = file.read()
    rows = [*texts, (900, "it's <|endoftext|> 😀  x\n\n  12ab　漢字"), (901, "\x1c\x85 'S ՘")]
    library = Tokenizer.from_str(content)
    want = sorted(len(library.encode(t or "", add_special_tokens=False).ids) for _, t in rows)
    assert sorted(r["n_tokens"] for r in token_counts.count_tokens(frame(spark, rows), content).collect()) == want


def test_leaks_with_edits(spark, texts):
    rng = random.Random(8)
    items = [(k, words(rng, 30)) for k in range(3)]
    harmed = items[1][1][:20] + "#" + items[1][1][21:60] + items[1][1][62:]
    rows = [*texts, (800, "before " + items[0][1].upper() + " after"), (801, words(rng, 5) + " " + harmed), (802, items[2][1][:60])]
    benchmark = spark.createDataFrame([*items, (3, None), (None, "text"), (4, "short")], "item_id long, text string")
    docs = frame(spark, rows)
    found = {(r["doc_id"], r["item_id"]): r["distance"] for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert found == {(800, 0): 0, (801, 1): 3}
    kept = decontamination.without_leaks(docs, benchmark)
    assert kept.columns == docs.columns and kept.count() == len(rows) - 2


def test_short_items_leak_as_sentences(spark):
    benchmark = spark.createDataFrame([(1, "水的沸点是多少？"), (2, "Name a prime")], "item_id long, text string")
    texts = ["你好。水的沸点是多少？一百度", "Quiz\nname a  prime\nseven", "they name a prime minister", "关于水的沸点是多少？", None]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    found = {(r["doc_id"], r["item_id"], r["distance"]) for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert found == {(0, 1, 0), (1, 2, 0)}
    assert decontamination.without_leaks(docs, benchmark).count() == 3


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(6)
    # Invented insults in invented prose.
    rows = [(k, words(rng, 60) + (" you stupid zorgling you zorgling" if k % 5 == 0 else ""), None, None) for k in range(400)]
    docs = spark.createDataFrame([*rows, (None, None, None, None), (401, "", None, None)], DOCS)
    labels = spark.createDataFrame([(k, int(k % 5 == 0)) for k in range(400)] + [(None, 1), (7, None)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels, F.col("doc_id") < 250)
    scores = {r["doc_id"]: r["toxicity"] for r in model.score(docs).collect()}
    assert len(scores) == 402 and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[k] >= 0.7) == (k % 5 == 0) for k in range(250, 400))
    assert toxicity.train(docs, labels.filter("toxic = 0"), F.lit(True)) is None


def test_quality_tells_junk_from_prose(spark):
    rng = random.Random(9)
    prose = [". ".join(words(rng, 9).capitalize() for _ in range(12)) + "." for _ in range(150)]
    junk = [" | ".join(w.upper() + "###" for w in words(rng, 60).split()) for _ in range(50)]
    docs = frame(spark, [*enumerate([*prose, *junk, None, ""])])
    scores = {r["doc_id"]: r["score"] for r in quality.score_quality(docs).collect()}
    assert len(scores) == 202
    assert min(scores[k] for k in range(150)) > max(scores[k] for k in range(150, 200))
