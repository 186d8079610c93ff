"""Reports without a stored statement, checked against a brute-force count over the same rows."""

from __future__ import annotations

from collections import Counter

from conftest import data_root
from sheetfold import jobs


def test_verdict_summary_covers_every_dataset_and_row(spark):
    folder = str(data_root() / "sf0.001")
    summary = {(r["status"], r["reason"]): (r["n_datasets"], r["n_rows"]) for r in jobs.verdict_summary(spark, folder).collect()}
    verdicts = {r["source"]: (r["status"], r["reason"]) for r in jobs.route_datasets(spark, folder).collect()}
    rows = Counter(r["source"] for r in jobs.tables.sheet_rows(spark, folder).select("source").collect())
    expected: dict[tuple, list[int]] = {}
    for source, verdict in verdicts.items():
        entry = expected.setdefault(verdict, [0, 0])
        entry[0] += 1
        entry[1] += rows[source]
    assert summary == {k: tuple(v) for k, v in expected.items()}
    assert sum(n for n, _ in summary.values()) == len(rows)
    assert sum(n for _, n in summary.values()) == sum(rows.values())


def test_publish_changes_matches_exact_comparison(spark):
    folder = str(data_root() / "sf0.001")
    cols = ["source", "id"] + [f"valeur{i}" for i in range(1, 7)]
    result = [tuple(r) for r in jobs.consolidate(spark, folder).select(*cols).collect()]
    stored = [tuple(r) for r in jobs.tables.stored_rows(spark, folder).select(*cols).collect()]
    sources = {r[0] for r in result}

    def by_key(rows):
        keys: dict[tuple, Counter] = {}
        for r in rows:
            if r[1] is not None and r[0] in sources:
                keys.setdefault((r[0], r[1].lower()), Counter())[r[2:]] += 1
        return keys

    new, old = by_key(result), by_key(stored)
    expected = {s: {"added": 0, "dropped": 0, "changed": 0, "unchanged": 0} for s in sources}
    for key in set(new) | set(old):
        if key not in old:
            kind = "added"
        elif key not in new:
            kind = "dropped"
        else:
            kind = "unchanged" if new[key] == old[key] else "changed"
        expected[key[0]][kind] += 1
    got = {
        r["source"]: {"added": r["n_added"], "dropped": r["n_dropped"], "changed": r["n_changed"], "unchanged": r["n_unchanged"]}
        for r in jobs.publish_changes(spark, folder).collect()
    }
    expected = {s: v for s, v in expected.items() if any(v.values())}
    assert got == expected
    assert any(v["added"] for v in got.values())


def test_publish_changes_kinds(spark):
    from sheetfold.operators.merge import publish_changes

    schema = "source string, id string, valeur1 string, valeur2 string, valeur3 string, valeur4 string, valeur5 string, valeur6 string"
    stored = spark.createDataFrame(
        [
            ("a", "K1", "1", None, None, None, None, None),
            ("a", "K2", "1", "2", None, None, None, None),
            ("a", "K3", None, "5", None, None, None, None),
            ("a", "K4", "9", None, None, None, None, None),
            ("a", "k4", "9", None, None, None, None, None),
            ("b", "K1", "7", None, None, None, None, None),
        ],
        schema,
    )
    result = spark.createDataFrame(
        [
            ("a", "k1", "1", None, None, None, None, None),
            ("a", "K2", "1", "3", None, None, None, None),
            ("a", "K3", "5", None, None, None, None, None),
            ("a", "K4", "9", None, None, None, None, None),
            ("a", "K5", "1", None, None, None, None, None),
        ],
        schema,
    )
    rows = {tuple(r) for r in publish_changes(stored, result).collect()}
    # K1 same rows (case ignored); K2 differs; K3 has its value in another column;
    # K4 stored twice but published once; K5 new. Dataset b is not published.
    assert rows == {("a", 1, 0, 3, 1)}


def test_slot_fill_rate_matches_a_count_over_the_means(spark):
    folder = str(data_root() / "sf0.001")
    cats = sorted((r["slot"], r["category"]) for r in jobs.tables.category_slots(spark, folder).collect())
    first: dict[str, int] = {}
    for slot, cat in cats:
        first.setdefault(cat, slot)
    pairs = set()
    for r in jobs.mean_by_key(spark, folder).select("source", "name").collect():
        name = r["name"]
        if "_" in name:
            key, cat = name.rsplit("_", 1)
            if cat in first:
                pairs.add((r["source"], key, first[cat]))
    n_keys = len({(s, k) for s, k, _ in pairs})
    want = {slot: sum(1 for p in pairs if p[2] == slot) for slot, _ in cats}
    got = {r["slot"]: r for r in jobs.slot_fill_rate(spark, folder).collect()}
    assert set(got) == set(want)
    for slot, n in want.items():
        assert got[slot]["n_filled"] == n
        assert got[slot]["n_packed_keys"] == n_keys
        assert abs(got[slot]["share_filled"] - n / n_keys) < 1e-12
    assert n_keys > 0
