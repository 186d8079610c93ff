"""Comparisons between datasets against plain versions of them."""

from __future__ import annotations

import random
from collections import defaultdict
from decimal import Decimal
from math import sqrt
from statistics import fmean

import pytest

from conftest import data_root
from sheetfold import jobs


def plain(folder: str, spark) -> tuple[dict, dict]:
    """Both results from what the jobs for single steps give."""
    accepted = {r["source"] for r in jobs.route_datasets(spark, folder).collect() if r["status"] == "accepted"}
    accepted = {s for s in accepted if s.endswith((".mdb", ".accdb"))}
    labels = {(r["source"], r["position"]): r["label"] for r in jobs.header_plan(spark, folder).collect()}
    means = defaultdict(list)
    for r in jobs.mean_by_key(spark, folder).collect():
        for k in range(1, 7):
            if r["source"] in accepted and r[f"r{k}"] is not None:
                means[r["name"].lower(), labels[r["source"], k]].append((r[f"r{k}"], r["source"]))
    compared = {
        key: (len(v), fmean(m for m, _ in v), *min(v), *min(((-m, s) for m, s in v))) for key, v in means.items()
    }
    return {k: (n, avg, low, a, -high, b) for k, (n, avg, low, a, high, b) in compared.items()}, labels


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01"])
def test_compared_datasets(spark, tables):
    folder = str(data_root() / tables)
    expected, _ = plain(folder, spark)
    found = {(r[0], r[1]): tuple(r[2:]) for r in jobs.compare_datasets(spark, folder).collect()}
    assert found.keys() == expected.keys() and len(found) > 0
    for key, (n, average, *extremes) in expected.items():
        assert (found[key][0], *found[key][2:]) == (n, *extremes)
        assert found[key][1] == pytest.approx(average, rel=1e-12)
