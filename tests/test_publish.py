"""Publishing runs one after another: each replaces what it judged and leaves the rest."""

from __future__ import annotations

from collections import Counter

from conftest import data_root
from sheetfold import jobs
from sheetfold.plans.consolidate import consolidate, publish, read_reports
from test_consolidate import ROWS, frames


def test_corrected_dataset_replaces_its_rejection(spark, tmp_path):
    out = str(tmp_path / "published")
    bad = [("h1", "-10", "20", "30", "40", None, None), *ROWS[1:]]
    for source, rows in (("a.mdb", bad), ("b.mdb", bad), ("a.mdb", ROWS)):
        sheets, key_map, categories = frames(spark, rows=rows, source=source)
        publish(consolidate(sheets, key_map, categories), sheets, out)
    verdicts = {tuple(r) for r in read_reports(spark, f"{out}/verdicts").select("source", "status", "reason").collect()}
    assert verdicts == {("a.mdb", "accepted", None), ("b.mdb", "rejected", "negative")}
    rejected = read_reports(spark, f"{out}/rejected").groupBy("source", "reason").count().collect()
    assert [tuple(r) for r in rejected] == [("b.mdb", "negative", len(bad) + 1)]
    assert {r["source"] for r in read_reports(spark, f"{out}/quarantine").collect()} == {"b.mdb"}
    assert {r["source"] for r in spark.read.parquet(f"{out}/results").collect()} == {"a.mdb"}


def test_stored_results_change_only_for_accepted_datasets(spark, tmp_path):
    folder = str(data_root() / "sf0.001")
    lines = jobs.tables.category_slots(spark, folder).orderBy("slot").collect()
    (tmp_path / "categories.txt").write_text("".join(f"{r['category']}\n" for r in lines))
    accepted = {r["source"] for r in jobs.route_datasets(spark, folder).filter("status = 'accepted'").collect()}
    accepted = {s for s in accepted if s.endswith((".mdb", ".accdb"))}
    new = [tuple(r) for r in jobs.assemble_result(spark, folder).drop("row_kind").collect() if r["source"] in accepted]
    old = [tuple(r) for r in jobs.tables.stored_rows(spark, folder).collect() if r["source"] not in accepted]
    assert new and old
    assert Counter(map(tuple, jobs.publish_results(spark, folder, str(tmp_path / "categories.txt")).collect())) == Counter(new + old)


def test_reports_take_one_folder_a_run(spark, tmp_path):
    out = tmp_path / "published"
    for _ in range(2):
        parts = [frames(spark, rows=ROWS, source=f"{k}.mdb") for k in range(3)]
        sheets = parts[0][0].union(parts[1][0]).union(parts[2][0])
        publish(consolidate(sheets, *parts[0][1:]), sheets, str(out))
    for report in ("verdicts", "rejected", "quarantine", "warnings"):
        assert {p.name for p in (out / report).iterdir() if p.is_dir()} == {"run=1", "run=2"}
    assert read_reports(spark, f"{out}/verdicts").count() == 3
    assert {p.name for p in (out / "results").iterdir() if p.is_dir()} == {f"dataset={k}.mdb" for k in range(3)}
