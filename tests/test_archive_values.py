"""Archive summaries recomputed in plain Python from the rows that they summarise."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from helpers import as_dicts, multiset
from welldex.functions import rules
from welldex.operators import binding, dossiers
from welldex.plans import catalog_jobs, dossier_jobs, report_jobs, tables, truth_jobs

SIX = ("path", "name", "type", "ext_norm", "top_folder", "tags")


def table(df, *keys):
    return {tuple(r[k] for k in keys): {c: v for c, v in r.items() if c not in keys} for r in as_dicts(df)}


@pytest.fixture(scope="module")
def bound(spark, odd_dir):
    return as_dicts(binding.bind_catalog(tables.catalog(spark, odd_dir)))


@pytest.fixture(scope="module")
def items(spark, odd_dir):
    return as_dicts(dossier_jobs.dossier_items(spark, odd_dir))


@pytest.fixture(scope="module")
def events(spark, odd_dir):
    return [r for r in as_dicts(report_jobs.report_events(spark, odd_dir, keep=("content_sha",))) if r["error"] is None]


def test_trusted_evidence(spark, odd_dir, bound):
    want = [r for r in bound if r["well_final"] and r["top_folder"] in rules.TRUSTED_FOLDERS]
    cols = [*SIX, "well_final"]
    assert multiset(as_dicts(catalog_jobs.trusted_evidence(spark, odd_dir)), cols) == multiset(want, cols)


def test_binding_method_counts(spark, odd_dir):
    rows = as_dicts(binding.with_binding_evidence(binding.exclude_folders(tables.catalog(spark, odd_dir))))
    steps = (("segment", "segment_well"), ("layout", "layout_well"), ("text", "text_well"), ("declared", "well_existing_canon"))
    want = Counter((r["top_folder"], next((m for m, c in steps if r[c]), "none")) for r in rows)
    got = {k: v["n"] for k, v in table(catalog_jobs.binding_method_counts(spark, odd_dir), "top_folder", "method").items()}
    assert got == want and len({m for _, m in got}) == 5


def test_distinct_names_are_close(spark, odd_dir, bound):
    keyed = as_dicts(dossiers.score_paths(tables.catalog(spark, odd_dir)).select(*SIX, "dedupe_key"))
    key = {tuple(r[c] for c in SIX): r["dedupe_key"] for r in keyed}
    names, rows = defaultdict(set), Counter()
    for r in bound:
        if r["well_final"]:
            rows[r["well_final"]] += 1
            names[r["well_final"]] |= {key[tuple(r[c] for c in SIX)]} - {""}
    got = table(catalog_jobs.approx_distinct_artifacts_per_well(spark, odd_dir), "well")
    assert {w: v["rows"] for (w,), v in got.items()} == rows
    assert all(abs(v["est_names"] - len(names[w])) <= max(2, 0.05 * len(names[w])) for (w,), v in got.items())


def test_item_summaries(spark, odd_dir, items):
    listed = {r["well_id"] for r in as_dicts(catalog_jobs.read_whitelist(spark, odd_dir))}
    mentions = Counter((r["well"], w) for r in items for w in r["foreign_ref_wells"])
    assert {k: tuple(v.values()) for k, v in table(dossier_jobs.foreign_ref_pairs(spark, odd_dir), "well", "mentioned_well").items()} == {
        k: (n, k[1] in listed) for k, n in mentions.items()}
    folders, wells = Counter(), defaultdict(set)
    for r in items:
        folders[r["bucket"], r["top_folder"]] += 1
        wells[r["bucket"], r["top_folder"]].add(r["well"])
    assert {k: tuple(v.values()) for k, v in table(dossier_jobs.bucket_counts_by_folder(spark, odd_dir), "bucket", "top_folder").items()} == {
        k: (n, len(wells[k])) for k, n in folders.items()}


def test_report_summaries(spark, odd_dir, events):
    days = lambda rows: sorted({r["date"] for r in rows} - {"unknown"})
    groups = lambda *keys: {k: [r for r in events if tuple(r[c] for c in keys) == k] for k in {tuple(r[c] for c in keys) for r in events}}
    assert {k: tuple(v.values()) for k, v in table(report_jobs.operation_mix_by_wellbore(spark, odd_dir), "wellbore", "operation").items()} == {
        k: (len(rows), len(days(rows))) for k, rows in groups("wellbore", "operation").items()}
    assert {k: tuple(v.values()) for k, v in table(report_jobs.issue_days_by_wellbore(spark, odd_dir), "wellbore", "issue").items()} == {
        k: (len(rows), *((days(rows) or [None])[i] for i in (0, -1))) for k, rows in groups("wellbore", "issue").items() if k[1] != "none"}
    assert {k: tuple(v.values()) for k, v in table(report_jobs.duplicate_report_days(spark, odd_dir), "wellbore", "date").items()} == {
        k: (len(rows), sorted(r["path"] for r in rows), len({r["content_sha"] for r in rows}) == 1)
        for k, rows in groups("wellbore", "date").items() if len(rows) > 1 and k[1] != "unknown"}


def test_scores_per_well_and_label_sets(spark, odd_dir, events):
    truth = {(r["well"], r["date"]): r for r in as_dicts(truth_jobs.latest_truth(spark, odd_dir))}
    pairs = [(r, truth[r["wellbore"], r["date"]]) for r in events if r["date"] != "unknown" and (r["wellbore"], r["date"]) in truth]
    labels = lambda r: set(r["verification"] or [])
    assert pairs and {k: tuple(v.values()) for k, v in table(truth_jobs.compare_verifications(spark, odd_dir), "path").items()} == {
        (g["path"],): (labels(g) == labels(t), len(labels(g) & labels(t)), len(labels(t))) for g, t in pairs}
    want = defaultdict(lambda: [0] * 5)
    for g, t in pairs:
        hits = (1, g["operation"] == t["operation"], g["depth_end_md"] == t["depth_end_md"], len(labels(g) & labels(t)), len(labels(t)))
        want[g["wellbore"],] = [a + b for a, b in zip(want[g["wellbore"],], hits)]
    counts = ("compared", "op_correct", "depth_correct", "verif_match", "verif_total")
    assert {k: [v[c] for c in counts] for k, v in table(truth_jobs.score_events_by_well(spark, odd_dir), "wellbore").items()} == want


def test_validation_writes_its_tables(spark, odd_dir):
    verdict = truth_jobs.validate_event_documents(spark, odd_dir)
    root = verdict.inputFiles()[0].rsplit("/acceptance/", 1)[0]
    read = lambda name: spark.read.parquet(f"{root}/{name}")
    accepted = {r.path for r in verdict.where("accepted").collect()}
    assert {r.path for r in read("accepted").collect()} == accepted
    assert {r.path for r in read("rejected").collect()} == {r.path for r in verdict.where("not accepted").collect()}
    errors = {r.path for r in read("violations").where(F.col("severity") == "error").collect()}
    assert errors.isdisjoint(accepted) and errors | accepted == {r.path for r in verdict.collect()}


def test_whitelist_file_is_in_order(spark, odd_dir):
    listed = catalog_jobs.build_whitelist(spark, odd_dir)
    lines = [r.value for r in spark.read.text(listed.inputFiles()[0]).collect()]
    rows = [(int(n), w) for w, n in (line.rsplit(",", 1) for line in lines[1:])]
    assert lines[0] == "well_id,trusted_rows" and rows == sorted(rows, key=lambda r: (-r[0], r[1])) and len(rows) == listed.count()
