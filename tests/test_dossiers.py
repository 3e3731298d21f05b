import json
import os
from collections import Counter, defaultdict

import pytest

from helpers import as_dicts, catalog_rows, multiset, plan_text, raw_catalog
from welldex.operators import binding, dossiers, whitelist
from welldex.plans import dossier_jobs, tables
from welldex.sources import files
from welldex.sources.sinks import write_manifests

SIX = ("path", "name", "type", "ext_norm", "top_folder", "tags")

# The archive paths and well ids below are made up for the tests.
BUCKETS = [
    ("/v/Well_logs_pr_WELL/x/14.DIV.REPORTS/COMPLETION_REPORT_1.PDF", "COMPLETION_REPORT_1.PDF", "pdf", "Well_logs_pr_WELL", "", "Well_Construction_Reports"),
    ("/v/Well_technical_data/Daily Drilling Report - HTML Version/15_9_F_12_2007_06_14.html", "15_9_F_12_2007_06_14.html", "html", "Well_technical_data", "", "DDR_HTML"),
    ("/v/Well_technical_data/Daily Drilling Report - HTML Version/15_9_F_11_B_2013_05_29.html", "15_9_F_11_B_2013_05_29.html", "html", "Well_technical_data", "", "DDR_PDF"),
    ("/v/Well_logs/14.DIV. REPORTS/x/DRILLING_REPORT_1.PDF", "DRILLING_REPORT_1.PDF", "pdf", "Well_logs", "", "DDR_PDF"),
    ("/v/Well_logs_pr_WELL/x/14.DIV.REPORTS/DRILLING_REPORT_1.PDF", "DRILLING_REPORT_1.PDF", "pdf", "Well_logs_pr_WELL", "", "Logs"),
    ("/v/Well_technical_data/Daily Drilling Report - XML Version/a.xml", "a.xml", "xml", "Well_technical_data", "", "DDR_XML"),
    ("/v/Misc/a.bin", "a.bin", "bin", "Misc", "DDR_XML", "DDR_XML"),
    ("/v/Well_technical_data/x/a.wcd", "a.wcd", "wcd", "Well_technical_data", "", "WellCat"),
    ("/v/Well_technical_data/x/casing cement.pdf", "casing cement.pdf", "pdf", "Well_technical_data", "", "Casing"),
    ("/v/Well_technical_data/x/cbl.pdf", "cbl.pdf", "pdf", "Well_technical_data", "", "Cementing"),
    ("/v/Well_technical_data/x/stress plot.pdf", "stress plot.pdf", "pdf", "Well_technical_data", "", "WellControl_Pressure"),
    ("/v/Well_technical_data/x/packer.pdf", "packer.pdf", "pdf", "Well_technical_data", "", "Completion_Tubing"),
    ("/v/Well_technical_data/x/stress.pdf", "stress.pdf", "pdf", "Well_technical_data", "", "Stress_Geomech"),
    ("/v/Well_technical_data/x/Standard Survey Report_1.pdf", "Standard Survey Report_1.pdf", "pdf", "Well_technical_data", "", "Survey_Trajectory"),
    ("/v/Well_technical_data/x/Well Summary F-12.pdf", "Well Summary F-12.pdf", "pdf", "Well_technical_data", "", "WellTechnical_General"),
    ("/v/Misc/notes.pdf", "notes.pdf", "pdf", "Misc", " well_tech ", "WellTechnical_General"),
    ("/v/Seismic/casing.pdf", "casing.pdf", "pdf", "Seismic", "", "Other"),
    ("/v/Seismic/a.LAS", "a.LAS", " LAS ", "Seismic", "", "Logs"),
    ("/v/Seismic/a.dat", "a.dat", "dat", "Seismic", " dlis ", "Logs"),
]


@pytest.mark.parametrize("path,name,ext,top,tags,expected", BUCKETS)
def test_bucket_rules(spark, path, name, ext, top, tags, expected):
    df = catalog_rows(spark, [(path, name, "file", ext, top, tags, "")])
    assert dossiers.classify_artifacts(df).collect()[0].bucket == expected


REFS = [
    ("15/9-F-12", "file", "Well 15 9-F-4 and 15 9-F12.pdf", ["15/9-F-4"]),
    ("15/9-F-12", "file", "15-9-F-11 B_Completion log.pdf", []),
    ("15/9-F-12", "FILE", "15_9-F-5 15_9-F-11 b 15_9-F-5.pdf", ["15/9-F-5", "15/9-F-11B"]),
    ("15/9-F-12", "file", "x15_9-F-4 15_9-F-123 15_9-F-4-old", []),
    ("15/9-F-11B", "file", "15_9_F_11_B_2013_05_29.xml", ["15/9-F-11"]),
    ("15/9-F-12", "dir", "15_9-F-4", []),
    ("15/9-F-12", " file", "15_9-F-4", []),
]


@pytest.mark.parametrize("own,type_,name,expected", REFS)
def test_foreign_references(spark, own, type_, name, expected):
    df = spark.createDataFrame([("/v/Misc/" + name, name, type_, own)],
                               "path string, name string, type string, well_final string")
    got = dossiers.flag_foreign_refs(df).collect()[0].foreign_ref_wells
    # The path repeats the name, so each id is found twice but listed once.
    assert got == expected


def test_dedupe_rules(spark):
    rows = [
        ("/v/Well_logs/long/path/A.LAS", "A.LAS"), ("/v/Well_logs_pr_WELL/a.las", "a.las"),
        ("/v/Well_logs/x/b.las", "b.las"), ("/v/Well_logs/xyz/b.las", "b.las"),
        ("/v/Well_logs/b/c.las", "c.las"), ("/v/Well_logs/a/c.las", "c.las"),
        ("/x/RAW/", ""), ("/xyz/raw", "raw"), ("/v/blank", " "),
    ]
    df = spark.createDataFrame([(p, n, "file", "", "Misc", "", "W", "Logs") for p, n in rows],
                               "path string, name string, type string, ext_norm string, top_folder string, "
                               "tags string, well string, bucket string")
    kept = dossiers.dedupe_artifacts(dossiers.score_paths(df))
    got = {r.dedupe_key: r.path for r in kept.collect()}
    assert got == {"a.las": "/v/Well_logs_pr_WELL/a.las", "b.las": "/v/Well_logs/xyz/b.las",
                   "c.las": "/v/Well_logs/a/c.las", "raw": "/xyz/raw"}
    again = dossiers.dedupe_artifacts(kept.withColumn("path_score", dossiers.path_score_expr()))
    assert multiset(as_dicts(again), ["dedupe_key", "path"]) == multiset(as_dicts(kept), ["dedupe_key", "path"])


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_items_are_the_best_copy_of_each_file(spark, odd_dir, small_dir, which):
    d = odd_dir if which == "odd" else small_dir
    rows = as_dicts(dossiers.listed_classified(binding.bind_catalog(tables.catalog(spark, d)), tables.well_list(spark, d)))
    copies = defaultdict(list)
    for r in rows:
        if r["dedupe_key"]:
            copies[r["well"], r["bucket"], r["dedupe_key"]].append(r)
    items = as_dicts(dossier_jobs.build_dossier_items(spark, d))
    assert len(items) == len(copies)
    for item in items:
        group = copies[item["well"], item["bucket"], item["dedupe_key"]]
        top = max(r["path_score"] for r in group)
        longest = max(len(r["path"]) for r in group if r["path_score"] == top)
        assert item["path"] == min(r["path"] for r in group if r["path_score"] == top and len(r["path"]) == longest)
        assert item["well"] not in item["foreign_ref_wells"]
    counts = {(r.well, r.bucket): r.n for r in dossier_jobs.dossier_bucket_counts(spark, d).collect()}
    assert counts == Counter((r["well"], r["bucket"]) for r in items)


def test_losers_and_items_cover_the_rows(spark, odd_dir):
    items = dossier_jobs.build_dossier_items(spark, odd_dir).count()
    losers = dossier_jobs.dedupe_losers(spark, odd_dir)
    rows = dossiers.listed_classified(binding.bind_catalog(tables.catalog(spark, odd_dir)),
                                      tables.well_list(spark, odd_dir)).where("dedupe_key != ''").count()
    assert losers.count() + items == rows
    kept = {(r.well, r.bucket, r.dedupe_key): r.path for r in dossier_jobs.build_dossier_items(spark, odd_dir).collect()}
    for r in losers.collect():
        assert kept[(r.well, r.bucket, r.dedupe_key)] == r.kept_path


def test_order_manifest_positions(spark, odd_dir):
    got = as_dicts(dossier_jobs.order_manifest(spark, odd_dir))
    by_well = defaultdict(list)
    for r in got:
        by_well[r["well"]].append(r)
    order = dossiers.rules.BUCKET_DISPLAY_ORDER
    for well, rows in by_well.items():
        rows.sort(key=lambda r: (order.index(r["bucket"]) + 1, r["path"], r["dedupe_key"]))
        assert [r["position"] for r in rows] == list(range(1, len(rows) + 1))
        assert all(r["bucket_rank"] == order.index(r["bucket"]) + 1 for r in rows)


def test_manifests_and_files(spark, odd_dir, scratch):
    items = dossier_jobs.build_dossier_items(spark, odd_dir)
    item_rows = as_dicts(items)
    manifests = {r.well: r for r in dossiers.build_manifests(items).collect()}
    per_well = defaultdict(list)
    for r in item_rows:
        per_well[r["well"]].append(r)
    assert set(manifests) == set(per_well)
    for well, m in manifests.items():
        assert sum(m.counts.values()) == len(per_well[well])
        for b, lst in m.buckets.items():
            assert len(lst) == m.counts[b]
            assert [x.path for x in lst] == sorted(x.path for x in lst)
    out = os.path.join(scratch, "wells")
    write_manifests(items, out)
    well = sorted(manifests)[0]
    folder = os.path.join(out, well.replace("/", "_"))
    doc = json.load(open(os.path.join(folder, "manifest.json"), encoding="utf-8"))
    assert doc["well"] == well and doc["counts"] == dict(manifests[well].counts)
    md = open(os.path.join(folder, "manifest.md"), encoding="utf-8").read()
    rendered = {r.well: r for r in dossiers.render_manifest_markdown(items).collect()}
    assert md == rendered[well].markdown
    assert rendered[well].file == well.replace("/", "_") + "/manifest.md"
    assert md.startswith(f"# Well {well}\n\n") and md.endswith("\n\n")
    with pytest.raises(FileExistsError):
        write_manifests(items, out)
    write_manifests(items, out, mode="overwrite")


def test_many_tasks_write_the_files_of_a_large_well(spark, scratch, monkeypatch):
    monkeypatch.setattr(files, "PART", 500)  # parts end within buckets, and at their borders
    schema = ("well string, bucket string, dedupe_key string, path string, name string, type string, ext_norm string, "
              "top_folder string, tags string, foreign_ref_wells array<string>")
    rows = [("15/9-F-1", bucket, f"{i}", f"/p/[{i:04d}", f'é "{i}" [', "file", "", "Well_logs", "{", ["15/9-F-2"] * (i % 2))
            for bucket, n in (("Logs", 700), ("Other", 1), ("Casing", 300)) for i in range(n)]
    items = spark.createDataFrame(rows, schema).repartition(5)
    write_manifests(items, f"{scratch}/wells")
    doc = json.load(open(f"{scratch}/wells/15_9-F-1/manifest.json", encoding="utf-8"))
    built = dossiers.build_manifests(items).first()
    assert doc["counts"] == built.counts and doc["buckets"] == {b: [i.asDict() for i in v] for b, v in built.buckets.items()}
    md = open(f"{scratch}/wells/15_9-F-1/manifest.md", encoding="utf-8").read()
    assert md == dossiers.render_manifest_markdown(items).first().markdown


def test_markdown_layout(spark):
    items = spark.createDataFrame(
        [("15/9-F-1", "Logs", "b", "/p/b", "b", "file", "", "Well_logs", "", []),
         ("15/9-F-1", "Logs", "a", "/p/a", "a", "file", "", "Well_logs", "", ["15/9-F-4", "15/9-F-5"]),
         ("15/9-F-1", "DDR_PDF", "c", "/p/c", "c", "file", "", "Misc", "", [])],
        "well string, bucket string, dedupe_key string, path string, name string, type string, "
        "ext_norm string, top_folder string, tags string, foreign_ref_wells array<string>")
    md = dossiers.render_manifest_markdown(items, description="D").collect()[0].markdown
    assert md == ("# Well 15/9-F-1\n\nD\n\n## Bucket summary\n\n- **DDR_PDF**: 1\n- **Logs**: 2\n\n"
                  "## DDR_PDF\n\n- `/p/c`\n\n## Logs\n\n- `/p/a` (foreign-ref: 15/9-F-4, 15/9-F-5)\n- `/p/b`\n\n")


def test_whitelist_threshold_edge(spark):
    rows = [(f"/v/Well_logs/m/15_9-F-98/f{i}", "f", "file", "", "Well_logs", "", "") for i in range(29)]
    rows += [(f"/v/Well_logs/m/15_9-F-99/f{i}", "f", "file", "", "Well_logs", "", "") for i in range(30)]
    rows += [("/v/Misc/15_9-F-99/x", "x", "file", "", "Misc", "", "")]
    bound = binding.bind_wells(catalog_rows(spark, rows))
    wl = {r.well_id: r.trusted_rows for r in whitelist.build_whitelist(bound).collect()}
    assert wl == {"15/9-F-99": 30}
    dropped = whitelist.dropped_candidates(bound).collect()
    assert [(r.rank, r.well_id, r.trusted_rows) for r in dropped] == [(1, "15/9-F-98", 29)]


def test_keep_whitelisted_is_a_broadcast_semi_join(spark, tiny_dir):
    df = whitelist.keep_whitelisted(binding.bind_catalog(tables.catalog(spark, tiny_dir)),
                                    tables.well_list(spark, tiny_dir))
    df.collect()
    assert "BroadcastHashJoin" in plan_text(df)


def test_well_list_audit(spark, odd_dir):
    from welldex.plans import catalog_jobs
    rows = {r.well_id: r for r in catalog_jobs.well_list_audit(spark, odd_dir).collect()}
    trusted = {r.well_id: r.trusted_rows for r in catalog_jobs.build_whitelist(spark, odd_dir).collect()}
    for wid, r in rows.items():
        assert r.passes == (wid in trusted)
        if r.passes:
            assert r.trusted_rows == trusted[wid]


def test_path_score_sums(spark):
    df = catalog_rows(spark, [("/x/Well_logs_pr_WELL/y/Well_logs/z", "z", "file", "", "", "", "")])
    assert dossiers.score_paths(df).collect()[0].path_score == 50


def test_filters_do_not_repeat_costly_rules(spark, tiny_dir):
    bound = binding.bind_catalog(tables.catalog(spark, tiny_dir))
    logs = dossiers.classify_artifacts(bound).where("bucket = 'Logs'").select("path", "bucket")
    assert plan_text(logs).count("wellcat") == 1
    listed = whitelist.keep_whitelisted(bound, tables.well_list(spark, tiny_dir))
    assert plan_text(listed).count("15[ _]9[ _-]?F") == 1
