"""The well graph, source tracing, recoverable reports, crawl versions and the word index."""

import json
import re
import unicodedata

import pytest
import regex
import yaml
from pyspark.sql import functions as F

from helpers import catalog_rows
from welldex.operators import binding, crossrefs, dossiers, quality
from welldex.plans import catalog_jobs, dossier_jobs
from welldex.sources import versions
from welldex.sources.catalog import MISSING_MARKERS, MissingColumnError, read_catalog
from welldex.sources.documents import decode_event_documents

REPORTS = "/v/Well_technical_data/Daily Drilling Report - XML Version"


def test_a_source_that_is_no_mapping_hides_no_other(spark):
    doc = "events:\n- sources: [a.pdf, {file: b}]\n- sources: [{file: b, page: 1}]\n- sources: [7]\n"
    found = quality.check_sources(decode_event_documents(spark.createDataFrame([("/d", doc)], "path string, content string"))).collect()
    assert {(r.event_pos, r.rule) for r in found} == {(0, "source_missing:file"), (0, "source_missing:page"), (2, "source_missing:file"), (2, "source_missing:page")}


def test_missing_reports_are_found_in_the_catalog(spark, odd_dir):
    item = lambda name, tag="": (f"{REPORTS}/{name}", name, "file", "xml", "Well_technical_data", tag, "")
    catalog = catalog_rows(spark, [item("15_9_F_20_2014_01_02.xml"), item("15_9_F_20_2014_01_03.xml"), item("15_9_F_20_2014_01_03.xml"),
                                   item("15_9_F_20_2014_02_31.xml"), item("15_9_F_20_rev.xml"), item("15_9_F_20_2014_01_03.PDF")])
    events = spark.createDataFrame([("15/9-F-20", "2014-01-01", None), ("15/9-F-20", "2014-01-02", "bad")], "wellbore string, date string, error string")
    got = crossrefs.recoverable_reports(dossiers.classify_artifacts(binding.bind_catalog(catalog)), events).collect()
    assert [tuple(r) for r in got] == [("15/9-F-20", "2014-01-02", [f"{REPORTS}/15_9_F_20_2014_01_03.PDF", f"{REPORTS}/15_9_F_20_2014_01_03.xml"])]


def test_counts_write_no_copy_and_read_the_published_catalog(spark, tiny_dir, odd_dir):
    root = catalog_jobs.published_root(spark)
    before = versions.versions(spark, root).count()
    lazy = sorted(map(tuple, dossier_jobs.dossier_bucket_counts(spark, odd_dir).collect()))
    assert versions.versions(spark, root).count() == before
    catalog_jobs.bind_catalog(spark, odd_dir)
    assert versions.versions(spark, root).count() == before + 1
    assert "published" in catalog_jobs.bound_catalog(spark, odd_dir).inputFiles()[0]
    assert sorted(map(tuple, dossier_jobs.dossier_bucket_counts(spark, odd_dir).collect())) == lazy
    assert versions.versions(spark, root).count() == before + 1


@pytest.fixture(scope="module")
def cells():
    odd = ["", None, " NA", "Null", 'a "quote"', '"', '""', "a,b", "back\\slash", "\\", 'end\\"', "line\nbreak", "cr\r\nlf\r", " padded ", "\t", "å ｶﾅ", "#x", "'"]
    return [*odd, *MISSING_MARKERS]


def test_csv_cells_come_back_as_they_were(spark, cells, scratch):
    quoted = lambda c: "" if c is None else '"' + c.replace('"', '""') + '"'
    header = ["tags", "extra", "path", "name", "type", "ext_norm", "top_folder", "well"]
    lines = [",".join(header)] + [",".join([quoted(c), "x", f"/p{i}", quoted(c), "file", "NA", quoted(c), ""]) for i, c in enumerate(cells)]
    with open(f"{scratch}/part.csv", "w", encoding="utf-8", newline="") as f:
        f.write("\n".join(lines) + "\n")
    clean = lambda c: "" if c is None or c in MISSING_MARKERS else c
    got = {r.path: tuple(r)[1:] for r in read_catalog(spark, scratch, "csv").collect()}
    assert got == {f"/p{i}": (clean(c), "file", "", clean(c), clean(c), "") for i, c in enumerate(cells)}
    with open(f"{scratch}/part.csv", "w", encoding="utf-8") as f:
        f.write("path,name\n/a,b\n")
    with pytest.raises(MissingColumnError):
        read_catalog(spark, scratch, "csv")


def test_of_equal_copies_the_earlier_record_stays(spark, scratch):
    # 40 trusted files list the well; the two "same" files tie on score and length.
    rows = [f"/v/Well_logs/x/15_9-F-1/f{i:02d}.las,f{i:02d}.las,file,las,Well_logs,," for i in range(40)]
    tie = ["/v/Well_logs/b/15_9-F-1/same.las,same.las,file,las,Well_logs,,", "/v/Well_logs/a/15_9-F-1/same.las,same.las,file,las,Well_logs,,"]
    header = "path,name,type,ext_norm,top_folder,tags,well\n"
    for k, part in enumerate((rows[:20] + tie[:1], rows[20:] + tie[1:])):
        with open(f"{scratch}/part-{k}.csv", "w", encoding="utf-8") as f:
            f.write(header + "\n".join(part) + "\n")
    items = dossier_jobs.dossiers_from_export(spark, scratch, f"{scratch}-out").collect()
    kept = next(r for r in items if r.dedupe_key == "same.las")
    assert (kept.path, kept.record_no, len(items)) == ("/v/Well_logs/b/15_9-F-1/same.las", 21, 41)
    doc = json.load(open(f"{scratch}-out/wells/15_9-F-1/manifest.json", encoding="utf-8"))
    assert doc["counts"] == {"Logs": 41} and len(doc["buckets"]["Logs"]) == 41


def test_only_changed_wells_are_refreshed(spark, scratch):
    schema = ("well string, bucket string, dedupe_key string, path string, name string, type string, ext_norm string, "
              "top_folder string, tags string, foreign_ref_wells array<string>")
    item = lambda well, name, tags="": (well, "Logs", name, f"/p/{name}", name, "file", "", "Well_logs", tags, [])
    before = [item("a/1", "x"), item("a/1", "y"), item("b", "x"), item("c", "x")]
    after = [item("b", "x", "new"), item("a/1", "y"), item("a/1", "x"), item("d", "x")]
    dossier_jobs.publish_manifests(spark, spark.createDataFrame(before, schema), f"{scratch}/1")
    got = dossier_jobs.refresh_manifests_job(spark, f"{scratch}/1", spark.createDataFrame(after, schema), f"{scratch}/2").collect()
    assert {r.well: r.action for r in spark.read.parquet(f"{scratch}/2/plan").collect()} == {
        "a/1": "unchanged", "b": "changed", "c": "removed", "d": "added"}
    assert {r.well: [i.tags for i in r.buckets["Logs"]] for r in got} == {"a/1": ["", ""], "b": ["new"], "d": [""]}
    places = {r.well: r.folder for r in spark.read.parquet(f"{scratch}/2/files").collect()}
    assert places == {"a/1": f"{scratch}/1/wells", "b": f"{scratch}/2/wells", "d": f"{scratch}/2/wells"}
    for well, folder in places.items():
        assert json.load(open(f"{folder}/{well.replace('/', '_')}/manifest.json", encoding="utf-8"))["well"] == well
