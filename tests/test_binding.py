import re

import pytest

from helpers import as_dicts, catalog_rows, multiset, no_python_eval, raw_catalog
from welldex.operators import binding
from welldex.sources.catalog import BOUND_COLUMNS, MissingColumnError, clean_catalog
from welldex.plans import catalog_jobs

# The declared well spellings and paths below are made up for the tests.
DECLARED = [
    ("15_9-F-12", "15/9-F-12"), ("15 9 F 12", "15/9-F-12"), ("15_9_F_12", "15/9-F-12"),
    ("15/9F12", "15/9-F-12"), ("15\\9-F-12", "15/9-F-12"), ("15/9--F--12", "15/9-F-12"),
    ("15/9-F-11 B", "15/9-F-11B"), ("15_9_F_11_b", "15/9-F-11B"), ("15/9-F-01", "15/9-F-01"),
    ("  15/9-F-27\t", "15/9-F-27"), ("15_9-f-12", ""), ("15_9-F-12F", ""), ("15-9-F-12", ""),
    ("NO 15/9-F-12", ""), ("15/9-F-123", ""), ("15/9-F-11 T2", ""), ("", ""), ("NA", ""),
]


@pytest.mark.parametrize("raw,expected", DECLARED)
def test_declared_well_canonical_form(spark, raw, expected):
    df = catalog_rows(spark, [("/a/x", "x", "file", "", "Misc", "", raw)])
    got = binding.normalize_declared_wells(df).collect()[0]
    assert got.well_existing_canon == expected


BINDING = [
    ("/a/Well_logs_pr_WELL/15_9-F-12/15_9-F-4.pdf", "Well_logs_pr_WELL", "15/9-F-5", "15/9-F-12", "segment"),
    ("/a/Misc/15_9-f-1/15_9-F-4/x", "Misc", "", "15/9-F-4", "segment"),
    ("/a/Well_logs/01.MUD/15_9--F-12/x.las", "Well_logs", "", "15/9-F-12", "layout"),
    ("/a/Misc/15_9_F_11_B_2013_05_29.xml", "Misc", "", "15/9-F-11B", "text"),
    ("/a/Misc/15_9_F_12_Drilling.doc", "Misc", "", "15/9-F-12D", "text"),
    ("/a/Well_logs_pr_WELL/15_9-F-11 T2/x", "Well_logs_pr_WELL", "", "15/9-F-11T", "text"),
    ("/a/Misc/15_9-F-12 Facies 15_9-F-4.xls", "Misc", "", "", "none"),
    ("/a/Misc/15_9-f-12 Facies 15_9-F-4.xls", "Misc", "", "", "none"),
    ("/a/Misc/notes.txt", "Misc", "15_9-F-5", "15/9-F-5", "declared"),
    ("/a/Misc/15/9-F-27/x.txt", "Misc", "", "15/9-F-27", "text"),
    ("\\a\\Well_logs_pr_WELL\\ 15_9-F-27 A \\x.las", "Well_logs_pr_WELL", "", "15/9-F-27A", "segment"),
    ("/a/Misc/15_9-F-27F/x", "Misc", "", "", "none"),
    ("/a/Misc/15_9-F-27f/x", "Misc", "", "15/9-F-27F", "segment"),
]


@pytest.mark.parametrize("path,top,declared,expected,method", BINDING)
def test_binding_order_of_evidence(spark, path, top, declared, expected, method):
    df = catalog_rows(spark, [(path, "x", "file", "", top, "", declared)])
    got = binding.bind_wells(df).collect()[0]
    assert got.well_final == expected
    assert binding.binding_methods(df).collect()[0].method == method


def test_bound_row_lists_all_evidence(spark):
    rows = [("/a/Misc/15_9-F-4/x", "x", "file", "pdf", "Misc", "t", " 15_9-F-5 "),
            ("/a/Misc/x", "x", "dir", "", "Misc", "", "F-12")]
    got = binding.bind_wells(catalog_rows(spark, rows)).select(*BOUND_COLUMNS).collect()
    evidence = {r.path: (r.well_existing, r.well_existing_canon, r.well_inferred, r.well_final) for r in got}
    assert evidence == {"/a/Misc/15_9-F-4/x": ("15_9-F-5", "15/9-F-5", "15/9-F-4", "15/9-F-4"),
                        "/a/Misc/x": ("F-12", "", "", "")}


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_binding_keeps_every_row_and_yields_well_ids(spark, odd_dir, small_dir, which):
    raw = raw_catalog(spark, odd_dir if which == "odd" else small_dir)
    given, got = as_dicts(raw), as_dicts(binding.bind_wells(raw))
    kept = ["path", "name", "type", "ext_norm", "top_folder", "tags"]
    assert multiset(got, kept) == multiset(given, kept)
    for r in got:
        assert r["well_final"] == (r["well_inferred"] or r["well_existing_canon"])
        for found in (r["well_inferred"], r["well_existing_canon"]):
            assert found == "" or re.fullmatch(r"15/9-F-\d{1,2}[A-Z]?", found)
    assert any(r["well_inferred"] for r in got) and any(not r["well_final"] for r in got)


def test_read_catalog_keeps_values_and_fills_nulls(spark):
    df = spark.createDataFrame([(" p ", None, "FILE", None, "NA", "null", None)],
                               "path string, name string, type string, ext_norm string, "
                               "top_folder string, tags string, well string")
    row = clean_catalog(df).collect()[0]
    assert tuple(row) == (" p ", "", "FILE", "", "NA", "null", "")


def test_read_catalog_rejects_missing_column(spark):
    df = spark.createDataFrame([("p",)], "path string")
    with pytest.raises(MissingColumnError):
        clean_catalog(df)


def test_exclusion_is_exact(spark):
    df = catalog_rows(spark, [("/a", "", "", "", "PI System Manager Sleipner", "", ""),
                              ("/b", "", "", "", " PI System Manager Sleipner", "", ""),
                              ("/c", "", "", "", "pi system manager sleipner", "", "")])
    assert sorted(r.path for r in binding.exclude_folders(df).collect()) == ["/b", "/c"]


def test_summary_and_rates(spark):
    rows = [(f"/a/Misc/15_9-F-{i % 3 + 1}/x", "x", "file", "", "Misc", "", "") for i in range(6)]
    rows += [("/a/Other/none", "x", "file", "", "Other", "", "")] * 2
    bound = binding.bind_wells(catalog_rows(spark, rows))
    s = binding.binding_summary(bound).collect()[0]
    assert (s.rows, s.bound, s.unbound, s.bind_pct) == (8, 6, 2, 75.0)
    rates = {r.top_folder: r.bind_pct for r in binding.bind_rate_by_folder(bound).collect()}
    assert rates == {"Misc": 100.0, "Other": 0.0}
    top = binding.top_wells(bound, k=2).collect()
    assert [(r.rank, r.well, r.n) for r in top] == [(1, "", 2), (2, "15/9-F-1", 2)]


def test_summary_of_empty_catalog_has_null_rate(spark):
    s = binding.binding_summary(binding.bind_wells(catalog_rows(spark, []))).collect()[0]
    assert (s.rows, s.bind_pct) == (0, None)


def test_binding_stays_in_the_jvm(spark, tiny_dir):
    assert no_python_eval(catalog_jobs.bound_catalog(spark, tiny_dir))
