"""The rules of binding and classification as Spark compiles them."""

from __future__ import annotations

import contextlib
import io
import random
import re

import pytest

from welldex.functions.wellid import canonical_or_empty, mentioned_wells, segment_well
from welldex.operators import binding, dossiers
from welldex.sources.catalog import CATALOG_COLUMNS

#: The JVM interprets larger methods and never compiles them.
LARGEST_COMPILED = 8000


def _method_sizes(df) -> list[int]:
    shown = io.StringIO()
    with contextlib.redirect_stdout(shown):
        df.explain(mode="codegen")
    return [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", shown.getvalue())]


@pytest.fixture
def without_adaptive_plans(spark):
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # an adaptive plan is compiled only when it runs
    yield
    spark.conf.set("spark.sql.adaptive.enabled", before)


def test_rules_stay_small_enough_to_be_compiled(spark, tmp_path, without_adaptive_plans):
    row = ("/a/15_9-F-1/x.las", "x.las", "file", "las", "Well_logs", "", "15/9-F-1")
    spark.createDataFrame([row], list(CATALOG_COLUMNS)).write.parquet(f"{tmp_path}/catalog")
    bound = binding.bind_catalog(spark.read.parquet(f"{tmp_path}/catalog"))
    listed = spark.createDataFrame([("15/9-F-1",)], "well_id string")
    for job in (dossiers.classify_artifacts(bound), dossiers.build_dossier_items(bound, listed), dossiers.dedupe_losers(bound, listed)):
        sizes = _method_sizes(job)
        assert sizes and max(sizes) < LARGEST_COMPILED


def _canonical(raw: str) -> str:
    """The spelling rules one after the other."""
    s = raw.strip().replace("\\", "/")
    s = re.sub(r"\A15[ _]9", "15/9", s)
    s = re.sub(r"[ _-]?F[ _-]?", "F-", s).replace("15/9F-", "15/9-F-")
    s = re.sub(r"-{2,}", "-", s)
    s = re.sub(r"(15/9-F-\d{1,2})[ _]([A-Za-z])\Z", r"\1\2", s)
    return s.upper() if re.fullmatch(r"15/9-F-\d{1,2}[A-Za-z]?", s) else ""


def test_one_pattern_finds_the_ids_that_the_spelling_rules_make_valid(spark):
    pick = random.Random(5)
    some = lambda *choices: pick.choice(choices)
    raws = {"".join((some("", "", " ", "\t"), "15", some("/", "_", " ", "\\", "-", ""), "9", *(some("", "-", "_", " ") for _ in range(3)),
                     some("F", "F", "F", "f", "FF", ""), *(some("", "-", "_", " ") for _ in range(2)), some("1", "12", "07", "٣", "123", ""),
                     some("", "", " ", "_", "-"), some("", "A", "b", "F", "f", "é", "AB"), some("", "", " ", "\n"))) for _ in range(20000)}
    found = spark.createDataFrame([(r,) for r in sorted(raws)], "raw string").select("raw", canonical_or_empty("raw").alias("id")).collect()
    assert {r.raw: r.id for r in found} == {r: _canonical(r) for r in raws}
    assert len({r.id for r in found}) > 10


def test_removed_copies_bind_the_catalog_once(spark, tmp_path, without_adaptive_plans):
    rows = [(f"/a/15_9-F-1/{d}/x.las", "x.las", "file", "las", "Well_logs", "", "") for d in ("b", "cc")]
    spark.createDataFrame(rows, list(CATALOG_COLUMNS)).write.parquet(f"{tmp_path}/catalog")
    bound = binding.bind_catalog(spark.read.parquet(f"{tmp_path}/catalog"))
    removed = dossiers.dedupe_losers(bound, spark.createDataFrame([("15/9-F-1",)], "well_id string"))
    shown = io.StringIO()
    with contextlib.redirect_stdout(shown):
        removed.explain()
    assert shown.getvalue().count("FileScan") == 1
    assert [(r.path, r.kept_path) for r in removed.collect()] == [(rows[0][0], rows[1][0])]


def test_mentioned_wells_are_searched_for_once(spark):
    # Made-up texts.
    texts = {"15_9-F-5 x15_9-F-4 15 9 F 11 b.pdf": ["15/9-F-5", "15/9-F-11B"], "15_9-F-123 15_9-F-4-old": [], "15/9-F-07  c": ["15/9-F-07C"]}
    found = spark.createDataFrame([(t,) for t in texts], "text string").select("text", mentioned_wells("text").alias("wells"))
    shown = io.StringIO()
    with contextlib.redirect_stdout(shown):
        found.explain()
    assert shown.getvalue().count("regexp_extract_all(") == 1
    assert {r.text: r.wells for r in found.collect()} == texts


def test_segments_are_found_at_either_end_and_between_white_space(spark):
    # Made-up paths.
    paths = {"15_9-F-4/x": "15/9-F-4", "/a/15_9-F-4": "15/9-F-4", "\\a\\\u2003\t15 9-F-4 b \\x": "15/9-F-4B", "/a/x15_9-F-4/": "", "/a/15_9-F-4x1/15_9-F-5/": "15/9-F-5"}
    found = spark.createDataFrame([(p,) for p in paths], "path string").select("path", segment_well("path").alias("well")).collect()
    assert {r.path: r.well for r in found} == paths
