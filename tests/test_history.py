"""Hole sections, casing points, activities and merged history on small invented reports."""

import datetime as dt
import glob
import random
from itertools import groupby

import pytest
import yaml
from welldex.operators import evaluation
from welldex.operators.ranking import number_runs
from welldex.operators.reports import report_fields
from welldex.plans import truth_jobs
from welldex.sources.reports import parse_report_nodes

EVENT = ("path string, file string, wellbore string, operator string, rig string, spud_date string, hole_size_in double, md double, "
         "date string, operation string, depth_start_md double, depth_end_md double, summary string, issue string, "
         "verification array<string>, error string, modified timestamp")


def event(path, wellbore, date, size=12.25, operation="drill", depth=None, modified=1, error=None, issue="none", labels=None, summary="s"):
    return (path, path.rsplit("/", 1)[-1], wellbore, "op", "rig", "2010-01-01", size, None, date, operation, None, depth, summary, issue,
            labels, error, dt.datetime(2015, 1, modified))


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_runs_of_equal_values_are_numbered(spark, partitions):
    rng = random.Random(partitions)
    rows = [(g, i, rng.choice([1.0, 1.0, 2.0, None])) for g in ("a", "b", None) for i in range(60)]
    want = {}
    for g, of_group in groupby(rows, key=lambda r: r[0]):
        for run, (_, of_run) in enumerate(groupby(of_group, key=lambda r: r[2]), 1):
            want |= {(g, i): run for _, i, _ in of_run}
    rng.shuffle(rows)
    got = number_runs(spark.createDataFrame(rows, "g string, i int, v double"), ["g"], ["i"], "v", "run", partitions)
    assert {(r.g, r.i): r.run for r in got.collect()} == want


TRUTH = ("path string, pos int, well string, date string, operation string, depth_start_md double, depth_end_md double, "
         "summary string, issue string, verification array<string>")


def test_documents_are_scored_by_themselves(spark):
    events = spark.createDataFrame([
        event("/1", "15/9-F-1 A", "2014-01-01", depth=10.0, labels=["a"]), event("/2", "15/9-F-1A", "2014-01-01", depth=None),
        event("/3", "15/9-F-1A", "2014-01-02")], EVENT)
    truth = spark.createDataFrame([
        ("/t1", 0, "15_9_F_1 a", "2014-01-01", "ream", None, 1.0, "", None, None), ("/t1", 1, "15_9_F_1 a", "2014-01-01", "drill", None, 10.0, "", None, ["a", "b"]),
        ("/t1", 2, "15_9_F_1 a", None, "drill", None, 10.0, "", None, None), ("/t1", 3, "15_9_F_1 a", "2014-01-08", "drill", None, 10.0, "", None, None),
        ("/t2", 0, "15/9-F-1A", "2014-01-01", "ream", None, None, "", None, None), ("/t3", 0, "?", "2014-01-01", "ream", None, None, "", None, None)], TRUTH)
    got = {r.path: tuple(r)[1:] for r in evaluation.score_documents(events, truth).collect()}
    assert got == {"/t1": ("15/9-F-1A", 2, 2, 2, 1, 1, 4, 1.0, 0.5, 0.25), "/t2": ("15/9-F-1A", 1, 2, 0, 1, 0, 0, 0.0, 0.5, None),
                   "/t3": (None, 1, 0, 0, 0, 0, 0, None, None, None)}


def test_truth_about_one_well_is_matched_by_date_alone(spark):
    events = spark.createDataFrame([event("/1", "W 1", "2014-01-01"), event("/2", "other", "2014-01-01"), event("/3", "W 1", "2014-01-02")], EVENT)
    truth = spark.createDataFrame([("/t", 0, "w1", "2014-01-01", "ream", None, 1.0, "", None, None),
                                   ("/t", 1, "w-1", "2014-01-01", "drill", None, None, "", None, None)], TRUTH)
    by_date = evaluation.compare_events(events, evaluation.latest_truth(truth, ("date",)), ("date",)).collect()
    assert sorted((r.path, r.op_equal, r.depth_equal) for r in by_date) == [("/1", True, True), ("/2", True, True)]
    assert evaluation.compare_events(events, evaluation.latest_truth(truth)).count() == 0


def test_unreadable_truth_documents_are_kept_aside(spark, odd_dir):
    found = truth_jobs.load_truth_events(spark, odd_dir)
    aside = spark.read.parquet(found.inputFiles()[0].rsplit("/events/", 1)[0] + "/unreadable")
    assert aside.columns == ["path", "error"]
