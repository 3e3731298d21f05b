import pytest

from welldex.operators import evaluation, quality, reports
from welldex.sources.documents import decode_event_documents
from welldex.sources.reports import parse_report_nodes

FOLDER = "/v/Well_technical_data/Daily Drilling Report - XML Version"

# The documents below are made up for the tests.
TRUTH_SIX_DAYS = """schema_version: "0.1"
well: {name: "15/9-F-11 B", operator: "Op", rig: "Rig", spud_date: "2013-05-01"}
section: {hole_size_in: 12.25, planned_td_md: 3197.0}
fluid_program: {mud_system: "oil", mud_density_sg: 1.3}
events:
  - {date: 2013-05-28, operation: drill, depth_start_md: 2627, depth_end_md: 2787, summary: s, verification: [td_survey], sources: [{file: "15_9_F_11_B_2013_05_29.pdf", page: 1}]}
  - {date: "2013-05-29", operation: orient, depth_start_md: null, depth_end_md: 2917, summary: s, verification: [well_static_flowcheck], sources: [{file: a, page: 1}]}
  - {date: "2013-05-30", operation: ream, depth_start_md: null, depth_end_md: 3103, summary: s, verification: [well_static_flowcheck], sources: [{file: a, page: 1}]}
  - {date: "2013-05-31", operation: drill, depth_start_md: null, depth_end_md: 3197, summary: s, verification: [gyro_confirmation, well_static_flowcheck, td_survey], sources: [{file: a, page: 1}]}
  - {date: "2013-06-01", operation: retrieve_wear_bushing, depth_start_md: null, depth_end_md: 827, summary: s, verification: [casing_float_verified], sources: [{file: a, page: 1}]}
  - {date: "2013-06-02", operation: run_casing, depth_start_md: null, depth_end_md: 3179, summary: s, verification: [none], sources: [{file: a, page: 1}]}
"""

SUMMARIES = {
    "2013_05_29": "Drilled from 2627 m MD to 2787 m MD",
    "2013_05_30": "Drilled and orientated from 2787 m to 2917 m. POOH to 368 m",
    "2013_05_31": "RIH to 2870 m reamed to 2917 m. Drilled and orientated to 3104 m",
    "2013_06_01": "Drilled to section TD at 3197 m, dropped gyro and POOH",
    "2013_06_02": "Retrieved wearbushing washed BOPs. RIH casing to 827 m",
    "2013_06_03": "RIH casing and casing hanger",
    "2013_06_10": "Circulated",
}


def _generated(spark):
    rows = []
    for day, summary in SUMMARIES.items():
        xml = f"<r><nameWellbore>NO 15/9-F-11 B</nameWellbore><md>3197</md><sum24Hr>{summary}</sum24Hr></r>"
        content = xml.encode()
        rows.append((f"{FOLDER}/15_9_F_11_B_{day}.xml", len(content), bytearray(content)))
    files = spark.createDataFrame(rows, "path string, length bigint, content binary")
    return reports.generated_events(reports.extract_report_events(parse_report_nodes(files)))


def _docs(spark, docs):
    return spark.createDataFrame(list(docs.items()), "path string, content string")


def test_six_day_scores(spark):
    gen = _generated(spark)
    truth = evaluation.latest_truth(evaluation.load_truth_events(
        decode_event_documents(_docs(spark, {"/gt/a.yaml": TRUTH_SIX_DAYS}))))
    s = evaluation.score_events(gen, truth).collect()[0]
    assert (s.generated, s.truth, s.compared, s.op_correct, s.depth_correct) == (7, 6, 6, 6, 4)
    assert (s.verif_match, s.verif_total) == (2, 8)
    assert s.verif_recall == pytest.approx(0.25)
    unmatched = evaluation.unmatched_events(gen, truth).collect()
    assert [r.date for r in unmatched] == ["2013-06-09"]
    by_label = {r.label: r for r in evaluation.verification_recall_by_label(gen, truth).collect()}
    assert by_label["td_survey"].truth_n == 2 and by_label["td_survey"].hit_n == 1
    assert by_label["none"].truth_n == 1 and by_label["none"].hit_n == 0
    confusion = {(r.gen_operation, r.truth_operation): r.n for r in evaluation.operation_confusion(gen, truth).collect()}
    assert sum(confusion.values()) == 6 and confusion[("drill", "drill")] == 2


def test_latest_truth_and_nulls(spark):
    later = TRUTH_SIX_DAYS.replace("operation: run_casing, depth_start_md: null, depth_end_md: 3179",
                                   "operation: other, depth_start_md: null, depth_end_md: null")
    docs = {"/gt/a.yaml": TRUTH_SIX_DAYS, "/gt/b.yaml": later}
    truth = evaluation.latest_truth(evaluation.load_truth_events(decode_event_documents(_docs(spark, docs))))
    row = truth.where("date = '2013-06-02'").collect()[0]
    assert (row.path, row.operation, row.depth_end_md) == ("/gt/b.yaml", "other", None)
    pairs = {r.date: r for r in evaluation.compare_events(_generated(spark), truth).collect()}
    assert pairs["2013-06-02"].depth_equal is False
    empty = evaluation.score_events(_generated(spark).where("false"), truth).collect()[0]
    assert (empty.compared, empty.op_accuracy, empty.verif_recall) == (0, None, None)


def test_unquoted_dates_and_layouts(spark):
    docs = {
        "/gt/old.yaml": "well: {name: x}\ndrilling_section: {a: 1}\n",
        "/gt/empty.yaml": TRUTH_SIX_DAYS.split("events:")[0] + "events: []\n",
        "/gt/bad.yaml": "events: [unclosed\n",
        "/gt/a.yaml": TRUTH_SIX_DAYS,
    }
    decoded = decode_event_documents(_docs(spark, docs))
    events = evaluation.load_truth_events(decoded).collect()
    assert {r.path for r in events} == {"/gt/a.yaml"}
    assert events[0].date == "2013-05-28" and events[0].well == "15/9-F-11 B"
    assert [r.path for r in decoded.where("error is not null").collect()] == ["/gt/bad.yaml"]


def _rules(df):
    return [(r.path, r.event_pos, r.rule, r.severity) for r in df.collect()]


DEFECTS = """schema_version: 0.2
well: {name: "15/9-F-11 A", operator: "Op", rig: null, spud_date: "2013-05-01"}
section: {hole_size_in: 12.25, planned_td_md: 3300}
fluid_program: {mud_system: null}
events:
  - {date: "2013-05-20", operation: cement, depth_start_md: 3280, depth_end_md: 0, summary: s, verification: [choke_drill], sources: [{file: "15_9_F_11_A_2013_05_21.pdf"}], start_time: "25:00", end_time: "10:00"}
  - {date: "2013-05-19", operation: drill, depth_end_md: -999.99, summary: s, sources: [], issue: lost}
  - {date: "2013-05-22", operation: drill, depth_start_md: 3000, depth_end_md: 3350, summary: s, sources: [{file: "x_2013_05_22.pdf", page: 1, quote_snippet: "%s"}], start_time: "12:00", end_time: "08:00"}
  - {date: "2013-05-23", operation: ream, depth_start_md: "deep", depth_end_md: 3340, summary: s, sources: [{file: f, page: 2}], start_time: "22:00", end_time: "00:00"}
""" % ("q" * 201)


def test_planted_defects(spark):
    docs = {"/gt/d.yaml": DEFECTS, "/gt/old.yaml": "well: {name: x}\ndrilling_section: {}\n",
            "/gt/e.yaml": TRUTH_SIX_DAYS.split("events:")[0] + "events: []\n",
            "/gt/bad.yaml": "a: [\n", "/gt/clean.yaml": TRUTH_SIX_DAYS}
    decoded = decode_event_documents(_docs(spark, docs))
    got = set(_rules(quality.all_violations(decoded)))
    d = "/gt/d.yaml"
    expected = {
        (d, None, "bad_version", "error"), (d, None, "missing_key:fluid_program.mud_density_sg", "error"),
        (d, None, "null_value:fluid_program.mud_system", "warning"), (d, None, "null_value:well.rig", "warning"),
        (d, 0, "bad_enum:verification", "error"), (d, 0, "source_missing:page", "error"),
        (d, 0, "bad_time", "error"), (d, 0, "depth_reversed", "warning"),
        (d, 1, "missing_key:depth_start_md", "error"), (d, 1, "sentinel_depth:depth_end_md", "error"),
        (d, 1, "no_source", "error"), (d, 1, "bad_enum:issue", "error"), (d, 1, "date_backwards", "error"),
        (d, 2, "long_snippet", "warning"), (d, 2, "date_source_mismatch", "error"), (d, 2, "time_order", "error"),
        (d, 3, "bad_type:depth_start_md", "error"), (d, 3, "depth_regress", "warning"),
        (d, None, "td_not_stated", "error"), (d, None, "no_milestone", "warning"),
        ("/gt/bad.yaml", None, "unreadable", "error"),
        ("/gt/e.yaml", None, "empty_events", "error"),
    }
    expected |= {("/gt/old.yaml", None, f"missing_key:{k}", "error")
                 for k in ("schema_version", "section", "fluid_program", "events")}
    expected |= {("/gt/old.yaml", None, f"missing_key:well.{k}", "error") for k in ("operator", "rig", "spud_date")}
    assert got == expected
    verdict = {r.path: r for r in quality.acceptance(_docs(spark, docs), quality.all_violations(decoded)).collect()}
    assert verdict["/gt/clean.yaml"].accepted and verdict["/gt/clean.yaml"].errors == 0
    assert not verdict["/gt/d.yaml"].accepted and verdict["/gt/d.yaml"].warnings == 6
    assert (verdict["/gt/bad.yaml"].errors, verdict["/gt/bad.yaml"].accepted) == (1, False)
