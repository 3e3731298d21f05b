"""Python steps work on slices of a batch, so that their memory does not grow with the table."""

import pyarrow as pa

from welldex.sources import event_docs, reports
from welldex.sources.batches import BYTES, ROWS, small_batches

# The reports and sections below are made up for the tests.
REPORT = b"<r><nameWellbore>15/9-F-4</nameWellbore><a/><b><md>12</md></b></r>"


def test_a_slice_is_small_in_rows_and_bytes():
    batch = pa.RecordBatch.from_pydict({"content": [b"x" * (BYTES // 3)] * 10 + [b"y" * (3 * BYTES)] + [b""] * 2 * ROWS})
    parts = list(small_batches(batch, "content"))
    assert pa.Table.from_batches(parts).equals(pa.Table.from_batches([batch]))
    assert all(len(p) <= ROWS and (len(p) == 1 or p["content"].nbytes <= BYTES) for p in parts)


def test_reports_are_decoded_in_slices():
    contents = [REPORT, b"<broken", None, b"<r/>"] * 200
    batch = pa.RecordBatch.from_pydict({"path": [str(i) for i in range(800)], "content": contents})
    parts = list(reports._decode_batches([batch], []))
    assert max(map(len, parts)) <= ROWS
    rows = pa.Table.from_batches(parts).to_pylist()
    assert [r["path"] for r in rows] == batch["path"].to_pylist()
    tags = [None if r["nodes"] is None else [(n["pos"], n["parent_pos"], n["parent_tag"], n["tag"], n["text"]) for n in r["nodes"]] for r in rows]
    assert tags == [[(1, 0, "r", "namewellbore", "15/9-F-4"), (4, 3, "b", "md", "12")], None, None, []] * 200
    assert [r["error"] is None for r in rows] == [True, False, False, True] * 200


def test_sections_are_rendered_in_slices():
    event = dict.fromkeys((*event_docs._DOC_INPUT, "operator", "rig", "spud_date"), "x") | {"verification": None}
    sections = [{"wellbore": "15/9-F-4", "section_no": n, "hole_size_in": 8.5, "events": [event]} for n in range(2 * ROWS)]
    parts = list(event_docs._render_sections([pa.RecordBatch.from_pylist(sections)]))
    assert max(map(len, parts)) <= ROWS and sum(map(len, parts)) == 2 * ROWS


def test_event_documents_are_rendered_in_slices():
    events = [dict.fromkeys(event_docs._DOC_INPUT, "x") | {"verification": ["y"], "path": str(n)} for n in range(2 * ROWS)]
    parts = list(event_docs._render([pa.RecordBatch.from_pylist(events)]))
    assert max(map(len, parts)) <= ROWS
    assert [p for part in parts for p in part["path"].to_pylist()] == [e["path"] for e in events]
