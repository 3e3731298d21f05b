"""Generated event documents: one YAML document per decoded report.

The document nests the report's fields with fixed constants (schema version,
well flags, water depth, a single source citing the report file).  Rendering to
YAML is a per-row codec that runs inside tasks, which also write the files.
"""

from __future__ import annotations

import posixpath
from urllib.parse import quote

import pyarrow as pa
import yaml
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import rules
from ..shipping import ship_by_value
from .batches import small_batches
from .files import write_files

# libyaml's emitter when PyYAML was built with it (same text, several times faster).
_DUMPER = getattr(yaml, "CSafeDumper", yaml.SafeDumper)

_DOC_INPUT = ("path", "file", "wellbore", "operator", "rig", "spud_date", "hole_size_in", "date",
              "operation", "depth_start_md", "depth_end_md", "summary", "issue", "verification")


def _event(row: dict, c: dict) -> dict:
    return {
        "date": row["date"], "operation": row["operation"],
        "depth_start_md": row["depth_start_md"], "depth_end_md": row["depth_end_md"],
        "start_time": None, "end_time": None, "summary": row["summary"],
        "avg_rop_mph": None, "inclination_deg": None, "azimuth_deg": None,
        "formation": c["formation"], "issue": row["issue"], "issue_note": None, "decision": None,
        "verification": list(row["verification"]) if row["verification"] is not None else None,
        "sources": [{"file": row["file"], "page": c["source_page"], "quote_snippet": None}],
    }


def _document(wellbore: str, hole_size_in: float, header: dict, events: list[dict], c: dict) -> dict:
    """An event document with its keys in schema order."""
    return {
        "schema_version": c["schema_version"],
        "well": {"name": wellbore, "operator": header["operator"], "rig": header["rig"],
                 "spud_date": header["spud_date"], "hpht": c["hpht"], "tight_well": c["tight_well"],
                 "water_depth_m": c["water_depth_m"], "rkb_msl_m": c["rkb_msl_m"]},
        "section": {"hole_size_in": hole_size_in, "name": c["section_name"], "planned_td_md": None},
        "fluid_program": {"mud_system": None, "mud_density_sg": None, "ecd_sg": None, "emw_sg": None},
        "context_notes": c["context_notes"],
        "events": [_event(e, c) for e in events],
    }


def event_document(row: dict, constants=rules.GENERATED_DOC_CONSTANTS) -> dict:
    """The event document of one error-free report."""
    return _document(row["wellbore"], row["hole_size_in"], row, [row], constants)


def section_document(row: dict, constants=rules.GENERATED_DOC_CONSTANTS) -> dict:
    """The event document of one hole section; operator, rig and spud date are those of its last day."""
    return _document(row["wellbore"], row["hole_size_in"], row["events"][-1], row["events"], constants)


def _render_sections(batches):
    for batch in (part for whole in batches for part in small_batches(whole, "events")):
        rows = batch.to_pylist()
        names = [f"{quote(r['wellbore'] or 'unknown', safe=' ')}/section_{r['section_no']:05d}.yaml" for r in rows]
        texts = [yaml.dump(section_document(r), Dumper=_DUMPER, sort_keys=False, allow_unicode=True) for r in rows]
        yield pa.RecordBatch.from_pydict({"file": pa.array(names, pa.string()), "text": pa.array(texts, pa.string())})


def write_section_documents(sections: DataFrame, out_dir: str, mode: str = "errorifexists") -> None:
    """Write each hole section as ``<out_dir>/<wellbore, percent-encoded>/section_<number>.yaml``."""
    columns = ("wellbore", "section_no", "hole_size_in", "events")
    write_files(sections.select(*columns).mapInArrow(_render_sections, "file string, text string"), out_dir, mode)


def document_name(file: str) -> str:
    """``<stem>.generated.yaml`` for a report file name."""
    return posixpath.splitext(file)[0] + ".generated.yaml"


def _render(batches):
    for batch in (part for whole in batches for part in small_batches(whole, "summary")):
        rows = batch.to_pylist()
        names = [document_name(r["file"]) for r in rows]
        texts = [yaml.dump(event_document(r), Dumper=_DUMPER, sort_keys=False, allow_unicode=True)
                 for r in rows]
        yield pa.RecordBatch.from_pydict({
            "path": pa.array([r["path"] for r in rows], pa.string()),
            "document": pa.array(names, pa.string()),
            "yaml": pa.array(texts, pa.string()),
        })


def render_event_documents(events: DataFrame) -> DataFrame:
    """``path, document, yaml`` for every error-free event: the file name to write and
    its YAML text (key order kept, nulls explicit)."""
    src = events.where(F.col("error").isNull()).select(*_DOC_INPUT)
    schema = T.StructType([T.StructField("path", T.StringType()),
                           T.StructField("document", T.StringType()),
                           T.StructField("yaml", T.StringType())])
    return src.mapInArrow(_render, schema)


def write_event_documents(rendered: DataFrame, out_dir: str, mode: str = "errorifexists") -> None:
    """Write each rendered document as ``<out_dir>/<folder of its report>/<stem>.generated.yaml``.

    Reports of one name in different folders keep their own documents.  ``mode='overwrite'``
    allows writing into a folder that holds files.
    """
    plain = F.regexp_replace(F.translate("path", "\\", "/"), "^[a-z0-9]+:/*|^/+", "")
    folder = F.regexp_replace(plain, "[^/]*$", "")
    write_files(rendered.select(F.concat(folder, "document").alias("file"), F.col("yaml").alias("text")), out_dir, mode)


ship_by_value(__name__)
