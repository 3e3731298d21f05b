"""Report jobs: decode report files, extract labelled events, profile them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import reports
from ..session import run_folder
from ..sources import event_docs
from ..sources.reports import eligible_reports
from ..sources.reports import parse_report_nodes as decode
from ..functions import rules
from . import tables

# Oracle SQL (DuckDB) for assign_event_dates: eligible report files, dated one
# day before the first _YYYY_MM_DD. in their base name.
ASSIGN_EVENT_DATES_SQL = f"""
WITH f AS (
  SELECT path, string_split(replace(path, '\\', '/'), '/') AS parts, length FROM report_files
), e AS (
  SELECT path, parts[-1] AS name FROM f
  WHERE parts[-2] = '{rules.DDR_XML_FOLDER}' AND ends_with(parts[-1], '.xml') AND length <> 0
), m AS (
  SELECT path,
         regexp_matches(name, '_[0-9]{{4}}_[0-9]{{2}}_[0-9]{{2}}[.]') AS found,
         regexp_extract(name, '_([0-9]{{4}})_([0-9]{{2}})_([0-9]{{2}})[.]', 1) || '-'
           || regexp_extract(name, '_([0-9]{{4}})_([0-9]{{2}})_([0-9]{{2}})[.]', 2) || '-'
           || regexp_extract(name, '_([0-9]{{4}})_([0-9]{{2}})_([0-9]{{2}})[.]', 3) AS text
  FROM e
), d AS (
  SELECT path, found, text, CAST(try_strptime(text, '%Y-%m-%d') AS DATE) AS day FROM m
)
SELECT path,
       CASE WHEN found AND day IS NOT NULL THEN strftime(day - INTERVAL 1 DAY, '%Y-%m-%d')
            ELSE 'unknown' END AS date,
       CASE WHEN found AND day IS NULL THEN 'impossible date in file name: ' || text END AS date_error
FROM d
"""


def decoded_reports(spark: SparkSession, data_dir: str, keep=()) -> DataFrame:
    """Eligible report files of the table, decoded into element lists."""
    files = tables.report_files(spark, data_dir)
    if "content_sha" in keep:
        files = files.withColumn("content_sha", F.sha2("content", 256))
    return decode(eligible_reports(files), keep=keep)


def _fields(spark, data_dir) -> DataFrame:
    d = decoded_reports(spark, data_dir).where(F.col("error").isNull())
    return reports.report_fields(d)


def parse_report_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return decoded_reports(spark, data_dir).select("path", "error", "nodes")


def report_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    files = tables.report_files(spark, data_dir)
    return reports.report_file_audit(files, decoded_reports(spark, data_dir))


def extract_report_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fields(spark, data_dir).select("path", "wellbore", "operator", "spud_date",
                                           "hole_size_in", "md", "summary")


def resolve_rigs(spark: SparkSession, data_dir: str) -> DataFrame:
    d = decoded_reports(spark, data_dir).where(F.col("error").isNull())
    return d.select("path", reports.rig_expr().alias("rig"))


def assign_event_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    files = eligible_reports(tables.report_files(spark, data_dir)).select("path")
    return reports.assign_event_dates(files).select("path", "date", "date_error")


def extract_depths(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.extract_depths(_fields(spark, data_dir)).select(
        "path", "depth_start_md", "depth_end_md")


def classify_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fields(spark, data_dir).select("path", reports.operation_expr().alias("operation"))


def tag_verifications(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fields(spark, data_dir).select("path", reports.verification_expr().alias("verification"))


def classify_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fields(spark, data_dir).select("path", reports.issue_expr().alias("issue"))


def report_events(spark: SparkSession, data_dir: str, keep=()) -> DataFrame:
    """All eligible reports as events (lazy); unreadable files are error rows."""
    return reports.extract_report_events(decoded_reports(spark, data_dir, keep), keep)


def extract_report_events_job(spark: SparkSession, events: DataFrame, out_dir: str,
                              mode: str = "errorifexists") -> DataFrame:
    """Write the events table and one YAML document per error-free report.

    Returns the events as written; the documents go to ``out_dir/documents``.
    """
    events.write.mode(mode).parquet(f"{out_dir}/events")
    written = spark.read.parquet(f"{out_dir}/events")
    rendered = event_docs.render_event_documents(written)
    event_docs.write_event_documents(rendered, f"{out_dir}/documents", mode)
    return written


def extract_report_events(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_folder(spark, "report-events")
    return extract_report_events_job(spark, report_events(spark, data_dir), out)


def write_event_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render and write every generated document; returns ``path, document, yaml``."""
    out = run_folder(spark, "event-documents")
    rendered = event_docs.render_event_documents(report_events(spark, data_dir))
    rendered.write.parquet(f"{out}/rendered")
    written = spark.read.parquet(f"{out}/rendered")
    event_docs.write_event_documents(written, f"{out}/documents")
    return written


def duplicate_report_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.duplicate_report_days(report_events(spark, data_dir, keep=("content_sha",)))


def operation_mix_by_wellbore(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.operation_mix_by_wellbore(report_events(spark, data_dir))


def issue_days_by_wellbore(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.issue_days_by_wellbore(report_events(spark, data_dir))


def daily_depth_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_depth_progress(report_events(spark, data_dir))


def report_day_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_day_gaps(report_events(spark, data_dir))


def rig_days_by_rig(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.rig_days_by_rig(report_events(spark, data_dir))


def report_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_latency(report_events(spark, data_dir, keep=("modified",)))


def rig_move_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.rig_move_timeline(report_events(spark, data_dir))


def report_field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_field_completeness(decoded_reports(spark, data_dir))
