"""Truth jobs: load hand-labelled documents and score generated events against them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import evaluation, quality
from ..operators.reports import generated_events
from ..session import run_folder, written
from ..sources.documents import decode_event_documents
from . import tables
from .report_jobs import report_events


def decoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_event_documents(tables.section_docs(spark, data_dir))


def truth_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.load_truth_events(decoded_documents(spark, data_dir))


def load_truth_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the hand-made events, and beside them the documents that cannot be read, with the reason."""
    out = run_folder(spark, "truth-events")
    decoded = written(decoded_documents(spark, data_dir), "decoded-documents")
    decoded.where("error is not null").select("path", "error").write.parquet(f"{out}/unreadable")
    evaluation.load_truth_events(decoded).write.parquet(f"{out}/events")
    return spark.read.parquet(f"{out}/events")


def latest_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.latest_truth(truth_events(spark, data_dir))


def scoring_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Generated events and latest truth, each decoded once and written, since
    the scores read both sides more than once."""
    return (written(generated_events(report_events(spark, data_dir)), "generated-events"),
            written(latest_truth(spark, data_dir), "latest-truth"))


def compare_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.compare_events(*scoring_inputs(spark, data_dir)).select(*evaluation.COMPARE_COLUMNS)


def unmatched_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.unmatched_events(*scoring_inputs(spark, data_dir))


def compare_verifications(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = evaluation.compare_events(*scoring_inputs(spark, data_dir))
    return evaluation.compare_verifications(pairs).select(
        "path", "verif_equal", "verif_match", "verif_total")


def score_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.score_events(*scoring_inputs(spark, data_dir))


def score_events_by_well(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.score_events_by_well(*scoring_inputs(spark, data_dir))


def verification_recall_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.verification_recall_by_label(*scoring_inputs(spark, data_dir))


def truth_coverage_by_wellbore(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.truth_coverage_by_wellbore(*scoring_inputs(spark, data_dir))


def section_depth_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.section_depth_summary(decoded_documents(spark, data_dir))


def operation_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.operation_confusion(*scoring_inputs(spark, data_dir))


def _checked(check):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return check(decoded_documents(spark, data_dir)).select(
            "path", "event_pos", "rule", "severity")
    run.__doc__ = check.__doc__
    return run


check_documents = _checked(quality.check_documents)
check_events = _checked(quality.check_events)
check_sources = _checked(quality.check_sources)
check_chronology = _checked(quality.check_chronology)
check_depth_progression = _checked(quality.check_depth_progression)
check_milestones = _checked(quality.check_milestones)


def acceptance(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = tables.section_docs(spark, data_dir)
    decoded = written(decode_event_documents(docs), "decoded-documents")
    return quality.acceptance(docs, quality.all_violations(decoded))


def validate_event_documents_job(spark: SparkSession, docs: DataFrame, out_dir: str,
                                 mode: str = "errorifexists") -> DataFrame:
    """Run every check; write ``violations``, ``accepted`` and ``rejected`` tables.

    The violations are written once and both the acceptance table and the split
    of documents are computed from the written table.
    """
    # Each check reads the documents; they are decoded once and written.
    decode_event_documents(docs).write.mode(mode).parquet(f"{out_dir}/decoded")
    decoded = spark.read.parquet(f"{out_dir}/decoded")
    quality.all_violations(decoded).write.mode(mode).parquet(f"{out_dir}/violations")
    violations = spark.read.parquet(f"{out_dir}/violations")
    verdict = quality.acceptance(docs, violations)
    verdict.write.mode(mode).parquet(f"{out_dir}/acceptance")
    verdict = spark.read.parquet(f"{out_dir}/acceptance")
    with_verdict = docs.join(verdict, "path")
    with_verdict.where("accepted").drop("errors", "warnings", "accepted") \
        .write.mode(mode).parquet(f"{out_dir}/accepted")
    with_verdict.where("not accepted").drop("accepted") \
        .write.mode(mode).parquet(f"{out_dir}/rejected")
    return verdict


def validate_event_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_event_documents_job(spark, tables.section_docs(spark, data_dir),
                                        run_folder(spark, "validation"))
