"""Streaming jobs run over a data folder until all present input is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import run_folder
from ..streaming import jobs
from .tables import table_path


def _source(data_dir: str, name: str) -> str:
    """A table as a stream source, be it one file or a folder of part files.

    Spark takes a plain path for a folder; braces make it a pattern, which may match either.
    """
    return table_path(data_dir, f"{{{name}}}")


def bind_catalog_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bind the catalog as a stream of arriving rows; returns the appended table."""
    run = run_folder(spark, "bind-stream")
    rows = jobs.catalog_stream(spark, _source(data_dir, "catalog"))
    jobs.start_bind_catalog_stream(rows, f"{run}/bound", f"{run}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{run}/bound")


def whitelist_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    run = run_folder(spark, "whitelist-stream")
    rows = jobs.catalog_stream(spark, _source(data_dir, "catalog"))
    jobs.start_whitelist_stream(rows, f"{run}/whitelist", f"{run}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{run}/whitelist")


def extract_report_events_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    run = run_folder(spark, "report-stream")
    files = jobs.report_file_stream(spark, _source(data_dir, "report_files"))
    jobs.start_report_events_stream(files, f"{run}/events", f"{run}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{run}/events")
