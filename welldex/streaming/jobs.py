"""Streaming jobs over folders that receive new files.

* Binding is stateless: every row is bound on its own and appended to a Parquet
  table by the file sink, which commits each batch exactly once.
* The whitelist keeps a running count per well in the state store; each batch
  republishes the wells that reached the threshold.
* Report extraction handles every file on its own and appends event rows,
  error rows included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions import rules
from ..operators import binding, reports, whitelist
from ..sources.catalog import CATALOG_COLUMNS, clean_catalog
from ..sources.reports import eligible_reports, parse_report_nodes

RAW_CATALOG_SCHEMA = ", ".join(f"{c} string" for c in CATALOG_COLUMNS)
REPORT_FILE_SCHEMA = "path string, modified timestamp_ntz, length bigint, content binary"


def _start(df: DataFrame, checkpoint: str, trigger_once: bool, **options):
    w = df.writeStream.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if trigger_once else w.trigger(processingTime="30 seconds")
    return w, options


def catalog_stream(spark: SparkSession, folder: str, glob: str = "*.parquet",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """New catalog files (Parquet) arriving in ``folder`` as a stream of raw rows."""
    r = spark.readStream.schema(RAW_CATALOG_SCHEMA).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return clean_catalog(r.parquet(folder))


def report_file_stream(spark: SparkSession, folder: str, glob: str = "*.parquet",
                       max_files_per_trigger: int | None = None, binary_files: bool = False) -> DataFrame:
    """Report files as a stream: Parquet tables of ``path, modified, length, content``
    landing in ``folder``, or, with ``binary_files``, the raw files themselves."""
    if binary_files:
        r = (spark.readStream.format("binaryFile").option("recursiveFileLookup", True)
             .option("pathGlobFilter", glob))
        if max_files_per_trigger:
            r = r.option("maxFilesPerTrigger", max_files_per_trigger)
        return r.load(folder).select("path", F.col("modificationTime").alias("modified"),
                                     "length", "content")
    r = spark.readStream.schema(REPORT_FILE_SCHEMA).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(folder)


def start_bind_catalog_stream(rows: DataFrame, out_path: str, checkpoint: str,
                              available_now: bool = True,
                              excluded=rules.EXCLUDED_FOLDERS) -> StreamingQuery:
    """Append the bound form of every arriving row to the Parquet table ``out_path``."""
    bound = binding.bind_catalog(rows, excluded)
    w, _ = _start(bound, checkpoint, available_now)
    return w.format("parquet").outputMode("append").start(out_path)


def start_whitelist_stream(rows: DataFrame, out_path: str, checkpoint: str,
                           min_rows: int = rules.MIN_TRUSTED_ROWS,
                           available_now: bool = True) -> StreamingQuery:
    """Keep trusted-row counts per well across batches and publish the wells at or
    above ``min_rows`` to ``out_path`` after every batch.

    The counts live in the state store (one entry per well); a replayed batch
    rewrites the same table, so a restart never double counts.
    """
    # The unbound group stays in the state (one entry) and is dropped on publishing.
    counts = whitelist.trusted_counts(binding.bind_catalog(rows), keep_unbound=True)

    def publish(batch: DataFrame, batch_id: int) -> None:
        (batch.where((F.col("well_id") != "") & (F.col("trusted_rows") >= min_rows))
         .write.mode("overwrite").parquet(out_path))

    w, _ = _start(counts, checkpoint, available_now)
    return w.outputMode("complete").foreachBatch(publish).start()


def start_report_events_stream(files: DataFrame, out_path: str, checkpoint: str,
                               available_now: bool = True) -> StreamingQuery:
    """Append one event row per arriving eligible report file (errors included)."""
    events = reports.extract_report_events(parse_report_nodes(eligible_reports(files)))
    w, _ = _start(events, checkpoint, available_now)
    return w.format("parquet").outputMode("append").start(out_path)
