"""Catalog and well-list readers.

A catalog is one row per file or folder seen by an archive crawl.  It may be
stored as Parquet or as CSV with a header; either way the seven text columns
are taken by name and a missing cell becomes ``""``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import blank_to_empty, strip
from ..operators.ranking import number_within_groups

CATALOG_COLUMNS = ("path", "name", "type", "ext_norm", "top_folder", "tags", "well")
BOUND_COLUMNS = (
    "path", "name", "type", "ext_norm", "top_folder", "tags",
    "well_existing", "well_existing_canon", "well_inferred", "well_final",
)


#: Cells of a CSV export that mean "no value", whole and in this spelling.
MISSING_MARKERS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>",
    "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)


class MissingColumnError(ValueError):
    """Raised when an input table lacks a column that a job needs."""


def require_columns(df: DataFrame, columns, what: str = "input") -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise MissingColumnError(f"{what} lacks required column(s): {', '.join(missing)}")


def _format(path: str, fmt: str | None) -> str:
    return fmt or ("csv" if path.lower().endswith(".csv") else "parquet")


def _read_table(spark: SparkSession, path: str, fmt: str | None) -> DataFrame:
    if _format(path, fmt) == "csv":
        # Doubled quotes escape a quote, and every cell stays text.
        return (spark.read.option("header", True).option("escape", '"')
                .option("multiLine", True).option("inferSchema", False).csv(path))
    return spark.read.format(_format(path, fmt)).load(path)


def clean_catalog(df: DataFrame, columns=CATALOG_COLUMNS) -> DataFrame:
    """Select the catalog columns by name, with nulls turned into ``""``."""
    require_columns(df, columns, "catalog")
    return df.select(*[blank_to_empty(F.col(c).cast("string")).alias(c) for c in columns])


def read_catalog(spark: SparkSession, path: str, fmt: str | None = None,
                 na_values: tuple[str, ...] = MISSING_MARKERS) -> DataFrame:
    """Read a raw catalog; fails when any of the seven columns is missing.

    In a CSV export, cells that are one of ``na_values`` are empty; all others keep every character.
    """
    table = _read_table(spark, path, fmt)
    catalog = clean_catalog(table)
    return _without_markers(catalog, na_values) if _format(path, fmt) == "csv" else catalog


def _without_markers(catalog: DataFrame, na_values: tuple[str, ...]) -> DataFrame:
    return catalog.select(*(F.when(F.col(c).isin(*na_values), "").otherwise(F.col(c)).alias(c) if c in CATALOG_COLUMNS else F.col(c)
                            for c in catalog.columns))


def read_export_in_order(spark: SparkSession, path: str, na_values: tuple[str, ...] = MISSING_MARKERS) -> DataFrame:
    """A CSV export's catalog with ``record_no``: each record's number, from 1, over all files by name.

    A quoted cell may hold line breaks, so a file is read by one task; a large export should come in many files.
    """
    table = _read_table(spark, path, "csv")
    require_columns(table, CATALOG_COLUMNS, "catalog")
    cells = [blank_to_empty(F.col(c)).alias(c) for c in CATALOG_COLUMNS]
    placed = table.select(*cells, F.col("_metadata.file_path").alias("_file"), F.monotonically_increasing_id().alias("_row"))
    return number_within_groups(_without_markers(placed, na_values), [], ["_file", "_row"], "record_no").drop("_file", "_row")


def read_bound_catalog(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Read a bound catalog written by the binding job."""
    return clean_catalog(_read_table(spark, path, fmt), BOUND_COLUMNS)


def read_written_bound_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read a bound catalog that this package wrote as Parquet.

    Its columns hold no nulls by construction, so they are read as stored: a
    filter on them (a folder list, a join with the well list) then reaches the
    Parquet reader and skips row groups by their statistics, which a filter
    over ``coalesce`` cannot.
    """
    return spark.read.parquet(path).select(*BOUND_COLUMNS)


def read_well_list(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Read a curated well list as it is stored (``well_id`` and any other columns)."""
    df = _read_table(spark, path, fmt)
    require_columns(df, ("well_id",), "well list")
    return df


def whitelist_ids(well_list: DataFrame) -> DataFrame:
    """Distinct ``well_id`` values stripped of white space, empty ones dropped.

    Case is kept and no canonical rewriting is applied.
    """
    ids = strip(blank_to_empty(F.col("well_id").cast("string"))).alias("well_id")
    return well_list.select(ids).where(F.col("well_id") != "").distinct()


def read_whitelist(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """The set of distinct, stripped well ids of a curated list or whitelist file."""
    return whitelist_ids(read_well_list(spark, path, fmt))
