"""Bind catalog rows to wells.

A row's well comes from its path first (a folder segment that is wholly a well
token, then the fixed place in the two log trees, then the first token anywhere)
and from the crawler-declared value second.  Every rule is a column expression,
so binding is one shuffle-free projection over the catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import rules
from ..functions.text import strip
from ..functions.wellid import canonical_or_empty, layout_well, segment_well, text_well
from ..sources.catalog import BOUND_COLUMNS


def exclude_folders(catalog: DataFrame, folders=rules.EXCLUDED_FOLDERS) -> DataFrame:
    """Drop rows whose ``top_folder`` equals a listed folder exactly."""
    return catalog.where(~F.col("top_folder").isin(list(folders)))


def normalize_declared_wells(catalog: DataFrame) -> DataFrame:
    """Add ``well_existing`` (stripped declared well) and ``well_existing_canon``."""
    return (catalog
            .withColumn("well_existing", strip("well"))
            .withColumn("well_existing_canon", canonical_or_empty(F.col("well_existing"))))


def infer_from_segments(catalog: DataFrame) -> DataFrame:
    return catalog.withColumn("segment_well", segment_well("path"))


def infer_from_layout(catalog: DataFrame) -> DataFrame:
    return catalog.withColumn("layout_well", layout_well("path", "top_folder"))


def infer_from_text(catalog: DataFrame) -> DataFrame:
    return catalog.withColumn("text_well", text_well("path"))


def _nonempty(name: str):
    """The column's value, or null when it is ``""``."""
    return F.nullif(F.col(name), F.lit(""))


def with_binding_evidence(catalog: DataFrame) -> DataFrame:
    """Add every piece of evidence: declared, segment, layout and text wells."""
    return (catalog.transform(normalize_declared_wells)
            .transform(infer_from_segments)
            .transform(infer_from_layout)
            .transform(infer_from_text))


def bind_wells(catalog: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The bound catalog: six catalog columns plus the four well columns.

    ``well_inferred`` is the first non-empty of segment, layout and text wells;
    ``well_final`` is that, else the canonical declared well, else ``""``.
    No folder is excluded here.  The ``keep`` columns come along.
    """
    # Each rule has a projection of its own and runs only on rows that the rules before it left
    # open.  Spark does not merge projections when that would evaluate a costly rule more than once.
    ev = catalog.transform(normalize_declared_wells).transform(infer_from_segments)
    ev = ev.withColumn("layout_well", F.when(F.col("segment_well") == "", layout_well("path", "top_folder")))
    ev = ev.withColumn("text_well", F.when((F.col("segment_well") == "") & (F.col("layout_well") == ""), text_well("path")))
    path_evidence = [_nonempty("segment_well"), _nonempty("layout_well"), _nonempty("text_well")]
    inferred = F.coalesce(*path_evidence, F.lit(""))
    final = F.coalesce(*path_evidence, _nonempty("well_existing_canon"), F.lit(""))
    return ev.select(*BOUND_COLUMNS[:6], "well_existing", "well_existing_canon",
                     inferred.alias("well_inferred"), final.alias("well_final"), *keep)


def bind_catalog(catalog: DataFrame, excluded=rules.EXCLUDED_FOLDERS, keep: tuple[str, ...] = ()) -> DataFrame:
    """Exclude the historian folder, then bind every remaining row."""
    return catalog.transform(lambda df: exclude_folders(df, excluded)).transform(lambda df: bind_wells(df, keep))


def binding_methods(catalog: DataFrame) -> DataFrame:
    """Add ``method``: the rule that decided the row's well, or ``none``."""
    ev = with_binding_evidence(catalog)
    method = (F.when(F.col("segment_well") != "", "segment")
              .when(F.col("layout_well") != "", "layout")
              .when(F.col("text_well") != "", "text")
              .when(F.col("well_existing_canon") != "", "declared")
              .otherwise("none"))
    return ev.withColumn("method", method)


def binding_method_counts(catalog: DataFrame) -> DataFrame:
    """Rows per (top_folder, method); partial aggregation before the shuffle."""
    return (binding_methods(catalog).groupBy("top_folder", "method")
            .agg(F.count(F.lit(1)).alias("n")))


def _pct(part, whole):
    return F.bround(F.try_divide(part * F.lit(100.0), whole), 2)


def binding_summary(bound: DataFrame) -> DataFrame:
    """One row: rows, bound, unbound and the bind rate in percent (half-even, 2 places)."""
    agg = bound.agg(F.count(F.lit(1)).alias("rows"),
                    F.count_if(F.col("well_final") != "").alias("bound"))
    return agg.select(
        "rows", "bound", (F.col("rows") - F.col("bound")).alias("unbound"),
        F.when(F.col("rows") > 0, _pct(F.col("bound"), F.col("rows"))).alias("bind_pct"),
    )


def bind_rate_by_folder(bound: DataFrame) -> DataFrame:
    """Per stored ``top_folder``: rows, bound rows and the bound share in percent."""
    agg = bound.groupBy("top_folder").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("well_final") != "").alias("bound"))
    return agg.select("top_folder", "rows", "bound",
                      _pct(F.col("bound"), F.col("rows")).alias("bind_pct"))


def top_wells(bound: DataFrame, k: int = 30) -> DataFrame:
    """The ``k`` wells (``""`` included) with most rows, ties by well ascending.

    The count is a partial aggregation; ordering plus ``limit`` becomes a
    take-ordered over the small aggregate, and the rank window runs on ``k`` rows.
    """
    counts = bound.groupBy(F.col("well_final").alias("well")).agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.desc("n"), F.asc("well")).limit(k)
    w = Window.orderBy(F.desc("n"), F.asc("well"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "well", "n")




def catalog_folder_depth_profile(catalog: DataFrame) -> DataFrame:
    """Per stored top folder: rows, the smallest, mean and largest path depth (folder
    separators after backslashes become slashes, a trailing one not counted) and
    the mean and longest name, to spot crawl anomalies such as runaway nesting."""
    p = F.regexp_replace(F.translate(F.col("path"), "\\", "/"), "/$", "")
    depth = (F.length(p) - F.length(F.replace(p, F.lit("/"), F.lit("")))).alias("depth")
    name_len = F.length("name").alias("name_len")
    return catalog.select("top_folder", depth, name_len).groupBy("top_folder").agg(
        F.count(F.lit(1)).alias("rows"), F.min("depth").alias("min_depth"),
        F.avg("depth").alias("avg_depth"), F.max("depth").alias("max_depth"),
        F.avg("name_len").alias("avg_name_len"), F.max("name_len").alias("max_name_len"))
