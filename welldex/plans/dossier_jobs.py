"""Dossier jobs: classify, de-duplicate, flag and publish per-well manifests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import strip
from ..operators import binding, dossiers
from ..session import run_folder
from ..sources.catalog import read_export_in_order
from ..sources.sinks import write_manifests
from ..functions import rules
from ..functions.text import WHITESPACE_SQL
from . import tables
from .catalog_jobs import bound_catalog, build_whitelist_job

# Oracle SQL (DuckDB) for score_paths: the normalized name and the summed
# folder preference of every catalog row.
_PATH_SCORE_SQL = " + ".join(
    f"(CASE WHEN contains(lower(replace(path, '\\', '/')), '{fragment}') THEN {score} ELSE 0 END)"
    for fragment, score in rules.PATH_PREFERENCE)
SCORE_PATHS_SQL = f"""
WITH c AS (
  SELECT coalesce(path, '') AS path, coalesce(name, '') AS name, coalesce(type, '') AS type,
         coalesce(ext_norm, '') AS ext_norm, coalesce(top_folder, '') AS top_folder,
         coalesce(tags, '') AS tags
  FROM catalog
)
SELECT path, name, type, ext_norm, top_folder, tags,
       CASE WHEN name <> '' THEN lower(trim(name, {WHITESPACE_SQL}))
            ELSE lower(regexp_extract(regexp_replace(path, '/$', ''), '[^/]*$')) END AS dedupe_key,
       CAST({_PATH_SCORE_SQL} AS INTEGER) AS path_score
FROM c
"""


def _bound_wells(spark, data_dir) -> DataFrame:
    """Bound rows with their stripped well as ``well`` (``""`` when unbound)."""
    return bound_catalog(spark, data_dir).withColumn("well", strip("well_final"))


def classify_artifacts(spark: SparkSession, data_dir: str) -> DataFrame:
    return dossiers.classify_artifacts(bound_catalog(spark, data_dir)).select(
        "path", "name", "type", "ext_norm", "top_folder", "tags", "well_final", "bucket")


def flag_foreign_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    return dossiers.flag_foreign_refs(bound_catalog(spark, data_dir)).select(
        "path", "name", "type", "ext_norm", "top_folder", "tags", "well_final", "foreign_ref_wells")


def score_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return dossiers.score_paths(tables.catalog(spark, data_dir)).select(
        "path", "name", "type", "ext_norm", "top_folder", "tags", "dedupe_key", "path_score")


def dedupe_artifacts(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = _bound_wells(spark, data_dir).transform(dossiers.classify_artifacts) \
        .transform(dossiers.score_paths)
    # Unbound rows are dropped after de-duplication, where they are few: a filter
    # on the well before it would be pushed into the scan and re-run the binding.
    return dossiers.dedupe_artifacts(scored).where(F.col("well") != "")


def dossier_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept artifacts of the listed wells (lazy)."""
    return dossiers.build_dossier_items(bound_catalog(spark, data_dir),
                                        tables.well_list(spark, data_dir))


def build_dossier_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return dossier_items(spark, data_dir)


def dossier_bucket_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return dossiers.dossier_bucket_counts(dossier_items(spark, data_dir))


def order_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return dossiers.order_manifest(dossier_items(spark, data_dir))


def dedupe_losers(spark: SparkSession, data_dir: str) -> DataFrame:
    return dossiers.dedupe_losers(bound_catalog(spark, data_dir), tables.well_list(spark, data_dir))


def foreign_ref_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return dossiers.foreign_ref_pairs(dossier_items(spark, data_dir), tables.well_list(spark, data_dir))


def extension_mix_by_well(spark: SparkSession, data_dir: str) -> DataFrame:
    return dossiers.extension_mix_by_well(dossier_items(spark, data_dir))


def bucket_mix_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return dossiers.bucket_mix_by_year(dossier_items(spark, data_dir))


def bucket_counts_by_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    return dossiers.bucket_counts_by_folder(dossier_items(spark, data_dir))


def render_manifest_markdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return dossiers.render_manifest_markdown(dossier_items(spark, data_dir))


def publish_manifests(spark: SparkSession, items: DataFrame, out_dir: str) -> DataFrame:
    """Write the items, every well's manifest files and the manifest table under ``out_dir``.

    ``<out_dir>/files`` says in which folder each well's files are.  Returns the manifest table.
    """
    items.write.parquet(f"{out_dir}/items")
    written = spark.read.parquet(f"{out_dir}/items")
    write_manifests(written, f"{out_dir}/wells")
    dossiers.build_manifests(written).write.parquet(f"{out_dir}/manifests")
    manifests = spark.read.parquet(f"{out_dir}/manifests")
    manifests.select("well", F.lit(f"{out_dir}/wells").alias("folder")).write.parquet(f"{out_dir}/files")
    return manifests


def build_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish_manifests(spark, dossier_items(spark, data_dir), run_folder(spark, "manifests"))


def dossiers_from_export(spark: SparkSession, export: str, out_dir: str) -> DataFrame:
    """The whole dossier workflow on a crawler's CSV export: bind, list the wells, keep the best files, publish.

    Writes the bound catalog, the whitelist derived from it, the kept items and every well's manifest files
    under ``out_dir``, and returns the items.  Of copies that are equally good, the earlier record is kept.
    """
    binding.bind_catalog(read_export_in_order(spark, export), keep=("record_no",)).write.parquet(f"{out_dir}/bound")
    bound = spark.read.parquet(f"{out_dir}/bound")
    listed = build_whitelist_job(spark, bound, f"{out_dir}/whitelist")
    dossiers.build_dossier_items(bound, listed, "record_no").write.parquet(f"{out_dir}/items")
    items = spark.read.parquet(f"{out_dir}/items")
    write_manifests(items, f"{out_dir}/wells")
    return items


def refresh_manifests_job(spark: SparkSession, earlier: str, items: DataFrame, out_dir: str) -> DataFrame:
    """Bring the manifests published in the folder ``earlier`` up to date with ``items``, in ``out_dir``.

    Only wells whose items changed are rebuilt and get new files.  Unchanged wells keep their rows and files,
    which the new ``files`` table goes on naming; removed wells are no longer in it.  Nothing of the earlier run is
    altered, so its readers are not disturbed.  Returns the refreshed manifest table.
    """
    items.write.parquet(f"{out_dir}/items")
    current = spark.read.parquet(f"{out_dir}/items")
    dossiers.refresh_plan(spark.read.parquet(f"{earlier}/items"), current).write.parquet(f"{out_dir}/plan")
    plan = spark.read.parquet(f"{out_dir}/plan")
    changed = current.join(plan.where(F.col("action").isin("changed", "added")), "well", "left_semi")
    write_manifests(changed, f"{out_dir}/wells")
    unchanged = plan.where(F.col("action") == "unchanged")
    rebuilt = dossiers.build_manifests(changed)
    kept = spark.read.parquet(f"{earlier}/manifests").join(unchanged, "well", "left_semi")
    kept.unionByName(rebuilt).write.parquet(f"{out_dir}/manifests")
    places = spark.read.parquet(f"{earlier}/files").join(unchanged, "well", "left_semi")
    places.unionByName(changed.select("well", F.lit(f"{out_dir}/wells").alias("folder")).distinct()).write.parquet(f"{out_dir}/files")
    return spark.read.parquet(f"{out_dir}/manifests")
