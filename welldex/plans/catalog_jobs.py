"""Catalog jobs: binding, coverage reports and the whitelist."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import rules
from ..functions.text import WHITESPACE_SQL
from ..operators import binding, dossiers, whitelist
from ..session import checkpoint_root, run_folder, settled
from ..sources import versions
from ..sources.catalog import BOUND_COLUMNS, read_written_bound_catalog, whitelist_ids
from ..sources.catalog import read_catalog as read_raw_catalog
from ..sources.sinks import write_whitelist
from . import tables

# Oracle SQL (DuckDB, tables as views named after them) for the catalog readers.
READ_CATALOG_SQL = """
SELECT coalesce(path, '') AS path, coalesce(name, '') AS name, coalesce(type, '') AS type,
       coalesce(ext_norm, '') AS ext_norm, coalesce(top_folder, '') AS top_folder,
       coalesce(tags, '') AS tags, coalesce(well, '') AS well
FROM catalog
"""

READ_WHITELIST_SQL = f"""
SELECT DISTINCT trim(coalesce(well_id, ''), {WHITESPACE_SQL}) AS well_id
FROM well_list
WHERE trim(coalesce(well_id, ''), {WHITESPACE_SQL}) <> ''
"""

EXCLUDE_FOLDERS_SQL = f"""
SELECT * FROM ({READ_CATALOG_SQL}) AS c
WHERE top_folder NOT IN ({", ".join(f"'{f}'" for f in rules.EXCLUDED_FOLDERS)})
"""


def published_root(spark: SparkSession) -> str:
    """Where this cluster's bound catalogs are published."""
    return f"{checkpoint_root(spark)}/welldex-published/bound-catalog"


def publish_bound_catalog(spark: SparkSession, catalog: DataFrame, root: str, source: str = "") -> DataFrame:
    """Bind the raw ``catalog``, publish it as the next version under ``root`` and return it as read back.

    Rows are dealt out by path before they are bound, so many tasks share the rules' work, and the files of
    a folder lie together.  With each task's rows sorted by well, later jobs on some wells skip the rest by its statistics.
    """
    files = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bound = binding.bind_catalog(catalog.repartitionByRange(files, "path")).select(*BOUND_COLUMNS)
    return read_written_bound_catalog(spark, versions.publish(bound.sortWithinPartitions("well_final", "path"), root, source).folder)


def bound_catalog(spark: SparkSession, data_dir: str, folders: tuple[str, ...] | None = None) -> DataFrame:
    """The catalog with the excluded folder dropped and every row bound, or only the rows of some top ``folders``.

    Reads the published version made from the catalog's present files, if there is one.
    Otherwise rows are bound as they are read, and nothing is written.
    """
    source = versions.source_mark(spark, tables.table_path(data_dir, "catalog"))
    version = versions.latest(spark, published_root(spark), source)
    wanted = F.col("top_folder").isin(list(folders)) if folders else F.lit(True)
    if version is not None:
        return read_written_bound_catalog(spark, version.folder).where(wanted)
    bound = binding.bind_catalog(tables.catalog(spark, data_dir).where(wanted))
    return bound.withColumn("well_final", settled(F.col("well_final")))


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw catalog's seven columns, nulls as ``""``."""
    return tables.catalog(spark, data_dir)


def read_whitelist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct stripped ids of the curated well list."""
    return whitelist_ids(tables.well_list(spark, data_dir))


def exclude_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    return binding.exclude_folders(tables.catalog(spark, data_dir))


def normalize_declared_wells(spark: SparkSession, data_dir: str) -> DataFrame:
    return binding.normalize_declared_wells(tables.catalog(spark, data_dir))


def infer_from_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return binding.infer_from_segments(tables.catalog(spark, data_dir))


def infer_from_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    return binding.infer_from_layout(tables.catalog(spark, data_dir))


def infer_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return binding.infer_from_text(tables.catalog(spark, data_dir))


def bind_wells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binding over every row, no folder excluded."""
    return binding.bind_wells(tables.catalog(spark, data_dir))


def bind_catalog_job(spark: SparkSession, catalog_path: str, root: str, out_dir: str) -> DataFrame:
    """Read a raw catalog, drop the excluded folder, bind every row and publish the result under ``root``.

    Writes the overall bind rate to ``<out_dir>/summary`` and the rates by folder to
    ``<out_dir>/by_folder``.  Returns the bound catalog.
    """
    source = versions.source_mark(spark, catalog_path)
    bound = publish_bound_catalog(spark, read_raw_catalog(spark, catalog_path), root, source)
    binding.binding_summary(bound).write.parquet(f"{out_dir}/summary")
    binding.bind_rate_by_folder(bound).write.parquet(f"{out_dir}/by_folder")
    return bound


def bind_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the bound catalog for the jobs that follow, with its bind rates, and return it."""
    return bind_catalog_job(spark, tables.table_path(data_dir, "catalog"), published_root(spark), run_folder(spark, "bind-rates"))


def binding_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return binding.binding_summary(bound_catalog(spark, data_dir))


def bind_rate_by_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    return binding.bind_rate_by_folder(bound_catalog(spark, data_dir))


def top_wells(spark: SparkSession, data_dir: str) -> DataFrame:
    return binding.top_wells(bound_catalog(spark, data_dir), k=30)


def binding_method_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return binding.binding_method_counts(binding.exclude_folders(tables.catalog(spark, data_dir)))


def trusted_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    return whitelist.trusted_evidence(bound_catalog(spark, data_dir, rules.TRUSTED_FOLDERS))


def build_whitelist_job(spark: SparkSession, bound: DataFrame, out_path: str,
                        min_rows: int = rules.MIN_TRUSTED_ROWS, mode: str = "errorifexists") -> DataFrame:
    """Write the whitelist CSV (header, ordered) and return it as read back."""
    write_whitelist(whitelist.build_whitelist(bound, min_rows), out_path, mode)
    return spark.read.schema("well_id string, trusted_rows bigint").option("header", True).csv(out_path)


def build_whitelist(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_whitelist_job(spark, bound_catalog(spark, data_dir, rules.TRUSTED_FOLDERS), run_folder(spark, "whitelist"))


def dropped_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return whitelist.dropped_candidates(bound_catalog(spark, data_dir, rules.TRUSTED_FOLDERS), k=50)


def keep_whitelisted(spark: SparkSession, data_dir: str) -> DataFrame:
    return whitelist.keep_whitelisted(bound_catalog(spark, data_dir), tables.well_list(spark, data_dir))


def well_list_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return whitelist.well_list_audit(bound_catalog(spark, data_dir), tables.well_list(spark, data_dir))


def approx_distinct_artifacts_per_well(spark: SparkSession, data_dir: str) -> DataFrame:
    return dossiers.approx_distinct_names(bound_catalog(spark, data_dir))


def catalog_folder_depth_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return binding.catalog_folder_depth_profile(binding.exclude_folders(tables.catalog(spark, data_dir)))
