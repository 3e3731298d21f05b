"""Locations of the input tables inside a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources.catalog import read_catalog, read_well_list


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_catalog(spark, table_path(data_dir, "catalog"))


def well_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_well_list(spark, table_path(data_dir, "well_list"))


def report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "report_files"))


def section_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "section_docs"))
