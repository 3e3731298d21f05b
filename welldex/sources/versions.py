"""Published versions of a table, which later jobs find and read.

Every version has a folder of its own.  A marker row names it and is written when the
folder is complete, so readers never see half a version, and earlier versions stay readable.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

MARKER = "version long, folder string, source string"


def source_mark(spark: SparkSession, path: str) -> str:
    """A text that changes whenever a file of the table at ``path`` does: its files, sizes and times."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    row = files.agg(F.count(F.lit(1)), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()
    return f"{path} {row[0]} {row[1]}"


def versions(spark: SparkSession, root: str) -> DataFrame:
    """The markers under ``root``; none if nothing was published there."""
    try:
        return spark.read.schema(MARKER).json(f"{root}/versions")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], MARKER)


def latest(spark: SparkSession, root: str, source: str | None = None) -> Row | None:
    """The newest version's marker, of those made from ``source`` if one is given."""
    found = versions(spark, root)
    if source is not None:
        found = found.where(F.col("source") == source)
    return found.orderBy(F.desc("version"), F.desc("folder")).first()


def publish(df: DataFrame, root: str, source: str = "") -> Row:
    """Write ``df`` as the next version under ``root`` and return its marker."""
    spark = df.sparkSession
    newest = latest(spark, root)
    version = newest.version + 1 if newest else 1
    folder = f"{root}/tables/{version:06d}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(folder)
    marker = spark.createDataFrame([(version, folder, source)], MARKER)
    marker.write.mode("append").json(f"{root}/versions")
    return marker.first()
