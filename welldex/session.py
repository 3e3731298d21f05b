"""Session helpers: where jobs keep checkpoints and intermediate tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A cluster must name one.  Only a local session without the setting gets a
    fresh temporary folder, which is then registered as its checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        # The setting is fixed when the session starts; a local session without it
        # registers a fresh folder with its context instead, once.
        root = spark.sparkContext.getCheckpointDir()
        if not root:
            if not _is_local(spark):
                raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
            spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="welldex-checkpoints-"))
            root = spark.sparkContext.getCheckpointDir()
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/welldex-runs/{name}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh run folder and return the table read back.

    Used where a costly input (decoded documents, bound rows) feeds several
    branches of one job: it is computed once, and the branches scan the table.
    """
    spark = df.sparkSession
    out = run_folder(spark, name)
    df.write.parquet(out)
    return spark.read.parquet(out)


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the checkpoint folder and cut its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def settled(value: Column) -> Column:
    """``value``, worked out once per row.

    Spark moves a filter on a column below the projection that makes it, and there works
    the column out again.  It leaves columns that depend on a row's number where they are.
    """
    return F.when(F.monotonically_increasing_id() >= 0, value)
