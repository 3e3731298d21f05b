"""Ranks and running totals over a whole table without a single-task window.

Rows are range-partitioned on the order keys and written once, so that every
later stage sees the same partitions.  Each partition sums its own rows; a
table with one row per partition supplies what comes before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import written


def running_total(df: DataFrame, keys: list[str], value: str, out: str) -> DataFrame:
    """Add ``out``, the sum of ``value`` over all earlier rows, and ``<out>_all``, over all rows.

    ``keys`` order the table.  Rows equal in all keys may come in any order, but
    keep the one they were written in.  ``value`` must be a whole number.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = written(df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
                     .withColumn("_part", F.spark_partition_id())
                     .withColumn("_row", F.monotonically_increasing_id()), "ordered")
    parts = placed.groupBy("_part").agg(F.sum(value).alias("_sum"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("_part", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"),
                         F.sum("_sum").over(Window.partitionBy()).alias(f"{out}_all"))
    inside = Window.partitionBy("_part").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    return (placed.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .join(parts, "_part")
            .withColumn(out, F.col("_before") + F.col("_inside"))
            .drop("_part", "_row", "_inside", "_before"))
