"""Numbering rows within groups without sending a whole group to one task.

A window partitioned by the group key puts every row of a group in one task,
which stalls when one group holds a large share of the data.  Here rows are
range-partitioned on (group, order) keys, so a large group spans many
partitions; each task numbers its rows locally, and a small table of
per-partition counts supplies each group's offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import reliable_checkpoint


def number_within_groups(df: DataFrame, group_cols, order_cols, out_col: str = "position",
                         num_partitions: int | None = None) -> DataFrame:
    """Add ``out_col``: 1-based position of each row within its group.

    ``order_cols`` (columns or column expressions ascending) must order the rows of a
    group totally, so that every run numbers them the same way.
    """
    group_cols = list(group_cols)
    keys = group_cols + list(order_cols)
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    tagged = (ranged.withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id()))
    # The ids depend on the partitioning, so fix it once before using it twice.
    tagged = reliable_checkpoint(tagged)
    stats = tagged.groupBy("_pid", *group_cols).agg(F.min("_mid").alias("_first"),
                                                    F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1)
    stats = stats.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    # A null group is a group too, so its keys are matched null-safely.
    cond = [tagged["_pid"] == stats["_pid"]] + [tagged[g].eqNullSafe(stats[g]) for g in group_cols]
    out = tagged.join(stats, cond).select(tagged["*"], stats["_first"], stats["_offset"])
    pos = (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("int")
    return out.withColumn(out_col, pos).drop("_pid", "_mid", "_first", "_offset")


def previous_within_groups(df: DataFrame, group_cols, order_cols, value_col: str,
                           out_col: str, num_partitions: int | None = None) -> DataFrame:
    """Add ``out_col``: ``value_col`` of the row before each row in its group.

    Rows are range-partitioned on (group, order) keys, so a large group spans
    many partitions.  The previous value is taken inside each partition's slice
    of a group; the first row of a slice takes the last value of the group's
    slice in the nearest earlier partition, from a table with one row per
    (partition, group).  ``order_cols`` must order a group's rows totally.
    """
    group_cols = list(group_cols)
    order_cols = list(order_cols)
    keys = group_cols + order_cols
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tagged = df.repartitionByRange(n, *keys).withColumn("_pid", F.spark_partition_id())
    # The partition ids are used twice below, so fix them once.
    tagged = reliable_checkpoint(tagged)
    in_slice = Window.partitionBy("_pid", *group_cols).orderBy(*order_cols)
    local = (tagged.withColumn("_prev", F.lag(value_col).over(in_slice))
             .withColumn("_is_first", F.row_number().over(in_slice) == 1))
    last = tagged.groupBy("_pid", *group_cols).agg(
        F.max_by(value_col, F.struct(*order_cols)).alias("_last"))
    before = Window.partitionBy(*group_cols).orderBy("_pid")
    carry = last.select("_pid", *group_cols, F.lag("_last").over(before).alias("_carry"))
    cond = [local["_pid"] == carry["_pid"]] + [local[g].eqNullSafe(carry[g]) for g in group_cols]
    joined = local.join(carry, cond, "left").select(local["*"], carry["_carry"])
    prev = F.when(F.col("_is_first"), F.col("_carry")).otherwise(F.col("_prev"))
    return joined.withColumn(out_col, prev).drop("_pid", "_prev", "_is_first", "_carry")


def number_runs(df: DataFrame, group_cols, order_cols, value_col: str, out_col: str,
                num_partitions: int | None = None) -> DataFrame:
    """Add ``out_col``: the number, from 1, of the run of equal ``value_col`` that a row is in.

    Runs are counted within each group, in the order of ``order_cols``, which must order a
    group's rows totally.  Each task counts the changes in its slice of a group.  A table with one row
    per (partition, group) says how many runs come before, and whether a run goes on across the border.
    """
    group_cols, order_cols = list(group_cols), list(order_cols)
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tagged = reliable_checkpoint(df.repartitionByRange(n, *group_cols, *order_cols)
                                 .withColumn("_pid", F.spark_partition_id()))
    in_slice = Window.partitionBy("_pid", *group_cols).orderBy(*order_cols)
    change = (F.row_number().over(in_slice) > 1) & ~F.col(value_col).eqNullSafe(F.lag(value_col).over(in_slice))
    local = (tagged.withColumn("_change", change.cast("int"))
             .withColumn("_changes", F.sum("_change").over(in_slice)))
    order = F.struct(*order_cols)
    ends = tagged.groupBy("_pid", *group_cols).agg(
        F.min_by(F.struct(value_col), order).alias("_first"), F.max_by(F.struct(value_col), order).alias("_last"))
    inner = local.groupBy("_pid", *group_cols).agg(F.max("_changes").alias("_inner"))
    same = lambda a, b: [a["_pid"] == b["_pid"]] + [a[g].eqNullSafe(b[g]) for g in group_cols]
    slices = ends.join(inner, same(ends, inner)).select(ends["*"], inner["_inner"])
    by_slice = Window.partitionBy(*group_cols).orderBy("_pid")
    border = F.lag("_last").over(by_slice).isNotNull() & ~F.col("_first").eqNullSafe(F.lag("_last").over(by_slice))
    before = (slices.withColumn("_border", border.cast("int") + F.coalesce(F.lag("_inner").over(by_slice), F.lit(0)))
              .withColumn("_before", F.sum("_border").over(by_slice)).select("_pid", *group_cols, "_before"))
    out = local.join(before, same(local, before)).select(local["*"], before["_before"])
    return (out.withColumn(out_col, (1 + F.col("_before") + F.col("_changes")).cast("int"))
            .drop("_pid", "_change", "_changes", "_before"))
