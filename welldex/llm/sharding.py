"""Shards that follow a Hilbert curve through several metadata dimensions.

Rows close in all dimensions get close positions on the curve.  Cutting the
sorted rows into runs gives files that each cover a small box of the metadata
space, so a filter on any of the dimensions skips most files.
"""

from __future__ import annotations

import os
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from .order import running_total


def hilbert_position(cell: tuple[int, ...], bits: int) -> int:
    """The position of a cell, given by whole numbers below ``2**bits``, on the Hilbert curve.

    From the highest bit down, an axis with the bit set mirrors the lower bits of
    the first axis, and one without it swaps them with the first.  The Gray code
    of the turned axes, read bit by bit across the axes, is the position.
    """
    x = list(cell)
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in range(len(x)):
            if x[axis] >> bit & 1:
                x[0] ^= low
            else:
                swap = (x[0] ^ x[axis]) & low
                x[0] ^= swap
                x[axis] ^= swap
    position = parity = 0
    for bit in range(bits - 1, -1, -1):
        for value in x:
            parity ^= value >> bit & 1
            position = position << 1 | parity
    return position


def _sort_number(docs: DataFrame, name: str, low: str | None, high: str | None) -> Column:
    """A number that sorts as the column does; for strings, from the bytes after the common start."""
    if not isinstance(docs.schema[name].dataType, StringType):
        return F.col(name).cast("double")
    shared = len(os.path.commonprefix([(low or "").encode(), (high or "").encode()]))
    rest = F.rpad(F.substring(F.hex(F.col(name)), 2 * shared + 1, 12), 12, "0")
    return F.conv(rest, 16, 10).cast("double")


def curve_index(docs: DataFrame, dimensions: list[str], bits: int = 4) -> Column:
    """The Hilbert position of each row of ``docs`` in the space of ``dimensions``.

    Each dimension, a number or string column, is cut into ``2**bits`` steps that hold
    about as many rows each; nulls are in the first.  The cut points come from
    one aggregation over all rows.
    """
    edges = docs.agg(*(f(d).cast("string").alias(f"{f.__name__}_{d}") for d in dimensions
                       for f in (F.min, F.max))).first()
    numbers = {d: _sort_number(docs, d, edges[f"min_{d}"], edges[f"max_{d}"]) for d in dimensions}
    at = [k / 2**bits for k in range(1, 2**bits)]
    cuts = docs.agg(*(F.percentile_approx(v, at).alias(d) for d, v in numbers.items())).first()
    cell = F.lit(0)
    for d in dimensions:
        step = sum(((numbers[d] > F.lit(c)).cast("int") for c in sorted(set(cuts[d] or []))), F.lit(0))
        cell = cell * 2**bits + F.coalesce(step, F.lit(0))
    curve = ",".join(str(hilbert_position(c, bits)) for c in product(range(2**bits), repeat=len(dimensions)))
    return F.get(F.split(F.lit(curve), ",").cast("array<int>"), cell)


def hilbert_shards(docs: DataFrame, dimensions: list[str], ties: list[str], shards: int) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (from 0, without gaps in each shard) to ``docs``.

    Rows stand in the order of the curve, then of ``ties``, and are cut into
    ``shards`` runs whose lengths differ by one row at most.  With fewer rows than
    shards some shards stay empty.
    """
    placed = running_total(docs.withColumns({"_curve": curve_index(docs, dimensions), "_one": F.lit(1).cast("long")}),
                           ["_curve", *ties], "_one", "_rank")
    shard = F.expr(f"_rank * {shards} div _rank_all")
    first = F.expr(f"(_shard * _rank_all + {shards - 1}) div {shards}")
    return (placed.withColumn("_shard", shard)
            .withColumns({"shard": F.col("_shard").cast("int"), "slot": F.col("_rank") - first})
            .drop("_curve", "_one", "_rank", "_rank_all", "_shard"))


def write_shards(placed: DataFrame, path: str) -> None:
    """Write each shard as its own folder of Parquet under ``path``, sorted by slot."""
    n = int(placed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (placed.repartitionByRange(n, "shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
