"""Groups of linked rows: inside one task with numpy, and across a table with Spark."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import written
from ..shipping import ship_by_value


def components(links: DataFrame) -> DataFrame:
    """The connected groups of ``links`` (``a``, ``b``, whole numbers): ``node`` and ``component``.

    ``component`` is the smallest node reachable.  Every round hangs the neighbours
    of each node onto its smallest neighbour, the larger ones first and then the
    smaller ones, until the links form stars.  No node's neighbours are ever
    gathered: a round aggregates a minimum and joins it back.
    """
    link = lambda a, b: F.struct(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    edges = written(links.where("a != b").select(link(F.col("a"), F.col("b")).alias("e")).select("e.*").distinct(), "links")
    mark = None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == mark:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        mark = now
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("_b")).select(F.col("a").alias("_a"), F.least("a", "_b").alias("low"))
        larger = both.join(least, F.col("a") == F.col("_a")).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = larger.where("a != b").distinct()
        least = larger.groupBy(F.col("a").alias("_a")).agg(F.min("b").alias("low"))
        smaller = larger.join(least, F.col("a") == F.col("_a")).select(
            F.explode(F.array(link(F.col("a"), F.col("low")), link(F.col("b"), F.col("low")))).alias("e"))
        edges = written(smaller.select("e.*").where("a != b").distinct(), "links")


def in_block_pairs(rows: DataFrame, key: str, item: str, limit: int) -> DataFrame:
    """Deal the rows of each ``key`` into tasks that see every pair of rows but few rows each.

    A key with up to ``limit`` rows is one block.  A larger one is cut into parts,
    and each two parts meet in a block of their own.  Keys with one row are left
    out, as they hold no pair.  Adds ``block``, a number that is equal for the rows of a block.
    """
    sizes = (rows.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
             .withColumn("_parts", F.ceil(F.col("_n") / limit).cast("int")).drop("_n"))
    part = F.pmod(F.xxhash64(item), F.col("_parts")).cast("int")
    return (rows.join(sizes, F.col(key) == F.col("_key")).withColumn("_part", part)
            .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
            .withColumn("block", F.xxhash64("_key", F.least("_part", "_other"), F.greatest("_part", "_other")))
            .drop("_key", "_parts", "_part", "_other"))


def whole_blocks(batches: Iterator[pa.RecordBatch], key: str = "block") -> Iterator[pa.Table]:
    """Join the batches of a partition sorted by ``key`` so that no key is cut in two."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        keys = batch[key].to_numpy(zero_copy_only=False)
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut or (held and held[-1][key][-1].as_py() != keys[-1]):
            held.append(batch.slice(0, cut))
            yield pa.Table.from_batches(held)
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def pairs(keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of rows with equal sorted ``keys``: first the neighbours, then those two apart, and so on."""
    i, step = np.arange(len(keys)), 0
    while len(i):
        step += 1
        i = i[i + step < len(keys)]
        i = i[keys[i + step] == keys[i]]
        yield i, i + step


def unite(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Merge the groups of rows ``i`` and ``j``; ``root`` holds the first row of each row's group."""
    while True:
        apart = root[i] != root[j]
        if not apart.any():
            return
        i, j = i[apart], j[apart]
        low = np.minimum(root[i], root[j])
        np.minimum.at(root, root[i], low)
        np.minimum.at(root, root[j], low)
        while (root[root] != root).any():
            root[:] = root[root]


ship_by_value(__name__)
