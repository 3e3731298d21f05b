"""Cluster vectors around centroids, in whole numbers and therefore the same on every run.

Each round builds a vantage-point tree over the centroids and sends it to all tasks.
A vector visits the tree's nodes in the order of the least distance that they can hold
and stops when that exceeds the best distance found; nodes at exactly the best distance
are still visited, as they may hold a centroid with a smaller number.  Distances are exact
integers.  Tasks add up their own vectors, so a round shuffles one row per task and cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import written
from ..shipping import ship_by_value

#: Components are counted in steps of 1/256.
STEPS = 256
#: Components beyond this stand at it, so that every squared distance fits 64 bits.
FARTHEST = float(1 << 19)
#: Centroids in a leaf of the tree.
LEAF = 3


class Node(NamedTuple):
    """A vantage point with two children, or a leaf.

    ``members`` are the numbers of the centroids compared here.  ``children`` are
    (node, least distance, greatest distance), measured from the vantage point.
    """

    members: list[int]
    children: list[tuple[int, float, float]]


def build_tree(centroids: np.ndarray) -> list[Node]:
    """The vantage-point tree over ``centroids``; the first node is its root."""
    nodes: list[Node] = []

    def add(members: np.ndarray) -> int:
        at = len(nodes)
        if len(members) <= LEAF:
            nodes.append(Node(members.tolist(), []))
            return at
        vantage, rest = members[0], members[1:]
        nodes.append(Node([int(vantage)], []))
        far = np.sqrt(squared(centroids[rest], centroids[vantage]))
        inner = far <= np.median(far)
        for side in (inner, ~inner):
            if side.any():
                nodes[at].children.append((add(rest[side]), far[side].min(), far[side].max()))
        return at

    add(np.arange(len(centroids)))
    return nodes


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    gap = a - b
    return np.einsum("...i,...i->...", gap, gap)


def nearest(vectors: np.ndarray, centroids: np.ndarray, tree: list[Node]) -> tuple[np.ndarray, np.ndarray]:
    """The number of each vector's nearest centroid, the smallest on a tie, and its squared distance."""
    rows = len(vectors)
    best, found = np.full(rows, np.iinfo(np.int64).max), np.full(rows, len(centroids))
    least = np.full((rows, len(tree)), np.inf)  # distance that an open node can hold
    least[:, 0] = 0
    active = np.arange(rows)
    while len(active):
        node = least[active].argmin(axis=1)
        bound = least[active, node]
        # The roots are rounded, so a node is left out only if it is clearly too far.
        within = bound <= np.sqrt(best[active]) * (1 + 1e-9) + 1e-3
        active, node, bound = active[within], node[within], bound[within]
        least[active, node] = np.inf
        for k in np.unique(node):
            here = node == k
            at, vantage = active[here], None
            for member in tree[k].members:
                far = squared(vectors[at], centroids[member])
                closer = (far < best[at]) | ((far == best[at]) & (member < found[at]))
                best[at[closer]], found[at[closer]] = far[closer], member
                vantage = np.sqrt(far)
            for child, low, high in tree[k].children:
                least[at, child] = np.maximum(bound[here], np.maximum(low - vantage, vantage - high))
    return found, best


def _vectors(batch: pa.RecordBatch, size: int) -> np.ndarray:
    return batch["steps"].flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, size)


def _sums(centroids: np.ndarray):
    """Per task and cluster, the count of vectors and the sum of each component."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, k, size = build_tree(centroids), *centroids.shape
        count, total = np.zeros(k, np.int64), np.zeros((k, size), np.int64)
        for batch in batches:
            vectors = _vectors(batch, size)
            cluster, _ = nearest(vectors, centroids, tree)
            count += np.bincount(cluster, minlength=k)
            np.add.at(total, cluster, vectors)
        some = np.flatnonzero(count)
        yield pa.RecordBatch.from_pydict({"cluster": some.astype(np.int32), "n": count[some],
                                          "total": pa.array(total[some].tolist(), pa.list_(pa.int64()))})
    return run


def _assigned(centroids: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = build_tree(centroids)
        for batch in batches:
            cluster, distance = nearest(_vectors(batch, centroids.shape[1]), centroids, tree)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(cluster.astype(np.int32)), pa.array(distance)],
                                             ["id", "cluster", "distance"])
    return run


def in_steps(rows: DataFrame, id_col: str, vector: str, size: int) -> DataFrame:
    """``id`` and ``steps``, the vector in whole steps, of the rows with ``size`` finite components."""
    finite = lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))
    held = lambda x: F.greatest(F.lit(-FARTHEST), F.least(F.lit(FARTHEST), x.cast("double")))
    good = rows.where((F.size(vector) == size) & F.forall(vector, finite))
    return good.select(F.col(id_col).alias("id"), F.transform(vector, lambda x: F.floor(held(x) * STEPS).cast("int")).alias("steps"))


def cluster_vectors(rows: DataFrame, id_col: str = "vec_id", vector: str = "embedding", size: int = 64,
                    clusters: int = 40, rounds: int = 5, seed: int = 2) -> DataFrame:
    """Assign every vector to one of ``clusters`` centroids.

    Returns ``id_col``, ``cluster``, ``distance`` (squared, in steps of 1/256), ``cluster_inertia``
    and ``inertia`` (distances summed over the cluster and over all) and ``centroid``, one row per
    vector.  Vectors of another size, and those with a null or non-finite component, are left out.
    The first centroids are vectors drawn by a seeded hash of their ids; rows without an id are
    drawn last.  Equal rows are all counted.  With fewer vectors than ``clusters``, each starts one.
    An empty table gives an empty result.
    """
    spark = rows.sparkSession
    kept = written(in_steps(rows, id_col, vector, size), "vectors")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = kept.orderBy(drawn.asc_nulls_last(), "steps").limit(clusters).select("steps").collect()
    centroids = np.array([r.steps for r in first], np.int64).reshape(-1, size)
    for _ in range(rounds if len(first) else 0):
        parts = kept.mapInArrow(_sums(centroids), "cluster int, n long, total array<long>")
        exact = lambda c: F.sum(c.cast("decimal(38,0)"))
        for r in parts.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*(
                exact(F.col("total")[i]) for i in range(size))).alias("total")).collect():
            centroids[r.cluster] = [int(t) // r.n for t in r.total]
    kind = dict(kept.dtypes)["id"]
    assigned = written(kept.mapInArrow(_assigned(centroids), f"id {kind}, cluster int, distance long"), "assigned")
    spread = {r.cluster: int(r.sum) for r in assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("sum")).collect()}
    most = (1 << 63) - 1
    about = spark.createDataFrame([(k, min(s, most), min(sum(spread.values()), most), centroids[k].tolist()) for k, s in spread.items()],
                                  "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return assigned.join(F.broadcast(about), "cluster").select(
        F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid")


ship_by_value(__name__)
