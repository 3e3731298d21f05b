"""Clusters of vectors against a plain run of the same rounds."""

import hashlib
import math
import random

import numpy as np

from welldex.llm.centroids import cluster_vectors

SCHEMA = "vec_id long, embedding array<float>, cluster string, id int"


def plain(rows, size, clusters, rounds, seed):
    """Compare every vector with every centroid, one by one."""
    fine = [(i, [math.floor(256 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    drawn = sorted(fine, key=lambda r: (hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in drawn[:clusters]]
    assign = lambda: [min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids)) for _, v in fine]
    for _ in range(rounds):
        chosen = assign()
        for k in range(len(centroids)):
            own = [v for (_, v), (_, c) in zip(fine, chosen) if c == k]
            if own:
                centroids[k] = [sum(col) // len(own) for col in zip(*own)]
    chosen = assign()
    return sorted((i, k, d, sum(e for e, c in chosen if c == k), sum(e for e, _ in chosen), centroids[k])
                  for (i, _), (d, k) in zip(fine, chosen))


def found(spark, rows, **settings):
    df = spark.createDataFrame([(i, v, "x", 0) for i, v in rows], SCHEMA).repartition(3)
    return sorted(tuple(r) for r in cluster_vectors(df, **settings).collect())


def test_clusters_equal_a_plain_run(spark):
    rng = random.Random(4)
    # Few distinct values on a coarse grid, so that many distances tie.
    rows = [(i, [rng.randint(-2, 2) / 8 for _ in range(4)]) for i in range(300)]
    rows += [(i, [rng.gauss(0, 0.3) for _ in range(4)]) for i in range(300, 500)]
    rows += [(7, rows[7][1]), (7, rows[8][1])]  # an id may come twice
    rows += [(900, None), (901, [0.1] * 3), (902, [None, 0.1, 0.1, 0.1]), (903, [float("nan")] * 4), (904, [float("inf")] * 4), (905, [])]
    single = [(i, v and [x if x is None else float(np.float32(x)) for x in v]) for i, v in rows]
    settings = dict(size=4, clusters=17, rounds=3, seed=2)
    assert found(spark, rows, **settings) == plain(single, **settings)


def test_fewer_vectors_than_clusters_and_huge_components(spark):
    rows = [(1, [0.5, 0.5]), (2, [3e38, -3e38]), (3, [0.5, 0.5])]
    got = found(spark, rows, size=2, clusters=40)
    assert [r[0] for r in got] == [1, 2, 3] and all(r[2] == 0 for r in got)


def test_no_vectors(spark):
    assert found(spark, [], size=4) == [] and found(spark, [(1, None)], size=4) == []
