"""Near-duplicate vectors: a forest of random-projection trees, then exact cosines.

Equal vectors of a label are one row with a count until the end.  Every tree splits the vectors by random directions at the median, over and over,
and copies those close to a split to both sides.  Similar vectors share a leaf
in almost every tree.  The upper splits are fitted on a bounded sample, as they
only deal rows to tasks; a task goes on splitting its own rows to leaves of
bounded size, in which all vectors are compared.  Rows that no direction parts, as
most of them lie close together, are compared with each other in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import written
from ..shipping import ship_by_value
from .groups import components, unite, whole_blocks

TREES = 5
#: Vectors that the upper splits are fitted on, at most.
SAMPLE = 20_000
#: Rows that one task should get from a tree, and rows of a leaf.
DEALT, LEAF = 4096, 512
#: Numbers in the vectors of one part of a larger leaf; each two parts meet in a task.
PART = 1 << 23
#: Share of a node's spread around the median that goes to both sides.
SPILL = 0.15


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def split(vectors: np.ndarray, rows: np.ndarray, rng: np.random.Generator):
    """A random direction, the median and the margin around it, and the rows of both sides."""
    direction = rng.standard_normal(vectors.shape[1])
    at = vectors[rows] @ direction
    middle, margin = np.median(at), SPILL * at.std()
    return direction, middle, margin, rows[at <= middle + margin], rows[at >= middle - margin]


def half_angle(least: float) -> float:
    """Vectors with this cosine to one direction have a cosine of ``least`` or more with each other."""
    return float(np.cos(np.arccos(least) / 2)) + 1e-9


def leaves(vectors: np.ndarray, rows: np.ndarray, size: int, least: float,
           rng: np.random.Generator) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """What one tree over ``rows`` compares: pairs of sets of up to ``size`` rows, or of one row and many.

    In a node that no direction parts, the vectors around its middle are all linked
    with each other, so one of them stands for all; the others are compared with every row.
    """
    cut = lambda rows: [rows[at:at + size] for at in range(0, len(rows), size)]
    todo = [rows]
    while todo:
        rows = todo.pop()
        if len(rows) <= size:
            yield rows, rows
            continue
        _, _, _, low, high = split(vectors, rows, rng)
        if max(len(low), len(high)) <= 0.9 * len(rows):
            todo += [low, high]
            continue
        middle = np.median(vectors[rows], axis=0)
        core = vectors[rows] @ middle >= half_angle(least) * max(np.linalg.norm(middle), 1e-300)
        yield rows[core][:1], rows[core]
        for some in cut(rows[~core]):
            for others in cut(rows):
                yield some, others


def fit_tree(sample: np.ndarray, total: int, seed: int) -> list[tuple]:
    """Upper splits for ``total`` rows, as nodes (direction, median, margin, low child, high child); a leaf is None."""
    rng = np.random.default_rng(seed)
    nodes: list = [None]
    todo = [(0, np.arange(len(sample)))]
    while todo:
        node, rows = todo.pop()
        if len(rows) < 32 or len(rows) * total / len(sample) <= DEALT:
            continue
        direction, middle, margin, low, high = split(sample, rows, rng)
        if max(len(low), len(high)) > 0.9 * len(rows):
            continue
        nodes[node] = (direction, middle, margin, len(nodes), len(nodes) + 1)
        todo += [(len(nodes), low), (len(nodes) + 1, high)]
        nodes += [None, None]
    return nodes


def by_length(vectors: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length among ``vectors``: the length, the places of its vectors, and these as unit vectors."""
    sizes = np.array([len(v) for v in vectors])
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        yield int(size), rows, unit(np.stack(vectors[rows]))


def _deal(trees: dict[int, list[list]]):
    """Send each row to its leaf in every tree for vectors of its length; a length without trees has one node in each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for size, places, vectors in by_length(whole["vector"].to_numpy(zero_copy_only=False)):
                batch = whole.take(pa.array(places))
                yield from _dealt(batch, vectors, trees.get(size, [[None]] * TREES))

    def _dealt(batch: pa.RecordBatch, vectors: np.ndarray, trees: list[list]) -> Iterator[pa.RecordBatch]:
        for number, nodes in enumerate(trees):
            todo = [(0, np.arange(len(vectors)))]
            while todo:
                node, rows = todo.pop()
                if nodes[node] is not None:
                    direction, middle, margin, low, high = nodes[node]
                    at = vectors[rows] @ direction
                    todo += [(low, rows[at <= middle + margin]), (high, rows[at >= middle - margin])]
                elif len(rows):
                    own = batch.take(pa.array(rows))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(rows), number << 32 | node)), *own.columns], ["leaf", *own.schema.names])
    return run


def _compare(least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_blocks(batches):
            ids, blocks = table["id"].to_numpy(), table["block"].to_numpy()
            column = table["vector"].combine_chunks().to_numpy(zero_copy_only=False)
            root = np.arange(len(ids))
            cuts = [0, *(np.flatnonzero(blocks[1:] != blocks[:-1]) + 1).tolist(), len(blocks)]
            for begin, end in zip(cuts, cuts[1:]):
                vectors = unit(np.stack(column[begin:end]))
                rng = np.random.default_rng(int(blocks[begin]) & 0xFFFFFFFF)
                for rows, others in leaves(vectors, np.arange(end - begin), LEAF, least, rng):
                    i, j = np.nonzero(vectors[rows] @ vectors[others].T >= least)
                    unite(root, begin + rows[i], begin + others[j])
            linked = root != np.arange(len(root))
            yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[root[linked]])], ["a", "b"])
    return run


def in_parts(dealt: DataFrame, limit: int) -> DataFrame:
    """Add ``block`` to ``dealt`` (``key``, ``id``, ``vector``): a key, or two parts of one with more than ``limit`` rows."""
    large = written(dealt.groupBy(F.col("key").alias("_key")).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > limit)
                    .select("_key", F.ceil(F.col("_n") / limit).cast("int").alias("_parts")), "large-leaves")
    part = F.pmod(F.xxhash64("id"), F.col("_parts")).cast("int")
    others = F.when(F.col("_parts").isNull(), F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.col("_parts") - 1))
    return (dealt.join(large, F.col("key") == F.col("_key"), "left").withColumn("_part", part).withColumn("_other", F.explode(others))
            .select(F.when(F.col("_parts").isNull(), F.col("key")).otherwise(
                F.xxhash64("key", F.least("_part", "_other"), F.greatest("_part", "_other"))).alias("block"), "id", "vector"))


def cosine(a: Column, b: Column) -> Column:
    """The cosine of two arrays of doubles of length one."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)


def count_links(members: DataFrame, least: float, longest: int) -> DataFrame:
    """Add ``n_links`` to ``members`` (``id``, ``component``, ``unit``, ``copies``): others of the component with a cosine of ``least``.

    A member stands for ``copies`` equal vectors, which are linked with each other.
    Vectors within half the greatest angle of the component's mean are all linked
    with each other, so they are only counted.  The others are compared one by one.
    A component's vectors have one length, ``longest`` at most.
    """
    mean = members.groupBy("component").agg(F.filter(
        F.array(*(F.avg(F.get("unit", F.lit(k))) for k in range(longest))), F.isnotnull).alias("_mean"))
    length = F.sqrt(F.greatest(cosine(F.col("_mean"), F.col("_mean")), F.lit(1e-300)))
    placed = written(members.join(mean, "component")
                     .withColumn("core", cosine(F.col("unit"), F.col("_mean")) >= half_angle(least) * length).drop("_mean"), "members")
    core = placed.where("core").groupBy("component").agg(F.sum("copies").alias("_core"))
    outer = placed.where("not core").select(F.col("component").alias("_c"), F.col("id").alias("_id"), F.col("unit").alias("_unit"),
                                           F.col("copies").alias("_copies"))
    pairs = (placed.join(outer, (F.col("component") == F.col("_c")) & (F.col("id") != F.col("_id"))
                         & (cosine(F.col("unit"), F.col("_unit")) >= least)).select("id", "copies", "_id", "_copies", "core"))
    # A link between a core and an outer vector counts for both; one between outer vectors is found from either side.
    extra = (pairs.select("id", "_copies").union(pairs.where("core").select("_id", "copies"))
             .groupBy(F.col("id").alias("_e")).agg(F.sum("_copies").alias("_extra")))
    inside = F.when(F.col("core"), F.col("_core")).otherwise(F.col("copies")) - 1
    return (placed.join(core, "component", "left").join(extra, F.col("id") == F.col("_e"), "left")
            .select("id", "component", (inside + F.coalesce("_extra", F.lit(0))).cast("long").alias("n_links")))


def near_vectors(rows: DataFrame, id_col: str = "vec_id", vector: str = "embedding", label: str = "label",
                 least: float = 0.93) -> DataFrame:
    """Link vectors of one label whose cosine is ``least`` or more.

    Returns one row per input row: ``id_col``, ``n_links``, ``component_id`` (the smallest
    id reachable) and ``kept`` (whether that is its own).  Vectors that are null, empty,
    zero or hold a null or a non-finite number, and rows without a label or an id link with
    nothing.  Vectors of different lengths are never linked.  Ids should be unique.
    """
    numbers = F.transform(F.col(vector), lambda x: x.cast("double"))
    spark = rows.sparkSession
    fine = lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))
    all_rows = rows.select(F.col(id_col).alias("id"), F.col(label).alias("label"), numbers.alias("vector"))
    good = all_rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.forall("vector", fine) & F.exists("vector", lambda x: x != 0))
    # Equal vectors count as one, known by their smallest id, so that no leaf or task fills up with copies.
    groups = written(good.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")), "vectors")
    total, longest = groups.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    if not total:
        return rows.select(id_col, F.lit(0).cast("long").alias("n_links"), F.col(id_col).alias("component_id"), F.lit(True).alias("kept"))
    sample = groups.orderBy(F.xxhash64("id")).select("vector").limit(SAMPLE).toPandas()["vector"].to_numpy()
    trees = {size: [fit_tree(vectors, total * len(vectors) // len(sample), seed) for seed in range(TREES)]
             for size, _, vectors in by_length(sample)}
    dealt = (groups.select("id", "label", "vector")
             .mapInArrow(_deal(trees), f"leaf long, id long, label {dict(good.dtypes)['label']}, vector array<double>")
             .select(F.xxhash64("leaf", "label", F.size("vector")).alias("key"), "id", "vector"))
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    links = (in_parts(dealt, max(LEAF, PART // longest)).repartition(n, "block").sortWithinPartitions("block", "id")
             .mapInArrow(_compare(least), "a long, b long"))
    found = components(links)
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    members = (groups.withColumn("_norm", norm).join(found, F.col("id") == F.col("node"), "left")
               .where("component is not null or copies > 1")
               .select("id", F.coalesce("component", "id").alias("component"), "copies",
                       F.transform("vector", lambda x: x / F.col("_norm")).alias("unit")))
    counted = count_links(members, least, longest).withColumnRenamed("id", "_id")
    linked = (groups.join(counted, F.col("id") == F.col("_id"))
              .select(F.col("label").alias("_label"), F.col("vector").alias("_vector"), "component", "n_links"))
    component = F.coalesce("component", "id")
    return (all_rows.join(linked, F.col("id").isNotNull() & (F.col("label") == F.col("_label"))
                          & (F.col("vector") == F.col("_vector")), "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
                    component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept")))


ship_by_value(__name__)
