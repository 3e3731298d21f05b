"""Near-duplicate texts: a multi-index join of MinHash signatures, then exact set overlap.

A signature has 32 slots of 16 bits.  Two sets of similarity s agree in a slot
with probability s, so at 0.85 they differ in more than 15 slots about four times
in a million.  The slots form 8 chunks of 4.  If two signatures differ in at most
15 slots, some chunk has at most one slot in error; leaving out each slot of each
chunk in turn gives 32 keys, of which such a pair shares at least one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import written
from ..shipping import ship_by_value
from .groups import components, in_block_pairs, pairs, unite, whole_blocks
from .membership import likely_members
from .segments import RollingHash, mixed, slices, words

SLOTS, CHUNK, DISTANCE = 32, 4, 15


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text, the sorted hashes of its distinct runs of ``width`` words, A-Z as a-z.

    A text with fewer words has one run, all of it; one without words has none.
    """
    for _, data, ends in slices(texts):
        hashes, _, _, stops = words(data, ends, lower=True)
        rolling = RollingHash(hashes)
        runs, begin = rolling.windows(width), 0
        for stop in stops.tolist():
            if 0 < stop - begin < width:
                yield rolling.ranges(np.array([begin]), np.array([stop]))
            else:
                yield np.unique(runs[begin:max(begin, stop - width + 1)])
            begin = stop


def signature(shingles: np.ndarray) -> np.ndarray:
    """The lowest 16 bits of the smallest of all shingles under each of ``SLOTS`` hash functions."""
    seeds = mixed(np.arange(1, SLOTS + 1, dtype=np.uint64)) | np.uint64(1)
    least = np.full(SLOTS, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 4096):
        part = shingles[at:at + 4096]
        least = np.minimum(least, ((part[None, :] ^ (part[None, :] >> np.uint64(29))) * seeds[:, None]).min(1))
    return mixed(least).astype(np.uint16)


def chunk_keys(signatures: np.ndarray) -> np.ndarray:
    """For each signature, a key for every chunk with each of its slots left out."""
    slots = signatures.astype(np.uint64)
    keys = []
    for out in range(SLOTS):
        key = np.full(len(slots), out + 1, np.uint64)
        for slot in range(out - out % CHUNK, out - out % CHUNK + CHUNK):
            if slot != out:
                key = mixed(key * np.uint64(65599) + slots[:, slot])
        keys.append(key)
    return np.stack(keys, 1)


def _signatures(id_col: str, text: str, width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sets, signs = [], [], []
            for s in shingle_sets(batch[text], width):
                sizes.append(len(s))
                sets.append(int(np.bitwise_xor.reduce(mixed(s)).view(np.int64)) if len(s) else 0)
                signs.append(signature(s).tobytes() if len(s) else None)
            yield pa.RecordBatch.from_arrays([batch[id_col], pa.array(sizes, pa.int64()), pa.array(sets, pa.int64()),
                                              pa.array(signs, pa.binary())], ["id", "n_shingles", "set_hash", "signature"])
    return run


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch):
            signs = np.frombuffer(b"".join(batch["signature"].to_pylist()), np.uint16).reshape(-1, SLOTS)
            yield pa.RecordBatch.from_arrays([pa.array(chunk_keys(signs).view(np.int64).ravel()),
                                              pa.array(np.repeat(batch["rep"].to_numpy(), SLOTS))], ["key", "rep"])


def _links(ids: np.ndarray, root: np.ndarray) -> pa.RecordBatch:
    linked = root != np.arange(len(root))
    return pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[root[linked]])], ["a", "b"])


def _close_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in whole_blocks(batches):
        signs = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint16).reshape(-1, SLOTS)
        root = np.arange(len(signs))
        for i, j in pairs(table["block"].to_numpy()):
            apart = root[i] != root[j]
            i, j = i[apart], j[apart]
            near = (signs[i] != signs[j]).sum(1) <= DISTANCE
            unite(root, i[near], j[near])
        yield _links(table["rep"].to_numpy(), root)


def link_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Group sets linked by ``100 * intersection >= percent * union``; returns the first row of each one's group.

    For one set after the other, the lists of sets that hold each of its members
    are counted, which gives its overlap with all others at once.
    """
    sizes = np.array([len(s) for s in sets])
    members, codes = np.unique(np.concatenate(sets), return_inverse=True)
    owners = np.repeat(np.arange(len(sets)), sizes)[np.argsort(codes, kind="stable")]
    first = np.concatenate([[0], np.cumsum(np.bincount(codes, minlength=len(members)))])
    root, at = np.arange(len(sets)), 0
    for row, size in enumerate(sizes.tolist()):
        own = codes[at:at + size]
        at += size
        count = first[own + 1] - first[own]
        place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(first[own], count)
        both = np.bincount(owners[place], minlength=len(sets))
        linked = np.flatnonzero(100 * both >= percent * (size + sizes - both))
        unite(root, np.full(len(linked), row), linked)
    return root


def _exact_links(width: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_blocks(batches):
            table = table.combine_chunks()
            ids, blocks = table["id"].to_numpy(), table["block"].to_numpy()
            sets = [s for chunk in table["text"].chunks for s in shingle_sets(chunk, width)]
            cuts = [0, *(np.flatnonzero(blocks[1:] != blocks[:-1]) + 1).tolist(), len(blocks)]
            root = np.concatenate([begin + link_sets(sets[begin:end], percent) for begin, end in zip(cuts, cuts[1:])])
            yield _links(ids, root)
    return run


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text", width: int = 5,
                    percent: int = 80, limit: int = 20_000) -> DataFrame:
    """Group texts whose sets of ``width``-word shingles overlap by ``percent`` or more.

    Returns one row per input row: ``id_col``, ``n_shingles``, ``component_id`` (the
    smallest id reachable through links) and ``kept`` (whether that is its own).  A
    null text, or one without words, has an empty set and links with nothing, and
    so does a row without an id.  Rows
    with one id but different texts count as one node of the graph, and rows
    equal in both stay apart only as rows.  ``percent`` should be 80 or more, for which the
    signatures are made.  ``limit`` bounds the rows that one task compares.

    Texts with equal sets are compared once.  Signatures link into families, and
    only the texts of a family are read again to compare full sets.
    """
    body = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"))
    linkable = F.col("id").isNotNull() & (F.col("n_shingles") > 0)
    signed = written(body.mapInArrow(_signatures("id", "text", width),
                                     "id long, n_shingles long, set_hash long, signature binary"), "signatures")
    reps = (signed.where(linkable).groupBy("set_hash", "n_shingles")
            .agg(F.min(F.struct("id", "signature")).alias("r")).select("r.signature", F.col("r.id").alias("rep")))
    reps = written(reps, "distinct-sets")
    shared = in_block_pairs(reps.mapInArrow(_keys, "key long, rep long"), "key", "rep", limit).select("block", "rep")
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    families = components(shared.join(reps, "rep").repartition(n, "block").sortWithinPartitions("block")
                          .mapInArrow(_close_signatures, "a long, b long"))
    blocks = written(in_block_pairs(families, "component", "node", limit).select("node", "block"), "families")
    texts = (likely_members(body, "id", blocks, "node").join(blocks, F.col("id") == F.col("node")).select("id", "text", "block")
             .repartition(n, "block").sortWithinPartitions("block", "id"))
    linked = texts.mapInArrow(_exact_links(width, percent), "a long, b long")
    same = (signed.where(linkable).join(
        signed.where(linkable).groupBy("set_hash", "n_shingles").agg(F.min("id").alias("b")), ["set_hash", "n_shingles"])
        .where("id != b").select(F.col("id").alias("a"), "b"))
    found = components(linked.union(same))
    component = F.coalesce("component", "id")
    return (signed.join(found, F.col("id") == F.col("node"), "left")
            .select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                    F.coalesce(F.col("id") == component, F.lit(True)).alias("kept")))


ship_by_value(__name__)
