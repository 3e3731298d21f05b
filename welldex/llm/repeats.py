"""What removal of repeated runs of words and of bytes has in common.

Documents are cut into segments (see ``segments``).  Segments with equal content are
counted once, with their number of occurrences, so copies cost little.  An
anchor with several contents is *open*: parts of its segments may still be equal,
and only these segments are read again from the text of one document each.
What is found for a content holds wherever it occurs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import written
from ..shipping import ship_by_value
from .segments import slices

#: Turns bytes and document ends into symbols and their ends, and cuts these into segments.
Cutter = Callable[[np.ndarray, np.ndarray], dict[str, np.ndarray]]


def keyed(docs: DataFrame, id_col: str, text: str) -> DataFrame:
    """``id``, ``text`` and ``key``, which is equal for rows equal in both only."""
    return docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"), F.xxhash64(id_col, text).alias("key"))


def segment_table(body: DataFrame, cut: Cutter) -> DataFrame:
    """One row per segment: ``key``, ``id``, ``first``, ``width`` (window starts), ``anchor`` and ``content``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, ids = batch["key"].to_numpy(), batch["id"].fill_null(np.iinfo(np.int64).max).to_numpy()
            for row, data, ends in slices(batch["text"]):
                s = cut(data, ends)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[row + s["doc"]]), pa.array(ids[row + s["doc"]]), pa.array(s["first"].astype(np.int32)),
                     pa.array((s["last"] - s["first"] + 1).astype(np.int32)), pa.array(s["anchor"]), pa.array(s["content"])],
                    ["key", "id", "first", "width", "anchor", "content"])
    schema = "key long, id long, first int, width int, anchor long, content long"
    return written(body.mapInArrow(run, schema), "segments")


def repeated_contents(segments: DataFrame) -> DataFrame:
    """Contents whose anchor occurs more than once.

    ``n`` counts a content's occurrences, ``low`` is its smallest document id and
    ``owner`` the key of a document that holds it.  ``open`` tells whether the anchor has
    other contents too, and ``alone`` whether any of these occurs once.
    """
    contents = segments.groupBy("content").agg(
        F.min("anchor").alias("anchor"), F.count(F.lit(1)).alias("n"), F.min("id").alias("low"),
        F.min("key").alias("owner"), F.min("width").alias("width"))
    anchors = (contents.groupBy(F.col("anchor").alias("_anchor"))
               .agg(F.sum("n").alias("_all"), (F.count(F.lit(1)) > 1).alias("open"), (F.min("n") == 1).alias("alone"))
               .where("_all > 1"))
    return written(contents.join(anchors, F.col("anchor") == F.col("_anchor")).drop("_anchor", "_all"), "contents")


def read_again(body: DataFrame, contents: DataFrame, cut: Cutter, read: Callable, schema: str) -> DataFrame:
    """Call ``read`` on the segments that hold ``contents`` (``owner``, ``content``, ``low``), in their owner's text.

    ``read`` gets the bytes and ends of one document, its segments, the wanted ones'
    numbers and their ``low``, and returns batches of ``schema``.
    """
    wanted = contents.groupBy("owner").agg(F.collect_list(F.struct("content", "low")).alias("wanted"))
    # All columns are kept, so that the texts are dealt out once for this join and for the last one.
    texts = body.join(wanted, F.col("key") == F.col("owner")).select("id", "text", "key", "wanted")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                asked = batch["wanted"][row].values
                for _, data, ends in slices(batch["text"].slice(row, 1)):
                    found = cut(data, ends)
                    content, first = np.unique(found["content"], return_index=True)
                    _, mine, which = np.intersect1d(content, asked.field("content").to_numpy(), return_indices=True)
                    yield from read(data, ends, found, first[mine], asked.field("low").to_numpy()[which])
    return texts.mapInArrow(run, schema)


def spans(segments: DataFrame, cover: DataFrame, where: Column | None = None) -> DataFrame:
    """The repeated window starts of each document: ``_key`` and ``spans``, a list of (start, end), ends included.

    ``cover`` tells for contents which starts, from ``begin`` to ``end`` and counted from the
    segment's first, are repeated.  ``where`` may compare a segment's ``id`` with columns of ``cover``.
    """
    same = F.col("content") == F.col("_content")
    hits = segments.join(cover.withColumnRenamed("content", "_content"), same if where is None else same & where)
    return hits.groupBy(F.col("key").alias("_key")).agg(F.collect_set(F.struct(
        (F.col("first") + F.col("begin")).alias("start"), (F.col("first") + F.col("end")).alias("end"))).alias("spans"))


def with_spans(body: DataFrame, found: DataFrame) -> DataFrame:
    """All rows of ``body`` with their ``spans``, null where nothing is repeated."""
    return body.join(found, F.col("key") == F.col("_key"), "left").select("id", "text", "key", "spans")


def covered(spans_of_row: pa.Scalar, window: int, size: int) -> np.ndarray:
    """Marks the symbols of a document that lie in a repeated window."""
    depth = np.zeros(size + 1, np.int64)
    if spans_of_row.is_valid:
        both = spans_of_row.values
        np.add.at(depth, both.field("start").to_numpy(), 1)
        np.add.at(depth, both.field("end").to_numpy() + window, -1)
    return np.cumsum(depth[:-1]) > 0


ship_by_value(__name__)
