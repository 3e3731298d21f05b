"""Remove runs of words that an earlier document holds too.

Every run of a fixed number of words has a Rabin-Karp hash, and Spark finds the
smallest document id of each.  Runs that recur as part of an equal, longer
stretch are counted by that stretch.  Neighbouring repeated runs merge into
intervals that are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..shipping import ship_by_value
from .repeats import covered, keyed, read_again, repeated_contents, segment_table, spans, with_spans
from .segments import RollingHash, cut_segments, slices, words


def remove_repeated_words(docs: DataFrame, id_col: str = "doc_id", text: str = "text", window: int = 50) -> DataFrame:
    """Remove each word covered by ``window`` words that also start in a document with a smaller id.

    Runs are judged on the input, so a passage stays in the first document that holds it.
    Returns one row per input row: ``id_col``, ``n_words``, ``n_removed``, ``text`` (kept words joined by a
    space) and ``removed``, the removed stretches as (start, end) in words.  A null text has no words.  Rows
    with one id do not remove each other's words, and a null id counts as the largest.
    """
    gram = min(8, window)

    def cut(data: np.ndarray, ends: np.ndarray) -> dict[str, np.ndarray]:
        hashes, _, _, stops = words(data, ends)
        return cut_segments(hashes, stops, window, gram)

    def hashes(data, ends, found, mine, low) -> Iterator[pa.RecordBatch]:
        runs = RollingHash(words(data, ends)[0]).windows(window)
        width = found["last"][mine] - found["first"][mine] + 1
        offset = np.arange(width.sum()) - np.repeat(np.cumsum(width) - width, width)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(found["content"][mine], width)), pa.array(offset.astype(np.int32)), pa.array(np.repeat(low, width)),
             pa.array(runs[np.repeat(found["first"][mine], width) + offset].view(np.int64))], ["content", "begin", "own", "run"])

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, gone, kept, removed = [], [], [], []
            for row, data, ends in slices(batch["text"]):
                _, start, end, stops = words(data, ends)
                raw, begin = data.tobytes(), 0
                for k, stop in enumerate(stops.tolist()):
                    out = covered(batch["spans"][row + k], window, stop - begin)
                    size.append(stop - begin)
                    gone.append(int(out.sum()))
                    kept.append(b" ".join([raw[a:b] for a, b in zip(start[begin:stop][~out].tolist(), end[begin:stop][~out].tolist())]))
                    edges = np.flatnonzero(np.diff(np.concatenate([[False], out, [False]]))).reshape(-1, 2)
                    removed.append([{"start": a, "end": b} for a, b in edges.tolist()])
                    begin = stop
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(size, pa.int64()), pa.array(gone, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string()),
                 pa.array(removed, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))],
                [id_col, "n_words", "n_removed", "text", "removed"])

    body = keyed(docs, id_col, text)
    segments = segment_table(body, cut)
    contents = repeated_contents(segments)
    runs = read_again(body, contents.where("open"), cut, hashes, "content long, begin int, own long, run long")
    # A run that recurs within one content only is covered where the whole content is.
    first = (runs.groupBy(F.col("run").alias("_run")).agg(F.min("own").alias("low"), F.max("own").alias("_high"))
             .where("low < _high").drop("_high"))
    parts = (runs.join(first, F.col("run") == F.col("_run")).where("low < own")
             .select("content", "begin", F.col("begin").alias("end"), "low"))
    whole = contents.where("n > 1").select("content", F.lit(0).alias("begin"), (F.col("width") - 1).alias("end"), "low")
    found = spans(segments, whole.union(parts), F.col("low") < F.col("id"))
    return with_spans(body, found).mapInArrow(
        remove, f"{id_col} long, n_words long, n_removed long, text string, removed array<struct<start:int,end:int>>")


ship_by_value(__name__)
