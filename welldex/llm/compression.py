"""Tell good from bad texts by how well each kind's dictionary compresses them.

Two zstandard dictionaries are built from pieces of texts labelled good and bad.  A text is
compressed with both, piece by piece, so that a long text leans on the dictionaries and not on
itself.  The difference of the two sizes over their sum is turned into a probability by a logistic
curve, which is fitted on labelled texts that gave no piece to a dictionary.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..shipping import ship_by_value

#: Labelled texts of each kind that a model is fitted on, at most, drawn by a hash of their ids.
LABELLED = 4000
#: Pieces of each kind that its dictionary is built from, at most.
PIECES = 20_000
#: Bytes of a piece, and of a dictionary.
PIECE, DICTIONARY = 250, 110_000
LEVEL = 3
#: Bytes added to the sum of both sizes, so that a few bytes more or less decide nothing about a short text.
STEADY = 50


class Model(NamedTuple):
    """The two dictionaries and the logistic curve ``1 / (1 + exp(-(offset + slope * difference)))``."""

    bad: bytes
    good: bytes
    offset: float
    slope: float


def pieces(text: str | None) -> list[bytes]:
    """The text's bytes in pieces of ``PIECE``; an empty text is one empty piece."""
    data = (text or "").encode()
    return [data[at:at + PIECE] for at in range(0, max(1, len(data)), PIECE)]


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    known = zstandard.ZstdCompressionDict(dictionary)
    known.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=known, write_content_size=False, write_dict_id=False)


def differences(docs: DataFrame, bad: bytes, good: bytes, text: str = "text") -> DataFrame:
    """Add ``difference``: how much larger, from -1 to 1, the bad dictionary leaves each text than the good one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bad_size, good_size = (_compressor(d).compress for d in (bad, good))
        for batch in batches:
            found = []
            for one in batch[text]:
                parts = pieces(one.as_py())
                a, b = sum(len(bad_size(p)) for p in parts), sum(len(good_size(p)) for p in parts)
                found.append((a - b) / (a + b + STEADY))
            rest = [c for c in batch.schema.names if c != text]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in rest), pa.array(found, pa.float64())], [*rest, "difference"])

    rest = docs.drop("difference")
    kinds = [f"`{c}` {kind}" for c, kind in rest.dtypes if c != text]
    return rest.mapInArrow(run, ", ".join([*kinds, "difference double"]))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for good, text in zip(batch["good"].to_pylist(), batch["text"]):
            parts = pieces(text.as_py())
            yield pa.RecordBatch.from_pydict({"good": pa.array([good] * len(parts), pa.int32()), "piece": pa.array(parts, pa.binary())})


def logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Offset and slope of the logistic curve through (``x``, ``y``), slightly held towards 0."""
    points, fit = np.stack([np.ones(len(x)), x], axis=1), np.zeros(2)
    hold = np.diag([1e-3, 1e-3])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(points @ fit, -30, 30)))
        step = np.linalg.solve((points * (p * (1 - p))[:, None]).T @ points + hold, points.T @ (y - p) - hold @ fit)
        fit += step
        if np.abs(step).max() < 1e-9:
            break
    return float(fit[0]), float(fit[1])


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text: str = "text", label: str = "quality") -> Model | None:
    """Fit a model on the texts that ``labels`` marks 1 (good) or 0 (bad); other labels are passed over.

    Half of the texts drawn give the dictionaries and half the curve.  Without texts of both kinds in both halves
    there is no model.
    """
    drawn = F.xxhash64(id_col)
    kind = lambda good: (labels.where((F.col(label) == good) & F.col(id_col).isNotNull()).select(id_col).distinct()
                         .orderBy(drawn, id_col).limit(LABELLED).withColumn("good", F.lit(good)))
    # At most 2 * LABELLED ids are sent to all tasks.
    chosen = (docs.select(id_col, F.col(text).alias("text")).join(F.broadcast(kind(0).union(kind(1))), id_col)
              .withColumn("half", F.pmod(F.xxhash64(F.lit(1), id_col), F.lit(2))))
    cut = chosen.where("half = 0").select("good", "text").mapInArrow(_cut, "good int, piece binary")
    dictionaries = []
    for good in (0, 1):
        some = cut.where(F.col("good") == good).orderBy(F.xxhash64("piece"), "piece").limit(PIECES).select("piece").collect()
        content = [bytes(r.piece) for r in some]
        if not any(content):
            return None
        try:
            dictionaries.append(zstandard.train_dictionary(DICTIONARY, content, level=LEVEL).as_bytes())
        except zstandard.ZstdError:  # too few pieces to choose from: they are the dictionary as they stand
            dictionaries.append(b"".join(content)[-DICTIONARY:])
    curve = differences(chosen.where("half = 1").select("good", "text"), *dictionaries).select("good", "difference").toPandas()
    curve = curve.sort_values(["difference", "good"])  # the same order, and so the same sums, on every run
    if curve["good"].nunique() < 2:
        return None
    return Model(*dictionaries, *logistic(curve["difference"].to_numpy(), curve["good"].to_numpy(float)))


def score(docs: DataFrame, model: Model | None, text: str = "text") -> DataFrame:
    """Put ``score``, the probability that a text is good, in the place of ``text``.

    A null text counts as empty.  Without a model every score is 0.5.  A column ``score`` is replaced.
    """
    rest = docs.drop("score", "difference")
    if model is None:
        return rest.drop(text).withColumn("score", F.lit(0.5))
    value = 1 / (1 + F.exp(-(F.lit(model.offset) + F.lit(model.slope) * F.col("difference"))))
    return differences(rest, model.bad, model.good, text).withColumn("score", value).drop("difference")


ship_by_value(__name__)
