"""Hand-made event documents (YAML) decoded into JSON text.

Each YAML document is parsed once inside a task and re-emitted as JSON text,
with dates turned into ISO strings (so ``2013-09-25`` and ``"2013-09-25"`` read
the same).  Keeping JSON text, not a fixed struct, lets the checks tell an
absent key from a null one; all checks then run as Spark expressions over it.
"""

from __future__ import annotations

import datetime as dt
import json
import math

import pyarrow as pa
import yaml
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..shipping import ship_by_value
from .batches import small_batches


def _plain(value):
    if isinstance(value, dict):
        return {str(_plain(k)) if not isinstance(k, str) else k: _plain(v) for k, v in value.items()}
    if isinstance(value, (list, tuple)):
        return [_plain(v) for v in value]
    if isinstance(value, (dt.date, dt.datetime)):
        return value.isoformat()
    if isinstance(value, float) and not math.isfinite(value):
        return None  # JSON has no such number, and one would hide the whole document
    if isinstance(value, bytes):
        return value.decode("utf-8", "replace")
    return value


# libyaml's parser when PyYAML was built with it; it builds the same values with the
# same safe constructors, several times faster than the pure-Python parser.
_FAST_LOADER = getattr(yaml, "CSafeLoader", yaml.SafeLoader)


def _load(text: str):
    """Parse one YAML text.  A text the fast parser rejects is parsed again by the
    pure-Python parser, so a reported error reads the same either way."""
    try:
        return yaml.load(text, Loader=_FAST_LOADER)
    except yaml.YAMLError:
        return yaml.safe_load(text)


def _decode(batches):
    for batch in (part for whole in batches for part in small_batches(whole, "content")):
        texts = batch.column("content").to_pylist()
        docs, errors = [], []
        for text in texts:
            try:
                value = _load(text if text is not None else "")
                if not isinstance(value, dict):
                    raise ValueError(f"document is a {type(value).__name__}, not a mapping")
                docs.append(json.dumps(_plain(value), ensure_ascii=False))
                errors.append(None)
            except Exception as exc:
                docs.append(None)
                errors.append(f"{type(exc).__name__}: {exc}".splitlines()[0])
        yield pa.RecordBatch.from_pydict({
            "path": batch.column("path"),
            "doc": pa.array(docs, pa.string()),
            "error": pa.array(errors, pa.string()),
        })


def decode_event_documents(docs: DataFrame) -> DataFrame:
    """``path, doc, error``: the document as JSON text, or why it could not be read."""
    src = docs.select(F.col("path").cast("string"), F.col("content").cast("string"))
    schema = T.StructType([T.StructField("path", T.StringType()),
                           T.StructField("doc", T.StringType()),
                           T.StructField("error", T.StringType())])
    return src.mapInArrow(_decode, schema)


def read_event_document_folder(spark: SparkSession, folder: str, glob: str = "*.yaml") -> DataFrame:
    """``path, content`` of every YAML file under ``folder`` (recursively)."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", True)
            .option("pathGlobFilter", glob).load(folder)
            .select("path", F.decode("content", "UTF-8").alias("content")))


ship_by_value(__name__)
