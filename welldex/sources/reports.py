"""Daily drilling report files and their decoding into element lists.

Report files come either from a table of ``(path, modified, length, content)``
rows or straight from a folder through Spark's ``binaryFile`` source.  The only
Python step is decoding: one ``mapInArrow`` pass turns each file's bytes into
the list of its text-bearing elements in document order.  Field rules then run
as native Spark expressions over that list.
"""

from __future__ import annotations

import xml.etree.ElementTree as ET
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import rules
from ..functions.text import base_name
from ..shipping import ship_by_value
from .batches import small_batches

NODE_TYPE = T.StructType([
    T.StructField("pos", T.IntegerType()),
    T.StructField("parent_pos", T.IntegerType()),
    T.StructField("parent_tag", T.StringType()),
    T.StructField("tag", T.StringType()),
    T.StructField("text", T.StringType()),
])
_ARROW_NODE = pa.struct([("pos", pa.int32()), ("parent_pos", pa.int32()),
                         ("parent_tag", pa.string()), ("tag", pa.string()), ("text", pa.string())])


def read_report_folder(spark: SparkSession, folder: str, recursive: bool = True) -> DataFrame:
    """Report files of a folder tree as ``path, modified, length, content``.

    Spark's file listing skips names starting with ``_`` or ``.``; empty files are
    read as rows with ``length`` 0.
    """
    return (spark.read.format("binaryFile").option("recursiveFileLookup", recursive)
            .load(folder).select(F.col("path"), F.col("modificationTime").alias("modified"),
                                 "length", "content"))


def _slashed(c: Column) -> Column:
    return F.translate(c, "\\", "/")


def in_report_folder(path: str | Column = "path", folder: str = rules.DDR_XML_FOLDER) -> Column:
    """True when the file sits directly inside a folder with the report folder's name."""
    p = F.col(path) if isinstance(path, str) else path
    parent = F.try_element_at(F.split(_slashed(p), "/"), F.lit(-2))  # a bare file name has none
    return F.coalesce(parent == folder, F.lit(False))


def report_status(files: DataFrame, folder: str = rules.DDR_XML_FOLDER) -> Column:
    """Ingestion status before decoding: ``not_in_folder``, ``wrong_extension``,
    ``empty`` or null (to be decoded)."""
    name = base_name(_slashed(F.col("path")))
    return (F.when(~in_report_folder("path", folder), "not_in_folder")
            .when(~name.endswith(".xml"), "wrong_extension")
            .when(F.col("length") == 0, "empty"))


def eligible_reports(files: DataFrame, folder: str = rules.DDR_XML_FOLDER) -> DataFrame:
    """Files that are decoded: direct children of the report folder, ``.xml`` names
    (case-sensitive), non-empty content."""
    return files.where(report_status(files, folder).isNull())


def _element_nodes(content: bytes):
    """The text-bearing elements of a report as ``pos, parent_pos, parent_tag, tag, text``."""
    root = ET.fromstring(content)
    nodes = []
    stack = [(root, None, None)]
    pos = 0
    while stack:
        el, parent_pos, parent_tag = stack.pop()
        tag = el.tag.lower() if isinstance(el.tag, str) else str(el.tag)
        text = el.text.strip() if el.text else ""
        if text:
            nodes.append((pos, parent_pos, parent_tag, tag, text))
        children = list(el)
        stack.extend((child, pos, tag) for child in reversed(children))
        pos += 1
    return nodes


def _node_lists(found: list[list[tuple] | None]) -> pa.ListArray:
    """One list of elements per file, null for a file that did not parse."""
    ends = [0, *accumulate(len(nodes or ()) for nodes in found)]
    flat = [node for nodes in found for node in nodes or ()]
    columns = zip(*flat) if flat else [()] * len(_ARROW_NODE)
    values = pa.StructArray.from_arrays([pa.array(c, field.type) for c, field in zip(columns, _ARROW_NODE)], fields=list(_ARROW_NODE))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values, mask=pa.array([nodes is None for nodes in found]))


def _decode_batches(batches, keep):
    for batch in (part for whole in batches for part in small_batches(whole, "content")):
        errors, found = [], []
        for content in batch.column("content"):
            try:
                found.append(_element_nodes(content.as_py() or b""))
                errors.append(None)
            except Exception as exc:
                found.append(None)
                errors.append(f"{type(exc).__name__}: {exc}")
        cols = {"path": batch.column("path").cast(pa.string())}
        for k in keep:
            cols[k] = batch.column(k)
        cols["error"] = pa.array(errors, pa.string())
        cols["nodes"] = _node_lists(found)
        yield pa.RecordBatch.from_pydict(cols)


def parse_report_nodes(files: DataFrame, keep=()) -> DataFrame:
    """Decode each file: ``path, error, nodes`` (plus the ``keep`` columns).

    ``nodes`` lists, in document order, every element whose leading text (before
    its first child) is not blank after stripping: its 0-based position among all
    elements, its parent's position and tag, its lower-cased tag with the
    namespace kept as ``{uri}name``, and the stripped text.  A leading byte-order
    mark is allowed.  A file that does not parse gets an error and null nodes.
    """
    keep = list(keep)
    src = files.select("path", *keep, "content")
    fields = [T.StructField("path", T.StringType())]
    fields += [src.schema[k] for k in keep]
    fields += [T.StructField("error", T.StringType()),
               T.StructField("nodes", T.ArrayType(NODE_TYPE))]
    return src.mapInArrow(lambda it: _decode_batches(it, keep), T.StructType(fields))


ship_by_value(__name__)
