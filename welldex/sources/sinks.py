"""Writers for bound catalogs, whitelists and per-well manifest files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.dossiers import MANIFEST_DESCRIPTION, bucket_rank_expr, item_line, safe_folder_expr
from .catalog import BOUND_COLUMNS
from .files import write_lines


def write_catalog(bound: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists") -> None:
    """Write the ten bound columns in fixed order (CSV gets a header)."""
    w = bound.select(*BOUND_COLUMNS).write.mode(mode)
    if fmt == "csv":
        w.option("header", True).option("escape", '"').csv(path)
    else:
        w.format(fmt).save(path)


def write_whitelist(whitelist: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``well_id,trusted_rows`` as one CSV with a header, ordered by
    ``trusted_rows`` descending then ``well_id``.  The whitelist has one row per
    accepted well, so a single sorted partition is small."""
    (whitelist.select("well_id", "trusted_rows").repartition(1)
     .sortWithinPartitions(F.desc("trusted_rows"), F.asc("well_id"))
     .write.mode(mode).option("header", True).csv(path))


ITEM = ("path", "name", "type", "ext_norm", "top_folder", "tags")
LINE_ORDER = ["rank", "bucket", "kind", *ITEM]


def manifest_lines(items: DataFrame, description: str = MANIFEST_DESCRIPTION) -> DataFrame:
    """The lines of every well's ``manifest.json`` and ``manifest.md``: ``file``, ``text`` and ``LINE_ORDER``.

    Only counts are gathered per well; each item makes its own lines.
    """
    last = (1 << 31) - 1
    counts = (items.groupBy("well", "bucket").agg(F.count(F.lit(1)).alias("n"))
              .withColumn("rank", bucket_rank_expr()))
    summary = counts.groupBy("well").agg(F.array_sort(F.collect_list(F.struct("rank", "bucket", "n"))).alias("b"))
    number_of = lambda b: F.concat(F.lit('"'), b["bucket"], F.lit('": '), b["n"].cast("string"))
    quoted = lambda c: F.regexp_extract(F.to_json(F.struct(F.col(c).alias("x"))), r"^\{\"x\":(.*)\}$", 1)
    head_md = F.concat(F.lit("# Well "), F.col("well"), F.lit(f"\n\n{description}\n\n## Bucket summary\n\n"), F.array_join(F.transform(
        "b", lambda b: F.concat(F.lit("- **"), b["bucket"], F.lit("**: "), b["n"].cast("string"), F.lit("\n"))), ""), F.lit("\n"))
    head_json = F.concat(F.lit('{\n  "well": '), quoted("well"), F.lit(',\n  "counts": {'), F.array_join(F.transform("b", number_of), ", "),
                         F.lit('},\n  "buckets": {'))
    no_item = {c: F.lit("") for c in ITEM}

    def lines(rows: DataFrame, rank, bucket, kind: int, md, js, item=no_item) -> DataFrame:
        both = F.array(F.struct(F.lit("manifest.md").alias("name"), md.alias("text")), F.struct(F.lit("manifest.json").alias("name"), js.alias("text")))
        order = [rank.cast("int").alias("rank"), bucket.alias("bucket"), F.lit(kind).alias("kind"), *(c.alias(k) for k, c in item.items())]
        return (rows.select("well", *order, F.explode(both).alias("_line"))
                .select(F.concat(safe_folder_expr(), F.lit("/"), F.col("_line.name")).alias("file"), "_line.text", *LINE_ORDER))

    rank, bucket = F.col("rank"), F.col("bucket")
    item = F.struct(*ITEM, F.col("foreign_ref_wells"))
    # A comma after an opening bracket is left out when the lines are joined.
    return (lines(summary, F.lit(0), F.lit(""), 0, head_md, head_json)
            .union(lines(counts, rank, bucket, 0, F.concat(F.lit("## "), bucket, F.lit("\n\n")),
                         F.concat(F.lit(",\n    "), quoted("bucket"), F.lit(": ["))))
            .union(lines(items, bucket_rank_expr(), bucket, 1, F.concat(item_line(item), F.lit("\n")),
                         F.concat(F.lit(",\n      "), F.to_json(item)), {c: F.col(c) for c in ITEM}))
            .union(lines(counts, rank, bucket, 2, F.lit("\n"), F.lit("\n    ]")))
            .union(lines(summary, F.lit(last), F.lit(""), 0, F.lit(""), F.lit("\n  }\n}\n"))))


def write_manifests(items: DataFrame, out_dir: str, mode: str = "errorifexists",
                    description: str = MANIFEST_DESCRIPTION) -> None:
    """Write ``<well with / as _>/manifest.json`` and ``manifest.md`` for every well.

    ``mode`` is ``errorifexists`` (the folder must hold nothing yet) or ``overwrite``
    (files of the written wells are replaced).  A large well's files are put together by many tasks.
    """
    write_lines(manifest_lines(items, description), LINE_ORDER, out_dir, mode)
