"""Well dossiers: lifecycle buckets, de-duplication, cross-well mentions, manifests.

The flat table of kept items (one row per well, bucket and normalized file name)
is the main product.  De-duplication is a hash aggregation with map-side
combine, so copies of a popular file name collapse before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import rules
from ..functions.text import contains_any, strip
from ..functions.wellid import DDR_HTML_NAME, mentioned_wells, slashed
from ..session import settled
from ..sources.catalog import whitelist_ids
from .ranking import number_within_groups
from .whitelist import keep_whitelisted

_SIX = ("path", "name", "type", "ext_norm", "top_folder", "tags")
ITEM_FIELDS = ("path", "name", "type", "ext_norm", "top_folder", "tags", "foreign_ref_wells")


_BUCKET_INPUTS = ("_b_top", "_b_tag_l", "_b_tag_u", "_b_name", "_b_ext", "_b_blob")


def _with_bucket_inputs(df: DataFrame, path="path", name="name", tags="tags",
                        top_folder="top_folder", ext_norm="ext_norm") -> DataFrame:
    """Add the stripped and lower-cased fields the bucket rules test, once per row.

    ``_b_blob`` is path, name, tags and top folder, stripped, lower-cased and joined
    by spaces.  Computed in their own projection, these are read by every rule
    instead of being rebuilt inside each branch of the rule chain.
    """
    tag = strip(tags)
    return df.select(
        "*", strip(top_folder).alias("_b_top"), F.lower(tag).alias("_b_tag_l"),
        F.upper(tag).alias("_b_tag_u"), strip(name).alias("_b_name"),
        F.lower(strip(ext_norm)).alias("_b_ext"),
        F.concat_ws(" ", F.lower(strip(path)), F.lower(strip(name)), F.lower(tag),
                    F.lower(strip(top_folder))).alias("_b_blob"))


def _bucket_rules() -> Column:
    """The lifecycle bucket over the columns of ``_with_bucket_inputs``; the first
    matching rule wins and every keyword test is a plain substring test."""
    top, tag_l, tag_u = F.col("_b_top"), F.col("_b_tag_l"), F.col("_b_tag_u")
    nm, ext, blob = F.col("_b_name"), F.col("_b_ext"), F.col("_b_blob")
    tech = (top == rules.TECHNICAL_FOLDER) | tag_l.contains("well_tech")
    chain = (
        F.when(tag_l.contains("ddr_xml") | blob.contains("daily drilling report - xml"), "DDR_XML")
        .when((ext == "html") & nm.rlike(rf"(?iU){DDR_HTML_NAME}"), "DDR_HTML")
        .when(contains_any(blob, rules.CONSTRUCTION_KEYWORDS), "Well_Construction_Reports")
        .when(contains_any(blob, rules.DDR_PDF_KEYWORDS), "DDR_PDF")
        .when(top.isin(rules.LOGS_PER_WELL_FOLDER, rules.LOGS_FOLDER), "Logs")
        .when(ext.isin(*rules.LOG_EXTENSIONS) | tag_u.isin(*rules.LOG_TAGS), "Logs")
        .when(tech & ((ext == "wcd") | blob.contains("wellcat")), "WellCat")
    )
    for bucket, keywords in rules.TECHNICAL_RULES:
        chain = chain.when(tech & contains_any(blob, keywords), bucket)
    return chain.when(tech, "WellTechnical_General").otherwise("Other")


def classify_artifacts(bound: DataFrame) -> DataFrame:
    """Add ``bucket`` to every row (directories included).

    A filter on it does not run the rules again.
    """
    return (_with_bucket_inputs(bound).withColumn("bucket", settled(_bucket_rules()))
            .drop(*_BUCKET_INPUTS))


def dedupe_key_expr(name="name", path="path") -> Column:
    """Normalized file name: the stripped, lower-cased name, or the lower-cased last
    path component (one trailing ``/`` ignored) when the name is empty."""
    p = F.col(path)
    trimmed = F.when(p.endswith("/"), F.expr(f"substring(`{path}`, 1, length(`{path}`) - 1)")).otherwise(p)
    from_path = F.lower(F.substring_index(trimmed, "/", -1))
    return F.when(F.col(name) != "", F.lower(strip(name))).otherwise(from_path)


def path_score_expr(path="path", preference=rules.PATH_PREFERENCE) -> Column:
    """Sum of the scores of the preferred folder fragments found in the path."""
    p = F.lower(slashed(path))
    total = F.lit(0)
    for fragment, score in preference:
        total = total + F.when(p.contains(fragment), score).otherwise(0)
    return total.cast("int")


def score_paths(catalog: DataFrame) -> DataFrame:
    """Add ``dedupe_key`` and ``path_score``."""
    return (catalog.withColumn("dedupe_key", dedupe_key_expr())
            .withColumn("path_score", path_score_expr()))


def _survivor_order(order_col: str | None = None) -> Column:
    # Highest score, then longer path, then the earlier row if rows have a place, then the smaller path and other fields.
    return F.struct(
        (-F.col("path_score")).alias("neg_score"),
        (-F.length("path")).alias("neg_len"),
        *([F.col(order_col)] if order_col else []),
        *[F.col(c) for c in _SIX],
    )


def dedupe_artifacts(scored: DataFrame, order_col: str | None = None) -> DataFrame:
    """One row per (well, bucket, dedupe_key): the best path; empty keys are dropped.

    Among equally good paths the first by ``order_col`` wins, a row's place in its source, if one is
    given, and else the smallest path.  Idempotent.  Implemented as ``min(struct)`` per key: partial
    aggregation runs before the shuffle, so a file name repeated across many folders costs one
    row per map task, not one per copy.
    """
    best = (scored.where(F.col("dedupe_key") != "")
            .groupBy("well", "bucket", "dedupe_key")
            .agg(F.min(_survivor_order(order_col)).alias("b")))
    place = [F.col("b")[order_col].alias(order_col)] if order_col else []
    return best.select("well", "bucket", "dedupe_key", *[F.col("b")[c].alias(c) for c in _SIX],
                       (-F.col("b.neg_score")).cast("int").alias("path_score"), *place)


def flag_foreign_refs(df: DataFrame, well_col: str = "well_final") -> DataFrame:
    """Add ``foreign_ref_wells``: other wells named in ``name + " " + path``.

    Only rows whose lower-cased type is exactly ``file`` are scanned; others get [].
    """
    # The searched text gets its own projection; both token scans read it.
    with_text = df.withColumn("_ref_text", F.concat(F.col("name"), F.lit(" "), F.col("path")))
    found = mentioned_wells(F.col("_ref_text"))
    refs = F.when(F.lower("type") == "file", F.array_remove(found, strip(well_col)))
    return (with_text.withColumn("foreign_ref_wells",
                                 F.coalesce(refs, F.array().cast("array<string>")))
            .drop("_ref_text"))


def listed_classified(bound: DataFrame, well_list: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Bound rows of listed wells with bucket, dedupe key and path score."""
    return (keep_whitelisted(bound, well_list, keep)
            .transform(classify_artifacts).transform(score_paths))


def build_dossier_items(bound: DataFrame, well_list: DataFrame, order_col: str | None = None) -> DataFrame:
    """Kept artifacts of listed wells: classified, de-duplicated, mentions flagged.

    ``order_col``, a column of ``bound``, breaks ties between copies and is returned too.
    """
    place = (order_col,) if order_col else ()
    kept = dedupe_artifacts(listed_classified(bound, well_list, place), order_col)
    # Flag after de-duplication: the result is the same and fewer rows are scanned.
    return flag_foreign_refs(kept, "well").select(
        "well", "bucket", "dedupe_key", *place, *_SIX, "foreign_ref_wells")


def dedupe_losers(bound: DataFrame, well_list: DataFrame) -> DataFrame:
    """Every non-empty-key row that de-duplication removed, with its survivor's path.

    Exact copies are first counted (partial aggregation), the survivor is chosen
    among distinct rows, and each distinct row is re-emitted as many times as it
    was removed: all its copies, or all but one for the survivor.
    """
    rows = listed_classified(bound, well_list).where(F.col("dedupe_key") != "")
    distinct = rows.groupBy("well", "bucket", "dedupe_key", "path_score", *_SIX).agg(
        F.count(F.lit(1)).alias("copies"))
    keys = ["well", "bucket", "dedupe_key"]
    # Single rows have nothing to lose.  Both sides of the join need all columns of the counted rows, so Spark counts them once.
    best = (distinct.groupBy(*keys).agg(F.min(_survivor_order()).alias("b"), F.sum("copies").alias("rows"))
            .where(F.col("rows") > 1))
    joined = distinct.join(best, keys)
    is_survivor = F.lit(True)
    for c in _SIX:
        is_survivor = is_survivor & (F.col(c) == F.col("b")[c])
    removed = F.when(is_survivor, F.col("copies") - 1).otherwise(F.col("copies"))
    out = joined.withColumn("removed", removed).where(F.col("removed") > 0)
    out = out.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("removed").cast("int"))))
    return out.select(*keys, "path", F.col("b.path").alias("kept_path"))


def bucket_rank_expr(bucket="bucket", order=rules.BUCKET_DISPLAY_ORDER) -> Column:
    """1-based position of the bucket in display order; unlisted buckets rank 999."""
    pos = F.array_position(F.array(*[F.lit(b) for b in order]), F.col(bucket))
    return F.when(pos > 0, pos).otherwise(rules.UNLISTED_BUCKET_RANK).cast("int")


def order_manifest(items: DataFrame) -> DataFrame:
    """Add ``bucket_rank`` and ``position`` (1-based within the well, by rank, path, key)."""
    ranked = items.withColumn("bucket_rank", bucket_rank_expr())
    numbered = number_within_groups(ranked, ["well"], ["bucket_rank", "path", "dedupe_key"])
    return numbered.select("well", "bucket", "dedupe_key", "path", "bucket_rank", "position")


def dossier_bucket_counts(items: DataFrame) -> DataFrame:
    """Kept items per (well, bucket)."""
    return items.groupBy("well", "bucket").agg(F.count(F.lit(1)).alias("n"))


def bucket_counts_by_folder(items: DataFrame) -> DataFrame:
    """Kept items per (bucket, stored top folder) and the distinct wells among them."""
    return items.groupBy("bucket", "top_folder").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("well").alias("wells"))


def extension_mix_by_well(items: DataFrame) -> DataFrame:
    """Kept files per (well, extension), the extension stripped and lower-cased
    (``""`` when none), to check that each well holds logs, reports and data files."""
    ext = F.lower(strip("ext_norm")).alias("ext")
    files = items.where(F.lower(strip("type")) == "file")
    return files.groupBy("well", ext).agg(F.count(F.lit(1)).alias("n"))


# A year named in a path: 1950 to 2049, not part of a longer number.
PATH_YEAR = r"(?<![0-9])(19[5-9][0-9]|20[0-4][0-9])(?![0-9])"


def bucket_mix_by_year(items: DataFrame) -> DataFrame:
    """Kept items per (well, bucket, year), the year being the first one the path
    names (null when none), to see how a well's documentation accumulated."""
    found = F.regexp_extract(slashed("path"), PATH_YEAR, 1)
    year = F.when(found != "", found.cast("int")).alias("year")
    return items.groupBy("well", "bucket", year).agg(F.count(F.lit(1)).alias("n"))


def foreign_ref_pairs(items: DataFrame, well_list: DataFrame) -> DataFrame:
    """Per (well, mentioned well): kept items naming it; is the mentioned well listed."""
    mentions = items.select("well", F.explode("foreign_ref_wells").alias("mentioned_well"))
    pairs = mentions.groupBy("well", "mentioned_well").agg(F.count(F.lit(1)).alias("n"))
    ids = (whitelist_ids(well_list).withColumnRenamed("well_id", "mentioned_well")
           .withColumn("mentioned_listed", F.lit(True)))
    return (pairs.join(ids, "mentioned_well", "left")
            .select("well", "mentioned_well", "n",
                    F.coalesce("mentioned_listed", F.lit(False)).alias("mentioned_listed")))


def approx_distinct_names(bound: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per bound well: exact row count and an HyperLogLog++ estimate of its distinct
    non-empty normalized file names.  ``rsd`` is the relative standard deviation."""
    # Unbound rows form the group "" that is dropped after the aggregation, so no
    # filter on the bound well is pushed into the scan.
    rows = bound.withColumn("dedupe_key", dedupe_key_expr())
    key = F.when(F.col("dedupe_key") != "", F.col("dedupe_key"))
    return rows.groupBy(F.col("well_final").alias("well")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(key, rsd).cast("double").alias("est_names")).where(F.col("well") != "")


def _item_struct() -> Column:
    return F.struct(*[F.col(c) for c in ITEM_FIELDS])


def build_manifests(items: DataFrame) -> DataFrame:
    """One row per well: ``counts`` and ``buckets`` maps keyed by bucket.

    Each bucket's list is ordered by path, then the other fields.  A manifest row
    holds all items of one well; the file writers stream flat items instead.
    """
    per_bucket = items.groupBy("well", "bucket").agg(
        F.count(F.lit(1)).alias("n"),
        F.array_sort(F.collect_list(_item_struct())).alias("items"))
    return per_bucket.groupBy("well").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("bucket", "n")))).alias("counts"),
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("bucket", "items")))).alias("buckets"))


MANIFEST_DESCRIPTION = (
    "Files of this well by lifecycle stage, one copy of each, with the other wells that they name."
)


def safe_folder_expr(well="well") -> Column:
    """Folder name of a well's manifest: ``/`` becomes ``_``."""
    return F.replace(F.col(well), F.lit("/"), F.lit("_"))


def item_line(item: Column) -> Column:
    refs = item["foreign_ref_wells"]
    note = F.when(F.size(refs) > 0,
                  F.concat(F.lit(" (foreign-ref: "), F.array_join(refs, ", "), F.lit(")")))
    return F.concat(F.lit("- `"), item["path"], F.lit("`"), F.coalesce(note, F.lit("")))


def render_manifest_markdown(items: DataFrame, description: str = MANIFEST_DESCRIPTION) -> DataFrame:
    """Markdown text per well: title, bucket summary, one section per bucket.

    Buckets follow the lifecycle display order, items are ordered by path, and
    every section ends with a blank line.  ``file`` is the manifest's relative path.
    """
    per_bucket = items.groupBy("well", "bucket").agg(
        F.count(F.lit(1)).alias("n"),
        F.array_sort(F.collect_list(_item_struct())).alias("items"))
    section = F.concat(F.lit("## "), F.col("bucket"), F.lit("\n\n"),
                       F.array_join(F.transform("items", item_line), "\n"), F.lit("\n\n"))
    summary_line = F.concat(F.lit("- **"), F.col("bucket"), F.lit("**: "), F.col("n").cast("string"))
    per_bucket = per_bucket.select("well", bucket_rank_expr().alias("rank"), "bucket",
                                   summary_line.alias("line"), section.alias("section"))
    per_well = per_bucket.groupBy("well").agg(
        F.array_sort(F.collect_list(F.struct("rank", "bucket", "line", "section"))).alias("parts"))
    text = F.concat(
        F.lit("# Well "), F.col("well"), F.lit("\n\n"), F.lit(description), F.lit("\n\n"),
        F.lit("## Bucket summary\n\n"),
        F.array_join(F.transform("parts", lambda p: p["line"]), "\n"), F.lit("\n\n"),
        F.array_join(F.transform("parts", lambda p: p["section"]), ""),
    )
    return per_well.select("well", F.concat(safe_folder_expr(), F.lit("/manifest.md")).alias("file"),
                           text.alias("markdown"))


def well_digests(items: DataFrame) -> DataFrame:
    """``well, digest``: a digest of each well's items that does not depend on their order.

    It adds up hashes of single items, so it is a partial aggregation however large a well is.
    """
    item = ["bucket", *ITEM_FIELDS]
    total = lambda *c: F.sum(F.xxhash64(*c).cast("decimal(38,0)")).cast("string")
    return items.groupBy("well").agg(F.concat_ws(" ", F.count(F.lit(1)), total(*item), total(F.lit(1), *item)).alias("digest"))


def refresh_plan(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Compare two item tables by well: ``well, action`` with action one of
    ``unchanged``, ``changed``, ``added`` or ``removed``."""
    old = well_digests(previous).withColumnRenamed("digest", "old")
    new = well_digests(current).withColumnRenamed("digest", "new")
    action = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .when(F.col("old") == F.col("new"), "unchanged").otherwise("changed"))
    return old.join(new, "well", "full_outer").select("well", action.alias("action"))
