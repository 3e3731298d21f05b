"""How wells, files, reports and event documents refer to each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import strip
from ..functions.wellid import canonical_or_empty
from ..sources.catalog import BOUND_COLUMNS
from .dossiers import dedupe_key_expr
from .evaluation import document_events
from .reports import file_name, generated_events, name_date_exprs

LABELS = ("has_operation", "has_issue", "has_verification")


def well_graph_edges(items: DataFrame, events: DataFrame) -> DataFrame:
    """Distinct edges ``source, relation, target`` between wells, files and labels.

    Kept artifacts give ``has_artifact`` (well to path) and ``mentions`` (path to another well); readable reports
    give ``has_report`` (well to path) and an edge from the path to each label but ``none``.  A well is
    one node under its canonical id, a file under its path.
    """
    edge = lambda source, relation, target: F.struct(
        source.alias("source"), F.lit(relation).alias("relation"), target.alias("target"))
    path = F.col("path")
    kept = F.concat(F.array(edge(F.col("well"), "has_artifact", path)),
                    F.transform("foreign_ref_wells", lambda w: edge(path, "mentions", w)))
    recorded = F.concat(
        F.array(edge(F.nullif(canonical_or_empty(F.col("wellbore")), F.lit("")), "has_report", path),
                edge(path, "has_operation", F.col("operation")), edge(path, "has_issue", F.col("issue"))),
        F.transform(F.coalesce("verification", F.array().cast("array<string>")), lambda v: edge(path, "has_verification", v)))
    edges = items.select(F.explode(kept).alias("e")).union(generated_events(events).select(F.explode(recorded).alias("e"))).select("e.*")
    label = F.col("relation").isin(*LABELS)
    return edges.where(F.col("source").isNotNull() & F.col("target").isNotNull() & ~(label & (F.col("target") == "none"))).distinct()


def well_graph_nodes(edges: DataFrame) -> DataFrame:
    """Every source and target of ``edges`` once, with its ``kind``: ``well``, ``file`` or ``label``."""
    node = lambda name, kind: F.struct(F.col(name).alias("node"), kind.alias("kind"))
    of_well = F.col("relation").isin("has_artifact", "has_report")
    ends = F.array(node("source", F.when(of_well, "well").otherwise("file")),
                   node("target", F.when(of_well, "file").when(F.col("relation") == "mentions", "well").otherwise("label")))
    return edges.select(F.explode(ends).alias("n")).select("n.*").distinct()


def _stem(name: Column) -> Column:
    """``name`` up to its last dot; all of it if it has none."""
    return F.regexp_replace(name, r"(?s)\.[^.]*$", "")


def trace_sources(decoded: DataFrame, catalog: DataFrame, files: DataFrame) -> DataFrame:
    """Say for each file that an event cites whether the catalog and the delivered reports know it.

    ``in_catalog`` and ``other_format`` look for the name, and for the same name with another extension;
    ``report_delivered`` ignores the extension.  Names are compared stripped and in lower case.  The catalog and
    the report list are read once and reduced to names that share a stem with a cited one before they are joined.
    """
    sources = F.from_json(F.to_json(F.try_variant_get("ev", "$.sources", "array<variant>")), "array<string>")
    cited = document_events(decoded).select("path", F.col("pos").alias("event_pos"), F.explode(sources).alias("s"))
    cited = (cited.select("path", "event_pos", F.get_json_object("s", "$.file").alias("file"))
             .where(strip("file") != "").distinct().withColumn("name", F.lower(strip("file"))))
    names = cited.select("name").distinct().withColumn("stem", _stem(F.col("name")))
    known = lambda name, report: F.struct(name.alias("found"), F.lit(report).alias("report"))
    listed = catalog.select(known(F.lower(strip(dedupe_key_expr())), False).alias("k"))
    delivered = files.select(known(F.lower(strip(file_name())), True).alias("k"))
    found = (listed.union(delivered).select("k.*").withColumn("_stem", _stem(F.col("found")))
             .join(names.select(F.col("stem").alias("_stem")).distinct(), "_stem", "left_semi").distinct())
    in_catalog = ~F.col("report")
    flags = names.join(found, F.col("stem") == F.col("_stem")).groupBy(F.col("name").alias("_name")).agg(
        F.bool_or(in_catalog & (F.col("found") == F.col("name"))).alias("in_catalog"),
        F.bool_or(in_catalog & (F.col("found") != F.col("name"))).alias("other_format"),
        F.bool_or("report").alias("report_delivered"))
    flag = lambda c: F.coalesce(c, F.lit(False)).alias(c)
    return cited.join(flags, F.col("name") == F.col("_name"), "left").select(
        "path", "event_pos", "file", flag("in_catalog"), flag("other_format"), flag("report_delivered"))


REPORT_BUCKETS = ("DDR_XML", "DDR_HTML", "DDR_PDF")


def recoverable_reports(classified: DataFrame, events: DataFrame) -> DataFrame:
    """Well-days without a readable report for which the catalog names one: ``well, date, files``.

    ``classified`` holds bound catalog rows with their bucket; the day comes from the file's name.
    """
    rows = classified.where(F.col("bucket").isin(*REPORT_BUCKETS)).select(
        strip("well_final").alias("well"), "path", dedupe_key_expr().alias("name"))
    date, _ = name_date_exprs(F.col("name"))
    named = rows.where(F.col("well") != "").select("well", date.alias("date"), "path").where(F.col("date") != "unknown").distinct()
    read = generated_events(events).select(canonical_or_empty(F.col("wellbore")).alias("well"), "date").distinct()
    return (named.join(read, ["well", "date"], "left_anti").groupBy("well", "date")
            .agg(F.array_sort(F.collect_list("path")).alias("files")))


def catalog_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Paths whose set of distinct bound rows differs between two crawls: ``path, change, wells_before, wells_after``.

    ``change`` is ``added``, ``removed`` or ``changed``.  Repeated rows and their order change nothing.
    """
    columns = list(BOUND_COLUMNS)
    side = lambda df, old: df.select(*columns, F.lit(old).alias("_old"), F.lit(not old).alias("_new"))
    rows = side(before, True).union(side(after, False)).groupBy(*columns).agg(
        F.bool_or("_old").alias("_old"), F.bool_or("_new").alias("_new"))
    wells = lambda c: F.array_sort(F.collect_set(F.when(F.col(c) & (F.col("well_final") != ""), F.col("well_final"))))
    paths = rows.groupBy("path").agg(F.bool_or("_old").alias("_old"), F.bool_or("_new").alias("_new"),
                                     F.bool_or(F.col("_old") != F.col("_new")).alias("_differs"),
                                     wells("_old").alias("wells_before"), wells("_new").alias("wells_after"))
    change = F.when(~F.col("_old"), "added").when(~F.col("_new"), "removed").otherwise("changed")
    return paths.where("_differs").select("path", change.alias("change"), "wells_before", "wells_after")
