"""Data-quality checks for event documents.

Every check returns violations ``path, event_pos, rule, severity, detail``; a
document is accepted when no check reports an error for it.  Presence and
type come from the JSON text (``json_object_keys``) and variants
(``schema_of_variant``), so an absent key and a null value stay different.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import rules
from .evaluation import NUMERIC_TYPES, document_events, variant_number, variant_text, variant_type, well_name
from .ranking import previous_within_groups

VIOLATION_COLUMNS = ("path", "event_pos", "rule", "severity", "detail")


def _violations(df: DataFrame, checks, event_pos: Column | None = None) -> DataFrame:
    """Turn ``(rule, severity, condition, detail)`` checks into violation rows.

    All conditions are evaluated in one projection, then the hits are exploded,
    so each check costs no extra pass over the data.
    """
    pos = event_pos if event_pos is not None else F.lit(None).cast("int")
    hits = F.array_compact(F.array(*[
        F.when(F.coalesce(cond, F.lit(False)),
               F.struct(F.lit(rule).alias("rule"), F.lit(sev).alias("severity"),
                        detail.cast("string").alias("detail")))
        for rule, sev, cond, detail in checks]))
    return (df.select("path", pos.cast("int").alias("event_pos"), F.explode(hits).alias("v"))
            .select("path", "event_pos", "v.rule", "v.severity", "v.detail"))


def _keys(json_text: Column) -> Column:
    return F.coalesce(F.json_object_keys(json_text), F.array().cast("array<string>"))


def check_documents(decoded: DataFrame) -> DataFrame:
    """Top-level keys, header keys, version and a non-empty event list."""
    unreadable = decoded.where(F.col("error").isNotNull()).select(
        "path", F.lit(None).cast("int").alias("event_pos"), F.lit("unreadable").alias("rule"),
        F.lit("error").alias("severity"), F.col("error").alias("detail"))
    ok = decoded.where(F.col("error").isNull()).withColumn("v", F.parse_json("doc")) \
        .withColumn("keys", _keys(F.col("doc")))
    checks = []
    for k in rules.DOCUMENT_KEYS:
        checks.append((f"missing_key:{k}", "error", ~F.array_contains("keys", k),
                       F.lit(f"top-level key {k} is absent")))
    for parent, keys in rules.HEADER_KEYS:
        part = F.get_json_object("doc", f"$.{parent}")
        is_obj = variant_type(F.col("v"), f"$.{parent}").startswith("OBJECT")
        pkeys = _keys(part)
        for k in keys:
            present = F.array_contains(pkeys, k)
            checks.append((f"missing_key:{parent}.{k}", "error", is_obj & ~present,
                           F.lit(f"{parent}.{k} is absent")))
            checks.append((f"null_value:{parent}.{k}", "warning",
                           is_obj & present & (variant_type(F.col("v"), f"$.{parent}.{k}") == "VOID"),
                           F.lit(f"{parent}.{k} is null")))
    version_is_text = variant_type(F.col("v"), "$.schema_version") == "STRING"
    version = variant_text(F.col("v"), "$.schema_version")
    checks.append(("bad_version", "error",
                   F.array_contains("keys", "schema_version")
                   & ~(version_is_text & (version == rules.SCHEMA_VERSION)),
                   F.concat(F.lit("schema_version is "), F.get_json_object("doc", "$.schema_version"))))
    checks.append(("empty_events", "error",
                   F.json_array_length(F.get_json_object("doc", "$.events")) == 0,
                   F.lit("events is an empty list")))
    return unreadable.unionByName(_violations(ok, checks))


def _events(decoded: DataFrame, **header: Column) -> DataFrame:
    return document_events(decoded, **header).withColumn("ev_json", F.to_json("ev"))


def check_events(decoded: DataFrame) -> DataFrame:
    """Required event keys, depth types, the -999.99 sentinel and enum members."""
    ev = _events(decoded).withColumn("keys", _keys(F.col("ev_json")))
    v = F.col("ev")
    checks = [(f"missing_key:{k}", "error", ~F.array_contains("keys", k), F.lit(f"{k} is absent"))
              for k in rules.EVENT_KEYS]
    for k in ("depth_start_md", "depth_end_md"):
        t = variant_type(v, f"$.{k}")
        checks.append((f"bad_type:{k}", "error",
                       F.array_contains("keys", k) & ~t.rlike(NUMERIC_TYPES) & (t != "VOID"),
                       F.concat(F.lit(f"{k} has type "), t)))
        checks.append((f"sentinel_depth:{k}", "error",
                       variant_number(v, f"$.{k}") == rules.MISSING_DEPTH_SENTINEL,
                       F.lit(f"{k} uses the missing-depth sentinel")))
    for field, enum in (("operation", rules.OPERATION_TYPES), ("issue", rules.ISSUE_TYPES),
                        ("formation", rules.FORMATION_NAMES)):
        value = variant_text(v, f"$.{field}")
        checks.append((f"bad_enum:{field}", "error", value.isNotNull() & ~value.isin(*enum),
                       F.concat(F.lit(f"{field} "), value, F.lit(" is not in the enum"))))
    labels = F.try_variant_get(v, "$.verification", "array<string>")
    outside = F.filter(labels, lambda x: x.isNull() | ~x.isin(*rules.VERIFICATION_TYPES))
    checks.append(("bad_enum:verification", "error", F.size(outside) > 0,
                   F.concat(F.lit("labels outside the enum: "), F.array_join(outside, ", ", "null"))))
    return _violations(ev, checks, F.col("pos"))


_SOURCE_TYPE = "struct<file:string,page:string,quote_snippet:string>"


def check_sources(decoded: DataFrame, max_snippet: int = rules.MAX_SNIPPET_CHARS) -> DataFrame:
    """At least one source per event, each with a file and a page; long quotes warn."""
    ev = _events(decoded)
    src_json = F.get_json_object("ev_json", "$.sources")
    n = F.json_array_length(src_json)
    # Each source is read by itself: one that is no mapping lacks all keys and hides no other.
    one = lambda s: F.coalesce(F.from_json(F.when(s.startswith("{"), s), _SOURCE_TYPE), F.from_json(F.lit("{}"), _SOURCE_TYPE))
    ev = ev.withColumn("n_src", n).withColumn("src", F.transform(F.from_json(src_json, "array<string>"), one))
    checks = [
        ("no_source", "error", F.coalesce(F.col("n_src"), F.lit(0)) == 0, F.lit("no source cited")),
        ("source_missing:file", "error", F.exists("src", lambda s: s["file"].isNull()),
         F.lit("a source has no file")),
        ("source_missing:page", "error", F.exists("src", lambda s: s["page"].isNull()),
         F.lit("a source has no page")),
        ("long_snippet", "warning",
         F.exists("src", lambda s: F.length(s["quote_snippet"]) > max_snippet),
         F.lit(f"a quote_snippet is longer than {max_snippet} characters")),
    ]
    return _violations(ev, checks, F.col("pos"))


_ISO_DAY = r"^\d{4}-\d{2}-\d{2}$"
_HHMM = r"^([01]\d|2[0-3]):[0-5]\d$"
_NAME_DATE = r"_(\d{4})_(\d{2})_(\d{2})\."


def _real_day(text: Column) -> Column:
    d = F.try_to_date(text, "yyyy-MM-dd")
    return F.when(text.rlike(_ISO_DAY) & (d >= F.lit("0001-01-01").cast("date")), d)


def _time_ok(v: Column, key: str) -> Column:
    return (variant_type(v, f"$.{key}") == "STRING") & variant_text(v, f"$.{key}").rlike(_HHMM)


def check_chronology(decoded: DataFrame) -> DataFrame:
    """Valid dates, consistent with the cited file, not going backwards; well-formed,
    ordered times (an end of 00:00 is midnight)."""
    ev = _events(decoded)
    v = F.col("ev")
    date_text = variant_text(v, "$.date")
    day = _real_day(date_text)
    first_file = F.try_variant_get(v, "$.sources[0].file", "string")
    file_day = F.try_to_date(F.concat_ws("-", *[F.regexp_extract(first_file, _NAME_DATE, i)
                                                for i in (1, 2, 3)]), "yyyy-MM-dd")
    file_has_date = F.coalesce(first_file.rlike(_NAME_DATE), F.lit(False))
    expected = F.date_format(F.date_sub(file_day, 1), "yyyy-MM-dd")
    prev = Window.partitionBy("path").orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    ev = ev.withColumn("day", day).withColumn("prev_day", F.last("day", ignorenulls=True).over(prev))
    start_ok, end_ok = _time_ok(v, "start_time"), _time_ok(v, "end_time")
    start, end = variant_text(v, "$.start_time"), variant_text(v, "$.end_time")
    bad_start = (variant_type(v, "$.start_time") != "VOID") & ~start_ok
    bad_end = (variant_type(v, "$.end_time") != "VOID") & ~end_ok
    checks = [
        ("bad_date", "error", F.col("day").isNull(), F.concat(F.lit("date is "), F.coalesce(date_text, F.lit("null")))),
        ("date_source_mismatch", "error",
         file_has_date & file_day.isNotNull() & ~F.coalesce(date_text == expected, F.lit(False)),
         F.concat(F.lit("source file implies "), expected)),
        ("date_backwards", "error", F.col("day") < F.col("prev_day"),
         F.concat(F.lit("date before "), F.col("prev_day").cast("string"))),
        ("bad_time", "error", bad_start | bad_end, F.lit("time is not HH:MM")),
        ("time_order", "error", start_ok & end_ok & (start > end) & (end != "00:00"),
         F.concat(F.lit("start "), start, F.lit(" after end "), end)),
    ]
    return _violations(ev, checks, F.col("pos"))


def check_depth_progression(decoded: DataFrame) -> DataFrame:
    """Warn when a drilling event ends shallower than the well's previous drilling
    event, or any non-trip event ends above its start.

    The previous event of a well is found over range partitions, so a well with
    most of the events is spread over many tasks.
    """
    ev = _events(decoded, well=well_name()).select(
        "path", "pos", "well",
        variant_text(F.col("ev"), "$.date").alias("date"),
        variant_text(F.col("ev"), "$.operation").alias("operation"),
        variant_number(F.col("ev"), "$.depth_start_md").alias("start"),
        variant_number(F.col("ev"), "$.depth_end_md").alias("end"))
    drilling = ev.where(F.col("operation").isin(*rules.PROGRESSION_OPERATIONS) & F.col("end").isNotNull()
                        & F.col("well").isNotNull())
    regress = previous_within_groups(drilling, ["well"], ["date", "path", "pos"], "end", "prev_end")
    regress_v = _violations(regress, [
        ("depth_regress", "warning", F.col("end") < F.col("prev_end"),
         F.concat(F.lit("end depth "), F.col("end").cast("string"), F.lit(" below previous "),
                  F.col("prev_end").cast("string")))], F.col("pos"))
    not_trip = F.coalesce(~F.col("operation").isin(*rules.TRIP_OPERATIONS), F.lit(True))
    reversed_v = _violations(ev, [
        ("depth_reversed", "warning", not_trip & (F.col("end") < F.col("start")),
         F.concat(F.lit("end "), F.col("end").cast("string"), F.lit(" above start "),
                  F.col("start").cast("string")))], F.col("pos"))
    return regress_v.unionByName(reversed_v)


def check_milestones(decoded: DataFrame) -> DataFrame:
    """A section reaching its planned TD must state it in a drilling event; warn when
    no milestone verification occurs."""
    ev = _events(decoded, planned=variant_number(F.parse_json("doc"), "$.section.planned_td_md")).select(
        "path", "planned",
        variant_text(F.col("ev"), "$.operation").alias("operation"),
        variant_number(F.col("ev"), "$.depth_end_md").alias("end"),
        F.try_variant_get(F.col("ev"), "$.verification", "array<string>").alias("labels"))
    milestones = F.array(*[F.lit(m) for m in rules.MILESTONE_VERIFICATIONS])
    per_doc = ev.groupBy("path").agg(
        F.first("planned", ignorenulls=True).alias("planned"),
        F.max("end").alias("deepest"),
        F.bool_or(F.col("operation").isin(*rules.TD_OPERATIONS) & (F.col("end") == F.col("planned")))
        .alias("td_stated"),
        F.bool_or(F.coalesce(F.arrays_overlap(F.col("labels"), milestones), F.lit(False)))
        .alias("any_milestone"))
    checks = [
        ("td_not_stated", "error",
         F.col("planned").isNotNull() & (F.col("deepest") >= F.col("planned"))
         & ~F.coalesce(F.col("td_stated"), F.lit(False)),
         F.concat(F.lit("planned TD "), F.col("planned").cast("string"), F.lit(" reached but not stated"))),
        ("no_milestone", "warning", ~F.col("any_milestone"), F.lit("no milestone verification")),
    ]
    return _violations(per_doc, checks)


def all_violations(decoded: DataFrame) -> DataFrame:
    parts = [check_documents(decoded), check_events(decoded), check_sources(decoded),
             check_chronology(decoded), check_depth_progression(decoded), check_milestones(decoded)]
    return reduce(DataFrame.unionByName, parts)


def acceptance(paths: DataFrame, violations: DataFrame) -> DataFrame:
    """One row per document path: error and warning counts; accepted when no error."""
    counts = violations.groupBy("path").agg(
        F.count_if(F.col("severity") == "error").alias("errors"),
        F.count_if(F.col("severity") == "warning").alias("warnings"))
    out = paths.select("path").distinct().join(counts, "path", "left")
    errors = F.coalesce("errors", F.lit(0)).cast("bigint")
    return out.select("path", errors.alias("errors"),
                      F.coalesce("warnings", F.lit(0)).cast("bigint").alias("warnings"),
                      (errors == 0).alias("accepted"))
