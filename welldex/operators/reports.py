"""Daily report fields and event labels, as expressions over decoded element lists.

``first(tag)`` is the text of the first element, in document order, whose
lower-cased tag ends with the lower-cased ``tag`` (the namespace prefix never
decides it).  Header fields, the event date, depths and labels are all native
Spark expressions, so extraction runs in the JVM after one decoding pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import rules
from ..functions.text import base_name, contains_any, lenient_float, strip

_BOOLEAN_WORDS = ("true", "false")


def first_text(tag_suffix: str, nodes: str = "nodes") -> Column:
    """Text of the first element whose tag ends with ``tag_suffix`` (case ignored)."""
    s = tag_suffix.lower()
    return F.get(F.filter(F.col(nodes), lambda n: n["tag"].endswith(s)), 0)["text"]


def _not_boolean(text: Column) -> Column:
    return ~F.lower(text).isin(*_BOOLEAN_WORDS)


def rig_expr(nodes: str = "nodes") -> Column:
    """Rig name: ``nameRig``; else a ``name`` child of a ``rigAlias``; else the first
    element whose full tag contains ``rig``.  ``true``/``false`` are rejected: step 1
    then gives up, steps 2 and 3 keep looking."""
    step1 = first_text("nameRig", nodes)
    step1 = F.when(_not_boolean(step1), step1)
    step2 = F.get(F.filter(F.col(nodes), lambda n: n["tag"].endswith("name")
                           & n["parent_tag"].endswith("rigalias") & _not_boolean(n["text"])), 0)["text"]
    step3 = F.get(F.filter(F.col(nodes), lambda n: n["tag"].contains("rig")
                           & _not_boolean(n["text"])), 0)["text"]
    return F.coalesce(step1, step2, step3, F.lit("unknown"))


def report_fields(decoded: DataFrame) -> DataFrame:
    """Add wellbore, operator, rig, spud_date, hole_size_in, md and summary."""
    wellbore = strip(F.replace(F.coalesce(first_text("nameWellbore"), F.lit("unknown")),
                               F.lit("NO "), F.lit("")))
    operator = F.coalesce(first_text("nameOperator"), first_text("operator"), F.lit("unknown"))
    spud = F.coalesce(F.substring(first_text("dTimSpud"), 1, 10), F.lit("unknown"))
    hole = F.coalesce(lenient_float(first_text("diaHole")), F.lit(rules.DEFAULT_HOLE_SIZE_IN))
    md = lenient_float(first_text("md"))
    summary = strip(F.coalesce(first_text("sum24Hr"), first_text("summary"), F.lit("")))
    return decoded.select("*", wellbore.alias("wellbore"), operator.alias("operator"),
                          rig_expr().alias("rig"), spud.alias("spud_date"),
                          hole.alias("hole_size_in"), md.alias("md"), summary.alias("summary"))


_NAME_DATE = r"(?U)_(\d{4})_(\d{2})_(\d{2})\."


def name_date_exprs(name: Column) -> tuple[Column, Column]:
    """(date, date_error) from the first ``_YYYY_MM_DD.`` in a file's name.

    ``date`` is that day minus one as ``YYYY-MM-DD``, or ``unknown`` when there is
    no such pattern or it is not a real day; ``date_error`` says why in the latter case.
    """
    found = F.regexp_extract(name, _NAME_DATE, 0) != ""
    text = F.concat_ws("-", *[F.regexp_extract(name, _NAME_DATE, i) for i in (1, 2, 3)])
    day = F.try_to_date(text, "yyyy-MM-dd")
    real = day.isNotNull() & (day > F.lit("0001-01-01").cast("date"))
    date = F.when(found & real, F.date_format(F.date_sub(day, 1), "yyyy-MM-dd")).otherwise("unknown")
    error = F.when(found & ~real, F.concat(F.lit("impossible date in file name: "), text))
    return date, error


def file_name(path: str = "path") -> Column:
    """The last component of a path with either kind of separator."""
    return base_name(F.translate(F.col(path), "\\", "/"))


def assign_event_dates(decoded: DataFrame) -> DataFrame:
    date, error = name_date_exprs(file_name())
    return decoded.withColumn("date", date).withColumn("date_error", error)


_N = r"(\d+(?:\.\d+)?)"
# Depth patterns over the summary, tried in order; case ignored, "." stops at a newline.
DEPTH_FROM_TO = rf"(?iUd)from\s+{_N}\s*m\s*MD\s*to\s+{_N}\s*m\s*MD"
DEPTH_END_PATTERNS = (
    rf"(?iUd)to\s+section\s+TD\s+at\s+{_N}\s*m",
    rf"(?iUd)(?:rih|run).*casing.*?\bto\s+{_N}\s*m",
    rf"(?iUd)washed\s+down\s+to\s+{_N}\s*m",
    rf"(?iUd)\bto\s+{_N}\s*m\b",
)


def depth_exprs(summary: str = "summary", md: str = "md") -> tuple[Column, Column]:
    """(depth_start_md, depth_end_md): the first matching pattern wins at its leftmost
    match; only the from/to pattern sets a start; with no match the end is ``md``."""
    # Full-width digits count as digits; numbers in other scripts are read as missing.
    s = F.translate(F.col(summary), "０１２３４５６７８９", "0123456789")
    start = F.when(s.rlike(DEPTH_FROM_TO), F.regexp_extract(s, DEPTH_FROM_TO, 1).try_cast("double"))
    end = F.when(s.rlike(DEPTH_FROM_TO), F.regexp_extract(s, DEPTH_FROM_TO, 2))
    for p in DEPTH_END_PATTERNS:
        end = end.when(s.rlike(p), F.regexp_extract(s, p, 1))
    return start, F.coalesce(end.try_cast("double"), F.col(md))


def extract_depths(fields: DataFrame) -> DataFrame:
    start, end = depth_exprs()
    return fields.withColumn("depth_start_md", start).withColumn("depth_end_md", end)


def operation_expr(summary: str = "summary", rules_=rules.OPERATION_RULES,
                   default: str = rules.DEFAULT_OPERATION, lowered: bool = False) -> Column:
    """The first operation whose keywords the summary holds.  With ``lowered`` the
    column is already lower-cased, computed once for all three rule sets."""
    s = F.col(summary) if lowered else F.lower(F.col(summary))
    chain = None
    for label, any_of, also in rules_:
        cond = contains_any(s, any_of)
        if also:
            cond = cond & contains_any(s, also)
        chain = F.when(cond, label) if chain is None else chain.when(cond, label)
    return chain.otherwise(default)


def verification_expr(summary: str = "summary", rules_=rules.VERIFICATION_RULES,
                      lowered: bool = False) -> Column:
    """Every matching label in rule order, each once; null when none matches."""
    s = F.col(summary) if lowered else F.lower(F.col(summary))
    labels = F.array_compact(F.array(*[F.when(contains_any(s, kws), label) for label, kws in rules_]))
    return F.when(F.size(labels) > 0, labels)


def issue_expr(summary: str = "summary", rules_=rules.ISSUE_RULES,
               default: str = rules.DEFAULT_ISSUE, lowered: bool = False) -> Column:
    s = F.col(summary) if lowered else F.lower(F.col(summary))
    chain = None
    for label, kws in rules_:
        cond = contains_any(s, kws)
        chain = F.when(cond, label) if chain is None else chain.when(cond, label)
    return chain.otherwise(default)


EVENT_COLUMNS = (
    "path", "file", "wellbore", "operator", "rig", "spud_date", "hole_size_in", "md", "date",
    "operation", "depth_start_md", "depth_end_md", "summary", "issue", "verification", "error",
)


def extract_report_events(decoded: DataFrame, keep=()) -> DataFrame:
    """One labelled event per decoded report; unreadable files keep only path, file
    and error."""
    # The lower-cased summary gets its own projection, read by every keyword rule.
    fields = report_fields(decoded).withColumn("_summary_l", F.lower(F.col("summary")))
    date, _ = name_date_exprs(file_name())
    start, end = depth_exprs()
    ok = F.col("error").isNull()
    out = fields.select(
        "path", file_name().alias("file"),
        *[F.when(ok, F.col(c)).alias(c) for c in
          ("wellbore", "operator", "rig", "spud_date", "hole_size_in", "md")],
        F.when(ok, date).alias("date"),
        F.when(ok, operation_expr("_summary_l", lowered=True)).alias("operation"),
        F.when(ok, start).alias("depth_start_md"),
        F.when(ok, end).alias("depth_end_md"),
        F.when(ok, F.col("summary")).alias("summary"),
        F.when(ok, issue_expr("_summary_l", lowered=True)).alias("issue"),
        F.when(ok, verification_expr("_summary_l", lowered=True)).alias("verification"),
        "error", *keep,
    )
    return out


def generated_events(events: DataFrame) -> DataFrame:
    """Error-free events, the ones that are scored."""
    return events.where(F.col("error").isNull())


def activities_expr(nodes: str = "nodes") -> Column:
    """The report's ``activity`` elements in file order: the texts of their first ``dTimStart``, ``md`` and
    ``comments``.  Activities without a start are left out; namespaces and case do not matter."""
    local = lambda tag: F.substring_index(tag, "}", -1)
    inside = F.filter(nodes, lambda n: (local(n["parent_tag"]) == "activity") & local(n["tag"]).isin("dtimstart", "md", "comments"))
    child = lambda inner, name, parent: F.get(F.filter(
        inner, lambda n: (local(n["tag"]) == name) & (n["parent_pos"] == parent)), 0)["text"]
    one = lambda inner: F.transform(F.array_distinct(F.transform(inner, lambda n: n["parent_pos"])), lambda p: F.struct(
        child(inner, "dtimstart", p).alias("start"), child(inner, "md", p).alias("md"), child(inner, "comments", p).alias("comments")))
    return F.filter(F.transform(F.array(inside), one)[0], lambda a: a["start"].isNotNull())


def report_file_audit(files: DataFrame, decoded: DataFrame) -> DataFrame:
    """Ingestion status of every file: not_in_folder, wrong_extension, empty, malformed or parsed.

    ``decoded`` holds ``path, error`` of those of the ``files`` that are decoded.
    """
    from ..sources.reports import report_status
    passed_over = files.select("path", report_status(files).alias("status")).where("status is not null")
    read = F.when(F.col("error").isNotNull(), "malformed").otherwise("parsed")
    return passed_over.union(decoded.select("path", read))


def duplicate_report_days(events: DataFrame) -> DataFrame:
    """Wellbore-days with two or more report files; ``identical`` when all contents
    are equal (by SHA-256 of the bytes, column ``content_sha``)."""
    ev = generated_events(events).where(F.col("date") != "unknown")
    return (ev.groupBy("wellbore", "date")
            .agg(F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_list("path")).alias("files"),
                 (F.countDistinct("content_sha") == 1).alias("identical"))
            .where(F.col("n") >= 2))


def operation_mix_by_wellbore(events: DataFrame) -> DataFrame:
    ev = generated_events(events)
    day = F.when(F.col("date") != "unknown", F.col("date"))
    return ev.groupBy("wellbore", "operation").agg(
        F.count(F.lit(1)).alias("reports"), F.countDistinct(day).alias("days"))


def issue_days_by_wellbore(events: DataFrame) -> DataFrame:
    ev = generated_events(events).where(F.col("issue") != "none")
    day = F.when(F.col("date") != "unknown", F.col("date"))
    return ev.groupBy("wellbore", "issue").agg(
        F.count(F.lit(1)).alias("reports"), F.min(day).alias("first_date"),
        F.max(day).alias("last_date"))


def _daily(events: DataFrame) -> DataFrame:
    ev = generated_events(events).where(F.col("date") != "unknown")
    return ev.groupBy("wellbore", "date").agg(F.count(F.lit(1)).alias("reports"),
                                              F.max("depth_end_md").alias("depth"))


def daily_depth_progress(events: DataFrame) -> DataFrame:
    """Per wellbore and reported day: deepest end depth and the change since the
    previous reported day.  The window runs over the daily aggregate, whose size
    per wellbore is bounded by the number of calendar days."""
    w = Window.partitionBy("wellbore").orderBy("date")
    d = _daily(events)
    prev_date = F.lag("date").over(w)
    prev_depth = F.lag("depth").over(w)
    return d.select("wellbore", "date", "reports", "depth", prev_date.alias("prev_date"),
                    prev_depth.alias("prev_depth"),
                    (F.col("depth") - prev_depth).alias("delta"))


def report_day_gaps(events: DataFrame) -> DataFrame:
    """Runs of missing days between two reported days of a wellbore."""
    d = generated_events(events).where(F.col("date") != "unknown") \
        .select("wellbore", F.to_date("date").alias("d")).distinct()
    nxt = F.lead("d").over(Window.partitionBy("wellbore").orderBy("d"))
    g = d.select("wellbore", "d", nxt.alias("n")).where(F.datediff("n", "d") > 1)
    return g.select("wellbore",
                    F.date_format(F.date_add("d", 1), "yyyy-MM-dd").alias("gap_start"),
                    F.date_format(F.date_sub("n", 1), "yyyy-MM-dd").alias("gap_end"),
                    (F.datediff("n", "d") - 1).cast("int").alias("days"))


def rig_days_by_rig(events: DataFrame) -> DataFrame:
    """Per (rig, wellbore): reports, distinct reported days, first and last day.

    Shows how long each rig worked on each wellbore.  A report whose rig was not
    found falls in the null-rig group; undated reports count as reports only.
    """
    ev = generated_events(events)
    day = F.when(F.col("date") != "unknown", F.col("date"))
    return ev.groupBy("rig", "wellbore").agg(
        F.count(F.lit(1)).alias("reports"), F.countDistinct(day).alias("days"),
        F.min(day).alias("first_date"), F.max(day).alias("last_date"))


LATE_REPORT_DAYS = 365


def report_latency(events: DataFrame, late_days: int = LATE_REPORT_DAYS) -> DataFrame:
    """Per wellbore: how long after the event day its report files were last modified.

    ``events`` must carry the file's ``modified`` time.  Delays are whole days
    from the event day to the modification day; ``late_reports`` counts delays
    over ``late_days``, which marks files exported long after the fact.
    """
    ev = generated_events(events).where(F.col("date") != "unknown")
    delay = F.datediff(F.to_date("modified"), F.to_date("date"))
    return ev.select("wellbore", delay.alias("delay")).groupBy("wellbore").agg(
        F.count(F.lit(1)).alias("reports"), F.min("delay").alias("min_delay_days"),
        F.avg("delay").alias("avg_delay_days"), F.max("delay").alias("max_delay_days"),
        F.count_if(F.col("delay") > late_days).alias("late_reports"))


UNKNOWN_RIG = "unknown"


def rig_move_timeline(events: DataFrame) -> DataFrame:
    """Per rig, the wellbores it reported on in order of their first reported day:
    first and last day, days reported, the move number and the wellbore before.

    Reports without a found rig or a date are left out.  The window runs over one
    row per (rig, wellbore), so a rig's partition is bounded by its wellbores.
    """
    ev = generated_events(events).where((F.col("rig") != UNKNOWN_RIG) & (F.col("date") != "unknown"))
    stays = ev.groupBy("rig", "wellbore").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.countDistinct("date").alias("days"))
    order = Window.partitionBy("rig").orderBy("first_date", "wellbore")
    return stays.select("rig", F.row_number().over(order).cast("int").alias("move"), "wellbore",
                        "first_date", "last_date", "days",
                        F.lag("wellbore").over(order).alias("previous_wellbore"))


def report_field_completeness(decoded: DataFrame) -> DataFrame:
    """Per wellbore: readable reports and the share in which each header field was
    found in the XML (before any default is filled in), to rate report quality."""
    ok = report_fields(decoded.where(F.col("error").isNull()))
    found = {
        "operator": F.coalesce(first_text("nameOperator"), first_text("operator")).isNotNull(),
        "rig": F.col("rig") != "unknown",
        "spud_date": first_text("dTimSpud").isNotNull(),
        "hole_size": lenient_float(first_text("diaHole")).isNotNull(),
        "md": F.col("md").isNotNull(),
        "summary": F.col("summary") != "",
    }
    flags = ok.select("wellbore", *[c.cast("int").alias(k) for k, c in found.items()])
    return flags.groupBy("wellbore").agg(
        F.count(F.lit(1)).alias("reports"),
        *[F.avg(k).alias(f"{k}_found") for k in found])
