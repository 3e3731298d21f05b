"""Scoring generated report events against hand-labelled truth.

Truth events are flattened from the documents, reduced to one per (well, date)
with a max-by aggregation (partial aggregation, no window), and joined to the
generated events on wellbore and date.  Scores are sums over the matched pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import rules
from ..functions.text import strip
from ..functions.wellid import canonical_or_empty

NUMERIC_TYPES = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"


def variant_type(v: Column, path: str) -> Column:
    """Type name of the value at ``path`` (``VOID`` for null, null when absent)."""
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def variant_number(v: Column, path: str) -> Column:
    """The value at ``path`` as a double when it is a number, else null."""
    return F.when(variant_type(v, path).rlike(NUMERIC_TYPES), F.try_variant_get(v, path, "double"))


def variant_text(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "string")


def document_events(decoded: DataFrame, **header: Column) -> DataFrame:
    """One row per element of each readable document's top-level ``events`` list:
    ``path, pos, ev`` with ``ev`` the event as a variant.

    ``header`` columns are read from ``doc`` once per document and stand beside each of its events.
    """
    events = F.from_json(F.get_json_object("doc", "$.events"), "array<string>")
    ok = decoded.where(F.col("error").isNull()).select(
        "path", *(c.alias(name) for name, c in header.items()),
        F.when(F.get_json_object("doc", "$.events").startswith("["), events).alias("evs"))
    return ok.select("path", *header, F.posexplode("evs").alias("pos", "ev_json")).select(
        "path", *header, F.col("pos").cast("int"), F.parse_json("ev_json").alias("ev"))


def well_name() -> Column:
    """The stripped well name of a document."""
    return strip(F.get_json_object("doc", "$.well.name"))


def load_truth_events(decoded: DataFrame) -> DataFrame:
    """Flat truth events with their document's well; values are not validated."""
    v = F.col("ev")
    return document_events(decoded, well=well_name()).select(
        "path", "pos", "well",
        variant_text(v, "$.date").alias("date"),
        variant_text(v, "$.operation").alias("operation"),
        variant_number(v, "$.depth_start_md").alias("depth_start_md"),
        variant_number(v, "$.depth_end_md").alias("depth_end_md"),
        variant_text(v, "$.summary").alias("summary"),
        variant_text(v, "$.issue").alias("issue"),
        F.try_variant_get(v, "$.verification", "array<string>").alias("verification"),
    )


def latest_truth(truth: DataFrame, keys: tuple[str, ...] = ("well", "date")) -> DataFrame:
    """One event per ``keys``: greatest document path, then greatest position.

    With ``keys=("date",)`` the well does not matter, for truth about a single well.
    """
    rest = [c for c in ("path", "pos", "well", "date", "operation", "depth_end_md", "verification") if c not in keys]
    best = truth.groupBy(*keys).agg(F.max(F.struct(*rest)).alias("b"))
    return best.select(*keys, *[F.col("b")[c].alias(c) for c in rest])


def _pairs(generated: DataFrame, truth: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    g = generated.where(F.col("date") != "unknown").alias("g")
    same = {"well": F.col("g.wellbore") == F.col("t.well"), "date": F.col("g.date") == F.col("t.date")}
    return g.join(truth.alias("t"), [same[k] for k in keys], "inner")


def compare_events(generated: DataFrame, truth: DataFrame, keys: tuple[str, ...] = ("well", "date")) -> DataFrame:
    """Each generated event with a truth partner on the same ``keys``, and whether operation and end depth agree.

    ``truth`` has one event per ``keys``, see ``latest_truth``.
    """
    return _compared(_pairs(generated, truth, keys), "g.path", "g.summary")


def _compared(pairs: DataFrame, path: str, *more: str) -> DataFrame:
    """Generated (``g``) and truth (``t``) events side by side, under ``path``."""
    return pairs.select(
        F.col(path).alias("path"), *more, F.col("g.wellbore").alias("wellbore"),
        F.col("g.date").alias("date"), F.col("g.operation").alias("gen_operation"),
        F.col("t.operation").alias("truth_operation"),
        F.col("g.depth_end_md").alias("gen_depth_end_md"),
        F.col("t.depth_end_md").alias("truth_depth_end_md"),
        F.coalesce(F.col("g.operation") == F.col("t.operation"), F.lit(False)).alias("op_equal"),
        F.col("g.depth_end_md").eqNullSafe(F.col("t.depth_end_md")).alias("depth_equal"),
        F.col("g.verification").alias("gen_verification"),
        F.col("t.verification").alias("truth_verification"),
    )


COMPARE_COLUMNS = ("path", "wellbore", "date", "gen_operation", "truth_operation",
                   "gen_depth_end_md", "truth_depth_end_md", "op_equal", "depth_equal")


def unmatched_events(generated: DataFrame, truth: DataFrame) -> DataFrame:
    """Generated events with no truth event on their wellbore and day."""
    same_day = (F.col("wellbore") == F.col("_well")) & (F.col("date") == F.col("_date")) & (F.col("date") != "unknown")
    return generated.select("path", "wellbore", "date").join(
        truth.select(F.col("well").alias("_well"), F.col("date").alias("_date")), same_day, "left_anti")


def _label_sets(c: str) -> Column:
    return F.array_distinct(F.coalesce(F.col(c), F.array().cast("array<string>")))


def compare_verifications(pairs: DataFrame) -> DataFrame:
    """Per matched pair: are the label sets equal, their intersection and truth sizes."""
    g, t = _label_sets("gen_verification"), _label_sets("truth_verification")
    equal = (F.size(F.array_except(g, t)) == 0) & (F.size(F.array_except(t, g)) == 0)
    return pairs.select("path", "wellbore", "gen_operation", "truth_operation", "op_equal",
                        "depth_equal", g.alias("gen_set"), t.alias("truth_set"),
                        equal.alias("verif_equal"),
                        F.size(F.array_intersect(g, t)).alias("verif_match"),
                        F.size(t).alias("verif_total"))


def _score_columns() -> list:
    return [
        F.count(F.lit(1)).alias("compared"),
        F.count_if("op_equal").alias("op_correct"),
        F.count_if("depth_equal").alias("depth_correct"),
        F.coalesce(F.sum("verif_match"), F.lit(0)).cast("bigint").alias("verif_match"),
        F.coalesce(F.sum("verif_total"), F.lit(0)).cast("bigint").alias("verif_total"),
    ]


def _rates(df: DataFrame, *keys) -> DataFrame:
    return df.select(*keys, "compared", "op_correct", "depth_correct", "verif_match", "verif_total",
                     F.try_divide(F.col("op_correct").cast("double"), F.col("compared")).alias("op_accuracy"),
                     F.try_divide(F.col("depth_correct").cast("double"), F.col("compared")).alias("depth_accuracy"),
                     F.try_divide(F.col("verif_match").cast("double"), F.col("verif_total")).alias("verif_recall"))


def score_events(generated: DataFrame, truth: DataFrame) -> DataFrame:
    """One row: input sizes, matched count, correct counts, recall; rates null on zero.

    The generated events, the truth events and the matched pairs are tagged and
    stacked, and one global aggregation counts all three, so no join is needed to
    put the sizes next to the scores.
    """
    verif = compare_verifications(compare_events(generated, truth))
    null_bool, null_int = F.lit(None).cast("boolean"), F.lit(None).cast("int")

    def tagged(df: DataFrame, src: str) -> DataFrame:
        return df.select(F.lit(src).alias("src"), null_bool.alias("op_equal"),
                         null_bool.alias("depth_equal"), null_int.alias("verif_match"),
                         null_int.alias("verif_total"))

    pairs = verif.select(F.lit("pair").alias("src"), "op_equal", "depth_equal",
                         "verif_match", "verif_total")
    stacked = tagged(generated, "generated").unionByName(tagged(truth, "truth")).unionByName(pairs)
    is_pair = F.col("src") == "pair"
    counts = stacked.agg(
        F.count_if(F.col("src") == "generated").alias("generated"),
        F.count_if(F.col("src") == "truth").alias("truth"),
        F.count_if(is_pair).alias("compared"),
        F.count_if(is_pair & F.col("op_equal")).alias("op_correct"),
        F.count_if(is_pair & F.col("depth_equal")).alias("depth_correct"),
        F.coalesce(F.sum("verif_match"), F.lit(0)).cast("bigint").alias("verif_match"),
        F.coalesce(F.sum("verif_total"), F.lit(0)).cast("bigint").alias("verif_total"))
    return _rates(counts, "generated", "truth")


def score_events_by_well(generated: DataFrame, truth: DataFrame) -> DataFrame:
    verif = compare_verifications(compare_events(generated, truth))
    return _rates(verif.groupBy("wellbore").agg(*_score_columns()), "wellbore")


def score_documents(generated: DataFrame, truth: DataFrame) -> DataFrame:
    """Score the generated events against each truth document by itself.

    Wells are matched by canonical id, however a document spells its own, and days by date.  Of
    events with one date in a document, the last counts.  A document without a valid well or a matching
    report has zero counts and null rates.
    """
    own = truth.select("path", "date", F.nullif(canonical_or_empty(F.col("well")), F.lit("")).alias("well"), F.struct(
        "pos", "operation", "depth_end_md", "verification").alias("e"))
    docs = own.groupBy("path").agg(F.first("well").alias("well"), F.countDistinct("date").alias("truth"))
    days = own.where("date is not null and well is not null").groupBy("path", "well", "date").agg(F.max("e").alias("e"))
    t = days.select("path", "well", "date", "e.*").alias("t")
    g = generated.withColumn("well", canonical_or_empty(F.col("wellbore"))).alias("g")
    pairs = g.join(t, (F.col("g.well") == F.col("t.well")) & (F.col("g.date") == F.col("t.date")))
    scored = compare_verifications(_compared(pairs, "t.path")).groupBy(F.col("path").alias("_path")).agg(*_score_columns())
    counts = docs.join(scored, F.col("path") == F.col("_path"), "left").na.fill(0)
    return _rates(counts, "path", "well", "truth")


def label_phrases(pairs: DataFrame, longest: int = 3) -> DataFrame:
    """Phrases of up to ``longest`` words in the summaries of compared events, by hand-labelled operation.

    ``reports`` counts the events with the phrase, ``hits`` those with this truth label, ``missed`` the hits that
    the present rules label otherwise, and ``precision`` is the share of hits.
    """
    words = F.regexp_extract_all(F.lower(F.coalesce("summary", F.lit(""))), F.lit("([a-z]+)"), F.lit(1))
    cut = lambda w: F.array_distinct(F.flatten(F.transform(F.sequence(F.lit(1), F.lit(longest)), lambda n: F.filter(
        F.transform(w, lambda _, i: F.when(i + n <= F.size(w), F.array_join(F.slice(w, i + 1, n), " "))), F.isnotnull))))
    known = pairs.where("truth_operation is not null").withColumn("words", words)
    per = known.select(F.col("truth_operation").alias("operation"), "gen_operation", F.explode(cut(F.col("words"))).alias("phrase"))
    other = ~F.col("gen_operation").eqNullSafe(F.col("operation"))
    counts = per.groupBy("phrase", "operation").agg(F.count(F.lit(1)).alias("hits"), F.count_if(other).alias("missed"))
    # One row per operation is left of each phrase.
    reports = F.sum("hits").over(Window.partitionBy("phrase"))
    return counts.select("phrase", "operation", reports.alias("reports"), "hits", "missed",
                         (F.col("hits").cast("double") / reports).alias("precision"))


def verification_recall_by_label(generated: DataFrame, truth: DataFrame) -> DataFrame:
    """Per truth label: pairs whose truth set has it, how many also generated it."""
    verif = compare_verifications(compare_events(generated, truth))
    per = (verif.select("gen_set", F.explode("truth_set").alias("label"))
           .select("label", F.array_contains("gen_set", F.col("label")).alias("hit")))
    truth_counts = per.groupBy("label").agg(F.count(F.lit(1)).alias("truth_n"),
                                            F.count_if("hit").alias("hit_n"))
    gen_counts = verif.select(F.explode("gen_set").alias("label")).groupBy("label") \
        .agg(F.count(F.lit(1)).alias("gen_n"))
    out = truth_counts.join(gen_counts, "label", "left")
    return out.select("label", "truth_n", "hit_n", F.coalesce("gen_n", F.lit(0)).alias("gen_n"),
                      F.try_divide(F.col("hit_n").cast("double"), F.col("truth_n")).alias("recall"))


def operation_confusion(generated: DataFrame, truth: DataFrame) -> DataFrame:
    pairs = compare_events(generated, truth)
    return pairs.groupBy("gen_operation", "truth_operation").agg(F.count(F.lit(1)).alias("n"))


def truth_coverage_by_wellbore(generated: DataFrame, truth: DataFrame) -> DataFrame:
    """Per wellbore: dated report days, how many have a truth event, and the share.

    Guides further hand labelling: wellbores with many reported but unlabelled
    days are where scores say least.
    """
    days = generated.where(F.col("date") != "unknown").select("wellbore", "date").distinct()
    labelled = truth.select(F.col("well").alias("wellbore"), "date").distinct() \
        .withColumn("has_truth", F.lit(True))
    j = days.join(labelled, ["wellbore", "date"], "left")
    out = j.groupBy("wellbore").agg(F.count(F.lit(1)).alias("reported_days"),
                                    F.count_if(F.col("has_truth").isNotNull()).alias("labelled_days"))
    return out.select("wellbore", "reported_days", "labelled_days",
                      (F.col("reported_days") - F.col("labelled_days")).alias("unlabelled_days"),
                      F.try_divide(F.col("labelled_days").cast("double"), F.col("reported_days"))
                      .alias("coverage"))


_ISO_DAY = r"^\d{4}-\d{2}-\d{2}$"


def section_depth_summary(decoded: DataFrame,
                          sentinel: float = rules.MISSING_DEPTH_SENTINEL) -> DataFrame:
    """Per readable truth document: its well and section, how many events and
    distinct real days it labels, the first and last such day, the deepest stated
    end depth (the missing-depth sentinel ignored) and whether that reaches the
    section's planned TD.  Profiles what the hand-labelled truth covers."""
    doc = F.parse_json("doc")
    ev = document_events(decoded, well=well_name(), section=variant_text(doc, "$.section.name"),
                         planned_td_md=variant_number(doc, "$.section.planned_td_md"))
    v = F.col("ev")
    date = variant_text(v, "$.date")
    day = F.when(date.rlike(_ISO_DAY) & F.try_to_date(date, "yyyy-MM-dd").isNotNull(), date)
    end = variant_number(v, "$.depth_end_md")
    rows = ev.select(
        "path", "well", "section", "planned_td_md", day.alias("day"), F.when(end != sentinel, end).alias("end"))
    per_doc = rows.groupBy("path").agg(
        F.first("well").alias("well"), F.first("section").alias("section"),
        F.first("planned_td_md").alias("planned_td_md"),
        F.count(F.lit(1)).alias("events"), F.countDistinct("day").alias("labelled_days"),
        F.min("day").alias("first_date"), F.max("day").alias("last_date"),
        F.max("end").alias("deepest_end_md"))
    return per_doc.withColumn("reaches_td", F.col("deepest_end_md") >= F.col("planned_td_md"))
