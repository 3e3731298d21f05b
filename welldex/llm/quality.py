"""Quality rules: one projection that measures every text and holds it against thresholds.

All measures are built-in expressions, so the filter is a scan without a shuffle
and without Python.  A rule is a row of ``RULES``: a measure with the range in
which a document passes.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import text as T

SYMBOLS = "#*$%&|<>"
RUN = 8

#: Frequent words of English, German, French and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "a", "in", "is", "was", "that", "for", "on", "with", "it", "as", "at", "by", "from",
    "der", "die", "das", "und", "ein", "eine", "den", "von", "zu", "mit", "im", "ist", "auf", "für", "dem",
    "le", "la", "les", "de", "des", "du", "et", "un", "une", "est", "en", "que", "qui", "dans", "pour",
    "el", "los", "las", "y", "del", "se", "por", "con", "una", "su", "al", "lo", "es", "no",
)


class Rule(NamedTuple):
    """A document passes when ``measure``, a SQL expression over the counts, lies in [low, high]."""

    name: str
    measure: str
    low: float
    high: float


RULES = (
    Rule("word_length", "word_chars / n_words", 2, 20),
    Rule("symbols", "n_symbols / n_words", 0, 0.3),
    # Two are granted, as a short text may hold none by chance.
    Rule("stop_words", "(n_stop_words + 2) / n_words", 0.02, 2),
    Rule("repeated_lines", "n_dup_lines / n_lines", 0, 0.5),
)


def _covered(starts: Column) -> Column:
    """How many words the runs of ``RUN`` words at the sorted ``starts`` cover."""
    steps = F.transform(starts, lambda at, k: F.least(
        F.lit(RUN), F.coalesce(F.get(starts, k + 1) - at, F.lit(RUN))))
    return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts that the rules use to ``docs``.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``, ``n_lines``
    (lines with a word), ``n_dup_lines`` (those equal to an earlier one),
    ``n_stop_words`` and ``n_repeat_words`` (words inside runs of eight words that
    the text holds twice or more).  A null text counts as empty: all are 0.
    Columns of ``docs`` with these names are replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    has_word = lambda line: F.length(F.translate(line, T.WHITE_SPACE, "")) > 0
    staged = docs.withColumns({
        "_words": T.words(body),
        "_lines": F.filter(F.split(body, "\n"), has_word),
    })
    # Runs are compared by a 64-bit hash of their words' hashes.
    staged = staged.withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w)))
    run = lambda h, i: F.xxhash64(h, *(F.get(F.col("_hashes"), i + k) for k in range(1, RUN)))
    staged = staged.withColumn("_runs", F.slice(
        F.transform("_hashes", run), F.lit(1), F.greatest(F.size("_hashes") - RUN + 1, F.lit(0))))
    some = F.size(F.array_distinct("_runs")) < F.size("_runs")
    staged = staged.withColumn("_sorted", F.when(some, F.sort_array(
        F.transform("_runs", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    same = lambda p, k: (p["h"] == F.get(F.col("_sorted"), k)["h"])
    twice = F.filter("_sorted", lambda p, k: F.coalesce(same(p, k - 1), F.lit(False))
                     | F.coalesce(same(p, k + 1), F.lit(False)))
    staged = staged.withColumn("_starts", F.sort_array(F.transform(twice, lambda p: p["i"])))
    return staged.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.translate(body, T.WHITE_SPACE, "")).cast("long"),
        "n_symbols": (F.length(body) - F.length(F.translate(body, SYMBOLS, ""))).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_stop_words": F.size(F.filter("_words", lambda w: F.lower(w).isin(*STOP_WORDS))).cast("long"),
        "n_repeat_words": F.coalesce(_covered(F.col("_starts")), F.lit(0)).cast("long"),
    }).drop("_words", "_lines", "_hashes", "_runs", "_sorted", "_starts")


def judge(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add the counts of ``measure``, ``base_failed``, ``failed_rules`` and ``kept`` to ``docs``.

    ``base_failed`` marks texts of under 20 words and texts of which over 30 %
    repeat.  ``failed_rules`` names the rules of the table that a text breaks; a
    text without words breaks none of them, as it fails already.
    """
    counted = measure(docs, text)
    broken = F.array(*(F.when(~F.expr(f"try_divide({r.measure.replace(' / ', ', ')})").between(r.low, r.high),
                              F.lit(r.name)) for r in rules))
    base = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (counted.withColumns({"base_failed": base, "failed_rules": F.array_compact(broken)})
            .withColumn("kept", T.settled(~F.col("base_failed") & (F.size("failed_rules") == 0))))
