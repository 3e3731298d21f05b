"""Words of a text as column expressions, the same for every operator here."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: White space is exactly these six ASCII characters; all else belongs to words.
WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of ``text`` in order; a null text has none."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def word_count(text: Column) -> Column:
    """How many words ``text`` has, without building them: the marks left of all runs."""
    squeezed = F.regexp_replace(F.coalesce(text, F.lit("")), WORD, "w")
    return F.length(F.translate(squeezed, WHITE_SPACE, "")).cast("long")


def settled(value: Column) -> Column:
    """``value``, worked out once per row.

    Spark moves a filter on a column below the projections that make it, and there
    repeats every expression as often as it is used.  It leaves columns that depend on a
    row's number where they are.
    """
    return F.when(F.monotonically_increasing_id() >= 0, value)
