"""Text helpers that keep Python's string semantics inside Spark expressions."""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that Python's str.strip() removes: those for which str.isspace() is
# true, i.e. the Unicode White_Space set plus the ASCII separators \x1c-\x1f.
WHITESPACE = "".join(chr(i) for i in range(0x110000) if chr(i).isspace())

# The same set as a DuckDB string expression, for oracle SQL that strips text.
WHITESPACE_SQL = " || ".join(f"chr({ord(ch)})" for ch in WHITESPACE)


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space, as ``str.strip()`` does.

    Spark's one-argument ``trim`` only removes spaces; ``btrim`` with the full
    white-space set removes the same characters as Python.
    """
    return F.btrim(col_of(c), F.lit(WHITESPACE))


def blank_to_empty(c: str | Column) -> Column:
    """Null becomes the empty string; every other value is kept byte for byte."""
    return F.coalesce(col_of(c), F.lit(""))


def contains_any(c: str | Column, keywords: Iterable[str]) -> Column:
    """True when any keyword is a plain substring of ``c`` (no word boundaries)."""
    terms = F.array(*map(F.lit, keywords)).cast("array<string>")
    return F.exists(terms, lambda k: col_of(c).contains(k))


def base_name(c: str | Column) -> Column:
    """The part of a path after its last ``/``."""
    return F.substring_index(col_of(c), "/", -1)


def full_match(c: str | Column, pattern: str, flags: str = "") -> Column:
    """True when the whole value matches ``pattern`` (``re.fullmatch``)."""
    prefix = f"(?{flags})" if flags else ""
    return col_of(c).rlike(rf"{prefix}\A(?:{pattern})\z")


# A number that Python's float() would accept, written in decimal or exponent form,
# or one of the special values inf / infinity / nan with an optional sign.
_PY_FLOAT_RE = r"(?i)\A[+-]?(?:(?:\d+\.?\d*|\.\d+)(?:e[+-]?\d+)?|inf|infinity|nan)\z"


def lenient_float(c: str | Column) -> Column:
    """Parse text as a double the way ``float(text.strip())`` would, else null."""
    t = strip(c)
    return F.when(t.rlike(_PY_FLOAT_RE), t.try_cast("double"))
