"""Well identifiers: canonical spelling, loose and strict tokens.

Well ids have the form ``15/9-F-<n>[letter]`` with one or two digits; leading
zeros are kept, so ``15/9-F-01`` and ``15/9-F-1`` are different wells.
All rules are case-sensitive unless stated, and use Python's Unicode classes
(the ``U`` flag makes Java's ``\\d``, ``\\s`` and case folding behave the same).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import WHITESPACE, col_of, full_match, strip

# A valid canonical id, matched against the whole value.
CANONICAL_ID = r"15/9-F-\d{1,2}[A-Za-z]?"

# The loose token used to find ids in paths (case-insensitive, no boundaries), with
# ``\p{Nd}`` for any decimal digit.  It takes a following letter, so "15_9_F_27_Drilling"
# yields "15_9_F_27_D".  Patterns that search long texts start with a plain literal: the
# search then passes over most characters with one comparison.
LOOSE_TOKEN = r"15(?iu:[ _/\\]9[ _-]?F[ _-]?\p{Nd}{1,2}(?:[ _]?[A-Za-z])?)"

# The strict token used to find wells named in a file name or path
# (case-insensitive), and its part before an optional letter; group 1 is the number.
_STRICT_NUMBER = r"[ _/ ]9[ _/ -]?F[ _/ -]?(\d{1,2})"
STRICT_TOKEN = rf"15(?iU:(?<![A-Za-z0-9]15){_STRICT_NUMBER}(?:\s*[A-Za-z])?(?![A-Za-z0-9-]))"

# Daily-drilling-report HTML file names (case-insensitive, searched in the name).
DDR_HTML_NAME = r"15[_/ ]9[_/ -]?F[_/ -]?\d{1,2}[_-]\d{4}[_-]\d{2}[_-]\d{2}\.html$"


def is_canonical(c: str | Column) -> Column:
    """True when the value is wholly a canonical well id."""
    return full_match(c, CANONICAL_ID, "U")


# A raw id, stripped and with slashes, whose canonical form is valid.  Group 1 is the number with its letter, which is
# no capital F.  ``\p{Nd}`` matches any decimal digit, like Python's ``\d``.
VALID_RAW = r"15[ _/]9-*[ _-]?F[ _-]?-*(\p{Nd}{1,2}(?:[ _]?[A-EG-Za-z])?)"


def _id_of(number: Column) -> Column:
    """``15/9-F-`` and a well's number, without a separator before its upper-cased letter; ``""`` for ``""``."""
    return F.regexp_replace(F.upper(F.translate(number, " _", "")), r"\A(?=.)", "15/9-F-")


def canonical_or_empty(c: str | Column) -> Column:
    """The canonical spelling of a raw id if that is a valid id, else ``""``.

    The rules: strip and turn backslashes into slashes; a leading ``15_9`` or
    ``15 9`` becomes ``15/9``; every capital ``F`` with at most one space, ``_`` or
    ``-`` on each side becomes ``F-``; ``15/9F-`` becomes ``15/9-F-``; runs of
    hyphens collapse; one space or ``_`` before a final letter is removed and a
    final lower-case letter is upper-cased.  One pattern finds the ids that they make valid.
    """
    return _id_of(F.regexp_extract(slashed(strip(c)), rf"\A{VALID_RAW}\z", 1))


def slashed(c: str | Column) -> Column:
    """Backslash path separators become slashes."""
    return F.replace(col_of(c), F.lit("\\"), F.lit("/"))


def _names_no_well(path: str | Column) -> Column:
    """True for most paths without a token, as every token starts with ``15``."""
    return ~col_of(path).contains("15")


def segment_well(path: str | Column) -> Column:
    """Canonical id of the leftmost path segment that is wholly a loose token.

    Segments are split on ``/`` (after backslashes become slashes) and stripped;
    matching segments whose canonical form is invalid are passed over, so the
    search looks for the leftmost segment that is wholly a valid token.
    """
    ws = "[" + "".join(f"\\x{{{ord(ch):x}}}" for ch in WHITESPACE) + "]"
    # Inside one segment the separator after "15" cannot be a slash.
    token = r"15[ _]9[ _-]?F[ _-]?(\p{Nd}{1,2}(?:[ _]?[A-EG-Za-z])?)"
    # Most segments start with a character that is neither white space nor "1", which the first test finds out fast.
    segment = rf"/(?![!-02-~]){ws}*{token}{ws}*(?=/|\z)"
    return F.when(_names_no_well(path), "").otherwise(
        _id_of(F.regexp_extract(F.concat(F.lit("/"), slashed(path)), segment, 1)))


def layout_well(path: str | Column, top_folder: str | Column,
                per_well_folder: str = "Well_logs_pr_WELL", logs_folder: str = "Well_logs") -> Column:
    """Well taken from its fixed place in the two log trees.

    Under ``Well_logs_pr_WELL`` it is the segment right after that folder; under
    ``Well_logs`` the second segment after it.  The folder match ignores case, the
    candidate must be followed by ``/`` and need not look like a token.
    """
    p = slashed(path)
    top = col_of(top_folder)
    per_well = F.regexp_extract(p, rf"(?iU)/{per_well_folder}/([^/]+)/", 1)
    logs = F.regexp_extract(p, rf"(?iU)/{logs_folder}/[^/]+/([^/]+)/", 1)
    candidate = F.when(top == per_well_folder, per_well).when(top == logs_folder, logs).otherwise("")
    return canonical_or_empty(candidate)


def text_well(path: str | Column) -> Column:
    """Canonical id of the first loose token anywhere in the path, if that one is valid."""
    first = F.regexp_extract(slashed(path), LOOSE_TOKEN, 0)
    return F.when(_names_no_well(path), "").otherwise(canonical_or_empty(first))


def mentioned_wells(text: str | Column) -> Column:
    """Ids named in ``text`` by the strict token, first occurrences in order."""
    tokens = F.regexp_extract_all(col_of(text), F.lit(STRICT_TOKEN), F.lit(0))
    ids = F.transform(tokens, lambda t: F.upper(F.regexp_replace(t, rf"(?iU)\A15{_STRICT_NUMBER}\s*", "15/9-F-$1")))
    return F.array_distinct(F.filter(ids, is_canonical))
