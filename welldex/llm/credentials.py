"""Find credentials in texts: by their known forms and by the entropy of random strings.

Everything is built from column expressions, so a scan of a corpus stays inside
one stage.  A span is a struct of ``start``, ``rank`` (the order of kinds at one
start), ``end`` (exclusive) and ``kind``; positions count characters.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import settled

#: One of these, in lower case, is part of every name that ``ASSIGNED`` looks for.
NAMES = ("passw", "secret", "token", "api")
ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: A shorter value than this is no secret, but its text is still taken: no later match starts in it.
LEAST_ASSIGNED = 12
#: Kinds and their patterns.  The last two ask for their least length themselves: a run too
#: short holds no longer one, and matching every short run costs far more than the search.
FORMS = (
    ("assign", ASSIGNED),
    ("access", r"AKIA[A-Z0-9]{14,}"),
    ("hex", r"[0-9a-f]{16,}"),
)

WINDOW = 20
#: Long strings with a digit, which every class below asks for.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{20,}"
SYMBOLS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
#: Windows that start within so many characters are measured in one go.
STRETCH = 1000
#: The counts of so many symbols share a whole number, with 5 bits each.
PACKED = 12

#: For each class of characters, the pattern of its strings and the entropy, in
#: bits per character, that the most random window must reach.  Strings
#: of letters or digits alone are words and numbers.  Letters of one case with digits
#: must stand in one run, as dashes join words; a name or prefix may stand before it, which is
#: read without a way back, so that no string is too long.
#: About 98 of 100 random keys of 20 characters reach these two values, and more of longer ones.
CLASSES = (
    (r"^(?=.*[0-9])(?=.*[A-Fa-f])[0-9A-Fa-f]+$", 3.0),
    (r"^(?=.*[0-9])(?=.*[A-Z])(?=.*[a-z])[A-Za-z0-9+/_=-]+$", 3.85),
    (r"^(?:[A-Za-z]++[_=-])*+(?=[a-z]*[0-9])(?=[0-9]*[a-z])[a-z0-9]{20,}=*$", 3.45),
    (r"^(?:[A-Za-z]++[_=-])*+(?=[A-Z]*[0-9])(?=[0-9]*[A-Z])[A-Z0-9]{20,}=*$", 3.4),
)

#: Strings that look random and are none: placeholders, runs of the alphabet, content addresses of packages.
ALLOWED = (
    r"(?i)example|placeholder|changeme|your[_-]?(key|token|secret)|xxxx",
    r"(?i)0123456789|abcdefghij",
    r"^sha(256|384|512)-",
)


def _located(text: Column, pattern: str) -> Column:
    """Every match of ``pattern``, left to right without overlap, as (start, value)."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    pairs = F.arrays_zip(found.alias("value"), F.transform(
        F.slice(between, F.lit(1), F.size(found)), F.length).alias("gap"))
    state = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,value:string>>").alias("out"))
    step = lambda s, p: F.struct(
        (s["at"] + p["gap"] + F.length(p["value"])).alias("at"),
        F.concat(s["out"], F.array(F.struct((s["at"] + p["gap"]).alias("start"), p["value"].alias("value")))).alias("out"))
    return F.aggregate(pairs, state, step, lambda s: s["out"])


def _spans(located: Column, rank: int, kind: str) -> Column:
    return F.transform(located, lambda m: F.struct(
        m["start"].alias("start"), F.lit(rank).alias("rank"),
        (m["start"] + F.length(m["value"])).alias("end"), F.lit(kind).alias("kind")))


def _long_enough(located: Column) -> Column:
    return F.filter(located, lambda m: F.length(F.regexp_extract(m["value"], ASSIGNED, 1)) >= LEAST_ASSIGNED)


def peak_entropy(value: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy of any ``window`` consecutive characters of ``value``.

    The window keeps a count per symbol, several of them packed into one whole number.  A
    step adds one character and drops one, and corrects the sum of ``n * log2(n)`` by these two
    counts alone.  ``window`` is 30 at most.
    """
    weight = F.array(*(F.lit(n * math.log2(n) if n else 0.0) for n in range(window + 2)))
    units = F.array(*(F.lit(1 << 5 * k).cast("long") for k in range(PACKED)))
    codes = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(SYMBOLS), c))
    zero = F.struct(F.array_repeat(F.lit(0).cast("long"), len(SYMBOLS) // PACKED + 1).alias("counts"),
                    F.lit(0.0).alias("sum"), F.lit(1e9).alias("least"))
    symbol = lambda code: F.struct((code / PACKED).cast("int").alias("at"), F.get(units, (code % PACKED).cast("int")).alias("unit"))

    def slide(all_codes: Column) -> Column:
        steps = F.transform(all_codes, lambda c, i: F.struct(
            symbol(c).alias("new"), F.when(i >= window, symbol(F.get(all_codes, i - window))).alias("old"), i.alias("i")))
        part = lambda c, k: F.when(k == c["at"], c["unit"]).otherwise(0)

        def step(s: Column, p: Column) -> Column:
            new, old = p["new"], p["old"]
            count = lambda c: F.call_function("div", F.get(s["counts"], c["at"]), c["unit"]).bitwiseAND(31).cast("int")
            gain = lambda c, by: F.get(weight, count(c) + by) - F.get(weight, count(c))
            total = F.when(new.eqNullSafe(old), s["sum"]).otherwise(s["sum"] + gain(new, 1) + F.coalesce(gain(old, -1), F.lit(0.0)))
            counts = F.transform(s["counts"], lambda n, k: n + part(new, k) - part(old, k))
            return F.struct(counts.alias("counts"), total.alias("sum"), F.when(
                p["i"] >= window - 1, F.least(s["least"], total)).otherwise(s["least"]).alias("least"))

        return F.aggregate(steps, zero, step, lambda s: F.lit(math.log2(window)) - s["least"] / window)

    return F.transform(F.array(codes), slide)[0]


def _is_random(value: Column) -> Column:
    """Whether a string of one character class reaches that class's entropy and is on no allow-list.

    A long string is measured stretch by stretch until one is random enough; a stretch goes on
    far enough for the windows that start in it.  With n different characters it has an entropy of
    log2(n) at most, which passes over long patterns.
    """
    least = F.lit(None).cast("double")
    for pattern, bits in reversed(CLASSES):
        least = F.when(value.rlike(pattern), F.lit(bits)).otherwise(least)
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | value.rlike(pattern)
    ahead = f"(?=(.{{{WINDOW},{STRETCH + WINDOW - 1}}})).{{1,{STRETCH}}}"
    stretches = F.regexp_extract_all(value, F.lit(ahead), F.lit(1))

    def reached(bits: Column) -> Column:
        varied = lambda s: F.size(F.array_distinct(F.split(s, ""))) >= F.pow(F.lit(2), bits)
        return F.exists(stretches, lambda s: F.when(varied(s), peak_entropy(s) >= bits).otherwise(False))

    # The transform works out the class of the whole string once, not once a stretch.
    return F.when(least.isNull() | allowed, F.lit(False)).otherwise(F.transform(F.array(least), reached)[0])


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``base_spans`` (known forms) and ``secret_spans`` (these and random strings) to ``docs``.

    Both are sorted by start, then kind.  A random string inside a span of a known
    form is not listed again.  A null or empty text has no spans.  Columns of
    ``docs`` with these names are replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")
    known = []
    for rank, (kind, pattern) in enumerate(FORMS):
        located = _located(body, pattern)
        # Most texts hold no such string at all; a plain search passes over them.
        likely = body.rlike(pattern)
        if kind == "assign":
            located = _long_enough(located)
            named = [F.contains(F.lower(body), F.lit(name)) for name in NAMES]
            likely = (named[0] | named[1] | named[2] | named[3]) & body.rlike(
                pattern.replace("]+)", "]{%d})" % LEAST_ASSIGNED))
        known.append(F.when(likely, _spans(located, rank, kind)).otherwise(none))
    found = docs.withColumn("base_spans", F.array_sort(F.concat(*known)))
    random = _spans(F.filter(_located(body, CANDIDATE), lambda m: _is_random(m["value"])), len(FORMS), "entropy")
    random = F.when(body.rlike(CANDIDATE), random).otherwise(none)
    new = F.filter(random, lambda r: ~F.exists("base_spans", lambda b: (b["start"] <= r["start"]) & (r["end"] <= b["end"])))
    return found.withColumn("secret_spans", settled(F.array_sort(F.concat("base_spans", new))))


def span_list(spans: Column) -> Column:
    """Spans as one string, ``kind:start:end`` joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(text: Column, spans: Column, mask: str = "[SECRET]") -> Column:
    """``text`` with each stretch covered by the sorted ``spans`` replaced by ``mask``."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    step = lambda s, p: F.struct(
        F.greatest(s["at"], p["end"]).alias("at"),
        F.when((p["start"] < s["at"]), s["out"]).otherwise(F.concat(
            s["out"], F.substring(text, s["at"] + 1, p["start"] - s["at"]), F.lit(mask))).alias("out"))
    masked = F.aggregate(spans, start, step, lambda s: F.concat(
        s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, masked).otherwise(text)
