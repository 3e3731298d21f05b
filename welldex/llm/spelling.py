"""Group the spelling variants of words: find all pairs one edit apart by grams of variable length.

A gram is the start or the end of a word.  Starts and ends that more than ``FREQUENT``
words share are too common to search by, so a word's gram is its shortest start, or end,
that is rarer.  One edit affects a gram only if it falls inside it.  So two words one edit
apart share the first gram, or the last one, unless the edit falls into both.  For just
these edits, what stands before and what stands after is common on its own; the lists of
both are merged by searching for the two together.  Every list is short, and every pair
found is verified.

Which grams are frequent is a table of bits with a fixed size.  Grams that share a bit count
together.  That only makes some grams longer, in all words alike, so no pair is lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import written
from ..shipping import ship_by_value

#: Letters of a word; white space, digits and marks end it.
RUN = r"[A-Za-zÀ-ÿ]"
#: Words that may share a gram that is searched by itself.
FREQUENT = 12
#: Code points in the shortest gram.
SHORTEST = 3
#: Bits for all grams: 8 MB.
BITS = 1 << 26


def text_words(docs: DataFrame, text: str = "text", least: int = 7) -> DataFrame:
    """One row per word of ``least`` letters or more, with A to Z in lower case, beside the columns of ``docs``.

    A null text has no words.  The new column is called ``word``.
    """
    runs = F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit(f"{RUN}{{{least},}}"), F.lit(0))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    rest = [c for c in docs.columns if c not in (text, "word")]
    return docs.select(*rest, F.explode(runs).alias("word")).withColumn("word", F.translate("word", upper, upper.lower()))


def starts_and_ends(word: str) -> tuple[list[int], list[int]]:
    """The bits of the word's starts and of its ends, from the shortest gram to the whole word."""
    sizes = range(SHORTEST, len(word) + 1)
    return ([crc32(word[:k].encode()) % BITS for k in sizes], [crc32(word[-k:].encode(), 1) % BITS for k in sizes])


def _gram_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bits = [b for word in batch["word"].to_pylist() for side in starts_and_ends(word) for b in side]
        bit, n = np.unique(np.array(bits, np.int64), return_counts=True)
        yield pa.RecordBatch.from_pydict({"bit": bit, "n": n})


def frequent_grams(words: DataFrame, frequent: int) -> bytes:
    """One bit per gram, set if more than ``frequent`` words share it."""
    common = words.select("word").mapInArrow(_gram_bits, "bit long, n long").groupBy("bit").agg(F.sum("n").alias("n")).where(F.col("n") > frequent)
    table = bytearray(BITS // 8)
    blocks = common.groupBy(F.bitmap_bucket_number(F.col("bit") + 1).alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(F.col("bit") + 1)).alias("bits"))
    for r in blocks.toLocalIterator():
        table[(r.block - 1) * len(r.bits):r.block * len(r.bits)] = r.bits
    return bytes(table)


def search_keys(word: str, frequent: bytes) -> set[str]:
    """What a word is searched by: its rare start, its rare end, and the word without each letter that lies in both.

    Where an edit can fall into both, the word itself is a key too: it is what a word with one letter more leaves.
    """
    keys, reach = set(), []
    for side, bits in zip("<>", starts_and_ends(word)):
        size = next((SHORTEST + i for i, b in enumerate(bits) if not frequent[b >> 3] >> (b & 7) & 1), None)
        if size is not None:
            keys.add(side + (word[:size] if side == "<" else word[-size:]))
        reach.append(size or len(word) + 1)
    first, last = reach
    n = len(word)
    keys.update(word[:at] + word[at + 1:] for at in range(max(0, n - last), min(n, first)))
    if first + last > n + 1:
        keys.add(word)
    return keys


def _searched(frequent):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = frequent.value
        for batch in batches:
            keys = [list(search_keys(word, table)) for word in batch["word"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys, pa.list_(pa.string()))], [*batch.schema.names, "keys"])
    return run


def near_words(words: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """Each pair of ``words`` (distinct ``word``, ``n``) one edit apart, from either side: ``word``, ``near``, ``near_n``."""
    table = words.sparkSession.sparkContext.broadcast(frequent_grams(words, frequent))
    keyed = (words.select("word", "n").mapInArrow(_searched(table), "word string, n long, keys array<string>")
             .select("word", "n", F.explode("keys").alias("key")).select(F.xxhash64("key").alias("key"), "word", "n"))
    other = keyed.select(F.col("key").alias("_key"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    pairs = (keyed.join(other, (F.col("key") == F.col("_key")) & (F.col("word") < F.col("near"))
                        & (F.levenshtein("word", "near", 1) == 1))
             .select("word", "n", "near", "near_n").distinct())
    sides = F.array(F.struct("word", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return pairs.select(F.explode(sides).alias("p")).select("p.*")


def follow_forms(forms: DataFrame, most: int) -> DataFrame:
    """The last form that each ``word`` leads to: ``word``, ``root``.

    ``forms`` holds ``word`` and its ``form``.  A chain has ``most`` steps at most; every pass doubles those followed.
    """
    chains = forms.select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(1, most)))):
        onward = chains.select(F.col("word").alias("_word"), F.col("root").alias("_root"))
        chains = written(chains.join(onward, F.col("root") == F.col("_word"), "left")
                         .select("word", F.coalesce("_root", "root").alias("root")), "forms")
    return chains


def group_variants(occurrences: DataFrame, word: str = "word", least: int = 2, times: int = 10,
                   frequent: int = FREQUENT) -> DataFrame:
    """Lead rare spellings to the usual one.

    Takes one row per occurrence and keeps words that occur ``least`` times.  A word's form is the most
    frequent word one inserted, deleted or replaced letter away, if that occurs ``times`` as often; on a
    tie, the first by code point.  Returns ``word``, ``form``, ``root`` (the last form reached), ``n``,
    ``n_near`` (words one edit away) and ``form_n``.  Null words are passed over.
    """
    counted = occurrences.select(F.col(word).alias("word")).where("word is not null").groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    words = written(counted.where(F.col("n") >= least), "words")
    near = near_words(words, frequent).groupBy(F.col("word").alias("_word")).agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    usual = -F.col("best.less") >= times * F.col("n")
    formed = written(words.join(near, F.col("word") == F.col("_word"), "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.less")).alias("form_n")), "formed")
    # Counts grow by ``times`` with each step, which bounds the chains.
    top = formed.agg(F.max("n")).first()[0] or 1
    roots = follow_forms(formed.where("form is not null"), int(math.log(top, times)) + 1).withColumnRenamed("word", "_word")
    return formed.join(roots, F.col("word") == F.col("_word"), "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


ship_by_value(__name__)
