"""Mix sources to target weights in equal blocks, exact to the word.

A source's documents are cut into blocks of about ``BLOCK`` words.  The mix is made of such
blocks: the next one always goes to the source with the highest quotient
``target / (2 * its blocks so far + 1)``.  Cut into equal stretches, this sequence gives every shard of
the mix its own whole number of blocks from each source.  Which blocks these are is
drawn by a seeded hash.  A source's last block is taken in part, so that every source comes
within a word of its target, however small it is beside the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from . import text as T
from .order import running_total

WEIGHTS = (5, 2, 1)
#: Words in a block; its last document may go beyond.
BLOCK = 4096


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """Add ``weight`` and ``target`` to one row per source (``source``, ``source_size``).

    Sources take the ``weights`` in turn, by code point with null last.  The
    targets add up to ``share`` of all words.  None exceeds ``most`` times its
    source; what that cuts off is shared again by weight.
    """
    turn = Window.orderBy(F.col("source").asc_nulls_last())
    ranked = sizes.withColumn("weight", F.get(F.array(*map(F.lit, weights)),
                                              (F.row_number().over(turn) - 1) % len(weights)))
    ranked = ranked.withColumn("_cap", most * F.col("source_size"))
    # Sources fill up in the order of cap / weight.  With the first k of them full, the others
    # get (total - their caps) / (weights left) per weight; the right k gives the highest value.
    full = (Window.orderBy(F.col("_cap") / F.col("weight"), F.col("source").asc_nulls_last())
            .rowsBetween(Window.unboundedPreceding, -1))
    everything = Window.partitionBy()
    total = share * F.sum("source_size").over(everything)
    left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(full), F.lit(0))
    level = (total - F.coalesce(F.sum("_cap").over(full), F.lit(0.0))) / left
    return (ranked.withColumn("_level", level)
            .withColumn("target", F.least("_cap", F.max("_level").over(everything) * F.col("weight")))
            .drop("_cap", "_level"))


def word_quotas(targets: DataFrame) -> DataFrame:
    """Add ``quota``, the whole number of words that each source gives, to ``targets``.

    Every source gets the whole part of its target.  The few words left go one each to
    the sources with the highest quotient among those whose target has a fraction.
    """
    everything = Window.partitionBy()
    whole = F.floor("target")
    left = F.round(F.sum("target").over(everything)) - F.sum(whole).over(everything)
    order = Window.orderBy((F.col("target") > whole).desc(), (F.col("target") / (2 * whole + 1)).desc(),
                           F.col("source").asc_nulls_last())
    return targets.withColumn("quota", (whole + (F.row_number().over(order) <= left).cast("int")).cast("long"))


def shard_of(block: Column, blocks: Column, shards: int) -> Column:
    """The shard, from 0, that a source's ``block``-th block (from 0) goes to, if the source gives ``blocks`` in all.

    Among all sources' blocks in the order of their quotients, this one stands ``(2 * block + 1) / (2 * blocks)``
    of the way along, whatever the source's target.
    """
    return F.least(F.lit(shards - 1), F.floor(shards * (2 * block + 1) / (2 * blocks))).cast("int")


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text: str = "text", source: str = "source",
                weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, most: int = 2,
                seed: int = 7, shards: int = 16) -> DataFrame:
    """How many words of each document the mix takes.

    Returns ``id_col``, ``source``, ``size`` (words), ``source_size``, ``target``, ``taken`` and ``shard``,
    the part of the mix that the document goes to first (null if it is not taken), one row per input row.
    A null text has no words, and null sources form a source.  A source's blocks stand in a seeded order; its
    quota is read from the start, over again when it exceeds the source, and stops at ``most`` times
    the source.  So at most one document per source is taken in part.
    """
    thin = docs.select(F.col(id_col), F.col(source).alias("source"), T.word_count(F.col(text)).alias("size"))
    line = running_total(thin, ["source", id_col, "size"], "size", "_at").drop("_at_all")
    drawn = line.withColumn("_drawn", F.xxhash64(F.lit(seed), "source", F.expr(f"_at div {BLOCK}")))
    placed = running_total(drawn, ["source", "_drawn", "_at", id_col, "size"], "size", "_start")
    sizes = placed.groupBy("source").agg(F.sum("size").alias("source_size"), F.min("_start").alias("_first"))
    targets = word_quotas(source_targets(sizes, weights, share, most))
    per_source = targets.select(F.col("source").alias("_source"), "source_size", "target", "_first", F.col("quota").alias("_quota"))
    at = F.col("_start") - F.col("_first")
    rounds = F.expr("_quota div greatest(source_size, 1)")
    rest = F.expr("_quota % greatest(source_size, 1)")
    part = F.greatest(F.lit(0), F.least(F.col("size"), rest - at))
    taken = (rounds * F.col("size") + part).cast("long")
    shard = shard_of(F.floor(at / BLOCK), F.greatest(F.lit(1), F.ceil(F.col("_quota") / BLOCK)), shards)
    return (placed.join(per_source, F.col("source").eqNullSafe(F.col("_source")))
            .select(id_col, "source", "size", "source_size", F.col("target").cast("double").alias("target"),
                    taken.alias("taken"), F.when(taken > 0, shard).alias("shard")))
