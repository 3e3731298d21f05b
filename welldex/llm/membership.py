"""Drop most rows that a join would drop anyway, before they are shuffled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Marks for 2^26 hash values take 8 MB, however many members there are.
MARKS = 1 << 26


def _mark(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(MARKS)) + 1


def likely_members(rows: DataFrame, key: str, members: DataFrame, member: str) -> DataFrame:
    """The ``rows`` whose ``key`` is in ``members``, and a few others.

    Each member sets one bit of a bitmap of fixed size, which is broadcast.  No member is
    lost.  Others pass if they share a member's bit, so the exact join must follow;
    with far more than ``MARKS`` members nearly all rows pass.
    """
    place = F.bitmap_bit_position(_mark(member))
    marks = (members.groupBy(F.bitmap_bucket_number(_mark(member)).alias("_bucket"))
             .agg(F.bitmap_construct_agg(place).alias("_bits")))
    place = F.bitmap_bit_position(_mark(key))
    byte = F.conv(F.hex(F.substring("_bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    chosen = byte.bitwiseAND(F.pow(F.lit(2), place % 8).cast("int")) != 0
    return (rows.join(F.broadcast(marks), F.bitmap_bucket_number(_mark(key)) == F.col("_bucket"))
            .where(chosen).select(rows.columns))
