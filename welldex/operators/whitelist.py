"""Evidence counting and the well whitelist.

A well is accepted when enough of its bound rows sit in trusted folders.  The
counts are one partial aggregation over the bound catalog; the curated list is
small, so the planner broadcasts it in joins by its measured size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import rules
from ..functions.text import strip
from ..functions.wellid import is_canonical
from ..session import settled
from ..sources.catalog import whitelist_ids

_SIX = ("path", "name", "type", "ext_norm", "top_folder", "tags")


def _trusted_flag(folders) -> F.Column:
    # The cheap folder test comes first, so the well is only looked at in trusted folders.
    return F.col("top_folder").isin(list(folders)) & (strip("well_final") != "")


def trusted_evidence(bound: DataFrame, folders=rules.TRUSTED_FOLDERS) -> DataFrame:
    """Bound rows with a non-empty well in one of the trusted folders (exact names)."""
    return bound.where(_trusted_flag(folders)).select(*_SIX, "well_final")


def trusted_counts(bound: DataFrame, folders=rules.TRUSTED_FOLDERS,
                   keep_unbound: bool = False) -> DataFrame:
    """Trusted rows per stripped well: ``well_id, trusted_rows``.

    Rows are filtered on the stored folder only and grouped by well.  The group
    of unbound rows (``""``) is dropped afterwards unless ``keep_unbound``; over
    a lazily bound input, the optimizer moves that filter below the aggregation
    and into the binding, so callers binding on the fly keep the group and drop
    it from the (small) result themselves.
    """
    counts = (bound.where(F.col("top_folder").isin(list(folders)))
              .groupBy(strip("well_final").alias("well_id"))
              .agg(F.count(F.lit(1)).alias("trusted_rows")))
    return counts if keep_unbound else counts.where(F.col("well_id") != "")


def build_whitelist(bound: DataFrame, min_rows: int = rules.MIN_TRUSTED_ROWS,
                    folders=rules.TRUSTED_FOLDERS) -> DataFrame:
    """Wells with at least ``min_rows`` trusted rows (folders and copies count)."""
    return trusted_counts(bound, folders).where(F.col("trusted_rows") >= min_rows)


def dropped_candidates(bound: DataFrame, min_rows: int = rules.MIN_TRUSTED_ROWS, k: int = 50,
                       folders=rules.TRUSTED_FOLDERS) -> DataFrame:
    """The ``k`` largest counts below the threshold, ties by well id, ranked from 1."""
    below = trusted_counts(bound, folders).where(F.col("trusted_rows") < min_rows)
    top = below.orderBy(F.desc("trusted_rows"), F.asc("well_id")).limit(k)
    w = Window.orderBy(F.desc("trusted_rows"), F.asc("well_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "well_id", "trusted_rows")


def keep_whitelisted(bound: DataFrame, listed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Bound rows whose stripped ``well_final`` is listed; ``well`` is that value.

    ``listed`` holds ``well_id`` values; they are stripped and de-duplicated, so a
    row appears once however often its id is listed.  This is a left-semi join.
    """
    ids = whitelist_ids(listed)
    rows = bound.withColumn("well", settled(strip("well_final")))  # the join's filter must not bind rows again
    return rows.join(ids, rows["well"] == ids["well_id"], "left_semi").select(*_SIX, "well", *keep)


def well_list_audit(bound: DataFrame, well_list: DataFrame, min_rows: int = rules.MIN_TRUSTED_ROWS,
                    folders=rules.TRUSTED_FOLDERS) -> DataFrame:
    """Per listed id: is it a valid id, its bound and trusted row counts, does it pass."""
    ids = whitelist_ids(well_list)
    counts = (bound.groupBy(strip("well_final").alias("well_id"))
              .agg(F.count(F.lit(1)).alias("bound_rows"),
                   F.count_if(F.col("top_folder").isin(list(folders))).alias("trusted_rows")))
    out = ids.join(counts, "well_id", "left")
    bound_rows = F.coalesce("bound_rows", F.lit(0)).cast("bigint")
    trusted = F.coalesce("trusted_rows", F.lit(0)).cast("bigint")
    return out.select("well_id", is_canonical("well_id").alias("valid"),
                      bound_rows.alias("bound_rows"), trusted.alias("trusted_rows"),
                      (trusted >= min_rows).alias("passes"))
