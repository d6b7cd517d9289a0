"""Joins between registry records and the lookup tables.

The lookup sides (distinct terms, parent companies) are small but are never
assumed to be: :func:`broadcast_if_small` checks a row bound before hinting a
broadcast and otherwise leaves the choice to the planner (sort-merge join with
adaptive skew handling).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Default bounds for broadcasting a lookup side (lookup rows are a few short
# strings, so a million rows keeps a broadcast in the tens of megabytes).
BROADCAST_MAX_ROWS = 1_000_000
BROADCAST_MAX_BYTES = 64 << 20
# In-memory rows take several times their compressed size on disk.
_EXPANSION = 8


def estimated_bytes(df: DataFrame) -> int | None:
    """The optimizer's size estimate of ``df`` (an upper bound for scans,
    projections and aggregations of files), or None when unknown."""
    try:
        return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    except Exception:
        return None


def broadcast_if_small(
    df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES
) -> DataFrame:
    """Hint a broadcast only when ``df`` is provably small.

    First the optimizer's size estimate is checked (no job runs); when that
    cannot decide, rows are counted, reading at most ``max_rows + 1`` of them,
    so the check stays cheap even when the bound fails.  Otherwise the planner
    keeps a shuffle join.
    """
    size = estimated_bytes(df)
    if size is not None and size * _EXPANSION <= max_bytes:
        return F.broadcast(df)
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def join_inner(left: DataFrame, right: DataFrame, lkey: str, rkey: str) -> DataFrame:
    """Every matching pair; NULL keys never match."""
    return left.join(right, left[lkey] == right[rkey], "inner")


def join_left(left: DataFrame, right: DataFrame, lkey: str, rkey: str) -> DataFrame:
    """Left rows with their matches, NULL-padded when there are none."""
    return left.join(right, left[lkey] == right[rkey], "left")


def join_anti(left: DataFrame, right: DataFrame, lkey: str, rkey: str) -> DataFrame:
    """Left rows with no match.  A NULL left key never matches, so it stays."""
    keys = right.select(F.col(rkey).alias("__key")).where(F.col("__key").isNotNull()).distinct()
    return left.join(keys, left[lkey] == keys["__key"], "left_anti")


def subtract_keep_duplicates(left: DataFrame, right: DataFrame, lkey: str, rkey: str) -> DataFrame:
    """Remove every left row whose key occurs on the right, comparing NULL
    as a value, and keep all copies of the other rows.

    This is neither EXCEPT (which would collapse duplicates) nor EXCEPT ALL
    (which would remove one copy per match).
    """
    keys = right.select(F.col(rkey).alias("__key")).distinct()
    return left.join(keys, left[lkey].eqNullSafe(keys["__key"]), "left_anti")


def flag_membership(left: DataFrame, lkey: str, right: DataFrame, rkey: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: does the left key occur among the right keys?

    NULL keys are never members.  The right side is reduced to distinct
    non-NULL keys first, so the join cannot fan out.
    """
    keys = (
        right.select(F.col(rkey).alias("__key"))
        .where(F.col("__key").isNotNull())
        .distinct()
        .withColumn("__hit", F.lit(True))
    )
    out = left.join(keys, left[lkey] == keys["__key"], "left")
    return out.withColumn(flag, F.coalesce(F.col("__hit"), F.lit(False))).drop("__key", "__hit")
