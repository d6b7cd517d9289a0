"""Ordering, top-k and rank-based filters.

Every ranking breaks ties on the key ascending (NULL last), so results are
stable.  ``orderBy`` followed by ``limit`` plans as TakeOrderedAndProject: each
partition keeps its own top k and only those rows reach the final task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _names(keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def rank_order(measures, keys) -> list[Column]:
    """Measures descending, then keys ascending with NULL last."""
    return [F.col(m).desc() for m in _names(measures)] + [
        F.col(k).asc_nulls_last() for k in _names(keys)
    ]


def sort_desc(df: DataFrame, measure="n", tie_keys=()) -> DataFrame:
    """Global sort by a count, largest first, ties by key."""
    return df.orderBy(*rank_order(measure, tie_keys))


def top_k(df: DataFrame, k: int, measure="n", tie_keys=()) -> DataFrame:
    """The first ``k`` rows of :func:`sort_desc`."""
    return sort_desc(df, measure, tie_keys).limit(k)


def first_row(df: DataFrame, measure="n", tie_keys=()) -> DataFrame:
    """The single top-ranked row (no rows for empty input)."""
    return top_k(df, 1, measure, tie_keys)


def exclude_top_row(df: DataFrame, measure="n", tie_keys=()) -> DataFrame:
    """Every row except the top-ranked one, whatever its value.

    The top row is found with a distributed top-1 and removed with a
    null-safe anti join against that one broadcast row.
    """
    keys = _names(tie_keys) + _names(measure)
    top = F.broadcast(first_row(df, measure, tie_keys).select(*keys))
    cond = [df[c].eqNullSafe(top[c]) for c in keys]
    return df.join(top, cond, "left_anti")


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    k: int,
    measure="n",
    tie_keys=(),
    rank_col: str = "rank",
) -> DataFrame:
    """Keep ranks 1..k within each group (no shared ranks).

    ``row_number() <= k`` lets Spark insert a partial WindowGroupLimit before
    the shuffle, so a group never sends more than k rows per partition.
    """
    w = Window.partitionBy(*_names(group)).orderBy(*rank_order(measure, tie_keys))
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def sort_by_lookup(df: DataFrame, col: str, ordered_values: Sequence[str]) -> DataFrame:
    """Sort by the position of ``col`` in ``ordered_values``; values that are
    not listed go last, in code-point order."""
    pos = F.array_position(F.array(*[F.lit(v) for v in ordered_values]), F.col(col))
    return df.orderBy(F.nullif(pos, F.lit(0)).asc_nulls_last(), F.col(col).asc_nulls_last())


def sort_by_hidden_key(df: DataFrame, sort_exprs: Sequence[Column], cols: Sequence[str]) -> DataFrame:
    """Sort on expressions that are not part of the output."""
    return df.orderBy(*sort_exprs).select(*cols)
