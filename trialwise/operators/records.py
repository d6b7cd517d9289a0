"""Selecting one record among several: repeats, re-deliveries, snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialwise.schemas import RECORD_COLUMNS


def record_tiebreak(*columns: str) -> list[Column]:
    """Latest load first, then the smallest record text, NULL first.

    If only ``columns`` of the record are wanted, its text is compared as far as the last
    of them: records equal up to there have the same values in all of them.
    """
    compared = max((RECORD_COLUMNS.index(c) + 1 for c in columns), default=len(RECORD_COLUMNS))
    return [F.col("loaded_at").desc()] + [F.col(c).asc_nulls_first() for c in RECORD_COLUMNS[:compared]]


def pick_one(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    rank_col: str = "__rn",
    cluster_by: Sequence[str] | None = None,
) -> DataFrame:
    """Keep the first row per key under ``order``.

    Planned as a window with ``row_number() = 1``: one shuffle on the keys,
    and Spark's partial WindowGroupLimit keeps one row per key and partition
    before that shuffle.  ``cluster_by`` (a subset of ``keys``) hash-partitions
    on fewer columns instead, so later windows or aggregations on those
    columns reuse the same partitioning without another shuffle.
    """
    if cluster_by:
        df = df.repartition(*cluster_by)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) == 1).drop(rank_col)


def record_per_snapshot(df: DataFrame, cluster_by_id: bool = False) -> DataFrame:
    """One record per (id, snapshot_year): latest loaded_at, then the
    smallest nine text columns, NULL first.

    With ``cluster_by_id`` the rows are partitioned by id alone, for plans
    that go on to compare an id's snapshots.
    """
    return pick_one(df, ["id", "snapshot_year"], record_tiebreak(), cluster_by=["id"] if cluster_by_id else None)


def newest_record(df: DataFrame, *columns: str) -> DataFrame:
    """One record per id: its largest snapshot year, then as
    :func:`record_per_snapshot` within that year.  ``columns`` are those wanted of it,
    if not all."""
    return pick_one(df, ["id"], [F.col("snapshot_year").desc()] + record_tiebreak(*columns))


def distinct_records(df: DataFrame, cols: Sequence[str] = RECORD_COLUMNS) -> DataFrame:
    """Whole-record duplicates removed; NULL equals NULL."""
    return df.select(*cols).distinct()
