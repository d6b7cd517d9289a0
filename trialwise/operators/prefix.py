"""Running totals over an ordered column without a single-partition window.

A window ordered over the whole table would move every row into one task.
Instead rows are cut into blocks of consecutive order values: block totals
are summed (one small row per block), each block's starting offset comes
from a window over those block rows only, and the running total inside a
block is a window partitioned by block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialwise.operators.joins import broadcast_if_small

DEFAULT_BLOCK = 1 << 20


def running_total(
    df: DataFrame,
    order_col: str,
    value_col: str,
    out_col: str,
    partition_by: tuple[str, ...] = (),
    block_size: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Add ``out_col``: the inclusive running sum of ``value_col`` ordered by
    the integral ``order_col`` (within ``partition_by`` groups, if given).

    ``order_col`` values must be unique within a group; they need not be
    dense.  Work per task is bounded by ``block_size`` rows.
    """
    keys = list(partition_by)
    blocked = df.withColumn("__block", F.floor(F.col(order_col) / F.lit(block_size)))
    totals = blocked.groupBy(*keys, "__block").agg(F.sum(value_col).alias("__block_total"))
    over_blocks = Window.partitionBy(*keys).orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys, "__block", F.coalesce(F.sum("__block_total").over(over_blocks), F.lit(0)).alias("__offset")
    )
    in_block = Window.partitionBy(*keys, "__block").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    local = blocked.withColumn("__local", F.sum(value_col).over(in_block))
    joined = local.join(broadcast_if_small(offsets), [*keys, "__block"], "left")
    return joined.withColumn(out_col, F.col("__local") + F.col("__offset")).drop("__block", "__local", "__offset")
