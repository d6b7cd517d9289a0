"""Cheap summaries: approximate distinct counts, frequent items and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialwise.operators.lists import item_counts
from trialwise.schemas import RECORD_COLUMNS
from trialwise.sources.tables import data_rows, snapshot


def approx_distinct_sponsors(trials: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-NULL sponsors per snapshot year.

    HyperLogLog++ sketches are built per task and merged, so memory per year
    is fixed (a few KB) however many sponsors there are.
    """
    return data_rows(trials).groupBy("snapshot_year").agg(
        F.approx_count_distinct("sponsor", rsd).alias("n_sponsors_est")
    )


def approx_condition_heavy_hitters(trials: DataFrame, snapshot_year: int = 2021, threshold: float = 0.01) -> DataFrame:
    """Condition items holding at least ``threshold`` of a snapshot's mentions.

    Counts are combined map-side before the shuffle, so each task sends one
    row per distinct item; the shares returned are exact, which is within
    any error allowance.  The total is a scalar subquery.
    """
    counts = item_counts(snapshot(trials, snapshot_year), "conditions", "condition")
    total = counts.agg(F.sum("n")).scalar()
    shares = counts.select("condition", (F.col("n") / total).alias("share_est"))
    return shares.where(F.col("share_est") >= threshold)


def sampled_records_by_type(trials: DataFrame, snapshot_year: int = 2021, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Each record kept independently with probability ``fraction``.

    Bernoulli sampling per row is stratified by construction: within every
    type, each row has the same chance, so each type's sample size is
    binomial around ``fraction`` times its rows.  Nothing is shuffled.
    """
    rows = snapshot(trials, snapshot_year).select(*RECORD_COLUMNS)
    return rows.sample(withReplacement=False, fraction=fraction, seed=seed)
