"""Sponsors and penalties: which sponsors are drug companies, their
records, stopped studies and penalty totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialwise.functions.amounts import parse_amount
from trialwise.functions.text import name_key
from trialwise.operators.joins import broadcast_if_small, flag_membership, subtract_keep_duplicates
from trialwise.operators.ranking import top_k
from trialwise.plans.registry import STOPPED_STATUSES, parent_companies
from trialwise.sources.tables import snapshot

_DATA = "NOT coalesce(lower(id) = 'id', false)"
KEY_SQL = r"lower(regexp_replace({c}, '^[\s\p{{Z}}\x0B\x85]+|[\s\p{{Z}}\x0B\x85]+$', '', 'g'))"
_AMOUNT_SQL = (
    "CASE WHEN regexp_full_match(replace(replace({c}, '$', ''), ',', ''), '[0-9]+') "
    "THEN TRY_CAST(replace(replace({c}, '$', ''), ',', '') AS BIGINT) END"
)


def _sponsor_counts(trials: DataFrame, snapshot_year: int) -> DataFrame:
    return snapshot(trials, snapshot_year).groupBy("sponsor").agg(F.count(F.lit(1)).alias("n"))


def non_pharma_sponsors_null_safe(trials: DataFrame, pharma: DataFrame, snapshot_year: int = 2021) -> DataFrame:
    """Records per sponsor after removing every sponsor value found among
    parent companies, NULL compared as a value; all copies of the rest stay."""
    counts = _sponsor_counts(trials, snapshot_year)
    parents = broadcast_if_small(pharma.select("parent_company").distinct())
    kept = subtract_keep_duplicates(counts, parents, "sponsor", "parent_company")
    return kept.orderBy(F.col("n").desc(), F.col("sponsor").asc_nulls_last())


NON_PHARMA_SPONSORS_NULL_SAFE_SQL = f"""
SELECT sponsor, count(*) AS n FROM trials t
WHERE snapshot_year = 2021 AND {_DATA}
  AND NOT EXISTS (SELECT 1 FROM pharma p WHERE p.parent_company IS NOT DISTINCT FROM t.sponsor)
GROUP BY sponsor ORDER BY n DESC, sponsor NULLS LAST
"""


def normalized_non_pharma_sponsors(
    trials: DataFrame, pharma: DataFrame, snapshot_year: int = 2021, k: int = 10
) -> DataFrame:
    """Non-drug-company sponsors compared by trimmed, lower-cased name."""
    rows = snapshot(trials, snapshot_year).where(F.col("sponsor").isNotNull())
    counts = rows.groupBy(name_key("sponsor").alias("sponsor_key")).agg(F.count(F.lit(1)).alias("n"))
    parent_keys = broadcast_if_small(parent_companies(pharma).select(name_key("parent_company").alias("k")).distinct())
    kept = counts.join(parent_keys, counts["sponsor_key"] == parent_keys["k"], "left_anti")
    return top_k(kept, k, "n", "sponsor_key")


NORMALIZED_NON_PHARMA_SPONSORS_SQL = f"""
SELECT {KEY_SQL.format(c='sponsor')} AS sponsor_key, count(*) AS n FROM trials
WHERE snapshot_year = 2021 AND {_DATA} AND sponsor IS NOT NULL
  AND {KEY_SQL.format(c='sponsor')} NOT IN (
      SELECT {KEY_SQL.format(c='parent_company')} FROM pharma WHERE parent_company IS NOT NULL)
GROUP BY 1 ORDER BY n DESC, sponsor_key LIMIT 10
"""


def sponsor_status_profile(trials: DataFrame, pharma: DataFrame, snapshot_year: int = 2021) -> DataFrame:
    """Every sponsor's records, completed and stopped studies, stop rate and
    whether it is a listed parent company."""
    status = F.col("status")
    profile = snapshot(trials, snapshot_year).groupBy("sponsor").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(status == "Completed").alias("n_completed"),
        F.count_if(status.isin(*STOPPED_STATUSES)).alias("n_stopped"),
    )
    profile = profile.withColumn("stop_rate", F.col("n_stopped") / F.col("n_rows"))
    return flag_membership(profile, "sponsor", broadcast_if_small(parent_companies(pharma)), "parent_company", "is_pharma")


SPONSOR_STATUS_PROFILE_SQL = f"""
SELECT sponsor, count(*) AS n_rows,
       count(*) FILTER (WHERE status = 'Completed') AS n_completed,
       count(*) FILTER (WHERE status IN ('Withdrawn', 'Terminated')) AS n_stopped,
       (count(*) FILTER (WHERE status IN ('Withdrawn', 'Terminated'))) / count(*) AS stop_rate,
       coalesce(sponsor IN (SELECT parent_company FROM pharma WHERE parent_company IS NOT NULL), false) AS is_pharma
FROM trials WHERE snapshot_year = 2021 AND {_DATA}
GROUP BY sponsor
"""


def pharma_sponsor_penalties(pharma: DataFrame, trials: DataFrame, snapshot_year: int = 2021) -> DataFrame:
    """Per parent company: penalties, their total, and the snapshot's records
    it sponsors (and how many of them stopped)."""
    penalties = (
        pharma.where(F.col("parent_company").isNotNull())
        .groupBy("parent_company")
        .agg(
            F.count(F.lit(1)).alias("n_penalties"),
            F.sum(parse_amount("penalty_amount")).alias("total_penalty"),
        )
    )
    sponsored = snapshot(trials, snapshot_year).groupBy("sponsor").agg(
        F.count(F.lit(1)).alias("n_trials"),
        F.count_if(F.col("status").isin(*STOPPED_STATUSES)).alias("n_stopped"),
    )
    joined = penalties.join(sponsored, penalties["parent_company"] == sponsored["sponsor"], "left")
    return joined.select(
        "parent_company",
        "n_penalties",
        "total_penalty",
        F.coalesce(F.col("n_trials"), F.lit(0)).alias("n_trials"),
        F.coalesce(F.col("n_stopped"), F.lit(0)).alias("n_stopped"),
    )


PHARMA_SPONSOR_PENALTIES_SQL = f"""
WITH p AS (SELECT parent_company, count(*) AS n_penalties,
                  CAST(sum({_AMOUNT_SQL.format(c='penalty_amount')}) AS BIGINT) AS total_penalty
           FROM pharma WHERE parent_company IS NOT NULL GROUP BY 1),
t AS (SELECT sponsor, count(*) AS n_trials,
             count(*) FILTER (WHERE status IN ('Withdrawn', 'Terminated')) AS n_stopped
      FROM trials WHERE snapshot_year = 2021 AND {_DATA} GROUP BY 1)
SELECT parent_company, n_penalties, total_penalty,
       coalesce(n_trials, 0) AS n_trials, coalesce(n_stopped, 0) AS n_stopped
FROM p LEFT JOIN t ON t.sponsor = p.parent_company
"""


def penalties_by_year_group(pharma: DataFrame) -> DataFrame:
    """Penalties and summed amounts per (penalty year, offence group)."""
    adjusted = "penalty_amount_adjusted_for_eliminating_multiple_counting"
    totals = pharma.groupBy("penalty_year", "offense_group").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(parse_amount("penalty_amount")).alias("total_amount"),
        F.sum(parse_amount(adjusted)).alias("total_adjusted"),
    )
    return totals.orderBy(F.col("penalty_year").asc_nulls_last(), F.col("offense_group").asc_nulls_last())


PENALTIES_BY_YEAR_GROUP_SQL = f"""
SELECT penalty_year, offense_group, count(*) AS n,
       CAST(sum({_AMOUNT_SQL.format(c='penalty_amount')}) AS BIGINT) AS total_amount,
       CAST(sum({_AMOUNT_SQL.format(c='penalty_amount_adjusted_for_eliminating_multiple_counting')}) AS BIGINT)
         AS total_adjusted
FROM pharma GROUP BY 1, 2 ORDER BY 1 NULLS LAST, 2 NULLS LAST
"""
