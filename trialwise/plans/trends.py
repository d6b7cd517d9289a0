"""Disease areas and sponsors across snapshots: hierarchy-root trends, stop
rates per root, and drug-company sponsors' recent penalties."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialwise.functions.amounts import parse_amount
from trialwise.functions.dates import is_month_text
from trialwise.functions.text import split_literal
from trialwise.operators.joins import broadcast_if_small
from trialwise.operators.lists import item_counts
from trialwise.plans.registry import STOPPED_STATUSES
from trialwise.sources.tables import data_rows, snapshot

_DATA = "NOT coalesce(lower(id) = 'id', false)"


def _term_roots(mesh: DataFrame, root_len: int = 3) -> DataFrame:
    return (
        mesh.where(F.col("tree").isNotNull())
        .select("term", F.left(F.col("tree"), F.lit(root_len)).alias("root"))
        .groupBy("term", "root")
        .agg(F.count(F.lit(1)).alias("copies"))
    )


def condition_root_trend(trials: DataFrame, mesh: DataFrame, root_len: int = 3) -> DataFrame:
    """Matches per (snapshot year, root) as in the root ranking, and each
    root's share of its year's matches."""
    items = item_counts(data_rows(trials), "conditions", "term", by=["snapshot_year"])
    matched = items.join(broadcast_if_small(_term_roots(mesh, root_len)), "term")
    per_root = matched.groupBy("snapshot_year", "root").agg(F.sum(F.col("n") * F.col("copies")).alias("n"))
    year_total = F.sum("n").over(Window.partitionBy("snapshot_year"))
    return per_root.select("snapshot_year", "root", "n", (F.col("n") / year_total).alias("share"))


CONDITION_ROOT_TREND_SQL = f"""
WITH m AS (SELECT snapshot_year, left(tree, 3) AS root, count(*) AS n
           FROM (SELECT snapshot_year, unnest(string_split(conditions, ',')) AS term FROM trials WHERE {_DATA}) c
           JOIN mesh USING (term) WHERE tree IS NOT NULL GROUP BY 1, 2)
SELECT snapshot_year, root, n, n / sum(n) OVER (PARTITION BY snapshot_year) AS share FROM m
"""


def stop_rate_by_root(trials: DataFrame, mesh: DataFrame, snapshot_year: int = 2021, root_len: int = 3) -> DataFrame:
    """Per hierarchy root: records of a snapshot that mention a condition
    under it (each record once per root), how many stopped, and the rate.

    Records are grouped by (stopped, distinct item list) first, so identical
    lists are expanded once; each list's distinct roots come from a join of
    its items with the term lookup, carrying the list's record count along.
    """
    lists = snapshot(trials, snapshot_year).select(
        F.col("status").isin(*STOPPED_STATUSES).alias("stopped"),
        F.array_distinct(split_literal("conditions", ",")).alias("items"),
    ).where(F.col("items").isNotNull())
    weighted = lists.groupBy("items", "stopped").agg(F.count(F.lit(1)).alias("records"))
    exploded = weighted.select("items", "stopped", "records", F.explode("items").alias("term"))
    roots = broadcast_if_small(_term_roots(mesh, root_len).select("term", "root").distinct())
    list_roots = exploded.join(roots, "term").select("items", "stopped", "records", "root").distinct()
    out = list_roots.groupBy("root").agg(
        F.sum("records").alias("n_records"),
        F.sum(F.when(F.col("stopped"), F.col("records")).otherwise(0)).alias("n_stopped"),
    )
    return out.withColumn("stop_rate", F.col("n_stopped") / F.col("n_records"))


STOP_RATE_BY_ROOT_SQL = f"""
WITH r AS (SELECT row_number() OVER () AS rid, status IN ('Withdrawn', 'Terminated') AS stopped,
                  list_distinct(string_split(conditions, ',')) AS items
           FROM trials WHERE snapshot_year = 2021 AND {_DATA} AND conditions IS NOT NULL),
e AS (SELECT rid, stopped, unnest(items) AS term FROM r),
rr AS (SELECT DISTINCT rid, stopped, left(tree, 3) AS root FROM e JOIN mesh USING (term) WHERE tree IS NOT NULL)
SELECT root, count(*) AS n_records, count(*) FILTER (WHERE stopped) AS n_stopped,
       (count(*) FILTER (WHERE stopped)) / count(*) AS stop_rate
FROM rr GROUP BY root
"""


def sponsor_penalty_exposure(trials: DataFrame, pharma: DataFrame, window_years: int = 5) -> DataFrame:
    """Per snapshot year and parent company that sponsors records in it: its
    records, its penalties dated in the ``window_years`` years before the
    snapshot year, and their summed amount.

    Penalties are summarised per parent as a short array of per-year totals
    (one entry per penalty year), joined to the sponsor counts, and summed
    over the window with array functions.
    """
    records = (
        data_rows(trials)
        .where(F.col("sponsor").isNotNull())
        .groupBy("snapshot_year", "sponsor")
        .agg(F.count(F.lit(1)).alias("n_records"))
    )
    yearly = (
        pharma.where(F.col("parent_company").isNotNull())
        .select(
            "parent_company",
            F.col("penalty_year").try_cast("int").alias("year"),
            parse_amount("penalty_amount").alias("amount"),
        )
        .groupBy("parent_company", "year")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"))
    )
    per_parent = yearly.groupBy("parent_company").agg(F.collect_list(F.struct("year", "n", "amount")).alias("years"))
    joined = records.join(broadcast_if_small(per_parent), records["sponsor"] == per_parent["parent_company"])
    y = F.col("snapshot_year")
    recent = F.filter("years", lambda e: (e["year"] >= y - window_years) & (e["year"] < y))
    return joined.select(
        "snapshot_year",
        "sponsor",
        "n_records",
        F.aggregate(recent, F.lit(0).cast("long"), lambda acc, e: acc + e["n"]).alias("n_recent_penalties"),
        F.aggregate(
            recent,
            F.lit(None).cast("long"),
            lambda acc, e: F.when(e["amount"].isNull(), acc).otherwise(F.coalesce(acc, F.lit(0).cast("long")) + e["amount"]),
        ).alias("recent_penalty_amount"),
    )


SPONSOR_PENALTY_EXPOSURE_SQL = f"""
WITH r AS (SELECT snapshot_year, sponsor, count(*) AS n_records FROM trials
           WHERE {_DATA} AND sponsor IS NOT NULL
             AND sponsor IN (SELECT parent_company FROM pharma WHERE parent_company IS NOT NULL)
           GROUP BY 1, 2),
p AS (SELECT parent_company, TRY_CAST(penalty_year AS INTEGER) AS penalty_year,
             CASE WHEN regexp_full_match(replace(replace(penalty_amount, '$', ''), ',', ''), '[0-9]+')
                  THEN TRY_CAST(replace(replace(penalty_amount, '$', ''), ',', '') AS BIGINT) END AS amount
      FROM pharma WHERE parent_company IS NOT NULL)
SELECT r.snapshot_year, r.sponsor, r.n_records, count(p.parent_company) AS n_recent_penalties,
       CAST(sum(p.amount) AS BIGINT) AS recent_penalty_amount
FROM r LEFT JOIN p ON p.parent_company = r.sponsor
  AND p.penalty_year >= r.snapshot_year - 5 AND p.penalty_year < r.snapshot_year
GROUP BY 1, 2, 3
"""


def condition_first_seen(trials: DataFrame) -> DataFrame:
    """Per non-empty condition item: the first and last snapshot year it is
    mentioned in, the number of snapshot years, and its total mentions."""
    counts = item_counts(data_rows(trials), "conditions", "condition", by=["snapshot_year"], drop_empty=True)
    return counts.groupBy("condition").agg(
        F.min("snapshot_year").alias("first_year"),
        F.max("snapshot_year").alias("last_year"),
        F.count(F.lit(1)).alias("n_years"),
        F.sum("n").alias("n_mentions"),
    )


CONDITION_FIRST_SEEN_SQL = f"""
SELECT condition, min(snapshot_year) AS first_year, max(snapshot_year) AS last_year,
       count(DISTINCT snapshot_year) AS n_years, count(*) AS n_mentions
FROM (SELECT snapshot_year, unnest(string_split(conditions, ',')) AS condition FROM trials WHERE {_DATA})
WHERE condition <> ''
GROUP BY condition
"""


def status_by_completion_year(trials: DataFrame, snapshot_year: int = 2021) -> DataFrame:
    """A snapshot's records per planned completion year (strict month text)
    and status: how studies due in each year ended up."""
    rows = snapshot(trials, snapshot_year).where(is_month_text("completion"))
    counts = rows.groupBy(
        F.substring("completion", 5, 4).cast("int").alias("completion_year"), "status"
    ).agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy("completion_year", F.col("status").asc_nulls_last())


STATUS_BY_COMPLETION_YEAR_SQL = f"""
SELECT CAST(substr(completion, 5, 4) AS INTEGER) AS completion_year, status, count(*) AS n
FROM trials
WHERE snapshot_year = 2021 AND {_DATA}
  AND regexp_full_match(completion, '(?i)(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec) [0-9]{{4}}')
GROUP BY 1, 2 ORDER BY 1, 2 NULLS LAST
"""


def sponsor_penalty_exposure_ranked(trials: DataFrame, pharma: DataFrame, window_years: int = 5) -> DataFrame:
    """Drug-company sponsors of every snapshot, ranked by the penalties of the
    snapshot year and the years before it, and by how often their studies stop.

    Each penalty is counted towards the snapshot years whose window it falls into,
    so sponsors and penalties meet on equal keys.
    """
    parents = broadcast_if_small(pharma.select(F.col("parent_company").alias("sponsor")).where("sponsor IS NOT NULL").distinct())
    stopped = F.col("status").isin(*STOPPED_STATUSES)
    records = data_rows(trials).groupBy("snapshot_year", "sponsor").agg(
        F.count("*").alias("n_rows"), F.count_if(stopped).alias("n_stopped")
    )
    year = F.when(F.col("penalty_year").rlike(r"^[0-9]{4}\z"), F.col("penalty_year").try_cast("int"))
    amount = parse_amount("penalty_amount_adjusted_for_eliminating_multiple_counting")
    penalties = (
        pharma.select(F.col("parent_company").alias("sponsor"), year.alias("year"), amount.alias("amount"))
        .where("sponsor IS NOT NULL AND year IS NOT NULL")
        .groupBy("sponsor", "year")
        .agg(F.count("*").alias("n"), F.sum("amount").alias("amount"))
        .select("sponsor", "n", "amount", F.explode(F.sequence("year", F.col("year") + (window_years - 1))).alias("snapshot_year"))
        .groupBy("snapshot_year", "sponsor")
        .agg(F.sum("n").alias("n_penalties"), F.sum("amount").alias("penalty_total"))
    )
    rows = records.join(parents, "sponsor", "left_semi").join(penalties, ["snapshot_year", "sponsor"], "left")
    zero = F.lit(0).cast("long")
    rows = rows.select(
        "snapshot_year",
        "sponsor",
        "n_rows",
        "n_stopped",
        (F.col("n_stopped") / F.col("n_rows")).alias("stop_rate"),
        F.coalesce("n_penalties", zero).alias("n_penalties"),
        F.coalesce("penalty_total", zero).alias("penalty_total"),
    )

    def rank(measure: str):
        return F.rank().over(Window.partitionBy("snapshot_year").orderBy(F.col(measure).desc()))

    ranked = rows.withColumn("penalty_rank", rank("penalty_total")).withColumn("stop_rank", rank("stop_rate"))
    return ranked.orderBy("snapshot_year", "penalty_rank", "sponsor")


SPONSOR_PENALTY_EXPOSURE_RANKED_SQL = f"""
WITH r AS (SELECT snapshot_year, sponsor, count(*) AS n_rows,
                  count(*) FILTER (WHERE status IN ('Withdrawn', 'Terminated')) AS n_stopped
           FROM trials WHERE {_DATA} AND sponsor IN (SELECT parent_company FROM pharma WHERE parent_company IS NOT NULL)
           GROUP BY 1, 2),
p AS (SELECT parent_company, CASE WHEN regexp_full_match(penalty_year, '[0-9]{{4}}') THEN CAST(penalty_year AS INTEGER) END AS year,
             replace(replace(penalty_amount_adjusted_for_eliminating_multiple_counting, '$', ''), ',', '') AS amount
      FROM pharma),
t AS (SELECT r.*, n_stopped / n_rows AS stop_rate, count(parent_company) AS n_penalties,
             CAST(coalesce(sum(CASE WHEN regexp_full_match(amount, '[0-9]+') THEN TRY_CAST(amount AS BIGINT) END), 0) AS BIGINT) AS penalty_total
      FROM r LEFT JOIN p ON parent_company = sponsor AND year BETWEEN snapshot_year - 4 AND snapshot_year GROUP BY ALL)
SELECT *, CAST(rank() OVER (PARTITION BY snapshot_year ORDER BY penalty_total DESC) AS INTEGER) AS penalty_rank,
       CAST(rank() OVER (PARTITION BY snapshot_year ORDER BY stop_rate DESC) AS INTEGER) AS stop_rank
FROM t ORDER BY snapshot_year, penalty_rank, sponsor
"""
