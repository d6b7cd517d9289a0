"""The registry's core questions about one snapshot.

How many studies there are, of which type, which conditions, hierarchy
roots, interventions and sponsors are most common, and how completions
spread over the months of a report year.  The snapshot year (which records)
and the report year (which completions) are separate parameters.

Each ``*_SQL`` constant states the same result in DuckDB SQL over tables
registered under their own names, with the default parameters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialwise.functions.dates import is_month_text, month_index, month_name
from trialwise.operators.joins import broadcast_if_small
from trialwise.operators.lists import item_counts
from trialwise.operators.ranking import top_k
from trialwise.schemas import RECORD_COLUMNS
from trialwise.sources.tables import snapshot

STOPPED_STATUSES = ("Withdrawn", "Terminated")
HEALTHCARE_OFFENSES = "healthcare-related offenses"

# Header filter and strict month test shared by the DuckDB SQL below.
_DATA = "NOT coalesce(lower(id) = 'id', false)"
_MONTH_OK = "regexp_full_match(completion, '(?i)(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec) [0-9]{4}')"
_MONTHS_LOWER = "['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec']"
_MONTHS_TITLE = "['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec']"


def count_studies(trials: DataFrame, snapshot_year: int = 2021) -> DataFrame:
    """All records, distinct non-NULL ids and distinct records of a snapshot.

    The distinct records are grouped once (with map-side combining of
    repeats); ids are then counted over that smaller set, so the plan has
    two aggregations instead of an Expand over every row.
    """
    recs = snapshot(trials, snapshot_year).groupBy(*RECORD_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return recs.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("long").alias("n_rows"),
        F.count_distinct("id").alias("n_ids"),
        F.count(F.lit(1)).alias("n_distinct_rows"),
    )


STUDY_COUNT_SQL = f"""
SELECT count(*) AS n_rows, count(DISTINCT id) AS n_ids,
       (SELECT count(*) FROM (SELECT DISTINCT id, sponsor, status, start_date, completion, type,
                                     submission, conditions, interventions
                              FROM trials WHERE snapshot_year = 2021 AND {_DATA})) AS n_distinct_rows
FROM trials WHERE snapshot_year = 2021 AND {_DATA}
"""


def studies_by_type(trials: DataFrame, snapshot_year: int = 2021) -> DataFrame:
    """Records per study type, most frequent first; NULL type is a group."""
    counts = snapshot(trials, snapshot_year).groupBy("type").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.col("n").desc(), F.col("type").asc_nulls_last())


STUDIES_BY_TYPE_SQL = f"""
SELECT type, count(*) AS n FROM trials WHERE snapshot_year = 2021 AND {_DATA}
GROUP BY type ORDER BY n DESC, type NULLS LAST
"""


def top_conditions(
    trials: DataFrame, snapshot_year: int = 2021, k: int = 5, trim: bool = False, drop_empty: bool = False
) -> DataFrame:
    """The k condition items mentioned most often.

    Items are counted as stored (untrimmed, empty items counted); trimming
    surrounding white space and dropping empty items are opt-in.
    """
    counts = item_counts(snapshot(trials, snapshot_year), "conditions", "condition", trim=trim, drop_empty=drop_empty)
    return top_k(counts, k, "n", "condition")


TOP_CONDITIONS_SQL = f"""
SELECT condition, count(*) AS n
FROM (SELECT unnest(string_split(conditions, ',')) AS condition FROM trials
      WHERE snapshot_year = 2021 AND {_DATA})
GROUP BY condition ORDER BY n DESC, condition LIMIT 5
"""


def root_matches(trials: DataFrame, mesh: DataFrame, snapshot_year: int, root_len: int = 3) -> DataFrame:
    """Mentions matched to hierarchy roots as (root, n).

    Mentions are counted per item before the join, and mesh rows are counted
    per (term, root), so the join sees distinct items against distinct codes
    and multiplies the counts; repeated mesh rows and several codes under one
    root still add again.
    """
    items = item_counts(snapshot(trials, snapshot_year), "conditions", "term")
    codes = (
        mesh.select("term", F.left(F.col("tree"), F.lit(root_len)).alias("root"))
        .groupBy("term", "root")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    joined = items.join(broadcast_if_small(codes), "term")
    return joined.groupBy("root").agg(F.sum(F.col("n") * F.col("copies")).alias("n"))


def top_condition_roots(
    trials: DataFrame, mesh: DataFrame, snapshot_year: int = 2021, k: int = 5, root_len: int = 3
) -> DataFrame:
    """The k hierarchy roots with most (mention, mesh row) matches."""
    return top_k(root_matches(trials, mesh, snapshot_year, root_len), k, "n", "root")


TOP_CONDITION_ROOTS_SQL = f"""
SELECT left(tree, 3) AS root, count(*) AS n
FROM (SELECT unnest(string_split(conditions, ',')) AS term FROM trials
      WHERE snapshot_year = 2021 AND {_DATA}) c
JOIN mesh USING (term)
GROUP BY root ORDER BY n DESC, root NULLS LAST LIMIT 5
"""


def parent_companies(pharma: DataFrame) -> DataFrame:
    """Distinct non-NULL parent company names."""
    return pharma.select("parent_company").where(F.col("parent_company").isNotNull()).distinct()


def non_pharma_sponsor_counts(trials: DataFrame, pharma: DataFrame, snapshot_year: int = 2021) -> DataFrame:
    """Records per sponsor for sponsors that are not a parent company.

    Counting per sponsor first means the anti join sees one row per sponsor,
    however many records a dominant sponsor holds.  NULL sponsors never
    match, so they stay as their own group.
    """
    counts = snapshot(trials, snapshot_year).groupBy("sponsor").agg(F.count(F.lit(1)).alias("n"))
    parents = broadcast_if_small(parent_companies(pharma))
    return counts.join(parents, counts["sponsor"] == parents["parent_company"], "left_anti")


def top_non_pharma_sponsors(
    trials: DataFrame, pharma: DataFrame, snapshot_year: int = 2021, k: int = 10
) -> DataFrame:
    return top_k(non_pharma_sponsor_counts(trials, pharma, snapshot_year), k, "n", "sponsor")


TOP_NON_PHARMA_SPONSORS_SQL = f"""
SELECT sponsor, count(*) AS n FROM trials t
WHERE snapshot_year = 2021 AND {_DATA}
  AND NOT EXISTS (SELECT 1 FROM pharma p WHERE p.parent_company = t.sponsor)
GROUP BY sponsor ORDER BY n DESC, sponsor NULLS LAST LIMIT 10
"""


def completed_months(trials: DataFrame, snapshot_year: int, status: str = "Completed") -> DataFrame:
    """(year, month_no) of a snapshot's rows with the given status whose
    completion is a strict month text; other completions are left out."""
    rows = snapshot(trials, snapshot_year).where(F.col("status") == F.lit(status))
    c = F.col("completion")
    return rows.where(is_month_text(c)).select(
        F.substring(c, 5, 4).cast("int").alias("year"),
        month_index(F.substring(c, 1, 3)).alias("month_no"),
    )


def completed_by_month(
    trials: DataFrame, snapshot_year: int = 2021, report_year: int = 2021, status: str = "Completed"
) -> DataFrame:
    """Completed records per month of the report year, in calendar order."""
    months = completed_months(trials, snapshot_year, status).where(F.col("year") == F.lit(report_year))
    counts = months.groupBy("month_no").agg(F.count(F.lit(1)).alias("n"))
    return counts.select("month_no", month_name("month_no").alias("month"), "n").orderBy("month_no")


COMPLETED_BY_MONTH_SQL = f"""
SELECT CAST(list_position({_MONTHS_LOWER}, lower(left(completion, 3))) AS INTEGER) AS month_no,
       {_MONTHS_TITLE}[list_position({_MONTHS_LOWER}, lower(left(completion, 3)))] AS month,
       count(*) AS n
FROM trials
WHERE snapshot_year = 2021 AND status = 'Completed' AND {_MONTH_OK}
  AND CAST(substr(completion, 5, 4) AS INTEGER) = 2021
GROUP BY 1, 2 ORDER BY 1
"""


def offending_company_counts(pharma: DataFrame, offense_group: str = HEALTHCARE_OFFENSES) -> DataFrame:
    """Penalties per company in one offence group."""
    return pharma.where(F.col("offense_group") == F.lit(offense_group)).groupBy("company").agg(F.count(F.lit(1)).alias("n"))


def top_offending_companies(pharma: DataFrame, offense_group: str = HEALTHCARE_OFFENSES, k: int = 10) -> DataFrame:
    """Companies (not parents) with most penalties in one offence group."""
    return top_k(offending_company_counts(pharma, offense_group), k, "n", "company")


TOP_OFFENDING_COMPANIES_SQL = """
SELECT company, count(*) AS n FROM pharma
WHERE offense_group = 'healthcare-related offenses'
GROUP BY company ORDER BY n DESC, company NULLS LAST LIMIT 10
"""


def failed_sponsor_counts(trials: DataFrame, snapshot_year: int, statuses: Sequence[str] = STOPPED_STATUSES) -> DataFrame:
    """Withdrawn or terminated records per sponsor."""
    rows = snapshot(trials, snapshot_year).where(F.col("status").isin(*statuses))
    return rows.groupBy("sponsor").agg(F.count(F.lit(1)).alias("n"))


def top_failed_sponsors(
    trials: DataFrame, snapshot_year: int = 2021, statuses: Sequence[str] = STOPPED_STATUSES, k: int = 10
) -> DataFrame:
    """Sponsors with most withdrawn or terminated records."""
    return top_k(failed_sponsor_counts(trials, snapshot_year, statuses), k, "n", "sponsor")


TOP_FAILED_SPONSORS_SQL = f"""
SELECT sponsor, count(*) AS n FROM trials
WHERE snapshot_year = 2021 AND {_DATA} AND status IN ('Withdrawn', 'Terminated')
GROUP BY sponsor ORDER BY n DESC, sponsor NULLS LAST LIMIT 10
"""


def top_interventions(trials: DataFrame, snapshot_year: int = 2021, k: int = 5) -> DataFrame:
    """The k intervention items mentioned most often, empty items dropped."""
    counts = item_counts(snapshot(trials, snapshot_year), "interventions", "intervention", drop_empty=True)
    return top_k(counts, k, "n", "intervention")


TOP_INTERVENTIONS_SQL = f"""
SELECT intervention, count(*) AS n
FROM (SELECT unnest(string_split(interventions, ',')) AS intervention FROM trials
      WHERE snapshot_year = 2021 AND {_DATA})
WHERE intervention <> ''
GROUP BY intervention ORDER BY n DESC, intervention LIMIT 5
"""


def monthly_share(monthly: DataFrame) -> DataFrame:
    """Each month's share of the monthly total, in calendar order.

    The total is a scalar subquery over at most twelve rows, evaluated once
    and shipped to every task as a value.
    """
    total = monthly.agg(F.sum("n")).scalar()
    return monthly.select(
        "month_no", "month", "n", (F.col("n").cast("double") / total).alias("share")
    ).orderBy("month_no").drop("month_no")


_MONTHLY_CTE = f"WITH completed_by_month AS ({COMPLETED_BY_MONTH_SQL})"

MONTHLY_SHARE_SQL = f"""{_MONTHLY_CTE}
SELECT month, n, CAST(n AS DOUBLE) / (SELECT sum(n) FROM completed_by_month) AS share
FROM completed_by_month ORDER BY month_no
"""


def monthly_series(monthly: DataFrame) -> DataFrame:
    """One row of aligned arrays: month labels and counts in calendar order.

    The input has at most twelve rows (one per month), so gathering them into
    one array is bounded.
    """
    ordered = F.sort_array(F.collect_list(F.struct("month_no", "month", "n")))
    return monthly.agg(ordered.alias("s")).select(
        F.transform("s", lambda x: x["month"]).alias("months"),
        F.transform("s", lambda x: x["n"]).alias("counts"),
    )


MONTHLY_SERIES_SQL = f"""{_MONTHLY_CTE}
SELECT coalesce(list(month ORDER BY month_no), []) AS months,
       coalesce(list(n ORDER BY month_no), []) AS counts
FROM completed_by_month
"""
