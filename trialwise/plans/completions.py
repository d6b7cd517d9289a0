"""Completion and start months: text-matched and strict monthly counts,
epoch conversions, unreadable values and month-name totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialwise.functions.dates import (
    calendar_rank,
    is_month_text,
    month_name,
    month_text_epoch,
)
from trialwise.plans.registry import completed_months
from trialwise.sources.tables import snapshot

_DATA = "NOT coalesce(lower(id) = 'id', false)"
_MONTH_RE = "(?i)(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec) [0-9]{4}"
_TITLE = "['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec']"
_LOWER = "['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec']"


def completed_by_month_text_match(
    trials: DataFrame, snapshot_year: int = 2021, report_year: int = 2021, status: str = "Completed"
) -> DataFrame:
    """Completed records per first-three-characters of completion, selecting
    the year by a text suffix match instead of parsing."""
    rows = snapshot(trials, snapshot_year).where(F.col("status") == F.lit(status))
    rows = rows.where(F.col("completion").endswith(F.lit(str(report_year))))
    counts = rows.groupBy(F.substring("completion", 1, 3).alias("month_text")).agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(calendar_rank("month_text"), F.col("month_text").asc_nulls_last())


COMPLETED_BY_MONTH_TEXT_MATCH_SQL = f"""
SELECT left(completion, 3) AS month_text, count(*) AS n
FROM trials
WHERE snapshot_year = 2021 AND {_DATA} AND status = 'Completed' AND suffix(completion, '2021')
GROUP BY 1
ORDER BY coalesce(nullif(list_position({_TITLE}, month_text), 0), 13), month_text
"""


def completion_epoch_dates(trials: DataFrame) -> DataFrame:
    """Each distinct completion text as first-of-month epoch seconds and a
    'dd-MM-yyyy' text, NULL where the text is not a month."""
    distinct = trials.select("completion").distinct()
    epoch, day_text = month_text_epoch("completion")
    return distinct.select("completion", epoch.alias("epoch"), day_text.alias("day_text"))


COMPLETION_EPOCH_DATES_SQL = f"""
WITH c AS (SELECT DISTINCT completion FROM trials),
b AS (SELECT completion, '01-' || left(completion, 3) || '-' || substr(completion, 5, 8) AS built FROM c),
d AS (SELECT completion,
             CASE WHEN regexp_full_match(built, '01-(?i)(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)-[0-9]{{4}}')
                  THEN make_date(CAST(substr(built, 8, 4) AS INTEGER),
                                 list_position({_LOWER}, lower(substr(built, 4, 3))), 1) END AS day
      FROM b)
SELECT completion, CAST(epoch(day) AS BIGINT) AS epoch, strftime(day, '%d-%m-%Y') AS day_text FROM d
"""


def start_month_totals(trials: DataFrame, snapshot_year: int = 2021) -> DataFrame:
    """Starts per start_date text, summed per month name (first three
    characters), so every year's March lands in 'Mar'."""
    per_date = snapshot(trials, snapshot_year).groupBy("start_date").agg(F.count(F.lit(1)).alias("n"))
    totals = per_date.groupBy(F.substring("start_date", 1, 3).alias("month")).agg(F.sum("n").alias("n"))
    return totals.orderBy(calendar_rank("month"), F.col("month").asc_nulls_last())


START_MONTH_TOTALS_SQL = f"""
SELECT left(start_date, 3) AS month, count(*) AS n
FROM trials WHERE snapshot_year = 2021 AND {_DATA}
GROUP BY 1
ORDER BY coalesce(nullif(list_position({_TITLE}, month), 0), 13), month NULLS LAST
"""


def bad_completion_values(trials: DataFrame, snapshot_year: int = 2021, status: str = "Completed") -> DataFrame:
    """Completion texts of completed records that are not a month, with counts."""
    rows = snapshot(trials, snapshot_year).where(F.col("status") == F.lit(status))
    bad = rows.where(~is_month_text("completion"))
    counts = bad.groupBy("completion").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.col("n").desc(), F.col("completion").asc_nulls_last())


BAD_COMPLETION_VALUES_SQL = f"""
SELECT completion, count(*) AS n FROM trials
WHERE snapshot_year = 2021 AND {_DATA} AND status = 'Completed'
  AND NOT coalesce(regexp_full_match(completion, '{_MONTH_RE}'), false)
GROUP BY completion ORDER BY n DESC, completion NULLS LAST
"""


def completed_by_month_all_years(trials: DataFrame, snapshot_year: int = 2021, status: str = "Completed") -> DataFrame:
    """Completed records of a snapshot per completion (year, month)."""
    counts = completed_months(trials, snapshot_year, status).groupBy("year", "month_no").agg(
        F.count(F.lit(1)).alias("n")
    )
    return counts.select("year", "month_no", month_name("month_no").alias("month"), "n").orderBy("year", "month_no")


COMPLETED_BY_MONTH_ALL_YEARS_SQL = f"""
SELECT CAST(substr(completion, 5, 4) AS INTEGER) AS year,
       CAST(list_position({_LOWER}, lower(left(completion, 3))) AS INTEGER) AS month_no,
       {_TITLE}[list_position({_LOWER}, lower(left(completion, 3)))] AS month,
       count(*) AS n
FROM trials
WHERE snapshot_year = 2021 AND {_DATA} AND status = 'Completed' AND regexp_full_match(completion, '{_MONTH_RE}')
GROUP BY 1, 2, 3 ORDER BY 1, 2
"""

