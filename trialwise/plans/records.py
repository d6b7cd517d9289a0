"""Record-level views of the registry: snapshot selection, previews,
distinct records, per-type counts and load validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialwise.functions.dates import is_month_text
from trialwise.functions.text import is_header, split_literal
from trialwise.operators.records import distinct_records
from trialwise.schemas import RECORD_COLUMNS
from trialwise.sources.tables import data_rows, snapshot

_DATA = "NOT coalesce(lower(id) = 'id', false)"
_COLS = ", ".join(RECORD_COLUMNS)


def snapshot_rows(trials: DataFrame, snapshot_year: int = 2021) -> DataFrame:
    """The nine text columns of one snapshot's data rows, repeats kept."""
    return snapshot(trials, snapshot_year).select(*RECORD_COLUMNS)


SNAPSHOT_ROWS_SQL = f"SELECT {_COLS} FROM trials WHERE snapshot_year = 2021 AND {_DATA}"


def preview_trials(trials: DataFrame, snapshot_year: int = 2021, n: int = 20) -> DataFrame:
    """The first n rows of a snapshot as stored (header rows included),
    ordered by id, submission, the other text columns and load time."""
    rest = [c for c in RECORD_COLUMNS if c not in ("id", "submission")]
    order = [F.col(c).asc_nulls_last() for c in ("id", "submission", *rest)] + [F.col("loaded_at").asc_nulls_last()]
    rows = snapshot(trials, snapshot_year, headers=True)
    return rows.orderBy(*order).limit(n).select(*RECORD_COLUMNS)


PREVIEW_TRIALS_SQL = f"""
SELECT {_COLS} FROM trials WHERE snapshot_year = 2021
ORDER BY id NULLS LAST, submission NULLS LAST, sponsor NULLS LAST, status NULLS LAST,
         start_date NULLS LAST, completion NULLS LAST, type NULLS LAST, conditions NULLS LAST,
         interventions NULLS LAST, loaded_at NULLS LAST
LIMIT 20
"""


def distinct_trial_records(trials: DataFrame, snapshot_year: int = 2021) -> DataFrame:
    """Whole-record duplicates of one snapshot removed (NULL equals NULL)."""
    return distinct_records(snapshot(trials, snapshot_year))


DISTINCT_TRIAL_RECORDS_SQL = f"SELECT DISTINCT {_COLS} FROM trials WHERE snapshot_year = 2021 AND {_DATA}"


def condition_lists(trials: DataFrame, snapshot_year: int = 2021) -> DataFrame:
    """Each record's conditions as a list, split at every literal comma."""
    return snapshot(trials, snapshot_year).select("id", split_literal("conditions", ",").alias("items"))


CONDITION_LISTS_SQL = f"""
SELECT id, string_split(conditions, ',') AS items FROM trials WHERE snapshot_year = 2021 AND {_DATA}
"""


def studies_by_type_and_status(trials: DataFrame, snapshot_year: int = 2021) -> DataFrame:
    counts = snapshot(trials, snapshot_year).groupBy("type", "status").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.col("type").asc_nulls_last(), F.col("status").asc_nulls_last())


STUDIES_BY_TYPE_AND_STATUS_SQL = f"""
SELECT type, status, count(*) AS n FROM trials WHERE snapshot_year = 2021 AND {_DATA}
GROUP BY type, status ORDER BY type NULLS LAST, status NULLS LAST
"""


def interventions_listed_by_type(trials: DataFrame, snapshot_year: int = 2021) -> DataFrame:
    counts = snapshot(trials, snapshot_year).groupBy("type").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("interventions").alias("n_with_interventions")
    )
    return counts.orderBy(F.col("n_rows").desc(), F.col("type").asc_nulls_last())


INTERVENTIONS_LISTED_BY_TYPE_SQL = f"""
SELECT type, count(*) AS n_rows, count(interventions) AS n_with_interventions
FROM trials WHERE snapshot_year = 2021 AND {_DATA}
GROUP BY type ORDER BY n_rows DESC, type NULLS LAST
"""


def yearly_type_trend(trials: DataFrame) -> DataFrame:
    """Records and distinct ids per (snapshot year, type)."""
    counts = data_rows(trials).groupBy("snapshot_year", "type").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("id").alias("n_ids")
    )
    return counts.orderBy("snapshot_year", F.col("n_rows").desc(), F.col("type").asc_nulls_last())


YEARLY_TYPE_TREND_SQL = f"""
SELECT snapshot_year, type, count(*) AS n_rows, count(DISTINCT id) AS n_ids
FROM trials WHERE {_DATA}
GROUP BY snapshot_year, type ORDER BY snapshot_year, n_rows DESC, type NULLS LAST
"""


def completed_rows_any_field(trials: DataFrame, value: str = "Completed") -> DataFrame:
    """Per snapshot year: all rows, rows whose status or completion equals
    ``value`` exactly, and rows whose status alone does."""
    status_hit = F.coalesce(F.col("status") == F.lit(value), F.lit(False))
    completion_hit = F.coalesce(F.col("completion") == F.lit(value), F.lit(False))
    return trials.groupBy("snapshot_year").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(status_hit | completion_hit).alias("n_match"),
        F.count_if(status_hit).alias("n_status"),
    )


COMPLETED_ROWS_ANY_FIELD_SQL = """
SELECT snapshot_year, count(*) AS n_rows,
       count(*) FILTER (WHERE status = 'Completed' OR completion = 'Completed') AS n_match,
       count(*) FILTER (WHERE status = 'Completed') AS n_status
FROM trials GROUP BY snapshot_year
"""

VALIDATION_RULES = (
    "header_row",
    "null_id",
    "null_sponsor",
    "repeated_record",
    "conflicting_id",
    "bad_completion",
    "empty_condition_item",
)


def validate_snapshot_records(trials: DataFrame) -> DataFrame:
    """Rule violations per snapshot year, one row per (year, rule), 0 when clean.

    Every rule is a function of a row's nine text columns, so the table is
    scanned once and grouped by (year, header flag, record) with a copy
    count (map-side combining absorbs repeats); the rules are then sums over
    those groups, per (year, id) for the id rules and per year at the end.
    """
    grouped = trials.groupBy("snapshot_year", is_header("id").alias("hdr"), *RECORD_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies")
    )
    data = ~F.col("hdr")
    copies = F.col("copies")
    completion = F.col("completion")

    def rows_where(cond):
        return F.sum(F.when(cond, copies).otherwise(0))

    per_id = grouped.groupBy("snapshot_year", "id", "hdr").agg(
        rows_where(F.col("hdr")).alias("header_row"),
        rows_where(data & F.col("id").isNull()).alias("null_id"),
        rows_where(data & F.col("sponsor").isNull()).alias("null_sponsor"),
        F.sum(F.when(data, copies - 1).otherwise(0)).alias("repeated_record"),
        rows_where(data & completion.isNotNull() & ~is_month_text(completion)).alias("bad_completion"),
        rows_where(data & F.coalesce(F.array_contains(split_literal("conditions", ","), ""), F.lit(False))).alias(
            "empty_condition_item"
        ),
        F.count_if(data).alias("versions"),
    )
    conflicting = data & F.col("id").isNotNull() & (F.col("versions") >= 2)
    per_year = per_id.groupBy("snapshot_year").agg(
        *[F.sum(r).cast("long").alias(r) for r in VALIDATION_RULES if r != "conflicting_id"],
        F.count_if(conflicting).alias("conflicting_id"),
    )
    return per_year.select("snapshot_year", *VALIDATION_RULES).unpivot(
        "snapshot_year", list(VALIDATION_RULES), "rule", "n"
    )


VALIDATE_SNAPSHOT_RECORDS_SQL = f"""
WITH years AS (SELECT DISTINCT snapshot_year FROM trials),
d AS (SELECT * FROM trials WHERE {_DATA}),
recs AS (SELECT snapshot_year, {_COLS}, count(*) AS copies FROM d GROUP BY ALL),
counts AS (
  SELECT y.snapshot_year,
    (SELECT count(*) FROM trials t WHERE t.snapshot_year = y.snapshot_year AND NOT ({_DATA})) AS header_row,
    (SELECT count(*) FROM d WHERE d.snapshot_year = y.snapshot_year AND id IS NULL) AS null_id,
    (SELECT count(*) FROM d WHERE d.snapshot_year = y.snapshot_year AND sponsor IS NULL) AS null_sponsor,
    (SELECT coalesce(sum(copies - 1), 0) FROM recs r WHERE r.snapshot_year = y.snapshot_year) AS repeated_record,
    (SELECT count(*) FROM (SELECT id FROM recs r WHERE r.snapshot_year = y.snapshot_year AND id IS NOT NULL
                           GROUP BY id HAVING count(*) >= 2)) AS conflicting_id,
    (SELECT count(*) FROM d WHERE d.snapshot_year = y.snapshot_year AND completion IS NOT NULL
       AND NOT regexp_full_match(completion, '(?i)(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec) [0-9]{{4}}'))
       AS bad_completion,
    (SELECT count(*) FROM d WHERE d.snapshot_year = y.snapshot_year
       AND list_contains(string_split(conditions, ','), '')) AS empty_condition_item
  FROM years y)
SELECT snapshot_year, rule, CAST(n AS BIGINT) AS n FROM counts
UNPIVOT (n FOR rule IN (header_row, null_id, null_sponsor, repeated_record, conflicting_id,
                        bad_completion, empty_condition_item))
"""
