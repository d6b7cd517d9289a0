"""The core registry analyses as parameterized Spark SQL.

Each statement reads the views ``trials``, ``mesh`` and ``pharma`` and takes
named parameters (``:snapshot_year``, ``:report_year``, ``:k``, ...), so the
same questions can be asked from SQL; Catalyst plans them exactly like the
DataFrame forms in ``plans.registry``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_DATA = "NOT coalesce(lower(id) = 'id', false)"
_SNAP = f"snapshot_year = :snapshot_year AND {_DATA}"
_MONTH_RE = "^(?i:jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec) [0-9]{4}\\\\z"
_MONTHS = "array('jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec')"
_TITLES = "array('Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec')"

_MONTHLY = f"""
SELECT month_no, element_at({_TITLES}, month_no) AS month, count(*) AS n
FROM (SELECT CAST(array_position({_MONTHS}, lower(substring(completion, 1, 3))) AS INT) AS month_no,
             CAST(substring(completion, 5, 4) AS INT) AS year
      FROM trials
      WHERE {_SNAP} AND status = :status AND completion RLIKE '{_MONTH_RE}')
WHERE year = :report_year
GROUP BY month_no
"""

STATEMENTS = {
    "study_count": f"""
SELECT CAST(coalesce(sum(copies), 0) AS BIGINT) AS n_rows, count(DISTINCT id) AS n_ids, count(*) AS n_distinct_rows
FROM (SELECT id, count(*) AS copies FROM trials WHERE {_SNAP}
      GROUP BY id, sponsor, status, start_date, completion, type, submission, conditions, interventions)
""",
    "studies_by_type": f"""
SELECT type, count(*) AS n FROM trials WHERE {_SNAP} GROUP BY type ORDER BY n DESC, type ASC NULLS LAST
""",
    "top_conditions": f"""
SELECT condition, count(*) AS n
FROM (SELECT explode(split(conditions, ',', -1)) AS condition FROM trials WHERE {_SNAP})
GROUP BY condition ORDER BY n DESC, condition ASC NULLS LAST LIMIT :k
""",
    "top_condition_roots": f"""
WITH items AS (SELECT term, count(*) AS n
               FROM (SELECT explode(split(conditions, ',', -1)) AS term FROM trials WHERE {_SNAP}) GROUP BY term),
codes AS (SELECT term, left(tree, :root_len) AS root, count(*) AS copies FROM mesh GROUP BY term, left(tree, :root_len))
SELECT root, sum(n * copies) AS n FROM items JOIN codes USING (term)
GROUP BY root ORDER BY n DESC, root ASC NULLS LAST LIMIT :k
""",
    "top_non_pharma_sponsors": f"""
SELECT sponsor, count(*) AS n FROM trials t
WHERE {_SNAP} AND NOT EXISTS (SELECT 1 FROM pharma p WHERE p.parent_company = t.sponsor)
GROUP BY sponsor ORDER BY n DESC, sponsor ASC NULLS LAST LIMIT :k
""",
    "completed_by_month": _MONTHLY + "ORDER BY month_no",
    "top_offending_companies": """
SELECT company, count(*) AS n FROM pharma WHERE offense_group = :offense_group
GROUP BY company ORDER BY n DESC, company ASC NULLS LAST LIMIT :k
""",
    "top_failed_sponsors": f"""
SELECT sponsor, count(*) AS n FROM trials WHERE {_SNAP} AND status IN ('Withdrawn', 'Terminated')
GROUP BY sponsor ORDER BY n DESC, sponsor ASC NULLS LAST LIMIT :k
""",
    "top_interventions": f"""
SELECT intervention, count(*) AS n
FROM (SELECT explode(split(interventions, ',', -1)) AS intervention FROM trials WHERE {_SNAP})
WHERE intervention <> ''
GROUP BY intervention ORDER BY n DESC, intervention ASC NULLS LAST LIMIT :k
""",
    "monthly_share": f"""
WITH m AS ({_MONTHLY})
SELECT month, n, CAST(n AS DOUBLE) / (SELECT sum(n) FROM m) AS share FROM m ORDER BY month_no
""",
    "monthly_series": f"""
WITH m AS ({_MONTHLY})
SELECT transform(s, x -> x.month) AS months, transform(s, x -> x.n) AS counts
FROM (SELECT sort_array(collect_list(struct(month_no, month, n))) AS s FROM m)
""",
}

_TIE = "loaded_at DESC, " + ", ".join(
    f"{c} ASC NULLS FIRST"
    for c in ("id", "sponsor", "status", "start_date", "completion", "type", "submission", "conditions", "interventions")
)
_STUDY_ROWS = f"SELECT * FROM trials WHERE {_DATA} AND id IS NOT NULL"

STATEMENTS.update(
    {
        "current_study_state": f"""
SELECT id, sponsor, status, start_date, completion, type, submission, conditions, interventions, snapshot_year
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY snapshot_year DESC, {_TIE}) AS rn FROM ({_STUDY_ROWS}))
WHERE rn = 1
""",
        "status_transitions": f"""
WITH rec AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id, snapshot_year ORDER BY {_TIE}) AS rn
                            FROM ({_STUDY_ROWS})) WHERE rn = 1),
steps AS (SELECT snapshot_year AS to_year,
                 lag(snapshot_year) OVER (PARTITION BY id ORDER BY snapshot_year) AS from_year,
                 lag(status) OVER (PARTITION BY id ORDER BY snapshot_year) AS from_status,
                 status AS to_status
          FROM rec)
SELECT to_year, from_status, to_status, count(*) AS n FROM steps WHERE from_year = to_year - 1
GROUP BY to_year, from_status, to_status
""",
        "yearly_type_trend": f"""
SELECT snapshot_year, type, count(*) AS n_rows, count(DISTINCT id) AS n_ids FROM trials WHERE {_DATA}
GROUP BY snapshot_year, type ORDER BY snapshot_year, n_rows DESC, type ASC NULLS LAST
""",
    }
)

DEFAULTS = {
    "snapshot_year": 2021,
    "report_year": 2021,
    "status": "Completed",
    "root_len": 3,
    "offense_group": "healthcare-related offenses",
}
DEFAULT_K = {
    "top_conditions": 5,
    "top_condition_roots": 5,
    "top_interventions": 5,
    "top_non_pharma_sponsors": 10,
    "top_offending_companies": 10,
    "top_failed_sponsors": 10,
}


def register_views(trials: DataFrame, mesh: DataFrame, pharma: DataFrame) -> None:
    """Name the three tables for SQL."""
    trials.createOrReplaceTempView("trials")
    mesh.createOrReplaceTempView("mesh")
    pharma.createOrReplaceTempView("pharma")


def run_sql(spark: SparkSession, name: str, **params) -> DataFrame:
    """Run one analysis statement with its named parameters (defaults from
    ``DEFAULTS``); only the parameters the statement uses are bound."""
    text = STATEMENTS[name]
    values = {**DEFAULTS, **({"k": DEFAULT_K[name]} if name in DEFAULT_K else {}), **params}
    used = {k: v for k, v in values.items() if f":{k}" in text}
    return spark.sql(text, args=used)
