"""Named views of a snapshot, stored in the catalog for other sessions.

The views read the years they show from one further view, ``published_years``.
Publishing other years replaces that view alone, so all of them change at once,
and the years still reach the scan as plain filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

YEARS_VIEW = "published_years"
_RECORDS = f"""(SELECT * FROM {{trials}}
  WHERE snapshot_year = (SELECT snapshot_year FROM {YEARS_VIEW}) AND NOT coalesce(lower(id) = 'id', false))"""

#: The views in the order in which they build on each other.
ANALYSIS_VIEWS = {
    "condition_table": f"SELECT explode(split(conditions, ',', -1)) AS conditions FROM {_RECORDS}",
    "meshmerge": "SELECT m.term, m.tree, c.conditions FROM condition_table c JOIN {mesh} m ON m.term = c.conditions",
    "left_join": f"SELECT * FROM {_RECORDS} t LEFT JOIN {{pharma}} p ON p.parent_company = t.sponsor",
    "completed_month": f"""SELECT completion, count(id) AS studiescount FROM {_RECORDS}
  WHERE status = 'Completed' AND endswith(completion, (SELECT CAST(report_year AS STRING) FROM {YEARS_VIEW}))
  GROUP BY completion""",
}


def _files(path: str) -> str:
    return "parquet.`" + path.replace("`", "``") + "`"


def publish_analysis_views(
    spark: SparkSession, trials: str, mesh: str, pharma: str, snapshot_year: int = 2021, report_year: int = 2021
) -> DataFrame:
    """Publish the views over three stored tables, given by their paths, for one
    snapshot year and report year; return (view_name, n_rows)."""
    years = f"SELECT {int(snapshot_year)} AS snapshot_year, {int(report_year)} AS report_year"
    spark.sql(f"CREATE OR REPLACE VIEW {YEARS_VIEW} AS {years}")
    tables = {"trials": _files(trials), "mesh": _files(mesh), "pharma": _files(pharma)}
    for name, query in ANALYSIS_VIEWS.items():
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query.format(**tables)}")
    counts = [spark.table(name).agg(F.lit(name).alias("view_name"), F.count("*").alias("n_rows")) for name in ANALYSIS_VIEWS]
    out = counts[0]
    for count in counts[1:]:
        out = out.unionByName(count)
    return out


PUBLISH_ANALYSIS_VIEWS_SQL = """
WITH r AS (SELECT * FROM trials WHERE snapshot_year = 2021 AND NOT coalesce(lower(id) = 'id', false)),
c AS (SELECT unnest(string_split(conditions, ',')) AS conditions FROM r)
SELECT 'condition_table' AS view_name, count(*) AS n_rows FROM c
UNION ALL SELECT 'meshmerge', count(*) FROM c JOIN mesh ON term = conditions
UNION ALL SELECT 'left_join', count(*) FROM r LEFT JOIN pharma ON parent_company = sponsor
UNION ALL SELECT 'completed_month', count(DISTINCT completion) FROM r WHERE status = 'Completed' AND completion LIKE '%2021'
"""
