"""The registry report: every core analysis for one snapshot year and one
report year, each written to its own folder under an output root."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialwise.operators.ranking import rank_order
from trialwise.plans import records, registry
from trialwise.schemas import RECORD_COLUMNS
from trialwise.sources.tables import snapshot

REPORT_ANALYSES = (
    "study_count",
    "studies_by_type",
    "top_conditions",
    "top_condition_roots",
    "top_non_pharma_sponsors",
    "completed_by_month",
    "top_offending_companies",
    "top_failed_sponsors",
    "top_interventions",
    "monthly_share",
    "monthly_series",
)


def report_frames(
    trials: DataFrame, mesh: DataFrame, pharma: DataFrame, snapshot_year: int = 2021, report_year: int = 2021
) -> dict[str, DataFrame]:
    monthly = registry.completed_by_month(trials, snapshot_year, report_year)
    return {
        "study_count": registry.count_studies(trials, snapshot_year),
        "studies_by_type": registry.studies_by_type(trials, snapshot_year),
        "top_conditions": registry.top_conditions(trials, snapshot_year),
        "top_condition_roots": registry.top_condition_roots(trials, mesh, snapshot_year),
        "top_non_pharma_sponsors": registry.top_non_pharma_sponsors(trials, pharma, snapshot_year),
        "completed_by_month": monthly,
        "top_offending_companies": registry.top_offending_companies(pharma),
        "top_failed_sponsors": registry.top_failed_sponsors(trials, snapshot_year),
        "top_interventions": registry.top_interventions(trials, snapshot_year),
        "monthly_share": registry.monthly_share(monthly),
        "monthly_series": registry.monthly_series(monthly),
    }


# Analyses that count groups, and the column that names these.
_ANSWERS = {
    "studies_by_type": "type",
    "top_conditions": "condition",
    "top_condition_roots": "root",
    "top_non_pharma_sponsors": "sponsor",
    "completed_by_month": "month",
    "top_offending_companies": "company",
    "top_failed_sponsors": "sponsor",
    "top_interventions": "intervention",
}


def registry_answers(
    trials: DataFrame, mesh: DataFrame, pharma: DataFrame, snapshot_year: int = 2021, report_year: int = 2021
) -> DataFrame:
    """The rows of all count analyses in one table: analysis, position, label, n.

    Each analysis has a few rows (a ranking, the months of a year, the study types),
    so numbering them in one task is cheap at any size.
    """
    frames = report_frames(trials, mesh, pharma, snapshot_year, report_year)
    measures = ("n_rows", "n_ids", "n_distinct_rows")
    rows = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(m).alias("label"), F.col(m).alias("n")) for i, m in enumerate(measures)])
    out = frames["study_count"].select(F.lit("study_count").alias("analysis"), F.inline(rows))
    for name, label in _ANSWERS.items():
        order = [F.col("month_no")] if name == "completed_by_month" else rank_order("n", label)
        place = F.row_number().over(Window.orderBy(*order))
        out = out.unionByName(
            frames[name].select(F.lit(name).alias("analysis"), place.alias("position"), F.col(label).alias("label"), "n")
        )
    return out


def run_registry_report(
    spark: SparkSession,
    trials: DataFrame,
    mesh: DataFrame,
    pharma: DataFrame,
    output_root: str,
    snapshot_year: int = 2021,
    report_year: int = 2021,
) -> DataFrame:
    """Write each analysis to ``<output_root>/<analysis>`` (replacing what a
    previous report wrote there) and return (analysis, n_rows written).

    Before them, the snapshot's rule violations are counted and written to
    ``<output_root>/validation``, so that a bad load shows beside its figures.

    The snapshot's rows are read once and kept on executor disks while the
    analyses run, instead of filtering the whole table once per analysis.
    """
    root = output_root.rstrip("/")
    rows = snapshot(trials, snapshot_year, headers=True).select(*RECORD_COLUMNS, "snapshot_year")
    rows = rows.persist(StorageLevel.DISK_ONLY)
    written = []
    try:
        records.validate_snapshot_records(rows).coalesce(1).write.mode("overwrite").parquet(f"{root}/validation")
        for name, frame in report_frames(rows, mesh, pharma, snapshot_year, report_year).items():
            path = f"{root}/{name}"
            frame.coalesce(1).write.mode("overwrite").parquet(path)
            written.append(
                spark.read.parquet(path).select(F.lit(name).alias("analysis"), F.count(F.lit(1)).alias("n_rows"))
            )
    finally:
        rows.unpersist()
    out = written[0]
    for frame in written[1:]:
        out = out.unionByName(frame)
    return out


def _report_sql() -> str:
    sqls = {
        "study_count": registry.STUDY_COUNT_SQL,
        "studies_by_type": registry.STUDIES_BY_TYPE_SQL,
        "top_conditions": registry.TOP_CONDITIONS_SQL,
        "top_condition_roots": registry.TOP_CONDITION_ROOTS_SQL,
        "top_non_pharma_sponsors": registry.TOP_NON_PHARMA_SPONSORS_SQL,
        "completed_by_month": registry.COMPLETED_BY_MONTH_SQL,
        "top_offending_companies": registry.TOP_OFFENDING_COMPANIES_SQL,
        "top_failed_sponsors": registry.TOP_FAILED_SPONSORS_SQL,
        "top_interventions": registry.TOP_INTERVENTIONS_SQL,
        "monthly_share": registry.MONTHLY_SHARE_SQL,
        "monthly_series": registry.MONTHLY_SERIES_SQL,
    }
    parts = [f"SELECT '{name}' AS analysis, count(*) AS n_rows FROM ({sql})" for name, sql in sqls.items()]
    return "\nUNION ALL\n".join(parts)


# Rows each analysis of the report writes, for the default years.
RUN_REGISTRY_REPORT_SQL = _report_sql()
