"""The registry tables as stored (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialwise.functions.text import not_header
from trialwise.schemas import RECORD_COLUMNS

TABLES = (
    "trials",
    "trial_lines",
    "mesh",
    "pharma",
    "penalty_lines",
    "study_outcomes",
    "condition_revisions",
    "file_deliveries",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table from ``root``; columns are pruned lazily by each plan."""
    return spark.read.parquet(table_path(root, name))


def trials(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trials")


def mesh(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "mesh")


def pharma(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "pharma")


def trial_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trial_lines")


def penalty_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "penalty_lines")


def study_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "study_outcomes")


def condition_revisions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "condition_revisions")


def data_rows(trials_df: DataFrame) -> DataFrame:
    """All rows except stray header rows (id 'Id' in any case)."""
    return trials_df.where(not_header("id"))


def snapshot(trials_df: DataFrame, snapshot_year: int, headers: bool = False) -> DataFrame:
    """Rows of one snapshot year; header rows are dropped unless ``headers``.

    The year filter is pushed into the Parquet scan (and prunes partitions
    when the table is partitioned by ``snapshot_year``).
    """
    rows = trials_df.where(F.col("snapshot_year") == F.lit(snapshot_year))
    return rows if headers else data_rows(rows)


def snapshot_records(trials_df: DataFrame, snapshot_year: int) -> DataFrame:
    """The nine text columns of one snapshot's data rows, repeats kept."""
    return snapshot(trials_df, snapshot_year).select(*RECORD_COLUMNS)


def preview(df: DataFrame, n: int = 20, order=None) -> DataFrame:
    """A bounded, stable sample of rows for inspection."""
    return (df.orderBy(*order) if order is not None else df).limit(n)


def published(spark: SparkSession, table: str = "registry", year: int | None = None) -> DataFrame:
    """Records from the catalog table written by ``catalog.register_snapshot_tables``:
    the whole table, or the view of one snapshot year (which reads only that
    year's partition).  The result can be passed to any analysis."""
    return spark.table(table if year is None else f"{table}_{year}")
