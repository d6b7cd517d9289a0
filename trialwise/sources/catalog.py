"""Catalog tables and views over registry data.

Snapshots are published as one Parquet table partitioned by snapshot year,
so a query that names a year reads only that partition.  A rerun for a year
replaces that year's partition (dynamic partition overwrite) and leaves the
other years as they are.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialwise.schemas import RECORD_COLUMNS
from trialwise.sources.tables import data_rows


def _ident(name: str) -> str:
    if not name.replace("_", "").isalnum():
        raise ValueError(f"not a plain table name: {name!r}")
    return name


def external_table(
    spark: SparkSession, name: str, schema_ddl: str, path: str, fmt: str = "parquet", options: Mapping[str, str] = {}
) -> DataFrame:
    """Register a table over existing files unless the name is taken."""
    opts = ", ".join(f"'{k}' '{v}'" for k, v in options.items())
    using = f"USING {fmt}" + (f" OPTIONS ({opts})" if opts else "")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_ident(name)} ({schema_ddl}) {using} LOCATION '{path}'")
    return spark.table(name)


def named_view(df: DataFrame, name: str) -> DataFrame:
    """Name a query for SQL; views can stack on other views."""
    df.createOrReplaceTempView(_ident(name))
    return df.sparkSession.table(name)


def _location(spark: SparkSession, name: str) -> str | None:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_ident(name)}").where(F.col("col_name") == "Location").collect()
    return rows[0]["data_type"].rstrip("/") if rows else None


def _location_of(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return str(fs.makeQualified(jpath).toUri()).rstrip("/")


def snapshot_view_name(table: str, year: int) -> str:
    return f"{table}_{year}"


def write_snapshots(trials: DataFrame, path: str) -> None:
    """Write data rows partitioned by snapshot year; years present in
    ``trials`` are replaced, other years stay."""
    rows = data_rows(trials).select(*RECORD_COLUMNS, "snapshot_year", "loaded_at")
    # REBALANCE groups rows by year and lets adaptive execution split a large
    # year into tasks of the advisory size, so files stay evenly sized
    # whatever a year holds.
    (
        rows.hint("rebalance", "snapshot_year")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("snapshot_year")
        .parquet(path)
    )


def register_snapshot_tables(spark: SparkSession, trials: DataFrame, path: str, table: str = "registry") -> DataFrame:
    """Publish records as a partitioned catalog table plus one view per year.

    Returns (snapshot_year, n_rows) read back from the published table.
    """
    write_snapshots(trials, path)
    name = _ident(table)
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(name, path=path, source="parquet")
    elif _location(spark, name) != _location_of(spark, path):
        # A new entry knows no partition of the old location; the files there stay.
        spark.sql(f"DROP TABLE {name}")
        spark.catalog.createTable(name, path=path, source="parquet")
    spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    spark.catalog.refreshTable(name)
    published = spark.table(name)
    # One view per year; the year list comes from partition metadata.
    years = sorted(int(r[0].split("=", 1)[1]) for r in spark.sql(f"SHOW PARTITIONS {name}").collect())
    for year in years:
        named_view(published.where(F.col("snapshot_year") == year), snapshot_view_name(name, year))
    return published.groupBy("snapshot_year").agg(F.count(F.lit(1)).alias("n_rows"))


REGISTER_SNAPSHOT_TABLES_SQL = """
SELECT snapshot_year, count(*) AS n_rows FROM trials
WHERE NOT coalesce(lower(id) = 'id', false) GROUP BY snapshot_year
"""
