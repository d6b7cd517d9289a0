"""Delivered text files loaded into the tables that the analyses read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialwise.schemas import MESH_SCHEMA, PHARMA_SCHEMA
from trialwise.sources import delimited
from trialwise.sources.lines import classify_lines, malformed_reason, record_columns
from trialwise.sources.tables import table_path


def snapshot_file_lines(spark: SparkSession, path: str) -> DataFrame:
    """Physical lines of delivered snapshot files, with the file's name and the
    time it arrived.  Only line feeds end a line; a carriage return stays with it."""
    return spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("loaded_at"),
        F.col("value").alias("line"),
    )


def load_delivered_files(
    spark: SparkSession, snapshot_files: str, mesh_files: str, pharma_files: str, tables_root: str, snapshot_year: int
) -> None:
    """Load one delivery into new tables ``trials``, ``mesh`` and ``pharma`` under
    ``tables_root``, which every analysis can then read.

    Snapshot lines without exactly nine fields go to the table ``quarantine``.  Term
    and penalty values are stored as delivered, except that empty text becomes NULL.
    """
    lines = classify_lines(snapshot_file_lines(spark, snapshot_files))
    records = lines.where("kind = 'record'").select(
        *record_columns(), F.lit(snapshot_year).alias("snapshot_year"), "loaded_at"
    )
    broken = lines.where("kind = 'quarantine'").select("file_name", "line", "n_fields", malformed_reason().alias("reason"))
    records.write.parquet(table_path(tables_root, "trials"))
    broken.write.parquet(table_path(tables_root, "quarantine"))
    for name, files, schema in (("mesh", mesh_files, MESH_SCHEMA), ("pharma", pharma_files, PHARMA_SCHEMA)):
        delimited.scan_csv(spark, files, schema, multi_line=True).write.parquet(table_path(tables_root, name))
