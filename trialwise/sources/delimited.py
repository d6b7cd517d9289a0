"""Delimited text deliveries: pipe-delimited snapshots and quoted CSV files.

Readers take explicit schemas (no inference pass over the data) and keep
every column a nullable string, as delivered.  Plain (non-multiLine) CSV
stays splittable, so large files are read in parallel blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from trialwise.schemas import MESH_SCHEMA, PHARMA_SCHEMA, RECORD_SCHEMA


def scan_pipe_delimited(
    spark: SparkSession, path: str, schema: T.StructType | None = RECORD_SCHEMA, mode: str = "DROPMALFORMED"
) -> DataFrame:
    """Read '|'-separated files with a header line.  Quotes are ordinary
    text (quoting is off); empty fields become NULL.  With ``schema=None``
    column names come from the header, all as strings.

    Lines with more or fewer fields than columns are no records and are left out;
    ``mode="PERMISSIVE"`` pads or cuts them, ``"FAILFAST"`` stops at the first.
    """
    reader = (
        spark.read.option("sep", "|")
        .option("header", True)
        .option("quote", "")
        .option("mode", mode)
        .option("columnPruning", False)  # count the fields of every line, whatever columns are read
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    multi_line: bool = False,
    mode: str = "PERMISSIVE",
) -> DataFrame:
    """Read comma-separated files with a header and '"'-quoted fields in
    which a doubled quote stands for one quote.  ``multi_line`` allows
    newlines inside quoted fields (each file is then read by one task)."""
    reader = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("mode", mode)
    )
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def scan_mesh_csv(spark: SparkSession, path: str) -> DataFrame:
    return scan_csv(spark, path, MESH_SCHEMA)


def scan_pharma_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    return scan_csv(spark, path, PHARMA_SCHEMA, multi_line)


def scan_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per physical line (column ``value``), header included."""
    return spark.read.text(path)


def skip_header(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines (column ``line``) without each file's first line.

    The CSV reader with a separator that never occurs and quoting off
    returns whole lines and drops one header per file (and blank lines).
    """
    return (
        spark.read.schema("line string")
        .option("sep", "\u0001")
        .option("quote", "")
        .option("header", True)
        .csv(path)
    )


def write_csv(df: DataFrame, path: str, records_per_file: int = 0) -> None:
    """Write comma-separated files with a header and every field quoted, as
    :func:`scan_csv` reads them.  Several files (``records_per_file``) can be read
    in parallel even if their records span lines."""
    (
        df.write.option("header", True)
        .option("quoteAll", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("maxRecordsPerFile", records_per_file)
        .csv(path)
    )


def snapshot_file(root: str, year: int, template: str = "clinicaltrial_{year}.csv") -> str:
    return f"{root.rstrip('/')}/{template.format(year=year)}"


def scan_snapshot(spark: SparkSession, root: str, year: int, template: str = "clinicaltrial_{year}.csv") -> DataFrame:
    """The pipe-delimited snapshot file of one year."""
    return scan_pipe_delimited(spark, snapshot_file(root, year, template))


def write_pipe_delimited(df: DataFrame, path: str) -> None:
    """Write records as '|'-separated text with a header, quoting off and
    values kept exactly (no trimming of surrounding spaces)."""
    (
        df.write.option("sep", "|")
        .option("header", True)
        .option("quote", "")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
