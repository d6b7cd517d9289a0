"""Raw pipe-delimited snapshot files, one row per physical line.

Lines are classified once: blank, header (first field 'Id' in any case),
a nine-field record, or a malformed line for quarantine.  Parsing is a
per-line expression, so it runs inside the scan's stage with no shuffle and
works the same for a batch table and for a stream of arriving lines.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialwise.functions.text import split_literal, strip_cr
from trialwise.schemas import RECORD_COLUMNS
from trialwise.sources import store

FIELDS = len(RECORD_COLUMNS)


def classify_lines(lines: DataFrame, sep: str = "|") -> DataFrame:
    """Add ``text`` (line without one trailing CR), ``fields``, ``n_fields``
    and ``kind`` in {'blank', 'header', 'record', 'quarantine'}."""
    text = strip_cr("line")
    fields = split_literal(text, sep)
    kind = (
        F.when(text == "", F.lit("blank"))
        .when(F.lower(F.get(fields, 0)) == "id", F.lit("header"))
        .when(F.size(fields) == FIELDS, F.lit("record"))
        .otherwise(F.lit("quarantine"))
    )
    return lines.select("*", text.alias("text"), fields.alias("fields")).select(
        "*", F.size("fields").cast("int").alias("n_fields"), kind.alias("kind")
    )


def snapshot_year_of(file_name) -> F.Column:
    """The four-digit year after 'registry_' in a delivered file name."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.nullif(F.regexp_extract(c, r"registry_([0-9]{4})", 1), F.lit("")).cast("int")


def record_columns() -> list[F.Column]:
    """The nine record fields of a classified line; empty fields become NULL."""
    return [F.nullif(F.get("fields", i), F.lit("")).alias(c) for i, c in enumerate(RECORD_COLUMNS)]


def parse_snapshot_lines(lines: DataFrame) -> DataFrame:
    """Registry records from nine-field lines, with snapshot year and source."""
    classified = classify_lines(lines)
    return classified.where(F.col("kind") == "record").select(
        *record_columns(),
        snapshot_year_of("file_name").alias("snapshot_year"),
        "file_name",
        "line_no",
    )


def malformed_reason() -> F.Column:
    """Why a classified line is no record."""
    return F.when(F.col("n_fields") < FIELDS, F.lit("short")).otherwise(F.lit("long"))


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Non-blank, non-header lines without exactly nine fields, with a reason."""
    classified = classify_lines(lines)
    return classified.where(F.col("kind") == "quarantine").select(
        "line_id",
        "file_name",
        "line_no",
        "line",
        "n_fields",
        malformed_reason().alias("reason"),
    )


def raw_line_fields(lines: DataFrame, positions=(0, 1, 5), names=("f0", "f1", "f5")) -> DataFrame:
    """Fields picked by 0-based position without validating the line; a
    missing position gives NULL, an empty field the empty string."""
    classified = classify_lines(lines).where(F.col("kind").isin("record", "quarantine"))
    return classified.select("line_id", *[F.get("fields", p).alias(n) for p, n in zip(positions, names)])


_DATA = "regexp_replace(line, '\\r$', '')"
_FIELDS = f"string_split({_DATA}, '|')"
_KIND_FILTER = f"{_DATA} <> '' AND lower({_FIELDS}[1]) <> 'id'"

INGEST_SNAPSHOT_LINES_SQL = (
    "SELECT "
    + ", ".join(f"nullif({_FIELDS}[{i + 1}], '') AS {c}" for i, c in enumerate(RECORD_COLUMNS))
    + f""",
       CAST(regexp_extract(file_name, 'registry_([0-9]{{4}})', 1) AS INTEGER) AS snapshot_year, file_name, line_no
FROM trial_lines WHERE {_KIND_FILTER} AND len({_FIELDS}) = 9
"""
)

QUARANTINED_LINES_SQL = f"""
SELECT line_id, file_name, line_no, line, CAST(len({_FIELDS}) AS INTEGER) AS n_fields,
       CASE WHEN len({_FIELDS}) < 9 THEN 'short' ELSE 'long' END AS reason
FROM trial_lines WHERE {_KIND_FILTER} AND len({_FIELDS}) <> 9
"""

RAW_LINE_FIELDS_SQL = f"""
SELECT line_id, {_FIELDS}[1] AS f0, {_FIELDS}[2] AS f1, {_FIELDS}[6] AS f5
FROM trial_lines WHERE {_KIND_FILTER}
"""


def stored_once(rows: DataFrame, table: str, delivery: str, *partitions: str) -> DataFrame:
    """Add ``rows`` to a table unless this delivery is there already; return
    the delivery's rows as stored."""
    spark = rows.sparkSession
    unit = f"{table.rstrip('/')}/delivery={delivery}"
    path = store.committed_attempt(spark, unit)
    if path is None:
        path = f"{unit}/attempt={uuid.uuid4().hex}"
        rows.write.partitionBy(*partitions).parquet(path)
    return spark.read.schema(rows.schema).parquet(path).select(rows.columns)


def delivery_id(lines: DataFrame, *columns: str) -> str:
    """A fingerprint of all lines of a delivery, whatever their order."""
    mark = F.xxhash64(*columns).cast("decimal(20,0)")
    n, total = lines.agg(F.count("*"), F.coalesce(F.sum(mark), F.lit(0))).first()
    return f"{n}_{int(total) % (1 << 64):016x}"


def ingest_lines(lines: DataFrame, registry_path: str, quarantine_path: str) -> tuple[DataFrame, DataFrame]:
    """Append one delivery's records to the registry table (partitioned by
    snapshot year) and its malformed lines to the quarantine table; return both
    as stored.

    A delivery is known by a fingerprint of all its lines, so ingesting it again,
    also after a run that stopped halfway, stores nothing twice.
    """
    delivery = delivery_id(lines, "line_id", "file_name", "line_no", "line")
    records = parse_snapshot_lines(lines).hint("rebalance", "snapshot_year")
    return (
        stored_once(records, registry_path, delivery, "snapshot_year"),
        stored_once(quarantined_lines(lines), quarantine_path, delivery),
    )
