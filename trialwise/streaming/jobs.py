"""Streaming versions of registry jobs.

Each job takes the folder (or file) where records or lines arrive, an
output root that holds its checkpoint and results, and an optional limit of
files per micro-batch.  It processes what is available, stops, and returns
the final result table; calling it again with the same output root resumes
where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialwise.functions.dates import is_month_text, month_index, month_name
from trialwise.functions.text import not_header
from trialwise.operators.joins import broadcast_if_small
from trialwise.plans.history import STATE_COLUMNS, store_current_state
from trialwise.schemas import RECORD_COLUMNS, TRIAL_LINES_SCHEMA, TRIALS_SCHEMA
from trialwise.sources import store
from trialwise.sources.lines import parse_snapshot_lines, quarantined_lines
from trialwise.streaming.common import (
    read_parquet_stream,
    run_until_caught_up,
    run_update_aggregation,
)


def status_counts(spark: SparkSession, source: str, out_root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running record counts per (snapshot year, status)."""
    rows = read_parquet_stream(spark, source, TRIALS_SCHEMA, max_files_per_trigger).where(not_header("id"))
    counts = rows.groupBy("snapshot_year", "status").agg(F.count(F.lit(1)).alias("n"))
    return run_update_aggregation(spark, counts, ["snapshot_year", "status"], out_root)


def completed_by_month(
    spark: SparkSession, source: str, out_root: str, max_files_per_trigger: int | None = None, status: str = "Completed"
) -> DataFrame:
    """Completed records per completion month of each snapshot's own year;
    late records keep updating their snapshot's counts."""
    rows = read_parquet_stream(spark, source, TRIALS_SCHEMA, max_files_per_trigger)
    c = F.col("completion")
    done = rows.where(not_header("id") & (F.col("status") == status) & is_month_text(c)).where(
        F.substring(c, 5, 4).cast("int") == F.col("snapshot_year")
    )
    counts = done.groupBy("snapshot_year", month_index(F.substring(c, 1, 3)).alias("month_no")).agg(
        F.count(F.lit(1)).alias("n")
    )
    final = run_update_aggregation(spark, counts, ["snapshot_year", "month_no"], out_root)
    return final.select("snapshot_year", "month_no", month_name("month_no").alias("month"), "n")


def sponsor_first_seen(spark: SparkSession, source: str, out_root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """First load time, first snapshot year and row count of every sponsor."""
    rows = read_parquet_stream(spark, source, TRIALS_SCHEMA, max_files_per_trigger)
    rows = rows.where(not_header("id") & F.col("sponsor").isNotNull())
    firsts = rows.groupBy("sponsor").agg(
        F.min("loaded_at").alias("first_loaded_at"),
        F.min("snapshot_year").alias("first_snapshot_year"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    return run_update_aggregation(spark, firsts, ["sponsor"], out_root)


def daily_load_volume(spark: SparkSession, source: str, out_root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows per (UTC calendar day of load time, snapshot year).

    State is one count per day and year, so it needs no watermark, and files
    count in whatever order they arrive.
    """
    rows = read_parquet_stream(spark, source, TRIALS_SCHEMA, max_files_per_trigger)
    counts = rows.groupBy(F.to_date("loaded_at").alias("load_day"), "snapshot_year").agg(F.count(F.lit(1)).alias("n"))
    final = run_update_aggregation(spark, counts, ["load_day", "snapshot_year"], out_root)
    return final.orderBy("load_day", "snapshot_year")


def snapshot_counts_watermarked(
    spark: SparkSession, source: str, out_root: str, max_files_per_trigger: int | None = None, lateness: str = "180 days"
) -> DataFrame:
    """Rows per snapshot year with event time 31 December of that year and a
    watermark ``lateness`` behind the newest event time.

    The aggregation runs in append mode, so each year's count is written to
    the output exactly once, when the watermark passes the year and the count
    is final; later rows of that year are dropped.  Years still open when the
    input is exhausted are read from the query's state store (Spark's state
    data source), so the returned table has every year: final ones from the
    output, open ones with their count so far.
    """
    rows = read_parquet_stream(spark, source, TRIALS_SCHEMA, max_files_per_trigger)
    timed = rows.withColumn(
        "event_time",
        F.make_timestamp(F.col("snapshot_year"), F.lit(12), F.lit(31), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC")),
    ).withWatermark("event_time", lateness)
    counts = timed.groupBy("event_time", "snapshot_year").agg(F.count(F.lit(1)).alias("n_counted"))
    final_path, checkpoint = f"{out_root}/final", f"{out_root}/_checkpoint"
    writer = counts.writeStream.outputMode("append").format("parquet").option("path", final_path)
    run_until_caught_up(writer, checkpoint)
    empty = spark.createDataFrame([], "snapshot_year int, n_counted bigint")
    final = (
        spark.read.parquet(final_path).select("snapshot_year", "n_counted")
        if store.exists(spark, f"{final_path}/_spark_metadata")
        else empty
    )
    if not store.exists(spark, f"{checkpoint}/state"):
        return final
    pending = spark.read.format("statestore").load(checkpoint).select(
        F.col("key.snapshot_year").alias("snapshot_year"), F.col("value.count").alias("n_counted")
    )
    return final.unionByName(pending.join(final.select("snapshot_year"), "snapshot_year", "left_anti"))


_RECORD_KEY = ["snapshot_year", *RECORD_COLUMNS]


def dedup_records(spark: SparkSession, source: str, out_root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Append each distinct (snapshot year, record) once, with the load time
    of its earliest copy; copies arriving later are dropped.

    Records arrive in load order, so the first batch that holds a record
    also holds its earliest copy.  Each batch is reduced to distinct records
    and anti-joined (NULL-safe) against records written by earlier batches.
    Batch outputs are sorted by snapshot year, so Parquet row-group
    statistics let the read of earlier batches skip other years: a batch
    costs the history of its own years.
    """
    units = store.UnitFolders(spark, f"{out_root}/records", "batch")
    rows = read_parquet_stream(spark, source, TRIALS_SCHEMA, max_files_per_trigger)
    schema = rows.where(F.lit(False)).groupBy(*_RECORD_KEY).agg(F.min("loaded_at").alias("loaded_at")).schema

    def write(batch: DataFrame, batch_id: int) -> None:
        if units.is_committed(batch_id):
            return
        firsts = batch.where(not_header("id")).groupBy(*_RECORD_KEY).agg(F.min("loaded_at").alias("loaded_at"))
        firsts = firsts.persist()
        earlier = [p for n, p in units.committed() if n < batch_id]
        if earlier:
            # The year list of one batch is tiny; it becomes a partition filter.
            years = [r[0] for r in firsts.select("snapshot_year").distinct().collect()]
            seen = (
                spark.read.schema(schema)
                .parquet(*earlier)
                .where(F.col("snapshot_year").isin(years))
                .select(*_RECORD_KEY)
            )
            cond = [firsts[c].eqNullSafe(seen[c]) for c in _RECORD_KEY]
            fresh = firsts.join(seen, cond, "left_anti")
        else:
            fresh = firsts
        units.write(fresh.sortWithinPartitions("snapshot_year"), batch_id)
        firsts.unpersist()

    run_until_caught_up(rows.writeStream.foreachBatch(write), f"{out_root}/_checkpoint")
    paths = [p for _, p in units.committed()]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def late_records(spark: SparkSession, source: str, out_root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows per snapshot year and rows loaded after the next year's loading began.

    Files may arrive in any order.  The moment from which a year's rows are late can
    still move back as earlier loads of the next year come in, but never forward.
    So each batch counts what is late by the moment known so far, and keeps the
    other rows' load times (as counts) until the end decides.
    """
    units = store.UnitFolders(spark, f"{out_root}/partials", "batch")
    rows = read_parquet_stream(spark, source, TRIALS_SCHEMA, max_files_per_trigger)
    partial_schema = "snapshot_year int, loaded_at timestamp_ntz, first_loaded timestamp_ntz, n bigint"

    def late_from(firsts: DataFrame) -> DataFrame:
        """Per year, the first load of the year after it (one row per year)."""
        starts = firsts.groupBy((F.col("snapshot_year") - 1).alias("snapshot_year"))
        return broadcast_if_small(starts.agg(F.min("first_loaded").alias("late_from")))

    def write(batch: DataFrame, batch_id: int) -> None:
        if units.is_committed(batch_id):
            return
        earlier = [p for n, p in units.committed() if n < batch_id]
        firsts = batch.select("snapshot_year", F.col("loaded_at").alias("first_loaded"))
        if earlier:
            firsts = firsts.unionByName(spark.read.schema(partial_schema).parquet(*earlier).select(*firsts.columns))
        settled = F.when(~F.coalesce(F.col("loaded_at") > F.col("late_from"), F.lit(False)), F.col("loaded_at"))
        counted = batch.join(late_from(firsts), "snapshot_year", "left").groupBy("snapshot_year", settled.alias("open_at"))
        counted = counted.agg(F.min("loaded_at").alias("first_loaded"), F.count("*").alias("n"))
        units.write(counted.select("snapshot_year", F.col("open_at").alias("loaded_at"), "first_loaded", "n"), batch_id)

    run_until_caught_up(rows.writeStream.foreachBatch(write), f"{out_root}/_checkpoint")
    partials = units.read_all(partial_schema)
    late = F.col("loaded_at").isNull() | F.coalesce(F.col("loaded_at") > F.col("late_from"), F.lit(False))
    totals = partials.join(late_from(partials), "snapshot_year", "left").groupBy("snapshot_year").agg(
        F.sum("n").alias("n_rows"), F.sum(F.when(late, F.col("n")).otherwise(0)).alias("n_late")
    )
    return totals.orderBy("snapshot_year")


def current_state_upsert(
    spark: SparkSession, source: str, out_root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Merge each batch into a current-state table keyed by id.

    Version N of the table holds the parts that batch N changed; a replayed batch
    whose version exists is skipped.
    """
    state = store.PartitionedVersions(spark, f"{out_root}/state", "id")
    rows = read_parquet_stream(spark, source, TRIALS_SCHEMA, max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        if not state.versions.is_committed(batch_id):
            store_current_state(state, batch, batch_id)

    run_until_caught_up(rows.writeStream.foreachBatch(write), f"{out_root}/_checkpoint")
    return state.read(rows.select(*STATE_COLUMNS).schema).select(*RECORD_COLUMNS, "snapshot_year")


def line_ingest(
    spark: SparkSession, source: str, out_root: str, max_files_per_trigger: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Parse arriving raw lines into a registry table and a table of
    quarantined lines.

    Parsing is stateless, so each table has a stream of its own into Spark's
    Parquet file sink, whose commit log makes restarts neither lose nor repeat
    lines.
    """
    lines = read_parquet_stream(spark, source, TRIAL_LINES_SCHEMA, max_files_per_trigger)

    def stored(rows: DataFrame, name: str, *partitions: str) -> DataFrame:
        path = f"{out_root}/{name}"
        writer = rows.writeStream.format("parquet").partitionBy(*partitions).option("path", path)
        run_until_caught_up(writer, f"{out_root}/_checkpoint_{name}")
        if not store.exists(spark, f"{path}/_spark_metadata"):
            return spark.createDataFrame([], rows.schema)
        return spark.read.schema(rows.schema).parquet(path).select(rows.columns)

    return stored(parse_snapshot_lines(lines), "registry", "snapshot_year"), stored(quarantined_lines(lines), "quarantine")


# DuckDB SQL: each stream's final table equals a batch query at rest.
_DATA = "NOT coalesce(lower(id) = 'id', false)"
_LOWER = "['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec']"
_TITLE = "['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec']"

STREAMING_STATUS_COUNTS_SQL = f"SELECT snapshot_year, status, count(*) AS n FROM trials WHERE {_DATA} GROUP BY 1, 2"

STREAMING_COMPLETED_BY_MONTH_SQL = f"""
SELECT snapshot_year, CAST(list_position({_LOWER}, lower(left(completion, 3))) AS INTEGER) AS month_no,
       {_TITLE}[list_position({_LOWER}, lower(left(completion, 3)))] AS month, count(*) AS n
FROM trials
WHERE {_DATA} AND status = 'Completed'
  AND regexp_full_match(completion, '(?i)(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec) [0-9]{{4}}')
  AND CAST(substr(completion, 5, 4) AS INTEGER) = snapshot_year
GROUP BY 1, 2, 3
"""

STREAMING_DEDUP_RECORDS_SQL = f"""
SELECT snapshot_year, {", ".join(RECORD_COLUMNS)}, min(loaded_at) AS loaded_at
FROM trials WHERE {_DATA} GROUP BY ALL
"""

STREAMING_SPONSOR_FIRST_SEEN_SQL = f"""
SELECT sponsor, min(loaded_at) AS first_loaded_at, min(snapshot_year) AS first_snapshot_year, count(*) AS n_rows
FROM trials WHERE {_DATA} AND sponsor IS NOT NULL GROUP BY sponsor
"""

STREAMING_LATE_RECORDS_SQL = """
WITH t AS (SELECT snapshot_year, min(loaded_at) AS first_loaded FROM trials GROUP BY 1)
SELECT r.snapshot_year, count(*) AS n_rows, count(*) FILTER (WHERE r.loaded_at > n.first_loaded) AS n_late
FROM trials r LEFT JOIN t n ON n.snapshot_year = r.snapshot_year + 1
GROUP BY 1 ORDER BY 1
"""

STREAMING_DAILY_LOAD_VOLUME_SQL = """
SELECT CAST(loaded_at AS DATE) AS load_day, snapshot_year, count(*) AS n FROM trials GROUP BY 1, 2 ORDER BY 1, 2
"""
