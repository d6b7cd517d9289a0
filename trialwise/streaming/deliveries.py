"""Delivered files held back until they are complete.

Lines and the notices that announce files arrive as two streams, in any order.
Each batch stores its lines, brings every file it touches up to date, and writes the
files that have just become complete to the registry table, as a release of their
own.  A file's state names the release that holds its records; a file that later
proves incomplete loses that name, and with it its place in the registry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialwise.operators.joins import broadcast_if_small
from trialwise.schemas import FILE_DELIVERIES_SCHEMA, TRIAL_LINES_SCHEMA
from trialwise.sources import store
from trialwise.sources.lines import parse_snapshot_lines
from trialwise.streaming.common import batch_schema, latest_per_key, read_parquet_stream, run_until_caught_up

_STATE = "file_name string, notice struct<delivered_at:timestamp_ntz,delivery_id:bigint,n_lines:bigint>, n_received bigint, release bigint"


class FileReleases:
    """The tables of one job: arrived lines, state per file and released records."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.arrived = store.UnitFolders(spark, f"{root}/arrived", "batch")
        self.states = store.UnitFolders(spark, f"{root}/files", "batch")
        self.released = store.UnitFolders(spark, f"{root}/registry", "release")
        self.record_schema = parse_snapshot_lines(spark.createDataFrame([], TRIAL_LINES_SCHEMA)).schema

    def files(self) -> DataFrame:
        """The current state of every file."""
        empty = self.spark.createDataFrame([], _STATE)
        return latest_per_key(self.states.read_all(batch_schema(empty)), ["file_name"])

    def registry(self) -> DataFrame:
        """Records of the files that are complete now."""
        current = broadcast_if_small(self.files().where("release IS NOT NULL").select("file_name", "release"))
        paths = self.released.committed()
        rows = self.spark.createDataFrame([], self.record_schema).withColumn("release", F.lit(0).cast("long"))
        if paths:
            schema = self.record_schema.add("release", "long")
            rows = self.spark.read.schema(schema).parquet(*[path for _, path in paths])
        return rows.join(current, ["file_name", "release"], "left_semi").select(*self.record_schema.names)

    def take(self, batch: DataFrame, number: int) -> None:
        """Store one batch.  The state is written last: without it the batch counts
        as not taken, and what it stored before is found and used again."""
        if self.states.is_committed(number):
            return
        lines = batch.where("notice IS NULL").select("line.*")
        self.arrived.write(lines, number, partition_by=("file_name",))
        new = batch.groupBy("file_name").agg(F.max("notice").alias("new_notice"), F.count_if(F.col("notice").isNull()).alias("new_lines"))
        before = self.files()
        merged = new.join(before, "file_name", "left").select(
            "file_name",
            F.greatest("notice", "new_notice").alias("notice"),
            (F.coalesce("n_received", F.lit(0)) + F.col("new_lines")).alias("n_received"),
            F.when(F.col("new_lines") == 0, F.col("release")).alias("release"),
        )
        complete = F.col("n_received") == F.col("notice.n_lines")
        release = F.when(complete, F.coalesce("release", F.lit(number).cast("long")))
        state = merged.withColumn("release", release)
        fresh = state.where(F.col("release") == number).select("file_name")
        if not fresh.isEmpty():
            stored = self.spark.read.schema(TRIAL_LINES_SCHEMA).option("basePath", self.arrived.root)
            arrived = stored.parquet(*[path for n, path in self.arrived.committed() if n <= number])
            records = parse_snapshot_lines(arrived.join(broadcast_if_small(fresh), "file_name", "left_semi"))
            self.released.write(records.withColumn("release", F.lit(number).cast("long")), number)
        self.states.write(state.withColumn("batch_id", F.lit(number).cast("long")), number)


def release_complete_files(
    spark: SparkSession, lines: str, notices: str, out_root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Release every file of which as many lines arrived as its newest notice
    announces, and return the state of all files.

    A file is ``unannounced`` without a notice, and otherwise ``complete``,
    ``short`` or ``over``; only complete files have records in the registry table.
    """
    releases = FileReleases(spark, out_root)
    arriving = read_parquet_stream(spark, lines, TRIAL_LINES_SCHEMA, max_files_per_trigger)
    announced = read_parquet_stream(spark, notices, FILE_DELIVERIES_SCHEMA, max_files_per_trigger)
    events = arriving.select("file_name", F.struct(*arriving.columns).alias("line")).unionByName(
        announced.select("file_name", F.struct("delivered_at", "delivery_id", "n_lines").alias("notice")), allowMissingColumns=True
    )
    run_until_caught_up(events.writeStream.foreachBatch(releases.take), f"{out_root}/_checkpoint")

    records = releases.registry().groupBy("file_name").agg(F.count("*").alias("n_released"))
    difference = F.col("n_received") - F.col("notice.n_lines")
    return releases.files().join(records, "file_name", "left").select(
        "file_name",
        "notice.delivered_at",
        F.col("notice.n_lines").alias("n_announced"),
        "n_received",
        F.when(F.col("notice").isNull(), "unannounced").when(difference == 0, "complete").when(difference < 0, "short").otherwise("over").alias("state"),
        F.coalesce("n_released", F.lit(0).cast("long")).alias("n_released"),
    )


STREAMING_RELEASE_COMPLETE_FILES_SQL = r"""
WITH n AS (SELECT file_name, delivered_at, n_lines FROM file_deliveries
           QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY delivered_at DESC, delivery_id DESC) = 1),
l AS (SELECT file_name, count(*) AS n_received,
             count(*) FILTER (WHERE len(string_split(line, '|')) = 9 AND lower(string_split(line, '|')[1]) <> 'id') AS n_records
      FROM trial_lines GROUP BY 1),
f AS (SELECT file_name, delivered_at, n_lines AS n_announced, coalesce(n_received, 0) AS n_received, n_records,
             CASE WHEN n_lines IS NULL THEN 'unannounced' WHEN coalesce(n_received, 0) = n_lines THEN 'complete'
                  WHEN coalesce(n_received, 0) < n_lines THEN 'short' ELSE 'over' END AS state
      FROM n FULL JOIN l USING (file_name))
SELECT file_name, delivered_at, n_announced, n_received, state,
       CASE WHEN state = 'complete' THEN coalesce(n_records, 0) ELSE 0 END AS n_released
FROM f
"""
