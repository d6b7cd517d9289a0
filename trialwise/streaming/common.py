"""Shared pieces of the streaming jobs: sources, triggers and batch sinks.

Stateful aggregations run in ``update`` mode; each micro-batch's changed
rows are written to a per-batch folder (see ``sources.store``), skipped when
that batch already committed, so a restart that replays a batch writes
nothing twice.  The final table is the latest row per key across batches.
Progress lives in the checkpoint folder, so rerunning a job with the same
output root resumes after the last committed batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from trialwise.operators.records import pick_one
from trialwise.sources import store


def stream_path(spark: SparkSession, path: str) -> str:
    """A path a file stream source accepts: a folder as is; a single file is
    turned into a one-file glob (file sources read folders or globs)."""
    fs, jpath = store._fs(spark, path)
    if fs.exists(jpath) and fs.getFileStatus(jpath).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_parquet_stream(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Parquet files arriving under ``path`` as a stream, oldest first."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(spark, path))


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, in as many batches as the source
    limits allow, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def batch_schema(df: DataFrame) -> T.StructType:
    return T.StructType(df.schema.fields + [T.StructField("batch_id", T.LongType(), False)])


def update_sink(units: store.UnitFolders) -> Callable[[DataFrame, int], None]:
    """foreachBatch function writing each batch's updated rows once."""

    def write(batch: DataFrame, batch_id: int) -> None:
        if units.is_committed(batch_id):
            # A replayed batch still runs to the end, so the aggregation's
            # state store commits this version; its rows are already stored.
            batch.write.format("noop").mode("overwrite").save()
            return
        units.write(batch.withColumn("batch_id", F.lit(batch_id).cast("long")), batch_id)

    return write


def latest_per_key(updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The row from the last batch that updated each key."""
    return pick_one(updates, list(keys), [F.col("batch_id").desc()]).drop("batch_id")


def run_update_aggregation(
    spark: SparkSession, aggregated: DataFrame, keys: Sequence[str], out_root: str
) -> DataFrame:
    """Run a streaming aggregation to the end of its input and return the
    final value per key."""
    units = store.UnitFolders(spark, f"{out_root}/updates", "batch")
    schema = batch_schema(aggregated)
    writer = aggregated.writeStream.outputMode("update").foreachBatch(update_sink(units))
    run_until_caught_up(writer, f"{out_root}/_checkpoint")
    return latest_per_key(units.read_all(schema), keys)
