"""Monthly completion volume for the year after the newest snapshot.

Snapshot Y lists ongoing studies with their anticipated completion month.
History shows how anticipated completions in year Y + 1 turned into actual
completions reported by snapshot Y + 1 (studies finish early, late, stop,
or appear after Y).  The forecast scales the newest snapshot's anticipated
completions per calendar month by the pooled historical ratio of actual to
anticipated completions for that month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialwise.functions.dates import is_month_text, month_index
from trialwise.operators.records import record_per_snapshot
from trialwise.plans.history import study_rows
from trialwise.models.risk import ONGOING


def _month_parts(df: DataFrame) -> DataFrame:
    c = F.col("completion")
    return df.where(is_month_text(c)).select(
        "snapshot_year",
        "status",
        F.substring(c, 5, 4).cast("int").alias("c_year"),
        month_index(F.substring(c, 1, 3)).alias("month_no"),
    )


def anticipated_and_actual(trials: DataFrame) -> DataFrame:
    """Per (snapshot year Y, month): completions anticipated for Y + 1 by
    ongoing studies in Y, and completions in Y + 1 reported by snapshot Y + 1."""
    recs = _month_parts(record_per_snapshot(study_rows(trials)))
    anticipated = (
        recs.where(F.col("status").isin(*ONGOING) & (F.col("c_year") == F.col("snapshot_year") + 1))
        .groupBy("snapshot_year", "month_no")
        .agg(F.count(F.lit(1)).alias("anticipated"))
    )
    actual = (
        recs.where((F.col("status") == "Completed") & (F.col("c_year") == F.col("snapshot_year")))
        .groupBy((F.col("snapshot_year") - 1).alias("snapshot_year"), "month_no")
        .agg(F.count(F.lit(1)).alias("actual"))
    )
    return anticipated.join(actual, ["snapshot_year", "month_no"], "full").select(
        "snapshot_year",
        "month_no",
        F.coalesce(F.col("anticipated"), F.lit(0)).alias("anticipated"),
        F.col("actual"),
    )


def completion_volume_forecast(trials: DataFrame, base_year: int | None = None) -> DataFrame:
    """(month, month_no, anticipated, ratio, forecast) for the twelve months
    after ``base_year`` (default: the newest snapshot year)."""
    history = anticipated_and_actual(trials)
    if base_year is None:
        base_year = study_rows(trials).agg(F.max("snapshot_year")).first()[0]
    past = history.where((F.col("snapshot_year") < base_year) & F.col("actual").isNotNull())
    ratios = past.groupBy("month_no").agg(
        (F.sum("actual") / F.greatest(F.sum("anticipated"), F.lit(1))).alias("ratio")
    )
    overall = past.agg(F.sum("actual") / F.greatest(F.sum("anticipated"), F.lit(1))).scalar()
    months = trials.sparkSession.range(1, 13).select(F.col("id").cast("int").alias("month_no"))
    base = history.where(F.col("snapshot_year") == base_year).select("month_no", "anticipated")
    out = months.join(base, "month_no", "left").join(ratios, "month_no", "left").select(
        F.make_date(F.lit(base_year + 1), F.col("month_no"), F.lit(1)).alias("month"),
        "month_no",
        F.coalesce(F.col("anticipated"), F.lit(0)).alias("anticipated"),
        F.coalesce(F.col("ratio"), overall).alias("ratio"),
    )
    return out.withColumn("forecast", F.col("anticipated") * F.col("ratio")).orderBy("month_no")


