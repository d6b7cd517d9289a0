"""Which ongoing studies will end withdrawn or terminated?

Examples pair a study's record in snapshot Y (features) with its record in
snapshot Y + horizon (label: stopped or not).  The model is trained on pairs
whose outcome year is before the scored pair's outcome year, so no label of
the scored population is seen in training.  Features use only the
feature-year snapshot: the record's own fields and its sponsor's record
counts and stop rate within that snapshot.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.ml.functions import vector_to_array

from trialwise.functions.dates import month_ordinal
from trialwise.functions.text import split_literal
from trialwise.operators.records import record_per_snapshot
from trialwise.plans.history import study_rows
from trialwise.plans.registry import STOPPED_STATUSES

ONGOING = ("Not yet recruiting", "Recruiting", "Active, not recruiting")
NUMERIC = (
    "n_conditions",
    "n_interventions",
    "has_interventions",
    "start_offset",
    "planned_months",
    "overdue_months",
    "submission_lag",
    "sponsor_records",
    "sponsor_stop_rate",
    "sponsor_completed_rate",
    "type_missing",
)


def _features(records: DataFrame, year: int) -> DataFrame:
    """Feature columns for the records of one snapshot year."""
    snap = records.where(F.col("snapshot_year") == year)
    by_sponsor = snap.groupBy("sponsor").agg(
        F.count(F.lit(1)).alias("sponsor_records"),
        F.avg(F.col("status").isin(*STOPPED_STATUSES).cast("double")).alias("sponsor_rate_raw"),
        F.avg((F.col("status") == "Completed").cast("double")).alias("sponsor_completed_rate"),
    )
    overall = snap.agg(F.avg(F.col("status").isin(*STOPPED_STATUSES).cast("double"))).scalar()
    prior = 20.0
    rate = (F.col("sponsor_rate_raw") * F.col("sponsor_records") + overall * prior) / (F.col("sponsor_records") + prior)
    snap = snap.join(by_sponsor, snap["sponsor"].eqNullSafe(by_sponsor["sponsor"]), "left").drop(by_sponsor["sponsor"])
    now = F.lit(year * 12 + 11)
    start = month_ordinal("start_date")
    end = month_ordinal("completion")
    return snap.where(F.col("status").isin(*ONGOING)).select(
        "id",
        F.coalesce(F.col("type"), F.lit("(none)")).alias("type_f"),
        F.col("status").alias("status_f"),
        F.coalesce(F.size(split_literal("conditions", ",")), F.lit(0)).cast("double").alias("n_conditions"),
        F.coalesce(F.size(split_literal("interventions", ",")), F.lit(0)).cast("double").alias("n_interventions"),
        F.col("interventions").isNotNull().cast("double").alias("has_interventions"),
        F.coalesce(start - now, F.lit(0)).cast("double").alias("start_offset"),
        F.coalesce(end - start, F.lit(-1)).cast("double").alias("planned_months"),
        F.coalesce(now - end, F.lit(0)).cast("double").alias("overdue_months"),
        F.coalesce(start - month_ordinal("submission"), F.lit(0)).cast("double").alias("submission_lag"),
        F.log1p(F.col("sponsor_records")).alias("sponsor_records"),
        rate.alias("sponsor_stop_rate"),
        F.col("sponsor_completed_rate"),
        F.col("type").isNull().cast("double").alias("type_missing"),
    )


def labelled_pairs(trials: DataFrame, feature_year: int, horizon: int) -> DataFrame:
    """Ongoing studies of ``feature_year`` with their outcome ``horizon`` years later."""
    recs = record_per_snapshot(study_rows(trials), cluster_by_id=True)
    feats = _features(recs, feature_year)
    outcome = recs.where(F.col("snapshot_year") == feature_year + horizon).select(
        "id", F.coalesce(F.col("status").isin(*STOPPED_STATUSES), F.lit(False)).cast("int").alias("label")
    )
    return feats.join(outcome, "id")


def _pipeline() -> Pipeline:
    index = StringIndexer(inputCols=["type_f", "status_f"], outputCols=["type_i", "status_i"], handleInvalid="keep")
    onehot = OneHotEncoder(inputCols=["type_i", "status_i"], outputCols=["type_v", "status_v"], handleInvalid="keep")
    assemble = VectorAssembler(inputCols=["type_v", "status_v", *NUMERIC], outputCol="features")
    gbt = GBTClassifier(labelCol="label", featuresCol="features", maxDepth=4, maxIter=30, stepSize=0.2, seed=7)
    return Pipeline(stages=[index, onehot, assemble, gbt])


def termination_risk(trials: DataFrame, feature_year: int = 2021, outcome_year: int = 2024) -> DataFrame:
    """(id, label, p_stop) for ongoing studies of ``feature_year`` that have
    an ``outcome_year`` record; the model learns from earlier year pairs."""
    horizon = outcome_year - feature_year
    years = [r[0] for r in study_rows(trials).select("snapshot_year").distinct().collect()]
    train_years = [y for y in years if y + horizon in years and y + horizon < outcome_year]
    if not train_years:
        raise ValueError("no earlier snapshot pairs to learn from")
    train = None
    for y in sorted(train_years):
        part = labelled_pairs(trials, y, horizon)
        train = part if train is None else train.unionByName(part)
    model = _pipeline().fit(train)
    scored = model.transform(labelled_pairs(trials, feature_year, horizon))
    return scored.select("id", "label", vector_to_array("probability")[1].alias("p_stop"))


def area_under_roc(scored: DataFrame) -> float:
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="p_stop", labelCol="label", metricName="areaUnderROC")
    return evaluator.evaluate(scored.withColumn("label", F.col("label").cast("double")))
