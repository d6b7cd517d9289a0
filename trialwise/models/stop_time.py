"""When will ongoing studies stop?

Most studies that stop do so around their planned completion, so the model looks
at one year ahead at a time: the chance that a study stops within that year, given
how far off its planned completion is when the year begins, how often its sponsor's
studies stopped before, its type and its number of conditions.  The chances of
successive years add up, so a forecast never falls as its horizon grows.

It learns from earlier snapshots, whose following years are known by the time of the
forecast.  Nothing is used that was recorded or reported after it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialwise.functions.dates import month_ordinal
from trialwise.functions.text import split_literal
from trialwise.operators.records import record_per_snapshot
from trialwise.plans.history import study_rows
from trialwise.plans.outcomes import ONGOING_STATUSES, study_ends
from trialwise.plans.registry import STOPPED_STATUSES

#: Ended studies that weigh as much as a sponsor's own in its stop rate.
PRIOR = 10.0


def _year_end(year: int) -> Column:
    return F.make_date(F.lit(year), F.lit(12), F.lit(31))


def _ongoing(records: DataFrame, outcomes: DataFrame, year: int) -> DataFrame:
    """Studies ongoing in the snapshot of ``year``, with what was known then."""
    snapshot = records.where(F.col("snapshot_year") == year)
    known = study_ends(outcomes.where(F.col("reported_on") <= _year_end(year)))
    ended = snapshot.join(known, F.col("id") == F.col("study_id"))
    stopped = F.col("outcome").isin(*STOPPED_STATUSES).cast("double")
    sponsors = ended.groupBy(F.col("sponsor").alias("s")).agg(F.count("*").alias("n"), F.sum(stopped).alias("stops"))
    overall = ended.agg(F.coalesce(F.avg(stopped), F.lit(0.1)).alias("rate")).scalar()
    rate = (F.coalesce("stops", F.lit(0.0)) + overall * PRIOR) / (F.coalesce("n", F.lit(0)) + PRIOR)
    joined = snapshot.where(F.col("status").isin(*ONGOING_STATUSES)).join(sponsors, F.col("sponsor").eqNullSafe(F.col("s")), "left")
    return joined.select(
        "id",
        F.coalesce("type", F.lit("none")).alias("type"),
        (month_ordinal("completion") - (year * 12 + 11)).alias("months_left"),
        F.log((rate + 0.01) / (1.01 - rate)).alias("sponsor_odds"),
        F.log1p(F.coalesce(F.size(split_literal("conditions", ",")), F.lit(0)).cast("double")).alias("n_conditions"),
    )


def _years_ahead(studies: DataFrame, years: int) -> DataFrame:
    """A row per study and year ahead, with the quarters left when it begins."""
    rows = studies.withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(years))))
    quarters = F.floor((F.col("months_left") - 12 * (F.col("ahead") - 1)) / 3)
    return rows.withColumn("quarters", F.coalesce(F.greatest(F.lit(-3), F.least(F.lit(8), quarters)).cast("string"), F.lit("none")))


def _stopped_between(after: Column, until: Column) -> Column:
    stopped = F.col("outcome").isin(*STOPPED_STATUSES) & (F.col("ended_on") > after) & (F.col("ended_on") <= until)
    return F.coalesce(stopped, F.lit(False)).cast("int")


def _pipeline() -> Pipeline:
    names = ["type", "quarters"]
    index = StringIndexer(inputCols=names, outputCols=[f"{c}_i" for c in names], handleInvalid="keep")
    onehot = OneHotEncoder(inputCols=[f"{c}_i" for c in names], outputCols=[f"{c}_v" for c in names])
    assemble = VectorAssembler(inputCols=["type_v", "quarters_v", "sponsor_odds", "n_conditions"], outputCol="features")
    return Pipeline(stages=[index, onehot, assemble, LogisticRegression(labelCol="label", regParam=0.002, maxIter=50)])


def stop_time(trials: DataFrame, outcomes: DataFrame, year: int = 2021, years_ahead: int = 3) -> DataFrame:
    """Chance that each study ongoing at the end of ``year`` has stopped 12, 24, ...
    months later (``p_stop``), and whether it has (``label``)."""
    records = record_per_snapshot(study_rows(trials).where(F.col("snapshot_year") <= year))
    known = study_ends(outcomes.where(F.col("reported_on") <= _year_end(year)))
    earlier = [r[0] for r in trials.where(F.col("snapshot_year") < year).select("snapshot_year").distinct().collect()]
    if not earlier:
        raise ValueError("no earlier snapshot to learn from")
    past = None
    for then in sorted(earlier)[-years_ahead:]:
        rows = _years_ahead(_ongoing(records, outcomes, then), year - then).withColumn("then", F.lit(then))
        past = rows if past is None else past.unionByName(rows)
    starts, ends = (F.make_date(F.col("then") + F.col("ahead") - k, F.lit(12), F.lit(31)) for k in (1, 0))
    past = past.join(known, F.col("id") == F.col("study_id"), "left").withColumn("label", _stopped_between(starts, ends))
    model = _pipeline().fit(past)

    forecast = model.transform(_years_ahead(_ongoing(records, outcomes, year), years_ahead))
    so_far = Window.partitionBy("id").orderBy("ahead")
    chance = F.least(F.lit(1.0), F.sum(vector_to_array("probability")[1]).over(so_far))
    rows = forecast.select("id", (F.col("ahead") * 12).alias("horizon"), chance.alias("p_stop"))
    until = F.make_date(F.lit(year) + (F.col("horizon") / 12).cast("int"), F.lit(12), F.lit(31))
    truth = rows.join(study_ends(outcomes), F.col("id") == F.col("study_id"), "left")
    return truth.select("id", "horizon", _stopped_between(_year_end(year), until).alias("label"), "p_stop")
