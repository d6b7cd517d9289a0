"""The master table of studies, which later analyses can read instead of the raw tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialwise.functions.dates import date_ordinal, month_ordinal, ordinal_date, start_month_ordinal
from trialwise.functions.text import name_key, split_literal, trim_space
from trialwise.operators.joins import broadcast_if_small, flag_membership
from trialwise.plans.history import current_study_state
from trialwise.plans.outcomes import study_ends
from trialwise.plans.registry import parent_companies
from trialwise.plans.rejoined import torn_names


def _set(items: Column) -> Column:
    """Non-empty items, each once, in code-point order; none for NULL."""
    found = F.array_sort(F.array_distinct(F.filter(items, lambda x: x != "")))
    return F.coalesce(found, F.array().cast("array<string>"))


def named_conditions(lists: DataFrame, mesh: DataFrame) -> DataFrame:
    """The condition names (``names``) in distinct comma-split lists (``conditions``), torn
    ones put together, and the hierarchy ``roots`` of the terms so named.

    To look up roots, a list is laid out by name.  Only the row of its first name carries
    all names, and of the others only those with roots are kept to gather the list again.
    """
    terms = mesh.select(name_key("term").alias("key"), F.left("tree", F.lit(3)).alias("root"))
    runs = lists.join(torn_names(lists, terms.select("key").distinct()), "conditions", "left")
    pieces = split_literal("conditions")
    whole = F.transform("runs", lambda r: F.array_join(F.slice(pieces, r["at"] + 1, r["size"]), ","))

    def in_name(at: Column) -> Column:
        return F.exists("runs", lambda r: (at >= r["at"]) & (at < r["at"] + r["size"]))

    apart = F.filter(pieces, lambda piece, at: ~in_name(at))
    names = F.when(F.col("runs").isNull(), pieces).otherwise(F.concat(whole, apart))
    named = runs.select("conditions", _set(F.transform(names, name_key)).alias("names"))
    areas = terms.where("root IS NOT NULL").groupBy("key").agg(F.collect_set("root").alias("term_roots"))
    laid_out = named.select("conditions", "names", F.posexplode_outer("names").alias("at", "key"))
    carried = laid_out.select("conditions", F.when(F.coalesce("at", F.lit(0)) == 0, F.col("names")).alias("names"), "key")
    found = carried.join(broadcast_if_small(areas), "key", "left").where("names IS NOT NULL OR term_roots IS NOT NULL")
    return found.groupBy("conditions").agg(
        F.first("names", ignorenulls=True).alias("names"), _set(F.flatten(F.collect_list("term_roots"))).alias("roots")
    )


def study_master(trials: DataFrame, outcomes: DataFrame, revisions: DataFrame, mesh: DataFrame, pharma: DataFrame) -> DataFrame:
    """Every study once: its newest record with its reported end, the conditions it filed
    last, their hierarchy roots, and whether a drug company sponsors it.

    Condition lists are taken apart once per distinct text, not once per study.
    """
    newest = F.max_by(F.struct("conditions"), F.struct("revised_on", "revision_id"))
    filed = revisions.groupBy(F.col("study_id").alias("filed_by")).agg(newest.alias("filed"))
    studies = (
        current_study_state(trials)
        .join(study_ends(outcomes), F.col("id") == F.col("study_id"), "left")
        .join(filed, F.col("id") == F.col("filed_by"), "left")
    )
    ended = F.col("study_id").isNotNull()
    studies = studies.select(
        "id",
        "sponsor",
        "type",
        F.when(ended, F.col("outcome")).otherwise(F.col("status")).alias("status"),
        ordinal_date(start_month_ordinal("start_date")).alias("start_month"),
        ordinal_date(F.when(ended, date_ordinal("ended_on")).otherwise(month_ordinal("completion"))).alias("end_month"),
        ended.alias("end_reported"),
        F.when(F.col("filed").isNotNull(), F.col("filed.conditions")).otherwise(F.col("conditions")).alias("listed"),
        _set(F.transform(split_literal("interventions"), trim_space)).alias("interventions"),
    )
    lists = studies.select(F.col("listed").alias("conditions")).where("conditions IS NOT NULL").distinct()
    known = studies.join(named_conditions(lists, mesh), F.col("listed") == F.col("conditions"), "left")
    flagged = flag_membership(known, "sponsor", broadcast_if_small(parent_companies(pharma)), "parent_company", "is_pharma")
    return flagged.select(
        "id", "sponsor", "type", "status", "start_month", "end_month", "end_reported",
        _set(F.col("names")).alias("conditions"), _set(F.col("roots")).alias("roots"), "interventions", "is_pharma",
    )
