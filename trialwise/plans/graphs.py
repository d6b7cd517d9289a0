"""Graphs of who studies what: sponsors linked through shared interventions,
and a random-walk rank over sponsors and condition items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialwise.operators.graph import bipartite_components, weighted_pagerank
from trialwise.operators.lists import distinct_items, explode_list
from trialwise.sources.tables import snapshot


def sponsor_intervention_components(trials: DataFrame, snapshot_year: int = 2021) -> DataFrame:
    """Sponsors grouped into components joined by shared intervention items;
    each component is named by its smallest sponsor."""
    rows = snapshot(trials, snapshot_year).where(F.col("sponsor").isNotNull())
    sponsors = rows.select("sponsor").distinct()
    links = explode_list(rows, "interventions", "item", keep=["sponsor"], drop_empty=True)
    labels = bipartite_components(links, "sponsor", "item")
    labelled = sponsors.join(labels, "sponsor", "left").select(
        "sponsor", F.coalesce(F.col("label"), F.col("sponsor")).alias("component")
    )
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labelled.join(sizes, "component").select("sponsor", "component", "component_size")


def sponsor_condition_rank(
    trials: DataFrame, snapshot_year: int = 2021, damping: float = 0.85, rel_tol: float = 2e-5
) -> DataFrame:
    """Random-walk rank of sponsors and condition items.

    Edge weight w(s, c) = records of sponsor s that list c (an item listed
    twice in one record counts once; repeated records count again).
    """
    rows = snapshot(trials, snapshot_year)
    items = rows.select("sponsor", F.explode(distinct_items("conditions")).alias("condition"))
    weights = items.where(F.col("sponsor").isNotNull()).groupBy("sponsor", "condition").agg(
        F.count(F.lit(1)).cast("double").alias("w")
    )
    nodes = (
        rows.where(F.col("sponsor").isNotNull())
        .select(F.lit("sponsor").alias("kind"), F.col("sponsor").alias("node"))
        .unionByName(items.select(F.lit("condition").alias("kind"), F.col("condition").alias("node")))
        .distinct()
    )
    forward = weights.select(
        F.lit("sponsor").alias("src_kind"), F.col("sponsor").alias("src_node"),
        F.lit("condition").alias("dst_kind"), F.col("condition").alias("dst_node"), "w",
    )
    backward = weights.select(
        F.lit("condition").alias("src_kind"), F.col("condition").alias("src_node"),
        F.lit("sponsor").alias("dst_kind"), F.col("sponsor").alias("dst_node"), "w",
    )
    return weighted_pagerank(nodes, forward.unionByName(backward), ["kind", "node"], damping, rel_tol)
