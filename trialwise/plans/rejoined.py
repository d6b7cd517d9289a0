"""Condition names put together again after a comma split tore them apart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialwise.functions.text import name_key, split_literal
from trialwise.operators.joins import broadcast_if_small
from trialwise.sources.tables import snapshot

_LEADING_SPACE = r"(?U)^\s+"


def _runs_in_order(found: F.Column) -> F.Column:
    """Of ``found`` runs (at, size), sorted by place and the longest of each, those
    that don't begin inside an earlier one."""
    start = F.struct(F.lit(0).alias("free"), F.slice(found, 1, 0).alias("taken"))

    def step(s, run):
        taken = F.struct((run["at"] + run["size"]).alias("free"), F.concat(s["taken"], F.array(run)).alias("taken"))
        return F.when(run["at"] >= s["free"], taken).otherwise(s)

    return F.aggregate(found, start, step, lambda s: s["taken"])


def torn_names(lists: DataFrame, terms: DataFrame) -> DataFrame:
    """Where comma-split lists hold names of several pieces: the lists concerned
    with ``runs``, an array of (at, size), from left to right, longest first.

    ``terms`` has one row per ``key``.  Pieces are matched by the first piece of a
    name, so only few candidates are compared in full, and only lists with a match
    are gathered.
    """
    names = terms.where(F.contains("key", F.lit(","))).select(
        "key", F.split_part("key", F.lit(","), F.lit(1)).alias("head"), F.size(split_literal("key")).alias("size")
    )
    longest = names.agg(F.coalesce(F.max("size"), F.lit(0))).first()[0]
    ahead = F.transform(
        "pieces",
        lambda piece, at: F.struct(
            F.lower(F.regexp_replace(piece, _LEADING_SPACE, "")).alias("head"),
            F.slice("pieces", at + 1, F.lit(max(longest, 1))).alias("ahead"),
        ),
    )
    places = lists.select("conditions", split_literal("conditions").alias("pieces")).select(
        "conditions", F.posexplode(ahead).alias("at", "piece")
    )
    close = places.select("conditions", "at", "piece.*").join(broadcast_if_small(names), "head")
    run = F.array_join(F.slice("ahead", F.lit(1), F.col("size")), ",")
    best = close.where(name_key(run) == F.col("key")).groupBy("conditions", "at").agg(F.max("size").alias("size"))
    runs = best.groupBy("conditions").agg(F.array_sort(F.collect_list(F.struct("at", "size"))).alias("found"))
    return runs.select("conditions", _runs_in_order(F.col("found")).alias("runs"))


def conditions_rejoined(trials: DataFrame, mesh: DataFrame, snapshot_year: int = 2021) -> DataFrame:
    """Mentions of each condition, with torn names put together again where they
    match a hierarchy term whatever its letter case.

    Every piece counts as a mention first; for each name put together, its pieces
    are taken off again and the name is added.
    """
    terms = mesh.select(name_key("term").alias("key")).distinct()
    records = snapshot(trials, snapshot_year).where("conditions IS NOT NULL")
    lists = records.groupBy("conditions").agg(F.count("*").alias("n"))
    none = F.lit(0).cast("long")
    single = lists.select(F.explode(split_literal("conditions")).alias("name"), "n", none.alias("n_rejoined"))

    torn = lists.join(torn_names(lists, terms), "conditions").select("conditions", "n", F.explode("runs").alias("run"))
    pieces = F.slice(split_literal("conditions"), F.col("run.at") + 1, F.col("run.size"))
    whole = F.array(F.struct(F.array_join(pieces, ",").alias("name"), F.col("n"), F.col("n").alias("n_rejoined")))
    apart = F.transform(pieces, lambda p: F.struct(p.alias("name"), (-F.col("n")).alias("n"), none.alias("n_rejoined")))
    rejoined = torn.select(F.inline(F.concat(whole, apart)))

    counts = single.unionByName(rejoined).groupBy(name_key("name").alias("condition")).agg(
        F.sum("n").alias("n"), F.sum("n_rejoined").alias("n_rejoined")
    )
    known = broadcast_if_small(terms.withColumn("in_mesh", F.lit(True)))
    out = counts.where("n > 0 AND condition <> ''").join(known, F.col("condition") == F.col("key"), "left")
    return out.select("condition", F.coalesce("in_mesh", F.lit(False)).alias("in_mesh"), "n", "n_rejoined")
