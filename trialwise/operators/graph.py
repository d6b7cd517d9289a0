"""Iterative graph computations expressed as DataFrame joins and aggregations.

Each iteration is a join of the edge table with the current node values and
a grouped aggregation.  Node values are checkpointed to the session's
checkpoint folder between rounds, so lineage (and recovery after a lost
executor) stays short; edge tables are written once and reused.  Neither
iteration returns a result before it has converged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialwise.session import checkpoint_dir, work_dir


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` as written to the session's checkpoint folder."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _bucketed(df: DataFrame, keys: list[str], buckets: int) -> tuple[DataFrame, str]:
    """Write ``df`` once as a table bucketed by ``keys`` in a new folder under
    the checkpoint folder and read it back.  Joins on ``keys`` then reuse the
    bucketing in every iteration instead of shuffling this side again.
    Returns the table and its catalog name."""
    spark = df.sparkSession
    path = work_dir(spark, "graph-edges")
    name = "trialwise_edges_" + path.rsplit("-", 1)[1]
    df.write.bucketBy(buckets, *keys).option("path", path).format("parquet").saveAsTable(name)
    return spark.table(name), name


def bipartite_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Component label of every left node of a bipartite graph: the smallest
    left node reachable through shared right nodes.

    Min-label propagation alternates left->right and right->left minima,
    then jumps each label to its own label's label (pointer jumping), which
    shortens long chains to a logarithmic number of rounds.  Stops when no
    label changes.  Returns (left, label) for left nodes that have edges.
    """
    e = cut_lineage(edges.select(left, right).where(F.col(left).isNotNull() & F.col(right).isNotNull()).distinct())
    labels = cut_lineage(e.select(left).distinct().withColumn("label", F.col(left)))
    while True:
        via_right = e.join(labels, left).groupBy(right).agg(F.min("label").alias("rlabel"))
        reached = e.join(via_right, right).groupBy(left).agg(F.min("rlabel").alias("reached"))
        step = labels.join(reached, left, "left").select(
            left, F.least(F.col("label"), F.coalesce(F.col("reached"), F.col("label"))).alias("label")
        )
        hops = step.select(F.col(left).alias("label"), F.col("label").alias("label_of_label"))
        jumped = step.join(hops, "label", "left").select(
            left, F.least(F.col("label"), F.coalesce(F.col("label_of_label"), F.col("label"))).alias("label")
        )
        jumped = cut_lineage(jumped)
        changed = jumped.join(labels.withColumnRenamed("label", "old"), left).where(F.col("label") != F.col("old"))
        labels = jumped
        if changed.isEmpty():
            return labels


#: The virtual node through which walkers teleport; others count from 0.
_TELEPORT = -1


def weighted_pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    key: list[str],
    damping: float = 0.85,
    rel_tol: float = 2e-5,
    max_iter: int = 400,
    steps_per_round: int = 10,
    edges_per_part: int = 1 << 16,
) -> DataFrame:
    """Stationary rank of a random walk with uniform teleport.

    ``nodes`` holds the key columns; ``edges`` holds ``src_<k>`` / ``dst_<k>``
    for each key column and a positive ``w``, listing each direction of an
    undirected edge.  Walkers follow an edge with probability proportional
    to ``w`` and teleport uniformly with probability ``1 - damping``; nodes
    without edges always teleport.  Returns the key columns and ``rank``
    (summing to 1).

    Steps know nodes by numbers; keys come back with the result.  The transition
    table is written once, bucketed by (source, part).  Nearly all nodes have one
    part; only one with more than ``edges_per_part`` edges has several, so that they
    spread over tasks.  A step shuffles the rank vector, a row per node and part,
    and what flows to each destination.  The rank of nodes without
    edges reaches everyone through a virtual teleport node (edges from every
    such node to it and from it to every node), so a step is a plain join
    and aggregation; ``steps_per_round`` steps are chained lazily between
    checkpoints.  Rounds stop once no node's rank changed by more than
    ``rel_tol`` (relative) over a round; the remaining error shrinks by
    ``damping ** steps_per_round`` per round, so it is a fraction of that.  The start vector is proportional to weighted degree, the
    stationary vector of the walk without teleport.
    """
    src = [f"src_{k}" for k in key]
    dst = [f"dst_{k}" for k in key]
    spark = edges.sparkSession
    out = edges.groupBy(*[F.col(s).alias(k) for s, k in zip(src, key)]).agg(F.sum("w").alias("w_out"), F.count("*").alias("n_out"))
    real = nodes.select(*key).distinct()
    parts_of = (F.coalesce("n_out", F.lit(1)) / edges_per_part).cast("int") + 1
    weighted = real.join(out, key, "left").select(*key, "w_out", parts_of.alias("parts"), F.monotonically_increasing_id().alias("id"))
    weighted = cut_lineage(weighted)
    n = weighted.count()
    if n == 0:
        return real.select(*key, F.lit(0.0).alias("rank"))
    total_w = weighted.agg(F.coalesce(F.sum("w_out"), F.lit(0.0))).first()[0] or 1.0
    teleport, teleport_parts = F.lit(_TELEPORT).cast("long"), F.lit(n // edges_per_part + 1)

    sources = weighted.select(*[F.col(k).alias(s) for k, s in zip(key, src)], F.col("id").alias("src"), F.col("parts").alias("src_parts"), "w_out")
    targets = weighted.select(*[F.col(k).alias(d) for k, d in zip(key, dst)], F.col("id").alias("dst"), F.col("parts").alias("dst_parts"))
    columns = ["src", "src_parts", "dst", "dst_parts", "p"]
    follow = edges.join(sources, src).join(targets, dst).withColumn("p", F.col("w") / F.col("w_out")).select(*columns)
    to_teleport = weighted.where(F.col("w_out").isNull()).select("id", "parts", teleport, teleport_parts, F.lit(1.0))
    from_teleport = weighted.select(teleport, teleport_parts, "id", "parts", F.lit(1.0 / n))
    one_row = spark.range(1)
    keep_teleport = one_row.select(teleport, teleport_parts, teleport, teleport_parts, F.lit(0.0))
    every = follow.union(to_teleport).union(from_teleport).union(keep_teleport)
    part = F.pmod(F.xxhash64("dst"), F.col("src_parts")).cast("int")
    trans, trans_table = _bucketed(
        every.select("src", part.alias("part"), "dst", F.col("dst_parts").cast("int").alias("parts"), "p"),
        ["src", "part"],
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )

    base = (1.0 - damping) / n
    is_teleport = F.col("id") == _TELEPORT
    start = F.lit(base) + damping * F.coalesce(F.col("w_out"), F.lit(0.0)) / total_w
    ranks = weighted.select("id", "parts", start.alias("rank"))
    ranks = ranks.select("id", "parts", (F.col("rank") / ranks.agg(F.sum("rank")).first()[0]).alias("rank"))
    ranks = cut_lineage(ranks.union(one_row.select(teleport, teleport_parts.cast("int"), F.lit(0.0))).repartition("id"))

    def step(r: DataFrame) -> DataFrame:
        # The rank vector is the hash-join build side; the transition table
        # is already partitioned by source, so it is neither shuffled nor
        # sorted in any step.
        incoming = r.select(
            F.col("id").alias("src"), "rank", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
        ).hint("shuffle_hash")
        flow = (
            trans.join(incoming, ["src", "part"])
            .groupBy(F.col("dst").alias("id"), "parts")
            .agg(F.sum(F.col("rank") * F.col("p")).alias("inflow"))
        )
        rank = F.when(is_teleport, F.col("inflow")).otherwise(F.lit(base) + damping * F.col("inflow"))
        return flow.select("id", "parts", rank.alias("rank"))

    done = 0
    while done < max_iter:
        current = ranks
        for _ in range(steps_per_round):
            current = step(current)
        current = cut_lineage(current)
        done += steps_per_round
        delta = (
            current.join(ranks.select("id", F.col("rank").alias("old")), "id")
            .where(~is_teleport)
            .agg(F.max(F.abs(F.col("rank") - F.col("old")) / F.col("rank")))
            .first()[0]
        )
        ranks = current
        if delta is not None and delta < rel_tol:
            break
    else:
        raise RuntimeError(f"rank did not converge in {max_iter} steps")
    # The final ranks are checkpointed, so the edge table's catalog entry can
    # go (an external table: its files stay in the run's folder).
    spark.sql(f"DROP TABLE IF EXISTS {trans_table}")
    return weighted.join(ranks, "id").select(*key, "rank")
