"""Approximate nearest neighbours through pruned proximity graphs.

Vectors are dealt into shards, and each shard gets a directed graph: a greedy
search for a vector proposes its neighbours, and a relaxed pruning rule keeps
those that no kept one already stands for, so that edges lead in all directions.
A query walks every shard's graph with a beam of the best vectors found so far.
Nearness is the inner product; an extra coordinate, which levels the vectors'
lengths, turns it into plain distance for the graphs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialwise.session import work_dir

SHARD = 12_000
QUERIES = 1_000
MOST_TASKS = 1 << 14
DEGREE = 32
BEAM = 64
RELAX = 1.2


def usable(vector: Column) -> Column:
    """Neither NULL nor zero, and without NULL or non-finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _distance(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    gap = others - points[:, None]
    return np.einsum("ijk,ijk->ij", gap, gap)


def beam_search(vectors: np.ndarray, edges: np.ndarray, entries: np.ndarray, queries: np.ndarray, width: int, steps: int = 4) -> np.ndarray:
    """The ``width`` nearest vectors found for each query, nearest first, -1
    where there are fewer.  Several of the best open ones are followed at once."""
    n = len(queries)
    ids = np.tile(entries, (n, 1))
    distance = _distance(queries, vectors[ids])
    followed = np.zeros(ids.shape, bool)
    while True:
        order = np.argsort(np.where(followed, np.inf, distance), axis=1, kind="stable")[:, :steps]
        chosen = np.take_along_axis(ids, order, 1)
        fresh = ~np.take_along_axis(followed, order, 1) & (chosen >= 0) & np.isfinite(np.take_along_axis(distance, order, 1))
        active = np.flatnonzero(fresh.any(1))
        if not len(active):
            return np.where(np.isfinite(distance), ids, -1)
        np.put_along_axis(followed, order, True, 1)
        more = np.where(fresh[active, :, None], edges[chosen[active]], -1).reshape(len(active), -1)
        reach = np.where(more >= 0, _distance(queries[active], vectors[more]), np.inf).astype(np.float32)
        every = np.concatenate([ids[active], more], 1)
        far = np.concatenate([distance[active], reach], 1)
        seen = np.concatenate([followed[active], np.zeros(more.shape, bool)], 1)
        by_id = np.argsort(every * 2 + ~seen, axis=1, kind="stable")
        every, far, seen = (np.take_along_axis(x, by_id, 1) for x in (every, far, seen))
        far[:, 1:][every[:, 1:] == every[:, :-1]] = np.inf
        best = np.argsort(far, axis=1, kind="stable")[:, :width]
        if ids.shape[1] < best.shape[1]:
            pad = best.shape[1] - ids.shape[1]
            ids = np.pad(ids, ((0, 0), (0, pad)), constant_values=-1)
            distance = np.pad(distance, ((0, 0), (0, pad)), constant_values=np.inf)
            followed = np.pad(followed, ((0, 0), (0, pad)), constant_values=True)
        ids[active, : best.shape[1]] = np.take_along_axis(every, best, 1)
        distance[active, : best.shape[1]] = np.take_along_axis(far, best, 1)
        followed[active, : best.shape[1]] = np.take_along_axis(seen, best, 1)


def prune(vectors: np.ndarray, of: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Up to :data:`DEGREE` neighbours of each vector: the nearest candidate
    that is left, again and again, each ruling out those much nearer to it."""
    candidates = np.sort(candidates, axis=1)
    bad = (candidates < 0) | (candidates == of[:, None])
    bad[:, 1:] |= candidates[:, 1:] == candidates[:, :-1]
    points = vectors[candidates]
    left = np.where(bad, np.inf, _distance(vectors[of], points))
    length = np.einsum("ijk,ijk->ij", points, points)
    between = length[:, :, None] + length[:, None] - 2 * points @ points.transpose(0, 2, 1)
    first, rows, out = left.copy(), np.arange(len(of)), np.full((len(of), DEGREE), -1)
    for k in range(DEGREE):
        at = left.argmin(1)
        some = np.isfinite(left[rows, at])
        if not some.any():
            break
        out[some, k] = candidates[rows, at][some]
        left[some[:, None] & (RELAX**2 * between[rows, at] <= first)] = np.inf
        left[rows, at] = np.inf
    return out


def link_back(vectors: np.ndarray, edges: np.ndarray, now: np.ndarray) -> None:
    """Offer every vector the links back to those of ``now`` that link to it."""
    back = np.stack([edges[now].ravel(), np.repeat(now, edges.shape[1])])[:, edges[now].ravel() >= 0]
    back = back[:, np.argsort(back[0], kind="stable")]
    to, first, count = np.unique(back[0], return_index=True, return_counts=True)
    for some in (count <= DEGREE, count > DEGREE):  # the few with many links need wider rows
        if some.any():
            n = count[some]
            incoming = np.full((len(n), n.max()), -1)
            place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            incoming[np.repeat(np.arange(len(n)), n), place] = back[1][np.repeat(first[some], n) + place]
            edges[to[some]] = prune(vectors, to[some], np.concatenate([edges[to[some]], incoming], 1))


def build_graph(vectors: np.ndarray, seed: int = 1, batch: int = 256) -> tuple[np.ndarray, np.ndarray]:
    """Edges of every vector, and the entries from which searches start."""
    rng = np.random.default_rng(seed)
    n = len(vectors)
    edges = rng.integers(0, n, (n, DEGREE))
    middle = int(((vectors - vectors.mean(0)) ** 2).sum(1).argmin())
    entries = np.unique(np.append(rng.integers(0, n, 7), middle))
    order = rng.permutation(n)
    for lo in range(0, n, batch):
        now = order[lo : lo + batch]
        found = beam_search(vectors, edges, entries, vectors[now], BEAM)
        edges[now] = prune(vectors, now, np.concatenate([found, edges[now]], 1))
        link_back(vectors, edges, now)
    return edges, entries


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float32)


def _graph(shard: pa.Table) -> pa.Table:
    vectors = _matrix(shard["vector"])
    norm = (vectors.astype(float) ** 2).sum(1)
    level = np.concatenate([vectors, np.sqrt(norm.max() - norm)[:, None]], 1).astype(np.float32)
    edges, entries = build_graph(level)
    parts = {"vectors": level, "edges": edges.astype(np.int32), "entries": entries.astype(np.int32)}
    packed = {k: pa.array([v.tobytes()], pa.binary()) for k, v in parts.items()}
    ids = pa.array([shard["ids"].to_pylist()], pa.list_(pa.list_(pa.int64())))
    return pa.table({"size": shard["size"][:1], "shard": shard["shard"][:1], **packed, "ids": ids})


def _search(k: int):
    def run(cell: pa.Table) -> pa.Table:
        row = cell.to_pylist()[0]
        vectors = np.frombuffer(row["vectors"], np.float32).reshape(-1, row["size"] + 1)
        edges = np.frombuffer(row["edges"], np.int32).reshape(len(vectors), -1).astype(np.int64)
        queries = np.array([q["vector"] for q in row["queries"]], np.float32)
        level = np.concatenate([queries, np.zeros((len(queries), 1), np.float32)], 1)
        found = beam_search(vectors, edges, np.frombuffer(row["entries"], np.int32).astype(np.int64), level, max(96, 4 * k))
        scores = np.einsum("ijk,ik->ij", vectors[found][:, :, :-1].astype(float), queries.astype(float))
        out = []
        for q, near, score in zip(row["queries"], found, scores):
            own = [(-s, i) for n, s in zip(near, score) if n >= 0 for i in row["ids"][n] if i != q["vec_id"]]
            out += [(q["vec_id"], i, -s) for s, i in sorted(own)[:k]]
        return pa.table({name: pa.array([r[c] for r in out], kind) for c, (name, kind) in enumerate([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])})

    return run


def spread(rows: DataFrame, cells: int, *keys: str) -> DataFrame:
    """Deal ``cells`` groups of rows over as many tasks, however few bytes they have:
    the work in them is what counts.  Spare tasks make it rare that two groups share one."""
    return rows.repartition(min(4 * cells, MOST_TASKS), *keys)


def search_cells(graphs: DataFrame, asked: DataFrame, shards: int, blocks: int) -> DataFrame:
    """Every block of queries beside every graph of vectors of its length.

    Each block gets a row per shard, so that blocks and graphs meet on the shard, and the
    pairs are dealt over all tasks.
    """
    everywhere = asked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)).cast("array<long>")))
    return spread(graphs.join(everywhere, ["size", "shard"]), shards * blocks, "size", "shard", "block")


def nearest_vectors(embeddings: DataFrame, queries: Column, k: int = 20) -> DataFrame:
    """For each row for which ``queries``, a condition on ``vec_id``, is true, the
    ``k`` other rows found with the largest inner product.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the
    smaller id.  Rows whose vector is not :func:`usable` take no part, and vectors
    are compared with those of their own length.  Equal vectors are one node of
    a graph with the ``k + 1`` smallest of their ids, which is all that a result
    can hold of them.
    """
    spark = embeddings.sparkSession
    folder = work_dir(spark, "vector-search")
    rows = embeddings.select("vec_id", F.col("embedding").cast("array<float>").alias("vector")).where(usable(F.col("vector")) & F.col("vec_id").isNotNull())
    rows = rows.withColumn("key", F.xxhash64("vector"))
    equal = Window.partitionBy("key", "vector").orderBy("vec_id")
    nodes = rows.withColumn("at", F.row_number().over(equal)).where(F.col("at") <= k + 1)
    nodes = nodes.groupBy("key", "vector").agg(F.array_sort(F.collect_set("vec_id")).alias("ids"))
    shards = -(-rows.count() // SHARD) or 1
    placed = nodes.select(F.size("vector").alias("size"), F.pmod("key", F.lit(shards)).alias("shard"), "vector", "ids")
    schema = "size int, shard long, vectors binary, edges binary, entries binary, ids array<array<long>>"
    spread(placed, shards, "size", "shard").groupBy("size", "shard").applyInArrow(_graph, schema).write.parquet(f"{folder}/graphs")
    graphs = spark.read.schema(schema).parquet(f"{folder}/graphs")
    asked = rows.where(queries).select("vec_id", "vector", F.size("vector").alias("size")).dropDuplicates(["vec_id"])
    blocks = -(-asked.count() // QUERIES) or 1
    asked = asked.groupBy("size", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block")).agg(F.collect_list(F.struct("vec_id", "vector")).alias("queries"))
    found = search_cells(graphs, asked, shards, blocks).groupBy("size", "shard", "block").applyInArrow(_search(k), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
