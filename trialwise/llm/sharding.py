"""Documents cut into shards of nearly equal size, equal texts staying together.

Documents lie in the order of a hash of their texts, so equal texts are neighbours.
Runs of that order (bins) are the atoms of the cut: the smallest capacity is searched
with which a greedy pass over the bins gets by with the given number of shards, and
the shards are cut there.  The bins' sizes are all that reaches the driver.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialwise.operators.joins import broadcast_if_small
from trialwise.session import work_dir

#: Bits of the text hash that tell the bins.
BIN_BITS = 18
#: Bytes that a document takes beside its text.
OVERHEAD = 16
#: Rows of one bin that are numbered in one task, on average.
NUMBERED_ROWS = 1 << 16


def _greedy(sums: np.ndarray, shards: int, capacity: int) -> list[int]:
    """Ends of shards that take what fits; the last one is short of all bins if
    ``capacity`` is too small."""
    ends, end = [], 0
    for _ in range(shards):
        end = int(np.searchsorted(sums, sums[end] + capacity, "right")) - 1
        ends.append(end)
    return ends


def contiguous_cuts(sizes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each of ``sizes`` in their order, such that the largest shard is
    as small as can be.

    Among such cuts, each shard ends as near as possible to an even share of what is
    left, so that the last ones are not left short.
    """
    sums = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    low, high = int(max(sizes.max(initial=0), -(-int(sums[-1]) // shards))), int(sums[-1])
    while low < high:
        capacity = (low + high) // 2
        if _greedy(sums, shards, capacity)[-1] == len(sizes):
            high = capacity
        else:
            low = capacity + 1
    # The earliest ends from which the shards after them can still take the rest.
    back = _greedy(sums[-1] - sums[::-1], shards, low)
    earliest = [len(sizes) - end for end in back[-2::-1]] + [len(sizes)]
    end, out = 0, np.zeros(len(sizes), np.int64)
    for shard in range(shards):
        even = sums[end] + (sums[-1] - sums[end]) / (shards - shard)
        near = int(np.searchsorted(sums, even))
        near -= near > 0 and even - sums[near - 1] < sums[min(near, len(sizes))] - even
        latest = int(np.searchsorted(sums, sums[end] + low, "right")) - 1
        begin, end = end, max(end, min(max(near, earliest[shard]), latest))
        out[begin:end] = shard
    return out


def near_equal_shards(sizes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each of ``sizes``.  What exceeds an even share of the rest can't be
    cut and gets a shard of its own; the others are cut in their order."""
    out, rest, left = np.zeros(len(sizes), np.int64), np.arange(len(sizes)), shards
    while left > 1 and len(rest):
        large = int(np.argmax(sizes[rest]))
        if sizes[rest[large]] * left <= sizes[rest].sum():
            break
        left -= 1
        out[rest[large]] = left
        rest = np.delete(rest, large)
    out[rest] = contiguous_cuts(sizes[rest], left)
    return out


def _bin(text: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.coalesce(text, F.lit(""))), 64 - BIN_BITS).cast("int")


def _size(text: Column) -> Column:
    return (F.coalesce(F.octet_length(text), F.lit(0)) + OVERHEAD).cast("long")


def shard_bins(rows: DataFrame, shards: int) -> DataFrame:
    """Cut rows of ``bin`` and ``size`` into shards: each ``bin`` with its ``shard``, its
    first ``slot`` there and the number of ``parts`` in which its rows can be numbered."""
    bins = rows.groupBy("bin").agg(F.sum("size").alias("size"), F.count("*").alias("n")).orderBy("bin").toPandas()
    bins["shard"] = near_equal_shards(bins["size"].to_numpy(), shards)
    bins["slot"] = bins.groupby("shard")["n"].cumsum() - bins["n"]
    bins["parts"] = -(-bins["n"] // NUMBERED_ROWS)
    plan = bins[["bin", "shard", "slot", "parts"]].astype({"shard": "int32"})
    schema = "bin int, shard int, slot long, parts long"
    return rows.sparkSession.createDataFrame(pd.DataFrame(plan), schema)


def document_shards(docs: DataFrame, shards: int = 40) -> DataFrame:
    """The shard of every document, and its place there.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text and a fixed overhead),
    ``text_crc32``, ``shard`` and ``slot``, which counts from 0 in each shard.  Equal
    texts share a shard, which is larger than the others if they exceed its share.

    NULL counts as empty text.  Repeated rows are documents of their own; equal ids lie
    next to each other.  With fewer texts than shards some shards stay empty; an empty
    table has none.  Other columns are not looked at.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "sharding")
    text = F.col("text")
    crc = F.crc32(F.coalesce(text, F.lit("")).cast("binary"))
    rows = docs.select("doc_id", _size(text).alias("size"), crc.alias("text_crc32"), _bin(text).alias("bin"))
    rows.write.parquet(f"{folder}/sizes")
    sized = spark.read.schema(rows.schema).parquet(f"{folder}/sizes")

    plan = F.broadcast(shard_bins(sized, shards))  # at most 2^BIN_BITS rows
    placed = sized.join(plan, "bin").withColumn("part", F.pmod(F.xxhash64("doc_id"), F.col("parts")))
    # Bins with many rows are numbered in parts, each from where the part before it ends.
    counts = placed.where("parts > 1").groupBy("bin", "part").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("bin").orderBy("part")) - F.col("n")
    starts = broadcast_if_small(counts.select("bin", "part", before.alias("before")))
    own = Window.partitionBy("bin", "part").orderBy("doc_id", "text_crc32")
    numbered = placed.withColumn("at", F.row_number().over(own) - 1).join(starts, ["bin", "part"], "left")
    slot = F.col("slot") + F.coalesce("before", F.lit(0)) + F.col("at")
    return numbered.select("doc_id", "size", "text_crc32", "shard", slot.cast("long").alias("slot"))


def write_shards(docs: DataFrame, path: str, shards: int = 40) -> None:
    """Write whole documents to ``path``, a folder ``shard=N`` for each shard, with equal
    texts next to each other.  Large shards are written as several files.  A column
    ``shard`` that the documents have already is left out."""
    sized = docs.select(_bin(F.col("text")).alias("bin"), _size(F.col("text")).alias("size"))
    plan = shard_bins(sized, shards).select(F.col("bin").alias("_bin"), F.col("shard").alias("_shard"))
    kept = [c for c in docs.columns if c.lower() != "shard"]
    rows = docs.select(F.struct(*kept).alias("doc"), _bin(F.col("text")).alias("_bin")).join(F.broadcast(plan), "_bin")
    order = ["_shard", "_bin", "doc.doc_id"]
    named = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    named.select("doc.*", F.col("_shard").alias("shard")).write.partitionBy("shard").parquet(path)
