"""Mixing sources to target weights.

Every source gets a target number of words and gives it in blocks: groups of its
documents, drawn by a hash of their ids, that are repeated while the target
exceeds the source.  A binary tree over the output shards splits the blocks: at
each node a multivariate hypergeometric draw decides how many blocks of each
source go to the left half, as if all blocks had been shuffled and cut in two.
The leaves hold exact quotas, against which each source's permuted blocks are
dealt out; within a shard, documents lie in the order of a hash.  All of it is
DataFrame operations, and reruns give the same mix.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialwise.operators.joins import broadcast_if_small
from trialwise.session import work_dir

#: Words of one block, on average over all sources.
BLOCK_WORDS = 1 << 16
#: Blocks at most; beyond them, each holds more words.
BLOCKS = 1 << 20
#: Shards at least, and words of one at most, on average, before there are more.
SHARDS = 16
SHARD_WORDS = 1 << 24
_USES = "array<struct<copy:int,shard:bigint,taken:bigint>>"
WORDS = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), repeats: float = 3.0) -> DataFrame:
    """Add ``target`` to rows of ``source`` and ``source_size``.

    Sources in code-point order, NULL last, weigh ``weights`` in turn and share
    the sum of all sizes.  No target exceeds ``repeats`` times its source's size;
    the excess goes to the others by weight.  Sources that reach their limit are
    those with the least limit for their weight, so one ordered pass finds them.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    rows = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(in_order) - 1) % len(weights) + 1))
    rows = rows.withColumn("limit", F.col("source_size") * F.lit(float(repeats)))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    weight = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    rows = rows.withColumn("level", left / weight)
    level = F.max(F.when(F.col("limit") > F.col("level") * F.col("weight"), F.col("level"))).over(Window.partitionBy())
    target = F.least("limit", F.coalesce(level * F.col("weight"), F.col("limit")))
    return rows.select("source", "source_size", target.alias("target"))


def _log_factorial(n: Column) -> Column:
    n = n.cast("double")
    series = n * F.log(n) - n + F.log(n * 2 * math.pi) / 2 + 1 / (12 * n) - 1 / (360 * n * n * n)
    return F.when(n <= 20, F.log(F.factorial(F.least(n, F.lit(20)).cast("int")).cast("double"))).otherwise(series)


def _log_choose(n: Column, k: Column) -> Column:
    return _log_factorial(n) - _log_factorial(k) - _log_factorial(n - k)


def hypergeometric(total: Column, marked: Column, drawn: Column, u: Column) -> Column:
    """How many of ``marked`` among ``total`` are in a draw of ``drawn``, by
    inversion of the uniform number ``u``.  Outcomes beyond forty standard
    deviations have no weight in double precision and are not listed."""
    mean = drawn * marked / F.greatest(total, F.lit(1))
    reach = F.ceil(F.sqrt(mean) * 40) + 40
    low = F.greatest(F.lit(0), drawn - total + marked, F.floor(mean) - reach).cast("long")
    high = F.least(marked, drawn, F.ceil(mean) + reach).cast("long")

    def chance(k: Column) -> Column:
        return F.exp(_log_choose(marked, k) + _log_choose(total - marked, drawn - k) - _log_choose(total, drawn))

    start = F.struct(F.lit(0.0).alias("sum"), F.lit(0).cast("long").alias("below"))
    step = F.aggregate(
        F.transform(F.sequence(low, high), chance),
        start,
        lambda s, p: F.struct((s["sum"] + p).alias("sum"), (s["below"] + (s["sum"] + p < u).cast("long")).alias("below")),
    )
    return F.least(low + step["below"], high)


def _deal(level: int, seed: int):
    """Give a node's next source its share of the left half."""

    def step(s: Column, q: Column) -> Column:
        u = F.pmod(F.xxhash64(q["source"], F.col("shard"), F.lit(level), F.lit(seed)), F.lit(1 << 52)) / float(1 << 52)
        drawn = F.array(hypergeometric(s["total"], q["n"], s["drawn"], u))
        return F.transform(
            drawn, lambda n: F.struct((s["total"] - q["n"]).alias("total"), (s["drawn"] - n).alias("drawn"), F.concat(s["left"], F.array(n)).alias("left"))
        )[0]

    return step


def shard_quotas(blocks: DataFrame, shards: int = SHARDS, seed: int = 1) -> DataFrame:
    """Split the blocks of all sources among ``shards`` (a power of two) of
    equal size: rows of ``source``, ``shard`` and ``quota``.

    ``blocks`` has one row per ``source`` with its number of ``blocks``.
    """
    sources = F.array_sort(F.collect_list(F.struct(F.col("source").isNull().alias("last"), "source", F.col("blocks").alias("n"))))
    nodes = blocks.agg(sources.alias("quotas")).select(F.lit(0).cast("long").alias("shard"), "quotas")
    for level in range(shards.bit_length() - 1):
        total = F.aggregate("quotas", F.lit(0).cast("long"), lambda s, q: s + q["n"])
        empty = F.array().cast("array<bigint>")
        start = F.struct(total.alias("total"), F.floor((total + F.col("shard") % 2) / 2).cast("long").alias("drawn"), empty.alias("left"))

        left = nodes.withColumn("left", F.aggregate("quotas", start, _deal(level, seed))["left"])
        sides = F.explode(F.array(F.lit(0), F.lit(1))).alias("side")
        quota = F.zip_with("quotas", "left", lambda q, n: F.struct(q["last"].alias("last"), q["source"].alias("source"), F.when(F.col("side") == 0, n).otherwise(q["n"] - n).alias("n")))
        nodes = left.select("shard", "quotas", "left", sides).select((F.col("shard") * 2 + F.col("side")).alias("shard"), quota.alias("quotas"))
    return nodes.select("shard", F.explode("quotas").alias("q")).select("q.source", "shard", F.col("q.n").alias("quota"))


def _block_plan(sized: DataFrame, weights: tuple[int, ...], repeats: int, shards: int | None, seed: int) -> tuple[DataFrame, int]:
    """What the mix takes of every source's blocks, and the number of groups that the
    hash of a document's id tells apart.

    Blocks grow with the corpus, so that their number, and with it the work of ordering
    a source's blocks, stays bounded.
    """
    total = sized.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    groups = -(-total // max(BLOCK_WORDS, total // BLOCKS)) if total else 1
    shards = shards or max(SHARDS, 1 << (-(-total // SHARD_WORDS) - 1).bit_length() if total else 1)
    blocks = sized.groupBy("source", _block(groups, seed).alias("block")).agg(F.sum("size").alias("block_size"))
    sources = source_targets(blocks.groupBy("source").agg(F.sum("block_size").alias("source_size")), weights, repeats)

    # Each source's blocks in permuted order, once for every time they may be taken.
    permuted = Window.partitionBy("source").orderBy(F.xxhash64("block", F.lit(seed + 1)), "block")
    placed = blocks.withColumn("before", F.sum("block_size").over(permuted) - F.col("block_size"))
    known = placed.join(sources.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
    start = F.col("copy") * F.col("source_size") + F.col("before")
    taken = F.greatest(F.lit(0), F.least(F.col("block_size"), F.round("target").cast("long") - start))
    units = known.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1)))).withColumn("taken", taken)
    dealt = Window.partitionBy("source").orderBy(F.xxhash64("block", "copy", F.lit(seed + 2)), "block", "copy")
    drawn = units.where("taken > 0").withColumn("at", F.row_number().over(dealt).cast("long"))
    quotas = shard_quotas(drawn.groupBy("source").agg(F.count("*").alias("blocks")), shards, seed)
    through = F.sum("quota").over(Window.partitionBy("source").orderBy("shard"))
    seats = quotas.withColumn("end", through).where("quota > 0")
    seats = seats.select(F.col("source").alias("s"), "shard", F.explode(F.sequence(F.col("end") - F.col("quota") + 1, F.col("end"))).alias("seat"))
    seated = drawn.join(seats, F.col("source").eqNullSafe(F.col("s")) & (F.col("at") == F.col("seat")))
    uses = seated.groupBy("source", "block").agg(F.array_sort(F.collect_list(F.struct("copy", "shard", "taken"))).alias("uses"))
    plan = known.select("source", "block", "source_size", "target").alias("k").join(
        uses.alias("u"), F.col("k.source").eqNullSafe(F.col("u.source")) & (F.col("k.block") == F.col("u.block")), "left"
    )
    return plan.select(F.col("k.source").alias("s"), F.col("k.block").alias("b"), "source_size", "target", "uses"), groups


def _block(groups: int, seed: int) -> Column:
    return F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(groups))


def _planned(rows: DataFrame, docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), repeats: int = 3, shards: int | None = None, seed: int = 1) -> DataFrame:
    """Add ``source_size``, ``target`` and ``parts`` to ``rows``, which have the ids, sources
    and sizes of ``docs``, and may have more."""
    spark = docs.sparkSession
    folder = work_dir(spark, "mixing")
    docs.select("doc_id", "source", word_count(F.col("text")).alias("size")).write.parquet(f"{folder}/sizes")
    sized = spark.read.schema("doc_id long, source string, size long").parquet(f"{folder}/sizes")
    plan, groups = _block_plan(sized, weights, repeats, shards, seed)
    plan.write.parquet(f"{folder}/plan")
    plan = spark.read.schema(f"s string, b long, source_size long, target double, uses {_USES}").parquet(f"{folder}/plan")
    rows = (sized if rows is None else rows).withColumn("block", _block(groups, seed))
    within = Window.partitionBy("source", "block").orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("offset", F.sum("size").over(within) - F.col("size"))
    rows = rows.join(broadcast_if_small(plan), F.col("source").eqNullSafe(F.col("s")) & (F.col("block") == F.col("b")))
    parts = F.transform(
        F.coalesce("uses", F.array().cast(_USES)),
        lambda u: F.struct(
            u["shard"].alias("shard"),
            F.xxhash64("doc_id", u["copy"], F.lit(seed + 3)).alias("position"),
            F.greatest(F.lit(0), F.least(F.col("size"), u["taken"] - F.col("offset"))).alias("words"),
        ),
    )
    return rows.withColumn("parts", F.filter(parts, lambda p: p["words"] > 0))


def mixing_plan(docs: DataFrame, **options) -> DataFrame:
    """Decide what the mix takes of every document.

    Options are ``weights``, ``repeats``, ``shards`` and ``seed``.  Without ``shards``, their
    number (a power of two) grows with the words of all documents, so that a shard keeps a
    bounded size.

    Returns ``doc_id``, ``source``, ``size`` (words; 0 for NULL), ``source_size``,
    ``target`` and ``parts``: for each time the document is taken, the shard, the
    position in it and the number of ``words`` taken from its start.  A source's
    parts add up to its target, rounded to a word, so at most one document per
    source is cut.  Repeated rows are documents of their own; an empty table has
    an empty plan; documents without words have no parts.
    """
    return _planned(None, docs, **options).select("doc_id", "source", "size", "source_size", "target", "parts")


def mixed_sizes(docs: DataFrame, **options) -> DataFrame:
    """The plan with ``taken``, the words taken of each document in all."""
    taken = F.aggregate("parts", F.lit(0).cast("long"), lambda s, p: s + p["words"])
    return mixing_plan(docs, **options).select("doc_id", "source", "size", "source_size", "target", taken.alias("taken"), "parts")


def _head(text: Column, words: Column) -> Column:
    """The first ``words`` words, with the white space before and between them."""
    pieces = F.split(text, r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    blank = F.coalesce(text.rlike(r"^[\x20\x09-\x0D]"), F.lit(False)).cast("int")  # a piece without a word
    return F.array_join(F.slice(pieces, F.lit(1), words.cast("int") + blank), "")


def mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed documents: a row for each time one is taken, with ``shard`` and
    ``position``, in shards that are shuffled inside.

    A document that is cut keeps the white space between its words.  Every row is planned
    where it stands, so repeated rows are taken as often as the plan says.  Columns
    ``shard`` and ``position`` that the documents have already are left out.
    """
    rows = docs.select(F.struct(*docs.columns).alias("doc"), "doc_id", "source", word_count(F.col("text")).alias("size"))
    taken = _planned(rows, docs, **options).select("doc", "size", F.explode("parts").alias("part"))
    text = F.when(F.col("part.words") < F.col("size"), _head(F.col("doc.text"), F.col("part.words"))).otherwise(F.col("doc.text"))
    kept = [text.alias(c) if c == "text" else F.col(f"doc.{c}") for c in docs.columns if c not in ("shard", "position")]
    out = taken.select(*kept, "part.shard", "part.position")
    return out.repartition("shard").sortWithinPartitions("shard", "position")
