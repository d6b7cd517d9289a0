"""How the word use of every source differs from the others of its language.

Two passes over the documents.  The first counts, exactly, in how many documents of
a language each term occurs, and keeps the frequent ones.  These are numbered by
minimal perfect hashes, in shards of bounded size that are sent to all tasks; the
second pass counts every group's terms in dense arrays by those numbers.  If the
shards outgrow what may be sent at once, the second pass runs for some at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialwise.llm.perfect_hash import PerfectHash
from trialwise.llm.terms import LETTERS, counted, string_hashes, terms
from trialwise.llm.words import mix, plain, slices
from trialwise.operators.joins import broadcast_if_small
from trialwise.session import work_dir

#: Counts of one shard (terms times sources) at most, on average.
SHARD_CELLS = 1 << 20
#: Bytes of shards sent to every task at once.
SENT_BYTES = 1 << 27
#: Counts a task holds before it passes them on.
HELD_CELLS = 1 << 23
#: Shares are told in billionths.
UNIT_STEPS = 3


def _term_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of each language with each term, run by run."""
    for batch in slices(batches, "text"):
        found = terms(batch.column("text"), LETTERS)
        lang = batch.column("lang").dictionary_encode()
        width = max(len(found.values), 1)
        pairs = pa.array(found.document() * width + found.code).unique().to_numpy()
        keys, n = counted(lang.indices.to_numpy()[pairs // width] * width + pairs % width)
        values = [lang.dictionary.take(pa.array(keys // width)), found.values.take(pa.array(keys % width)).cast(pa.string()), pa.array(n)]
        yield pa.RecordBatch.from_arrays(values, ["lang", "term", "n"])


def _shard(hashes: np.ndarray, shards: int) -> np.ndarray:
    return (mix(hashes) % np.uint64(shards)).astype(np.int64)


def _to_shards(shards: dict[str, int]):
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = string_hashes(plain(batch.column("term")))
            of = np.array([shards[x] for x in batch.column("lang").to_pylist()], np.uint64)
            yield batch.append_column("shard", pa.array((mix(hashes) % np.maximum(of, np.uint64(1))).astype(np.int32)))

    return place


def _build(table: pa.Table) -> pa.Table:
    """The perfect hash of one shard as a row of buffers."""
    made = PerfectHash.build(plain(table.column("term").combine_chunks()))
    keys = made.keys.cast(pa.string())
    row = {
        "lang": table.column("lang").slice(0, 1),
        "shard": table.column("shard").slice(0, 1),
        "size": pa.array([len(keys)], pa.int64()),
        "levels": pa.array([made.levels.tolist()], pa.list_(pa.int64())),
        "bits": [made.bits.tobytes()],
        "keys": pa.array([keys.to_pylist()], pa.list_(pa.string())),
    }
    return pa.table(row)


def _load(row: dict) -> PerfectHash:
    return PerfectHash(row["levels"].values.to_numpy(), np.frombuffer(row["bits"].as_py(), np.uint64), plain(row["keys"].values))


class _Numbering:
    """Numbers for the terms of some shards, dense within each language."""

    def __init__(self, table: pa.Table, shards: dict[str, int]):
        self.table, self.shards = table, shards

    def open(self) -> _Numbering:
        self.hashes, self.begin, self.size = {}, {}, {}
        for row in self.table.to_batches():
            for i in range(len(row)):
                one = {name: row.column(name)[i] for name in row.schema.names}
                lang, shard = one["lang"].as_py(), one["shard"].as_py()
                at = self.size.get(lang, 0)
                self.hashes.setdefault(lang, []).append((shard, at, _load(one)))
                self.begin.setdefault(lang, []).append((at, shard))
                self.size[lang] = at + one["size"].as_py()
        return self

    def numbers(self, lang: str, values: pa.Array, hashes: np.ndarray) -> np.ndarray:
        number = np.full(len(values), -1, np.int64)
        shard = _shard(hashes, max(self.shards.get(lang, 1), 1))
        for own, at, known in self.hashes.get(lang, []):
            mine = np.flatnonzero(shard == own)
            slot = known.slots(values.take(pa.array(mine)), hashes[mine])
            number[mine] = np.where(slot < 0, -1, at + slot)
        return number

    def places(self, lang: str, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Shard and slot of each number."""
        at, shard = (np.array(x) for x in zip(*self.begin[lang]))
        own = np.searchsorted(at, numbers, "right") - 1
        return shard[own], numbers - at[own]


def _recount(numbering, groups: list[tuple[str, str]]):
    """Count the numbered terms of every group (an index into ``groups``)."""

    def drain(held: dict[int, np.ndarray], known: _Numbering) -> Iterator[pa.RecordBatch]:
        for group, counts in held.items():
            number = np.flatnonzero(counts)
            shard, slot = known.places(groups[group][0], number)
            columns = [np.full(len(number), group, np.int32), shard.astype(np.int32), slot.astype(np.int32), counts[number]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["group", "shard", "slot", "n"])
        held.clear()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, held, cells = numbering.value.open(), {}, 0
        for batch in slices(batches, "text"):
            found = terms(batch.column("text"), LETTERS)
            width = max(len(found.values), 1)
            group = batch.column("group").to_numpy()
            keys, n = counted(group[found.document()].astype(np.int64) * width + found.code)
            of, code = keys // width, keys % width
            hashes, numbers = string_hashes(found.values), {}
            order = np.argsort(of, kind="stable")
            for mine in np.split(order, np.flatnonzero(np.diff(of[order])) + 1) if len(order) else []:
                own = int(of[mine[0]])
                lang = groups[own][0]
                if lang not in known.size:
                    continue
                if lang not in numbers:
                    numbers[lang] = known.numbers(lang, found.values, hashes)
                if own not in held:
                    if cells + known.size[lang] > HELD_CELLS:
                        yield from drain(held, known)
                        cells = 0
                    held[own] = np.zeros(known.size[lang], np.int64)
                    cells += known.size[lang]
                number = numbers[lang][code[mine]]
                held[own][number[number >= 0]] += n[mine][number >= 0]
        yield from drain(held, known)

    return count


def share(count: np.ndarray, total: np.ndarray | int) -> np.ndarray:
    """1 + floor(10^9 * count / total) for counts up to the total, by long division,
    so that nothing overflows."""
    digits, rest = np.zeros_like(count), count
    for _ in range(UNIT_STEPS):
        digits, rest = digits * 1000 + rest * 1000 // total, rest * 1000 % total
    return digits + 1


def _compare(groups: list[tuple[str, str]], totals: dict[int, int], vocabulary: dict[str, int], ranks: int):
    """Compare the groups of a language over the terms of one shard."""
    members: dict[str, list[int]] = {}
    for number, (lang, _) in enumerate(groups):
        members.setdefault(lang, []).append(number)

    def compare(shard: pa.Table, counts: pa.Table) -> pa.Table:
        out = {name: [] for name in ("lang", "source", "part", "item", "value")}

        def add(group: int, part: str, items: list[str], values: np.ndarray) -> None:
            for name, value in zip(out, (*groups[group], part)):
                out[name] += [value] * len(items)
            out["item"] += items
            out["value"] += values.tolist()

        lang = shard.column("lang")[0].as_py()
        own, size = members[lang], shard.column("size")[0].as_py()
        keys = shard.column("keys").combine_chunks().values
        table = np.zeros((len(own), size), np.int64)
        row = np.searchsorted(own, counts.column("group").to_numpy())
        table[row, counts.column("slot").to_numpy()] = counts.column("n").to_numpy()
        distinct = vocabulary[lang]
        p = share(table + 1, np.array([[totals.get(g, 0) + distinct] for g in own]))
        q = share(table.sum(0) + 1, sum(totals.get(g, 0) for g in own) + distinct)
        by_name = np.empty(size, np.int64)
        by_name[pc.sort_indices(keys).to_numpy()] = np.arange(size)
        for i, group in enumerate(own):
            others = [j for j in range(len(own)) if j != i]
            add(group, "pair", [groups[own[j]][1] for j in others], np.array([((p[i] - p[j]) ** 2 // p[j]).sum() for j in others], np.int64))
            more = np.flatnonzero((table[i] > 0) & (p[i] > q))
            value = (p[i][more] - q[more]) ** 2 // q[more]
            best = np.lexsort((by_name[more], -value))[:ranks]
            add(group, "term", keys.take(pa.array(more[best])).to_pylist(), value[best])
        types = [pa.string()] * 4 + [pa.int64()]
        return pa.table({name: pa.array(values, kind) for (name, values), kind in zip(out.items(), types)})

    return compare


def _plain_text(name: str) -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)


def source_divergence(docs: DataFrame, least_documents: int = 3, ranks: int = 200) -> DataFrame:
    """Compare every (lang, source) group of ``docs`` with the other sources of its
    language, and find the terms it uses more than the language does.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.  In part
    ``pair`` the item is another source and the value a chi-square distance of both
    term distributions, in billionths; in part ``term`` the item is one of the group's
    ``ranks`` most telling terms.  Terms are runs of letters, A-Z taken as a-z, that
    occur in at least ``least_documents`` documents of the language.

    NULL in a column counts as empty text, which is a language or source like any
    other; groups without terms are compared all the same; repeated rows count again;
    equal values rank by item; an empty table gives no rows.  Other columns are
    not looked at.  Texts are read whole.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "source-divergence")
    rows = docs.select(_plain_text("lang"), _plain_text("source"), _plain_text("text"))
    # One row per source: what the result lists for each of them, too.
    found = sorted((r.lang, r.source) for r in rows.select("lang", "source").distinct().collect())

    frequent = rows.select("lang", "text").mapInArrow(_term_documents, "lang string, term string, n long")
    frequent = frequent.groupBy("lang", "term").agg(F.sum("n").alias("n")).where(F.col("n") >= least_documents)
    frequent.select("lang", "term").write.parquet(f"{folder}/terms")
    kept = spark.read.schema("lang string, term string").parquet(f"{folder}/terms")
    vocabulary = {lang: 0 for lang, _ in found} | {r.lang: r["count"] for r in kept.groupBy("lang").count().collect()}
    sources = {lang: sum(x == lang for x, _ in found) for lang in vocabulary}
    shards = {lang: -(-n * sources[lang] // SHARD_CELLS) for lang, n in vocabulary.items()}

    placed = kept.mapInArrow(_to_shards(shards), "lang string, term string, shard int").groupBy("lang", "shard")
    hashed = "lang string, shard int, size long, levels array<long>, bits binary, keys array<string>"
    placed.applyInArrow(_build, hashed).write.parquet(f"{folder}/hashes")
    hashes = spark.read.schema(hashed).parquet(f"{folder}/hashes")
    weight = F.octet_length("bits") + F.aggregate("keys", F.lit(0).cast("long"), lambda s, k: s + F.octet_length(k) + 8)
    passes, filled = [[]], 0
    for r in hashes.select("lang", "shard", weight.alias("bytes")).orderBy("lang", "shard").collect():
        if filled + r.bytes > SENT_BYTES and passes[-1]:
            passes.append([])
            filled = 0
        passes[-1].append((r.lang, r.shard))
        filled += r.bytes

    numbered = spark.createDataFrame([(*g, i) for i, g in enumerate(found)], "lang string, source string, group int")
    texts = rows.join(broadcast_if_small(numbered), ["lang", "source"]).select("group", "text")
    cells = "group int, shard int, slot int, n long"
    for number, some in enumerate(passes):
        chosen = spark.createDataFrame(some, "lang string, shard int")
        sent = spark.sparkContext.broadcast(_Numbering(hashes.join(F.broadcast(chosen), ["lang", "shard"]).toArrow(), shards))
        counts = texts.mapInArrow(_recount(sent, found), cells).groupBy("group", "shard", "slot").agg(F.sum("n").alias("n"))
        counts.write.parquet(f"{folder}/counts/{number}")
    counts = spark.read.schema(cells).parquet(*[f"{folder}/counts/{i}" for i in range(len(passes))])
    totals = {r.group: r.n for r in counts.groupBy("group").agg(F.sum("n").alias("n")).collect()}

    known = counts.join(F.broadcast(numbered.select("group", "lang")), "group")
    out = "lang string, source string, part string, item string, value long"
    partial = hashes.groupBy("lang", "shard").cogroup(known.groupBy("lang", "shard")).applyInArrow(_compare(found, totals, vocabulary, ranks), out)
    others = numbered.select("lang", F.col("source").alias("item"))
    every = numbered.join(others, "lang").where("source <> item")
    every = every.select("lang", "source", F.lit("pair").alias("part"), "item", F.lit(0).cast("long").alias("value"))
    summed = partial.unionByName(every).groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    ranked = summed.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.col("value").desc(), "item")))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= ranks))
