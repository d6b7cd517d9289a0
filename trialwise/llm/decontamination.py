"""Documents that contain passages of a benchmark, also reworded ones.

The benchmark's telling words span a TF-IDF space.  A randomised singular value
decomposition of all passages of the corpus, computed from one distributed pass
over them, gives its main directions.  Every window of every document is
compared with every item in this latent space; windows that point the same way
are then checked word by word: enough of the item must occur in the same order
(longest common subsequence), and so must enough of its rarest words, which
carry what the item asks for.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialwise.llm.toxicity import isin
from trialwise.llm.words import NON_ALNUM, plain, slices, words
from trialwise.session import work_dir

PASSAGE = 32
#: Items that one pass over the corpus looks for; more take further passes.
ITEMS = 500
#: Directions of the latent space: so many for each item, which rare words need to show in it, and at least.
RANK = (2, 80)
#: Passages, or words of windows, whose latent vectors are held at a time.
STEPS = (256, 2048)
NEAR = 0.35
#: Marked words read at a time.
RUN = 1 << 19
#: Window widths grow by this factor; an item is sought at the next width above its length.
STEP = 1.2


_MARKED = "doc_id long, n long, at array<int>, word array<int>"


def _mark(every: np.ndarray):
    """Where the benchmark's words stand in each document, the only words that any later
    step looks at: ``n`` words in all, and the place and number of each marked one."""

    def run(batches):
        for batch in slices(batches, "text"):
            w = words(pc.utf8_lower(batch.column("text")), separators=NON_ALNUM)
            h = w.hashes()
            at = np.flatnonzero(isin(h, every))
            ends = np.searchsorted(at, w.first)
            place = at - np.repeat(w.first[:-1], np.diff(ends))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(v, pa.int32())) for v in (place, np.searchsorted(every, h[at]))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(w.counts()), *lists], ["doc_id", "n", "at", "word"])

    return run


@dataclass
class Marked:
    """Marked words of consecutive documents, with places counted through."""

    ids: pa.Array
    first: np.ndarray
    at: np.ndarray
    word: np.ndarray

    def known(self, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places and new numbers of the words that have one (others are -1)."""
        word = number[self.word]
        return self.at[word >= 0], word[word >= 0]


def _marked(batches):
    """Read marked documents in runs of bounded size."""
    for batch in batches:
        size = pc.list_value_length(batch.column("at")).to_numpy(zero_copy_only=False)
        run = np.cumsum(size) // RUN
        cuts = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), len(batch)]
        for lo, hi in zip(cuts[:-1], cuts[1:]):
            part = batch.slice(lo, hi - lo)
            first = np.concatenate([[0], np.cumsum(part.column("n").to_numpy())])
            at, word = (part.column(c).flatten().to_numpy(zero_copy_only=False) for c in ("at", "word"))
            yield Marked(part.column("doc_id"), first, at + np.repeat(first[:-1], size[lo:hi]), word)


def _passage_of(first: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A number for the passage of each word position."""
    document = np.searchsorted(first, at, "right") - 1
    return document * (1 << 32) + (at - first[document]) // PASSAGE


def _frequencies(size: int):
    """In how many passages each of ``size`` marked words occurs."""

    def run(batches):
        total, passages = np.zeros(size, np.int64), 0
        for m in _marked(batches):
            passage = _passage_of(m.first, m.at)
            new = np.cumsum(np.diff(passage, prepend=-1) != 0)
            pairs = pa.array(new * size + m.word).unique().to_numpy()
            total += np.bincount(pairs % size, minlength=size)
            passages += int((-(-np.diff(m.first) // PASSAGE)).sum())
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array([*some, -1], pa.int64()), pa.array([*total[some], passages], pa.int64())], ["word", "n"])

    return run


def _products(number: np.ndarray, idf: np.ndarray, probe: np.ndarray):
    """This task's part of ``A'A probe``, A having a row for each passage."""
    weighted = (probe * idf[:, None]).astype(np.float32)

    def run(batches):
        total = np.zeros(probe.shape)
        for m in _marked(batches):
            at, word = m.known(number)
            new = np.flatnonzero(np.diff(_passage_of(m.first, at), prepend=-1))
            for lo in range(0, len(new), STEPS[0]):
                edge = np.append(new, len(at))[lo : lo + STEPS[0] + 1]
                part = word[edge[0] : edge[-1]]
                projected = np.add.reduceat(weighted[part], edge[:-1] - edge[0], axis=0)
                order = np.argsort(part, kind="stable")
                found, start = np.unique(part[order], return_index=True)
                passage = np.repeat(np.arange(len(projected)), np.diff(edge))
                total[found] += np.add.reduceat(projected[passage[order]], start, axis=0) * idf[found, None]
        some = np.flatnonzero(total.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(some, pa.int64()), pa.array([r.tobytes() for r in total[some]], pa.binary())], ["word", "sums"])

    return run


def _add_products(batches):
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for word, sums in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            total[word] = total.get(word, 0) + np.frombuffer(sums)
    yield pa.RecordBatch.from_arrays([pa.array([*total], pa.int64()), pa.array([r.tobytes() for r in total.values()], pa.binary())], ["word", "sums"])


def directions(product: np.ndarray, probe: np.ndarray, rank: int) -> np.ndarray:
    """Leading right singular vectors of A from ``product = A'A probe`` (the
    single-pass form of the randomised decomposition)."""
    shift = 1e-6 * np.sqrt((product**2).sum()) + 1e-9
    shifted = product + shift * probe
    core = probe.T @ shifted
    values, vectors = np.linalg.eigh((core + core.T) / 2)
    use = values > values[-1] * 1e-10
    left, size, _ = np.linalg.svd(shifted @ (vectors[:, use] / np.sqrt(values[use])), full_matrices=False)
    return left[:, :rank] * (size[:rank] > 0)


@dataclass
class Benchmark:
    """Items as numbers of marked words, the telling ones among these (``number`` gives
    their row in ``weight``, or -1), and both in latent space."""

    item_id: list
    sequence: list[list[int]]
    number: np.ndarray
    telling: list[set[int]]
    weight: np.ndarray
    vectors: np.ndarray
    width: np.ndarray

    def starts(self, m: Marked, answer: float):
        """For every window width its items, and the telling words around which enough telling
        words of one of these items lie; nowhere else can one be confirmed."""
        (at, word), first = m.known(self.number), m.first
        document = np.searchsorted(first, at, "right") - 1
        by_word = np.argsort(word, kind="stable")
        group = np.searchsorted(word[by_word], np.arange(len(self.weight) + 1))
        for width in np.unique(self.width):
            items = np.flatnonzero(self.width == width)
            edges = [np.zeros((2, 0), np.int64)]
            for i in items:
                need, size = max(1, math.ceil(answer * len(self.telling[i]))), len(self.sequence[i])
                own = np.sort(np.concatenate([by_word[group[k] : group[k + 1]] for k in self.number[list(self.telling[i])]]))
                a, b = own[: max(0, len(own) - need + 1)], own[need - 1 :]  # so many words in a row
                close = (document[a] == document[b]) & (at[b] - at[a] <= size // 2 + size * 3 // 2)
                a, b = a[close], b[close]
                begin = np.maximum(at[b] - size * 3 // 2, first[document[b]])
                end = np.minimum(at[a] + size // 2 + 1, first[document[a] + 1])
                edges.append(np.searchsorted(at, [begin, end]))
            opened, closed = (np.bincount(e, minlength=len(at) + 1) for e in np.concatenate(edges, axis=1))
            start = np.flatnonzero(np.cumsum(opened - closed)[:-1] > 0)
            yield items, start, np.searchsorted(at, np.minimum(at[start] + width, first[document[start] + 1]))

    def windows(self, m: Marked, answer: float):
        """(document, item, position, cosine) of windows near an item, for every one of
        :meth:`starts`."""
        at, word = m.known(self.number)
        for items, starts, ends in self.starts(m, answer):
            new = ends - np.maximum(starts, np.append(0, ends[:-1])[: len(ends)])  # words that no earlier window holds
            cuts = np.flatnonzero(np.diff(np.cumsum(new) // STEPS[1], prepend=-1, append=-1))
            for lo, hi in zip(cuts[:-1], cuts[1:]):
                start, end, n = starts[lo:hi], ends[lo:hi], new[lo:hi].copy()
                n[0] = end[0] - start[0]
                upto = np.cumsum(n)
                sums = np.zeros((upto[-1] + 1, self.weight.shape[1]), np.float32)
                np.cumsum(self.weight[word[np.arange(upto[-1]) + np.repeat(end - upto, n)]], axis=0, out=sums[1:])
                x = sums[upto] - sums[upto - (end - start)]
                cosine = x @ self.vectors[items].T / (np.sqrt(np.einsum("ij,ij->i", x, x))[:, None] + 1e-12)
                row, column = np.nonzero(cosine >= NEAR)
                yield np.searchsorted(m.first, at[start[row]], "right") - 1, items[column], at[start[row]], cosine[row, column]

    def confirmed(self, m: Marked, order: float, answer: float):
        """(document, item, first word, cosine, overlap) of confirmed passages,
        the best of each document and item."""
        best: dict = {}
        first = m.first
        for documents, items, positions, cosines in self.windows(m, answer):
            for d, i, p, c in zip(documents.tolist(), items.tolist(), positions.tolist(), cosines.tolist()):
                if best.get((d, i), (0, 0, 0))[2] == 1:
                    continue
                want, telling = self.sequence[i], self.telling[i]
                lo, hi = max(int(first[d]), p - len(want) // 2), min(int(first[d + 1]), p + len(want) * 3 // 2 + 1)
                window = m.word[slice(*np.searchsorted(m.at, [lo, hi]))].tolist()  # no other word can match
                if len(telling.intersection(window)) < answer * len(telling):
                    continue
                overlap = common_subsequence(want, window) / len(want)
                if overlap >= order and overlap > best.get((d, i), (0, 0, 0))[2]:
                    best[d, i] = (p - int(first[d]), c, overlap)
        return best


def common_subsequence(a: list, b: list) -> int:
    """Length of the longest common subsequence, a row of bits at a time."""
    places: dict = {}
    for i, x in enumerate(a):
        places[x] = places.get(x, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for x in b:
        hit = row & places.get(x, 0)
        row = (row + hit | row - hit) & full
    return len(a) - row.bit_count()


def _sequences(items: list) -> tuple[list, list[np.ndarray], np.ndarray]:
    """Ids and words of the items that have any, and all their words in order."""
    w = words(pc.utf8_lower(plain(pa.array([r.text for r in items], pa.string()))), separators=NON_ALNUM)
    h = w.hashes()
    every = np.unique(h)
    sequence = [np.searchsorted(every, h[a:b]) for a, b in zip(w.first[:-1], w.first[1:])]
    return [r.item_id for r, s in zip(items, sequence) if len(s)], [s for s in sequence if len(s)], every


def _prepare(marked: DataFrame, ids: list, sequence: list[np.ndarray], size: int) -> Benchmark:
    counted = marked.mapInArrow(_frequencies(size), "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    seen = np.zeros(size)
    passages = sum(r.n for r in counted if r.word < 0)
    for r in counted:
        if r.word >= 0:
            seen[r.word] = r.n
    telling = []
    for s in sequence:  # the rarer half of an item's words
        own = np.unique(s)
        telling.append(own[np.argsort(seen[own], kind="stable")][: max(3, len(own) // 2)])
    known = np.unique(np.concatenate(telling))
    number = np.full(size, -1)
    number[known] = np.arange(len(known))
    idf = np.log((passages + 1) / (seen[known] + 0.5))
    rank = max(RANK[0] * len(ids), RANK[1])
    probe = np.random.default_rng(3).normal(size=(len(known), min(rank * 6 // 5, len(known))))
    sums = marked.mapInArrow(_products(number, idf, probe), "word long, sums binary").repartition("word")
    product = np.zeros_like(probe)
    for r in sums.mapInArrow(_add_products, "word long, sums binary").toLocalIterator():
        product[r.word] = np.frombuffer(r.sums)
    weight = (directions(product, probe, rank) * idf[:, None]).astype(np.float32)
    vectors = np.stack([weight[number[s][number[s] >= 0]].sum(0) for s in sequence])
    vectors /= np.sqrt((vectors**2).sum(1, keepdims=True)) + 1e-12
    width = np.ceil(STEP ** np.ceil(np.log([max(4, len(s)) for s in sequence]) / np.log(STEP))).astype(int)
    return Benchmark(ids, [s.tolist() for s in sequence], number, [set(t.tolist()) for t in telling], weight, vectors, width)


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, order: float = 0.6, answer: float = 0.5) -> DataFrame:
    """Find the documents that hold a passage of a benchmark.

    ``benchmark`` has ``item_id`` and ``text``.  A document holds an item if a
    stretch of up to twice the item's length has ``order`` or more of the item's
    words in the item's order, and ``answer`` or more of its rarer words.
    Letter case and punctuation don't count.

    Returns ``doc_id``, ``item_id``, ``start`` (words before the passage),
    ``cosine`` and ``overlap`` (the share of words in order), a row for each
    document and item.  Items without a word are never found, nor is anything in
    NULL or empty texts; repeated rows are found as often as they occur.
    """
    spark = docs.sparkSession
    schema = f"doc_id long, item_id {benchmark.schema['item_id'].dataType.simpleString()}, start long, cosine double, overlap double"
    found = spark.createDataFrame([], schema)
    blocks = max(1, -(-benchmark.count() // ITEMS))
    for block in range(blocks):
        items = benchmark.select("item_id", "text").where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        ids, sequence, every = _sequences(items.orderBy("item_id", "text").collect())
        if not ids:
            continue
        path = f"{work_dir(spark, 'decontamination')}/marked"
        docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_mark(every), _MARKED).write.parquet(path)
        marked = spark.read.schema(_MARKED).parquet(path)
        shared = spark.sparkContext.broadcast(_prepare(marked, ids, sequence, len(every)))

        def search(batches, shared=shared):
            names = ["doc_id", "item_id", "start", "cosine", "overlap"]
            for m in _marked(batches):
                best = shared.value.confirmed(m, order, answer)
                rows = [(m.ids[d].as_py(), shared.value.item_id[i], *what) for (d, i), what in best.items()]
                yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], schema=pa.schema(kinds))

        kinds = [("doc_id", pa.int64()), ("item_id", pa.int64()), ("start", pa.int64()), ("cosine", pa.float64()), ("overlap", pa.float64())]
        found = found.unionByName(marked.mapInArrow(search, schema))
    return found


def drop_benchmark_passages(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Keep the documents in which :func:`benchmark_passages` finds nothing.
    Rows without an id stay."""
    held = benchmark_passages(docs, benchmark, **options).select("doc_id").distinct()
    return docs.join(held.hint("shuffle_hash"), "doc_id", "left_anti").select(docs.columns)
