"""The best documents for each of many queries, by weighted terms.

Every block of documents gets posting lists of the queries' terms, and every list a
sparse table that answers at once where its highest impact between two documents
lies.  The sum of a query's highest impacts bounds what any document of an interval
can score.  A search takes the most promising intervals first, scores the document at
which an interval's strongest term peaks, and goes on with the parts to its left and
right, until no interval can reach the documents found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialwise.llm.terms import LETTERS_DIGITS, counted, terms
from trialwise.llm.words import per_document, plain, slices
from trialwise.session import work_dir

#: Postings of one block at most (a document with more makes a block of its own).
BLOCK_POSTINGS = 1 << 20
#: Intervals split at once.
WIDTH = 512
#: Postings up to which an interval is scored as a whole instead of being split on.
SMALL = 64
#: Bytes of queries answered in one pass over the documents.
PASS_BYTES = 1 << 24


def _postings(vocabulary: pa.Array):
    """Per document its number of terms ``n``, and the queries' terms in it with their
    occurrences."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = terms(batch.column("text"), LETTERS_DIGITS)
            asked = pc.fill_null(pc.index_in(found.values, vocabulary), -1).to_numpy(zero_copy_only=False)
            term = asked[found.code] if len(found.code) else np.empty(0, np.int64)
            here = term >= 0
            width = max(len(vocabulary), 1)
            keys, tf = counted(found.document()[here] * width + term[here])
            order = np.argsort(keys)
            ends = np.searchsorted(keys[order] // width, np.arange(len(batch) + 1)).astype(np.int32)
            lists = [pa.array((keys[order] % width).astype(np.int32)), pa.array(tf[order])]
            columns = [batch.column("doc_id"), pa.array(np.diff(found.first))]
            columns += [pa.ListArray.from_arrays(pa.array(ends), values) for values in lists]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "terms", "tfs"])

    return find


class Block:
    """Posting lists of consecutive documents, one after another, with their tables.

    ``place`` orders postings by term and document.  ``peaks[k][i]`` is the posting with
    the highest impact among the 2^k from ``i`` on; runs that cross the end of a list are
    never asked for.
    """

    def __init__(self, docs: np.ndarray, document: np.ndarray, term: np.ndarray, impact: np.ndarray):
        order = np.lexsort((document, term))
        self.docs, self.size = docs, len(docs)
        self.document, self.impact = document[order], impact[order]
        self.place = term[order].astype(np.int64) * self.size + self.document
        longest = int(np.bincount(term).max(initial=1))
        self.peaks = [np.arange(len(order), dtype=np.int32)]
        for k in range(longest.bit_length() - 1):
            last, step = self.peaks[-1], 1 << k
            self.peaks.append(self._higher(last[:-step], last[step:]) if len(last) > step else last[:0])

    def _higher(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.where(self.impact[a] >= self.impact[b], a, b)

    def highest(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The highest impact of the postings ``left`` to ``right`` of each list (0 for
        none), and where it lies."""
        length = right - left
        level = np.frexp(length.astype(np.float64))[1] - 1
        at = np.zeros(length.shape, np.int64)
        for k in range(int(level.max(initial=-1)) + 1):
            these = level == k
            if these.any():
                peaks = self.peaks[k]
                at[these] = self._higher(peaks[left[these]], peaks[right[these] - (1 << k)])
        return np.where(length > 0, self.impact[at] if len(self.impact) else 0, 0), at

    def search(self, term: np.ndarray, weight: np.ndarray, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents (by number) and scores of the ``k`` best, and of all that equal the
        last of them; none below ``floor``."""
        base = term.astype(np.int64) * self.size
        left, right = np.searchsorted(self.place, base), np.searchsorted(self.place, base + self.size)
        some = right > left
        base, weight, left, right = base[some], weight[some], left[some][None], right[some][None]
        found, scores = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        bound, split = self._bounds(left, right, weight)
        while len(bound):
            first = np.argpartition(-bound, WIDTH)[:WIDTH] if len(bound) > WIDTH else np.arange(len(bound))
            l, r, d = left[first], right[first], split[first]
            small = (r - l).sum(1) <= SMALL
            docs, values = self._score(l[small], r[small], weight)
            l, r, d = l[~small], r[~small], d[~small]
            at = np.searchsorted(self.place, base + d[:, None])
            hit = (at < r) & (self.place[np.minimum(at, len(self.place) - 1)] == base + d[:, None])
            peak = (np.where(hit, self.impact[np.minimum(at, len(self.place) - 1)], 0) * weight).sum(1)
            found += [docs, d]
            scores += [values, peak]
            best = np.concatenate(scores)
            if len(best) > k:
                floor = max(floor, int(-np.partition(-best, k - 1)[k - 1]))
                keep = best >= floor
                found, scores = [np.concatenate(found)[keep]], [best[keep]]
            rest = np.ones(len(bound), bool)
            rest[first] = False
            new_left, new_right = np.concatenate([l, at + hit]), np.concatenate([at, r])
            new_bound, new_split = self._bounds(new_left, new_right, weight)
            bound, split = np.concatenate([bound[rest], new_bound]), np.concatenate([split[rest], new_split])
            left, right = np.concatenate([left[rest], new_left]), np.concatenate([right[rest], new_right])
            open_ = (bound >= floor) & (bound > 0)
            bound, split, left, right = bound[open_], split[open_], left[open_], right[open_]
        found, scores = np.concatenate(found), np.concatenate(scores)
        good = (scores >= floor) & (scores > 0)
        return found[good], scores[good]

    def _bounds(self, left: np.ndarray, right: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What each interval's documents can score at most, and the document at which
        its strongest term peaks."""
        if not left.size:
            return np.zeros(len(left), np.int64), np.zeros(len(left), np.int64)
        impact, at = self.highest(left, right)
        value = impact * weight
        return value.sum(1), self.document[at[np.arange(len(at)), value.argmax(1)]]

    def _score(self, left: np.ndarray, right: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scores of all documents in some intervals, which don't overlap."""
        length = (right - left).ravel()
        begin = np.cumsum(length) - length
        at = np.repeat(left.ravel() - begin, length) + np.arange(int(length.sum()))
        value = self.impact[at] * np.repeat(np.tile(weight, len(left)), length)
        order = np.argsort(self.document[at], kind="stable")
        docs = self.document[at][order]
        edge = np.flatnonzero(np.diff(docs, prepend=-1))
        return docs[edge], np.add.reduceat(value[order], edge) if len(edge) else value[:0]


def _blocks(batches: Iterator[pa.RecordBatch], documents: int, words: int) -> Iterator[Block]:
    """Blocks of bounded size from rows of ``doc_id``, ``n``, ``terms`` and ``tfs``."""

    def block(rows: pa.Table) -> Block:
        tf = rows.column("tfs").combine_chunks().flatten().to_numpy(zero_copy_only=False)
        term = rows.column("terms").combine_chunks().flatten().to_numpy(zero_copy_only=False)
        size = pc.list_value_length(rows.column("terms")).to_numpy()
        length = 50 + 50 * rows.column("n").to_numpy() * documents // words
        document = np.repeat(np.arange(len(rows)), size)
        impact = 1_000_000_000 * tf // (1000 * tf + 20 * length[document])
        return Block(rows.column("doc_id").to_numpy(), document, term, impact)

    held, filled = [], 0
    for batch in batches:
        sizes = np.cumsum(pc.list_value_length(batch.column("terms")).to_numpy(zero_copy_only=False))
        begin = 0
        while begin < len(batch):
            before = sizes[begin - 1] if begin else 0
            end = int(np.searchsorted(sizes, before + BLOCK_POSTINGS - filled, "right"))
            end = max(end, begin + (not held))
            if end > begin:
                held.append(batch.slice(begin, end - begin))
                filled += int(sizes[end - 1] - before)
            if end < len(batch):
                yield block(pa.Table.from_batches(held))
                held, filled = [], 0
            begin = end
    if held:
        yield block(pa.Table.from_batches(held))


def _best(docs: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((docs, -scores))[:k]
    return docs[order], scores[order]


def _search(queries, documents: int, words: int, k: int):
    """The ``k`` best documents of a partition for each query (terms and weights)."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.empty(0, np.int64)
        best = [(none, none)] * len(queries.value)
        for block in _blocks(batches, documents, words):
            for i, (term, weight) in enumerate(queries.value):
                docs, scores = best[i]
                floor = int(scores[-1]) if len(scores) == k else 1
                new, values = block.search(term, weight, k, floor)
                best[i] = _best(np.concatenate([docs, block.docs[new]]), np.concatenate([scores, values]), k)
        query = np.repeat(np.arange(len(best), dtype=np.int32), [len(d) for d, _ in best])
        docs, scores = (np.concatenate([b[side] for b in best] + [none]) for side in (0, 1))
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(docs), pa.array(scores)], ["query", "doc_id", "score"])

    return search


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` documents that score highest for each item: ``item_id``, ``rank``,
    ``doc_id`` and ``score``.

    Terms are runs of letters and digits, A-Z taken as a-z.  A term weighs more the
    fewer documents hold it, and adds more the more often it occurs in a document for
    its length; an item's terms count once each.  Documents without any of them are not
    returned, and equal scores rank by ``doc_id``.

    NULL counts as empty text; items without terms and an empty table give no rows.
    Rows that repeat an ``item_id`` are one item with the terms of all; repeated
    documents each take a rank.  Texts are read whole; other columns are not looked at.
    """
    spark = docs.sparkSession
    texts = items.select("item_id", F.coalesce("text", F.lit("")).alias("text"))
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text") + 64), F.lit(0))).first()[0]
    passes = max(1, -(-size // PASS_BYTES))
    out = None
    for number in range(passes):
        some = texts.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number).toArrow()
        found = _one_pass(docs, some, k, work_dir(spark, "lexical-search"))
        out = found if out is None else out.unionByName(found)
    return out


def _one_pass(docs: DataFrame, items: pa.Table, k: int, folder: str) -> DataFrame:
    spark = docs.sparkSession
    asked = terms(plain(items.column("text").combine_chunks()), LETTERS_DIGITS)
    names = items.column("item_id").combine_chunks().dictionary_encode(null_encoding="encode")
    of = names.indices.to_numpy(zero_copy_only=False)[asked.document()]

    postings = "doc_id long, n long, terms array<int>, tfs array<long>"
    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_postings(asked.values), postings).write.parquet(f"{folder}/postings")
    rows = spark.read.schema(postings).parquet(f"{folder}/postings")
    documents, words = rows.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = np.zeros(len(asked.values), np.int64)
    for term, n in rows.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # the items' terms
        held[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)

    pairs = np.unique(of * max(len(held), 1) + asked.code)
    item, term = pairs // max(len(held), 1), pairs % max(len(held), 1)
    ends = np.searchsorted(item, np.arange(len(names.dictionary) + 1))
    queries = [(term[a:b], weights[term[a:b]]) for a, b in zip(ends[:-1], ends[1:])]
    sent = spark.sparkContext.broadcast(queries)  # at most PASS_BYTES of text

    found = rows.where("size(terms) > 0").mapInArrow(_search(sent, documents, max(words, 1), k), "query int, doc_id long, score long")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.col("score").desc(), "doc_id"))
    ranked = found.withColumn("rank", place).where(F.col("rank") <= k)
    ids = spark.createDataFrame(pa.table({"query": pa.array(range(len(queries)), pa.int32()), "item_id": names.dictionary}))
    return ranked.join(F.broadcast(ids), "query").select("item_id", "rank", "doc_id", "score")
