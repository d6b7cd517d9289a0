"""Toxicity scores from the nearest labelled examples.

A bounded sample of labelled documents is kept as examples.  Terms are words
and word beginnings whose presence depends on the label; examples and documents
are compared by the cosine of their TF-IDF vectors over these terms.  The
examples lie in an inverted index cut into blocks: a block's largest weight of
each term bounds every similarity in it, so a search visits blocks in the order
of their bounds and stops, with the exact nearest examples, once no other block
can hold a nearer one.  The neighbours' votes, weighed by similarity, become a
score through a calibration on the examples themselves, each judged without
its own vote.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialwise.llm.labelled import labelled_sample
from trialwise.llm.words import NON_ALNUM, mix, plain, runs, slices, words

SAMPLE = 12_000
MAX_TERMS = 4096
PREFIXES = (4, 5, 6, 7)
BLOCK = 128
LEVELS = (2, 4, 8, 16)


def terms(text: pa.Array, stems: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(document, term, count, stem) of every document's terms.

    A stem is a whole word or the beginning of a longer one.  It is a term as
    such and again for each of :data:`LEVELS` that its count reaches, because
    some stems tell something only where they abound.  With sorted ``stems``
    only these are counted.
    """
    w = words(text, separators=NON_ALNUM)
    document, length = w.document(), w.end - w.start
    found = []
    for size in (None, *PREFIXES):
        h = w.hashes(size)
        use = np.ones(len(length), bool) if size is None else length > size
        if stems is not None:
            use &= isin(h, stems)
        found.append((document[use], h[use]))
    d, h = np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])
    order = np.lexsort((h, d))
    d, h = d[order], h[order]
    new = np.flatnonzero(np.concatenate([[True], (np.diff(d) != 0) | (np.diff(h) != 0)]) if len(d) else [])
    d, h, n = d[new], h[new], np.diff(np.concatenate([new, [len(d)]]))
    reach = [np.flatnonzero(n >= level) for level in LEVELS]
    at = np.concatenate([np.arange(len(d)), *reach])
    term = np.concatenate([h, *(mix(h[r] + np.uint64(level)) for r, level in zip(reach, LEVELS))])
    order = np.argsort(d[at], kind="stable")
    return d[at][order], term[order], n[at][order], h[at][order]


def isin(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are among the sorted ``known``."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _term_labels(batches):
    """In how many texts of this batch, and in how many of label 1, a term occurs."""
    for batch in slices(batches, "text"):
        d, h, _, stem = terms(batch.column("text"))
        found, example, at = np.unique(h, return_index=True, return_inverse=True)
        label = batch.column("label").to_numpy()[d]
        columns = [found.view(np.int64), stem[example].view(np.int64), np.bincount(at, minlength=len(found)), np.bincount(at, label, len(found)).astype(np.int64)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["term", "stem", "n", "n1"])


def telling_terms(sample: DataFrame) -> list:
    """Terms whose presence depends on the label (likelihood ratio of 15 or
    more, about one chance in ten thousand), the most telling at most."""
    total, positive = sample.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    share = positive / max(total, 1)
    n, n1 = F.col("n"), F.col("n1")

    def part(seen: Column, expected: Column) -> Column:
        return F.when((seen > 0) & (expected > 0), seen * F.log(seen / expected)).otherwise(0.0)

    ratio = part(n1, n * share) + part(n - n1, n * (1 - share)) + part(positive - n1, (total - n) * share) + part(total - n - positive + n1, (total - n) * (1 - share))
    counted = sample.mapInArrow(_term_labels, "term long, stem long, n long, n1 long").groupBy("term", "stem").agg(F.sum("n").alias("n"), F.sum("n1").alias("n1"))
    return counted.withColumn("ratio", 2 * ratio).where("ratio >= 15").orderBy(F.desc("ratio"), "term").limit(MAX_TERMS).collect()


def _example_terms(known: np.ndarray, stems: np.ndarray):
    def run(batches):
        for batch in slices(batches, "text"):
            d, h, n, _ = terms(batch.column("text"), stems)
            hit = isin(h, known)
            d, h, n = d[hit], h[hit], n[hit]
            at = np.searchsorted(d, np.arange(batch.num_rows + 1))
            packed = [[x[a:b].tobytes() for a, b in zip(at[:-1], at[1:])] for x in (h, n.astype(np.int32))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("label"), *(pa.array(p, pa.binary()) for p in packed)], ["doc_id", "label", "term", "n"])

    return run


@dataclass
class ExampleIndex:
    """Examples with their labels in an inverted index with block maxima.

    ``example`` (a place within its block) and ``value`` are the postings by term
    and block; ``start`` says where those of each term and block begin.
    """

    terms: np.ndarray
    stems: np.ndarray
    idf: np.ndarray
    doc_id: np.ndarray
    label: np.ndarray
    start: np.ndarray
    example: np.ndarray
    value: np.ndarray
    largest: np.ndarray
    neighbours: int = 15
    cuts: np.ndarray = field(default_factory=lambda: np.zeros(0))
    levels: np.ndarray = field(default_factory=lambda: np.zeros(0))
    prior: float = 0.5

    def nearest(self, term: np.ndarray, weight: np.ndarray, but: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """The most similar examples and their cosines; ties go to the smaller position."""
        bound = weight @ self.largest[term]
        order = np.argsort(-bound, kind="stable")
        best, score = np.empty(0, np.int64), np.empty(0)
        k, lo, size = self.neighbours, 0, 4
        while True:
            blocks = order[lo : lo + size]
            least = score[-1] - 1e-6 if len(best) == k else 0.0
            blocks = blocks[(bound[blocks] > 0) & (bound[blocks] >= least)]
            if not len(blocks):
                return best, score
            sums = self.similarities(term, weight, blocks)
            hit = np.flatnonzero(sums > 0)
            best = np.concatenate([best, blocks[hit // BLOCK] * BLOCK + hit % BLOCK])
            score = np.concatenate([score, sums[hit]])
            keep = best != but
            best, score = best[keep], score[keep]
            nearest = np.lexsort((best, -np.round(score, 6)))[:k]
            best, score = best[nearest], score[nearest]
            lo, size = lo + size, size * 2

    def similarities(self, term: np.ndarray, weight: np.ndarray, blocks: np.ndarray) -> np.ndarray:
        """Cosines of all examples of some blocks, one block after the other."""
        cell = term[:, None] * self.largest.shape[1] + blocks
        start = self.start[cell].ravel()
        n = self.start[cell + 1].ravel() - start
        end = np.cumsum(n)
        at = np.arange(end[-1]) + np.repeat(start - end + n, n)
        place = np.repeat(np.tile(np.arange(len(blocks)) * BLOCK, len(term)), n)
        return np.bincount(place + self.example[at], np.repeat(np.repeat(weight, len(blocks)), n) * self.value[at], len(blocks) * BLOCK)

    def vote(self, term: np.ndarray, count: np.ndarray, but: int = -1) -> tuple[float, np.ndarray]:
        """The share of similarity held by neighbours of label 1, and these
        neighbours; -1 without any neighbour."""
        weight = (1 + np.log(count)) * self.idf[term]
        near, cosine = self.nearest(term, weight / np.sqrt((weight * weight).sum()), but)
        label = self.label[near]
        return float((cosine * label).sum() / cosine.sum()) if len(near) else -1.0, near[label > 0]

    def judge(self, text: pa.Array, known: dict) -> tuple[list[float], list[list[int]]]:
        """Scores and evidence of texts; ``known`` keeps those of term counts
        seen before."""
        d, t, n, _ = terms(text, self.stems)
        hit = isin(t, self.terms)
        d, t, n = d[hit], np.searchsorted(self.terms, t[hit]), n[hit]
        first = np.searchsorted(d, np.arange(len(text) + 1))
        scores, evidence = [], []
        for a, b in zip(first[:-1], first[1:]):
            key = (t[a:b].tobytes(), n[a:b].tobytes())
            if key not in known:
                if len(known) >= 100_000:
                    known.clear()
                vote, near = self.vote(t[a:b], n[a:b]) if a < b else (-1.0, [])
                known[key] = self.calibrated(vote), [int(self.doc_id[i]) for i in near[:3]]
            scores.append(known[key][0])
            evidence.append(known[key][1])
        return scores, evidence

    def calibrated(self, vote: float) -> float:
        return self.prior if vote < 0 else float(np.interp(vote, self.cuts, self.levels))


def build(doc_id: np.ndarray, label: np.ndarray, example: np.ndarray, term: np.ndarray, count: np.ndarray, known: np.ndarray, stems: np.ndarray) -> ExampleIndex:
    """Index examples by their terms, all of them among the sorted ``known``."""
    at = np.searchsorted(known, term)
    idf = np.log((len(label) + 1) / (np.bincount(at, minlength=len(known)) + 0.5))
    weight = (1 + np.log(count)) * idf[at]
    weight /= np.sqrt(np.bincount(example, weight * weight, len(label)))[example]
    # Examples that share their heaviest term lie together, which keeps block bounds tight.
    heaviest = np.full(len(label), len(known))
    order = np.lexsort((weight, example))
    heaviest[example[order]] = at[order]
    place = np.empty(len(label), np.int64)
    place[np.argsort(heaviest, kind="stable")] = np.arange(len(label))
    back = np.argsort(place)
    example, label, doc_id = place[example], label[back], doc_id[back]
    blocks = len(label) // BLOCK + 1
    largest = np.zeros((len(known), blocks))
    np.maximum.at(largest, (at, example // BLOCK), weight)
    order = np.lexsort((example, at))
    example, weight, at = example[order], weight[order], at[order]
    cells = np.bincount(at * blocks + example // BLOCK, minlength=len(known) * blocks)
    index = ExampleIndex(known, stems, idf, doc_id, label, np.concatenate([[0], np.cumsum(cells)]), example % BLOCK, weight, largest)
    _calibrate(index, example, at, count[order])
    return index


def _calibrate(index: ExampleIndex, example: np.ndarray, term: np.ndarray, count: np.ndarray) -> None:
    """Share of label 1 as a rising function of the vote, from every example's
    vote without its own part."""
    order = np.argsort(example, kind="stable")
    example, term, count = example[order], term[order], count[order]
    first = np.searchsorted(example, np.arange(len(index.label) + 1))
    votes = np.full(len(index.label), -1.0)
    for i in np.flatnonzero(np.diff(first)):
        a, b = first[i], first[i + 1]
        votes[i] = index.vote(term[a:b], count[a:b], int(i))[0]
    none = votes < 0
    base = (index.label.sum() + 0.5) / (len(index.label) + 1)
    index.prior = float((index.label[none].sum() + base) / (none.sum() + 1))
    edges = np.linspace(0, 1, 11)
    bins = np.clip(np.digitize(votes[~none], edges) - 1, 0, 9)
    n, positive = np.bincount(bins, minlength=10), np.bincount(bins, index.label[~none], 10)
    middle = (edges[:-1] + edges[1:]) / 2
    index.cuts, index.levels = middle, np.maximum.accumulate((positive + middle) / (n + 1))


def fit(sample: DataFrame) -> ExampleIndex:
    """Index a bounded DataFrame of ``doc_id``, ``label`` and ``text``."""
    found = telling_terms(sample)
    known, stems = (np.unique(np.array([r[c] for r in found], np.int64).view(np.uint64)) for c in ("term", "stem"))
    rows = sample.mapInArrow(_example_terms(known, stems), "doc_id long, label int, term binary, n binary").collect()
    term = [np.frombuffer(r.term, np.uint64) for r in rows]
    example = np.repeat(np.arange(len(rows)), [len(t) for t in term])
    count = np.concatenate([np.empty(0, np.int32), *(np.frombuffer(r.n, np.int32) for r in rows)])
    ids, label = np.array([r.doc_id for r in rows], np.int64), np.array([r.label for r in rows], float)
    return build(ids, label, example, np.concatenate([np.empty(0, np.uint64), *term]), count, known, stems)


def toxicity_scores(docs: DataFrame, labels: DataFrame, held_out: Column, label: str = "toxic", sample: int = SAMPLE, threshold: float = 0.7) -> DataFrame:
    """Add ``score`` (0 to 1, higher where label 1 is likelier), ``predicted``
    (1 from ``threshold`` on, else 0) and ``evidence`` (ids of up to three
    nearest examples of label 1) to every document.

    Documents for which ``held_out``, a condition on ``doc_id``, is true are
    never examples; at most ``sample`` labelled documents are.  Only the text is
    an input of a score, so repeated texts get equal scores.  NULL and empty
    texts, like all texts without a telling term, get the share of label 1 among
    examples without one; an empty label table gives every document one half.
    Existing columns of these three names are replaced.
    """
    index = docs.sparkSession.sparkContext.broadcast(fit(labelled_sample(docs, labels, label, held_out, sample)))

    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known: dict = {}
        for batch in batches:
            text = plain(batch)
            parts = [index.value.judge(text.slice(lo, hi - lo), known) for lo, hi in runs(text)]
            scores, evidence = ([x for part in parts for x in part[i]] for i in (0, 1))
            yield pa.StructArray.from_arrays([pa.array(scores, pa.float64()), pa.array(evidence, pa.list_(pa.int64()))], ["score", "evidence"])

    kept = docs.drop("score", "predicted", "evidence")
    judged = kept.withColumn("judged", F.arrow_udf(judge, "score double, evidence array<bigint>")("text"))
    return judged.select(*kept.columns, "judged.score", (F.col("judged.score") >= threshold).cast("int").alias("predicted"), "judged.evidence")
