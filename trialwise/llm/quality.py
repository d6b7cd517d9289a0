"""Quality scores from a factorisation machine.

A document is described by its hashed words, statistics of its structure and
its length.  A factorisation machine weighs every feature and, through a short
factor vector per feature, every pair of features; the sum over all pairs is
half of (squared sum minus sum of squares) of the factors, so scoring is linear
in the number of words.  The machine is fitted on a bounded sample of labelled
documents and then scores every document whole.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialwise.llm.labelled import labelled_sample
from trialwise.llm.words import per_document, scored, slices, words

WORD_FEATURES = 1 << 15
BINS = 12
SAMPLE = 12_000

_CAPITAL, _DIGIT, _SYMBOL = np.zeros((3, 256), bool)
_CAPITAL[65:91] = True
_DIGIT[48:58] = True
_SYMBOL[[b for b in range(33, 127) if not chr(b).isalnum()]] = True


@dataclass
class Features:
    """Word features of documents in a row with their weights, the range of
    each document, and one row of statistics per document."""

    word: np.ndarray
    weight: np.ndarray
    first: np.ndarray
    statistics: np.ndarray


def describe(text: pa.Array) -> Features:
    """Hashed words weigh the root of their count, scaled to unit length."""
    w = words(text, lower=False)
    n = np.maximum(w.counts(), 1)
    hashed = (w.hashes() % np.uint64(WORD_FEATURES)).astype(np.int64)
    pairs, copies = np.unique(w.document() * WORD_FEATURES + hashed, return_counts=True)
    first = np.searchsorted(pairs, np.arange(len(n) + 1) * WORD_FEATURES)
    size = np.sqrt(np.repeat(n, np.diff(first)))
    length = w.end - w.start
    head, last = w.raw[w.start], w.raw[w.end - 1]
    total = np.maximum(per_document(length, w.first), 1)

    def characters(kind: np.ndarray) -> np.ndarray:
        so_far = np.concatenate([[0], np.cumsum(kind[w.raw])])
        return per_document(so_far[w.end] - so_far[w.start], w.first) / total

    def share(of: np.ndarray) -> np.ndarray:
        return per_document(of.astype(np.int64), w.first) / n

    statistics = [
        characters(_CAPITAL),
        characters(_DIGIT),
        characters(_SYMBOL),
        share(_CAPITAL[head]),
        share(_SYMBOL[last] & (last != 44) & (last != 46)),
        share(last == 46),
        share(length == 1),
        total / n,
        np.diff(first) / n,
        per_document(copies, first, np.maximum) / n,
        np.log2(n),
    ]
    return Features(pairs % WORD_FEATURES, (np.sqrt(copies) / size).astype(np.float32), first, np.stack(statistics, 1).astype(np.float32))


def _described(batches):
    """The features of labelled texts, packed as bytes."""
    for batch in slices(batches, "text"):
        x = describe(batch.column("text"))
        ranges = list(zip(x.first[:-1], x.first[1:]))
        word = [x.word[a:b].astype(np.int32).tobytes() for a, b in ranges]
        weight = [x.weight[a:b].tobytes() for a, b in ranges]
        packed = [pa.array(c, pa.binary()) for c in (word, weight, [s.tobytes() for s in x.statistics])]
        yield pa.RecordBatch.from_arrays([batch.column("label"), *packed], ["label", "word", "weight", "statistics"])


@dataclass
class FactorisationMachine:
    """``bias + sum(w x) + (|sum(v x)|^2 - sum(|v x|^2)) / 2`` over features x."""

    bias: float
    w: np.ndarray
    v: np.ndarray
    edges: np.ndarray

    def bins(self, statistics: np.ndarray) -> np.ndarray:
        """One feature per statistic: the bin that its value falls in."""
        at = [np.searchsorted(e, s, side="right") for e, s in zip(self.edges, statistics.T)]
        return WORD_FEATURES + np.arange(len(self.edges)) * BINS + np.stack(at, 1)

    def probability(self, text: pa.Array) -> np.ndarray:
        """Of label 1, for every text."""
        x = describe(text)
        bins = self.bins(x.statistics)
        vx, vs = self.v[x.word] * x.weight[:, None], self.v[bins]
        summed = per_document(vx, x.first) + vs.sum(1)
        squares = per_document((vx * vx).sum(1), x.first) + (vs * vs).sum((1, 2))
        linear = per_document(self.w[x.word] * x.weight, x.first) + self.w[bins].sum(1)
        return 1 / (1 + np.exp(-(self.bias + linear + ((summed * summed).sum(1) - squares) / 2).astype(float)))


def fit(sample: DataFrame, rank: int = 8, epochs: int = 12, seed: int = 7) -> FactorisationMachine:
    """Fit on a bounded DataFrame of ``label`` and ``text`` by adaptive gradient
    steps on the logistic loss.  Without rows every probability is one half."""
    rows = sample.mapInArrow(_described, "label int, word binary, weight binary, statistics binary").collect()
    if not rows:
        return FactorisationMachine(0.0, np.zeros(WORD_FEATURES + BINS), np.zeros((WORD_FEATURES + BINS, 1)), np.zeros((1, BINS - 1)))
    rng = np.random.default_rng(seed)
    y = np.array([r.label for r in rows], np.float32)
    statistics = np.stack([np.frombuffer(r.statistics, np.float32) for r in rows])
    n = WORD_FEATURES + statistics.shape[1] * BINS
    edges = np.quantile(statistics, np.arange(1, BINS) / BINS, axis=0).T.astype(np.float32)
    share = float(np.clip(y.mean(), 0.01, 0.99))
    model = FactorisationMachine(np.log(share / (1 - share)), np.zeros(n, np.float32), rng.normal(0, 0.02, (n, rank)).astype(np.float32), edges)
    features = [np.concatenate([np.frombuffer(r.word, np.int32), b]) for r, b in zip(rows, model.bins(statistics))]
    values = [np.concatenate([np.frombuffer(r.weight, np.float32), np.ones(statistics.shape[1], np.float32)]) for r in rows]
    seen_w, seen_v, seen_bias = np.full(n, 1e-3, np.float32), np.full((n, rank), 1e-3, np.float32), 1e-3
    for _ in range(epochs):
        order = rng.permutation(len(y))
        for lo in range(0, len(y), 128):
            take = order[lo : lo + 128]
            f, x = np.concatenate([features[i] for i in take]), np.concatenate([values[i] for i in take])
            sizes = np.array([len(features[i]) for i in take])
            first = np.concatenate([[0], np.cumsum(sizes)])
            vx = model.v[f] * x[:, None]
            summed = per_document(vx, first)
            raw = model.bias + per_document(model.w[f] * x, first) + ((summed**2).sum(1) - per_document((vx * vx).sum(1), first)) / 2
            error = (1 / (1 + np.exp(-raw)) - y[take]) / len(take)
            pull = np.repeat(error, sizes).astype(np.float32) * x
            used, at = np.unique(f, return_inverse=True)
            dw = np.bincount(at, pull).astype(np.float32)
            pairs = pull[:, None] * (np.repeat(summed, sizes, axis=0) - vx)
            dv = np.stack([np.bincount(at, p) for p in pairs.T], 1).astype(np.float32)
            seen_w[used] += dw * dw
            seen_v[used] += dv * dv
            seen_bias += float(error.sum()) ** 2
            model.w[used] -= 0.1 * dw / np.sqrt(seen_w[used])
            model.v[used] -= 0.03 * dv / np.sqrt(seen_v[used])
            model.bias -= 0.1 * float(error.sum()) / seen_bias**0.5
    return model


def quality_scores(docs: DataFrame, labels: DataFrame, held_out: Column, label: str = "quality", sample: int = SAMPLE, threshold: float = 0.7) -> DataFrame:
    """Add ``score`` (0 to 1, higher where label 1 is likelier) and ``predicted``
    (1 from ``threshold`` on, else 0) to every document.

    Documents for which ``held_out``, a condition on ``doc_id``, is true are
    never learned from; the fit reads at most ``sample`` labelled documents.
    Only the text is an input of a score, so repeated texts get equal scores.
    NULL and empty texts get the score of a document without words; an empty
    label table gives every document one half.  Existing columns named
    ``score`` or ``predicted`` are replaced.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit(labelled_sample(docs, labels, label, held_out, sample)))
    scores = scored(lambda text: model.value.probability(text))
    return docs.withColumn("score", scores("text")).withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_bad_documents(docs: DataFrame, labels: DataFrame, label: str = "quality", sample: int = SAMPLE, threshold: float = 0.5) -> DataFrame:
    """Keep the documents that score at least ``threshold``, as they are, with a model
    that learns from all labels.  Without labels all documents stay."""
    model = docs.sparkSession.sparkContext.broadcast(fit(labelled_sample(docs, labels, label, F.lit(False), sample)))
    scores = scored(lambda text: model.value.probability(text))
    rows = docs.select(F.struct(*docs.columns).alias("doc"), scores("text").alias("score"))
    return rows.where(F.col("score") >= threshold).select("doc.*")
