"""Log probabilities of texts under a model of mixed predictors.

A text is read as its words in lower case, each followed by a space, and one line
end.  A prefix code turns every byte into a few yes/no decisions.  For each
decision several predictors look up, under a hash of what they take for the
context (the word's last bytes, or all of it so far), how often either answer
followed in the training texts.  A logistic mixer adds their opinions with
weights gated by how well the contexts are known, which spells any word.

More predictors read the running text in the same way.  Their contexts reach back across
words: the text's last four and six bytes, and the word so far with the one before it.

Three experts judge every word of a text: the spelling, the reading, and how often the
word occurs in training.  Their say is refined from word to word by how well each did so
far in the text.  After a rare word, the word that mostly followed it in training gets a share of
the probability beside them, so word order counts; these pairs lie in a table that grows
with the corpus and is joined to the texts' rare words.

Word counts of the training texts give a unigram score beside it.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialwise.llm.words import Words, mix, per_document, runs, slices, text_bytes, words
from trialwise.session import work_dir

CONTEXTS = 4
#: Slots of each predictor: a power of two that grows with the distinct words, and for
#: running text with all words.  Spellings repeat, so the last size serves any vocabulary;
#: words themselves have no limit.
SLOT_BITS = (14, 21)
#: Predictors of the running text, and words they read at once.
ACROSS = 3
PASSAGE = 1 << 13
RUN = 1 << 19
#: Words at most whose counts every task knows; the counts of others are joined.
COMMON_WORDS = 1 << 19
#: Of these, words at most that tell nothing about the next one; all others are joined to
#: the word that mostly follows them.
FREQUENT_WORDS = 1 << 17
#: One training text in so many fits the mixer's weights, and is left out of its counts.
FITTED = 32
#: How much a word weighs in the experts' say, and what they keep of it whatever happens.
SAY = (0.25, 0.02)
_BLOCK = 1 << 16
_SCALE = 14.0


def prefix_code(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A code with short paths for frequent bytes: path length and first step of
    each byte, and node and answer of every step."""
    heap = [(int(n) + 1, b, (b,)) for b, n in enumerate(counts)]
    heapq.heapify(heap)
    paths: list[list[tuple[int, int]]] = [[] for _ in counts]
    for node in range(256, 511):
        (n, _, left), (m, _, right) = heapq.heappop(heap), heapq.heappop(heap)
        for answer, side in enumerate((left, right)):
            for b in side:
                paths[b].append((node, answer))
        heapq.heappush(heap, (n + m, node, left + right))
    length = np.array([len(p) for p in paths])
    steps = np.array([s for p in paths for s in reversed(p)])
    return length, np.concatenate([[0], np.cumsum(length)[:-1]]), steps[:, 0], steps[:, 1]


def spelled(raw: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of words, each with a space after it, then a line end as a
    word of its own; and the range of each."""
    size = end - start + 1
    first = np.concatenate([[0], np.cumsum(size)])
    out = np.append(raw, np.uint8(0))[np.arange(first[-1]) + np.repeat(start - first[:-1], size)]
    out[first[1:] - 1] = 32
    return np.append(out, np.uint8(10)), np.append(first, first[-1] + 1)


def contexts(raw: np.ndarray, first: np.ndarray) -> np.ndarray:
    """What each predictor takes for the context of every byte: the word's last
    two, three and four bytes, and all of it so far."""
    n = len(raw)
    starts = np.repeat(first[:-1], np.diff(first))
    position = np.arange(n) - starts
    past = np.zeros(n, np.uint64)
    orders = []
    for back in range(1, 5):
        byte = np.zeros(n, np.uint64)
        byte[back:] = raw[:-back]
        byte[position < back] = 0
        past = past | byte << np.uint64(8 * (back - 1))
        if back > 1:
            orders.append(mix(past + np.uint64(back << 56)))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((raw + np.uint64(1)) * mix(position.astype(np.uint64) + np.uint64(7)), dtype=np.uint64)])
    return np.stack([*orders, mix(sums[:-1] - sums[starts])])


def contexts_across(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The last four and the last six bytes before every byte of running text, whatever
    words they lie in.  Nothing reaches across a line end."""
    past = np.ndarray(len(text), ">u8", np.concatenate([np.zeros(8, np.uint8), text]), strides=(1,)).astype(np.uint64)
    after = np.flatnonzero(text[:-1] == 10) + 1
    for reach in range(6):
        near = after[: np.searchsorted(after, len(text) - reach)] + reach
        past[near] &= np.uint64((1 << 8 * reach) - 1)
    return past & np.uint64(0xFFFFFFFF), past & np.uint64(0xFFFFFFFFFFFF)


@dataclass
class Mixer:
    """Predictors' opinions as scaled log odds, and weights for each gate."""

    code: tuple
    bits: int
    odds: np.ndarray | None = None
    trust: np.ndarray | None = None
    weights: np.ndarray = field(default_factory=lambda: np.full((64, CONTEXTS), 0.25, np.float32))

    def learn_odds(self, no: np.ndarray, yes: np.ndarray) -> None:
        """Log odds of each slot's answers, and for the two longest contexts
        how well known a slot is, from 0 (never seen) to 7."""
        self.odds = np.stack([np.clip(np.rint(np.log((y + 0.1) / (n + 0.1)) * _SCALE), -127, 127).astype(np.int8) for n, y in zip(no, yes)])
        self.trust = np.stack([np.minimum(np.ceil(np.log2(n + y + 1) / 1.5), 7).astype(np.int8) for n, y in zip(no[-2:], yes[-2:])])

    def decisions(self, byte: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The byte, node and answer of every decision."""
        length, first, node, answer = self.code
        n = length[byte]
        of = np.repeat(np.arange(len(byte)), n)
        step = np.arange(len(of)) - np.repeat(np.cumsum(n) - n, n) + first[byte][of]
        return of, (node.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))[step], answer[step]

    def slot(self, context: np.ndarray, of: np.ndarray, node: np.ndarray) -> np.ndarray:
        return ((context[of] ^ node) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(64 - self.bits)).view(np.int64)

    def spell(self, raw: np.ndarray, start: np.ndarray, end: np.ndarray, times: np.ndarray | None = None) -> np.ndarray:
        """Natural log probabilities of spelling some words, and, last, a text's end.
        With ``times``, how often each occurs, the weights learn from them."""
        raw, first = spelled(raw, start, end)
        of, node, answer = self.decisions(raw)
        slots = [self.slot(c, of, node) for c in contexts(raw, first)]
        side = (2 * answer - 1).astype(np.float32) / np.float32(_SCALE)
        opinion = np.stack([odds[at] * side for odds, at in zip(self.odds, slots)])  # above 0 for the answer that came
        gates = self.trust[0][slots[-2]] * 8 + self.trust[1][slots[-1]]
        against = np.exp(-np.clip(np.einsum("ij,ji->j", opinion, self.weights[gates]), -12, 12))
        begin = np.searchsorted(of, first)
        if times is not None:
            wrong = against / (1 + against) * np.repeat(times, np.diff(begin))
            sums = np.stack([np.bincount(gates, wrong * o, len(self.weights)) for o in opinion], 1)
            seen = np.bincount(gates, np.repeat(times, np.diff(begin)), len(self.weights))
            self.weights += (0.5 * sums / (seen[:, None] + 50)).astype(np.float32)
        return -per_document(np.log1p(against), begin)

    def learn(self, w: Words) -> None:
        """Refine the weights on some texts."""
        _, example, n = np.unique(w.hashes(), return_index=True, return_counts=True)
        self.spell(w.raw, w.start[example], w.end[example], np.append(n, len(w.first) - 1))


@dataclass
class Reader:
    """Predictors of the running text, whose contexts reach across words.  A place in their
    tables stands for a context, a step of the byte's code, and the answer."""

    code: tuple
    bits: int
    odds: np.ndarray | None = None
    trust: np.ndarray | None = None
    weights: np.ndarray = field(default_factory=lambda: np.full((ACROSS, 8), 0.4, np.float32))

    def learn_odds(self, counts: np.ndarray) -> None:
        """Log odds of each slot's answers, and how well known it is, from 0 to 7."""
        self.odds, self.trust = (np.empty((ACROSS, 1 << self.bits), np.int8) for _ in range(2))
        for odds, trust, n in zip(self.odds, self.trust, counts.reshape(ACROSS, -1, 2)):
            odds[:] = np.clip(np.rint(np.log((n[:, 1] + 0.1) / (n[:, 0] + 0.1)) * _SCALE), -127, 127)
            trust[:] = np.minimum(np.ceil(np.log2(n.sum(1) + 1) / 1.5), 7)

    def opinions(self) -> np.ndarray:
        """For every place in the tables, how much its predictor speaks for the answer."""
        out = np.empty((ACROSS, 2 << self.bits), np.int8)
        for row, odds, trust, weights in zip(out, self.odds, self.trust, self.weights):
            row[1::2] = np.clip(np.rint(odds * weights[trust]), -127, 127)
            row[0::2] = -row[1::2]
        return out

    def passages(self, w: Words, size: int) -> Iterator[tuple[np.ndarray, np.ndarray, list[np.ndarray]]]:
        """Texts, ``size`` words at a time, with a space after each word and a line end after
        each text: the range of every word's or end's bytes, these bytes, and where each
        predictor's table holds their contexts."""
        mask = np.uint64((2 << self.bits) - 2)
        raw = np.append(w.raw, np.uint8(0))
        start, end, word = (np.insert(x, w.first[1:], 0) for x in (w.start, w.end, w.hashes()))
        for lo in range(0, len(start), size):
            lead = min(lo, 3)  # six bytes at least, or a line end
            s, e = start[lo - lead : lo + size], end[lo - lead : lo + size]
            long = e - s + 1
            first = np.concatenate([[0], np.cumsum(long)])
            at = np.arange(first[-1]) + np.repeat(s - first[:-1], long)
            text = raw[at]
            text[first[1:] - 1] = np.where(e > s, 32, 10)
            before = np.append(np.uint64(0), word[lo - lead : lo + size][:-1])  # a text's end is 0
            pair = w.so_far(s, long, at, before)
            context = [c[first[lead] :] for c in (*contexts_across(text), pair)]
            text = text[first[lead] :]
            places = [((c + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(63 - self.bits) & mask).view(np.int64) for c in context]
            yield first[lead:] - first[lead], text, places

    def steps(self) -> np.ndarray:
        """How far from its context's place each step of the code lies, first steps side by side."""
        return 2 * (510 - self.code[2]) + self.code[3]

    def decisions(self, w: Words) -> Iterator[tuple[np.ndarray, Iterator[np.ndarray]]]:
        """For :meth:`passages` the range of every word's or end's decisions, and these
        decisions' places in each predictor's table."""
        length, begin, steps = *self.code[:2], self.steps()
        for first, text, places in self.passages(w, PASSAGE):
            n = length[text]
            ends = np.cumsum(n)
            of = np.repeat(np.arange(len(text)), n)
            step = (begin[text] - ends + n).take(of, mode="clip")
            step += np.arange(len(step))
            step = steps.take(step, mode="clip")
            yield np.append(0, ends)[first], (at.take(of, mode="clip") ^ step for at in places)

    def count(self, w: Words, total: np.ndarray) -> None:
        """Add to ``total`` how often texts came to every place in the tables.  The steps of a
        byte that follows the same context again are taken once."""
        (length, begin), steps, bits = self.code[:2], self.steps(), np.uint32(self.bits)
        read = [[text.astype(np.uint32) << bits | (at >> 1).astype(np.uint32) for at in places] for _, text, places in self.passages(w, PASSAGE)]
        for row, pairs in zip(total, zip(*read)):
            pair, times = np.unique(np.concatenate(pairs), return_counts=True)
            times, place = times.astype(np.float32), (pair & (np.uint32(1) << bits) - np.uint32(1)).astype(np.int64) * 2
            edges = np.searchsorted(pair >> bits, np.arange(257))
            for b in np.flatnonzero(np.diff(edges)):
                some = slice(edges[b], edges[b + 1])
                for step in steps[begin[b] : begin[b] + length[b]]:
                    np.add.at(row, place[some] ^ step, times[some])

    def read(self, w: Words, opinions: np.ndarray) -> np.ndarray:
        """Natural log probabilities of every text's words and end.  Equal bytes, whose code
        has the same steps, are read together."""
        logs = [np.empty(0)]
        cost = -np.log1p(np.exp(-np.arange(-127 * ACROSS, 127 * ACROSS + 1) / _SCALE))
        (length, begin), steps = self.code[:2], self.steps()
        for ranges, text, places in self.passages(w, 2 * PASSAGE):
            order = np.argsort(text, kind="stable")
            places = [at.take(order, mode="clip") for at in places]
            edges = np.append(0, np.cumsum(np.bincount(text, minlength=256)))
            each = np.empty(len(text))
            for b in np.flatnonzero(np.diff(edges)):
                some = slice(edges[b], edges[b + 1])
                step = steps[begin[b] : begin[b] + length[b], None]
                total = np.full((length[b], edges[b + 1] - edges[b]), 127 * ACROSS, np.int16)
                for opinion, at in zip(opinions, places):
                    total += opinion.take(at[some] ^ step, mode="clip")
                each[order[some]] = sum(cost.take(total, mode="clip"))  # in one order however many there are
            logs.append(per_document(each, ranges))
        return np.concatenate(logs)

    def learn(self, w: Words) -> None:
        """Refine the weights on some texts."""
        for _, tables in self.decisions(w):
            tables = list(tables)
            trust = [t[at >> 1] for t, at in zip(self.trust, tables)]
            opinion = [o[at >> 1] * (2 * (at & 1) - 1) / _SCALE for o, at in zip(self.odds, tables)]
            total = sum(o * v[t] for o, v, t in zip(opinion, self.weights, trust))
            wrong = 1 / (1 + np.exp(np.clip(total, -12, 12)))
            for o, v, t in zip(opinion, self.weights, trust):
                v += 0.5 * np.bincount(t, wrong * o, 8) / (np.bincount(t, minlength=8) + 50)


def _word_counts(batches):
    """Words of this task with their counts, and how many of these lie in texts that fit
    the weights; the end of a text is word 0."""
    for batch in slices(batches, "text"):
        w = words(batch.column("text"))
        fit = batch.column("fit").to_numpy(zero_copy_only=False)
        word, example, at, n = np.unique(w.hashes().view(np.int64), return_index=True, return_inverse=True, return_counts=True)
        apart = np.bincount(at, fit[w.document()], len(word)).astype(np.int64)
        start, size = w.start[example], (w.end - w.start)[example]
        offsets = np.concatenate([[0, 0], np.cumsum(size)])
        data = w.raw[np.arange(offsets[-1]) + np.repeat(start - offsets[1:-1], size)]
        spelling = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(word) + 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)])
        columns = [pa.array([0, *word]), spelling.cast(pa.binary()), pa.array([batch.num_rows, *n]), pa.array([int(fit.sum()), *apart])]
        yield pa.RecordBatch.from_arrays(columns, ["word", "spelling", "n", "apart"])


def _byte_counts(batches):
    """How often each byte occurs in the words of this task, which count once each."""
    total = np.zeros(256, np.int64)
    for batch in batches:
        total += np.bincount(text_bytes(batch.column("spelling").cast(pa.large_binary()))[0], minlength=256)
        total[32] += len(batch)
    yield pa.RecordBatch.from_arrays([pa.array([total.tolist()], pa.list_(pa.int64()))], ["bytes"])


def _count_answers(mixer: Mixer):
    """How often each answer followed in every slot, in blocks of the tables.  A word
    counts as often as it occurs outside of the texts that fit the weights."""

    def run(batches):
        total = np.zeros((CONTEXTS, 2 << mixer.bits), np.float32)
        for batch in batches:
            n = batch.column("n").to_numpy() - batch.column("apart").to_numpy()
            data, offsets = text_bytes(batch.column("spelling").cast(pa.large_binary()))
            raw, first = spelled(data, offsets[:-1], offsets[1:])
            end = (batch.column("word").to_numpy() == 0) @ n  # the line end stands for word 0
            n = np.append(np.where(batch.column("word").to_numpy() == 0, 0, n), end)
            of, node, answer = mixer.decisions(raw)
            times = np.repeat(n, np.diff(np.searchsorted(of, first))).astype(np.float32)
            for row, context in zip(total, contexts(raw, first)):
                np.add.at(row, mixer.slot(context, of, node) * 2 + answer, times)
        yield from _blocks(total)

    return run


def _count_across(reader: Reader):
    """How often running texts came to every place in the tables, in blocks."""

    def run(batches):
        total = np.zeros((ACROSS, 2 << reader.bits), np.float32)
        for batch in slices(batches, "text"):
            text = batch.column("text")
            for lo, hi in runs(text, RUN):
                reader.count(words(text.slice(lo, hi - lo)), total)
        yield from _blocks(total)

    return run


def _blocks(total: np.ndarray):
    for block, counts in enumerate(total.reshape(-1, min(_BLOCK, total.shape[1]))):
        if counts.any():
            yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([counts.tobytes()])], ["block", "counts"])


def _add_blocks(batches):
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            total[block] = total.get(block, 0) + np.frombuffer(counts, np.float32).astype(float)
    for block, counts in total.items():
        yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([counts.astype(np.float32).tobytes()])], ["block", "counts"])


def add_up(counted: DataFrame, shape: tuple[int, int]) -> np.ndarray:
    """The tables that tasks counted, added up."""
    total = np.zeros(shape, np.float32)
    for r in counted.repartition("block").mapInArrow(_add_blocks, counted.schema).toLocalIterator():
        part = np.frombuffer(r.counts, np.float32)
        total.reshape(-1)[r.block * len(part) : (r.block + 1) * len(part)] = part
    return total


def _fit_weights(model, weights: np.ndarray):
    """The weights after this task's fitting texts, and the words they learned from."""

    def run(batches):
        own = replace(model.value, weights=weights.copy())
        seen = 0
        for batch in slices(batches, "text"):
            w = words(batch.column("text"))
            own.learn(w)
            seen += len(w.start) + len(batch)
        yield pa.RecordBatch.from_arrays([pa.array([seen]), pa.array([own.weights.tobytes()])], ["n", "weights"])

    return run


def fit(model: Broadcast, fitting: DataFrame) -> np.ndarray:
    """A model's weights, fitted on some texts in two rounds; each averages what tasks
    learned."""
    weights = model.value.weights
    for _ in range(2):
        learned = fitting.mapInArrow(_fit_weights(model, weights), "n long, weights binary").where("n > 0").collect()
        if learned:
            each = np.stack([np.frombuffer(r.weights, np.float32).reshape(weights.shape) for r in learned])
            weights = np.average(each, axis=0, weights=[r.n for r in learned]).astype(np.float32)
    return weights


def train(vocabulary: DataFrame, fitting: DataFrame) -> Mixer:
    """Count answers over the words of a corpus, then fit the mixer's weights on
    ``fitting``, a share of its texts."""
    spark = vocabulary.sparkSession
    size = vocabulary.count()
    bytes_ = [r.bytes for r in vocabulary.mapInArrow(_byte_counts, "bytes array<long>").collect()]  # a row per task
    mixer = Mixer(prefix_code(np.sum(bytes_, axis=0) if bytes_ else np.ones(256)), int(np.clip(np.log2(max(size, 1)) + 3, *SLOT_BITS)))
    parts = max(spark.sparkContext.defaultParallelism, size >> 24)
    counts = add_up(vocabulary.coalesce(parts).mapInArrow(_count_answers(mixer), "block long, counts binary"), (CONTEXTS, 2 << mixer.bits))
    no, yes = counts.reshape(CONTEXTS, -1, 2).transpose(2, 0, 1)
    mixer.learn_odds(no, yes)
    return replace(mixer, weights=fit(spark.sparkContext.broadcast(mixer), fitting))


def train_reader(code: tuple, texts: DataFrame, fitting: DataFrame, tokens: int) -> tuple[Broadcast, np.ndarray]:
    """Count what follows every context in running texts of about ``tokens`` words, then
    fit the weights on others.  Returns the reader, sent to all tasks, and its weights."""
    context = texts.sparkSession.sparkContext
    reader = Reader(code, int(np.clip(np.log2(max(tokens, 1)) + 3, *SLOT_BITS)))
    parts = max(context.defaultParallelism, tokens >> 27)
    reader.learn_odds(add_up(texts.coalesce(parts).mapInArrow(_count_across(reader), "block long, counts binary"), (ACROSS, 2 << reader.bits)))
    sent = context.broadcast(reader)
    return sent, fit(sent, fitting)


def mixed_experts(logs: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Log probability of every word under experts (rows of ``logs``) whose say depends on
    how they did in the text (a range of ``first``) before it."""
    so_far = np.cumsum(logs, axis=1) - logs
    so_far -= np.repeat(so_far[:, np.minimum(first[:-1], logs.shape[1] - 1)], np.diff(first), axis=1)
    power, least = SAY
    say = np.exp(power * (so_far - so_far.max(0)))
    say = say / say.sum(0) * (1 - least * len(logs)) + least
    top = logs.max(0)
    return top + np.log((say * np.exp(logs - top)).sum(0))


def _read_all(mixer, reader, weights: np.ndarray, common, tokens: int, ends: int):
    """Scores of every text; for its rare words also which word came next, and how likely
    that was."""

    def run(batches):
        row = TaskContext.get().partitionId() << 40
        known = common.value
        opinions = replace(reader.value, weights=weights).opinions()
        log_all = np.log(tokens + 2.0)
        log_rare = np.log(tokens - ends - float(known.n.sum()) + 1.0) - log_all
        for whole in slices(batches, "text"):
            for lo, hi in runs(whole.column("text"), RUN):
                batch = whole.slice(lo, hi - lo)
                w = words(batch.column("text"))
                word, example, at = np.unique(w.hashes().view(np.int64), return_index=True, return_inverse=True)
                hit, n, log = known.look_up(word)
                new = example[~hit]
                spelling = np.append(log, 0.0)
                spelling[np.append(~hit, True)] = mixer.value.spell(w.raw, w.start[new], w.end[new])
                counted = np.append(np.where(hit, np.log(np.maximum(n, 1)) - log_all, log_rare + spelling[:-1]), np.log(ends + 1.0) - log_all)
                often = hit & (n >= known.frequent)
                # Every text's words, and its end as one more.
                every = np.insert(at, w.first[1:], len(word))
                first = w.first + np.arange(len(batch) + 1)
                logs = mixed_experts(np.stack([spelling[every], counted[every], reader.value.read(w, opinions)]), first) if len(every) else np.empty(0)
                rare = np.append(~often, False)[every]
                ranges = np.concatenate([[0], np.cumsum(rare)])[first]
                following = np.flatnonzero(rare) + 1  # the end follows a last word
                lists = [np.append(word, 0)[every[following - 1]], np.append(word, 0)[every[following]], logs[following]]
                ends_at = pa.array(ranges, pa.int32())
                columns = {
                    "row": pa.array(row + np.arange(len(batch))),
                    "doc_id": batch.column("doc_id"),
                    "learned": batch.column("learned"),
                    "n_tokens": pa.array(w.counts() + 1),
                    "n_known": pa.array(per_document(often[at].astype(np.int64), w.first)),
                    "logs": pa.array(per_document(np.where(often, np.log10(n + 1.0), 0)[at], w.first)),
                    "score": pa.array(per_document(logs, first)),
                    "size": pa.array(per_document(w.end - w.start, w.first) + np.maximum(w.counts(), 1)),
                    **{name: pa.ListArray.from_arrays(ends_at, pa.array(v)) for name, v in zip(("rare", "next", "chance"), lists)},
                }
                row += len(batch)
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return run


def _spell_all(mixer):
    """What spelling each word of a vocabulary costs."""

    def run(batches):
        for batch in batches:
            data, offsets = text_bytes(batch.column("spelling").cast(pa.large_binary()))
            logs = [mixer.value.spell(data, offsets[lo : lo + 4096][: len(batch) - lo], offsets[lo + 1 : lo + 4097])[:-1] for lo in range(0, len(batch), 4096)]
            yield pa.RecordBatch.from_arrays([batch.column("word"), batch.column("n"), pa.array(np.concatenate([*logs, np.empty(0)]))], ["word", "n", "log"])

    return run


@dataclass
class CommonWords:
    """Words in order of their hashes, with their counts and what spelling them costs;
    from the count ``frequent`` on, nothing is learned from what follows a word."""

    word: np.ndarray
    n: np.ndarray
    log: np.ndarray
    frequent: int

    @classmethod
    def of(cls, vocabulary: DataFrame, mixer) -> CommonWords:
        """All words that occur so often that no more than :data:`COMMON_WORDS` do."""
        with_count = vocabulary.groupBy("n").count().toArrow().to_pandas().sort_values("n", ascending=False)
        least = []
        for most in (COMMON_WORDS, FREQUENT_WORDS):
            fit = with_count["n"][with_count["count"].cumsum() <= most]
            least.append(int(fit.min()) if len(fit) else 1 << 62)
        top = vocabulary.where(F.col("n") >= least[0]).select("word", "spelling", "n")
        rows = top.mapInArrow(_spell_all(mixer), "word long, n long, log double").toArrow()
        order = np.argsort(rows["word"].to_numpy())
        return cls(*(rows[name].to_numpy()[order] for name in ("word", "n", "log")), least[1])

    def look_up(self, word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Whether each word is known, its count and its cost."""
        if not len(self.word):
            return np.zeros(len(word), bool), np.zeros(len(word)), np.zeros(len(word))
        at = np.minimum(np.searchsorted(self.word, word), len(self.word) - 1)
        hit = self.word[at] == word
        return hit, np.where(hit, self.n[at], 0), self.log[at]


def language_model_scores(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score every whole text.

    The model learns from documents for which ``held_out``, a condition on
    ``doc_id``, isn't true.  Returns ``doc_id``; ``n_tokens`` (words and one end);
    ``n_known`` of them that occur in training; ``train_tokens``; ``base_score``,
    the log10 probability under add-one word counts; ``score``, that under the
    mixed predictors; and ``bits_per_byte``.  NULL and empty texts consist of an
    end alone.  Repeated rows are scored, and learned from, as often as they
    occur.  Without training texts every decision is even.  Texts may be of any length.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "language-model")
    learned = ~F.coalesce(held_out, F.lit(False))
    training = docs.where(learned).select(F.coalesce("text", F.lit("")).alias("text"), (F.pmod(F.xxhash64("doc_id"), F.lit(FITTED)) == 0).alias("fit"))
    schema = "word long, spelling binary, n long, apart long"
    counted = training.mapInArrow(_word_counts, schema).groupBy("word", "spelling").agg(F.sum("n").alias("n"), F.sum("apart").alias("apart"))
    counted.write.parquet(f"{folder}/words")
    vocabulary = spark.read.schema(schema).parquet(f"{folder}/words")
    fitting = training.where("fit").select("text")
    mixer = spark.sparkContext.broadcast(train(vocabulary, fitting))
    tokens, distinct = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    ends = vocabulary.where("word = 0").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    reader, weights = train_reader(mixer.value.code, training.where("NOT fit").select("text"), fitting, tokens)
    common = spark.sparkContext.broadcast(CommonWords.of(vocabulary.where("word != 0"), mixer))

    schema = "row long, doc_id long, learned boolean, n_tokens long, n_known long, logs double, score double, size long, rare array<long>, next array<long>, chance array<double>"
    docs.select("doc_id", "text", learned.alias("learned")).mapInArrow(_read_all(mixer, reader, weights, common, tokens, ends), schema).write.parquet(f"{folder}/texts")
    read = spark.read.schema(schema).parquet(f"{folder}/texts")
    rare = read.select("row", "learned", F.inline(F.arrays_zip("rare", "next", "chance")).alias("word", "next", "chance"))
    follows = rare.where("learned").groupBy("word", "next").agg(F.count("*").alias("times"))
    follows = follows.groupBy("word").agg(F.max(F.struct("times", "next")).alias("mostly"))
    table = vocabulary.select("word", "n").join(follows, "word", "left")
    # The usual follower of a word gets a share of the probability, more the surer it is.
    share = F.greatest(F.lit(0.01), (F.col("mostly.times") - 0.9) / (F.col("n") + 1))
    came = F.when(F.col("next") == F.col("mostly.next"), share * F.exp(-F.col("chance"))).otherwise(0.0)
    joined = rare.join(table, "word").groupBy("row").agg(
        F.count("*").alias("more"),
        F.sum(F.log10(F.col("n") + 1)).alias("more_logs"),
        F.sum(F.when(F.col("mostly").isNotNull(), F.log(1 - share + came))).alias("order"),
    )
    known = F.col("n_known") + F.coalesce("more", F.lit(0)) + F.lit(int(ends > 0))
    logs = F.col("logs") + F.coalesce("more_logs", F.lit(0.0)) + F.log10(F.lit(ends + 1.0))
    base = logs - F.col("n_tokens") * F.log10(F.lit(float(tokens + distinct + 1)))
    score = (F.col("score") + F.coalesce("order", F.lit(0.0))) / F.log(F.lit(10.0))
    return read.join(joined, "row", "left").select(
        "doc_id", "n_tokens", known.alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"), base.alias("base_score"),
        score.alias("score"), (-score * F.log2(F.lit(10.0)) / F.col("size")).alias("bits_per_byte"),
    )
