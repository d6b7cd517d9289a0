"""Source comparison, ranked search and sharding against plain versions, on small
made-up rows with nulls, repeats, odd characters and very long texts."""

import collections
import itertools
import math
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from trialwise.llm import lexical_search, sharding, source_divergence
from trialwise.llm.perfect_hash import PerfectHash
from trialwise.llm.terms import string_hashes

LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})
SCHEMA = "doc_id long, text string, lang string, source string, n string, term string, shard int, group int"


def found(pattern, text):
    return [t.translate(LOWER) for t in re.findall(pattern, text or "")]


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(5)
    words = ["Alpha", "béta", "GAMMA", "delta9", "Éps", "x", "zeta-eta", " ", "theta", "iota", "kappa"]
    rare = [f"w{chr(97 + i)}{chr(97 + j)}" for i, j in itertools.product(range(26), range(4))]
    texts = [" ".join(rng.choice(words + rare[: rng.integers(1, 104)], rng.integers(0, 60))) for _ in range(120)]
    texts += [texts[0]] * 30 + [None, "", "12 34", " ".join(rng.choice(words, 40_000)), "a" * 100_000]
    langs, sources = [None, "en", "", "de"], ["s2", "s10", None, "", "ß"]
    made = [(i, t, langs[i % 4], sources[i % 5], "n", "t", 1, 2) for i, t in enumerate(texts)]
    return made + made[:3] + [(1000, None, "fr", "only", None, None, None, None)]


def divergence(rows, ranks):
    df, count = collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter)
    for _, text, lang, source, *_ in rows:
        terms = found(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)
        df[lang or ""].update(set(terms))
        count[lang or "", source or ""].update(terms)
    out = set()
    for lang in df:
        kept = [t for t, n in df[lang].items() if n >= 3]

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 1) // (total + len(kept)) for t in kept}

        own = {source: shares(c) for (x, source), c in count.items() if x == lang}
        q = shares(sum((c for (x, _), c in count.items() if x == lang), collections.Counter()))
        for source, p in own.items():
            pairs = [(-sum((p[t] - r[t]) ** 2 // r[t] for t in kept), other.encode()) for other, r in own.items() if other != source]
            terms = [(-((p[t] - q[t]) ** 2 // q[t]), t.encode()) for t in kept if count[lang, source][t] and p[t] > q[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:ranks])):
                out |= {(lang, source, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(items)}
    return out


@pytest.mark.parametrize("held, sent", [(None, None), (1, 1)])
def test_sources_are_compared_exactly(spark, rows, monkeypatch, held, sent):
    if held:  # many small shards, one sent at a time, and counts passed on at once
        monkeypatch.setattr(source_divergence, "SHARD_CELLS", 60)
        monkeypatch.setattr(source_divergence, "SENT_BYTES", sent)
        monkeypatch.setattr(source_divergence, "HELD_CELLS", held)
    got = source_divergence.source_divergence(spark.createDataFrame(rows, SCHEMA).repartition(3), ranks=7).collect()
    assert len(got) == len({tuple(r) for r in got}) and {tuple(r) for r in got} == divergence(rows, 7)


def test_shares_are_exact_for_large_counts():
    count, total = np.array([1, 7 * 10**14 + 3, 9 * 10**15]), 9 * 10**15
    assert source_divergence.share(count, np.int64(total)).tolist() == [1 + 10**9 * int(c) // total for c in count]


def test_perfect_hash_numbers_its_keys_and_no_others():
    keys = pa.array([f"é{i}" for i in range(5000)], pa.large_string())
    made = PerfectHash.build(keys)
    assert sorted(made.slots(keys, string_hashes(keys)).tolist()) == list(range(5000))
    assert made.slots(pa.array(["x", "é5000"], pa.large_string()), string_hashes(keys)[:2]).tolist() == [-1, -1]
    # Keys with equal hashes never get places of their own and are found by name.
    strays = PerfectHash(np.empty(0, np.int64), np.empty(0, np.uint64), keys[:3])
    assert strays.slots(keys[1:4], string_hashes(keys[1:4])).tolist() == [1, 2, -1]


def ranking(docs, items, k):
    pattern = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
    tfs = [(i, collections.Counter(found(pattern, text))) for i, text, *_ in docs]
    n, words = sum(bool(c) for _, c in tfs), sum(sum(c.values()) for _, c in tfs)
    held = collections.Counter(t for _, c in tfs for t in c)
    out = set()
    for item, text in items.items():
        scores = []
        for i, c in tfs:
            m = 50 + 50 * sum(c.values()) * n // words
            weights = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) for t in set(found(pattern, text))}
            scores.append((-sum(w * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t, w in weights.items() if c[t]), i))
        out |= {(item, r + 1, i, -s) for r, (s, i) in enumerate(sorted(x for x in scores if x[0] < 0)[:k])}
    return out


@pytest.mark.parametrize("postings, width, small", [(1 << 20, 512, 64), (50, 2, 0), (300, 1, 3)])
def test_search_finds_the_best_documents(spark, rows, monkeypatch, postings, width, small):
    monkeypatch.setattr(lexical_search, "BLOCK_POSTINGS", postings)
    monkeypatch.setattr(lexical_search, "WIDTH", width)
    monkeypatch.setattr(lexical_search, "SMALL", small)
    texts = [("a", "alpha wab"), ("b", None), ("c", rows[0][1]), ("d", "nowhere"), ("a", "Wac wac x"), ("e", "béta iota KAPPA wad wbd"), (None, "x")]
    items = spark.createDataFrame([(i, t, 1) for i, t in texts], "item_id string, text string, rank int")
    got = lexical_search.ranked_documents(spark.createDataFrame(rows, SCHEMA).repartition(2), items, k=12).collect()
    one_each = {"a": "alpha wab wac x", "b": None, "c": rows[0][1], "d": "", "e": texts[5][1], None: "x"}
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == ranking(rows, one_each, 12)


def test_cuts_are_as_even_as_an_exhaustive_search(rng=np.random.default_rng(3)):
    for _ in range(200):
        sizes, shards = rng.integers(0, 20, rng.integers(0, 9)), int(rng.integers(1, 5))
        cut = sharding.contiguous_cuts(sizes, shards)
        assert (np.diff(cut) >= 0).all() and ((0 <= cut) & (cut < shards)).all()
        places = itertools.combinations_with_replacement(range(len(sizes) + 1), shards - 1)
        best = min(max(sizes[a:b].sum() for a, b in itertools.pairwise((0, *p, len(sizes)))) for p in places)
        assert np.bincount(cut, sizes, shards).max() == best


def test_shards_are_even_and_keep_equal_texts_together(spark, rows, monkeypatch, scratch):
    monkeypatch.setattr(sharding, "NUMBERED_ROWS", 4)
    docs = spark.createDataFrame([r for r in rows if len(r[1] or "") < 1000], SCHEMA)
    got = sharding.document_shards(docs, shards=6).collect()
    assert len(got) == docs.count()
    slots, shard_of, sizes = collections.defaultdict(list), {}, collections.Counter()
    text_of = {r.doc_id: r.text or "" for r in docs.collect()}
    for r in got:
        text = text_of[r.doc_id]
        assert r["size"] == len(text.encode()) + 16 and r.text_crc32 == zlib.crc32(text.encode())
        assert shard_of.setdefault(text, r.shard) == r.shard
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r["size"]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and len(slots) == 6
    copies = shard_of[rows[0][1]]  # more than an even share: on their own
    rest = [n for shard, n in sizes.items() if shard != copies]
    assert max(rest) - min(rest) <= 2 * max(len(t.encode()) + 16 for t in text_of.values())
    sharding.write_shards(docs, f"{scratch}/shards", shards=6)
    stored = spark.read.parquet(f"{scratch}/shards")
    assert {(r.doc_id, r.shard) for r in stored.select("doc_id", "shard").collect()} == {(r.doc_id, r.shard) for r in got}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    blank = spark.createDataFrame([(1, None, None, None, "", "", 1, 1)], SCHEMA)
    assert source_divergence.source_divergence(docs).isEmpty() and sharding.document_shards(docs).isEmpty()
    assert source_divergence.source_divergence(blank).isEmpty()
    assert lexical_search.ranked_documents(docs, items).isEmpty() and lexical_search.ranked_documents(blank, items).isEmpty()
    assert lexical_search.ranked_documents(blank.withColumn("text", F.lit("a")), items.limit(0)).isEmpty()
    assert [r.slot for r in sharding.document_shards(blank).collect()] == [0]
