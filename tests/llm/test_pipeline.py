"""The corpus pipeline from end to end, on made-up documents with odd rows."""

import collections

import numpy as np
import pytest

import corpus_pipeline
from trialwise.llm import mixing, personal_data

SCHEMA = "doc_id long, text string, lang string, source string, id long, size string, score string, base int, terms string, part int, doc int, known string, shard int"
EXTRA = (7, "s", "kept", 1, "t", 2, 3, "k", 4)
GOOD = [a + b for a in ("harb", "lant", "mead", "copp", "viol", "ribb", "orch", "sadd", "thim", "waln") for b in ("or", "ern", "ow", "er", "et", "on", "ard", "le", "ble", "ut")]
BAD = ["zzq", "xxk", "qqj", "vvw", "kkz", "jjx"]


def prose(rng, words, n):
    return " ".join(rng.choice(words, n))


def store(spark, root, documents, labels, items):
    spark.createDataFrame(documents, SCHEMA).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")


def test_pipeline_does_all_its_stages_do(spark, scratch):
    rng = np.random.default_rng(2)
    item = prose(rng, GOOD, 30)
    texts = [prose(rng, GOOD, 60) for _ in range(40)] + [prose(rng, BAD, 60) for _ in range(40)]
    texts += [texts[0] + " harbor", f"{prose(rng, GOOD, 20)} {item} {prose(rng, GOOD, 20)}", None, "", f"{prose(rng, GOOD, 50)} write to ann@example.org"]
    rows = [(i, t, "en", [None, "a"][i % 2], *EXTRA) for i, t in enumerate(texts)]
    rows += [rows[2], (None, prose(rng, GOOD, 40), None, None, *EXTRA)]
    store(spark, scratch, rows, [(i, int(i < 40), 0) for i in range(80)], [(1, item)])
    mixed = corpus_pipeline.run(spark, scratch).collect()
    ids = {r.doc_id for r in mixed}
    assert not ids & {*range(40, 80), 80, 81, 82, 83}  # bad, a near copy, a benchmark item, no words
    assert all(tuple(r)[4:12] == EXTRA[:8] for r in mixed)  # further columns stay; the mix sets the shard
    assert "[EMAIL]" in next(r.text for r in mixed if r.doc_id == 84)
    assert max(collections.Counter((r.doc_id, r.text) for r in mixed).values()) <= 6
    assert mixed[0].__fields__[-2:] == ["shard", "position"]


def test_pipeline_of_nothing(spark, scratch):
    store(spark, scratch, [], [], [])
    assert corpus_pipeline.run(spark, scratch).isEmpty()


def test_mix_takes_what_the_plan_says(spark):
    rows = [(1, " \n a b  c"), (1, " \n a b  c"), (2, "\td e f g h i j"), (3, "k " * 90), (3, "k"), (4, None)]
    docs = spark.createDataFrame([(i, t, "ab"[i % 2], 1, 2) for i, t in rows], "doc_id long, text string, source string, size int, shard int")
    planned = mixing.mixed_sizes(docs).collect()
    mixed = mixing.mix(docs).collect()
    for i in (1, 2, 3):
        assert sum(len(r.text.split()) for r in mixed if r.doc_id == i) == sum(r.taken for r in planned if r.doc_id == i)
    assert len(mixed) == sum(len(r.parts) for r in planned) and all(r["size"] == 1 for r in mixed)


@pytest.mark.parametrize("chunk", [2, 128])
def test_masks_equal_a_plain_scan(spark, monkeypatch, chunk):
    import re

    monkeypatch.setattr(personal_data, "CHUNK", chunk)
    rng = np.random.default_rng(4)
    pieces = ["a@b.co", "é", " ", "1.2.3.4", "300.1.1.1", "x.y@z", "@", "+49 30 1234567", "4111 1111 1111 1111", "\U0001f600", "."]
    texts = ["".join(rng.choice(pieces, rng.integers(0, 40))) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    email = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
    found = {r.doc_id: r for r in personal_data.personal_data(docs, contexts=1000).collect()}
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(docs, contexts=1000).collect()}
    for i, text in enumerate(texts):
        assert [(m.start, m.end) for m in found[i].base if m.kind == "email"] == [m.span() for m in re.finditer(email, text)]
        out, at = "", 0
        for start, end, kind in sorted((m.start, m.end, m.kind) for m in found[i].base):
            if start >= at:
                out += text[at:start] + personal_data.MASKS[kind]
            at = max(at, end)
        assert masked[i] == out + text[at:]
