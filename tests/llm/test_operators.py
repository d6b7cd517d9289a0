"""Every operation against a brute-force answer or known labels, on small made-up rows."""

import os
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from trialwise.llm import decontamination, html_text, language_model, mixing, near_duplicates, personal_data, quality, token_counts, toxicity, vector_search, words

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, lang string, source string, score string"


def table(spark, texts, source="a"):
    return spark.createDataFrame([(i, t, "en", source, None) for i, t in enumerate(texts)], SCHEMA)


def prose(rng, n):
    return " ".join("".join(rng.choice(["ba", "ke", "lo", "mi", "tu", "ra", "so"], rng.integers(1, 5))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(1)
    out = [prose(rng, 60) for _ in range(30)]
    out += [out[0], out[1] + " end", " ".join(out[2].split()[:-1]), None, "", "one word", prose(rng, 5000)]
    return out


def test_token_counts_match_the_tokenizer_and_fill_the_cache(spark, texts, scratch):
    from tokenizers import Tokenizer

    odd = [*texts, "It's  <|endoftext|>\tA1 é́ \U0001f600", "a b c"]
    plain = Tokenizer.from_file(TOKENIZER)
    for _ in range(2):  # the second run finds every count stored
        rows = token_counts.token_counts(table(spark, odd), TOKENIZER, cache=scratch).collect()
        assert {r.doc_id: r.n_tokens for r in rows} == {i: len(plain.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(odd)}
    (stored,) = os.listdir(scratch)
    assert spark.read.parquet(f"{scratch}/{stored}").count() == len({" ".join((t or "").split(" ")) for t in odd})


def test_near_duplicates_match_brute_force(spark, texts):
    rows = near_duplicates.near_duplicates(table(spark, texts)).collect()
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))})
    links = {i: [j for j in range(len(sets)) if j != i and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])] for i in range(len(sets))}
    assert {r.doc_id: r.n_links for r in rows} == {i: len(x) for i, x in links.items()}
    assert {r.doc_id: r.class_id for r in rows} == {i: min([i, *x]) for i, x in links.items()}
    kept = near_duplicates.drop_near_duplicates(table(spark, texts))
    assert kept.count() == len({min([i, *x]) for i, x in links.items()})


def test_mix_meets_targets_and_limits(spark, texts):
    docs = table(spark, texts, "big").unionByName(table(spark, ["a b c", None, "d"], "small")).unionByName(table(spark, ["x y"], None))
    docs = docs.withColumn("doc_id", F.monotonically_increasing_id())
    rows = mixing.mixed_sizes(docs).collect()
    assert all(0 <= r.taken <= 3 * r["size"] for r in rows)
    by_source = {}
    for r in rows:
        by_source.setdefault(r.source, []).append(r)
    for group in by_source.values():
        assert group[0].source_size == sum(r["size"] for r in group)
        assert abs(sum(r.taken for r in group) - group[0].target) <= 1
    assert by_source["small"][0].target == 12 and by_source[None][0].target == 6
    mixed = mixing.mix(docs).collect()
    assert sum(len(r.text.split()) for r in mixed) == sum(r.taken for r in rows)


def test_a_larger_mix_has_more_shards(spark, texts, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_WORDS", 16)
    monkeypatch.setattr(mixing, "SHARD_WORDS", 256, raising=False)
    rows = mixing.mix(table(spark, texts)).collect()
    words = {}
    for r in rows:
        words[r.shard] = words.get(r.shard, 0) + 1
    assert 16 < max(words) + 1 <= 32
    assert sum(len(r.text.split()) for r in rows) == sum(len((t or "").split()) for t in texts)


def test_splitting_tree_gives_equal_shards_and_all_blocks(spark):
    blocks = spark.createDataFrame([("a", 1000), ("b", 50), (None, 7)], "source string, blocks long")
    rows = mixing.shard_quotas(blocks, 8).collect()
    for source, n in (("a", 1000), ("b", 50), (None, 7)):
        assert sum(r.quota for r in rows if r.source == source) == n
    shards = [sum(r.quota for r in rows if r.shard == s) for s in range(8)]
    assert max(shards) - min(shards) <= 1 and min(r.quota for r in rows) >= 0


def test_personal_data_spans_and_revealing_terms(spark):
    # Made-up addresses and numbers.
    text = "a@b.com_x@c.org 1.2.3.4.5 256.1.1.1 +1 (555) 123-4567, 4111 1111-1111 1111 ✓"
    (row,) = personal_data.personal_data_report(table(spark, [text])).collect()
    assert row.spans == "email:0:7,email:7:15,ip:16:23,card:55:74,phone:36:53"
    assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == (2, 1, 1, 1)
    rows = [f"note {w} Zanzibond wrote from jane@x.org" for w in ("alpha", "bravo", "cargo", "delta")] + ["note of nothing wrote from here"] * 40 + [None, ""]
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(table(spark, rows)).collect()}
    assert masked[0] == "note alpha [REMOVED] wrote from [EMAIL]"
    assert masked[10] == rows[10] and masked[44] is None and masked[45] == ""


def test_terms_reveal_data_anywhere_in_a_text(spark):
    # Made-up names and addresses.
    filler = "of this and that " * 12
    rows = [f"Lee {filler}{w} jane@x.org, Best wishes" for w in ("alpha", "bravo", "cargo", "delta")]
    rows += [f"{w} {filler}" for w in ("alpha", "bravo", "cargo", "delta", "best wishes")] * 20
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(table(spark, rows)).collect()}
    assert masked[0] == f"[REMOVED] {filler}alpha [EMAIL], Best wishes" and masked[10] == rows[10]


def labelled(spark, rng):
    texts = [prose(rng, 80) + (" rotten nasty rotten" if i % 4 == 0 else "") for i in range(240)] + [None, ""]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(240)], "doc_id long, bad int")
    return table(spark, texts), labels


@pytest.mark.parametrize("score", [toxicity.toxicity_scores, quality.quality_scores])
def test_classifiers_know_held_out_labels(spark, score):
    docs, labels = labelled(spark, np.random.default_rng(2))
    rows = score(docs, labels, F.col("doc_id") % 3 == 1, label="bad", threshold=0.5).collect()
    assert len(rows) == 242 and all(0 <= float(r.score) <= 1 for r in rows)
    held_out = [r for r in rows if r.doc_id % 3 == 1 and r.doc_id < 240]
    assert np.mean([r.predicted == (r.doc_id % 4 == 0) for r in held_out]) > 0.9
    assert {r.score for r in score(docs, labels.limit(0), F.lit(False), label="bad").collect()} == {0.5}


def test_block_bounds_give_the_exact_nearest_examples():
    rng = np.random.default_rng(3)
    n, terms = 700, 40
    label = (rng.random(n) < 0.5).astype(float)
    weights = np.where(rng.random((n, terms)) < 0.15 + 0.2 * label[:, None], 1, 0)
    example, term = np.nonzero(weights)
    index = toxicity.build(np.arange(n), label, example, term.astype(np.uint64), np.ones(len(term)), *[np.arange(terms, dtype=np.uint64)] * 2)
    known = np.searchsorted(index.terms, term)
    dense = np.zeros((n, len(index.terms)))
    dense[example, known] = index.idf[known]
    dense /= np.maximum(np.sqrt((dense**2).sum(1, keepdims=True)), 1e-12)
    for i in range(0, n, 50):
        at = np.flatnonzero(dense[i])
        _, cosine = index.nearest(at, dense[i][at])
        assert np.allclose(cosine, np.sort(dense @ dense[i])[::-1][: index.neighbours][: len(cosine)], atol=1e-5)


def test_benchmark_passages_also_reworded(spark, texts):
    rng = np.random.default_rng(9)
    items = [prose(rng, 30) for _ in range(5)]
    changed = items[1].split()
    changed[4:6] = ["quite", "another"]
    docs = table(spark, [*texts, f"{texts[3]} {items[0].upper()}. {texts[4]}", f"{texts[5]} {' '.join(changed)}"])
    benchmark = spark.createDataFrame([*enumerate(items), (5, None), (6, "")], "item_id long, text string")
    found = decontamination.benchmark_passages(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(len(texts), 0), (len(texts) + 1, 1)}
    assert decontamination.drop_benchmark_passages(docs, benchmark).count() == len(texts)


def test_benchmark_items_of_rare_words_are_found_among_common_ones(spark):
    rng = np.random.default_rng(12)
    common = [f"c{i}" for i in range(90)]
    around = [" ".join(rng.choice(common, 64)) for _ in range(600)]
    items = [" ".join(f"ñ{i}x{k}" for k in range(5)) for i in range(100)]
    others = [" ".join(rng.choice(common, 14)) for _ in range(90)]
    benchmark = spark.createDataFrame([*enumerate(items + others)], "item_id long, text string").coalesce(1)
    docs = table(spark, [*around, *(f"{around[i]} {t.upper() if i % 2 else t} {around[i + 1]}" for i, t in enumerate(items))])
    found = decontamination.benchmark_passages(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found if r.item_id < 100} == {(600 + i, i) for i in range(100)}
    ids, sequence, every = decontamination._sequences(benchmark.collect())
    marked = docs.select("doc_id", "text").mapInArrow(decontamination._mark(every), decontamination._MARKED)
    prepared = decontamination._prepare(marked, ids, sequence, len(every))
    assert np.linalg.matrix_rank(prepared.vectors[:100]) == 100  # every item shows in a direction of its own


def test_windows_lie_only_where_an_item_can_be_confirmed():
    rng = np.random.default_rng(6)
    sequence = [list(range(6 * i, 6 * i + 6)) for i in range(10)]
    vectors = np.repeat(np.eye(10, dtype=np.float32), 6, axis=0)
    benchmark = decontamination.Benchmark(
        list(range(10)), sequence, np.arange(60), [set(s) for s in sequence], vectors, np.eye(10, dtype=np.float32), np.full(10, 7)
    )
    apart = [6 * i + k for k in range(2) for i in range(10)]  # no item has three words close together
    word = np.array([*apart, *sequence[4], *apart, *rng.integers(0, 60, 400)])
    first = np.array([0, 20, 46, len(word)])
    marked = decontamination.Marked(pa.array([1, 2, 3]), first, np.arange(len(word)), word)
    documents = np.concatenate([d for d, *_ in benchmark.windows(marked, 0.5)])
    assert 0 not in documents and 1 in documents
    possible = {
        (d, p)
        for d, (lo, hi) in enumerate(zip(first[:-1], first[1:]))
        for p in range(lo, hi)
        for s in sequence
        if np.isin(word[max(lo, p - 3) : min(hi, p + 10)], s).sum() >= 3
    }
    ((_, start, _),) = benchmark.starts(marked, 0.5)
    assert {(np.searchsorted(first, p, "right") - 1, p) for p in start} == possible


def test_vector_search_finds_true_neighbours(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(400, 8)).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(400 + i, vectors[0].tolist()) for i in range(60)]
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8)]
    found = vector_search.nearest_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0).collect()
    matrix, ids = np.array([r[1] for r in rows]), np.array([r[0] for r in rows])
    hits = 0
    for q in range(0, 460, 20):
        score = np.where(ids == q, -np.inf, matrix @ matrix[q])
        mine = sorted((r for r in found if r.query_id == q), key=lambda r: r.rank)
        assert [r.rank for r in mine] == list(range(1, 21))
        hits += len({r.vec_id for r in mine} & set(ids[np.lexsort((ids, -score.round(5)))[:20]].tolist()))
    assert hits >= 0.95 * 20 * 23 and not {r.query_id for r in found} & {900}


def test_searches_are_dealt_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD", 100)
    monkeypatch.setattr(vector_search, "QUERIES", 50)
    vectors = np.random.default_rng(6).normal(size=(900, 6)).astype(np.float32)
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    found = vector_search.nearest_vectors(rows, F.col("vec_id") % 5 == 0, k=10).collect()
    score = vectors @ vectors.T
    np.fill_diagonal(score, -np.inf)
    best = {q: set(np.argsort(-score[q])[:10].tolist()) for q in range(0, 900, 5)}
    assert sum(r.vec_id in best[r.query_id] for r in found) >= 0.95 * 10 * 180
    graphs = spark.range(9).select(F.lit(6).alias("size"), F.col("id").alias("shard"))
    asked = spark.range(4).select(F.lit(6).alias("size"), F.col("id").alias("block"))
    cells = vector_search.search_cells(graphs, asked, 9, 4).withColumn("task", F.spark_partition_id())
    assert cells.count() == 36 and cells.select("task").distinct().count() > 18


def test_a_hub_keeps_the_nearest_of_many_links():
    vectors = np.diag(np.linspace(3, 1, 101)).astype(np.float32)  # the later, the nearer to the origin
    vectors[0] = 0
    edges = np.full((101, vector_search.DEGREE), -1)
    edges[1:, 0] = 0
    vector_search.link_back(vectors, edges, np.arange(1, 101))
    assert 100 in edges[0]


def test_visible_text_layout():
    page = (
        "<head><title>no</title></head><p>a<p>b &amp; c<ul><li>x<li>y<ol start=3><li>z</ul><table><tr><td>1<td>long cell<tr><td>22<td>3</table>"
        "t<br>u < v<div hidden>no</div><pre>a\n  b</pre><span style='display: none'>no</span><script>'</p>'</script>end"
    )
    assert html_text.visible_text(page) == "a\n\nb & c\n\n- x\n- y\n  3. z\n\n1   long cell\n22  3\n\nt\nu < v\n\na\n  b\n\nend"
    assert html_text.visible_text("") == "" and html_text.visible_text("<div>" * 50_000 + "x") == "x"


@pytest.mark.parametrize("rest", ["<p>Text", "Text", "<img src=x>Text", "<style>p{}</style>\n<b>Text</b>", "</head><body>Text"])
def test_a_head_ends_where_the_body_begins(rest):
    assert html_text.visible_text(f"<html><head><meta charset=utf-8><title>T</title>\n<noscript><img src=y></noscript>{rest}") == "Text"


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ('<article title="Ten hidden gems">a</article><p style="backface-visibility: hidden">b<p data-x=1 hidden>no<p style="color:red; DISPLAY : none">no', "a\n\nb"),
        ("<table><tr><form><td>a<td>b</form></tr><form><tr><td>c</td></tr></form></table>", "a  b\nc"),
        ("<table><caption>top</caption><tbody>x <tr>y <td>1</td><td hidden>no</td></tr></tbody></table>", "x y\ntop\n1"),
        ("<table><td>a<td>b<tr><td>c</table>", "a  b\nc"),
        ("<p>so <math><semantics><mi>x</mi><annotation>no</annotation></semantics></math> is<p><textarea>1 &lt; 2</textarea>", "so x is\n\n1 < 2"),
        ("<p>pick <select><option>one<option>two</select> now", "pick\none\ntwo\nnow"),
        ("<table>" + "<div>" * 20_000 + "x", "x"),
    ],
)
def test_everything_a_browser_shows_is_kept(page, text):
    assert html_text.visible_text(page) == text


def test_language_model_scores(spark, texts):
    held_out = F.col("doc_id") % 5 == 2
    docs = table(spark, texts)
    rows = {r.doc_id: r for r in language_model.language_model_scores(docs, held_out).collect()}
    words = {i: [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), None] for i, t in enumerate(texts)}
    training = [w for i, ws in words.items() if i % 5 != 2 for w in ws]
    n, distinct = len(training), len(set(training))
    count = {w: training.count(w) for w in set(training)}
    for i, ws in words.items():
        base = sum(np.log10((count.get(w, 0) + 1) / (n + distinct + 1)) for w in ws)
        assert rows[i].base_score == pytest.approx(base) and rows[i].n_known == sum(w in count for w in ws)
        assert rows[i].train_tokens == n and rows[i].score < 0
    assert rows[7].bits_per_byte < 6


@pytest.mark.parametrize("common, frequent", [(0, 0), (1 << 19, 5), (1 << 19, 1 << 17)])
def test_word_order_counts_after_rare_words(spark, monkeypatch, common, frequent):
    monkeypatch.setattr(language_model, "COMMON_WORDS", common)
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", frequent)
    rng = np.random.default_rng(3)
    passage = [prose(rng, 1) + str(i) for i in range(40)]
    texts = [f"{prose(rng, 30)} {' '.join(passage)} {prose(rng, 30)}" for _ in range(40)]
    mixed = list(rng.permutation(passage))
    asked = [" ".join(passage), " ".join(mixed), " ".join(passage).upper(), "zq " * 30, "zq xv jw kp " * 7 + "zq xv"]
    docs = table(spark, [*texts, *asked])
    score = {r.doc_id - 40: r.score for r in language_model.language_model_scores(docs, F.col("doc_id") >= 40).collect()}
    if frequent < 100:  # the word that usually follows is expected
        assert score[0] > score[1] + 40
    assert score[2] == pytest.approx(score[0]) and all(s < 0 for s in score.values())


def test_word_order_counts_among_frequent_words(spark):
    rng = np.random.default_rng(4)
    passage = [prose(rng, 1) + str(i) for i in range(40)]
    texts = [f"{prose(rng, 30)} {' '.join(passage)} {prose(rng, 30)}" for _ in range(40)]
    docs = table(spark, [*texts, " ".join(passage), " ".join(rng.permutation(passage))])
    score = {r.doc_id: r.score for r in language_model.language_model_scores(docs, F.col("doc_id") >= 40).collect()}
    assert score[40] > score[41] + 10


def test_contexts_reach_across_words_but_not_texts():
    text = np.frombuffer(b"ab cde fg \nhi \n", np.uint8)
    four, six = language_model.contexts_across(text)
    for i in range(len(text)):
        past = bytes(text[:i]).split(b"\n")[-1][::-1]
        assert int(four[i]).to_bytes(4, "little").rstrip(b"\0") == past[:4]
        assert int(six[i]).to_bytes(6, "little").rstrip(b"\0") == past[:6]


@pytest.mark.parametrize("passage", [1, 3, 1 << 12])
def test_texts_are_read_alike_wherever_they_stand(monkeypatch, passage):
    monkeypatch.setattr(language_model, "PASSAGE", passage)
    texts = ["ab cde fg", "", "a b c d", "ab cde fg"]
    reader = language_model.Reader(language_model.prefix_code(np.ones(256)), 14)
    opinions = np.random.default_rng(5).integers(-99, 99, (language_model.ACROSS, 2 << 14)).astype(np.int8)
    logs = reader.read(words.words(words.plain(pa.array(texts))), opinions)
    assert len(logs) == 14 and list(logs[:4]) == list(logs[10:])
    assert logs[4] == reader.read(words.words(words.plain(pa.array([""]))), opinions)[0]


def test_repeated_text_is_counted_in_full():
    reader = language_model.Reader(language_model.prefix_code(np.ones(256)), 14)
    once, often = (np.zeros((language_model.ACROSS, 2 << 14), np.float32) for _ in range(2))
    reader.count(words.words(words.plain(pa.array(["ab cde fg"]))), once)
    reader.count(words.words(words.plain(pa.array(["ab cde fg"] * 50))), often)
    assert once.sum() == language_model.ACROSS * 8 * len("ab cde fg \n") and np.array_equal(often, 50 * once)
    plain = np.zeros_like(once)
    for _, tables in reader.decisions(words.words(words.plain(pa.array(["ab cde fg"])))):
        for row, at in zip(plain, tables):
            np.add.at(row, at, 1)
    assert np.array_equal(once, plain)


def test_equal_bytes_are_read_together_as_one_by_one():
    rng = np.random.default_rng(6)
    reader = language_model.Reader(language_model.prefix_code(rng.integers(0, 999, 256)), 14)
    opinions = rng.integers(-99, 99, (language_model.ACROSS, 2 << 14)).astype(np.int8)
    w = words.words(words.plain(pa.array([prose(rng, 40), None, "é ß 数", prose(rng, 9)])))
    plain = []
    for ranges, tables in reader.decisions(w):
        total = sum(o[at].astype(float) for o, at in zip(opinions, tables))
        plain += [-np.log1p(np.exp(-total[lo:hi] / 14)).sum() for lo, hi in zip(ranges[:-1], ranges[1:])]
    assert reader.read(w, opinions) == pytest.approx(np.array(plain))


def test_experts_are_mixed_as_word_by_word():
    rng = np.random.default_rng(2)
    logs, first = -rng.exponential(5, (2, 50)), np.array([0, 0, 20, 21, 50, 50])
    got, (power, least) = language_model.mixed_experts(logs, first), language_model.SAY
    for a, b in zip(first[:-1], first[1:]):
        so_far = np.zeros(2)
        for i in range(a, b):
            say = np.exp(power * so_far) / np.exp(power * so_far).sum() * (1 - 2 * least) + least
            assert got[i] == pytest.approx(np.log((say * np.exp(logs[:, i])).sum()))
            so_far += logs[:, i]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    results = [
        token_counts.token_counts(docs, TOKENIZER),
        near_duplicates.near_duplicates(docs),
        mixing.mixed_sizes(docs),
        personal_data.personal_data_report(docs),
        toxicity.toxicity_scores(docs, labels, F.lit(False)),
        quality.quality_scores(docs, labels, F.lit(False)),
        decontamination.benchmark_passages(docs, benchmark),
        vector_search.nearest_vectors(vectors, F.lit(True)),
        language_model.language_model_scores(docs, F.lit(False)),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_pages_of_any_depth_width_and_brokenness():
    show = html_text.visible_text
    assert show("<ul><li>x" * 10_000).count("- x") == 10_000
    assert show("<table><tr><td>a<td>b" * 3_000).count("b") == 3_000
    wide = "<table><tr><td>" + "w " * 60_000 + "</td><td>k</td></tr>" + "<tr><td>a</td><td>b</td></tr>" * 2_000 + "</table>"
    assert len(show(wide)) < len(wide)
    assert show("a <b " * 200_000).count("<b") == 200_000  # tags that never end are text
    assert show('<a"<a" ' * 50_000 + "'").count("<a") == 100_000
    cells = "<table><tr><td><p>a<p>b<td><ul><li>x</ul><tr><td>long name<td>c<tr><td>d<td>e</table>"
    assert show(cells) == "a\n\nb\n- x\nlong name  c\nd          e"


def test_cells_equal_a_plain_layout():
    rng = np.random.default_rng(8)
    for _ in range(50):
        rows = [["".join(rng.choice(list("ab é"), rng.integers(1, 9))).strip() or "x" for _ in range(3)] for _ in range(4)]
        rows = [[" ".join(c.split()) for c in r] for r in rows]
        widths = [max(len(r[i]) for r in rows) for i in range(3)]
        page = "<table>" + "".join("<tr>" + "".join(f"<td>{c}</td>" for c in r) + "</tr>" for r in rows) + "</table>"
        assert html_text.visible_text(page) == "\n".join("  ".join(c.ljust(w) for c, w in zip(r, widths)).rstrip() for r in rows)
