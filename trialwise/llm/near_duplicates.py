"""Documents whose word n-gram sets have a high Jaccard similarity.

Every document gets a MinHash signature cut into bands; documents that agree in
a whole band meet in a bucket, and the number of bands is chosen so that a pair
at the threshold meets with the wanted probability.  Each pair that meets is
then verified on the full n-gram sets.  Documents with the same n-grams count as
one text until the end, a bucket of many texts is cut into blocks of which each
task compares two, and a task reports links as a count per text and one edge to
a common root, so that neither copies nor near copies are ever written out as
pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialwise.llm.words import mix, per_document, shingles, slices, words
from trialwise.operators.graph import bipartite_components
from trialwise.session import work_dir

#: Texts of a bucket that one task compares with as many others.
BLOCK = 512


def bands_for(threshold: float, recall: float, most: int = 16) -> tuple[int, int]:
    """(bands, rows): the most selective split into at most ``most`` bands with
    which a pair at ``threshold`` meets with probability ``recall``."""
    best = (1, 1)
    for rows in range(1, 33):
        bands = max(1, math.ceil(math.log(1 - recall) / math.log(1 - threshold**rows)))
        if bands <= most:
            best = (bands, rows)
    return best


def _packed(columns: dict[str, list]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, pa.binary()) for c in columns.values()], list(columns))


def _sets(text: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """N-gram hashes, the range of each document, and a digest of each."""
    h, first = shingles(words(text), size)
    sums = [per_document(mix(h + np.uint64(salt)), first) for salt in (1, 2)]
    return h, first, [row.tobytes() for row in np.stack(sums, 1)]


def _sketch(size: int, bands: int, rows: int):
    factors = np.random.default_rng(5).integers(1, 1 << 63, bands * rows, np.uint64) * np.uint64(2) + np.uint64(1)

    def run(batches):
        for batch in slices(batches, "text"):
            h, first, digest = _sets(batch.column("text"), size)
            keys = np.zeros((batch.num_rows, bands), np.uint64)
            for i, factor in enumerate(factors):
                keys[:, i // rows] = mix(keys[:, i // rows] + per_document(h * factor, first, np.minimum) + np.uint64(i + 1))
            lists = pa.FixedSizeListArray.from_arrays(pa.array(keys.ravel().view(np.int64)), bands).cast(pa.list_(pa.int64()))
            yield _packed({"doc_id": batch.column("doc_id"), "digest": digest, "bands": lists})

    return run


def _full_sets(size: int):
    """The distinct n-grams of the texts that were asked for."""

    def run(batches):
        for batch in slices(batches, "text"):
            h, first, digest = _sets(batch.column("text"), size)
            wanted = batch.column("digest").to_pylist()
            use = [i for i, d in enumerate(digest) if d == wanted[i]]
            yield _packed({"digest": [digest[i] for i in use], "grams": [np.unique(h[first[i] : first[i + 1]]).tobytes() for i in use]})

    return run


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections of a few sets."""
    at = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, gram, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = seen[gram] > 1
    gram = (np.cumsum(seen > 1) - 1)[gram[shared]]
    at = at[shared]
    out = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(gram, kind="stable")
    gram, at = gram[order], at[order]
    width = 2048
    for lo in range(0, int(gram[-1]) + 1 if len(gram) else 0, width):
        a, b = np.searchsorted(gram, [lo, lo + width])
        has = np.zeros((len(sets), width), np.float32)
        has[at[a:b], gram[a:b] - lo] = 1
        out += has @ has.T
    return out


def _verify(threshold: float):
    """Links within one cell of a bucket: texts of two of its blocks, or one."""

    def run(cell: pa.Table) -> pa.Table:
        rows = {r["digest"]: r for r in cell.to_pylist()}.values()  # repeated ids may bring a text twice
        digest = [r["digest"] for r in rows]
        sets = [np.frombuffer(r["grams"], np.uint64) for r in rows]
        bands, block, copies = (np.array([r[c] for r in rows]) for c in ("bands", "block", "copies"))
        band, crossing = cell["band"][0].as_py(), cell["x"][0].as_py() != cell["y"][0].as_py()
        common = overlaps(sets)
        size = np.array([len(s) for s in sets])
        near = common >= threshold * (size[:, None] + size - common) - 1e-6
        np.fill_diagonal(near, False)
        if crossing:
            near &= block[:, None] != block
        for earlier in range(band):  # a pair counts in the first band it shares
            near &= bands[:, earlier][:, None] != bands[:, earlier]
        root = np.arange(len(digest))
        while True:
            reached = np.minimum(root, np.where(near, root, len(root)).min(1, initial=len(root)))
            if (reached == root).all():
                break
            root = reached
        some = np.flatnonzero(near.any(1))
        columns = {"digest": pa.array([digest[i] for i in some], pa.binary()), "root": pa.array([digest[root[i]] for i in some], pa.binary()), "links": pa.array((near @ copies)[some], pa.int64())}
        return pa.table(columns)

    return run


def near_duplicates(docs: DataFrame, threshold: float = 0.8, size: int = 5, recall: float = 0.999) -> DataFrame:
    """Group documents that are alike.

    Returns for every row ``doc_id``, ``class_id`` (the smallest id among the
    documents reachable over links) and ``n_links`` (the number of other
    documents whose sets of ``size``-word n-grams have a Jaccard similarity of
    ``threshold`` or more with this one's).  Words are runs of non-white-space
    with A-Z in lower case.  A text of fewer words is one n-gram; texts without
    words, NULL ones included, are copies of each other.  Repeated rows are
    copies too.  Rows with a NULL id get the class of their text's others.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "near-duplicates")
    bands, rows = bands_for(threshold, recall)

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    texts = docs.select("doc_id", "text")
    sketches = kept(texts.mapInArrow(_sketch(size, bands, rows), "doc_id long, digest binary, bands array<long>"), "sketches")
    nodes = kept(sketches.groupBy("digest").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.min("bands").alias("bands")), "nodes")

    # Buckets of several texts; of those with the same texts only the first band's.
    keys = nodes.select("digest", F.posexplode("bands").alias("band", "key"))
    members = F.bit_xor(F.xxhash64("digest")).alias("members")
    met = keys.groupBy("band", "key").agg(F.count("*").alias("n"), F.min("digest").alias("low"), F.max("digest").alias("high"), members)
    buckets = met.where("n > 1").groupBy("n", "low", "high", "members").agg(F.min(F.struct("band", "key")).alias("first")).select("first.*", "n")
    meetings = kept(keys.join(buckets, ["band", "key"]), "meetings")

    wanted = nodes.join(meetings.select("digest").distinct(), "digest")
    asked = wanted.select(F.col("doc_id").alias("asked"), "digest").hint("shuffle_hash")
    chosen = texts.join(asked, F.col("doc_id").eqNullSafe(F.col("asked"))).select("digest", "text")
    grams = chosen.mapInArrow(_full_sets(size), "digest binary, grams binary")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    placed = meetings.withColumn("block", F.pmod(F.xxhash64("digest"), blocks).cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    cells = placed.join(wanted.select("digest", "copies", "bands").join(grams, "digest"), "digest")
    cells = cells.withColumns({"x": F.least("block", "other"), "y": F.greatest("block", "other")}).drop("n", "other")
    links = kept(cells.groupBy("band", "key", "x", "y").applyInArrow(_verify(threshold), "digest binary, root binary, links long"), "links")

    labels = bipartite_components(links, "digest", "root")
    counted = links.groupBy("digest").agg(F.sum("links").alias("links"))
    grouped = nodes.select("digest", "doc_id", "copies").join(labels.join(counted, "digest"), "digest", "left")
    grouped = grouped.withColumn("label", F.coalesce("label", "digest"))
    classes = grouped.groupBy("label").agg(F.min("doc_id").alias("class_id"))
    found = grouped.join(classes, "label").select("digest", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return sketches.select("doc_id", "digest").join(found, "digest").select("doc_id", "class_id", "n_links")


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep one document of each class, the one with the smallest id.

    Options are those of :func:`near_duplicates`.  Rows that share an id are one
    document and stay or go together; rows without an id stay.
    """
    repeats = near_duplicates(docs, **options).where("doc_id != class_id").select("doc_id").distinct()
    return docs.join(repeats.hint("shuffle_hash"), "doc_id", "left_anti").select(docs.columns)
