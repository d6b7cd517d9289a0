"""Token counts of documents through a cache of content digests.

Every text is reduced to a digest of its content after white space, which the
tokenizer drops, has been normalised.  Digests are joined to a stored table of
counts for the same tokenizer version; only distinct contents without a count
are encoded, and their counts are added to the table.  A corpus that is counted
again, or that shares texts with an earlier one, costs a join instead of an
encoding.
"""

from __future__ import annotations

import hashlib
import os
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialwise.llm.words import slices
from trialwise.session import work_dir
from trialwise.sources import store

_CACHE_SCHEMA = "content binary, n_tokens long"


def content_digest(text: Column) -> Column:
    """SHA-256 of the text with every run of white space as one space."""
    return F.unhex(F.sha2(F.trim(F.regexp_replace(text, r"[\x20\x09-\x0D]+", " ")).cast("binary"), 256))


class _WordCounts(dict):
    """Tokens of every white-space-delimited piece seen so far.  The
    tokenizer splits at white space first, so a text's count is the sum over
    its pieces, and a piece met again needs no encoding."""

    def __init__(self, tokenizer, limit: int = 1_500_000):
        super().__init__()
        self.tokenizer, self.limit = tokenizer, limit

    def add(self, pieces: set[bytes]) -> None:
        new = [p for p in pieces if p not in self]
        if len(self) + len(new) > self.limit:
            self.clear()
            new = list(pieces)
        encoded = self.tokenizer.encode_batch_fast([p.decode("utf-8", "replace") for p in new], add_special_tokens=False)
        self.update(zip(new, map(len, encoded)))


@lru_cache(maxsize=2)
def _word_counts(definition: str) -> _WordCounts:
    """The counts of this worker process, which outlive a task."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return _WordCounts(tokenizer)


def _encoder(definition: str):
    def encode(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        known = _word_counts(definition)
        for batch in slices(batches, "text"):
            texts = [t.encode().split() for t in batch.column("text").to_pylist()]
            known.add(set().union(*texts))
            counts = [sum(map(known.__getitem__, t)) for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column("content"), pa.array(counts, pa.int64())], ["content", "n_tokens"])

    return encode


def token_counts(docs: DataFrame, tokenizer_file: str, cache: str | None = None, limit: int = 2048) -> DataFrame:
    """Count the tokens of every whole text.

    ``tokenizer_file`` is a tokenizer definition in JSON whose first step drops
    white space.  ``cache`` is the folder of stored counts, to be kept between
    runs; without it the counts live in a new folder of this run.  Stored
    counts are used only with the very definition that made them.

    Returns every row's ``doc_id`` with ``n_bytes`` (UTF-8), ``n_tokens``
    (without added special tokens) and ``over_limit`` (more than ``limit``
    tokens).  NULL and empty texts have 0 of both; repeated rows and ids are
    counted row by row; other columns are ignored.

    The text is shuffled once, for contents without a stored count, by its row's key
    and not by content, so a text with countless copies is no burden to a task.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    version = hashlib.sha256(definition.encode()).hexdigest()
    path = f"{cache or work_dir(spark, 'token-counts')}/tokenizer={version}"
    text = F.coalesce(F.col("text"), F.lit(""))
    digests = f"{work_dir(spark, 'digests')}"
    docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), content_digest(text).alias("content")).write.parquet(digests)
    keyed = spark.read.schema("doc_id long, n_bytes long, content binary").parquet(digests)

    def stored() -> DataFrame:
        if not store.exists(spark, path):
            return spark.createDataFrame([], _CACHE_SCHEMA)
        return spark.read.schema(_CACHE_SCHEMA).parquet(path).groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))

    first = keyed.groupBy("content").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "n_bytes")).alias("row"))
    misses = first.join(stored(), "content", "left_anti").select("content", F.col("row.doc_id").alias("key"))
    # One row of each missing content goes to the encoder.  Ids may repeat, so the
    # content decides which of an id's texts is meant.
    rows = docs.select(F.col("doc_id").alias("key"), text.alias("text"))
    chosen = rows.join(misses.hint("shuffle_hash"), rows["key"].eqNullSafe(misses["key"])).select("content", "text")
    chosen = chosen.where(content_digest(F.col("text")) == F.col("content"))
    chosen.mapInArrow(_encoder(definition), _CACHE_SCHEMA).write.mode("append").parquet(path)
    counted = keyed.join(stored(), "content", "left")
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
