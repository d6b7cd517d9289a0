"""Jobs over a folder of tables: each takes ``(spark, root)`` and returns its
whole result as a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialwise.llm import (
    decontamination,
    html_text,
    language_model,
    lexical_search,
    mixing,
    near_duplicates,
    personal_data,
    quality,
    sharding,
    source_divergence,
    token_counts,
    toxicity,
    vector_search,
)
from trialwise.llm.labelled import fold


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def count_tokens(spark: SparkSession, root: str, tokenizer_file: str | None = None, cache: str | None = None) -> DataFrame:
    """Tokens of every document; the tokenizer lies in ``$TOKENIZER_DIR``."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_counts.token_counts(_table(spark, root, "documents"), path, cache)


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """What a mix of all sources takes of every document."""
    return mixing.mixed_sizes(_table(spark, root, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a third of the labels is held out."""
    held_out = F.coalesce(fold(F.col("doc_id"), 3) == 1, F.lit(False))
    scored = toxicity.toxicity_scores(_table(spark, root, "documents"), _table(spark, root, "labels"), held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted", "evidence")


def find_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data and revealing terms of every document."""
    return personal_data.personal_data_report(_table(spark, root, "documents"))


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document; a quarter of the labels is held out."""
    held_out = F.coalesce(fold(F.col("doc_id"), 4) == 2, F.lit(False))
    scored = quality.quality_scores(_table(spark, root, "documents"), _table(spark, root, "labels"), held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def search_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The twenty nearest vectors of every twentieth one."""
    return vector_search.nearest_vectors(_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def join_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Class and number of links of every document."""
    return near_duplicates.near_duplicates(_table(spark, root, "documents"))


def extract_page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The visible text of every page."""
    return html_text.page_texts(_table(spark, root, "pages")).select("page_id", "url", "text")


def find_benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold benchmark items."""
    return decontamination.benchmark_passages(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def score_language_model(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document; a seventh of them is held out."""
    held_out = F.coalesce(fold(F.col("doc_id"), 7) == 2, F.lit(False))
    scored = language_model.language_model_scores(_table(spark, root, "documents"), held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")


def audit_sources(spark: SparkSession, root: str) -> DataFrame:
    """How every source's word use differs from the other sources of its language."""
    return source_divergence.source_divergence(_table(spark, root, "documents"))


def search_documents(spark: SparkSession, root: str) -> DataFrame:
    """The fifty documents that match each benchmark item best."""
    return lexical_search.ranked_documents(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Forty shards of nearly equal bytes; adding a shard moves documents between all of
    them, so none is said to grow."""
    placed = sharding.document_shards(_table(spark, root, "documents"), shards=40)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
