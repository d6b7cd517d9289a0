"""A bounded sample of labelled documents to fit a classifier on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, held_out: Column, limit: int) -> DataFrame:
    """``doc_id``, ``label`` (0 or 1) and ``text`` of at most ``limit`` labelled documents
    outside the held-out fold.

    Ids without a label or with conflicting ones are left out.  Which documents
    are taken depends on their ids alone, so reruns agree.  The sampled ids are
    at most ``limit`` short rows, which bounds their broadcast.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out).groupBy("doc_id")
    agreed = known.agg(F.min(label).cast("int").alias("label"), F.max(label).alias("most")).where("label = most")
    ids = agreed.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit).select("doc_id", "label")
    return docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").select("doc_id", "label", "text")
