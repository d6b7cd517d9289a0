"""A corpus pipeline: from raw documents to a mixed training set.

Each stage takes the documents its predecessor kept, is written as Parquet, and
is read again as the next one's input, so a stage that fails can be run again
from what lies before it.

All stages but the last return the columns of the documents, whatever they are called,
and treat odd rows alike: a NULL text counts as empty and stays NULL; repeated rows
stay or go together; rows without an id pass the stages that work by id; an empty table
stays empty.  Each docstring says what a stage does with them beyond that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trialwise.llm import decontamination, mixing, near_duplicates, personal_data, quality
from trialwise.session import work_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop what the quality classifier, learning from all labels, holds for bad.  Empty
    texts are judged like others; without labels everything stays."""
    return quality.drop_bad_documents(docs, spark.read.parquet(f"{root}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest id.
    Texts without words are no copies of each other."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold benchmark items; without items everything stays."""
    return decontamination.drop_benchmark_passages(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data, and terms that reveal it, by the names of their kinds."""
    return personal_data.mask_personal_data(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take every source's share, shuffled into shards.  Documents without words are not
    taken, others up to three times; NULL is a source like any other.  The result has the
    further columns ``shard`` and ``position``."""
    return mixing.mix(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-duplicate join", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("personal data", mask_personal_data),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``."""
    folder = work_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
