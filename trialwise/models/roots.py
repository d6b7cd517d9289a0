"""Hierarchy roots for condition items that match no term exactly.

Most unmatched items are either spelling variants of known terms (letter
case, surrounding spaces) or pieces of a term whose name contains a comma
and was torn apart by the comma split.  An item is first matched on its
normalized name (trimmed, lower-cased) and takes that term's most common
root.  Next, adjacent items of each record are joined back with their comma;
when the joined text names a term, both pieces vote for that term's root.
Items still unknown get a root from a text classifier trained on the
hierarchy itself: word tokens and character trigrams, hashed, into
multinomial Naive Bayes.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, NGram, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialwise.functions.text import name_key, split_literal
from trialwise.operators.joins import broadcast_if_small
from trialwise.operators.lists import item_counts
from trialwise.operators.records import pick_one
from trialwise.sources.tables import snapshot


def term_roots(mesh: DataFrame, root_len: int = 3) -> DataFrame:
    """(term, root) pairs of the hierarchy, one per code row with a tree."""
    return mesh.where(F.col("tree").isNotNull()).select("term", F.left(F.col("tree"), F.lit(root_len)).alias("root"))


def key_roots(mesh: DataFrame, root_len: int = 3) -> DataFrame:
    """Most common root per normalized term name (ties: smallest root)."""
    counted = term_roots(mesh, root_len).groupBy(name_key("term").alias("key"), "root").agg(
        F.count(F.lit(1)).alias("codes")
    )
    return pick_one(counted, ["key"], [F.col("codes").desc(), F.col("root").asc()]).select("key", "root")


def rejoined_piece_roots(trials: DataFrame, mesh: DataFrame, snapshot_year: int = 2021) -> DataFrame:
    """(piece, root, votes, mentions): roots voted for by list items that,
    joined with their neighbour and a comma, name a hierarchy term."""
    lists = snapshot(trials, snapshot_year).select(split_literal("conditions", ",").alias("items"))
    lists = lists.where(F.size("items") >= 2)
    adjacent = lists.select(
        F.explode(
            F.transform(
                F.sequence(F.lit(1), F.size("items") - 1),
                lambda i: F.struct(F.element_at("items", i).alias("a"), F.element_at("items", i + 1).alias("b")),
            )
        ).alias("p")
    ).select("p.a", "p.b")
    pairs = adjacent.groupBy("a", "b").agg(F.count(F.lit(1)).alias("votes"))
    torn_keys = key_roots(mesh).where(F.col("key").contains(","))
    matched = pairs.join(
        broadcast_if_small(torn_keys), name_key(F.concat(F.col("a"), F.lit(","), F.col("b"))) == F.col("key")
    )
    pieces = matched.select(F.explode(F.array("a", "b")).alias("piece"), "root", "votes")
    per_root = pieces.groupBy("piece", "root").agg(F.sum("votes").alias("votes"))
    return pick_one(per_root, ["piece"], [F.col("votes").desc(), F.col("root").asc()])


def _text_features(col: str) -> list:
    return [
        RegexTokenizer(inputCol=col, outputCol="words", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
        HashingTF(inputCol="words", outputCol="word_tf", numFeatures=1 << 14),
        RegexTokenizer(inputCol=col, outputCol="chars", pattern="", toLowercase=True, minTokenLength=1, gaps=True),
        NGram(n=3, inputCol="chars", outputCol="trigrams"),
        HashingTF(inputCol="trigrams", outputCol="tri_tf", numFeatures=1 << 16),
        VectorAssembler(inputCols=["word_tf", "tri_tf"], outputCol="features"),
    ]


def fit_root_classifier(pairs: DataFrame, text_col: str = "term", label_col: str = "root") -> PipelineModel:
    """Train the text classifier on (text, root) pairs."""
    indexer = StringIndexer(inputCol=label_col, outputCol="label", handleInvalid="skip").fit(pairs)
    nb = NaiveBayes(featuresCol="features", labelCol="label", smoothing=0.5, modelType="multinomial")
    model = Pipeline(stages=[*_text_features(text_col), nb]).fit(indexer.transform(pairs))
    to_root = IndexToString(inputCol="prediction", outputCol="predicted_root", labels=indexer.labels)
    return PipelineModel(stages=[*model.stages, to_root])


def condition_root_classifier(trials: DataFrame, mesh: DataFrame, snapshot_year: int = 2021) -> DataFrame:
    """(condition, n, predicted_root, method, confidence) for every non-empty
    condition item of a snapshot that equals no term."""
    counts = item_counts(snapshot(trials, snapshot_year), "conditions", "condition", drop_empty=True)
    terms = broadcast_if_small(mesh.select("term").distinct())
    unmatched = counts.join(terms, counts["condition"] == terms["term"], "left_anti")
    keyed = unmatched.withColumn("key", name_key("condition")).join(broadcast_if_small(key_roots(mesh)), "key", "left")
    by_name = keyed.where(F.col("root").isNotNull()).select(
        "condition", "n", F.col("root").alias("predicted_root"), F.lit("normalized_name").alias("method"),
        F.lit(1.0).alias("confidence"),
    )
    pending = keyed.where(F.col("root").isNull()).select("condition", "n")
    votes = rejoined_piece_roots(trials, mesh, snapshot_year)
    voted = pending.join(votes, pending["condition"] == votes["piece"], "left")
    by_rejoin = voted.where(F.col("root").isNotNull()).select(
        "condition", "n", F.col("root").alias("predicted_root"), F.lit("rejoined_name").alias("method"),
        F.least(F.col("votes") / F.col("n"), F.lit(1.0)).alias("confidence"),
    )
    rest = voted.where(F.col("root").isNull()).select("condition", "n")
    model = fit_root_classifier(term_roots(mesh).distinct())
    predicted = model.transform(rest.withColumnRenamed("condition", "term")).select(
        F.col("term").alias("condition"),
        "n",
        "predicted_root",
        F.lit("text_model").alias("method"),
        F.array_max(vector_to_array("probability")).alias("confidence"),
    )
    return by_name.unionByName(by_rejoin).unionByName(predicted)
