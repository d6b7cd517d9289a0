"""Clustering sponsor spellings that name the same organisation.

Names from every snapshot's sponsors and from the penalties table's
companies and parent companies are reduced to a key: accents folded,
lower-cased, punctuation removed, legal-form words dropped and spaces
collapsed.  Spellings sharing a key form one cluster, named by its most
frequent spelling.  Clusters are formed by one shuffle on the key and window
functions over it, never by comparing spellings pairwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialwise.sources.tables import data_rows

# Plain Latin letters and the accented lower-case letters folded into them.
ACCENT_FOLDS = {
    "a": "àáâãäåāăą",
    "c": "çćč",
    "d": "ď",
    "e": "èéêëēėęě",
    "i": "ìíîïīįı",
    "n": "ñńň",
    "o": "òóôõöøōő",
    "r": "ŕř",
    "s": "śšş",
    "t": "ť",
    "u": "ùúûüūůűų",
    "y": "ýÿ",
    "z": "źżž",
}
ACCENTED = "".join(ACCENT_FOLDS.values())
PLAIN = "".join(letter * len(chars) for letter, chars in ACCENT_FOLDS.items())

# Legal-form words that do not distinguish organisations.
LEGAL_FORMS = ("inc", "llc", "ltd", "plc", "corp", "corporation", "co", "company", "gmbh", "ag", "sa", "nv", "bv", "lp")


def organisation_key(name) -> Column:
    c = F.col(name) if isinstance(name, str) else name
    folded = F.translate(F.lower(c), ACCENTED, PLAIN)
    folded = F.regexp_replace(folded, r"\p{M}", "")  # accents stored as characters of their own
    words = F.split(F.trim(F.regexp_replace(folded, r"[^\p{L}\p{N}]+", " ")), " ")
    kept = F.filter(words, lambda w: ~w.isin(*LEGAL_FORMS) & (w != ""))
    return F.nullif(F.array_join(kept, " "), F.lit(""))


def sponsor_name_resolution(trials: DataFrame, pharma: DataFrame) -> DataFrame:
    """(name, n_trials, n_penalty_rows, cluster_key, canonical_name,
    cluster_size) for every distinct non-NULL spelling."""
    sponsors = data_rows(trials).where(F.col("sponsor").isNotNull()).groupBy(F.col("sponsor").alias("name")).agg(
        F.count(F.lit(1)).alias("n_trials")
    )
    penalties = (
        pharma.select(F.explode(F.array("company", "parent_company")).alias("name"))
        .where(F.col("name").isNotNull())
        .groupBy("name")
        .agg(F.count(F.lit(1)).alias("n_penalty_rows"))
    )
    names = sponsors.join(penalties, "name", "full").select(
        "name",
        F.coalesce(F.col("n_trials"), F.lit(0)).alias("n_trials"),
        F.coalesce(F.col("n_penalty_rows"), F.lit(0)).alias("n_penalty_rows"),
    ).withColumn("cluster_key", F.coalesce(organisation_key("name"), F.col("name")))
    weight = F.col("n_trials") + F.col("n_penalty_rows")
    cluster = Window.partitionBy("cluster_key")
    ranked = cluster.orderBy(weight.desc(), F.col("name").asc()).rowsBetween(Window.unboundedPreceding, 0)
    return names.select(
        "name",
        "n_trials",
        "n_penalty_rows",
        "cluster_key",
        F.first("name").over(ranked).alias("canonical_name"),
        F.count(F.lit(1)).over(cluster).alias("cluster_size"),
    )
