"""Condition and intervention mentions: rankings, hierarchy matches,
roll-ups through the hierarchy and co-occurring pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialwise.operators.hierarchy import ancestor_closure, rollup_all_levels
from trialwise.operators.joins import broadcast_if_small, flag_membership
from trialwise.functions.text import split_literal
from trialwise.operators.lists import distinct_items, item_counts
from trialwise.operators.pairs import unordered_pairs
from trialwise.operators.ranking import exclude_top_row, first_row, top_k, top_k_per_group
from trialwise.plans import registry
from trialwise.sources.tables import data_rows, snapshot

_DATA = "NOT coalesce(lower(id) = 'id', false)"
_ITEMS = f"""(SELECT unnest(string_split(conditions, ',')) AS condition FROM trials
      WHERE snapshot_year = 2021 AND {_DATA})"""
_EDGE_SPACE = r"'^[\s\p{Z}\x0B\x85]+|[\s\p{Z}\x0B\x85]+$'"


def condition_counts(trials: DataFrame, snapshot_year: int = 2021) -> DataFrame:
    """(condition, n) over a snapshot: untrimmed items, empty items counted."""
    return item_counts(snapshot(trials, snapshot_year), "conditions", "condition")


def most_common_condition(trials: DataFrame, snapshot_year: int = 2021) -> DataFrame:
    return first_row(condition_counts(trials, snapshot_year), "n", "condition")


MOST_COMMON_CONDITION_SQL = f"""
SELECT condition, count(*) AS n FROM {_ITEMS} GROUP BY condition ORDER BY n DESC, condition LIMIT 1
"""


def condition_counts_without_top(trials: DataFrame, snapshot_year: int = 2021) -> DataFrame:
    """Every item's count except the single top-ranked item, whatever it is."""
    rest = exclude_top_row(condition_counts(trials, snapshot_year), "n", "condition")
    return rest.orderBy(F.col("n").desc(), F.col("condition").asc_nulls_last())


CONDITION_COUNTS_WITHOUT_TOP_SQL = f"""
SELECT condition, n FROM (SELECT condition, count(*) AS n FROM {_ITEMS} GROUP BY condition)
ORDER BY n DESC, condition OFFSET 1
"""


def top_conditions_trimmed(trials: DataFrame, snapshot_year: int = 2021, k: int = 5) -> DataFrame:
    """Ranking of items after trimming surrounding white space; empty items dropped."""
    return registry.top_conditions(trials, snapshot_year, k, trim=True, drop_empty=True)


TOP_CONDITIONS_TRIMMED_SQL = f"""
SELECT condition, count(*) AS n
FROM (SELECT regexp_replace(condition, {_EDGE_SPACE}, '', 'g') AS condition FROM {_ITEMS})
WHERE condition <> ''
GROUP BY condition ORDER BY n DESC, condition LIMIT 5
"""


def top_conditions_by_snapshot(trials: DataFrame, k: int = 5) -> DataFrame:
    """The k most mentioned items within every snapshot year, ranked 1..k."""
    counts = item_counts(data_rows(trials), "conditions", "condition", by=["snapshot_year"])
    ranked = top_k_per_group(counts, ["snapshot_year"], k, "n", "condition", rank_col="rank")
    return ranked.select("snapshot_year", F.col("rank").cast("int"), "condition", "n")


TOP_CONDITIONS_BY_SNAPSHOT_SQL = f"""
SELECT snapshot_year, CAST(rank AS INTEGER) AS rank, condition, n FROM (
  SELECT snapshot_year, condition, n,
         row_number() OVER (PARTITION BY snapshot_year ORDER BY n DESC, condition) AS rank
  FROM (SELECT snapshot_year, condition, count(*) AS n
        FROM (SELECT snapshot_year, unnest(string_split(conditions, ',')) AS condition FROM trials WHERE {_DATA})
        GROUP BY ALL))
WHERE rank <= 5
"""


def mesh_terms(mesh: DataFrame) -> DataFrame:
    """Distinct term names of the hierarchy (a bounded lookup)."""
    return mesh.select("term").distinct()


def unmatched_conditions_top(trials: DataFrame, mesh: DataFrame, snapshot_year: int = 2021, k: int = 20) -> DataFrame:
    """Most mentioned non-empty items that equal no hierarchy term."""
    counts = item_counts(snapshot(trials, snapshot_year), "conditions", "condition", drop_empty=True)
    terms = broadcast_if_small(mesh_terms(mesh))
    unmatched = counts.join(terms, counts["condition"] == terms["term"], "left_anti")
    return top_k(unmatched, k, "n", "condition")


UNMATCHED_CONDITIONS_TOP_SQL = f"""
SELECT condition, count(*) AS n FROM {_ITEMS} c
WHERE condition <> '' AND NOT EXISTS (SELECT 1 FROM mesh m WHERE m.term = c.condition)
GROUP BY condition ORDER BY n DESC, condition LIMIT 20
"""


def mesh_match_rate_by_snapshot(trials: DataFrame, mesh: DataFrame) -> DataFrame:
    """Per snapshot year: non-empty mentions, those equal to some term, and the rate.

    Rows without mentions still yield a NULL item (explode_outer), so every
    year with data rows gets a row from the same single scan.
    """
    items = data_rows(trials).select(
        "snapshot_year", F.explode_outer(split_literal("conditions", ",")).alias("item")
    ).select("snapshot_year", F.nullif(F.col("item"), F.lit("")).alias("condition"))
    counts = items.groupBy("snapshot_year", "condition").agg(F.count("condition").alias("n"))
    flagged = flag_membership(counts, "condition", broadcast_if_small(mesh_terms(mesh)), "term", "hit")
    per_year = flagged.groupBy("snapshot_year").agg(
        F.sum("n").cast("long").alias("n_mentions"),
        F.sum(F.when(F.col("hit"), F.col("n")).otherwise(0)).cast("long").alias("n_matched"),
    )
    return per_year.withColumn(
        "match_rate", F.when(F.col("n_mentions") > 0, F.col("n_matched") / F.col("n_mentions"))
    ).orderBy("snapshot_year")


MESH_MATCH_RATE_BY_SNAPSHOT_SQL = f"""
WITH y AS (SELECT DISTINCT snapshot_year FROM trials WHERE {_DATA}),
m AS (SELECT snapshot_year, c FROM (SELECT snapshot_year, unnest(string_split(conditions, ',')) AS c
                                    FROM trials WHERE {_DATA}) WHERE c <> ''),
s AS (SELECT snapshot_year, count(*) AS n_mentions,
             count(*) FILTER (WHERE c IN (SELECT term FROM mesh)) AS n_matched FROM m GROUP BY 1)
SELECT y.snapshot_year, coalesce(n_mentions, 0) AS n_mentions, coalesce(n_matched, 0) AS n_matched,
       CASE WHEN n_mentions > 0 THEN n_matched / n_mentions END AS match_rate
FROM y LEFT JOIN s USING (snapshot_year) ORDER BY 1
"""


def mesh_root_counts(mesh: DataFrame, root_len: int = 3) -> DataFrame:
    """Codes and distinct terms per root of the term table."""
    counts = mesh.groupBy(F.left(F.col("tree"), F.lit(root_len)).alias("root")).agg(
        F.count(F.lit(1)).alias("n_codes"), F.count_distinct("term").alias("n_terms")
    )
    return counts.orderBy(F.col("n_codes").desc(), F.col("root").asc_nulls_last())


MESH_ROOT_COUNTS_SQL = """
SELECT left(tree, 3) AS root, count(*) AS n_codes, count(DISTINCT term) AS n_terms
FROM mesh GROUP BY 1 ORDER BY n_codes DESC, root NULLS LAST
"""


def _code_copies(mesh: DataFrame, root_len: int | None = None) -> DataFrame:
    """Mesh rows with a tree, counted per (term, tree) or (term, root)."""
    rows = mesh.where(F.col("tree").isNotNull())
    code = F.col("tree") if root_len is None else F.left(F.col("tree"), F.lit(root_len))
    return rows.groupBy("term", code.alias("code")).agg(F.count(F.lit(1)).alias("copies"))


def sponsor_root_breadth(
    trials: DataFrame, mesh: DataFrame, snapshot_year: int = 2021, k: int = 10, root_len: int = 3
) -> DataFrame:
    """Sponsors ranked by distinct hierarchy roots reached, then matches."""
    rows = snapshot(trials, snapshot_year).where(F.col("sponsor").isNotNull())
    mentions = item_counts(rows, "conditions", "term", by=["sponsor"])
    roots = broadcast_if_small(_code_copies(mesh, root_len))
    matched = mentions.join(roots, "term")
    per_sponsor = matched.groupBy("sponsor").agg(
        F.count_distinct("code").alias("n_roots"), F.sum(F.col("n") * F.col("copies")).alias("n_matches")
    )
    return top_k(per_sponsor, k, ["n_roots", "n_matches"], "sponsor")


SPONSOR_ROOT_BREADTH_SQL = f"""
SELECT sponsor, count(DISTINCT left(tree, 3)) AS n_roots, count(*) AS n_matches
FROM (SELECT sponsor, unnest(string_split(conditions, ',')) AS term FROM trials
      WHERE snapshot_year = 2021 AND {_DATA} AND sponsor IS NOT NULL) c
JOIN mesh USING (term)
WHERE tree IS NOT NULL
GROUP BY sponsor ORDER BY n_roots DESC, n_matches DESC, sponsor LIMIT 10
"""


def mesh_ancestor_closure(mesh: DataFrame) -> DataFrame:
    return ancestor_closure(mesh)


MESH_ANCESTOR_CLOSURE_SQL = """
WITH codes AS (SELECT DISTINCT tree FROM mesh WHERE tree IS NOT NULL),
p AS (SELECT tree, string_split(tree, '.') AS parts FROM codes),
a AS (SELECT tree, parts, unnest(range(1, len(parts))) AS i FROM p)
SELECT tree, array_to_string(parts[1:i], '.') AS ancestor, CAST(len(parts) - i AS INTEGER) AS distance,
       array_to_string(parts[1:i], '.') IN (SELECT tree FROM codes) AS in_mesh
FROM a
"""


def condition_counts_all_levels(trials: DataFrame, mesh: DataFrame, snapshot_year: int = 2021) -> DataFrame:
    """Matches per code (n_direct) and including all descendants (n_total)."""
    items = item_counts(snapshot(trials, snapshot_year), "conditions", "term")
    codes = broadcast_if_small(_code_copies(mesh))
    direct = (
        items.join(codes, "term")
        .groupBy("code")
        .agg(F.sum(F.col("n") * F.col("copies")).alias("n_direct"))
    )
    return rollup_all_levels(direct, "code", "n_direct").where(F.col("n_total") > 0)


CONDITION_COUNTS_ALL_LEVELS_SQL = f"""
WITH d AS (
  SELECT tree AS code, count(*) AS n_direct
  FROM (SELECT unnest(string_split(conditions, ',')) AS term FROM trials
        WHERE snapshot_year = 2021 AND {_DATA}) c
  JOIN mesh USING (term) WHERE tree IS NOT NULL GROUP BY tree),
p AS (SELECT code, n_direct, string_split(code, '.') AS parts FROM d),
up AS (SELECT array_to_string(parts[1:i], '.') AS code, n_direct
       FROM (SELECT parts, n_direct, unnest(range(1, len(parts) + 1)) AS i FROM p))
SELECT u.code, CAST(coalesce(d.n_direct, 0) AS BIGINT) AS n_direct, CAST(sum(u.n_direct) AS BIGINT) AS n_total
FROM up u LEFT JOIN d ON d.code = u.code
GROUP BY u.code, d.n_direct HAVING sum(u.n_direct) > 0
"""


def condition_cooccurrence_top(trials: DataFrame, snapshot_year: int = 2021, k: int = 20) -> DataFrame:
    """The k pairs of distinct non-empty items found together in most records.

    Records with the same item set are counted together before pairs are
    generated, so repeated lists expand only once.
    """
    lists = snapshot(trials, snapshot_year).select(distinct_items("conditions").alias("items"))
    weighted = lists.where(F.size("items") >= 2).groupBy("items").agg(F.count(F.lit(1)).alias("w"))
    pairs = weighted.select(F.inline(unordered_pairs("items")), "w")
    counts = pairs.groupBy(F.col("a").alias("item_a"), F.col("b").alias("item_b")).agg(F.sum("w").alias("n"))
    return top_k(counts, k, "n", ["item_a", "item_b"])


CONDITION_COOCCURRENCE_TOP_SQL = f"""
WITH r AS (SELECT row_number() OVER () AS rid,
                  list_distinct(list_filter(string_split(conditions, ','), lambda x: x <> '')) AS items
           FROM trials WHERE snapshot_year = 2021 AND {_DATA}),
e AS (SELECT rid, unnest(items) AS item FROM r)
SELECT a.item AS item_a, b.item AS item_b, count(*) AS n
FROM e a JOIN e b ON a.rid = b.rid AND a.item < b.item
GROUP BY 1, 2 ORDER BY n DESC, item_a, item_b LIMIT 20
"""


def intervention_condition_pairs_top(trials: DataFrame, snapshot_year: int = 2021, k: int = 10) -> DataFrame:
    """The k (intervention, condition) pairs found together in most records."""
    rows = snapshot(trials, snapshot_year).select(
        distinct_items("interventions").alias("iv"), distinct_items("conditions").alias("cd")
    )
    rows = rows.where((F.size("iv") > 0) & (F.size("cd") > 0))
    weighted = rows.groupBy("iv", "cd").agg(F.count(F.lit(1)).alias("w"))
    pairs = weighted.select(F.explode("iv").alias("intervention"), "cd", "w").select(
        "intervention", F.explode("cd").alias("condition"), "w"
    )
    counts = pairs.groupBy("intervention", "condition").agg(F.sum("w").alias("n"))
    return top_k(counts, k, "n", ["intervention", "condition"])


INTERVENTION_CONDITION_PAIRS_TOP_SQL = f"""
WITH r AS (SELECT row_number() OVER () AS rid,
                  list_distinct(list_filter(string_split(interventions, ','), lambda x: x <> '')) AS iv,
                  list_distinct(list_filter(string_split(conditions, ','), lambda x: x <> '')) AS cd
           FROM trials WHERE snapshot_year = 2021 AND {_DATA}),
i AS (SELECT rid, unnest(iv) AS intervention FROM r),
c AS (SELECT rid, unnest(cd) AS condition FROM r)
SELECT intervention, condition, count(*) AS n FROM i JOIN c USING (rid)
GROUP BY 1, 2 ORDER BY n DESC, intervention, condition LIMIT 10
"""
