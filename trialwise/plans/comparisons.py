"""Studies compared with each other: which ones compete for the same patients,
which were registered twice, and which sponsors stop more studies than their mix of
work explains."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialwise.functions.dates import start_month_ordinal
from trialwise.functions.text import name_key, split_literal
from trialwise.operators.graph import bipartite_components, cut_lineage
from trialwise.operators.joins import broadcast_if_small
from trialwise.operators.lists import distinct_keys
from trialwise.operators.records import pick_one, record_tiebreak
from trialwise.plans.history import CURRENT_STUDY_STATE_SQL, PER_YEAR_SQL, current_study_state, study_rows
from trialwise.plans.outcomes import STUDY_SPANS_SQL, study_spans
from trialwise.plans.registry import STOPPED_STATUSES
from trialwise.plans.sponsors import KEY_SQL

ENDED_STATUSES = ("Completed", *STOPPED_STATUSES)


def competing_studies(trials: DataFrame, outcomes: DataFrame) -> DataFrame:
    """For every study and condition, the other studies of the condition that run in one
    of the same months, and how many of them run at once at most.

    No pairs of studies are built.  Per condition, the calendar of starts and ends tells
    both figures for each distinct run (first and last month), however many studies share
    it: rivals are all that start by its end less those that end before its start, and the
    most at once occur in a month in which a study starts.

    What a study runs for is stored once, since the calendar, the distinct runs and the
    result all start from it.
    """
    listed = F.explode(distinct_keys("conditions")).alias("condition")
    runs = cut_lineage(study_spans(trials, outcomes, "id", "conditions").select("id", listed, "first", "last"))
    edges = F.array(
        F.struct(F.col("first").alias("at"), F.lit(1).alias("starts"), F.lit(0).alias("ends")),
        F.struct(F.col("last").alias("at"), F.lit(0).alias("starts"), F.lit(1).alias("ends")),
    )
    months = runs.select("condition", F.inline(edges)).groupBy("condition", "at").agg(
        F.sum("starts").alias("starts"), F.sum("ends").alias("ends")
    )
    calendar = Window.partitionBy("condition").orderBy("at")
    month = F.struct("at", F.sum("starts").over(calendar).alias("started"), (F.sum("ends").over(calendar) - F.col("ends")).alias("gone"))
    calendars = months.select("condition", month.alias("month")).groupBy("condition").agg(
        F.array_sort(F.collect_list("month")).alias("months")  # at most the months of the calendar
    )
    own = F.filter("months", lambda m: m["at"].between(F.col("first"), F.col("last")))
    spans = runs.select("condition", "first", "last").distinct()
    counted = spans.join(calendars, "condition").select("condition", "first", "last", own.alias("own")).select(
        "condition",
        "first",
        "last",
        (F.element_at("own", -1)["started"] - F.element_at("own", 1)["gone"] - 1).alias("n_rivals"),
        (F.array_max(F.transform("own", lambda m: m["started"] - m["gone"])) - 1).alias("peak_rivals"),
    )
    return runs.join(counted, ["condition", "first", "last"]).select("id", "condition", "n_rivals", "peak_rivals")


COMPETING_STUDIES_SQL = f"""
WITH {STUDY_SPANS_SQL},
c AS (SELECT DISTINCT id, first_month, last_month, {KEY_SQL.format(c='item')} AS condition
      FROM (SELECT *, unnest(string_split(conditions, ',')) AS item FROM spans) WHERE {KEY_SQL.format(c='item')} <> ''),
m AS (SELECT *, unnest(generate_series(first_month, last_month, INTERVAL 1 MONTH)) AS month FROM c),
p AS (SELECT id, condition, max(n) - 1 AS peak_rivals
      FROM m JOIN (SELECT condition, month, count(*) AS n FROM m GROUP BY ALL) USING (condition, month) GROUP BY ALL),
r AS (SELECT a.id, a.condition, count(*) - 1 AS n_rivals
      FROM c a JOIN c b ON a.condition = b.condition AND a.first_month <= b.last_month AND b.first_month <= a.last_month
      GROUP BY ALL)
SELECT id, condition, n_rivals, peak_rivals FROM r JOIN p USING (id, condition)
"""


def double_registrations(trials: DataFrame) -> DataFrame:
    """Groups of studies of one sponsor that start in the same month and share at least
    half of their conditions and interventions, directly or through others.

    Studies with equal lists are one set, linked without comparing them.  Two sets that
    share half of their items share one of the rarest of each: those left when just under
    half of its items, the most frequent, are taken away.  Only sets that meet there, and
    differ at most twofold in size, are compared in full.
    """
    tagged = [F.transform(distinct_keys(c), lambda k, c=c: F.concat(F.lit(f"{c}:"), k)) for c in ("conditions", "interventions")]
    found = current_study_state(trials).select(
        "id", name_key("sponsor").alias("sponsor"), start_month_ordinal("start_date").alias("month"), F.array_sort(F.concat(*tagged)).alias("items")
    )
    studies = cut_lineage(found.where("sponsor IS NOT NULL AND month IS NOT NULL AND size(items) > 0"))
    place = ["sponsor", "month", "items"]
    sets = cut_lineage(studies.groupBy(*place).agg(F.min("id").alias("node"), F.count("*").alias("n")))

    listed = sets.select("node", "sponsor", "month", F.size("items").alias("size"), F.explode("items").alias("item"))
    frequency = listed.groupBy("item").agg(F.count("*").alias("n_sets"))
    by_rarity = F.array_sort(F.collect_list(F.struct("n_sets", "item")))
    ranked = listed.join(frequency, "item").groupBy("node", "sponsor", "month", "size").agg(by_rarity.alias("ranked"))
    rare = F.slice("ranked", F.lit(1), F.floor(F.col("size") / 2).cast("int") + 1)
    heads = ranked.select("node", "sponsor", "month", "size", F.explode(F.transform(rare, lambda r: r["item"])).alias("item"))
    a, b = heads.alias("a"), heads.alias("b")
    meet = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("sponsor", "month", "item")]
    near = (F.col("a.size") <= F.col("b.size") * 2) & (F.col("b.size") <= F.col("a.size") * 2)
    pairs = a.join(b, [*meet, F.col("a.node") < F.col("b.node"), near]).select(F.col("a.node").alias("x"), F.col("b.node").alias("y")).distinct()
    both = pairs.join(sets.select(F.col("node").alias("x"), F.col("items").alias("xs")), "x").join(
        sets.select(F.col("node").alias("y"), F.col("items").alias("ys")), "y"
    )
    links = both.where(F.size(F.array_intersect("xs", "ys")) * 2 >= F.size(F.array_union("xs", "ys")))

    ends = links.select(F.explode(F.array("x", "y")).alias("node"), F.col("x").alias("link"))
    groups = sets.join(bipartite_components(ends, "node", "link"), "node", "left").select(
        *place, "n", F.coalesce("label", "node").alias("group_id")
    )
    sizes = groups.groupBy("group_id").agg(F.sum("n").alias("group_size")).where("group_size > 1")
    return studies.join(groups.join(sizes, "group_id"), place).select("id", "group_id", "group_size")


DOUBLE_REGISTRATIONS_SQL = f"""
WITH RECURSIVE state AS ({CURRENT_STUDY_STATE_SQL}),
s AS (SELECT id, {KEY_SQL.format(c='sponsor')} AS sponsor, date_trunc('month', coalesce(
               try_strptime(CASE WHEN regexp_full_match(start_date, '(?i)[a-z]{{3}} [0-9]{{4}}') THEN '1 ' || start_date END, '%d %b %Y'),
               try_strptime(CASE WHEN regexp_full_match(start_date, '(?i)[a-z]{{3,9}} [0-9]{{1,2}}, [0-9]{{4}}') THEN start_date END, '%B %d, %Y'))) AS month,
             list_distinct(list_concat(
               ['c' || {KEY_SQL.format(c='x')} for x in coalesce(string_split(conditions, ','), [])],
               ['i' || {KEY_SQL.format(c='x')} for x in coalesce(string_split(interventions, ','), [])])) AS l
      FROM state WHERE sponsor IS NOT NULL),
i AS (SELECT id, sponsor, month, list_filter(l, lambda x: length(x) > 1) AS items FROM s WHERE month IS NOT NULL),
links AS (SELECT a.id AS x, b.id AS y FROM i a JOIN i b ON a.sponsor = b.sponsor AND a.month = b.month AND a.id <> b.id
          WHERE len(list_intersect(a.items, b.items)) > 0
            AND len(list_intersect(a.items, b.items)) * 2 >= len(list_distinct(list_concat(a.items, b.items)))),
reach AS (SELECT x, x AS y FROM links UNION SELECT reach.x, links.y FROM reach JOIN links ON reach.y = links.x)
SELECT x AS id, min(y) AS group_id, count(*) AS group_size FROM reach GROUP BY x
"""


def sponsor_stop_rate_adjusted(trials: DataFrame, mesh: DataFrame, snapshot_year: int = 2021) -> DataFrame:
    """Stopped studies of each sponsor beside the number to expect if each of its ended
    studies stopped as often as others of its type and disease areas.

    Studies are counted per sponsor, type and set of hierarchy roots first, so the rates
    and what is expected come from profiles, not from single studies.
    """
    rows = study_rows(trials).where(F.col("snapshot_year") == snapshot_year)
    ended = pick_one(rows, ["id"], record_tiebreak()).where(F.col("status").isin(*ENDED_STATUSES))
    work = ended.groupBy("sponsor", "type", "conditions").agg(
        F.count("*").alias("n"), F.count_if(F.col("status").isin(*STOPPED_STATUSES)).alias("stopped")
    )
    terms = mesh.where("tree IS NOT NULL").groupBy("term").agg(F.collect_set(F.left("tree", F.lit(3))).alias("term_roots"))
    items = work.select("conditions").distinct().select("conditions", F.explode(F.array_distinct(split_literal("conditions"))).alias("item"))
    areas = items.join(broadcast_if_small(terms), F.col("item") == F.col("term")).groupBy("conditions").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("term_roots")))).alias("roots")
    )
    no_area = F.array(F.lit(None).cast("string"))
    profiles = work.join(areas, "conditions", "left").groupBy("sponsor", "type", F.coalesce("roots", no_area).alias("roots")).agg(
        F.sum("n").alias("n"), F.sum("stopped").alias("stopped")
    )
    parts = profiles.select("sponsor", "type", "n", "stopped", (1 / F.size("roots")).alias("weight"), F.posexplode("roots").alias("at", "root"))
    rates = parts.groupBy(F.col("type").alias("t"), F.col("root").alias("r")).agg(
        (F.sum(F.col("weight") * F.col("stopped")) / F.sum(F.col("weight") * F.col("n"))).alias("rate")
    )
    same_group = F.col("type").eqNullSafe(F.col("t")) & F.col("root").eqNullSafe(F.col("r"))
    first = F.col("at") == 0  # each profile counts once, whatever the number of its roots
    return (
        parts.join(broadcast_if_small(rates), same_group)
        .groupBy("sponsor")
        .agg(
            F.sum(F.when(first, F.col("n")).otherwise(0)).alias("n_ended"),
            F.sum(F.when(first, F.col("stopped")).otherwise(0)).alias("n_stopped"),
            F.sum(F.col("n") * F.col("weight") * F.col("rate")).alias("n_expected"),
        )
        .withColumn("ratio", F.when(F.col("n_expected") > 0, F.col("n_stopped") / F.col("n_expected")))
    )


SPONSOR_STOP_RATE_ADJUSTED_SQL = f"""
WITH {PER_YEAR_SQL},
e AS (SELECT id, sponsor, type, conditions, CAST(status <> 'Completed' AS INTEGER) AS stopped FROM rec
      WHERE snapshot_year = 2021 AND status IN ('Completed', 'Terminated', 'Withdrawn')),
m AS (SELECT DISTINCT id, left(tree, 3) AS root
      FROM (SELECT id, unnest(string_split(conditions, ',')) AS term FROM e) JOIN mesh USING (term) WHERE tree IS NOT NULL),
g AS (SELECT e.*, root, 1 / count(*) OVER (PARTITION BY id) AS w FROM e LEFT JOIN m USING (id)),
x AS (SELECT *, sum(w * stopped) OVER (PARTITION BY type, root) / sum(w) OVER (PARTITION BY type, root) AS rate FROM g)
SELECT sponsor, count(DISTINCT id) AS n_ended, count(DISTINCT id) FILTER (WHERE stopped = 1) AS n_stopped,
       sum(w * rate) AS n_expected, CASE WHEN sum(w * rate) > 0 THEN count(DISTINCT id) FILTER (WHERE stopped = 1) / sum(w * rate) END AS ratio
FROM x GROUP BY sponsor
"""
