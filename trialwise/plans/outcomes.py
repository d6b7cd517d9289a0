"""Studies over time, from the days they really ended and the condition lists
they filed later: how long studies go on before they stop, how many run in each
month, which ones are overdue, and stop rates per disease area and year."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialwise.functions.dates import date_ordinal, month_ordinal, ordinal_date, start_month_ordinal
from trialwise.functions.text import split_literal
from trialwise.operators.joins import broadcast_if_small
from trialwise.operators.records import pick_one, record_per_snapshot, record_tiebreak
from trialwise.plans.history import CURRENT_STUDY_STATE_SQL, PER_YEAR_SQL, current_study_state, study_rows
from trialwise.plans.registry import STOPPED_STATUSES

ONGOING_STATUSES = ("Not yet recruiting", "Recruiting", "Active, not recruiting")


def study_ends(outcomes: DataFrame) -> DataFrame:
    """Each study's end (study_id, outcome, ended_on): of the reports that name
    a day the one filed last, then the one with the largest outcome_id."""
    last = F.max_by(F.struct("outcome", "ended_on"), F.struct("reported_on", "outcome_id"))
    ends = outcomes.where("ended_on IS NOT NULL").groupBy("study_id").agg(last.alias("end"))
    return ends.select("study_id", "end.outcome", "end.ended_on")


def time_to_stop_by_type(trials: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Share of each type's studies not stopped after so many months.

    A study that completes, or is last seen running in December of its newest
    snapshot, leaves the studies at risk without having stopped.  Studies are
    counted per type and number of months first, so the running sums and products
    see one row per month, however many studies a type has.
    """
    studies = current_study_state(trials).select("id", "type", "snapshot_year", start_month_ordinal("start_date").alias("start"))
    rows = studies.where("start IS NOT NULL").join(study_ends(outcomes), F.col("id") == F.col("study_id"), "left")
    last_seen = F.col("snapshot_year") * 12 + 11
    ended = F.coalesce(date_ordinal("ended_on") <= last_seen, F.lit(False))
    left = rows.select(
        "type",
        (F.when(ended, date_ordinal("ended_on")).otherwise(last_seen) - F.col("start")).cast("int").alias("months"),
        (ended & F.col("outcome").isin(*STOPPED_STATUSES)).alias("stopped"),
    ).where("months >= 0")
    counts = left.groupBy("type", "months").agg(F.count("*").alias("n_left"), F.count_if("stopped").alias("n_stopped"))
    later = Window.partitionBy("type").orderBy(F.col("months").desc())
    stops = counts.withColumn("n_at_risk", F.sum("n_left").over(later)).where("n_stopped > 0")
    earlier = Window.partitionBy("type").orderBy("months")
    share = F.product(1 - F.col("n_stopped") / F.col("n_at_risk")).over(earlier)
    return stops.select("type", "months", "n_at_risk", "n_stopped", share.alias("share_left"))


_START = """CASE
    WHEN regexp_full_match(start_date, '(?i)(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec) [0-9]{4}')
      THEN strptime('1 ' || start_date, '%d %b %Y')::DATE
    WHEN regexp_full_match(start_date, '(?i)[a-z]{3,9} [0-9]{1,2}, [0-9]{4}')
      THEN date_trunc('month', try_strptime(start_date, '%B %d, %Y'))::DATE END"""
_COMPLETION = """CASE
    WHEN regexp_full_match(completion, '(?i)(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec) [0-9]{4}')
      THEN strptime('1 ' || completion, '%d %b %Y')::DATE END"""
_STUDIES = f"""state AS ({CURRENT_STUDY_STATE_SQL}),
ends AS (SELECT study_id, outcome, ended_on FROM study_outcomes WHERE ended_on IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY study_id ORDER BY reported_on DESC, outcome_id DESC) = 1),
studies AS (SELECT state.*, outcome, ended_on, {_START} AS first_month, {_COMPLETION} AS planned
            FROM state LEFT JOIN ends ON study_id = id)"""

TIME_TO_STOP_BY_TYPE_SQL = f"""
WITH {_STUDIES},
t AS (SELECT type, make_date(snapshot_year, 12, 31) AS seen, coalesce(ended_on <= seen, false) AS ended,
             date_diff('month', first_month, CASE WHEN ended THEN ended_on ELSE seen END) AS months,
             ended AND outcome IN ('Terminated', 'Withdrawn') AS stopped
      FROM studies WHERE first_month IS NOT NULL),
n AS (SELECT type, months, count(*) AS n_left, count(*) FILTER (WHERE stopped) AS n_stopped
      FROM t WHERE months >= 0 GROUP BY ALL),
r AS (SELECT *, CAST(sum(n_left) OVER (PARTITION BY type ORDER BY months DESC) AS BIGINT) AS n_at_risk FROM n)
SELECT type, CAST(months AS INTEGER) AS months, n_at_risk, n_stopped,
       list_reduce(list(1 - n_stopped / n_at_risk) OVER (PARTITION BY type ORDER BY months),
                   lambda a, b: a * b) AS share_left
FROM r WHERE n_stopped > 0
"""


def study_spans(trials: DataFrame, outcomes: DataFrame, *columns: str) -> DataFrame:
    """The first and last month in which each study runs, beside ``columns`` of its
    record; withdrawn studies and those without a readable span are left out."""
    read = dict.fromkeys(["id", "status", "start_date", "completion", *columns])
    studies = current_study_state(trials, *read).where(~F.col("status").eqNullSafe("Withdrawn"))
    return (
        studies.join(study_ends(outcomes), F.col("id") == F.col("study_id"), "left")
        .select(
            *columns,
            start_month_ordinal("start_date").alias("first"),
            F.coalesce(date_ordinal("ended_on"), month_ordinal("completion")).alias("last"),
        )
        .where("first <= last")
    )


def running_studies_by_month(trials: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Studies of each type running, starting and ending in every month.

    Starts and ends are counted per month and summed along the calendar, so a
    study adds two counts, however long it runs; months in which nothing starts or
    ends repeat the count before them.
    """
    spans = study_spans(trials, outcomes, "type")
    spans = spans.groupBy("type", "first", "last").agg(F.count("*").alias("n"))
    zero = F.lit(0).cast("long")
    edges = F.array(
        F.struct(F.col("first").alias("at"), F.col("n").alias("n_started"), zero.alias("n_ended")),
        F.struct(F.col("last").alias("at"), zero.alias("n_started"), F.col("n").alias("n_ended")),
    )
    per_month = spans.select("type", F.inline(edges)).groupBy("type", "at").agg(
        F.sum("n_started").alias("n_started"), F.sum("n_ended").alias("n_ended")
    )
    calendar = Window.partitionBy("type").orderBy("at")
    swept = per_month.withColumn("go_on", F.sum(F.col("n_started") - F.col("n_ended")).over(calendar)).withColumn(
        "next", F.lead("at").over(calendar)
    )
    event = F.array(F.struct("at", (F.col("go_on") + F.col("n_ended")).alias("n_running"), "n_started", "n_ended"))
    quiet = F.transform(
        F.sequence(F.col("at") + 1, F.col("next") - 1),
        lambda m: F.struct(m.alias("at"), F.col("go_on").alias("n_running"), zero.alias("n_started"), zero.alias("n_ended")),
    )
    months = F.when((F.col("go_on") > 0) & (F.col("next") > F.col("at") + 1), F.concat(event, quiet)).otherwise(event)
    out = swept.select("type", F.inline(months))
    return out.select(ordinal_date("at").alias("month"), "type", "n_running", "n_started", "n_ended").orderBy(
        "month", F.col("type").asc_nulls_last()
    )


STUDY_SPANS_SQL = f"""{_STUDIES},
spans AS (SELECT *, coalesce(date_trunc('month', ended_on)::DATE, planned) AS last_month
          FROM studies WHERE status IS DISTINCT FROM 'Withdrawn' AND first_month <= last_month)"""
RUNNING_STUDIES_BY_MONTH_SQL = f"""
WITH {STUDY_SPANS_SQL},
m AS (SELECT type, first_month, last_month,
             unnest(generate_series(first_month, last_month, INTERVAL 1 MONTH))::DATE AS month
      FROM spans)
SELECT month, type, count(*) AS n_running, count(*) FILTER (WHERE month = first_month) AS n_started,
       count(*) FILTER (WHERE month = last_month) AS n_ended
FROM m GROUP BY month, type ORDER BY month, type NULLS LAST
"""


def overdue_studies(trials: DataFrame, snapshot_year: int = 2021) -> DataFrame:
    """Studies of a snapshot still reported as ongoing in December though their
    planned completion lies months back, longest overdue first."""
    rows = study_rows(trials).where(F.col("snapshot_year") == snapshot_year)
    late = F.lit(snapshot_year * 12 + 11) - month_ordinal("completion")
    picked = pick_one(rows, ["id"], record_tiebreak()).where(F.col("status").isin(*ONGOING_STATUSES))
    out = picked.select("id", "sponsor", "status", "completion", late.cast("int").alias("months_overdue"))
    return out.where("months_overdue > 0").orderBy(F.col("months_overdue").desc(), "id")


OVERDUE_STUDIES_SQL = f"""
WITH {PER_YEAR_SQL},
o AS (SELECT id, sponsor, status, completion, {_COMPLETION} AS planned FROM rec
      WHERE snapshot_year = 2021 AND status IN ('Not yet recruiting', 'Recruiting', 'Active, not recruiting'))
SELECT id, sponsor, status, completion, CAST(date_diff('month', planned, DATE '2021-12-31') AS INTEGER) AS months_overdue
FROM o WHERE planned < DATE '2021-12-01' ORDER BY months_overdue DESC, id
"""


def conditions_in_force(records: DataFrame, revisions: DataFrame) -> DataFrame:
    """Replace the conditions of yearly records by the study's newest revision
    filed by the end of that year, if there is one.

    Records and revisions of a study are laid out on one time line, on which each
    record looks back at the last revision; a study's rows meet in one place once.
    """
    year_end = F.make_date("snapshot_year", F.lit(12), F.lit(31))
    seen = records.select(F.struct(*records.columns).alias("rec"), "id", year_end.alias("day"))
    filed = revisions.select(
        F.col("study_id").alias("id"), F.col("revised_on").alias("day"), "revision_id", F.struct("conditions").alias("filed")
    )
    line = Window.partitionBy("id").orderBy("day", F.col("revision_id").asc_nulls_last())
    newest = F.last("filed", ignorenulls=True).over(line.rowsBetween(Window.unboundedPreceding, 0))
    rows = seen.unionByName(filed, allowMissingColumns=True).withColumn("newest", newest).where("rec IS NOT NULL")
    known = F.when(F.col("newest").isNotNull(), F.col("newest.conditions")).otherwise(F.col("rec.conditions"))
    return rows.select(*[known.alias(c) if c == "conditions" else F.col(f"rec.{c}") for c in records.columns])


def root_stop_rate_trend(trials: DataFrame, mesh: DataFrame, revisions: DataFrame, root_len: int = 3) -> DataFrame:
    """Studies, stopped studies and studies new to each hierarchy root per
    snapshot year, by the conditions in force that year."""
    records = record_per_snapshot(study_rows(trials), cluster_by_id=True).select("id", "snapshot_year", "status", "conditions")
    terms = (
        mesh.where("tree IS NOT NULL")
        .groupBy("term")
        .agg(F.collect_set(F.left("tree", F.lit(root_len))).alias("term_roots"))
    )
    items = conditions_in_force(records, revisions).select(
        "id",
        "snapshot_year",
        F.coalesce(F.col("status").isin(*STOPPED_STATUSES), F.lit(False)).alias("stopped"),
        F.explode_outer(F.array_distinct(split_literal("conditions", ","))).alias("item"),
    )
    found = items.join(broadcast_if_small(terms), F.col("item") == F.col("term"), "left")
    roots = found.groupBy("id", "snapshot_year", "stopped").agg(
        F.array_distinct(F.flatten(F.collect_list("term_roots"))).alias("roots")
    )
    years = Window.partitionBy("id").orderBy("snapshot_year")
    before = F.when(F.lag("snapshot_year").over(years) == F.col("snapshot_year") - 1, F.lag("roots").over(years))
    mentions = roots.withColumn("before", before).select("snapshot_year", "stopped", "before", F.explode("roots").alias("root"))
    counts = mentions.groupBy("snapshot_year", "root").agg(
        F.count("*").alias("n_studies"),
        F.count_if("stopped").alias("n_stopped"),
        F.count_if(~F.array_contains("before", F.col("root"))).alias("n_moved_in"),
    )
    rates = counts.withColumn("stop_rate", F.col("n_stopped") / F.col("n_studies"))
    trend = Window.partitionBy("root").orderBy("snapshot_year")
    last_rate = F.when(F.lag("snapshot_year").over(trend) == F.col("snapshot_year") - 1, F.lag("stop_rate").over(trend))
    return rates.select(
        "snapshot_year", "root", "n_studies", "n_stopped", "stop_rate", "n_moved_in", (F.col("stop_rate") - last_rate).alias("change")
    )


ROOT_STOP_RATE_TREND_SQL = f"""
WITH {PER_YEAR_SQL},
v AS (SELECT rec.id, snapshot_year, status, revision_id, CASE WHEN revision_id IS NULL THEN rec.conditions ELSE r.conditions END AS c
      FROM rec LEFT JOIN condition_revisions r ON study_id = id AND revised_on <= make_date(snapshot_year, 12, 31)
      QUALIFY row_number() OVER (PARTITION BY id, snapshot_year ORDER BY revised_on DESC, revision_id DESC) = 1),
i AS (SELECT id, snapshot_year, status, unnest(string_split(c, ',')) AS term FROM v),
m AS (SELECT DISTINCT id, snapshot_year, status, left(tree, 3) AS root FROM i JOIN mesh USING (term) WHERE tree IS NOT NULL),
n AS (SELECT snapshot_year, root, count(*) AS n_studies, count(*) FILTER (WHERE status IN ('Withdrawn', 'Terminated')) AS n_stopped,
             count(*) FILTER (WHERE EXISTS (SELECT 1 FROM rec p WHERE p.id = m.id AND p.snapshot_year = m.snapshot_year - 1)
                 AND NOT EXISTS (SELECT 1 FROM m p WHERE p.id = m.id AND p.snapshot_year = m.snapshot_year - 1 AND p.root = m.root)) AS n_moved_in
      FROM m GROUP BY ALL)
SELECT n.snapshot_year, n.root, n.n_studies, n.n_stopped, n.n_stopped / n.n_studies AS stop_rate, n.n_moved_in,
       n.n_stopped / n.n_studies - p.n_stopped / p.n_studies AS change
FROM n LEFT JOIN n p ON p.root = n.root AND p.snapshot_year = n.snapshot_year - 1
"""
