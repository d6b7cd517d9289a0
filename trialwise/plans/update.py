"""The yearly update: a new snapshot and penalty amendments go into the stored tables,
and a report shows how every ranking of the registry moved."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialwise.operators.graph import cut_lineage
from trialwise.operators.lists import item_counts
from trialwise.operators.ranking import top_k_per_group
from trialwise.plans import history, records, registry
from trialwise.schemas import RECORD_COLUMNS
from trialwise.sources import lines, penalties, store
from trialwise.sources.tables import snapshot

#: The rankings compared, and how many of their first rows are followed.
RANKINGS = {
    "top_conditions": 5,
    "top_condition_roots": 5,
    "top_non_pharma_sponsors": 10,
    "top_offending_companies": 10,
    "top_failed_sponsors": 10,
    "top_interventions": 5,
}


def ranking_counts(trials: DataFrame, mesh: DataFrame, pharma: DataFrame, snapshot_year: int) -> DataFrame:
    """What all rankings of one snapshot rank: analysis, label and n, without a cut."""
    rows = snapshot(trials, snapshot_year)
    counts = {
        "top_conditions": item_counts(rows, "conditions", "label"),
        "top_condition_roots": registry.root_matches(trials, mesh, snapshot_year),
        "top_non_pharma_sponsors": registry.non_pharma_sponsor_counts(trials, pharma, snapshot_year),
        "top_offending_companies": registry.offending_company_counts(pharma),
        "top_failed_sponsors": registry.failed_sponsor_counts(trials, snapshot_year),
        "top_interventions": item_counts(rows, "interventions", "label", drop_empty=True),
    }
    out = None
    for name, found in counts.items():
        part = found.select(F.lit(name).alias("analysis"), F.col(found.columns[0]).alias("label"), "n")
        out = part if out is None else out.unionByName(part)
    return out


def ranking_moves(old: DataFrame, new: DataFrame) -> DataFrame:
    """Places and counts, in two states of the registry, of all labels that either has
    among its first.

    Only these few labels get a place: the number of rows that don't rank below them.  So
    whole rankings are never sorted, however many labels they hold.
    """
    counts = cut_lineage(old.withColumn("state", F.lit("old")).unionByName(new.withColumn("state", F.lit("new"))))
    first = top_k_per_group(counts, ["state", "analysis"], max(RANKINGS.values()), "n", "label", "position")
    kept = F.create_map(*[F.lit(x) for pair in RANKINGS.items() for x in pair])
    labels = first.where(F.col("position") <= kept[F.col("analysis")]).select("analysis", "label").distinct()
    f, c = F.broadcast(labels).alias("f"), counts.alias("c")  # at most twice the rows followed
    is_followed = (F.col("c.analysis") == F.col("f.analysis")) & F.col("c.label").eqNullSafe(F.col("f.label"))
    followed = F.broadcast(c.join(f, is_followed, "left_semi").select("state", "analysis", "label", "n")).alias("w")
    label_before = F.col("w.label").isNull() | (F.col("c.label") <= F.col("w.label"))
    before = (F.col("c.n") > F.col("w.n")) | ((F.col("c.n") == F.col("w.n")) & label_before)
    same = (F.col("c.state") == F.col("w.state")) & (F.col("c.analysis") == F.col("w.analysis"))
    places = c.join(followed, same & before).groupBy("w.state", "w.analysis", "w.label", "w.n").agg(F.count("*").cast("int").alias("position"))

    def of(state: str, column: str) -> Column:
        return F.max(F.when(F.col("state") == state, F.col(column))).alias(f"{state}_{column}")

    return places.groupBy("analysis", "label").agg(of("old", "position"), of("old", "n"), of("new", "position"), of("new", "n"))


def yearly_update(
    spark: SparkSession,
    trials: DataFrame,
    mesh: DataFrame,
    pharma: DataFrame,
    snapshot_lines: DataFrame,
    penalty_lines: DataFrame,
    root: str,
    old_year: int = 2024,
    new_year: int = 2025,
) -> DataFrame:
    """Take in one delivery and report how the rankings moved since ``old_year``.

    Under ``root`` lie the tables that the update keeps: ``registry`` and ``quarantine``
    for snapshot lines, ``amendments`` and ``amendment_quarantine``, ``validation`` with
    the new snapshot's rule violations, ``current_state``, ``penalties`` and ``report``.
    The report is written last and marks the delivery as done, so that taking it in again
    changes no table; a run that stopped halfway is repeated, which stores nothing twice.
    """
    snapshot_id = lines.delivery_id(snapshot_lines, "line_id", "file_name", "line_no", "line")
    penalty_id = lines.delivery_id(penalty_lines, "line_no", "line")
    both = f"{snapshot_id}-{penalty_id}"
    done = store.committed_attempt(spark, f"{root}/report/delivery={both}")
    if done is not None:
        return spark.read.parquet(done)

    delivered, _ = lines.ingest_lines(snapshot_lines, f"{root}/registry", f"{root}/quarantine")
    arrived = F.lit(None).cast(trials.schema["loaded_at"].dataType)
    new = delivered.select(*RECORD_COLUMNS, "snapshot_year", arrived.alias("loaded_at"))
    lines.stored_once(records.validate_snapshot_records(new), f"{root}/validation", snapshot_id)

    state = store.PartitionedVersions(spark, f"{root}/current_state", "id")
    latest = state.versions.latest()
    if latest is None:  # the first update starts the table from all snapshots at once
        history.store_current_state(state, trials.select(*new.columns).unionByName(new), 0)
    else:
        history.store_current_state(state, new, latest[0] + 1)

    amendments = lines.stored_once(penalties.parse_penalty_lines(penalty_lines), f"{root}/amendments", penalty_id)
    lines.stored_once(penalties.quarantined_penalty_lines(penalty_lines), f"{root}/amendment_quarantine", penalty_id)
    amended = penalties.apply_amendments(spark, pharma, amendments, f"{root}/penalties")

    moves = ranking_moves(ranking_counts(trials, mesh, pharma, old_year), ranking_counts(new, mesh, amended, new_year))
    return lines.stored_once(moves, f"{root}/report", both)


def _ranked(name: str, label: str, rows: str) -> str:
    return f"""SELECT s, '{name}' AS analysis, {label} AS label, count(*) AS n, {RANKINGS[name]} AS k,
  CAST(row_number() OVER (PARTITION BY s ORDER BY count(*) DESC, {label} NULLS LAST) AS INTEGER) AS position FROM {rows} GROUP BY s, {label}"""


_RANKED = "\nUNION ALL ".join(
    [
        _ranked("top_conditions", "c", "items"),
        _ranked("top_condition_roots", "left(tree, 3)", "items JOIN mesh ON term = c"),
        _ranked("top_non_pharma_sponsors", "sponsor", "(SELECT * FROM t WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.s = t.s AND parent_company = sponsor))"),
        _ranked("top_offending_companies", "company", "(SELECT * FROM p WHERE offense_group = 'healthcare-related offenses')"),
        _ranked("top_failed_sponsors", "sponsor", "(SELECT * FROM t WHERE status IN ('Withdrawn', 'Terminated'))"),
        _ranked("top_interventions", "i", "(SELECT s, unnest(string_split(interventions, ',')) AS i FROM t) WHERE i <> ''"),
    ]
)
YEARLY_UPDATE_REPORT_SQL = f"""
WITH t AS (SELECT 'old' AS s, sponsor, status, conditions, interventions FROM trials
           WHERE snapshot_year = 2024 AND NOT coalesce(lower(id) = 'id', false)
           UNION ALL SELECT 'new', sponsor, status, conditions, interventions FROM ({lines.INGEST_SNAPSHOT_LINES_SQL})),
p AS (SELECT 'old' AS s, company, parent_company, offense_group FROM pharma
      UNION ALL SELECT 'new', company, parent_company, offense_group FROM ({penalties.APPLY_PENALTY_AMENDMENTS_SQL})),
items AS (SELECT s, unnest(string_split(conditions, ',')) AS c FROM t),
r AS ({_RANKED})
SELECT analysis, label, max(position) FILTER (WHERE s = 'old') AS old_position, max(n) FILTER (WHERE s = 'old') AS old_n,
       max(position) FILTER (WHERE s = 'new') AS new_position, max(n) FILTER (WHERE s = 'new') AS new_n
FROM r GROUP BY analysis, label HAVING min(position) <= min(k)
"""
