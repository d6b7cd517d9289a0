"""A study across snapshots: its current record, status history, changes
between snapshots, transitions, first and last appearance, completion
slippage and planned-to-actual durations.

All of them start from one record per (id, snapshot year): the latest load,
then the smallest record text.  Rows are clustered by id once, so the
windows and aggregations that follow reuse that partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialwise.functions.dates import first_of_month, month_ordinal
from trialwise.operators.joins import broadcast_if_small
from trialwise.operators.records import newest_record, pick_one, record_per_snapshot, record_tiebreak
from trialwise.schemas import RECORD_COLUMNS
from trialwise.sources.store import PartitionedVersions
from trialwise.sources.tables import data_rows

_TIE = "loaded_at DESC, " + ", ".join(f"{c} NULLS FIRST" for c in RECORD_COLUMNS)
PER_YEAR_SQL = f"""rec AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id, snapshot_year ORDER BY {_TIE}) AS rn
    FROM trials WHERE NOT coalesce(lower(id) = 'id', false) AND id IS NOT NULL) WHERE rn = 1)"""
_ORD = ("CASE WHEN regexp_full_match({c}, '(?i)(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec) [0-9]{{4}}') "
        "THEN CAST(substr({c}, 5, 4) AS INTEGER) * 12 + list_position(['jan','feb','mar','apr','may','jun',"
        "'jul','aug','sep','oct','nov','dec'], lower(left({c}, 3))) - 1 END")
_COLS = ", ".join(RECORD_COLUMNS)


def study_rows(trials: DataFrame) -> DataFrame:
    """Data rows that name a study (no header rows, no NULL ids)."""
    return data_rows(trials).where(F.col("id").isNotNull())


def current_study_state(trials: DataFrame, *columns: str) -> DataFrame:
    """Each study's record from its newest snapshot, or only some of its text ``columns``."""
    return newest_record(study_rows(trials), *columns).select(*(columns or RECORD_COLUMNS), "snapshot_year")


CURRENT_STUDY_STATE_SQL = f"""
SELECT {_COLS}, snapshot_year FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY snapshot_year DESC, {_TIE}) AS rn
  FROM trials WHERE NOT coalesce(lower(id) = 'id', false) AND id IS NOT NULL) WHERE rn = 1
"""


STATE_COLUMNS = [*RECORD_COLUMNS, "snapshot_year", "loaded_at"]


def store_current_state(state: PartitionedVersions, updates: DataFrame, version: int) -> None:
    """Merge ``updates`` into a stored current-state table as its next ``version``.

    The table lies in parts by a hash of the study id; parts without an updated
    study are neither read nor written.  The first version has nothing to be merged with.
    """
    rows = study_rows(updates).select(*STATE_COLUMNS)
    if state.versions.latest(before=version) is None:
        state.write(merge_current_state(None, rows), version)
        return
    parts = [r[0] for r in rows.select(state.part()).distinct().collect()]  # at most the number of parts
    previous = state.read(rows.schema, parts, before=version)
    state.write(merge_current_state(previous, rows), version)


def merge_current_state(state: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into a current-state table (nine text columns,
    snapshot_year and loaded_at): per id the larger snapshot year wins, then
    the later load, then the smaller record text.  Merging is associative and
    idempotent, so batches can arrive in any order and be replayed."""
    cols = STATE_COLUMNS
    incoming = study_rows(updates).select(*cols)
    order = [F.col("snapshot_year").desc()] + record_tiebreak()
    if state is None:
        return pick_one(incoming, ["id"], order)
    # Only ids present in the updates can change: the rest of the state is
    # carried over by an anti join, and only touched ids are ranked again.
    ids = broadcast_if_small(incoming.select("id").distinct())
    current = state.select(*cols)
    untouched = current.join(ids, "id", "left_anti")
    touched = current.join(ids, "id", "left_semi")
    return untouched.unionByName(pick_one(touched.unionByName(incoming), ["id"], order))


def study_status_history(trials: DataFrame) -> DataFrame:
    """Runs of consecutive snapshot years with the same status per study."""
    return _status_runs(_yearly_status(trials))


def merge_status_history(history: DataFrame | None, snapshots: DataFrame) -> DataFrame:
    """Extend a stored history by one or more whole snapshots.

    A year that the history covers already is replaced, so snapshots may come in any
    order and again.  Stored runs are laid out by year, a few small rows per study,
    beside the new snapshots' records; no older record is read again.
    """
    new = _yearly_status(snapshots)
    if history is None:
        return _status_runs(new)
    years = F.sequence("valid_from", "valid_to")
    known = history.select("id", F.explode(years).alias("snapshot_year"), "status")
    given = snapshots.select("snapshot_year").distinct()
    kept = known.join(F.broadcast(given), "snapshot_year", "left_anti")  # one row per year
    return _status_runs(kept.select("id", "snapshot_year", "status").unionByName(new).repartition("id"))


def _yearly_status(trials: DataFrame) -> DataFrame:
    return record_per_snapshot(study_rows(trials), cluster_by_id=True).select("id", "snapshot_year", "status")


def _status_runs(recs: DataFrame) -> DataFrame:
    w = Window.partitionBy("id").orderBy("snapshot_year")
    prev_year = F.lag("snapshot_year").over(w)
    prev_status = F.lag("status").over(w)
    starts = (
        prev_year.isNull()
        | (prev_year != F.col("snapshot_year") - 1)
        | ~F.col("status").eqNullSafe(prev_status)
    )
    marked = recs.withColumn("new_run", starts.cast("int")).withColumn(
        "last_year", F.max("snapshot_year").over(Window.partitionBy("id"))
    )
    runs = marked.withColumn("run", F.sum("new_run").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    out = runs.groupBy("id", "run").agg(
        F.first("status").alias("status"),
        F.min("snapshot_year").alias("valid_from"),
        F.max("snapshot_year").alias("valid_to"),
        F.max("last_year").alias("last_year"),
    )
    return out.select(
        "id", "status", "valid_from", "valid_to", (F.col("valid_to") == F.col("last_year")).alias("is_current")
    )


STUDY_STATUS_HISTORY_SQL = f"""
WITH {PER_YEAR_SQL},
m AS (SELECT id, snapshot_year, status,
             CASE WHEN lag(snapshot_year) OVER w IS NULL OR lag(snapshot_year) OVER w <> snapshot_year - 1
                       OR status IS DISTINCT FROM lag(status) OVER w THEN 1 ELSE 0 END AS new_run,
             max(snapshot_year) OVER (PARTITION BY id) AS last_year
      FROM rec WINDOW w AS (PARTITION BY id ORDER BY snapshot_year)),
r AS (SELECT *, sum(new_run) OVER (PARTITION BY id ORDER BY snapshot_year) AS run FROM m)
SELECT id, any_value(status) AS status, min(snapshot_year) AS valid_from, max(snapshot_year) AS valid_to,
       max(snapshot_year) = max(last_year) AS is_current
FROM r GROUP BY id, run
"""

_COMPARED = [c for c in RECORD_COLUMNS if c != "id"]


def snapshot_diff(trials: DataFrame, old_year: int = 2023, new_year: int = 2024) -> DataFrame:
    """Studies added, removed or changed between two snapshots, with the
    names of the columns that differ (file order)."""
    rows = study_rows(trials).where(F.col("snapshot_year").isin(old_year, new_year))
    recs = record_per_snapshot(rows, cluster_by_id=True)
    rec = F.struct(*_COMPARED)
    pair = recs.groupBy("id").agg(
        F.max(F.when(F.col("snapshot_year") == old_year, rec)).alias("a"),
        F.max(F.when(F.col("snapshot_year") == new_year, rec)).alias("b"),
    )
    differ = F.array(*[F.when(~F.col("a")[c].eqNullSafe(F.col("b")[c]), F.lit(c)) for c in _COMPARED])
    fields = F.filter(differ, lambda x: x.isNotNull())
    change = (
        F.when(F.col("a").isNull(), F.lit("added"))
        .when(F.col("b").isNull(), F.lit("removed"))
        .when(F.size(fields) > 0, F.lit("changed"))
    )
    empty = F.array().cast("array<string>")
    out = pair.select(
        "id", change.alias("change"), F.when(change == "changed", fields).otherwise(empty).alias("changed_fields")
    )
    return out.where(F.col("change").isNotNull())


SNAPSHOT_DIFF_SQL = f"""
WITH {PER_YEAR_SQL},
a AS (SELECT * FROM rec WHERE snapshot_year = 2023),
b AS (SELECT * FROM rec WHERE snapshot_year = 2024),
j AS (SELECT coalesce(a.id, b.id) AS id, a.id IS NULL AS added, b.id IS NULL AS removed,
             list_filter([{", ".join(f"CASE WHEN a.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in _COMPARED)}],
                         lambda x: x IS NOT NULL) AS fields
      FROM a FULL JOIN b ON a.id = b.id)
SELECT id, CASE WHEN added THEN 'added' WHEN removed THEN 'removed' ELSE 'changed' END AS change,
       CASE WHEN added OR removed THEN []::VARCHAR[] ELSE fields END AS changed_fields
FROM j WHERE added OR removed OR len(fields) > 0
"""


def status_transitions(trials: DataFrame) -> DataFrame:
    """(status in Y-1, status in Y) pairs of studies present in both years."""
    recs = record_per_snapshot(study_rows(trials), cluster_by_id=True).select("id", "snapshot_year", "status")
    w = Window.partitionBy("id").orderBy("snapshot_year")
    steps = recs.select(
        F.col("snapshot_year").alias("to_year"),
        F.lag("snapshot_year").over(w).alias("from_year"),
        F.lag("status").over(w).alias("from_status"),
        F.col("status").alias("to_status"),
    ).where(F.col("from_year") == F.col("to_year") - 1)
    return steps.groupBy("to_year", "from_status", "to_status").agg(F.count(F.lit(1)).alias("n"))


STATUS_TRANSITIONS_SQL = f"""
WITH {PER_YEAR_SQL},
s AS (SELECT snapshot_year AS to_year, lag(snapshot_year) OVER w AS from_year,
             lag(status) OVER w AS from_status, status AS to_status
      FROM rec WINDOW w AS (PARTITION BY id ORDER BY snapshot_year))
SELECT to_year, from_status, to_status, count(*) AS n FROM s WHERE from_year = to_year - 1 GROUP BY ALL
"""


def new_studies_per_snapshot(trials: DataFrame) -> DataFrame:
    """Per snapshot year: ids present, ids first seen, ids gone since Y-1.

    Rows are clustered by id once; per (id, year) one window pass finds the
    id's first year and its next year present.  Each pair then contributes
    to its own year (present, new) and, when the id is missing the following
    year, a 'gone' count to that year; one aggregation by year sums them.
    """
    present = study_rows(trials).select("id", "snapshot_year").repartition("id").distinct()
    by_id = Window.partitionBy("id")
    marked = present.select(
        "snapshot_year",
        (F.col("snapshot_year") == F.min("snapshot_year").over(by_id)).cast("long").alias("is_new"),
        F.lead("snapshot_year").over(by_id.orderBy("snapshot_year")).alias("next_year"),
    )
    gone_next = F.col("next_year").isNull() | (F.col("next_year") != F.col("snapshot_year") + 1)
    parts = marked.select(
        F.explode(
            F.array(
                F.struct(F.col("snapshot_year").alias("y"), F.lit(1).cast("long").alias("ids"),
                         F.col("is_new").alias("new"), F.lit(0).cast("long").alias("gone")),
                F.struct((F.col("snapshot_year") + 1).alias("y"), F.lit(0).cast("long").alias("ids"),
                         F.lit(0).cast("long").alias("new"), gone_next.cast("long").alias("gone")),
            )
        ).alias("p")
    ).select("p.*")
    per_year = parts.groupBy(F.col("y").alias("snapshot_year")).agg(
        F.sum("ids").alias("n_ids"), F.sum("new").alias("n_new"), F.sum("gone").alias("gone")
    )
    years = per_year.where(F.col("n_ids") > 0)
    # One row per snapshot year: ordering that handful of rows in one window
    # is bounded by the number of years, not by the data.
    previous = F.lag("snapshot_year").over(Window.orderBy("snapshot_year"))
    n_gone = F.when(previous == F.col("snapshot_year") - 1, F.col("gone"))
    return years.select("snapshot_year", "n_ids", "n_new", n_gone.alias("n_gone")).orderBy("snapshot_year")


NEW_STUDIES_PER_SNAPSHOT_SQL = """
WITH p AS (SELECT DISTINCT id, snapshot_year FROM trials
           WHERE NOT coalesce(lower(id) = 'id', false) AND id IS NOT NULL),
y AS (SELECT snapshot_year, count(*) AS n_ids FROM p GROUP BY 1),
f AS (SELECT id, min(snapshot_year) AS first_year FROM p GROUP BY 1)
SELECT y.snapshot_year, y.n_ids,
       (SELECT count(*) FROM f WHERE first_year = y.snapshot_year) AS n_new,
       CASE WHEN EXISTS (SELECT 1 FROM y y2 WHERE y2.snapshot_year = y.snapshot_year - 1) THEN
         (SELECT count(*) FROM p a WHERE a.snapshot_year = y.snapshot_year - 1
            AND NOT EXISTS (SELECT 1 FROM p b WHERE b.id = a.id AND b.snapshot_year = y.snapshot_year)) END AS n_gone
FROM y ORDER BY 1
"""


def completion_slippage(trials: DataFrame) -> DataFrame:
    """How far each study's completion month moved between its first and
    last snapshot (whole months, negative when earlier)."""
    recs = record_per_snapshot(study_rows(trials), cluster_by_id=True)
    ends = recs.groupBy("id").agg(
        F.min("snapshot_year").alias("first_year"),
        F.max("snapshot_year").alias("last_year"),
        F.min_by("completion", "snapshot_year").alias("first_c"),
        F.max_by("completion", "snapshot_year").alias("last_c"),
    ).where(F.col("first_year") < F.col("last_year"))
    out = ends.select(
        "id",
        "first_year",
        "last_year",
        first_of_month("first_c").alias("first_month"),
        first_of_month("last_c").alias("last_month"),
        (month_ordinal("last_c") - month_ordinal("first_c")).cast("int").alias("slip_months"),
    )
    return out.where(F.col("first_month").isNotNull() & F.col("last_month").isNotNull())


COMPLETION_SLIPPAGE_SQL = f"""
WITH {PER_YEAR_SQL},
e AS (SELECT id, min(snapshot_year) AS first_year, max(snapshot_year) AS last_year,
             first(completion ORDER BY snapshot_year) AS fc, last(completion ORDER BY snapshot_year) AS lc
      FROM rec GROUP BY id HAVING min(snapshot_year) < max(snapshot_year)),
o AS (SELECT *, {_ORD.format(c='fc')} AS fo, {_ORD.format(c='lc')} AS lo FROM e)
SELECT id, first_year, last_year,
       make_date(fo // 12, fo % 12 + 1, 1) AS first_month, make_date(lo // 12, lo % 12 + 1, 1) AS last_month,
       CAST(lo - fo AS INTEGER) AS slip_months
FROM o WHERE fo IS NOT NULL AND lo IS NOT NULL
"""


def completed_durations(trials: DataFrame, snapshot_year: int = 2021) -> DataFrame:
    """(type, duration months) of a snapshot's completed studies, one record
    per id, where both start and completion are strict month texts."""
    rows = study_rows(trials).where(F.col("snapshot_year") == F.lit(snapshot_year))
    recs = pick_one(rows, ["id"], record_tiebreak())
    done = recs.where(F.col("status") == "Completed")
    duration = (month_ordinal("completion") - month_ordinal("start_date")).cast("int")
    return done.select("type", duration.alias("months")).where(F.col("months").isNotNull())


def study_duration_by_type(trials: DataFrame, snapshot_year: int = 2021) -> DataFrame:
    durations = completed_durations(trials, snapshot_year)
    return durations.groupBy("type").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("months").alias("min_months"),
        F.max("months").alias("max_months"),
        F.avg("months").alias("avg_months"),
    )


STUDY_DURATION_BY_TYPE_SQL = f"""
WITH r AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY {_TIE}) AS rn
    FROM trials WHERE snapshot_year = 2021 AND NOT coalesce(lower(id) = 'id', false) AND id IS NOT NULL)
  WHERE rn = 1 AND status = 'Completed'),
d AS (SELECT type, CAST({_ORD.format(c='completion')} - {_ORD.format(c='start_date')} AS INTEGER) AS months FROM r)
SELECT type, count(*) AS n, min(months) AS min_months, max(months) AS max_months, avg(months) AS avg_months
FROM d WHERE months IS NOT NULL GROUP BY type
"""


def approx_duration_quantiles(trials: DataFrame, snapshot_year: int = 2021, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of durations per type.

    ``percentile_approx`` keeps a bounded quantile sketch per type and task
    and merges them, so a type with billions of studies costs the same memory
    as a small one; rank error is at most 1/accuracy of the count.
    """
    durations = completed_durations(trials, snapshot_year)
    q = F.percentile_approx("months", [0.5, 0.9], accuracy)
    return durations.groupBy("type").agg(q.alias("q")).select(
        "type", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90")
    )
