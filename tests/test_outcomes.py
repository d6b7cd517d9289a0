"""Study outcomes, revisions, stored tables and deliveries on small hand-made rows."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.conftest import trials_frame
from tests.test_streaming import replay_last_batch
from trialwise import jobs
from trialwise.models import risk, stop_time
from trialwise.plans import history, outcomes, rejoined
from trialwise.schemas import RECORD_COLUMNS
from trialwise.sources import delimited, delivery, store, tables, views
from trialwise.streaming import deliveries


def study(id, status="Recruiting", start="Jan 2021", completion=None, type="A", conditions=None, sponsor="S"):
    return (id, sponsor, status, start, completion, type, None, conditions, None)


def reports(spark, rows):
    schema = "outcome_id long, study_id string, outcome string, ended_on date, reported_on date"
    return spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], schema)


@pytest.fixture(scope="module")
def ended(spark):
    day = dt.date
    trials = trials_frame(
        spark,
        [
            study("1"), study("2", start="March 31, 2021"), study("3", start="jan 2021"), study("4", completion="Mar 2021"),
            study("5", start="February 30, 2021"), study("6", start="Feb  2021"), study("7", "Withdrawn"), study("8", start="Dec 2021"),
        ],
    )
    ends = [
        ("1", "Completed", day(2021, 2, 1), day(2021, 2, 2)),
        ("1", "Terminated", day(2021, 3, 31), day(2021, 4, 1)),  # the later report counts
        ("1", "Completed", None, day(2021, 5, 1)),
        ("2", "Terminated", day(2022, 1, 1), day(2022, 1, 1)),  # after the snapshot
        ("3", "Completed", day(2021, 2, 5), day(2021, 2, 5)),
        ("8", "Terminated", day(2020, 1, 1), day(2020, 1, 1)),  # before its start
    ]
    return trials, reports(spark, ends)


def test_time_to_stop(ended):
    rows = outcomes.time_to_stop_by_type(*ended).collect()
    # Months at risk: 1 stops after 2; 3 completes after 1; 2, 4 and 7 are last seen after 9, 11 and 11.
    assert [tuple(r) for r in rows] == [("A", 2, 4, 1, 0.75)]


def test_running_studies(ended):
    rows = {r.month: (r.n_running, r.n_started, r.n_ended) for r in outcomes.running_studies_by_month(*ended).collect()}
    assert rows[dt.date(2021, 1, 1)] == (3, 3, 0)
    assert rows[dt.date(2021, 2, 1)] == (3, 0, 1)
    assert rows[dt.date(2021, 3, 1)] == (3, 1, 2)
    assert rows[dt.date(2021, 7, 1)] == (1, 0, 0)  # nothing starts or ends, one goes on
    assert rows[dt.date(2022, 1, 1)] == (1, 0, 1) and len(rows) == 13


def test_overdue_studies(spark):
    rows = [study("a", completion="Nov 2021"), study("b", completion="Dec 2021"), study("c", completion="dec 2019"), study("d", "Completed", completion="Jan 2020"), study("e", completion="TBD 2020")]
    assert [(r.id, r.months_overdue) for r in outcomes.overdue_studies(trials_frame(spark, rows)).collect()] == [("c", 24), ("a", 1)]


def test_roots_follow_revisions_from_their_day_on(spark):
    trials = trials_frame(spark, [study("1", conditions="x"), study("2", "Terminated", conditions="x,y")], 2020)
    trials = trials.union(trials_frame(spark, [study("1", "Withdrawn", conditions="x"), study("2", conditions="x")], 2021))
    mesh = spark.createDataFrame([("x", "C01.1"), ("x", "C01.2"), ("y", "C02"), ("z", None)], "term string, tree string")
    filed = [(1, "1", dt.date(2021, 12, 31), "y"), (2, "2", dt.date(2021, 5, 1), None), (3, "2", dt.date(2022, 1, 1), "y")]
    revisions = spark.createDataFrame(filed, "revision_id long, study_id string, revised_on date, conditions string")
    rows = sorted(tuple(r) for r in outcomes.root_stop_rate_trend(trials, mesh, revisions).collect())
    assert rows == [(2020, "C01", 2, 1, 0.5, 0, None), (2020, "C02", 1, 1, 1.0, 0, None), (2021, "C02", 1, 1, 1.0, 1, 0.0)]


def test_torn_names_join_from_the_left_longest_first(spark):
    mesh = spark.createDataFrame([("A, b",), ("b,c",), ("a, B,C ",), ("d",), ("c, d",)], "term string")
    lists = ["a, b,c,d", "a, B,x", " b,c, d", "B,c,d", "A,,b ", None, ",", "a, b"]
    rows = rejoined.conditions_rejoined(trials_frame(spark, [study("1", conditions=c) for c in lists]), mesh).collect()
    # " b,c, d": "b,c" is taken first, so "c, d" is not.
    want = {("a, b,c", True, 1, 1), ("a, b", True, 2, 2), ("b,c", True, 2, 2), ("d", True, 3, 0), ("x", False, 1, 0), ("a", False, 1, 0), ("b", False, 1, 0)}
    assert {tuple(r) for r in rows} == want


def test_forecasts_rank_studies_and_never_fall(spark):
    root = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    scored = stop_time.stop_time(tables.trials(spark, root), tables.study_outcomes(spark, root)).cache()
    for horizon, least in ((12, 0.75), (24, 0.65), (36, 0.58)):
        assert risk.area_under_roc(scored.where(f"horizon = {horizon}")) >= least
    by_study = scored.groupBy("id").pivot("horizon", [12, 24, 36]).max("p_stop")
    assert by_study.where("NOT (0 <= `12` AND `12` <= `24` AND `24` <= `36` AND `36` <= 1)").isEmpty()


def test_published_views_reach_other_sessions_and_switch_together(spark, scratch):
    rows = trials_frame(spark, [study("1", "Completed", completion="May 2021", conditions="x,y"), study("Id")])
    rows.union(trials_frame(spark, [study("2", "Completed", completion="Jun 2022", sponsor="P")], 2022)).write.parquet(f"{scratch}/trials.parquet")
    spark.createDataFrame([("x", "C1"), ("x", "C2")], "term string, tree string").write.parquet(f"{scratch}/mesh.parquet")
    spark.createDataFrame([("P", 1), ("P", 2)], "parent_company string, n int").write.parquet(f"{scratch}/pharma.parquet")
    counts = {r.view_name: r.n_rows for r in jobs.publish_analysis_views(spark, scratch).collect()}
    assert counts == {"condition_table": 2, "meshmerge": 2, "left_join": 1, "completed_month": 1}
    assert [tuple(r) for r in spark.newSession().table("completed_month").collect()] == [("May 2021", 1)]
    jobs.publish_analysis_views(spark, scratch, 2022, 2022)
    other = spark.newSession()
    assert [tuple(r) for r in other.table("completed_month").collect()] == [("Jun 2022", 1)]
    assert {name: other.table(name).count() for name in views.ANALYSIS_VIEWS} == {
        "condition_table": 0, "meshmerge": 0, "left_join": 2, "completed_month": 1,
    }


def test_delivered_files_become_tables(spark, scratch):
    header = "|".join(RECORD_COLUMNS).replace("id", "Id", 1)
    os.mkdir(f"{scratch}/in")
    # Made-up files: carriage returns, a repeated header, a quote, a short and a long line.
    good = 'T1|"S|Completed|||A|||' + "\r\n"
    with open(f"{scratch}/in/a.txt", "w", newline="") as f:
        f.write(f"{header}\r\n{good}\r\n{header}\r\n")
    with open(f"{scratch}/in/b.txt", "w", newline="") as f:
        f.write(f"{header}\nT2|S\nT3|S|x|Completed|||A|||\nT4||||||||z\n")
    values = [('a "b", c', " x\ny "), ("", None), ("é\\", '"')]
    for name in ("mesh", "pharma"):
        delimited.write_csv(spark.createDataFrame(values, "term string, tree string"), f"{scratch}/{name}", 1)
    delivery.load_delivered_files(spark, f"{scratch}/in", f"{scratch}/mesh", f"{scratch}/pharma", f"{scratch}/out", 2025)
    trials = tables.trials(spark, f"{scratch}/out")
    assert {(r.id, r.sponsor, r.interventions, r.snapshot_year) for r in trials.collect()} == {("T1", '"S', None, 2025), ("T4", None, "z", 2025)}
    assert trials.where("loaded_at IS NULL").isEmpty()
    broken = spark.read.parquet(f"{scratch}/out/quarantine.parquet").collect()
    assert {(r.n_fields, r.reason) for r in broken} == {(2, "short"), (10, "long")}
    read = {tuple(r) for r in tables.mesh(spark, f"{scratch}/out").collect()}
    assert read == {('a "b", c', " x\ny "), (None, None), ("é\\", '"')}


def test_history_is_the_same_in_whatever_order_snapshots_come(spark, odd):
    trials = tables.trials(spark, odd)
    want = {tuple(r) for r in history.study_status_history(trials).collect()}
    stored = None
    for year in (2022, 2019, 2024, 2021, 2020, 2023, 2022):  # 2022 comes twice
        merged = history.merge_status_history(stored, trials.where(f"snapshot_year = {year}"))
        stored = spark.createDataFrame(merged.collect(), merged.schema)
    assert {tuple(r) for r in stored.collect()} == want


def test_only_touched_parts_of_the_state_are_written(spark, scratch):
    state = store.PartitionedVersions(spark, scratch, "id", parts=8)
    first = trials_frame(spark, [study(str(i)) for i in range(50)])
    history.store_current_state(state, first, 0)
    history.store_current_state(state, trials_frame(spark, [study("7", "Completed")], 2022), 1)
    (_, old), (_, new) = state.versions.committed()
    assert len([p for p in store.child_dirs(spark, old) if p.startswith("part=")]) == 8
    assert len([p for p in store.child_dirs(spark, new) if p.startswith("part=")]) == 1
    rows = {r.id: r.status for r in state.read(first.schema).collect()}
    assert len(rows) == 50 and rows["7"] == "Completed" and rows["8"] == "Recruiting"


def test_files_are_released_when_complete_and_taken_back(spark, scratch):
    record = "T{}|S|Completed||||||"
    folders = {n: f"{scratch}/{n}" for n in ("lines", "notices")}
    for folder in folders.values():
        os.mkdir(folder)

    def arrive(name, number, columns, rows):
        types = {"line_no": pa.int64(), "line_id": pa.int64(), "delivery_id": pa.int64(), "n_lines": pa.int64(), "delivered_at": pa.timestamp("us")}
        table = pa.table({c: pa.array([r[i] for r in rows], types.get(c, pa.string())) for i, c in enumerate(columns)})
        pq.write_table(table, f"{folders[name]}/{number}.parquet")
        os.utime(f"{folders[name]}/{number}.parquet", (1_000_000 + number, 1_000_000 + number))

    def lines(number, file, *nos):
        arrive("lines", number, ["line_id", "file_name", "line_no", "line"], [(n, file, n, record.format(n)) for n in nos])

    def notice(number, file, n, hour):
        arrive("notices", number, ["delivery_id", "file_name", "delivered_at", "n_lines"], [(number, file, dt.datetime(2026, 1, 1, hour), n)])

    def run():
        rows = deliveries.release_complete_files(spark, folders["lines"], folders["notices"], f"{scratch}/out", 1).collect()
        return {r.file_name: (r.n_announced, r.n_received, r.state, r.n_released) for r in rows}

    def registry():
        return sorted((r.file_name, r.id) for r in deliveries.FileReleases(spark, f"{scratch}/out").registry().collect())

    lines(1, "registry_2025_a", 1, 2)
    lines(2, "registry_2025_b", 1)
    notice(1, "registry_2025_a", 3, 5)
    notice(2, "registry_2025_c", 9, 5)
    assert run() == {"registry_2025_a": (3, 2, "short", 0), "registry_2025_b": (None, 1, "unannounced", 0), "registry_2025_c": (9, 0, "short", 0)}
    lines(3, "registry_2025_a", 3)
    notice(3, "registry_2025_b", 1, 4)
    done = run()
    assert done["registry_2025_a"] == (3, 3, "complete", 3) and done["registry_2025_b"] == (1, 1, "complete", 1)
    assert registry() == [("registry_2025_a", f"T{i}") for i in (1, 2, 3)] + [("registry_2025_b", "T1")]
    notice(4, "registry_2025_a", 2, 1)  # an older notice changes nothing
    lines(4, "registry_2025_b", 2)  # one line too many: the file is taken back
    done = run()
    assert done["registry_2025_a"][2:] == ("complete", 3) and done["registry_2025_b"] == (1, 2, "over", 0)
    assert {f for f, _ in registry()} == {"registry_2025_a"}
    replay_last_batch(f"{scratch}/out")
    notice(5, "registry_2025_b", 2, 6)  # after a batch that is replayed, the right number comes
    assert run()["registry_2025_b"] == (2, 2, "complete", 2) and len(registry()) == 5
