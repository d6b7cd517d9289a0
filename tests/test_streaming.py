"""Streaming jobs: many micro-batches, a stop and restart, and a replayed
batch all give the same final table as the query over the table at rest."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.conftest import duck
from trialwise.plans.history import CURRENT_STUDY_STATE_SQL
from trialwise.sources.lines import INGEST_SNAPSHOT_LINES_SQL, QUARANTINED_LINES_SQL
from trialwise.streaming import jobs as streams

CHUNKS = 6


def deliver(table_path, folder, first, last, order_by=None):
    """Write chunks [first, last) of the table as separate files with
    increasing modification times, in stored order or sorted by a column."""
    table = pq.read_table(table_path)
    if order_by:
        table = table.sort_by(order_by)
    size = -(-table.num_rows // CHUNKS)
    os.makedirs(folder, exist_ok=True)
    for i in range(first, last):
        path = f"{folder}/part-{i:03d}.parquet"
        pq.write_table(table.slice(i * size, size), path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))


def replay_last_batch(out_root):
    """Forget that the last batch committed, so a restart runs it again."""
    commits = f"{out_root}/_checkpoint/commits"
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(f"{commits}/{last}")
    if os.path.exists(f"{commits}/.{last}.crc"):
        os.remove(f"{commits}/.{last}.crc")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def at_rest(con, sql):
    return sorted((tuple(r) for r in con.execute(sql).fetchall()), key=lambda r: tuple((x is None, str(x)) for x in r))


# Jobs whose result does not depend on arrival order; removing repeated records
# relies on records arriving in load order, as deliveries do.
ORDER_FREE = {
    "status_counts", "completed_by_month", "sponsor_first_seen", "current_state_upsert", "daily_load_volume", "late_records",
}

JOBS = {
    "status_counts": (streams.status_counts, streams.STREAMING_STATUS_COUNTS_SQL),
    "completed_by_month": (streams.completed_by_month, streams.STREAMING_COMPLETED_BY_MONTH_SQL),
    "sponsor_first_seen": (streams.sponsor_first_seen, streams.STREAMING_SPONSOR_FIRST_SEEN_SQL),
    "late_records": (streams.late_records, streams.STREAMING_LATE_RECORDS_SQL),
    "dedup_records": (streams.dedup_records, streams.STREAMING_DEDUP_RECORDS_SQL),
    "current_state_upsert": (streams.current_state_upsert, CURRENT_STUDY_STATE_SQL),
    "daily_load_volume": (streams.daily_load_volume, streams.STREAMING_DAILY_LOAD_VOLUME_SQL),
}


@pytest.mark.parametrize(
    "name, arrival", [(n, a) for n in sorted(JOBS) for a in ("load_order", "shuffled") if a == "load_order" or n in ORDER_FREE]
)
def test_stream_survives_restart_and_replay(spark, odd, scratch, name, arrival):
    order = [("loaded_at", "ascending") if arrival == "load_order" else ("completion", "ascending")]
    job, sql = JOBS[name]
    src, out = f"{scratch}/arrivals", f"{scratch}/out"
    deliver(f"{odd}/trials.parquet", src, 0, 3, order)
    job(spark, src, out, max_files_per_trigger=1)
    deliver(f"{odd}/trials.parquet", src, 3, CHUNKS, order)
    job(spark, src, out, max_files_per_trigger=1)
    replay_last_batch(out)
    final = job(spark, src, out, max_files_per_trigger=1)
    assert rows(final) == at_rest(duck(odd), sql)


def test_watermarked_counts_within_bounds(spark, odd, scratch):
    src, out = f"{scratch}/arrivals", f"{scratch}/out"
    deliver(f"{odd}/trials.parquet", src, 0, 3, [("loaded_at", "ascending")])
    streams.snapshot_counts_watermarked(spark, src, out, max_files_per_trigger=1)
    deliver(f"{odd}/trials.parquet", src, 3, CHUNKS, [("loaded_at", "ascending")])
    result = rows(streams.snapshot_counts_watermarked(spark, src, out, max_files_per_trigger=1))
    assert len({y for y, _ in result}) == len(result)
    got = dict(result)
    bounds = duck(odd).execute(
        """WITH t AS (SELECT snapshot_year, min(loaded_at) AS first FROM trials GROUP BY 1)
           SELECT r.snapshot_year, count(*) FILTER (WHERE n.first IS NULL OR r.loaded_at <= n.first), count(*)
           FROM trials r LEFT JOIN t n ON n.snapshot_year = r.snapshot_year + 1 GROUP BY 1"""
    ).fetchall()
    assert set(got) == {y for y, _, _ in bounds}
    for year, low, high in bounds:
        assert low <= got[year] <= high


def test_line_ingest_exactly_once(spark, odd, scratch):
    src, out = f"{scratch}/arrivals", f"{scratch}/out"
    deliver(f"{odd}/trial_lines.parquet", src, 0, 2)
    streams.line_ingest(spark, src, out, max_files_per_trigger=1)
    deliver(f"{odd}/trial_lines.parquet", src, 2, CHUNKS)
    records, quarantine = streams.line_ingest(spark, src, out, max_files_per_trigger=1)
    con = duck(odd)
    assert rows(records) == at_rest(con, INGEST_SNAPSHOT_LINES_SQL)
    assert rows(quarantine) == at_rest(con, QUARANTINED_LINES_SQL)


def test_late_records_by_hand(spark, scratch):
    import datetime as dt

    import pyarrow as pa

    # Made-up arrivals in load order: the third 2021 record is loaded after
    # loading of 2022 began (15 Jan 2023), so it is late.
    def batch(rows):
        cols = ["id", "sponsor", "status", "start_date", "completion", "type", "submission", "conditions",
                "interventions"]
        data = {c: [f"{c}{i}" for i in range(len(rows))] for c in cols}
        data["snapshot_year"] = pa.array([y for y, _ in rows], pa.int32())
        data["loaded_at"] = pa.array([t for _, t in rows], pa.timestamp("us"))
        return pa.table(data)

    src = f"{scratch}/arrivals"
    os.makedirs(src)
    first = [(2021, dt.datetime(2022, 1, 20)), (2021, dt.datetime(2022, 2, 10)), (2022, dt.datetime(2023, 1, 15))]
    second = [(2022, dt.datetime(2023, 2, 1)), (2021, dt.datetime(2023, 3, 5))]
    for i, rows_ in enumerate((first, second)):
        path = f"{src}/part-{i}.parquet"
        pq.write_table(batch(rows_), path)
        os.utime(path, (2_000_000 + i, 2_000_000 + i))
    got = rows(streams.late_records(spark, src, f"{scratch}/out", max_files_per_trigger=1))
    assert got == [(2021, 3, 1), (2022, 2, 0)]


def test_dedup_by_hand(spark, scratch):
    import datetime as dt

    import pyarrow as pa

    # Made-up arrivals: record A arrives twice in the first file and again a
    # year later in the second; B differs from A only in its NULL sponsor.
    cols = ["id", "sponsor", "status", "start_date", "completion", "type", "submission", "conditions", "interventions"]

    def table(rows_):
        data = {c: [r[0] if c == "id" else (r[1] if c == "sponsor" else "x") for r in rows_] for c in cols}
        data["snapshot_year"] = pa.array([2021] * len(rows_), pa.int32())
        data["loaded_at"] = pa.array([r[2] for r in rows_], pa.timestamp("us"))
        return pa.table(data)

    src = f"{scratch}/arrivals"
    os.makedirs(src)
    a1, a2, a3 = dt.datetime(2022, 1, 20), dt.datetime(2022, 1, 21), dt.datetime(2023, 1, 20)
    files = [[("A", "S", a1), ("A", "S", a2), ("A", None, a2)], [("A", "S", a3)]]
    for i, rows_ in enumerate(files):
        path = f"{src}/part-{i}.parquet"
        pq.write_table(table(rows_), path)
        os.utime(path, (3_000_000 + i, 3_000_000 + i))
    out = streams.dedup_records(spark, src, f"{scratch}/out", max_files_per_trigger=1)
    got = [(r["sponsor"], r["loaded_at"]) for r in out.orderBy(F.col("sponsor").asc_nulls_first()).collect()]
    assert got == [(None, a2), ("S", a1)]
