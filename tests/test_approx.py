"""Approximate summaries and samples checked against exact answers."""

import math


from tests.conftest import duck
from trialwise.plans import approx, history
from trialwise.schemas import RECORD_COLUMNS
from trialwise.sources import tables

_DATA = "NOT coalesce(lower(id) = 'id', false)"


def test_distinct_sponsors_within_five_percent(spark, sf01):
    got = dict(map(tuple, approx.approx_distinct_sponsors(tables.trials(spark, sf01)).collect()))
    exact = dict(duck(sf01).execute(f"SELECT snapshot_year, count(DISTINCT sponsor) FROM trials WHERE {_DATA} GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for year, n in exact.items():
        assert abs(got[year] - n) <= 0.05 * n


def test_heavy_hitters_complete_and_close(spark, sf01):
    got = dict(map(tuple, approx.approx_condition_heavy_hitters(tables.trials(spark, sf01)).collect()))
    rows = duck(sf01).execute(
        f"""SELECT c, count(*) / sum(count(*)) OVER () FROM (
              SELECT unnest(string_split(conditions, ',')) AS c FROM trials WHERE snapshot_year = 2021 AND {_DATA})
            GROUP BY c"""
    ).fetchall()
    share = dict(rows)
    assert {c for c, s in share.items() if s >= 0.01} <= set(got)
    assert all(share[c] >= 0.009 for c in got)
    assert all(abs(got[c] - share[c]) <= 0.1 * share[c] for c in got)


def test_duration_quantiles_within_rank_tolerance(spark, sf01):
    trials = tables.trials(spark, sf01)
    durations = {}
    for t, m in history.completed_durations(trials).collect():
        durations.setdefault(t, []).append(m)
    got = {r[0]: (r[1], r[2]) for r in history.approx_duration_quantiles(trials).collect()}
    assert set(got) == set(durations)
    for t, values in durations.items():
        values.sort()
        n = len(values)
        slack = max(1, math.ceil(0.01 * n))
        for q, est in zip((0.5, 0.9), got[t]):
            target = math.ceil(q * n)
            window = values[max(0, target - 1 - slack): min(n, target + slack)]
            assert est in window


def test_sample_sizes_within_bounds_and_rows_real(spark, sf01):
    trials = tables.trials(spark, sf01)
    sample = approx.sampled_records_by_type(trials)
    population = tables.snapshot(trials, 2021).select(*RECORD_COLUMNS)
    assert sample.exceptAll(population).count() == 0
    sizes = dict(map(tuple, sample.groupBy("type").count().collect()))
    for t, n in population.groupBy("type").count().collect():
        expected = 0.01 * n
        assert abs(sizes.get(t, 0) - expected) <= 4 * math.sqrt(expected) + 1


def test_sampling_is_repeatable(spark, sf01):
    trials = tables.trials(spark, sf01)
    a = approx.sampled_records_by_type(trials).collect()
    b = approx.sampled_records_by_type(trials).collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)
