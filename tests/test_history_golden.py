"""Study history on a small made-up multi-year table (hand-checked)."""

import datetime as dt

import pytest

from trialwise.plans import history
from trialwise.schemas import TRIALS_SCHEMA


def rec(id_, status, year, minute, completion="Jan 2024"):
    loaded = dt.datetime(year + 1, 1, 20, 0, minute)
    return (id_, "Sponsor", status, "Jan 2020", completion, "Interventional", "Jan 2020", "A", "B", year, loaded)


@pytest.fixture(scope="module")
def trials(spark):
    # Made-up records: S1 is re-delivered in 2023 with a later load that wins;
    # S2 skips 2022; S3 exists only in 2022; plus a NULL id and a header row.
    rows = [
        rec("S1", "Recruiting", 2021, 1),
        rec("S2", "Recruiting", 2021, 2),
        rec("S1", "Recruiting", 2022, 1),
        rec("S3", "Withdrawn", 2022, 2),
        rec("S1", "Active, not recruiting", 2023, 1),
        rec("S1", "Completed", 2023, 5, completion="Mar 2024"),
        rec("S2", "Recruiting", 2023, 2),
        rec(None, "Recruiting", 2023, 3),
        ("Id", "Sponsor", "Status", "Start", "Completion", "Type", "Submission", "Conditions", "Interventions",
         2023, dt.datetime(2024, 1, 20)),
    ]
    return spark.createDataFrame(rows, TRIALS_SCHEMA)


def test_current_state(trials):
    got = {r["id"]: (r["status"], r["snapshot_year"]) for r in history.current_study_state(trials).collect()}
    assert got == {"S1": ("Completed", 2023), "S2": ("Recruiting", 2023), "S3": ("Withdrawn", 2022)}


def test_status_runs(trials):
    got = sorted(tuple(r) for r in history.study_status_history(trials).collect())
    assert got == [
        ("S1", "Completed", 2023, 2023, True),
        ("S1", "Recruiting", 2021, 2022, False),
        ("S2", "Recruiting", 2021, 2021, False),
        ("S2", "Recruiting", 2023, 2023, True),
        ("S3", "Withdrawn", 2022, 2022, True),
    ]


def test_transitions(trials):
    got = sorted(tuple(r) for r in history.status_transitions(trials).collect())
    assert got == [(2022, "Recruiting", "Recruiting", 1), (2023, "Recruiting", "Completed", 1)]


def test_new_and_gone(trials):
    got = [tuple(r) for r in history.new_studies_per_snapshot(trials).collect()]
    assert got == [(2021, 2, 2, None), (2022, 2, 1, 1), (2023, 2, 0, 1)]


def test_snapshot_diff(trials):
    got = {r["id"]: (r["change"], r["changed_fields"]) for r in history.snapshot_diff(trials, 2022, 2023).collect()}
    assert got == {"S1": ("changed", ["status", "completion"]), "S2": ("added", []), "S3": ("removed", [])}


def test_slippage(trials):
    got = {r["id"]: r["slip_months"] for r in history.completion_slippage(trials).collect()}
    assert got == {"S1": 2, "S2": 0}
