"""The yearly update on small hand-made deliveries."""

import os

from tests.conftest import trials_frame
from trialwise.plans import history, update
from trialwise.schemas import PHARMA_COLUMNS
from trialwise.sources import store


def _penalty(company, case, offense="healthcare-related offenses"):
    named = {"company": company, "parent_company": "Parent", "case_id": case, "offense_group": offense}
    return tuple(named.get(c) for c in PHARMA_COLUMNS)


def _files(root):
    return sorted(os.path.join(folder, name) for folder, _, names in os.walk(root) for name in names)


def _tables(spark, files):
    """A delivery of ``files`` (lists of lines), with the tables that it updates."""
    record = ("1", "Mill", "Recruiting", None, None, "A", None, "flu,gout", "pill")
    trials = trials_frame(spark, [record, ("2", "Zoo", "Withdrawn", None, None, "A", None, "gout", None)], 2024)
    mesh = spark.createDataFrame([("flu", "C01.1"), ("gout", "C02")], "term string, tree string")
    pharma = spark.createDataFrame([_penalty("Acme", "1"), _penalty("Acme", "2")], ", ".join(f"{c} string" for c in PHARMA_COLUMNS))
    numbered = [(f"registry_2025_{i}.txt", n, line) for i, lines in enumerate(files) for n, line in enumerate(lines, 1)]
    lines = spark.createDataFrame([(i, *row) for i, row in enumerate(numbered)], "line_id long, file_name string, line_no long, line string")
    changed = ",".join(f'"{v or ""}"' for v in _penalty("Acme", "1", "other"))
    amendments = [(1, ",".join(f'"{c}"' for c in PHARMA_COLUMNS)), (2, changed), (3, '"cut","short"')]
    return trials, mesh, pharma, lines, spark.createDataFrame(amendments, "line_no long, line string")


HEADER = "Id|Sponsor|Status|Start|Completion|Type|Submission|Conditions|Interventions"
LINES = ["1|Mill|Terminated|||A||flu|", "3|Mill|Recruiting|||A||flu|drop", "4|short"]


def test_update_reports_moves_and_keeps_tables(spark, scratch):
    given = _tables(spark, [[HEADER, *LINES]])
    moves = {(r.analysis, r.label): tuple(r)[2:] for r in update.yearly_update(spark, *given, scratch).collect()}
    assert moves == {
        ("top_conditions", "gout"): (1, 2, None, None), ("top_conditions", "flu"): (2, 1, 1, 2),
        ("top_condition_roots", "C02"): (1, 2, None, None), ("top_condition_roots", "C01"): (2, 1, 1, 2),
        ("top_non_pharma_sponsors", "Mill"): (1, 1, 1, 2), ("top_non_pharma_sponsors", "Zoo"): (2, 1, None, None),
        ("top_offending_companies", "Acme"): (1, 2, 1, 1),
        ("top_failed_sponsors", "Zoo"): (1, 1, None, None), ("top_failed_sponsors", "Mill"): (None, None, 1, 1),
        ("top_interventions", "pill"): (1, 1, None, None), ("top_interventions", "drop"): (None, None, 1, 1),
    }
    assert spark.read.parquet(f"{scratch}/quarantine/*/*").count() == 1
    assert spark.read.parquet(f"{scratch}/amendment_quarantine/*/*").count() == 1
    assert spark.read.parquet(f"{scratch}/validation/*/*").where("n > 0").count() == 0
    state = store.PartitionedVersions(spark, f"{scratch}/current_state", "id").read(given[0].select(*history.STATE_COLUMNS).schema)
    assert {(r.id, r.status, r.snapshot_year) for r in state.collect()} == {
        ("1", "Terminated", 2025), ("2", "Withdrawn", 2024), ("3", "Recruiting", 2025)
    }

    before = _files(scratch)
    again = {(r.analysis, r.label): tuple(r)[2:] for r in update.yearly_update(spark, *given, scratch).collect()}
    assert again == moves and _files(scratch) == before


def test_spread_over_files_does_not_matter(spark, scratch):
    one = update.yearly_update(spark, *_tables(spark, [[HEADER, *LINES]]), f"{scratch}/one").collect()
    many = update.yearly_update(spark, *_tables(spark, [[HEADER, line] for line in LINES]), f"{scratch}/many").collect()
    assert sorted(one, key=str) == sorted(many, key=str)


def test_places_count_all_rows_before(spark):
    rows = [("top_conditions", label, n) for n, labels in ((9, "abc"), (5, "defgh"), (1, "ij")) for label in labels]
    old = spark.createDataFrame([*rows, ("top_conditions", None, 5)], "analysis string, label string, n long")
    new = spark.createDataFrame([("top_conditions", None, 3), ("top_conditions", "j", 3)], old.schema)
    found = {r.label: (r.old_position, r.new_position) for r in update.ranking_moves(old, new).collect()}
    assert found == {"a": (1, None), "b": (2, None), "c": (3, None), "d": (4, None), "e": (5, None), None: (9, 2), "j": (11, 1)}


def test_state_starts_in_one_version_and_takes_in_later_deliveries(spark, scratch):
    trials, *rest = _tables(spark, [[HEADER, *LINES]])
    odd = [(None, "Mill", *[None] * 7), ("Id", "Sponsor", *[None] * 7), ("5", "Zoo", "Completed", *[None] * 6), ("5", "Zoo", "Completed", *[None] * 6)]
    trials = trials.unionByName(trials_frame(spark, odd, 2024))
    state = store.PartitionedVersions(spark, f"{scratch}/current_state", "id")

    def stored():
        rows = state.read(trials.select(*history.STATE_COLUMNS).schema).collect()
        return [number for number, _ in state.versions.committed()], sorted((r.id, r.status, r.snapshot_year) for r in rows)

    update.yearly_update(spark, trials, *rest, scratch)
    found = [("1", "Terminated", 2025), ("2", "Withdrawn", 2024), ("3", "Recruiting", 2025), ("5", "Completed", 2024)]
    assert stored() == ([0], found)

    mesh, pharma, _, amendments = rest
    more = _tables(spark, [[HEADER, "3|Mill|Completed|||A||flu|drop", "|Mill|Completed|||A||flu|drop"]])[3]
    update.yearly_update(spark, trials, mesh, pharma, more, amendments, scratch)
    assert stored() == ([0, 1], [*found[:2], ("3", "Completed", 2025), found[3]])
