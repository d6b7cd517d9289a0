"""Hand-checked edge cases for the core analyses.

The rows below are made up for the tests: a repeated record, a repeated id
with different content, NULL sponsor and type, an empty list item, a torn
name with a comma, a lower-case name, a month that is not a date, a term
with two codes under one root, and penalty names with commas and quotes.
They are read through the delimited readers, as delivered files would be.
"""

import os

import pytest
from pyspark.sql import functions as F

from trialwise.plans import registry
from trialwise.schemas import PHARMA_COLUMNS
from trialwise.sources import delimited

SNAPSHOT = """id|sponsor|status|start_date|completion|type|submission|conditions|interventions
T1|Acme|Completed|Jan 2019|Apr 2021|Interventional|Dec 2018|Asthma,Diabetes|Aspirin
T2|North University|Completed|Feb 2019|Jan 2021|Interventional|Jan 2019|Asthma|Aspirin,Insulin
T2|North University|Completed|Feb 2019|Jan 2021|Interventional|Jan 2019|Asthma|Aspirin,Insulin
T3|North University|Terminated|Mar 2019|Jan 2021|Observational|Feb 2019||
T3|North University|Withdrawn|Mar 2019||Observational|Mar 2019||
T4|Beta, Inc.|Completed|Apr 2019|Dec 2020|Interventional|Mar 2019|Carcinoma, Renal Cell|Insulin
T5|City Clinic|Completed|May 2019|Feb 2021||Apr 2019|Diabetes,,Diabetes|
T6||Completed|Jun 2019|TBD 2021|Interventional|May 2019|asthma|Aspirin,
T7|Acme|Terminated|Jul 2019||Observational|Jun 2019|Asthma|
"""

MESH = """term,tree
Asthma,C08.100.001
Asthma,C08.200.002
Asthma,C20.300.003
Diabetes,C18.400.004
"Carcinoma, Renal Cell",C04.500.005
Unused,D03.600
"""

PHARMA = '''"company","parent_company","offense_group"
"Acme Labs","Acme","healthcare-related offenses"
"Acme Labs","Acme","healthcare-related offenses"
"Acme Retail","Acme","other offenses"
"Beta ""West"", LLC","Beta, Inc.","healthcare-related offenses"
"Orphan Co",,"other offenses"
'''


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("golden")
    for name, text in (("clinicaltrial_2021.csv", SNAPSHOT), ("mesh.csv", MESH), ("pharma.csv", PHARMA)):
        (root / name).write_text(text)
    trials = delimited.scan_snapshot(spark, str(root), 2021).withColumn("snapshot_year", F.lit(2021))
    trials = trials.withColumn("loaded_at", F.lit(None).cast("timestamp_ntz"))
    mesh = delimited.scan_mesh_csv(spark, str(root / "mesh.csv"))
    pharma = delimited.scan_csv(spark, str(root / "pharma.csv"))
    for c in PHARMA_COLUMNS:
        if c not in pharma.columns:
            pharma = pharma.withColumn(c, F.lit(None).cast("string"))
    return trials, mesh, pharma


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_study_count(golden):
    trials, _, _ = golden
    assert rows(registry.count_studies(trials)) == [(9, 7, 8)]


def test_studies_by_type_keeps_null_group(golden):
    trials, _, _ = golden
    assert rows(registry.studies_by_type(trials)) == [("Interventional", 5), ("Observational", 3), (None, 1)]


def test_top_conditions_counts_torn_and_empty_items(golden):
    trials, _, _ = golden
    assert rows(registry.top_conditions(trials)) == [
        ("Asthma", 4), ("Diabetes", 3), ("", 1), (" Renal Cell", 1), ("Carcinoma", 1),
    ]


def test_roots_count_every_code(golden):
    trials, mesh, _ = golden
    assert rows(registry.top_condition_roots(trials, mesh)) == [("C08", 8), ("C20", 4), ("C18", 3)]


def test_non_pharma_sponsors_keep_null(golden):
    trials, _, pharma = golden
    assert rows(registry.top_non_pharma_sponsors(trials, pharma)) == [
        ("North University", 4), ("City Clinic", 1), (None, 1),
    ]


def test_completed_by_month_skips_unparsed(golden):
    trials, _, _ = golden
    assert rows(registry.completed_by_month(trials)) == [(1, "Jan", 2), (2, "Feb", 1), (4, "Apr", 1)]


def test_top_offending_companies_unquotes(golden):
    _, _, pharma = golden
    assert rows(registry.top_offending_companies(pharma)) == [("Acme Labs", 2), ('Beta "West", LLC', 1)]


def test_top_failed_sponsors(golden):
    trials, _, _ = golden
    assert rows(registry.top_failed_sponsors(trials)) == [("North University", 2), ("Acme", 1)]


def test_top_interventions_drop_empty(golden):
    trials, _, _ = golden
    assert rows(registry.top_interventions(trials)) == [("Aspirin", 4), ("Insulin", 3)]


def test_monthly_share_and_series(golden):
    trials, _, _ = golden
    monthly = registry.completed_by_month(trials)
    assert rows(registry.monthly_share(monthly)) == [("Jan", 2, 0.5), ("Feb", 1, 0.25), ("Apr", 1, 0.25)]
    assert rows(registry.monthly_series(monthly)) == [(["Jan", "Feb", "Apr"], [2, 1, 1])]


def test_empty_snapshot(golden):
    trials, _, _ = golden
    assert rows(registry.count_studies(trials, 1999)) == [(0, 0, 0)]
    assert rows(registry.monthly_series(registry.completed_by_month(trials, 1999))) == [([], [])]
    assert rows(registry.monthly_share(registry.completed_by_month(trials, 1999))) == []


def test_pipe_reader_keeps_quotes_as_text(spark, tmp_path):
    path = tmp_path / "clinicaltrial_2022.csv"
    path.write_text('id|sponsor|status|start_date|completion|type|submission|conditions|interventions\n'
                    'X1|"Quoted Sponsor|Completed|||||a,b|\n')
    got = delimited.scan_snapshot(spark, str(tmp_path), 2022).collect()
    assert got[0]["sponsor"] == '"Quoted Sponsor' and got[0]["start_date"] is None


def test_skip_header_and_text_lines(spark, tmp_path):
    path = tmp_path / "lines.txt"
    path.write_text("header\nfirst\nsecond\n")
    assert [r[0] for r in delimited.skip_header(spark, str(path)).collect()] == ["first", "second"]
    assert delimited.scan_text_lines(spark, str(path)).count() == 3


def test_pipe_round_trip(spark, sf001, tmp_path):
    from trialwise.schemas import RECORD_COLUMNS
    from trialwise.sources.tables import snapshot, trials

    records = snapshot(trials(spark, sf001), 2021).select(*RECORD_COLUMNS)
    out = str(tmp_path / "snap")
    delimited.write_pipe_delimited(records, out)
    back = delimited.scan_pipe_delimited(spark, out)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, records.collect()), key=str)
    assert os.path.isdir(out)


def test_null_safe_exclusion_removes_null_sponsor(golden):
    from trialwise.plans import sponsors

    trials, _, pharma = golden
    # The penalties list holds a NULL parent, so the NULL sponsor goes too.
    assert rows(sponsors.non_pharma_sponsors_null_safe(trials, pharma)) == [("North University", 4), ("City Clinic", 1)]


def test_counts_without_top_drop_the_real_winner(golden):
    from trialwise.plans import conditions

    trials, _, _ = golden
    assert rows(conditions.condition_counts_without_top(trials)) == [
        ("Diabetes", 3), ("", 1), (" Renal Cell", 1), ("Carcinoma", 1), ("asthma", 1),
    ]


def test_trimmed_ranking(golden):
    from trialwise.plans import conditions

    trials, _, _ = golden
    assert rows(conditions.top_conditions_trimmed(trials)) == [
        ("Asthma", 4), ("Diabetes", 3), ("Carcinoma", 1), ("Renal Cell", 1), ("asthma", 1),
    ]


def test_ancestor_walk(golden):
    from trialwise.plans import conditions

    _, mesh, _ = golden
    got = {(r[0], r[1]): (r[2], r[3]) for r in conditions.mesh_ancestor_closure(mesh).collect()}
    assert got[("C08.100.001", "C08.100")] == (1, False)
    assert got[("C08.100.001", "C08")] == (2, False)
    assert got[("D03.600", "D03")] == (1, False)
    assert len(got) == 11


def test_text_matched_months_keep_unparsed_text(golden):
    from trialwise.plans import completions

    trials, _, _ = golden
    assert rows(completions.completed_by_month_text_match(trials)) == [("Jan", 2), ("Feb", 1), ("Apr", 1), ("TBD", 1)]


def test_start_month_totals(golden):
    from trialwise.plans import completions

    trials, _, _ = golden
    assert rows(completions.start_month_totals(trials)) == [
        ("Jan", 1), ("Feb", 2), ("Mar", 2), ("Apr", 1), ("May", 1), ("Jun", 1), ("Jul", 1),
    ]


def test_validation_rules(golden):
    from trialwise.plans import records

    trials, _, _ = golden
    got = {r[1]: r[2] for r in records.validate_snapshot_records(trials).collect()}
    assert got == {
        "header_row": 0, "null_id": 0, "null_sponsor": 1, "repeated_record": 1,
        "conflicting_id": 1, "bad_completion": 1, "empty_condition_item": 1,
    }
