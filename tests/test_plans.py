"""Physical plans: built-in expressions only, distributed top-k, anti joins,
pruned and filtered scans."""

import pytest

from trialwise import jobs
from trialwise.plans import registry
from trialwise.sources import tables

BATCH_ANALYSES = [
    "study_count", "studies_by_type", "top_conditions", "top_condition_roots", "top_non_pharma_sponsors",
    "completed_by_month", "top_offending_companies", "top_failed_sponsors", "top_interventions", "monthly_share",
    "monthly_series", "condition_cooccurrence_top", "intervention_condition_pairs_top", "condition_counts_all_levels",
    "mesh_ancestor_closure", "validate_snapshot_records", "current_study_state", "study_status_history",
    "snapshot_diff", "status_transitions", "new_studies_per_snapshot", "completion_slippage", "sponsor_status_profile",
    "pharma_sponsor_penalties", "quarantined_lines", "raw_line_fields", "top_conditions_by_snapshot",
    "condition_root_trend", "stop_rate_by_root", "sponsor_penalty_exposure", "condition_first_seen",
    "status_by_completion_year", "mesh_match_rate_by_snapshot", "sponsor_name_resolution",
    "approx_condition_heavy_hitters", "approx_distinct_sponsors", "approx_duration_quantiles",
]


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_ANALYSES)
def test_no_python_evaluation(spark, sf001, name):
    p = plan(getattr(jobs, name)(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in p


@pytest.mark.parametrize("name", ["top_conditions", "top_condition_roots", "top_non_pharma_sponsors", "top_interventions",
                                  "top_failed_sponsors", "condition_cooccurrence_top", "unmatched_conditions_top"])
def test_top_k_without_full_sort(spark, sf001, name):
    assert "TakeOrderedAndProject" in plan(getattr(jobs, name)(spark, sf001))


def test_non_pharma_is_anti_join_after_counting(spark, sf001):
    p = plan(jobs.top_non_pharma_sponsors(spark, sf001))
    assert "LeftAnti" in p and "LeftOuter" not in p


def test_scans_read_only_needed_columns_and_push_the_year(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    p = plan(registry.top_conditions(tables.trials(spark, sf001)))
    assert "ReadSchema: struct<id:string,conditions:string,snapshot_year:int>" in p
    assert "EqualTo(snapshot_year,2021)" in p
    p = plan(registry.completed_by_month(tables.trials(spark, sf001)))
    assert "EqualTo(status,Completed)" in p
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_per_group_top_k_is_limited_before_the_shuffle(spark, sf001):
    p = plan(jobs.top_conditions_by_snapshot(spark, sf001))
    assert "WindowGroupLimit" in p and "Partial" in p


@pytest.mark.parametrize("name", ["snapshot_diff", "new_studies_per_snapshot", "status_transitions", "completion_slippage"])
def test_history_shuffles_by_id_once(spark, sf001, name):
    p = plan(getattr(jobs, name)(spark, sf001))
    assert p.count("Exchange hashpartitioning(id") == 1


def test_rivals_pick_the_studies_records_once(spark, sf001):
    assert "FileScan" not in plan(jobs.competing_studies(spark, sf001))  # all steps start from the stored runs


def test_running_studies_read_no_lists(spark, sf001):
    p = plan(jobs.running_studies_by_month(spark, sf001))
    assert "start_date" in p and "interventions" not in p and "conditions" not in p
