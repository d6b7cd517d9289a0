"""Every analysis with DuckDB SQL returns the same rows as DuckDB running
that SQL over the same tables (order-insensitive; order is tested below
for the analyses whose row order is part of the result)."""

import math

import pytest

from tests.conftest import duck
from trialwise import jobs
from trialwise.plans import comparisons, completions, conditions, history, outcomes, records, registry, report, restated, sponsors, trends, update
from trialwise.sources import catalog, lines, penalties, views
from trialwise.streaming import deliveries
from trialwise.streaming import jobs as streams

CASES = {
    "study_count": registry.STUDY_COUNT_SQL,
    "studies_by_type": registry.STUDIES_BY_TYPE_SQL,
    "top_conditions": registry.TOP_CONDITIONS_SQL,
    "top_condition_roots": registry.TOP_CONDITION_ROOTS_SQL,
    "top_non_pharma_sponsors": registry.TOP_NON_PHARMA_SPONSORS_SQL,
    "completed_by_month": registry.COMPLETED_BY_MONTH_SQL,
    "top_offending_companies": registry.TOP_OFFENDING_COMPANIES_SQL,
    "top_failed_sponsors": registry.TOP_FAILED_SPONSORS_SQL,
    "top_interventions": registry.TOP_INTERVENTIONS_SQL,
    "monthly_share": registry.MONTHLY_SHARE_SQL,
    "monthly_series": registry.MONTHLY_SERIES_SQL,
    "snapshot_rows": records.SNAPSHOT_ROWS_SQL,
    "preview_trials": records.PREVIEW_TRIALS_SQL,
    "distinct_trial_records": records.DISTINCT_TRIAL_RECORDS_SQL,
    "condition_lists": records.CONDITION_LISTS_SQL,
    "studies_by_type_and_status": records.STUDIES_BY_TYPE_AND_STATUS_SQL,
    "interventions_listed_by_type": records.INTERVENTIONS_LISTED_BY_TYPE_SQL,
    "yearly_type_trend": records.YEARLY_TYPE_TREND_SQL,
    "completed_rows_any_field": records.COMPLETED_ROWS_ANY_FIELD_SQL,
    "validate_snapshot_records": records.VALIDATE_SNAPSHOT_RECORDS_SQL,
    "completed_by_month_text_match": completions.COMPLETED_BY_MONTH_TEXT_MATCH_SQL,
    "completion_epoch_dates": completions.COMPLETION_EPOCH_DATES_SQL,
    "start_month_totals": completions.START_MONTH_TOTALS_SQL,
    "bad_completion_values": completions.BAD_COMPLETION_VALUES_SQL,
    "completed_by_month_all_years": completions.COMPLETED_BY_MONTH_ALL_YEARS_SQL,
    "most_common_condition": conditions.MOST_COMMON_CONDITION_SQL,
    "condition_counts_without_top": conditions.CONDITION_COUNTS_WITHOUT_TOP_SQL,
    "top_conditions_trimmed": conditions.TOP_CONDITIONS_TRIMMED_SQL,
    "top_conditions_by_snapshot": conditions.TOP_CONDITIONS_BY_SNAPSHOT_SQL,
    "unmatched_conditions_top": conditions.UNMATCHED_CONDITIONS_TOP_SQL,
    "mesh_match_rate_by_snapshot": conditions.MESH_MATCH_RATE_BY_SNAPSHOT_SQL,
    "mesh_root_counts": conditions.MESH_ROOT_COUNTS_SQL,
    "sponsor_root_breadth": conditions.SPONSOR_ROOT_BREADTH_SQL,
    "mesh_ancestor_closure": conditions.MESH_ANCESTOR_CLOSURE_SQL,
    "condition_counts_all_levels": conditions.CONDITION_COUNTS_ALL_LEVELS_SQL,
    "condition_cooccurrence_top": conditions.CONDITION_COOCCURRENCE_TOP_SQL,
    "intervention_condition_pairs_top": conditions.INTERVENTION_CONDITION_PAIRS_TOP_SQL,
    "non_pharma_sponsors_null_safe": sponsors.NON_PHARMA_SPONSORS_NULL_SAFE_SQL,
    "normalized_non_pharma_sponsors": sponsors.NORMALIZED_NON_PHARMA_SPONSORS_SQL,
    "sponsor_status_profile": sponsors.SPONSOR_STATUS_PROFILE_SQL,
    "pharma_sponsor_penalties": sponsors.PHARMA_SPONSOR_PENALTIES_SQL,
    "penalties_by_year_group": sponsors.PENALTIES_BY_YEAR_GROUP_SQL,
    "current_study_state": history.CURRENT_STUDY_STATE_SQL,
    "study_status_history": history.STUDY_STATUS_HISTORY_SQL,
    "snapshot_diff": history.SNAPSHOT_DIFF_SQL,
    "status_transitions": history.STATUS_TRANSITIONS_SQL,
    "new_studies_per_snapshot": history.NEW_STUDIES_PER_SNAPSHOT_SQL,
    "completion_slippage": history.COMPLETION_SLIPPAGE_SQL,
    "study_duration_by_type": history.STUDY_DURATION_BY_TYPE_SQL,
    "ingest_snapshot_lines": lines.INGEST_SNAPSHOT_LINES_SQL,
    "quarantined_lines": lines.QUARANTINED_LINES_SQL,
    "raw_line_fields": lines.RAW_LINE_FIELDS_SQL,
    "ingest_penalty_amendments": penalties.INGEST_PENALTY_AMENDMENTS_SQL,
    "apply_penalty_amendments": penalties.APPLY_PENALTY_AMENDMENTS_SQL,
    "register_snapshot_tables": catalog.REGISTER_SNAPSHOT_TABLES_SQL,
    "run_registry_report": report.RUN_REGISTRY_REPORT_SQL,
    "streaming_status_counts": streams.STREAMING_STATUS_COUNTS_SQL,
    "streaming_completed_by_month": streams.STREAMING_COMPLETED_BY_MONTH_SQL,
    "streaming_dedup_records": streams.STREAMING_DEDUP_RECORDS_SQL,
    "streaming_sponsor_first_seen": streams.STREAMING_SPONSOR_FIRST_SEEN_SQL,
    "streaming_late_records": streams.STREAMING_LATE_RECORDS_SQL,
    "streaming_current_state_upsert": history.CURRENT_STUDY_STATE_SQL,
    "streaming_daily_load_volume": streams.STREAMING_DAILY_LOAD_VOLUME_SQL,
    "streaming_line_ingest": lines.INGEST_SNAPSHOT_LINES_SQL,
    "condition_root_trend": trends.CONDITION_ROOT_TREND_SQL,
    "stop_rate_by_root": trends.STOP_RATE_BY_ROOT_SQL,
    "sponsor_penalty_exposure": trends.SPONSOR_PENALTY_EXPOSURE_SQL,
    "condition_first_seen": trends.CONDITION_FIRST_SEEN_SQL,
    "status_by_completion_year": trends.STATUS_BY_COMPLETION_YEAR_SQL,
    "sponsor_penalty_exposure_ranked": trends.SPONSOR_PENALTY_EXPOSURE_RANKED_SQL,
    "overdue_studies": outcomes.OVERDUE_STUDIES_SQL,
    "running_studies_by_month": outcomes.RUNNING_STUDIES_BY_MONTH_SQL,
    "time_to_stop_by_type": outcomes.TIME_TO_STOP_BY_TYPE_SQL,
    "root_stop_rate_trend": outcomes.ROOT_STOP_RATE_TREND_SQL,
    "competing_studies": comparisons.COMPETING_STUDIES_SQL,
    "double_registrations": comparisons.DOUBLE_REGISTRATIONS_SQL,
    "sponsor_stop_rate_adjusted": comparisons.SPONSOR_STOP_RATE_ADJUSTED_SQL,
    "published_report_restated": restated.PUBLISHED_REPORT_RESTATED_SQL,
    "yearly_update_report": update.YEARLY_UPDATE_REPORT_SQL,
    "publish_analysis_views": views.PUBLISH_ANALYSIS_VIEWS_SQL,
    "streaming_release_complete_files": deliveries.STREAMING_RELEASE_COMPLETE_FILES_SQL,
}

# Analyses whose row order is part of the result.
ORDERED = {
    "studies_by_type", "top_conditions", "top_condition_roots", "top_non_pharma_sponsors", "completed_by_month",
    "top_offending_companies", "top_failed_sponsors", "top_interventions", "monthly_share", "preview_trials",
    "studies_by_type_and_status", "interventions_listed_by_type", "yearly_type_trend",
    "completed_by_month_text_match", "start_month_totals", "bad_completion_values", "completed_by_month_all_years",
    "condition_counts_without_top", "top_conditions_trimmed", "unmatched_conditions_top", "mesh_root_counts",
    "sponsor_root_breadth", "condition_cooccurrence_top", "intervention_condition_pairs_top",
    "non_pharma_sponsors_null_safe", "normalized_non_pharma_sponsors", "penalties_by_year_group",
    "new_studies_per_snapshot", "mesh_match_rate_by_snapshot", "streaming_late_records", "status_by_completion_year",
    "sponsor_penalty_exposure_ranked", "overdue_studies", "running_studies_by_month",
}


def norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def key(row):
    return tuple((x is None, str(x)) for x in row)


@pytest.fixture(scope="module")
def cons(sf01, odd):
    return {"sf0.01": (sf01, duck(sf01)), "odd": (odd, duck(odd))}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb_sql(spark, cons, name, tables):
    root, con = cons[tables]
    got = [tuple(norm(x) for x in r) for r in getattr(jobs, name)(spark, root).collect()]
    want = [tuple(norm(x) for x in r) for r in con.execute(CASES[name]).fetchall()]
    assert sorted(got, key=key) == sorted(want, key=key)
    if name in ORDERED:
        assert got == want
    assert not any(isinstance(x, float) and math.isnan(x) for r in got for x in r)
