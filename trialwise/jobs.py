"""One function per analysis, taking ``(spark, tables_root)``.

``tables_root`` is a folder holding the tables as ``<name>.parquet``
datasets.  Each function reads what it needs and returns a lazy DataFrame;
parameters keep the defaults of the registry report (snapshot and report
year 2021) and can be overridden by keyword.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trialwise.plans import (
    approx,
    comparisons,
    completions,
    conditions,
    graphs,
    history,
    master,
    outcomes,
    records,
    registry,
    rejoined,
    report,
    restated,
    sponsors,
    trends,
    update,
)
from trialwise.models import forecast, names, risk, roots, stop_time
from trialwise.schemas import RECORD_COLUMNS
from trialwise.session import work_dir
from trialwise.sources import catalog, lines, penalties, store, tables, views
from trialwise.streaming import deliveries
from trialwise.streaming import jobs as streams


def study_count(spark: SparkSession, root: str, snapshot_year: int = 2021) -> DataFrame:
    return registry.count_studies(tables.trials(spark, root), snapshot_year)


def studies_by_type(spark: SparkSession, root: str, snapshot_year: int = 2021) -> DataFrame:
    return registry.studies_by_type(tables.trials(spark, root), snapshot_year)


def top_conditions(spark: SparkSession, root: str, snapshot_year: int = 2021, k: int = 5) -> DataFrame:
    return registry.top_conditions(tables.trials(spark, root), snapshot_year, k)


def top_condition_roots(spark: SparkSession, root: str, snapshot_year: int = 2021, k: int = 5) -> DataFrame:
    return registry.top_condition_roots(tables.trials(spark, root), tables.mesh(spark, root), snapshot_year, k)


def top_non_pharma_sponsors(spark: SparkSession, root: str, snapshot_year: int = 2021, k: int = 10) -> DataFrame:
    return registry.top_non_pharma_sponsors(
        tables.trials(spark, root), tables.pharma(spark, root), snapshot_year, k
    )


def completed_by_month(
    spark: SparkSession, root: str, snapshot_year: int = 2021, report_year: int = 2021
) -> DataFrame:
    return registry.completed_by_month(tables.trials(spark, root), snapshot_year, report_year)


def top_offending_companies(
    spark: SparkSession, root: str, offense_group: str = registry.HEALTHCARE_OFFENSES, k: int = 10
) -> DataFrame:
    return registry.top_offending_companies(tables.pharma(spark, root), offense_group, k)


def top_failed_sponsors(spark: SparkSession, root: str, snapshot_year: int = 2021, k: int = 10) -> DataFrame:
    return registry.top_failed_sponsors(tables.trials(spark, root), snapshot_year, k=k)


def top_interventions(spark: SparkSession, root: str, snapshot_year: int = 2021, k: int = 5) -> DataFrame:
    return registry.top_interventions(tables.trials(spark, root), snapshot_year, k)


def monthly_share(
    spark: SparkSession, root: str, snapshot_year: int = 2021, report_year: int = 2021
) -> DataFrame:
    return registry.monthly_share(completed_by_month(spark, root, snapshot_year, report_year))


def monthly_series(
    spark: SparkSession, root: str, snapshot_year: int = 2021, report_year: int = 2021
) -> DataFrame:
    return registry.monthly_series(completed_by_month(spark, root, snapshot_year, report_year))


def snapshot_rows(spark: SparkSession, root: str, snapshot_year: int = 2021) -> DataFrame:
    return records.snapshot_rows(tables.trials(spark, root), snapshot_year)


def preview_trials(spark: SparkSession, root: str, snapshot_year: int = 2021, n: int = 20) -> DataFrame:
    return records.preview_trials(tables.trials(spark, root), snapshot_year, n)


def distinct_trial_records(spark: SparkSession, root: str, snapshot_year: int = 2021) -> DataFrame:
    return records.distinct_trial_records(tables.trials(spark, root), snapshot_year)


def condition_lists(spark: SparkSession, root: str, snapshot_year: int = 2021) -> DataFrame:
    return records.condition_lists(tables.trials(spark, root), snapshot_year)


def studies_by_type_and_status(spark: SparkSession, root: str, snapshot_year: int = 2021) -> DataFrame:
    return records.studies_by_type_and_status(tables.trials(spark, root), snapshot_year)


def interventions_listed_by_type(spark: SparkSession, root: str, snapshot_year: int = 2021) -> DataFrame:
    return records.interventions_listed_by_type(tables.trials(spark, root), snapshot_year)


def yearly_type_trend(spark: SparkSession, root: str) -> DataFrame:
    return records.yearly_type_trend(tables.trials(spark, root))


def completed_rows_any_field(spark: SparkSession, root: str, value: str = "Completed") -> DataFrame:
    return records.completed_rows_any_field(tables.trials(spark, root), value)


def validate_snapshot_records(spark: SparkSession, root: str) -> DataFrame:
    return records.validate_snapshot_records(tables.trials(spark, root))


def completed_by_month_text_match(
    spark: SparkSession, root: str, snapshot_year: int = 2021, report_year: int = 2021
) -> DataFrame:
    return completions.completed_by_month_text_match(tables.trials(spark, root), snapshot_year, report_year)


def completion_epoch_dates(spark: SparkSession, root: str) -> DataFrame:
    return completions.completion_epoch_dates(tables.trials(spark, root))


def start_month_totals(spark: SparkSession, root: str, snapshot_year: int = 2021) -> DataFrame:
    return completions.start_month_totals(tables.trials(spark, root), snapshot_year)


def bad_completion_values(spark: SparkSession, root: str, snapshot_year: int = 2021) -> DataFrame:
    return completions.bad_completion_values(tables.trials(spark, root), snapshot_year)


def completed_by_month_all_years(spark: SparkSession, root: str, snapshot_year: int = 2021) -> DataFrame:
    return completions.completed_by_month_all_years(tables.trials(spark, root), snapshot_year)


def most_common_condition(spark: SparkSession, root: str, snapshot_year: int = 2021) -> DataFrame:
    return conditions.most_common_condition(tables.trials(spark, root), snapshot_year)


def condition_counts_without_top(spark: SparkSession, root: str, snapshot_year: int = 2021) -> DataFrame:
    return conditions.condition_counts_without_top(tables.trials(spark, root), snapshot_year)


def top_conditions_trimmed(spark: SparkSession, root: str, snapshot_year: int = 2021, k: int = 5) -> DataFrame:
    return conditions.top_conditions_trimmed(tables.trials(spark, root), snapshot_year, k)


def top_conditions_by_snapshot(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return conditions.top_conditions_by_snapshot(tables.trials(spark, root), k)


def unmatched_conditions_top(spark: SparkSession, root: str, snapshot_year: int = 2021, k: int = 20) -> DataFrame:
    return conditions.unmatched_conditions_top(tables.trials(spark, root), tables.mesh(spark, root), snapshot_year, k)


def mesh_match_rate_by_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return conditions.mesh_match_rate_by_snapshot(tables.trials(spark, root), tables.mesh(spark, root))


def mesh_root_counts(spark: SparkSession, root: str) -> DataFrame:
    return conditions.mesh_root_counts(tables.mesh(spark, root))


def sponsor_root_breadth(spark: SparkSession, root: str, snapshot_year: int = 2021, k: int = 10) -> DataFrame:
    return conditions.sponsor_root_breadth(tables.trials(spark, root), tables.mesh(spark, root), snapshot_year, k)


def mesh_ancestor_closure(spark: SparkSession, root: str) -> DataFrame:
    return conditions.mesh_ancestor_closure(tables.mesh(spark, root))


def condition_counts_all_levels(spark: SparkSession, root: str, snapshot_year: int = 2021) -> DataFrame:
    return conditions.condition_counts_all_levels(tables.trials(spark, root), tables.mesh(spark, root), snapshot_year)


def condition_cooccurrence_top(spark: SparkSession, root: str, snapshot_year: int = 2021, k: int = 20) -> DataFrame:
    return conditions.condition_cooccurrence_top(tables.trials(spark, root), snapshot_year, k)


def intervention_condition_pairs_top(
    spark: SparkSession, root: str, snapshot_year: int = 2021, k: int = 10
) -> DataFrame:
    return conditions.intervention_condition_pairs_top(tables.trials(spark, root), snapshot_year, k)


def non_pharma_sponsors_null_safe(spark: SparkSession, root: str, snapshot_year: int = 2021) -> DataFrame:
    return sponsors.non_pharma_sponsors_null_safe(tables.trials(spark, root), tables.pharma(spark, root), snapshot_year)


def normalized_non_pharma_sponsors(
    spark: SparkSession, root: str, snapshot_year: int = 2021, k: int = 10
) -> DataFrame:
    return sponsors.normalized_non_pharma_sponsors(
        tables.trials(spark, root), tables.pharma(spark, root), snapshot_year, k
    )


def sponsor_status_profile(spark: SparkSession, root: str, snapshot_year: int = 2021) -> DataFrame:
    return sponsors.sponsor_status_profile(tables.trials(spark, root), tables.pharma(spark, root), snapshot_year)


def pharma_sponsor_penalties(spark: SparkSession, root: str, snapshot_year: int = 2021) -> DataFrame:
    return sponsors.pharma_sponsor_penalties(tables.pharma(spark, root), tables.trials(spark, root), snapshot_year)


def penalties_by_year_group(spark: SparkSession, root: str) -> DataFrame:
    return sponsors.penalties_by_year_group(tables.pharma(spark, root))


def current_study_state(spark: SparkSession, root: str, state_root: str | None = None) -> DataFrame:
    """Merge every snapshot into a stored current-state table and return it;
    merging the same input again leaves the table unchanged."""
    state = store.PartitionedVersions(spark, state_root or work_dir(spark, "current_study_state"), "id")
    latest = state.versions.latest()
    trials = tables.trials(spark, root)
    history.store_current_state(state, trials, 0 if latest is None else latest[0] + 1)
    return state.read(trials.select(*history.STATE_COLUMNS).schema).select(*RECORD_COLUMNS, "snapshot_year")


def study_status_history(spark: SparkSession, root: str, history_root: str | None = None) -> DataFrame:
    """Extend a stored table of status runs by the given snapshots and return it."""
    versions = store.UnitFolders(spark, history_root or work_dir(spark, "study_status_history"), "version")
    latest = versions.latest()
    previous = None if latest is None else spark.read.parquet(latest[1])
    merged = history.merge_status_history(previous, tables.trials(spark, root))
    versions.write(merged, 0 if latest is None else latest[0] + 1)
    return versions.read_latest(merged.schema)


def snapshot_diff(spark: SparkSession, root: str, old_year: int = 2023, new_year: int = 2024) -> DataFrame:
    return history.snapshot_diff(tables.trials(spark, root), old_year, new_year)


def status_transitions(spark: SparkSession, root: str) -> DataFrame:
    return history.status_transitions(tables.trials(spark, root))


def new_studies_per_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return history.new_studies_per_snapshot(tables.trials(spark, root))


def completion_slippage(spark: SparkSession, root: str) -> DataFrame:
    return history.completion_slippage(tables.trials(spark, root))


def study_duration_by_type(spark: SparkSession, root: str, snapshot_year: int = 2021) -> DataFrame:
    return history.study_duration_by_type(tables.trials(spark, root), snapshot_year)


def approx_duration_quantiles(spark: SparkSession, root: str, snapshot_year: int = 2021) -> DataFrame:
    return history.approx_duration_quantiles(tables.trials(spark, root), snapshot_year)


def ingest_snapshot_lines(
    spark: SparkSession, root: str, registry_path: str | None = None, quarantine_path: str | None = None
) -> DataFrame:
    """Parse the raw snapshot files, append records to the registry table and
    malformed lines to the quarantine table; return the appended records."""
    base = work_dir(spark, "ingest_snapshot_lines")
    records, _ = lines.ingest_lines(
        tables.trial_lines(spark, root), registry_path or f"{base}/registry", quarantine_path or f"{base}/quarantine"
    )
    return records


def quarantined_lines(spark: SparkSession, root: str) -> DataFrame:
    return lines.quarantined_lines(tables.trial_lines(spark, root))


def raw_line_fields(spark: SparkSession, root: str) -> DataFrame:
    return lines.raw_line_fields(tables.trial_lines(spark, root))


def ingest_penalty_amendments(spark: SparkSession, root: str, output_path: str | None = None) -> DataFrame:
    """Parse the amendment file; write its records to the table ``amendments`` and the
    lines that are none to ``quarantine``, both under ``output_path``."""
    path = output_path or work_dir(spark, "ingest_penalty_amendments")
    lines = tables.penalty_lines(spark, root)
    penalties.parse_penalty_lines(lines).write.parquet(f"{path}/amendments")
    penalties.quarantined_penalty_lines(lines).write.parquet(f"{path}/quarantine")
    return spark.read.parquet(f"{path}/amendments").select(*penalties.INGESTED_COLUMNS)


def apply_penalty_amendments(spark: SparkSession, root: str, table_root: str | None = None) -> DataFrame:
    """Apply the amendment file to a stored copy of the penalties table
    (once; a rerun with the same file changes nothing) and return the
    identifying columns of the merged table."""
    updates = penalties.parse_penalty_lines(tables.penalty_lines(spark, root))
    target = table_root or work_dir(spark, "apply_penalty_amendments")
    merged = penalties.apply_amendments(spark, tables.pharma(spark, root), updates, target)
    return merged.select(*penalties.MERGED_COLUMNS)


def register_snapshot_tables(
    spark: SparkSession, root: str, path: str | None = None, table: str = "registry"
) -> DataFrame:
    target = path or f"{work_dir(spark, 'register_snapshot_tables')}/registry"
    return catalog.register_snapshot_tables(spark, tables.trials(spark, root), target, table)


def run_registry_report(
    spark: SparkSession,
    root: str,
    output_root: str | None = None,
    snapshot_year: int = 2021,
    report_year: int = 2021,
) -> DataFrame:
    out = output_root or work_dir(spark, "run_registry_report")
    return report.run_registry_report(
        spark,
        tables.trials(spark, root),
        tables.mesh(spark, root),
        tables.pharma(spark, root),
        out,
        snapshot_year,
        report_year,
    )


def _stream_out(spark: SparkSession, name: str, out_root: str | None) -> str:
    return out_root or work_dir(spark, name)


def streaming_status_counts(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    out = _stream_out(spark, "streaming_status_counts", out_root)
    return streams.status_counts(spark, tables.table_path(root, "trials"), out)


def streaming_completed_by_month(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    out = _stream_out(spark, "streaming_completed_by_month", out_root)
    return streams.completed_by_month(spark, tables.table_path(root, "trials"), out)


def streaming_dedup_records(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    out = _stream_out(spark, "streaming_dedup_records", out_root)
    return streams.dedup_records(spark, tables.table_path(root, "trials"), out)


def streaming_sponsor_first_seen(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    out = _stream_out(spark, "streaming_sponsor_first_seen", out_root)
    return streams.sponsor_first_seen(spark, tables.table_path(root, "trials"), out)


def streaming_late_records(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    out = _stream_out(spark, "streaming_late_records", out_root)
    return streams.late_records(spark, tables.table_path(root, "trials"), out)


def streaming_current_state_upsert(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    out = _stream_out(spark, "streaming_current_state_upsert", out_root)
    return streams.current_state_upsert(spark, tables.table_path(root, "trials"), out)


def streaming_daily_load_volume(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    out = _stream_out(spark, "streaming_daily_load_volume", out_root)
    return streams.daily_load_volume(spark, tables.table_path(root, "trials"), out)


def streaming_snapshot_counts_watermarked(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    out = _stream_out(spark, "streaming_snapshot_counts_watermarked", out_root)
    return streams.snapshot_counts_watermarked(spark, tables.table_path(root, "trials"), out)


def streaming_line_ingest(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    out = _stream_out(spark, "streaming_line_ingest", out_root)
    records, _ = streams.line_ingest(spark, tables.table_path(root, "trial_lines"), out)
    return records


def sponsor_intervention_components(spark: SparkSession, root: str, snapshot_year: int = 2021) -> DataFrame:
    return graphs.sponsor_intervention_components(tables.trials(spark, root), snapshot_year)


def sponsor_condition_rank(spark: SparkSession, root: str, snapshot_year: int = 2021) -> DataFrame:
    return graphs.sponsor_condition_rank(tables.trials(spark, root), snapshot_year)


def approx_distinct_sponsors(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_distinct_sponsors(tables.trials(spark, root))


def approx_condition_heavy_hitters(spark: SparkSession, root: str, snapshot_year: int = 2021) -> DataFrame:
    return approx.approx_condition_heavy_hitters(tables.trials(spark, root), snapshot_year)


def sampled_records_by_type(spark: SparkSession, root: str, snapshot_year: int = 2021) -> DataFrame:
    return approx.sampled_records_by_type(tables.trials(spark, root), snapshot_year)


def termination_risk_model(spark: SparkSession, root: str, feature_year: int = 2021, outcome_year: int = 2024) -> DataFrame:
    return risk.termination_risk(tables.trials(spark, root), feature_year, outcome_year)


def condition_root_classifier(spark: SparkSession, root: str, snapshot_year: int = 2021) -> DataFrame:
    return roots.condition_root_classifier(tables.trials(spark, root), tables.mesh(spark, root), snapshot_year)


def completion_volume_forecast(spark: SparkSession, root: str, base_year: int | None = None) -> DataFrame:
    return forecast.completion_volume_forecast(tables.trials(spark, root), base_year)


def sponsor_name_resolution(spark: SparkSession, root: str) -> DataFrame:
    return names.sponsor_name_resolution(tables.trials(spark, root), tables.pharma(spark, root))


def condition_root_trend(spark: SparkSession, root: str) -> DataFrame:
    return trends.condition_root_trend(tables.trials(spark, root), tables.mesh(spark, root))


def stop_rate_by_root(spark: SparkSession, root: str, snapshot_year: int = 2021) -> DataFrame:
    return trends.stop_rate_by_root(tables.trials(spark, root), tables.mesh(spark, root), snapshot_year)


def sponsor_penalty_exposure(spark: SparkSession, root: str) -> DataFrame:
    return trends.sponsor_penalty_exposure(tables.trials(spark, root), tables.pharma(spark, root))


def condition_first_seen(spark: SparkSession, root: str) -> DataFrame:
    return trends.condition_first_seen(tables.trials(spark, root))


def status_by_completion_year(spark: SparkSession, root: str, snapshot_year: int = 2021) -> DataFrame:
    return trends.status_by_completion_year(tables.trials(spark, root), snapshot_year)


def sponsor_penalty_exposure_ranked(spark: SparkSession, root: str) -> DataFrame:
    return trends.sponsor_penalty_exposure_ranked(tables.trials(spark, root), tables.pharma(spark, root))


def conditions_rejoined(spark: SparkSession, root: str, snapshot_year: int = 2021) -> DataFrame:
    return rejoined.conditions_rejoined(tables.trials(spark, root), tables.mesh(spark, root), snapshot_year)


def overdue_studies(spark: SparkSession, root: str, snapshot_year: int = 2021) -> DataFrame:
    return outcomes.overdue_studies(tables.trials(spark, root), snapshot_year)


def running_studies_by_month(spark: SparkSession, root: str) -> DataFrame:
    return outcomes.running_studies_by_month(tables.trials(spark, root), tables.study_outcomes(spark, root))


def time_to_stop_by_type(spark: SparkSession, root: str) -> DataFrame:
    return outcomes.time_to_stop_by_type(tables.trials(spark, root), tables.study_outcomes(spark, root))


def root_stop_rate_trend(spark: SparkSession, root: str) -> DataFrame:
    return outcomes.root_stop_rate_trend(
        tables.trials(spark, root), tables.mesh(spark, root), tables.condition_revisions(spark, root)
    )


def stop_time_model(spark: SparkSession, root: str, snapshot_year: int = 2021) -> DataFrame:
    return stop_time.stop_time(tables.trials(spark, root), tables.study_outcomes(spark, root), snapshot_year)


def publish_analysis_views(
    spark: SparkSession, root: str, snapshot_year: int = 2021, report_year: int = 2021
) -> DataFrame:
    """Store the report's named views in the catalog and count their rows."""
    paths = [tables.table_path(root, name) for name in ("trials", "mesh", "pharma")]
    return views.publish_analysis_views(spark, *paths, snapshot_year, report_year)


def streaming_release_complete_files(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    out = _stream_out(spark, "streaming_release_complete_files", out_root)
    paths = [tables.table_path(root, name) for name in ("trial_lines", "file_deliveries")]
    return deliveries.release_complete_files(spark, *paths, out)


def competing_studies(spark: SparkSession, root: str) -> DataFrame:
    return comparisons.competing_studies(tables.trials(spark, root), tables.study_outcomes(spark, root))


def double_registrations(spark: SparkSession, root: str) -> DataFrame:
    return comparisons.double_registrations(tables.trials(spark, root))


def sponsor_stop_rate_adjusted(spark: SparkSession, root: str, snapshot_year: int = 2021) -> DataFrame:
    return comparisons.sponsor_stop_rate_adjusted(tables.trials(spark, root), tables.mesh(spark, root), snapshot_year)


def published_report_restated(spark: SparkSession, root: str) -> DataFrame:
    return restated.published_report_restated(tables.trials(spark, root), tables.mesh(spark, root), tables.pharma(spark, root))


def study_master(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write the master table to the new folder ``path`` and read it from there."""
    studies = master.study_master(
        tables.trials(spark, root),
        tables.study_outcomes(spark, root),
        tables.condition_revisions(spark, root),
        tables.mesh(spark, root),
        tables.pharma(spark, root),
    )
    target = path or f"{work_dir(spark, 'study_master')}/studies"
    studies.write.parquet(target)
    return spark.read.schema(studies.schema).parquet(target)


def yearly_update_report(spark: SparkSession, root: str, tables_root: str | None = None, old_year: int = 2024, new_year: int = 2025) -> DataFrame:
    """Take the delivered snapshot and penalty amendments into the tables under
    ``tables_root`` and return how the rankings moved."""
    names = ("trials", "mesh", "pharma", "trial_lines", "penalty_lines")
    given = [tables.read_table(spark, root, name) for name in names]
    return update.yearly_update(spark, *given, tables_root or work_dir(spark, "yearly_update_report"), old_year, new_year)
