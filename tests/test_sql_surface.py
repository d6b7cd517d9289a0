"""The SQL form of each core analysis returns what its DataFrame form does."""

import pytest

from trialwise.plans import history, records, registry, sql_surface
from trialwise.sources import tables


@pytest.fixture(scope="module")
def frames(spark, sf01):
    t, m, p = tables.trials(spark, sf01), tables.mesh(spark, sf01), tables.pharma(spark, sf01)
    sql_surface.register_views(t, m, p)
    return t, m, p


def dataframe_form(name, t, m, p, year, report_year):
    monthly = registry.completed_by_month(t, year, report_year)
    return {
        "study_count": lambda: registry.count_studies(t, year),
        "studies_by_type": lambda: registry.studies_by_type(t, year),
        "top_conditions": lambda: registry.top_conditions(t, year),
        "top_condition_roots": lambda: registry.top_condition_roots(t, m, year),
        "top_non_pharma_sponsors": lambda: registry.top_non_pharma_sponsors(t, p, year),
        "completed_by_month": lambda: monthly,
        "top_offending_companies": lambda: registry.top_offending_companies(p),
        "top_failed_sponsors": lambda: registry.top_failed_sponsors(t, year),
        "top_interventions": lambda: registry.top_interventions(t, year),
        "monthly_share": lambda: registry.monthly_share(monthly),
        "monthly_series": lambda: registry.monthly_series(monthly),
        "current_study_state": lambda: history.current_study_state(t),
        "status_transitions": lambda: history.status_transitions(t),
        "yearly_type_trend": lambda: records.yearly_type_trend(t),
    }[name]()


UNORDERED = {"study_count", "current_study_state", "status_transitions"}


@pytest.mark.parametrize("year,report_year", [(2021, 2021), (2023, 2022)])
@pytest.mark.parametrize("name", sorted(sql_surface.STATEMENTS))
def test_sql_matches_dataframe(spark, frames, name, year, report_year):
    t, m, p = frames
    got = [tuple(r) for r in sql_surface.run_sql(spark, name, snapshot_year=year, report_year=report_year).collect()]
    want = [tuple(r) for r in dataframe_form(name, t, m, p, year, report_year).collect()]
    if name in UNORDERED:
        got, want = sorted(got, key=str), sorted(want, key=str)
    assert got == want
