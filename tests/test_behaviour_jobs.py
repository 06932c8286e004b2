"""Behaviour jobs against their DuckDB statements on the sf0.01 tables."""

from __future__ import annotations

import pytest

from compare import assert_same
from hitlens.plans import behaviour as P

CASES = [
    ("funnel", P.run_funnel, P.FUNNEL_SQL),
    ("funnel_with_step_filters", P.run_funnel_with_step_filters, P.FUNNEL_WITH_STEP_FILTERS_SQL),
    ("goal", P.run_goal, P.GOAL_SQL),
    ("goal_series", P.run_goal_series, P.GOAL_SERIES_SQL),
    ("journeys", P.run_journeys, P.JOURNEYS_SQL),
    ("retention", P.run_retention, P.RETENTION_SQL),
    ("attribution_first_click", P.run_attribution_first_click, P.ATTRIBUTION_FIRST_CLICK_SQL),
    ("attribution_last_click", P.run_attribution_last_click, P.ATTRIBUTION_LAST_CLICK_SQL),
    ("journey_transitions", P.run_journey_transitions, P.JOURNEY_TRANSITIONS_SQL),
    ("retention_weekly", P.run_retention_weekly, P.RETENTION_WEEKLY_SQL),
    ("funnel_by_dimension", P.run_funnel_by_dimension, P.FUNNEL_BY_DIMENSION_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, sf_dir, duck, name, job, sql):
    assert_same(job(spark, sf_dir), duck, sql)
