"""Custom-event and event-property jobs against their DuckDB statements."""

from __future__ import annotations

import pytest

from compare import assert_same
from hitlens.plans import events as P

NAMES = ["event_metrics", "event_metrics_expanded", "event_series", "event_totals", "event_log", "event_property_log",
         "event_properties", "event_property_catalog", "event_property_fields", "event_property_usage",
         "event_property_totals", "event_property_values", "event_property_series", "event_array_series",
         "event_date_series", "event_numeric_series", "event_numeric_stats", "event_property_pivot",
         "property_shares", "date_property_profile"]


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, sf_dir, duck, name):
    job = getattr(P, f"run_{name}")
    sql = getattr(P, f"{name.upper()}_SQL")
    assert_same(job(spark, sf_dir), duck, sql)
