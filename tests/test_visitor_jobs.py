"""Visitor and visitor-property jobs against their DuckDB statements."""

from __future__ import annotations

import pytest

from compare import assert_same
from hitlens.plans import visitors as P

NAMES = ["visitor_list", "paginate", "visitor_profile", "visitor_totals", "visitor_activity", "visitor_properties",
         "latest_visitor_properties", "visitor_dimension", "visitor_property_catalog", "visitor_property_values",
         "visitor_property_series", "visitor_array_series", "visitor_date_series", "visitor_numeric_series",
         "visitor_numeric_stats", "visitor_property_pivot", "activity_by_property"]


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, sf_dir, duck, name):
    job = getattr(P, f"run_{name}")
    sql = getattr(P, f"{name.upper()}_SQL")
    assert_same(job(spark, sf_dir), duck, sql)
