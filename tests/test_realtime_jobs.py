"""Realtime jobs against their DuckDB statements; the dashboard against its parts."""

from __future__ import annotations

import pytest

from compare import assert_same, spark_rows
from hitlens.plans import realtime as P
from hitlens.plans import traffic as TP


@pytest.mark.parametrize("name", ["recent_activity", "realtime_summary"])
def test_job_matches_sql(spark, sf_dir, duck, name):
    assert_same(getattr(P, f"run_{name}")(spark, sf_dir), duck, getattr(P, f"{name.upper()}_SQL"))


def test_overview_sections_match_reports(spark, sf_dir, duck):
    out = P.run_overview_report(spark, sf_dir)
    stats = {r["name"]: (r["value"], r["prev"]) for r in out.where("section = 'stats'").collect()}
    rates = {r["metric"]: (r["value"], r["prev"]) for r in TP.run_engagement_rates(spark, sf_dir).collect()}
    assert stats == rates
    views = sorted(r["value"] for r in out.where("section = 'views'").collect())
    want = sorted(float(y or 0) for (_, y) in duck.execute(TP.FILL_SERIES_SQL).fetchall())
    assert views == want
    pages = spark_rows(out.where("section = 'pages'").selectExpr("name", "CAST(value AS BIGINT) AS y"))
    top10 = duck.execute(TP.PAGE_METRICS_SQL).fetchall()[:10]
    assert pages == sorted((x, y) for x, y in top10)
