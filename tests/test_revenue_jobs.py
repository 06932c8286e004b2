"""Revenue and web-vitals jobs against their DuckDB statements."""

from __future__ import annotations

import pytest

from compare import assert_same
from hitlens.plans import revenue as P

NAMES = ["extract_revenue", "revenue_series", "revenue_stats", "revenue_by_geo", "revenue_by_referrer",
         "revenue_by_channel", "buyers", "vitals_stats", "vitals_report", "vitals_by", "rate_vitals"]


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, sf_dir, duck, name):
    job = getattr(P, f"run_{name}")
    sql = getattr(P, f"{name.upper()}_SQL")
    assert_same(job(spark, sf_dir), duck, sql)


def test_approximate_p75_within_rank_bound(spark, sf_dir, duck):
    exact = P.run_vitals_stats(spark, sf_dir).first()
    approx = P.run_vitals_stats_approx(spark, sf_dir).first()
    assert approx["count"] == exact["count"]
    for v in ("lcp", "inp", "cls", "fcp", "ttfb"):
        if exact[v] is None:
            assert approx[v] is None
            continue
        n, below = duck.execute(
            f"SELECT count({v}), count(*) FILTER (WHERE {v} < {approx[v]}) FROM ({P.SCOPE_SQL} SELECT * FROM ev WHERE event_type = 5)"
        ).fetchone()
        assert abs(below - 0.75 * n) <= max(1.0, 0.01 * n) + 1
