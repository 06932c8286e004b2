"""Traffic jobs against their DuckDB statements on the sf0.01 tables."""

from __future__ import annotations

import pytest

from compare import assert_same
from hitlens.plans import traffic as P

CASES = [
    ("website_stats", P.run_website_stats, P.WEBSITE_STATS_SQL),
    ("scope_events", P.run_scope_events, P.SCOPE_EVENTS_SQL),
    ("filter_events", P.run_filter_events, P.FILTER_EVENTS_SQL),
    ("bucket_time", P.run_bucket_time, P.BUCKET_TIME_SQL),
    ("pageview_series", P.run_pageview_series, P.PAGEVIEW_SERIES_SQL),
    ("visitor_series", P.run_visitor_series, P.VISITOR_SERIES_SQL),
    ("fill_series", P.run_fill_series, P.FILL_SERIES_SQL),
    ("page_metrics", P.run_page_metrics, P.PAGE_METRICS_SQL),
    ("visitor_metrics", P.run_visitor_metrics, P.VISITOR_METRICS_SQL),
    ("entry_exit_pages", P.run_entry_exit_pages, P.ENTRY_EXIT_PAGES_SQL),
    ("page_metrics_expanded", P.run_page_metrics_expanded, P.PAGE_METRICS_EXPANDED_SQL),
    ("visitor_metrics_expanded", P.run_visitor_metrics_expanded, P.VISITOR_METRICS_EXPANDED_SQL),
    ("referrer_groups", P.run_referrer_groups, P.REFERRER_GROUPS_SQL),
    ("channel_metrics", P.run_channel_metrics, P.CHANNEL_METRICS_SQL),
    ("channel_metrics_expanded", P.run_channel_metrics_expanded, P.CHANNEL_METRICS_EXPANDED_SQL),
    ("weekly_traffic", P.run_weekly_traffic, P.WEEKLY_TRAFFIC_SQL),
    ("dimension_values", P.run_dimension_values, P.DIMENSION_VALUES_SQL),
    ("data_range", P.run_data_range, P.DATA_RANGE_SQL),
    ("breakdown", P.run_breakdown, P.BREAKDOWN_SQL),
    ("utm_report", P.run_utm_report, P.UTM_REPORT_SQL),
    ("usage", P.run_usage, P.USAGE_SQL),
    ("compare_periods", P.run_compare_periods, P.COMPARE_PERIODS_SQL),
    ("engagement_rates", P.run_engagement_rates, P.ENGAGEMENT_RATES_SQL),
    ("channel_series", P.run_channel_series, P.CHANNEL_SERIES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, sf_dir, duck, name, job, sql):
    assert_same(job(spark, sf_dir), duck, sql)


def test_approximate_overview_is_close(spark, sf_dir):
    exact = P.run_website_stats(spark, sf_dir).first()
    approx = P.run_website_stats_approx(spark, sf_dir).first()
    for m in ("pageviews", "bounces", "totaltime"):
        assert approx[m] == exact[m]
    for m in ("visitors", "visits"):
        assert abs(approx[m] - exact[m]) <= 0.02 * exact[m]
