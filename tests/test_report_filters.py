"""Property filters, cohorts and reset times across the report families, on small built tables."""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

import pytest

from rows import PROPERTY_SCHEMA, SITE, T0, event, events_df, websites_df
from hitlens.operators import  realtime, traffic
from hitlens.operators.query import PropertyFilter, Query

VISITOR_SCHEMA = "website_id string, session_id string, distinct_id string, data_key string, data_type int, " \
                 "string_value string, number_value decimal(22,4), date_value timestamp, created_at timestamp"
REVENUE_SCHEMA = "website_id string, session_id string, event_id string, event_name string, currency string, " \
                 "revenue decimal(38,4), created_at timestamp"


@pytest.fixture(scope="module")
def tables(spark):
    """Two visitors; only the first one's event has plan=pro, and only the second one is a member."""
    rows = [event("v1", "a", "e1", 0, path="/x"), event("v2", "b", "e2", 120, path="/x"), event("v1", "a", "e3", 1, etype=2, name="buy"),
            event("v2", "b", "e4", 121, etype=2, name="buy")]
    at = {r["event_id"]: r["created_at"] for r in rows}
    props = [(SITE, v, e, "/x", "buy", "plan", 1, p, None, None, at[e])
             for v, e, p in (("v1", "e1", "pro"), ("v1", "e3", "pro"), ("v2", "e2", "free"), ("v2", "e4", "free"))]
    members = [(SITE, v, None, "member", 1, m, None, None, T0) for v, m in (("v1", "no"), ("v2", "yes"))]
    return (events_df(spark, rows), spark.createDataFrame(props, PROPERTY_SCHEMA), spark.createDataFrame(members, VISITOR_SCHEMA))


def query(**kw):
    return Query(SITE, T0 - timedelta(days=1), T0 + timedelta(days=1), **kw)


def test_dashboard_looks_a_cohort_up_outside_its_range(spark, tables):
    cohort = {"dateRange": {"startDate": "2026-09-01T00:00:00Z", "endDate": "2026-09-01T11:00:00Z"},
              "action": {"type": "path", "value": "/x"}}
    q = Query(SITE, T0 + timedelta(minutes=1), T0 + timedelta(minutes=130), cohort=cohort)
    events = tables[0].union(events_df(spark, [event("v1", "c", "e9", 60, path="/y")]))
    stats = {r["name"]: r["value"] for r in realtime.overview_report(events, websites_df(spark), q).where("section = 'stats'").collect()}
    assert stats["visitors"] == 1 and stats["pageviews"] == 1


def test_a_visit_begins_where_it_did_whatever_a_filter_keeps(spark):
    """Only the second page has the property; the visit still began at the first."""
    rows = [event("v1", "a", "e1", 0, path="/first"), event("v1", "a", "e2", 1, path="/second"), event("v1", "a", "e3", 2, path="/third")]
    props = spark.createDataFrame([(SITE, "v1", "e2", "/second", None, "plan", 1, "pro", None, None, rows[1]["created_at"])], PROPERTY_SCHEMA)
    q = query(event_filters=(PropertyFilter("plan", "string", "eq", "pro"),), event_properties=props)
    events, sites = events_df(spark, rows), websites_df(spark)
    assert [tuple(r) for r in traffic.entry_exit_pages(events, sites, q, "entry").collect()] == [("/first", 1)]
    assert [tuple(r) for r in traffic.entry_exit_pages(events, sites, q, "exit").collect()] == [("/third", 1)]
    measured = traffic.page_metrics_expanded(events, sites, q, "entry").first()
    assert (measured["name"], measured["pageviews"], measured["bounces"]) == ("/first", 1, 1)
