"""Hand-worked report and filter cases on small built tables."""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

import pytest

from rows import PROPERTY_SCHEMA, SITE, T0, event, events_df, websites_df
from hitlens.operators import traffic as TR
from hitlens.operators.filters import filter_by_event_property, filter_events
from hitlens.operators.query import Filter, PropertyFilter, Query

Q = Query(SITE, T0 - timedelta(days=1), T0 + timedelta(days=1), timezone="UTC")


def test_website_stats_example(spark):
    rows = [event(visit="1", minute=0), event(visit="1", minute=1), event(visit="2", minute=30),
            event(visit="2", minute=31, etype=2, name="click"), event(visit="2", minute=30, eid="dup-1"),
            event(visit="2", minute=30, eid="dup-1")]
    r = TR.website_stats(events_df(spark, rows), websites_df(spark), Q).first()
    # The copied event dup-1 counts once, so visit 2 has two views.
    assert (r["pageviews"], r["visitors"], r["visits"], r["bounces"], r["totaltime"]) == (4, 1, 2, 0, 60)


def test_reset_time_hides_older_rows(spark):
    rows = [event(minute=0), event(minute=120, visit="b")]
    r = TR.website_stats(events_df(spark, rows), websites_df(spark, reset_at=T0 + timedelta(minutes=60)), Q).first()
    assert r["pageviews"] == 1


def test_empty_scope_gives_zeros(spark):
    rows = [event(minute=0)]
    q = Query("other-site", Q.start, Q.end)
    r = TR.website_stats(events_df(spark, rows), websites_df(spark), q).first()
    assert tuple(r) == (0, 0, 0, 0, 0)


def test_filters_null_as_empty_and_any_mode(spark):
    rows = [event(eid="1", browser=None), event(eid="2", browser="chrome"), event(eid="3", browser="firefox", etype=2)]
    df = events_df(spark, rows)
    neq = {r["event_id"] for r in filter_events(df, [Filter("browser", "neq", ["chrome"])]).collect()}
    assert neq == {"1", "3"}
    anym = filter_events(df, [Filter("browser", "eq", ["chrome"]), Filter("browser", "c", "FIRE"),
                              Filter("eventType", "eq", [1])], "any")
    assert {r["event_id"] for r in anym.collect()} == {"2"}
    with pytest.raises(ValueError):
        filter_events(df, [Filter("browser", "s", "x")])


def test_property_negation_needs_the_key(spark):
    rows = [event(eid="with-plan"), event(eid="no-plan"), event(eid="pro")]
    props = spark.createDataFrame([
        (SITE, "v1", "with-plan", "/", None, "plan", 1, "free", None, None, T0),
        (SITE, "v1", "pro", "/", None, "plan", 1, "pro", None, None, T0),
        (SITE, "v1", "no-plan", "/", None, "size", 2, "3.0000", Decimal("3"), None, T0),
    ], PROPERTY_SCHEMA)
    out = filter_by_event_property(events_df(spark, rows), props, [PropertyFilter("plan", "string", "neq", "pro")])
    assert {r["event_id"] for r in out.collect()} == {"with-plan"}


def test_weekly_grid_is_complete(spark):
    out = TR.weekly_traffic(events_df(spark, [event(minute=0)]), websites_df(spark), Q).collect()
    assert len(out) == 168 and sum(r["y"] for r in out) == 1
    # 2026-09-01 is a Tuesday: weekday 2 with Sunday 0.
    assert [(r["weekday"], r["hour"]) for r in out if r["y"]] == [(2, 10)]


def test_bucket_unit_coarsens_with_range():
    from datetime import datetime
    from hitlens.functions.timebucket import effective_unit
    s = datetime(2026, 1, 1)
    assert effective_unit(s, s + timedelta(minutes=60), "minute") == "minute"
    assert effective_unit(s, s + timedelta(minutes=61), "minute") == "hour"
    assert effective_unit(s, s + timedelta(days=31), "hour") == "day"
    assert effective_unit(s, datetime(2026, 8, 2), "day") == "month"
    assert effective_unit(s, s + timedelta(days=1), "year") == "year"


def test_channel_prefers_classified_rows(spark):
    rows = [event(visit="1", minute=0, referrer_domain="example.test", url_query="x=1"),
            event(visit="1", minute=1, referrer_domain="www.google.com"),
            event(visit="2", minute=0, url_query="utm_medium=cpc&utm_source=bing")]
    out = {r["x"]: r["y"] for r in TR.channel_metrics(events_df(spark, rows), websites_df(spark), Q).collect()}
    assert out == {"organicSearch": 1, "paidAds": 1}


def test_events_without_the_property_are_dropped_before_the_join(spark):
    events = events_df(spark, [event(eid=str(i), minute=i) for i in (*range(300), 7)])
    props = spark.createDataFrame([(SITE, "v1", str(i), "/", "buy", "plan", 1, "free", None, None, T0) for i in (7, 7, 12)], PROPERTY_SCHEMA)
    out = filter_by_event_property(events, props, [PropertyFilter("plan", "string", "neq", "pro")])
    assert sorted(r["event_id"] for r in out.collect()) == ["12", "7", "7"]
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join LeftSemi") < plan.index("Join Inner")  # the bits are tested below the join by key
