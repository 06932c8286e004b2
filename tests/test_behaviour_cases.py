"""Hand-worked behaviour cases on small built tables."""

from __future__ import annotations

from datetime import timedelta

from rows import SITE, T0, event, events_df, websites_df
from hitlens.operators import behaviour as B
from hitlens.operators.query import Query

Q = Query(SITE, T0 - timedelta(days=1), T0 + timedelta(days=1), timezone="UTC")


def reach(spark, rows, steps, window):
    out = B.funnel(events_df(spark, rows), websites_df(spark), Q, steps, window).orderBy("step").collect()
    return [r["visitors"] for r in out]


def test_funnel_uses_any_earlier_step_row(spark):
    rows = [event(minute=0, path="/a"), event(minute=50, path="/a"), event(minute=55, path="/b")]
    assert reach(spark, rows, [B.Step("path", "/a"), B.Step("path", "/b")], 10) == [1, 1]


def test_funnel_window_is_per_step_and_inclusive(spark):
    rows = [event(minute=0, path="/a"), event(minute=10, path="/b"), event(minute=20, path="/c")]
    assert reach(spark, rows, [B.Step("path", "/a"), B.Step("path", "/b"), B.Step("path", "/c")], 10) == [1, 1, 1]


def test_funnel_one_row_serves_two_steps(spark):
    rows = [event(minute=0, path="/a")]
    assert reach(spark, rows, [B.Step("path", "/a"), B.Step("path", "/a")], 10) == [1, 1]


def test_funnel_outside_window_and_wildcards(spark):
    rows = [event(minute=0, path="/shop/x"), event(minute=11, path="/cart"),
            event(session="v2", minute=0, path="/shop/y"), event(session="v2", minute=5, path="/cart"),
            event(session="v2", minute=5, path="/cart", eid="copy"), event(session="v2", minute=5, path="/cart", eid="copy")]
    out = B.funnel(events_df(spark, rows), websites_df(spark), Q, [B.Step("path", "/shop*"), B.Step("path", "*art")], 10)
    r = {x["step"]: x for x in out.collect()}
    assert (r[1]["visitors"], r[2]["visitors"], r[2]["dropped"]) == (2, 1, 1)
    assert r[1]["dropoff"] is None and abs(r[2]["dropoff"] - 0.5) < 1e-9 and abs(r[2]["remaining"] - 0.5) < 1e-9


def test_funnel_chain_across_time_chunks(spark):
    # Steps far apart in absolute time but each within the window of the previous one.
    rows = [event(minute=0, path="/a"), event(minute=9, path="/b"), event(minute=18, path="/c"),
            event(session="v2", minute=0, path="/a"), event(session="v2", minute=25, path="/b")]
    assert reach(spark, rows, [B.Step("path", "/a"), B.Step("path", "/b"), B.Step("path", "/c")], 10) == [2, 1, 1]


def test_journeys_merge_repeats_after_grouping(spark):
    rows = [event(visit="1", minute=0, path="A"), event(visit="1", minute=1, path="A"), event(visit="1", minute=2, path="B"),
            event(visit="2", minute=0, path="A"), event(visit="2", minute=1, path="B"), event(visit="2", minute=2, path="B")]
    out = B.journeys(events_df(spark, rows), websites_df(spark), Q, steps=3).collect()
    assert sorted((tuple(r["items"]), r["count"]) for r in out) == [(("A", "B"), 1), (("A", "B"), 1)]


def test_last_click_without_earlier_row(spark):
    rows = [event(minute=0, etype=2, name="buy", path="/", referrer_domain="news.example")]
    out = B.attribution(events_df(spark, rows), websites_df(spark), Q, B.Step("event", "buy"), "last-click").collect()
    by = {(r["dimension"], r["value"]): r["y"] for r in out}
    assert by[("total", "visitors")] == 1
    assert [k for k in by if k[0] != "total"] == []


def test_first_click_credits_all_tied_rows(spark):
    rows = [event(minute=0, referrer_domain="a.example", eid="e1"), event(minute=0, utm_source="mail", eid="e2"),
            event(minute=5, etype=2, name="buy", referrer_domain="late.example")]
    out = B.attribution(events_df(spark, rows), websites_df(spark), Q, B.Step("event", "buy"), "first-click").collect()
    by = {(r["dimension"], r["value"]): r["y"] for r in out}
    assert by[("referrer", "a.example")] == 1 and by[("utm_source", "mail")] == 1 and ("referrer", "late.example") not in by


def test_retention_counts_days_from_first_local_day(spark):
    rows = [event(minute=0), event(minute=60 * 24 * 2), event(session="v2", minute=60 * 24)]
    q = Query(SITE, T0 - timedelta(days=1), T0 + timedelta(days=5), timezone="UTC")
    out = {(str(r["date"]), r["day"]): (r["visitors"], r["return_visitors"])
           for r in B.retention(events_df(spark, rows), websites_df(spark), q).collect()}
    assert out == {("2026-09-01", 0): (1, 1), ("2026-09-01", 2): (1, 1), ("2026-09-02", 0): (1, 1)}
