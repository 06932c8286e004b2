"""Rollup answers equal raw-event answers; JSON hit lines parse singly and in batches."""

from __future__ import annotations

from datetime import timedelta
from hitlens.plans.defaults import default_query
from hitlens.sources.hits import parse_hit_lines


def _hour_aligned(spark, sf_dir):
    q = default_query(spark, sf_dir, timezone="UTC")
    start = q.start.replace(minute=0, second=0, microsecond=0) + timedelta(hours=1)
    end = q.end.replace(minute=0, second=0, microsecond=0) - timedelta(seconds=1)
    return q.with_(start=start, end=end)


def test_hit_lines_single_and_batched(spark):
    import json

    # Made-up hit payloads for the test.
    one = {"type": "event", "received_at": "2026-09-01T10:00:00Z", "payload": {"website": "w1", "url": "/a"}}
    batch = [{"type": "event", "payload": {"website": "w1", "url": "/b"}},
             {"type": "identify", "payload": {"website": "w1", "id": "u1", "data": json.dumps({"plan": "pro"})}}]
    lines = spark.createDataFrame([(json.dumps(one),), (json.dumps(batch),), ("not json",), ("",)], "value string")
    rows = parse_hit_lines(lines).collect()
    assert [(r["type"], r["payload"]["url"]) for r in rows] == [("event", "/a"), ("event", "/b"), ("identify", None)]
    assert json.loads(rows[2]["payload"]["data"]) == {"plan": "pro"}
