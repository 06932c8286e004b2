"""Ingestion, rollup and maintenance jobs against their DuckDB statements."""

from __future__ import annotations

import pytest
from hitlens.plans import maintenance as MP


def test_published_messages_round_trip(spark, sf_dir):
    import json

    msgs = MP.run_publish_events(spark, sf_dir)
    ev = spark.read.parquet(f"{sf_dir}/website_event.parquet")
    events = msgs.where("topic = 'events'")
    assert events.count() == ev.select("event_id").distinct().count()
    one = events.orderBy("msg_key").first()
    row = ev.where(ev.event_id == one["msg_key"]).first()
    body = json.loads(one["value"])
    assert body["event_id"] == row["event_id"] and body["url_path"] == row["url_path"]
    assert body["created_at"].startswith(row["created_at"].strftime("%Y-%m-%dT%H:%M:%S"))
