"""Recording and heatmap cases on small built chunks and samples."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

from rows import SITE, T0, websites_df
from hitlens.operators import heatmaps as H
from hitlens.operators.query import Query

CHUNK_SCHEMA = "replay_id string, website_id string, session_id string, visit_id string, chunk_index bigint, " \
               "events string, created_at timestamp"
SAMPLE_SCHEMA = "heatmap_event_id string, website_id string, session_id string, visit_id string, url_path string, " \
                "event_type int, x int, y int, page_x int, page_y int, page_w int, page_h int, viewport_w int, " \
                "viewport_h int, scroll_pct int, created_at timestamp"


def chunks(spark, *event_lists, replay="r1"):
    return spark.createDataFrame([(replay, SITE, "v1", "visit", i, e if isinstance(e, str) else json.dumps(e), T0)
                                  for i, e in enumerate(event_lists)], CHUNK_SCHEMA)


SNAPSHOT = {"type": 2, "timestamp": 1002, "data": {"node": {"type": 0, "childNodes": []}}}


def fragments(event, n=2, gid="g1", ts=1002):
    text = json.dumps(event)
    size = -(-len(text) // n)
    return [{"type": "rrweb-event-fragment", "timestamp": ts, "data": {"id": gid, "index": i, "total": n,
                                                                       "value": text[i * size:(i + 1) * size]}}
            for i in range(n)]


def test_scroll_depth_buckets_the_maximum(spark):
    rows = [(f"h{i}", SITE, "v1", "visit", "/", 2, None, None, None, None, 1000, 3000, 800, 600, pct,
             T0 + timedelta(seconds=i)) for i, pct in enumerate([20, 47, 35])]
    samples = spark.createDataFrame(rows, SAMPLE_SCHEMA)
    q = Query(SITE, T0 - timedelta(days=1), T0 + timedelta(days=1))
    empty_events = spark.createDataFrame([], "website_id string, session_id string, visit_id string, event_id string, created_at timestamp")
    out = H.scroll_depth(samples, empty_events, websites_df(spark), q, "/").collect()
    assert [(r["depth"], r["visits"]) for r in out] == [(40, 1)]
