"""Visit table, saved audiences, erasure, recording ingestion and request files."""

from __future__ import annotations

import json
import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from compare import assert_same
from hitlens.operators.filters import parse_saved_filters
from hitlens.plans import revenue as revenue_jobs
from hitlens.sources.hits import split_requests
from hitlens.sources.sinks import write_csv_files
from rows import event


@pytest.mark.parametrize("jobs, name", [(revenue_jobs, "revenue_by_product"), (revenue_jobs, "revenue_cohorts")])
def test_job_matches_sql(spark, sf_dir, duck, jobs, name):
    assert_same(getattr(jobs, f"run_{name}")(spark, sf_dir), duck, getattr(jobs, f"{name.upper()}_SQL"))


def _number(x):
    try:
        return float(x) if isinstance(x, (int, float, str)) and not isinstance(x, bool) else 0
    except ValueError:
        return 0


def test_unreadable_request_lines_are_set_aside(spark):
    hit = {"type": "event", "payload": {"website": "w", "url": "/a?q=%ZZ é", "name": ""}}
    request = lambda body: json.dumps({"received_at": "2026-09-01T10:00:00.000001Z", "headers": {"user-agent": "x"}, "body": body})
    # made-up broken lines: cut off, plain text, no request, too many hits, hits that are no objects
    broken = [request(hit)[:40], "timed out", "[1]", "{}", request([hit] * 501), ""]
    good = [request(hit), request([hit, {"type": "odd"}]), request([])]
    hits, bad = split_requests(spark.createDataFrame([(x,) for x in good + broken], "value string"))
    assert sorted(r["line"] for r in bad.collect()) == sorted(broken)
    found = hits.select("type", "payload.url", "payload.name", F.unix_micros("received_at") % 1000).collect()
    assert sorted(map(tuple, found), key=repr) == sorted([("event", "/a?q=%ZZ é", "", 1)] * 2 + [("odd", None, None, 1)], key=repr)


def test_csv_files_keep_order_and_blanks(spark, tmp_path):
    lists = spark.createDataFrame([("pages", " b ", 2), ("pages", "a", 2), ("pages", "=c", 9), ("os", 'x"y', 1)], "file string, x string, y long")
    write_csv_files(lists, str(tmp_path / "out"))
    folder = tmp_path / "out" / "file=pages"
    file, = [f for f in os.listdir(folder) if f.endswith(".csv")]
    assert (folder / file).read_text().splitlines() == ["x,y", "'=c,9", " b ,2", "a,2"]
