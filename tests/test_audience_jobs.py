"""Audience jobs: SQL statements where they exist, and a plain-Python check of saved filters."""

from __future__ import annotations

import re
from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest

from compare import assert_same
from hitlens.plans import audiences as P
from hitlens.plans.defaults import default_query


@pytest.mark.parametrize("name", ["exclude_bounces", "filter_by_event_property", "filter_by_visitor_property"])
def test_job_matches_sql(spark, sf_dir, duck, name):
    assert_same(getattr(P, f"run_{name}")(spark, sf_dir), duck, getattr(P, f"{name.upper()}_SQL"), ["event_id", "created_at"])


COLUMNS = {"path": "url_path", "referrer": "referrer_domain", "browser": "browser", "device": "device",
           "country": "country", "utm_source": "utm_source", "event": "event_name", "os": "os", "city": "city"}


def _passes(row, f):
    v = row.get(COLUMNS.get(f["name"], f["name"])) or ""
    op, val = f["operator"], f["value"]
    vals = val if isinstance(val, list) else [val]
    if op == "eq":
        return v in vals
    if op == "neq":
        return v not in vals
    if op == "c":
        return str(vals[0]).lower() in v.lower()
    if op == "dnc":
        return str(vals[0]).lower() not in v.lower()
    if op == "re":
        return re.search(str(vals[0]), v, re.I) is not None
    if op == "nre":
        return re.search(str(vals[0]), v, re.I) is None
    raise ValueError(op)


def _keep(row, filters, match):
    results = [_passes(row, f) for f in filters]
    ok = all(results) if match == "all" else any(results)
    if any(f["name"] == "referrer" for f in filters):
        ok = ok and (row.get("referrer_domain") or "") != (row.get("hostname") or "")
    return ok


def test_apply_segment_by_plain_python(spark, sf_dir):
    q = default_query(spark, sf_dir)
    _, _, params = P.saved(spark, sf_dir, "segment")
    seg = [{"name": f.name, "operator": f.operator, "value": f.value} for f in params["filters"]]
    adhoc = [{"name": f.name, "operator": f.operator, "value": f.value} for f in P.ADHOC_FILTERS]
    names = {f["name"] for f in seg}
    filters = [f for f in adhoc if f["name"] not in names] + seg
    rows = pq.read_table(f"{sf_dir}/website_event.parquet").to_pylist()
    want = sorted(r["event_id"] for r in rows if r["website_id"] == q.website_id
                  and _keep(r, filters, params.get("match") or "all"))
    got = sorted(r["event_id"] for r in P.run_apply_segment(spark, sf_dir).collect())
    assert got == want and len(want) > 0


def test_apply_cohort_by_plain_python(spark, sf_dir):
    q = default_query(spark, sf_dir)
    _, _, params = P.saved(spark, sf_dir, "cohort")
    filters = [{"name": f.name, "operator": f.operator, "value": f.value} for f in params["filters"]]
    lo = datetime.fromisoformat(params["dateRange"]["startDate"].replace("Z", "+00:00"))
    hi = datetime.fromisoformat(params["dateRange"]["endDate"].replace("Z", "+00:00"))
    col = "url_path" if params["action"]["type"] == "path" else "event_name"
    rows = pq.read_table(f"{sf_dir}/website_event.parquet").to_pylist()

    def utc(t):
        return t if t.tzinfo else t.replace(tzinfo=timezone.utc)

    who = {r["session_id"] for r in rows if r["website_id"] == q.website_id and lo <= utc(r["created_at"]) <= hi
           and r[col] == params["action"]["value"] and _keep(r, filters, params.get("match") or "all")}
    want = sorted(r["event_id"] for r in rows if r["website_id"] == q.website_id and r["session_id"] in who)
    got = sorted(r["event_id"] for r in P.run_apply_cohort(spark, sf_dir).collect())
    assert got == want
