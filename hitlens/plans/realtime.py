"""Packaged realtime and dashboard jobs.

``now`` is never read from the clock: the jobs take the latest stored event
time as the present, so reruns give the same answer.
"""

from __future__ import annotations

from datetime import timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlens.operators import realtime as RT
from hitlens.plans.defaults import SCOPE_SQL, default_query
from hitlens.sources.tables import Tables

WINDOW = timedelta(minutes=30)


def run_active_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = Tables(spark, data_dir).website_event
    return RT.active_visitors(ev, ev.select(F.max("created_at")).scalar())


ACTIVE_VISITORS_SQL = """
WITH n AS (SELECT max(created_at) AS now FROM website_event)
SELECT website_id, count(DISTINCT session_id)::BIGINT AS visitors FROM website_event, n
WHERE created_at BETWEEN n.now - INTERVAL 5 MINUTE AND n.now GROUP BY 1
"""


def live_query(spark: SparkSession, data_dir: str):
    """Default website with the 30 minutes up to its latest event as the live window."""
    q = default_query(spark, data_dir)
    end = q.end.astimezone(timezone.utc) if q.end.tzinfo else q.end
    return q.with_(start=end - WINDOW, end=end, unit="minute")


def run_recent_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    q = live_query(spark, data_dir)
    return RT.recent_activity(Tables(spark, data_dir).website_event, q.website_id, q.start, q.end).select(*RT.RECENT_COLUMNS)


_LIVE_SQL = SCOPE_SQL + """
, lw AS (SELECT e.* FROM website_event e, prm WHERE e.website_id = prm.wid
         AND e.created_at BETWEEN prm.t1 - INTERVAL 30 MINUTE AND prm.t1),
rec AS (SELECT * FROM (SELECT DISTINCT ON (event_id) * FROM lw WHERE event_type <> 5)
        ORDER BY created_at DESC, event_id DESC LIMIT 100)
"""

RECENT_ACTIVITY_SQL = _LIVE_SQL + """
SELECT event_id, session_id, created_at, event_name, url_path, referrer_domain, country FROM rec
"""


def run_realtime_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return RT.realtime_summary(t.website_event, t.website, live_query(spark, data_dir))


REALTIME_SUMMARY_SQL = _LIVE_SQL + """
, views AS (SELECT DISTINCT ON (event_id) * FROM lw WHERE event_type NOT IN (2, 5)
            AND created_at >= greatest((SELECT t1 FROM prm) - INTERVAL 30 MINUTE, (SELECT eff0 FROM prm))),
vs AS (SELECT date_trunc('minute', created_at) AS b, count(*) AS v, count(DISTINCT session_id) AS u FROM views GROUP BY 1),
fc AS (SELECT session_id, arg_min(coalesce(country, ''), (created_at, event_id)) AS c FROM rec GROUP BY 1),
cc AS (SELECT c AS value, count(*) AS y FROM fc GROUP BY 1)
SELECT 'url' AS kind, coalesce(url_path, '') AS value, count(*)::BIGINT AS y FROM rec GROUP BY 2
UNION ALL SELECT 'referrer', coalesce(referrer_domain, ''), count(*)::BIGINT FROM rec GROUP BY 2
UNION ALL SELECT 'country', value, y::BIGINT FROM cc
UNION ALL SELECT 'total', 'views', coalesce((SELECT sum(v) FROM vs), 0)::BIGINT
UNION ALL SELECT 'total', 'visitors', coalesce((SELECT sum(u) FROM vs), 0)::BIGINT
UNION ALL SELECT 'total', 'events', (SELECT count(*) FROM rec WHERE coalesce(event_name, '') <> '')::BIGINT
UNION ALL SELECT 'total', 'countries', (SELECT count(*) FROM cc)::BIGINT
"""


def run_overview_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return RT.overview_report(t.website_event, t.website, default_query(spark, data_dir))
