"""Packaged custom-event and event-property jobs (default scope, fixed property choices)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlens.operators import events as E
from hitlens.operators.properties import date_property_profile, property_shares
from hitlens.plans.defaults import SCOPE_SQL, default_query
from hitlens.sources.tables import Tables

# The property reports look at one custom event and some of its keys.
EVENT_NAME = "signup"
STRING_KEY = "category"
ARRAY_KEY = "items"
DATE_KEY = "signup_date"
NUMBER_EVENT = "purchase"
NUMBER_KEY = "revenue"


def _args(spark, data_dir):
    t = Tables(spark, data_dir)
    return t.website_event, t.website, t.event_data, default_query(spark, data_dir)


def run_event_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    ev, web, _, q = _args(spark, data_dir)
    return E.event_metrics(ev, web, q)


EVENT_METRICS_SQL = SCOPE_SQL + """
SELECT event_name AS x, count(*)::BIGINT AS y FROM ev WHERE event_type = 2 GROUP BY 1 ORDER BY y DESC, x LIMIT 500
"""


def run_event_metrics_expanded(spark: SparkSession, data_dir: str) -> DataFrame:
    ev, web, _, q = _args(spark, data_dir)
    return E.event_metrics_expanded(ev, web, q)


EVENT_METRICS_EXPANDED_SQL = SCOPE_SQL + """
, v AS (SELECT event_name AS name, session_id, visit_id, count(*) c,
               epoch(max(created_at))::BIGINT - epoch(min(created_at))::BIGINT t
        FROM ev WHERE event_type = 2 GROUP BY 1, 2, 3)
SELECT name, sum(c)::BIGINT AS pageviews, count(DISTINCT session_id)::BIGINT AS visitors, count(*)::BIGINT AS visits,
       count(*) FILTER (WHERE c = 1)::BIGINT AS bounces, sum(t)::BIGINT AS totaltime
FROM v GROUP BY 1 ORDER BY visitors DESC, visits DESC, name LIMIT 500
"""


def run_event_series(spark: SparkSession, data_dir: str) -> DataFrame:
    ev, web, _, q = _args(spark, data_dir)
    return E.event_series(ev, web, q, top_n=5)


EVENT_SERIES_SQL = SCOPE_SQL + """
, tn AS (SELECT event_name FROM ev WHERE event_type = 2 GROUP BY 1 ORDER BY count(*) DESC, event_name LIMIT 5)
SELECT event_name AS x, date_trunc('day', timezone('America/New_York', created_at)) AS t, count(*)::BIGINT AS y
FROM ev WHERE event_type = 2 AND event_name IN (SELECT event_name FROM tn) GROUP BY 1, 2
"""


def run_event_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    ev, web, _, q = _args(spark, data_dir)
    return E.event_totals(ev, web, q)


EVENT_TOTALS_SQL = SCOPE_SQL + """
SELECT count(*)::BIGINT AS events, count(DISTINCT session_id)::BIGINT AS visitors,
       count(DISTINCT (session_id, visit_id))::BIGINT AS visits, count(DISTINCT event_name)::BIGINT AS unique_events
FROM ev WHERE event_type = 2
"""


def run_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    ev, web, props, q = _args(spark, data_dir)
    return E.event_log(ev, web, props, q)


EVENT_LOG_SQL = SCOPE_SQL + """
, hd AS (SELECT DISTINCT d.event_id FROM event_data d, prm WHERE d.website_id = prm.wid AND d.created_at BETWEEN prm.t0 AND prm.t1)
SELECT event_id, session_id, created_at, event_type, event_name, url_path, url_query, referrer_domain, page_title,
       country, city, device, os, browser, hostname, event_id IN (SELECT event_id FROM hd) AS has_data
FROM ev WHERE event_type <> 5 ORDER BY created_at DESC, event_id DESC LIMIT 20
"""

_PROPS_IN_SCOPE_SQL = """
, pr AS (SELECT DISTINCT d.* FROM event_data d, prm WHERE d.website_id = prm.wid
         AND d.event_id IN (SELECT event_id FROM scoped))
"""


def run_event_property_log(spark: SparkSession, data_dir: str) -> DataFrame:
    ev, web, props, q = _args(spark, data_dir)
    return E.event_property_log(ev, web, props, q)


EVENT_PROPERTY_LOG_SQL = SCOPE_SQL + """
, sp AS (SELECT DISTINCT d.event_id, d.data_key, d.data_type, d.string_value, d.number_value, d.date_value
         FROM event_data d, prm WHERE d.website_id = prm.wid),
pg AS (SELECT DISTINCT event_id, event_name, created_at FROM ev WHERE event_type = 2
       AND event_id IN (SELECT event_id FROM sp) ORDER BY created_at DESC, event_id LIMIT 20)
SELECT pg.event_id, pg.event_name, pg.created_at, sp.data_key, sp.data_type, sp.string_value, sp.number_value, sp.date_value
FROM pg JOIN sp USING (event_id)
"""


def newest_event_with_properties(spark: SparkSession, data_dir: str) -> str:
    """Id of the default website's newest property-bearing event (ties: largest id)."""
    t = Tables(spark, data_dir)
    q = default_query(spark, data_dir)
    row = (t.event_data.where(F.col("website_id") == q.website_id)
           .orderBy(F.desc("created_at"), F.desc("event_id")).select("event_id").first())
    return row["event_id"] if row else ""


def run_event_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    q = default_query(spark, data_dir)
    return E.event_properties(t.event_data, q.website_id, newest_event_with_properties(spark, data_dir))


EVENT_PROPERTIES_SQL = SCOPE_SQL + """
, pick AS (SELECT event_id FROM event_data, prm WHERE website_id = prm.wid ORDER BY created_at DESC, event_id DESC LIMIT 1)
SELECT DISTINCT data_key, data_type, string_value, number_value, date_value, created_at
FROM event_data, prm WHERE website_id = prm.wid AND event_id = (SELECT event_id FROM pick)
"""


def run_event_property_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    ev, web, props, q = _args(spark, data_dir)
    return E.event_property_catalog(ev, web, props, q)


EVENT_PROPERTY_CATALOG_SQL = SCOPE_SQL + _PROPS_IN_SCOPE_SQL + """
SELECT event_name, data_key, data_type, NULL::VARCHAR AS value, count(*)::BIGINT AS total FROM pr
GROUP BY 1, 2, 3 ORDER BY event_name, data_key, data_type LIMIT 500
"""


def run_event_property_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    ev, web, props, q = _args(spark, data_dir)
    return E.event_property_fields(ev, web, props, q)


EVENT_PROPERTY_FIELDS_SQL = SCOPE_SQL + _PROPS_IN_SCOPE_SQL + """
SELECT data_key, data_type, count(*)::BIGINT AS total FROM pr GROUP BY 1, 2 ORDER BY total DESC, data_key, data_type LIMIT 500
"""


def run_event_property_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    ev, web, props, q = _args(spark, data_dir)
    return E.event_property_usage(ev, web, props, q)


EVENT_PROPERTY_USAGE_SQL = SCOPE_SQL + _PROPS_IN_SCOPE_SQL + """
SELECT event_name, data_key, data_type, count(*)::BIGINT AS total FROM pr GROUP BY 1, 2, 3
ORDER BY event_name, total DESC, data_key, data_type LIMIT 500
"""


def run_event_property_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    ev, web, props, q = _args(spark, data_dir)
    return E.event_property_totals(ev, web, props, q)


EVENT_PROPERTY_TOTALS_SQL = SCOPE_SQL + _PROPS_IN_SCOPE_SQL + """
SELECT count(DISTINCT event_id)::BIGINT AS events, count(DISTINCT (event_name, data_key))::BIGINT AS properties,
       count(*)::BIGINT AS records FROM pr
"""


def run_event_property_values(spark: SparkSession, data_dir: str) -> DataFrame:
    ev, web, props, q = _args(spark, data_dir)
    return E.event_property_values(ev, web, props, q, NUMBER_EVENT, NUMBER_KEY, 2)


_KEY_ROWS_SQL = _PROPS_IN_SCOPE_SQL + """
, kr AS (SELECT pr.* FROM pr, prm WHERE event_name = 'signup' AND created_at BETWEEN prm.t0 AND prm.t1)
"""

_NUMBER_ROWS_SQL = _PROPS_IN_SCOPE_SQL + """
, kr AS (SELECT pr.* FROM pr, prm WHERE event_name = 'purchase' AND created_at BETWEEN prm.t0 AND prm.t1)
"""

EVENT_PROPERTY_VALUES_SQL = SCOPE_SQL + _NUMBER_ROWS_SQL + """
SELECT replace(string_value, '.0000', '') AS value, count(*)::BIGINT AS total FROM kr
WHERE data_key = 'revenue' AND data_type = 2 AND string_value IS NOT NULL
GROUP BY 1 ORDER BY total DESC, value LIMIT 100
"""


def run_event_property_series(spark: SparkSession, data_dir: str) -> DataFrame:
    ev, web, props, q = _args(spark, data_dir)
    return E.event_property_series(ev, web, props, q, EVENT_NAME, STRING_KEY)


EVENT_PROPERTY_SERIES_SQL = SCOPE_SQL + _KEY_ROWS_SQL + """
SELECT string_value AS value, date_trunc('day', timezone('America/New_York', created_at)) AS t, count(*)::BIGINT AS y
FROM kr WHERE data_key = 'category' AND data_type IN (1, 3) AND string_value IS NOT NULL GROUP BY 1, 2
"""


def run_event_array_series(spark: SparkSession, data_dir: str) -> DataFrame:
    ev, web, props, q = _args(spark, data_dir)
    return E.event_array_series(ev, web, props, q, EVENT_NAME, ARRAY_KEY)


EVENT_ARRAY_SERIES_SQL = SCOPE_SQL + _KEY_ROWS_SQL + """
, el AS (SELECT unnest(try_cast(string_value AS VARCHAR[])) AS value, created_at FROM kr
         WHERE data_key = 'items' AND data_type = 5 AND json_valid(string_value))
SELECT value, date_trunc('day', timezone('America/New_York', created_at)) AS t, count(*)::BIGINT AS y
FROM el WHERE value IS NOT NULL GROUP BY 1, 2
"""


def run_event_date_series(spark: SparkSession, data_dir: str) -> DataFrame:
    ev, web, props, q = _args(spark, data_dir)
    return E.event_date_series(ev, web, props, q, EVENT_NAME, DATE_KEY)


EVENT_DATE_SERIES_SQL = SCOPE_SQL + _KEY_ROWS_SQL + """
SELECT date_trunc('second', timezone('America/New_York', date_value)) AS value, count(*)::BIGINT AS y
FROM kr WHERE data_key = 'signup_date' AND data_type = 4 AND date_value IS NOT NULL GROUP BY 1
"""


def run_event_numeric_series(spark: SparkSession, data_dir: str) -> DataFrame:
    ev, web, props, q = _args(spark, data_dir)
    return E.event_numeric_series(ev, web, props, q, NUMBER_EVENT, NUMBER_KEY, "sum")


EVENT_NUMERIC_SERIES_SQL = SCOPE_SQL + _NUMBER_ROWS_SQL + """
SELECT date_trunc('day', timezone('America/New_York', created_at)) AS t, sum(number_value::DOUBLE) AS y
FROM kr WHERE data_key = 'revenue' AND data_type = 2 AND number_value IS NOT NULL GROUP BY 1
"""


def run_event_numeric_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    ev, web, props, q = _args(spark, data_dir)
    return E.event_numeric_stats(ev, web, props, q, NUMBER_EVENT, NUMBER_KEY)


EVENT_NUMERIC_STATS_SQL = SCOPE_SQL + _NUMBER_ROWS_SQL + """
, n AS (SELECT number_value::DOUBLE AS x FROM kr WHERE data_key = 'revenue' AND data_type = 2 AND number_value IS NOT NULL)
SELECT coalesce(sum(x), 0) AS total, coalesce(avg(x), 0) AS average, coalesce(quantile_cont(x, 0.5), 0) AS median,
       coalesce(max(x), 0) AS max, coalesce(min(x), 0) AS min, count(x)::BIGINT AS count FROM n
"""


def run_event_property_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    ev, web, props, q = _args(spark, data_dir)
    return E.event_property_pivot(ev, web, props, q, EVENT_NAME)


EVENT_PROPERTY_PIVOT_SQL = SCOPE_SQL + """
, e AS (SELECT DISTINCT event_id, session_id, created_at FROM ev WHERE event_type = 2 AND event_name = 'signup'),
k AS (SELECT d.event_id, d.data_key, max(CASE WHEN d.data_type = 4
              THEN coalesce(d.string_value, strftime(d.date_value, '%Y-%m-%dT%H:%M:%S.%g') || 'Z') ELSE d.string_value END) AS v
      FROM event_data d, prm WHERE d.website_id = prm.wid AND d.event_name = 'signup' GROUP BY 1, 2),
m AS (SELECT event_id, map_from_entries(list(struct_pack(k := data_key, v := v))) AS properties FROM k GROUP BY 1)
SELECT e.event_id, e.session_id, e.created_at, m.properties FROM e JOIN m USING (event_id)
ORDER BY created_at DESC, event_id DESC LIMIT 20
"""


def run_property_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return property_shares(run_event_property_series(spark, data_dir))


PROPERTY_SHARES_SQL = SCOPE_SQL + _KEY_ROWS_SQL + """
, s AS (SELECT string_value AS value, count(*) AS y FROM kr
        WHERE data_key = 'category' AND data_type IN (1, 3) AND string_value IS NOT NULL GROUP BY 1)
SELECT value, y::BIGINT AS total, 100.0 * y / (SELECT sum(y) FROM s) AS share FROM s
"""


def run_date_property_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return date_property_profile(run_event_date_series(spark, data_dir), "month")


DATE_PROPERTY_PROFILE_SQL = SCOPE_SQL + _KEY_ROWS_SQL + """
, s AS (SELECT date_trunc('second', timezone('America/New_York', date_value)) AS value, count(*) AS y
        FROM kr WHERE data_key = 'signup_date' AND data_type = 4 AND date_value IS NOT NULL GROUP BY 1),
b AS (SELECT strftime(date_trunc('month', value), '%Y-%m-%d') AS label, sum(y)::BIGINT AS y FROM s GROUP BY 1),
w AS (SELECT g.i AS wd, coalesce(sum(s.y), 0)::BIGINT AS y FROM range(7) g(i) LEFT JOIN s ON dayofweek(s.value) = g.i GROUP BY 1)
SELECT 'bucket' AS kind, label, y FROM b
UNION ALL SELECT 'weekday', wd::VARCHAR, y FROM w
UNION ALL (SELECT 'busiest_bucket', label, y FROM b ORDER BY y DESC, label LIMIT 1)
UNION ALL (SELECT 'busiest_weekday', wd::VARCHAR, y FROM w WHERE y > 0 ORDER BY y DESC, wd LIMIT 1)
"""
