"""Packaged visitor and visitor-property jobs (default scope, fixed property keys)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlens.operators import visitors as V
from hitlens.plans.defaults import SCOPE_SQL, default_query
from hitlens.session import scratch_path
from hitlens.sources.sinks import current_partitions
from hitlens.sources.tables import Tables
from hitlens.streaming.jobs import upsert_visitor_properties

STRING_KEY = "plan"
ARRAY_KEY = "tags"
DATE_KEY = "signup_at"
NUMBER_KEY = "company_size"


def _args(spark, data_dir):
    t = Tables(spark, data_dir)
    return t.website_event, t.website, t.session_data, default_query(spark, data_dir)


def most_active_visitor(spark: SparkSession, data_dir: str) -> str:
    """The default website's visitor with the most stored rows (ties: smallest id)."""
    t = Tables(spark, data_dir)
    q = default_query(spark, data_dir)
    row = (t.website_event.where(F.col("website_id") == q.website_id).groupBy("session_id").count()
           .orderBy(F.desc("count"), F.asc("session_id")).first())
    return row["session_id"]


def most_described_visitor(spark: SparkSession, data_dir: str) -> str:
    """The default website's visitor with the most property writes (ties: smallest id)."""
    t = Tables(spark, data_dir)
    q = default_query(spark, data_dir)
    row = (t.session_data.where(F.col("website_id") == q.website_id).groupBy("session_id").count()
           .orderBy(F.desc("count"), F.asc("session_id")).first())
    return row["session_id"] if row else ""


_ACTIVE_VISITOR_SQL = """
, av AS (SELECT session_id FROM website_event, prm WHERE website_id = prm.wid GROUP BY 1 ORDER BY count(*) DESC, session_id LIMIT 1)
"""

_LATEST_SQL = """
, lp AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY website_id, session_id, data_key
           ORDER BY created_at DESC, data_type DESC NULLS LAST, string_value DESC NULLS LAST,
                    number_value DESC NULLS LAST, date_value DESC NULLS LAST, distinct_id DESC NULLS LAST) AS rn
         FROM session_data) WHERE rn = 1),
act AS (SELECT DISTINCT website_id, session_id FROM scoped),
cur AS (SELECT lp.* FROM lp SEMI JOIN act USING (website_id, session_id))
"""


def run_visitor_list(spark: SparkSession, data_dir: str) -> DataFrame:
    ev, web, _, q = _args(spark, data_dir)
    return V.visitor_list(ev, web, q)


VISITOR_LIST_SQL = SCOPE_SQL + """
, r AS (SELECT * FROM ev WHERE event_type <> 5),
per AS (SELECT session_id, arg_max((hostname, browser, os, device, screen, language, country, region, city), (created_at, event_id)) AS l,
               min(created_at) AS first_at, max(created_at) AS last_at, count(DISTINCT visit_id)::BIGINT AS visits,
               count(*) FILTER (WHERE event_type = 1)::BIGINT AS views, count(*) FILTER (WHERE event_type = 2)::BIGINT AS events
        FROM r GROUP BY 1)
SELECT row_number() OVER (ORDER BY last_at DESC, session_id)::BIGINT AS pos, session_id,
       l[1] AS hostname, l[2] AS browser, l[3] AS os, l[4] AS device, l[5] AS screen, l[6] AS language,
       l[7] AS country, l[8] AS region, l[9] AS city, first_at, last_at, visits, views, events,
       (SELECT count(*) FROM per)::BIGINT AS count
FROM per ORDER BY last_at DESC, session_id LIMIT 20
"""


def run_paginate(spark: SparkSession, data_dir: str) -> DataFrame:
    ev, web, _, q = _args(spark, data_dir)
    return V.visitor_list(ev, web, q, page=2, size=20).select("pos", "session_id", "count")


PAGINATE_SQL = SCOPE_SQL + """
, r AS (SELECT * FROM ev WHERE event_type <> 5),
per AS (SELECT session_id, max(created_at) AS last_at FROM r GROUP BY 1),
o AS (SELECT row_number() OVER (ORDER BY last_at DESC, session_id)::BIGINT AS pos, session_id FROM per)
SELECT pos, session_id, (SELECT count(*) FROM per)::BIGINT AS count FROM o WHERE pos BETWEEN 21 AND 40
"""


def run_visitor_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    q = default_query(spark, data_dir)
    return V.visitor_profile(t.website_event, q.website_id, most_active_visitor(spark, data_dir))


VISITOR_PROFILE_SQL = SCOPE_SQL + _ACTIVE_VISITOR_SQL + """
, r AS (SELECT DISTINCT ON (event_id) e.* FROM website_event e, prm WHERE e.website_id = prm.wid
        AND e.session_id = (SELECT session_id FROM av)),
vt AS (SELECT sum(t)::BIGINT AS totaltime FROM (SELECT epoch(max(created_at))::BIGINT - epoch(min(created_at))::BIGINT AS t
       FROM r GROUP BY visit_id)),
per AS (SELECT session_id, arg_max((distinct_id, browser, os, device, screen, language, country, region, city), (created_at, event_id)) AS l,
               min(created_at) AS first_at, max(created_at) AS last_at, count(DISTINCT visit_id)::BIGINT AS visits,
               count(*) FILTER (WHERE event_type = 1)::BIGINT AS views, count(*) FILTER (WHERE event_type = 2)::BIGINT AS events
        FROM r GROUP BY 1)
SELECT session_id, l[1] AS distinct_id, l[2] AS browser, l[3] AS os, l[4] AS device, l[5] AS screen, l[6] AS language,
       l[7] AS country, l[8] AS region, l[9] AS city, first_at, last_at, visits, views, events, (SELECT totaltime FROM vt) AS totaltime
FROM per
"""


def run_visitor_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    ev, web, _, q = _args(spark, data_dir)
    return V.visitor_totals(ev, web, q)


VISITOR_TOTALS_SQL = SCOPE_SQL + """
SELECT count(*) FILTER (WHERE event_type = 1)::BIGINT AS pageviews, count(DISTINCT session_id)::BIGINT AS visitors,
       count(DISTINCT (session_id, visit_id))::BIGINT AS visits,
       count(DISTINCT country) FILTER (WHERE coalesce(country, '') <> '')::BIGINT AS countries,
       count(*) FILTER (WHERE event_type = 2)::BIGINT AS events FROM ev
"""


def run_visitor_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    q = default_query(spark, data_dir)
    return V.visitor_activity(t.website_event, t.event_data, q.website_id, most_active_visitor(spark, data_dir),
                              q.start, q.end)


VISITOR_ACTIVITY_SQL = SCOPE_SQL + _ACTIVE_VISITOR_SQL + """
, r AS (SELECT DISTINCT ON (event_id) e.* FROM website_event e, prm WHERE e.website_id = prm.wid
        AND e.session_id = (SELECT session_id FROM av) AND e.created_at BETWEEN prm.t0 AND prm.t1 AND e.event_type <> 5)
SELECT event_id, created_at, event_type, event_name, url_path, url_query, referrer_domain, visit_id,
       event_id IN (SELECT event_id FROM event_data) AS has_data
FROM r ORDER BY created_at DESC, event_id DESC LIMIT 500
"""


def run_visitor_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    q = default_query(spark, data_dir)
    return V.visitor_properties(t.session_data, q.website_id, most_described_visitor(spark, data_dir))


VISITOR_PROPERTIES_SQL = SCOPE_SQL + _LATEST_SQL + """
, dv AS (SELECT session_id FROM session_data, prm WHERE website_id = prm.wid GROUP BY 1 ORDER BY count(*) DESC, session_id LIMIT 1)
SELECT data_key, data_type, string_value, number_value, date_value, created_at FROM lp, prm
WHERE website_id = prm.wid AND session_id = (SELECT session_id FROM dv)
"""


def run_latest_visitor_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all property writes into a table of current values, and read it."""
    table = scratch_path(spark, "visitor-properties")
    upsert_visitor_properties(Tables(spark, data_dir).session_data, table)
    return current_partitions(spark, table, ["bucket"]).select(
        "website_id", "session_id", "data_key", "distinct_id", "data_type", "string_value", "number_value", "date_value", "created_at")


LATEST_VISITOR_PROPERTIES_SQL = SCOPE_SQL + _LATEST_SQL + """
SELECT website_id, session_id, data_key, distinct_id, data_type, string_value, number_value, date_value, created_at FROM lp
"""


def run_visitor_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.visitor_dimension(Tables(spark, data_dir).website_event)


VISITOR_DIMENSION_SQL = """
WITH f AS (SELECT website_id, session_id,
       arg_min((browser, os, device, screen, language, country, region, city, distinct_id, created_at), (created_at, event_id)) AS f
       FROM website_event GROUP BY 1, 2)
SELECT website_id, session_id, f[1] AS browser, f[2] AS os, f[3] AS device, f[4] AS screen, f[5] AS language,
       f[6] AS country, f[7] AS region, f[8] AS city, f[9] AS distinct_id, f[10] AS created_at FROM f
"""


def run_visitor_property_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    ev, web, sp, q = _args(spark, data_dir)
    return V.visitor_property_catalog(ev, web, sp, q)


VISITOR_PROPERTY_CATALOG_SQL = SCOPE_SQL + _LATEST_SQL + """
SELECT data_key, data_type, count(DISTINCT session_id)::BIGINT AS total FROM cur GROUP BY 1, 2
ORDER BY total DESC, data_key, data_type LIMIT 500
"""


def run_visitor_property_values(spark: SparkSession, data_dir: str) -> DataFrame:
    ev, web, sp, q = _args(spark, data_dir)
    return V.visitor_property_values(ev, web, sp, q, STRING_KEY, 1)


VISITOR_PROPERTY_VALUES_SQL = SCOPE_SQL + _LATEST_SQL + """
, n AS (SELECT website_id, session_id, count(*) AS n FROM ev GROUP BY 1, 2)
SELECT lp.string_value AS value, sum(n.n)::BIGINT AS total FROM lp JOIN n USING (website_id, session_id)
WHERE lp.data_key = 'plan' AND lp.data_type = 1 AND lp.string_value IS NOT NULL
GROUP BY 1 ORDER BY total DESC, value LIMIT 500
"""

_KEY_IN_RANGE_SQL = """
, kr AS (SELECT cur.* FROM cur, prm WHERE created_at BETWEEN prm.t0 AND prm.t1)
"""


def run_visitor_property_series(spark: SparkSession, data_dir: str) -> DataFrame:
    ev, web, sp, q = _args(spark, data_dir)
    return V.visitor_property_series(ev, web, sp, q, STRING_KEY)


VISITOR_PROPERTY_SERIES_SQL = SCOPE_SQL + _LATEST_SQL + _KEY_IN_RANGE_SQL + """
SELECT string_value AS value, date_trunc('day', timezone('America/New_York', created_at)) AS t,
       count(DISTINCT session_id)::BIGINT AS y
FROM kr WHERE data_key = 'plan' AND data_type IN (1, 3) AND string_value IS NOT NULL GROUP BY 1, 2
"""


def run_visitor_array_series(spark: SparkSession, data_dir: str) -> DataFrame:
    ev, web, sp, q = _args(spark, data_dir)
    return V.visitor_array_series(ev, web, sp, q, ARRAY_KEY)


VISITOR_ARRAY_SERIES_SQL = SCOPE_SQL + _LATEST_SQL + _KEY_IN_RANGE_SQL + """
, el AS (SELECT unnest(try_cast(string_value AS VARCHAR[])) AS value, created_at, session_id FROM kr
         WHERE data_key = 'tags' AND data_type = 5 AND json_valid(string_value))
SELECT value, date_trunc('day', timezone('America/New_York', created_at)) AS t, count(DISTINCT session_id)::BIGINT AS y
FROM el WHERE value IS NOT NULL GROUP BY 1, 2
"""


def run_visitor_date_series(spark: SparkSession, data_dir: str) -> DataFrame:
    ev, web, sp, q = _args(spark, data_dir)
    return V.visitor_date_series(ev, web, sp, q, DATE_KEY)


VISITOR_DATE_SERIES_SQL = SCOPE_SQL + _LATEST_SQL + """
SELECT date_trunc('second', timezone('America/New_York', date_value)) AS value, count(DISTINCT session_id)::BIGINT AS y
FROM cur WHERE data_key = 'signup_at' AND data_type = 4 AND date_value IS NOT NULL GROUP BY 1
"""


def run_visitor_numeric_series(spark: SparkSession, data_dir: str) -> DataFrame:
    ev, web, sp, q = _args(spark, data_dir)
    return V.visitor_numeric_series(ev, web, sp, q, NUMBER_KEY, "sum")


VISITOR_NUMERIC_SERIES_SQL = SCOPE_SQL + _LATEST_SQL + _KEY_IN_RANGE_SQL + """
SELECT date_trunc('day', timezone('America/New_York', created_at)) AS t, sum(number_value::DOUBLE) AS y
FROM kr WHERE data_key = 'company_size' AND data_type = 2 AND number_value IS NOT NULL GROUP BY 1
"""


def run_visitor_numeric_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    ev, web, sp, q = _args(spark, data_dir)
    return V.visitor_numeric_stats(ev, web, sp, q, NUMBER_KEY)


VISITOR_NUMERIC_STATS_SQL = SCOPE_SQL + _LATEST_SQL + """
, n AS (SELECT number_value::DOUBLE AS x FROM cur WHERE data_key = 'company_size' AND data_type = 2 AND number_value IS NOT NULL)
SELECT coalesce(sum(x), 0) AS total, coalesce(avg(x), 0) AS average, coalesce(quantile_cont(x, 0.5), 0) AS median,
       coalesce(max(x), 0) AS max, coalesce(min(x), 0) AS min, count(x)::BIGINT AS count FROM n
"""


def run_visitor_property_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    ev, web, sp, q = _args(spark, data_dir)
    return V.visitor_property_pivot(ev, web, sp, q, STRING_KEY)


VISITOR_PROPERTY_PIVOT_SQL = SCOPE_SQL + _LATEST_SQL + """
, h AS (SELECT * FROM cur WHERE session_id IN (SELECT session_id FROM cur WHERE data_key = 'plan')),
per AS (SELECT session_id, arg_max(distinct_id, created_at) AS distinct_id, max(created_at) AS updated_at,
               map_from_entries(list(struct_pack(k := data_key, v := CASE WHEN data_type = 4
                 THEN coalesce(string_value, strftime(date_value, '%Y-%m-%dT%H:%M:%S.%g') || 'Z') ELSE string_value END))) AS properties
        FROM h GROUP BY 1)
SELECT session_id, distinct_id, updated_at, properties FROM per ORDER BY updated_at DESC, session_id LIMIT 20
"""


def run_activity_by_property(spark: SparkSession, data_dir: str) -> DataFrame:
    ev, web, sp, q = _args(spark, data_dir)
    return V.activity_by_property(ev, web, sp, q, STRING_KEY)


ACTIVITY_BY_PROPERTY_SQL = SCOPE_SQL + _LATEST_SQL + """
, hv AS (SELECT website_id, session_id, string_value AS value FROM cur WHERE data_key = 'plan' AND data_type IN (1, 3)),
r AS (SELECT ev.*, hv.value FROM ev JOIN hv USING (website_id, session_id))
SELECT value, count(*)::BIGINT AS activity, count(DISTINCT session_id)::BIGINT AS visitors,
       count(DISTINCT (session_id, visit_id))::BIGINT AS visits, count(*) FILTER (WHERE event_type = 1)::BIGINT AS views,
       count(*) FILTER (WHERE event_type = 2)::BIGINT AS events
FROM r GROUP BY 1 ORDER BY activity DESC, value NULLS FIRST LIMIT 100
"""
