"""Packaged behaviour jobs: funnels, goal, journeys, retention, attribution.

The funnel statements are written as joins between step tables, independent
of the window plan the Spark operator uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hitlens.operators import behaviour as B
from hitlens.plans.defaults import SCOPE_SQL, default_query
from hitlens.sources.tables import Tables

# Default funnel: landing page, then add to cart, then purchase, within a day each.
FUNNEL_STEPS = (B.Step("path", "/"), B.Step("event", "add_to_cart"), B.Step("event", "purchase"))
FUNNEL_WINDOW_MINUTES = 1440

# The same funnel with property conditions on its event steps.
FILTERED_FUNNEL_STEPS = (
    B.Step("path", "/"),
    B.Step("event", "add_to_cart", (B.StepFilter("category", "neq", "garden"),)),
    B.Step("event", "purchase", (B.StepFilter("currency", "eq", "USD"),)),
)

GOAL_STEP = B.Step("path", "/checkout*")
CONVERSION_STEP = B.Step("event", "purchase")


def run_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return B.funnel(t.website_event, t.website, default_query(spark, data_dir), FUNNEL_STEPS, FUNNEL_WINDOW_MINUTES)


def run_funnel_with_step_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return B.funnel(t.website_event, t.website, default_query(spark, data_dir), FILTERED_FUNNEL_STEPS,
                    FUNNEL_WINDOW_MINUTES, props=t.event_data)


_FUNNEL_LEVELS_SQL = """
, lv AS (
  SELECT 1 AS step, 'path' AS type, '/' AS value, (SELECT count(DISTINCT session_id) FROM s1) AS visitors, 0 AS previous
  UNION ALL SELECT 2, 'event', 'add_to_cart', (SELECT count(DISTINCT session_id) FROM s2), (SELECT count(DISTINCT session_id) FROM s1)
  UNION ALL SELECT 3, 'event', 'purchase', (SELECT count(DISTINCT session_id) FROM s3), (SELECT count(DISTINCT session_id) FROM s2)
)
SELECT step::INT AS step, type, value, visitors::BIGINT AS visitors, previous::BIGINT AS previous,
       (CASE WHEN previous > 0 THEN previous - visitors ELSE 0 END)::BIGINT AS dropped,
       CASE WHEN step = 1 OR previous = 0 THEN NULL ELSE 1 - visitors / previous END AS dropoff,
       CASE WHEN (SELECT visitors FROM lv WHERE step = 1) = 0 THEN NULL
            ELSE visitors / (SELECT visitors FROM lv WHERE step = 1) END AS remaining
FROM lv
"""

FUNNEL_SQL = SCOPE_SQL + """
, s1 AS (SELECT DISTINCT session_id, created_at AS t FROM ev WHERE url_path = '/'),
s2 AS (SELECT DISTINCT e.session_id, e.created_at AS t FROM ev e JOIN s1 ON e.session_id = s1.session_id
       AND e.created_at >= s1.t AND e.created_at <= s1.t + INTERVAL 1440 MINUTE WHERE e.event_name = 'add_to_cart'),
s3 AS (SELECT DISTINCT e.session_id, e.created_at AS t FROM ev e JOIN s2 ON e.session_id = s2.session_id
       AND e.created_at >= s2.t AND e.created_at <= s2.t + INTERVAL 1440 MINUTE WHERE e.event_name = 'purchase')
""" + _FUNNEL_LEVELS_SQL

FUNNEL_WITH_STEP_FILTERS_SQL = SCOPE_SQL + """
, s1 AS (SELECT DISTINCT session_id, created_at AS t FROM ev WHERE url_path = '/'),
s2 AS (SELECT DISTINCT e.session_id, e.created_at AS t FROM ev e JOIN s1 ON e.session_id = s1.session_id
       AND e.created_at >= s1.t AND e.created_at <= s1.t + INTERVAL 1440 MINUTE
       WHERE e.event_name = 'add_to_cart' AND EXISTS (SELECT 1 FROM event_data d WHERE d.event_id = e.event_id
             AND d.data_key = 'category' AND d.string_value <> 'garden')),
s3 AS (SELECT DISTINCT e.session_id, e.created_at AS t FROM ev e JOIN s2 ON e.session_id = s2.session_id
       AND e.created_at >= s2.t AND e.created_at <= s2.t + INTERVAL 1440 MINUTE
       WHERE e.event_name = 'purchase' AND EXISTS (SELECT 1 FROM event_data d WHERE d.event_id = e.event_id
             AND d.data_key = 'currency' AND d.string_value = 'USD'))
""" + _FUNNEL_LEVELS_SQL


def run_goal(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return B.goal(t.website_event, t.website, default_query(spark, data_dir), GOAL_STEP)


GOAL_SQL = SCOPE_SQL + """
SELECT count(DISTINCT session_id) FILTER (WHERE event_type = 1 AND starts_with(url_path, '/checkout'))::BIGINT AS num,
       count(DISTINCT session_id)::BIGINT AS total FROM ev
"""


def run_goal_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Converting visitors of the packaged goal per local day."""
    t = Tables(spark, data_dir)
    return B.goal_series(t.website_event, t.website, default_query(spark, data_dir), GOAL_STEP)


GOAL_SERIES_SQL = SCOPE_SQL + """
SELECT date_trunc('day', created_at AT TIME ZONE 'America/New_York')::TIMESTAMP AS bucket, count(DISTINCT session_id)::BIGINT AS num
FROM ev WHERE event_type = 1 AND starts_with(url_path, '/checkout') GROUP BY 1
"""


def run_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return B.journeys(t.website_event, t.website, default_query(spark, data_dir), steps=3)


JOURNEYS_SQL = SCOPE_SQL + """
, lab AS (SELECT session_id, visit_id,
                 CASE WHEN coalesce(event_name, '') <> '' THEN event_name ELSE url_path END AS label,
                 row_number() OVER (PARTITION BY session_id, visit_id ORDER BY created_at, event_id) AS r FROM ev),
p AS (SELECT max(label) FILTER (WHERE r = 1) AS e1, max(label) FILTER (WHERE r = 2) AS e2,
             max(label) FILTER (WHERE r = 3) AS e3 FROM lab WHERE r <= 3 GROUP BY session_id, visit_id),
g AS (SELECT e1, e2, e3, count(*)::BIGINT AS count FROM p GROUP BY 1, 2, 3
      ORDER BY count DESC, e1 NULLS LAST, e2 NULLS LAST, e3 NULLS LAST LIMIT 100),
a AS (SELECT *, list_filter([e1, e2, e3], lambda x: x IS NOT NULL) AS arr FROM g)
SELECT e1, e2, e3, list_filter(arr, lambda x, i: i = 1 OR x <> arr[i - 1]) AS items, count FROM a
"""


def run_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return B.retention(t.website_event, t.website, default_query(spark, data_dir))


RETENTION_SQL = SCOPE_SQL + """
, coh AS (SELECT session_id, min(CAST(timezone('America/New_York', created_at) AS DATE)) AS d FROM ev GROUP BY 1),
act AS (SELECT DISTINCT session_id, CAST(timezone('America/New_York', created_at) AS DATE) AS a FROM scoped),
x AS (SELECT coh.d AS date, datediff('day', coh.d, act.a)::INT AS day, coh.session_id FROM coh JOIN act USING (session_id)),
sizes AS (SELECT d AS date, count(*) AS visitors FROM coh GROUP BY 1)
SELECT date, day, visitors::BIGINT AS visitors, count(DISTINCT session_id)::BIGINT AS return_visitors,
       100.0 * count(DISTINCT session_id) / visitors AS percentage
FROM x JOIN sizes USING (date) WHERE day BETWEEN 0 AND 31 GROUP BY date, day, visitors
"""


def run_attribution_first_click(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return B.attribution(t.website_event, t.website, default_query(spark, data_dir), CONVERSION_STEP, "first-click")


def run_attribution_last_click(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return B.attribution(t.website_event, t.website, default_query(spark, data_dir), CONVERSION_STEP, "last-click")


_ATTRIBUTION_TAIL_SQL = """
, cr AS (SELECT s.* FROM scoped s JOIN m ON s.session_id = m.session_id AND s.created_at = m.ts),
l AS (SELECT 'referrer' AS dimension, CASE WHEN coalesce(referrer_domain, '') <> coalesce(hostname, '')
             THEN coalesce(referrer_domain, '') ELSE '' END AS value, session_id FROM cr
      UNION ALL SELECT 'paid_ads', CASE WHEN coalesce(gclid, '') <> '' THEN 'Google Ads'
             WHEN coalesce(fbclid, '') <> '' THEN 'Facebook / Meta' WHEN coalesce(msclkid, '') <> '' THEN 'Microsoft Ads'
             WHEN coalesce(ttclid, '') <> '' THEN 'TikTok Ads' WHEN coalesce(li_fat_id, '') <> '' THEN 'LinkedIn Ads'
             WHEN coalesce(twclid, '') <> '' THEN 'Twitter Ads (X)' ELSE '' END, session_id FROM cr
      UNION ALL SELECT 'utm_source', coalesce(utm_source, ''), session_id FROM cr
      UNION ALL SELECT 'utm_medium', coalesce(utm_medium, ''), session_id FROM cr
      UNION ALL SELECT 'utm_campaign', coalesce(utm_campaign, ''), session_id FROM cr
      UNION ALL SELECT 'utm_content', coalesce(utm_content, ''), session_id FROM cr
      UNION ALL SELECT 'utm_term', coalesce(utm_term, ''), session_id FROM cr),
c AS (SELECT dimension, value, count(DISTINCT session_id)::BIGINT AS y FROM l WHERE value <> '' GROUP BY 1, 2)
SELECT * FROM (SELECT dimension, value, y FROM c QUALIFY row_number() OVER (PARTITION BY dimension ORDER BY y DESC, value) <= 20)
UNION ALL SELECT 'total', 'visitors', count(DISTINCT session_id)::BIGINT FROM conv
UNION ALL SELECT 'total', 'visits', count(DISTINCT visit_id)::BIGINT FROM conv
UNION ALL SELECT 'total', 'pageviews', count(*)::BIGINT FROM conv
"""

ATTRIBUTION_FIRST_CLICK_SQL = SCOPE_SQL + """
, conv AS (SELECT * FROM ev WHERE event_type = 2 AND event_name = 'purchase'),
m AS (SELECT session_id, min(created_at) AS ts FROM scoped WHERE session_id IN (SELECT session_id FROM conv) GROUP BY 1)
""" + _ATTRIBUTION_TAIL_SQL

ATTRIBUTION_LAST_CLICK_SQL = SCOPE_SQL + """
, conv AS (SELECT * FROM ev WHERE event_type = 2 AND event_name = 'purchase'),
lc AS (SELECT session_id, max(created_at) AS c FROM conv GROUP BY 1),
m AS (SELECT s.session_id, max(s.created_at) AS ts FROM scoped s JOIN lc USING (session_id)
      WHERE s.created_at < lc.c GROUP BY 1)
""" + _ATTRIBUTION_TAIL_SQL


def run_journey_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return B.journey_transitions(t.website_event, t.website, default_query(spark, data_dir), steps=5)


JOURNEY_TRANSITIONS_SQL = SCOPE_SQL + """
, lab AS (SELECT session_id, visit_id,
                 CASE WHEN coalesce(event_name, '') <> '' THEN event_name ELSE url_path END AS label,
                 row_number() OVER (PARTITION BY session_id, visit_id ORDER BY created_at, event_id) AS r FROM ev),
f AS (SELECT a.r AS step, a.label AS source, b.label AS target FROM lab a JOIN lab b
      ON a.session_id = b.session_id AND a.visit_id = b.visit_id AND b.r = a.r + 1 WHERE b.r <= 5)
SELECT step::INT AS step, source, target, count(*)::BIGINT AS visits FROM f GROUP BY 1, 2, 3
"""


def run_retention_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return B.retention_weekly(t.website_event, t.website, default_query(spark, data_dir))


RETENTION_WEEKLY_SQL = SCOPE_SQL + """
, coh AS (SELECT session_id, min(date_trunc('week', CAST(timezone('America/New_York', created_at) AS DATE)))::DATE AS d
          FROM ev GROUP BY 1),
act AS (SELECT DISTINCT session_id, date_trunc('week', CAST(timezone('America/New_York', created_at) AS DATE))::DATE AS a
        FROM scoped),
x AS (SELECT coh.d AS date, (datediff('day', coh.d, act.a) // 7)::INT AS week, coh.session_id
      FROM coh JOIN act USING (session_id)),
sizes AS (SELECT d AS date, count(*) AS visitors FROM coh GROUP BY 1)
SELECT date, week, visitors::BIGINT AS visitors, count(DISTINCT session_id)::BIGINT AS return_visitors,
       100.0 * count(DISTINCT session_id) / visitors AS percentage
FROM x JOIN sizes USING (date) WHERE week BETWEEN 0 AND 12 GROUP BY date, week, visitors
"""


def run_funnel_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return B.funnel_by_dimension(t.website_event, t.website, default_query(spark, data_dir), FUNNEL_STEPS,
                                 FUNNEL_WINDOW_MINUTES, "device")


FUNNEL_BY_DIMENSION_SQL = SCOPE_SQL + """
, s1 AS (SELECT DISTINCT session_id, created_at AS t FROM ev WHERE url_path = '/'),
s2 AS (SELECT DISTINCT e.session_id, e.created_at AS t FROM ev e JOIN s1 ON e.session_id = s1.session_id
       AND e.created_at >= s1.t AND e.created_at <= s1.t + INTERVAL 1440 MINUTE WHERE e.event_name = 'add_to_cart'),
s3 AS (SELECT DISTINCT e.session_id, e.created_at AS t FROM ev e JOIN s2 ON e.session_id = s2.session_id
       AND e.created_at >= s2.t AND e.created_at <= s2.t + INTERVAL 1440 MINUTE WHERE e.event_name = 'purchase'),
dim AS (SELECT session_id, arg_min(coalesce(device, ''), (created_at, event_id)) AS device FROM ev GROUP BY 1),
r AS (SELECT d.device, d.session_id, (d.session_id IN (SELECT session_id FROM s1))::INT AS r1,
             (d.session_id IN (SELECT session_id FROM s2))::INT AS r2, (d.session_id IN (SELECT session_id FROM s3))::INT AS r3
      FROM dim d WHERE d.session_id IN (SELECT session_id FROM ev WHERE url_path = '/' OR event_name IN ('add_to_cart', 'purchase'))),
c AS (SELECT device, sum(r1) AS c1, sum(r2) AS c2, sum(r3) AS c3 FROM r GROUP BY 1),
lv AS (SELECT device, 1 AS step, 'path' AS type, '/' AS value, c1 AS visitors, 0 AS previous, c1 FROM c
       UNION ALL SELECT device, 2, 'event', 'add_to_cart', c2, c1, c1 FROM c
       UNION ALL SELECT device, 3, 'event', 'purchase', c3, c2, c1 FROM c)
SELECT device, step::INT AS step, type, value, visitors::BIGINT AS visitors, previous::BIGINT AS previous,
       (CASE WHEN previous > 0 THEN previous - visitors ELSE 0 END)::BIGINT AS dropped,
       CASE WHEN step = 1 OR previous = 0 THEN NULL ELSE 1 - visitors / previous END AS dropoff,
       CASE WHEN c1 = 0 THEN NULL ELSE visitors / c1 END AS remaining
FROM lv
"""
