"""Packaged traffic jobs: each reads a data folder and answers one report
with the default parameters of :mod:`hitlens.plans.defaults`.

The ``*_SQL`` constants state the same results in DuckDB SQL over views named
after the tables; the test suite compares the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hitlens.operators import traffic as T
from hitlens.operators.query import Filter
from hitlens.plans.defaults import DEFAULT_TZ, SCOPE_SQL, default_query
from hitlens.sources.tables import Tables

TZ = DEFAULT_TZ


def _t(spark, data_dir):
    return Tables(spark, data_dir)


def run_website_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return T.website_stats(t.website_event, t.website, default_query(spark, data_dir))


M5_SQL = """
  sum(c)::BIGINT AS pageviews, count(DISTINCT session_id)::BIGINT AS visitors, count(*)::BIGINT AS visits,
  count(*) FILTER (WHERE c = 1)::BIGINT AS bounces, coalesce(sum(t), 0)::BIGINT AS totaltime
"""

WEBSITE_STATS_SQL = SCOPE_SQL + """
, v AS (SELECT session_id, visit_id, count(*) c, epoch(max(created_at))::BIGINT - epoch(min(created_at))::BIGINT t
        FROM ev WHERE event_type NOT IN (2, 5) GROUP BY 1, 2)
SELECT coalesce(sum(c), 0)::BIGINT AS pageviews, count(DISTINCT session_id)::BIGINT AS visitors,
       count(*)::BIGINT AS visits, count(*) FILTER (WHERE c = 1)::BIGINT AS bounces,
       coalesce(sum(t), 0)::BIGINT AS totaltime FROM v
"""


def run_website_stats_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return T.website_stats_approx(t.website_event, t.website, default_query(spark, data_dir))


def run_scope_events(spark: SparkSession, data_dir: str) -> DataFrame:
    from hitlens.operators.scope import scope_events

    t = _t(spark, data_dir)
    q = default_query(spark, data_dir)
    return scope_events(t.website_event, t.website, q.website_id, q.start, q.end)


SCOPE_EVENTS_SQL = SCOPE_SQL + "SELECT * FROM scoped"

# Filters the packaged filter job applies: a browser list, a path substring
# and a page-view type restriction.
DEMO_FILTERS = (
    Filter("browser", "eq", ["chrome", "firefox", "safari"]),
    Filter("path", "nre", "^/(checkout|account)"),
    Filter("eventType", "eq", [1]),
)


def run_filter_events(spark: SparkSession, data_dir: str) -> DataFrame:
    from hitlens.operators.filters import filter_events

    t = _t(spark, data_dir)
    return filter_events(t.website_event, DEMO_FILTERS, "all")


FILTER_EVENTS_SQL = """
SELECT * FROM website_event
WHERE coalesce(browser, '') IN ('chrome', 'firefox', 'safari')
  AND NOT regexp_matches(coalesce(url_path, ''), '^/(checkout|account)', 'i')
  AND event_type IN (1)
"""


def run_bucket_time(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    q = default_query(spark, data_dir)
    return T.bucket_time(t.website_event, q.start, q.end, "hour", TZ)


BUCKET_TIME_SQL = SCOPE_SQL + """
SELECT event_id, 'day' AS unit, date_trunc('day', timezone('America/New_York', created_at)) AS bucket
FROM website_event
"""


def run_pageview_series(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return T.pageview_series(t.website_event, t.website, default_query(spark, data_dir))


PAGEVIEW_SERIES_SQL = SCOPE_SQL + """
SELECT date_trunc('day', timezone('America/New_York', created_at)) AS bucket, count(*)::BIGINT AS y
FROM ev WHERE event_type NOT IN (2, 5) GROUP BY 1
"""


def run_visitor_series(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return T.visitor_series(t.website_event, t.website, default_query(spark, data_dir))


VISITOR_SERIES_SQL = SCOPE_SQL + """
SELECT date_trunc('day', timezone('America/New_York', created_at)) AS bucket,
       count(DISTINCT session_id)::BIGINT AS y
FROM ev WHERE event_type NOT IN (2, 5) GROUP BY 1
"""


def run_fill_series(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    q = default_query(spark, data_dir)
    return T.fill_series(T.pageview_series(t.website_event, t.website, q), q.start, q.end, q.unit, q.timezone)


FILL_SERIES_SQL = SCOPE_SQL + """
, s AS (SELECT date_trunc('day', timezone('America/New_York', created_at)) AS bucket, count(*)::BIGINT AS y
        FROM ev WHERE event_type NOT IN (2, 5) GROUP BY 1),
g AS (SELECT unnest(generate_series(date_trunc('day', timezone('America/New_York', t0)),
                                    date_trunc('day', timezone('America/New_York', t1)), INTERVAL 1 DAY)) AS bucket FROM prm)
SELECT g.bucket, s.y FROM g LEFT JOIN s USING (bucket)
"""


def run_compare_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    q = default_query(spark, data_dir)
    return T.compare_periods(lambda qq: T.website_stats(t.website_event, t.website, qq), q, "prev")


def run_engagement_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    q = default_query(spark, data_dir)
    stats = T.compare_periods(lambda qq: T.website_stats(t.website_event, t.website, qq), q, "prev")
    return T.engagement_rates(stats)


def run_page_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return T.page_metrics(t.website_event, t.website, default_query(spark, data_dir), "path")


PAGE_METRICS_SQL = SCOPE_SQL + """
SELECT url_path AS x, count(DISTINCT session_id)::BIGINT AS y FROM ev
WHERE event_type NOT IN (2, 5) AND coalesce(url_path, '') <> ''
GROUP BY 1 ORDER BY y DESC, x LIMIT 500
"""


def run_visitor_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return T.visitor_metrics(t.website_event, t.website, default_query(spark, data_dir), "city")


VISITOR_METRICS_SQL = SCOPE_SQL + """
SELECT city AS x, country, count(DISTINCT session_id)::BIGINT AS y FROM ev
WHERE event_type NOT IN (2, 5) AND coalesce(city, '') <> ''
GROUP BY 1, 2 ORDER BY y DESC, x, country NULLS FIRST LIMIT 500
"""


def run_entry_exit_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return T.entry_exit_pages(t.website_event, t.website, default_query(spark, data_dir), "entry")


ENTRY_EXIT_PAGES_SQL = SCOPE_SQL + """
, v AS (SELECT visit_id, arg_min(url_path, (created_at, event_id)) AS x
        FROM ev WHERE event_type NOT IN (2, 5) GROUP BY 1)
SELECT v.x, count(DISTINCT e.session_id)::BIGINT AS y
FROM ev e JOIN v USING (visit_id)
WHERE e.event_type NOT IN (2, 5) AND coalesce(v.x, '') <> ''
GROUP BY 1 ORDER BY y DESC, x LIMIT 500
"""


def run_page_metrics_expanded(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return T.page_metrics_expanded(t.website_event, t.website, default_query(spark, data_dir), "path")


PAGE_METRICS_EXPANDED_SQL = SCOPE_SQL + """
, v AS (SELECT url_path AS name, session_id, visit_id, count(*) c,
               epoch(max(created_at))::BIGINT - epoch(min(created_at))::BIGINT t
        FROM ev WHERE event_type NOT IN (2, 5) AND coalesce(url_path, '') <> '' GROUP BY 1, 2, 3)
SELECT name, """ + M5_SQL + """ FROM v GROUP BY name ORDER BY visitors DESC, visits DESC, name LIMIT 500
"""


def run_visitor_metrics_expanded(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return T.visitor_metrics_expanded(t.website_event, t.website, default_query(spark, data_dir), "language")


VISITOR_METRICS_EXPANDED_SQL = SCOPE_SQL + """
, v AS (SELECT lower(substr(language, 1, 2)) AS name, NULL::VARCHAR AS country, session_id, visit_id, count(*) c,
               epoch(max(created_at))::BIGINT - epoch(min(created_at))::BIGINT t
        FROM ev WHERE event_type NOT IN (2, 5) AND coalesce(lower(substr(language, 1, 2)), '') <> '' GROUP BY 1, 2, 3, 4)
SELECT name, country, """ + M5_SQL + """ FROM v GROUP BY name, country
ORDER BY visitors DESC, visits DESC, name, country LIMIT 500
"""


def run_referrer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return T.referrer_groups(t.website_event, t.website, default_query(spark, data_dir))


REFERRER_GROUPS_SQL = SCOPE_SQL + """
, r AS (SELECT *, lower(referrer_domain) AS d FROM ev
        WHERE event_type NOT IN (2, 5) AND coalesce(referrer_domain, '') <> ''
          AND coalesce(referrer_domain, '') <> coalesce(hostname, '')),
g AS (SELECT *, CASE
    WHEN contains(d, 'baidu.') THEN 'Baidu' WHEN contains(d, 'bing.') THEN 'Bing'
    WHEN contains(d, 'brave.') THEN 'Brave' WHEN contains(d, 'chatgpt.') THEN 'ChatGPT'
    WHEN contains(d, 'duckduckgo.') THEN 'DuckDuckGo' WHEN contains(d, 'facebook.') THEN 'Facebook'
    WHEN contains(d, 'github.') THEN 'GitHub' WHEN contains(d, 'google.') THEN 'Google'
    WHEN contains(d, 'news.ycombinator.com') THEN 'Hacker News'
    WHEN contains(d, 'instagram.') OR contains(d, 'ig.com') THEN 'Instagram'
    WHEN contains(d, 'linkedin.') THEN 'LinkedIn' WHEN contains(d, 'pinterest.') THEN 'Pinterest'
    WHEN contains(d, 'reddit.') THEN 'Reddit' WHEN contains(d, 'snapchat.') THEN 'Snapchat'
    WHEN contains(d, 'twitter.') OR contains(d, 't.co') OR contains(d, 'x.com') THEN 'Twitter'
    WHEN contains(d, 'yahoo.') THEN 'Yahoo' WHEN contains(d, 'yandex.') THEN 'Yandex'
    ELSE 'Other' END AS name FROM r),
v AS (SELECT name, session_id, visit_id, count(*) c,
             epoch(max(created_at))::BIGINT - epoch(min(created_at))::BIGINT t FROM g GROUP BY 1, 2, 3)
SELECT name, """ + M5_SQL + """ FROM v GROUP BY name ORDER BY visitors DESC, visits DESC, name
"""

# The channel rules of hitlens.functions.channels as a DuckDB CASE expression.
CHANNEL_CASE_SQL = """
CASE
  WHEN coalesce(referrer_domain, '') = '' AND coalesce(url_query, '') = '' THEN 'direct'
  WHEN len([p for p in ['ad_id=', 'aid=', 'dclid=', 'epik=', 'fbclid=', 'gclid=', 'li_fat_id=', 'msclkid=',
       'ob_click_id=', 'pc_id=', 'rdt_cid=', 'scid=', 'ttclid=', 'twclid=', 'utm_medium=cpc',
       'utm_medium=paid', 'utm_medium=paid_social', 'utm_source=google']
       if contains(lower(coalesce(url_query, '')), p)]) > 0 THEN 'paidAds'
  WHEN contains(lower(coalesce(utm_medium, '')), 'referral') OR contains(lower(coalesce(utm_medium, '')), 'app')
       OR contains(lower(coalesce(utm_medium, '')), 'link') THEN 'referral'
  WHEN contains(lower(coalesce(utm_medium, '')), 'affiliate') THEN 'affiliate'
  WHEN contains(lower(coalesce(utm_medium, '')), 'sms') OR contains(lower(coalesce(utm_source, '')), 'sms') THEN 'sms'
  WHEN len([p for p in ['chatgpt.com', 'claude.ai', 'copilot.microsoft.com', 'gemini.google.com', 'meta.ai',
       'perplexity.ai'] if contains(lower(coalesce(referrer_domain, '')), p)]) > 0 THEN 'llm'
  WHEN len([p for p in ['baidu.com', 'bing.com', 'duckduckgo.com', 'ecosia.org', 'google.', 'msn.com',
       'search.brave.com', 'yandex.'] if contains(lower(coalesce(referrer_domain, '')), p)]) > 0
       OR contains(lower(coalesce(utm_medium, '')), 'organic') THEN prefix || 'Search'
  WHEN len([p for p in ['bsky.app', 'facebook.com', 'fb.com', 'ig.com', 'instagram.com', 'linkedin.',
       'news.ycombinator.com', 'pinterest.', 'reddit.', 'snapchat.', 't.co', 'threads.net', 'tiktok.',
       'twitter.com', 'x.com'] if contains(lower(coalesce(referrer_domain, '')), p)]) > 0 THEN prefix || 'Social'
  WHEN len([p for p in ['gmail.', 'hotmail.', 'mail.yahoo.', 'outlook.', 'proton.me', 'protonmail.']
       if contains(lower(coalesce(referrer_domain, '')), p)]) > 0
       OR contains(lower(coalesce(utm_medium, '')), 'mail') THEN 'email'
  WHEN len([p for p in ['alibaba.com', 'aliexpress.com', 'amazon.', 'bestbuy.com', 'ebay.com', 'etsy.com',
       'newegg.com', 'target.com', 'walmart.com'] if contains(lower(coalesce(referrer_domain, '')), p)]) > 0
       OR contains(lower(coalesce(utm_medium, '')), 'shop') THEN prefix || 'Shopping'
  WHEN len([p for p in ['twitch.', 'youtube.'] if contains(lower(coalesce(referrer_domain, '')), p)]) > 0
       OR contains(lower(coalesce(utm_medium, '')), 'video') THEN prefix || 'Video'
  WHEN coalesce(referrer_domain, '') <> '' AND coalesce(referrer_domain, '') <> coalesce(hostname, '') THEN 'referral'
  ELSE '' END
"""

PAID_PREFIX_SQL = """CASE WHEN contains(lower(coalesce(utm_medium, '')), 'cp') OR contains(lower(coalesce(utm_medium, '')), 'ppc')
     OR contains(lower(coalesce(utm_medium, '')), 'retargeting') OR contains(lower(coalesce(utm_medium, '')), 'paid')
     THEN 'paid' ELSE 'organic' END"""

CHANNEL_ROWS_SQL = """
, pre AS (SELECT *, """ + PAID_PREFIX_SQL + """ AS prefix FROM ev WHERE event_type NOT IN (2, 5)),
ch AS (SELECT *, """ + CHANNEL_CASE_SQL + """ AS x FROM pre),
vc AS (SELECT session_id, visit_id,
              coalesce(nullif(arg_min(x, (CASE WHEN x <> '' THEN 0 ELSE 1 END, created_at, event_id)), ''), 'direct') AS channel,
              count(*) c, epoch(max(created_at))::BIGINT - epoch(min(created_at))::BIGINT t
       FROM ch GROUP BY 1, 2)
"""


def run_channel_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return T.channel_metrics(t.website_event, t.website, default_query(spark, data_dir))


CHANNEL_METRICS_SQL = SCOPE_SQL + CHANNEL_ROWS_SQL + """
SELECT channel AS x, count(DISTINCT session_id)::BIGINT AS y FROM vc GROUP BY 1 ORDER BY y DESC, x
"""


def run_channel_metrics_expanded(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return T.channel_metrics_expanded(t.website_event, t.website, default_query(spark, data_dir))


CHANNEL_METRICS_EXPANDED_SQL = SCOPE_SQL + CHANNEL_ROWS_SQL + """
SELECT channel AS name, """ + M5_SQL + """ FROM vc GROUP BY 1 ORDER BY visitors DESC, name
"""


def run_weekly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return T.weekly_traffic(t.website_event, t.website, default_query(spark, data_dir))


WEEKLY_TRAFFIC_SQL = SCOPE_SQL + """
, c AS (SELECT dayofweek(timezone('America/New_York', created_at))::INT AS weekday,
               hour(timezone('America/New_York', created_at))::INT AS hour, count(DISTINCT session_id) y
        FROM ev WHERE event_type NOT IN (2, 5) GROUP BY 1, 2),
g AS (SELECT (i // 24)::INT AS weekday, (i % 24)::INT AS hour FROM range(168) r(i))
SELECT g.weekday, g.hour, coalesce(c.y, 0)::BIGINT AS y FROM g LEFT JOIN c USING (weekday, hour)
"""


def run_dimension_values(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    q = default_query(spark, data_dir)
    return T.dimension_values(t.website_event, q.website_id, q.start, q.end, "referrer_domain")


DIMENSION_VALUES_SQL = SCOPE_SQL + """
, d AS (SELECT DISTINCT ON (e.event_id) e.* FROM website_event e, prm
        WHERE e.website_id = prm.wid AND e.created_at BETWEEN prm.t0 AND prm.t1)
SELECT coalesce(referrer_domain, '') AS value, count(*)::BIGINT AS count FROM d
WHERE coalesce(referrer_domain, '') <> '' AND coalesce(referrer_domain, '') <> coalesce(hostname, '')
GROUP BY 1 ORDER BY count DESC, value LIMIT 10
"""


def run_data_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.data_range(_t(spark, data_dir).website_event)


DATA_RANGE_SQL = """
SELECT website_id, min(created_at) AS mindate, max(created_at) AS maxdate FROM website_event GROUP BY 1
"""


def run_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return T.breakdown(t.website_event, t.website, default_query(spark, data_dir), ["os", "country"])


BREAKDOWN_SQL = SCOPE_SQL + """
, v AS (SELECT coalesce(os, '') AS os, coalesce(country, '') AS country, session_id, visit_id, count(*) c,
               epoch(max(created_at))::BIGINT - epoch(min(created_at))::BIGINT t
        FROM ev WHERE event_type = 1 GROUP BY 1, 2, 3, 4)
SELECT os, country, """ + M5_SQL + """ FROM v GROUP BY os, country
ORDER BY visitors DESC, pageviews DESC, os, country LIMIT 500
"""


def run_utm_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return T.utm_report(t.website_event, t.website, default_query(spark, data_dir))


UTM_REPORT_SQL = SCOPE_SQL + """
, l AS (SELECT 'utm_source' AS utm, utm_source AS value FROM ev WHERE event_type = 1
        UNION ALL SELECT 'utm_medium', utm_medium FROM ev WHERE event_type = 1
        UNION ALL SELECT 'utm_campaign', utm_campaign FROM ev WHERE event_type = 1
        UNION ALL SELECT 'utm_content', utm_content FROM ev WHERE event_type = 1
        UNION ALL SELECT 'utm_term', utm_term FROM ev WHERE event_type = 1),
c AS (SELECT utm, value, count(*)::BIGINT AS views FROM l WHERE coalesce(value, '') <> '' GROUP BY 1, 2)
SELECT utm, value, views FROM c QUALIFY row_number() OVER (PARTITION BY utm ORDER BY views DESC, value) <= 50
"""


def run_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    q = default_query(spark, data_dir)
    return T.usage(t.website_event, t.event_data, t.website, q.start, q.end)


USAGE_SQL = SCOPE_SQL + """
, e AS (SELECT website_id, count(*) n FROM website_event, prm WHERE created_at BETWEEN prm.t0 AND prm.t1
        AND website_id IN (SELECT website_id FROM website) GROUP BY 1),
p AS (SELECT website_id, count(*) n FROM event_data, prm WHERE created_at BETWEEN prm.t0 AND prm.t1
        AND website_id IN (SELECT website_id FROM website) GROUP BY 1)
SELECT coalesce(e.website_id, p.website_id) AS website_id, coalesce(e.n, 0)::BIGINT AS events,
       coalesce(p.n, 0)::BIGINT AS properties FROM e FULL JOIN p USING (website_id)
"""


# Overview measures of the current range and of the previous equal span
# (shifted back by the range's whole minutes), as ``cmp``.
_PERIODS_SQL = """
WITH prm AS (
  SELECT b.website_id AS wid, b.lo AS t0, b.hi AS t1, w.reset_at AS rs,
         floor((epoch(b.hi) - epoch(b.lo)) / 60)::BIGINT AS m
  FROM (SELECT website_id, min(created_at) AS lo, max(created_at) AS hi
        FROM website_event GROUP BY website_id ORDER BY count(*) DESC, website_id LIMIT 1) b
  LEFT JOIN website w ON w.website_id = b.website_id
),
rng AS (SELECT 'current' AS period, greatest(t0, coalesce(rs, t0)) AS a, t1 AS b FROM prm
        UNION ALL SELECT 'previous', greatest(t0 - to_minutes(m), coalesce(rs, t0 - to_minutes(m))), t1 - to_minutes(m) FROM prm),
pe AS (SELECT DISTINCT ON (rng.period, e.event_id) rng.period, e.* FROM website_event e, prm, rng
       WHERE e.website_id = prm.wid AND e.created_at BETWEEN rng.a AND rng.b AND e.event_type NOT IN (2, 5)),
v AS (SELECT period, session_id, visit_id, count(*) AS c, epoch(max(created_at))::BIGINT - epoch(min(created_at))::BIGINT AS t
      FROM pe GROUP BY 1, 2, 3),
agg AS (SELECT period, sum(c)::BIGINT AS pageviews, count(DISTINCT session_id)::BIGINT AS visitors, count(*)::BIGINT AS visits,
               count(*) FILTER (WHERE c = 1)::BIGINT AS bounces, sum(t)::BIGINT AS totaltime FROM v GROUP BY 1),
cmp AS (SELECT r.period, coalesce(pageviews, 0)::BIGINT AS pageviews, coalesce(visitors, 0)::BIGINT AS visitors,
               coalesce(visits, 0)::BIGINT AS visits, coalesce(bounces, 0)::BIGINT AS bounces,
               coalesce(totaltime, 0)::BIGINT AS totaltime
        FROM (SELECT 'current' AS period UNION ALL SELECT 'previous') r LEFT JOIN agg USING (period))
"""

COMPARE_PERIODS_SQL = _PERIODS_SQL + "SELECT * FROM cmp"

ENGAGEMENT_RATES_SQL = _PERIODS_SQL + """
, c AS (SELECT * FROM cmp WHERE period = 'current'), p AS (SELECT * FROM cmp WHERE period = 'previous'),
m AS (SELECT 'visitors' AS metric, c.visitors::DOUBLE AS value, p.visitors::DOUBLE AS prev FROM c, p
      UNION ALL SELECT 'visits', c.visits::DOUBLE, p.visits::DOUBLE FROM c, p
      UNION ALL SELECT 'pageviews', c.pageviews::DOUBLE, p.pageviews::DOUBLE FROM c, p
      UNION ALL SELECT 'bounce_rate', CASE WHEN c.visits = 0 THEN NULL ELSE 100.0 * least(c.visits, c.bounces) / c.visits END,
                       CASE WHEN p.visits = 0 THEN NULL ELSE 100.0 * least(p.visits, p.bounces) / p.visits END FROM c, p
      UNION ALL SELECT 'visit_duration', CASE WHEN c.visits = 0 THEN NULL ELSE c.totaltime / c.visits END,
                       CASE WHEN p.visits = 0 THEN NULL ELSE p.totaltime / p.visits END FROM c, p)
SELECT metric, value, prev, value - prev AS change FROM m
"""


def run_channel_series(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return T.channel_series(t.website_event, t.website, default_query(spark, data_dir))


CHANNEL_SERIES_SQL = SCOPE_SQL + CHANNEL_ROWS_SQL.replace(
    "count(*) c, epoch(max(created_at))::BIGINT - epoch(min(created_at))::BIGINT t",
    "min(created_at) AS first_at") + """
SELECT channel AS x, date_trunc('day', timezone('America/New_York', first_at)) AS t, count(DISTINCT session_id)::BIGINT AS y
FROM vc GROUP BY 1, 2
"""
