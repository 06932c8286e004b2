"""Packaged revenue and web-vitals jobs (default scope, US dollars, LCP)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hitlens.operators import revenue as R
from hitlens.operators import vitals as W
from hitlens.plans.defaults import SCOPE_SQL, default_query
from hitlens.plans.traffic import CHANNEL_CASE_SQL
from hitlens.sources.tables import Tables

CURRENCY = "USD"
METRIC = "lcp"


def _args(spark, data_dir):
    t = Tables(spark, data_dir)
    return R.extract_revenue(t.event_data), t.website_event, t.website, default_query(spark, data_dir)


def run_extract_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.extract_revenue(Tables(spark, data_dir).event_data)


# Revenue rows derived from event properties, then restricted to the default
# website, range and currency (``rr``).
REVENUE_CTE_SQL = """
, rp AS (SELECT DISTINCT * FROM event_data WHERE data_key IN ('revenue', 'currency')),
rg AS (SELECT event_id,
              max(CASE WHEN data_key = 'revenue' THEN coalesce(number_value::DECIMAL(38,4), TRY_CAST(string_value AS DECIMAL(38,4))) END) AS amount,
              max(CASE WHEN data_key = 'currency' THEN string_value END) AS cur,
              max(CASE WHEN data_key = 'revenue' THEN (website_id, session_id, event_name, created_at) END) AS r
       FROM rp GROUP BY 1),
revenue AS (SELECT r[1] AS website_id, r[2] AS session_id, event_id, substr(r[3], 1, 50) AS event_name,
                   substr(cur, 1, 10) AS currency, TRY_CAST(amount AS DECIMAL(18,4)) AS revenue, r[4] AS created_at
            FROM rg WHERE amount > 0 AND coalesce(cur, '') <> '' AND TRY_CAST(amount AS DECIMAL(18,4)) IS NOT NULL),
rr AS (SELECT revenue.* FROM revenue, prm WHERE website_id = prm.wid AND created_at BETWEEN prm.t0 AND prm.t1
       AND upper(currency) = 'USD')
"""

EXTRACT_REVENUE_SQL = SCOPE_SQL + REVENUE_CTE_SQL + "SELECT * FROM revenue"


def run_revenue_series(spark: SparkSession, data_dir: str) -> DataFrame:
    rev, ev, web, q = _args(spark, data_dir)
    return R.revenue_series(rev, ev, web, q, CURRENCY)


REVENUE_SERIES_SQL = SCOPE_SQL + REVENUE_CTE_SQL + """
SELECT event_name AS x, date_trunc('day', timezone('America/New_York', created_at)) AS t,
       sum(revenue)::DECIMAL(38,4) AS y, count(DISTINCT event_id)::BIGINT AS count FROM rr GROUP BY 1, 2
"""


def run_revenue_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    rev, ev, web, q = _args(spark, data_dir)
    return R.revenue_stats(rev, ev, web, q, CURRENCY)


REVENUE_STATS_SQL = SCOPE_SQL + REVENUE_CTE_SQL + """
, tv AS (SELECT count(DISTINCT session_id) AS n FROM scoped)
SELECT coalesce(sum(revenue), 0)::DECIMAL(38,4) AS sum, count(DISTINCT event_id)::BIGINT AS count,
       count(DISTINCT session_id)::BIGINT AS unique_count,
       CASE WHEN count(DISTINCT event_id) = 0 THEN 0 ELSE sum(revenue)::DOUBLE / count(DISTINCT event_id) END AS average,
       (SELECT n FROM tv)::BIGINT AS total_visitors,
       CASE WHEN (SELECT n FROM tv) = 0 THEN 0 ELSE coalesce(sum(revenue)::DOUBLE, 0) / (SELECT n FROM tv) END AS arpu
FROM rr
"""


def run_revenue_by_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    rev, ev, web, q = _args(spark, data_dir)
    return R.revenue_by_geo(rev, ev, web, q, CURRENCY, "country")


_CREDIT_SQL = """
SELECT coalesce(n.name, '') AS name, sum(rr.revenue)::DECIMAL(38,4) AS value, count(DISTINCT rr.event_id)::BIGINT AS count,
       count(DISTINCT rr.session_id)::BIGINT AS unique_count
FROM rr LEFT JOIN n USING ({key}) GROUP BY 1 ORDER BY value DESC, name
"""

REVENUE_BY_GEO_SQL = SCOPE_SQL + REVENUE_CTE_SQL + """
, n AS (SELECT event_id, min(coalesce(country, '')) AS name FROM website_event, prm WHERE website_id = prm.wid GROUP BY 1)
""" + _CREDIT_SQL.format(key="event_id")


def run_revenue_by_referrer(spark: SparkSession, data_dir: str) -> DataFrame:
    rev, ev, web, q = _args(spark, data_dir)
    return R.revenue_by_referrer(rev, ev, web, q, CURRENCY)


REVENUE_BY_REFERRER_SQL = SCOPE_SQL + REVENUE_CTE_SQL + """
, n AS (SELECT session_id, arg_min(coalesce(referrer_domain, ''), (created_at, event_id)) AS name FROM scoped
        WHERE session_id IN (SELECT session_id FROM rr) GROUP BY 1)
""" + _CREDIT_SQL.format(key="session_id")


def run_revenue_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    rev, ev, web, q = _args(spark, data_dir)
    return R.revenue_by_channel(rev, ev, web, q, CURRENCY)


REVENUE_BY_CHANNEL_SQL = SCOPE_SQL + REVENUE_CTE_SQL + """
, fr AS (SELECT DISTINCT ON (session_id) * FROM scoped WHERE session_id IN (SELECT session_id FROM rr)
         ORDER BY session_id, created_at, event_id),
pre AS (SELECT *, CASE WHEN contains(lower(coalesce(utm_medium, '')), 'cp') OR contains(lower(coalesce(utm_medium, '')), 'ppc')
                     OR contains(lower(coalesce(utm_medium, '')), 'retargeting') OR contains(lower(coalesce(utm_medium, '')), 'paid')
                   THEN 'paid' ELSE 'organic' END AS prefix FROM fr),
n AS (SELECT session_id, coalesce(nullif(""" + CHANNEL_CASE_SQL + """, ''), 'Unknown') AS name FROM pre)
""" + _CREDIT_SQL.format(key="session_id")


def run_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    rev, ev, web, q = _args(spark, data_dir)
    return R.buyers(rev, ev, web, q, CURRENCY)


BUYERS_SQL = SCOPE_SQL + REVENUE_CTE_SQL + """
, per AS (SELECT session_id, sum(revenue)::DECIMAL(38,4) AS revenue, count(DISTINCT event_id)::BIGINT AS orders,
                 min(created_at) AS first_at, max(created_at) AS last_at FROM rr GROUP BY 1),
la AS (SELECT session_id, arg_max((browser, os, device, country, city), (created_at, event_id)) AS l FROM scoped
       WHERE session_id IN (SELECT session_id FROM per) GROUP BY 1)
SELECT per.session_id, revenue, orders, first_at, last_at, l[1] AS browser, l[2] AS os, l[3] AS device,
       l[4] AS country, l[5] AS city FROM per LEFT JOIN la USING (session_id)
ORDER BY revenue DESC, session_id LIMIT 20
"""


def run_vitals_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return W.vitals_stats(t.website_event, t.website, default_query(spark, data_dir))


VITALS_STATS_SQL = SCOPE_SQL + """
SELECT quantile_cont(lcp::DOUBLE, 0.75) AS lcp, quantile_cont(inp::DOUBLE, 0.75) AS inp,
       quantile_cont(cls::DOUBLE, 0.75) AS cls, quantile_cont(fcp::DOUBLE, 0.75) AS fcp,
       quantile_cont(ttfb::DOUBLE, 0.75) AS ttfb, count(*)::BIGINT AS count FROM ev WHERE event_type = 5
"""


def run_vitals_stats_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return W.vitals_stats_approx(t.website_event, t.website, default_query(spark, data_dir))


def run_vitals_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return W.vitals_report(t.website_event, t.website, default_query(spark, data_dir), METRIC)


VITALS_REPORT_SQL = SCOPE_SQL + """
, p AS (SELECT * FROM ev WHERE event_type = 5),
s AS (SELECT 'series' AS scope, 'lcp' AS metric, date_trunc('day', timezone('America/New_York', created_at)) AS t,
             quantile_cont(lcp::DOUBLE, 0.5) AS p50, quantile_cont(lcp::DOUBLE, 0.75) AS p75,
             quantile_cont(lcp::DOUBLE, 0.95) AS p95, count(*)::BIGINT AS count FROM p WHERE lcp IS NOT NULL GROUP BY 3)
SELECT * FROM s
""" + "".join(f"""UNION ALL SELECT 'overall', '{v}', NULL::TIMESTAMP, coalesce(quantile_cont({v}::DOUBLE, 0.5), 0),
       coalesce(quantile_cont({v}::DOUBLE, 0.75), 0), coalesce(quantile_cont({v}::DOUBLE, 0.95), 0), count({v})::BIGINT FROM p
""" for v in ("lcp", "inp", "cls", "fcp", "ttfb"))


def run_vitals_by(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return W.vitals_by(t.website_event, t.website, default_query(spark, data_dir), "url_path", METRIC)


VITALS_BY_SQL = SCOPE_SQL + """
SELECT url_path AS name, quantile_cont(lcp::DOUBLE, 0.5) AS p50, quantile_cont(lcp::DOUBLE, 0.75) AS p75,
       quantile_cont(lcp::DOUBLE, 0.95) AS p95, count(*)::BIGINT AS count
FROM ev WHERE event_type = 5 AND lcp IS NOT NULL AND coalesce(url_path, '') <> ''
GROUP BY 1 ORDER BY p75 DESC, name LIMIT 500
"""


def run_rate_vitals(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.rate_vitals(run_vitals_stats(spark, data_dir))


RATE_VITALS_SQL = SCOPE_SQL + """
, s AS (SELECT quantile_cont(lcp::DOUBLE, 0.75) AS lcp, quantile_cont(inp::DOUBLE, 0.75) AS inp,
               quantile_cont(cls::DOUBLE, 0.75) AS cls, quantile_cont(fcp::DOUBLE, 0.75) AS fcp,
               quantile_cont(ttfb::DOUBLE, 0.75) AS ttfb FROM ev WHERE event_type = 5),
l AS (SELECT 'lcp' AS metric, lcp AS value, 2500 AS good, 4000 AS poor FROM s
      UNION ALL SELECT 'inp', inp, 200, 500 FROM s UNION ALL SELECT 'cls', cls, 0.1, 0.25 FROM s
      UNION ALL SELECT 'fcp', fcp, 1800, 3000 FROM s UNION ALL SELECT 'ttfb', ttfb, 800, 1800 FROM s)
SELECT metric, value, CASE WHEN value IS NULL THEN NULL WHEN value <= 0 OR value <= good THEN 'good'
                           WHEN value <= poor THEN 'needs-improvement' ELSE 'poor' END AS rating FROM l
"""


PRODUCT_KEY = "plan"


def run_revenue_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per plan that the purchase events name."""
    rev, ev, web, q = _args(spark, data_dir)
    return R.revenue_by_property(rev, Tables(spark, data_dir).event_data, ev, web, q, CURRENCY, PRODUCT_KEY)


REVENUE_BY_PRODUCT_SQL = SCOPE_SQL + REVENUE_CTE_SQL + """
, listed AS (SELECT event_id, CASE WHEN data_type = 5 THEN coalesce(TRY_CAST(string_value AS JSON)::VARCHAR[], [])
               WHEN data_type = 2 THEN [replace(string_value, '.0000', '')]
               WHEN data_type = 4 THEN [strftime(date_trunc('hour', date_value), '%Y-%m-%d %H:%M:%S')] ELSE [string_value] END AS v
             FROM event_data, prm WHERE website_id = prm.wid AND data_key = 'plan'),
val AS (SELECT DISTINCT event_id, coalesce(value, '') AS value FROM (SELECT event_id, unnest(v) AS value FROM listed))
SELECT coalesce(value, '') AS value, sum(revenue)::DECIMAL(38,4) AS revenue, count(DISTINCT rr.event_id) AS count,
       count(DISTINCT session_id) AS unique_count FROM rr LEFT JOIN val USING (event_id) GROUP BY 1
"""


def run_revenue_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spending by month of first purchase, in UTC months."""
    rev, ev, web, q = _args(spark, data_dir)
    return R.revenue_cohorts(rev, ev, web, q.with_(timezone="UTC"), CURRENCY)


REVENUE_COHORTS_SQL = SCOPE_SQL + REVENUE_CTE_SQL + """
, m AS (SELECT *, date_trunc('month', created_at)::DATE AS mo, min(date_trunc('month', created_at)::DATE) OVER (PARTITION BY session_id) AS cohort FROM rr),
size AS (SELECT cohort, count(DISTINCT session_id) AS buyers FROM m GROUP BY 1)
SELECT cohort, date_diff('month', cohort, mo)::INT AS month, any_value(buyers) AS buyers, count(DISTINCT session_id) AS active_buyers,
       count(DISTINCT event_id) AS orders, sum(revenue)::DECIMAL(38,4) AS revenue FROM m JOIN size USING (cohort) GROUP BY 1, 2
"""
