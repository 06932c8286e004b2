"""Packaged rollup, warehouse, export, purge and backfill jobs.

Jobs that write put their tables in a fresh folder under the session's
checkpoint directory and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlens.operators import maintenance as M
from hitlens.operators import traffic as TR
from hitlens.operators.events import event_metrics
from hitlens.plans.defaults import SCOPE_SQL, default_query
from hitlens.session import scratch_path
from hitlens.sources.sinks import (current_partitions, guard_csv_rows, overwrite_partitions, publish_events, replace_partitions,
                                   rewrite_partitions, with_month, write_csv_files, write_messages)
from hitlens.sources.tables import Tables


def _t(spark, data_dir):
    return Tables(spark, data_dir)


def run_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly rollup, written as a month-partitioned table and read back."""
    rollup = with_month(M.hourly_rollup(_t(spark, data_dir).website_event), "hour")
    path = scratch_path(spark, "hourly_rollup")
    overwrite_partitions(rollup, path, ["created_month"])
    return spark.read.parquet(path).drop("created_month")


_ROLLUP_BASE_SQL = """
WITH d AS (SELECT DISTINCT ON (event_id) * FROM website_event),
r AS (SELECT coalesce(website_id, '') AS website_id, coalesce(session_id, '') AS session_id, coalesce(visit_id, '') AS visit_id,
             coalesce(hostname, '') AS hostname, coalesce(browser, '') AS browser, coalesce(os, '') AS os,
             coalesce(device, '') AS device, coalesce(screen, '') AS screen, coalesce(language, '') AS language,
             coalesce(country, '') AS country, coalesce(region, '') AS region, coalesce(city, '') AS city,
             coalesce(distinct_id, '') AS distinct_id, event_type, date_trunc('hour', created_at) AS hour,
             created_at, event_id, url_path, url_query, referrer_domain, page_title, utm_source, event_name FROM d)
"""

HOURLY_ROLLUP_SQL = _ROLLUP_BASE_SQL + """
SELECT website_id, session_id, visit_id, hostname, browser, os, device, screen, language, country, region, city,
       distinct_id, event_type, hour, count(*) FILTER (WHERE event_type NOT IN (2, 5))::BIGINT AS views,
       min(created_at) AS min_time, max(created_at) AS max_time,
       arg_min(url_path, (created_at, event_id)) AS entry_url, arg_max(url_path, (created_at, event_id)) AS exit_url,
       coalesce(list(url_path) FILTER (WHERE coalesce(url_path, '') <> ''), []) AS url_paths,
       coalesce(list(url_query) FILTER (WHERE coalesce(url_query, '') <> ''), []) AS url_queries,
       coalesce(list(referrer_domain) FILTER (WHERE coalesce(referrer_domain, '') <> '' AND referrer_domain <> hostname), []) AS referrer_domains,
       coalesce(list(page_title) FILTER (WHERE coalesce(page_title, '') <> ''), []) AS page_titles,
       coalesce(list(utm_source) FILTER (WHERE coalesce(utm_source, '') <> ''), []) AS utm_sources,
       coalesce(list(event_name) FILTER (WHERE coalesce(event_name, '') <> '' AND event_type = 2), []) AS event_names
FROM r GROUP BY ALL
"""


def run_rollup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    q = default_query(spark, data_dir)
    return M.rollup_report(site_rollup(spark, data_dir, q.website_id), q.website_id, q.start, q.end)


def site_rollup(spark: SparkSession, data_dir: str, website_id: str) -> DataFrame:
    """The hourly rollup of one website from its reset time on; only its events are read."""
    t = _t(spark, data_dir)
    rollup = M.hourly_rollup(t.website_event.where(F.col("website_id") == website_id))
    reset = t.website.where(F.col("website_id") == website_id).select("website_id", "reset_at")
    return rollup.join(reset, "website_id", "left").where(F.col("reset_at").isNull() | (F.col("hour") >= F.col("reset_at"))).drop("reset_at")


def run_rollup_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views and visitors per local day, answered from the rollup."""
    q = default_query(spark, data_dir)
    rollup = site_rollup(spark, data_dir, q.website_id)
    views, visitors = (M.rollup_series(rollup, q.website_id, q.start, q.end, q.unit, q.timezone, measure).withColumnRenamed("y", measure)
                       for measure in ("pageviews", "visitors"))
    return views.join(visitors, "bucket")


def run_rollup_page_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages by visitors, answered from the rollup."""
    q = default_query(spark, data_dir)
    return M.rollup_page_metrics(site_rollup(spark, data_dir, q.website_id), q.website_id, q.start, q.end)


def run_rollup_visitor_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Browsers by visitors, answered from the rollup."""
    q = default_query(spark, data_dir)
    return M.rollup_visitor_metrics(site_rollup(spark, data_dir, q.website_id), q.website_id, q.start, q.end)


def run_visitors_by_day_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views and visitors (within about 2 %) per website and UTC day, from stored hourly sketches."""
    path = scratch_path(spark, "visitor-sketches")
    M.visitor_sketches(_t(spark, data_dir).website_event).write.parquet(path)
    days = spark.read.parquet(path).withColumn("day", F.to_date("hour"))
    return M.visitors_from_sketches(days, ["website_id", "day"])


ROLLUP_REPORT_SQL = SCOPE_SQL + """
, v AS (SELECT session_id, visit_id, count(*) AS c, epoch(max(created_at))::BIGINT - epoch(min(created_at))::BIGINT AS t
        FROM (SELECT DISTINCT ON (event_id) e.* FROM website_event e, prm WHERE e.website_id = prm.wid
              AND date_trunc('hour', e.created_at) BETWEEN prm.t0 AND prm.t1 AND e.event_type NOT IN (2, 5))
        GROUP BY 1, 2)
SELECT coalesce(sum(c), 0)::BIGINT AS pageviews, count(DISTINCT session_id)::BIGINT AS visitors, count(*)::BIGINT AS visits,
       count(*) FILTER (WHERE c = 1)::BIGINT AS bounces, coalesce(sum(t), 0)::BIGINT AS totaltime FROM v
"""


def run_daily_site_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily per-site measures, written partitioned by day (a rerun replaces only its days)."""
    t = _t(spark, data_dir)
    stats = M.daily_site_stats(t.website_event, t.website, "UTC")
    path = scratch_path(spark, "daily_site_stats")
    replace_partitions(stats, path, ["day"])
    return current_partitions(spark, path, ["day"]).select("website_id", F.col("day").cast("date").alias("day"), "pageviews",
                                           "visitors", "visits", "bounces", "totaltime")


DAILY_SITE_STATS_SQL = """
WITH d AS (SELECT DISTINCT ON (event_id) e.* FROM website_event e LEFT JOIN website w USING (website_id)
           WHERE (w.reset_at IS NULL OR e.created_at >= w.reset_at) AND e.event_type NOT IN (2, 5)),
v AS (SELECT website_id, CAST(timezone('UTC', created_at) AS DATE) AS day, session_id, visit_id, count(*) AS c,
             epoch(max(created_at))::BIGINT - epoch(min(created_at))::BIGINT AS t FROM d GROUP BY 1, 2, 3, 4)
SELECT website_id, day, sum(c)::BIGINT AS pageviews, count(DISTINCT session_id)::BIGINT AS visitors,
       count(*)::BIGINT AS visits, count(*) FILTER (WHERE c = 1)::BIGINT AS bounces, sum(t)::BIGINT AS totaltime
FROM v GROUP BY 1, 2
"""


def run_publish_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages for events and their properties, written to a JSON-lines sink by topic and read back."""
    t = _t(spark, data_dir)
    path = scratch_path(spark, "messages")
    write_messages(publish_events(t.website_event, t.event_data), path)
    return spark.read.schema("msg_key string, value string, topic string").json(path).select("topic", "msg_key", "value")


def export_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    q = default_query(spark, data_dir)
    ev, web = t.website_event, t.website
    parts = [("events", event_metrics(ev, web, q)), ("pages", TR.page_metrics(ev, web, q, "path")),
             ("referrers", TR.page_metrics(ev, web, q, "referrer")),
             ("browsers", TR.visitor_metrics(ev, web, q, "browser")), ("os", TR.visitor_metrics(ev, web, q, "os")),
             ("devices", TR.visitor_metrics(ev, web, q, "device")), ("countries", TR.visitor_metrics(ev, web, q, "country"))]
    out = None
    for name, df in parts:
        rows = df.select(F.lit(name).alias("file"), "x", "y")
        out = rows if out is None else out.unionByName(rows)
    return out


def run_export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven top lists, computed once, written as one CSV file per list and returned."""
    path = scratch_path(spark, "export-lists")
    export_lists(spark, data_dir).write.parquet(path)
    lists = spark.read.schema("file string, x string, y bigint").parquet(path)
    write_csv_files(lists, scratch_path(spark, "export"))
    return guard_csv_rows(lists)


EXPORT_CSV_SQL = SCOPE_SQL + """
, v AS (SELECT * FROM ev WHERE event_type NOT IN (2, 5)),
l AS (
  (SELECT 'events' AS file, event_name AS x, count(*) AS y FROM ev WHERE event_type = 2 GROUP BY 2 ORDER BY y DESC, x LIMIT 500)
  UNION ALL (SELECT 'pages', url_path, count(DISTINCT session_id) AS y FROM v WHERE coalesce(url_path, '') <> ''
             GROUP BY 2 ORDER BY y DESC, url_path LIMIT 500)
  UNION ALL (SELECT 'referrers', referrer_domain, count(DISTINCT session_id) AS y FROM v WHERE coalesce(referrer_domain, '') <> ''
             AND coalesce(referrer_domain, '') <> coalesce(hostname, '') GROUP BY 2 ORDER BY y DESC, referrer_domain LIMIT 500)
  UNION ALL (SELECT 'browsers', browser, count(DISTINCT session_id) AS y FROM v WHERE coalesce(browser, '') <> ''
             GROUP BY 2 ORDER BY y DESC, browser LIMIT 500)
  UNION ALL (SELECT 'os', os, count(DISTINCT session_id) AS y FROM v WHERE coalesce(os, '') <> '' GROUP BY 2 ORDER BY y DESC, os LIMIT 500)
  UNION ALL (SELECT 'devices', device, count(DISTINCT session_id) AS y FROM v WHERE coalesce(device, '') <> ''
             GROUP BY 2 ORDER BY y DESC, device LIMIT 500)
  UNION ALL (SELECT 'countries', country, count(DISTINCT session_id) AS y FROM v WHERE coalesce(country, '') <> ''
             GROUP BY 2 ORDER BY y DESC, country LIMIT 500))
SELECT file, CASE WHEN left(x, 1) IN ('=', '+', '-', '@', chr(9), chr(13)) THEN '''' || x ELSE x END AS x, y::BIGINT AS y FROM l
"""

PURGED_TABLES = ("website_event", "event_data", "session_data", "heatmap_event", "session_replay")


def working_copy(spark: SparkSession, data_dir: str, table: str, time_col: str = "created_at") -> str:
    """A month-partitioned copy of a stored table in the scratch folder, to maintain in place."""
    path = scratch_path(spark, table)
    with_month(getattr(_t(spark, data_dir), table), time_col).write.partitionBy("created_month").parquet(path)
    return path


def run_purge_website(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge the default website from working copies of the five tables, rewriting only its partitions."""
    q = default_query(spark, data_dir)
    counts = []
    for name in PURGED_TABLES:
        path = working_copy(spark, data_dir, name)
        before = spark.read.parquet(path).count()
        current = rewrite_partitions(spark, path, scratch_path(spark, f"{name}-staging"),
                                     lambda df: M.purge_website(df, q.website_id), F.col("website_id") == q.website_id)
        counts.append((name, before, before - spark.read.parquet(current).count()))
    return spark.createDataFrame(counts, "table_name string, rows_before bigint, rows_removed bigint")


PURGE_WEBSITE_SQL = SCOPE_SQL + "".join(
    f"{'SELECT' if i == 0 else 'UNION ALL SELECT'} '{n}' AS table_name, count(*)::BIGINT AS rows_before, "
    f"count(*) FILTER (WHERE website_id = (SELECT wid FROM prm))::BIGINT AS rows_removed FROM {n}\n"
    for i, n in enumerate(PURGED_TABLES))


def run_backfill_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill campaign columns of a working copy of the events in place; return the rewritten rows."""
    path = working_copy(spark, data_dir, "website_event")
    rewrite_partitions(spark, path, scratch_path(spark, "website_event-staging"), M.backfill_campaigns)
    return spark.read.parquet(path).select("event_id", *M.CAMPAIGN_COLUMNS)


BACKFILL_CAMPAIGNS_SQL = "WITH q AS (SELECT *, " + ", ".join(
    f"nullif(substr(regexp_extract(url_query, '(?i)(?:^|[&?]){c}=([^&]+)', 1), 1, 255), '') AS n_{c}"
    for c in M.CAMPAIGN_COLUMNS) + " FROM website_event),\na AS (SELECT *, url_query IS NOT NULL AND (" + " OR ".join(
    f"n_{c} IS NOT NULL" for c in M.CAMPAIGN_COLUMNS) + ") AS hit FROM q)\nSELECT event_id, " + ", ".join(
    f"CASE WHEN hit THEN n_{c} ELSE {c} END AS {c}" for c in M.CAMPAIGN_COLUMNS) + " FROM a"

