"""Default report parameters for the packaged jobs.

The packaged jobs answer each report for the website with the most stored
rows (ties: smallest id) over that website's whole stored time range, in a
zone with daylight-saving time so local bucketing is exercised.  Callers with
their own parameters use the operators directly.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from hitlens.operators.query import Query
from hitlens.sources.tables import Tables

DEFAULT_TZ = "America/New_York"
DEFAULT_UNIT = "day"

_memo: dict = {}


@dataclass(frozen=True)
class Defaults:
    website_id: str
    start: datetime
    end: datetime


def utc_time(micros: int) -> datetime:
    """The UTC time of a ``unix_micros`` value, whatever the zone of this process."""
    return datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(microseconds=micros)


def busiest_website(spark: SparkSession, data_dir: str) -> Defaults:
    """The website with the most stored rows and its first and last event time.

    One aggregate over ``website_event``; only a single summary row reaches
    the driver.  Memoised per session and folder.
    """
    key = (id(spark), data_dir)
    if key not in _memo:
        ev = Tables(spark, data_dir).website_event
        row = (ev.groupBy("website_id")
               .agg(F.count(F.lit(1)).alias("n"), F.min(F.unix_micros("created_at")).alias("lo"),
                    F.max(F.unix_micros("created_at")).alias("hi"))
               .orderBy(F.desc("n"), F.asc("website_id")).first())
        _memo[key] = Defaults(row["website_id"], utc_time(row["lo"]), utc_time(row["hi"]))
    return _memo[key]


def default_query(spark: SparkSession, data_dir: str, **kw) -> Query:
    """The packaged jobs' query: busiest website, its whole range, New York time, daily."""
    d = busiest_website(spark, data_dir)
    base = dict(website_id=d.website_id, start=d.start, end=d.end, timezone=DEFAULT_TZ, unit=DEFAULT_UNIT)
    base.update(kw)
    return Query(**base)


# DuckDB view of the same default scope, for oracle SQL: ``prm`` holds the
# website, its range and reset time; ``scoped`` its rows; ``ev`` one row per event.
SCOPE_SQL = """
WITH prm AS (
  SELECT b.website_id AS wid, b.lo AS t0, b.hi AS t1,
         greatest(b.lo, coalesce(w.reset_at, b.lo)) AS eff0
  FROM (SELECT website_id, min(created_at) AS lo, max(created_at) AS hi
        FROM website_event GROUP BY website_id ORDER BY count(*) DESC, website_id LIMIT 1) b
  LEFT JOIN website w ON w.website_id = b.website_id
),
scoped AS (
  SELECT e.* FROM website_event e, prm
  WHERE e.website_id = prm.wid AND e.created_at >= prm.eff0 AND e.created_at <= prm.t1
),
ev AS (SELECT DISTINCT ON (event_id) * FROM scoped)
"""
