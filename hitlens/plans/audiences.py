"""Packaged audience and filter jobs: segments, cohorts, bounce exclusion and property filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlens.operators import filters as FL
from hitlens.operators.query import Filter, PropertyFilter
from hitlens.plans.defaults import DEFAULT_TZ, SCOPE_SQL, default_query
from hitlens.sources.tables import Tables

# Ad hoc filters combined with the saved segment (the segment's device filter replaces this one).
ADHOC_FILTERS = (Filter("device", "eq", ["desktop", "laptop"]), Filter("path", "nre", "^/legal"))
EVENT_PROPERTY_FILTERS = (PropertyFilter("plan", "string", "neq", "pro"),)
VISITOR_PROPERTY_FILTERS = (PropertyFilter("plan", "string", "neq", "free"),)


def saved(spark: SparkSession, data_dir: str, kind: str) -> tuple[str, str, dict]:
    """(id, website id, parsed parameters) of the default website's first saved segment or cohort by id."""
    t = Tables(spark, data_dir)
    q = default_query(spark, data_dir)
    row = (t.segment.where((F.col("website_id") == q.website_id) & (F.col("type") == kind))
           .orderBy("segment_id").select("segment_id", "website_id", "parameters").first())
    if row is None:
        return "", "", {"filters": ()}
    return row["segment_id"], row["website_id"], FL.parse_saved_filters(row["parameters"])


def run_apply_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    q = default_query(spark, data_dir)
    _, site, params = saved(spark, data_dir, "segment")
    return FL.apply_segment(t.website_event, q.website_id, site, params, ADHOC_FILTERS, "all")


def run_apply_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    q = default_query(spark, data_dir)
    _, _, params = saved(spark, data_dir, "cohort")
    if "dateRange" not in params:
        return t.website_event.where(F.lit(False))
    return FL.apply_cohort(t.website_event, t.website_event, q.website_id, params)


def run_exclude_bounces(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    q = default_query(spark, data_dir)
    return FL.exclude_bounces(t.website_event, t.website_event, q.website_id, q.start, q.end)


EXCLUDE_BOUNCES_SQL = SCOPE_SQL + """
, ok AS (SELECT session_id, visit_id FROM website_event, prm WHERE website_id = prm.wid AND event_type = 1
         AND created_at BETWEEN prm.t0 AND prm.t1 GROUP BY 1, 2 HAVING count(*) > 1)
SELECT e.* FROM website_event e SEMI JOIN ok USING (session_id, visit_id)
"""


def run_filter_by_event_property(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return FL.filter_by_event_property(t.website_event, t.event_data, EVENT_PROPERTY_FILTERS, DEFAULT_TZ)


FILTER_BY_EVENT_PROPERTY_SQL = """
SELECT e.* FROM website_event e WHERE EXISTS (SELECT 1 FROM event_data d WHERE d.website_id = e.website_id
  AND d.event_id = e.event_id AND d.data_key = 'plan' AND d.string_value <> 'pro')
"""


def run_filter_by_visitor_property(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return FL.filter_by_visitor_property(t.website_event, t.session_data, VISITOR_PROPERTY_FILTERS, DEFAULT_TZ)


FILTER_BY_VISITOR_PROPERTY_SQL = """
WITH lp AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY website_id, session_id, data_key
           ORDER BY created_at DESC, data_type DESC NULLS LAST, string_value DESC NULLS LAST,
                    number_value DESC NULLS LAST, date_value DESC NULLS LAST, distinct_id DESC NULLS LAST) AS rn
         FROM session_data) WHERE rn = 1)
SELECT e.* FROM website_event e WHERE EXISTS (SELECT 1 FROM lp WHERE lp.website_id = e.website_id
  AND lp.session_id = e.session_id AND lp.data_key = 'plan' AND lp.string_value <> 'free')
"""
