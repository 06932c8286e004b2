"""Plumbing shared by the reports: scoped rows, the five overview measures,
top-k ordering and paging.

The overview measures are computed in two levels: first per visit (a partial
aggregate that Spark combines map-side), then per group.  Stored copies of an
event (equal ``event_id``) are counted once with a distinct count inside the
per-visit group, so no separate de-duplication shuffle is needed.
"""

from __future__ import annotations

from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitlens.operators.filters import (apply_cohort, exclude_bounces, filter_by_event_property,
                                       filter_by_visitor_property, filters_condition, merge_segment)
from hitlens.operators.query import Query
from hitlens.operators.scope import scope_events

MEASURES = ("pageviews", "visitors", "visits", "bounces", "totaltime")
NOT_VIEW_TYPES = (2, 5)


def is_view() -> Column:
    """Rows that count as views: everything but custom events and performance rows."""
    return ~F.col("event_type").isin(*NOT_VIEW_TYPES)


def effective_filters(q: Query):
    """The query's filters and match mode after merging its saved segment."""
    if q.segment:
        return merge_segment(q.filters, q.match, q.segment)
    return tuple(q.filters), q.match


def audience_rows(rows: DataFrame, events: DataFrame, q: Query, props: DataFrame | None = None,
                  visitor_props: DataFrame | None = None) -> DataFrame:
    """Apply the visitor- and visit-level audiences of a query (semi-joins)."""
    props = q.event_properties if props is None else props
    visitor_props = q.visitor_properties if visitor_props is None else visitor_props
    if q.cohort:
        rows = apply_cohort(rows, events, q.website_id, q.cohort)
    if q.exclude_bounce:
        rows = exclude_bounces(rows, events, q.website_id, q.start, q.end)
    if q.event_filters:
        if props is None:
            raise ValueError("event property filters need the event property table")
        rows = filter_by_event_property(rows, props, q.event_filters, q.timezone)
    if q.visitor_filters:
        if visitor_props is None:
            raise ValueError("visitor property filters need the visitor property table")
        rows = filter_by_visitor_property(rows, visitor_props, q.visitor_filters, q.timezone)
    return rows


def scoped(events: DataFrame, websites: DataFrame, q: Query) -> DataFrame:
    """Rows of the query's website and range (reset time applied), unfiltered."""
    return scope_events(events, websites, q.website_id, q.start, q.end)


def report_rows(events: DataFrame, websites: DataFrame, q: Query, props: DataFrame | None = None,
                visitor_props: DataFrame | None = None) -> DataFrame:
    """Scoped rows passing every filter of the query; stored copies are kept."""
    rows = scoped(events, websites, q)
    filters, match = effective_filters(q)
    if filters:
        rows = rows.where(filters_condition(filters, match))
    return audience_rows(rows, events, q, props, visitor_props)


def seconds_between(lo: Column, hi: Column) -> Column:
    return hi.cast("long") - lo.cast("long")


def per_visit(rows: DataFrame, keys: Sequence[str] = (), time_col: str = "created_at") -> DataFrame:
    """Per (keys, visitor, visit): distinct rows ``_c`` and span ``_t`` in whole seconds."""
    return rows.groupBy(*keys, "session_id", "visit_id").agg(
        F.count_distinct("event_id").alias("_c"),
        seconds_between(F.min(time_col), F.max(time_col)).alias("_t"))


def measures_from_visits(visits: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """The five overview measures per group from per-visit ``_c`` / ``_t`` rows."""
    return visits.groupBy(*keys).agg(
        F.coalesce(F.sum("_c"), F.lit(0)).cast("long").alias("pageviews"),
        F.count_distinct("session_id").alias("visitors"),
        F.count(F.lit(1)).alias("visits"),
        F.coalesce(F.sum(F.when(F.col("_c") == 1, 1).otherwise(0)), F.lit(0)).cast("long").alias("bounces"),
        F.coalesce(F.sum("_t"), F.lit(0)).cast("long").alias("totaltime"))


def overview_measures(rows: DataFrame, keys: Sequence[str] = (), time_col: str = "created_at") -> DataFrame:
    """pageviews, visitors, visits, bounces and totaltime per group of ``keys``."""
    return measures_from_visits(per_visit(rows, keys, time_col), keys)


def broadcast_if_small(df: DataFrame, rows: int = 100_000) -> DataFrame:
    """``df``, to be sent to every executor if it has at most ``rows`` rows; a larger one joins by a shuffle."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def top(df: DataFrame, order: Iterable[Column], limit: int | None = None, offset: int = 0) -> DataFrame:
    """Rows in a total order with offset and limit (planned as a top-k, not a full sort)."""
    out = df.orderBy(*order)
    if offset:
        out = out.offset(offset)
    if limit is not None:
        out = out.limit(limit)
    return out


def paginate(df: DataFrame, order: Sequence[Column], page: int = 1, size: int = 20,
             cap: int | None = None) -> DataFrame:
    """One page of an ordered list with ``pos`` (1-based position) and ``count``.

    ``count`` is the total number of input rows, or ``min(total, cap)``; it is
    a scalar subquery, so nothing but the page and one number reach the result.
    """
    if page < 1 or size < 1:
        raise ValueError("page and size start at 1")
    first = (page - 1) * size
    counted = df if cap is None else df.limit(cap)
    total = counted.select(F.count(F.lit(1))).scalar()
    from pyspark.sql import Window

    page_rows = df.orderBy(*order).offset(first).limit(size)
    w = Window.orderBy(*order)
    return (page_rows.withColumn("pos", (F.row_number().over(w) + F.lit(first)).cast("long"))
            .withColumn("count", total.cast("long")))
