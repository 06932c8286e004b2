"""Custom event reports and event property reports.

Property rows join their events on ``event_id`` as a semi-join against the
scoped, filtered event ids, so filters on event columns restrict properties
without shipping event columns through the shuffle.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitlens.functions.text import contains_ci
from hitlens.functions.timebucket import bucket, effective_unit
from hitlens.operators.base import MEASURES, overview_measures, paginate, report_rows, scoped, top
from hitlens.operators.properties import (ARRAY, NUMBER, date_value_series, formatted_values, numeric_summary,
                                          pivot_value, value_series)
from hitlens.operators.query import Query

EVENT = 2
PERFORMANCE = 5


def custom_rows(events: DataFrame, websites: DataFrame, q: Query) -> DataFrame:
    return report_rows(events, websites, q).where(F.col("event_type") == EVENT)


def event_metrics(events: DataFrame, websites: DataFrame, q: Query, limit: int = 500, offset: int = 0) -> DataFrame:
    """Custom event names ranked by number of events."""
    out = custom_rows(events, websites, q).groupBy(F.col("event_name").alias("x")).agg(
        F.count_distinct("event_id").alias("y"))
    return top(out, [F.desc("y"), F.asc("x")], limit, offset)


def event_metrics_expanded(events: DataFrame, websites: DataFrame, q: Query, limit: int = 500) -> DataFrame:
    """The five overview measures per custom event name."""
    out = overview_measures(custom_rows(events, websites, q).withColumnRenamed("event_name", "name"), ["name"])
    return top(out.select("name", *MEASURES), [F.desc("visitors"), F.desc("visits"), F.asc("name")], limit)


def event_series(events: DataFrame, websites: DataFrame, q: Query, top_n: int | None = None) -> DataFrame:
    """Custom event counts per name and local bucket; optionally only the top names.

    The top names are chosen over the unfiltered scope and broadcast: at most
    ``top_n`` rows.
    """
    u = effective_unit(q.start, q.end, q.unit)
    rows = custom_rows(events, websites, q)
    if top_n is not None:
        names = (scoped(events, websites, q).where(F.col("event_type") == EVENT)
                 .groupBy("event_name").agg(F.count_distinct("event_id").alias("_n")))
        names = top(names, [F.desc("_n"), F.asc("event_name")], top_n).select("event_name")
        rows = rows.join(F.broadcast(names), "event_name", "left_semi")
    return rows.groupBy(F.col("event_name").alias("x"), bucket("created_at", u, q.timezone).alias("t")).agg(
        F.count_distinct("event_id").alias("y"))


def event_totals(events: DataFrame, websites: DataFrame, q: Query) -> DataFrame:
    """Events, visitors, visits and distinct event names of custom events."""
    rows = custom_rows(events, websites, q).dropDuplicates(["event_id"])
    return rows.agg(F.count(F.lit(1)).alias("events"), F.count_distinct("session_id").alias("visitors"),
                    F.count_distinct("session_id", "visit_id").alias("visits"),
                    F.count_distinct("event_name").alias("unique_events"))


EVENT_LOG_COLUMNS = ("event_id", "session_id", "created_at", "event_type", "event_name", "url_path", "url_query",
                     "referrer_domain", "page_title", "country", "city", "device", "os", "browser", "hostname")


def _site_properties(props: DataFrame, q: Query) -> DataFrame:
    """Property rows of the website and range; an open range has no bound."""
    rows = props.where(F.col("website_id") == q.website_id)
    rows = rows.where(F.col("created_at") >= F.lit(q.start)) if q.start else rows
    return rows.where(F.col("created_at") <= F.lit(q.end)) if q.end else rows


def event_log(events: DataFrame, websites: DataFrame, props: DataFrame, q: Query, search: str | None = None,
              page: int = 1, size: int = 20) -> DataFrame:
    """Newest-first events with a has-properties flag; search over names and paths."""
    rows = report_rows(events, websites, q).where(F.col("event_type") != PERFORMANCE).dropDuplicates(["event_id"])
    if search:
        rows = rows.where(((F.col("event_type") == EVENT) & contains_ci("event_name", search))
                          | ((F.col("event_type") == 1) & contains_ci("url_path", search)))
    shown = paginate(rows.select(*EVENT_LOG_COLUMNS), [F.desc("created_at"), F.desc("event_id")], page, size).select(*EVENT_LOG_COLUMNS)
    # only the page's few events look for properties
    described = (_site_properties(props, q).select("event_id").join(F.broadcast(shown.select("event_id")), "event_id", "left_semi")
                 .distinct().withColumn("has_data", F.lit(True)))
    return shown.join(F.broadcast(described), "event_id", "left").select(*EVENT_LOG_COLUMNS, F.coalesce("has_data", F.lit(False)).alias("has_data"))


def event_properties_in_scope(events: DataFrame, websites: DataFrame, props: DataFrame, q: Query,
                              event_types: Sequence[int] | None = None) -> DataFrame:
    """Distinct property rows whose event is a scoped, filtered event row.

    Property rows carry their event's time, so the range prunes their scan too.
    """
    rows = report_rows(events, websites, q)
    if event_types is not None:
        rows = rows.where(F.col("event_type").isin(*event_types))
    ids = rows.select("event_id").distinct()
    return scoped(props, websites, q).select(*props.columns).join(ids, "event_id", "left_semi").distinct()


PROPERTY_COLUMNS = ("data_key", "data_type", "string_value", "number_value", "date_value")


def event_property_log(events: DataFrame, websites: DataFrame, props: DataFrame, q: Query, page: int = 1,
                       size: int = 20) -> DataFrame:
    """A page of custom events that have properties, with every property of each."""
    site_props = props.where(F.col("website_id") == q.website_id)
    evs = (custom_rows(events, websites, q).select("event_id", "event_name", "created_at").distinct()
           .join(site_props.select("event_id").distinct(), "event_id", "left_semi"))
    page_rows = paginate(evs, [F.desc("created_at"), F.asc("event_id")], page, size).select("event_id", "event_name", "created_at")
    return (site_props.select("event_id", *PROPERTY_COLUMNS).distinct()
            .join(F.broadcast(page_rows), "event_id")
            .select("event_id", "event_name", "created_at", *PROPERTY_COLUMNS))


def event_properties(props: DataFrame, website_id: str, event_id: str) -> DataFrame:
    """Distinct property rows of one event."""
    return (props.where((F.col("website_id") == website_id) & (F.col("event_id") == event_id))
            .select(*PROPERTY_COLUMNS, "created_at").distinct())


def event_property_catalog(events: DataFrame, websites: DataFrame, props: DataFrame, q: Query,
                           event_name: str | None = None, limit: int = 500) -> DataFrame:
    """Property keys and types per custom event with counts; per value for one event."""
    rows = event_properties_in_scope(events, websites, props, q)
    if event_name is None:
        out = rows.groupBy("event_name", "data_key", "data_type").agg(F.count(F.lit(1)).alias("total")) \
            .withColumn("value", F.lit(None).cast("string"))
    else:
        out = (rows.where(F.col("event_name") == event_name)
               .groupBy("event_name", "data_key", "data_type", F.col("string_value").alias("value"))
               .agg(F.count(F.lit(1)).alias("total")))
    out = out.select("event_name", "data_key", "data_type", "value", "total")
    return top(out, [F.asc("event_name"), F.asc("data_key"), F.asc("data_type"), F.asc_nulls_first("value")], limit)


def event_property_fields(events: DataFrame, websites: DataFrame, props: DataFrame, q: Query, limit: int = 500) -> DataFrame:
    """Property keys and types with row counts."""
    out = event_properties_in_scope(events, websites, props, q).groupBy("data_key", "data_type").agg(
        F.count(F.lit(1)).alias("total"))
    return top(out, [F.desc("total"), F.asc("data_key"), F.asc("data_type")], limit)


def event_property_usage(events: DataFrame, websites: DataFrame, props: DataFrame, q: Query, key: str | None = None,
                         limit: int = 500) -> DataFrame:
    """Property key counts per event name, optionally for one key."""
    rows = event_properties_in_scope(events, websites, props, q)
    if key is not None:
        rows = rows.where(F.col("data_key") == key)
    out = rows.groupBy("event_name", "data_key", "data_type").agg(F.count(F.lit(1)).alias("total"))
    return top(out, [F.asc("event_name"), F.desc("total"), F.asc("data_key"), F.asc("data_type")], limit)


def event_property_totals(events: DataFrame, websites: DataFrame, props: DataFrame, q: Query) -> DataFrame:
    """Events with properties, distinct (event name, key) pairs and property rows."""
    rows = event_properties_in_scope(events, websites, props, q)
    return rows.agg(F.count_distinct("event_id").alias("events"),
                    F.count_distinct("event_name", "data_key").alias("properties"),
                    F.count(F.lit(1)).alias("records"))


def _property_rows(events, websites, props, q, event_name, key, in_range=True):
    rows = event_properties_in_scope(events, websites, props, q).where(
        (F.col("event_name") == event_name) & (F.col("data_key") == key))
    if in_range:
        rows = rows.where((F.col("created_at") >= F.lit(q.start)) & (F.col("created_at") <= F.lit(q.end)))
    return rows


def event_property_values(events: DataFrame, websites: DataFrame, props: DataFrame, q: Query, event_name: str,
                          key: str, data_type: int, limit: int = 100) -> DataFrame:
    """Top values of one property of one custom event."""
    rows = _property_rows(events, websites, props, q, event_name, key).where(F.col("data_type") == data_type)
    out = formatted_values(rows, data_type).groupBy("value").agg(F.count(F.lit(1)).alias("total"))
    return top(out, [F.desc("total"), F.asc("value")], limit)


def event_property_series(events: DataFrame, websites: DataFrame, props: DataFrame, q: Query, event_name: str,
                          key: str) -> DataFrame:
    """Counts of a string or boolean property's values per local bucket."""
    rows = _property_rows(events, websites, props, q, event_name, key)
    return value_series(rows, q.start, q.end, q.unit, q.timezone, None)


def event_array_series(events: DataFrame, websites: DataFrame, props: DataFrame, q: Query, event_name: str,
                       key: str) -> DataFrame:
    """Counts of each element of an array property per local bucket."""
    rows = _property_rows(events, websites, props, q, event_name, key)
    return value_series(rows, q.start, q.end, q.unit, q.timezone, ARRAY)


def event_date_series(events: DataFrame, websites: DataFrame, props: DataFrame, q: Query, event_name: str,
                      key: str) -> DataFrame:
    """Counts of a date property by its own local date value."""
    return date_value_series(_property_rows(events, websites, props, q, event_name, key), q.timezone)


def _numeric_rows(events, websites, props, q, event_name, key):
    return (_property_rows(events, websites, props, q, event_name, key)
            .where((F.col("data_type") == NUMBER) & F.col("number_value").isNotNull()))


def event_numeric_series(events: DataFrame, websites: DataFrame, props: DataFrame, q: Query, event_name: str,
                         key: str, metric: str = "sum") -> DataFrame:
    """Sum, average or count of a numeric property per local bucket."""
    u = effective_unit(q.start, q.end, q.unit)
    x = F.col("number_value").cast("double")
    agg = {"sum": F.sum(x), "average": F.avg(x), "count": F.count(x).cast("double")}[metric]
    return (_numeric_rows(events, websites, props, q, event_name, key)
            .groupBy(bucket("created_at", u, q.timezone).alias("t")).agg(agg.alias("y")))


def event_numeric_stats(events: DataFrame, websites: DataFrame, props: DataFrame, q: Query, event_name: str,
                        key: str) -> DataFrame:
    """Total, average, median, maximum and minimum of a numeric property."""
    return numeric_summary(_numeric_rows(events, websites, props, q, event_name, key))


def event_property_pivot(events: DataFrame, websites: DataFrame, props: DataFrame, q: Query, event_name: str,
                         page: int = 1, size: int = 20) -> DataFrame:
    """One row per event of a name with a map of all its properties, newest first."""
    evs = (custom_rows(events, websites, q).where(F.col("event_name") == event_name)
           .select("event_id", "session_id", "created_at").distinct())
    named = props.where((F.col("website_id") == q.website_id) & (F.col("event_name") == event_name))
    shown = paginate(evs.join(named.select("event_id"), "event_id", "left_semi"), [F.desc("created_at"), F.desc("event_id")], page, size)
    per_key = (named.join(F.broadcast(shown.select("event_id")), "event_id", "left_semi")
               .groupBy("event_id", "data_key").agg(F.max(pivot_value()).alias("_v")))
    maps = per_key.groupBy("event_id").agg(F.map_from_entries(F.collect_list(F.struct("data_key", "_v"))).alias("properties"))
    return shown.join(F.broadcast(maps), "event_id").select("event_id", "session_id", "created_at", "properties")
