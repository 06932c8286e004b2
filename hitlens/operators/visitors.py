"""Visitor reports: lists, profiles, totals, activity and visitor properties."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitlens.functions.text import contains_ci
from hitlens.operators.base import paginate, report_rows, scoped, seconds_between, top
from hitlens.operators.properties import (ARRAY, BOOLEAN, NUMBER, STRING, date_value_series, formatted_values,
                                          latest_visitor_properties, numeric_summary, pivot_value, value_series)
from hitlens.operators.query import Query

ATTRIBUTES = ("hostname", "browser", "os", "device", "screen", "language", "country", "region", "city")


def latest_attributes(columns=ATTRIBUTES) -> Column:
    """Struct of the attributes of the latest row (by time, then event id)."""
    return F.max(F.struct("created_at", "event_id", *columns)).alias("_latest")


def visitor_list(events: DataFrame, websites: DataFrame, q: Query, search: str | None = None, page: int = 1,
                 size: int = 20) -> DataFrame:
    """A page of visitors with latest attributes, first and last time, visits, views and events."""
    rows = report_rows(events, websites, q).where(F.col("event_type") != 5).dropDuplicates(["event_id"])
    if search:
        cond = F.lit(False)
        for c in ("distinct_id", "city", "browser", "os", "device"):
            cond = cond | contains_ci(c, search)
        rows = rows.where(cond)
    per = rows.groupBy("session_id").agg(
        latest_attributes(), F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at"),
        F.count_distinct("visit_id").alias("visits"),
        F.count_if(F.col("event_type") == 1).alias("views"), F.count_if(F.col("event_type") == 2).alias("events"))
    per = per.select("session_id", *[F.col(f"_latest.{c}").alias(c) for c in ATTRIBUTES],
                     "first_at", "last_at", "visits", "views", "events")
    return paginate(per, [F.desc("last_at"), F.asc("session_id")], page, size)


def visitor_profile(events: DataFrame, website_id: str, session_id: str) -> DataFrame:
    """All-time summary of one visitor (no row for an unknown visitor)."""
    attrs = ("distinct_id", "browser", "os", "device", "screen", "language", "country", "region", "city")
    rows = (events.where((F.col("website_id") == website_id) & (F.col("session_id") == session_id))
            .dropDuplicates(["event_id"]))
    visits = rows.groupBy("session_id", "visit_id").agg(seconds_between(F.min("created_at"), F.max("created_at")).alias("_t"))
    time = visits.groupBy("session_id").agg(F.sum("_t").cast("long").alias("totaltime"))
    per = rows.groupBy("session_id").agg(
        latest_attributes(attrs), F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at"),
        F.count_distinct("visit_id").alias("visits"),
        F.count_if(F.col("event_type") == 1).alias("views"), F.count_if(F.col("event_type") == 2).alias("events"))
    return per.join(time, "session_id").select("session_id", *[F.col(f"_latest.{c}").alias(c) for c in attrs],
                                               "first_at", "last_at", "visits", "views", "events", "totaltime")


def visitor_totals(events: DataFrame, websites: DataFrame, q: Query) -> DataFrame:
    """Page views, visitors, visits, countries and events of the visitors page."""
    rows = report_rows(events, websites, q).dropDuplicates(["event_id"])
    return rows.agg(F.count_if(F.col("event_type") == 1).alias("pageviews"),
                    F.count_distinct("session_id").alias("visitors"),
                    F.count_distinct("session_id", "visit_id").alias("visits"),
                    F.count_distinct(F.when(F.coalesce(F.col("country"), F.lit("")) != "", F.col("country"))).alias("countries"),
                    F.count_if(F.col("event_type") == 2).alias("events"))


def visitor_activity(events: DataFrame, props: DataFrame, website_id: str, session_id: str, start, end,
                     limit: int = 500) -> DataFrame:
    """Latest events of one visitor in range with a has-properties flag."""
    rows = (events.where((F.col("website_id") == website_id) & (F.col("session_id") == session_id)
                         & (F.col("created_at") >= F.lit(start)) & (F.col("created_at") <= F.lit(end))
                         & (F.col("event_type") != 5))
            .dropDuplicates(["event_id"]))
    cols = ("event_id", "created_at", "event_type", "event_name", "url_path", "url_query", "referrer_domain", "visit_id")
    latest = top(rows.select(*cols), [F.desc("created_at"), F.desc("event_id")], limit)
    ids = (props.where(F.col("session_id") == session_id).select("event_id").distinct()
           .withColumn("has_data", F.lit(True)))
    return (latest.join(ids, "event_id", "left")
            .select(*cols, F.coalesce("has_data", F.lit(False)).alias("has_data")))


def visitor_properties(visitor_props: DataFrame, website_id: str, session_id: str) -> DataFrame:
    """Current properties of one visitor, by key."""
    current = latest_visitor_properties(visitor_props.where(
        (F.col("website_id") == website_id) & (F.col("session_id") == session_id)))
    return current.select("data_key", "data_type", "string_value", "number_value", "date_value", "created_at") \
        .orderBy("data_key")


def visitor_dimension(events: DataFrame) -> DataFrame:
    """One row per visitor with the attributes of its first event (later events never overwrite)."""
    attrs = ("browser", "os", "device", "screen", "language", "country", "region", "city", "distinct_id")
    first = events.groupBy("website_id", "session_id").agg(F.min(F.struct("created_at", "event_id", *attrs)).alias("_f"))
    return first.select("website_id", "session_id", *[F.col(f"_f.{c}").alias(c) for c in attrs],
                        F.col("_f.created_at").alias("created_at"))


# ----------------------------------------------------------- visitor properties

def active_visitors_of(events: DataFrame, websites: DataFrame, q: Query) -> DataFrame:
    """Distinct (website_id, session_id) with a scoped, filtered event row."""
    return report_rows(events, websites, q).select("website_id", "session_id").distinct()


def current_properties_of_active(events: DataFrame, websites: DataFrame, visitor_props: DataFrame, q: Query) -> DataFrame:
    """Current properties of visitors with a scoped, filtered event row."""
    current = latest_visitor_properties(visitor_props.where(F.col("website_id") == q.website_id))
    return current.join(active_visitors_of(events, websites, q), ["website_id", "session_id"], "left_semi")


def _holders(current: DataFrame, key: str, types=None) -> DataFrame:
    rows = current.where(F.col("data_key") == key)
    if types is not None:
        rows = rows.where(F.col("data_type").isin(*types))
    return rows.select("website_id", "session_id").distinct()


def visitor_property_catalog(events: DataFrame, websites: DataFrame, visitor_props: DataFrame, q: Query,
                             key: str | None = None, limit: int = 500) -> DataFrame:
    """Visitors per current property key and type, optionally among holders of one key."""
    current = current_properties_of_active(events, websites, visitor_props, q)
    if key is not None:
        current = current.join(_holders(current, key), ["website_id", "session_id"], "left_semi")
    out = current.groupBy("data_key", "data_type").agg(F.count_distinct("session_id").alias("total"))
    return top(out, [F.desc("total"), F.asc("data_key"), F.asc("data_type")], limit)


def visitor_property_values(events: DataFrame, websites: DataFrame, visitor_props: DataFrame, q: Query, key: str,
                            data_type: int, limit: int = 500) -> DataFrame:
    """Top values of a visitor property, weighted by the holders' event rows in range."""
    n = (report_rows(events, websites, q).groupBy("website_id", "session_id")
         .agg(F.count_distinct("event_id").alias("_n")))
    current = latest_visitor_properties(visitor_props.where(F.col("website_id") == q.website_id)).where(
        (F.col("data_key") == key) & (F.col("data_type") == data_type))
    weighted = formatted_values(current, data_type).join(n, ["website_id", "session_id"])
    out = weighted.groupBy("value").agg(F.sum("_n").cast("long").alias("total"))
    return top(out, [F.desc("total"), F.asc("value")], limit)


def _current_key_rows(events, websites, visitor_props, q, key, in_range=True):
    rows = current_properties_of_active(events, websites, visitor_props, q).where(F.col("data_key") == key)
    if in_range:
        rows = rows.where((F.col("created_at") >= F.lit(q.start)) & (F.col("created_at") <= F.lit(q.end)))
    return rows


def visitor_property_series(events: DataFrame, websites: DataFrame, visitor_props: DataFrame, q: Query,
                            key: str) -> DataFrame:
    """Visitors per string or boolean value and local bucket of the write time."""
    rows = _current_key_rows(events, websites, visitor_props, q, key)
    return value_series(rows, q.start, q.end, q.unit, q.timezone, None, F.count_distinct("session_id"))


def visitor_array_series(events: DataFrame, websites: DataFrame, visitor_props: DataFrame, q: Query,
                         key: str) -> DataFrame:
    """Visitors per array element and local bucket of the write time."""
    rows = _current_key_rows(events, websites, visitor_props, q, key)
    return value_series(rows, q.start, q.end, q.unit, q.timezone, ARRAY, F.count_distinct("session_id"))


def visitor_date_series(events: DataFrame, websites: DataFrame, visitor_props: DataFrame, q: Query,
                        key: str) -> DataFrame:
    """Visitors by the local date value of a date property."""
    rows = _current_key_rows(events, websites, visitor_props, q, key, in_range=False)
    return date_value_series(rows, q.timezone, F.count_distinct("session_id"))


def _numeric(rows):
    return rows.where((F.col("data_type") == NUMBER) & F.col("number_value").isNotNull())


def visitor_numeric_series(events: DataFrame, websites: DataFrame, visitor_props: DataFrame, q: Query, key: str,
                           metric: str = "sum") -> DataFrame:
    """Sum, average or visitor count of a numeric property per bucket of its write time."""
    from hitlens.functions.timebucket import bucket, effective_unit

    u = effective_unit(q.start, q.end, q.unit)
    x = F.col("number_value").cast("double")
    agg = {"sum": F.sum(x), "average": F.avg(x), "count": F.count_distinct("session_id").cast("double")}[metric]
    rows = _numeric(_current_key_rows(events, websites, visitor_props, q, key))
    return rows.groupBy(bucket("created_at", u, q.timezone).alias("t")).agg(agg.alias("y"))


def visitor_numeric_stats(events: DataFrame, websites: DataFrame, visitor_props: DataFrame, q: Query,
                          key: str) -> DataFrame:
    """Total, average, median, max and min of a numeric property, one value per visitor."""
    return numeric_summary(_numeric(_current_key_rows(events, websites, visitor_props, q, key, in_range=False)))


def visitor_property_pivot(events: DataFrame, websites: DataFrame, visitor_props: DataFrame, q: Query, key: str,
                           page: int = 1, size: int = 20) -> DataFrame:
    """Holders of a key with a map of all their current properties, most recently updated first."""
    current = current_properties_of_active(events, websites, visitor_props, q)
    holders = current.join(_holders(current, key), ["website_id", "session_id"], "left_semi")
    per = holders.groupBy("session_id").agg(
        F.map_from_entries(F.collect_list(F.struct("data_key", pivot_value().alias("v")))).alias("properties"),
        F.max(F.struct("created_at", "distinct_id")).alias("_l"))
    per = per.select("session_id", F.col("_l.distinct_id").alias("distinct_id"), F.col("_l.created_at").alias("updated_at"),
                     "properties")
    return paginate(per, [F.desc("updated_at"), F.asc("session_id")], page, size).select(
        "session_id", "distinct_id", "updated_at", "properties")


def activity_by_property(events: DataFrame, websites: DataFrame, visitor_props: DataFrame, q: Query, key: str,
                         limit: int = 100) -> DataFrame:
    """Activity of the holders of each value of a string or boolean visitor property."""
    current = current_properties_of_active(events, websites, visitor_props, q).where(
        (F.col("data_key") == key) & F.col("data_type").isin(STRING, BOOLEAN))
    values = current.select("website_id", "session_id", F.col("string_value").alias("value"))
    rows = scoped(events, websites, q).dropDuplicates(["event_id"]).join(values, ["website_id", "session_id"])
    out = rows.groupBy("value").agg(
        F.count(F.lit(1)).alias("activity"), F.count_distinct("session_id").alias("visitors"),
        F.count_distinct("session_id", "visit_id").alias("visits"),
        F.count_if(F.col("event_type") == 1).alias("views"), F.count_if(F.col("event_type") == 2).alias("events"))
    return top(out, [F.desc("activity"), F.asc_nulls_first("value")], limit)

