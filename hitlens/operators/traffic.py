"""Traffic reports: overview, series, top lists, channels and the weekly grid."""

from __future__ import annotations

from datetime import datetime, timedelta
from typing import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitlens.functions.channels import channel_of_row, referrer_group
from hitlens.functions.text import blank, contains_ci, nonempty
from hitlens.functions.timebucket import bucket, effective_unit, local_literal, local_time, truncate_local
from hitlens.operators.base import (MEASURES, is_view, measures_from_visits, overview_measures, per_visit, report_rows, scoped,
                                    seconds_between, top)
from hitlens.operators.filters import filter_column
from hitlens.operators.query import Query


def website_stats(events: DataFrame, websites: DataFrame, q: Query) -> DataFrame:
    """Overview measures of one website and range (one row, zeros when empty)."""
    rows = report_rows(events, websites, q).where(is_view())
    out = overview_measures(rows)
    if q.exclude_bounce:
        out = out.withColumn("bounces", F.lit(0).cast("long"))
    return out.select(*MEASURES)


def website_stats_approx(events: DataFrame, websites: DataFrame, q: Query, rsd: float = 0.005) -> DataFrame:
    """Overview measures with HyperLogLog++ visitor and visit counts for very large ranges.

    Page views, bounces and total time stay exact; ``rsd`` is the relative
    standard deviation of the two sketches (0.5 % keeps 2 % error at >99 %).
    """
    rows = report_rows(events, websites, q).where(is_view())
    visits = rows.groupBy("session_id", "visit_id").agg(
        F.count_distinct("event_id").alias("_c"), seconds_between(F.min("created_at"), F.max("created_at")).alias("_t"))
    out = visits.agg(
        F.coalesce(F.sum("_c"), F.lit(0)).cast("long").alias("pageviews"),
        F.approx_count_distinct("session_id", rsd).cast("long").alias("visitors"),
        F.approx_count_distinct(F.concat_ws("\u0001", "session_id", "visit_id"), rsd).cast("long").alias("visits"),
        F.coalesce(F.sum(F.when(F.col("_c") == 1, 1).otherwise(0)), F.lit(0)).cast("long").alias("bounces"),
        F.coalesce(F.sum("_t"), F.lit(0)).cast("long").alias("totaltime"))
    if q.exclude_bounce:
        out = out.withColumn("bounces", F.lit(0).cast("long"))
    return out


def comparison_range(start: datetime, end: datetime, mode: str = "prev") -> tuple[datetime, datetime]:
    """The comparison period: the previous equal span (whole minutes) or one year earlier."""
    if mode == "prev":
        minutes = int((end - start).total_seconds() // 60)
        shift = timedelta(minutes=minutes)
        return start - shift, end - shift
    if mode == "yoy":
        def back(t: datetime) -> datetime:
            if t.month == 2 and t.day == 29:
                t = t.replace(day=28)
            return t.replace(year=t.year - 1)
        return back(start), back(end)
    raise ValueError(f"unknown comparison mode {mode!r}")


def compare_periods(report: Callable[[Query], DataFrame], q: Query, mode: str = "prev") -> DataFrame:
    """The report over the query range and over its comparison period, tagged by ``period``."""
    ps, pe = comparison_range(q.start, q.end, mode)
    cur = report(q).withColumn("period", F.lit("current"))
    prev = report(q.with_(start=ps, end=pe)).withColumn("period", F.lit("previous"))
    out = cur.unionByName(prev)
    return out.select("period", *[c for c in out.columns if c != "period"])


def engagement_rates(stats: DataFrame) -> DataFrame:
    """Counts, bounce rate and visit duration with the comparison value and change.

    ``stats`` holds ``website_stats`` rows tagged with ``period`` current / previous.
    """
    pivot = stats.agg(*[F.max(F.when(F.col("period") == p, F.col(m))).cast("double").alias(f"{m}_{p}")
                        for m in MEASURES for p in ("current", "previous")])

    def rate(p: str):
        return F.try_divide(F.lit(100.0) * F.least(F.col(f"visits_{p}"), F.col(f"bounces_{p}")), F.col(f"visits_{p}"))

    def duration(p: str):
        return F.try_divide(F.col(f"totaltime_{p}"), F.col(f"visits_{p}"))

    metrics = [(m, F.col(f"{m}_current"), F.col(f"{m}_previous")) for m in ("visitors", "visits", "pageviews")]
    metrics += [("bounce_rate", rate("current"), rate("previous")),
                ("visit_duration", duration("current"), duration("previous"))]
    rows = F.array(*[F.struct(F.lit(n).alias("metric"), v.alias("value"), p.alias("prev")) for n, v, p in metrics])
    return (pivot.select(F.inline(rows))
            .withColumn("change", F.col("value") - F.col("prev"))
            .select("metric", "value", "prev", "change"))


def bucket_time(events: DataFrame, start: datetime, end: datetime, unit: str, tz: str) -> DataFrame:
    """Each row's local time bucket for the (range-coarsened) unit."""
    u = effective_unit(start, end, unit)
    return events.select("event_id", F.lit(u).alias("unit"), bucket("created_at", u, tz).alias("bucket"))


def pageview_series(events: DataFrame, websites: DataFrame, q: Query) -> DataFrame:
    """Page views per local bucket (buckets without views are absent)."""
    u = effective_unit(q.start, q.end, q.unit)
    rows = report_rows(events, websites, q).where(is_view())
    return (rows.groupBy(bucket("created_at", u, q.timezone).alias("bucket"))
            .agg(F.count_distinct("event_id").alias("y")))


def visitor_series(events: DataFrame, websites: DataFrame, q: Query) -> DataFrame:
    """Distinct visitors per local bucket."""
    u = effective_unit(q.start, q.end, q.unit)
    rows = report_rows(events, websites, q).where(is_view())
    return (rows.groupBy(bucket("created_at", u, q.timezone).alias("bucket"))
            .agg(F.count_distinct("session_id").alias("y")))


def bucket_grid(spark, start: datetime, end: datetime, unit: str, tz: str) -> DataFrame:
    """Every local bucket from the bucket of ``start`` to that of ``end``."""
    u = effective_unit(start, end, unit)
    lo = truncate_local(local_literal(start, tz), u)
    hi = truncate_local(local_literal(end, tz), u)
    return spark.range(1).select(F.explode(F.sequence(lo, hi, F.expr(f"INTERVAL 1 {u.upper()}"))).alias("bucket"))


def fill_series(series: DataFrame, start: datetime, end: datetime, unit: str, tz: str) -> DataFrame:
    """The series over every bucket of the range; missing buckets get NULL."""
    grid = bucket_grid(series.sparkSession, start, end, unit, tz)
    return grid.join(series.select("bucket", "y"), "bucket", "left").select("bucket", "y")


# ------------------------------------------------------------------ top lists

PAGE_DIMENSIONS = {
    "path": "url_path", "title": "page_title", "query": "url_query", "referrer": "referrer_domain",
    "hostname": "hostname", "tag": "tag", "utm_source": "utm_source", "utm_medium": "utm_medium",
    "utm_campaign": "utm_campaign", "utm_content": "utm_content", "utm_term": "utm_term",
}

VISITOR_ATTRIBUTES = ("browser", "os", "device", "screen", "language", "country", "region", "city", "userId")


def page_value(dim: str):
    """The row's value of a page dimension (``fullPath`` appends a non-empty query)."""
    if dim == "fullPath":
        return F.when(nonempty("url_query"), F.concat(F.col("url_path"), F.lit("?"), F.col("url_query"))).otherwise(F.col("url_path"))
    if dim not in PAGE_DIMENSIONS:
        raise ValueError(f"unknown page dimension {dim!r}")
    return F.col(PAGE_DIMENSIONS[dim])


def visitor_value(attr: str):
    """The row's value of a visitor attribute (language as two lower-case letters)."""
    if attr == "language":
        return F.lower(F.substring("language", 1, 2))
    if attr == "userId":
        return F.col("distinct_id")
    if attr not in VISITOR_ATTRIBUTES:
        raise ValueError(f"unknown visitor attribute {attr!r}")
    return F.col(attr)


def _page_rows(events, websites, q, dim):
    rows = report_rows(events, websites, q).where(is_view()).withColumn("x", page_value(dim)).where(nonempty("x"))
    if dim == "referrer":
        rows = rows.where(blank("referrer_domain") != blank("hostname"))
    return rows


def page_metrics(events: DataFrame, websites: DataFrame, q: Query, dim: str = "path", limit: int = 500,
                 offset: int = 0) -> DataFrame:
    """Values of a page dimension ranked by distinct visitors."""
    if dim in ("entry", "exit"):
        return entry_exit_pages(events, websites, q, dim, limit, offset)
    out = _page_rows(events, websites, q, dim).groupBy("x").agg(F.count_distinct("session_id").alias("y"))
    return top(out, [F.desc("y"), F.asc("x")], limit, offset)


def visitor_metrics(events: DataFrame, websites: DataFrame, q: Query, attr: str = "browser", limit: int = 500,
                    offset: int = 0) -> DataFrame:
    """Values of a visitor attribute ranked by distinct visitors (region and city carry country)."""
    rows = (report_rows(events, websites, q).where(is_view())
            .withColumn("x", visitor_value(attr))
            .withColumn("_country", F.col("country") if attr in ("region", "city") else F.lit(None).cast("string"))
            .where(nonempty("x")))
    out = rows.groupBy("x", F.col("_country").alias("country")).agg(F.count_distinct("session_id").alias("y"))
    return top(out, [F.desc("y"), F.asc("x"), F.asc_nulls_first("country")], limit, offset)


def _visit_pages(events: DataFrame, websites: DataFrame, q: Query) -> DataFrame:
    """Per (visit_id, session_id): entry and exit page of the visit and the stats of its filtered views.

    A visit begins and ends where it did, whatever a filter of any kind keeps of it: the pages
    are chosen among all views of the website in the range, the filters apply afterwards.
    """
    ordered = F.struct("created_at", "event_id", "url_path")
    pages = scoped(events, websites, q).where(is_view()).groupBy(F.col("visit_id").alias("_visit")).agg(
        F.min(ordered)["url_path"].alias("entry"), F.max(ordered)["url_path"].alias("exit"))
    visits = per_visit(report_rows(events, websites, q).where(is_view()))
    return visits.join(pages, F.col("visit_id").eqNullSafe(F.col("_visit"))).drop("_visit")


def entry_exit_pages(events: DataFrame, websites: DataFrame, q: Query, which: str = "entry", limit: int = 500,
                     offset: int = 0) -> DataFrame:
    """Entry or exit pages of visits ranked by distinct visitors."""
    if which not in ("entry", "exit"):
        raise ValueError("which is entry or exit")
    out = (_visit_pages(events, websites, q).withColumn("x", F.col(which)).where(nonempty("x"))
           .groupBy("x").agg(F.count_distinct("session_id").alias("y")))
    return top(out, [F.desc("y"), F.asc("x")], limit, offset)


def _ranked_measures(out: DataFrame, names: Sequence[str], limit: int | None, offset: int = 0) -> DataFrame:
    order = [F.desc("visitors"), F.desc("visits")] + [F.asc_nulls_first(n) for n in names]
    return top(out, order, limit, offset)


def page_metrics_expanded(events: DataFrame, websites: DataFrame, q: Query, dim: str = "path", limit: int = 500,
                          offset: int = 0) -> DataFrame:
    """The five overview measures per value of a page dimension (entry and exit included)."""
    if dim in ("entry", "exit"):
        visits = _visit_pages(events, websites, q).withColumn("name", F.col(dim)).where(nonempty("name"))
        out = measures_from_visits(visits, ["name"])
    else:
        out = overview_measures(_page_rows(events, websites, q, dim).withColumnRenamed("x", "name"), ["name"])
    return _ranked_measures(out.select("name", *MEASURES), ["name"], limit, offset)


def visitor_metrics_expanded(events: DataFrame, websites: DataFrame, q: Query, attr: str = "browser",
                             limit: int = 500, offset: int = 0) -> DataFrame:
    """The five overview measures per value of a visitor attribute."""
    rows = (report_rows(events, websites, q).where(is_view())
            .withColumn("name", visitor_value(attr))
            .withColumn("country", F.col("country") if attr in ("region", "city") else F.lit(None).cast("string"))
            .where(nonempty("name")))
    out = overview_measures(rows, ["name", "country"])
    return _ranked_measures(out.select("name", "country", *MEASURES), ["name", "country"], limit, offset)


def referrer_groups(events: DataFrame, websites: DataFrame, q: Query, limit: int | None = 500) -> DataFrame:
    """The five overview measures per well-known referrer group, else Other."""
    rows = (report_rows(events, websites, q).where(is_view())
            .where(nonempty("referrer_domain") & (blank("referrer_domain") != blank("hostname")))
            .withColumn("name", referrer_group()))
    return _ranked_measures(overview_measures(rows, ["name"]).select("name", *MEASURES), ["name"], limit)


def visit_channels(rows: DataFrame, unclassified: str = "direct") -> DataFrame:
    """Per visit: the channel of its earliest classified row, with its view stats."""
    x = channel_of_row("")
    key = F.struct(F.when(x != "", 0).otherwise(1).alias("_u"), F.col("created_at"), F.col("event_id"), x.alias("x"))
    return rows.groupBy("session_id", "visit_id").agg(
        F.min(key).alias("_k"),
        F.count_distinct("event_id").alias("_c"),
        seconds_between(F.min("created_at"), F.max("created_at")).alias("_t"),
    ).withColumn("channel", F.when(F.col("_k._u") == 0, F.col("_k.x")).otherwise(F.lit(unclassified)))


def channel_metrics(events: DataFrame, websites: DataFrame, q: Query) -> DataFrame:
    """Distinct visitors per marketing channel of their visits."""
    visits = visit_channels(report_rows(events, websites, q).where(is_view()))
    out = visits.groupBy(F.col("channel").alias("x")).agg(F.count_distinct("session_id").alias("y"))
    return out.orderBy(F.desc("y"), F.asc("x"))


def channel_metrics_expanded(events: DataFrame, websites: DataFrame, q: Query) -> DataFrame:
    """The five overview measures per visit channel."""
    visits = visit_channels(report_rows(events, websites, q).where(is_view())).withColumnRenamed("channel", "name")
    out = measures_from_visits(visits, ["name"]).select("name", *MEASURES)
    return out.orderBy(F.desc("visitors"), F.asc("name"))


def weekly_traffic(events: DataFrame, websites: DataFrame, q: Query) -> DataFrame:
    """Distinct visitors per local (weekday, hour); all 168 cells, Sunday is 0."""
    local = local_time("created_at", q.timezone)
    counts = (report_rows(events, websites, q).where(is_view())
              .groupBy((F.dayofweek(local) - 1).alias("weekday"), F.hour(local).alias("hour"))
              .agg(F.count_distinct("session_id").alias("y")))
    grid = events.sparkSession.range(168).select(
        (F.col("id") / 24).cast("int").alias("weekday"), (F.col("id") % 24).cast("int").alias("hour"))
    return (grid.join(counts, ["weekday", "hour"], "left")
            .select("weekday", "hour", F.coalesce("y", F.lit(0)).cast("long").alias("y")))


def dimension_values(events: DataFrame, website_id: str, start: datetime, end: datetime, column: str,
                     search: str | None = None, limit: int = 10) -> DataFrame:
    """Most frequent values of a column, for filter suggestions (no reset clamp, no filters)."""
    rows = events.where((F.col("website_id") == website_id) & (F.col("created_at") >= F.lit(start))
                        & (F.col("created_at") <= F.lit(end)))
    value = blank(column)
    if column == "referrer_domain":
        rows = rows.where((value != "") & (value != blank("hostname")))
    if search:
        terms = [t for t in search.split(",")][:5]
        cond = F.lit(False)
        for t in terms:
            cond = cond | contains_ci(column, t)
        rows = rows.where(cond)
    out = rows.groupBy(value.alias("value")).agg(F.count_distinct("event_id").alias("count"))
    return top(out, [F.desc("count"), F.asc("value")], limit)


def data_range(events: DataFrame, website_id: str | None = None) -> DataFrame:
    """First and last event time per website."""
    rows = events if website_id is None else events.where(F.col("website_id") == website_id)
    return rows.groupBy("website_id").agg(F.min("created_at").alias("mindate"), F.max("created_at").alias("maxdate"))


def breakdown(events: DataFrame, websites: DataFrame, q: Query, fields: Sequence[str], limit: int = 500) -> DataFrame:
    """The five overview measures per combination of several fields (page views only)."""
    rows = report_rows(events, websites, q).where(F.col("event_type") == 1)
    for f in fields:
        rows = rows.withColumn(f"_f_{f}", blank(filter_column(f)))
    keys = [f"_f_{f}" for f in fields]
    out = overview_measures(rows, keys)
    out = out.select(*[F.col(k).alias(f) for k, f in zip(keys, fields)], *MEASURES)
    return top(out, [F.desc("visitors"), F.desc("pageviews")] + [F.asc(f) for f in fields], limit)


UTM_COLUMNS = ("utm_source", "utm_medium", "utm_campaign", "utm_content", "utm_term")


def utm_report(events: DataFrame, websites: DataFrame, q: Query, per_column: int = 50) -> DataFrame:
    """Top non-empty values of each UTM column by page views."""
    rows = report_rows(events, websites, q).where(F.col("event_type") == 1)
    long = rows.select("event_id", F.inline(F.array(*[F.struct(F.lit(c).alias("utm"), F.col(c).alias("value"))
                                                       for c in UTM_COLUMNS])))
    counts = (long.where(nonempty("value")).groupBy("utm", "value")
              .agg(F.count_distinct("event_id").alias("views")))
    w = Window.partitionBy("utm").orderBy(F.desc("views"), F.asc("value"))
    return counts.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= per_column).drop("_r")


def usage(events: DataFrame, props: DataFrame, sites: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Stored event and property rows per website in a period (copies count: storage use)."""
    ids = sites.select("website_id").distinct()

    def counted(df, name):
        return (df.where((F.col("created_at") >= F.lit(start)) & (F.col("created_at") <= F.lit(end)))
                .join(ids, "website_id", "left_semi").groupBy("website_id").agg(F.count(F.lit(1)).alias(name)))

    out = counted(events, "events").join(counted(props, "properties"), "website_id", "full")
    return out.select("website_id", F.coalesce("events", F.lit(0)).alias("events"),
                      F.coalesce("properties", F.lit(0)).alias("properties"))


def channel_series(events: DataFrame, websites: DataFrame, q: Query) -> DataFrame:
    """Distinct visitors per marketing channel and local bucket of the visit's first view."""
    u = effective_unit(q.start, q.end, q.unit)
    rows = report_rows(events, websites, q).where(is_view())
    x = channel_of_row("")
    key = F.struct(F.when(x != "", 0).otherwise(1).alias("_u"), F.col("created_at"), F.col("event_id"), x.alias("x"))
    visits = rows.groupBy("session_id", "visit_id").agg(F.min(key).alias("_k"), F.min("created_at").alias("_first"))
    visits = visits.withColumn("x", F.when(F.col("_k._u") == 0, F.col("_k.x")).otherwise(F.lit("direct")))
    return visits.groupBy("x", bucket("_first", u, q.timezone).alias("t")).agg(F.count_distinct("session_id").alias("y"))
