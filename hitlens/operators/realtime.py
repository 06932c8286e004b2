"""Live views: active visitors, recent activity, the realtime summary, and the
one-job website dashboard."""

from __future__ import annotations

from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitlens.functions.text import blank, nonempty
from hitlens.operators import traffic as TR
from hitlens.operators.base import top
from hitlens.operators.filters import apply_cohort
from hitlens.operators.query import Query
from hitlens.operators.scope import scope_events


def _lit(t) -> Column:
    return t if isinstance(t, Column) else F.lit(t)


def active_visitors(events: DataFrame, now, minutes: int = 5) -> DataFrame:
    """Distinct visitors per website with a row in the last ``minutes`` up to ``now`` (inclusive)."""
    now_c = _lit(now)
    rows = events.where((F.col("created_at") >= now_c - F.expr(f"INTERVAL {minutes} MINUTES")) & (F.col("created_at") <= now_c))
    return rows.groupBy("website_id").agg(F.count_distinct("session_id").alias("visitors"))


RECENT_COLUMNS = ("event_id", "session_id", "created_at", "event_name", "url_path", "referrer_domain", "country")


def recent_activity(events: DataFrame, website_id: str, start: datetime, end: datetime, limit: int = 100) -> DataFrame:
    """The newest non-performance events of a website in [start, end]."""
    rows = (events.where((F.col("website_id") == website_id) & (F.col("created_at") >= F.lit(start))
                         & (F.col("created_at") <= F.lit(end)) & (F.col("event_type") != 5))
            .dropDuplicates(["event_id"]))
    return top(rows, [F.desc("created_at"), F.desc("event_id")], limit)


def realtime_summary(events: DataFrame, websites: DataFrame, q: Query, limit: int = 100) -> DataFrame:
    """URL, referrer and country counts over the latest activity, plus minute-series totals."""
    recent = recent_activity(events, q.website_id, q.start, q.end, limit)
    urls = recent.groupBy(blank("url_path").alias("value")).agg(F.count(F.lit(1)).alias("y")).withColumn("kind", F.lit("url"))
    refs = (recent.groupBy(blank("referrer_domain").alias("value")).agg(F.count(F.lit(1)).alias("y"))
            .withColumn("kind", F.lit("referrer")))
    first = recent.groupBy("session_id").agg(F.min(F.struct("created_at", "event_id", blank("country").alias("c"))).alias("_f"))
    countries = (first.groupBy(F.col("_f.c").alias("value")).agg(F.count(F.lit(1)).alias("y"))
                 .withColumn("kind", F.lit("country")))
    qm = q.with_(unit="minute")
    views = TR.pageview_series(events, websites, qm).select(F.sum("y")).scalar()
    visitors = TR.visitor_series(events, websites, qm).select(F.sum("y")).scalar()
    n_events = recent.select(F.count_if(nonempty("event_name"))).scalar()
    n_countries = countries.select(F.count(F.lit(1))).scalar()
    totals = recent.sparkSession.range(1).select(F.inline(F.array(*[
        F.struct(F.lit("total").alias("kind"), F.lit(name).alias("value"), F.coalesce(v, F.lit(0)).cast("long").alias("y"))
        for name, v in (("views", views), ("visitors", visitors), ("events", n_events), ("countries", n_countries))])))
    parts = [d.select("kind", "value", F.col("y").cast("long").alias("y")) for d in (urls, refs, countries)]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(totals)


def overview_report(events: DataFrame, websites: DataFrame, q: Query, top_n: int = 10) -> DataFrame:
    """The website dashboard as one table of sections.

    The website's rows for the current and comparison ranges are scoped once
    and persisted; every section reads that slice. A cohort is looked up in all
    events first, since its own range may lie outside the slice.
    """
    ps, _ = TR.comparison_range(q.start, q.end, "prev")
    slice_ = scope_events(events, websites, q.website_id, ps, q.end)
    if q.cohort:
        slice_, q = apply_cohort(slice_, events, q.website_id, q.cohort), q.with_(cohort=None)
    slice_ = slice_.persist(StorageLevel.MEMORY_AND_DISK)
    stats = TR.compare_periods(lambda qq: TR.website_stats(slice_, websites, qq), q, "prev")
    rates = TR.engagement_rates(stats).select(F.lit("stats").alias("section"), F.col("metric").alias("name"), "value", "prev")

    def series(section, df):
        filled = TR.fill_series(df, q.start, q.end, q.unit, q.timezone)
        return filled.select(F.lit(section).alias("section"),
                             F.date_format("bucket", "yyyy-MM-dd'T'HH:mm:ss").alias("name"),
                             F.coalesce(F.col("y"), F.lit(0)).cast("double").alias("value"),
                             F.lit(None).cast("double").alias("prev"))

    def listing(section, df):
        return top(df, [F.desc("y"), F.asc("x")], top_n).select(
            F.lit(section).alias("section"), F.col("x").alias("name"), F.col("y").cast("double").alias("value"),
            F.lit(None).cast("double").alias("prev"))

    parts = [rates, series("views", TR.pageview_series(slice_, websites, q)),
             series("visitors", TR.visitor_series(slice_, websites, q)),
             listing("pages", TR.page_metrics(slice_, websites, q, "path")),
             listing("referrers", TR.page_metrics(slice_, websites, q, "referrer")),
             listing("browsers", TR.visitor_metrics(slice_, websites, q, "browser").drop("country")),
             listing("countries", TR.visitor_metrics(slice_, websites, q, "country").drop("country"))]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
