"""Heatmap reports over click and scroll samples.

Samples belong to visits; dimension filters other than the path select
visits through the event table (a semi-join on ``visit_id``), while path
filters test the sample's own page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitlens.functions.times import millis_in_range, whole
from hitlens.operators.base import effective_filters, report_rows, scoped, top
from hitlens.operators.filters import filter_column, filters_condition
from hitlens.operators.query import Query

CLICK, SCROLL = 1, 2
CLICK_GEOMETRY = ("x", "y", "page_x", "page_y", "page_w", "page_h", "viewport_w", "viewport_h")
SCROLL_GEOMETRY = ("scroll_pct", "page_w", "page_h", "viewport_w", "viewport_h")


def complete(columns) -> F.Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def heatmap_samples(samples: DataFrame, events: DataFrame, websites: DataFrame, q: Query, mode: int) -> DataFrame:
    """Samples of the website, range and type with complete geometry, after the query's filters."""
    geometry = CLICK_GEOMETRY if mode == CLICK else SCROLL_GEOMETRY
    rows = scoped(samples, websites, q).where((F.col("event_type") == mode) & complete(geometry))
    filters, match = effective_filters(q)
    path_filters = [f for f in filters if filter_column(f.name) == "url_path"]
    other = [f for f in filters if filter_column(f.name) != "url_path"]
    if path_filters:
        rows = rows.where(filters_condition(path_filters, match))
    by_visit = q.with_(filters=tuple(other), segment=None, match=match)
    if by_visit.selective:
        visits = report_rows(events, websites, by_visit).select("visit_id").distinct()
        rows = rows.join(visits, "visit_id", "left_semi")
    return rows


def heatmap_pages(samples, events, websites, q: Query, mode: int = CLICK, limit: int = 100) -> DataFrame:
    """Pages with complete samples ranked by visits, then samples."""
    out = heatmap_samples(samples, events, websites, q, mode).groupBy("url_path").agg(
        F.count_distinct("visit_id").alias("visits"), F.count(F.lit(1)).alias("samples"))
    return top(out, [F.desc("visits"), F.desc("samples"), F.asc("url_path")], limit)


def click_map(samples, events, websites, q: Query, path: str, limit: int = 5000) -> DataFrame:
    """Click points of one page grouped by exact coordinates and sizes."""
    rows = heatmap_samples(samples, events, websites, q, CLICK).where(F.col("url_path") == path)
    out = rows.groupBy(*CLICK_GEOMETRY).agg(F.count(F.lit(1)).alias("count"))
    return top(out, [F.desc("count")] + [F.asc(c) for c in CLICK_GEOMETRY], limit)


def scroll_depth(samples, events, websites, q: Query, path: str) -> DataFrame:
    """Visits by maximum scroll depth (10-point buckets) and each visit's most common geometry."""
    rows = heatmap_samples(samples, events, websites, q, SCROLL).where(F.col("url_path") == path)
    per_visit = rows.groupBy("visit_id").agg(
        F.max("scroll_pct").alias("_max"),
        *[F.mode(c, deterministic=True).alias(c) for c in ("page_w", "page_h", "viewport_w", "viewport_h")])
    depth = (F.floor(F.col("_max") / 10) * 10).cast("int")
    return per_visit.groupBy(depth.alias("depth"), "page_w", "page_h", "viewport_w", "viewport_h").agg(
        F.count(F.lit(1)).alias("visits"))


def dominant_viewport(points: DataFrame, weight: str) -> DataFrame:
    """The viewport with the greatest total weight (ties: larger width, then height), with its largest page."""
    groups = points.groupBy("viewport_w", "viewport_h").agg(
        F.sum(weight).cast("long").alias("weight"), F.max("page_w").alias("max_page_w"), F.max("page_h").alias("max_page_h"))
    best = groups.agg(F.max(F.struct("weight", "viewport_w", "viewport_h", "max_page_w", "max_page_h")).alias("_b"))
    return best.where(F.col("_b").isNotNull()).select(
        F.col("_b.viewport_w").alias("viewport_w"), F.col("_b.viewport_h").alias("viewport_h"),
        F.col("_b.weight").alias("weight"), F.col("_b.max_page_w").alias("max_page_w"),
        F.col("_b.max_page_h").alias("max_page_h"))


def ingest_heatmap(batches: DataFrame) -> DataFrame:
    """Stored samples from request batches: one row per click or scroll.

    ``batches`` rows carry the request context (website_id, session_id,
    visit_id, url_path, page and viewport sizes) and an array ``events`` of
    structs ``{type, x, y, page_x, page_y, scroll_pct, timestamp}`` (type
    ``click`` or ``scroll``, timestamp in ms).  Coordinates are rounded half
    up; scroll depth is clamped to 0..100.  Sample ids are a hash of the
    sample's context and position, so a retried task writes the same rows.
    """
    e = batches.select("*", F.posexplode("events").alias("_pos", "_e")).drop("events")

    def rnd(c):
        return whole(F.col(c).cast("double"))

    kind = F.when(F.col("_e.type") == "click", F.lit(CLICK)).when(F.col("_e.type") == "scroll", F.lit(SCROLL))
    return e.where(kind.isNotNull()).select(
        F.md5(F.concat_ws("|", "website_id", "session_id", "visit_id", "url_path", F.col("_e.timestamp").cast("string"),
                          F.col("_pos").cast("string"))).alias("heatmap_event_id"), "website_id", "session_id", "visit_id", "url_path",
        kind.alias("event_type"),
        F.when(kind == CLICK, rnd("_e.x")).alias("x"), F.when(kind == CLICK, rnd("_e.y")).alias("y"),
        F.when(kind == CLICK, rnd("_e.page_x")).alias("page_x"), F.when(kind == CLICK, rnd("_e.page_y")).alias("page_y"),
        rnd("page_w").alias("page_w"), rnd("page_h").alias("page_h"),
        rnd("viewport_w").alias("viewport_w"), rnd("viewport_h").alias("viewport_h"),
        F.when((kind == SCROLL) & F.col("_e.scroll_pct").isNotNull(), whole(F.least(F.lit(100.0), F.greatest(F.lit(0.0), F.col("_e.scroll_pct").cast("double"))))).alias("scroll_pct"),
        F.timestamp_millis(millis_in_range(F.col("_e.timestamp"))).alias("created_at"))
