"""Web vitals: percentiles of performance events and their ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitlens.functions.text import nonempty
from hitlens.functions.timebucket import bucket, effective_unit
from hitlens.operators.base import report_rows, top
from hitlens.operators.query import Query

VITALS = ("lcp", "inp", "cls", "fcp", "ttfb")

# Rating thresholds per vital: (good at most, poor above).
THRESHOLDS = {
    "lcp": (2500, 4000),
    "inp": (200, 500),
    "cls": (0.1, 0.25),
    "fcp": (1800, 3000),
    "ttfb": (800, 1800),
}

PERF = 5


def performance_rows(events: DataFrame, websites: DataFrame, q: Query) -> DataFrame:
    return report_rows(events, websites, q).where(F.col("event_type") == PERF).dropDuplicates(["event_id"])


def vitals_stats(events: DataFrame, websites: DataFrame, q: Query) -> DataFrame:
    """Exact continuous 75th percentile of each vital, and the row count."""
    rows = performance_rows(events, websites, q)
    return rows.agg(*[F.percentile(F.col(v).cast("double"), 0.75).alias(v) for v in VITALS],
                    F.count(F.lit(1)).alias("count"))


def vitals_stats_approx(events: DataFrame, websites: DataFrame, q: Query, accuracy: int = 10000) -> DataFrame:
    """Approximate 75th percentiles (rank error about 1/accuracy of the count) for very large ranges."""
    rows = performance_rows(events, websites, q)
    return rows.agg(*[F.percentile_approx(F.col(v).cast("double"), 0.75, accuracy).alias(v) for v in VITALS],
                    F.count(F.lit(1)).alias("count"))


def _pcts(col):
    p = F.percentile(col, F.array(F.lit(0.5), F.lit(0.75), F.lit(0.95)))
    return p


def vitals_report(events: DataFrame, websites: DataFrame, q: Query, metric: str = "lcp") -> DataFrame:
    """p50/p75/p95 of one vital per local bucket, and overall percentiles of all five vitals."""
    if metric not in VITALS:
        raise ValueError(f"unknown vital {metric!r}")
    u = effective_unit(q.start, q.end, q.unit)
    rows = performance_rows(events, websites, q)
    m = F.col(metric).cast("double")
    series = (rows.where(m.isNotNull()).groupBy(bucket("created_at", u, q.timezone).alias("t"))
              .agg(_pcts(m).alias("_p"), F.count(F.lit(1)).alias("count"))
              .select(F.lit("series").alias("scope"), F.lit(metric).alias("metric"), "t",
                      *[F.col("_p")[i].alias(n) for i, n in enumerate(("p50", "p75", "p95"))], "count"))
    overall = rows.agg(*[_pcts(F.col(v).cast("double")).alias(f"_p_{v}") for v in VITALS],
                       *[F.count(F.col(v)).alias(f"_c_{v}") for v in VITALS])
    structs = [F.struct(F.lit("overall").alias("scope"), F.lit(v).alias("metric"), F.lit(None).cast("timestamp_ntz").alias("t"),
                        *[F.coalesce(F.get(F.col(f"_p_{v}"), i), F.lit(0.0)).alias(n) for i, n in enumerate(("p50", "p75", "p95"))],
                        F.col(f"_c_{v}").alias("count")) for v in VITALS]
    return series.unionByName(overall.select(F.inline(F.array(*structs))))


DIMENSIONS = ("url_path", "page_title", "device", "browser")


def vitals_by(events: DataFrame, websites: DataFrame, q: Query, dimension: str = "url_path", metric: str = "lcp",
              limit: int = 500) -> DataFrame:
    """Percentiles of one vital per value of a dimension, worst 75th percentile first."""
    if dimension not in DIMENSIONS or metric not in VITALS:
        raise ValueError("unknown dimension or vital")
    m = F.col(metric).cast("double")
    rows = performance_rows(events, websites, q).where(m.isNotNull() & nonempty(dimension))
    out = (rows.groupBy(F.col(dimension).alias("name")).agg(_pcts(m).alias("_p"), F.count(F.lit(1)).alias("count"))
           .select("name", *[F.col("_p")[i].alias(n) for i, n in enumerate(("p50", "p75", "p95"))], "count"))
    return top(out, [F.desc("p75"), F.asc("name")], limit)


def rate_vitals(stats: DataFrame) -> DataFrame:
    """Rating of each vital of a one-row ``vitals_stats`` result: good, needs-improvement or poor."""
    def rating(v):
        good, poor = THRESHOLDS[v]
        x = F.col(v)
        return (F.when(x.isNull(), F.lit(None).cast("string")).when((x <= 0) | (x <= good), F.lit("good"))
                .when(x <= poor, F.lit("needs-improvement")).otherwise(F.lit("poor")))
    structs = [F.struct(F.lit(v).alias("metric"), F.col(v).cast("double").alias("value"), rating(v).alias("rating"))
               for v in VITALS]
    return stats.select(F.inline(F.array(*structs)))
