"""Behaviour reports: funnels, goals, journeys, retention and attribution."""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitlens.functions.text import blank, nonempty
from hitlens.functions.timebucket import local_date
from hitlens.functions.wildcard import wildcard_match
from hitlens.functions.timebucket import bucket, effective_unit
from hitlens.operators.base import report_rows, scoped, top
from hitlens.operators.query import Query


@dataclass(frozen=True)
class StepFilter:
    """A property condition on an event step: ``eq``, ``neq``, ``c`` or ``dnc`` (case-sensitive)."""

    key: str
    operator: str
    value: str


@dataclass(frozen=True)
class Step:
    """A funnel or goal step: ``type`` is path or event; ``*`` is a wildcard at either end."""

    type: str
    value: str
    filters: tuple[StepFilter, ...] = field(default_factory=tuple)


def step_match(step: Step) -> Column:
    column = "url_path" if step.type == "path" else "event_name"
    if step.type not in ("path", "event"):
        raise ValueError(f"unknown step type {step.type!r}")
    return F.coalesce(wildcard_match(column, step.value), F.lit(False))


def _step_filter_condition(f: StepFilter) -> Column:
    x = F.col("string_value")
    ops = {"eq": x == f.value, "neq": x != f.value, "c": x.contains(f.value), "dnc": ~x.contains(f.value)}
    if f.operator not in ops:
        raise ValueError(f"unsupported step filter operator {f.operator!r}")
    return (F.col("data_key") == f.key) & F.coalesce(ops[f.operator], F.lit(False))


def _with_step_flags(rows: DataFrame, props: DataFrame | None, steps: Sequence[Step]) -> DataFrame:
    """Add ``_m{k}``: whether a row matches step k, including its property filters."""
    flagged = [(k, f) for k, s in enumerate(steps) for f in s.filters]
    if flagged:
        if props is None:
            raise ValueError("step filters need the event property table")
        keys = sorted({f.key for _, f in flagged})
        per_event = (props.where(F.col("data_key").isin(keys)).groupBy("event_id")
                     .agg(*[F.max(F.when(_step_filter_condition(f), 1).otherwise(0)).alias(f"_p{k}_{i}")
                            for i, (k, f) in enumerate(flagged)]))
        rows = rows.join(per_event, "event_id", "left")
    for k, s in enumerate(steps):
        m = step_match(s)
        for i, (kk, _) in enumerate(flagged):
            if kk == k:
                m = m & (F.coalesce(F.col(f"_p{kk}_{i}"), F.lit(0)) == 1)
        rows = rows.withColumn(f"_m{k + 1}", m)
    return rows


def funnel_reach(rows: DataFrame, n: int, window_minutes: int) -> DataFrame:
    """Per visitor: the deepest step reached (0 when none).

    Step k qualifies on a matching row at t when the latest qualified step k-1
    time at or before t is within the window (a running max over a RANGE
    frame, which includes rows at the same time).  A visitor's history is cut
    into time chunks of ``(n-1) * window`` so one very active visitor is
    spread over many tasks: chunk p holds its own rows and those of chunk p+1,
    and only rows of its own chunk may start a chain.  A chain spans at most
    ``(n-1) * window``, so every chain is found in the chunk where it starts.
    """
    window = window_minutes * 60_000_000
    span = max(1, (n - 1) * window)
    epoch = F.unix_micros("created_at")
    chunk = F.floor(epoch / F.lit(span))
    any_match = F.lit(False)
    for k in range(1, n + 1):
        any_match = any_match | F.col(f"_m{k}")
    base = (rows.where(any_match)
            .select("session_id", epoch.alias("_ts"), chunk.alias("_chunk"), *[f"_m{k}" for k in range(1, n + 1)])
            .withColumn("_part", F.explode(F.array(F.col("_chunk"), F.col("_chunk") - 1))))
    w = Window.partitionBy("session_id", "_part").orderBy("_ts").rangeBetween(Window.unboundedPreceding, 0)
    cur = base.withColumn("_q1", F.col("_m1") & (F.col("_chunk") == F.col("_part")))
    for k in range(2, n + 1):
        last = F.max(F.when(F.col(f"_q{k - 1}"), F.col("_ts"))).over(w)
        cur = cur.withColumn(f"_l{k}", last).withColumn(
            f"_q{k}", F.col(f"_m{k}") & F.col(f"_l{k}").isNotNull() & (F.col("_ts") - F.col(f"_l{k}") <= window))
    reach = F.lit(0)
    for k in range(1, n + 1):
        reach = F.when(F.col(f"_q{k}"), F.lit(k)).otherwise(reach)
    return cur.groupBy("session_id").agg(F.max(reach).alias("reach"))


def funnel_levels(reach: DataFrame, steps: Sequence[Step], keys: Sequence[str] = ()) -> DataFrame:
    """Per step (and per ``keys`` group): visitors, previous, dropped, dropoff and remaining from visitor reach."""
    n = len(steps)
    counts = reach.groupBy(*keys).agg(
        *[F.coalesce(F.sum(F.when(F.col("reach") >= k, 1).otherwise(0)), F.lit(0)).cast("long").alias(f"c{k}")
          for k in range(1, n + 1)])
    structs = []
    for k, s in enumerate(steps, start=1):
        v = F.col(f"c{k}")
        prev = F.col(f"c{k - 1}") if k > 1 else F.lit(0).cast("long")
        dropped = F.when(prev > 0, prev - v).otherwise(F.lit(0)).cast("long")
        dropoff = (F.lit(1.0) - F.try_divide(v.cast("double"), prev.cast("double"))) if k > 1 else F.lit(None).cast("double")
        remaining = F.try_divide(v.cast("double"), F.col("c1").cast("double"))
        structs.append(F.struct(F.lit(k).alias("step"), F.lit(s.type).alias("type"), F.lit(s.value).alias("value"),
                                v.alias("visitors"), prev.alias("previous"), dropped.alias("dropped"),
                                dropoff.alias("dropoff"), remaining.alias("remaining")))
    return counts.select(*keys, F.inline(F.array(*structs)))


def funnel(events: DataFrame, websites: DataFrame, q: Query, steps: Sequence[Step], window_minutes: int,
           props: DataFrame | None = None) -> DataFrame:
    """Visitors passing 2 to 8 ordered steps, each within ``window_minutes`` of the previous one."""
    if not 2 <= len(steps) <= 8:
        raise ValueError("a funnel has 2 to 8 steps")
    rows = report_rows(events, websites, q).dropDuplicates(["event_id"])
    rows = _with_step_flags(rows, props, steps)
    return funnel_levels(funnel_reach(rows, len(steps), window_minutes), steps)


def goal(events: DataFrame, websites: DataFrame, q: Query, step: Step) -> DataFrame:
    """Converting visitors (``num``) among all filtered visitors in range (``total``)."""
    etype = 1 if step.type == "path" else 2
    rows = report_rows(events, websites, q)
    hit = (F.col("event_type") == etype) & step_match(step)
    per_visitor = rows.groupBy("session_id").agg(F.max(F.when(hit, 1).otherwise(0)).alias("_hit"))
    return per_visitor.agg(F.coalesce(F.sum("_hit"), F.lit(0)).cast("long").alias("num"),
                           F.count(F.lit(1)).alias("total"))


def goal_series(events: DataFrame, websites: DataFrame, q: Query, step: Step) -> DataFrame:
    """Converting visitors per local time bucket; buckets without a conversion give no row."""
    etype = 1 if step.type == "path" else 2
    rows = report_rows(events, websites, q).where((F.col("event_type") == etype) & step_match(step))
    unit = effective_unit(q.start, q.end, q.unit)
    return rows.groupBy(bucket("created_at", unit, q.timezone).alias("bucket")).agg(F.count_distinct("session_id").alias("num"))


def journeys(events: DataFrame, websites: DataFrame, q: Query, steps: int = 3, start: str | None = None,
             end: str | None = None, limit: int = 100) -> DataFrame:
    """Most common sequences of the first ``steps`` labels of visits.

    The first labels are picked with a ``row_number() <= steps`` window, which
    Spark limits per group before the shuffle, so a long visit ships at most
    ``steps`` rows.  Adjacent repeats in ``items`` are merged after grouping.
    """
    if not 2 <= steps <= 7:
        raise ValueError("journeys take 2 to 7 steps")
    rows = report_rows(events, websites, q).dropDuplicates(["event_id"])
    label = F.when(nonempty("event_name"), F.col("event_name")).otherwise(F.col("url_path"))
    w = Window.partitionBy("session_id", "visit_id").orderBy("created_at", "event_id")
    firsts = (rows.select("session_id", "visit_id", "created_at", "event_id", label.alias("label"))
              .withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= steps))
    seqs = firsts.groupBy("session_id", "visit_id").agg(
        F.array_sort(F.collect_list(F.struct("_r", "label"))).alias("_s"))
    cols = [F.get(F.col("_s"), i).getField("label").alias(f"e{i + 1}") for i in range(steps)]
    paths = seqs.select(*cols, F.element_at(F.col("_s"), -1).getField("label").alias("_last"))
    if start is not None:
        paths = paths.where(F.col("e1") == start)
    if end is not None:
        paths = paths.where(F.col("_last") == end)
    names = [f"e{i + 1}" for i in range(steps)]
    grouped = paths.groupBy(*names).agg(F.count(F.lit(1)).alias("count"))
    ranked = top(grouped, [F.desc("count")] + [F.asc_nulls_last(c) for c in names], limit)
    arr = F.filter(F.array(*[F.col(c) for c in names]), lambda x: x.isNotNull())
    items = F.expr("filter(_a, (x, i) -> i = 0 OR x != _a[i - 1])")
    return ranked.withColumn("_a", arr).withColumn("items", items).select(*names, "items", "count")


def retention(events: DataFrame, websites: DataFrame, q: Query, max_day: int = 31) -> DataFrame:
    """Daily cohorts by first local day, and their returning visitors on days 0 to ``max_day``."""
    tz = q.timezone
    cohorts = (report_rows(events, websites, q).groupBy("session_id")
               .agg(F.min(local_date("created_at", tz)).alias("date")))
    activity = scoped(events, websites, q).select("session_id", local_date("created_at", tz).alias("_d")).distinct()
    days = (activity.join(cohorts, "session_id")
            .withColumn("day", F.datediff("_d", "date"))
            .where((F.col("day") >= 0) & (F.col("day") <= max_day)))
    returning = days.groupBy("date", "day").agg(F.count_distinct("session_id").alias("return_visitors"))
    sizes = cohorts.groupBy("date").agg(F.count(F.lit(1)).alias("visitors"))
    return (returning.join(sizes, "date")
            .select("date", F.col("day").cast("int").alias("day"), "visitors", "return_visitors",
                    (F.lit(100.0) * F.col("return_visitors") / F.col("visitors")).alias("percentage")))


# Ad-network click ids in priority order, with the network each one names.
AD_NETWORKS = [
    ("gclid", "Google Ads"),
    ("fbclid", "Facebook / Meta"),
    ("msclkid", "Microsoft Ads"),
    ("ttclid", "TikTok Ads"),
    ("li_fat_id", "LinkedIn Ads"),
    ("twclid", "Twitter Ads (X)"),
]

ATTRIBUTION_DIMENSIONS = ("referrer", "paid_ads", "utm_source", "utm_medium", "utm_campaign", "utm_content", "utm_term")


def _ad_network() -> Column:
    out = None
    for c, name in AD_NETWORKS:
        out = F.when(nonempty(c), F.lit(name)) if out is None else out.when(nonempty(c), F.lit(name))
    return out.otherwise(F.lit(""))


def attribution(events: DataFrame, websites: DataFrame, q: Query, step: Step, model: str = "first-click",
                per_dimension: int = 20) -> DataFrame:
    """Credit converting visitors to the referrer, ad network and UTM values of one row time.

    ``first-click`` credits each converter's rows at its earliest scoped time;
    ``last-click`` its rows at the latest time strictly before its last
    conversion (all rows tied at that time count).  ``total`` rows give the
    conversion rows' views, visitors and visits.
    """
    etype = 1 if step.type == "path" else 2
    column = "url_path" if step.type == "path" else "event_name"
    conv = (report_rows(events, websites, q)
            .where((F.col("event_type") == etype) & (F.col(column) == step.value)))
    in_range = scoped(events, websites, q)
    if model == "first-click":
        converters = conv.select("session_id").distinct()
        at = (in_range.join(converters, "session_id", "left_semi")
              .groupBy("session_id").agg(F.min("created_at").alias("created_at")))
    elif model == "last-click":
        last_conv = conv.groupBy("session_id").agg(F.max("created_at").alias("_c"))
        at = (in_range.join(last_conv, "session_id").where(F.col("created_at") < F.col("_c"))
              .groupBy("session_id").agg(F.max("created_at").alias("created_at")))
    else:
        raise ValueError(f"unknown attribution model {model!r}")
    credited = in_range.join(at, ["session_id", "created_at"], "left_semi")
    def dim(name, value):
        return F.struct(F.lit(name).alias("dimension"), value.alias("value"))

    long = credited.select("session_id", F.inline(F.array(
        dim("referrer", F.when(blank("referrer_domain") != blank("hostname"), blank("referrer_domain")).otherwise(F.lit(""))),
        dim("paid_ads", _ad_network()),
        *[dim(c, blank(c)) for c in ATTRIBUTION_DIMENSIONS[2:]],
    )))
    counts = (long.where(F.col("value") != "").groupBy("dimension", "value")
              .agg(F.count_distinct("session_id").alias("y")))
    w = Window.partitionBy("dimension").orderBy(F.desc("y"), F.asc("value"))
    ranked = counts.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= per_dimension).drop("_r")
    dedup = conv.dropDuplicates(["event_id"])
    totals = dedup.agg(F.count(F.lit(1)).alias("pageviews"), F.count_distinct("session_id").alias("visitors"),
                       F.count_distinct("visit_id").alias("visits"))
    total_rows = totals.select(F.inline(F.array(*[
        F.struct(F.lit("total").alias("dimension"), F.lit(m).alias("value"), F.col(m).cast("long").alias("y"))
        for m in ("visitors", "visits", "pageviews")])))
    return ranked.select("dimension", "value", F.col("y").cast("long").alias("y")).unionByName(total_rows)


def journey_transitions(events: DataFrame, websites: DataFrame, q: Query, steps: int = 5) -> DataFrame:
    """Flows between consecutive labels among the first ``steps`` rows of visits.

    One row per (step, source, target): the number of visits whose label at
    position ``step`` is ``source`` and at ``step + 1`` is ``target`` (labels
    as in journeys: event name, else path).  The data behind a flow chart.
    """
    rows = report_rows(events, websites, q).dropDuplicates(["event_id"])
    label = F.when(nonempty("event_name"), F.col("event_name")).otherwise(F.col("url_path"))
    w = Window.partitionBy("session_id", "visit_id").orderBy("created_at", "event_id")
    firsts = (rows.select("session_id", "visit_id", "created_at", "event_id", label.alias("source"))
              .withColumn("step", F.row_number().over(w)).where(F.col("step") <= steps)
              .withColumn("target", F.lead("source").over(w)))
    return (firsts.where(F.col("target").isNotNull() & (F.col("step") < steps))
            .groupBy(F.col("step").cast("int").alias("step"), "source", "target")
            .agg(F.count(F.lit(1)).alias("visits")))


def retention_weekly(events: DataFrame, websites: DataFrame, q: Query, max_week: int = 12) -> DataFrame:
    """Weekly cohorts by the local ISO week (Monday start) of first activity, and returns in weeks 0 to ``max_week``."""
    tz = q.timezone
    week = F.to_date(F.date_trunc("week", local_date("created_at", tz).cast("timestamp")))
    cohorts = report_rows(events, websites, q).groupBy("session_id").agg(F.min(week).alias("date"))
    activity = scoped(events, websites, q).select("session_id", week.alias("_w")).distinct()
    weeks = (activity.join(cohorts, "session_id")
             .withColumn("week", (F.datediff("_w", "date") / 7).cast("int"))
             .where((F.col("week") >= 0) & (F.col("week") <= max_week)))
    returning = weeks.groupBy("date", "week").agg(F.count_distinct("session_id").alias("return_visitors"))
    sizes = cohorts.groupBy("date").agg(F.count(F.lit(1)).alias("visitors"))
    return (returning.join(sizes, "date")
            .select("date", "week", "visitors", "return_visitors",
                    (F.lit(100.0) * F.col("return_visitors") / F.col("visitors")).alias("percentage")))


def funnel_by_dimension(events: DataFrame, websites: DataFrame, q: Query, steps: Sequence[Step], window_minutes: int,
                        dimension: str = "device", props: DataFrame | None = None) -> DataFrame:
    """Funnel levels per value of a visitor attribute, taken from the visitor's first row in scope.

    Visitors who match no step are counted in no group; NULL and '' values
    form the group ''.
    """
    if not 2 <= len(steps) <= 8:
        raise ValueError("a funnel has 2 to 8 steps")
    rows = report_rows(events, websites, q).dropDuplicates(["event_id"])
    first = rows.groupBy("session_id").agg(
        F.min(F.struct("created_at", "event_id", blank(dimension).alias("_d"))).getField("_d").alias(dimension))
    reach = funnel_reach(_with_step_flags(rows, props, steps), len(steps), window_minutes)
    return funnel_levels(reach.join(first, "session_id"), steps, [dimension])
