"""Dimension filters, saved segments, cohorts and bounce exclusion.

Filters compile to one boolean Column evaluated inside the scan's codegen
stage; audiences (cohorts, non-bounce visits, property holders) become
semi-joins so the large event side is never collected.
"""

from __future__ import annotations

import json
from datetime import datetime
from decimal import Decimal
from typing import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitlens.functions.text import blank
from hitlens.functions.timebucket import local_date
from hitlens.operators.query import Filter, PropertyFilter

# Filter names and the event column each one tests.
FILTER_COLUMNS = {
    "path": "url_path", "entry": "url_path", "exit": "url_path",
    "referrer": "referrer_domain", "domain": "referrer_domain",
    "title": "page_title", "query": "url_query", "event": "event_name",
    "distinctId": "distinct_id",
    "utmSource": "utm_source", "utmMedium": "utm_medium", "utmCampaign": "utm_campaign",
    "utmContent": "utm_content", "utmTerm": "utm_term",
    "hostname": "hostname", "browser": "browser", "os": "os", "device": "device",
    "country": "country", "region": "region", "city": "city", "language": "language",
    "tag": "tag", "eventType": "event_type",
}

OPERATORS = ("eq", "neq", "c", "dnc", "re", "nre")


def filter_column(name: str) -> str:
    """Event column of a filter name; stored column names are accepted too."""
    if name in FILTER_COLUMNS:
        return FILTER_COLUMNS[name]
    if name in FILTER_COLUMNS.values() or name in ("url_path", "page_title", "url_query", "referrer_domain"):
        return name
    raise ValueError(f"unknown filter name {name!r}")


def _as_list(v) -> list:
    return list(v) if isinstance(v, (list, tuple, set)) else [v]


def filter_condition(f: Filter) -> Column:
    """Boolean column of one dimension filter; NULL text is read as ''."""
    column = filter_column(f.name)
    if column == "event_type":
        x = F.col("event_type")
        values = [int(v) for v in _as_list(f.value)]
    else:
        x = blank(column)
        values = [str(v) for v in _as_list(f.value)]
    op = f.operator
    if op == "eq":
        return x.isin(values)
    if op == "neq":
        return ~x.isin(values)
    text = str(_as_list(f.value)[0]) if op in ("c", "dnc", "re", "nre") else None
    if op == "c":
        return F.lower(x).contains(text.lower())
    if op == "dnc":
        return ~F.lower(x).contains(text.lower())
    if op == "re":
        return x.rlike("(?i)" + text)
    if op == "nre":
        return ~x.rlike("(?i)" + text)
    raise ValueError(f"unsupported filter operator {op!r}")


def filters_condition(filters: Iterable[Filter], match: str = "all") -> Column:
    """Combine filters: ``all`` ANDs, ``any`` ORs; event-type filters are always ANDed.

    A referrer filter also drops self-referrals (referrer domain equal to the
    row's hostname).
    """
    filters = list(filters)
    if match not in ("all", "any"):
        raise ValueError(f"unknown match mode {match!r}")
    always = [filter_condition(f) for f in filters if filter_column(f.name) == "event_type"]
    rest = [filter_condition(f) for f in filters if filter_column(f.name) != "event_type"]
    cond = F.lit(True)
    if rest:
        combined = rest[0]
        for c in rest[1:]:
            combined = (combined & c) if match == "all" else (combined | c)
        cond = combined
    for c in always:
        cond = cond & c
    if any(f.name == "referrer" for f in filters):
        cond = cond & (blank("referrer_domain") != blank("hostname"))
    return cond


def filter_events(events: DataFrame, filters: Iterable[Filter], match: str = "all") -> DataFrame:
    """Rows passing the filters; rows are kept unchanged, repeats included."""
    filters = list(filters)
    if not filters:
        return events
    return events.where(filters_condition(filters, match))


def parse_saved_filters(parameters: str | dict) -> dict:
    """Parse a segment or cohort ``parameters`` JSON into filters and options."""
    p = json.loads(parameters) if isinstance(parameters, str) else dict(parameters)
    p["filters"] = tuple(Filter(f["name"], f["operator"], f.get("value")) for f in p.get("filters", []))
    return p


def merge_segment(filters: Iterable[Filter], match: str, segment: dict) -> tuple[tuple[Filter, ...], str]:
    """Ad hoc filters with same-named ones replaced by the segment's, plus the segment's others.

    A segment may hold several filters of one name; all of them take the
    place of the ad hoc filter of that name.
    """
    seg = list(segment.get("filters", ()))
    names = {f.name for f in seg}
    merged = tuple(f for f in filters if f.name not in names) + tuple(seg)
    return merged, segment.get("match") or match


def apply_segment(events: DataFrame, website_id: str, segment_website_id: str, segment: dict,
                  filters: Iterable[Filter] = (), match: str = "all") -> DataFrame:
    """Events of the website passing the merged ad hoc and segment filters.

    A segment saved for another website matches nothing.
    """
    ev = events.where(F.col("website_id") == F.lit(website_id))
    if segment_website_id != website_id:
        return ev.where(F.lit(False))
    merged, mode = merge_segment(filters, match, segment)
    return filter_events(ev, merged, mode)


def cohort_visitors(events: DataFrame, website_id: str, cohort: dict) -> DataFrame:
    """Distinct (website_id, session_id) of visitors who did the cohort's action in its range."""
    rng, action = cohort.get("dateRange", {}), cohort.get("action", {})
    start = datetime.fromisoformat(rng["startDate"].replace("Z", "+00:00"))
    end = datetime.fromisoformat(rng["endDate"].replace("Z", "+00:00"))
    column = "url_path" if action.get("type") == "path" else "event_name"
    rows = events.where((F.col("website_id") == F.lit(website_id))
                        & (F.col("created_at") >= F.lit(start)) & (F.col("created_at") <= F.lit(end))
                        & (F.col(column) == F.lit(action.get("value"))))
    rows = filter_events(rows, cohort.get("filters", ()), cohort.get("match") or "all")
    return rows.select("website_id", "session_id").distinct()


def apply_cohort(events: DataFrame, all_events: DataFrame, website_id: str, cohort: dict) -> DataFrame:
    """Input events of visitors in the cohort, at any time (semi-join on visitor)."""
    return events.join(cohort_visitors(all_events, website_id, cohort), ["website_id", "session_id"], "left_semi")


def engaged_visits(events: DataFrame, website_id: str, start: datetime, end: datetime | None) -> DataFrame:
    """(session_id, visit_id) of visits with more than one stored page-view row in range."""
    cond = (F.col("website_id") == F.lit(website_id)) & (F.col("created_at") >= F.lit(start)) & (F.col("event_type") == 1)
    if end is not None:
        cond = cond & (F.col("created_at") <= F.lit(end))
    return (events.where(cond).groupBy("session_id", "visit_id").count()
            .where(F.col("count") > 1).select("session_id", "visit_id"))


def exclude_bounces(events: DataFrame, all_events: DataFrame, website_id: str, start: datetime,
                    end: datetime | None) -> DataFrame:
    """Rows of visits with more than one page view in range, other filters ignored."""
    return events.join(engaged_visits(all_events, website_id, start, end), ["session_id", "visit_id"], "left_semi")


# ---------------------------------------------------------------- properties

def _ts(v) -> datetime:
    return v if isinstance(v, datetime) else datetime.fromisoformat(str(v).replace("Z", "+00:00"))


def property_condition(f: PropertyFilter, tz: str = "UTC") -> Column:
    """Whether one property row (with ``data_key`` already matched) satisfies ``f``."""
    op, t = f.operator, f.type
    if t == "number":
        x, v = F.col("number_value"), F.lit(Decimal(str(f.value)))
        ops = {"eq": x == v, "neq": x != v, "gt": x > v, "gte": x >= v, "lt": x < v, "lte": x <= v}
    elif t == "date":
        x, v = F.col("date_value"), F.lit(_ts(f.value))
        same_day = local_date(x, tz) == local_date(v, tz)
        ops = {"before": x < v, "lt": x < v, "after": x > v, "gt": x > v, "on": same_day, "eq": same_day}
    elif t == "array":
        has = F.coalesce(F.array_contains(F.from_json(F.col("string_value"), "array<string>"), F.lit(str(f.value))), F.lit(False))
        ops = {"has": has, "eq": has, "c": has, "lacks": ~has, "neq": ~has, "dnc": ~has}
    elif t == "boolean":
        v = str(f.value).lower()
        x = F.col("string_value")
        ops = {"eq": x == v, "neq": x != v}
    elif t == "string":
        x, v = F.col("string_value"), str(f.value)
        ops = {"eq": x == v, "neq": x != v, "c": F.lower(x).contains(v.lower()), "dnc": ~F.lower(x).contains(v.lower())}
    else:
        raise ValueError(f"unknown property type {t!r}")
    if op not in ops:
        raise ValueError(f"unsupported operator {op!r} for {t} properties")
    return F.coalesce(ops[op], F.lit(False))


def passing_holders(props: DataFrame, filters: Iterable[PropertyFilter], keys: list[str], tz: str = "UTC") -> DataFrame:
    """Distinct ``keys`` rows of property holders satisfying every filter.

    One aggregation evaluates all filters at once: per holder, a flag per
    filter records whether some row with that key satisfies it.
    """
    filters = list(filters)
    flags = [F.max(F.when((F.col("data_key") == F.lit(f.key)) & property_condition(f, tz), 1).otherwise(0)).alias(f"_f{i}")
             for i, f in enumerate(filters)]
    agg = (props.where(F.col("data_key").isin(sorted({f.key for f in filters})))
           .groupBy(*keys).agg(*flags))
    cond = F.lit(True)
    for i in range(len(filters)):
        cond = cond & (F.col(f"_f{i}") == 1)
    return agg.where(cond).select(*keys)


#: Bits of the filter in the bitmaps that :func:`rows_of_holders` sends to all tasks: 8 MB at most, whatever the size of the tables.
FILTER_BITS = 1 << 26


def rows_of_holders(rows: DataFrame, holders: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose ``keys`` are among the holders'.

    Each holder sets one bit, in bitmaps small enough for a broadcast. Most rows of others fail that
    test where they are read, so the join need not shuffle them.
    """
    bit = F.pmod(F.xxhash64(*keys), F.lit(FILTER_BITS))
    bitmap, at = F.bitmap_bucket_number(bit), F.bitmap_bit_position(bit)
    maps = holders.groupBy(bitmap.alias("_map")).agg(F.bitmap_construct_agg(at).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    likely = rows.join(F.broadcast(maps), bitmap == F.col("_map")).where(F.getbit(byte, (at % 8).cast("int")) == 1)
    # the bitmap is part of the join's key, or Spark would join before it tests the bits
    return likely.join(holders.withColumn("_map", bitmap), [*keys, "_map"], "left_semi").select(*keys, *[c for c in rows.columns if c not in keys])


def filter_by_event_property(events: DataFrame, props: DataFrame, filters: Iterable[PropertyFilter],
                             tz: str = "UTC") -> DataFrame:
    """Events whose own property rows satisfy every filter (the key must exist)."""
    filters = list(filters)
    if not filters:
        return events
    keys = ["website_id", "event_id"]
    return rows_of_holders(events, passing_holders(props, filters, keys, tz), keys)


def filter_by_visitor_property(events: DataFrame, visitor_props: DataFrame, filters: Iterable[PropertyFilter],
                               tz: str = "UTC") -> DataFrame:
    """Events of visitors whose current properties satisfy every filter."""
    from hitlens.operators.properties import latest_visitor_properties

    filters = list(filters)
    if not filters:
        return events
    current = latest_visitor_properties(visitor_props)
    keys = ["website_id", "session_id"]
    return rows_of_holders(events, passing_holders(current, filters, keys, tz), keys)
