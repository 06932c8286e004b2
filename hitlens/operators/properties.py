"""Event and visitor properties: current values, value formatting and series.

Property values are typed (1 string, 2 number, 3 boolean, 4 date, 5 array).
Visitor properties are an append log of writes; the current value of a
(visitor, key) is the latest write, found with one ``max`` over a struct
ordered by write time and then value (a partial aggregate, so a visitor with
many writes never gathers in one place).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitlens.functions.timebucket import bucket, effective_unit, local_time

VALUE_COLUMNS = ("data_type", "string_value", "number_value", "date_value")
STRING, NUMBER, BOOLEAN, DATE, ARRAY = 1, 2, 3, 4, 5

#: An exact median is searched in so many parts of a range at a time, until at most so many values are left.
RANGE_PARTS, FEW_VALUES = 1000, 10_000


def latest_visitor_properties(visitor_props: DataFrame) -> DataFrame:
    """Current value per (website_id, session_id, data_key): latest write wins.

    Ties at the latest time go to the greatest (data_type, string_value,
    number_value, date_value), NULL lowest.  Older writes never change it.
    """
    latest = F.max(F.struct("created_at", *VALUE_COLUMNS, "distinct_id")).alias("_w")
    return (visitor_props.groupBy("website_id", "session_id", "data_key").agg(latest)
            .select("website_id", "session_id", "data_key", "_w.distinct_id", *[f"_w.{c}" for c in VALUE_COLUMNS],
                    "_w.created_at"))


def display_value(type_col: Column | None = None) -> Column:
    """A property's display value: numbers without '.0000', dates to the UTC hour."""
    t = F.col("data_type") if type_col is None else type_col
    return (F.when(t == NUMBER, F.regexp_replace(F.col("string_value"), r"\.0000", ""))
            .when(t == DATE, F.date_format(F.date_trunc("hour", F.col("date_value")), "yyyy-MM-dd HH:mm:ss"))
            .otherwise(F.col("string_value")))


def array_elements(c: str | Column = "string_value") -> Column:
    """Elements of a JSON text array (NULL or invalid text gives none)."""
    x = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.from_json(x, "array<string>"), F.array().cast("array<string>"))


def formatted_values(rows: DataFrame, data_type: int) -> DataFrame:
    """Rows with ``value``: formatted, arrays exploded one element per row, NULLs dropped."""
    if data_type == ARRAY:
        out = rows.withColumn("value", F.explode(array_elements()))
    else:
        out = rows.withColumn("value", display_value(F.lit(data_type)))
    return out.where(F.col("value").isNotNull())


def iso_text() -> Column:
    """ISO-8601 UTC text with milliseconds for a date property."""
    return F.date_format(F.col("date_value"), "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")


def pivot_value() -> Column:
    """Value shown in a property pivot: string text, or ISO text for dates."""
    return F.when(F.col("data_type") == DATE, F.coalesce(F.col("string_value"), iso_text())).otherwise(F.col("string_value"))


def value_series(rows: DataFrame, start: datetime, end: datetime, unit: str, tz: str, data_type: int | None,
                 count: Column | None = None) -> DataFrame:
    """(value, t, y) per local bucket of the property's write time.

    ``data_type`` None keeps strings and booleans; ARRAY explodes elements.
    ``count`` defaults to the number of rows (elements).
    """
    u = effective_unit(start, end, unit)
    if data_type == ARRAY:
        rows = rows.where(F.col("data_type") == ARRAY).withColumn("value", F.explode(array_elements()))
    else:
        rows = rows.where(F.col("data_type").isin(STRING, BOOLEAN)).withColumn("value", F.col("string_value"))
    rows = rows.where(F.col("value").isNotNull())
    agg = F.count(F.lit(1)) if count is None else count
    return rows.groupBy("value", bucket("created_at", u, tz).alias("t")).agg(agg.alias("y"))


def date_value_series(rows: DataFrame, tz: str, count: Column | None = None) -> DataFrame:
    """(value, y) by the local wall-clock date value, to the second."""
    rows = rows.where((F.col("data_type") == DATE) & F.col("date_value").isNotNull())
    value = F.date_trunc("second", local_time("date_value", tz)).cast("timestamp_ntz")
    return rows.groupBy(value.alias("value")).agg((F.count(F.lit(1)) if count is None else count).alias("y"))


def value_at_rank(values: DataFrame, rank: int, n: int, low: float, high: float) -> float:
    """The value with ``rank`` values (``x``, from ``low`` to ``high``, ``n`` in all) before it in order.

    Each pass counts the values in equal parts of the range and goes on in the part that holds
    the rank, until few values are left. So no task ever holds all of them.
    """
    while low < high and n > FEW_VALUES:
        part = F.least(F.floor((F.col("x") - low) / ((high - low) / RANGE_PARTS)), F.lit(RANGE_PARTS - 1))
        parts = values.where(F.col("x").between(low, high)).groupBy(part.alias("part")).agg(
            F.count("x").alias("n"), F.min("x").alias("low"), F.max("x").alias("high"))
        for found in sorted(parts.collect()):
            if rank < found.n:
                n, low, high = found.n, found.low, found.high
                break
            rank -= found.n
    return low if low == high else sorted(r.x for r in values.where(F.col("x").between(low, high)).collect())[rank]


def exact_median(values: DataFrame) -> float | None:
    """The median of the column ``x``, the mean of the two middle values for an even count; NULLs don't count."""
    n, low, high = values.agg(F.count("x"), F.min("x"), F.max("x")).first()
    if not n:
        return None
    below = value_at_rank(values, (n - 1) // 2, n, low, high)
    return below if n % 2 else (below + value_at_rank(values, n // 2, n, low, high)) / 2


def numeric_summary(rows: DataFrame, value: str = "number_value") -> DataFrame:
    """total, average, median (continuous), max, min and count; zeros when empty."""
    x = F.col(value).cast("double")
    out = rows.agg(F.sum(x).alias("total"), F.avg(x).alias("average"), F.lit(exact_median(rows.select(x.alias("x")))).cast("double").alias("median"),
                   F.max(x).alias("max"), F.min(x).alias("min"), F.count(x).alias("count"))
    return out.select(*[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in ("total", "average", "median", "max", "min")],
                      F.col("count").cast("long").alias("count"))


def property_shares(series: DataFrame) -> DataFrame:
    """Total and percentage share of each value over a (value, t, y) series."""
    totals = series.groupBy("value").agg(F.sum("y").cast("long").alias("total"))
    grand = series.select(F.sum("y")).scalar()
    return (totals.withColumn("share", F.lit(100.0) * F.col("total") / grand)
            .orderBy(F.desc("total"), F.asc("value")))


def date_property_profile(series: DataFrame, unit: str = "day") -> DataFrame:
    """Re-bucketed counts, weekday totals (0 Sunday, zero-filled), busiest bucket and weekday."""
    if unit not in ("day", "month", "year"):
        raise ValueError("unit is day, month or year")
    b = F.to_date(F.date_trunc(unit, F.col("value").cast("timestamp")))
    buckets = series.groupBy(b.alias("_b")).agg(F.sum("y").cast("long").alias("y"))
    wd = series.groupBy((F.dayofweek(F.col("value").cast("timestamp")) - 1).alias("_w")).agg(F.sum("y").cast("long").alias("y"))
    grid = series.sparkSession.range(7).select(F.col("id").cast("int").alias("_w"))
    weekdays = grid.join(wd, "_w", "left").select("_w", F.coalesce("y", F.lit(0)).cast("long").alias("y"))
    bucket_rows = buckets.select(F.lit("bucket").alias("kind"), F.date_format("_b", "yyyy-MM-dd").alias("label"), "y")
    weekday_rows = weekdays.select(F.lit("weekday").alias("kind"), F.col("_w").cast("string").alias("label"), "y")
    best_bucket = buckets.agg(F.max(F.struct(F.col("y"), F.negative(F.datediff("_b", F.lit("1970-01-01"))).alias("_o"),
                                             F.col("_b"))).alias("_m"))
    best_bucket = best_bucket.where(F.col("_m").isNotNull()).select(
        F.lit("busiest_bucket").alias("kind"), F.date_format("_m._b", "yyyy-MM-dd").alias("label"), F.col("_m.y").alias("y"))
    best_weekday = weekdays.agg(F.max(F.struct(F.col("y"), F.negative(F.col("_w")).alias("_o"), F.col("_w"))).alias("_m"))
    best_weekday = best_weekday.where(F.col("_m.y") > 0).select(
        F.lit("busiest_weekday").alias("kind"), F.col("_m._w").cast("string").alias("label"), F.col("_m.y").alias("y"))
    return bucket_rows.unionByName(weekday_rows).unionByName(best_bucket).unionByName(best_weekday)
