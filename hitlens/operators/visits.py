"""Visit assignment: clock-hour visits, token visits and inactivity sessions.

Inactivity sessions are computed in two levels so that one very active
visitor is never sorted in a single window partition: rows are windowed per
(visitor, UTC hour); a per-hour summary (first and last time, starts inside
the hour) is then scanned per visitor, which is small (one row per active
hour), and joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitlens.functions.ids import sha512_hex, uuid5
from hitlens.operators.ingest import rfc1123
from hitlens.session import ensure_checkpoint_dir

TOKEN_SECONDS = 1800
CHUNK_SECONDS = 3600
SLICE_MICROS = 6 * 3600 * 1_000_000


def hour_visits(events: DataFrame) -> DataFrame:
    """Hour mode: a visit is (visitor, UTC clock hour); ``visit_start`` is the hour start."""
    rows = events.dropDuplicates(["event_id"])
    start = F.date_trunc("hour", "created_at")
    return rows.select("event_id", "session_id", start.alias("visit_start"),
                       uuid5(F.concat(F.col("session_id"), sha512_hex(rfc1123(start)))).alias("visit_id"))


def sessionize(events: DataFrame, gap_seconds: int = 1800, keys=("website_id", "session_id")) -> DataFrame:
    """Per event: ``visit_seq`` (1, 2, ... per visitor) and ``visit_start``.

    A new visit starts when an event follows the previous one of the visitor
    by more than ``gap_seconds`` (ordered by time, then event id); exactly
    the gap joins.
    """
    keys, gap = list(keys), gap_seconds * 1_000_000
    rows = events.dropDuplicates(["event_id"]).select(*keys, "event_id", "created_at")
    rows = rows.withColumn("_ts", F.unix_micros("created_at")).withColumn("_chunk", F.floor(F.col("_ts") / (CHUNK_SECONDS * 1_000_000)))
    in_chunk = Window.partitionBy(*keys, "_chunk").orderBy("_ts", "event_id")
    rows = rows.withColumn("_prev", F.lag("_ts").over(in_chunk))
    inner_start = F.col("_prev").isNotNull() & (F.col("_ts") - F.col("_prev") > gap)
    rows = rows.withColumn("_inner_start", inner_start)
    summary = rows.groupBy(*keys, "_chunk").agg(
        F.min("_ts").alias("_first"), F.max("_ts").alias("_last"),
        F.sum(F.col("_inner_start").cast("int")).alias("_inner_n"),
        F.max(F.when(F.col("_inner_start"), F.col("_ts"))).alias("_inner_last"))
    by_visitor = Window.partitionBy(*keys).orderBy("_chunk")
    summary = summary.withColumn("_prev_last", F.lag("_last").over(by_visitor))
    summary = summary.withColumn("_first_starts", F.col("_prev_last").isNull()
                                 | (F.col("_first") - F.col("_prev_last") > gap))
    summary = summary.withColumn("_n", F.col("_inner_n") + F.col("_first_starts").cast("int"))
    summary = summary.withColumn("_before", F.coalesce(F.sum("_n").over(by_visitor.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    own_last = F.coalesce(F.col("_inner_last"), F.when(F.col("_first_starts"), F.col("_first")))
    summary = summary.withColumn("_own_last", own_last)
    summary = summary.withColumn("_carried", F.last("_own_last", ignorenulls=True).over(
        by_visitor.rowsBetween(Window.unboundedPreceding, -1)))
    joined = rows.join(summary.select(*keys, "_chunk", "_first_starts", "_before", "_carried"), [*keys, "_chunk"])
    is_start = F.when(F.col("_prev").isNull(), F.col("_first_starts")).otherwise(F.col("_inner_start"))
    joined = joined.withColumn("_start", is_start)
    upto = in_chunk.rowsBetween(Window.unboundedPreceding, 0)
    seq = F.col("_before") + F.sum(F.col("_start").cast("int")).over(upto)
    start_ts = F.coalesce(F.last(F.when(F.col("_start"), F.col("_ts")), ignorenulls=True).over(upto), F.col("_carried"))
    return joined.select("event_id", *keys, seq.cast("int").alias("visit_seq"),
                         F.timestamp_micros(start_ts).alias("visit_start"))


def near_in_time(rows: DataFrame, before: int, after: int) -> DataFrame:
    """Rows (``_who``, ``_t`` in microseconds) dealt to time slices of a visitor, neighbours included.

    A slice (``_slice``) also holds the ``before`` and ``after`` microseconds around it, so a window
    over it sees all that its own rows (``_own``) need, and a busy visitor spreads over many tasks.
    """
    slices = F.sequence(F.floor((F.col("_t") - after) / SLICE_MICROS), F.floor((F.col("_t") + before) / SLICE_MICROS))
    return (rows.withColumn("_slice", F.explode(slices))
            .withColumn("_own", F.floor(F.col("_t") / SLICE_MICROS) == F.col("_slice")))


def token_visits(events: DataFrame) -> DataFrame:
    """Token mode: per visitor in time order, a visit issued at t0 is reused while t - t0 <= 1800 s.

    A row that follows a gap of more than 1800 s always issues a visit. From any row, the next
    visit after one issued there begins at the first row more than 1800 s later. These pointers
    are followed in steps that double each round, so a visitor who is never idle takes a few
    joins over many tasks instead of one long walk.
    """
    ensure_checkpoint_dir(events.sparkSession)
    token = TOKEN_SECONDS * 1_000_000
    who = F.concat(F.coalesce("website_id", F.lit("")), F.lit("\n"), F.coalesce("session_id", F.lit("")))
    rows = events.dropDuplicates(["event_id"]).select("event_id", "session_id", who.alias("_who"), F.unix_micros("created_at").alias("_t"))
    by_time = Window.partitionBy("_who", "_slice").orderBy("_t")
    # past the second token length there has been a gap, and the next row issues a visit anyway
    times = near_in_time(rows.select("_who", "_t").distinct(), token, 2 * token)
    times = (times.withColumn("_new", F.count("*").over(by_time.rangeBetween(-token, -1)) == 0)
             .withColumn("_to", F.min("_t").over(by_time.rangeBetween(token + 1, 2 * token)))
             .where("_own").select("_who", "_t", "_new", "_to")).checkpoint()
    issued = times.where("_new").select("_who", "_t")
    jumps = times.where(F.col("_to").isNotNull()).select("_who", "_t", "_to")
    jumps = jumps.join(issued.select("_who", F.col("_t").alias("_to")), ["_who", "_to"], "left_anti").select("_who", "_t", "_to").checkpoint()
    while not jumps.isEmpty():
        issued = issued.union(issued.join(jumps, ["_who", "_t"]).select("_who", F.col("_to").alias("_t"))).distinct().checkpoint()
        onward = jumps.select("_who", F.col("_t").alias("_to"), F.col("_to").alias("_next"))
        jumps = jumps.join(onward, ["_who", "_to"]).select("_who", "_t", F.col("_next").alias("_to")).checkpoint()
    marked = rows.withColumn("_start", F.lit(None).cast("long")).unionByName(
        issued.select("_who", "_t", F.col("_t").alias("_start")), allowMissingColumns=True)
    start = F.max("_start").over(by_time.rangeBetween(-token, 0))
    return (near_in_time(marked, token, 0).withColumn("_visit", start).where(F.col("_own") & F.col("_start").isNull())
            .select("event_id", "session_id", F.timestamp_micros("_visit").alias("visit_start")))


def assign_visits(events: DataFrame, mode: str = "hour") -> DataFrame:
    """Visit start per event in ``hour`` or ``token`` mode."""
    if mode == "hour":
        return hour_visits(events).select("event_id", "session_id", "visit_start")
    if mode == "token":
        return token_visits(events)
    raise ValueError("mode is hour or token")
