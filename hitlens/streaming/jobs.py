"""Streaming jobs.

Every job reads files as a stream with a declared schema, keeps its progress
in a checkpoint folder, and writes idempotently, so stopping and restarting
at any point neither loses nor duplicates rows:

* native file sinks are exactly-once with their checkpoint;
* ``foreachBatch`` sinks append only keys not yet stored, so a replayed batch
  adds nothing.
"""

from __future__ import annotations

import os
from contextlib import contextmanager
from typing import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlens.operators import ingest as I
from hitlens.operators.maintenance import ROLLUP_KEYS, rollup_aggregates
from hitlens.operators.properties import latest_visitor_properties
from hitlens.sources.sinks import append_new, current_partitions, read_stored, replace_partitions, with_month
from hitlens.streaming import schemas
from hitlens.streaming.visits import GROUPS, SIDE_SECONDS, visits_of


#: Size of the new files that one micro-batch takes, unless a number of files is given. Each batch
#: has a fixed cost, so their number follows the amount of data, not into how many files it was cut.
BATCH_BYTES = 512 * 1024**2


def read_stream(spark: SparkSession, path: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """A Parquet file stream in file order, :data:`BATCH_BYTES` or ``files_per_batch`` files per micro-batch.

    ``path`` is a folder of files, or a single file (its folder is watched
    for that file name only).
    """
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    reader = spark.readStream.schema(schema).option(*limit)
    if not _is_dir(spark, path):
        folder, name = os.path.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


#: State lies on the executors' disks, with one bound for the memory of all stores of an executor.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Start streams with :data:`STATE_CONF`; a stream keeps the settings that it began with."""
    before = {k: spark.conf.get(k, None) for k in STATE_CONF}
    for k, v in STATE_CONF.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def _run(writer, checkpoint: str, available_now: bool = True):
    q = writer.option("checkpointLocation", checkpoint)
    q = q.trigger(availableNow=True) if available_now else q.trigger(processingTime="10 seconds")
    with _state_on_disk(SparkSession.active()):
        query = q.start()
    if available_now:
        query.awaitTermination()
    return query


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _append_closed(keys: Sequence[str], table: str, time_col: str):
    """A sink for closed groups: adds those not yet stored. The batch is kept, so that its state is updated once."""
    def store(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        append_new(with_month(batch, time_col), table, keys, time_col=time_col, unique=True)  # a group closes once
        batch.unpersist()

    return store


# ------------------------------------------------------------- event time

MARK = "time-mark"


def timed_events(spark: SparkSession, source: str, marks: str, lateness: str, files_per_batch: int | None = None) -> DataFrame:
    """Events in file order with a watermark ``lateness`` behind the latest time seen.

    ``marks`` is a folder of this stream's own; rows in it (:func:`move_time_on`) only move the
    stream's time on, as when a source falls silent.
    """
    if not _exists(spark, marks):
        spark.createDataFrame([], schemas.EVENTS).write.parquet(marks)
    both = read_stream(spark, source, schemas.EVENTS, files_per_batch).unionByName(spark.readStream.schema(schemas.EVENTS).parquet(marks))
    # the condition names the event time, or Spark would drop the mark before the watermark has seen it
    return both.withWatermark("created_at", lateness).where(~F.col("event_id").eqNullSafe(F.lit(MARK)) | F.col("created_at").isNull())


def move_time_on(events: DataFrame, marks: str, lateness: str) -> None:
    """Tell a stream that has read ``events`` that no more will come: its next run closes all that is open."""
    events.select(F.lit(MARK).alias("event_id"), F.expr(f"max(created_at) + interval {lateness} + interval 1 day").alias("created_at")).write.mode(
        "append").parquet(marks)


# ------------------------------------------------------------ active visitors

def stream_active_visitors(spark: SparkSession, source: str, marks: str, sink: str, checkpoint: str, lateness: str = "10 minutes",
                           minutes: int = 5, every_seconds: int = 60, moment_us: int = 0, available_now: bool = True, files_per_batch: int | None = None):
    """Distinct visitors of each website in the ``minutes`` up to every moment, appended once a moment is past lateness.

    Moments lie ``every_seconds`` apart, counted from ``moment_us`` (microseconds since 1970). Two
    aggregates in a row: visitors of a sliding window, then their number per website. The state
    holds each visitor once per open window; later rows are dropped.
    """
    span, step = minutes * 60_000_000, every_seconds * 1_000_000
    # both ends of the range count, so a window is one microsecond longer
    window = F.window("created_at", f"{span + 1} microseconds", f"{step} microseconds", f"{(moment_us - span) % step} microseconds")
    seen = timed_events(spark, source, marks, lateness, files_per_batch).groupBy(window.alias("window"), "website_id", "session_id").agg(F.count("*").alias("rows"))
    counts = seen.groupBy("window", "website_id").agg(F.count("session_id").alias("visitors"))
    moment = F.timestamp_micros(F.unix_micros(F.col("window.end")) - 1)
    writer = counts.select(moment.alias("moment"), "website_id", "visitors").writeStream.format("parquet").option("path", sink).outputMode("append")
    return _run(writer, checkpoint, available_now)


# ------------------------------------------------------------------- rollup

def stream_rollup(spark: SparkSession, source: str, marks: str, table: str, checkpoint: str, lateness: str = "3 days",
                  available_now: bool = True, files_per_batch: int | None = None):
    """Append each closed visit-hour of the rollup once the watermark passes the hour's end.

    Closed hours are appended through ``foreachBatch`` keyed by the rollup
    key, so a replayed batch adds nothing and the table stays a plain
    month-partitioned Parquet dataset that batch jobs can also append to.
    """
    rows = timed_events(spark, source, marks, lateness, files_per_batch).dropDuplicates(["event_id", "created_at"])
    for k in ROLLUP_KEYS:
        if k != "event_type":
            rows = rows.withColumn(k, F.coalesce(F.col(k), F.lit("")))
    agg = rows.groupBy(*ROLLUP_KEYS, F.window("created_at", "1 hour").alias("_w")).agg(*rollup_aggregates())
    out = agg.withColumn("hour", F.col("_w.start")).drop("_w")
    keys = [*ROLLUP_KEYS, "hour"]
    writer = out.writeStream.outputMode("append").foreachBatch(_append_closed(keys, table, "hour"))
    return _run(writer, checkpoint, available_now)


# ------------------------------------------------------------------- visits

def stream_visits(spark: SparkSession, source: str, marks: str, out_dir: str, checkpoint: str, lateness_s: int,
                  available_now: bool = True, files_per_batch: int | None = None, groups: int = GROUPS):
    """Assign token visits continuously: to ``out_dir``/visits, and rows beyond the lateness to ``out_dir``/late.

    A visitor's rows are assigned in time order once no earlier one can come. Copies of a row
    count once, late copies of an assigned row included. Visitors share ``groups`` entries of the state.
    """
    out = out_dir.rstrip("/")

    def store(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        append_new(with_month(batch.where("visit_start is not null"), "visit_start").drop("created_at"), f"{out}/visits", ["event_id"], time_col=None)
        late, assigned = batch.where("visit_start is null").drop("visit_start"), read_stored(batch.sparkSession, f"{out}/visits")
        if assigned is not None:
            late = late.join(assigned.select("event_id"), "event_id", "left_anti")
        append_new(with_month(late), f"{out}/late", ["event_id"])
        batch.unpersist()

    events = timed_events(spark, source, marks, f"{lateness_s + SIDE_SECONDS} seconds", files_per_batch)
    return _run(visits_of(events, groups).writeStream.outputMode("append").foreachBatch(store), checkpoint, available_now)


# -------------------------------------------------------- visitor properties

def upsert_visitor_properties(batch: DataFrame, table: str, buckets: int = 64) -> None:
    """Merge property writes into a table of current values, one row per visitor and key.

    The table is cut into ``buckets`` by visitor and key, and only the buckets that the batch
    touches get a new version; take about as many as a batch has rows, or more. A repeated
    batch merges to the same values. Always use the same number for one table.
    """
    bucket = F.pmod(F.xxhash64("website_id", "session_id", "data_key"), F.lit(buckets)).cast("int")
    rows = batch.select(*schemas.VISITOR_PROPERTIES.fieldNames(), bucket.alias("bucket"))
    if read_stored(batch.sparkSession, table) is not None:
        stored = current_partitions(batch.sparkSession, table, ["bucket"])
        rows = rows.unionByName(stored.join(F.broadcast(rows.select("bucket").distinct()), "bucket", "left_semi"))
    replace_partitions(latest_visitor_properties(rows).withColumn("bucket", bucket), table, ["bucket"])


def stream_visitor_properties(spark: SparkSession, source: str, table: str, checkpoint: str, available_now: bool = True,
                              files_per_batch: int | None = None, buckets: int = 64):
    """Keep the table of current visitor properties up to date (read it with ``current_partitions``)."""
    sp = read_stream(spark, source, schemas.VISITOR_PROPERTIES, files_per_batch)
    writer = sp.writeStream.foreachBatch(lambda df, bid: upsert_visitor_properties(df, table, buckets))
    return _run(writer, checkpoint, available_now)


# ------------------------------------------------------------ hit ingestion

def stream_ingest_hits(spark: SparkSession, source: str, out_dir: str, checkpoint: str, websites: DataFrame,
                       agent_rules: DataFrame, geo_ranges: DataFrame, secret: str, rotation: str = "month",
                       blocked: Sequence[str] = (), available_now: bool = True, files_per_batch: int | None = None):
    """Continuous ingestion: each micro-batch of hits is ingested and appended idempotently.

    Event ids derive from hit content, so a replayed batch finds its rows
    already stored and adds nothing.
    """
    out = out_dir.rstrip("/")

    def handle(batch: DataFrame, batch_id: int) -> None:
        t = I.ingest_hits(batch, websites, agent_rules, geo_ranges, secret, rotation, blocked)
        append_new(with_month(t["events"]), f"{out}/website_event", ["event_id"], unique=True)
        append_new(with_month(t["event_data"]), f"{out}/event_data",
                   ["event_id", "data_key", "data_type", "string_value", "number_value", "date_value"])
        append_new(with_month(t["session_data"]), f"{out}/session_data",
                   ["website_id", "session_id", "data_key", "created_at", "data_type", "string_value", "number_value",
                    "date_value"])
        append_new(with_month(t["quarantine"], "received_at"), f"{out}/quarantine", ["_hit_key"], unique=True)
        t["release"]()

    hits = read_stream(spark, source, schemas.HITS, files_per_batch)
    return _run(hits.writeStream.foreachBatch(handle), checkpoint, available_now)



# ------------------------------------------------------------ live minute counts

def stream_minute_counts(spark: SparkSession, source: str, marks: str, table: str, checkpoint: str, lateness: str = "10 minutes",
                         available_now: bool = True, files_per_batch: int | None = None):
    """Page views and distinct visitors per website and minute, appended as each minute closes.

    Copies are dropped within the watermark, then a one-minute tumbling
    window counts views and collects the minute's visitors (state bounded by
    one minute of one website); closed minutes are appended idempotently.
    """
    rows = (timed_events(spark, source, marks, lateness, files_per_batch).dropDuplicates(["event_id", "created_at"])
            .where(~F.col("event_type").isin(2, 5)))
    agg = rows.groupBy("website_id", F.window("created_at", "1 minute").alias("_w")).agg(
        F.count(F.lit(1)).alias("views"), F.size(F.collect_set("session_id")).alias("visitors"))
    out = agg.select("website_id", F.col("_w.start").alias("minute"), F.col("views").cast("long"),
                     F.col("visitors").cast("long"))
    writer = out.writeStream.outputMode("append").foreachBatch(_append_closed(["website_id", "minute"], table, "minute"))
    return _run(writer, checkpoint, available_now)
