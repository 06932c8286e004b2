"""Writing event tables, rollups, messages and exports.

Event tables are Parquet datasets partitioned by UTC month of ``created_at``.
Appends are idempotent: rows whose key is already stored in the touched
partitions are skipped (an anti-join restricted to those partitions), so a
re-run after a failure adds nothing.
"""

from __future__ import annotations

import os
import time
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from hitlens.functions.text import formula_guard
from hitlens.operators.ingest import limit_event_text

MONTH = "created_month"


def with_month(df: DataFrame, time_col: str = "created_at") -> DataFrame:
    return df.withColumn(MONTH, F.date_format(F.col(time_col), "yyyy-MM"))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def read_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored dataset, or None when the folder is missing or holds no data files yet."""
    if not _exists(spark, path):
        return None
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def append_new(df: DataFrame, path: str, keys: Sequence[str], partition_by: Sequence[str] = (MONTH,),
               time_col: str | None = "created_at", unique: bool = False) -> None:
    """Append rows whose ``keys`` are not yet stored, partitioned by ``partition_by``.

    The stored keys are read only from the partitions the new rows touch and,
    when ``time_col`` is part of the rows, only within their time range
    (copies share their time), which Parquet statistics prune at the scan.
    ``unique`` says the new rows are already unique by ``keys`` (no
    de-duplication shuffle).
    """
    spark = df.sparkSession
    new = df if unique else df.dropDuplicates(list(keys))
    stored = read_stored(spark, path)
    if stored is not None:
        touched = F.broadcast(new.select(*partition_by).distinct())
        stored_keys = stored.join(touched, list(partition_by), "left_semi")
        if time_col and time_col in new.columns and time_col in stored.columns:
            lo, hi = new.agg(F.min(time_col), F.max(time_col)).first()
            if lo is None:
                return
            stored_keys = stored_keys.where(F.col(time_col).between(lo, hi))
        stored_keys = stored_keys.select(*[F.col(c).alias(f"_s_{c}") for c in (*keys, *partition_by)])
        # Null-safe key equality: a key part that is NULL (e.g. a property's missing date) still matches.
        cond = None
        for c in (*keys, *partition_by):
            e = F.col(c).eqNullSafe(F.col(f"_s_{c}"))
            cond = e if cond is None else cond & e
        new = new.join(stored_keys, cond, "left_anti")
    new.write.mode("append").partitionBy(*partition_by).parquet(path)


def write_events(events: DataFrame, path: str) -> DataFrame:
    """Write events once per ``event_id`` with stored length limits, partitioned by month; read back."""
    rows = with_month(limit_event_text(events))
    append_new(rows, path, ["event_id"])
    return events.sparkSession.read.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace exactly the partitions present in ``df`` (dynamic partition overwrite).

    Only a new folder or one this process created is written this way; an
    existing table made elsewhere is refused rather than changed in place.
    """
    from hitlens.session import _CREATED, created_here

    spark = df.sparkSession
    if _exists(spark, path) and not created_here(path):
        raise ValueError(f"{path} was not created by this job; write a new version instead")
    _CREATED.add(os.path.normpath(path.removeprefix("file:")))
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Put new content in the partitions present in ``df``; :func:`current_partitions` reads it from then on.

    The content is added as a newer version beside the older ones. Nothing is overwritten or
    deleted, so the table may come from any earlier run, and its readers are not disturbed.
    Each partition is brought together first, or every task would add a small file to each.
    """
    df.withColumn("version", F.lit(time.time_ns())).hint("rebalance", *map(F.col, partition_by)).write.mode("append").partitionBy(*partition_by, "version").parquet(path)


def current_partitions(spark: SparkSession, path: str, partition_by: Sequence[str]) -> DataFrame:
    """The table with only the newest version of each partition."""
    stored = spark.read.parquet(path)
    newest = stored.groupBy(*partition_by).agg(F.max("version").alias("version"))
    return stored.join(F.broadcast(newest), [*partition_by, "version"], "left_semi").drop("version")


def rewrite_partitions(spark: SparkSession, path: str, staging: str, transform, affected=None,
                       partition_by: Sequence[str] = (MONTH,)) -> str:
    """Rewrite partitions of a stored table: ``transform`` applied to the ``affected`` rows.

    ``affected`` is a condition selecting the rows whose partitions change
    (all partitions when None).  The new content is first written to
    ``staging`` and then swapped in, so the table is never read and
    overwritten by one job, and a rerun after a failure recomputes the same
    content.  Normally only the touched partitions are replaced (dynamic
    partition overwrite); if a touched partition would become empty, which
    a partition overwrite cannot express, the whole staged table replaces
    the old one.

    Tables are changed in place only when this process created them; for any
    other table the full new version is written to ``staging`` instead and
    the original is left untouched.  Returns the path of the current version.
    """
    from hitlens.session import created_here

    stored = spark.read.parquet(path)
    if not created_here(path):
        keys = list(partition_by)
        if affected is None:
            new_version = transform(stored)
        else:
            touched = F.broadcast(stored.where(affected).select(*keys).distinct())
            new_version = stored.join(touched, keys, "left_anti").unionByName(
                transform(stored.join(touched, keys, "left_semi")).select(*stored.columns))
        new_version.select(*stored.columns).write.mode("errorifexists").partitionBy(*keys).parquet(staging)
        return staging
    keys = list(partition_by)
    if affected is None:
        touched = stored.select(*keys).distinct()
    else:
        touched = stored.where(affected).select(*keys).distinct()
    if touched.limit(1).count() == 0:
        return path
    touched = F.broadcast(touched)  # a join by shuffle would bring each partition's rows to one task
    out = transform(stored.join(touched, keys, "left_semi")).select(*stored.columns)
    emptied = touched.join(out.select(*keys).distinct(), keys, "left_anti").limit(1).count() > 0
    if emptied:
        untouched = stored.join(touched, keys, "left_anti")
        untouched.unionByName(out).write.mode("overwrite").partitionBy(*keys).parquet(staging)
        (spark.read.parquet(staging).select(*stored.columns).write.mode("overwrite")
         .option("partitionOverwriteMode", "static").partitionBy(*keys).parquet(path))
        return path
    out.write.mode("overwrite").partitionBy(*keys).parquet(staging)
    (spark.read.parquet(staging).select(*stored.columns).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*keys).parquet(path))
    return path


def to_messages(df: DataFrame, topic: str, key_col: str, distinct: bool = True) -> DataFrame:
    """One JSON message per distinct row: ``topic``, ``msg_key`` and ``value`` (times as UTC text)."""
    rows = df.distinct() if distinct else df
    value = F.to_json(F.struct(*[F.col(c) for c in rows.columns]), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"})
    return rows.select(F.lit(topic).alias("topic"), F.col(key_col).cast("string").alias("msg_key"), value.alias("value"))


def publish_events(events: DataFrame, props: DataFrame) -> DataFrame:
    """Messages for distinct events (topic ``events``) and distinct property rows (``event_data``)."""
    return to_messages(events.dropDuplicates(["event_id"]), "events", "event_id", distinct=False).unionByName(
        to_messages(props, "event_data", "event_id"))


def write_messages(messages: DataFrame, path: str) -> None:
    """File sink for messages: compressed JSON lines partitioned by topic (a stand-in for a message bus)."""
    messages.write.mode("append").partitionBy("topic").json(path, compression="gzip")


def guard_csv_rows(rows: DataFrame, text_cols: Sequence[str] = ("x",)) -> DataFrame:
    out = rows
    for c in text_cols:
        out = out.withColumn(c, formula_guard(c))
    return out


def write_csv_files(lists: DataFrame, path: str) -> None:
    """One CSV file per list (``file``), with a header row, in the order of the lists: largest ``y`` first, then ``x``.

    Text that a spreadsheet would run as a formula gets a quote; blanks and line breaks stay.
    """
    ordered = lists.repartition("file").sortWithinPartitions("file", F.desc("y"), F.asc("x"))
    (guard_csv_rows(ordered).write.mode("errorifexists").partitionBy("file")
     .options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path))


def folder(base: str, name: str) -> str:
    return os.path.join(base, name)
