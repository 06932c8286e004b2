"""Streams against their batch twins, including a stop and restart between arrivals."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import  spark_rows
from hitlens.operators.visits import assign_visits
from hitlens.streaming import jobs as J
from rows import T0, event, events_df


def _split(spark, df, folder, parts):
    """Write a table as several files, in time order, to be streamed one file per batch."""
    os.makedirs(folder, exist_ok=True)
    ordered = df.withColumn("_part", F.ntile(parts).over(Window.orderBy("created_at")))
    paths = []
    for i in range(1, parts + 1):
        p = os.path.join(folder, f"part-{i:03d}")
        ordered.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def _land(src_dirs, landing):
    """Copy written part files into the watched folder (an arrival), in order.

    File streams take new files by modification time, so each copy gets a
    later time than the one before it.
    """
    os.makedirs(landing, exist_ok=True)
    for d in src_dirs:
        for name in sorted(os.listdir(d)):
            if name.endswith(".parquet"):
                dest = os.path.join(landing, f"{os.path.basename(d)}-{name}")
                shutil.copy(os.path.join(d, name), dest)
                stamp = 1_700_000_000 + int(os.path.basename(d).split("-")[-1]) * 60
                os.utime(dest, (stamp, stamp))


def test_late_rows_are_set_aside_and_visits_close_on_time(spark):
    """One hour of lateness: in the second file one row is in time, one is too late and one repeats a stored row."""
    work = tempfile.mkdtemp(prefix="run-")
    first = events_df(spark, [event(eid="a", minute=0), event(eid="c", minute=25), event(eid="far", session="v2", minute=300)])
    second = events_df(spark, [event(eid="d", minute=290), event(eid="e", minute=280), event(eid="late", minute=10), event(eid="a", minute=0)])
    landing = f"{work}/landing"
    for number, rows in enumerate((first, second), 1):
        rows.coalesce(1).write.parquet(f"{work}/part-{number}")
        _land([f"{work}/part-{number}"], landing)
        J.stream_visits(spark, landing, f"{work}/marks", f"{work}/out", f"{work}/ck", 3600)
    # the watermark stands at minute 240: the visit of minute 0 is over, later rows still wait
    visits = {r["event_id"]: (r["visit_start"] - T0).total_seconds() / 60 for r in spark.read.parquet(f"{work}/out/visits").collect()}
    assert visits == {"a": 0, "c": 0}
    assert [r["event_id"] for r in spark.read.parquet(f"{work}/out/late").collect()] == ["late"]
    J.move_time_on(first, f"{work}/marks", "1 hour")
    J.stream_visits(spark, landing, f"{work}/marks", f"{work}/out", f"{work}/ck", 3600)
    visits = {r["event_id"]: (r["visit_start"] - T0).total_seconds() / 60 for r in spark.read.parquet(f"{work}/out/visits").collect()}
    assert visits == {"a": 0, "c": 0, "e": 280, "d": 280, "far": 300}


def test_visitors_share_entries_of_the_state(spark):
    work = tempfile.mkdtemp(prefix="run-")
    rows = events_df(spark, [event(eid=f"{v}-{m}", session=f"v{v}", minute=m) for v in range(9) for m in (0, 20 + v, 50)])
    rows.coalesce(1).write.parquet(f"{work}/part-1")
    _land([f"{work}/part-1"], f"{work}/landing")

    def stream():
        return J.stream_visits(spark, f"{work}/landing", f"{work}/marks", f"{work}/out", f"{work}/ck", 3600, groups=2)

    assert stream().lastProgress["stateOperators"][0]["numRowsTotal"] <= 2
    J.move_time_on(rows, f"{work}/marks", "1 hour")
    stream()
    got = spark.read.parquet(f"{work}/out/visits").select("event_id", "session_id", "visit_start")
    assert spark_rows(got) == spark_rows(assign_visits(rows, "token"))


def test_small_files_share_a_batch(spark):
    work = tempfile.mkdtemp(prefix="run-")
    rows = events_df(spark, [event(eid=str(i), session=str(i % 3), minute=i) for i in range(6)])
    _land(_split(spark, rows, f"{work}/parts", 6), f"{work}/landing")
    query = J.stream_minute_counts(spark, f"{work}/landing", f"{work}/marks", f"{work}/minutes", f"{work}/ck", "1 hour")
    assert [p["numInputRows"] for p in query.recentProgress if p["numInputRows"]] == [6]
    J.move_time_on(rows, f"{work}/marks", "1 hour")
    J.stream_minute_counts(spark, f"{work}/landing", f"{work}/marks", f"{work}/minutes", f"{work}/ck", "1 hour")
    assert spark.read.parquet(f"{work}/minutes").agg(F.count("*"), F.sum("views")).first()[:] == (6, 6)


def test_closed_groups_are_stored_without_another_deduplication(spark, tmp_path, monkeypatch):
    closed = spark.createDataFrame([("a", T0), ("b", T0)], "website_id string, minute timestamp")

    def fail(*_):
        raise AssertionError("a closed group comes once; its rows need no shuffle")

    monkeypatch.setattr(type(closed), "dropDuplicates", fail)
    store = J._append_closed(["website_id", "minute"], str(tmp_path / "minutes"), "minute")
    store(closed, 0)
    store(closed, 0)  # a replayed batch adds nothing
    assert spark.read.parquet(str(tmp_path / "minutes")).count() == 2
