"""Idempotent writes and in-place partition rewrites."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from rows import event, events_df
from hitlens.sources.sinks import append_new, current_partitions, replace_partitions, rewrite_partitions, with_month, write_events


def test_write_events_twice_keeps_one_copy(spark):
    rows = [event(eid="a", minute=0), event(eid="b", minute=60 * 24 * 40), event(eid="b", minute=60 * 24 * 40)]
    path = tempfile.mkdtemp(prefix="run-") + "/events"
    write_events(events_df(spark, rows), path)
    out = write_events(events_df(spark, rows), path)
    assert sorted(r["event_id"] for r in out.collect()) == ["a", "b"]
    assert sorted(r["created_month"] for r in out.collect()) == ["2026-09", "2026-10"]


def test_a_rerun_of_a_day_replaces_that_day_only(spark):
    """The table comes from elsewhere; older content stays on disk, unread."""
    path = tempfile.mkdtemp(prefix="run-") + "/days"
    for rows in ([("1", "a", 5), ("1", "b", 6), ("2", "a", 7)], [("2", "b", 8)], [("3", "a", 9)]):
        replace_partitions(spark.createDataFrame(rows, "day string, site string, n int"), path, ["day"])
    now = current_partitions(spark, path, ["day"]).select(F.col("day").cast("string"), "site", "n")
    assert sorted(map(tuple, now.collect())) == [("1", "a", 5), ("1", "b", 6), ("2", "b", 8), ("3", "a", 9)]


def test_a_rewrite_leaves_rows_where_they_are(spark):
    """A join by shuffle would bring all rows of a month to one task."""
    from hitlens.session import scratch_path

    path, plans = scratch_path(spark, "events"), []

    def unchanged(rows):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return rows

    append_new(with_month(events_df(spark, [event(eid="a"), event(eid="b", minute=60 * 24 * 40)])), path, ["event_id"])
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rewrite_partitions(spark, path, scratch_path(spark, "staging"), unchanged)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plans[0] and "SortMergeJoin" not in plans[0]
    assert sorted(r["event_id"] for r in spark.read.parquet(path).collect()) == ["a", "b"]


def test_a_new_version_of_a_partition_is_one_file(spark):
    path = tempfile.mkdtemp(prefix="run-") + "/days"
    replace_partitions(spark.range(80).selectExpr("id", "id % 2 as day").repartition(8), path, ["day"])
    stored = spark.read.parquet(path)
    assert stored.select(F.input_file_name()).distinct().count() == 2
    assert stored.count() == 80
