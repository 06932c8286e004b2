"""Visit assignment cases, and the two-level sessionizer against a direct window."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from pyspark.sql import Window
from pyspark.sql import functions as F

from rows import event, events_df
from hitlens.operators.visits import assign_visits, sessionize


def at(h, m):
    return datetime(2026, 9, 1, h, m)


def starts(spark, times, mode):
    rows = [event(eid=f"e{i}", created_at=t) for i, t in enumerate(times)]
    out = assign_visits(events_df(spark, rows), mode).collect()
    return sorted((r["event_id"], r["visit_start"]) for r in out)


def test_hour_mode(spark):
    got = starts(spark, [at(10, 1), at(10, 59), at(11, 0)], "hour")
    assert [s for _, s in got] == [at(10, 0), at(10, 0), at(11, 0)]


def test_token_mode(spark):
    got = starts(spark, [at(10, 50), at(11, 10), at(11, 25)], "token")
    assert [s for _, s in got] == [at(10, 50), at(10, 50), at(11, 25)]


def test_sessionize_matches_direct_window(spark):
    # Irregular gaps across several days, ties in time, copies and two visitors.
    base = datetime(2026, 9, 1, 23, 0)
    offsets = [0, 10, 29, 60, 61, 300, 1439, 1440, 1441, 1500, 3000, 3030, 3031, 3031, 5000]
    rows = [event(session="a", eid=f"a{i}", created_at=base + timedelta(minutes=m)) for i, m in enumerate(offsets)]
    rows += [event(session="b", eid=f"b{i}", created_at=base + timedelta(minutes=m * 7)) for i, m in enumerate(offsets)]
    rows += [dict(rows[3])]
    df = events_df(spark, rows)
    got = {r["event_id"]: (r["visit_seq"], r["visit_start"]) for r in sessionize(df, 30 * 60).collect()}
    w = Window.partitionBy("session_id").orderBy("created_at", "event_id")
    d = df.dropDuplicates(["event_id"]).withColumn("_p", F.lag("created_at").over(w))
    d = d.withColumn("_s", F.col("_p").isNull() | (F.col("created_at").cast("long") - F.col("_p").cast("long") > 1800))
    d = d.withColumn("seq", F.sum(F.col("_s").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    d = d.withColumn("start", F.last(F.when(F.col("_s"), F.col("created_at")), ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, 0)))
    want = {r["event_id"]: (r["seq"], r["start"]) for r in d.collect()}
    assert got == want


def test_token_visits_follow_the_walk_of_a_visitor_who_is_never_idle(spark):
    """Two days without a gap, ties and jumps of exactly 1800 s, against one walk over all times."""
    rng = random.Random(4)
    rows, expected = [], {}
    for who, steps in (("busy", [60, 600, 1200, 1799]), ("edge", [0, 900, 1800]), ("calm", [1801, 40, 7000])):
        now, opened = datetime(2026, 9, 1, 5, 59, 59), None
        for i in range(200):
            if opened is None or (now - opened).total_seconds() > 1800:
                opened = now
            rows.append(event(who, eid=f"{who}{i}", created_at=now))
            expected[f"{who}{i}"] = opened
            now += timedelta(seconds=rng.choice(steps))
    rng.shuffle(rows)
    got = assign_visits(events_df(spark, rows + rows[:9]), "token").collect()
    assert len(got) == len(rows) and {r["event_id"]: r["visit_start"] for r in got} == expected
