"""Token visits kept by a stream: each visitor's open visit and waiting rows, released by event-time timers."""

from __future__ import annotations

from collections.abc import Iterator
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from hitlens.operators.visits import TOKEN_SECONDS

#: Spark silently drops rows behind its watermark. That watermark stays so many seconds behind the
#: time up to which rows count as in time, so that late rows still arrive and can be set aside.
SIDE_SECONDS = 20 * 365 * 86400
TOKEN_MICROS = TOKEN_SECONDS * 1_000_000

#: Visitors are dealt to so many groups. Each group that a batch touches costs some milliseconds, however few rows it has.
GROUPS = 4096

OUTPUT = "website_id string, session_id string, event_id string, created_us long, visit_us long"
#: Per visitor, when the open visit began; then the rows that earlier ones may still precede.
STATE = ("open_websites array<string>, open_sessions array<string>, open_since array<long>, "
         "websites array<string>, sessions array<string>, events array<string>, times array<long>")


def assign_when_sure(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Visits of a group of visitors, for rows that no earlier row can precede any more; late rows have no visit."""
    *visitors, since, websites, sessions, events, times = state.get if state.exists else ([],) * 7
    opened, waiting, late = dict(zip(zip(*visitors), since)), dict(zip(zip(websites, sessions, events), times)), {}
    watermark = state.getCurrentWatermarkMs()
    sure = (watermark + SIDE_SECONDS * 1000) * 1000 if watermark > 0 else 0
    for frame in frames:
        for row, at in zip(zip(frame["website_id"], frame["session_id"], frame["event_id"]), frame["created_us"]):
            if row not in waiting:
                (waiting if at > sure else late)[row] = int(at)
    done = []
    for at, row in sorted(((at, row) for row, at in waiting.items() if at <= sure), key=itemgetter(0)):
        visitor = row[:2]
        if visitor not in opened or at - opened[visitor] > TOKEN_MICROS:
            opened[visitor] = at
        done.append((*row, waiting.pop(row), opened[visitor]))
    opened = {visitor: at for visitor, at in opened.items() if at + TOKEN_MICROS > sure}  # later rows begin a new visit
    if waiting or opened:
        columns = [[v[i] for v in opened] for i in range(2)] + [list(opened.values())] + [[r[i] for r in waiting] for i in range(3)]
        state.update((*columns, list(waiting.values())))
        due = min(waiting.values()) if waiting else max(opened.values()) + TOKEN_MICROS
        state.setTimeoutTimestamp(-(-due // 1000) - SIDE_SECONDS * 1000)
    elif state.exists:
        state.remove()
    done += [(*row, at, None) for row, at in late.items()]
    if done:
        yield pd.DataFrame(done, columns=["website_id", "session_id", "event_id", "created_us", "visit_us"]).astype({"visit_us": "Int64"})


def visits_of(events: DataFrame, groups: int = GROUPS) -> DataFrame:
    """``events``, a stream with its watermark on ``created_at``, as rows with ``visit_start``; late ones have none.

    The state of a group is read and written as a whole, so take more ``groups`` for more open
    visits. A checkpoint belongs to one number.
    """
    rows = events.select("website_id", "session_id", "event_id", "created_at", F.unix_micros("created_at").alias("created_us"),
                         F.pmod(F.xxhash64("website_id", "session_id"), F.lit(groups)).alias("group"))
    assigned = rows.groupBy("group").applyInPandasWithState(assign_when_sure, OUTPUT, STATE, "append", GroupStateTimeout.EventTimeTimeout)
    return assigned.select("website_id", "session_id", "event_id", F.timestamp_micros("created_us").alias("created_at"),
                           F.timestamp_micros("visit_us").alias("visit_start"))
