"""Scoping events to one website and an inclusive time range."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def scope_events(events: DataFrame, websites: DataFrame, website_id: str, start: datetime,
                 end: datetime | None = None, time_col: str = "created_at") -> DataFrame:
    """Rows of one website with ``effective_start <= time <= end``.

    ``effective_start`` is the later of ``start`` and the website's ``reset_at``
    (data before a reset is hidden from reports).  The literal website and time
    predicates reach the Parquet scan; the reset time comes from a join with the
    single website row (``website_id`` is unique, so the broadcast side holds at
    most one row).
    """
    cond = (F.col("website_id") == F.lit(website_id)) & (F.col(time_col) >= F.lit(start))
    if end is not None:
        cond = cond & (F.col(time_col) <= F.lit(end))
    site = (websites.where(F.col("website_id") == F.lit(website_id))
            .select("website_id", F.col("reset_at").alias("_reset_at")))
    return (events.where(cond)
            .join(F.broadcast(site), "website_id", "left")
            .where(F.col("_reset_at").isNull() | (F.col(time_col) >= F.col("_reset_at")))
            .drop("_reset_at"))


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per ``event_id``: stored copies of an event are identical."""
    return events.dropDuplicates(["event_id"])
