"""Step and goal values with a ``*`` wildcard at either end (case-sensitive)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hitlens.functions.text import col


def wildcard_match(c: str | Column, value: str) -> Column:
    """``value`` matched against the column; a leading or trailing ``*`` matches any text."""
    x = col(c)
    head, tail = value.startswith("*"), value.endswith("*") and len(value) > 1
    core = value[1 if head else 0: len(value) - (1 if tail else 0)]
    if value == "*":
        return x.isNotNull()
    if head and tail:
        return x.contains(core)
    if head:
        return x.endswith(core)
    if tail:
        return x.startswith(core)
    return x == F.lit(value)
