"""Column helpers for text that may be NULL or empty.

Stored events write missing text either as NULL or as ''; every report treats
the two alike, so comparisons go through :func:`blank`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often ``use`` names it.

    An expression that names a long one many times is written out as often, until it no longer compiles.
    """
    return F.transform(F.array(value), use)[0]


def blank(c: str | Column) -> Column:
    """The text with NULL read as ''."""
    return F.coalesce(col(c), F.lit(""))


def nonempty(c: str | Column) -> Column:
    """True when the text is neither NULL nor ''."""
    return blank(c) != ""


def contains_ci(c: str | Column, needle: str) -> Column:
    """Case-insensitive substring test, NULL read as ''."""
    return F.lower(blank(c)).contains(needle.lower())


def contains_any_ci(c: str | Column, needles) -> Column:
    """True when the lower-cased text contains any of the (lower-case) needles."""
    low = F.lower(blank(c))
    out = F.lit(False)
    for n in needles:
        out = out | low.contains(n)
    return out


def cut(c: str | Column, n: int) -> Column:
    """Cut text to at most ``n`` characters, keeping NULL."""
    return F.substring(col(c), 1, n)


def formula_guard(c: str | Column) -> Column:
    """Prefix text that a spreadsheet would run as a formula with a single quote."""
    x = col(c)
    return F.when(F.substring(x, 1, 1).isin("=", "+", "-", "@", "\t", "\r"), F.concat(F.lit("'"), x)).otherwise(x)
