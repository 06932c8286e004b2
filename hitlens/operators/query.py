"""Typed report arguments: the query scope and its filters."""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Filter:
    """A dimension filter: ``name`` is a filter name (``path``, ``browser``...)."""

    name: str
    operator: str
    value: Any


@dataclass(frozen=True)
class PropertyFilter:
    """A typed property filter: ``type`` is string, number, boolean, date or array."""

    key: str
    type: str
    operator: str
    value: Any


@dataclass(frozen=True)
class Query:
    """The scope of one report: website, inclusive time range, zone, unit and filters.

    ``segment`` and ``cohort`` are parsed saved-filter parameters (the JSON
    object of a segment row); ``exclude_bounce`` keeps only visits with more
    than one page view.  ``event_filters`` and ``visitor_filters`` look at the
    tables ``event_properties`` and ``visitor_properties``, which every report
    then uses.  ``now`` is never read from the clock: callers pass it.
    """

    website_id: str
    start: datetime
    end: datetime | None = None
    timezone: str = "UTC"
    unit: str = "day"
    filters: tuple[Filter, ...] = ()
    match: str = "all"
    segment: dict | None = None
    cohort: dict | None = None
    exclude_bounce: bool = False
    event_filters: tuple[PropertyFilter, ...] = field(default_factory=tuple)
    visitor_filters: tuple[PropertyFilter, ...] = field(default_factory=tuple)

    event_properties: DataFrame | None = field(default=None, compare=False, repr=False)
    visitor_properties: DataFrame | None = field(default=None, compare=False, repr=False)

    @property
    def selective(self) -> bool:
        """Whether the query selects rows by more than website and range."""
        return bool(self.filters or (self.segment or {}).get("filters") or self.cohort or self.exclude_bounce
                    or self.event_filters or self.visitor_filters)

    def with_(self, **kw) -> "Query":
        return replace(self, **kw)
