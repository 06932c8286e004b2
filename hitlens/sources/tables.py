"""Reading the stored tables of a hitlens data folder.

A data folder holds one Parquet dataset per table.  Readers only declare the
scan; Catalyst prunes columns and pushes the website and time predicates of
each report into the Parquet reader.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "website",
    "segment",
    "agent_rules",
    "geo_ranges",
    "hits",
    "website_event",
    "event_data",
    "session_data",
    "heatmap_event",
    "session_replay",
    "recorder_batches",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


@dataclass
class Tables:
    """Lazily opened tables of one data folder."""

    spark: SparkSession
    data_dir: str
    _cache: dict = field(default_factory=dict, repr=False)

    def __post_init__(self):
        from hitlens.session import ensure_required_conf

        ensure_required_conf(self.spark)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_NAMES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]
