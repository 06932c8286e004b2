"""Small column and table helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlens.session import scratch_path

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only, so that every other character keeps its bytes."""
    return F.translate(text, UPPER, LOWER)


def stage(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write a table that several later steps read to the shared scratch folder and reopen it.

    This also cuts the lineage: a lost executor costs a re-read, not a recomputation.
    """
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def sent_if_small(keys: DataFrame, rows: int = 2_000_000) -> DataFrame:
    """``keys`` (a few numbers a row), to be broadcast if it has at most ``rows`` rows; larger ones join by a shuffle."""
    return F.broadcast(keys) if keys.count() <= rows else keys
