"""Exact duplicate documents, found by content hash and confirmed byte by byte."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlens.llm.columns import stage


def content_hash(text: Column) -> Column:
    """The 128-bit MD5 digest of a text."""
    return F.unhex(F.md5(text))


def exact_duplicates(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     keep: str = "min", hashed: Callable[[Column], Column] = content_hash) -> DataFrame:
    """Which row of each group of equal texts stays.

    Returns one row per input row: ``id_col``, ``keep_id`` (the group's smallest or, with
    ``keep="max"``, largest id), ``group_size``, ``kept`` and ``text_sha256`` of the UTF-8
    text. NULL text counts as empty; texts are equal only if every byte is. Rows that repeat
    both id and text are counted each. Columns other than the two named ones are ignored.

    Grouping on hash *and* text compares the bytes themselves, collapses copies before the
    shuffle, and keeps apart texts that share a hash. Documents then find their group by hash
    alone, on rows of a few bytes; only where a hash stands for several texts (``hashed``
    may be weak) are those documents matched by text.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).withColumn(
        "hash", hashed(F.col("text")))
    chosen = (F.min if keep == "min" else F.max)("id").alias("keep_id")
    size = F.count("*").alias("group_size")
    groups = stage(spark, rows.groupBy("hash", "text").agg(chosen, size)
                   .select("hash", "keep_id", "group_size", F.sha2("text", 256).alias("text_sha256")), "text-groups")
    shared = groups.groupBy("hash").count().where("count > 1").select("hash")
    if shared.isEmpty():
        found = rows.select("id", "hash").join(groups, "hash")
    else:
        mixed = rows.join(shared, "hash", "left_semi")
        by_text = mixed.groupBy("hash", "text").agg(chosen, size)
        found = (rows.select("id", "hash").join(groups.join(shared, "hash", "left_anti"), "hash")
                 .unionByName(mixed.join(by_text, ["hash", "text"]).select(
                     "hash", "id", "keep_id", "group_size", F.sha2("text", 256).alias("text_sha256"))))
    return found.select(F.col("id").alias(id_col), "keep_id", "group_size",
                        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
