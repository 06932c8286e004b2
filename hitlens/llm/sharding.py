"""Random shards of equal length by a two-pass external shuffle."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hitlens.session import scratch_path


def _fisher_yates(seed: int, shards: int):
    def shuffle(key: tuple[pa.Scalar], bucket: pa.Table, place: pa.Table) -> pa.Table:
        """Sort the bucket into a fixed order, permute it by a Fisher-Yates shuffle and number its rows."""
        bucket = bucket.take(pa.compute.sort_indices(bucket, [("_order", "ascending")]))
        bucket = bucket.take(pa.array(np.random.default_rng([seed, key[0].as_py()]).permutation(len(bucket))))
        first, rows = place.column("first")[0].as_py(), place.column("rows")[0].as_py()
        bounds = np.arange(shards + 1) * rows // shards
        rank = first + np.arange(len(bucket))
        shard = np.searchsorted(bounds, rank, "right") - 1
        return bucket.drop_columns(["_bucket", "_order"]).append_column("shard", pa.array(shard, pa.int32())).append_column(
            "slot", pa.array(rank - bounds[shard], pa.int64()))

    return shuffle


def write_shards(spark: SparkSession, docs: DataFrame, path: str, shards: int = 8, seed: int = 1,
                 id_col: str = "doc_id", text_col: str = "text", bucket_bytes: int = 32 << 20) -> DataFrame:
    """Write all rows in random order as ``shards`` Parquet folders under ``path`` and reopen them.

    The first pass scatters rows over buckets of about ``bucket_bytes`` of text by a seeded
    hash of their id; the second shuffles each bucket in memory. Buckets laid end to end
    form one random order, which is cut into shards whose row counts differ by one at most.

    Adds ``shard`` (from 0) and ``slot`` (the place in the shard, without gaps); other columns
    stay as they are and may not have these names. The same seed, ids and bucket count give
    the same order wherever tasks run. NULL texts count as empty; rows may repeat, and an
    empty table gives an empty result. A bucket must fit in a task's memory, so one id may not
    repeat more often than that.
    """
    total = docs.agg(F.sum(F.octet_length(text_col) + 64).alias("bytes")).first()["bytes"] or 0
    buckets = max(1, -(-total // bucket_bytes))
    order = F.xxhash64(F.lit(seed), F.col(id_col))
    dealt = docs.withColumns({"_bucket": F.pmod(order, F.lit(buckets)).cast("int"), "_order": F.xxhash64(F.lit(seed + 1), F.col(id_col))})
    sizes = dealt.groupBy("_bucket").agg(F.count("*").alias("n"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    places = sizes.select("_bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"),
                          F.sum("n").over(Window.partitionBy()).alias("rows"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    placed = dealt.groupBy("_bucket").cogroup(places.groupBy("_bucket")).applyInArrow(
        _fisher_yates(seed, shards), f"{fields}, shard int, slot long")
    placed.write.partitionBy("shard").parquet(path)
    return spark.read.schema(placed.schema).parquet(path)


def shard_documents(spark: SparkSession, docs: DataFrame, shards: int = 8, seed: int = 1) -> DataFrame:
    """Shards of ``docs`` in the shared scratch folder."""
    return write_shards(spark, docs, scratch_path(spark, "shards"), shards, seed)
