"""Near-duplicate documents by MinHash, confirmed on their full shingle sets."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlens.llm.arrays import mix, shingle_sets
from hitlens.llm.columns import sent_if_small, stage
from hitlens.llm.components import connected_components

BANDS, ROWS = 30, 5
#: In buckets of up to so many texts every pair is compared, which is at most 4 pairs a text.
SMALL_BUCKET = 9
#: Texts and shingles that one side of a compared block holds on average, however large a group is.
BLOCK_TEXTS, BLOCK_SHINGLES = 256, 1 << 18


def band_keys(shingles: np.ndarray, bands: int, rows: int, order: np.ndarray) -> np.ndarray:
    """Bucket keys of one non-empty shingle set, one per band.

    One-permutation hashing: the hash range is cut into ``bands * rows`` bins and each bin
    keeps its smallest hash. An empty bin takes the value of the first filled bin in a
    random order of its own (``order``), which keeps the collision probability of every
    position at the sets' Jaccard similarity and the positions nearly independent.
    """
    bins = bands * rows
    width = np.uint64((1 << 64) // bins + 1)
    edges = np.arange(bins, dtype=np.uint64) * width
    first = np.searchsorted(shingles, edges)
    low = shingles[np.minimum(first, len(shingles) - 1)]
    filled = (first < len(shingles)) & (low // width == np.arange(bins, dtype=np.uint64))
    empty = np.flatnonzero(~filled)
    if len(empty):
        low[empty] = low[order[empty, filled[order[empty]].argmax(1)]]
    parts = mix(low + np.arange(bins, dtype=np.uint64)).reshape(bands, rows)
    return mix(parts.sum(1, dtype=np.uint64) + np.arange(bands, dtype=np.uint64))


def signatures(docs: DataFrame, id_col: str, text_col: str, size: int) -> DataFrame:
    """``id``, the number of distinct shingles, a 128-bit digest of the set and its bucket keys."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(7)
        order = np.stack([rng.permutation(BANDS * ROWS) for _ in range(BANDS * ROWS)])
        for batch in batches:
            counts, digests, keys = [], [], []
            for s in shingle_sets(batch.column(1), size):
                counts.append(len(s))
                digests.append(hashlib.blake2b(s, digest_size=16).digest())
                keys.append(band_keys(s, BANDS, ROWS, order) if len(s) else np.zeros(0, np.uint64))
            offsets = np.cumsum([0, *map(len, keys)], dtype=np.int32)
            values = np.concatenate([np.zeros(0, np.uint64), *keys]).view(np.int64)
            yield pa.record_batch([batch.column(0), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()),
                                   pa.ListArray.from_arrays(offsets, pa.array(values))], ["id", "n_shingles", "digest", "keys"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        sign, f"id {kind}, n_shingles long, digest binary, keys array<long>")


def full_sets(docs: DataFrame, id_col: str, text_col: str, size: int, ids: DataFrame) -> DataFrame:
    """``id`` and the distinct shingle hashes of the documents named in ``ids``."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets, done = [], 0
            for s in shingle_sets(batch.column(1), size):
                sets.append(s)
                if sum(map(len, sets[-1:])) > 50_000 or len(sets) == 500:
                    yield _set_batch(batch.column(0), done, sets)
                    done, sets = done + len(sets), []
            yield _set_batch(batch.column(0), done, sets)

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(ids, "id", "left_semi").mapInArrow(
        build, f"id {kind}, shingles array<long>")


def _set_batch(ids: pa.Array, start: int, sets: list[np.ndarray]) -> pa.RecordBatch:
    offsets = np.cumsum([0, *map(len, sets)], dtype=np.int32)
    values = pa.array(np.concatenate([np.zeros(0, np.uint64), *sets]).view(np.int64))
    return pa.record_batch([ids.slice(start, len(sets)), pa.ListArray.from_arrays(offsets, values)], ["id", "shingles"])


def candidate_pairs(spark: SparkSession, signed: DataFrame) -> DataFrame:
    """Pairs of texts (``a``, ``b``) worth comparing, a few per text however large a bucket is.

    Every member of a bucket is paired with the bucket's hub, the member that shares most
    buckets with others and so lies in the middle of its group. In small buckets, where
    texts with the same rare change meet, all members are paired. ``hub`` names the hub of
    pairs from larger buckets, whose other pairs ``links_within_groups`` judges, else NULL.
    """
    entries = signed.select("id", F.explode("keys").alias("key"))
    shared = entries.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    members = stage(spark, entries.join(shared, "key"), "bucket-members")
    central = members.groupBy("id").agg(F.sum("n").alias("reach"))
    hubs = (members.join(central, "id").groupBy("key")
            .agg(F.max(F.struct("reach", F.negative("id").alias("id")))["id"].alias("hub")))
    star = members.join(hubs, "key").select(F.col("id").alias("x"), F.negative("hub").alias("y"),
                                            F.when(F.col("n") > SMALL_BUCKET, F.negative("hub")).alias("hub"))
    small = members.where(F.col("n") <= SMALL_BUCKET)
    near = (small.select("key", F.col("id").alias("x")).join(small.select("key", F.col("id").alias("y")), "key")
            .where("x < y").select("x", "y", F.lit(None).alias("hub")))
    # of two texts the same one is the hub in every bucket that they share
    return (star.union(near).where("x <> y").groupBy(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
            .agg(F.max("hub").alias("hub")))


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many values each set of ``left`` shares with each set of ``right``, as a matrix."""
    shared = np.intersect1d(np.concatenate(left), np.concatenate(right))
    total = np.zeros((len(left), len(right)))

    def places(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        values, rows = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        found = np.isin(values, shared)
        at = np.searchsorted(shared, values[found])
        order = np.argsort(at, kind="stable")
        return at[order], rows[found][order]

    sides = [(*places(sets), len(sets)) for sets in (left, right)]
    for start in range(0, len(shared), 4096):
        held = []
        for at, rows, n in sides:
            a, b = np.searchsorted(at, [start, start + 4096])
            held.append(np.zeros((n, 4096), np.float32))
            held[-1][rows[a:b], at[a:b] - start] = 1
        total += held[0] @ held[1].T
    return total


def links_within_groups(spark: SparkSession, pairs: DataFrame, sets: DataFrame, sizes: DataFrame, found: DataFrame,
                        percent: int) -> DataFrame:
    """Links that a comparison with the hubs alone does not show, between components (``a``, ``b``).

    Two texts may be near each other though neither is near the hub of their bucket. So
    every text outside its hub's component is compared with all texts that have the same
    hub. Both sides are dealt in blocks, and a block returns at most one link per text.
    """
    part = found.select(F.col("node").alias("id"), "component")
    members = (pairs.where("hub IS NOT NULL").select("hub", F.when(F.col("a") == F.col("hub"), F.col("b")).otherwise(F.col("a")).alias("id"))
               .join(part, "id", "left").join(sizes, "id").join(part.select(F.col("id").alias("hub"), F.col("component").alias("center")), "hub", "left")
               .select("hub", "id", "n_shingles", F.coalesce("component", "id").alias("part"), F.coalesce("center", "hub").alias("center")))
    members = stage(spark, members.withColumn("apart", F.col("part") != F.col("center")).drop("center"), "hub-groups")
    blocks = lambda which: F.ceil(F.greatest(F.count_if(which) / BLOCK_TEXTS, F.sum(F.when(which, F.col("n_shingles"))) / BLOCK_SHINGLES)).cast("int")
    groups = (members.groupBy("hub").agg(blocks(F.col("apart")).alias("rows"), blocks(F.lit(True)).alias("columns"), F.count("*").alias("n"))
              .where("rows > 0 AND n > 1"))
    dealt = members.join(groups, "hub")
    block = lambda count: F.pmod(F.xxhash64("id"), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    asked = dealt.where("apart").select("hub", "id", "part", F.lit(True).alias("asked"), block("rows").alias("row"), every("columns").alias("column"))
    others = dealt.select("hub", "id", "part", F.lit(False).alias("asked"), every("rows").alias("row"), block("columns").alias("column"))

    def link(block: pa.Table) -> pa.Table:
        asked = block["asked"].to_numpy()
        parts, shingles = block["part"].to_numpy(), block["shingles"].to_numpy()
        x, y = parts[asked], parts[~asked]
        if len(x) and len(y):
            left, right = shingles[asked], shingles[~asked]
            common = overlaps(list(left), list(right))
            union = np.array([*map(len, left)])[:, None] + np.array([*map(len, right)]) - common
            linked = (common * 100 >= union * percent) & (x[:, None] != y)
            far = np.iinfo(x.dtype).max
            before = None
            while before is None or (before != x).any():
                before = x
                y = np.minimum(y, np.where(linked, x[:, None], far).min(0))
                x = np.minimum(x, np.where(linked, y, far).min(1))
        low = np.concatenate([x, y])
        own = np.concatenate([parts[asked], parts[~asked]])
        return pa.table({"a": own[own != low], "b": low[own != low]})

    kind = sets.schema["id"].dataType.simpleString()
    return (asked.union(others).join(sets, "id").select("hub", "row", "column", "part", "asked", "shingles")
            .groupBy("hub", "row", "column").applyInArrow(link, f"a {kind}, b {kind}"))


def near_duplicates(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose word shingles overlap by at least ``percent`` of their union.

    Returns one row per input row: ``id_col``, ``n_shingles``, ``component_id`` (the smallest
    id reachable over links, its own included) and ``kept`` (whether it is that id).
    Texts with equal sets count as one text and are linked without comparison. Texts without
    words, or NULL, are linked with nothing. Ids must be whole numbers; rows that repeat an
    id are judged together. Other columns are ignored.
    """
    signed = stage(spark, signatures(docs, id_col, text_col, shingle_words), "signatures")
    groups = signed.where("n_shingles > 0").groupBy("digest").agg(F.min("id").alias("first_id"))
    filled = stage(spark, signed.where("n_shingles > 0").select("id", "digest").join(groups, "digest")
                   .select("id", "first_id").distinct(), "equal-sets")
    texts = signed.join(filled.where("id = first_id").select("id").distinct(), "id", "left_semi").where("n_shingles > 0")
    pairs = stage(spark, candidate_pairs(spark, texts), "pairs")
    ids = sent_if_small(stage(spark, pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct(), "paired-ids"))
    sets = stage(spark, full_sets(docs, id_col, text_col, shingle_words, ids), "shingle-sets")
    compared = (pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("s")), "a")
                .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("t")), "b")
                .select("a", "b", (F.size("s") + F.size("t")).alias("total"), F.size(F.array_intersect("s", "t")).alias("common")))
    links = compared.where(F.col("common") * 100 >= (F.col("total") - F.col("common")) * percent).select("a", "b")
    links = links.union(filled.where("id <> first_id").select("id", "first_id"))
    found = connected_components(spark, links)
    further = stage(spark, links_within_groups(spark, pairs, sets, texts.select("id", "n_shingles").distinct(), found, percent), "further-links")
    if not further.isEmpty():
        found = connected_components(spark, further.union(found))
    return (signed.select("id", "n_shingles").join(found, F.col("id") == F.col("node"), "left")
            .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id"),
                    (F.coalesce("component", "id") == F.col("id")).alias("kept")))
