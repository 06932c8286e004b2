"""How quality filters of a corpus interact: what each removes, alone and behind the others."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Mapping
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlens.llm.arrays import row_bounds, text_blocks, word_spans
from hitlens.llm.columns import sent_if_small, stage

#: What a byte tells: inside a word, first byte of a code point, capital letter, symbol.
WORD, CHARACTER, CAPITAL, SYMBOL = 1, 2, 4, 8


def transitions() -> np.ndarray:
    """The marks of each byte. ``WORD`` is also the state after it, whatever the state before was."""
    marks = np.full(256, WORD | CHARACTER, np.uint8)
    marks[[0x20, *range(0x09, 0x0E)]] = CHARACTER
    marks[0x80:0xC0] = WORD  # these bytes go on with a code point
    marks[ord("A"):ord("Z") + 1] |= CAPITAL
    marks[list(b"#$%&*|")] |= SYMBOL
    return marks


def measure_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of (id, part, text) become (id, part, words, distinct, characters, capitals, symbols, digest).

    One pass over the UTF-8 bytes: the table gives each byte's marks and the next state, and
    a change of state is the border of a word. The words of a text go into a hash table that
    compares the bytes of words with equal hashes.
    """
    marks, in_word = transitions(), (transitions() & WORD).astype(bool)
    for batch in batches:
        for row, data, offsets in text_blocks(batch.column(2)):
            n, seen = len(offsets) - 1, marks[data]
            starts, ends, rows = word_spans(data, offsets, in_word)
            bounds = row_bounds(rows, n)
            counts = [np.diff(np.concatenate([[0], np.cumsum((seen & mark) != 0)])[offsets]) for mark in (CHARACTER, CAPITAL, SYMBOL)]
            raw, starts, ends = data.tobytes(), starts.tolist(), ends.tolist()
            distinct = [len({raw[a:b] for a, b in zip(starts[i:j], ends[i:j])}) for i, j in zip(bounds.tolist(), bounds[1:].tolist())]
            digests = [hashlib.sha256(raw[a:b]).digest() for a, b in zip(offsets.tolist(), offsets[1:].tolist())]
            yield pa.record_batch([batch.column(0).slice(row, n), batch.column(1).slice(row, n),
                                   *(pa.array(c, pa.int64()) for c in (np.diff(bounds), distinct, *counts)), pa.array(digests, pa.binary())],
                                  ["id", "part", "words", "distinct", "characters", "capitals", "symbols", "digest"])


def quality_filters() -> dict[str, Column]:
    """What documents fail: short, repetitive, too many capitals, symbols, and copies of a text with a smaller id."""
    return {"A": F.col("words") < 200, "B": 100 * F.col("distinct") < 50 * F.col("words"),
            "C": 100 * F.col("capitals") > 2 * F.col("characters"), "D": F.col("symbols") > 0, "E": F.col("copy")}


def audit_filters(spark: SparkSession, docs: DataFrame, labels: DataFrame, filters: Mapping[str, Column] | None = None,
                  id_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> DataFrame:
    """Apply filters in every order and count what each step does, for each part of the corpus.

    ``filters`` names conditions by one letter each; a document that meets one fails that
    filter. They may use ``words``, ``distinct`` (words), ``characters``, ``capitals``,
    ``symbols`` and ``copy`` (the same text has a smaller id anywhere in the table). All
    orders are listed, so use few. ``labels`` (``id_col``, ``quality``, ``toxic``) marks good
    and toxic documents.

    Returns ``part``, ``filter_order``, ``step`` (from 1) and, for the documents of the part,
    ``kept`` after the step, ``removed`` by it, ``redundant`` (fail its filter, but were gone),
    ``unique_fails`` (fail no other filter), ``good_lost`` and ``toxic_lost`` among the removed,
    and ``shapley``, what the filter removes over all orders together.

    NULL text counts as empty and a NULL part as ``''``. Every row counts; rows without an id
    are no copies and have no labels. A document is good or toxic if any of its label rows says so.
    """
    filters = filters or quality_filters()
    kind = docs.schema[id_col].dataType.simpleString()
    measured = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"), F.col(text_col).alias("text")).mapInArrow(
        measure_batches, f"id {kind}, part string, words long, distinct long, characters long, capitals long, symbols long, digest binary")
    measured = stage(spark, measured, "text-measures")
    first = measured.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last").drop("last")
    marked = labels.where("quality = 1 or toxic = 1").groupBy(F.col(id_col).alias("id")).agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"), F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic"))
    judged = (measured.join(sent_if_small(first), "digest", "left").join(sent_if_small(marked), "id", "left")
              .withColumn("copy", F.coalesce(F.col("id") > F.col("first"), F.lit(False))))
    failed = F.concat(*(F.when(condition, name).otherwise("") for name, condition in filters.items()))
    # few rows remain: one per part and set of failed filters
    groups = judged.groupBy("part", failed.alias("failed")).agg(
        F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))

    orders = ["".join(p) for p in permutations(sorted(filters))]
    walks = groups.withColumn("filter_order", F.explode(F.array(*map(F.lit, orders)))).withColumn(
        "gone", F.array_min(F.transform(F.split("failed", ""), lambda name: F.when(name != "", F.instr("filter_order", name)))))
    steps = walks.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(filters)))))
    fails = F.instr("failed", F.substring("filter_order", F.col("step"), F.lit(1))) > 0
    removed = F.col("gone") == F.col("step")
    total = lambda condition, n="n": F.sum(F.when(condition, F.col(n)).otherwise(0))
    return steps.groupBy("part", "filter_order", "step").agg(
        total(F.col("gone").isNull() | (F.col("gone") > F.col("step"))).alias("kept"),
        total(removed).alias("removed"),
        total(fails & (F.col("gone") < F.col("step"))).alias("redundant"),
        total(fails & (F.length("failed") == 1)).alias("unique_fails"),
        total(removed, "good").alias("good_lost"),
        total(removed, "toxic").alias("toxic_lost"),
        # of the filters that a document fails, each comes first in the same share of all orders
        F.sum(F.when(fails, F.col("n") * F.expr(f"{factorial(len(filters))} div length(failed)")).otherwise(0)).alias("shapley"))
