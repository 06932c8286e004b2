"""From raw documents to clean token sequences: the corpus operators in a row.

``run(spark, folder)`` applies the stages to the table ``documents`` of a data folder. Each
stage reads what its predecessor has written, so a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlens.llm import byte_bpe, decontamination, line_dedup, minhash_dedup, toxicity
from hitlens.llm.columns import sent_if_small, stage
from hitlens.llm.queries import tokenizer_file
from hitlens.sources.tables import read_table


def reject_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Without the documents that the severity model, learned from the labelled ones, finds toxic."""
    return toxicity.drop_toxic(docs, toxicity.fit_severity(docs, read_table(spark, folder, "labels")))


def remove_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, each without the passages that stand in an earlier one."""
    shorter = line_dedup.remove_repeated_passages(docs)
    return shorter.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    extra = stage(spark, minhash_dedup.near_duplicates(spark, docs).where("not kept").select("doc_id"), "near-duplicates")
    return docs.join(sent_if_small(extra), "doc_id", "left_anti").select(*docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Without the documents that hold a benchmark item."""
    leaks = decontamination.find_leaks(spark, docs, read_table(spark, folder, "benchmark"))
    leaky = stage(spark, leaks.select("doc_id").distinct(), "leaky-documents")
    return docs.join(sent_if_small(leaky), "doc_id", "left_anti").select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, and the text that they decode to."""
    return byte_bpe.round_trip(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", reject_toxic),
    ("line dedup", remove_passages),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_leaks),
    ("byte-level BPE", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, folder, "documents")
    for name, apply in STAGES:
        docs = stage(spark, apply(spark, docs, folder), name.replace(" ", "-"))
    return docs
