"""The operators with production parameters, applied to the whole tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlens.llm import (alignment, byte_bpe, decontamination, exact_dedup, filter_audit, language_id, license_scan,
                         minhash_dedup, rank_bpe, sharding, toxicity)
from hitlens.sources.tables import read_table


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer file; ``folder`` defaults to the one named by TOKENIZER_DIR.

    It is read here and travels with the tasks, so executors need no such folder.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def exact_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal texts; the row with the largest id stays."""
    return exact_dedup.exact_duplicates(spark, read_table(spark, data_dir, "documents"), keep="max")


def near_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return minhash_dedup.near_duplicates(spark, read_table(spark, data_dir, "documents"), shingle_words=3, percent=85)


def shard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document lies in eight random shards of equal row count, read from the written shards."""
    written = sharding.shard_documents(spark, read_table(spark, data_dir, "documents"))
    text = F.coalesce("text", F.lit(""))
    return written.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                          F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def joined(ids: Column) -> Column:
    """Decimal ids with commas between them."""
    return F.array_join(ids.cast("array<string>"), ",")


def bpe_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of ids and decoded texts of all documents."""
    done = byte_bpe.round_trip(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return done.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(joined(F.col("ids")), 256).alias("ids_sha256"),
                       F.sha2("text", 256).alias("decoded_sha256"))


def rank_bpe_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of all documents under the vocabulary for many languages."""
    done = rank_bpe.round_trip(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return done.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(joined(F.col("ids")), 256).alias("ids_sha256"),
                       F.sha2("data", 256).alias("decoded_sha256"))


def filter_audit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove from each source, in all their orders."""
    return filter_audit.audit_filters(spark, read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def alignment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how common their pairs are."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        aligned = alignment.align_tokens(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), f.read())
    listed = F.array_join(F.transform("groups", lambda g: F.concat(joined(g["a"]), F.lit("|"), joined(g["b"]))), ";")
    digest = F.when(F.size("groups") > 0, F.sha2(listed, 256)).otherwise("")
    times = F.aggregate("links", F.lit(0).cast("long"), lambda n, link: n + link["times"])
    rows = aligned.select("doc_id", "n_a", "n_b", F.size("groups").cast("long").alias("n_groups"), times.alias("n_links"),
                          digest.alias("groups_sha256"), "links")
    return alignment.score_alignment(spark, rows).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of every document: base phrases, all labels and the surest detection."""
    found = license_scan.scan_licenses(read_table(spark, data_dir, "documents"))
    names = lambda spans: F.transform(spans, lambda s: s["label"])
    text = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    firsts = F.transform("base", lambda s: s["first"].cast("long"))
    return found.select("doc_id", "n_words", F.size("base").cast("long").alias("n_base"), F.array_min(firsts).alias("first_word"),
                        F.array_max(firsts).alias("last_word"), text(names("base")).alias("base_labels"),
                        text(F.concat(names("base"), names("notices"))).alias("labels"),
                        F.coalesce(F.array_max(F.transform(F.concat("base", "notices"), lambda s: s["sure"])), F.lit(0.0)).alias("score"))


def leak_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of documents and benchmark items that they hold."""
    return decontamination.find_leaks(spark, read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity of every document, learned from the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    return toxicity.score_severity(docs, toxicity.fit_severity(docs, read_table(spark, data_dir, "labels")))


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of them, by a checksum of the id, is never learned from."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language_id.fit_languages(docs.where(~held_out))
    return language_id.predict_language(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
