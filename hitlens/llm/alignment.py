"""Which tokens of two tokenizers cover the same text, and how often they meet in the corpus."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from hitlens.llm.arrays import text_blocks
from hitlens.llm.columns import sent_if_small, stage
from hitlens.llm.tokens import BLOCK, TokenBytes, WordMemory, byte_letters, flat, id_lists


@lru_cache(maxsize=2)
def byte_level(spec: str) -> tuple[Tokenizer, TokenBytes]:
    """A byte-level tokenizer that takes strings of special tokens for plain text, and its token bytes."""
    tokenizer, letters = Tokenizer.from_str(spec), byte_letters()
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokens = [b""] * (max(tokenizer.get_vocab().values()) + 1)
    for token, i in tokenizer.get_vocab().items():
        tokens[i] = bytes(letters.get(c, 0x3F) for c in token)
    return tokenizer, TokenBytes(tokens)


@lru_cache(maxsize=2)
def word_pieces(model: bytes) -> tuple[SentencePieceProcessor, TokenBytes]:
    """A piece tokenizer and its token bytes; U+2581 stands for a space, and ``<0x41>`` for byte 0x41."""
    pieces = SentencePieceProcessor(model_proto=model)
    names = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())]
    return pieces, TokenBytes([bytes([int(n[3:5], 16)]) if pieces.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)])


def coalesce(a_ends: np.ndarray, b_ends: np.ndarray) -> np.ndarray:
    """Group numbers of all A tokens, then all B tokens, that cover the same bytes without gaps.

    All tokens are sorted by start. A group ends where a token starts at or after the largest
    end so far, that is where tokens of both sides end together.
    """
    starts = np.concatenate([a_ends[:-1], b_ends[:-1]])
    ends = np.concatenate([a_ends[1:], b_ends[1:]])
    order = np.lexsort((ends, starts))
    reached = np.maximum.accumulate(ends[order])
    group = np.empty(len(starts), np.int64)
    group[order] = np.cumsum(np.concatenate([[False], starts[order][1:] >= reached[:-1]])[:len(starts)])
    return group


def overlaps(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all A and B tokens whose byte ranges overlap, a pair per place."""
    first = np.searchsorted(b_ends[1:], a_ends[:-1], "right")
    last = np.searchsorted(b_ends[:-1], a_ends[1:], "left")
    sizes = last - first
    a = np.repeat(np.arange(len(sizes)), sizes)
    return a, np.arange(len(a)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(first, sizes)


def align_batches(batches: Iterator[pa.RecordBatch], byte_spec: str, piece_model: bytes) -> Iterator[pa.RecordBatch]:
    """``id``, ``n_a``, ``n_b``, ``groups`` and ``links`` for batches of an id and a text."""
    tokenizer, a_bytes = byte_level(byte_spec)
    pieces, b_bytes = word_pieces(piece_model)
    memory = WordMemory(lambda words: flat([e.ids for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)]))
    wide = len(b_bytes.lengths)
    for batch in batches:
        for row, _, offsets in text_blocks(batch.column(1), BLOCK):
            ids = batch.column(0).slice(row, len(offsets) - 1)
            texts = batch.column(1).slice(row, len(ids)).fill_null("").to_pylist()
            spaced = [f" {t}" if t else "" for t in texts]
            sides = []
            for (found, counts), table in ((memory.encode(spaced), a_bytes), (flat(pieces.encode(texts, num_threads=1)), b_bytes)):
                data, ends = table.join(found)
                bounds = ends[np.concatenate([[0], np.cumsum(counts)])].tolist()
                raw = data.tobytes()
                sides.append((found, counts, [raw[s:e] == t.encode() for s, e, t in zip(bounds, bounds[1:], spaced)]))
            whole = np.logical_and(sides[0][2], sides[1][2])  # where both sides give the text back
            (a, n_a), (b, n_b) = ((found[np.repeat(whole, counts)], np.where(whole, counts, 0)) for found, counts, _ in sides)
            a_ends, b_ends = (np.concatenate([[0], np.cumsum(t.lengths[i])]) for t, i in ((a_bytes, a), (b_bytes, b)))
            group = coalesce(a_ends, b_ends)
            n_groups = int(group.max(initial=-1)) + 1
            sizes = [np.bincount(g, minlength=n_groups) for g in (group[:len(a)], group[len(a):])]
            doc = np.repeat(np.arange(len(ids)), n_a)
            starts_group = np.concatenate([[True], np.diff(group[:len(a)]) > 0])[:len(a)]
            groups = pa.StructArray.from_arrays([id_lists(a, sizes[0]), id_lists(b, sizes[1])], ["a", "b"])
            at_a, at_b = overlaps(a_ends, b_ends)
            # one number stands for text, A id and B id
            links, times = np.unique((doc[at_a] * len(a_bytes.lengths) + a[at_a]) * wide + b[at_b], return_counts=True)
            pairs, link_b = np.divmod(links, wide)
            link_doc, link_a = np.divmod(pairs, len(a_bytes.lengths))
            met = pa.StructArray.from_arrays([pa.array(c.astype(np.int32)) for c in (link_a, link_b, times)], ["a", "b", "times"])
            cut = lambda rows, values: pa.ListArray.from_arrays(
                np.concatenate([[0], np.cumsum(np.bincount(rows, minlength=len(ids)))]).astype(np.int32), values)
            yield pa.record_batch([ids, pa.array(n_a), pa.array(n_b), cut(doc[starts_group], groups), cut(link_doc, met)],
                                  ["id", "n_a", "n_b", "groups", "links"])


def align_tokens(docs: DataFrame, byte_spec: str, piece_model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode each text with a byte-level tokenizer (A) and a piece tokenizer (B) and align the tokens.

    ``byte_spec`` and ``piece_model`` are the contents of their files. As B sets a space before
    each text, so does A. Returns ``id_col``, the numbers of tokens ``n_a`` and ``n_b``,
    ``groups`` (the shortest runs of A ids and B ids that cover the same bytes, in order) and
    ``links`` (the distinct pairs of ids that overlap somewhere, and how many ``times``).

    NULL and empty texts have no tokens; nor has a text that either side can't give back byte
    for byte, as one that holds U+2581. Rows may repeat; other columns are ignored.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        lambda b: align_batches(b, byte_spec, piece_model), f"`{id_col}` {kind}, n_a long, n_b long, groups array<struct<a: array<int>, b: array<int>>>, "
                                                            "links array<struct<a: int, b: int, times: int>>")


def pair_counts(links: DataFrame) -> DataFrame:
    """For each pair of ids, ``documents`` (how many rows link it) and ``best`` (no other pair of its A id is in more).

    ``links`` has ``a`` and ``b``, each pair once per document.
    """
    counted = links.groupBy("a", "b").agg(F.count("*").alias("documents"))
    most = counted.groupBy("a").agg(F.max("documents").alias("most"))
    return counted.join(most, "a").select("a", "b", "documents", (F.col("documents") == F.col("most")).alias("best"))


def score_alignment(spark: SparkSession, aligned: DataFrame) -> DataFrame:
    """``aligned`` with ``n_best`` and ``count_sum`` in place of ``links``.

    ``n_best`` counts the links whose pair is the most common one of its A id in the corpus,
    ties included, and ``count_sum`` adds up in how many documents each link's pair is.
    """
    aligned = stage(spark, aligned.withColumn("_row", F.monotonically_increasing_id()), "aligned-texts")
    links = aligned.select("_row", F.explode("links").alias("link")).select("_row", "link.*")
    counts = stage(spark, pair_counts(links), "pair-counts")
    scores = links.join(sent_if_small(counts), ["a", "b"]).groupBy("_row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("documents")).alias("count_sum"))
    return aligned.drop("links").join(scores, "_row", "left").drop("_row").fillna(0, ["n_best", "count_sum"])
