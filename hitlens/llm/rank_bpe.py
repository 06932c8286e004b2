"""Byte-level BPE from a file of token ranks, run by the ``tokenizers`` library, with character offsets."""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from hitlens.llm.arrays import text_blocks
from hitlens.llm.tokens import BLOCK, TokenBytes, WordMemory, byte_letters, flat, id_lists, list_blocks

#: How these vocabularies split a text; no token reaches over such a piece.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@lru_cache(maxsize=2)
def load_ranks(ranks: str, split: str = SPLIT) -> tuple[Tokenizer, TokenBytes]:
    """A tokenizer and its token bytes from lines of a base64 token and its rank, which is also its id.

    Ranks say which neighbours merge first, but not from which two parts a token is made. So
    every way to part a token into two others becomes a merge, ordered by the whole's rank.
    """
    ids = {base64.b64decode(token): int(rank) for token, rank in map(str.split, ranks.splitlines()) if token}
    letter = {byte: c for c, byte in byte_letters().items()}
    names = {token: "".join(map(letter.__getitem__, token)) for token in ids}
    merges = [(names[token[:i]], names[token[i:]]) for token in sorted(ids, key=ids.get)
              for i in range(1, len(token)) if token[:i] in ids and token[i:] in ids]
    tokenizer = Tokenizer(models.BPE(vocab={names[t]: i for t, i in ids.items()}, merges=merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.Split(Regex(split), "isolated"),
                                                       pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    tokens = [b""] * (max(ids.values()) + 1)
    for token, i in ids.items():
        tokens[i] = token
    return tokenizer, TokenBytes(tokens)


def character_starts(data: np.ndarray, offsets: np.ndarray, ends: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The character in which each token starts, counted from 0 in its own text.

    ``data`` holds UTF-8 texts cut at ``offsets``, and ``ends`` the ends of tokens that cover
    it without gaps. A token that starts inside a character counts from that character.
    """
    character = np.cumsum((data & 0xC0) != 0x80, dtype=np.int32)
    before = np.concatenate([[0], character])[offsets[:-1]]
    return character[ends[:-1]] - 1 - np.repeat(before, counts).astype(np.int32)


def encode_batches(batches: Iterator[pa.RecordBatch], ranks: str, split: str = SPLIT) -> Iterator[pa.RecordBatch]:
    """``id``, ``ids`` and ``starts`` for batches of an id and a text."""
    tokenizer, tokens = load_ranks(ranks, split)
    memory = WordMemory(lambda words: flat([e.ids for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)]))
    for batch in batches:
        for row, data, offsets in text_blocks(batch.column(1), BLOCK):
            n = len(offsets) - 1
            ids, counts = memory.encode(batch.column(1).slice(row, n).fill_null("").to_pylist())
            starts = character_starts(data, offsets, np.concatenate([[0], np.cumsum(tokens.lengths[ids])]), counts)
            yield pa.record_batch([batch.column(0).slice(row, n), id_lists(ids, counts), id_lists(starts, counts)], ["id", "ids", "starts"])


def decode_batches(batches: Iterator[pa.RecordBatch], ranks: str) -> Iterator[pa.RecordBatch]:
    """The batches with ``data``, the bytes that ``ids`` (their second column) stand for."""
    tokens = load_ranks(ranks)[1]
    for batch in batches:
        for row, ids, bounds in list_blocks(batch.column(1)):
            data, ends = tokens.join(ids)
            column = pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(ends[bounds].astype(np.int32)), pa.py_buffer(data)])
            part = batch.slice(row, len(bounds) - 1)
            yield pa.record_batch([*part.columns, column], [*part.schema.names, "data"])


def encode(docs: DataFrame, ranks: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``ids`` (the token ids of each whole text) and ``starts`` (the character in which each token starts).

    ``ranks`` is the content of a rank file. Each piece of the split pattern is merged by
    itself; there are no special tokens, so their strings are ordinary text. NULL and empty
    texts have no ids. Rows may repeat; other columns are ignored.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(lambda b: encode_batches(b, ranks), f"`{id_col}` {kind}, ids array<int>, starts array<int>")


def decode(encoded: DataFrame, ranks: str, id_col: str = "doc_id") -> DataFrame:
    """``id_col``, ``ids`` and ``data``, the bytes that the ids stand for; cast to string they are the text.

    Tokens may hold parts of characters, so ids cut off in the middle may give bytes that are
    no valid UTF-8. NULL ids give no bytes.
    """
    kind = encoded.schema[id_col].dataType.simpleString()
    return encoded.select(id_col, "ids").mapInArrow(lambda b: decode_batches(b, ranks), f"`{id_col}` {kind}, ids array<int>, data binary")


def round_trip(docs: DataFrame, ranks: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text and decode it again in one pass: ``id_col``, ``ids``, ``starts`` and ``data``."""
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(lambda b: decode_batches(encode_batches(b, ranks), ranks),
                                                    f"`{id_col}` {kind}, ids array<int>, starts array<int>, data binary")
