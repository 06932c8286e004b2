"""Byte-level BPE over whole partitions, equal to the ``tokenizers`` library id for id."""

from __future__ import annotations

import heapq
import json
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from hitlens.llm.arrays import text_blocks
from hitlens.llm.tokens import BLOCK, TokenBytes, WordMemory, byte_letters, id_lists, list_blocks

#: How byte-level vocabularies split text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class Vocabulary:
    """Merge ranks and token bytes of a ``tokenizers`` JSON file of the byte-level BPE kind."""

    def __init__(self, spec: str):
        spec = json.loads(spec)
        letters, ids = byte_letters(), spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.byte_ids = [0] * 256
        texts = [b""] * (1 + max([*ids.values(), *self.special.values()]))
        for token, i in ids.items():
            if token not in self.special:
                texts[i] = bytes(letters[c] for c in token)
        for c, b in letters.items():
            self.byte_ids[b] = ids[c]
        for token, i in self.special.items():
            texts[i] = token.encode()
        self.merges = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            a, b = pair if isinstance(pair, list) else pair.split(" ")
            self.merges[ids[a], ids[b]] = rank, ids[a + b]
        self.tokens = TokenBytes(texts)
        self.split = regex.compile(SPLIT).findall
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")").split if self.special else None

    def encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all pieces end to end, and their number per piece.

        An index maps each pair of neighbours to all places where it stands in any piece. The
        pair of lowest rank is merged everywhere at once, from left to right; this moves only
        the entries of the pairs beside it. -1 marks ends of pieces, -2 tokens merged away.
        """
        token, ends = [-1], [1]
        for p in pieces:
            token += [self.special[p]] if p in self.special else map(self.byte_ids.__getitem__, p.encode())
            token.append(-1)
            ends.append(len(token))
        after, before = list(range(1, len(token) + 1)), list(range(-1, len(token) - 1))
        places, merges = defaultdict(list), self.merges
        for i, pair in enumerate(zip(token, token[1:])):
            if pair in merges:
                places[pair].append(i)
        active = [(merges[p][0], p) for p in places]
        heapq.heapify(active)
        while active:
            _, pair = heapq.heappop(active)
            left, right = pair
            merged = merges[pair][1]
            for i in sorted(places.pop(pair)):
                j = after[i]
                if token[i] != left or token[j] != right:
                    continue  # one of the two is part of another token by now
                k = after[j]
                token[i], token[j], after[i], before[k] = merged, -2, k, i
                for at, new in ((before[i], (token[before[i]], merged)), (i, (merged, token[k]))):
                    if new in merges:
                        if new not in places:
                            heapq.heappush(active, (merges[new][0], new))
                        places[new].append(at)
        token = np.array(token, np.int32)
        kept = np.cumsum(token >= 0)[np.array(ends) - 1]
        return token[token >= 0], np.diff(kept)


    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words end to end, and their number per word. Strings of special tokens become these tokens."""
        pieces, ends = [], [0]
        for word in words:
            for part in self.cut(word) if self.cut and "<" in word else (word,):
                pieces += [part] if part in self.special else self.split(part)
            ends.append(len(pieces))
        ids, counts = self.encode_pieces(pieces)
        return ids, np.diff(np.concatenate([[0], np.cumsum(counts)])[ends])


@lru_cache(maxsize=2)
def vocabulary(tokenizer: str) -> Vocabulary:
    """The vocabulary of a tokenizer file; a worker builds it once."""
    return Vocabulary(tokenizer)


def encode_batches(batches: Iterator[pa.RecordBatch], tokenizer: str) -> Iterator[pa.RecordBatch]:
    """``id`` and ``ids`` for batches of an id and a text."""
    memory = WordMemory(vocabulary(tokenizer).encode_words)
    for batch in batches:
        for row, _, offsets in text_blocks(batch.column(1), BLOCK):
            texts = batch.column(1).slice(row, len(offsets) - 1)
            yield pa.record_batch([batch.column(0).slice(row, len(texts)), id_lists(*memory.encode(texts.fill_null("").to_pylist()))], ["id", "ids"])


def decode_batches(batches: Iterator[pa.RecordBatch], tokenizer: str) -> Iterator[pa.RecordBatch]:
    """``id``, ``ids`` and ``text`` for batches of an id and token ids."""
    tokens = vocabulary(tokenizer).tokens
    for batch in batches:
        for row, ids, bounds in list_blocks(batch.column(1)):
            data, ends = tokens.join(ids)
            ends, data = ends[bounds].tolist(), data.tobytes()
            texts = [data[a:b].decode("utf-8", "replace") for a, b in zip(ends, ends[1:])]
            yield pa.record_batch([*batch.slice(row, len(texts)).columns, pa.array(texts, pa.string())], ["id", "ids", "text"])


def encode(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``ids``, the token ids of each whole text.

    ``tokenizer`` is the content of a byte-level BPE file of the ``tokenizers`` library; the
    ids are those that library gives without adding special tokens. Strings of special tokens
    inside a text become these tokens. NULL and empty texts have no ids. Rows may repeat.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(lambda b: encode_batches(b, tokenizer), f"`{id_col}` {kind}, ids array<int>")


def decode(encoded: DataFrame, tokenizer: str, id_col: str = "doc_id") -> DataFrame:
    """``encoded`` (``id_col`` and ``ids``) with ``text``, the text that the ids stand for.

    Special tokens give their strings. Bytes that are not UTF-8, as in cut-off id lists,
    become replacement characters. NULL ids give an empty text.
    """
    kind = encoded.schema[id_col].dataType.simpleString()
    return encoded.select(id_col, "ids").mapInArrow(lambda b: decode_batches(b, tokenizer), f"`{id_col}` {kind}, ids array<int>, text string")


def round_trip(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode and decode every text in one pass: ``id_col``, ``ids`` and the decoded ``text``."""
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(lambda b: decode_batches(encode_batches(b, tokenizer), tokenizer),
                                                    f"`{id_col}` {kind}, ids array<int>, text string")
