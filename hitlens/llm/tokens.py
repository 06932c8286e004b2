"""Token ids and their bytes, for tokenizers that run inside tasks over Arrow batches."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa

#: Bytes of text encoded, or tokens decoded, at a time.
BLOCK = 1 << 18
#: Words that a task remembers before it starts afresh.
MEMORY = 300_000
#: The split patterns of byte-level tokenizers always part a text before a space that a word follows.
WORDS = re.compile(r"(?= \S)").split


def byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in byte-level vocabularies: printable Latin-1 for itself, the others from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


def flat(lists: Sequence[Sequence[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All ids end to end, and their number per list."""
    counts = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter(chain.from_iterable(lists), np.int32, int(counts.sum())), counts


class TokenBytes:
    """The bytes of every token id, end to end in one array."""

    def __init__(self, tokens: Sequence[bytes]):
        self.lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def join(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes that ``ids`` stand for, and where each token ends in them (a leading 0 included)."""
        sizes = self.lengths[ids]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        return self.bytes[np.repeat(self.starts[ids] - ends[:-1], sizes) + np.arange(ends[-1])], ends


class WordMemory:
    """Encodes texts word by word, and each distinct word once.

    ``encode_words`` gives the ids of a list of distinct words end to end, and their number
    per word. What is remembered is dropped once it passes :data:`MEMORY` words.
    """

    def __init__(self, encode_words: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        self.encode_words = encode_words
        self.forget()

    def forget(self) -> None:
        self.known, self.ids, self.counts = {}, np.zeros(0, np.int32), np.zeros(0, np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts end to end, and their number per text."""
        if len(self.known) > MEMORY:
            self.forget()
        split = [WORDS(text) for text in texts]
        words = list(chain.from_iterable(split))
        new = [w for w in dict.fromkeys(words) if w not in self.known]
        if new:
            ids, counts = self.encode_words(new)
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.ids, self.counts = np.concatenate([self.ids, ids]), np.concatenate([self.counts, counts])
        which = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        sizes = self.counts[which]
        total = np.concatenate([[0], np.cumsum(sizes)])
        starts = (np.cumsum(self.counts) - self.counts)[which]
        ends = np.cumsum([0, *map(len, split)])
        return self.ids[np.repeat(starts - total[:-1], sizes) + np.arange(total[-1])], np.diff(total[ends])


def id_lists(ids: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """An Arrow column with one list per row, cut from ``ids``."""
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32), pa.array(ids))


def list_blocks(column: pa.ListArray, tokens: int = BLOCK) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a column of id lists into blocks of whole rows: (first row, ids, row bounds). NULL counts as empty."""
    bounds = np.concatenate([[0], np.cumsum(pa.compute.list_value_length(column).fill_null(0).to_numpy(zero_copy_only=False))])
    ids, row = column.flatten().to_numpy(zero_copy_only=False), 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + tokens, "right")) - 1)
        yield row, ids[bounds[row]:bounds[end]], bounds[row:end + 1] - bounds[row]
        row = end
