"""Vectorised words and hashes over Arrow text columns, for code that runs inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)

FOLD_CASE = np.arange(256, dtype=np.uint8)
FOLD_CASE[ord("A"):ord("Z") + 1] += 32
NOT_BLANK = np.ones(256, bool)
NOT_BLANK[[0x20, *range(0x09, 0x0E)]] = False


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into blocks of whole rows: (first row, UTF-8 bytes, row offsets).

    NULL counts as empty. A block holds about ``block_bytes``, or one longer text.
    """
    texts = column.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1)
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def word_spans(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and rows of the maximal runs of word bytes; no word spans two rows."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = in_word[data]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    starts = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    starts[edges] = inside[1:-1][edges]
    ends[edges - 1] = inside[1:-1][edges - 1]
    starts = np.flatnonzero(starts)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(offsets, starts, "right") - 1


def span_hashes(data: np.ndarray, *spans: tuple[np.ndarray, np.ndarray]) -> list[np.ndarray]:
    """64-bit hashes of the bytes of each span, from one running sum over the block.

    The sum weighs byte i by a power of an odd base; the difference of two sums, taken
    back to position 0 by the inverse power, depends on the span's bytes alone.
    """
    global _powers
    if len(_powers[0]) <= len(data):
        size = max(len(data) + 1, BLOCK_BYTES + 1)
        inverse = pow(_BASE, -1, 1 << 64)
        _powers = tuple(np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size, b & _MASK, np.uint64)]))
                        for b in (_BASE, inverse))
    power, inverse = _powers
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:len(data)], out=total[1:])
    return [mix((total[e] - total[s]) * inverse[s] + (e - s).astype(np.uint64)) for s, e in spans]


def row_bounds(rows: np.ndarray, n: int) -> np.ndarray:
    """Where the items of each of ``n`` rows begin in an array sorted by row (n + 1 bounds)."""
    return np.searchsorted(rows, np.arange(n + 1))


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's word shingles, one array per row.

    Words are runs without white space, A-Z in lower case. A text of fewer than ``size``
    words has one shingle, its whole sequence; a text without words has none.
    """
    factors = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    for _, data, offsets in text_blocks(column):
        data = FOLD_CASE[data]
        starts, ends, rows = word_spans(data, offsets, NOT_BLANK)
        words, = span_hashes(data, (starts, ends))
        bounds = row_bounds(rows, len(offsets) - 1)
        whole = np.zeros(max(0, len(words) - size + 1), np.uint64)
        for k in range(size):
            whole += words[k:k + len(whole)] * factors[k]
        whole = mix(whole)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if b - a >= size:
                yield np.unique(whole[a:b - size + 1])
            elif b > a:
                yield mix(np.sum(words[a:b] * factors[:b - a], keepdims=True, dtype=np.uint64) + np.uint64(b - a))
            else:
                yield np.zeros(0, np.uint64)
