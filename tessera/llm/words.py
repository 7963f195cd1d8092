"""Word hashes of whole texts, computed with NumPy over the UTF-8 bytes of an Arrow column.

A word is a run of bytes that a *word class* keeps; upper-case ASCII letters
count as lower case. A word's 64-bit hash depends only on its bytes, so equal
words have equal hashes in every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_RANDOM = np.random.default_rng(20_240_501)
_LETTER = _RANDOM.integers(0, 2**64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_BLOCK = 1 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Everything but space, tab, line feed, vertical tab, form feed and carriage return.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[32, *range(9, 14)]] = False

#: ASCII letters and digits, and every byte of a character beyond ASCII.
LETTERS_AND_DIGITS = np.zeros(256, bool)
LETTERS_AND_DIGITS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def _powers(base: int) -> np.ndarray:
    steps = np.full(_BLOCK, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


_UP, _DOWN = _powers(_BASE), _powers(pow(_BASE, -1, 2**64))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text starts (one entry more than texts); null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    starts = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[starts[0] : starts[-1]], starts - starts[0]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values, so that sums of hashes spread evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_words(data: np.ndarray, starts: np.ndarray, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words start among them.

    Works in blocks of a mebibyte, so that memory follows the texts' own size.
    """
    inside = kept[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[starts] = True
    first = np.flatnonzero(inside & (edge[:-1] | ~np.concatenate(([False], inside[:-1]))))
    last = np.flatnonzero(inside & (edge[1:] | ~np.concatenate((inside[1:], [False])))) + 1
    hashes = np.empty(len(first), np.uint64)
    at = 0
    while at < len(first):
        # as many whole words as fit a block; a longer word is hashed piece by piece
        end = max(int(np.searchsorted(last, first[at] + _BLOCK, "right")), at + 1)
        low, high = first[at], last[end - 1]
        if high - low > _BLOCK:
            value = 0
            for piece in range(low, high, _BLOCK):
                part = _LETTER[LOWER[data[piece : min(piece + _BLOCK, high)]]]
                value = (value * 31 + int(np.sum(part * _UP[: len(part)], dtype=np.uint64))) % 2**64
            hashes[at] = value
        else:
            sums = np.zeros(high - low + 1, np.uint64)
            np.cumsum(_LETTER[LOWER[data[low:high]]] * _UP[: high - low], out=sums[1:])
            a, b = first[at:end] - low, last[at:end] - low
            hashes[at:end] = (sums[b] - sums[a]) * _DOWN[a]
        at = end
    return mix(hashes), np.searchsorted(first, starts)


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` words; of the whole text if it has fewer words, but not none."""
    width = min(width, len(words))
    if width == 0:
        return words
    total = np.zeros(len(words) - width + 1, np.uint64)
    for k in range(width):
        total = total * np.uint64(0xD6E8FEB86659FD93) + words[k : k + len(total)]
    return mix(total + np.uint64(width))


def distinct(hashes: np.ndarray) -> np.ndarray:
    """The different values in ascending order."""
    ordered = np.sort(hashes)
    return ordered[np.concatenate((ordered[:1] == ordered[:1], ordered[1:] != ordered[:-1]))]


def blocks(batches: Iterator[pa.RecordBatch], column: str, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in slices whose texts fill about ``size`` bytes, so that buffers stay small."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        ends = utf8(batch[column])[1][1:]
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            end = max(int(np.searchsorted(ends, before + size, "right")), at + 1)
            yield batch.slice(at, end - at)
            at = end
