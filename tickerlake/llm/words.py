"""Whole texts of an Arrow batch as flat numpy arrays of words.

Every function here works on all texts of a block at once, so a task spends no
Python step per word.  Blocks are cut by bytes: memory follows the block size
(or the longest single text), not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

# Words are maximal runs of anything but space and the control characters 9 to 13.
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

# One random 64-bit value per (position in the word modulo 64, byte); positions
# beyond 64 are scaled by powers of an odd number.
_TABLE = np.random.Generator(np.random.PCG64(20240607)).integers(
    0, 1 << 64, size=64 * 256, dtype=np.uint64)
_ODD = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Words:
    """Words of consecutive texts.

    ``start``/``end`` are byte offsets into ``data``; ``first[i]:first[i + 1]``
    are the words of text ``i``.
    """

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owner(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def string_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and offsets of a string array; null texts are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[at[0]:at[-1]], at - at[0]


def blocks(batch: pa.RecordBatch, column: str = "text",
           limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch holding about ``limit`` text bytes (one text at least)."""
    if not batch.num_rows:
        return
    _, offsets = string_buffers(batch.column(column))
    row = 0
    while row < batch.num_rows:
        stop = int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1
        stop = min(max(stop, row + 1), batch.num_rows)
        yield batch.slice(row, stop - row)
        row = stop


def split_words(texts: pa.Array) -> Words:
    """Find the words of every text."""
    data, offsets = string_buffers(texts)
    word = ~_IS_SPACE[data]
    begins, ends = word.copy(), word.copy()
    begins[1:] &= ~word[:-1]
    ends[:-1] &= ~word[1:]
    # Neighbouring texts touch in the buffer: cut words at text boundaries too.
    cuts = offsets[:-1][np.diff(offsets) > 0]
    begins[cuts] = word[cuts]
    cuts = cuts[cuts > 0]
    ends[cuts - 1] = word[cuts - 1]
    start = np.flatnonzero(begins)
    return Words(data, offsets, start, np.flatnonzero(ends) + 1,
                 np.searchsorted(start, offsets))


def split_lines(texts: pa.Array) -> Words:
    """Find the lines that hold a word, as if each were one long word."""
    words = split_words(texts)
    data, offsets = words.data, words.offsets
    breaks = np.flatnonzero(data == 0x0A)
    # A line begins at a text's start or behind a line feed, and ends before the next.
    start = np.union1d(offsets[:-1], breaks + 1)
    start = start[start < len(data)]
    end = np.minimum(np.append(breaks, len(data))[np.searchsorted(breaks, start)],
                     offsets[np.searchsorted(offsets, start, side="right")])
    filled = np.searchsorted(words.start, start) < np.searchsorted(words.start, end)
    start, end = start[filled], end[filled]
    return Words(data, offsets, start, end, np.searchsorted(start, offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(words: Words, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each word's bytes; ``lower`` ignores the case of A-Z."""
    if not len(words.start):
        return np.zeros(0, dtype=np.uint64)
    data = words.data
    if lower:
        data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    length = words.end - words.start
    # Byte positions of all words, without the white space between them.
    begin = np.cumsum(length) - length
    within = np.arange(int(length.sum())) - np.repeat(begin, length)
    byte = data[np.repeat(words.start, length) + within]
    value = _TABLE[((within & 63) << 8) | byte]
    if length.max() > 64:
        value = value * (_ODD ** (within >> 6).astype(np.uint64))
    return mix(np.add.reduceat(value, begin) + length.astype(np.uint64))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every ``size`` consecutive values (windows may cross texts).

    Hashes of 1, 2, 4, ... values are joined as the bits of ``size`` ask for.
    """
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    total, done = np.zeros(count, dtype=np.uint64), 0
    part, width = hashes, 1
    while done < size:
        if size & width:
            total = total * _ODD ** np.uint64(width) + part[done:done + count]
            done += width
        if done < size:
            part = part[:-width] * _ODD ** np.uint64(width) + part[width:]
            width *= 2
    return mix(total + np.uint64(size))


def inside(words: Words, size: int) -> np.ndarray:
    """Whether the window of ``size`` words from each word ends in the same text."""
    left = np.repeat(words.first[1:], words.counts) - np.arange(len(words.start))
    return left >= size


def covered(starts: np.ndarray, lengths: np.ndarray | int, total: int) -> np.ndarray:
    """Flags of the ``total`` words lying in spans given by start and length."""
    change = np.bincount(starts, minlength=total + 1)
    change -= np.bincount(starts + lengths, minlength=total + 1)
    return np.cumsum(change[:-1]) > 0
