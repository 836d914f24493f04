"""Counts that describe the form of lines and texts, computed for a block at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tickerlake.llm.words import (Words, covered, inside, mix, split_lines, split_words,
                                  window_hashes, word_hashes)

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5


def _byte_set(values: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(values)] = True
    return table


_SYMBOL = _byte_set(SYMBOLS)
_UPPER = _byte_set(bytes(range(0x41, 0x5B)))
_LETTER = _byte_set(bytes([*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC0, 0x100)]))
_DIGIT = _byte_set(b"0123456789")
_CHAR = ~_byte_set(bytes(range(0x80, 0xC0)))  # first bytes of code points


def _sums(flags: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    total = np.append(0, np.cumsum(flags))
    return total[end] - total[start]


class Shape:
    """Words and lines of a block of texts, with the counts that quality rules use.

    Arrays named ``line_*`` have an entry per line with a word, the others per text.
    """

    def __init__(self, texts: pa.Array) -> None:
        self.words: Words = split_words(texts)
        self.lines: Words = split_lines(texts)
        words, lines, data = self.words, self.lines, self.words.data
        hashes = word_hashes(words)
        texts_at = words.first[:-1], words.first[1:]

        self.n_words = words.counts
        chars = _sums(_CHAR[data], words.start, words.end)
        self.word_chars = _sums(chars, *texts_at)
        self.n_symbols = _sums(_SYMBOL[data], words.offsets[:-1], words.offsets[1:])

        same_line = mix(word_hashes(lines) ^ mix(lines.owner().astype(np.uint64)))
        first = np.unique(same_line, return_index=True)[1]
        self.line_repeated = np.ones(len(same_line), dtype=bool)
        self.line_repeated[first] = False
        self.n_dup_lines = _sums(self.line_repeated, lines.first[:-1], lines.first[1:])

        window = window_hashes(hashes, REPEAT_WINDOW)
        at = np.flatnonzero(inside(words, REPEAT_WINDOW)[:len(window)])
        window = mix(window[at] ^ mix(words.owner()[at].astype(np.uint64)))
        order = np.argsort(window)
        equal = window[order][1:] == window[order][:-1]
        again = at[order[np.append(equal, False) | np.append(False, equal)]] if len(at) else at
        repeated = covered(again, REPEAT_WINDOW, len(words.start))
        self.n_repeat_words = _sums(repeated, *texts_at)

        begin, stop = (np.searchsorted(words.start, x) for x in (lines.start, lines.end))
        self.line_words = stop - begin
        follows = np.append(False, hashes[1:] == hashes[:-1])
        size = np.maximum(lines.end - lines.start, 1)
        letters = np.maximum(_sums(_LETTER[data], lines.start, lines.end), 1)
        self.line_shares = np.stack([
            _sums(_SYMBOL[data], lines.start, lines.end) / self.line_words,
            _sums(_UPPER[data], lines.start, lines.end) / letters,
            _sums(_DIGIT[data], lines.start, lines.end) / size,
            _sums(follows, begin, stop) / self.line_words,
            _sums(repeated, begin, stop) / self.line_words], axis=1)
