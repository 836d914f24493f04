"""Packing of tokenised documents into training sequences of several context sizes.

Each document goes to the smallest context size (tier) that holds it; of one longer than
the largest size, whole windows are cut off first.  Tiers are packed from the largest
down: the longest document left opens a window, and the longest documents that still fit,
mostly from shorter tiers, fill the gap behind it.  When none fits, the longest one left
is cut to fill the gap exactly, and its rest goes back to the tier of its new length.
What remains at the end is laid out in windows of falling powers of two, so that no
window needs padding.

Windows of one size are dealt into step groups of equal token counts, those with the most
attention work (the sum of squared piece lengths) spread evenly over the groups.

A task packs what it reads, in lots of a bounded number of tokens, so that texts are
tokenised once and cross the network never.
"""

from __future__ import annotations

import os
import re
from array import array
from bisect import bisect_right, insort
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm.store import read_table
from tickerlake.llm.words import blocks

#: Context sizes in tokens, each a power of two.
TIERS = (256, 512, 1024, 2048)
#: Id put behind every document.
END_ID = 1
#: Tokens of one training step.
STEP_TOKENS = 65_536
#: Tokens packed at once by a task, beyond a single document.
LOT_TOKENS = 1 << 22
#: Pieces of text whose ids a task remembers.
KNOWN_PIECES = 1_000_000
#: Sequence numbers of each task begin at a multiple of this.
TASK_SPAN = 1 << 40

_PLACES = ("start long, length long, ids binary, doc_tokens long, sequence_id long, "
           "offset long, window int, step long")


def _packed(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


class _Memory(dict):
    """Values of a function, computed once for each key."""

    def __init__(self, function: Callable) -> None:
        self.function = function

    def __missing__(self, key):
        value = self[key] = self.function(key)
        return value


class Encoder:
    """Ids of whole texts as little-endian 32-bit numbers.

    For tokenizers that drop white space and part letters from marks.  Texts can then be
    encoded between white space, each distinct piece only once.  A piece of Latin letters
    with marks around them goes straight to the vocabulary, part by part, spelt as the
    tokenizer spells each of its characters.
    """

    LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
    MARKS = "-.,;:!?\"()*$%&#=/+"
    PLAIN = re.compile(f"([{MARKS}]*)([{LETTERS}]*)([{MARKS}]*)")

    def __init__(self, model: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        from tokenizers import Tokenizer
        self.tokenizer = tokenizer = Tokenizer.from_str(model)
        plain = [chr(code) for code in range(33, 256) if self.PLAIN.fullmatch(chr(code))]
        self.spelt = str.maketrans({char: tokenizer.pre_tokenizer.pre_tokenize_str(
            tokenizer.normalizer.normalize_str(char))[0][0] for char in plain})
        self.parts, self.pieces = _Memory(self._part), _Memory(self._piece)
        probe = "Plain WORDS,  (and)\nmarks...?! " + " ".join(plain)
        if self([probe.encode()])[0] != self._whole(probe):
            raise ValueError("the tokenizer does not part texts at white space and marks")

    def _whole(self, text: str) -> bytes:
        return _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _part(self, part: str) -> bytes:
        """Ids of a run of letters or of marks, which may be empty."""
        return _packed([it.id for it in self.tokenizer.model.tokenize(part.translate(self.spelt))])

    def _piece(self, piece: bytes) -> bytes:
        """Ids of what stands between white space."""
        text = piece.decode()
        plain = self.PLAIN.fullmatch(text)
        return b"".join(map(self.parts.__getitem__, plain.groups())) if plain else self._whole(text)

    def __call__(self, texts: list[bytes]) -> list[bytes]:
        if len(self.pieces) > KNOWN_PIECES:
            self.parts.clear()
            self.pieces.clear()
        return [b"".join(map(self.pieces.__getitem__, text.split())) for text in texts]


class _Rests:
    """Parts of documents that have no place yet, by length."""

    def __init__(self) -> None:
        self.lengths: list[int] = []
        self.parts: dict[int, list[tuple[int, int]]] = {}

    def add(self, length: int, doc: int, start: int) -> None:
        if length not in self.parts:
            insort(self.lengths, length)
            self.parts[length] = []
        self.parts[length].append((doc, start))

    def take(self, room: int) -> tuple[int, int, int] | None:
        """Remove the longest part of at most ``room`` tokens: (doc, start, length)."""
        at = bisect_right(self.lengths, room) - 1
        if at < 0:
            return None
        length = self.lengths[at]
        doc, start = self.parts[length].pop()
        if not self.parts[length]:
            del self.parts[length], self.lengths[at]
        return doc, start, length

    def cut(self, room: int) -> tuple[int, int, int]:
        """The first ``room`` tokens of the longest part, which stays without them."""
        doc, start, length = self.take(self.lengths[-1])
        self.add(length - room, doc, start + room)
        return doc, start, room


def _falling_windows(parts: list[tuple[int, int, int]]) -> Iterator[tuple[int, list]]:
    """The parts in windows of falling powers of two, each full."""
    left = sum(length for _, _, length in parts)
    parts = parts[::-1]
    while left:
        size = room = 1 << (left.bit_length() - 1)
        window = []
        while room:
            doc, start, length = parts.pop()
            if length > room:
                parts.append((doc, start + room, length - room))
                length = room
            window.append((doc, start, length))
            room -= length
        yield size, window
        left -= size


def pack_lot(lengths: list[int], tiers: tuple[int, ...] = TIERS
             ) -> list[tuple[int, list[tuple[int, int, int]]]]:
    """Full windows (size, parts) for documents of the given lengths.

    A part is (document, start, length); parts follow each other without gaps.
    """
    longest, windows, rests = max(tiers), [], _Rests()
    for doc, length in enumerate(lengths):
        whole = length - length % longest
        windows += [(longest, [(doc, start, longest)]) for start in range(0, whole, longest)]
        if length > whole:
            rests.add(length - whole, doc, whole)
    while rests.lengths:
        size = min(tier for tier in tiers if tier >= rests.lengths[-1])
        parts = [rests.take(size)]
        room = size - parts[0][2]
        while room and rests.lengths:
            parts.append(rests.take(room) or rests.cut(room))
            room -= parts[-1][2]
        windows += _falling_windows(parts) if room else [(size, parts)]
    return windows


def step_groups(windows: list[tuple[int, list]], step_tokens: int = STEP_TOKENS) -> list[int]:
    """Step group of each window: one size and ``step_tokens`` tokens to a full group.

    By falling attention work, windows are dealt to the groups there and back.
    """
    groups, first = [0] * len(windows), 0
    for size in sorted({size for size, _ in windows}):
        mine = [i for i, window in enumerate(windows) if window[0] == size]
        mine.sort(key=lambda i: -sum(length ** 2 for _, _, length in windows[i][1]))
        count = -(-len(mine) * size // step_tokens)
        for turn, i in enumerate(mine):
            lap, place = divmod(turn, count)
            groups[i] = first + (count - 1 - place if lap % 2 else place)
        first += count
    return groups


def _pack(model: str, tiers: tuple[int, ...], lot_tokens: int, end: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = Encoder(model), TaskContext.get().partitionId() * TASK_SPAN
        ids, doc_ids, held, sequence, step = [], [], 0, task, task

        def placed() -> pa.RecordBatch:
            nonlocal sequence, step
            windows = pack_lot([len(it) // 4 for it in ids], tiers)
            groups = step_groups(windows)
            rows = []
            for number, (size, parts) in enumerate(windows):
                offset = 0
                for doc, start, length in parts:
                    rows.append((doc, start, length, ids[doc][4 * start:4 * (start + length)],
                                 len(ids[doc]) // 4, sequence + number, offset, size,
                                 step + groups[number]))
                    offset += length
            sequence, step = sequence + len(windows), step + max(groups) + 1
            doc, start, length, piece, tokens, number, offset, size, group = zip(*rows)
            return pa.record_batch([
                pa.chunked_array(doc_ids).combine_chunks().take(pa.array(doc)), pa.array(start),
                pa.array(length), pa.array(piece, pa.binary()), pa.array(tokens), pa.array(number),
                pa.array(offset), pa.array(size, pa.int32()), pa.array(group)],
                names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset",
                       "window", "step"])

        for batch in batches:
            for part in blocks(batch):
                texts = part.column("text").cast(pa.large_binary()).fill_null(b"").to_pylist()
                ids += [found + end for found in encoder(texts)]
                doc_ids.append(part.column("doc_id"))
                held += sum(map(len, ids[-len(texts):])) // 4
                if held >= lot_tokens:
                    yield placed()
                    ids, doc_ids, held = [], [], 0
        if ids:
            yield placed()
    return run


def pack_tokens(docs: DataFrame, model: str, tiers: tuple[int, ...] = TIERS,
                end_id: int = END_ID, lot_tokens: int = LOT_TOKENS) -> DataFrame:
    """Pieces of all documents in full windows of power-of-two sizes.

    ``model`` is the text of a tokenizer file that drops white space.  Returns ``doc_id,
    start, length, ids, doc_tokens, sequence_id, offset, window, step``: tokens ``start``
    to ``start + length`` of the document, given in ``ids`` as little-endian 32-bit
    numbers, lie at ``offset`` of the sequence, whose size is ``window``.  ``end_id``
    closes every document; null and empty texts consist of it alone.  Rows are packed by
    themselves, also those that share a ``doc_id`` or have none.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        _pack(model, tuple(tiers), lot_tokens, np.array(end_id, dtype="<u4").tobytes()),
        f"doc_id {id_type}, {_PLACES}")


def corpus_context_tiers(spark: SparkSession, data_dir: str,
                         tokenizer: str | None = None) -> DataFrame:
    """Place of every piece of every document in the packed sequences, with a checksum.

    ``tokenizer`` is the tokenizer's file; by default ``word_bpe_49k.json`` in the folder
    that the environment variable TOKENIZER_DIR names.  Only the driver reads it.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        model = file.read()
    return pack_tokens(read_table(spark, data_dir, "documents"), model).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset", "window", "step")
