"""Packing of documents into training sequences of a fixed number of tokens.

Conflict-constrained best fit: a sequence holds at most one document of a source and
at most one of a group of copies.  Open sequences are ordered by the room they have
left and carry a bitmap of the sources and groups they hold.  For each document, from
the longest down, the search starts at the tightest room that fits and goes on until
a sequence has no conflict.  Documents are dealt into batches of bounded size, which
are packed independently.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter, defaultdict

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm.near_copies import near_copies
from tickerlake.llm.store import read_table

SEQUENCE_TOKENS = 4096
BATCH_ROWS = 10_000
LOT_ROWS = 100
#: Words per shingle when near copies are looked for.
SHINGLE_WORDS = 5

_PLACES = ("doc_id long, piece int, start long, length long, sequence string, "
           "at long")


def word_count(text: Column) -> Column:
    """Length of a text in words."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


class _Open:
    """Open sequences by room left; each room knows the bits that all of its own hold."""

    def __init__(self) -> None:
        self.rooms: list[int] = []
        self.by_room: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self.common: dict[int, int] = {}

    def add(self, room: int, bits: int, sequence: int) -> None:
        if not self.by_room[room]:
            insort(self.rooms, room)
            self.common[room] = bits
        self.common[room] &= bits
        self.by_room[room].append((bits, sequence))

    def take(self, length: int, bits: int) -> tuple[int, int, int] | None:
        """Remove and return the tightest sequence without a conflict."""
        for i in range(bisect_left(self.rooms, length), len(self.rooms)):
            room = self.rooms[i]
            if self.common[room] & bits:
                continue
            for k, (held, sequence) in enumerate(self.by_room[room]):
                if not held & bits:
                    del self.by_room[room][k]
                    if not self.by_room[room]:
                        del self.rooms[i]
                    return room, held, sequence
        return None


def pack_batch(lengths: list[int], sources: list, groups: list, capacity: int,
               clusters: list | None = None) -> list[tuple[int, int, int, int, int, int]]:
    """Best fit of one batch: (row, piece, start, length, sequence, at).

    A longer document fills whole sequences first; its rest is packed like others.
    Rows of one group or of one cluster are kept apart.
    """
    bit = {("source", value): 1 << i for i, value in enumerate(dict.fromkeys(sources))}
    for kind, values in (("group", groups), ("cluster", clusters or [])):
        for value, count in Counter(values).items():
            if count > 1:
                bit[kind, value] = 1 << len(bit)
    open_, placed, sequences = _Open(), [], 0
    rests = []
    for row, length in enumerate(lengths):
        full = length // capacity
        for piece in range(full):
            placed.append((row, piece, piece * capacity, capacity, sequences, 0))
            sequences += 1
        if length % capacity or not length:
            rests.append((length % capacity, row, full))
    for length, row, piece in sorted(rests, key=lambda rest: (-rest[0], rest[1])):
        bits = bit["source", sources[row]] | bit.get(("group", groups[row]), 0)
        if clusters:
            bits |= bit.get(("cluster", clusters[row]), 0)
        found = open_.take(length, bits)
        if found is None:
            found = capacity, 0, sequences
            sequences += 1
        room, held, sequence = found
        placed.append((row, piece, piece * capacity, length, sequence, capacity - room))
        open_.add(room - length, held | bits, sequence)
    return placed


def _batches(items: DataFrame, batches: int) -> DataFrame:
    """Deal rows into batches by their hash: adds ``batch`` and ``times``.

    Equal rows are counted, not listed, and go in lots of ``LOT_ROWS`` to one batch
    after another, so that no batch grows with the number of repeats.
    """
    lots = items.groupBy(*items.columns).agg(F.count("*").alias("count")).select(
        "*", F.posexplode(F.sequence(F.lit(0).cast("long"), F.col("count") - 1,
                                     F.lit(LOT_ROWS).cast("long"))).alias("lot", "first"))
    return lots.select(
        *items.columns, F.least(F.col("count") - F.col("first"), F.lit(LOT_ROWS)).alias("times"),
        F.pmod(F.pmod(F.xxhash64(*items.columns), F.lit(batches)) + F.col("lot"), F.lit(batches))
        .alias("batch"))


def _row_id() -> Column:
    """The id of a document; a hash of the text stands in for a null."""
    return F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))


def _clusters(docs: DataFrame, size: int) -> DataFrame:
    """Cluster of near copies of each document: ``row_id`` and ``cluster``."""
    rows = docs.select(_row_id().alias("doc_id"), "text")
    return near_copies(rows, size).groupBy(F.col("doc_id").alias("row_id")).agg(
        F.min("component_id").alias("cluster"))


def pack(docs: DataFrame, capacity: int = SEQUENCE_TOKENS,
         shingle_words: int | None = None) -> DataFrame:
    """Place every document in sequences of ``capacity`` words.

    Returns ``doc_id, piece, start, length, sequence, at``: words ``start`` to
    ``start + length`` of the document lie at word ``at`` of the sequence.  Documents
    longer than a sequence come in several pieces.  Copies are texts that agree after
    lower-casing and collapsing white space; with ``shingle_words``, also near copies by
    shingles of so many words.  Null sources count as one source; null and empty texts
    take a place of length 0.
    """
    plain = F.lower(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    items = docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"),
                        word_count(F.col("text")).alias("length"), F.xxhash64(plain).alias("copies"),
                        *([_row_id().alias("row_id")] if shingle_words else []))
    if shingle_words:
        items = items.join(_clusters(docs, shingle_words), "row_id").drop("row_id")

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.loc[rows.index.repeat(rows["times"])].sort_values(["doc_id", "copies", "source"], ignore_index=True)
        placed = pd.DataFrame(
            pack_batch(rows["length"].tolist(), rows["source"].tolist(), rows["copies"].tolist(),
                       capacity, rows["cluster"].tolist() if shingle_words else None),
            columns=["row", "piece", "start", "length", "sequence", "at"])
        placed["doc_id"] = rows["doc_id"].take(placed["row"]).array
        placed["sequence"] = f"{key[0]}-" + placed["sequence"].astype(str)
        return placed[["doc_id", "piece", "start", "length", "sequence", "at"]]

    return _batches(items, docs.count() // BATCH_ROWS + 1).groupBy("batch").applyInPandas(
        run, _PLACES)


def corpus_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document in the packed training sequences."""
    return pack(read_table(spark, data_dir, "documents").select("doc_id", "text", "source"),
                shingle_words=SHINGLE_WORDS)
