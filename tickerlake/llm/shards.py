"""Shards of near-equal bytes by histogram sort.

Documents are ordered by (hash of the text, ``doc_id``), which puts equal texts side
by side.  To cut this order into shards, every round counts the exact bytes in the
ranges between some candidate keys, in each partition, and places new candidates only
where a cut is still too far from its target.  Once all cuts are good enough the rows
are exchanged once.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlake.llm.store import Workspace, read_table, unused

SHARDS = 40
#: Largest distance of a cut from its target, in shard sizes.
TOLERANCE = 0.001
PROBES = 8
#: Rows of a shard are numbered in blocks of about this many bytes.
BLOCK_BYTES = 1 << 30
OVERHEAD = 16

#: A key is (hash of the text, doc_id); rows at or below a cut lie left of it.
Key = tuple[int, int]
_LOWEST, _HIGHEST = -(1 << 63), (1 << 63) - 1


def stored_size(text: Column) -> Column:
    """Bytes that a document takes: its UTF-8 text and a fixed overhead."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + OVERHEAD).cast("long")


def _ranges_of(cuts: list[Key], place: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Number of cuts that lie left of each row."""
    cut_place = np.array([cut[0] for cut in cuts], dtype=np.int64)
    cut_doc = np.array([cut[1] for cut in cuts], dtype=np.int64)
    at = np.searchsorted(cut_place, place, side="left")
    stop = np.searchsorted(cut_place, place, side="right")
    # Rows whose hash is that of some cuts: their ids decide among these cuts.
    for begin in np.unique(at[stop > at]):
        rows = np.flatnonzero((at == begin) & (stop > at))
        at[rows] = begin + np.searchsorted(cut_doc[begin:stop[rows[0]]], doc[rows])
    return at


def _histogram(keys: DataFrame, probes: list[Key]) -> list:
    """Bytes and the outermost keys of each range between neighbouring probes."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place, doc, size = (batch.column(i).to_numpy() for i in range(3))
            at = _ranges_of(probes, place, doc)
            order = np.lexsort((doc, place))
            at, place, doc, size = at[order], place[order], doc[order], size[order]
            begin = np.flatnonzero(np.diff(at, prepend=-1))
            end = np.append(begin[1:], len(at)) - 1
            if len(at):
                yield pa.record_batch(
                    [pa.array(at[begin]), pa.array(np.add.reduceat(size, begin)),
                     pa.array(place[begin]), pa.array(doc[begin]),
                     pa.array(place[end]), pa.array(doc[end])],
                    names=["range", "bytes", "place", "doc", "last_place", "last_doc"])

    return (keys.mapInArrow(count, "range long, bytes long, place long, doc long, "
                                   "last_place long, last_doc long")
            .groupBy("range").agg(F.sum("bytes").alias("bytes"),
                                  F.min(F.struct("place", "doc")).alias("first"),
                                  F.max(F.struct("last_place", "last_doc")).alias("last"))
            .orderBy("range").collect())


@dataclass
class _Cut:
    """A cut's target and the nearest keys known on its two sides.

    ``low`` is the last row left of the target with ``below`` bytes up to it; ``high``
    is a row at or beyond it with ``above`` bytes up to it.
    """

    target: float
    low: Key = (_LOWEST, _LOWEST)
    below: int = 0
    first: Key = (_LOWEST, _LOWEST)
    high: Key = (_HIGHEST, _HIGHEST)
    above: int = 0

    def best(self) -> tuple[float, Key]:
        left, right = self.target - self.below, self.above - self.target
        return (left, self.low) if left <= right else (right, self.high)

    def probes(self) -> list[Key]:
        """New candidates between the two sides; between texts while hashes differ."""
        if self.first[0] < self.high[0]:
            from_, to = self.first[0], self.high[0]
            steps = {from_ + (to - from_) * k // PROBES for k in range(PROBES)}
            return [(step, _HIGHEST) for step in steps]
        from_, to = self.first[1], self.high[1]
        return [(self.high[0], from_ + (to - from_) * k // PROBES) for k in range(PROBES)]


def splitters(keys: DataFrame, parts: int, tolerance: float) -> list[Key]:
    """Keys that cut the rows of ``keys`` (place, doc, size) into near-equal bytes.

    A cut ends within ``tolerance`` part sizes of its target, or between the two rows
    around it.  The driver holds a few numbers per cut.
    """
    whole = _histogram(keys, [])
    if not whole:
        return [(_HIGHEST, _HIGHEST)] * (parts - 1)
    total = whole[0]["bytes"]
    cuts = [_Cut(total * k / parts, first=tuple(whole[0]["first"]), high=tuple(whole[0]["last"]),
                 above=total) for k in range(1, parts)]
    while True:
        open_ = [cut for cut in cuts if cut.best()[0] > tolerance * total / parts
                 and cut.first < cut.high]
        if not open_:
            return [cut.best()[1] for cut in cuts]
        probes = sorted({probe for cut in open_ for probe in cut.probes()})
        ranges, seen = [], 0
        for row in _histogram(keys, probes):
            ranges.append((seen, seen + row["bytes"], tuple(row["first"]), tuple(row["last"])))
            seen += row["bytes"]
        ends = [stop for _, stop, _, _ in ranges]
        for cut in open_:
            at = bisect_left(ends, cut.target)
            start, stop, first, last = ranges[at]
            if at and start > cut.below:
                cut.low, cut.below = ranges[at - 1][3], start
            if first > cut.first:
                cut.first = first
            if stop <= cut.above:
                cut.high, cut.above = last, stop


def _part_of(cuts: list[Key], place: Column, doc: Column) -> Column:
    """The part, between neighbouring cuts, that a row falls in."""
    @F.pandas_udf("int")
    def part(places: pd.Series, docs: pd.Series) -> pd.Series:
        return pd.Series(_ranges_of(cuts, places.to_numpy(), docs.to_numpy()))
    return part(place, doc)


def shard_by_bytes(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """All columns of ``docs``, and its place in one of ``shards`` shards of equal bytes.

    Adds the struct ``place`` (underscores follow if the name is taken): ``size``,
    ``shard`` and ``slot``, the row's gapless number in its shard from 0.  Equal texts
    lie side by side and share a shard unless a cut must fall among them.  A null text
    has no bytes but the overhead; a null ``doc_id`` comes first among equal texts.
    """
    work = Workspace(docs.sparkSession, "shards")
    place = F.xxhash64(F.coalesce("text", F.lit("")))
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(_LOWEST))
    keys = work.keep(docs.select(place.alias("place"), doc.alias("doc"),
                                 stored_size(F.col("text")).alias("size")), "keys")
    cuts = splitters(keys, shards, TOLERANCE)
    total = keys.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    blocks = max(1, round(total / shards / BLOCK_BYTES))
    edges = splitters(keys, shards * blocks, 0.25) if blocks > 1 else []

    mark = unused(docs, "place")
    placed = docs.withColumn(mark, F.struct(
        stored_size(F.col("text")).alias("size"), _part_of(cuts, place, doc).alias("shard"),
        _part_of(edges, place, doc).alias("block"), place.alias("hash"), doc.alias("doc")))
    counts = (keys.select(_part_of(cuts, F.col("place"), F.col("doc")).alias("in_shard"),
                          _part_of(edges, F.col("place"), F.col("doc")).alias("in_block"))
              .groupBy("in_shard", "in_block").agg(F.count("*").alias("rows")))
    before = F.sum("rows").over(Window.partitionBy("in_shard").orderBy("in_block"))
    offsets = counts.select("in_shard", "in_block", (before - F.col("rows")).alias("offset"))
    row = F.row_number().over(Window.partitionBy(f"{mark}.shard", f"{mark}.block")
                              .orderBy(f"{mark}.hash", f"{mark}.doc"))
    number = unused(docs, "number_in_block")
    numbered = placed.withColumn(number, row)
    return (numbered.join(offsets, (numbered[mark]["shard"] == offsets["in_shard"])
                          & (numbered[mark]["block"] == offsets["in_block"]))
            .select(*(numbered[name] for name in docs.columns),
                    F.struct(numbered[mark]["size"].alias("size"),
                             numbered[mark]["shard"].alias("shard"),
                             (offsets["offset"] + numbered[number] - 1).alias("slot")).alias(mark)))


def corpus_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, in shards of near-equal bytes."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return shard_by_bytes(docs).select(
        "doc_id", "place.size", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"), "place.shard", "place.slot",
        F.lit(None).cast("int").alias("grown_shard"))
