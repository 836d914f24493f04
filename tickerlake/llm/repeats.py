"""Removal of long passages that occur earlier in the corpus.

The corpus is read as a de Bruijn graph whose edges are windows of ``WINDOW``
consecutive words.  Neighbouring edges that contain the same smallest ``ANCHOR``-word
phrase (by hash) travel together as one *path* record, about seven edges each.  Joins then
shrink the problem step by step:

1. paths whose anchor phrase occurs once hold no repeated window and are dropped;
2. paths with equal content compact into one: all but the first are repeats whole;
3. where different paths share an anchor the graph branches there; only these
   are taken apart into windows again, from the source coordinates of their first
   occurrence, to find which windows started earlier elsewhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm.store import Workspace, read_table
from tickerlake.llm.words import (blocks, covered, inside, mix, split_words, window_hashes,
                                  word_hashes)

WINDOW = 20
ANCHOR = 8

_PATHS = "doc_id long, pos int, edges int, anchor long, content long"
_EDGES = "anchor long, edge long, doc_id long, pos int"
_RESULT = "doc_id long, n_words long, n_removed long, kept_text string"


def _first_min(values: np.ndarray, size: int) -> np.ndarray:
    """Position of the first smallest value in each run of ``size`` values."""
    def lower(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.where(values[right] < values[left], right, left)

    width, at = 1, np.arange(len(values))
    while width * 2 <= size:
        at = lower(at[:-width], at[width:])
        width *= 2
    return lower(at[:len(values) - size + 1], at[size - width:])


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in blocks(batch):
            words = split_words(part.column("text"))
            if len(words.start) < WINDOW:
                continue
            hashes = word_hashes(words)
            edge = window_hashes(hashes, WINDOW)
            phrase = window_hashes(hashes, ANCHOR)
            anchor = _first_min(phrase, WINDOW - ANCHOR + 1)
            at = np.flatnonzero(inside(words, WINDOW)[:len(edge)])
            if not len(at):
                continue
            owner = words.owner()[at]
            edge, anchor = edge[at], anchor[at]
            begin = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
            edges = np.diff(np.append(begin, len(at)))
            step = (np.arange(len(at)) - np.repeat(begin, edges)).astype(np.uint64)
            content = np.add.reduceat(mix(edge + mix(step)), begin)
            yield pa.record_batch([
                part.column("doc_id").take(pa.array(owner[begin])),
                pa.array((at[begin] - words.first[owner[begin]]).astype(np.int32)),
                pa.array(edges.astype(np.int32)), pa.array(phrase[anchor[begin]].view(np.int64)),
                pa.array(content.view(np.int64))],
                names=["doc_id", "pos", "edges", "anchor", "content"])


def _spread(spans: pa.ListArray, first: np.ndarray,
            *fields: str) -> tuple[np.ndarray, list[np.ndarray]]:
    """Owner text of every listed span, and the named fields of all spans."""
    count = spans.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    flat = spans.flatten()
    return (np.repeat(np.arange(len(first) - 1), count),
            [flat.field(name).to_numpy(zero_copy_only=False) for name in fields])


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in blocks(batch):
            words = split_words(part.column("text"))
            edge = window_hashes(word_hashes(words), WINDOW)
            owner, (pos, edges, anchor) = _spread(part.column("spans"), words.first,
                                                  "pos", "edges", "anchor")
            step = np.arange(edges.sum()) - np.repeat(np.cumsum(edges) - edges, edges)
            pos, owner = np.repeat(pos, edges) + step, np.repeat(owner, edges)
            yield pa.record_batch([
                pa.array(np.repeat(anchor, edges)),
                pa.array(edge[words.first[owner] + pos].view(np.int64)),
                part.column("doc_id").take(pa.array(owner)), pa.array(pos.astype(np.int32))],
                names=["anchor", "edge", "doc_id", "pos"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in blocks(batch):
            words = split_words(part.column("text"))
            owner, (pos, edges) = _spread(part.column("spans"), words.first, "pos", "edges")
            gone = covered(words.first[owner] + pos, edges + WINDOW - 1, len(words.start))
            kept, removed = [], []
            for i, text in enumerate(part.column("text")):
                lost = gone[words.first[i]:words.first[i + 1]]
                removed.append(int(lost.sum()))
                own = (text.as_py() or "").encode().split()
                if removed[-1]:
                    own = [own[k] for k in np.flatnonzero(~lost)]
                kept.append(b" ".join(own).decode())
            yield pa.record_batch([
                part.column("doc_id"), pa.array(words.counts.astype(np.int64)),
                pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                names=["doc_id", "n_words", "n_removed", "kept_text"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Cut every word covered by a window whose words also start earlier.

    Earlier means in a document with a smaller ``doc_id`` or further left in the
    same one.  Returns ``doc_id, n_words, n_removed, kept_text`` (kept words joined
    by one space), a row per input row; other columns are ignored.  Null and empty
    texts have no words.  Rows without ``doc_id`` stay whole and repeat nothing;
    rows that share a ``doc_id`` count as one place.
    """
    work = Workspace(docs.sparkSession, "repeats")
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    paths = work.keep(docs.filter("doc_id is not null").mapInArrow(_paths, _PATHS), "paths")
    # Sums are written before they are joined: the join then reads both sides afresh,
    # and adaptive execution can split the rows of a common phrase over several tasks.
    anchors = work.keep(paths.groupBy("anchor").count().filter("count > 1").select("anchor"),
                        "anchors")
    shared = work.keep(paths.join(anchors, "anchor"), "shared")
    work.drop("paths")

    here = F.struct("doc_id", "pos")
    compact = work.keep(shared.groupBy("anchor", "content").agg(
        F.min(here).alias("first"), F.max("edges").alias("edges"),
        F.count("*").alias("copies")), "compact")
    whole = (shared.join(compact.filter("copies > 1").select("anchor", "content", "first"),
                         ["anchor", "content"])
             .filter(here != F.col("first")).select("doc_id", "pos", "edges"))

    forks = work.keep(compact.groupBy("anchor").count().filter("count > 1").select("anchor"),
                      "forks")
    places = (compact.join(forks, "anchor")
              .groupBy(F.col("first.doc_id").alias("doc_id"))
              .agg(F.collect_list(F.struct("first.pos", "edges", "anchor")).alias("spans")))
    edges = work.keep(docs.join(places, "doc_id").mapInArrow(_edges, _EDGES), "edges")
    first = work.keep(edges.groupBy("anchor", "edge").agg(
        F.min(here).alias("first"), F.max(here).alias("last"))
        .filter("first != last").select("anchor", "edge", "first"), "first")
    single = (edges.join(first, ["anchor", "edge"]).filter(here != F.col("first"))
              .select("doc_id", "pos", F.lit(1).alias("edges")))

    spans = work.keep(whole.union(single).groupBy("doc_id").agg(
        F.collect_list(F.struct("pos", "edges")).alias("spans")), "spans")
    for name in ("anchors", "shared", "compact", "forks", "edges", "first"):
        work.drop(name)
    return docs.join(spans, "doc_id", "left").mapInArrow(_cut, _RESULT)


def corpus_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words each document loses to earlier passages, with a digest of what stays."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
