"""Near-duplicate groups by MinHash with tensored banding.

Two small collections of ``KEYS`` hash keys are computed for each set of shingles.
A table key joins one key of each collection, so ``KEYS ** 2`` tables come from
``2 * KEYS * ROWS`` MinHash values instead of ``2 * KEYS ** 2 * ROWS``.  A pair with
a similarity of 0.8 shares no table with a probability of about 7 in 100,000.

Sets that meet in a table are first compared with the table's smallest member.
Where a table then still spans several components, its members are searched exactly
by their rarest shingles (prefix and position filters), so that no link is lost in
large tables and none of them is expanded into all pairs.  Every link is confirmed
on full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm.components import components
from tickerlake.llm.store import Workspace, read_table
from tickerlake.llm.words import blocks, inside, mix, split_words, window_hashes, word_hashes

KEYS = 10
ROWS = 2
PERCENT = 80

_SKETCH = ("doc_id long, n_shingles long, low long, high long, "
           "left array<long>, right array<long>")
_SETS = "set_id long, shingles array<long>"

_SEEDS = np.random.Generator(np.random.PCG64(11)).integers(
    0, 1 << 63, size=(2 * KEYS * ROWS, 2), dtype=np.uint64)


def _shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts in a row, and where each text's begin."""
    words = split_words(texts)
    hashes = word_hashes(words, lower=True)
    every = window_hashes(hashes, size)
    at = np.flatnonzero(inside(words, size)[:len(every)])
    owner, shingle = words.owner()[at], every[at]
    for i in np.flatnonzero((words.counts > 0) & (words.counts < size)):
        whole = window_hashes(hashes[words.first[i]:words.first[i + 1]], int(words.counts[i]))
        owner, shingle = np.append(owner, i), np.append(shingle, whole)
    order = np.lexsort((shingle, owner))
    owner, shingle = owner[order], shingle[order]
    new = np.ones(len(owner), dtype=bool)
    new[1:] = (owner[1:] != owner[:-1]) | (shingle[1:] != shingle[:-1])
    return shingle[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def _lists(values: np.ndarray, first: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(first.astype(np.int32)),
                                    pa.array(values.view(np.int64)))


def _sketch(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch):
                shingles, first = _shingle_sets(part.column("text"), size)
                count = np.diff(first)
                full = np.flatnonzero(count)
                if len(full):
                    begin = first[full]
                    low = np.add.reduceat(shingles, begin)
                    high = np.add.reduceat(mix(shingles), begin)
                    keys = np.zeros((len(full), 2 * KEYS), dtype=np.uint64)
                    for k, (flip, times) in enumerate(_SEEDS):
                        value = np.minimum.reduceat(
                            (shingles ^ flip) * (times | np.uint64(1)), begin)
                        keys[:, k // ROWS] = mix(keys[:, k // ROWS] + value + np.uint64(k))
                    steps = np.arange(len(full) + 1) * KEYS
                    yield pa.record_batch([
                        part.column("doc_id").take(pa.array(full)), pa.array(count[full]),
                        pa.array(low.view(np.int64)), pa.array(high.view(np.int64)),
                        _lists(keys[:, :KEYS].ravel(), steps),
                        _lists(keys[:, KEYS:].ravel(), steps)],
                        names=["doc_id", "n_shingles", "low", "high", "left", "right"])
    return run


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch):
                yield pa.record_batch([part.column("doc_id"),
                                       _lists(*_shingle_sets(part.column("text"), size))],
                                      names=["set_id", "shingles"])
    return run


def _tables(sketches: DataFrame) -> DataFrame:
    """(table, set_id) of every table that holds two sets or more."""
    for side in ("left", "right"):
        keys = sketches.select("set_id", F.posexplode(side).alias("at", "key"))
        common = keys.groupBy("at", "key").count().filter("count > 1").select("at", "key")
        met = (keys.join(common, ["at", "key"])
               .groupBy("set_id").agg(F.collect_list(F.struct("at", "key")).alias(f"{side}_met")))
        sketches = sketches.join(met, "set_id")
    rows = (sketches.select("set_id", F.explode("left_met").alias("one"), "right_met")
            .select("set_id", "one", F.explode("right_met").alias("two"))
            .select("set_id", F.xxhash64("one", "two").alias("table")))
    return rows


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) whose full sets are similar enough."""
    one = sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("one"))
    two = sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("two"))
    both = F.size(F.array_intersect("one", "two"))
    return (pairs.join(one, "a").join(two, "b")
            .filter(100 * both >= PERCENT * (F.size("one") + F.size("two") - both))
            .select("a", "b"))


def _near_size(a: str, b: str) -> Column:
    return (100 * F.least(a, b) >= PERCENT * F.greatest(a, b))


def _rare_pairs(members: DataFrame, sets: DataFrame, work: Workspace) -> DataFrame:
    """Pairs of ``members`` (set_id, label) in different components that may be similar.

    Shingles that only one member has cannot be shared; they come first in each
    member's order by frequency.  Similar sets share a shingle so early in both
    orders that what follows it can still fill the intersection they need.
    """
    rows = (members.join(sets, "set_id")
            .select("set_id", "label", F.size("shingles").alias("n"),
                    F.explode("shingles").alias("shingle")))
    counts = work.keep(rows.groupBy("shingle").count().filter("count > 1"), "counts")
    ranked = (rows.join(counts, "shingle").groupBy("set_id", "label", "n")
              .agg(F.array_sort(F.collect_list(F.struct("count", "shingle"))).alias("common"))
              .select("set_id", "label", "n", F.posexplode("common").alias("at", "it"),
                      F.size("common").alias("n_common"))
              # Sets of n and m shingles must share PERCENT / (100 + PERCENT) * (n + m).
              .select("set_id", "label", "n", F.col("it.shingle").alias("shingle"),
                      (F.col("n_common") - F.col("at")).alias("rest"))
              .filter(F.col("rest") * 100 >= PERCENT * F.col("n")))
    ranked = work.keep(ranked, "ranked")
    # A pair in two components has a member outside the shingle's largest component.
    sizes = ranked.groupBy("shingle", "label").count()
    main = work.keep(sizes.groupBy("shingle").agg(
        F.max_by("label", F.struct("count", "label")).alias("main"), F.count("*").alias("labels"))
        .filter("labels > 1").select("shingle", "main"), "main")
    # Written first, so that both joins can split the rows of a common shingle.
    some = work.keep(
        ranked.join(main, "shingle").filter("label != main")
        .select("shingle", *(F.col(c).alias(f"{c}_b") for c in ("set_id", "label", "n", "rest"))),
        "some")
    return (ranked.join(some, "shingle")
            .filter(F.col("label") != F.col("label_b"))
            .filter(_near_size("n", "n_b"))
            .filter(F.least("rest", "rest_b") * (100 + PERCENT)
                    >= PERCENT * (F.col("n") + F.col("n_b")))
            .select(F.least("set_id", "set_id_b").alias("a"),
                    F.greatest("set_id", "set_id_b").alias("b")).distinct())


def near_copies(docs: DataFrame, size: int) -> DataFrame:
    """Group documents whose sets of ``size``-word shingles are at least 80 % alike.

    Returns ``doc_id, n_shingles, component_id, kept`` for every input row; the group
    is named by its smallest ``doc_id``, whose row is kept.  A text of fewer words
    counts as one shingle; null texts and texts without words have none and are alone.
    Rows without ``doc_id`` are kept and belong to no group; rows that share a
    ``doc_id`` share its group.
    """
    work = Workspace(docs.sparkSession, "near-copies")
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    known = docs.filter("doc_id is not null")
    sketch = work.keep(known.mapInArrow(_sketch(size), _SKETCH), "sketch")

    # Equal sets are one class, named by its smallest document.
    content = ["n_shingles", "low", "high"]
    classes = work.keep(sketch.groupBy(*content).agg(
        F.min(F.struct("doc_id", "left", "right")).alias("it"))
        .select(*content, F.col("it.doc_id").alias("set_id"), "it.left", "it.right"), "classes")
    tables = work.keep(_tables(classes.select("set_id", "left", "right")), "tables")
    hubs = tables.groupBy("table").agg(F.min("set_id").alias("a"), F.max("set_id").alias("z")) \
        .filter("a != z").select("table", "a")
    met = work.keep(tables.join(hubs, "table").select("table", "a", F.col("set_id").alias("b")),
                    "met")
    wanted = met.select(F.col("b").alias("doc_id")).distinct()
    sets = work.keep(known.join(wanted, "doc_id", "left_semi").dropDuplicates(["doc_id"])
                     .mapInArrow(_sets(size), _SETS), "sets")

    sizes = classes.select("set_id", "n_shingles")
    stars = (met.filter("a != b").select("a", "b").distinct()
             .join(sizes.toDF("a", "n_a"), "a").join(sizes.toDF("b", "n_b"), "b")
             .filter(_near_size("n_a", "n_b")).select("a", "b"))
    links = work.keep(_confirmed(stars, sets), "links")
    labels = components(links, work, "stars")

    named = (met.join(labels.select(F.col("node").alias("b"), "label"), "b", "left")
             .select("table", F.col("b").alias("set_id"),
                     F.coalesce("label", "b").alias("label")))
    open_tables = (named.groupBy("table").agg(F.min("label").alias("x"), F.max("label").alias("y"))
                   .filter("x != y").select("table"))
    members = work.keep(named.join(open_tables, "table").select("set_id", "label").distinct(),
                        "members")
    more = _confirmed(_rare_pairs(members, sets, work), sets)
    labels = components(work.keep(links.union(more), "all_links"), work, "groups")

    groups = (classes.select(*content, "set_id")
              .join(labels.withColumnRenamed("node", "set_id"), "set_id", "left")
              .select(*content, F.coalesce("label", "set_id").alias("component_id")))
    found = sketch.select("doc_id", *content).join(groups, content) \
        .select("doc_id", "n_shingles", "component_id")
    alone = docs.select("doc_id", (F.col("doc_id").isNull()
                                   | ~F.coalesce("text", F.lit("")).rlike(r"[^\x20\x09-\x0D]"))
                        .alias("alone")).filter("alone") \
        .select("doc_id", F.lit(0).cast("long").alias("n_shingles"),
                F.col("doc_id").alias("component_id"))
    return found.union(alone).withColumn("kept", F.expr("doc_id <=> component_id"))


def without_near_copies(docs: DataFrame, size: int) -> DataFrame:
    """One document of each group of near copies, with the columns of ``docs``."""
    gone = near_copies(docs, size).filter(~F.col("kept")).select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def corpus_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document, by four-word shingles."""
    return near_copies(read_table(spark, data_dir, "documents"), size=4)
