"""Exact duplicates through an extendible-hash index on shared files.

The index holds one entry per distinct text.  A directory of ``2 ** depth`` slots
points from the leading bits of a text's hash to its bucket; while a bucket holds
more than ``CAPACITY`` entries, the directory doubles and the bucket splits.  Every
bucket is written by the one task that owns it, in key order; different texts with
the same hash are chained there and told apart by their bytes.  Documents are then
looked up in the index.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlake.llm.store import Workspace, read_table, unused

CAPACITY = 1_000_000
MAX_DEPTH = 30


def normalised(text: Column) -> Column:
    """The text with every run of white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _slot(depth: int) -> Column:
    """The leading ``depth`` bits of the key."""
    return F.shiftrightunsigned("key", 64 - depth) if depth else F.lit(0).cast("long")


def directory(entries: DataFrame, capacity: int = CAPACITY) -> tuple[DataFrame, int]:
    """Slots of the index and its depth: (slot, bucket), splitting overfull buckets.

    A bucket keeps the depth at which it first fits; all slots below it point to it.
    Entries of one key share all bits, so ``MAX_DEPTH`` ends the splitting.
    """
    depth = 0
    while depth < MAX_DEPTH:
        fullest = entries.groupBy(_slot(depth)).count().agg(F.max("count")).first()[0]
        if (fullest or 0) <= capacity:
            break
        depth += 1
    slots = entries.groupBy(_slot(depth).alias("slot")).count()
    bucket = F.struct(F.lit(depth).alias("bits"), F.col("slot").alias("prefix"))
    for bits in range(depth - 1, -1, -1):
        prefix = F.shiftrightunsigned("slot", depth - bits)
        fits = F.sum("count").over(Window.partitionBy(prefix)) <= capacity
        bucket = F.when(fits, F.struct(F.lit(bits).alias("bits"), prefix.alias("prefix"))) \
            .otherwise(bucket)
    return slots.select("slot", bucket.alias("bucket")), depth


def build_index(docs: DataFrame, work: Workspace) -> DataFrame:
    """One entry per distinct normalised text of ``docs`` (doc_id, text), on shared files.

    Copies meet in partial sums before the shuffle, so a text that fills a third of
    the corpus is one row per task there.
    """
    texts = docs.select("doc_id", normalised(F.col("text")).alias("body"))
    entries = work.keep(
        texts.groupBy(F.xxhash64("body").alias("key"), "body")
        .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .select("key", F.sha2("body", 256).alias("digest"), "keep_id", "group_size"), "entries")
    slots, depth = directory(entries)
    owned = (entries.withColumn("slot", _slot(depth)).join(slots, "slot")
             .repartition("bucket").sortWithinPartitions("bucket", "key", "digest"))
    return work.keep(owned.select("bucket", "key", "digest", "keep_id", "group_size"), "index")


def find_copies(docs: DataFrame) -> DataFrame:
    """All columns of ``docs``, and which row of its group of equal texts stays.

    Texts are equal when they agree after each run of white space becomes one space;
    null counts as empty.  Adds the struct ``copies`` (underscores follow if the name
    is taken): ``keep_id`` (smallest ``doc_id`` of the group), ``group_size``, ``kept``
    and ``text_sha256``.  Rows without ``doc_id`` count in the group but stay only if
    no row of it has one; rows that repeat the smallest ``doc_id`` all stay.
    """
    work = Workspace(docs.sparkSession, "exact-copies")
    index = build_index(docs.select("doc_id", "text"), work).select(
        *(F.col(name).alias(f"index_{name}") for name in ("key", "digest", "keep_id", "group_size")))
    key, digest = unused(docs, "text_key"), unused(docs, "text_digest")
    body = normalised(F.col("text"))
    looked = docs.withColumns({key: F.xxhash64(body), digest: F.sha2(body, 256)})
    row = [looked[name] for name in docs.columns]
    return looked.join(index, (looked[key] == index["index_key"])
                       & (looked[digest] == index["index_digest"])).select(
        *row, F.struct(
            index["index_keep_id"].alias("keep_id"), index["index_group_size"].alias("group_size"),
            looked["doc_id"].eqNullSafe(index["index_keep_id"]).alias("kept"),
            looked[digest].alias("text_sha256")).alias(unused(docs, "copies")))


def without_copies(docs: DataFrame) -> DataFrame:
    """One document of each group of equal texts, with the columns of ``docs``."""
    found = find_copies(docs)
    return found.filter(F.col(found.columns[-1])["kept"]).select(*docs.columns)


def corpus_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of equal texts of every document, dropped ones included."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_copies(docs).select("doc_id", "copies.keep_id", "copies.group_size",
                                    "copies.kept", "copies.text_sha256")


#: The same result in SQL.
CORPUS_EXACT_COPIES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS body
    FROM documents
)
SELECT doc_id,
       min(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id IS NOT DISTINCT FROM min(doc_id) OVER same AS kept,
       sha256(body) AS text_sha256
FROM texts
WINDOW same AS (PARTITION BY body)
"""
