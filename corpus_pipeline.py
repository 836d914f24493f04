"""From crawled documents to packed training sequences.

Each stage is ``(spark, docs, data_dir) -> DataFrame``; its result is written as
Parquet and read again as the next stage's documents.  The stages drop documents of
bad form, exact copies and near copies, sample the rest towards the target mixture and
pack it.  All but the last return the columns of the documents they are given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerlake.llm.exact_copies import without_copies
from tickerlake.llm.line_rules import good_documents, learn_field
from tickerlake.llm.mixing import sampled
from tickerlake.llm.near_copies import without_near_copies
from tickerlake.llm.packing import pack
from tickerlake.llm.store import Workspace, read_table

#: Words per shingle when near copies are looked for.
SHINGLE_WORDS = 5


def drop_bad_form(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that break the quality rules or consist of boilerplate."""
    field = learn_field(read_table(spark, data_dir, "documents"),
                        read_table(spark, data_dir, "labels"))
    return good_documents(docs, field)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return without_near_copies(docs, SHINGLE_WORDS)


def sample_mixture(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample documents so that sources, languages and topics reach their targets."""
    return sampled(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the documents in training sequences."""
    return pack(docs)


STAGES = [
    ("quality rules", drop_bad_form),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mixture", sample_mixture),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    work = Workspace(spark, "pipeline")
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = work.keep(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
