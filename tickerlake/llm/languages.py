"""Language identification by rank-order profiles of n-grams.

A profile lists the most frequent n-grams of a language in order.  A text belongs to
the language whose profile is nearest to the text's own list by the out-of-place
distance: the sum over the text's n-grams of how far their ranks lie apart, where an
n-gram missing from the profile counts as furthest away.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlake.llm.store import read_table
from tickerlake.llm.words import blocks

PROFILE = 300
#: About so many labelled texts of each language are read to build its profile.
SAMPLE = 1000
UNKNOWN = "und"

_CODE_BITS = np.uint64(21)
_letters: np.ndarray | None = None


def _is_letter() -> np.ndarray:
    """Whether each Unicode code point is a letter; built once per worker."""
    global _letters
    if _letters is None:
        _letters = np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)
    return _letters


def ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of 1 to 3 characters, packed into integers, and their counts.

    Letters are lower-cased; anything else is a word boundary, written as 0.
    """
    code = np.frombuffer(text.lower().encode("utf-32-le", "replace"), dtype=np.uint32)
    code = np.where(_is_letter()[code], code, 0)
    code = np.concatenate(([0], code, [0])).astype(np.uint64)
    # A run of boundaries is one.
    code = code[np.append(True, (code[1:] != 0) | (code[:-1] != 0))]
    two = (code[:-1] << _CODE_BITS) | code[1:]
    three = (two[:-1] << _CODE_BITS) | code[2:]
    # Three characters with a boundary in the middle span two words.
    every = np.sort(np.concatenate((code[code != 0], two, three[code[1:-1] != 0])))
    begin = np.flatnonzero(np.append(True, every[1:] != every[:-1])) if len(every) else every
    return every[begin.astype(np.int64)], np.diff(np.append(begin, len(every)).astype(np.int64))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in blocks(batch):
            for lang, text in zip(part.column("lang").to_pylist(), part.column("text").to_pylist()):
                code, count = ngrams(text)
                yield pa.record_batch([pa.array([lang] * len(code), pa.string()),
                                       pa.array(code.view(np.int64)), pa.array(count)],
                                      names=["lang", "ngram", "count"])


def learn_profiles(docs: DataFrame, sample: int = SAMPLE) -> dict[str, list[int]]:
    """The ``PROFILE`` most frequent n-grams of each language, from (doc_id, text, lang).

    Reads about ``sample`` texts of a language, chosen by the hash of their id.
    """
    labelled = docs.filter("lang is not null and text is not null")
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("texts"))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    # One row per language: broadcast, so that no text is shuffled to be chosen.
    chosen = labelled.join(F.broadcast(sizes), "lang").filter(draw * F.col("texts") < sample)
    order = Window.partitionBy("lang").orderBy(F.desc("count"), "ngram")
    top = (chosen.select("lang", "text").mapInArrow(_count, "lang string, ngram long, count long")
           .groupBy("lang", "ngram").agg(F.sum("count").alias("count"))
           .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= PROFILE)
           .orderBy("lang", "rank").collect())
    profiles: dict[str, list[int]] = {}
    for row in top:
        profiles.setdefault(row["lang"], []).append(row["ngram"])
    return profiles


def _identify(profiles: dict[str, list[int]]):
    names = sorted(profiles)
    known = np.unique(np.array([code for p in profiles.values() for code in p], dtype=np.uint64))
    ranks = np.full((len(names), len(known) + 1), PROFILE, dtype=np.int64)
    for i, name in enumerate(names):
        at = np.searchsorted(known, np.array(profiles[name], dtype=np.uint64))
        ranks[i, at] = np.arange(len(at))

    def guess(text: str | None) -> tuple[str, float]:
        code, count = ngrams(text or "")
        if not (code < 1 << 21).any() or not names:
            return UNKNOWN, 0.0
        code = code[np.argsort(-count, kind="stable")[:PROFILE]]
        at = np.searchsorted(known, code)
        at[(at == len(known)) | (known[np.minimum(at, len(known) - 1)] != code)] = len(known)
        rank = ranks[:, at]
        apart = np.where(rank < PROFILE, np.abs(rank - np.arange(len(code))), PROFILE).sum(axis=1)
        best = int(np.argmin(apart))
        return names[best], 1 - float(apart[best]) / (PROFILE * len(code))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch):
                found = [guess(text) for text in part.column("text").to_pylist()]
                yield pa.record_batch([
                    part.column("doc_id"), pa.array([name for name, _ in found], pa.string()),
                    pa.array([score for _, score in found], pa.float64())],
                    names=["doc_id", "lang_pred", "score"])
    return run


def identify_languages(docs: DataFrame, profiles: dict[str, list[int]]) -> DataFrame:
    """Language of each whole text: ``doc_id, lang_pred, score``.

    The score is 1 minus the distance as a share of the largest possible one.  Null
    texts and texts without a letter are ``und`` with score 0, as is every text when
    there is no profile.  Languages at equal distance are taken in alphabetical order.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _identify(profiles), "doc_id long, lang_pred string, score double")


def corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a third of them is held out of learning."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    profiles = learn_profiles(docs.filter(~held_out))
    return identify_languages(docs, profiles).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")
