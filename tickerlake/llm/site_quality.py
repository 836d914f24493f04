"""Document quality from the text and from the site it comes from.

A classifier reads the form of the text.  Its evidence, summed per host and per path,
gives every site a quality of its own; small sites are pulled towards what lies above
them: a path towards its host, a host towards the whole corpus.  How strongly follows
from how much sites really differ (empirical Bayes).  The document's own evidence and
its path's quality then join into one probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm.shape import Shape
from tickerlake.llm.store import Workspace, read_table
from tickerlake.llm.words import blocks

#: About so many labelled documents of each class are read to train the classifier.
SAMPLE = 2000
STEPS = 400
KEEP_FROM = 0.5
#: Least and largest number of documents that the level above counts for.
PRIOR_RANGE = (10.0, 10_000.0)


def text_features(texts: pa.Array) -> np.ndarray:
    """Form of each text: length, word length, and shares of what marks bad text."""
    shape = Shape(texts)
    words = np.maximum(shape.n_words, 1)
    weighted = shape.line_shares * shape.line_words[:, None]
    total = np.vstack([np.zeros((1, weighted.shape[1])), np.cumsum(weighted, axis=0)])
    shares = np.diff(total[shape.lines.first], axis=0) / words[:, None]
    lines = np.maximum(shape.lines.counts, 1)
    return np.column_stack([
        np.ones(len(words)), np.minimum(np.log1p(shape.n_words), 4) / 4,
        np.minimum(shape.word_chars / words, 20) / 10, shape.n_dup_lines / lines,
        np.minimum(shares, 2), np.sqrt(np.minimum(shares, 2))])


def fit(features: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression in which both classes count alike."""
    weights = np.zeros(features.shape[1])
    if not good.any() or good.all():
        return weights
    share = np.where(good, 0.5 / good.mean(), 0.5 / (1 - good.mean())) / len(good)
    for _ in range(STEPS // 20):  # Newton steps with a small ridge
        chance = 1 / (1 + np.exp(-features @ weights))
        slope = features.T @ (share * (good - chance)) - 1e-4 * weights
        curve = (features.T * (share * chance * (1 - chance))) @ features
        weights = weights + np.linalg.solve(curve + 1e-4 * np.eye(len(weights)), slope)
    return weights


def learn_classifier(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> np.ndarray:
    """Train on about ``sample`` labelled documents of each class, chosen by id hash."""
    known = labels.filter("quality is not null").select("doc_id", "quality")
    sizes = known.groupBy("quality").agg(F.count("*").alias("rows"))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    chosen = known.join(F.broadcast(sizes), "quality").filter(draw * F.col("rows") < sample)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch):
                yield pa.record_batch([
                    part.column("doc_id"), part.column("quality").cast(pa.int32()),
                    pa.array(list(text_features(part.column("text"))), pa.list_(pa.float64()))],
                    names=["doc_id", "quality", "features"])

    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("doc_id", "text", "quality")
            .mapInArrow(read, "doc_id long, quality int, features array<double>")
            .orderBy("doc_id").collect())
    if not rows:
        return np.zeros(text_features(pa.array([""])).shape[1])
    return fit(np.array([row["features"] for row in rows]),
               np.array([row["quality"] > 0 for row in rows]))


def _logit(chance: Column) -> Column:
    safe = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), chance))
    return F.log(safe / (1 - safe))


def _prior_size(sites: DataFrame, above: str) -> float:
    """Documents that the level above counts for, by the method of moments.

    Sites that differ no more than chance allows get the largest prior.
    """
    spread = F.col("sum") / F.col("rows") - F.col(above)
    noise = F.col(above) * (1 - F.col(above))
    row = sites.agg(F.sum(F.col("rows") * spread * spread).alias("between"),
                    F.sum(noise).alias("noise"), F.sum("rows").alias("rows"),
                    F.sum(F.col("rows") * noise).alias("all_noise")).first()
    if not row["rows"]:
        return PRIOR_RANGE[1]
    excess = (row["between"] - row["noise"]) / row["rows"]
    size = row["all_noise"] / row["rows"] / excess if excess > 0 else PRIOR_RANGE[1]
    return min(max(size, PRIOR_RANGE[0]), PRIOR_RANGE[1])


def site_quality(docs: DataFrame, host: Column, path: Column, weights: np.ndarray) -> DataFrame:
    """Quality of each document given its text and site.

    Returns ``doc_id, evidence`` (of the text alone), ``host_quality, path_quality,
    quality`` and ``kept``, a row per input row.  Null hosts are one host and null
    paths one path of their host; null and empty texts are judged as texts of no words.
    """
    work = Workspace(docs.sparkSession, "site-quality")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch):
                chance = 1 / (1 + np.exp(-text_features(part.column("text")) @ weights))
                yield pa.record_batch([*(part.column(n) for n in ("doc_id", "host", "path")),
                                       pa.array(chance)],
                                      names=["doc_id", "host", "path", "evidence"])

    scored = work.keep(
        docs.select(F.col("doc_id").cast("long"), F.coalesce(host.cast("string"), F.lit("")).alias("host"),
                    F.coalesce(path.cast("string"), F.lit("")).alias("path"), "text")
        .mapInArrow(score, "doc_id long, host string, path string, evidence double"), "scored")
    paths = scored.groupBy("host", "path").agg(F.sum("evidence").alias("sum"),
                                               F.count("*").alias("rows"))
    hosts = paths.groupBy("host").agg(F.sum("sum").alias("sum"), F.sum("rows").alias("rows"))
    everything = hosts.agg(F.sum("sum"), F.sum("rows")).first()
    overall = everything[0] / everything[1] if everything[1] else 0.5

    hosts = hosts.withColumn("overall", F.lit(overall))
    size = _prior_size(hosts, "overall")
    hosts = hosts.select("host", ((F.col("sum") + size * overall) / (F.col("rows") + size))
                         .alias("host_quality"))
    paths = paths.join(hosts, "host")
    size = _prior_size(paths, "host_quality")
    paths = paths.select("host", "path", "host_quality", (
        (F.col("sum") + size * F.col("host_quality")) / (F.col("rows") + size)).alias("path_quality"))
    joined = _logit(F.col("evidence")) + _logit(F.col("path_quality")) - _logit(F.lit(overall))
    return (scored.join(paths, ["host", "path"])
            .select("doc_id", "evidence", "host_quality", "path_quality",
                    (1 / (1 + F.exp(-joined))).alias("quality"))
            .withColumn("kept", F.col("quality") >= KEEP_FROM))


def corpus_site_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; sources are the hosts and languages their paths."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source", "lang")
    weights = learn_classifier(docs, read_table(spark, data_dir, "labels"))
    return site_quality(docs, F.col("source"), F.col("lang"), weights)
