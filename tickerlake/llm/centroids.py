"""Clusters of embedding vectors: k-means whose assignments use Orchard's search.

Every centroid has a list of all centroids by distance from it.  A vector starts at one
centroid and goes down that centroid's list; when it meets a nearer one, it goes on in
the list of that one, from its beginning.  Centroids met before are passed over, and the
search ends at the first that is more than twice as far from the current centroid as the
vector is: by the triangle inequality, none behind it can be nearer.

Components are whole numbers (``SCALE`` times the value, rounded down), so that sums,
centroids and distances are exact and do not depend on how the vectors are partitioned.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm.store import Workspace, read_table

CLUSTERS = 8
ROUNDS = 10
SIZE = 64
SCALE = 1024
SEED = 3


def whole_vectors(vectors: DataFrame, size: int = SIZE, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and ``vector`` of whole numbers, for each usable ``embedding``.

    Left out are null vectors, vectors of another length, and vectors with a component
    that is null, not finite, or so large that a squared distance would not fit 64 bits
    (beyond about 185,000 at the default size and scale).
    """
    bound = isqrt((2 ** 61 - 1) // size) / scale
    fits = F.forall("embedding", lambda x: F.coalesce(F.abs(x) <= bound, F.lit(False)))
    return vectors.filter((F.size("embedding") == size) & fits).select("vec_id", F.transform(
        "embedding", lambda x: F.floor(x.cast("double") * scale).cast("int")).alias("vector"))


def starting_centroids(vectors: DataFrame, count: int = CLUSTERS, seed: int = SEED) -> np.ndarray:
    """The vectors whose id, hashed with the seed, comes first; all if there are fewer."""
    order = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("vec_id").cast("string")), 256)
    rows = vectors.orderBy(order, "vector").limit(count).collect()
    return np.array([row["vector"] for row in rows], dtype=np.int64)


def nearest(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each point and its squared distance.

    Of equally near centroids the one with the smallest number is taken.
    """
    apart = ((centroids[:, None] - centroids) ** 2).sum(axis=2)
    lists = np.argsort(apart, axis=1, kind="stable")
    at_least = -(-apart // 4)  # squared distances: twice as far is four times as much
    best = np.zeros(len(points), dtype=np.int64)
    distance = ((points - centroids[0]) ** 2).sum(axis=1)
    place = np.zeros(len(points), dtype=np.int64)
    met = np.zeros((len(points), len(centroids)), dtype=bool)
    met[:, 0] = True
    searching = np.arange(len(points))
    while len(searching):
        here = best[searching]
        other = lists[here, place[searching]]
        near = at_least[here, other] <= distance[searching]
        searching, other = searching[near], other[near]
        place[searching] += 1
        new = ~met[searching, other]
        point, other = searching[new], other[new]
        met[point, other] = True
        found = ((points[point] - centroids[other]) ** 2).sum(axis=1)
        closer = (found < distance[point]) | ((found == distance[point]) & (other < best[point]))
        point = point[closer]
        best[point], distance[point], place[point] = other[closer], found[closer], 0
        searching = searching[place[searching] < len(centroids)]
    return best, distance


def _points(batch: pa.RecordBatch) -> np.ndarray:
    values = batch.column("vector").flatten().to_numpy().astype(np.int64)
    return values.reshape(batch.num_rows, -1)


def _sums(centroids: np.ndarray):
    """Per task: number of vectors and sum of each component, by nearest centroid."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros_like(centroids), np.zeros(len(centroids), dtype=np.int64)
        for batch in batches:
            if batch.num_rows:
                points = _points(batch)
                cluster, _ = nearest(points, centroids)
                for k in np.unique(cluster):
                    total[k] += points[cluster == k].sum(axis=0)
                count += np.bincount(cluster, minlength=len(centroids))
        filled = np.flatnonzero(count)
        yield pa.record_batch([pa.array(filled), pa.array(count[filled]),
                               pa.array(list(total[filled]), pa.list_(pa.int64()))],
                              names=["cluster", "count", "total"])
    return run


def _assign(centroids: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cluster, distance = nearest(_points(batch), centroids)
                yield pa.record_batch([batch.column("vec_id"), pa.array(cluster.astype(np.int32)),
                                       pa.array(distance)], names=["vec_id", "cluster", "distance"])
    return run


def fit(vectors: DataFrame, centroids: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """Centroids after ``rounds`` of moving each to the mean of its vectors, rounded down.

    A centroid without vectors stays.  Only the sums of each cluster reach the driver.
    """
    for _ in range(rounds):
        sums = (vectors.select("vector")
                .mapInArrow(_sums(centroids), "cluster long, count long, total array<long>")
                .select("cluster", "count", F.posexplode("total").alias("at", "value"))
                .groupBy("cluster", "at").agg(F.sum("value").alias("value"),
                                              F.sum("count").alias("count")).collect())
        centroids = centroids.copy()
        for row in sums:
            centroids[row["cluster"], row["at"]] = row["value"] // row["count"]
    return centroids


def clusters(vectors: DataFrame, count: int = CLUSTERS, rounds: int = ROUNDS, size: int = SIZE,
             scale: int = SCALE, seed: int = SEED) -> DataFrame:
    """Cluster of each usable vector of (``vec_id``, ``embedding``).

    Returns ``vec_id, cluster, distance`` (squared, to the final centroid),
    ``cluster_inertia`` and ``inertia`` (distances summed over the cluster and over all)
    and ``centroid``.  Vectors left out by ``whole_vectors`` have no row; rows that share
    an id each have their own.  Without usable vectors the result is empty.
    """
    spark = vectors.sparkSession
    work = Workspace(spark, "centroids")
    whole = work.keep(whole_vectors(vectors, size, scale), "vectors")
    centroids = starting_centroids(whole, count, seed)
    if len(centroids):
        centroids = fit(whole, centroids, rounds)
    id_type = whole.schema["vec_id"].dataType.simpleString()
    found = whole.mapInArrow(_assign(centroids), f"vec_id {id_type}, cluster int, distance long")
    found = work.keep(found, "assigned")
    sums = {row["cluster"]: row["sum"] for row in
            found.groupBy("cluster").agg(F.sum("distance").alias("sum")).collect()}
    facts = spark.createDataFrame(  # a row per cluster
        [(k, total, sum(sums.values()), centroids[k].tolist()) for k, total in sums.items()],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return found.join(F.broadcast(facts), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def corpus_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every usable vector of the embeddings, with a digest of its centroid."""
    found = clusters(read_table(spark, data_dir, "embeddings"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.withColumn("centroid_sha256", digest).drop("centroid")
