"""Clusters of vectors around centroids, in whole numbers."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obitus.llm.stages import stored

#: Largest scaled component; a squared distance over many dimensions still fits a long.
LARGEST = 1 << 27


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid and squared distance to it, per row.

    For each dimension, the squared differences between every integer that
    occurs there and every centroid are worked out once; a distance is then a
    sum of looked-up rows.  Of equally near centroids, the first one counts.
    """
    distances = np.zeros((len(vectors), len(centroids)), np.int64)
    for column, centres in zip(vectors.T, centroids.T, strict=True):
        occurring, at = np.unique(column, return_inverse=True)
        distances += ((occurring[:, None] - centres) ** 2)[at]
    cluster = distances.argmin(axis=1)
    return cluster, distances[np.arange(len(vectors)), cluster]


def _matrix(batch: pa.RecordBatch, dimensions: int) -> np.ndarray:
    vectors = batch["vector"].flatten().to_numpy().reshape(-1, dimensions)
    if vectors.size and max(vectors.max(), -vectors.min()) > LARGEST:
        raise ValueError(f"scaled vectors must stay within {LARGEST} of zero")
    return vectors


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Centroids moved to the mean of their vectors, rounded down; those
    without vectors stay."""

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for batch in batches:
            rows = _matrix(batch, centroids.shape[1])
            cluster, _ = nearest_centroids(rows, centroids)
            counts += np.bincount(cluster, minlength=len(centroids))
            for k in np.unique(cluster):
                sums[k] += rows[cluster == k].sum(axis=0)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"cluster": used, "members": counts[used], "sums": pa.array(list(sums[used]), pa.list_(pa.int64()))})

    sums = vectors.select("vector").mapInArrow(add, "cluster long, members long, sums array<long>")
    totals = (
        sums.select("cluster", "members", F.posexplode("sums").alias("dimension", "part"))
        .groupBy("cluster", "dimension")
        .agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("total"), F.sum("members").alias("members"))
    )
    moved = centroids.copy()
    for row in totals.collect():  # one row per centroid and dimension
        moved[row.cluster, row.dimension] = int(row.total) // row.members
    return moved


def cluster_vectors(
    vectors: DataFrame, clusters: int = 16, rounds: int = 3, dimensions: int = 64, scale: int = 64, seed: int = 1,
    id_col: str = "vec_id", vector_col: str = "embedding",
) -> DataFrame:
    """Group vectors around ``clusters`` centroids by squared distance.

    A component x counts as the integer floor(``scale`` * x).  Vectors that are
    null, hold null or non-finite components or have another length than
    ``dimensions`` are left out.  Centroids start at the vectors whose
    ``seed:id`` has the smallest SHA-256 (those without an id last, equal ids by
    their vectors), so the result does not depend on the order of the rows.
    Fewer vectors than ``clusters`` give fewer centroids.

    Returns one row per vector, repeats included: ``id_col``, ``cluster``,
    squared ``distance``, ``cluster_inertia`` and ``inertia`` (distances summed
    over the cluster and over all) and ``centroid`` (array of long).  Other
    columns are ignored.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    whole = rows.filter((F.size("vector") == dimensions) & finite).withColumn(
        "vector", F.transform("vector", lambda x: F.floor(x.cast("double") * scale))
    )
    whole = stored(whole, "whole-vectors")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = whole.orderBy(drawn.asc_nulls_last(), "vector").limit(clusters).collect()
    centroids = np.array([row.vector for row in first], np.int64).reshape(-1, dimensions)
    for _ in range(rounds if first else 0):
        centroids = _moved(whole, centroids)

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = nearest_centroids(_matrix(batch, dimensions), centroids)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(cluster.astype(np.int32)), pa.array(distance)], ["id", "cluster", "distance"])

    kind = whole.schema["id"].dataType.simpleString()
    assigned = stored(whole.mapInArrow(assign, f"id {kind}, cluster int, distance long"), "clusters")
    sums = {row.cluster: int(row.total) for row in assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    facts = spark.createDataFrame(
        [(k, total, sum(sums.values()), centroids[k].tolist()) for k, total in sums.items()],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>",
    )
    return assigned.join(F.broadcast(facts), "cluster").select(  # at most one row per centroid
        F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid"
    )
