"""Cluster vectors around centroids in exact integers, by Walsh-Hadamard progressive search.

Vectors and centroids are transformed once. The transform keeps squared distances, up to a
factor, and its coefficients run from coarse to fine. So the distance to a centroid is the sum of
squared coefficient differences, and a centroid whose first terms exceed the whole distance to
another one is out. The centroids that stay are summed to the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effort_ledger.llm.frames import staged

#: A component x counts as floor(1024 * x).
SCALE = 1024
#: Below this, sums of squared coefficients fit into 64 bits.
_LARGEST = 1 << 24
#: Coefficients summed before centroids are dropped.
_FIRST_STOPS = (8, 24)


def transform(vectors: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of each row of integers; twice gives the row times its length."""
    count, size = vectors.shape
    half = 1
    while half < size:
        pairs = vectors.reshape(count, size // (2 * half), 2, half)
        vectors = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), 2)
        half *= 2
    return vectors.reshape(count, size)


@lru_cache(maxsize=None)
def _coarse_first(size: int) -> np.ndarray:
    """The coefficients in ascending order of the sign changes of their patterns."""
    patterns = transform(np.eye(size, dtype=np.int64))
    return np.argsort((patterns[:, 1:] != patterns[:, :-1]).sum(axis=1), kind="stable")


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per transformed vector, the number of the nearest centroid and its squared distance times
    the vector size. Ties go to the smaller number."""
    size = vectors.shape[1]
    sums = np.zeros((len(vectors), len(centroids)), np.int64)
    stays = np.ones(sums.shape, bool)
    start = 0
    for end in (*(stop for stop in _FIRST_STOPS if stop < size), size):
        rows, numbers = np.nonzero(stays)
        change = vectors[rows, start:end] - centroids[numbers, start:end]
        sums[rows, numbers] += np.einsum("ij,ij->i", change, change)
        if end < size:
            leader = np.where(stays, sums, np.iinfo(np.int64).max).argmin(axis=1)
            rest = vectors[:, end:] - centroids[leader, end:]
            reached = (sums[np.arange(len(vectors)), leader] + np.einsum("ij,ij->i", rest, rest))
            stays &= sums <= reached[:, None]
        start = end
    sums[~stays] = np.iinfo(np.int64).max
    best = sums.argmin(axis=1)
    return best, sums[np.arange(len(vectors)), best]


def _coefficients(size: int):
    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Missing components become NaN, which is not finite either.
            parts = batch.column(1).flatten().to_numpy(zero_copy_only=False).astype(float)
            parts = parts.reshape(-1, size)
            valid = np.isfinite(parts).all(axis=1)
            whole = np.floor(SCALE * parts[valid])
            if (np.abs(whole) >= _LARGEST).any():
                raise ValueError(f"vector components of {_LARGEST // SCALE} or more")
            found = transform(whole.astype(np.int64))[:, _coarse_first(size)].astype(np.int32)
            ends = np.arange(0, found.size + 1, size, dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).filter(pa.array(valid)),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(found.ravel()))],
                names=["vec_id", "coefficients"])
    return prepare


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy().astype(np.int64).reshape(-1, size)


def _member_sums(centroids: np.ndarray):
    """Per task and centroid, the count and the sums of the coefficients of its vectors."""
    clusters, size = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((clusters, size + 1), np.int64)
        for batch in batches:
            vectors = _matrix(batch.column("coefficients"), size)
            found, _ = nearest(vectors, centroids)
            for number in range(clusters):
                members = vectors[found == number]
                sums[number] += [len(members), *members.sum(axis=0)]
        numbers, places = np.indices(sums.shape)
        yield pa.RecordBatch.from_arrays(
            [pa.array(column.ravel()) for column in (numbers, places, sums)],
            names=["cluster", "place", "total"])
    return add


def _assignments(centroids: np.ndarray):
    size = centroids.shape[1]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, sums = nearest(_matrix(batch.column("coefficients"), size), centroids)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(found.astype(np.int32)), pa.array(sums // size)],
                names=["vec_id", "cluster", "distance"])
    return assign


def _components(coefficients: np.ndarray) -> np.ndarray:
    """The vectors, in Python integers, that have these coefficients."""
    size = coefficients.shape[1]
    in_place = np.zeros(coefficients.shape, object)
    in_place[:, _coarse_first(size)] = coefficients.astype(object)
    return transform(in_place) // size


def fit_centroids(prepared: DataFrame, clusters: int, rounds: int, seed: int,
                  size: int) -> np.ndarray:
    """Transformed centroids. Only their sums and counts reach the Spark driver."""
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = prepared.orderBy(draw.asc_nulls_last(), "coefficients").limit(clusters)
    centroids = np.array([row["coefficients"] for row in first.collect()], np.int64)
    centroids = centroids.reshape(-1, size)
    for _ in range(rounds if len(centroids) else 0):
        sums = np.zeros((len(centroids), size + 1), object)
        totals = (prepared.mapInArrow(_member_sums(centroids), "cluster long, place long, total long")
                  .groupBy("cluster", "place").agg(F.sum("total")))
        for number, place, total in totals.collect():
            sums[number, place] = total
        filled = np.flatnonzero(sums[:, 0])
        means = _components(sums[filled, 1:]) // sums[filled, :1]
        before, centroids = centroids, centroids.copy()
        centroids[filled] = transform(means)[:, _coarse_first(size)].astype(np.int64)
        if (before == centroids).all():  # further rounds would change nothing
            break
    return centroids


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, seed: int = 3,
                    size: int = 64) -> DataFrame:
    """Cluster ``vectors`` (vec_id, embedding): vec_id, cluster, distance (squared),
    cluster_inertia and inertia (distances summed over the cluster and over all) and centroid.

    Vectors with exactly ``size`` components (a power of two), all of them finite numbers, take
    part. The centroids start as the vectors whose ids have the smallest hashes. Each of the rounds
    assigns every vector to the nearest centroid and moves the centroids to the floor of their
    members' mean; an empty one stays. Then the vectors are assigned once more.

    Equal distances go to the smaller centroid number, equal hashes to the smaller vector. Vectors
    without an id start no centroid while others can. Repeated rows count each. With fewer vectors
    than clusters, each starts one; an empty table gives no rows. Other columns are ignored.
    """
    prepared = staged(vectors.where(F.size("embedding") == size).select("vec_id", "embedding")
                      .mapInArrow(_coefficients(size), "vec_id long, coefficients array<int>"),
                      "clustering")
    centroids = fit_centroids(prepared, clusters, rounds, seed, size)
    assigned = prepared.mapInArrow(_assignments(centroids), "vec_id long, cluster int, distance long")
    inertia = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    found = [(number, inertia.get(number, 0), sum(inertia.values()), list(map(int, centroid)))
             for number, centroid in enumerate(_components(centroids))]
    table = vectors.sparkSession.createDataFrame(
        found, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return assigned.join(F.broadcast(table), "cluster").select(  # one row per centroid
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
