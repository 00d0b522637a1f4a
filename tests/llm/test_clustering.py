"""Clusters against a plain k-means in Python integers. Vectors are made up for the tests."""

import hashlib
import math
import random

import numpy as np

from effort_ledger.llm.clustering import cluster_vectors, nearest, transform


def plain_clusters(rows, clusters=8, rounds=10):
    """Per row: vec_id, cluster and distance; and the centroids."""
    rows = [(vec_id, [math.floor(1024 * float(x)) for x in vector]) for vec_id, vector in rows
            if vector is not None and len(vector) == 64
            and all(x is not None and math.isfinite(x) for x in vector)]
    order = sorted(rows, key=lambda row: (row[0] is None, hashlib.sha256(
        f"3:{row[0]}".encode()).hexdigest() if row[0] is not None else "", row[1]))
    centroids = [vector for _, vector in order[:clusters]]

    def assign():
        found = []
        for vec_id, vector in rows:
            distances = [sum((a - b) ** 2 for a, b in zip(vector, centroid, strict=True))
                         for centroid in centroids]
            found.append((vec_id, distances.index(min(distances)), min(distances)))
        return found

    for _ in range(rounds):
        found = assign()
        for number in range(len(centroids)):
            members = [vector for (_, vector), (_, at, _) in zip(rows, found, strict=True)
                       if at == number]
            if members:
                centroids[number] = [sum(column) // len(members)
                                     for column in zip(*members, strict=True)]
    return assign(), centroids


def test_equals_plain_clusters(spark):
    draw = random.Random(2)
    centres = [[draw.uniform(-1, 1) for _ in range(64)] for _ in range(5)]
    rows = [(at, [draw.gauss(x, 0.3) for x in draw.choice(centres)]) for at in range(200)]
    rows += [(200, None), (201, []), (202, [1.0] * 63), (203, [None] + [1.0] * 63),
             (204, [float("nan")] * 64), (205, [float("inf")] * 64), (206, [0.0] * 64),
             (207, [-900.5] * 64), rows[3], rows[3], (None, [0.25] * 64)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr(
        "*", "1 as cluster", "2 as centroid")
    wanted, centroids = plain_clusters(rows)
    found = cluster_vectors(table.repartition(5)).collect()
    key = lambda row: (row[0] is None, row)
    assert (sorted((tuple(row)[:3] for row in found), key=key) == sorted(wanted, key=key))
    for row in found:
        assert row["centroid"] == centroids[row["cluster"]]
        assert row["inertia"] == sum(distance for *_, distance in wanted)
        assert row["cluster_inertia"] == sum(
            distance for _, number, distance in wanted if number == row["cluster"])


def test_few_equal_or_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    few = spark.createDataFrame([(at, [0.5] * 64) for at in range(3)], schema)
    assert {tuple(row)[1:5] for row in cluster_vectors(few).collect()} == {(0, 0, 0, 0)}
    assert cluster_vectors(few.where("vec_id > 9")).collect() == []


def test_search_keeps_ties_and_distances():
    draw = np.random.RandomState(1)
    vectors, centroids = draw.randint(-3, 3, (500, 64)), draw.randint(-3, 3, (8, 64))
    centroids[5] = centroids[2]
    found, sums = nearest(transform(vectors), transform(centroids))
    distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    assert (found == distances.argmin(axis=1)).all()
    assert (sums == 64 * distances.min(axis=1)).all()
