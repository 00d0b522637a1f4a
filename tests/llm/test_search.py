"""Nearest codes against distances to every row."""

import random

from pyspark.sql import functions as F

from effort_ledger.llm import hamming_search


def test_nearest_rows_with_ties(spark, monkeypatch):
    monkeypatch.setattr(hamming_search, "SHARD_ROWS", 150)
    draw = random.Random(2)
    vectors = {at: [draw.choice([-1.0, 0.0, 1.0]) for _ in range(40)] for at in range(400)}
    vectors |= {at: vectors[0] for at in range(400, 420)}
    rows = [(at, vector, "x") for at, vector in vectors.items()] + [(999, None, "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, code string")
    found = {}
    for row in hamming_search.nearest_embeddings(table, F.col("vec_id") % 50 == 0, k=10).collect():
        found.setdefault(row["query_id"], {})[row["rank"]] = (row["distance"], row["vec_id"])
    assert set(found) == {at for at in vectors if at % 50 == 0}
    for query, best in found.items():
        every = sorted((sum((a > 0) != (b > 0) for a, b in zip(vectors[query], other, strict=True)),
                        at) for at, other in vectors.items())
        assert [best[rank] for rank in range(1, 11)] == every[:10]


def test_repeated_query_rows_each_get_all_neighbours(spark):
    vectors = [(at, [1.0] * (at % 16) + [-1.0] * (16 - at % 16)) for at in range(40)]
    table = spark.createDataFrame([*vectors, vectors[0], (0, [1.0] * 16)],
                                  "vec_id long, embedding array<double>")
    found = hamming_search.nearest_embeddings(table, "vec_id = 0", k=6).collect()
    ranks = sorted((row["rank"], row["distance"], row["vec_id"]) for row in found)
    low = [(1, 0, 0), (2, 0, 0), (3, 0, 16), (4, 0, 32), (5, 1, 1), (6, 1, 17)]
    high = [(1, 0, 0), (2, 1, 15), (3, 1, 31), (4, 2, 14), (5, 2, 30), (6, 3, 13)]
    assert ranks == sorted([*low, *low, *high])
