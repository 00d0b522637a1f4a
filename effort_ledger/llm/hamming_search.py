"""Exact top-k search over binary codes by incremental multi-index hashing.

A code is cut into 16-bit segments, each with a table from segment value to rows. A search looks
up the query's segments, then all values one bit away, two bits away and so on. After radius r in
j of m segments, every code within m * r + j - 1 bits has been seen in some table. The search stops
as soon as the k-th best distance found lies within that range, so no better row can be missing.

Queries in blocks meet the rows in shards, so neither side has to fit into one task.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from effort_ledger.llm.frames import staged

SEGMENT_BITS = 16
SHARD_ROWS = 8192
QUERY_BLOCK = 2048


@lru_cache(maxsize=None)
def _flips(radius: int) -> np.ndarray:
    """All segment masks with ``radius`` bits."""
    values = np.arange(1 << SEGMENT_BITS, dtype=np.uint16)
    return values[np.bitwise_count(values) == radius]


class SegmentTables:
    """Index over codes given as rows of 16-bit segments."""

    def __init__(self, codes: np.ndarray) -> None:
        self.codes = codes
        self.order = [np.argsort(segment, kind="stable") for segment in codes.T]
        counts = [np.bincount(segment, minlength=1 << SEGMENT_BITS) for segment in codes.T]
        self.ends = [np.concatenate(([0], np.cumsum(count))) for count in counts]

    def nearest(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and distances of the k nearest codes, ties by position."""
        segments = len(query)
        distance = np.full(len(self.codes), np.iinfo(np.int32).max, np.int32)
        seen, k = np.zeros(0, np.int64), min(k, len(self.codes))
        for radius in range(SEGMENT_BITS + 1):
            for at in range(segments):
                values = (query[at] ^ _flips(radius)).astype(np.int64)
                starts = self.ends[at][values]
                sizes = self.ends[at][values + 1] - starts
                within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                rows = self.order[at][np.repeat(starts, sizes) + within]
                rows = rows[distance[rows] == np.iinfo(np.int32).max]
                distance[rows] = np.bitwise_count(self.codes[rows] ^ query).sum(axis=1)
                seen = np.concatenate((seen, rows))
                if len(seen) >= k and (np.partition(distance[seen], k - 1)[k - 1]
                                       <= segments * radius + at):
                    best = seen[np.lexsort((seen, distance[seen]))][:k]
                    return best, distance[best]
        return seen[:0], distance[:0]


def _codes(column: pd.Series) -> np.ndarray:
    return np.stack([np.frombuffer(code, np.uint16) for code in column])


def sign_codes(embeddings: pd.Series) -> pd.Series:
    """One bit per dimension, set where the value is positive, padded to whole segments."""
    def pack(vector: np.ndarray) -> bytes:
        code = np.packbits(np.nan_to_num(np.array(vector, float)) > 0).tobytes()
        return code + b"\0" * (len(code) % 2)
    return embeddings.map(pack, na_action="ignore")


def nearest_codes(rows: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k nearest rows of each query by Hamming distance: query_id, rank, vec_id, distance.

    Both tables have vec_id and code (binary, whole 16-bit segments). Only codes of equal length
    are compared. Ties go to the smaller vec_id, a query that is also a row finds itself, and rows
    without code or vec_id take no part. Repeated rows count each as neighbours; a query that is
    repeated is searched once and gets its neighbours as often. Codes of any length are compared
    whole. Without rows or queries, the result is empty.
    """
    present = "code is not null and length(code) > 0 and vec_id is not null"
    rows = rows.where(present)
    queries = queries.where(present).groupBy("vec_id", "code").agg(F.count("*").alias("copies"))
    shards = max(1, -(-rows.count() // SHARD_ROWS))
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    size = F.length("code").alias("size")

    def deal(count: int, salt: int):
        return F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(count)).cast("int")

    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    by = ["size", "shard", "block"]
    left = rows.select("vec_id", "code", size, deal(shards, 1).alias("shard"),
                       every(blocks).alias("block"))
    right = queries.select("vec_id", "code", "copies", size, every(shards).alias("shard"),
                           deal(blocks, 2).alias("block"))

    def search(shard: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(shard) and len(block):
            shard = shard.sort_values("vec_id", kind="stable")
            ids, tables = shard["vec_id"].to_numpy(), SegmentTables(_codes(shard["code"]))
            for query, code in zip(block.itertuples(), _codes(block["code"]), strict=True):
                best, distance = tables.nearest(code, k)
                found.append(pd.DataFrame({
                    "query_id": query.vec_id, "query": query.code, "copies": query.copies,
                    "vec_id": ids[best], "distance": distance.astype(np.int32)}))
        empty = pd.DataFrame({name: [] for name in ("query_id", "query", "copies", "vec_id", "distance")})
        return pd.concat(found) if found else empty

    found = (left.groupBy(*by).cogroup(right.groupBy(*by))
             .applyInPandas(search, "query_id long, query binary, copies long, vec_id long, distance int"))
    order = Window.partitionBy("query_id", "query").orderBy("distance", "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "distance",
                    F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .drop("col"))


def nearest_embeddings(embeddings: DataFrame, is_query, k: int = 10) -> DataFrame:
    """``nearest_codes`` over the sign codes of ``embeddings`` (vec_id, embedding); the rows where
    the condition ``is_query`` holds are the queries."""
    code = F.pandas_udf(sign_codes, "binary")
    coded = staged(embeddings.select("vec_id", code("embedding").alias("code")), "hamming_search")
    return nearest_codes(coded, coded.where(is_query), k)
