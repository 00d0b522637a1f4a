"""Near-duplicate documents by SimHash: fingerprints that differ in few bits are linked.

Two fingerprints of 64 bits that differ in at most d bits agree in full on at least two of
d + 2 blocks of bits. The bits of two blocks form the top nodes of the index, which spreads
it over the cluster: only fingerprints below the same top node are compared, each node by the
Gray-order index of ``gray_index``. Copies share one fingerprint and are linked through it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from effort_ledger.llm.components import star_forest
from effort_ledger.llm.frames import LAST_RANK, rank_of, staged, text_bytes
from effort_ledger.llm.gray_index import join_labels, link_groups

SHINGLE_SEED = 42
#: Fingerprints compared in one task. Top nodes with more are dealt out in slices, and every
#: pair of slices meets in some task.
NODE_LIMIT = 1 << 17
SMALL_NODE = 32


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of the word shingles of a text, A-Z lower-cased; 0 if it has no word."""
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size)), strict=False))
    count = len(words) - size + 1
    codes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)),
                        np.uint64, count)
    ones = np.zeros(64, np.int64)
    for at in range(0, count, 1 << 14):
        part = codes[at: at + (1 << 14)].astype(">u8").view(np.uint8)
        ones += np.unpackbits(part).reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > count).view(">u8")[0])


def _fingerprints(shingle_words: int):
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(data.tobytes(), shingle_words)
                      for data in text_bytes(batch.column("text"))]
            keys = [name for name in batch.schema.names if name != "text"]
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, keys), pa.array(np.array(values, np.uint64).view(np.int64))],
                names=[*keys, "print"])
    return fill


def _gray_rank(code: Column) -> Column:
    """Position of a code in the Gray sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(F.shiftrightunsigned(code, shift))
    return code


def _block_masks(distance: int) -> list[int]:
    """Bits of every pair of blocks, as signed 64-bit values."""
    edges = np.linspace(0, 64, distance + 3).round().astype(int).tolist()
    blocks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:], strict=False)]
    masks = (a | b for a, b in combinations(blocks, 2))
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def _node_links(distance: int):
    """Link fingerprints below each top node. Rows arrive sorted by node, then in Gray order."""
    def link(prints: np.ndarray, starts: np.ndarray) -> np.ndarray:
        sizes = np.diff(np.append(starts, len(prints)))
        node = np.repeat(np.arange(len(starts)), sizes)
        labels = np.arange(len(prints))
        small = np.flatnonzero(np.repeat(sizes <= SMALL_NODE, sizes))
        for step in range(1, min(SMALL_NODE, len(small))):
            left, right = small[:-step], small[step:]
            together = node[left] == node[right]
            if not together.any():
                break
            left, right = left[together], right[together]
            near = np.bitwise_count(prints[left] ^ prints[right]) <= distance
            labels = join_labels(labels, left[near], right[near])
        for at in np.flatnonzero(sizes > SMALL_NODE):
            part = slice(starts[at], starts[at] + sizes[at])
            labels[part] = starts[at] + link_groups(prints[part], distance)
        return labels

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64) for _ in range(4)]
        for batch in _with_end(batches):
            if batch is not None:
                new = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
                held = [np.concatenate(pair) for pair in zip(held, new, strict=True)]
            keys, prints = np.stack(held[:3]), held[3]
            if not len(prints):
                continue
            changes = (keys[:, 1:] != keys[:, :-1]).any(axis=0)
            starts = np.flatnonzero(np.concatenate(([True], changes)))
            end = len(prints)
            if batch is not None:  # the last node may go on in the next batch
                end, starts = starts[-1], starts[:-1]
            if end:
                codes = prints[:end].view(np.uint64)
                labels = link(codes, starts)
                linked = np.flatnonzero(labels != np.arange(end))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(prints[linked]), pa.array(prints[labels[linked]])], names=["a", "b"])
            held = [column[end:] for column in held]
    return run


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def fingerprint_links(prints: DataFrame, distance: int,
                      node_limit: int = NODE_LIMIT) -> DataFrame:
    """Links (a, b) that connect all distinct values of ``print`` within ``distance`` bits.

    The links connect the same groups as all close pairs do, but a group of n fingerprints
    gives about n links below each top node, not n squared.
    """
    masks = F.array(*[F.col("print").bitwiseAND(F.lit(mask).cast("long"))
                      for mask in _block_masks(distance)])
    keyed = prints.select("print", F.posexplode(masks).alias("mask", "shared"))
    node = ["mask", "shared"]
    large = (keyed.groupBy(*node).count().where(F.col("count") > node_limit)
             .select(*node, F.ceil(F.col("count") * 2 / node_limit).cast("int").alias("slices")))
    own = F.pmod(F.xxhash64("print"), F.col("slices")).cast("int")
    meetings = F.transform(F.sequence(F.lit(0), F.col("slices") - 1), lambda other: (
        F.least(own, other) * F.col("slices") + F.greatest(own, other)))
    dealt = (keyed.join(large, node, "left")
             .select(*node, "print", F.explode(
                 F.when(F.col("slices").isNull(), F.array(F.lit(0))).otherwise(meetings))
                 .alias("meeting")))
    by = [*node, "meeting"]
    ordered = (dealt.repartition(*by).sortWithinPartitions(*by, _gray_rank(F.col("print")))
               .select(*[F.col(name).cast("long") for name in by], "print"))
    return ordered.mapInArrow(_node_links(distance), "a long, b long")


def _components(prints: DataFrame, key: Column, distance: int) -> DataFrame:
    """The smallest key of each fingerprint's group: (print, component)."""
    firsts = prints.groupBy("print").agg(F.min(key).alias("first"))
    roots = star_forest(fingerprint_links(firsts.select("print"), distance))
    rooted = (firsts.join(roots.withColumnRenamed("node", "print"), "print", "left")
              .withColumn("root", F.coalesce("root", "print")))
    return rooted.join(rooted.groupBy("root").agg(F.min("first").alias("component")),
                       "root").select("print", "component")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """Fingerprint and near-duplicate group of each document: doc_id, fingerprint (16 hex
    digits), component_id (smallest doc_id of the group, its own if it has no near duplicate).

    Null and empty texts and texts without words have fingerprint 0 and are linked like any
    other. A text with fewer words than a shingle is one shingle. Rows without doc_id are
    grouped too and rank last; a group of only such rows has a null component_id. Rows with a
    repeated doc_id each give a row. Texts of any length count whole; other columns are ignored, and an
    empty table gives no rows.
    """
    prints = staged(docs.select(rank_of(F.col("doc_id")).alias("rank"), "text").mapInArrow(
        _fingerprints(shingle_words), "rank long, print long"), "near_duplicates")
    components = _components(prints, F.col("rank"), distance)
    known = lambda column: F.nullif(F.col(column), F.lit(LAST_RANK))
    return (prints.join(components, "print")
            .select(known("rank").alias("doc_id"),
                    F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                    known("component").alias("component_id")))


def without_near_duplicates(docs: DataFrame, shingle_words: int = 4,
                            distance: int = 4) -> DataFrame:
    """``docs`` (doc_id, text, any others) with one row of each near-duplicate group: one with
    the smallest doc_id. Rows that share a doc_id or have none are told apart by their text, and
    one row stays of those that agree in both."""
    row = [rank_of(F.col("doc_id")).alias("rank"), F.xxhash64("text").alias("content")]
    prints = staged(docs.select(*row, "text").mapInArrow(
        _fingerprints(shingle_words), "rank long, content long, print long"), "near_duplicates")
    key = F.struct("rank", "content")
    surplus = (prints.join(_components(prints, key, distance), "print")
               .where(key != F.col("component")).select("rank", "content").distinct())
    # Equal rows combine before the shuffle, so many copies do not meet in one task.
    single = docs.select(*row, F.struct("*").alias("doc")).dropDuplicates(["rank", "content"])
    return single.join(surplus, ["rank", "content"], "left_anti").select("doc.*")
