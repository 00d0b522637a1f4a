"""Token-id files with random access to every id: directly addressable codes.

An id is cut into chunks of eight bits, lowest first. Level 0 holds the first chunk of every id, level
1 the second chunk of those that go on, and so on. A bitmap per level marks the ids that go on,
and a rank directory counts the marks before every 512 bits. So the chunks of the id at any
position are found by a few look-ups, without decoding its neighbours.

A file set is a Parquet table of segments. Each row holds whole documents in ascending doc_id
order: shard and start (first id, counted within the shard), doc_ids, ends (positions behind each
document's last id) and codes. Shards are ordered, too.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from effort_ledger.llm.frames import LAST_RANK, rank_of
from effort_ledger.llm.tokens import WordTokenizer

SEGMENT_IDS = 1 << 20
DIRECTORY_BYTES = 64


def pack_codes(ids: np.ndarray) -> bytes:
    """Chunk levels, continuation bitmaps and rank directories of a sequence of ids."""
    levels, rest = [], ids.astype(np.uint32)
    while True:
        goes_on = rest > 255
        bitmap = np.packbits(goes_on, bitorder="little")
        bitmap = np.pad(bitmap, (0, -len(bitmap) % DIRECTORY_BYTES))
        marks = np.bitwise_count(bitmap).reshape(-1, DIRECTORY_BYTES).sum(axis=1, dtype=np.uint32)
        directory = (np.cumsum(marks) - marks).astype("<u4")
        levels.append(struct.pack("<I", len(rest)) + (rest & 255).astype(np.uint8).tobytes()
                      + bitmap.tobytes() + directory.tobytes())
        if not goes_on.any():
            return struct.pack("<B", len(levels)) + b"".join(levels)
        rest = rest[goes_on] >> 8


class Codes:
    """Read access to packed codes."""

    def __init__(self, data: bytes) -> None:
        self.levels, at = [], 1
        for _ in range(data[0]):
            count = struct.unpack_from("<I", data, at)[0]
            blocks = -(-count // (8 * DIRECTORY_BYTES))
            chunks = np.frombuffer(data, np.uint8, count, at + 4)
            bitmap = np.frombuffer(data, np.uint8, blocks * DIRECTORY_BYTES, at + 4 + count)
            at += 4 + count + len(bitmap)
            self.levels.append((chunks, bitmap, np.frombuffer(data, "<u4", blocks, at)))
            at += 4 * blocks

    def __len__(self) -> int:
        return len(self.levels[0][0])

    def __getitem__(self, position: int) -> int:
        """The id at one position."""
        value = 0
        for depth, (chunks, bitmap, directory) in enumerate(self.levels):
            value |= int(chunks[position]) << (8 * depth)
            byte, bit = divmod(position, 8)
            if not bitmap[byte] >> bit & 1:
                break
            block = byte // DIRECTORY_BYTES
            before = bitmap[block * DIRECTORY_BYTES: byte]
            position = (int(directory[block]) + int(np.bitwise_count(before).sum())
                        + (int(bitmap[byte]) & ((1 << bit) - 1)).bit_count())
        return value

    def all(self) -> np.ndarray:
        """Every id in order."""
        value = np.zeros(0, np.uint32)
        for chunks, bitmap, _ in reversed(self.levels):
            higher, value = value, chunks.astype(np.uint32)
            goes_on = np.unpackbits(bitmap, count=len(chunks), bitorder="little").astype(bool)
            value[goes_on] |= higher << np.uint32(8)
        return value


def _segments(tokenizer, end_id: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, start = TaskContext.get().partitionId(), 0
        doc_ids: list[int] = []
        codes: list[np.ndarray] = []

        def segment() -> pa.RecordBatch:
            nonlocal start
            ends = np.cumsum([len(ids) for ids in codes])
            row = {"shard": shard, "start": start, "doc_ids": doc_ids[:], "ends": ends.tolist(),
                   "codes": pack_codes(np.concatenate(codes))}
            start += int(ends[-1])
            doc_ids.clear()
            codes.clear()
            return pa.RecordBatch.from_pylist([row], schema=pa.schema([
                ("shard", pa.int64()), ("start", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                ("ends", pa.list_(pa.int64())), ("codes", pa.binary())]))

        held = 0
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                encoded = tokenizer.value.encode(part.column(1).to_pylist())
                for doc_id, data in zip(part.column(0).to_pylist(), encoded, strict=True):
                    doc_ids.append(doc_id)
                    codes.append(np.append(np.frombuffer(data, "<u4"), np.uint32(end_id)))
                    held += len(codes[-1])
                    if held >= SEGMENT_IDS:
                        yield segment()
                        held = 0
        if codes:
            yield segment()
    return write


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0) -> None:
    """Encode the whole text of each document (doc_id, text), put ``end_id`` behind it and write
    all ids to ``path`` in ascending doc_id order.

    A null text counts as empty; texts of any length are encoded whole. Rows without doc_id come
    last; rows with equal doc_id are ordered by a hash of their text. An empty table gives files
    without ids. An existing ``path`` is an error.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(WordTokenizer(tokenizer_file))
    ordered = (docs.select(rank_of(F.col("doc_id")).alias("rank"), "text")
               .repartitionByRange("rank").sortWithinPartitions("rank", F.xxhash64("text")))
    ordered.mapInArrow(_segments(tokenizer, end_id),
                       "shard long, start long, doc_ids array<long>, ends array<long>, codes binary"
                       ).write.parquet(path)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids, ends = Codes(row["codes"]).all().astype("<u4"), row["ends"]
            starts = [0, *ends[:-1]]
            sums = [zlib.crc32(ids[start:end]) for start, end in zip(starts, ends, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["doc_ids"], pa.int64()),
                 pa.array(np.array(starts, np.int64) + row["start"] + row["before"]),
                 pa.array(np.diff([0, *ends]).astype(np.int64)), pa.array(sums, pa.int64())],
                names=["rank", "start", "n_tokens", "ids_crc32"])


def read_token_digests(spark: SparkSession, path: str) -> DataFrame:
    """Per document of a file set: doc_id, start (ids of all documents before it), n_tokens and
    ids_crc32 (checksum of its ids as little-endian 32-bit integers)."""
    segments = spark.read.parquet(path)
    sizes = segments.groupBy("shard").agg(F.sum(F.element_at("ends", -1)).alias("size"))
    before = sizes.select("shard", F.coalesce(F.sum("size").over(  # one row per file
        Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("before"))
    digests = segments.join(F.broadcast(before), "shard").mapInArrow(
        _documents, "rank long, start long, n_tokens long, ids_crc32 long")
    return digests.select(F.nullif("rank", F.lit(LAST_RANK)).alias("doc_id"), "start", "n_tokens",
                          "ids_crc32")
