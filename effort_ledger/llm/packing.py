"""Pack documents into training sequences of one length, by bounded-space online packing.

Every task keeps a fixed number of open windows. A document goes whole into the window that it
fills best. If none has room for it, the fullest is topped up with its first ids and leaves; the
rest opens a new window. What the tasks have left over is merged at the end, so that all sequences
but the last few are full.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from itertools import chain, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effort_ledger.llm.frames import staged
from effort_ledger.llm.tokens import WordTokenizer

SEQUENCE_TOKENS = 1024
OPEN_WINDOWS = 64
#: Tasks whose leftovers one merge takes: one window of less than a sequence each.
MERGED_TASKS = 4096
_ID_BYTES = 4
_PLACES = ("doc_id", "start", "length", "doc_tokens", "offset")
_ROWS = pa.schema([
    ("sequence_id", pa.int64()), ("is_full", pa.bool_()),
    ("pieces", pa.list_(pa.struct([(name, pa.int64()) for name in _PLACES]))),
    ("ids", pa.binary())])
_COLUMNS = ("sequence_id long, is_full boolean, pieces array<struct<"
            + ",".join(f"{name}:long" for name in _PLACES) + ">>, ids binary")


class Piece(NamedTuple):
    """Consecutive ids of one document, from position ``start`` on, as 32-bit integers."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // _ID_BYTES

    def cut(self, length: int) -> tuple[Piece, Piece]:
        at = length * _ID_BYTES
        return (self._replace(ids=self.ids[:at]),
                self._replace(start=self.start + length, ids=self.ids[at:]))


Window = list[Piece]


class OpenWindows:
    """The windows of one task that still have room, at most ``most``, fullest first."""

    def __init__(self, size: int, most: int) -> None:
        self.size, self.most = size, most
        self.windows: list[tuple[int, Window]] = []

    def _keep(self, room: int, window: Window) -> None:
        insort(self.windows, (room, window), key=lambda held: held[0])

    def add(self, piece: Piece) -> Iterator[Window]:
        """Place a piece and yield the windows that this fills."""
        while piece.length >= self.size:
            head, piece = piece.cut(self.size)
            yield [head]
        if not piece.ids:
            return
        best = bisect_left(self.windows, piece.length, key=lambda held: held[0])
        if best < len(self.windows):
            room, window = self.windows.pop(best)
            window.append(piece)
            if room == piece.length:
                yield window
            else:
                self._keep(room - piece.length, window)
        elif len(self.windows) < self.most:
            self._keep(self.size - piece.length, [piece])
        else:
            room, fullest = self.windows.pop(0)
            head, rest = piece.cut(room)
            yield [*fullest, head]
            self._keep(self.size - rest.length, [rest])


def refill(pieces: Iterable[Piece], sizes: Iterator[int]) -> Iterator[Window]:
    """Cut a run of pieces into windows of the given sizes; the last may have room left."""
    window, room = [], next(sizes)
    for piece in pieces:
        while piece.length >= room:
            head, piece = piece.cut(room)
            yield [*window, head]
            window, room = [], next(sizes)
        if piece.ids:
            window.append(piece)
            room -= piece.length
    if window:
        yield window


def last_sizes(tokens: int, size: int) -> Iterator[int]:
    """Full sequences, then the powers of two that make up the rest: none needs padding."""
    yield from repeat(size, tokens // size)
    rest = tokens % size
    yield from (1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1)
    yield size


def _rows(first_id: int, windows: list[Window], size: int | None) -> pa.RecordBatch:
    """Windows as rows. Those shorter than ``size`` are marked as not full."""
    rows = []
    for sequence_id, window in enumerate(windows, first_id):
        offset, places = 0, []
        for piece in window:
            places.append(dict(zip(_PLACES, (piece.doc_id, piece.start, piece.length,
                                             piece.doc_tokens, offset), strict=True)))
            offset += piece.length
        rows.append({"sequence_id": sequence_id, "is_full": size is None or offset == size,
                     "pieces": places, "ids": b"".join(piece.ids for piece in window)})
    return pa.RecordBatch.from_pylist(rows, schema=_ROWS)


def _pack_task(tokenizer, end_id: int, size: int, most: int):
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence_id, held = TaskContext.get().partitionId() << 32, OpenWindows(size, most)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part, full = batch.slice(at, 256), []
                encoded = tokenizer.value.encode(part.column(1).to_pylist())
                for doc_id, ids in zip(part.column(0).to_pylist(), encoded, strict=True):
                    ids += end
                    full += held.add(Piece(doc_id, 0, len(ids) // _ID_BYTES, ids))
                yield _rows(sequence_id, full, size)
                sequence_id += len(full)
        left = chain.from_iterable(window for _, window in held.windows)
        yield _rows(sequence_id, list(refill(left, repeat(size))), size)
    return pack


def _merge(first_id: int, size: int, last: bool):
    """Join the leftovers of a group; in the last merge, nothing is left over."""
    def merge(key: tuple, table: pa.Table) -> pa.Table:
        pieces = []
        for row in table.sort_by("sequence_id").to_pylist():
            for place in row["pieces"]:
                at = place["offset"] * _ID_BYTES
                pieces.append(Piece(place["doc_id"], place["start"], place["doc_tokens"],
                                    row["ids"][at: at + place["length"] * _ID_BYTES]))
        sizes = last_sizes(sum(piece.length for piece in pieces), size) if last else repeat(size)
        first = first_id + (key[0].as_py() << 32)
        return pa.Table.from_batches(
            [_rows(first, list(refill(pieces, sizes)), None if last else size)])
    return merge


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 0,
                   size: int = SEQUENCE_TOKENS, open_windows: int = OPEN_WINDOWS) -> DataFrame:
    """Pack ``docs`` (doc_id, text) into sequences of ``size`` ids: sequence_id, pieces, ids.

    Each document is its ids with ``end_id`` behind them. ``ids`` holds a sequence as little-endian
    32-bit integers; ``pieces`` says which ids of which document lie where. Every id lies in
    exactly one piece. The ids left at the very end, fewer than ``size``, form sequences whose
    lengths are powers of two. Sequence ids are unique and have gaps.

    A null text counts as empty and gives ``end_id`` alone. Texts of any length are cut. Repeated
    rows and rows without doc_id are packed each; ties go to the window opened first. Other
    columns are ignored. An empty table gives no sequence.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(WordTokenizer(tokenizer_file))
    packed = staged(docs.select("doc_id", "text").mapInArrow(
        _pack_task(tokenizer, end_id, size, open_windows), _COLUMNS), "packing")
    task = F.shiftright("sequence_id", 32)
    merged = (packed.where("not is_full").groupBy(F.floor(task / MERGED_TASKS).alias("tasks"))
              .applyInArrow(_merge(1 << 60, size, last=False), _COLUMNS))
    rest = (merged.where("not is_full").groupBy(F.lit(0).alias("tasks"))
            .applyInArrow(_merge(1 << 61, size, last=True), _COLUMNS))
    return (packed.where("is_full").unionByName(merged.where("is_full")).unionByName(rest)
            .select("sequence_id", "pieces", "ids"))
