"""Remove passages that an earlier document already holds.

A window is a run of ``window`` consecutive words of one document. A word is removed when a
window over it also starts in a document with a smaller id. Windows are judged on the input.

Grouping every window of a corpus would shuffle many times its size. So a first pass counts
in a count-min sketch, and a second pass groups exactly only what the sketch calls repeated:

* Each window is counted under its anchor, the short word sequence in it with the smallest
  code. Equal windows have equal anchors, so an anchor occurs at least as often as each of
  its windows, and collisions in the sketch only add. No repeated window can be missed.
* Neighbouring windows share their anchor. Such a run of windows travels as one row.
* Runs with equal content are grouped first. Only the first run of each content is then
  compared window by window with other runs of the same anchor: if a window occurs earlier at
  all, it also occurs in the first run of that content. What is found holds for every place
  where the first document has that run, and for all rows that share its rank.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effort_ledger.llm import words
from effort_ledger.llm.frames import rank_of, staged, text_bytes, with_results

ANCHOR_WORDS = 8
#: Cells in each of the two rows of the sketch. Its counts are merged in Spark, which keeps only cells
#: that are in use, so there can be far more of them than a corpus has anchors.
SKETCH_CELLS = 1 << 40
#: Tasks get the cells counted twice or more as a bitmap with this many bits for each, but of 128 MB
#: at most. A fuller bitmap lets more unrepeated windows through to the exact pass, never fewer
#: repeated ones.
BITS_PER_CELL = 8
MOST_BITS = 1 << 30


def _runs(data: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Window codes of a text, the first window of each run, and each run's anchor."""
    codes = words.word_codes(data, words.word_starts(data))
    windows = words.window_codes(codes, window)
    if not len(windows):
        return windows, np.zeros(0, np.int64), windows
    size = min(ANCHOR_WORDS, window)
    short = words.window_codes(codes, size)
    at = np.lib.stride_tricks.sliding_window_view(short, window - size + 1).argmin(axis=1)
    at += np.arange(len(windows))
    first = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1])))
    return windows, first, short[at[first]]


def _cells(anchors: np.ndarray, cells: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchor's cell in each row of the sketch."""
    low = (anchors % np.uint64(cells)).astype(np.int64)
    high = (anchors * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(20)) % np.uint64(cells)
    return low, high.astype(np.int64) + cells


def _count_anchors(window: int, cells: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(_runs(data, window)[2]) for data in text_bytes(batch.column(0))]
            if found:
                both = np.concatenate(_cells(np.concatenate(found), cells))
                cell, times = np.unique(both, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(times)],
                                                 names=["cell", "times"])
    return count


def _repeated_cells(texts: DataFrame, window: int, cells: int) -> np.ndarray:
    """The cells of the merged sketch counted twice or more, as a bitmap of their last bits."""
    repeated = staged(texts.mapInArrow(_count_anchors(window, cells), "cell long, times long")
                      .groupBy("cell").agg(F.sum("times").alias("times")).where("times > 1")
                      .select("cell"), "repeated_passages")
    bits_per_part = 1 << 15
    size = min(MOST_BITS, max(bits_per_part, 1 << (BITS_PER_CELL * repeated.count()).bit_length()))
    position = F.col("cell") % size + 1  # Spark numbers the bits of its bitmaps from one
    parts = (repeated.groupBy(F.bitmap_bucket_number(position).alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(position)).alias("bits")))
    bitmap = np.zeros((size // bits_per_part, bits_per_part // 8), np.uint8)
    for part, bits in parts.toLocalIterator():
        bitmap[part - 1] = np.frombuffer(bits, np.uint8)
    return bitmap.reshape(-1)


def _is_repeated(bitmap: np.ndarray, anchors: np.ndarray, cells: int) -> np.ndarray:
    found = np.ones(len(anchors), bool)
    for cell in _cells(anchors, cells):
        bit = cell % (8 * len(bitmap))
        found &= (bitmap[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 > 0
    return found


RUN_SCHEMA = ("rank long, content long, anchor long, variant long, start int, "
              "windows array<long>")


def _candidate_runs(window: int, cells: int, sketch):
    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[list[np.ndarray]] = [[] for _ in range(7)]
            for row, data in enumerate(text_bytes(batch.column(2))):
                windows, first, anchors = _runs(data, window)
                if not len(first):
                    continue
                keep = _is_repeated(sketch.value, anchors, cells)
                lengths = np.diff(np.append(first, len(windows)))
                variants = np.add.reduceat(words.mix(windows ^ np.uint64(window)), first)
                for column, values in zip(rows, (
                        np.full(keep.sum(), row), anchors[keep], variants[keep], first[keep],
                        lengths[keep], windows[np.repeat(keep, lengths)]), strict=False):
                    column.append(values)
            if not rows[0]:
                continue
            row, anchors, variants, first, lengths, windows = map(np.concatenate, rows[:6])
            offsets = np.concatenate(([0], np.cumsum(lengths))).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(row)), batch.column(1).take(pa.array(row)),
                pa.array(anchors.view(np.int64)), pa.array(variants.view(np.int64)),
                pa.array(first.astype(np.int32)),
                pa.ListArray.from_arrays(pa.array(offsets), pa.array(windows.view(np.int64))),
            ], names=["rank", "content", "anchor", "variant", "start", "windows"])
    return select


def _cut(window: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranges = batch.column("ranges").to_pylist()
            texts, totals, removed = [], [], []
            for data, found in zip(text_bytes(batch.column("content_text")), ranges, strict=True):
                starts = words.word_starts(data)
                gone = np.zeros(len(starts), bool)
                if found:
                    flags = np.zeros(len(starts) - window + 1, bool)
                    for item in found:
                        flags[item["start"]: item["start"] + item["size"]] = True
                    gone = words.covered(flags, window, len(starts))
                    # A removed word goes with the white space after it.
                    ends = np.append(starts[1:], len(data))
                    keep = np.ones(len(data), bool)
                    keep[starts[0]:] = np.repeat(~gone, ends - starts)
                    data = data[keep]
                texts.append(data.tobytes().decode())
                totals.append(len(starts))
                removed.append(int(gone.sum()))
            out = [c for n, c in zip(batch.schema.names, batch.columns, strict=True) if n == "doc"]
            yield pa.RecordBatch.from_arrays(
                [*out, pa.array(texts, pa.string()), pa.array(totals, pa.int64()),
                 pa.array(removed, pa.int64())], names=["doc", "text", "n_words", "n_removed"])
    return cut


def remove_repeated_passages(docs: DataFrame, window: int = 50,
                             sketch_cells: int = SKETCH_CELLS) -> DataFrame:
    """``docs`` (doc_id, text, any others) with repeated words cut from ``text``, and the
    columns n_words and n_removed.

    A removed word goes with the white space behind it; the rest of the text stays as it was. A
    null text becomes empty. Rows without doc_id rank behind all others. Rows with the same
    doc_id never remove each other's words. Texts shorter than the window stay whole, longer ones are
    read whole. An empty table gives an empty table. Existing columns named n_words or n_removed are
    replaced.
    """
    spark = docs.sparkSession
    keyed = docs.select(rank_of(F.col("doc_id")).alias("rank"),
                        F.xxhash64("text").alias("content"), "text")
    sketch = spark.sparkContext.broadcast(
        _repeated_cells(docs.select("text"), window, sketch_cells))
    runs = staged(keyed.mapInArrow(_candidate_runs(window, sketch_cells, sketch), RUN_SCHEMA),
                  "repeated_passages")
    run = ["anchor", "variant"]
    firsts = staged(runs.groupBy(*run).agg(
        F.min("rank").alias("first"), F.min_by("windows", "rank").alias("windows")),
        "repeated_passages")

    several = firsts.groupBy("anchor").count().where("count > 1").select("anchor")
    single = (firsts.join(several, "anchor", "left_semi")
              .select(*run, F.col("first").alias("rank"), F.posexplode("windows").alias("at", "code")))
    earliest = single.groupBy("code").agg(F.min("rank").alias("first"),
                                          F.max("rank").alias("last")).where("first < last")
    partly = (single.join(earliest, "code").where("rank > first")
              .groupBy(*run, F.col("rank").alias("first")).agg(F.collect_set("at").alias("repeated")))
    # Later holders of a run lose all of it. The first one loses the repeated windows, wherever
    # it holds the run.
    losses = partly.unionByName(firsts.select(*run, "first"), allowMissingColumns=True)
    start = F.col("start")
    lost = F.when(F.col("repeated").isNull(), F.array(F.struct(start, F.col("size")))).otherwise(
        F.transform("repeated", lambda at: F.struct((start + at).alias("start"),
                                                    F.lit(1).alias("size"))))
    ranges = (runs.select("rank", "content", *run, "start", F.size("windows").alias("size"))
              .join(losses, run)
              .where("if(repeated is null, rank > first, rank = first)")
              .select("rank", "content", F.explode(lost).alias("range"))
              .groupBy("rank", "content").agg(F.collect_set("range").alias("ranges")))

    others = [name for name in docs.columns if name.lower() != "text"]
    packed = docs.select(rank_of(F.col("doc_id")).alias("rank"),
                         F.xxhash64("text").alias("content"), F.col("text").alias("content_text"),
                         F.struct(*others).alias("doc"))
    joined = packed.join(ranges, ["rank", "content"], "left").select("doc", "content_text",
                                                                     "ranges")
    schema = (f"doc {packed.schema['doc'].dataType.simpleString()}, text string, "
              "n_words long, n_removed long")
    cut = joined.mapInArrow(_cut(window), schema)
    return with_results(cut, "doc", ["text", "n_words", "n_removed"])
