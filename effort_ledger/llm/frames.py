"""Helpers shared by the text operators: Arrow text access, staged tables, column handling."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from effort_ledger.session import ensure_checkpoint_dir, new_run_dir

LAST_RANK = (1 << 63) - 1
#: Parts into which equal rows are dealt.
DEALS = 1024
#: A word: anything but ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_bytes(column: pa.Array) -> Iterator[np.ndarray]:
    """The UTF-8 bytes of each text of an Arrow string column, without copying; null is empty."""
    if not len(column):
        return
    if pa.types.is_large_string(column.type):
        width = np.int64
    else:
        column, width = column.cast(pa.string()), np.int32
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, width, len(column) + 1, column.offset * width().itemsize)
    content = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    missing = column.is_null().to_numpy(zero_copy_only=False)
    for start, end, null in zip(ends[:-1].tolist(), ends[1:].tolist(), missing, strict=True):
        yield content[:0] if null else content[start:end]


def staged(frame: DataFrame, job: str) -> DataFrame:
    """Write a derived table to the shared folder once and read it back: later steps do not
    compute it again, and losing an executor does not lose it."""
    path = new_run_dir(frame.sparkSession, job)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def checkpointed(frame: DataFrame) -> DataFrame:
    """Cut the lineage of a small derived table through the shared checkpoint folder."""
    ensure_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def dealt(frame: DataFrame) -> DataFrame:
    """Deal the rows over ``deal``, evenly and whatever they hold. Stage the result to use it."""
    return frame.withColumn("deal", F.monotonically_increasing_id() % DEALS)


def number_equal_rows(frame: DataFrame, keys: list[str]) -> DataFrame:
    """Number the rows with equal ``keys`` (none of them null) from 0 on, as column ``copy``.

    ``frame`` is a staged table of ``dealt`` rows. They are numbered within each deal, so a group that
    holds much of the table is spread over many tasks.
    """
    group = [*keys, "deal"]
    before = Window.partitionBy(*keys).orderBy("deal").rowsBetween(Window.unboundedPreceding, -1)
    starts = frame.groupBy(*group).count().select(
        *group, F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy(*group).orderBy("deal")) - 1
    return (frame.withColumn("copy", within).join(starts, group)
            .withColumn("copy", F.col("copy") + F.col("start")).drop("start", "deal"))


def rank_of(column: Column) -> Column:
    """Document order: by id, rows without an id last."""
    return F.coalesce(column.cast("long"), F.lit(LAST_RANK))


def with_results(frame: DataFrame, packed: str, names: list[str]) -> DataFrame:
    """Unpack the original row from the struct column ``packed`` and put the columns ``names``
    beside it; an original column with the name of a result gives way to it."""
    results = {name.lower() for name in names}
    kept = [F.col(packed)[field].alias(field) for field in frame.schema[packed].dataType.names
            if field.lower() not in results]
    return frame.select(*kept, *names)
