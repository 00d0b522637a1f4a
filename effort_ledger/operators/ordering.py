"""Lookups and sums along an order that stay balanced, whatever the order is spread over.

**Previous row.** A window partitioned by the key alone would put a hot key's rows into one task.
Here rows are windowed per ``(key, file_seq, row_no div chunk)``, a group of at most ``chunk`` rows;
the first row of each group takes the last value of the key's preceding group from a
summary with one row per group. The summary is windowed per key, but it has one row per
``(file, chunk)`` of that key, not one per booking.

**Running totals** over a whole table have no key to partition by. They are summed in levels: within
ranges of positions, then over the totals of those ranges, and so on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK = 1 << 16


def previous_value(df: DataFrame, key: str, value: str, out: str,
                   chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Add ``out``: ``value`` of the preceding row of the same ``key`` in ``(file_seq, row_no)``.

    ``(file_seq, row_no)`` must be unique. Also adds ``<out>_found``, false for the key's first
    row, whose ``out`` is null.
    """
    df = df.withColumn("_chunk", F.floor(F.col("row_no") / F.lit(chunk)))
    group = [key, "file_seq", "_chunk"]
    local = Window.partitionBy(*group).orderBy("row_no")
    df = (df.withColumn("_prev", F.lag(value).over(local))
            .withColumn("_first", F.row_number().over(local) == 1))
    tails = df.groupBy(*group).agg(F.max_by(value, F.col("row_no")).alias("_tail"))
    across = Window.partitionBy(key).orderBy("file_seq", "_chunk")
    carry = (tails.withColumn("_carry", F.lag("_tail").over(across))
             .withColumn("_carried", F.row_number().over(across) > 1).drop("_tail"))
    carry = carry.select(*[F.col(c).alias(f"_c_{c}") for c in group], "_carry", "_carried")
    same_group = None
    for c in group:
        cond = F.col(c).eqNullSafe(F.col(f"_c_{c}"))
        same_group = cond if same_group is None else same_group & cond
    firsts = (df.where("_first").join(carry, same_group, "left")
              .withColumn(out, F.col("_carry")).withColumn(f"{out}_found", F.col("_carried")))
    rest = (df.where(~F.col("_first"))
            .withColumn(out, F.col("_prev")).withColumn(f"{out}_found", F.lit(True)))
    cols = [c for c in df.columns if not c.startswith("_")] + [out, f"{out}_found"]
    return firsts.select(*cols).unionByName(rest.select(*cols))


def running_totals(rows: DataFrame, position: str, names: list[str], last: int,
                   width: int = DEFAULT_CHUNK, up_to: int = Window.currentRow) -> DataFrame:
    """``rows`` with each column of ``names`` replaced by its sum up to the row's position, or up to
    the row before with ``up_to=-1``.

    Positions are unique whole numbers from 0 to ``last``. No window has more than ``width`` rows:
    a row gets the sum within its range of positions, plus that of all ranges before.
    """
    part = f"{position}_range"
    ranged = rows.withColumn(part, F.floor(F.col(position) / width))
    so_far = (Window.partitionBy(part).orderBy(position)
              .rowsBetween(Window.unboundedPreceding, up_to))
    found = ranged.withColumns({name: F.coalesce(F.sum(name).over(so_far), F.col(name) * 0)
                                for name in names})
    if last >= width:
        totals = ranged.groupBy(part).agg(*[F.sum(name).alias(f"{name}_before") for name in names])
        before = running_totals(totals, part, totals.columns[1:], last // width, width, up_to=-1)
        found = found.join(before, part).withColumns(
            {name: F.col(name) + F.col(f"{name}_before") for name in names})
    return found.select(*rows.columns)
