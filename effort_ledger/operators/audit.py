"""Audits of the incoming data: copies delivered twice, re-issued workbooks, file quality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effort_ledger.functions.dates import is_bad_date, is_blank_date
from effort_ledger.functions.labels import TICKET_PREFIXES, has_ticket_prefix
from effort_ledger.operators.validation import TIMESHEET, has_label_header


#: So many positions are counted by one task; more rows get more tasks, not larger ones.
POSITIONS_PER_TASK = 2_000_000


def delivered_twice(rows: DataFrame, source: str) -> DataFrame:
    """Positions that occur more than once, with their number of copies.

    Nearly all positions occur once, so counting before the shuffle would hold every position that a
    task reads and save nothing. They are dealt out first.
    """
    tasks = max(rows.count() // POSITIONS_PER_TASK + 1,
                rows.sparkSession.sparkContext.defaultParallelism)
    return (rows.select("file_seq", "row_no").repartition(tasks, "file_seq", "row_no")
            .groupBy("file_seq", "row_no").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1)
            .select(F.lit(source).alias("source"), "file_seq", "row_no", "copies"))


def duplicate_deliveries(timesheet_rows: DataFrame, budget_rows: DataFrame) -> DataFrame:
    return (delivered_twice(timesheet_rows, "timesheet")
            .unionByName(delivered_twice(budget_rows, "budget")))


def extra_copies(rows: DataFrame, repeated: DataFrame) -> DataFrame:
    """All but one copy of each position delivered twice, for the quarantine table.

    Copies are identical, so one row per position with ``copies - 1`` repeats describes them. Only
    rows at the ``repeated`` positions are compared whole.
    """
    cols = rows.columns
    at = repeated.select(F.col("file_seq").alias("at_file"), F.col("row_no").alias("at_row"))
    return (rows.join(at, F.col("file_seq").eqNullSafe(F.col("at_file"))
                      & F.col("row_no").eqNullSafe(F.col("at_row")), "left_semi")
            .groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1)
            .withColumn("extra", F.col("copies") - 1))


def reissued_files(manifest: DataFrame) -> DataFrame:
    return (manifest.groupBy("file_name")
            .agg(F.countDistinct("file_seq").alias("deliveries"),
                 F.min("file_seq").alias("first_seq"), F.max("file_seq").alias("latest_seq"))
            .where(F.col("deliveries") >= 2))


def timesheet_file_quality(manifest: DataFrame, labelled: DataFrame,
                           prefixes: Sequence[str] = TICKET_PREFIXES,
                           broadcast: bool = False) -> DataFrame:
    """Per timesheet file with a label header: kept rows and why the others drop out.

    ``labelled`` rows are counted once per position; flags are summed per file in a
    map-side combined aggregate.
    """
    files = manifest.where(F.col("file_kind") == TIMESHEET).select("file_seq").distinct()
    rows = (labelled.join(F.broadcast(files) if broadcast else files, "file_seq", "left_semi")
            .select("file_seq", "row_no", "label", "booked_on", "hours").distinct())
    kept = has_ticket_prefix(F.col("label"), prefixes)
    label = F.col("label")

    def n(cond):
        return F.count(F.when(cond, 1))

    counts = rows.groupBy("file_seq").agg(
        F.count(F.lit(1)).alias("rows"),
        n(label.isNull()).alias("null_labels"),
        n(label.isNotNull() & ~kept).alias("other_labels"),
        n(kept).alias("kept"),
        n(kept & is_bad_date(F.col("booked_on"))).alias("bad_dates"),
        n(kept & is_blank_date(F.col("booked_on"))).alias("no_date"),
        n(kept & (F.col("hours").isNull() | F.isnan("hours"))).alias("null_hours"),
        n(kept & (F.col("hours") <= 0)).alias("nonpositive_hours"))
    names = ["rows", "null_labels", "other_labels", "kept", "bad_dates", "no_date",
             "null_hours", "nonpositive_hours"]
    with_labels = (manifest.where((F.col("file_kind") == TIMESHEET) & has_label_header())
                   .select("file_seq").distinct())
    return with_labels.join(counts, "file_seq", "left").select(
        "file_seq", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in names])


def workbooks_to_redeliver(manifest: DataFrame, verdicts: DataFrame) -> DataFrame:
    """One row per workbook (kind and name) whose latest delivery is invalid: that delivery, its
    reason, and the last valid delivery, if any."""
    deliveries = manifest.select("file_seq", "file_name", "received_at").join(verdicts, "file_seq")
    latest = F.max_by(F.struct("file_seq", "received_at", "valid", "reason"), "file_seq")
    return (deliveries.groupBy("file_kind", "file_name")
            .agg(latest.alias("latest"),
                 F.max(F.when(F.col("valid"), F.col("file_seq"))).alias("last_valid_seq"))
            .where("not latest.valid")
            .select("file_kind", "file_name", "latest.file_seq", "latest.received_at",
                    "latest.reason", "last_valid_seq"))
