"""Timesheet import: labels, cleaning, month replacement and the resulting bookings table.

Files are applied one after another: before a file's rows are appended, every stored row of
the month of the file's first kept row is deleted. Replayed in file order this equals a set
rule that needs no loop over files: a row of month ``m`` from file ``f`` survives unless a
valid file ``g > f`` has first-row month ``m``. The rule needs one small table, the highest
such ``g`` per month (the *cut*), which has at most one row per calendar month and is
broadcast, so the bookings themselves never shuffle for the import.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from effort_ledger.functions.dates import (
    is_bad_date, month_from_key, month_key, month_text, parse_day_month_year)
from effort_ledger.functions.labels import (
    TICKET_PREFIXES, has_ticket_prefix, label_description, label_ticket_id, normalise_label)
from effort_ledger.functions.text import strip_whitespace
from effort_ledger.operators.ordering import running_totals
from effort_ledger.operators.validation import label_files, resolve_labels
from effort_ledger.schemas import BOOKING_COLUMNS


def labelled_rows(manifest: DataFrame, timesheet_rows: DataFrame,
                  broadcast=lambda df: df) -> DataFrame:
    """Rows of files with a label header, each with its label; copies not yet dropped."""
    return resolve_labels(timesheet_rows, broadcast(label_files(manifest)))


def resolve_label(labelled: DataFrame) -> DataFrame:
    return labelled.select("file_seq", "row_no", "label").distinct()


def drop_null_labels(labelled: DataFrame) -> DataFrame:
    return labelled.where(F.col("label").isNotNull()).select("file_seq", "row_no", "label").distinct()


def ticket_rows(labelled: DataFrame, prefixes: Sequence[str] = TICKET_PREFIXES) -> DataFrame:
    """Rows whose raw label starts with a ticket prefix (tested before any cleaning)."""
    return labelled.where(has_ticket_prefix(F.col("label"), prefixes))


def filter_ticket_rows(tickets: DataFrame) -> DataFrame:
    return tickets.select("file_seq", "row_no", "label").distinct()


def strip_label(tickets: DataFrame) -> DataFrame:
    return tickets.select("file_seq", "row_no",
                          strip_whitespace(F.col("label")).alias("label")).distinct()


def replace_double_spaces(tickets: DataFrame) -> DataFrame:
    return tickets.select("file_seq", "row_no",
                          normalise_label(F.col("label")).alias("label")).distinct()


def split_label(tickets: DataFrame) -> DataFrame:
    clean = normalise_label(F.col("label"))
    return tickets.select("file_seq", "row_no", label_ticket_id(clean).alias("ticket_id"),
                          label_description(clean).alias("description")).distinct()


def parse_booking_date(tickets: DataFrame) -> DataFrame:
    return tickets.select("file_seq", "row_no",
                          parse_day_month_year(F.col("booked_on")).alias("booked_date")).distinct()


def parse_booking_month(tickets: DataFrame) -> DataFrame:
    booked_on = F.col("booked_on")
    return tickets.select(
        "file_seq", "row_no",
        month_text(parse_day_month_year(booked_on)).alias("month"),
        is_bad_date(booked_on).alias("bad_date")).distinct()


def clean_bookings(tickets_of_valid_files: DataFrame) -> DataFrame:
    """Booking rows as they are appended: id and description from the label, month, hours.

    NaN hours become null. Copies delivered twice are dropped here, after filtering and
    projection, so the de-duplicating shuffle carries only kept rows and six columns.
    """
    clean = normalise_label(F.col("label"))
    return tickets_of_valid_files.select(
        label_ticket_id(clean).alias("ticket_id"),
        label_description(clean).alias("description"),
        month_text(parse_day_month_year(F.col("booked_on"))).alias("month"),
        F.nanvl(F.col("hours"), F.lit(None).cast("double")).alias("hours"),
        "file_seq", "row_no",
    ).distinct()


def first_row_month(clean: DataFrame) -> DataFrame:
    """Month of each file's first kept row (lowest ``row_no``), possibly null.

    The month travels as an integer key so the aggregate stays a hash aggregate with a
    fixed-width buffer, combined map-side: a file holding a third of all rows costs one
    buffer per task, not a sort.
    """
    return (clean.groupBy("file_seq")
            .agg(F.min_by(month_key(F.col("month")), F.col("row_no")).alias("key"))
            .select("file_seq", month_from_key(F.col("key")).alias("month")))


def month_cuts(first_months: DataFrame) -> DataFrame:
    """Per replaced month, the last file replacing it; older rows of that month are deleted."""
    return first_months.groupBy("month").agg(F.max("file_seq").alias("cut_seq"))


def month_cuts_all_months(clean: DataFrame) -> DataFrame:
    """Cuts when each file replaces every month it contains."""
    return clean.groupBy("month").agg(F.max("file_seq").alias("cut_seq"))


def apply_month_cuts(candidates: DataFrame, cuts: DataFrame) -> DataFrame:
    """Keep candidates whose month has no cut or whose file is at or after the cut.

    ``cuts`` has one row per distinct ``yyyy-MM`` month (at most 12 per calendar year, plus
    null), so broadcasting it is safe at any data size.
    """
    joined = candidates.join(F.broadcast(cuts.withColumnRenamed("month", "cut_month")),
                             F.col("month").eqNullSafe(F.col("cut_month")), "left")
    return (joined.where(F.col("cut_seq").isNull() | (F.col("file_seq") >= F.col("cut_seq")))
            .select(*BOOKING_COLUMNS))


def append_bookings(ledger_bookings: DataFrame, clean: DataFrame) -> DataFrame:
    """Bag union of stored and incoming bookings; nothing is deleted."""
    return ledger_bookings.select(*BOOKING_COLUMNS).unionByName(clean.select(*BOOKING_COLUMNS))


def import_timesheets(ledger_bookings: DataFrame, clean: DataFrame,
                      first_months: DataFrame) -> DataFrame:
    """Bookings after importing all valid files in file order with first-row-month replacement."""
    return apply_month_cuts(append_bookings(ledger_bookings, clean), month_cuts(first_months))


def import_timesheets_all_months(ledger_bookings: DataFrame, clean: DataFrame) -> DataFrame:
    """Bookings when every file replaces all months it contains; re-imports are idempotent."""
    return apply_month_cuts(append_bookings(ledger_bookings, clean), month_cuts_all_months(clean))


def replace_month(ledger_bookings: DataFrame, first_months: DataFrame) -> DataFrame:
    """Stored bookings whose month no incoming file replaces (null replaces null)."""
    months = first_months.select(F.col("month").alias("cut_month")).distinct()
    return (ledger_bookings
            .join(F.broadcast(months), F.col("month").eqNullSafe(F.col("cut_month")), "left_anti")
            .select(*BOOKING_COLUMNS))


def bookings_as_of_file(ledger_bookings: DataFrame, clean: DataFrame, first_months: DataFrame,
                        as_of: int) -> DataFrame:
    """The bookings table right after file ``as_of`` was imported."""
    return import_timesheets(ledger_bookings, clean.where(F.col("file_seq") <= as_of),
                             first_months.where(F.col("file_seq") <= as_of))


def loaded_months(ledger_bookings: DataFrame, clean: DataFrame,
                  first_months: DataFrame) -> DataFrame:
    """Whether the month a file replaces holds bookings when the file's turn comes.

    That is the case when a stored booking has the month, or any earlier valid file has a
    clean row of it: if an earlier file deleted the month, that file's own first row, of the
    same month, is still there. Both lookups are one row per month and broadcast.
    """
    stored = (ledger_bookings.select(F.col("month").alias("m1")).distinct()
              .withColumn("in_ledger", F.lit(True)))
    earliest = clean.groupBy(F.col("month").alias("m2")).agg(F.min("file_seq").alias("first_seq"))
    joined = (first_months
              .join(F.broadcast(stored), F.col("month").eqNullSafe(F.col("m1")), "left")
              .join(F.broadcast(earliest), F.col("month").eqNullSafe(F.col("m2")), "left"))
    loaded = (F.coalesce(F.col("in_ledger"), F.lit(False))
              | F.coalesce(F.col("first_seq") < F.col("file_seq"), F.lit(False)))
    return joined.select("file_seq", "month", loaded.alias("loaded"))


def late_bookings(clean: DataFrame, first_months: DataFrame, broadcast=lambda df: df) -> DataFrame:
    """Incoming rows dated before their file's replaced month."""
    files = broadcast(first_months.select("file_seq", F.col("month").alias("file_month")))
    return (clean.join(files, "file_seq")
            .where(F.col("month").isNotNull() & F.col("file_month").isNotNull()
                   & (F.col("month") < F.col("file_month")))
            .select("file_seq", "row_no", "ticket_id", "month", "hours", "file_month"))


def deleting_file(groups: DataFrame, first_months: DataFrame) -> DataFrame:
    """For each ``(file_seq, month)`` group, the lowest later file whose first-row month it is.

    Groups and cutters are merged into one list per month, and a range frame looks strictly
    ahead in file order. Both inputs have at most one row per file and month, so the window
    partitions stay small however many rows a file or month holds.
    """
    events = (groups.select("month", "file_seq", F.lit(None).cast("long").alias("cutter"))
              .unionByName(first_months.select("month", "file_seq",
                                               F.col("file_seq").alias("cutter"))))
    ahead = (Window.partitionBy("month").orderBy("file_seq")
             .rangeBetween(1, Window.unboundedFollowing))
    return (events.withColumn("deleted_by", F.min("cutter").over(ahead))
            .where(F.col("cutter").isNull())
            .select("file_seq", "month", "deleted_by"))


def replaced_bookings(ledger_bookings: DataFrame, clean: DataFrame,
                      first_months: DataFrame) -> DataFrame:
    """Stored or incoming rows the default import deletes, with the file that deletes them."""
    candidates = append_bookings(ledger_bookings, clean)
    groups = candidates.select("file_seq", "month").distinct()
    deleted = deleting_file(groups, first_months).where(F.col("deleted_by").isNotNull())
    deleted = deleted.withColumnRenamed("file_seq", "d_seq").withColumnRenamed("month", "d_month")
    joined = candidates.join(
        deleted,
        (F.col("file_seq") == F.col("d_seq")) & F.col("month").eqNullSafe(F.col("d_month")))
    return joined.select(*BOOKING_COLUMNS, "deleted_by")


def replay_import_history(valid_timesheets: DataFrame, ledger_bookings: DataFrame,
                          clean: DataFrame, first_months: DataFrame, last_file: int) -> DataFrame:
    """Size and hours of the bookings table after each valid file, applied in file order.

    Every candidate row is alive from its own file's step until the step of the file that
    deletes it. Rows are first folded into one line per ``(file, month)`` (a map-side combined
    aggregate); each line adds its counts at its own file position and removes them at its
    deleting file. Running sums over the per-file deltas give the table after each step. They run
    over one row per file, in ranges; ``last_file`` is the highest file position.
    """
    groups = append_bookings(ledger_bookings, clean).groupBy("file_seq", "month").agg(
        F.count(F.lit(1)).alias("n"), F.sum("hours").alias("h"), F.count("hours").alias("nh"))
    deleters = deleting_file(groups.select("file_seq", "month"), first_months)
    g = groups.alias("g").join(
        deleters.alias("d"),
        (F.col("g.file_seq") == F.col("d.file_seq")) & F.col("g.month").eqNullSafe(F.col("d.month")),
        "left").select("g.file_seq", "g.n", "g.h", "g.nh", "d.deleted_by")
    zero = F.lit(0).cast("long")
    adds = g.select(F.col("file_seq").alias("pos"), "n", "h", "nh",
                    F.col("n").alias("added"), zero.alias("deleted"))
    removes = g.where(F.col("deleted_by").isNotNull()).select(
        F.col("deleted_by").alias("pos"), (-F.col("n")).alias("n"), (-F.col("h")).alias("h"),
        (-F.col("nh")).alias("nh"), zero.alias("added"), F.col("n").alias("deleted"))
    steps = valid_timesheets.select(F.col("file_seq").alias("pos"), F.lit(True).alias("is_step"))
    deltas = adds.unionByName(removes).groupBy("pos").agg(
        F.sum("n").alias("dn"), F.sum("h").alias("dh"), F.sum("nh").alias("dnh"),
        F.sum("added").alias("added"), F.sum("deleted").alias("deleted"))
    changes = deltas.join(steps, "pos", "full").select(
        "pos", "is_step", F.coalesce("dh", F.lit(0.0)).alias("hours_sum"),
        *[F.coalesce(name, zero).alias(alias) for name, alias in
          (("added", "added"), ("deleted", "deleted"), ("dn", "bookings"), ("dnh", "hours_n"))])
    timeline = running_totals(changes, "pos", ["bookings", "hours_sum", "hours_n"], last_file)
    return timeline.where("is_step").select(
        F.col("pos").alias("file_seq"), "deleted", "added", "bookings",
        F.when(F.col("hours_n") > 0, F.col("hours_sum")).alias("total_hours"))
