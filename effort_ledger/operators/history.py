"""How budgets and hours of tickets developed: budgets in force over time, and which file moved what.

Rows are summed per ticket and month, or per ticket and file, before anything is ordered or joined.
So a ticket with a third of all bookings has as many rows as the calendar has months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from effort_ledger.functions.dates import utc_month
from effort_ledger.operators.ordering import previous_value
from effort_ledger.operators.tickets import first_file_per_ticket
from effort_ledger.operators.timesheets import append_bookings, deleting_file


def _or_zero(total):
    return F.coalesce(total, F.lit(0.0))


def budget_per_file(normalised: DataFrame) -> DataFrame:
    """The one budget that a file gives a ticket: that of the ticket's last row in it."""
    return (normalised.where("ticket_id is not null").groupBy("ticket_id", "file_seq")
            .agg(F.max_by("budget_hours", "row_no").alias("budget_hours")))


def budget_periods(manifest: DataFrame, normalised: DataFrame, bookings: DataFrame,
                   tickets: DataFrame) -> DataFrame:
    """Hours of each ticket under every budget that was in force.

    A file's budget starts in the month in which the file was received. Of the budgets started by a
    month, the one of the latest file is in force; before the first, the stored budget is. Overruns
    of an early budget therefore stay visible when a later one is higher.
    """
    change = lambda file_seq, month: F.struct(
        file_seq.cast("long").alias("file_seq"), month.cast("string").alias("from_month"),
        "budget_hours").alias("change")
    # A budget of no file sorts below all others. Its row precedes every month.
    stored = tickets.select("ticket_id", F.lit("").alias("month"), change(F.lit(None), F.lit(None)),
                            F.lit(0.0).alias("hours"))
    received = manifest.select("file_seq", utc_month(F.col("received_at")).alias("month"))
    started = (budget_per_file(normalised).join(received, "file_seq")
               .groupBy("ticket_id", "month")
               .agg(F.max(change(F.col("file_seq"), F.col("month"))).alias("change"))
               .withColumn("hours", F.lit(0.0)))
    booked = (bookings.where("month is not null").groupBy("ticket_id", "month")
              .agg(_or_zero(F.sum("hours")).alias("hours"))
              .withColumn("change", F.lit(None).cast(started.schema["change"].dataType)))
    months = (started.unionByName(booked).join(tickets.select("ticket_id"), "ticket_id", "left_semi")
              .unionByName(stored).groupBy("ticket_id", "month")
              .agg(F.max("change").alias("change"), F.sum("hours").alias("hours")))
    so_far = Window.partitionBy("ticket_id").orderBy("month")
    return (months.select("ticket_id", "month", "hours", F.max("change").over(so_far).alias("budget"),
                          F.sum("hours").over(so_far).alias("total"))
            .groupBy("ticket_id", "budget")
            .agg(F.sum("hours").alias("period_hours"), F.max_by("total", "month").alias("total_hours"))
            .select("ticket_id", "budget.*", "period_hours", "total_hours",
                    (F.col("budget.budget_hours") - F.col("total_hours")).alias("remaining_hours")))


def _report_changes(ledger_bookings: DataFrame, clean: DataFrame,
                    first_months: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Hours per ticket that each file adds, and those of the bookings that it deletes."""
    per_month = (append_bookings(ledger_bookings, clean).groupBy("ticket_id", "file_seq", "month")
                 .agg(_or_zero(F.sum("hours")).alias("hours")))
    deleted = (deleting_file(per_month.select("file_seq", "month").distinct(), first_months)
               .where("deleted_by is not null")
               .select(F.col("file_seq").alias("old_seq"), F.col("month").alias("old_month"),
                       "deleted_by"))
    same = ((F.col("file_seq") == F.col("old_seq"))
            & F.col("month").eqNullSafe(F.col("old_month")))
    removed = per_month.join(deleted, same).select(
        "ticket_id", F.col("deleted_by").alias("file_seq"), F.col("hours").alias("removed_hours"))
    added = clean.groupBy("ticket_id", "file_seq").agg(
        _or_zero(F.sum("hours")).alias("added_hours"))
    return added, removed


def explain_report_changes(ledger_bookings: DataFrame, ledger_tickets: DataFrame, clean: DataFrame,
                           first_months: DataFrame, normalised: DataFrame,
                           merged_tickets: DataFrame) -> DataFrame:
    """What each file did to the remaining hours of each ticket in a refresh of the ledger.

    Booked hours lower them, deleted bookings give hours back, and budgets count by their change:
    the first timesheet that books a ticket resets its budget, then the budget files follow. Per
    ticket, the changes add up to the difference between the report after and the one before.
    """
    added, removed = _report_changes(ledger_bookings, clean, first_months)
    stored = ledger_tickets.select("ticket_id", "budget_hours")
    reset = (first_file_per_ticket(clean).join(stored, "ticket_id", "left")
             .select("ticket_id", "file_seq",
                     (-_or_zero(F.col("budget_hours"))).alias("budget_change")))
    start = merged_tickets.select("ticket_id", F.col("budget_hours").alias("start"))
    given = (budget_per_file(normalised).join(start, "ticket_id")
             .withColumn("row_no", F.lit(0).cast("long")))
    before = F.when(F.col("before_found"), F.col("before")).otherwise(F.col("start"))
    budgets = previous_value(given, "ticket_id", "budget_hours", "before").select(
        "ticket_id", "file_seq", (F.col("budget_hours") - before).alias("budget_change"))
    parts = added
    for part in (removed, reset, budgets):
        parts = parts.unionByName(part, allowMissingColumns=True)
    total = lambda name: _or_zero(F.sum(name)).alias(name)
    return (parts.groupBy("ticket_id", "file_seq")
            .agg(total("added_hours"), total("removed_hours"), total("budget_change"))
            .withColumn("remaining_change", F.col("budget_change") - F.col("added_hours")
                        + F.col("removed_hours")))
