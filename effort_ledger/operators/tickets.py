"""The ticket dimension: candidate rows from bookings, one row per id, and the merge.

Choosing one row per ticket is an aggregate (``max_by`` / ``min_by`` over the row position),
not a window: the aggregate is combined map-side, so a ticket booked in a third of all rows
still reaches the final step as one buffer per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effort_ledger.schemas import TICKET_COLUMNS


def project_tickets(clean: DataFrame) -> DataFrame:
    """Candidate ticket rows: id, description and a zero budget for every booking row."""
    return clean.select("ticket_id", "description", F.lit(0.0).alias("budget_hours"),
                        "file_seq", "row_no")


def distinct_tickets(clean: DataFrame) -> DataFrame:
    """One row per ticket id and file, from the id's first row in that file."""
    return (clean.groupBy("file_seq", "ticket_id")
            .agg(F.min_by("description", "row_no").alias("description"))
            .select("file_seq", "ticket_id", "description", F.lit(0.0).alias("budget_hours")))


def booked_tickets(clean: DataFrame) -> DataFrame:
    """Per booked id, the description from the lowest row of the latest file containing it."""
    # (file_seq, row_no) is unique, so the maximum of the struct is decided before its
    # description field is compared.
    latest_first = F.struct(F.col("file_seq"), (-F.col("row_no")).alias("neg_row"),
                            F.col("description"))
    return (clean.groupBy("ticket_id").agg(F.max(latest_first).alias("pick"))
            .select("ticket_id", F.col("pick.description").alias("description")))


def merge_tickets(ledger_tickets: DataFrame, clean: DataFrame,
                  keep_budgets: bool = False) -> DataFrame:
    """Stored tickets plus every booked id; booked ids take their latest description.

    By default a booked ticket's budget is reset to 0, as the original import does; with
    ``keep_budgets`` a stored budget is carried over. Tickets are never removed.
    """
    booked = booked_tickets(clean)
    stored = ledger_tickets.select(*TICKET_COLUMNS)
    if keep_budgets:
        budgets = stored.select("ticket_id", F.col("budget_hours").alias("stored_budget"))
        booked = (booked.join(budgets, "ticket_id", "left")
                  .withColumn("budget_hours", F.coalesce("stored_budget", F.lit(0.0))))
    else:
        booked = booked.withColumn("budget_hours", F.lit(0.0))
    untouched = stored.join(booked.select("ticket_id"), "ticket_id", "left_anti")
    return booked.select(*TICKET_COLUMNS).unionByName(untouched)


def first_file_per_ticket(clean: DataFrame) -> DataFrame:
    return clean.groupBy("ticket_id").agg(F.min("file_seq").alias("file_seq"))


def count_imported(valid_timesheets: DataFrame, clean: DataFrame) -> DataFrame:
    counts = clean.groupBy("file_seq").agg(F.count(F.lit(1)).alias("imported"))
    return (valid_timesheets.select("file_seq").join(counts, "file_seq", "left")
            .select("file_seq", F.coalesce("imported", F.lit(0)).cast("long").alias("imported")))


def count_new_tickets(valid_timesheets: DataFrame, ledger_tickets: DataFrame,
                      clean: DataFrame) -> DataFrame:
    """Ids a file adds that were neither stored nor booked in an earlier valid file."""
    fresh = first_file_per_ticket(clean).join(
        ledger_tickets.select("ticket_id"), "ticket_id", "left_anti")
    counts = fresh.groupBy("file_seq").agg(F.count(F.lit(1)).alias("new_tickets"))
    return (valid_timesheets.select("file_seq").join(counts, "file_seq", "left")
            .select("file_seq",
                    F.coalesce("new_tickets", F.lit(0)).cast("long").alias("new_tickets")))


def budget_resets(ledger_tickets: DataFrame, clean: DataFrame) -> DataFrame:
    """Stored non-zero budgets the default merge resets, and the first file that resets it."""
    first = first_file_per_ticket(clean).withColumnRenamed("file_seq", "reset_by")
    return (ledger_tickets.where(F.col("budget_hours") != 0)
            .join(first, "ticket_id")
            .select("ticket_id", F.col("budget_hours").alias("lost_budget_hours"), "reset_by"))


def scan_tickets(ledger_tickets: DataFrame, ids_only: bool = False) -> DataFrame:
    if ids_only:
        return ledger_tickets.select("ticket_id")
    return ledger_tickets.select(*TICKET_COLUMNS)


def ticket_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Classify each ticket of ``after`` against ``before``: added, description, budget, both."""
    old = before.select("ticket_id", F.col("description").alias("old_description"),
                        F.col("budget_hours").alias("old_budget_hours"),
                        F.lit(True).alias("was_stored"))
    joined = after.join(old, "ticket_id", "left")
    desc_changed = ~F.col("description").eqNullSafe(F.col("old_description"))
    budget_changed = ~F.col("budget_hours").eqNullSafe(F.col("old_budget_hours"))
    change = (F.when(F.col("was_stored").isNull(), F.lit("added"))
              .when(desc_changed & budget_changed, F.lit("both"))
              .when(desc_changed, F.lit("description"))
              .when(budget_changed, F.lit("budget"))
              .otherwise(F.lit("none")))
    return joined.select("ticket_id", change.alias("change"), "old_budget_hours",
                         F.col("budget_hours").alias("new_budget_hours"))
