"""Repairs of what an import could not read: budget amounts with a comma, ids with other white space."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effort_ledger.functions.amounts import is_invalid_amount, is_numeric_amount, trimmed
from effort_ledger.functions.text import first_word, has_whitespace, strip_leading
from effort_ledger.operators.budgets import HOURS_PER_DAY, OFFER
from effort_ledger.schemas import BOOKING_COLUMNS, TICKET_COLUMNS


def read_comma_amounts(cells: DataFrame, hours_per_day: float = HOURS_PER_DAY) -> DataFrame:
    """Budget rows with invalid amounts, read with every comma as a decimal point.

    ``budget_hours`` is null if that is no number either. ``problem`` says why a row can set no
    budget: ``unreadable``, or ``dropped`` as an offer without amount or key.
    """
    text = F.replace("amount_text", F.lit(","), F.lit("."))
    amount = F.when(is_numeric_amount(text), trimmed(text).cast("double"))
    offer = F.col("layout") == OFFER
    rows = (cells.where(is_invalid_amount(F.col("amount_text"))).distinct()
            .select("file_seq", "row_no", "amount_text", offer.alias("offer"), amount.alias("amount"),
                    F.when(offer, F.coalesce("jira", "otrs")).otherwise(F.col("ticket_key"))
                    .alias("ticket_id")))
    problem = (F.when(F.col("amount").isNull(), "unreadable")
               .when(F.col("offer") & ((F.col("amount") == 0) | F.col("ticket_id").isNull()), "dropped"))
    hours = F.when(F.col("offer"), F.col("amount") * hours_per_day).otherwise(F.col("amount"))
    return rows.select("file_seq", "row_no", "amount_text", "ticket_id", hours.alias("budget_hours"),
                       problem.alias("problem"))


def release_outcomes(released: DataFrame, budgets: DataFrame, tickets: DataFrame) -> DataFrame:
    """What becomes of each row of ``read_comma_amounts``: its problem, ``unmatched``, ``outdated``
    or ``applied``. ``budgets`` holds all budget rows that count, the released ones included."""
    place = F.struct("file_seq", "row_no")
    latest = (budgets.where("ticket_id is not null").groupBy("ticket_id").agg(F.max(place).alias("last"))
              .join(tickets.select("ticket_id"), "ticket_id", "left_semi"))
    outcome = (F.when(F.col("problem").isNotNull(), F.col("problem"))
               .when(F.col("last").isNull(), "unmatched")
               .when(F.col("last") > place, "outdated").otherwise("applied"))
    return released.join(latest, "ticket_id", "left").select(
        "file_seq", "row_no", "amount_text", "ticket_id", "budget_hours", outcome.alias("outcome"))


def misread(rows: DataFrame) -> DataFrame:
    """Rows whose ticket id holds white space: a tab or the like, not a space, followed the id."""
    return rows.where(has_whitespace(F.col("ticket_id")))


def correct_bookings(bookings: DataFrame) -> DataFrame:
    """Bookings under the ticket meant. What is cut from an id leads the description again."""
    wrong = has_whitespace(F.col("ticket_id"))
    meant = first_word(F.col("ticket_id"))
    start = strip_leading(F.col("ticket_id"))
    cut = F.nullif(strip_leading(F.substring(start, F.length(meant) + 1, F.length(start))), F.lit(""))
    text = F.when(cut.isNull(), F.col("description")).otherwise(F.concat_ws(" ", cut, "description"))
    return bookings.withColumns({"ticket_id": F.when(wrong, meant).otherwise(F.col("ticket_id")),
                                 "description": F.when(wrong, text).otherwise(F.col("description"))}
                                ).select(*BOOKING_COLUMNS)


def correct_tickets(tickets: DataFrame) -> DataFrame:
    """Tickets without misread ids. A ticket that only these meant is added, with budget 0 and the
    first of their descriptions."""
    meant = (correct_bookings(misread(tickets).withColumns(
        {name: F.lit(None) for name in BOOKING_COLUMNS if name not in tickets.columns}))
        .groupBy("ticket_id").agg(F.min("description").alias("description"))
        .withColumn("budget_hours", F.lit(0.0)))
    right = tickets.where(~has_whitespace(F.col("ticket_id"))).select(*TICKET_COLUMNS)
    return right.unionByName(meant.join(right, "ticket_id", "left_anti"))


def repair_report(bookings: DataFrame, tickets: DataFrame) -> DataFrame:
    """Per ticket that misread bookings meant: what moves to it, and its hours and budget then."""
    wrong = has_whitespace(F.col("ticket_id"))
    return (bookings.select(F.when(wrong, first_word(F.col("ticket_id")))
                            .otherwise(F.col("ticket_id")).alias("ticket_id"),
                            "hours", wrong.alias("moved"))
            .groupBy("ticket_id")
            .agg(F.count_if("moved").alias("moved_bookings"),
                 F.sum(F.when(F.col("moved"), F.col("hours"))).alias("moved_hours"),
                 F.sum("hours").alias("spent_hours"))
            .where("moved_bookings > 0")
            .join(tickets.select("ticket_id", "budget_hours"), "ticket_id", "left")
            .withColumn("budget_hours", F.coalesce("budget_hours", F.lit(0.0)))
            .withColumn("remaining_hours", F.col("budget_hours") - F.col("spent_hours")))
