"""Spent against budgeted hours per ticket, and the views around the variance report.

Bookings are aggregated per ticket before they meet the ticket table: the aggregate is
combined map-side (a hot ticket costs one buffer per task), and the join then pairs two
tables with one row per ticket, so no join key is skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPORT_COLUMNS = ["ticket_id", "description", "spent_hours", "budget_hours", "remaining_hours"]


def spent_hours(bookings: DataFrame) -> DataFrame:
    """Sum of non-null hours per ticket; null when all its hours are null."""
    return bookings.groupBy("ticket_id").agg(F.sum("hours").alias("spent_hours"))


def report_description(bookings: DataFrame) -> DataFrame:
    """One booking description per ticket: that of its earliest row in file order."""
    return bookings.groupBy("ticket_id").agg(
        F.min_by("description", F.struct("file_seq", "row_no")).alias("description"))


def ticket_totals(bookings: DataFrame) -> DataFrame:
    """Spent hours and the earliest booking's description per ticket, in one aggregate."""
    first = F.min(F.struct("file_seq", "row_no", "description")).alias("first")
    return (bookings.groupBy("ticket_id").agg(F.sum("hours").alias("spent_hours"), first)
            .select("ticket_id", "spent_hours", F.col("first.description").alias("description")))


def variance_report(bookings: DataFrame, tickets: DataFrame,
                    budgeted_only: bool = False) -> DataFrame:
    """Per ticket with bookings and a ticket row: spent, budget and remaining hours."""
    if budgeted_only:
        tickets = tickets.where(F.col("budget_hours") != 0)
    joined = ticket_totals(bookings).join(tickets.select("ticket_id", "budget_hours"), "ticket_id")
    return joined.select(
        "ticket_id", "description", "spent_hours", "budget_hours",
        (F.col("budget_hours") - F.col("spent_hours")).alias("remaining_hours"))


def overrun_tickets(bookings: DataFrame, tickets: DataFrame) -> DataFrame:
    return variance_report(bookings, tickets, budgeted_only=True).where(
        F.col("remaining_hours") < 0)


def budgeted_without_bookings(bookings: DataFrame, tickets: DataFrame) -> DataFrame:
    booked = bookings.select("ticket_id").distinct()
    return (tickets.where(F.col("budget_hours") != 0)
            .join(booked, "ticket_id", "left_anti")
            .select("ticket_id", "description", "budget_hours"))


def bookings_without_ticket(bookings: DataFrame, tickets: DataFrame) -> DataFrame:
    totals = bookings.groupBy("ticket_id").agg(
        F.count(F.lit(1)).alias("bookings"), F.sum("hours").alias("spent_hours"))
    return totals.join(tickets.select("ticket_id"), "ticket_id", "left_anti").select(
        "ticket_id", "bookings", "spent_hours")


def join_bookings_tickets(bookings: DataFrame, tickets: DataFrame,
                          broadcast=lambda df: df) -> DataFrame:
    """Each booking with its ticket's stored budget; the booking keeps its own description.

    This join is row level, so its key carries the bookings' skew: the ticket side is
    broadcast when its size is proven small, otherwise adaptive execution splits hot keys.
    """
    budgets = broadcast(tickets.select("ticket_id", "budget_hours"))
    return bookings.join(budgets, "ticket_id").select(
        "ticket_id", "description", "month", "hours", "file_seq", "row_no", "budget_hours")


def monthly_spent_hours(bookings: DataFrame) -> DataFrame:
    return bookings.groupBy("ticket_id", "month").agg(
        F.sum("hours").alias("spent_hours"), F.count(F.lit(1)).alias("bookings"))


def round_report(report: DataFrame, digits: int = 2) -> DataFrame:
    """Round hours for export, after ``remaining_hours`` was computed from the exact values."""
    return report.select(
        "ticket_id", "description",
        *[F.bround(c, digits).alias(c) for c in ("spent_hours", "budget_hours", "remaining_hours")])


def export_tickets(tickets: DataFrame, export_date: str, digits: int = 2) -> DataFrame:
    return tickets.select("ticket_id", "description",
                          F.bround("budget_hours", digits).alias("budget_hours"),
                          F.lit(export_date).alias("export_date"))
