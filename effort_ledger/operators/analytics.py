"""Analyses over the stored bookings: per project and month, burndown, activity, sketches.

Each starts with an aggregate at the grain of its answer (ticket, month, project), which is
combined map-side; windows only run over those aggregates, whose per-ticket groups have at
most one row per calendar month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from effort_ledger.functions.dates import (
    is_month, month_number, month_of_number, previous_month)
from effort_ledger.functions.labels import project_of
from effort_ledger.operators.report import variance_report

# Accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 1000


def hours_by_project_month(bookings: DataFrame) -> DataFrame:
    return (bookings.withColumn("project", project_of(F.col("ticket_id")))
            .groupBy("project", "month")
            .agg(F.sum("hours").alias("hours"), F.count(F.lit(1)).alias("bookings"),
                 F.countDistinct("ticket_id").alias("tickets")))


def top_tickets_by_hours(bookings: DataFrame, k: int = 20) -> DataFrame:
    """The k tickets with the most hours; ties by id. A distributed top-k, then ranked."""
    spent = (bookings.groupBy("ticket_id").agg(F.sum("hours").alias("spent_hours"))
             .where(F.col("spent_hours").isNotNull()))
    top = spent.orderBy(F.col("spent_hours").desc(), F.col("ticket_id").asc()).limit(k)
    ranked = Window.orderBy(F.col("spent_hours").desc(), F.col("ticket_id").asc())
    return top.select(F.row_number().over(ranked).alias("rank"), "ticket_id", "spent_hours")


def ticket_activity_span(bookings: DataFrame) -> DataFrame:
    return bookings.groupBy("ticket_id").agg(
        F.min("month").alias("first_month"), F.max("month").alias("last_month"),
        F.countDistinct("month").alias("active_months"), F.count(F.lit(1)).alias("bookings"))


def duplicate_booking_contents(bookings: DataFrame) -> DataFrame:
    keys = ["ticket_id", "description", "month", "hours"]
    return (bookings.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("copies"), F.countDistinct("file_seq").alias("files"))
            .where(F.col("copies") >= 2))


def monthly_hours_change(bookings: DataFrame) -> DataFrame:
    """Hours per month beside the previous calendar month's; one row per month, broadcast."""
    totals = (bookings.where(F.col("month").isNotNull()).groupBy("month")
              .agg(F.sum("hours").alias("total_hours")))
    prev = totals.select(F.col("month").alias("prev_month"),
                         F.col("total_hours").alias("prev_total_hours"))
    joined = totals.withColumn("prev_month", previous_month(F.col("month"))).join(
        F.broadcast(prev), "prev_month", "left")
    return joined.select("month", "total_hours", "prev_total_hours",
                         (F.col("total_hours") - F.col("prev_total_hours")).alias("change_hours"))


def budget_burndown(bookings: DataFrame, tickets: DataFrame) -> DataFrame:
    """Per budgeted ticket and month: that month's hours, hours so far and budget left."""
    monthly = (bookings.where(F.col("month").isNotNull()).groupBy("ticket_id", "month")
               .agg(F.sum("hours").alias("month_hours")))
    budgeted = tickets.where(F.col("budget_hours") != 0).select("ticket_id", "budget_hours")
    so_far = (Window.partitionBy("ticket_id").orderBy("month")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (monthly.join(budgeted, "ticket_id")
            .withColumn("cumulative_hours", F.sum("month_hours").over(so_far))
            .select("ticket_id", "month", "budget_hours", "month_hours", "cumulative_hours",
                    (F.col("budget_hours") - F.col("cumulative_hours")).alias("remaining_hours")))


def first_overrun_month(burndown: DataFrame) -> DataFrame:
    over = burndown.where((F.col("budget_hours") > 0)
                          & (F.col("cumulative_hours") > F.col("budget_hours")))
    return over.groupBy("ticket_id", "budget_hours").agg(
        F.min("month").alias("overrun_month"),
        F.min_by("cumulative_hours", "month").alias("cumulative_hours"))


def project_budget_summary(bookings: DataFrame, tickets: DataFrame) -> DataFrame:
    report = variance_report(bookings, tickets, budgeted_only=True)
    return (report.withColumn("project", project_of(F.col("ticket_id")))
            .groupBy("project")
            .agg(F.count(F.lit(1)).alias("tickets"), F.sum("budget_hours").alias("budget_hours"),
                 F.sum("spent_hours").alias("spent_hours"),
                 F.count(F.when(F.col("remaining_hours") < 0, 1)).alias("overrun_tickets"))
            .select("project", "tickets", "budget_hours", "spent_hours",
                    (F.col("budget_hours") - F.col("spent_hours")).alias("remaining_hours"),
                    "overrun_tickets"))


def approx_tickets_per_month(bookings: DataFrame) -> DataFrame:
    """Distinct tickets per month. Copies of a ticket within a month combine before the shuffle, so
    one scan gives exact counts at about the cost of a sketch."""
    return bookings.groupBy("month").agg(F.countDistinct("ticket_id").alias("tickets"))


def approx_hours_quantiles(bookings: DataFrame) -> DataFrame:
    """Median and 90th percentile of hours per ticket from a mergeable quantile sketch."""
    q = F.percentile_approx("hours", [0.5, 0.9], QUANTILE_ACCURACY)
    return (bookings.where(F.col("hours").isNotNull()).groupBy("ticket_id")
            .agg(F.count("hours").alias("n"), q.alias("q"))
            .select("ticket_id", "n", F.col("q")[0].alias("p50_hours"),
                    F.col("q")[1].alias("p90_hours")))


def frequent_tickets(bookings: DataFrame, share: float = 0.01) -> DataFrame:
    """Tickets holding at least ``share`` of all bookings, with their booking counts.

    Counts come from a map-side combined aggregate, so a hot ticket is counted in every task
    and shuffled as one partial count per task; the total is a single aggregate.
    """
    counts = bookings.groupBy("ticket_id").agg(F.count(F.lit(1)).alias("bookings"))
    total = bookings.agg(F.count(F.lit(1))).scalar()
    return (counts.where(F.col("bookings") >= F.lit(share) * total)
            .select("ticket_id", F.col("bookings").cast("long")))


def description_drift(bookings: DataFrame) -> DataFrame:
    """Tickets booked under more than one description, with how many and the two extremes.

    Different descriptions under one id often mean a mistyped id or a ticket reused for
    unrelated work. Null descriptions are not counted as a description.
    """
    return (bookings.groupBy("ticket_id")
            .agg(F.countDistinct("description").alias("descriptions"),
                 F.count(F.lit(1)).alias("bookings"),
                 F.min("description").alias("first_description"),
                 F.max("description").alias("last_description"))
            .where(F.col("descriptions") > 1))


MONTH_COLUMNS = [f"m{m:02d}" for m in range(1, 13)]


def ticket_hours_pivot(bookings: DataFrame, year: int) -> DataFrame:
    """Hours per ticket in ``year``, one column per calendar month (``m01`` .. ``m12``).

    The month values are listed explicitly, so the pivot needs no pass to find them, and the
    aggregate is per ticket and month before the pivot spreads it into columns.
    """
    months = [f"{year:04d}-{m:02d}" for m in range(1, 13)]
    in_year = bookings.where(F.col("month").isin(months))
    pivoted = in_year.groupBy("ticket_id").pivot("month", months).agg(F.sum("hours"))
    return pivoted.select("ticket_id", *[F.col(m).alias(c) for m, c in zip(months, MONTH_COLUMNS)],
                          sum(F.coalesce(F.col(m), F.lit(0.0)) for m in months).alias("year_hours"))


def stale_budgets(bookings: DataFrame, tickets: DataFrame, months: int = 3) -> DataFrame:
    """Budgeted tickets with no booking in the last ``months`` stored months.

    The window ends at the latest month in the stored bookings, so the answer depends on the
    data, not on the day it runs. Tickets never booked in a dated month have a null
    ``last_month`` and are stale too: their budget is unused. The latest month is a scalar
    subquery in the plan; bookings are aggregated per ticket before the join, so both join
    sides hold one row per ticket.
    """
    if months < 1:
        raise ValueError("months must be at least 1")
    # Months as a running count (year * 12 + month - 1): the window test is integer arithmetic
    # and the latest month is read once.
    index = F.substring("month", 1, 4).cast("int") * 12 + F.substring("month", 6, 2).cast("int") - 1
    indexed = bookings.withColumn("month_index", index)
    latest = indexed.agg(F.max("month_index")).scalar()
    per_ticket = indexed.groupBy("ticket_id").agg(
        F.max("month_index").alias("last_index"), F.sum("hours").alias("spent_hours"))
    last = F.col("last_index")
    return (tickets.where(F.col("budget_hours") != 0)
            .join(per_ticket, "ticket_id", "left")
            .where(last.isNull() | (last <= latest - F.lit(months)))
            .withColumn("last_month", F.when(last.isNotNull(), F.format_string(
                "%04d-%02d", F.floor(last / 12).cast("int"), last % 12 + 1)))
            .select("ticket_id", "description", "budget_hours", "spent_hours", "last_month"))


def budget_runout(bookings: DataFrame, tickets: DataFrame) -> DataFrame:
    """Months until the budget of each partly spent ticket is used up, at the hours per month
    since its first booking month up to the latest month in all bookings."""
    spent = bookings.groupBy("ticket_id").agg(F.sum("hours").alias("spent_hours"),
                                              F.min("month").alias("first_month"))
    last_month = F.lit(bookings.agg(F.max("month")).first()[0])
    number = lambda month: (F.substring(month, 1, 4).cast("long") * 12
                            + F.substring(month, 6, 2).cast("long"))
    return (tickets.select("ticket_id", "budget_hours").join(spent, "ticket_id")
            .where("spent_hours > 0 and spent_hours < budget_hours and first_month is not null")
            .withColumn("active_months", number(last_month) - number(F.col("first_month")) + 1)
            .withColumn("hours_per_month", F.col("spent_hours") / F.col("active_months"))
            .select("ticket_id", "budget_hours", "spent_hours", "active_months", "hours_per_month",
                    ((F.col("budget_hours") - F.col("spent_hours")) / F.col("hours_per_month"))
                    .alias("months_left")))


def forecast_project_hours(bookings: DataFrame, level_share: float = 0.3, trend_share: float = 0.1,
                           horizon: int = 3) -> DataFrame:
    """Hours per project in the ``horizon`` months after the latest stored month.

    A level and a trend follow each project's months from its first booking on, months without
    bookings counting as 0 (double exponential smoothing); the forecast extends them. A project has
    one sum per calendar month, so its months fit into one row.
    """
    monthly = (bookings.where(is_month(F.col("month")))
               .groupBy(project_of(F.col("ticket_id")).alias("project"),
                        month_number(F.col("month")).alias("number"))
               .agg(F.coalesce(F.sum("hours"), F.lit(0.0)).alias("hours")))
    last = monthly.agg(F.max("number")).scalar()
    booked = F.map_from_entries(F.collect_list(F.struct("number", "hours")))
    months = F.transform(F.sequence(F.min("number"), F.first("last")),
                         lambda number: F.coalesce(booked[number], F.lit(0.0)))
    a, b = F.lit(level_share), F.lit(trend_share)

    def state(level, trend):
        return F.struct(level.alias("level"), trend.alias("trend"))

    def follow(before, hours):
        level = a * hours + (1 - a) * (before["level"] + before["trend"])
        return state(level, b * (level - before["level"]) + (1 - b) * before["trend"])

    found = (monthly.withColumn("last", last).groupBy("project")
             .agg(F.first("last").alias("last"), months.alias("x"))
             .select("project", "last", F.aggregate(F.slice("x", 2, F.size("x")),
                                                    state(F.col("x")[0], F.lit(0.0)), follow)
                     .alias("state")))
    return found.select("project", "last", "state", F.explode(
        F.sequence(F.lit(1), F.lit(horizon))).alias("ahead")).select(
        "project", month_of_number(F.col("last") + F.col("ahead")).alias("month"),
        (F.col("state.level") + F.col("ahead") * F.col("state.trend")).alias("forecast_hours"))
