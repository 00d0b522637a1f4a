"""Budget import: layouts, amounts, normalised budget rows, rejects and the applied budgets.

Budget files come in two layouts. Offer sheets give days per ticket under ``Angeboten`` with
the key in ``JIRA`` or else ``OTRS``; plain sheets give hours under ``kalkuliert`` per
``ticketnummer``. Both end as ``(ticket_id, budget_hours)`` rows; the last row per ticket in
file order wins, and rows whose key matches no ticket are logged as rejects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effort_ledger.functions.amounts import amount_value, is_invalid_amount
from effort_ledger.operators.ordering import previous_value
from effort_ledger.operators.validation import (
    BUDGET, OFFER_AMOUNT_HEADER, PLAIN_AMOUNT_HEADER, PLAIN_KEY_HEADER, has_header)
from effort_ledger.schemas import TICKET_COLUMNS

OFFER = "offer"
PLAIN = "plain"
# Hours per offered day.
HOURS_PER_DAY = 8.0


def budget_layout(manifest: DataFrame) -> DataFrame:
    """Per budget file: ``offer`` if its headers hold Angeboten, ``plain`` if they hold both
    ticketnummer and kalkuliert, else ``none``."""
    layout = (F.when(has_header(OFFER_AMOUNT_HEADER), F.lit(OFFER))
              .when(has_header(PLAIN_KEY_HEADER) & has_header(PLAIN_AMOUNT_HEADER), F.lit(PLAIN))
              .otherwise(F.lit("none")))
    return (manifest.where(F.col("file_kind") == BUDGET)
            .select("file_seq", layout.alias("layout")).distinct())


def valid_budget_files(validation: DataFrame, layouts: DataFrame) -> DataFrame:
    return (validation.where(F.col("valid") & (F.col("file_kind") == BUDGET))
            .select("file_seq").join(layouts, "file_seq"))


def budget_cells(budget_rows: DataFrame, valid_budgets: DataFrame,
                 broadcast=lambda df: df) -> DataFrame:
    """Rows of valid budget files with their layout and amount cell; copies not yet dropped."""
    cell = F.when(F.col("layout") == OFFER, F.col("offered_days")).otherwise(F.col("calc_hours"))
    return (budget_rows.join(broadcast(valid_budgets), "file_seq")
            .select("file_seq", "row_no", "layout", "jira", "otrs", "ticket_key",
                    cell.alias("amount_text")))


def invalid_budget_amounts(cells: DataFrame) -> DataFrame:
    """Rows whose amount is text that is neither missing nor a number, untrimmed."""
    return (cells.where(is_invalid_amount(F.col("amount_text")))
            .select("file_seq", "row_no", "amount_text").distinct())


def budget_amounts(cells: DataFrame) -> DataFrame:
    """Valid-amount rows with the amount read as a number; a missing amount counts as 0."""
    return (cells.where(F.col("layout").isin(OFFER, PLAIN)
                        & ~is_invalid_amount(F.col("amount_text")))
            .withColumn("amount", amount_value(F.col("amount_text"))))


def fill_missing_budget(amounts: DataFrame) -> DataFrame:
    return amounts.select("file_seq", "row_no", "layout", "amount").distinct()


def nonzero_offers(amounts: DataFrame) -> DataFrame:
    return amounts.where((F.col("layout") == OFFER) & (F.col("amount") != 0))


def filter_nonzero_offers(amounts: DataFrame) -> DataFrame:
    return (nonzero_offers(amounts)
            .select("file_seq", "row_no", "jira", "otrs", F.col("amount").alias("offered_days"))
            .distinct())


def keyed_offers(amounts: DataFrame) -> DataFrame:
    """Offers with a key: JIRA when present, else OTRS; rows with neither vanish."""
    return (nonzero_offers(amounts)
            .withColumn("ticket_id", F.coalesce("jira", "otrs"))
            .where(F.col("ticket_id").isNotNull()))


def resolve_budget_key(amounts: DataFrame) -> DataFrame:
    return keyed_offers(amounts).select("file_seq", "row_no", "ticket_id").distinct()


def days_to_hours(amounts: DataFrame, hours_per_day: float = HOURS_PER_DAY) -> DataFrame:
    return (keyed_offers(amounts)
            .select("file_seq", "row_no", F.col("amount").alias("offered_days"),
                    (F.col("amount") * F.lit(float(hours_per_day))).alias("budget_hours"))
            .distinct())


def project_plain_budget(amounts: DataFrame) -> DataFrame:
    return (amounts.where(F.col("layout") == PLAIN)
            .select("file_seq", "row_no", F.col("ticket_key").alias("ticket_id"),
                    F.col("amount").alias("budget_hours"))
            .distinct())


def normalise_budgets(amounts: DataFrame, hours_per_day: float = HOURS_PER_DAY) -> DataFrame:
    """``(file_seq, row_no, ticket_id, budget_hours)`` for both layouts, copies dropped once."""
    offers = keyed_offers(amounts).select(
        "file_seq", "row_no", "ticket_id",
        (F.col("amount") * F.lit(float(hours_per_day))).alias("budget_hours"))
    plain = amounts.where(F.col("layout") == PLAIN).select(
        "file_seq", "row_no", F.col("ticket_key").alias("ticket_id"),
        F.col("amount").alias("budget_hours"))
    return offers.unionByName(plain).distinct()


def unmatched_budgets(normalised: DataFrame, ticket_ids: DataFrame,
                      broadcast=lambda df: df) -> DataFrame:
    """Budget rows whose key is null or equals no ticket id; every such row is kept.

    Budget rows carry hot keys, so the ticket ids are broadcast when proven small; beyond
    that, adaptive execution splits the skewed join partitions.
    """
    return (normalised.join(broadcast(ticket_ids.select("ticket_id")), "ticket_id", "left_anti")
            .select("file_seq", "row_no", "ticket_id", "budget_hours"))


def matched_budgets(normalised: DataFrame, ticket_ids: DataFrame,
                    broadcast=lambda df: df) -> DataFrame:
    return normalised.join(broadcast(ticket_ids.select("ticket_id")), "ticket_id", "left_semi")


def count_per_file(files: DataFrame, rows: DataFrame, name: str) -> DataFrame:
    counts = rows.groupBy("file_seq").agg(F.count(F.lit(1)).alias(name))
    return (files.select("file_seq").join(counts, "file_seq", "left")
            .select("file_seq", F.coalesce(name, F.lit(0)).cast("long").alias(name)))


def latest_budget_per_key(normalised: DataFrame) -> DataFrame:
    """The winning row per key: the highest ``(file_seq, row_no)``; amounts are not summed.

    Aggregated before any join with the tickets, so hot keys are combined map-side and the
    join sees one row per key.
    """
    last = F.max(F.struct("file_seq", "row_no", "budget_hours")).alias("last")
    return (normalised.where(F.col("ticket_id").isNotNull()).groupBy("ticket_id").agg(last)
            .select("ticket_id", "last.budget_hours", "last.file_seq", "last.row_no"))


def latest_budget_per_ticket(normalised: DataFrame, tickets: DataFrame) -> DataFrame:
    return latest_budget_per_key(normalised).join(tickets.select("ticket_id"), "ticket_id",
                                                  "left_semi")


def import_budgets(tickets: DataFrame, normalised: DataFrame) -> DataFrame:
    """Tickets with the winning budget applied; no ticket is added or removed."""
    latest = latest_budget_per_key(normalised).select(
        "ticket_id", F.col("budget_hours").alias("new_budget"))
    return (tickets.select(*TICKET_COLUMNS).join(latest, "ticket_id", "left")
            .select("ticket_id", "description",
                    F.coalesce("new_budget", "budget_hours").alias("budget_hours")))


def budget_history(normalised: DataFrame, tickets: DataFrame,
                   broadcast=lambda df: df) -> DataFrame:
    """Every applied budget row of a known ticket with the amount it replaced.

    The first row of a ticket replaces the stored budget; the others replace the preceding
    row's amount in ``(file_seq, row_no)`` order. Only first rows (one per ticket) are joined
    with the ticket table, so a hot ticket never meets the join as a skewed key.
    """
    chained = previous_value(matched_budgets(normalised, tickets, broadcast), "ticket_id",
                             "budget_hours", "prev")
    stored = tickets.select("ticket_id", F.col("budget_hours").alias("stored_budget"))
    heads = (chained.where(~F.col("prev_found")).join(stored, "ticket_id")
             .withColumn("previous_hours", F.col("stored_budget")))
    rest = chained.where(F.col("prev_found")).withColumn("previous_hours", F.col("prev"))
    cols = ["file_seq", "row_no", "ticket_id", "budget_hours", "previous_hours"]
    return heads.select(*cols).unionByName(rest.select(*cols)).withColumn(
        "changed", ~F.col("budget_hours").eqNullSafe(F.col("previous_hours")))
