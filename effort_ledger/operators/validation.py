"""Validation of incoming workbooks, before any of their rows may change a table.

A file is quarantined with a reason when its sheet or headers do not fit its kind, or when a
ticket row of a timesheet carries a date that is not a real day.month.year date. Only the
manifest and a per-file aggregate are involved, so the result has one row per file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from effort_ledger.functions.dates import is_bad_date
from effort_ledger.functions.labels import TICKET_PREFIXES, has_ticket_prefix

# Header texts, compared exactly; the hours header holds a real line feed.
TICKET_HEADER = "Ticketnummer"
REMARK_HEADER = "Hinweis"
DATE_HEADER = "Datum"
HOURS_HEADER = "Geleistete\nStunden"
OFFER_AMOUNT_HEADER = "Angeboten"
OFFER_KEY_HEADERS = ("JIRA", "OTRS")
PLAIN_KEY_HEADER = "ticketnummer"
PLAIN_AMOUNT_HEADER = "kalkuliert"
# The sheet budget workbooks must be read from.
BUDGET_SHEET = "Themenliste + CRs"

TIMESHEET = "timesheet"
BUDGET = "budget"


def has_header(name: str) -> Column:
    return F.coalesce(F.array_contains(F.col("headers"), name), F.lit(False))


def has_label_header() -> Column:
    return has_header(TICKET_HEADER) | has_header(REMARK_HEADER)


def label_files(manifest: DataFrame) -> DataFrame:
    """Files whose headers name a label column, and which column it is (decided per file)."""
    return manifest.where(has_label_header()).select(
        "file_seq", has_header(TICKET_HEADER).alias("label_from_ticket"))


def resolve_labels(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Attach each row's label: ``ticket_text`` if its file has Ticketnummer, else ``remark``.

    ``files`` is a per-file table with ``file_seq`` and ``label_from_ticket``; rows of other
    files drop out.
    """
    return rows.join(files, "file_seq").withColumn(
        "label", F.when(F.col("label_from_ticket"), F.col("ticket_text")).otherwise(F.col("remark")))


def timesheet_headers_ok() -> Column:
    return has_header(DATE_HEADER) & has_header(HOURS_HEADER) & has_label_header()


def budget_headers_ok() -> Column:
    offer = has_header(OFFER_AMOUNT_HEADER)
    for key in OFFER_KEY_HEADERS:
        offer = offer & has_header(key)
    plain = has_header(PLAIN_KEY_HEADER) & has_header(PLAIN_AMOUNT_HEADER)
    return offer | plain


def files_with_bad_dates(manifest: DataFrame, timesheet_rows: DataFrame,
                         prefixes: Sequence[str] = TICKET_PREFIXES,
                         broadcast=lambda df: df) -> DataFrame:
    """Timesheet files with a ticket row whose date cell is text but not a valid date.

    The test is an existence check, so rows delivered twice need no de-duplication and the
    aggregate is combined map-side before it shuffles one row per file and task.
    """
    candidates = label_files(
        manifest.where((F.col("file_kind") == TIMESHEET) & timesheet_headers_ok()))
    labelled = resolve_labels(
        timesheet_rows.select("file_seq", "ticket_text", "remark", "booked_on"),
        broadcast(candidates))
    return (labelled
            .where(has_ticket_prefix(F.col("label"), prefixes) & is_bad_date(F.col("booked_on")))
            .select("file_seq").distinct())


def _budget_reason() -> Column:
    """Why a budget file is invalid, from its manifest row alone; null if it is valid."""
    sheet_ok = F.coalesce(F.col("sheet_name") == BUDGET_SHEET, F.lit(False))
    return (F.when(~sheet_ok, F.lit("missing_sheet"))
            .when(~budget_headers_ok(), F.lit("missing_header")))


def _verdicts(files: DataFrame, reason: Column) -> DataFrame:
    return (files.select("file_seq", "file_kind", reason.alias("reason"))
            .select("file_seq", "file_kind", F.col("reason").isNull().alias("valid"), "reason"))


def validate_budget_files(manifest: DataFrame) -> DataFrame:
    """``validate_source_files`` for the budget files; no timesheet row is read for them."""
    return _verdicts(manifest.where(F.col("file_kind") == BUDGET), _budget_reason())


def validate_source_files(manifest: DataFrame, timesheet_rows: DataFrame,
                          prefixes: Sequence[str] = TICKET_PREFIXES,
                          broadcast=lambda df: df) -> DataFrame:
    """One row per incoming file: ``file_seq, file_kind, valid, reason``.

    Timesheets fail with ``missing_header`` (no Datum, no hours header, or neither label
    header) and then ``bad_date``; budgets with ``missing_sheet`` and then ``missing_header``.
    """
    bad = files_with_bad_dates(manifest, timesheet_rows, prefixes, broadcast)
    bad = broadcast(bad.withColumn("has_bad_date", F.lit(True)))
    kind = F.col("file_kind")
    reason = (
        F.when(kind == TIMESHEET,
               F.when(~timesheet_headers_ok(), F.lit("missing_header"))
               .when(F.col("has_bad_date"), F.lit("bad_date")))
        .when(kind == BUDGET, _budget_reason())
        .otherwise(F.lit("unknown_kind"))
    )
    return _verdicts(manifest.join(bad, "file_seq", "left"), reason)


def valid_files(validation: DataFrame, kind: str) -> DataFrame:
    return validation.where(F.col("valid") & (F.col("file_kind") == kind)).select("file_seq")
