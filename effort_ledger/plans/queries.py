"""Entry points: one function per query, each taking a session and the folder of the tables.

``data_dir`` holds ``source_files``, ``timesheet_rows``, ``budget_rows``, ``ledger_bookings``
and ``ledger_tickets`` as ``<name>.parquet``. Functions that change tables write beneath a
fresh run folder under the session's ``spark.checkpoint.dir`` and return what they wrote.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from effort_ledger import schemas
from effort_ledger.functions.labels import TICKET_PREFIXES
from effort_ledger.operators import (
    analytics, audit, budgets, headers, history, report, suggestions, tickets, timesheets)
from effort_ledger.plans import jobs
from effort_ledger.plans.import_run import ImportRun
from effort_ledger.session import new_run_dir
from effort_ledger.sources.tables import FILE_BROADCAST_LIMIT, Inputs


def _pipe(spark: SparkSession, data_dir: str) -> ImportRun:
    return ImportRun(Inputs.load(spark, data_dir))


def _ledger(spark: SparkSession, data_dir: str) -> Inputs:
    return Inputs.load(spark, data_dir)


# -- files and validation --------------------------------------------------------------

def validate_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict per incoming file; invalid files are written to the quarantine table."""
    pipe = _pipe(spark, data_dir)
    wh = jobs.Warehouse(spark, new_run_dir(spark, "validate_source_files"))
    return jobs.validate_and_quarantine(wh, pipe)


def import_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pipe(spark, data_dir).import_audit


def reissued_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.reissued_files(_pipe(spark, data_dir).manifest)


def workbooks_to_redeliver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workbooks whose latest delivery is invalid, to ask their senders for a correction."""
    pipe = _pipe(spark, data_dir)
    return audit.workbooks_to_redeliver(pipe.manifest, pipe.validation)


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.quarantine_copies_job(spark, _ledger(spark, data_dir),
                                      new_run_dir(spark, "duplicate_deliveries"))


def timesheet_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    pipe = _pipe(spark, data_dir)
    small = pipe.inputs.manifest_rows() <= FILE_BROADCAST_LIMIT
    return audit.timesheet_file_quality(pipe.manifest, pipe.labelled, pipe.prefixes, small)


# -- timesheet rows --------------------------------------------------------------------

def resolve_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return timesheets.resolve_label(_pipe(spark, data_dir).labelled)


def drop_null_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return timesheets.drop_null_labels(_pipe(spark, data_dir).labelled)


def filter_ticket_rows(spark: SparkSession, data_dir: str,
                       prefixes: Sequence[str] = TICKET_PREFIXES) -> DataFrame:
    return timesheets.filter_ticket_rows(
        ImportRun(Inputs.load(spark, data_dir), prefixes=prefixes).ticket_rows)


def strip_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return timesheets.strip_label(_pipe(spark, data_dir).ticket_rows)


def replace_double_spaces(spark: SparkSession, data_dir: str) -> DataFrame:
    return timesheets.replace_double_spaces(_pipe(spark, data_dir).ticket_rows)


def split_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return timesheets.split_label(_pipe(spark, data_dir).ticket_rows)


def parse_booking_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return timesheets.parse_booking_date(_pipe(spark, data_dir).ticket_rows)


def parse_booking_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return timesheets.parse_booking_month(_pipe(spark, data_dir).ticket_rows)


def clean_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pipe(spark, data_dir).clean_bookings


def first_row_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pipe(spark, data_dir).first_row_month


def month_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    return timesheets.month_cuts(_pipe(spark, data_dir).first_row_month)


def loaded_months(spark: SparkSession, data_dir: str) -> DataFrame:
    pipe = _pipe(spark, data_dir)
    return timesheets.loaded_months(pipe.inputs.ledger_bookings, pipe.clean_bookings,
                                    pipe.first_row_month)


def replace_month(spark: SparkSession, data_dir: str) -> DataFrame:
    pipe = _pipe(spark, data_dir)
    return timesheets.replace_month(pipe.inputs.ledger_bookings, pipe.first_row_month)


def late_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    pipe = _pipe(spark, data_dir)
    return timesheets.late_bookings(pipe.clean_bookings, pipe.first_row_month, pipe.per_file)


def replaced_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    pipe = _pipe(spark, data_dir)
    return timesheets.replaced_bookings(pipe.inputs.ledger_bookings, pipe.clean_bookings,
                                        pipe.first_row_month)


def replay_import_history(spark: SparkSession, data_dir: str) -> DataFrame:
    pipe = _pipe(spark, data_dir)
    last_file = pipe.manifest.agg(F.max("file_seq")).first()[0] or 0
    return timesheets.replay_import_history(pipe.valid_timesheets, pipe.inputs.ledger_bookings,
                                            pipe.clean_bookings, pipe.first_row_month, last_file)


def middle_valid_timesheet(pipe: ImportRun) -> int:
    """The median file position among valid timesheet files (one number from the manifest)."""
    row = pipe.valid_timesheets.agg(
        F.percentile_approx("file_seq", 0.5, 10_000).alias("mid")).collect()[0]
    return int(row["mid"]) if row["mid"] is not None else 0


def bookings_as_of_file(spark: SparkSession, data_dir: str, as_of: int | None = None) -> DataFrame:
    """Bookings right after file ``as_of``; by default the median valid timesheet file."""
    pipe = _pipe(spark, data_dir)
    if as_of is None:
        as_of = middle_valid_timesheet(pipe)
    return timesheets.bookings_as_of_file(pipe.inputs.ledger_bookings, pipe.clean_bookings,
                                          pipe.first_row_month, as_of)


def import_timesheets(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.import_timesheets_job(spark, _ledger(spark, data_dir),
                                      new_run_dir(spark, "import_timesheets"))


def import_timesheets_all_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.import_timesheets_job(spark, _ledger(spark, data_dir),
                                      new_run_dir(spark, "import_timesheets_all_months"),
                                      replace=jobs.ALL_MONTHS)


def append_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.append_bookings_job(spark, _ledger(spark, data_dir),
                                    new_run_dir(spark, "append_bookings"))


# -- tickets ---------------------------------------------------------------------------

def scan_tickets(spark: SparkSession, data_dir: str, ids_only: bool = False) -> DataFrame:
    return tickets.scan_tickets(_ledger(spark, data_dir).ledger_tickets, ids_only)


def project_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    return tickets.project_tickets(_pipe(spark, data_dir).clean_bookings)


def distinct_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    return tickets.distinct_tickets(_pipe(spark, data_dir).clean_bookings)


def _merged_snapshot(spark: SparkSession, data_dir: str, job: str, keep: bool) -> DataFrame:
    pipe = _pipe(spark, data_dir)
    wh = jobs.Warehouse(spark, new_run_dir(spark, job))
    merged = tickets.merge_tickets(pipe.inputs.ledger_tickets, pipe.clean_bookings,
                                   keep_budgets=keep)
    return spark.read.schema(merged.schema).parquet(wh.tickets.write_new(merged))


def merge_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    return _merged_snapshot(spark, data_dir, "merge_tickets", keep=False)


def merge_tickets_keep_budgets(spark: SparkSession, data_dir: str) -> DataFrame:
    return _merged_snapshot(spark, data_dir, "merge_tickets_keep_budgets", keep=True)


def count_imported(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pipe(spark, data_dir).count_imported


def count_new_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pipe(spark, data_dir).count_new_tickets


def budget_resets(spark: SparkSession, data_dir: str) -> DataFrame:
    pipe = _pipe(spark, data_dir)
    return tickets.budget_resets(pipe.inputs.ledger_tickets, pipe.clean_bookings)


def ticket_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    pipe = _pipe(spark, data_dir)
    return tickets.ticket_changes(pipe.inputs.ledger_tickets, pipe.refreshed_tickets)


# -- budgets ---------------------------------------------------------------------------

def detect_budget_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pipe(spark, data_dir).budget_layouts


def invalid_budget_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with unreadable amounts; they are written to the amount quarantine table."""
    pipe = _pipe(spark, data_dir)
    wh = jobs.Warehouse(spark, new_run_dir(spark, "invalid_budget_amounts"))
    wh.log("quarantine/amounts").add(pipe.invalid_amounts, pipe.valid_budgets)
    return wh.log("quarantine/amounts").read(schemas.QUARANTINED_AMOUNTS)


def fill_missing_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    return budgets.fill_missing_budget(_pipe(spark, data_dir).budget_amounts)


def filter_nonzero_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    return budgets.filter_nonzero_offers(_pipe(spark, data_dir).budget_amounts)


def resolve_budget_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return budgets.resolve_budget_key(_pipe(spark, data_dir).budget_amounts)


def days_to_hours(spark: SparkSession, data_dir: str,
                  hours_per_day: float = budgets.HOURS_PER_DAY) -> DataFrame:
    return budgets.days_to_hours(_pipe(spark, data_dir).budget_amounts, hours_per_day)


def project_plain_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    return budgets.project_plain_budget(_pipe(spark, data_dir).budget_amounts)


def normalise_budgets(spark: SparkSession, data_dir: str,
                      hours_per_day: float = budgets.HOURS_PER_DAY) -> DataFrame:
    return ImportRun(Inputs.load(spark, data_dir), hours_per_day=hours_per_day).normalised_budgets


def unmatched_budgets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected budget rows; they are appended, once per file, to the rejects table."""
    pipe = _pipe(spark, data_dir)
    wh = jobs.Warehouse(spark, new_run_dir(spark, "unmatched_budgets"))
    wh.log("rejects").add(pipe.unmatched_budgets(), pipe.valid_budgets)
    return wh.log("rejects").read(schemas.REJECTED_BUDGETS)


def count_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pipe(spark, data_dir).count_unmatched()


def latest_budget_per_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    pipe = _pipe(spark, data_dir)
    return budgets.latest_budget_per_ticket(pipe.normalised_budgets, pipe.inputs.ledger_tickets)


def budget_history(spark: SparkSession, data_dir: str) -> DataFrame:
    pipe = _pipe(spark, data_dir)
    return budgets.budget_history(pipe.normalised_budgets, pipe.inputs.ledger_tickets,
                                  pipe.inputs.per_ticket)


def budget_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pipe(spark, data_dir).budget_file_summary


def import_budgets(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.import_budgets_job(spark, _ledger(spark, data_dir),
                                   new_run_dir(spark, "import_budgets"))


# -- reports over the stored ledger ----------------------------------------------------

def variance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = _ledger(spark, data_dir)
    return report.variance_report(inp.ledger_bookings, inp.ledger_tickets)


def variance_report_budgeted(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = _ledger(spark, data_dir)
    return report.variance_report(inp.ledger_bookings, inp.ledger_tickets, budgeted_only=True)


def refresh_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.refresh_ledger_job(spark, _ledger(spark, data_dir),
                                   new_run_dir(spark, "refresh_ledger"))


def export_tickets(spark: SparkSession, data_dir: str, export_date: str | None = None) -> DataFrame:
    """Dated ticket export; the date defaults to today's (ISO, yyyy-MM-dd)."""
    import datetime

    export_date = export_date or datetime.date.today().isoformat()
    return jobs.export_tickets_job(spark, _ledger(spark, data_dir).ledger_tickets, export_date,
                                   new_run_dir(spark, "export_tickets"))


def export_report(spark: SparkSession, data_dir: str, budgeted_only: bool = False) -> DataFrame:
    inp = _ledger(spark, data_dir)
    return jobs.export_report_job(spark, inp.ledger_bookings, inp.ledger_tickets,
                                  new_run_dir(spark, "export_report") + "/report", budgeted_only)


def spent_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.spent_hours(_ledger(spark, data_dir).ledger_bookings)


def report_description(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.report_description(_ledger(spark, data_dir).ledger_bookings)


def monthly_spent_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.monthly_spent_hours(_ledger(spark, data_dir).ledger_bookings)


def overrun_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = _ledger(spark, data_dir)
    return report.overrun_tickets(inp.ledger_bookings, inp.ledger_tickets)


def budgeted_without_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = _ledger(spark, data_dir)
    return report.budgeted_without_bookings(inp.ledger_bookings, inp.ledger_tickets)


def bookings_without_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = _ledger(spark, data_dir)
    return report.bookings_without_ticket(inp.ledger_bookings, inp.ledger_tickets)


def join_bookings_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = _ledger(spark, data_dir)
    return report.join_bookings_tickets(inp.ledger_bookings, inp.ledger_tickets, inp.per_ticket)


def hours_by_project_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.hours_by_project_month(_ledger(spark, data_dir).ledger_bookings)


def top_tickets_by_hours(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return analytics.top_tickets_by_hours(_ledger(spark, data_dir).ledger_bookings, k)


def ticket_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.ticket_activity_span(_ledger(spark, data_dir).ledger_bookings)


def duplicate_booking_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.duplicate_booking_contents(_ledger(spark, data_dir).ledger_bookings)


def monthly_hours_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.monthly_hours_change(_ledger(spark, data_dir).ledger_bookings)


def budget_burndown(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = _ledger(spark, data_dir)
    return analytics.budget_burndown(inp.ledger_bookings, inp.ledger_tickets)


def first_overrun_month(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = _ledger(spark, data_dir)
    return analytics.first_overrun_month(
        analytics.budget_burndown(inp.ledger_bookings, inp.ledger_tickets))


def project_budget_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = _ledger(spark, data_dir)
    return analytics.project_budget_summary(inp.ledger_bookings, inp.ledger_tickets)


def approx_tickets_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_tickets_per_month(_ledger(spark, data_dir).ledger_bookings)


def approx_hours_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_hours_quantiles(_ledger(spark, data_dir).ledger_bookings)


def frequent_tickets(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    return analytics.frequent_tickets(_ledger(spark, data_dir).ledger_bookings, share)


def description_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.description_drift(_ledger(spark, data_dir).ledger_bookings)


def latest_booked_year(bookings: DataFrame) -> int:
    """The year of the latest stored month (one number from an aggregate)."""
    row = bookings.agg(F.max("month").alias("m")).collect()[0]
    return int(row["m"][:4]) if row["m"] else 0


def ticket_hours_pivot(spark: SparkSession, data_dir: str, year: int | None = None) -> DataFrame:
    """Hours per ticket per month of ``year``; by default the latest year with bookings."""
    bookings = _ledger(spark, data_dir).ledger_bookings
    return analytics.ticket_hours_pivot(bookings, year or latest_booked_year(bookings))


def budget_runout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months that the remaining budget of each ticket lasts at its pace so far."""
    inp = _ledger(spark, data_dir)
    return analytics.budget_runout(inp.ledger_bookings, inp.ledger_tickets)


def init_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the stored ledger into a warehouse and reset that to empty tables."""
    warehouse = new_run_dir(spark, "init_tables")
    inp = _ledger(spark, data_dir)
    jobs.Warehouse(spark, warehouse).seed(inp.ledger_bookings, inp.ledger_tickets)
    return jobs.reset_tables_job(spark, warehouse)


def stale_budgets(spark: SparkSession, data_dir: str, months: int = 3) -> DataFrame:
    """Budgeted tickets unbooked in the last ``months`` stored months, to release their budget."""
    inp = _ledger(spark, data_dir)
    return analytics.stale_budgets(inp.ledger_bookings, inp.ledger_tickets, months)


# -- proposals and comparisons for people ------------------------------------------------

def suggest_budget_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored ticket that the key of each unmatched budget row most likely means."""
    pipe = _pipe(spark, data_dir)
    return suggestions.suggest_budget_tickets(pipe.unmatched_budgets(), pipe.inputs.ledger_tickets)


def match_keyless_offers(spark: SparkSession, data_dir: str, least: float = 0.5) -> DataFrame:
    """Offers without a key, which the import drops, and the ticket closest to their topic."""
    pipe = _pipe(spark, data_dir)
    return suggestions.match_keyless_offers(pipe.budget_amounts, pipe.inputs.budget_rows,
                                            pipe.inputs.ledger_tickets, least=least)


def compare_reissued_timesheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each re-issued timesheet workbook corrected against its delivery before."""
    pipe = _pipe(spark, data_dir)
    return suggestions.compare_reissued_timesheets(pipe.manifest, pipe.valid_timesheets,
                                                   pipe.clean_bookings, pipe.per_file)


def compare_offers_with_experience(spark: SparkSession, data_dir: str,
                                   least: float = 0.5) -> DataFrame:
    """Offers beside the hours that tickets with a similar description really took."""
    pipe = _pipe(spark, data_dir)
    return suggestions.compare_offers_with_experience(
        pipe.budget_amounts, pipe.inputs.budget_rows, pipe.inputs.ledger_tickets,
        report.spent_hours(pipe.inputs.ledger_bookings), least=least)


def propose_header_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which headers of a workbook without the expected ones most likely stand for them."""
    pipe = _pipe(spark, data_dir)
    return headers.propose_header_mapping(pipe.manifest)


# -- budgets and hours over time --------------------------------------------------------

def budget_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours of each stored ticket under every budget that was in force."""
    pipe = _pipe(spark, data_dir)
    return history.budget_periods(pipe.manifest, pipe.normalised_budgets,
                                  pipe.inputs.ledger_bookings, pipe.inputs.ledger_tickets)


def explain_report_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which file moved the remaining hours of each ticket in a refresh of the ledger."""
    pipe = _pipe(spark, data_dir)
    return history.explain_report_changes(
        pipe.inputs.ledger_bookings, pipe.inputs.ledger_tickets, pipe.clean_bookings,
        pipe.first_row_month, pipe.normalised_budgets, pipe.merged_tickets)


def forecast_project_hours(spark: SparkSession, data_dir: str, horizon: int = 3) -> DataFrame:
    """Hours that each project will book in the coming months, from its level and trend."""
    return analytics.forecast_project_hours(_ledger(spark, data_dir).ledger_bookings,
                                            horizon=horizon)


# -- repairs ----------------------------------------------------------------------------

def release_quarantined_budgets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply quarantined budget amounts that are numbers with a decimal comma."""
    return jobs.release_budgets_job(spark, _ledger(spark, data_dir),
                                    new_run_dir(spark, "release_quarantined_budgets"))


def repair_misread_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the ledger, then give hours booked on misread ticket ids to the tickets meant."""
    warehouse = new_run_dir(spark, "repair_misread_tickets")
    jobs.refresh_ledger_job(spark, _ledger(spark, data_dir), warehouse)
    return jobs.repair_tickets_job(spark, warehouse)
