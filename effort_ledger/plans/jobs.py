"""The jobs that change tables: timesheet import, budget import, full refresh, exports.

Each job validates every incoming file before it writes anything, quarantines invalid files
with their reason, stages the rows it derives (which cuts their lineage, so later steps read
them instead of recomputing them), and then writes its tables as described in
:mod:`effort_ledger.sources.store`. Running a job again over the same inputs, also after a
stop part way, leaves the same tables.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from effort_ledger import schemas
from effort_ledger.operators import audit, budgets, repairs, report, tickets, timesheets
from effort_ledger.plans.import_run import ImportRun
from effort_ledger.sources.store import (
    FileLog, PartitionedTable, Snapshots, exists, in_values, read_back, remove_folder, write_table)
from effort_ledger.sources.tables import Inputs

FIRST_ROW_MONTH = "first_row_month"
ALL_MONTHS = "all_months"


@dataclass
class Warehouse:
    """Folder layout of the tables a run maintains under ``root``."""

    spark: SparkSession
    root: str
    staged: list[str] = field(default_factory=list, repr=False)

    def __post_init__(self):
        self.root = self.root.rstrip("/")

    @property
    def bookings(self) -> PartitionedTable:
        return PartitionedTable(self.spark, f"{self.root}/bookings", schemas.BOOKINGS, "month")

    @property
    def tickets(self) -> Snapshots:
        return Snapshots(self.spark, f"{self.root}/tickets", schemas.TICKETS)

    def log(self, name: str, **key) -> FileLog:
        return FileLog(self.spark, self.path(name), **key)

    def has(self, name: str) -> bool:
        return exists(self.spark, self.path(name))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def stage(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` once under the staging folder and read it back."""
        target = f"{self.root}/_staging/{name}-{uuid.uuid4().hex}"
        df.write.mode("overwrite").parquet(target)
        self.staged.append(target)
        return self.spark.read.schema(df.schema).parquet(target)

    def remove_staged(self) -> None:
        """Remove what this run staged, once the tables derived from it are written."""
        while self.staged:
            remove_folder(self.spark, self.staged.pop())

    def seed(self, ledger_bookings: DataFrame, ledger_tickets: DataFrame) -> None:
        """Create the stored tables from an existing ledger when the warehouse is empty."""
        self.bookings.seed(ledger_bookings)
        self.tickets.seed(ledger_tickets)


def quarantine_files(wh: Warehouse, validation: DataFrame) -> None:
    invalid = validation.where(~F.col("valid")).select("file_seq", "file_kind", "reason")
    wh.log("quarantine/files").add(invalid, validation)


def validate_and_quarantine(wh: Warehouse, pipe: ImportRun) -> DataFrame:
    """Validate every incoming file, stage the verdicts and quarantine invalid files."""
    validation = wh.stage(pipe.validation, "validation")
    pipe.use(validation=validation)
    quarantine_files(wh, validation)
    return validation


def record_new_counts(wh: Warehouse, counts: DataFrame) -> None:
    """Record the counts of files that have none yet: those of their first import. Written
    before the tickets change, they are the same after a stop at any point and a rerun."""
    table = wh.path("audit/timesheet_imports")
    if wh.has("audit/timesheet_imports"):
        recorded = wh.spark.read.schema(schemas.TIMESHEET_COUNTS).parquet(table)
        counts = wh.stage(counts.join(recorded, "file_seq", "left_anti"), "counts")
    counts.write.mode("append").parquet(table)


def _month_list(months: DataFrame) -> list:
    """Distinct months of a table with at most one row per calendar month."""
    return [r[0] for r in months.distinct().collect()]


def _other_files(stored: DataFrame, months: list, incoming: DataFrame) -> DataFrame:
    """Stored bookings of some months, but for those of incoming files: a run that was stopped after
    it had changed the bookings is repeated, not added to itself."""
    return stored.where(in_values(F.col("month"), months)).join(incoming, "file_seq", "left_anti")


def import_timesheets_job(spark: SparkSession, inputs: Inputs, warehouse: str,
                          replace: str = FIRST_ROW_MONTH, keep_budgets: bool = False
                          ) -> DataFrame:
    """Import all valid incoming timesheet files onto the stored bookings and tickets.

    ``replace`` is ``first_row_month`` (a file replaces the month of its first kept row, as
    the original tool does) or ``all_months`` (it replaces every month it contains, so a
    re-import is idempotent). Returns the bookings table as written.
    """
    wh = Warehouse(spark, warehouse)
    wh.seed(inputs.ledger_bookings, inputs.ledger_tickets)
    stored = wh.bookings.read()
    stored_tickets = wh.tickets.read()
    pipe = ImportRun(inputs.replace(ledger_bookings=stored, ledger_tickets=stored_tickets))
    validate_and_quarantine(wh, pipe)

    clean = wh.stage(pipe.clean_bookings, "clean_bookings")
    pipe.use(clean_bookings=clean)
    first_months = wh.stage(pipe.first_row_month, "first_row_month")
    pipe.use(first_row_month=first_months)
    cuts = (timesheets.month_cuts(first_months) if replace == FIRST_ROW_MONTH
            else timesheets.month_cuts_all_months(clean))
    months = _month_list(cuts.select("month").unionByName(clean.select("month")))
    if months:
        affected = _other_files(stored, months, pipe.per_file(first_months))
        candidates = timesheets.append_bookings(affected, clean)
        wh.bookings.replace(months, timesheets.apply_month_cuts(candidates, cuts))

    record_new_counts(wh, pipe.count_imported.join(pipe.count_new_tickets, "file_seq", "left"))
    merged = tickets.merge_tickets(stored_tickets, clean, keep_budgets=keep_budgets)
    wh.tickets.write_new(merged)
    wh.remove_staged()
    return wh.bookings.read()


def import_budgets_job(spark: SparkSession, inputs: Inputs, warehouse: str,
                       hours_per_day: float = budgets.HOURS_PER_DAY) -> DataFrame:
    """Apply all valid budget files to the current ticket snapshot; return the new snapshot.

    Invalid budget files and rows with invalid amounts are quarantined, rows whose key matches
    no ticket are written to the rejects table, and per-file unmatched counts are recorded.
    Neither timesheet rows nor bookings are read.
    """
    wh = Warehouse(spark, warehouse)
    wh.tickets.seed(inputs.ledger_tickets)
    current = wh.tickets.read()
    pipe = ImportRun(inputs.replace(ledger_tickets=current), hours_per_day=hours_per_day)
    quarantine_files(wh, pipe.budget_validation)
    wh.log("quarantine/amounts").add(pipe.invalid_amounts, pipe.valid_budgets)
    normalised = wh.stage(pipe.normalised_budgets, "normalised_budgets")
    pipe.use(normalised_budgets=normalised)
    wh.log("rejects").add(pipe.unmatched_budgets(current), pipe.valid_budgets)
    write_table(pipe.count_unmatched(current), wh.path("audit/budget_imports"))
    target = wh.tickets.write_new(budgets.import_budgets(current, normalised))
    wh.remove_staged()
    return spark.read.schema(schemas.TICKETS).parquet(target)


def refresh_ledger_job(spark: SparkSession, inputs: Inputs, warehouse: str) -> DataFrame:
    """Timesheets, then budgets, then the variance report from the refreshed tables."""
    import_timesheets_job(spark, inputs, warehouse)
    ticket_table = import_budgets_job(spark, inputs, warehouse)
    wh = Warehouse(spark, warehouse)
    out = wh.path("report")
    write_table(report.variance_report(wh.bookings.read(), ticket_table), out)
    return read_back(spark, out, report.REPORT_COLUMNS)


def export_tickets_job(spark: SparkSession, ticket_table: DataFrame, export_date: str,
                       out_dir: str) -> DataFrame:
    """Write the dated ticket list under ``<out_dir>/export_date=<date>``."""
    target = f"{out_dir.rstrip('/')}/export_date={export_date}"
    write_table(report.export_tickets(ticket_table, export_date).drop("export_date"), target)
    return (spark.read.parquet(target)
            .select("ticket_id", "description", "budget_hours",
                    F.lit(export_date).alias("export_date")))


def export_report_job(spark: SparkSession, bookings: DataFrame, ticket_table: DataFrame,
                      out_dir: str, budgeted_only: bool = False) -> DataFrame:
    """Write the rounded variance report, replacing the previous one."""
    rounded = report.round_report(report.variance_report(bookings, ticket_table, budgeted_only))
    write_table(rounded, out_dir)
    return read_back(spark, out_dir, report.REPORT_COLUMNS)


def append_bookings_job(spark: SparkSession, inputs: Inputs, warehouse: str) -> DataFrame:
    """Append all clean incoming rows to the month-partitioned bookings, deleting nothing."""
    wh = Warehouse(spark, warehouse)
    wh.seed(inputs.ledger_bookings, inputs.ledger_tickets)
    stored = wh.bookings.read()
    pipe = ImportRun(inputs.replace(ledger_bookings=stored))
    validate_and_quarantine(wh, pipe)
    clean = wh.stage(pipe.clean_bookings, "clean_bookings")
    months = _month_list(clean.select("month"))
    if months:
        affected = _other_files(stored, months, pipe.per_file(clean.select("file_seq").distinct()))
        wh.bookings.replace(months, timesheets.append_bookings(affected, clean))
    wh.remove_staged()
    return wh.bookings.read()


def quarantine_copies_job(spark: SparkSession, inputs: Inputs, warehouse: str) -> DataFrame:
    """Report positions delivered more than once and quarantine their extra copies."""
    wh = Warehouse(spark, warehouse)
    out = wh.path("repeated_positions")
    write_table(audit.duplicate_deliveries(inputs.timesheet_rows, inputs.budget_rows), out)
    repeated = read_back(spark, out, ["source", "file_seq", "row_no", "copies"])
    for name, rows in (("timesheet", inputs.timesheet_rows), ("budget", inputs.budget_rows)):
        extra = audit.extra_copies(rows, repeated.where(F.col("source") == name))
        wh.log(f"quarantine/copies_{name}").add(extra, inputs.source_files)
    return repeated


def reset_tables_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Leave the bookings and tickets of a warehouse empty, with their columns, so that a ledger
    can be built anew. Per table: the rows it held (0 if it was missing) and the rows left."""
    wh = Warehouse(spark, warehouse)
    tables = (("ledger_bookings", wh.bookings, wh.bookings.exists, schemas.BOOKINGS),
              ("ledger_tickets", wh.tickets, wh.tickets.versions, schemas.TICKETS))
    rows = []
    for name, table, is_there, schema in tables:
        held = table.read().count() if is_there() else 0
        table.write_new(spark.createDataFrame([], schema))
        rows.append((name, held, table.read().count()))
    return spark.createDataFrame(rows, "table_name string, rows_removed long, rows_left long")


def release_budgets_job(spark: SparkSession, inputs: Inputs, warehouse: str) -> DataFrame:
    """Import the budgets once more, with a comma in an amount read as a decimal point.

    Per row that was quarantined for its amount, returns what becomes of it. The tickets are written
    as a new snapshot. Amounts that are still no numbers stay in quarantine; all rows that match no
    ticket go to the rejects.
    """
    wh = Warehouse(spark, warehouse)
    wh.tickets.seed(inputs.ledger_tickets)
    current = wh.tickets.read()
    pipe = ImportRun(inputs.replace(ledger_tickets=current))
    released = wh.stage(repairs.read_comma_amounts(pipe.budget_cells), "released")
    counted = wh.stage(pipe.normalised_budgets.unionByName(
        released.where("problem is null").select(*pipe.normalised_budgets.columns)), "budgets")
    out = wh.path("released_budgets")
    write_table(repairs.release_outcomes(released, counted, current), out)
    outcomes = read_back(spark, out, ["file_seq", "row_no", "amount_text", "ticket_id",
                                      "budget_hours", "outcome"])
    wh.log("quarantine/amounts").add(
        outcomes.where("outcome = 'unreadable'").select("file_seq", "row_no", "amount_text"),
        pipe.valid_budgets)
    wh.log("rejects").add(budgets.unmatched_budgets(counted, current), pipe.valid_budgets)
    wh.tickets.write_new(budgets.import_budgets(current, counted))
    wh.remove_staged()
    return outcomes


def repair_tickets_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Give the bookings of misread ticket ids to the tickets meant, and drop the misread tickets.

    Returns one row per ticket that gains bookings. Only months with such bookings are rewritten,
    and no booking is lost; a second run finds nothing.
    """
    wh = Warehouse(spark, warehouse)
    bookings, ticket_table = wh.bookings.read(), wh.tickets.read()
    found = wh.stage(repairs.repair_report(bookings, ticket_table), "repairs")
    months = _month_list(repairs.misread(bookings).select("month"))
    if months:
        wh.bookings.replace(months, repairs.correct_bookings(
            bookings.where(in_values(F.col("month"), months))))
    wh.tickets.write_new(repairs.correct_tickets(ticket_table))
    return found
