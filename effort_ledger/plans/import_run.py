"""One run over a set of inputs: every derived table defined once, lazily.

The properties build Spark plans, not data; actions happen only where a caller writes or
collects. Derived tables that several outputs share are defined here once so every job
reads the same definition of, say, the clean bookings of valid files.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effort_ledger.functions.labels import TICKET_PREFIXES
from effort_ledger.operators import budgets, report, tickets, timesheets, validation
from effort_ledger.sources.tables import Inputs


class ImportRun:
    """Derived tables of one import run over ``inputs``."""

    def __init__(self, inputs: Inputs, prefixes: Sequence[str] = TICKET_PREFIXES,
                 hours_per_day: float = budgets.HOURS_PER_DAY):
        self.inputs = inputs
        self.prefixes = tuple(prefixes)
        self.hours_per_day = hours_per_day

    def use(self, **tables: DataFrame) -> "ImportRun":
        """Replace derived tables by staged copies, e.g. ``use(clean_bookings=staged)``."""
        for name, df in tables.items():
            if not isinstance(getattr(type(self), name, None), cached_property):
                raise AttributeError(f"no derived table {name!r}")
            self.__dict__[name] = df
        return self

    # -- files -------------------------------------------------------------------------
    @cached_property
    def manifest(self) -> DataFrame:
        return self.inputs.manifest

    def per_file(self, df: DataFrame) -> DataFrame:
        return self.inputs.per_file(df)

    @cached_property
    def validation(self) -> DataFrame:
        return validation.validate_source_files(self.manifest, self.inputs.timesheet_rows,
                                                self.prefixes, self.per_file)

    @cached_property
    def valid_timesheets(self) -> DataFrame:
        return validation.valid_files(self.validation, validation.TIMESHEET)

    @cached_property
    def budget_layouts(self) -> DataFrame:
        return budgets.budget_layout(self.manifest)

    @cached_property
    def budget_validation(self) -> DataFrame:
        """Verdicts of the budget files, from the manifest alone."""
        return validation.validate_budget_files(self.manifest)

    @cached_property
    def valid_budgets(self) -> DataFrame:
        return budgets.valid_budget_files(self.budget_validation,
                                          self.per_file(self.budget_layouts))

    # -- timesheets --------------------------------------------------------------------
    @cached_property
    def labelled(self) -> DataFrame:
        return timesheets.labelled_rows(self.manifest, self.inputs.timesheet_rows, self.per_file)

    @cached_property
    def ticket_rows(self) -> DataFrame:
        return timesheets.ticket_rows(self.labelled, self.prefixes)

    @cached_property
    def valid_ticket_rows(self) -> DataFrame:
        files = validation.label_files(
            self.manifest.join(self.per_file(self.valid_timesheets), "file_seq", "left_semi"))
        rows = self.inputs.timesheet_rows
        return timesheets.ticket_rows(validation.resolve_labels(rows, self.per_file(files)),
                                      self.prefixes)

    @cached_property
    def clean_bookings(self) -> DataFrame:
        return timesheets.clean_bookings(self.valid_ticket_rows)

    @cached_property
    def first_row_month(self) -> DataFrame:
        return timesheets.first_row_month(self.clean_bookings)

    @cached_property
    def bookings(self) -> DataFrame:
        """The bookings table after the default import."""
        return timesheets.import_timesheets(self.inputs.ledger_bookings, self.clean_bookings,
                                            self.first_row_month)

    @cached_property
    def bookings_all_months(self) -> DataFrame:
        return timesheets.import_timesheets_all_months(self.inputs.ledger_bookings,
                                                       self.clean_bookings)

    @cached_property
    def merged_tickets(self) -> DataFrame:
        return tickets.merge_tickets(self.inputs.ledger_tickets, self.clean_bookings)

    @cached_property
    def merged_tickets_keep_budgets(self) -> DataFrame:
        return tickets.merge_tickets(self.inputs.ledger_tickets, self.clean_bookings,
                                     keep_budgets=True)

    # -- budgets -----------------------------------------------------------------------
    @cached_property
    def budget_cells(self) -> DataFrame:
        return budgets.budget_cells(self.inputs.budget_rows, self.valid_budgets, self.per_file)

    @cached_property
    def budget_amounts(self) -> DataFrame:
        return budgets.budget_amounts(self.budget_cells)

    @cached_property
    def invalid_amounts(self) -> DataFrame:
        return budgets.invalid_budget_amounts(self.budget_cells)

    @cached_property
    def normalised_budgets(self) -> DataFrame:
        return budgets.normalise_budgets(self.budget_amounts, self.hours_per_day)

    def unmatched_budgets(self, ticket_table: DataFrame | None = None) -> DataFrame:
        # Only the stored ticket table has a proven size; other ticket tables are joined as
        # planned, with adaptive skew handling.
        if ticket_table is None:
            return budgets.unmatched_budgets(self.normalised_budgets, self.inputs.ledger_tickets,
                                             self.inputs.per_ticket)
        return budgets.unmatched_budgets(self.normalised_budgets, ticket_table)

    def count_unmatched(self, ticket_table: DataFrame | None = None) -> DataFrame:
        return budgets.count_per_file(self.valid_budgets, self.unmatched_budgets(ticket_table),
                                      "unmatched")

    @cached_property
    def budgeted_tickets(self) -> DataFrame:
        """Stored tickets with all valid budget files applied."""
        return budgets.import_budgets(self.inputs.ledger_tickets, self.normalised_budgets)

    # -- full refresh ------------------------------------------------------------------
    @cached_property
    def refreshed_tickets(self) -> DataFrame:
        """Tickets after the timesheet merge, then the budget files."""
        return budgets.import_budgets(self.merged_tickets, self.normalised_budgets)

    @cached_property
    def refreshed_report(self) -> DataFrame:
        return report.variance_report(self.bookings, self.refreshed_tickets)

    # -- per-file counts ---------------------------------------------------------------
    @cached_property
    def count_imported(self) -> DataFrame:
        return tickets.count_imported(self.valid_timesheets, self.clean_bookings)

    @cached_property
    def count_new_tickets(self) -> DataFrame:
        return tickets.count_new_tickets(self.valid_timesheets, self.inputs.ledger_tickets,
                                         self.clean_bookings)

    @cached_property
    def import_audit(self) -> DataFrame:
        """Per incoming file: validity and the counts the imports report, 0 when none."""
        zero = F.lit(0).cast("long")
        return (self.validation.select("file_seq", "file_kind", "valid")
                .join(self.count_imported, "file_seq", "left")
                .join(self.count_new_tickets, "file_seq", "left")
                .join(self.count_unmatched(), "file_seq", "left")
                .select("file_seq", "file_kind", "valid",
                        F.coalesce("imported", zero).alias("imported"),
                        F.coalesce("new_tickets", zero).alias("new_tickets"),
                        F.coalesce("unmatched", zero).alias("unmatched")))

    @cached_property
    def budget_file_summary(self) -> DataFrame:
        """Per valid budget file: layout and its normalised, matched, unmatched, bad rows."""
        files = self.valid_budgets
        normalised = budgets.count_per_file(files, self.normalised_budgets, "normalised")
        matched = budgets.count_per_file(
            files, budgets.matched_budgets(self.normalised_budgets, self.inputs.ledger_tickets,
                                           self.inputs.per_ticket), "matched")
        bad = budgets.count_per_file(files, self.invalid_amounts, "bad_amounts")
        return (files.join(normalised, "file_seq").join(matched, "file_seq")
                .join(self.count_unmatched(), "file_seq").join(bad, "file_seq")
                .select("file_seq", "layout", "normalised", "matched", "unmatched",
                        "bad_amounts"))
