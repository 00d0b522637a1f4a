"""The five tables every job reads, loaded with explicit schemas.

``source_files`` is the manifest of incoming workbooks, ``timesheet_rows`` and ``budget_rows``
hold their decoded cells, and ``ledger_bookings`` / ``ledger_tickets`` are the state left by
earlier imports. Rows delivered twice are identical copies; the operators drop them where a
count or a sum would otherwise see them twice, as late as possible so that filters and
projections shrink what the de-duplicating shuffle moves.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from effort_ledger import schemas

TABLE_SCHEMAS = {
    "source_files": schemas.SOURCE_FILES,
    "timesheet_rows": schemas.TIMESHEET_ROWS,
    "budget_rows": schemas.BUDGET_ROWS,
    "ledger_bookings": schemas.BOOKINGS,
    "ledger_tickets": schemas.TICKETS,
}

# Per-file tables (one row per incoming workbook) are broadcast to the row tables when the
# manifest has at most this many rows; beyond it the planner's shuffled joins take over.
FILE_BROADCAST_LIMIT = 200_000
# Ticket id lists are broadcast to row-level joins up to this many stored tickets.
TICKET_BROADCAST_LIMIT = 2_000_000


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)


@dataclass
class Inputs:
    """The incoming manifest and rows plus the stored ledger tables."""

    source_files: DataFrame
    timesheet_rows: DataFrame
    budget_rows: DataFrame
    ledger_bookings: DataFrame
    ledger_tickets: DataFrame
    _manifest_rows: int | None = field(default=None, repr=False)
    _ticket_rows: int | None = field(default=None, repr=False)

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "Inputs":
        """Read ``<data_dir>/<table>.parquet`` for each of the five tables."""
        base = data_dir.rstrip("/")
        tables = {name: read_table(spark, f"{base}/{name}.parquet", name)
                  for name in TABLE_SCHEMAS}
        return cls(**tables)

    def replace(self, **tables: DataFrame) -> "Inputs":
        current = {name: getattr(self, name) for name in TABLE_SCHEMAS}
        current.update(tables)
        return Inputs(**current)

    @property
    def manifest(self) -> DataFrame:
        """One row per incoming file; manifest rows delivered twice are identical copies."""
        return self.source_files.distinct()

    def manifest_rows(self) -> int:
        """Upper bound on the number of incoming files (read from Parquet footers)."""
        if self._manifest_rows is None:
            self._manifest_rows = self.source_files.count()
        return self._manifest_rows

    def ticket_rows(self) -> int:
        """Number of stored tickets (read from Parquet footers)."""
        if self._ticket_rows is None:
            self._ticket_rows = self.ledger_tickets.count()
        return self._ticket_rows

    def per_ticket(self, df: DataFrame) -> DataFrame:
        """Mark a table with at most one row per stored or booked ticket for broadcast when
        the ticket table proves it small."""
        if self.ticket_rows() <= TICKET_BROADCAST_LIMIT:
            return F.broadcast(df)
        return df

    def per_file(self, df: DataFrame) -> DataFrame:
        """Mark a per-file table for broadcast when the manifest proves it small."""
        if self.manifest_rows() <= FILE_BROADCAST_LIMIT:
            return F.broadcast(df)
        return df
