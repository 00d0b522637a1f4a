"""Import straight from folders of Excel workbooks: decode, number, validate, import, report."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from effort_ledger import schemas
from effort_ledger.operators.validation import BUDGET, BUDGET_SHEET, TIMESHEET
from effort_ledger.plans.jobs import Warehouse, refresh_ledger_job
from effort_ledger.sources import workbooks
from effort_ledger.sources.tables import Inputs

#: The last number in a workbook's file name is its place in the import order.
ORDER_IN_NAME = r"(\d+)[^\d/]*$"


def _decoded(wh: Warehouse, folder: str, kind: str, sheet: str | None, headers: Mapping[str, str],
             pattern: str, order: str) -> DataFrame:
    """Stage the decoded rows of a folder, with ``file_seq`` and the standard header names."""
    decoded = workbooks.read_workbooks(wh.spark, folder, sheet, pattern, headers)
    number = F.regexp_extract("path", order, 1).try_cast("long")
    return wh.stage(decoded.withColumn("file_seq", number), f"decoded_{kind}")


def import_workbook_folders(spark: SparkSession, timesheet_folder: str, budget_folder: str,
                            ledger_bookings: DataFrame, ledger_tickets: DataFrame, warehouse: str,
                            headers: Mapping[str, str] | None = None,
                            budget_sheet: str = BUDGET_SHEET, pattern: str = "*.xlsx",
                            order: str = ORDER_IN_NAME) -> DataFrame:
    """Import the timesheets of one folder, then the budgets of another; return the report.

    ``pattern`` names the files to read. The last number in a file name, or what ``order`` extracts
    from the path, gives the import order and must be unique over both folders.
    ``headers`` maps header texts that differ from the standard ones to those. Workbooks that
    cannot be read or have no number in their name are quarantined as ``unreadable`` or
    ``missing_number`` and change nothing; all other files are validated before any table changes.
    """
    wh = Warehouse(spark, warehouse)
    sheets = _decoded(wh, timesheet_folder, TIMESHEET, None, headers or {}, pattern, order)
    budgets = _decoded(wh, budget_folder, BUDGET, budget_sheet, headers or {}, pattern, order)
    budgets = budgets.withColumn("sheet_name", F.when(F.col("sheet_name") == budget_sheet,
                                                      BUDGET_SHEET))
    both = sheets.withColumn("kind", F.lit(TIMESHEET)).unionByName(
        budgets.withColumn("kind", F.lit(BUDGET)))
    unreadable = F.coalesce(~F.col("error").startswith(workbooks.MissingSheet.__name__), F.lit(False))
    reason = (F.when(F.col("file_seq").isNull(), "missing_number").when(unreadable, "unreadable"))
    wh.log("quarantine/workbooks", key=workbooks.DECODED_SCHEMA["path"]).add(
        both.select("file_seq", F.col("kind").alias("file_kind"), reason.alias("reason"), "path")
        .where("reason is not null").distinct(), both)

    def readable(decoded: DataFrame) -> DataFrame:
        missing = F.col("error").startswith(workbooks.MissingSheet.__name__)
        return (workbooks.readable(decoded.withColumn("error", F.when(~missing, F.col("error"))))
                .where("file_seq is not null"))

    manifest = workbooks.manifest_rows(readable(sheets), TIMESHEET).unionByName(
        workbooks.manifest_rows(readable(budgets), BUDGET))
    manifest = wh.stage(manifest.select(*schemas.SOURCE_FILES.names), "manifest")
    repeated = manifest.groupBy("file_seq").count().where("count > 1").limit(3).collect()
    if repeated:
        raise ValueError(f"several workbooks have the number {repeated[0].file_seq}")
    inputs = Inputs(manifest,
                    workbooks.timesheet_cells(readable(sheets)),
                    workbooks.budget_cells(readable(budgets)), ledger_bookings, ledger_tickets)
    report = refresh_ledger_job(spark, inputs, warehouse)
    wh.remove_staged()
    return report
