"""Small hand-made tables for tests. All rows are made up for the tests."""

from __future__ import annotations

import datetime

from pyspark.sql import SparkSession

from effort_ledger import schemas
from effort_ledger.sources.tables import Inputs

HOURS = "Geleistete\nStunden"
SHEET = "Themenliste + CRs"
WHEN = datetime.datetime(2019, 3, 1)


def manifest_row(file_seq, kind, headers, sheet=None, name=None):
    sheet = sheet or (SHEET if kind == "budget" else "Stunden")
    return (file_seq, kind, name or f"file_{file_seq}.xlsx", sheet, headers, WHEN)


def timesheet_rows(file_seq, headers, rows):
    """``rows`` are (label or (ticket_text, remark), date, hours) in file order."""
    out = []
    for i, (label, booked_on, hours) in enumerate(rows, start=1):
        if isinstance(label, tuple):
            ticket_text, remark = label
        elif "Ticketnummer" in headers:
            ticket_text, remark = label, None
        else:
            ticket_text, remark = None, label
        out.append((file_seq, i, ticket_text, remark, booked_on, hours))
    return out


def offer_rows(file_seq, rows):
    return [(file_seq, i, jira, otrs, amount, None, None, None)
            for i, (jira, otrs, amount) in enumerate(rows, start=1)]


def plain_rows(file_seq, rows):
    return [(file_seq, i, None, None, None, None, key, amount)
            for i, (key, amount) in enumerate(rows, start=1)]


def inputs(spark: SparkSession, manifest=(), ts=(), budget=(), bookings=(), tickets=()) -> Inputs:
    return Inputs(
        source_files=spark.createDataFrame(list(manifest), schemas.SOURCE_FILES),
        timesheet_rows=spark.createDataFrame(list(ts), schemas.TIMESHEET_ROWS),
        budget_rows=spark.createDataFrame(list(budget), schemas.BUDGET_ROWS),
        ledger_bookings=spark.createDataFrame(list(bookings), schemas.BOOKINGS),
        ledger_tickets=spark.createDataFrame(list(tickets), schemas.TICKETS),
    )


# The five imports of the worked example, in order: (kind, headers, rows).
GOLDEN_STEPS = [
    ("timesheet", ["Hinweis", "Datum", HOURS], [
        ("BAB-1: Login page", "07.01.2019", 2.5),
        ("BAB-1  Login fix ", "8.1.2019", 1.5),
        ("AARE-2:   Search\t", "09.01.2019", 4.0),
        ("BAB-3", "10.01.2019", None),
        (None, "11.01.2019", 8.0),
        ("Meeting", "not a date", 1.0),
        (" BAB-4 Indented", "14.01.2019", 1.0),
        ("bab-5 Lower case", "15.01.2019", 1.0),
        ("BAB:-6: Note: x", "01.02.2019", 1.0)]),
    ("offer", ["JIRA", "OTRS", "Angeboten"], [
        ("BAB-1", "4711.0", "2.0"), (None, "AARE-2", "0.25"), ("AARE-2", None, None),
        (None, "4712.0", "2.0"), (None, None, "3.0"), ("BAB-1", None, "1.5"),
        ("BAB-99", "BAB-3", "1.0"), ("BAB-99", None, "1.0")]),
    ("timesheet", ["Ticketnummer", "Hinweis", "Datum", HOURS], [
        ((None, "BAB-8 Ignored"), "30.01.2019", 9.0),
        (("BAB-1 Rework", None), "04.02.2019", 3.0),
        (("BAB-7 Late entry", None), "31.01.2019", 2.0)]),
    ("timesheet", ["Ticketnummer", "Datum", HOURS], [
        ("BAB-1 Rework", "04.02.2019", 3.0),
        ("BAB-7 Late entry", "31.01.2019", 2.0)]),
    ("plain", ["ticketnummer", "kalkuliert"], [
        ("BAB-1", "10.0"), ("AARE-2", None), (None, "5.0"), ("BAB-6", "3.0")]),
]

GOLDEN_REPORTS = [
    [("AARE-2", " Search", 4.0, 0.0, -4.0), ("BAB-1", "Login page", 4.0, 0.0, -4.0),
     ("BAB-3", None, None, 0.0, None), ("BAB-6", "Note: x", 1.0, 0.0, -1.0)],
    [("AARE-2", " Search", 4.0, 2.0, -2.0), ("BAB-1", "Login page", 4.0, 12.0, 8.0),
     ("BAB-3", None, None, 0.0, None), ("BAB-6", "Note: x", 1.0, 0.0, -1.0)],
    [("AARE-2", " Search", 4.0, 2.0, -2.0), ("BAB-1", "Login page", 7.0, 0.0, -7.0),
     ("BAB-3", None, None, 0.0, None), ("BAB-7", "Late entry", 2.0, 0.0, -2.0)],
    [("AARE-2", " Search", 4.0, 2.0, -2.0), ("BAB-1", "Login page", 7.0, 0.0, -7.0),
     ("BAB-3", None, None, 0.0, None), ("BAB-7", "Late entry", 4.0, 0.0, -4.0)],
    [("AARE-2", " Search", 4.0, 0.0, -4.0), ("BAB-1", "Login page", 7.0, 10.0, 3.0),
     ("BAB-3", None, None, 0.0, None), ("BAB-7", "Late entry", 4.0, 0.0, -4.0)],
]


def golden_step_inputs(spark, step: int) -> Inputs:
    """Inputs holding only the manifest and rows of golden step ``step`` (1-based)."""
    kind, headers, rows = GOLDEN_STEPS[step - 1]
    if kind == "timesheet":
        return inputs(spark, [manifest_row(step, "timesheet", headers)],
                      ts=timesheet_rows(step, headers, rows))
    budget = offer_rows(step, rows) if kind == "offer" else plain_rows(step, rows)
    return inputs(spark, [manifest_row(step, "budget", headers)], budget=budget)
