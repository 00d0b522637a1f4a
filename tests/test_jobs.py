"""Job behaviour: what the writes leave behind, and what reruns do. Rows are made up."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameWriter

from effort_ledger import schemas
from effort_ledger.plans import jobs
from effort_ledger.sources.store import FileLog, PartitionedTable
from tests.fixtures import HOURS, inputs, manifest_row, timesheet_rows

HEADERS = ["Ticketnummer", "Datum", HOURS]
STORED = [
    ("BAB-1", "old", "2019-01", 1.0, 1, 1),
    ("BAB-1", "old", "2019-02", 2.0, 1, 2),
    ("BAB-2", "kept", "2019-03", 4.0, 1, 3),
    ("BAB-3", None, None, 0.5, 1, 4),
]
TICKETS = [("BAB-1", "old", 8.0), ("BAB-2", "kept", 16.0), ("BAB-3", None, 0.0)]


def two_files(spark):
    ts = (timesheet_rows(10, HEADERS, [("BAB-1 new", "5.2.2019", 3.0),
                                       ("BAB-9 late", "31.1.2019", 1.0)])
          + timesheet_rows(11, HEADERS, [("BAB-1 newer", "", 2.0),
                                         ("BAB-4 also", "1.3.2019", 1.5)]))
    manifest = [manifest_row(10, "timesheet", HEADERS), manifest_row(11, "timesheet", HEADERS),
                manifest_row(12, "timesheet", ["Datum", HOURS])]
    return inputs(spark, manifest, ts=ts, bookings=STORED, tickets=TICKETS)


def month_files(wh, month):
    rows = wh.bookings.read().where(F.col("month") == month)
    return sorted(row[0] for row in rows.select(F.input_file_name()).distinct().collect())


def test_import_rewrites_only_affected_months(spark, scratch):
    inp = two_files(spark)
    wh = jobs.Warehouse(spark, scratch)
    wh.seed(inp.ledger_bookings, inp.ledger_tickets)
    before = [month_files(wh, month) for month in ("2019-01", "2019-03")]
    result = Counter(map(tuple, jobs.import_timesheets_job(spark, inp, scratch).collect()))
    after = [month_files(wh, month) for month in ("2019-01", "2019-03")]
    # 2019-03 only gains a row of a file whose first row is of another month; the stored
    # March row stays, and files of months no incoming row touches are not rewritten.
    assert result == Counter([
        ("BAB-1", "old", "2019-01", 1.0, 1, 1),
        ("BAB-2", "kept", "2019-03", 4.0, 1, 3),
        ("BAB-1", "new", "2019-02", 3.0, 10, 1),
        ("BAB-9", "late", "2019-01", 1.0, 10, 2),
        ("BAB-1", "newer", None, 2.0, 11, 1),
        ("BAB-4", "also", "2019-03", 1.5, 11, 2),
    ])
    assert before[0] != after[0] and after[1]
    quarantined = wh.log("quarantine/files").read(schemas.QUARANTINED_FILES).collect()
    assert [(r.file_seq, r.reason) for r in quarantined] == [(12, "missing_header")]
    tickets = {r.ticket_id: (r.description, r.budget_hours) for r in wh.tickets.read().collect()}
    assert tickets == {"BAB-1": ("newer", 0.0), "BAB-2": ("kept", 16.0), "BAB-3": (None, 0.0),
                       "BAB-9": ("late", 0.0), "BAB-4": ("also", 0.0)}


def test_counts_stay_those_of_the_first_import(spark, scratch):
    inp = two_files(spark)
    counts = lambda: sorted(map(tuple, spark.read.schema(schemas.TIMESHEET_COUNTS).parquet(
        f"{scratch}/audit/timesheet_imports").collect()))
    jobs.import_timesheets_job(spark, inp, scratch)
    assert counts() == [(10, 2, 1), (11, 2, 1)]
    jobs.import_timesheets_job(spark, inp, scratch)
    assert counts() == [(10, 2, 1), (11, 2, 1)]


def test_reset_leaves_empty_tables(spark, scratch):
    inp = two_files(spark)
    wh = jobs.Warehouse(spark, scratch)
    wh.seed(inp.ledger_bookings, inp.ledger_tickets)
    for held in ((4, 3), (0, 0)):
        rows = jobs.reset_tables_job(spark, scratch).collect()
        assert list(map(tuple, rows)) == [("ledger_bookings", held[0], 0), ("ledger_tickets", held[1], 0)]
    missing = jobs.reset_tables_job(spark, f"{scratch}/new").collect()
    assert [row["rows_removed"] for row in missing] == [0, 0]


def test_untouched_month_files_stay(spark, scratch):
    inp = two_files(spark)
    wh = jobs.Warehouse(spark, scratch)
    extra = STORED + [("BAB-2", "far", "2018-06", 1.0, 1, 9)]
    inp = inp.replace(ledger_bookings=spark.createDataFrame(extra, inp.ledger_bookings.schema))
    wh.seed(inp.ledger_bookings, inp.ledger_tickets)
    before = month_files(wh, "2018-06")
    jobs.import_timesheets_job(spark, inp, scratch)
    assert before and month_files(wh, "2018-06") == before


def test_all_months_reimport_is_idempotent(spark, scratch):
    inp = two_files(spark)
    once = jobs.import_timesheets_job(spark, inp, scratch, replace=jobs.ALL_MONTHS)
    first = Counter(map(tuple, once.drop("file_seq", "row_no").collect()))
    shifted = inp.replace(
        source_files=inp.source_files.selectExpr("file_seq + 100 as file_seq", "file_kind",
                                                 "file_name", "sheet_name", "headers",
                                                 "received_at"),
        timesheet_rows=inp.timesheet_rows.selectExpr("file_seq + 100 as file_seq", "row_no",
                                                     "ticket_text", "remark", "booked_on",
                                                     "hours"))
    twice = jobs.import_timesheets_job(spark, shifted, scratch, replace=jobs.ALL_MONTHS)
    assert Counter(map(tuple, twice.drop("file_seq", "row_no").collect())) == first


class Stopped(Exception):
    """Stands for a lost session."""


def test_a_stop_while_tables_change_loses_nothing(spark, tmp_path, monkeypatch):
    """Stop the import at each write to the bookings and tickets; a rerun on the same tables leaves
    those of an undisturbed import."""
    inp = two_files(spark)

    def tables(root):
        wh = jobs.Warehouse(spark, root)
        return [Counter(map(tuple, table.read().collect())) for table in (wh.bookings, wh.tickets)]

    jobs.import_timesheets_job(spark, inp, f"{tmp_path}/whole")
    wanted, root = tables(f"{tmp_path}/whole"), f"{tmp_path}/stopped"
    jobs.Warehouse(spark, root).seed(inp.ledger_bookings, inp.ledger_tickets)
    seeded, write = tables(root), DataFrameWriter.parquet
    for place in ("bookings/writes", "bookings/current", "tickets"):
        def stop(writer, path, *args, place=place, **options):
            if f"{root}/{place}" in path:
                raise Stopped
            return write(writer, path, *args, **options)

        with monkeypatch.context() as patch:
            patch.setattr(DataFrameWriter, "parquet", stop)
            with pytest.raises(Stopped):
                jobs.import_timesheets_job(spark, inp, root)
        assert tables(root) == ([wanted[0], seeded[1]] if place == "tickets" else seeded)
    jobs.import_timesheets_job(spark, inp, root)
    assert tables(root) == wanted


def test_partitions_change_together(spark, scratch, monkeypatch):
    table = PartitionedTable(spark, scratch, schemas.BOOKINGS, "month")
    assert table.read().count() == 0
    table.seed(spark.createDataFrame(STORED, schemas.BOOKINGS))
    reader = table.read()
    change = table.read().where("month = '2019-01' or month is null").withColumn(
        "hours", F.col("hours") + 1)
    with monkeypatch.context() as patch:
        patch.setattr(PartitionedTable, "_name", lambda *_: (_ for _ in ()).throw(Stopped))
        with pytest.raises(Stopped):
            table.replace(["2019-01", "2019-02", None], change)
    hours = lambda rows: {row["month"]: row["hours"] for row in rows.collect()}
    assert hours(table.read()) == {"2019-01": 1.0, "2019-02": 2.0, "2019-03": 4.0, None: 0.5}
    table.replace(["2019-01", "2019-02", None], change)
    assert hours(table.read()) == {"2019-01": 2.0, "2019-03": 4.0, None: 1.5}
    assert hours(reader)["2019-02"] == 2.0  # a reader that began before still sees its rows
    assert len(table.superseded()) == 1  # the stopped write; the first one still holds a month


def test_log_takes_each_file_once(spark, scratch):
    log = FileLog(spark, scratch)
    rows = lambda *found: spark.createDataFrame(found, "file_seq long, reason string")
    found = lambda: sorted(map(tuple, log.read("file_seq long, reason string").collect()))
    assert found() == []
    log.add(rows((1, "a"), (1, "b")), rows((1, ""), (2, "")))
    log.add(rows((1, "c"), (2, "c"), (3, "c")), rows((1, ""), (2, ""), (3, "")))
    log.add(rows((1, "d")), rows((1, ""), (3, "")))
    assert found() == [(1, "a"), (1, "b"), (3, "c")]
    assert log.files.versions() == [1, 2]
