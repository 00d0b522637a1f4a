"""Queries with parameters, checked against brute force over the shared tables."""

from collections import Counter

import duckdb
from pyspark.sql import functions as F

from effort_ledger.operators import import_sql
from effort_ledger.plans import queries as q
from tests.compare import TABLES, as_bag


def test_bookings_as_of_file(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    files = sorted(r.file_seq for r in spark.read.parquet(f"{data_dir}/source_files.parquet")
                   .select("file_seq").distinct().collect())
    for as_of in (files[0] - 1, files[len(files) // 2], files[-1]):
        got = q.bookings_as_of_file(spark, data_dir, as_of=as_of)
        con = duckdb.connect()
        for name in TABLES:
            cond = f" WHERE file_seq <= {as_of}" if name in ("source_files", "timesheet_rows") else ""
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM "
                        f"read_parquet('{data_dir}/{name}.parquet'){cond}")
        expected = con.sql(import_sql.IMPORT_TIMESHEETS_SQL).select(
            *[f'"{c}"' for c in got.columns]).fetchall()
        assert as_bag(map(tuple, got.collect())) == as_bag(expected), as_of


def test_export_tickets_rounds_and_dates(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    got = q.export_tickets(spark, data_dir, export_date="2027-01-08")
    stored = spark.read.parquet(f"{data_dir}/ledger_tickets.parquet")
    assert got.count() == stored.count()
    assert {r.export_date for r in got.select("export_date").distinct().collect()} == {"2027-01-08"}
    joined = got.alias("g").join(stored.alias("s"), "ticket_id")
    assert joined.where(F.abs(F.col("g.budget_hours") - F.col("s.budget_hours")) > 0.005).count() == 0


def test_scan_tickets_ids_only(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    ids = q.scan_tickets(spark, data_dir, ids_only=True)
    assert ids.columns == ["ticket_id"]
    assert Counter(r.ticket_id for r in ids.collect()) == Counter(
        r.ticket_id for r in spark.read.parquet(f"{data_dir}/ledger_tickets.parquet").collect())


def test_days_to_hours_parameter(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    eight = {(r.file_seq, r.row_no): r.budget_hours for r in q.days_to_hours(spark, data_dir).collect()}
    six = {(r.file_seq, r.row_no): r.budget_hours
           for r in q.days_to_hours(spark, data_dir, hours_per_day=6).collect()}
    assert eight.keys() == six.keys()
    assert all(abs(eight[k] / 8 - six[k] / 6) < 1e-9 for k in eight)


def test_stale_budgets_small_rows(spark):
    from effort_ledger.operators import analytics
    from effort_ledger.schemas import BOOKINGS, TICKETS
    bookings = spark.createDataFrame([
        ("A-1", "recent", "2024-02", 2.0, 1, 1),
        ("A-2", "old", "2023-11", 3.0, 1, 2),
        ("A-2", "old", None, 1.0, 1, 3),
        ("A-3", "edge", "2023-12", 4.0, 1, 4),
        ("A-4", "undated", None, 5.0, 1, 5),
        ("A-5", "unbudgeted", "2020-01", 1.0, 1, 6),
    ], BOOKINGS)
    tickets = spark.createDataFrame([
        ("A-1", "recent", 10.0), ("A-2", "old", 8.0), ("A-3", "edge", -2.0),
        ("A-4", "undated", 1.0), ("A-5", "unbudgeted", 0.0), ("A-6", "never", 7.0),
    ], TICKETS)
    got = {tuple(r) for r in analytics.stale_budgets(bookings, tickets, months=3).collect()}
    # The window is 2023-12 .. 2024-02: A-3 is inside it, A-2 is before it.
    assert got == {("A-2", "old", 8.0, 4.0, "2023-11"), ("A-4", "undated", 1.0, 5.0, None),
                   ("A-6", "never", 7.0, None, None)}
    one = {r.ticket_id for r in analytics.stale_budgets(bookings, tickets, months=1).collect()}
    assert one == {"A-2", "A-3", "A-4", "A-6"}
