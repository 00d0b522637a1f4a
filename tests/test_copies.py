"""Positions delivered more than once, on rows built here."""

from effort_ledger.operators import audit

COLUMNS = "file_seq long, row_no long, ticket_text string"


def test_more_rows_get_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(audit, "POSITIONS_PER_TASK", 5)
    rows = spark.createDataFrame([(1, n % 99, "BAB-1") for n in range(100)], COLUMNS)
    found = audit.delivered_twice(rows, "timesheet")
    assert found.rdd.getNumPartitions() >= 20
    assert [tuple(row) for row in found.collect()] == [("timesheet", 1, 0, 2)]


def test_extra_copies_are_whole_rows_at_repeated_positions(spark):
    rows = spark.createDataFrame([(1, 1, "a"), (1, 1, "a"), (1, 1, "a"), (1, 2, "b"), (2, None, None),
                                  (2, None, None), (3, 1, "c"), (3, 1, "d")], COLUMNS)
    extra = audit.extra_copies(rows, audit.delivered_twice(rows, "timesheet"))
    assert {tuple(row) for row in extra.collect()} == {(1, 1, "a", 3, 2), (2, None, None, 2, 1)}
