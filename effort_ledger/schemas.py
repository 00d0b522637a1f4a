"""Explicit schemas of the stored and incoming tables.

Every read passes one of these, so a missing column fails at once and types never depend on
inference.
"""

from pyspark.sql import types as T

SOURCE_FILES = T.StructType([
    T.StructField("file_seq", T.LongType()),
    T.StructField("file_kind", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("sheet_name", T.StringType()),
    T.StructField("headers", T.ArrayType(T.StringType())),
    T.StructField("received_at", T.TimestampType()),
])

TIMESHEET_ROWS = T.StructType([
    T.StructField("file_seq", T.LongType()),
    T.StructField("row_no", T.LongType()),
    T.StructField("ticket_text", T.StringType()),
    T.StructField("remark", T.StringType()),
    T.StructField("booked_on", T.StringType()),
    T.StructField("hours", T.DoubleType()),
])

BUDGET_ROWS = T.StructType([
    T.StructField("file_seq", T.LongType()),
    T.StructField("row_no", T.LongType()),
    T.StructField("jira", T.StringType()),
    T.StructField("otrs", T.StringType()),
    T.StructField("offered_days", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("ticket_key", T.StringType()),
    T.StructField("calc_hours", T.StringType()),
])

BOOKINGS = T.StructType([
    T.StructField("ticket_id", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("month", T.StringType()),
    T.StructField("hours", T.DoubleType()),
    T.StructField("file_seq", T.LongType()),
    T.StructField("row_no", T.LongType()),
])

TICKETS = T.StructType([
    T.StructField("ticket_id", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("budget_hours", T.DoubleType()),
])

#: Tables keyed by file, as the imports write them.
QUARANTINED_FILES = "file_seq long, file_kind string, reason string"
QUARANTINED_AMOUNTS = "file_seq long, row_no long, amount_text string"
REJECTED_BUDGETS = "file_seq long, row_no long, ticket_id string, budget_hours double"
TIMESHEET_COUNTS = "file_seq long, imported long, new_tickets long"

BOOKING_COLUMNS = [f.name for f in BOOKINGS.fields]
TICKET_COLUMNS = [f.name for f in TICKETS.fields]
