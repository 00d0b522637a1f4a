"""One import of many files equals importing them one at a time, in file order."""

from collections import Counter

from pyspark.sql import functions as F

from effort_ledger.plans import jobs
from effort_ledger.plans.import_run import ImportRun
from effort_ledger.sources.tables import Inputs


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_sequential_imports_equal_one_import(spark, data_root, scratch):
    inp = Inputs.load(spark, f"{data_root}/sf0.01")
    files = sorted(r.file_seq for r in inp.source_files.where("file_kind = 'timesheet'")
                   .select("file_seq").distinct().collect())
    for seq in files:
        one = inp.replace(source_files=inp.source_files.where(F.col("file_seq") == seq),
                          timesheet_rows=inp.timesheet_rows.where(F.col("file_seq") == seq))
        jobs.import_timesheets_job(spark, one, scratch)
    wh = jobs.Warehouse(spark, scratch)
    pipe = ImportRun(inp)
    assert bag(wh.bookings.read()) == bag(pipe.bookings)
    assert bag(wh.tickets.read()) == bag(pipe.merged_tickets)
