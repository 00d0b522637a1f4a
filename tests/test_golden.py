"""The worked example: five imports applied one after another to the same tables."""

from collections import Counter

from effort_ledger import schemas
from effort_ledger.operators import report
from effort_ledger.plans import jobs
from tests.fixtures import GOLDEN_REPORTS, GOLDEN_STEPS, golden_step_inputs


def test_golden_scenario(spark, scratch):
    wh = jobs.Warehouse(spark, scratch)
    for step, (kind, _, _) in enumerate(GOLDEN_STEPS, start=1):
        inp = golden_step_inputs(spark, step)
        if kind == "timesheet":
            jobs.import_timesheets_job(spark, inp, scratch)
        else:
            jobs.import_budgets_job(spark, inp, scratch)
        got = report.variance_report(wh.bookings.read(), wh.tickets.read()).collect()
        assert Counter(map(tuple, got)) == Counter(GOLDEN_REPORTS[step - 1]), f"step {step}"
        if step == 1:
            audit = {r.file_seq: (r.imported, r.new_tickets)
                     for r in spark.read.parquet(wh.path("audit/timesheet_imports")).collect()}
            assert audit == {1: (5, 4)}
        if step == 2:
            rejects = wh.log("rejects").read(schemas.REJECTED_BUDGETS).where("file_seq = 2").collect()
            assert Counter((r.ticket_id, r.budget_hours) for r in rejects) == Counter(
                [("4712.0", 16.0), ("BAB-99", 8.0), ("BAB-99", 8.0)])
    final = Counter(map(tuple, wh.tickets.read().collect()))
    assert final == Counter([("AARE-2", " Search", 0.0), ("BAB-1", "Rework", 10.0),
                             ("BAB-3", None, 0.0), ("BAB-6", "Note: x", 3.0),
                             ("BAB-7", "Late entry", 0.0)])
    rejects = wh.log("rejects").read(schemas.REJECTED_BUDGETS).where("file_seq = 5").collect()
    assert [(r.ticket_id, r.budget_hours) for r in rejects] == [(None, 5.0)]


def test_rerun_gives_same_tables(spark, scratch):
    inp = golden_step_inputs(spark, 1)
    first = Counter(map(tuple, jobs.import_timesheets_job(spark, inp, scratch).collect()))
    again = Counter(map(tuple, jobs.import_timesheets_job(spark, inp, scratch).collect()))
    assert first == again
