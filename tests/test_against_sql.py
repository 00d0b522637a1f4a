"""Each query against an independent DuckDB statement of its result, over the shared tables."""

import pytest

from effort_ledger.operators import budget_sql, import_sql, report_sql
from effort_ledger.plans import queries as q
from tests.compare import bag_difference, duckdb_rows

PAIRS = [
    (q.suggest_budget_tickets, budget_sql.SUGGEST_BUDGET_TICKETS_SQL),
    (q.match_keyless_offers, budget_sql.MATCH_KEYLESS_OFFERS_SQL),
    (q.compare_reissued_timesheets, import_sql.COMPARE_REISSUED_TIMESHEETS_SQL),
    (q.budget_runout, report_sql.BUDGET_RUNOUT_SQL),
    (q.workbooks_to_redeliver, import_sql.WORKBOOKS_TO_REDELIVER_SQL),
    (q.import_timesheets, import_sql.IMPORT_TIMESHEETS_SQL),
    (q.import_timesheets_all_months, import_sql.IMPORT_TIMESHEETS_ALL_MONTHS_SQL),
    (q.merge_tickets, import_sql.MERGE_TICKETS_SQL),
    (q.merge_tickets_keep_budgets, import_sql.MERGE_TICKETS_KEEP_BUDGETS_SQL),
    (q.import_budgets, budget_sql.IMPORT_BUDGETS_SQL),
    (q.variance_report, report_sql.VARIANCE_REPORT_SQL),
    (q.variance_report_budgeted, report_sql.VARIANCE_REPORT_BUDGETED_SQL),
    (q.refresh_ledger, budget_sql.REFRESH_LEDGER_SQL),
    (q.export_report, report_sql.EXPORT_REPORT_SQL),
    (q.validate_source_files, import_sql.VALIDATE_SOURCE_FILES_SQL),
    (q.import_audit, budget_sql.IMPORT_AUDIT_SQL),
    (q.invalid_budget_amounts, budget_sql.INVALID_BUDGET_AMOUNTS_SQL),
    (q.replaced_bookings, import_sql.REPLACED_BOOKINGS_SQL),
    (q.budget_resets, import_sql.BUDGET_RESETS_SQL),
    (q.scan_tickets, import_sql.SCAN_TICKETS_SQL),
    (q.drop_null_labels, import_sql.DROP_NULL_LABELS_SQL),
    (q.strip_label, import_sql.STRIP_LABEL_SQL),
    (q.replace_double_spaces, import_sql.REPLACE_DOUBLE_SPACES_SQL),
    (q.parse_booking_date, import_sql.PARSE_BOOKING_DATE_SQL),
    (q.project_tickets, import_sql.PROJECT_TICKETS_SQL),
    (q.fill_missing_budget, budget_sql.FILL_MISSING_BUDGET_SQL),
    (q.filter_nonzero_offers, budget_sql.FILTER_NONZERO_OFFERS_SQL),
    (q.resolve_budget_key, budget_sql.RESOLVE_BUDGET_KEY_SQL),
    (q.days_to_hours, budget_sql.DAYS_TO_HOURS_SQL),
    (q.resolve_label, import_sql.RESOLVE_LABEL_SQL),
    (q.filter_ticket_rows, import_sql.FILTER_TICKET_ROWS_SQL),
    (q.split_label, import_sql.SPLIT_LABEL_SQL),
    (q.parse_booking_month, import_sql.PARSE_BOOKING_MONTH_SQL),
    (q.clean_bookings, import_sql.CLEAN_BOOKINGS_SQL),
    (q.first_row_month, import_sql.FIRST_ROW_MONTH_SQL),
    (q.month_cuts, import_sql.MONTH_CUTS_SQL),
    (q.loaded_months, import_sql.LOADED_MONTHS_SQL),
    (q.replace_month, import_sql.REPLACE_MONTH_SQL),
    (q.append_bookings, import_sql.APPEND_BOOKINGS_SQL),
    (q.project_plain_budget, budget_sql.PROJECT_PLAIN_BUDGET_SQL),
    (q.duplicate_deliveries, import_sql.DUPLICATE_DELIVERIES_SQL),
    (q.reissued_files, import_sql.REISSUED_FILES_SQL),
    (q.timesheet_file_quality, import_sql.TIMESHEET_FILE_QUALITY_SQL),
    (q.replay_import_history, import_sql.REPLAY_IMPORT_HISTORY_SQL),
    (q.budget_history, budget_sql.BUDGET_HISTORY_SQL),
    (q.ticket_changes, budget_sql.TICKET_CHANGES_SQL),
    (q.hours_by_project_month, report_sql.HOURS_BY_PROJECT_MONTH_SQL),
    (q.top_tickets_by_hours, report_sql.TOP_TICKETS_BY_HOURS_SQL),
    (q.distinct_tickets, import_sql.DISTINCT_TICKETS_SQL),
    (q.count_imported, import_sql.COUNT_IMPORTED_SQL),
    (q.count_new_tickets, import_sql.COUNT_NEW_TICKETS_SQL),
    (q.detect_budget_layout, budget_sql.DETECT_BUDGET_LAYOUT_SQL),
    (q.normalise_budgets, budget_sql.NORMALISE_BUDGETS_SQL),
    (q.unmatched_budgets, budget_sql.UNMATCHED_BUDGETS_SQL),
    (q.count_unmatched, budget_sql.COUNT_UNMATCHED_SQL),
    (q.latest_budget_per_ticket, budget_sql.LATEST_BUDGET_PER_TICKET_SQL),
    (q.spent_hours, report_sql.SPENT_HOURS_SQL),
    (q.report_description, report_sql.REPORT_DESCRIPTION_SQL),
    (q.monthly_spent_hours, report_sql.MONTHLY_SPENT_HOURS_SQL),
    (q.overrun_tickets, report_sql.OVERRUN_TICKETS_SQL),
    (q.budgeted_without_bookings, report_sql.BUDGETED_WITHOUT_BOOKINGS_SQL),
    (q.bookings_without_ticket, report_sql.BOOKINGS_WITHOUT_TICKET_SQL),
    (q.join_bookings_tickets, report_sql.JOIN_BOOKINGS_TICKETS_SQL),
    (q.late_bookings, import_sql.LATE_BOOKINGS_SQL),
    (q.budget_file_summary, budget_sql.BUDGET_FILE_SUMMARY_SQL),
    (q.project_budget_summary, report_sql.PROJECT_BUDGET_SUMMARY_SQL),
    (q.budget_burndown, report_sql.BUDGET_BURNDOWN_SQL),
    (q.first_overrun_month, report_sql.FIRST_OVERRUN_MONTH_SQL),
    (q.ticket_activity_span, report_sql.TICKET_ACTIVITY_SPAN_SQL),
    (q.duplicate_booking_contents, report_sql.DUPLICATE_BOOKING_CONTENTS_SQL),
    (q.monthly_hours_change, report_sql.MONTHLY_HOURS_CHANGE_SQL),
    (q.description_drift, report_sql.DESCRIPTION_DRIFT_SQL),
    (q.ticket_hours_pivot, report_sql.TICKET_HOURS_PIVOT_LATEST_YEAR_SQL),
    (q.stale_budgets, report_sql.STALE_BUDGETS_SQL),
]

# Queries also checked on the tables with nulls, repeated rows and repeated keys.
ODD = {q.import_timesheets, q.merge_tickets, q.import_budgets, q.refresh_ledger,
       q.validate_source_files, q.clean_bookings, q.normalise_budgets, q.budget_file_summary,
       q.timesheet_file_quality, q.replay_import_history, q.budget_history, q.loaded_months,
       q.invalid_budget_amounts, q.variance_report, q.duplicate_deliveries, q.import_audit,
       q.stale_budgets}


def check(spark, data_dir, fn, sql):
    df = fn(spark, data_dir)
    got = [tuple(r) for r in df.collect()]
    expected = duckdb_rows(data_dir, sql, df.columns)
    diff = bag_difference(got, expected)
    assert not diff, f"{fn.__name__}: {diff}"


@pytest.mark.parametrize("fn,sql", PAIRS, ids=[fn.__name__ for fn, _ in PAIRS])
def test_small_tables(spark, data_root, fn, sql):
    check(spark, f"{data_root}/sf0.001", fn, sql)


@pytest.mark.parametrize("fn,sql", [p for p in PAIRS if p[0] in ODD],
                         ids=[fn.__name__ for fn, _ in PAIRS if fn in ODD])
def test_odd_tables(spark, data_root, fn, sql):
    check(spark, f"{data_root}/odd", fn, sql)


def test_ticket_hours_pivot(spark, data_root):
    data_dir = f"{data_root}/odd"
    for year in (2019, 2025):
        fn = q.ticket_hours_pivot
        df = fn(spark, data_dir, year=year)
        expected = duckdb_rows(data_dir, report_sql.ticket_hours_pivot_sql(year), df.columns)
        diff = bag_difference([tuple(r) for r in df.collect()], expected)
        assert not diff, diff


def test_stale_budgets_window_lengths(spark, data_root):
    data_dir = f"{data_root}/odd"
    for months in (1, 12, 100):
        df = q.stale_budgets(spark, data_dir, months=months)
        expected = duckdb_rows(data_dir, report_sql.stale_budgets_sql(months), df.columns)
        diff = bag_difference([tuple(r) for r in df.collect()], expected)
        assert not diff, diff
