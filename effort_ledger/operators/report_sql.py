"""DuckDB SQL stating the reports over the stored ledger, for comparing with the Spark code.

Reads the views ``ledger_bookings`` and ``ledger_tickets``. Where a report may show any one
booking's description, the SQL takes the earliest in ``(file_seq, row_no)``, as the Spark
code does.
"""

REPORT_CTES = """
WITH agg AS (
  SELECT ticket_id, sum(hours) AS spent_hours,
    first(description ORDER BY file_seq, row_no) AS description
  FROM ledger_bookings GROUP BY ticket_id),
rep AS (
  SELECT a.ticket_id, a.description, a.spent_hours, t.budget_hours,
    t.budget_hours - a.spent_hours AS remaining_hours
  FROM agg a JOIN ledger_tickets t USING (ticket_id))
"""

VARIANCE_REPORT_SQL = REPORT_CTES + "SELECT * FROM rep"

VARIANCE_REPORT_BUDGETED_SQL = REPORT_CTES + "SELECT * FROM rep WHERE budget_hours <> 0"

OVERRUN_TICKETS_SQL = REPORT_CTES + (
    "SELECT * FROM rep WHERE budget_hours <> 0 AND remaining_hours < 0")

EXPORT_REPORT_SQL = REPORT_CTES + """
SELECT ticket_id, description, round_even(spent_hours, 2) AS spent_hours,
  round_even(budget_hours, 2) AS budget_hours, round_even(remaining_hours, 2) AS remaining_hours
FROM rep"""

SPENT_HOURS_SQL = "SELECT ticket_id, sum(hours) AS spent_hours FROM ledger_bookings GROUP BY 1"

REPORT_DESCRIPTION_SQL = """
SELECT ticket_id, first(description ORDER BY file_seq, row_no) AS description
FROM ledger_bookings GROUP BY 1"""

MONTHLY_SPENT_HOURS_SQL = """
SELECT ticket_id, month, sum(hours) AS spent_hours, CAST(count(*) AS BIGINT) AS bookings
FROM ledger_bookings GROUP BY ALL"""

BUDGETED_WITHOUT_BOOKINGS_SQL = """
SELECT ticket_id, description, budget_hours FROM ledger_tickets
WHERE budget_hours <> 0 AND ticket_id NOT IN (SELECT ticket_id FROM ledger_bookings)"""

BOOKINGS_WITHOUT_TICKET_SQL = """
SELECT ticket_id, CAST(count(*) AS BIGINT) AS bookings, sum(hours) AS spent_hours
FROM ledger_bookings WHERE ticket_id NOT IN (SELECT ticket_id FROM ledger_tickets)
GROUP BY ticket_id"""

JOIN_BOOKINGS_TICKETS_SQL = """
SELECT b.ticket_id, b.description, b.month, b.hours, b.file_seq, b.row_no, t.budget_hours
FROM ledger_bookings b JOIN ledger_tickets t USING (ticket_id)"""

HOURS_BY_PROJECT_MONTH_SQL = """
SELECT split_part(ticket_id, '-', 1) AS project, month, sum(hours) AS hours,
  CAST(count(*) AS BIGINT) AS bookings, CAST(count(DISTINCT ticket_id) AS BIGINT) AS tickets
FROM ledger_bookings GROUP BY ALL"""

TOP_TICKETS_BY_HOURS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY spent_hours DESC, ticket_id) AS INTEGER) AS rank,
  ticket_id, spent_hours
FROM (SELECT ticket_id, sum(hours) AS spent_hours FROM ledger_bookings GROUP BY 1)
WHERE spent_hours IS NOT NULL
QUALIFY rank <= 20"""

TICKET_ACTIVITY_SPAN_SQL = """
SELECT ticket_id, min(month) AS first_month, max(month) AS last_month,
  CAST(count(DISTINCT month) AS BIGINT) AS active_months, CAST(count(*) AS BIGINT) AS bookings
FROM ledger_bookings GROUP BY 1"""

DUPLICATE_BOOKING_CONTENTS_SQL = """
SELECT ticket_id, description, month, hours, CAST(count(*) AS BIGINT) AS copies,
  CAST(count(DISTINCT file_seq) AS BIGINT) AS files
FROM ledger_bookings GROUP BY ALL HAVING count(*) >= 2"""

MONTHLY_HOURS_CHANGE_SQL = """
WITH t AS (SELECT month, sum(hours) AS total_hours FROM ledger_bookings
           WHERE month IS NOT NULL GROUP BY 1)
SELECT a.month, a.total_hours, p.total_hours AS prev_total_hours,
  a.total_hours - p.total_hours AS change_hours
FROM t a LEFT JOIN t p
  ON p.month = strftime(CAST(a.month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')"""

BUDGET_BURNDOWN_SQL = """
WITH mth AS (
  SELECT b.ticket_id, b.month, t.budget_hours, sum(b.hours) AS month_hours
  FROM ledger_bookings b JOIN ledger_tickets t USING (ticket_id)
  WHERE t.budget_hours <> 0 AND b.month IS NOT NULL GROUP BY ALL)
SELECT ticket_id, month, budget_hours, month_hours,
  sum(month_hours) OVER w AS cumulative_hours,
  budget_hours - sum(month_hours) OVER w AS remaining_hours
FROM mth
WINDOW w AS (PARTITION BY ticket_id ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

FIRST_OVERRUN_MONTH_SQL = """
WITH bd AS (""" + BUDGET_BURNDOWN_SQL + """)
SELECT ticket_id, budget_hours, min(month) AS overrun_month,
  arg_min(cumulative_hours, month) AS cumulative_hours
FROM bd WHERE budget_hours > 0 AND cumulative_hours > budget_hours
GROUP BY ticket_id, budget_hours"""

PROJECT_BUDGET_SUMMARY_SQL = REPORT_CTES + """
SELECT split_part(ticket_id, '-', 1) AS project, CAST(count(*) AS BIGINT) AS tickets,
  sum(budget_hours) AS budget_hours, sum(spent_hours) AS spent_hours,
  sum(budget_hours) - sum(spent_hours) AS remaining_hours,
  CAST(count(*) FILTER (WHERE remaining_hours < 0) AS BIGINT) AS overrun_tickets
FROM rep WHERE budget_hours <> 0 GROUP BY 1"""

EXPORT_TICKETS_COLUMNS_SQL = """
SELECT ticket_id, description, round_even(budget_hours, 2) AS budget_hours
FROM ledger_tickets"""

DESCRIPTION_DRIFT_SQL = """
SELECT ticket_id, CAST(count(DISTINCT description) AS BIGINT) AS descriptions,
  CAST(count(*) AS BIGINT) AS bookings, min(description) AS first_description,
  max(description) AS last_description
FROM ledger_bookings GROUP BY ticket_id HAVING count(DISTINCT description) > 1"""


def ticket_hours_pivot_sql(year: int) -> str:
    """Hours per ticket and month of ``year`` as twelve columns, plus the year's total."""
    cols = ", ".join(
        f"sum(hours) FILTER (WHERE month = '{year:04d}-{m:02d}') AS m{m:02d}" for m in range(1, 13))
    return f"""
SELECT ticket_id, {cols},
  coalesce(sum(hours), 0.0) AS year_hours
FROM ledger_bookings WHERE month LIKE '{year:04d}-%' GROUP BY ticket_id"""

TICKET_HOURS_PIVOT_LATEST_YEAR_SQL = """
WITH y AS (SELECT substr(max(month), 1, 4) AS yr FROM ledger_bookings)
SELECT ticket_id, """ + ", ".join(
    f"sum(hours) FILTER (WHERE month = (SELECT yr FROM y) || '-{m:02d}') AS m{m:02d}"
    for m in range(1, 13)) + """,
  coalesce(sum(hours), 0.0) AS year_hours
FROM ledger_bookings WHERE substr(month, 1, 4) = (SELECT yr FROM y) GROUP BY ticket_id"""


def stale_budgets_sql(months: int = 3) -> str:
    """Budgeted tickets whose last dated booking is before the last ``months`` stored months."""
    return f"""
WITH cut AS (
  SELECT strftime(CAST(max(month) || '-01' AS DATE) - INTERVAL {months - 1} MONTH, '%Y-%m') AS c
  FROM ledger_bookings),
b AS (SELECT ticket_id, max(month) AS last_month, sum(hours) AS spent_hours
      FROM ledger_bookings GROUP BY ticket_id)
SELECT t.ticket_id, t.description, t.budget_hours, b.spent_hours, b.last_month
FROM ledger_tickets t LEFT JOIN b USING (ticket_id)
WHERE t.budget_hours <> 0 AND (b.last_month IS NULL OR b.last_month < (SELECT c FROM cut))"""


STALE_BUDGETS_SQL = stale_budgets_sql()

BUDGET_RUNOUT_SQL = """
WITH spent AS (
  SELECT ticket_id, sum(hours) AS spent_hours, min(month) AS first_month
  FROM ledger_bookings GROUP BY ticket_id
), pace AS (
  SELECT ticket_id, budget_hours, spent_hours,
         date_diff('month', CAST(first_month || '-01' AS DATE),
                   (SELECT CAST(max(month) || '-01' AS DATE) FROM ledger_bookings)) + 1 AS active_months
  FROM ledger_tickets JOIN spent USING (ticket_id)
  WHERE spent_hours > 0 AND spent_hours < budget_hours AND first_month IS NOT NULL
)
SELECT *, spent_hours / active_months AS hours_per_month,
       (budget_hours - spent_hours) * active_months / spent_hours AS months_left
FROM pace
"""
