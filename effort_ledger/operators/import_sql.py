"""DuckDB SQL stating the results of the file checks, the timesheet import and the ticket
merge, written independently of the Spark code, for comparing the two in tests.

All statements read the views ``source_files``, ``timesheet_rows``, ``ledger_bookings`` and
``ledger_tickets``. ``IMPORT_CTES`` defines the shared steps once.
"""

from effort_ledger.functions.text import WHITESPACE_CLASS

STRIP = rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+\z"
DATE_SHAPE = r"[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}"

IMPORT_CTES = f"""
WITH m AS (SELECT DISTINCT * FROM source_files),
lf AS (
  SELECT file_seq, list_contains(headers, 'Ticketnummer') AS from_ticket FROM m
  WHERE list_contains(headers, 'Ticketnummer') OR list_contains(headers, 'Hinweis')),
lab AS (
  SELECT r.file_seq, r.row_no,
         CASE WHEN lf.from_ticket THEN r.ticket_text ELSE r.remark END AS label,
         r.booked_on, r.hours
  FROM timesheet_rows r JOIN lf USING (file_seq)),
tk AS (
  SELECT *,
         CASE WHEN regexp_full_match(booked_on, '{DATE_SHAPE}')
              THEN CAST(try_strptime(booked_on, '%d.%m.%Y') AS DATE) END AS booked_date,
         replace(regexp_replace(label, '{STRIP}', '', 'g'), '  ', ' ') AS clean_label
  FROM lab WHERE starts_with(label, 'BAB') OR starts_with(label, 'AARE')),
hdr AS (
  SELECT file_seq, file_kind, sheet_name,
         list_contains(headers, 'Datum') AND list_contains(headers, 'Geleistete' || chr(10) || 'Stunden')
           AND (list_contains(headers, 'Ticketnummer') OR list_contains(headers, 'Hinweis')) AS ts_ok,
         (list_contains(headers, 'Angeboten') AND list_contains(headers, 'JIRA')
           AND list_contains(headers, 'OTRS'))
           OR (list_contains(headers, 'ticketnummer') AND list_contains(headers, 'kalkuliert')) AS bud_ok
  FROM m),
bad AS (
  SELECT DISTINCT tk.file_seq FROM tk JOIN hdr USING (file_seq)
  WHERE hdr.file_kind = 'timesheet' AND hdr.ts_ok
    AND tk.booked_on IS NOT NULL AND tk.booked_on <> '' AND tk.booked_date IS NULL),
val0 AS (
  SELECT file_seq, file_kind,
    CASE WHEN file_kind = 'timesheet' THEN
           CASE WHEN NOT ts_ok THEN 'missing_header'
                WHEN file_seq IN (SELECT file_seq FROM bad) THEN 'bad_date' END
         WHEN file_kind = 'budget' THEN
           CASE WHEN sheet_name IS DISTINCT FROM 'Themenliste + CRs' THEN 'missing_sheet'
                WHEN NOT bud_ok THEN 'missing_header' END
         ELSE 'unknown_kind' END AS reason
  FROM hdr),
val AS (SELECT file_seq, file_kind, reason IS NULL AS valid, reason FROM val0),
vts AS (SELECT file_seq FROM val WHERE valid AND file_kind = 'timesheet'),
clean AS (
  SELECT DISTINCT
    replace(split_part(clean_label, ' ', 1), ':', '') AS ticket_id,
    CASE WHEN strpos(clean_label, ' ') > 0 THEN substr(clean_label, strpos(clean_label, ' ') + 1) END
      AS description,
    strftime(booked_date, '%Y-%m') AS month,
    CASE WHEN isnan(hours) THEN NULL ELSE hours END AS hours,
    file_seq, row_no
  FROM tk WHERE file_seq IN (SELECT file_seq FROM vts)),
frm AS (SELECT file_seq, first(month ORDER BY row_no) AS month FROM clean GROUP BY file_seq),
cuts AS (SELECT month, max(file_seq) AS cut_seq FROM frm GROUP BY month),
cand AS (
  SELECT ticket_id, description, month, hours, file_seq, row_no FROM ledger_bookings
  UNION ALL SELECT ticket_id, description, month, hours, file_seq, row_no FROM clean),
imported AS (
  SELECT c.* FROM cand c LEFT JOIN cuts k ON c.month IS NOT DISTINCT FROM k.month
  WHERE k.cut_seq IS NULL OR c.file_seq >= k.cut_seq)
"""

VALIDATE_SOURCE_FILES_SQL = IMPORT_CTES + "SELECT * FROM val"

RESOLVE_LABEL_SQL = IMPORT_CTES + "SELECT DISTINCT file_seq, row_no, label FROM lab"

DROP_NULL_LABELS_SQL = IMPORT_CTES + (
    "SELECT DISTINCT file_seq, row_no, label FROM lab WHERE label IS NOT NULL")

FILTER_TICKET_ROWS_SQL = IMPORT_CTES + "SELECT DISTINCT file_seq, row_no, label FROM tk"

STRIP_LABEL_SQL = IMPORT_CTES + (
    f"SELECT DISTINCT file_seq, row_no, regexp_replace(label, '{STRIP}', '', 'g') AS label FROM tk")

REPLACE_DOUBLE_SPACES_SQL = IMPORT_CTES + (
    "SELECT DISTINCT file_seq, row_no, clean_label AS label FROM tk")

SPLIT_LABEL_SQL = IMPORT_CTES + """
SELECT DISTINCT file_seq, row_no, replace(split_part(clean_label, ' ', 1), ':', '') AS ticket_id,
  CASE WHEN strpos(clean_label, ' ') > 0 THEN substr(clean_label, strpos(clean_label, ' ') + 1) END
    AS description
FROM tk"""

PARSE_BOOKING_DATE_SQL = IMPORT_CTES + "SELECT DISTINCT file_seq, row_no, booked_date FROM tk"

PARSE_BOOKING_MONTH_SQL = IMPORT_CTES + """
SELECT DISTINCT file_seq, row_no, strftime(booked_date, '%Y-%m') AS month,
  (booked_on IS NOT NULL AND booked_on <> '' AND booked_date IS NULL) AS bad_date
FROM tk"""

CLEAN_BOOKINGS_SQL = IMPORT_CTES + "SELECT * FROM clean"

FIRST_ROW_MONTH_SQL = IMPORT_CTES + "SELECT * FROM frm"

MONTH_CUTS_SQL = IMPORT_CTES + "SELECT * FROM cuts"

IMPORT_TIMESHEETS_SQL = IMPORT_CTES + "SELECT * FROM imported"

IMPORT_TIMESHEETS_ALL_MONTHS_SQL = IMPORT_CTES + """
, allcuts AS (SELECT month, max(file_seq) AS cut_seq FROM clean GROUP BY month)
SELECT c.* FROM cand c LEFT JOIN allcuts k ON c.month IS NOT DISTINCT FROM k.month
WHERE k.cut_seq IS NULL OR c.file_seq >= k.cut_seq"""

APPEND_BOOKINGS_SQL = IMPORT_CTES + "SELECT * FROM cand"

REPLACE_MONTH_SQL = IMPORT_CTES + """
SELECT * FROM ledger_bookings b
WHERE NOT EXISTS (SELECT 1 FROM frm WHERE frm.month IS NOT DISTINCT FROM b.month)"""

LOADED_MONTHS_SQL = IMPORT_CTES + """
SELECT f.file_seq, f.month,
  EXISTS (SELECT 1 FROM ledger_bookings b WHERE b.month IS NOT DISTINCT FROM f.month)
  OR EXISTS (SELECT 1 FROM clean c WHERE c.month IS NOT DISTINCT FROM f.month
             AND c.file_seq < f.file_seq
             AND NOT EXISTS (SELECT 1 FROM frm g WHERE g.month IS NOT DISTINCT FROM f.month
                             AND g.file_seq > c.file_seq AND g.file_seq < f.file_seq)) AS loaded
FROM frm f"""

REPLACED_BOOKINGS_SQL = IMPORT_CTES + """
SELECT c.*, min(g.file_seq) AS deleted_by
FROM cand c JOIN frm g ON g.month IS NOT DISTINCT FROM c.month AND g.file_seq > c.file_seq
GROUP BY ALL"""

LATE_BOOKINGS_SQL = IMPORT_CTES + """
SELECT c.file_seq, c.row_no, c.ticket_id, c.month, c.hours, f.month AS file_month
FROM clean c JOIN frm f USING (file_seq)
WHERE c.month IS NOT NULL AND f.month IS NOT NULL AND c.month < f.month"""

COUNT_IMPORTED_SQL = IMPORT_CTES + """
SELECT v.file_seq, CAST(count(c.row_no) AS BIGINT) AS imported
FROM vts v LEFT JOIN clean c USING (file_seq) GROUP BY v.file_seq"""

PROJECT_TICKETS_SQL = IMPORT_CTES + (
    "SELECT ticket_id, description, 0.0::DOUBLE AS budget_hours, file_seq, row_no FROM clean")

DISTINCT_TICKETS_SQL = IMPORT_CTES + """
SELECT file_seq, ticket_id, first(description ORDER BY row_no) AS description,
  0.0::DOUBLE AS budget_hours
FROM clean GROUP BY file_seq, ticket_id"""

MERGE_TICKETS_CTES = IMPORT_CTES + """
, booked AS (
  SELECT ticket_id, first(description ORDER BY file_seq DESC, row_no ASC) AS description
  FROM clean GROUP BY ticket_id)
"""

MERGE_TICKETS_SQL = MERGE_TICKETS_CTES + """
SELECT ticket_id, description, 0.0::DOUBLE AS budget_hours FROM booked
UNION ALL
SELECT ticket_id, description, budget_hours FROM ledger_tickets
WHERE ticket_id NOT IN (SELECT ticket_id FROM booked)"""

MERGE_TICKETS_KEEP_BUDGETS_SQL = MERGE_TICKETS_CTES + """
SELECT b.ticket_id, b.description, coalesce(t.budget_hours, 0.0) AS budget_hours
FROM booked b LEFT JOIN ledger_tickets t USING (ticket_id)
UNION ALL
SELECT ticket_id, description, budget_hours FROM ledger_tickets
WHERE ticket_id NOT IN (SELECT ticket_id FROM booked)"""

COUNT_NEW_TICKETS_SQL = IMPORT_CTES + """
, firsts AS (SELECT ticket_id, min(file_seq) AS file_seq FROM clean GROUP BY ticket_id),
fresh AS (SELECT * FROM firsts WHERE ticket_id NOT IN (SELECT ticket_id FROM ledger_tickets))
SELECT v.file_seq, CAST(count(f.ticket_id) AS BIGINT) AS new_tickets
FROM vts v LEFT JOIN fresh f USING (file_seq) GROUP BY v.file_seq"""

BUDGET_RESETS_SQL = IMPORT_CTES + """
SELECT t.ticket_id, t.budget_hours AS lost_budget_hours, min(c.file_seq) AS reset_by
FROM ledger_tickets t JOIN clean c USING (ticket_id)
WHERE t.budget_hours <> 0 GROUP BY t.ticket_id, t.budget_hours"""

REISSUED_FILES_SQL = """
SELECT file_name, CAST(count(DISTINCT file_seq) AS BIGINT) AS deliveries,
  min(file_seq) AS first_seq, max(file_seq) AS latest_seq
FROM source_files GROUP BY file_name HAVING count(DISTINCT file_seq) >= 2"""

TIMESHEET_FILE_QUALITY_SQL = IMPORT_CTES + """
, rows_ AS (
  SELECT DISTINCT l.file_seq, l.row_no, l.label, l.booked_on, l.hours
  FROM lab l JOIN m USING (file_seq) WHERE m.file_kind = 'timesheet'),
flags AS (
  SELECT *, (starts_with(label, 'BAB') OR starts_with(label, 'AARE')) IS TRUE AS kept,
    CASE WHEN regexp_full_match(booked_on, '{DATE_SHAPE}')
         THEN try_strptime(booked_on, '%d.%m.%Y') END AS d
  FROM rows_),
files AS (
  SELECT DISTINCT file_seq FROM m WHERE file_kind = 'timesheet'
  AND (list_contains(headers, 'Ticketnummer') OR list_contains(headers, 'Hinweis')))
SELECT f.file_seq,
  CAST(count(x.row_no) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE x.row_no IS NOT NULL AND x.label IS NULL) AS BIGINT) AS null_labels,
  CAST(count(*) FILTER (WHERE x.label IS NOT NULL AND NOT x.kept) AS BIGINT) AS other_labels,
  CAST(count(*) FILTER (WHERE x.kept) AS BIGINT) AS kept,
  CAST(count(*) FILTER (WHERE x.kept AND x.booked_on IS NOT NULL AND x.booked_on <> ''
                        AND x.d IS NULL) AS BIGINT) AS bad_dates,
  CAST(count(*) FILTER (WHERE x.kept AND (x.booked_on IS NULL OR x.booked_on = '')) AS BIGINT)
    AS no_date,
  CAST(count(*) FILTER (WHERE x.kept AND (x.hours IS NULL OR isnan(x.hours))) AS BIGINT)
    AS null_hours,
  CAST(count(*) FILTER (WHERE x.kept AND x.hours <= 0) AS BIGINT) AS nonpositive_hours
FROM files f LEFT JOIN flags x USING (file_seq) GROUP BY f.file_seq""".replace(
    "{DATE_SHAPE}", DATE_SHAPE)

DUPLICATE_DELIVERIES_SQL = """
SELECT 'timesheet' AS source, file_seq, row_no, CAST(count(*) AS BIGINT) AS copies
FROM timesheet_rows GROUP BY file_seq, row_no HAVING count(*) > 1
UNION ALL
SELECT 'budget', file_seq, row_no, CAST(count(*) AS BIGINT)
FROM budget_rows GROUP BY file_seq, row_no HAVING count(*) > 1"""

SCAN_TICKETS_SQL = "SELECT ticket_id, description, budget_hours FROM ledger_tickets"

REPLAY_IMPORT_HISTORY_SQL = IMPORT_CTES + """
, steps AS (SELECT file_seq AS step FROM vts),
alive AS (
  SELECT s.step, c.* FROM steps s JOIN cand c ON c.file_seq <= s.step
  WHERE NOT EXISTS (SELECT 1 FROM frm g WHERE g.month IS NOT DISTINCT FROM c.month
                    AND g.file_seq > c.file_seq AND g.file_seq <= s.step)),
deleted AS (
  SELECT s.step, count(c.row_no) AS deleted FROM steps s LEFT JOIN cand c
    ON c.file_seq < s.step
   AND (SELECT min(g.file_seq) FROM frm g WHERE g.month IS NOT DISTINCT FROM c.month
        AND g.file_seq > c.file_seq) = s.step
  GROUP BY s.step)
SELECT s.step AS file_seq, CAST(d.deleted AS BIGINT) AS deleted,
  CAST((SELECT count(*) FROM clean c WHERE c.file_seq = s.step) AS BIGINT) AS added,
  CAST((SELECT count(*) FROM alive a WHERE a.step = s.step) AS BIGINT) AS bookings,
  (SELECT sum(hours) FROM alive a WHERE a.step = s.step) AS total_hours
FROM steps s JOIN deleted d USING (step)"""

MONTHLY_HOURS_AFTER_IMPORT_SQL = IMPORT_CTES + """
SELECT ticket_id, month, sum(hours) AS spent_hours, CAST(count(*) AS BIGINT) AS bookings
FROM imported GROUP BY ALL"""

WORKBOOKS_TO_REDELIVER_SQL = IMPORT_CTES + """
SELECT m.file_kind, m.file_name, m.file_seq, m.received_at, v.reason,
       (SELECT max(w.file_seq) FROM source_files o JOIN val w ON w.file_seq = o.file_seq
        WHERE o.file_kind = m.file_kind AND o.file_name = m.file_name AND w.valid) AS last_valid_seq
FROM (SELECT DISTINCT file_kind, file_name, file_seq, received_at FROM source_files) m
JOIN val v ON v.file_seq = m.file_seq
WHERE NOT v.valid AND NOT EXISTS (
  SELECT 1 FROM source_files l
  WHERE l.file_kind = m.file_kind AND l.file_name = m.file_name AND l.file_seq > m.file_seq)
"""

COMPARE_REISSUED_TIMESHEETS_SQL = IMPORT_CTES + """
, d AS (SELECT DISTINCT m.file_seq, m.file_name FROM m JOIN val USING (file_seq)
        WHERE val.valid AND val.file_kind = 'timesheet' AND m.file_name IS NOT NULL),
pair AS (SELECT file_seq, lag(file_seq) OVER (PARTITION BY file_name ORDER BY file_seq)
           AS previous_seq FROM d QUALIFY previous_seq IS NOT NULL)
SELECT p.file_seq, p.previous_seq, c.ticket_id, c.month,
  coalesce(sum(c.hours) FILTER (c.file_seq = p.previous_seq), 0) AS old_hours,
  coalesce(sum(c.hours) FILTER (c.file_seq = p.file_seq), 0) AS new_hours
FROM pair p JOIN clean c ON c.file_seq IN (p.file_seq, p.previous_seq)
GROUP BY ALL"""
