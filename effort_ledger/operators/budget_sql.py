"""DuckDB SQL stating the results of the budget import, for comparing with the Spark code.

Reads the views ``source_files``, ``timesheet_rows``, ``budget_rows`` and ``ledger_tickets``.
"""

from effort_ledger.operators.import_sql import IMPORT_CTES, STRIP

MISSING = "'#N/A', '#NA', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', '<NA>'"
NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

BUDGET_CTES = IMPORT_CTES + f"""
, lay AS (
  SELECT DISTINCT file_seq,
    CASE WHEN list_contains(headers, 'Angeboten') THEN 'offer'
         WHEN list_contains(headers, 'ticketnummer') AND list_contains(headers, 'kalkuliert')
         THEN 'plain' ELSE 'none' END AS layout
  FROM m WHERE file_kind = 'budget'),
vb AS (SELECT file_seq, layout FROM val JOIN lay USING (file_seq)
       WHERE valid AND file_kind = 'budget'),
cells AS (
  SELECT b.file_seq, b.row_no, b.jira, b.otrs, b.ticket_key, vb.layout,
    CASE WHEN vb.layout = 'offer' THEN b.offered_days ELSE b.calc_hours END AS amount_text
  FROM budget_rows b JOIN vb USING (file_seq)),
cls AS (
  SELECT *, amount_text IS NULL OR t = '' OR t IN ({MISSING}) AS missing,
    coalesce(regexp_full_match(t, '{NUMBER}'), false) AS numeric
  FROM (SELECT *, regexp_replace(amount_text, '{STRIP}', '', 'g') AS t FROM cells)),
good AS (
  SELECT *, CASE WHEN missing THEN 0.0 ELSE TRY_CAST(t AS DOUBLE) END AS amount
  FROM cls WHERE layout IN ('offer', 'plain') AND (missing OR numeric)),
offers AS (
  SELECT DISTINCT file_seq, row_no, jira, otrs, amount, coalesce(jira, otrs) AS ticket_id
  FROM good WHERE layout = 'offer' AND amount <> 0),
norm AS (
  SELECT DISTINCT file_seq, row_no, ticket_id, amount * 8 AS budget_hours
  FROM offers WHERE ticket_id IS NOT NULL
  UNION
  SELECT DISTINCT file_seq, row_no, ticket_key AS ticket_id, amount AS budget_hours
  FROM good WHERE layout = 'plain'),
unmatched AS (
  SELECT * FROM norm n
  WHERE n.ticket_id IS NULL OR n.ticket_id NOT IN (SELECT ticket_id FROM ledger_tickets)),
latest AS (
  SELECT ticket_id, max_by(budget_hours, (file_seq, row_no)) AS budget_hours,
    max((file_seq, row_no)) AS pos
  FROM norm WHERE ticket_id IS NOT NULL GROUP BY ticket_id)
"""

DETECT_BUDGET_LAYOUT_SQL = BUDGET_CTES + "SELECT * FROM lay"

INVALID_BUDGET_AMOUNTS_SQL = BUDGET_CTES + """
SELECT DISTINCT file_seq, row_no, amount_text FROM cls WHERE NOT missing AND NOT numeric"""

FILL_MISSING_BUDGET_SQL = BUDGET_CTES + "SELECT DISTINCT file_seq, row_no, layout, amount FROM good"

FILTER_NONZERO_OFFERS_SQL = BUDGET_CTES + """
SELECT DISTINCT file_seq, row_no, jira, otrs, amount AS offered_days FROM offers"""

RESOLVE_BUDGET_KEY_SQL = BUDGET_CTES + """
SELECT DISTINCT file_seq, row_no, ticket_id FROM offers WHERE ticket_id IS NOT NULL"""

DAYS_TO_HOURS_SQL = BUDGET_CTES + """
SELECT DISTINCT file_seq, row_no, amount AS offered_days, amount * 8 AS budget_hours
FROM offers WHERE ticket_id IS NOT NULL"""

PROJECT_PLAIN_BUDGET_SQL = BUDGET_CTES + """
SELECT DISTINCT file_seq, row_no, ticket_key AS ticket_id, amount AS budget_hours
FROM good WHERE layout = 'plain'"""

NORMALISE_BUDGETS_SQL = BUDGET_CTES + "SELECT * FROM norm"

UNMATCHED_BUDGETS_SQL = BUDGET_CTES + "SELECT * FROM unmatched"

COUNT_UNMATCHED_SQL = BUDGET_CTES + """
SELECT v.file_seq, CAST(count(u.row_no) AS BIGINT) AS unmatched
FROM vb v LEFT JOIN unmatched u USING (file_seq) GROUP BY v.file_seq"""

LATEST_BUDGET_PER_TICKET_SQL = BUDGET_CTES + """
SELECT l.ticket_id, l.budget_hours, l.pos[1] AS file_seq, l.pos[2] AS row_no
FROM latest l WHERE l.ticket_id IN (SELECT ticket_id FROM ledger_tickets)"""

IMPORT_BUDGETS_SQL = BUDGET_CTES + """
SELECT t.ticket_id, t.description, coalesce(l.budget_hours, t.budget_hours) AS budget_hours
FROM ledger_tickets t LEFT JOIN latest l USING (ticket_id)"""

BUDGET_HISTORY_SQL = BUDGET_CTES + """
, matched AS (SELECT * FROM norm WHERE ticket_id IN (SELECT ticket_id FROM ledger_tickets))
SELECT m.file_seq, m.row_no, m.ticket_id, m.budget_hours,
  coalesce(lag(m.budget_hours) OVER w, t.budget_hours) AS previous_hours,
  m.budget_hours IS DISTINCT FROM coalesce(lag(m.budget_hours) OVER w, t.budget_hours) AS changed
FROM matched m JOIN ledger_tickets t USING (ticket_id)
WINDOW w AS (PARTITION BY m.ticket_id ORDER BY m.file_seq, m.row_no)"""

BUDGET_FILE_SUMMARY_SQL = BUDGET_CTES + """
SELECT v.file_seq, v.layout,
  CAST((SELECT count(*) FROM norm n WHERE n.file_seq = v.file_seq) AS BIGINT) AS normalised,
  CAST((SELECT count(*) FROM norm n WHERE n.file_seq = v.file_seq
        AND n.ticket_id IN (SELECT ticket_id FROM ledger_tickets)) AS BIGINT) AS matched,
  CAST((SELECT count(*) FROM unmatched u WHERE u.file_seq = v.file_seq) AS BIGINT) AS unmatched,
  CAST((SELECT count(DISTINCT c.row_no) FROM cls c WHERE c.file_seq = v.file_seq
        AND NOT c.missing AND NOT c.numeric) AS BIGINT) AS bad_amounts
FROM vb v"""

IMPORT_AUDIT_SQL = BUDGET_CTES + """
, imp AS (SELECT file_seq, count(*) AS n FROM clean GROUP BY file_seq),
firsts AS (SELECT ticket_id, min(file_seq) AS file_seq FROM clean GROUP BY ticket_id),
fresh AS (SELECT file_seq, count(*) AS n FROM firsts
          WHERE ticket_id NOT IN (SELECT ticket_id FROM ledger_tickets) GROUP BY file_seq),
unm AS (SELECT file_seq, count(*) AS n FROM unmatched GROUP BY file_seq)
SELECT v.file_seq, v.file_kind, v.valid,
  CAST(coalesce(CASE WHEN v.valid AND v.file_kind = 'timesheet' THEN imp.n END, 0) AS BIGINT)
    AS imported,
  CAST(coalesce(CASE WHEN v.valid AND v.file_kind = 'timesheet' THEN fresh.n END, 0) AS BIGINT)
    AS new_tickets,
  CAST(coalesce(CASE WHEN v.valid AND v.file_kind = 'budget' THEN unm.n END, 0) AS BIGINT)
    AS unmatched
FROM val v LEFT JOIN imp USING (file_seq) LEFT JOIN fresh USING (file_seq)
LEFT JOIN unm USING (file_seq)"""

REFRESH_CTES = BUDGET_CTES + """
, booked AS (
  SELECT ticket_id, first(description ORDER BY file_seq DESC, row_no ASC) AS description
  FROM clean GROUP BY ticket_id),
t0 AS (
  SELECT ticket_id, description, 0.0::DOUBLE AS budget_hours FROM booked
  UNION ALL SELECT ticket_id, description, budget_hours FROM ledger_tickets
  WHERE ticket_id NOT IN (SELECT ticket_id FROM booked)),
t1 AS (
  SELECT t.ticket_id, t.description, coalesce(l.budget_hours, t.budget_hours) AS budget_hours
  FROM t0 t LEFT JOIN latest l USING (ticket_id))
"""

TICKET_CHANGES_SQL = REFRESH_CTES + """
SELECT t.ticket_id,
  CASE WHEN o.ticket_id IS NULL THEN 'added'
       WHEN t.description IS DISTINCT FROM o.description
            AND t.budget_hours IS DISTINCT FROM o.budget_hours THEN 'both'
       WHEN t.description IS DISTINCT FROM o.description THEN 'description'
       WHEN t.budget_hours IS DISTINCT FROM o.budget_hours THEN 'budget'
       ELSE 'none' END AS change,
  o.budget_hours AS old_budget_hours, t.budget_hours AS new_budget_hours
FROM t1 t LEFT JOIN ledger_tickets o USING (ticket_id)"""

REFRESH_LEDGER_SQL = REFRESH_CTES + """
, agg AS (
  SELECT ticket_id, sum(hours) AS spent_hours,
    first(description ORDER BY file_seq, row_no) AS description
  FROM imported GROUP BY ticket_id)
SELECT a.ticket_id, a.description, a.spent_hours, t.budget_hours,
  t.budget_hours - a.spent_hours AS remaining_hours
FROM agg a JOIN t1 t USING (ticket_id)"""

SUGGEST_BUDGET_TICKETS_SQL = BUDGET_CTES + f"""
, k AS (SELECT *, replace(split_part(replace(regexp_replace(ticket_id, '{STRIP}', '', 'g'),
                                             '  ', ' '), ' ', 1), ':', '') AS cleaned FROM unmatched)
SELECT file_seq, row_no, ticket_id, budget_hours, coalesce(
  (SELECT min(t.ticket_id) FROM ledger_tickets t WHERE t.ticket_id = k.cleaned),
  (SELECT min(t.ticket_id) FROM ledger_tickets t
   WHERE translate(t.ticket_id, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
       = translate(k.cleaned, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'))
  ) AS suggested_id
FROM k"""

_WORDS = (r"list_distinct(list_transform(regexp_extract_all({}, '[\p{{L}}\p{{Nd}}]+'), "
          "lambda x: lower(x)))")

MATCH_KEYLESS_OFFERS_SQL = BUDGET_CTES + f"""
, o AS (SELECT DISTINCT g.file_seq, g.row_no, b.topic, g.amount * 8 AS budget_hours
        FROM good g JOIN budget_rows b USING (file_seq, row_no)
        WHERE g.layout = 'offer' AND g.amount <> 0 AND g.jira IS NULL AND g.otrs IS NULL),
a AS (SELECT DISTINCT topic, {_WORDS.format("topic")} AS w FROM o),
d AS (SELECT ticket_id, {_WORDS.format("description")} AS v FROM ledger_tickets),
p AS (SELECT topic, ticket_id,
        len(list_intersect(w, v)) / len(list_distinct(list_concat(w, v))) AS similarity
      FROM a, d WHERE len(w) > 0 AND len(v) > 0),
s AS (SELECT topic, similarity, min(ticket_id) AS ticket_id, count(*) AS tied
      FROM p WHERE similarity >= 0.5 GROUP BY topic, similarity
      QUALIFY row_number() OVER (PARTITION BY topic ORDER BY similarity DESC) = 1)
SELECT o.file_seq, o.row_no, o.topic, o.budget_hours, s.ticket_id, s.similarity,
  coalesce(s.tied, 0) AS tied
FROM o LEFT JOIN s USING (topic)"""
