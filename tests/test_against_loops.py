"""Queries against plain loops over the same rows, on the small tables and on those with odd rows."""

import re
from collections import defaultdict
from itertools import accumulate, combinations, product
from statistics import median

import pytest
from pyspark.sql import functions as F

from effort_ledger.functions.text import WHITESPACE_CHARS
from effort_ledger.operators import analytics, headers, suggestions
from effort_ledger.operators.ordering import running_totals
from effort_ledger.plans import jobs
from effort_ledger.plans import queries as q
from effort_ledger.plans.import_run import ImportRun
from effort_ledger.sources.tables import Inputs
from tests.compare import bag_difference

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(params=FOLDERS)
def run(request, spark, data_root):
    folder = f"{data_root}/{request.param}"
    return folder, ImportRun(Inputs.load(spark, folder))


def same(found, wanted):
    difference = bag_difference([tuple(row) for row in found.collect()], wanted)
    assert not difference, difference


def test_budget_periods(spark, run):
    folder, pipe = run
    received = {row.file_seq: row.received_at.strftime("%Y-%m") for row in pipe.manifest.collect()}
    given = defaultdict(dict)
    for row in sorted(pipe.normalised_budgets.collect(), key=lambda row: row.row_no):
        given[row.ticket_id][row.file_seq] = row.budget_hours
    booked = defaultdict(lambda: defaultdict(float))
    for row in pipe.inputs.ledger_bookings.where("month is not null").collect():
        booked[row.ticket_id][row.month] += row.hours or 0.0
    wanted = []
    for ticket in pipe.inputs.ledger_tickets.collect():
        budgets, hours = given[ticket.ticket_id], booked[ticket.ticket_id]
        periods, total = {}, 0.0
        for month in sorted({"", *hours, *(received[file_seq] for file_seq in budgets)}):
            file_seq = max((f for f in budgets if received[f] <= month), default=None)
            total += hours.get(month, 0.0)
            so_far = periods.get(file_seq, (0.0, 0.0))[0]
            periods[file_seq] = (so_far + hours.get(month, 0.0), total)
        for file_seq, (period, up_to) in periods.items():
            budget = ticket.budget_hours if file_seq is None else budgets[file_seq]
            wanted.append((ticket.ticket_id, file_seq, received.get(file_seq), budget, period, up_to,
                           budget - up_to))
    same(q.budget_periods(spark, folder), wanted)


def test_explain_report_changes(spark, run):
    """Import file after file onto lists, and note what each does to every ticket."""
    folder, pipe = run
    stored = [tuple(row) for row in pipe.inputs.ledger_bookings.collect()]
    budget = {row.ticket_id: row.budget_hours for row in pipe.inputs.ledger_tickets.collect()}
    before = {row.ticket_id: row.remaining_hours for row in q.variance_report(spark, folder).collect()}
    changes = defaultdict(lambda: [0.0, 0.0, 0.0])
    clean = defaultdict(list)
    for row in sorted(map(tuple, pipe.clean_bookings.collect()), key=lambda row: row[4:]):
        clean[row[4]].append(row)
    for file_seq, rows in sorted(clean.items()):
        for row in stored:
            if row[2] == rows[0][2]:
                changes[row[0], file_seq][1] += row[3] or 0.0
        stored = [row for row in stored if row[2] != rows[0][2]] + rows
        for row in rows:
            changes[row[0], file_seq][0] += row[3] or 0.0
            changes[row[0], file_seq][2] -= budget.get(row[0], 0.0)
            budget[row[0]] = 0.0
    for row in sorted(pipe.normalised_budgets.collect(), key=lambda row: row[:2]):
        if row.ticket_id in budget:
            changes[row.ticket_id, row.file_seq][2] += row.budget_hours - budget[row.ticket_id]
            budget[row.ticket_id] = row.budget_hours
    found = q.explain_report_changes(spark, folder)
    same(found, [(*key, *parts, parts[2] - parts[0] + parts[1]) for key, parts in changes.items()])
    moved = {row[0]: row[1] for row in found.groupBy("ticket_id").agg(F.sum("remaining_change")).collect()}
    for row in pipe.refreshed_report.collect():
        if row.ticket_id in before:
            change = (row.remaining_hours or 0.0) - (before[row.ticket_id] or 0.0)
            assert row.remaining_hours is None or before[row.ticket_id] is None or \
                abs(moved.get(row.ticket_id, 0.0) - change) < 1e-6


def test_forecast_project_hours(spark, run):
    folder, pipe = run
    number = lambda month: int(month[:4]) * 12 + int(month[5:]) - 1
    hours = defaultdict(lambda: defaultdict(float))
    for row in pipe.inputs.ledger_bookings.where("month is not null").collect():
        hours[row.ticket_id.split("-")[0]][number(row.month)] += row.hours or 0.0
    last, wanted = max(max(months) for months in hours.values()), []
    for project, months in hours.items():
        level, trend = months[min(months)], 0.0
        for month in range(min(months) + 1, last + 1):
            before, level = level, 0.3 * months.get(month, 0.0) + 0.7 * (level + trend)
            trend = 0.1 * (level - before) + 0.9 * trend
        for ahead in (1, 2, 3):
            year, month = divmod(last + ahead, 12)
            wanted.append((project, f"{year}-{month + 1:02d}", level + ahead * trend))
    same(q.forecast_project_hours(spark, folder), wanted)


def test_forecast_leaves_out_odd_months(spark):
    bookings = spark.createDataFrame(
        [("A-1", "2020-01", 4.0), ("A-2", "2020-03", None), ("A-1", "2020-13", 9.0), ("A-1", "soon", 9.0),
         ("B-1", None, 1.0)], "ticket_id string, month string, hours double")
    found = analytics.forecast_project_hours(bookings, horizon=1).collect()
    assert [(row.project, row.month) for row in found] == [("A", "2020-04")]


def edit_distance(a, b):
    a, b = (re.sub("[A-Z]", lambda letter: letter[0].lower(), text) for text in (a, b))
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            above, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, above + (x != y))
    return row[-1]


def best_mapping(given, kind):
    """Try every use of the headers for either set of names."""
    ways = []
    for rank, names in enumerate(headers.EXPECTED[kind]):
        for chosen in product([at for at, text in enumerate(given) if text is not None] + [99],
                              repeat=len(names)):
            used = [at for at in chosen if at != 99]
            if len(set(used)) == len(used):
                costs = [len(name) if at == 99 else edit_distance(given[at], name)
                         for at, name in zip(chosen, names)]
                ways.append((sum(costs), rank, chosen, costs, names))
    _, _, chosen, costs, names = min(ways)
    return [(name, None if at == 99 else given[at], cost) for name, at, cost in zip(names, chosen, costs)]


def test_propose_header_mapping(spark):
    """Header rows are made up for the test."""
    hours = "Geleistete\nStunden"
    rows = [("timesheet", ["Tag", "Hinweise", hours.upper()]), ("timesheet", None), ("timesheet", []),
            ("timesheet", [None, "datum", "Datum", "Datum ", None]), ("timesheet", ["a"] * 7),
            ("timesheet", ["Ticket", "Hinweis ", "Date", "Stunden"]), ("budget", ["Jira", "OTRS", "Angebot"]),
            ("budget", ["Ticketnummer", "Kalkuliert", "JIRA"]), ("budget", ["ä", "😀", "OTRS"]),
            ("budget", [None]), ("timesheet", ["Datum", hours, "Ticketnummer"])]
    sheet = "Themenliste + CRs"
    manifest = spark.createDataFrame(
        [(at, kind, sheet, given) for at, (kind, given) in enumerate(rows)],
        "file_seq long, file_kind string, sheet_name string, headers array<string>")
    wanted = [(at, *line) for at, (kind, given) in enumerate(rows[:-1])
              for line in best_mapping(given or [], kind)]
    same(headers.propose_header_mapping(manifest), wanted)


def words(text):
    return frozenset(word.lower() for word in re.findall(r"[^\W_]+", text or ""))


def test_compare_offers_with_experience(spark, run):
    folder, pipe = run
    spent = {row.ticket_id: row.spent_hours for row in q.spent_hours(spark, folder).collect()}
    tickets = [(row.ticket_id, words(row.description), spent.get(row.ticket_id) or 0.0)
               for row in pipe.inputs.ledger_tickets.collect()]
    topics = {row[:2]: row.topic for row in
              pipe.inputs.budget_rows.select("file_seq", "row_no", "topic").collect()}
    wanted = []
    for row in q.filter_nonzero_offers(spark, folder).collect():
        topic, own = topics[row[:2]], row.jira if row.jira is not None else row.otrs
        mine = words(topic)
        alike = [hours for ticket, others, hours in tickets if hours > 0 and ticket != own and mine
                 and others and len(mine & others) / len(mine | others) >= 0.5]
        middle, budget = median(alike) if alike else None, row.offered_days * 8
        wanted.append((*row[:2], topic, budget, len(alike), middle, budget / middle if middle else None))
    same(q.compare_offers_with_experience(spark, folder), wanted)


def test_experience_leaves_out_the_offers_own_ticket(spark):
    tickets = spark.createDataFrame([(f"T-{at}", "fix the login") for at in range(5)] + [("T-9", None)],
                                    "ticket_id string, description string")
    spent = spark.createDataFrame([(f"T-{at}", float(hours)) for at, hours in
                                   enumerate([8, 2, 2, 32, 0])], "ticket_id string, spent_hours double")
    rows = [(1, at, key, None, 1.0, "offer") for at, key in
            enumerate(["T-0", "T-1", "T-3", "T-4", "no", None])]
    amounts = spark.createDataFrame(
        rows, "file_seq long, row_no long, jira string, otrs string, amount double, layout string")
    topics = spark.createDataFrame([(1, at, "Login, fix the") for at in range(6)],
                                   "file_seq long, row_no long, topic string")
    found = suggestions.compare_offers_with_experience(amounts, topics, tickets, spent).orderBy("row_no")
    assert [(row.similar_tickets, row.median_hours) for row in found.collect()] == [
        (3, 2.0), (3, 8.0), (3, 2.0), (4, 5.0), (4, 5.0), (4, 5.0)]


def test_release_quarantined_budgets(spark, run, scratch):
    folder, pipe = run
    number = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?")
    known = {row.ticket_id for row in pipe.inputs.ledger_tickets.collect()}
    cells = {row[:2]: row for row in pipe.budget_cells.collect()}
    found, counted = [], [tuple(row) for row in pipe.normalised_budgets.collect()]
    for row in pipe.invalid_amounts.collect():
        cell = cells[row[:2]]
        text = row.amount_text.replace(",", ".").strip(WHITESPACE_CHARS)
        offer = cell.layout == "offer"
        key = (cell.jira if cell.jira is not None else cell.otrs) if offer else cell.ticket_key
        amount = float(text) * (8 if offer else 1) if number.fullmatch(text) else None
        problem = "unreadable" if amount is None else (
            "dropped" if offer and (amount == 0 or key is None) else None)
        found.append((*row, key, amount, problem))
        if not problem:
            counted.append((*row[:2], key, amount))
    last = {}
    for file_seq, row_no, key, amount in sorted(counted, key=lambda row: row[:2]):
        last[key] = (file_seq, row_no, amount)
    wanted = [(*row[:5], row[5] or ("unmatched" if row[3] not in known else
                                    "applied" if last[row[3]][:2] == row[:2] else "outdated"))
              for row in found]
    same(jobs.release_budgets_job(spark, pipe.inputs, scratch), wanted)
    wh = jobs.Warehouse(spark, scratch)
    same(wh.tickets.read(), [
        (row.ticket_id, row.description, last.get(row.ticket_id, (0, 0, row.budget_hours))[2])
        for row in pipe.inputs.ledger_tickets.collect()])
    same(wh.log("quarantine/amounts").read("file_seq long, row_no long, amount_text string"),
         [row[:3] for row in wanted if row[5] == "unreadable"])
    same(wh.log("rejects").read("file_seq long, row_no long, ticket_id string, budget_hours double"),
         [row for row in counted if row[2] not in known])


def test_repair_misread_tickets(spark, run, scratch):
    folder, pipe = run
    jobs.refresh_ledger_job(spark, pipe.inputs, scratch)
    wh = jobs.Warehouse(spark, scratch)
    before, budgets = wh.bookings.read().collect(), {row.ticket_id: row.budget_hours
                                                     for row in wh.tickets.read().collect()}
    spaces = re.compile(f"[{re.escape(WHITESPACE_CHARS)}]")
    meant = lambda ticket: spaces.split(ticket.lstrip(WHITESPACE_CHARS))[0]
    add = lambda hours: sum(hour for hour in hours if hour is not None) if any(
        hour is not None for hour in hours) else None
    moved, spent = defaultdict(list), defaultdict(list)
    for row in before:
        spent[meant(row.ticket_id)].append(row.hours)
        if spaces.search(row.ticket_id):
            moved[meant(row.ticket_id)].append(row.hours)
    wanted = []
    for ticket, hours in moved.items():
        total, budget = add(spent[ticket]), budgets.get(ticket, 0.0)
        wanted.append((ticket, len(hours), add(hours), total, budget,
                       None if total is None else budget - total))
    same(jobs.repair_tickets_job(spark, scratch), wanted)
    after = wh.bookings.read().collect()
    assert sorted(row[4:] for row in after) == sorted(row[4:] for row in before)
    joined = lambda row: "".join((row.ticket_id + (row.description or "")).split())
    assert sorted(map(joined, after)) == sorted(map(joined, before))
    tickets = [row.ticket_id for row in wh.tickets.read().collect()]
    assert len(set(tickets)) == len(tickets) and not any(map(spaces.search, tickets))
    assert {meant(ticket) for ticket in budgets} == set(tickets)
    assert jobs.repair_tickets_job(spark, scratch).count() == 0


def test_running_totals_in_ranges(spark):
    positions = [0, 1, 2, 3, 7, 8, 26, 27, 28, 80, 81, 400]
    rows = spark.createDataFrame([(at, at % 5, 0.5) for at in positions], "at long, n long, x double")
    wanted = list(zip(positions, accumulate(at % 5 for at in positions), accumulate([0.5] * 12), strict=True))
    for width in (3, 10, 1000):
        same(running_totals(rows, "at", ["n", "x"], last=400, width=width), wanted)


def test_short_texts_meet_only_similar_ones(spark):
    """All sets of four out of twelve words: few pairs are compared that are not similar."""
    sets = spark.createDataFrame([(list(words),) for words in combinations("abcdefghijkl", 4)],
                                 "words array<string>")
    texts = sets.withColumn("ordered", F.col("words"))
    left, right = (suggestions._meeting_points(texts, 0.5, *sizes).where("topic_size = text_size")
                   for sizes in (("topic_size", "text_size"), ("text_size", "topic_size")))
    met = left.join(right.select("code", "topic_size", "text_size"), ["code", "topic_size", "text_size"])
    similar = 495 * (1 + 4 * 8)  # the same words, or all but one
    assert similar <= met.count() <= 1.2 * similar
