"""Sketch-based queries against exact brute force, and the skew-safe previous-row lookup."""

import math
import random
from collections import Counter, defaultdict

import pandas as pd

from effort_ledger.operators import analytics
from effort_ledger.operators.ordering import previous_value
from effort_ledger.sources.tables import Inputs


def ledger(spark, data_root, name):
    return Inputs.load(spark, f"{data_root}/{name}").ledger_bookings


def test_approx_tickets_per_month(spark, data_root):
    bookings = ledger(spark, data_root, "odd")
    exact = defaultdict(set)
    for r in bookings.select("month", "ticket_id").collect():
        exact[r.month].add(r.ticket_id)
    got = {r.month: r.tickets for r in analytics.approx_tickets_per_month(bookings).collect()}
    assert set(got) == set(exact)
    for month, ids in exact.items():
        n = len(ids)
        if n <= 100:
            assert got[month] == n
        else:
            assert abs(got[month] - n) <= round(0.05 * n)


def test_approx_hours_quantiles(spark, data_root):
    bookings = ledger(spark, data_root, "odd")
    values = defaultdict(list)
    for r in bookings.select("ticket_id", "hours").collect():
        if r.hours is not None:
            values[r.ticket_id].append(r.hours)
    got = {r.ticket_id: r for r in analytics.approx_hours_quantiles(bookings).collect()}
    assert set(got) == set(values)
    for ticket, hours in values.items():
        hours.sort()
        n = len(hours)
        assert got[ticket].n == n
        slack = max(1, math.floor(0.01 * n))
        for q, value in ((0.5, got[ticket].p50_hours), (0.9, got[ticket].p90_hours)):
            pos = math.ceil(q * n)
            window = hours[max(0, pos - 1 - slack): pos + slack]
            assert value in window


def test_frequent_tickets(spark, data_root):
    bookings = ledger(spark, data_root, "odd")
    counts = Counter(r.ticket_id for r in bookings.select("ticket_id").collect())
    total = sum(counts.values())
    got = {r.ticket_id: r.bookings for r in analytics.frequent_tickets(bookings, 0.01).collect()}
    for ticket, n in counts.items():
        if n > 0.01 * total:
            assert ticket in got
        if n < 0.009 * total:
            assert ticket not in got
    for ticket, est in got.items():
        assert counts[ticket] - 0.001 * total <= est <= counts[ticket]


def test_previous_value_matches_pandas_with_hot_key(spark):
    rng = random.Random(7)
    rows = []
    for file_seq in range(1, 6):
        for row_no in range(1, 400):
            key = "HOT" if rng.random() < 0.6 else rng.choice(["A", "B", "C", None])
            rows.append((key, file_seq, row_no, float(rng.randint(-3, 9))))
    df = spark.createDataFrame(rows, "k string, file_seq long, row_no long, v double")
    got = previous_value(df, "k", "v", "prev", chunk=16).toPandas()
    pdf = pd.DataFrame(rows, columns=["k", "file_seq", "row_no", "v"])
    pdf = pdf.sort_values(["file_seq", "row_no"])
    pdf["expected"] = pdf.groupby("k", dropna=False)["v"].shift(1)
    pdf["found"] = pdf.groupby("k", dropna=False).cumcount() > 0
    merged = got.merge(pdf, on=["file_seq", "row_no"])
    assert len(merged) == len(rows)
    assert (merged["prev_found"] == merged["found"]).all()
    same = (merged["prev"] == merged["expected"]) | (merged["prev"].isna() & merged["expected"].isna())
    assert same.all()
