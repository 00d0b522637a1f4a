"""Column functions against plain Python on small hand-made and generated rows."""

import datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from effort_ledger.functions import amounts, dates, labels, text


def one_col(spark, values, fn, schema="s string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(fn(F.col("s"))).collect()]


def py_clean(label):
    s = label.strip().replace("  ", " ")
    head, sep, tail = s.partition(" ")
    return head.replace(":", ""), (tail if sep else None)


ODD_LABELS = [
    "BAB-1: Login page", "BAB-1  Login fix ", "AARE-2:   Search\t", "BAB-3", " BAB-4 Indented",
    "BAB:-6: Note: x", "BAB-7\tTab only", "　BAB-8 ideographic　", "BAB-9 nbsp ",
    "BAB-10 ​zero width", "BAB-11     five", "BAB-12 multi\nline\n", "\x1cBAB-13\x1f", "",
    "BABY-14 x", "BAB-15 Ümlaut äöü",
]


def test_label_cleaning_matches_python(spark):
    df = spark.createDataFrame([(v,) for v in ODD_LABELS], "s string")
    clean = labels.normalise_label(F.col("s"))
    rows = df.select(labels.label_ticket_id(clean), labels.label_description(clean)).collect()
    assert [tuple(r) for r in rows] == [py_clean(v) for v in ODD_LABELS]


def test_strip_matches_python_whitespace(spark):
    every_space = "".join(chr(c) for c in range(0x3100) if chr(c).isspace())
    assert len(every_space) == 29
    assert set(text.WHITESPACE_CHARS) == set(every_space)
    values = [every_space + "x" + every_space, "​x​", "a b"]
    assert one_col(spark, values, text.strip_whitespace) == [v.strip() for v in values]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("AB :-\t 　x1")), max_size=12),
                min_size=1, max_size=20))
def test_label_cleaning_property(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    clean = labels.normalise_label(F.col("s"))
    rows = df.select(labels.label_ticket_id(clean), labels.label_description(clean)).collect()
    assert [tuple(r) for r in rows] == [py_clean(v) for v in values]


def test_double_spaces_single_pass(spark):
    values = ["a" + " " * n + "b" for n in range(1, 7)]
    got = one_col(spark, values, labels.replace_double_spaces)
    assert [len(g) - 2 for g in got] == [n - n // 2 for n in range(1, 7)]


def test_prefix_is_case_sensitive_and_raw(spark):
    values = ["BAB-1", "AARE-2", "bab-3", " BAB-4", "\tAARE-5", "BABY-6", None, "Meeting"]
    assert one_col(spark, values, labels.has_ticket_prefix) == [
        True, True, False, False, False, True, False, False]


def test_dates(spark):
    values = ["1.2.2019", "01.02.2019", "31.02.2019", "29.2.2020", "29.2.2019", "2019-05-07",
              " 1.2.2019", "1.2.2019 ", "01.02.2019\n", "", None, "n/a", "1.2.19", "001.2.2019"]
    got = one_col(spark, values, dates.parse_day_month_year)
    d = datetime.date
    assert got == [d(2019, 2, 1), d(2019, 2, 1), None, d(2020, 2, 29), None, None,
                   None, None, None, None, None, None, None, None]
    bad = one_col(spark, values, dates.is_bad_date)
    assert bad == [False, False, True, False, True, True, True, True, True, False, False, True,
                   True, True]


def test_previous_month(spark):
    assert one_col(spark, ["2019-01", "2019-03", "2020-12"], dates.previous_month) == [
        "2018-12", "2019-02", "2020-11"]


def test_amounts(spark):
    values = ["2.0", "16", " 3.5 ", "", None, "n/a", "NA", "-", "tbd", "1,5", "0", "-2.5",
              "NaN", "<NA>", "1e2", ".5", "5."]
    got = one_col(spark, values, amounts.amount_value)
    assert got == [2.0, 16.0, 3.5, 0.0, 0.0, 0.0, 0.0, None, None, None, 0.0, -2.5, 0.0, 0.0,
                   100.0, 0.5, 5.0]
    invalid = one_col(spark, values, amounts.is_invalid_amount)
    assert invalid == [v is None and False or (g is None) for v, g in zip(values, got)]


def test_project_of(spark):
    assert one_col(spark, ["BAB-1", "BABY-2", "AARE", "X-Y-Z"], labels.project_of) == [
        "BAB", "BABY", "AARE", "X"]
