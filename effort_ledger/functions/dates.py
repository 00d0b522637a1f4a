"""Booking dates written day.month.year, and the month text derived from them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One or two digit day and month, four digit year, nothing before or after.
DAY_MONTH_YEAR = r"^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}\z"


def parse_day_month_year(text: Column) -> Column:
    """The calendar date written in ``text``; null for null, empty or malformed text.

    Dates that do not exist (31.02.2019) give null, too.
    """
    return F.when(text.rlike(DAY_MONTH_YEAR), F.try_to_date(text, "d.M.yyyy"))


def month_text(date: Column) -> Column:
    """A date's month as ``yyyy-MM`` text."""
    return F.date_format(date, "yyyy-MM")


def utc_month(time: Column) -> Column:
    """The month of a timestamp in UTC, whatever the session's time zone."""
    return month_text(F.to_utc_timestamp(time, F.current_timezone()))


def is_month(text: Column) -> Column:
    """Whether a text is a ``yyyy-MM`` month; null is none."""
    return F.coalesce(text.rlike(r"^[0-9]{4}-(0[1-9]|1[0-2])\z"), F.lit(False))


def month_number(month: Column) -> Column:
    """A ``yyyy-MM`` month as a running number."""
    return F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 6, 2).cast("int") - 1


def month_of_number(number: Column) -> Column:
    """Inverse of :func:`month_number`."""
    return F.format_string("%04d-%02d", F.floor(number / 12).cast("int"), number % 12 + 1)


def is_blank_date(text: Column) -> Column:
    """Null or empty date cells: they give a null month but do not count as malformed."""
    return text.isNull() | (text == "")


def is_bad_date(text: Column) -> Column:
    """A date cell that holds text but no valid day.month.year date."""
    return ~is_blank_date(text) & parse_day_month_year(text).isNull()


def previous_month(month: Column) -> Column:
    """The calendar month before a ``yyyy-MM`` month, as ``yyyy-MM``."""
    first_day = F.to_date(F.concat(month, F.lit("-01")), "yyyy-MM-dd")
    return F.date_format(F.add_months(first_day, -1), "yyyy-MM")


def month_key(month: Column) -> Column:
    """``yyyy-MM`` as the integer yyyyMM, a fixed-width value that hash aggregates can carry."""
    return (F.substring(month, 1, 4).cast("int") * 100 + F.substring(month, 6, 2).cast("int"))


def month_from_key(key: Column) -> Column:
    """Inverse of :func:`month_key`."""
    return F.when(key.isNotNull(),
                  F.format_string("%04d-%02d", F.floor(key / 100).cast("int"), key % 100))
