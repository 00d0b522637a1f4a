"""Budget amounts: cells arrive as text and are read as numbers, missing, or invalid."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from effort_ledger.functions.text import strip_whitespace

# Cell texts a spreadsheet reader treats as a missing value; compared after trimming.
MISSING_TOKENS = ("#N/A", "#NA", "N/A", "NA", "NULL", "NaN", "n/a", "nan", "null", "<NA>")

# A decimal number with a point as decimal mark, optional sign and optional exponent.
DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def trimmed(cell: Column) -> Column:
    return strip_whitespace(cell)


def is_missing_amount(cell: Column) -> Column:
    t = trimmed(cell)
    return cell.isNull() | (t == "") | t.isin(*MISSING_TOKENS)


def is_numeric_amount(cell: Column) -> Column:
    return F.coalesce(trimmed(cell).rlike(DECIMAL_NUMBER), F.lit(False))


def is_invalid_amount(cell: Column) -> Column:
    """Text that is neither missing nor a number, such as ``1,5`` or ``tbd``."""
    return ~is_missing_amount(cell) & ~is_numeric_amount(cell)


def amount_value(cell: Column) -> Column:
    """The number in the cell, 0 for a missing cell, null for an invalid one."""
    return (
        F.when(is_missing_amount(cell), F.lit(0.0))
        .when(is_numeric_amount(cell), trimmed(cell).cast("double"))
    )
