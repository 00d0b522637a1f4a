"""Ticket labels: the prefix test and the cleaning that turns a label into id and description."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from effort_ledger.functions.text import strip_whitespace

# Label prefixes that mark a row as booked on a ticket; the test is case-sensitive.
TICKET_PREFIXES = ("BAB", "AARE")


def has_ticket_prefix(label: Column, prefixes: Sequence[str] = TICKET_PREFIXES) -> Column:
    """True when the raw label starts with one of ``prefixes``; null labels give false."""
    tests = [label.startswith(p) for p in prefixes]
    return F.coalesce(reduce(lambda a, b: a | b, tests), F.lit(False))


def replace_double_spaces(label: Column) -> Column:
    """Replace each non-overlapping pair of U+0020 by one, scanning once left to right."""
    return F.replace(label, F.lit("  "), F.lit(" "))


def normalise_label(label: Column) -> Column:
    """Strip white space at both ends, then halve runs of spaces in a single pass."""
    return replace_double_spaces(strip_whitespace(label))


def label_ticket_id(clean_label: Column) -> Column:
    """Text before the first space, with every colon removed; the whole label if no space."""
    return F.replace(F.substring_index(clean_label, " ", 1), F.lit(":"), F.lit(""))


def label_description(clean_label: Column) -> Column:
    """Text after the first space, unchanged; null when the label has no space."""
    pos = F.instr(clean_label, " ")
    return F.when(pos > 0, F.substr(clean_label, pos + 1))


def project_of(ticket_id: Column) -> Column:
    """The project part of an id: text before the first hyphen, the whole id if none."""
    return F.substring_index(ticket_id, "-", 1)
