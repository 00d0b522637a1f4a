"""Proposals for workbooks whose headers are not the expected ones.

Every expected name gets the header that is closest to it, so that each header is used once and all
names together are as close as possible: a best assignment by edit distance.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from effort_ledger.operators.validation import (
    BUDGET, BUDGET_SHEET, DATE_HEADER, HOURS_HEADER, OFFER_AMOUNT_HEADER, OFFER_KEY_HEADERS,
    PLAIN_AMOUNT_HEADER, PLAIN_KEY_HEADER, REMARK_HEADER, TICKET_HEADER, TIMESHEET,
    budget_headers_ok, timesheet_headers_ok)

#: The sets of names that make a workbook valid; the first is preferred.
EXPECTED = {
    TIMESHEET: ((DATE_HEADER, HOURS_HEADER, TICKET_HEADER), (DATE_HEADER, HOURS_HEADER, REMARK_HEADER)),
    BUDGET: ((OFFER_AMOUNT_HEADER, *OFFER_KEY_HEADERS), (PLAIN_KEY_HEADER, PLAIN_AMOUNT_HEADER)),
}
#: The position of a name that no header serves: behind all headers.
_NONE = (1 << 31) - 1


def _fold_case(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _choices(given: Column, name: str, most: int) -> Column:
    """The headers closest to ``name``, at most ``most``, and the choice of none, each with its
    distance and position."""
    costs = F.transform(given, lambda header: F.struct(
        F.levenshtein(_fold_case(header["text"]), _fold_case(F.lit(name))).alias("distance"),
        header["at"].alias("at")))
    none = F.struct(F.lit(len(name)).alias("distance"), F.lit(_NONE).alias("at"))
    return F.concat(F.slice(F.array_sort(costs), 1, most), F.array(none))


def _extended(ways: Column, choices: Column) -> Column:
    """Every way to serve one more name with a header that is still free."""
    def extend(way: Column) -> Column:
        free = F.filter(choices, lambda choice: (choice["at"] == _NONE)
                        | ~F.array_contains(way["positions"], choice["at"]))
        return F.transform(free, lambda choice: F.struct(
            (way["total"] + choice["distance"]).alias("total"),
            F.concat(way["positions"], F.array(choice["at"])).alias("positions"),
            F.concat(way["distances"], F.array(choice["distance"])).alias("distances")))
    return F.flatten(F.transform(ways, extend))


def _assignment(headers: Column, names: tuple[str, ...], rank: int) -> Column:
    """The best use of ``headers`` for ``names``: total distance, rank, then per name the position
    of its header and the distance. Structs compare in this order, so that ties are decided, too.

    Of n names, one needs no more than its n closest headers: the others can take all but one.
    """
    given = F.filter(F.transform(headers, lambda text, at: F.struct(at.alias("at"), text.alias("text"))),
                     lambda header: header["text"].isNotNull())
    none = F.array().cast("array<int>")
    ways = F.array(F.struct(F.lit(0).alias("total"), none.alias("positions"), none.alias("distances")))
    for name in names:
        ways = _extended(ways, _choices(given, name, len(names)))
    return F.array_min(F.transform(ways, lambda way: F.struct(
        way["total"].alias("total"), F.lit(rank).alias("rank"), way["positions"].alias("positions"),
        way["distances"].alias("distances"))))


def propose_header_mapping(manifest: DataFrame) -> DataFrame:
    """Per workbook that lacks expected headers, and per expected name, the header that most likely
    stands for it, with the edit distance between them. The case of A to Z does not count."""
    sheet_ok = F.coalesce(F.col("sheet_name") == BUDGET_SHEET, F.lit(False))
    lacking = {TIMESHEET: ~timesheet_headers_ok(), BUDGET: sheet_ok & ~budget_headers_ok()}
    headers = F.coalesce("headers", F.array().cast("array<string>"))
    proposals = []
    for kind, sets in EXPECTED.items():
        files = manifest.where((F.col("file_kind") == kind) & lacking[kind])
        best = F.array_min(F.array(*[_assignment(F.col("headers"), names, rank)
                                     for rank, names in enumerate(sets)]))
        names = F.array(*[F.array(*map(F.lit, expected)) for expected in sets])
        found = (files.select("file_seq", headers.alias("headers"))
                 .select("file_seq", "headers", best.alias("best"))
                 .select("file_seq", "headers", F.inline(F.arrays_zip(
                     names[F.col("best.rank")].alias("expected"), F.col("best.positions"),
                     F.col("best.distances")))))
        proposals.append(found.toDF("file_seq", "headers", "expected", "at", "distance"))
    return proposals[0].unionByName(proposals[1]).select(
        "file_seq", "expected", F.get("headers", F.col("at")).alias("header"), "distance")
