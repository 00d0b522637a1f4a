"""What document filters remove alone, in every order and on average over all orders.

Filters overlap, so what one removes depends on those before it. The table counts documents by
the set of filters that they fail. From that follows what each coalition of filters removes, and
every step of every order is the difference of two coalitions. The Shapley values, each filter's
fair share of all removals, solve a least-squares problem over the coalitions: kernel weights, and
the shares must add up to what all filters remove together. It is solved in rational numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from fractions import Fraction
from functools import lru_cache
from itertools import permutations
from math import comb, factorial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effort_ledger.llm.frames import rank_of, staged, text_bytes

#: Few words; many repeated words; many capitals; signs of markup or code; copy of another text.
FILTERS = "ABCDE"
FEW_WORDS = 200
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_LATER_BYTES = bytes(range(0x80, 0xC0))  # all but the first byte of a UTF-8 character
_SIGNS = b"#$%&*|"
_COPY = 1 << FILTERS.index("E")

_COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
_STEPS = pa.schema([("part", pa.string()), ("filter_order", pa.string()), ("step", pa.int32()),
                    *((name, pa.int64()) for name in _COUNTS)])


def failed_filters(text: bytes) -> int:
    """The filters A to D that a text fails, one bit each."""
    words = text.split()
    characters = len(text.translate(None, _LATER_BYTES))
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    fails = (len(words) < FEW_WORDS, 100 * len(set(words)) < 50 * len(words),
             100 * capitals > 2 * characters, any(sign in text for sign in _SIGNS))
    return sum(1 << at for at, failed in enumerate(fails) if failed)


def _inspect(texts: pa.Array) -> pa.Array:
    failed, digests = [], []
    for data in text_bytes(texts):
        text = data.tobytes()
        failed.append(failed_filters(text))
        digests.append(hashlib.sha256(text).digest())
    return pa.StructArray.from_arrays([pa.array(failed, pa.int32()), pa.array(digests, pa.binary())],
                                      ["failed", "digest"])


@lru_cache(maxsize=None)
def shapley_weights(filters: int) -> list[list[Fraction]]:
    """Per filter, the weight of each coalition's value in its Shapley value.

    The normal equations of the constrained least squares are solved once for a value of 1 of each
    coalition. Coalitions are bit sets; the last column of the equations is the multiplier.
    """
    everyone = (1 << filters) - 1
    rows = [[Fraction(0)] * (filters + 1 + everyone + 1) for _ in range(filters + 1)]
    for coalition in range(1, everyone):
        size = coalition.bit_count()
        weight = Fraction(filters - 1, comb(filters, size) * size * (filters - size))
        members = [at for at in range(filters) if coalition >> at & 1]
        for row in members:
            for column in members:
                rows[row][column] += weight
            rows[row][filters + 1 + coalition] += weight
            rows[row][filters + 1] -= weight  # values count from that of no filter
    for at in range(filters):
        rows[at][filters] = rows[filters][at] = Fraction(1)
    rows[filters][filters + 1 + everyone] += 1
    rows[filters][filters + 1] -= 1
    for at in range(filters + 1):
        pivot = next(row for row in range(at, filters + 1) if rows[row][at])
        rows[at], rows[pivot] = rows[pivot], rows[at]
        rows[at] = [value / rows[at][at] for value in rows[at]]
        for row in range(filters + 1):
            if row != at and rows[row][at]:
                factor = rows[row][at]
                rows[row] = [a - factor * b for a, b in zip(rows[row], rows[at], strict=True)]
    return [row[filters + 1:] for row in rows[:filters]]


def audit_orders(counts: dict[int, tuple[int, int, int]], names: str = FILTERS) -> Iterator[tuple]:
    """Every step of every order of the filters: filter_order, step and the counts of ``_COUNTS``.

    ``counts`` has, per set of failed filters, the documents, the good and the toxic ones.
    """
    size, everyone = len(names), (1 << len(names)) - 1
    removed = [tuple(map(sum, zip((0, 0, 0), *(found for failed, found in counts.items()
                                              if failed & coalition), strict=True)))
               for coalition in range(everyone + 1)]
    total = sum(found[0] for found in counts.values())
    shares = [int(factorial(size) * sum(weight * gone[0] for weight, gone
                                        in zip(weights, removed, strict=True)))
              for weights in shapley_weights(size)]
    for order in permutations(range(size)):
        before = 0
        for step, at in enumerate(order, 1):
            after = before | 1 << at
            here, good, toxic = (a - b for a, b in zip(removed[after], removed[before], strict=True))
            yield ("".join(names[i] for i in order), step, total - removed[after][0], here,
                   removed[1 << at][0] - here, removed[everyone][0] - removed[everyone ^ 1 << at][0],
                   good, toxic, shares[at])
            before = after


def _audit_part(key: tuple, table: pa.Table) -> pa.Table:
    counts = {row["failed"]: (row["n"], row["good"], row["toxic"]) for row in table.to_pylist()}
    columns = zip(*audit_orders(counts), strict=True)
    part = [key[0].as_py()] * (factorial(len(FILTERS)) * len(FILTERS))
    return pa.table([part, *map(list, columns)], schema=_STEPS)


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Audit the five filters on ``docs`` (doc_id, text, source): per part, which is a source,
    every step of all 120 orders.

    kept counts the documents after a step, removed those it removes. redundant ones fail its
    filter, but went before; unique_fails fail no other filter. good_lost and toxic_lost count
    removed documents with quality = 1 and toxic = 1 in ``labels`` (doc_id, quality, toxic).
    shapley is what the filter removes in all 120 orders together.

    A null text counts as empty, a null source as the empty part. Of equal texts, those with the
    smallest doc_id are the original and all others copies; rows without doc_id come last. Of
    repeated labels one is enough. Other columns are ignored; an empty table has no parts.
    """
    inspect = F.arrow_udf(_inspect, "failed int, digest binary").asNondeterministic()
    found = staged(docs.select("doc_id", rank_of(F.col("doc_id")).alias("rank"),
                               F.coalesce("source", F.lit("")).alias("part"),
                               inspect("text").alias("found"))
                   .select("doc_id", "rank", "part", "found.*"), "filter_audit")
    originals = (found.groupBy("digest").agg(F.min("rank").alias("rank"))
                 .withColumn("is_original", F.lit(True)))
    known = labels.where("quality = 1 or toxic = 1").groupBy("doc_id").agg(
        F.max(F.expr("cast(quality <=> 1 as long)")).alias("good"),
        F.max(F.expr("cast(toxic <=> 1 as long)")).alias("toxic"))
    # Joined by text and id together, so that no task gets all copies of one text.
    failed = F.col("failed") + F.when(F.col("is_original"), 0).otherwise(_COPY)
    counts = (found.join(originals, ["digest", "rank"], "left").join(known, "doc_id", "left")
              .groupBy("part", failed.alias("failed"))
              .agg(F.count("*").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"),
                   F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")))
    return counts.groupBy("part").applyInArrow(_audit_part, "part string, filter_order string, "
                                               "step int, " + ", ".join(f"{n} long" for n in _COUNTS))
