"""Mix document sources to target sizes by balanced sampling with the cube method.

A source whose target is r times its size takes each of its documents floor(r) times for sure
and once more with probability r - floor(r). Drawing those extra copies one by one would miss
the target by chance. The cube method starts from the vector of all probabilities and moves it
in directions that change neither the expected number of documents nor the expected number of
words, until a coordinate reaches 0 or 1 and is settled. It works on chunks of a source in
parallel. At most two documents of a chunk stay open; those meet in the next, smaller level.
The last draw decides those left at the end. It can miss a source's target by one document, so
one more document of about that size is then taken or left out.
"""

from __future__ import annotations

import random
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from effort_ledger.llm.frames import (
    WORD_PATTERN, checkpointed, dealt, number_equal_rows, rank_of, staged)

CHUNK_ROWS = 4000
_CLOSE = 1e-9
#: What tells a row from all others: source, place, text, and its number among equal rows.
_ROW = ["number", "rank", "content", "copy"]
_OPEN_SCHEMA = "number long, rank long, content long, copy long, size long, chunk long, chance double"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: Sequence[float], total_share: float,
                   most_repeats: float) -> DataFrame:
    """One row per source: number, source, source_size, documents, target.

    Sources in code point order, null last, get the weights in turn. Together they aim at
    ``total_share`` times all sizes. No target exceeds ``most_repeats`` times its source's size;
    what one source cannot take goes to the others by weight.
    """
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    cycle = F.array(*[F.lit(float(weight)) for weight in weights])
    sources = checkpointed(
        sized.groupBy("source").agg(F.sum("size").alias("source_size"),
                                    F.count("*").alias("documents"))
        .withColumn("number", number)  # one row per source
        .withColumn("weight", F.get(cycle, (F.col("number") - 1) % len(weights)))
        .withColumn("most", F.col("source_size") * F.lit(float(most_repeats))))
    total = total_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    level, full = 0.0, F.lit(False)
    while True:
        taken, weight = sources.agg(
            F.coalesce(F.sum(F.when(full, F.col("most"))), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0))).first()
        if not weight or (total - taken) / weight <= level:
            break
        level = (total - taken) / weight
        full = F.col("weight") * level >= F.col("most")
    return sources.select("number", "source", "source_size", "documents",
                          F.least(F.col("most"), F.col("weight") * level).alias("target"))


def settle(sizes: list[int], chances: list[float], draw: random.Random) -> list[float]:
    """Move chances to 0 or 1, keeping their sum and their sum weighted by size. At most two
    stay open, fewer if sizes are equal."""
    chances = list(chances)
    waiting = iter([at for at, chance in enumerate(chances) if 0 < chance < 1])
    active: list[int] = []
    while True:
        while len(active) < 3 and (at := next(waiting, None)) is not None:
            active.append(at)
        if len(active) == 3:
            a, b, c = (sizes[at] for at in active)
            move = [c - b, a - c, b - a]
        else:
            move = [0] * len(active)
        if not any(move):
            if len(active) < 2 or len({sizes[at] for at in active}) > 1:
                return chances
            move = [1, -1, 0][: len(active)]
        steps = [(((1 - chances[at]) / m, chances[at] / m) if m > 0 else
                  (chances[at] / -m, (1 - chances[at]) / -m))
                 for at, m in zip(active, move, strict=True) if m]
        up, down = min(step[0] for step in steps), min(step[1] for step in steps)
        size = up if draw.random() * (up + down) < down else -down
        for at, m in zip(active, move, strict=True):
            chance = chances[at] + size * m
            chances[at] = 0.0 if chance < _CLOSE else 1.0 if chance > 1 - _CLOSE else chance
        active = [at for at in active if 0 < chances[at] < 1]


def _settle_chunk(seed: int, last: bool):
    def run(chunk: pd.DataFrame) -> pd.DataFrame:
        chunk = chunk.sort_values(["size", *_ROW], ascending=[False] + [True] * len(_ROW))
        draw = random.Random(f"{seed} {chunk['number'].iloc[0]} {chunk['chunk'].iloc[0]}")
        chances = settle(chunk["size"].tolist(), chunk["chance"].tolist(), draw)
        if last:
            chances = [float(chance > draw.random()) if 0 < chance < 1 else chance
                       for chance in chances]
        return chunk.assign(chance=chances)
    return run


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), total_share: float = 1.5,
                most_repeats: float = 2, seed: int = 1) -> DataFrame:
    """How often the mix takes each document: doc_id, content (hash of the text), source, size
    (words), source_size, target (words of its source in the mix) and copies.

    Reruns give the same mix. A null text has size 0, a null source is a source of its own. Rows
    without doc_id take part, and equal rows are drawn one by one. Texts of any length count whole. An
    empty table gives an empty mix.
    """
    sized = staged(dealt(docs.select(rank_of(F.col("doc_id")).alias("rank"), "doc_id", "source",
                                     F.xxhash64("text").alias("content"),
                                     word_count(F.col("text")).alias("size"))), "mixing")
    targets = source_targets(sized, weights, total_share, most_repeats)
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    known = (sized.join(F.broadcast(targets) if targets.count() < 100_000 else targets,
                        sized["source"].eqNullSafe(targets["source"])).drop(targets["source"])
             .withColumn("rate", rate).withColumn("sure", F.floor("rate").cast("long")))
    known = staged(number_equal_rows(known, _ROW[:3]), "mixing")
    chunks = F.ceil(F.col("documents") / CHUNK_ROWS)
    spread = F.xxhash64("rank", "content", "copy", F.lit(seed))
    still_open = (known.where("rate > sure")
                  .select(*_ROW, "size", F.pmod(spread, chunks).alias("chunk"),
                          (F.col("rate") - F.col("sure")).alias("chance")))
    most_chunks = targets.agg(F.max(F.ceil(F.col("documents") / CHUNK_ROWS))).first()[0] or 0
    extra = None
    while most_chunks:
        last = most_chunks == 1
        moved = staged(still_open.groupBy("number", "chunk")
                       .applyInPandas(_settle_chunk(seed, last), _OPEN_SCHEMA), "mixing")
        chosen = moved.where("chance = 1").select(*_ROW)
        extra = chosen if extra is None else extra.unionByName(chosen)
        if last:
            break
        most_chunks = -(-most_chunks // (CHUNK_ROWS // 2))
        still_open = moved.where("chance > 0 and chance < 1").withColumn(
            "chunk", F.pmod("chunk", F.lit(most_chunks)))
    columns = ["doc_id", "content", "source", "size", "source_size", "target"]
    if extra is None:
        return known.select(*columns, F.col("sure").alias("copies"))
    drawn = (known.join(extra.withColumn("drawn", F.lit(1)), _ROW, "left")
             .withColumn("drawn", F.coalesce("drawn", F.lit(0))))
    final = drawn.join(_corrections(drawn), _ROW, "left")
    return final.select(*columns, (F.col("sure") + F.col("drawn")
                                   + F.coalesce("change", F.lit(0))).alias("copies"))


def _corrections(drawn: DataFrame) -> DataFrame:
    """At most one document per source to take once more or once less: the one that brings the
    source nearest to its target."""
    taken = F.sum((F.col("sure") + F.col("drawn")) * F.col("size"))
    missed = checkpointed(drawn.groupBy("number").agg((taken - F.first("target")).alias("over")))
    rest = F.abs(F.col("size") - F.abs("over"))
    best = (drawn.where("rate > sure").join(missed, "number")
            .where("(over > 0) = (drawn = 1)").where(rest < F.abs("over"))
            .groupBy("number").agg(F.min(F.struct(rest.alias("rest"), *_ROW[1:], "drawn"))
                                   .alias("best")))
    return best.select("number", *[f"best.{name}" for name in _ROW[1:]],
                       (1 - 2 * F.col("best.drawn")).alias("change"))


def take_mix(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The rows of ``docs``, each as often as ``mix`` takes it.

    Rows with equal doc_id, text and source share what the mix takes of them.
    """
    keys = ["rank", "content", "origin"]
    origin = F.xxhash64("source").alias("origin")
    wanted = (mix.groupBy(rank_of(F.col("doc_id")).alias("rank"), "content", origin)
              .agg(F.sum("copies").alias("total"), F.count("*").alias("rows")).where("total > 0"))
    packed = docs.select(rank_of(F.col("doc_id")).alias("rank"),
                         F.xxhash64("text").alias("content"), origin, F.struct("*").alias("doc"))
    taken = packed.join(wanted, keys)
    equal = number_equal_rows(staged(dealt(taken.where("rows > 1")), "mixing"), keys)
    more = F.when(F.col("copy") < F.col("total") % F.col("rows"), 1).otherwise(0)
    times = F.floor(F.col("total") / F.col("rows")) + more
    every = (taken.where("rows = 1").select("doc", F.col("total").alias("times"))
             .unionByName(equal.select("doc", times.alias("times")).where("times > 0")))
    return every.select("doc", F.explode(F.sequence(F.lit(1).cast("long"), F.col("times")))
                        ).select("doc.*")
