"""The mix meets its targets, repeats, and stays within its limits."""

import random
from collections import defaultdict

import pytest

from effort_ledger.llm.mixing import mix_sources, settle, take_mix


def test_settling_keeps_both_totals():
    draw = random.Random(8)
    sizes = [draw.randrange(1, 500) for _ in range(400)]
    settled = settle(sizes, [0.3] * 400, draw)
    assert sum(0 < chance < 1 for chance in settled) <= 2
    assert sum(settled) == pytest.approx(120)
    assert sum(s * c for s, c in zip(sizes, settled, strict=True)) == pytest.approx(0.3 * sum(sizes))


def test_sources_reach_their_targets(spark):
    draw = random.Random(9)
    rows = [(at, "w " * draw.randrange(1, 80), draw.choice(["a", "b", "b", "b", None]), 7)
            for at in range(2000)]
    rows += [(5000, None, "b", 7), (None, "w w w", "a", 7), (1, rows[1][1], rows[1][2], 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies int")
    mix = mix_sources(docs, weights=(5, 2, 1), total_share=1.5, most_repeats=2)
    found = mix.collect()
    assert len(found) == len(rows)
    assert sorted(map(repr, found)) == sorted(map(repr, mix_sources(docs).collect()))
    taken, target, size = defaultdict(int), {}, defaultdict(int)
    for row in found:
        assert 0 <= row["copies"] <= 2
        taken[row["source"]] += row["copies"] * row["size"]
        size[row["source"]] += row["size"]
        target[row["source"]] = row["target"]
    total = 1.5 * sum(size.values())
    # "a" weighs most but holds little: it stops at twice its size, the rest goes 2 to 1.
    assert target["a"] == 2 * size["a"]
    rest = {"b": (total - target["a"]) * 2 / 3, None: (total - target["a"]) / 3}
    assert {name: target[name] for name in rest} == pytest.approx(rest)
    for source, words in taken.items():
        assert abs(words - target[source]) <= 80
    words = sum((row["text"] or "").count("w") for row in take_mix(docs, mix).collect())
    assert words == sum(taken.values())


def test_equal_rows_are_drawn_one_by_one(spark, monkeypatch):
    """Most rows of a source are the same text without an id; it still reaches its target."""
    monkeypatch.setattr("effort_ledger.llm.mixing.CHUNK_ROWS", 100)
    rows = [(None, "five words in every row", "a")] * 900 + [(at, "w " * (at % 9), "b") for at in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixes = [mix_sources(docs.repartition(parts), weights=(1, 2), total_share=0.7) for parts in (3, 8)]
    first, second = (sorted(map(repr, mix.collect())) for mix in mixes)
    assert first == second
    for source in "ab":
        found = [row for row in mixes[0].collect() if row["source"] == source]
        taken = sum(row["copies"] * row["size"] for row in found)
        assert abs(taken - found[0]["target"]) <= 9
    kept = take_mix(docs, mixes[0]).groupBy("source").count().collect()
    assert {row["source"]: row["count"] for row in kept} == {
        source: sum(row["copies"] for row in mixes[0].collect() if row["source"] == source)
        for source in "ab"}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert take_mix(docs, mix_sources(docs)).collect() == []
