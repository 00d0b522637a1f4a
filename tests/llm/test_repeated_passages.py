"""Removal of repeated passages against a dictionary of all windows."""

import random

import pytest

from effort_ledger.llm.repeated_passages import remove_repeated_passages
from tests.llm import plain


def made_up_texts() -> dict[int, str | None]:
    draw = random.Random(2)
    fresh = lambda size: [f"w{draw.randrange(10**6)}" for _ in range(size)]
    shared = [fresh(size) for size in (11, 12, 13, 40, 90)]
    texts: dict[int, str | None] = {}
    for doc_id in range(1, 80):
        words = fresh(draw.randrange(30))
        for passage in draw.sample(shared, draw.randrange(4)):
            start = draw.randrange(3)
            words += passage[start:] + fresh(draw.randrange(9))
        texts[doc_id] = "\n ".join(words)
    texts |= {90: None, 91: "", 92: "a " * 60, 93: "a " * 70, 94: texts[5], 95: "é ß " * 30}
    return texts


@pytest.mark.parametrize("cells", [1 << 20, 32])
def test_words_of_earlier_windows_go(spark, cells):
    """A sketch of 32 cells overestimates nearly every count; the result stays the same."""
    texts = made_up_texts()
    docs = spark.createDataFrame([(text, doc_id, "x", 1.5) for doc_id, text in texts.items()],
                                 "text string, doc_id long, n_words string, start double")
    rows = remove_repeated_passages(docs, window=12, sketch_cells=cells).collect()
    found = {row["doc_id"]: (row["n_words"], row["n_removed"], row["text"].split()) for row in rows}
    for doc_id, (count, left) in plain.without_repeats(texts, 12).items():
        words, removed, text = found[doc_id]
        assert (words, removed) == (count, count - len(left)), doc_id
        assert " ".join(text).split() == " ".join(left).split(), doc_id
    assert sum(removed for _, removed, _ in found.values()) > 500


def test_rows_without_id_come_last_and_equal_ids_spare_each_other(spark):
    text = " ".join(f"w{at}" for at in range(20))
    docs = spark.createDataFrame([(None, text), (3, text), (3, text + " end"), (4, text + " tail")],
                                 "doc_id long, text string")
    found = {(row["doc_id"], row["text"], row["n_removed"])
             for row in remove_repeated_passages(docs, window=12).collect()}
    assert found == {(None, "", 20), (3, text, 0), (3, text + " end", 0), (4, "tail", 20)}


def test_every_occurrence_in_the_first_holder_loses_what_is_repeated(spark):
    """The runs at the edges of the shared passages are partly new, and occur several times."""
    draw = random.Random(4)
    fresh = lambda size: " ".join(f"w{draw.randrange(10**6)}" for _ in range(size))
    rows, expected = [], []
    for at in range(0, 60, 3):
        shared, before, after = fresh(20), fresh(15), fresh(15)
        around = f"{before} {shared} {after} "
        rows += [(at, shared), (at + 1, around * 3)]
        expected += [(at, shared), (at + 1, " ".join([before, after] * 3))]
        for doc_id in (at + 2, None):
            shared, before, after = fresh(20), fresh(15), fresh(15)
            rows += [(at, shared)] + [(doc_id, f"{before} {shared} {after} {end}") for end in "xyz"]
            expected += [(at, shared)] + [(doc_id, f"{before} {after} {end}") for end in "xyz"]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = [(row["doc_id"], " ".join(row["text"].split()))
             for row in remove_repeated_passages(docs, window=12).collect()]
    assert sorted(map(repr, found)) == sorted(map(repr, expected))
