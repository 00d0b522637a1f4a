"""Quality measures against plain counts, and the guarantee of the chosen cutoffs."""

import math
import random

from effort_ledger.llm.quality import certified, choose_cutoff, judge_quality
from tests.llm import plain


def test_measures(spark):
    texts = [None, "", "a b c d e f a b c d e", "x | y\nx | y\n\n \nz", "größe straße " * 9,
             "a b c d", "one two three four five six seven eight nine ten ## $1",
             "same line of words here\n" * 5]
    docs = spark.createDataFrame([(at, text, None) for at, text in enumerate(texts)],
                                 "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for row in judge_quality(docs, labels).collect():
        expected = plain.base_measures(texts[row["doc_id"]])
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"],
                row["n_repeat_words"]) == expected
        assert row["base_failed"] == (expected[0] < 10 or 100 * expected[4] > 20 * expected[0])
        assert row["kept"] == (not row["base_failed"])


def test_bound_is_the_exact_binomial_tail():
    for total, rejected in ((50, 0), (200, 3), (1000, 30), (1000, 39)):
        tail = sum(math.comb(total, k) * 0.05**k * 0.95 ** (total - k) for k in range(rejected + 1))
        assert certified(rejected, total, 0.05, 0.01) == (tail <= 0.01)
    assert not certified(0, 0, 0.05, 0.05)


def test_false_rejections_stay_within_the_risk():
    """Draw many labelled samples; a cutoff that rejects too many good documents is rare."""
    draw, broken = random.Random(4), 0
    for _ in range(200):
        good, bad = [0] * 101, [0] * 101
        for _ in range(500):
            good[draw.randrange(101)] += 1
            bad[draw.randrange(50, 101)] += 1
        cutoff = choose_cutoff(good, bad, risk=0.1, error=0.05)
        broken += cutoff is not None and (101 - cutoff) / 101 > 0.1
    assert broken <= 20


def test_bad_documents_go_and_good_ones_stay(spark):
    # Invented texts: good ones are plain words, bad ones carry signs at every word.
    draw = random.Random(6)
    text = lambda sign: " ".join(f"w{draw.randrange(10**6)}{sign}" for _ in range(30))
    rows = [(at, text("#" if at % 3 == 0 else ""), "en") for at in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(at, int(at % 3 > 0)) for at in range(0, 3000, 2)],
                                   "doc_id long, quality int")
    kept = {row["doc_id"] for row in judge_quality(docs, labels).where("kept").collect()}
    assert kept == {at for at in range(3000) if at % 3}
