"""Held-out accuracy of the language model on made-up sentences of common words."""

import random

from effort_ledger.llm.language import fit_languages, identify_language

WORDS = {
    "de": "der die und nicht ist eine auf mit für über zwischen werden können Straße".split(),
    "en": "the and not is with for over between would should through these those what".split(),
    "fr": "le les et pas est une avec pour entre être où déjà très leurs quelques".split(),
}


def sentences(count: int, seed: int) -> list[tuple]:
    draw = random.Random(seed)
    return [(at, " ".join(draw.choices(WORDS[lang], k=draw.randrange(4, 30))), lang, "x")
            for at in range(count) for lang in [draw.choice(sorted(WORDS))]]


SCHEMA = "doc_id long, text string, lang string, score string"


def test_unseen_texts(spark):
    model = fit_languages(spark.createDataFrame(sentences(300, 1), SCHEMA))
    odd = [(900, None, "en", "x"), (901, " 12 !", "en", "x"), (902, "", None, "x")]
    rows = identify_language(spark.createDataFrame(sentences(300, 2) + odd, SCHEMA), model).collect()
    right = sum(row["lang"] == row["lang_pred"] for row in rows if row["doc_id"] < 900)
    assert right >= 294
    assert all(0 <= row["score"] <= 1 for row in rows)
    assert {row["lang_pred"] for row in rows if row["doc_id"] >= 900} == {"und"}


def test_nothing_to_learn_from(spark):
    model = fit_languages(spark.createDataFrame([(1, "some words", None, "x")], SCHEMA))
    rows = identify_language(spark.createDataFrame([(1, "some words", None, "x")], SCHEMA), model)
    assert [(row["lang_pred"], row["score"]) for row in rows.collect()] == [("und", 0.0)]
