"""The audit against a plain run of the filters in every order. Texts are made up for the tests."""

import random
from itertools import permutations

from effort_ledger.llm.filter_audit import audit_filters
from tests.llm.plain import words_of

SCHEMA = "doc_id long, text string, source string, part string, digest string"


def fails(text):
    words = words_of(text)
    found = set("A" * (len(words) < 200) + "B" * (100 * len(set(words)) < 50 * len(words)))
    if 100 * sum("A" <= letter <= "Z" for letter in text) > 2 * len(text):
        found.add("C")
    return found | ({"D"} if set("#$%&*|") & set(text) else set())


def plain_audit(docs, labels):
    """Per part, order and step: the counts, by removing documents one filter after another."""
    rows, removed_in_all = {}, {}
    failed = {at: fails(text or "") | (
        {"E"} if any((other or "") == (text or "") and (doc_id is None or one < doc_id)
                     for one, other, *_ in docs if one is not None) else set())
        for at, (doc_id, text, *_) in enumerate(docs)}
    good = {doc_id for doc_id, quality, _ in labels if quality == 1 and doc_id}
    toxic = {doc_id for doc_id, _, toxic in labels if toxic == 1 and doc_id}
    for part in {source or "" for _, _, source, *_ in docs}:
        members = {at for at, doc in enumerate(docs) if (doc[2] or "") == part}
        for order in permutations("ABCDE"):
            left = set(members)
            for step, name in enumerate(order, 1):
                failing = {at for at in members if name in failed[at]}
                gone = failing & left
                left -= gone
                removed_in_all[part, name] = removed_in_all.get((part, name), 0) + len(gone)
                rows[part, "".join(order), step] = (
                    len(left), len(gone), len(failing - gone),
                    sum(failed[at] == {name} for at in members),
                    sum(docs[at][0] in good for at in gone), sum(docs[at][0] in toxic for at in gone))
    return {key: (*row, removed_in_all[key[0], key[1][key[2] - 1]]) for key, row in rows.items()}


def test_equals_running_the_filters(spark):
    draw = random.Random(3)
    texts = [None, "", "one\ttwo", "A B C", "ÄÖ & é", "same " * 250, "long" + "x" * 50_000]
    texts += [" ".join(f"{sign}w{draw.randrange(size)}" for _ in range(count))
              for size in (30, 3000) for count in (20, 199, 200, 400) for sign in ("", "X", "#")]
    docs = [(at, draw.choice(texts), draw.choice(["web", "news", "", None]), "x", "y")
            for at in range(150)]
    docs += [(None, texts[4], "web", "x", "y"), (None, texts[4], "web", "x", "y"), docs[7], docs[7]]
    labels = [(at, draw.choice([0, 1, None]), draw.choice([0, 1, None])) for at in range(1, 200, 2)]
    labels += [labels[4], (None, 1, 1)]
    found = audit_filters(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(
        labels, "doc_id long, quality int, toxic int")).collect()
    assert {tuple(row)[:3]: tuple(row)[3:] for row in found} == plain_audit(docs, labels)
    assert len(found) == 3 * 120 * 5


def test_empty_tables(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filters(spark.createDataFrame([], SCHEMA), labels).collect() == []
    one = spark.createDataFrame([(1, "a", "s", "", "")], SCHEMA)
    assert audit_filters(one, labels).where("toxic_lost > 0 or good_lost > 0").count() == 0
