"""The best ticket for offers without a key, on texts built here."""

import random

from effort_ledger.operators import suggestions


def test_a_topic_meets_groups_of_words_not_every_description(spark):
    texts = [(sorted(["a", "b", f"c{n}", f"d{n}"]), f"T-{n:03}", 1) for n in range(300)]
    described = spark.createDataFrame(texts, "words array<string>, ticket_id string, tickets long")
    topics = spark.createDataFrame([(["a", "b"],)], "words array<string>")
    found = suggestions._best_among_short(topics, described, 0.5)
    assert [tuple(row)[1:] for row in found.collect()] == [(0.5, "T-000", 300)]


def test_short_and_long_texts_get_their_best_ticket(spark):
    draw = random.Random(4)

    def text(most):
        return " ".join(draw.choices("abcdefghijklm", k=draw.randint(1, most)))

    tickets = [(f"T-{n:03}", text(16)) for n in range(150)]
    offers = [(1, n, text(16)) for n in range(80)]
    amounts = spark.createDataFrame([(1, n, None, None, 1.0) for _, n, _ in offers],
                                    "file_seq long, row_no long, jira string, otrs string, amount double"
                                    ).selectExpr("*", "'offer' as layout")
    found = suggestions.match_keyless_offers(
        amounts, spark.createDataFrame(offers, "file_seq long, row_no long, topic string"),
        spark.createDataFrame(tickets, "ticket_id string, description string"))

    def best(topic):
        words, fits = set(topic.split()), {}
        for ticket, description in tickets:
            other = set(description.split())
            fits.setdefault(len(words & other) / len(words | other), []).append(ticket)
        most = max(fits)
        return (min(fits[most]), most, len(fits[most])) if most >= 0.5 else (None, None, 0)

    assert {row.row_no: (row.ticket_id, row.similarity, row.tied) for row in found.collect()} == {
        n: best(topic) for _, n, topic in offers}
