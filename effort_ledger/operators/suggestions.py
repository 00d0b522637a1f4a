"""Proposals for people who assign budgets and check corrections. They change no ticket or budget.

Budget rows that match no ticket get the stored id that their key most likely means; offers
without any key get the ticket whose description is closest to their topic. Offers are also set
beside the hours that similar tickets took.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from effort_ledger.functions.labels import label_ticket_id, normalise_label
from effort_ledger.operators.budgets import HOURS_PER_DAY, nonzero_offers

#: Similar short texts are found by up to so many common words at once.
MOST_TOGETHER = 3
#: The best match of a text with up to so many words is looked up by groups of its words.
SHORT = 8


def _fold_case(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def suggest_budget_tickets(unmatched: DataFrame, tickets: DataFrame) -> DataFrame:
    """Unmatched budget rows with ``suggested_id``: the ticket id that equals the cleaned key but
    for the case of A to Z; an exact match first, else the smallest; null if there is none.

    Suggestions are found once per distinct key, so a key that fills many rows costs one look-up.
    """
    keys = (unmatched.where("ticket_id is not null").select("ticket_id").distinct()
            .withColumn("cleaned", label_ticket_id(normalise_label(F.col("ticket_id"))))
            .withColumn("folded", _fold_case(F.col("cleaned"))))
    exact = tickets.select(F.col("ticket_id").alias("exact_id")).distinct()
    similar = (tickets.groupBy(_fold_case(F.col("ticket_id")).alias("folded"))
               .agg(F.min("ticket_id").alias("similar_id")))
    found = (keys.join(similar, "folded").join(exact, F.col("cleaned") == F.col("exact_id"), "left")
             .select("ticket_id", F.coalesce("exact_id", "similar_id").alias("suggested_id")))
    return (unmatched.join(found, "ticket_id", "left")
            .select("file_seq", "row_no", "ticket_id", "budget_hours", "suggested_id"))


def text_words(text: Column) -> Column:
    """The distinct words of a text: runs of letters and decimal digits, in lower case."""
    words = F.regexp_extract_all(text, F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))
    return F.array_sort(F.array_distinct(F.transform(words, F.lower)))


def _text_key(words: Column) -> Column:
    """A short key for a set of words, so that pairs of texts need not carry their words."""
    return F.unhex(F.md5(F.concat_ws(" ", words)))


def _similarity(shared: Column, size: Column, other_size: Column) -> Column:
    """The share of words that both texts have among those that either has."""
    return shared / (size + other_size - shared)


def _rarest_first(texts: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``ordered``: the counted words of each distinct word set, rare ones first."""
    ranked = texts.select("words", F.explode("words").alias("word")).join(counts, "word")
    order = F.array_sort(F.collect_list(F.struct("n", "word")))
    return texts.join(ranked.groupBy("words").agg(order["word"].alias("ordered")), "words")


def _code_of_first(words: Column, together: Column) -> Column:
    codes = [F.lit(0).cast("long")]
    for at in range(MOST_TOGETHER):
        codes.append(F.xxhash64(codes[-1], F.get(words, F.lit(at))))
    return F.get(F.array(*codes), together)


def _meeting_points(texts: DataFrame, least: float, own: str, other: str,
                    above: int = 0) -> DataFrame:
    """One row per group of words by which a text can meet a similar one, for each size that has.

    Two sets of a and b words that are similar enough share at least least / (1 + least) * (a + b)
    words. So their rarest common words are among the first few of both; only those meet. Short
    texts meet by up to three words together: single words are in too many of them. Pairs in which
    neither text has more than ``above`` words are left out.
    """
    size = F.size("words")
    sizes = F.sequence(F.ceil(size * least - 1e-9), F.floor(size / least + 1e-9))
    both_sizes = F.col(own) + F.col(other)
    common = F.greatest(F.ceil(both_sizes * (least / (1 + least)) - 1e-9), F.lit(1))
    most = F.when(both_sizes <= 16, MOST_TOGETHER).when(both_sizes <= 24, 2).otherwise(1)
    points = (texts.withColumn(own, size.cast("long")).withColumn(other, F.explode(sizes))
              .where(F.greatest(own, other) > above)
              .withColumn("together", F.least(common, most).cast("int"))
              .withColumn("spare", (F.size("ordered") - common).cast("int")).where("spare >= 0")
              .withColumns({"at": F.lit(0), "code": F.lit(0).cast("long")}))
    for turn in range(1, MOST_TOGETHER + 1):  # choose words from left to right
        more = F.col("together") >= turn
        places = F.when(more, F.sequence(F.col("at") + 1, F.col("spare") + turn))
        points = (points.withColumn("at", F.explode(F.coalesce(places, F.array("at"))))
                  .withColumn("code", F.when(more, F.xxhash64("code", F.get("ordered", F.col("at") - 1)))
                              .otherwise(F.col("code"))))
    return points.drop("at", "spare", "words")


def _similar_texts(topics: DataFrame, described: DataFrame, least: float, above: int = 0) -> DataFrame:
    """Pairs of topic and description with similar words: topic_key, text_key and similarity.

    Both tables have one row per set of words, which the keys stand for. At least one text of a pair
    has more than ``above`` words.
    """
    counts = described.select(F.explode("words").alias("word")).groupBy("word").agg(
        F.count("word").alias("n"))

    def points(texts: DataFrame, key: str, own: str, other: str) -> DataFrame:
        able = texts.select("words").where(F.size("words") / least + 1e-9 > above)
        ordered = _rarest_first(able, counts).withColumn(key, _text_key(F.col("words")))
        return _meeting_points(ordered, least, own, other, above)

    left = points(topics, "topic_key", "topic_size", "text_size")
    right = (points(described, "text_key", "text_size", "topic_size")
             .withColumnRenamed("ordered", "other_words").drop("together"))
    return (left.join(right, ["code", "topic_size", "text_size"])
            .withColumn("both", F.array_intersect("ordered", "other_words"))
            # a pair that meets by several groups of words counts once
            .where(_code_of_first(F.col("both"), F.col("together")) == F.col("code"))
            .select("topic_key", "text_key", _similarity(F.size("both"), F.col("topic_size"),
                                                         F.col("text_size")).alias("similarity"))
            .where(F.col("similarity") >= least))


def _word_groups(texts: DataFrame, least: float) -> DataFrame:
    """One row per group of words that a short text can share with a similar one: its key in
    ``group``, the number of ``shared`` words and the ``size`` of the text."""
    size = F.size("words")
    chosen = F.filter("words", lambda word, at: F.getbit(F.col("choice"), at) == 1)
    return (texts.where(size <= SHORT).withColumn("size", size)
            .withColumn("choice", F.explode(F.sequence(F.lit(1), F.pow(F.lit(2), size).cast("int") - 1)))
            .withColumn("shared", F.bit_count("choice")).where(F.col("shared") >= size * least - 1e-9)
            .withColumn("group", _text_key(chosen)).drop("words", "choice"))


def _best_among_short(topics: DataFrame, described: DataFrame, least: float) -> DataFrame:
    """Tickets by similarity for each topic, where both texts are short. Those of the highest
    similarity are exact; at lower ones, a ticket may be counted that belongs higher.

    Tickets are summed up per group of words first, so a topic meets one row per group and size,
    however many descriptions hold these words. At the highest similarity a description shares just
    one group with the topic, all their common words: with more of them it would be more similar.
    """
    def dealt(texts: DataFrame) -> DataFrame:  # few bytes make many groups: all tasks take part
        return texts.repartition(texts.sparkSession.sparkContext.defaultParallelism * 2)

    held = (_word_groups(dealt(described), least).withColumnRenamed("size", "text_size")
            .groupBy("group", "text_size", "shared")
            .agg(F.min("ticket_id").alias("ticket_id"), F.sum("tickets").alias("tickets")))
    wanted = _word_groups(
        dealt(topics).withColumn("topic_key", _text_key(F.col("words"))), least).drop("shared")
    return (wanted.join(held, "group")
            .withColumn("similarity", _similarity(F.col("shared"), F.col("size"), F.col("text_size")))
            .where(F.col("similarity") >= least)
            .select("topic_key", "similarity", "ticket_id", "tickets"))


def _with_topics(offers: DataFrame, topics: DataFrame) -> DataFrame:
    """Add the topic of each offer, its words and their key."""
    return (offers.distinct().join(topics.select("file_seq", "row_no", "topic").distinct(),
                                   ["file_seq", "row_no"])
            .withColumn("words", text_words(F.col("topic")))
            .withColumn("topic_key", _text_key(F.col("words"))))


def match_keyless_offers(amounts: DataFrame, topics: DataFrame, tickets: DataFrame,
                         hours_per_day: float = HOURS_PER_DAY, least: float = 0.5) -> DataFrame:
    """Offers that name no ticket, with the ticket whose description fits their topic best.

    ``topics`` holds the topic per ``(file_seq, row_no)``. The similarity is the share of words
    that both texts have among those that either has; at least ``least`` makes a candidate. On
    ties the smallest id is proposed, and ``tied`` counts them. Topics and descriptions with the
    same words are compared once.
    """
    offers = _with_topics(
        nonzero_offers(amounts).where("jira is null and otrs is null")
        .select("file_seq", "row_no", (F.col("amount") * hours_per_day).alias("budget_hours")), topics)
    described = (tickets.groupBy(text_words(F.col("description")).alias("words"))
                 .agg(F.min("ticket_id").alias("ticket_id"), F.count("ticket_id").alias("tickets"))
                 .where(F.size("words") > 0))
    wanted = offers.select("words").where(F.size("words") > 0).distinct()
    fitting = described.select(_text_key(F.col("words")).alias("text_key"), "ticket_id", "tickets")
    long = _similar_texts(wanted, described, least, above=SHORT).join(fitting, "text_key")
    best = (_best_among_short(wanted, described, least)
            .unionByName(long.select("topic_key", "similarity", "ticket_id", "tickets"))
            .groupBy("topic_key", "similarity")
            .agg(F.min("ticket_id").alias("ticket_id"), F.sum("tickets").alias("tied"))
            .groupBy("topic_key")
            .agg(F.max(F.struct("similarity", "ticket_id", "tied")).alias("best")))
    return offers.join(best, "topic_key", "left").select(
        "file_seq", "row_no", "topic", "budget_hours", "best.ticket_id", "best.similarity",
        F.coalesce("best.tied", F.lit(0).cast("long")).alias("tied"))


def compare_offers_with_experience(amounts: DataFrame, topics: DataFrame, tickets: DataFrame,
                                   spent: DataFrame, hours_per_day: float = HOURS_PER_DAY,
                                   least: float = 0.5) -> DataFrame:
    """Each offer beside the median of the hours that similar tickets took (``spent``).

    A ticket is similar if its description shares at least ``least`` of the words with the topic.
    The ticket that the offer itself names does not count. Hours are counted per value and set of
    words, so no list of tickets is built, however many are alike.
    """
    offers = _with_topics(nonzero_offers(amounts).select(
        "file_seq", "row_no", F.coalesce("jira", "otrs").alias("ticket_id"),
        (F.col("amount") * hours_per_day).alias("budget_hours")), topics)
    done = (tickets.select("ticket_id", text_words(F.col("description")).alias("text_words"))
            .where(F.size("text_words") > 0)
            .join(spent.where("spent_hours > 0"), "ticket_id")
            .withColumn("text_key", _text_key(F.col("text_words"))))
    pairs = _similar_texts(offers.select("words").where(F.size("words") > 0).distinct(),
                           done.select(F.col("text_words").alias("words")).distinct(), least)
    values = done.groupBy("text_key", "spent_hours").agg(F.count("*").alias("n"))
    alike = Window.partitionBy("topic_key")
    ranked = (pairs.join(values, "text_key").groupBy("topic_key", "spent_hours")
              .agg(F.sum("n").alias("n"))
              .select("topic_key", "spent_hours", F.sum("n").over(alike).alias("all"),
                      F.sum("n").over(alike.orderBy("spent_hours")).alias("up_to")))
    # The hours at the three ranks around the middle; without its own ticket, an offer needs others.
    rank = lambda step: F.min(F.when(F.col("up_to") >= F.floor(F.col("all") / 2) + step,
                                     F.col("spent_hours")))
    middle = ranked.groupBy("topic_key").agg(F.first("all").alias("all"), rank(0).alias("low"),
                                         rank(1).alias("mid"), rank(2).alias("high"))
    shared = F.size(F.array_intersect("words", "text_words"))
    own = (offers.select("topic_key", "words", "ticket_id").distinct().join(done, "ticket_id")
           .where(_similarity(shared, F.size("words"), F.size("text_words")) >= least)
           .select("topic_key", "ticket_id", F.col("spent_hours").alias("own")))
    odd, own_hours = F.col("all") % 2 == 1, F.col("own")
    first = F.when(F.col("low") < own_hours, F.col("low")).otherwise(F.col("mid"))
    second = F.when(F.col("mid") < own_hours, F.col("mid")).otherwise(F.col("high"))
    median = (F.when(own_hours.isNull() & odd, F.col("mid"))
              .when(own_hours.isNull(), (F.col("low") + F.col("mid")) / 2)
              .when(F.col("all") == 1, None)
              .when(odd, (first + second) / 2).otherwise(first))
    count = F.coalesce(F.col("all"), F.lit(0)) - F.when(own_hours.isNull(), 0).otherwise(1)
    return (offers.join(middle, "topic_key", "left").join(own, ["topic_key", "ticket_id"], "left")
            .withColumn("median_hours", median)
            .select("file_seq", "row_no", "topic", "budget_hours", count.alias("similar_tickets"),
                    "median_hours", (F.col("budget_hours") / F.col("median_hours")).alias("ratio")))


def compare_reissued_timesheets(manifest: DataFrame, valid_timesheets: DataFrame,
                                clean: DataFrame, broadcast=lambda df: df) -> DataFrame:
    """Hours per ticket and month of each re-issued workbook, next to its delivery before.

    Deliveries are valid files of one name. Hours are summed per file first; each file's sums then
    count once as the new and once as the old side, so no two row tables are joined.
    """
    before = F.lag("file_seq").over(Window.partitionBy("file_name").orderBy("file_seq"))
    pairs = (manifest.where("file_name is not null").select("file_seq", "file_name").distinct()
             .join(broadcast(valid_timesheets), "file_seq", "left_semi")
             .select("file_seq", before.alias("previous_seq")).where("previous_seq is not null"))
    hours = (clean.groupBy("file_seq", "ticket_id", "month")
             .agg(F.coalesce(F.sum("hours"), F.lit(0.0)).alias("hours")))
    key = ["file_seq", "previous_seq", "ticket_id", "month"]
    none = F.lit(0.0)
    new = hours.join(broadcast(pairs), "file_seq").select(
        *key, none.alias("old"), F.col("hours").alias("new"))
    old = hours.withColumnRenamed("file_seq", "previous_seq").join(
        broadcast(pairs), "previous_seq").select(
        *key, F.col("hours").alias("old"), none.alias("new"))
    return (new.unionByName(old).groupBy(*key)
            .agg(F.sum("old").alias("old_hours"), F.sum("new").alias("new_hours")))
