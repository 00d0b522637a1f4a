"""Quality rules with risk-controlled cutoffs.

Each rule rejects documents whose measure passes a cutoff. Labelled documents choose the cutoff,
separately per stratum (language). Cutoffs are tried from the mildest down. One is certified if
the exact binomial bound shows, at the chosen confidence, that it rejects at most the allowed
share of good documents; the first that fails ends the sequence, so trying many cutoffs needs no
correction. Strata and rules do: each gets its share of the error chance, and the rules of a
stratum share its allowed rejections. Among certified cutoffs the one that rejects most bad
documents net of good ones is used; if none gains anything, the rule is off in that stratum.
"""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from effort_ledger.llm import words
from effort_ledger.llm.frames import staged, text_bytes

REPEAT_WINDOW = 5
LEVELS = 100
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_MEASURED = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines",
             "n_capitals", "n_marks")
_CAPITALS = np.isin(np.arange(256), list(range(ord("A"), ord("Z") + 1)))
_MARKS = np.isin(np.arange(256), list(b"!?"))


def measure(data: np.ndarray) -> tuple[int, ...]:
    """The counts of ``_MEASURED`` for the bytes of one text."""
    starts = words.word_starts(data)
    codes = words.word_codes(data, starts)
    windows = words.window_codes(codes, REPEAT_WINDOW)
    repeated = 0
    if len(windows):
        _, which, times = np.unique(windows, return_inverse=True, return_counts=True)
        repeated = int(words.covered(times[which] > 1, REPEAT_WINDOW, len(codes)).sum())
    lines = [line for line in data.tobytes().split(b"\n") if line.strip()]
    visible = ~words.is_space(data) & ((data & 0xC0) != 0x80)
    return (len(starts), int(visible.sum()), int(_SYMBOLS[data].sum()),
            len(lines) - len(set(lines)), repeated, len(lines), int(_CAPITALS[data].sum()),
            int(_MARKS[data].sum()))


def _measures(texts: pa.Array) -> pa.Array:
    rows = np.array([measure(data) for data in text_bytes(texts)], np.int64)
    columns = rows.reshape(-1, len(_MEASURED)).T
    return pa.StructArray.from_arrays([pa.array(column) for column in columns], list(_MEASURED))


def _share(part: str, whole: str) -> Column:
    return F.coalesce(F.least(F.lit(1.0), F.try_divide(part, whole)), F.lit(0.0))


#: What the rules look at: shares between 0 and 1; more is worse.
_SHARES = {"symbols": ("n_symbols", "n_words"), "lines": ("n_dup_lines", "n_lines"),
           "repeats": ("n_repeat_words", "n_words"), "capitals": ("n_capitals", "word_chars"),
           "marks": ("n_marks", "n_words")}


def certified(rejected: int, total: int, risk: float, error: float) -> bool:
    """Whether ``rejected`` of ``total`` shows a rate of at most ``risk``: a rate above it would
    give so few rejections with a chance of at most ``error`` (exact binomial tail)."""
    if not total:
        return False
    logs = [math.lgamma(total + 1) - math.lgamma(k + 1) - math.lgamma(total - k + 1)
            + k * math.log(risk) + (total - k) * math.log1p(-risk) for k in range(rejected + 1)]
    top = max(logs)
    return top + math.log(math.fsum(math.exp(value - top) for value in logs)) <= math.log(error)


def choose_cutoff(good: list[int], bad: list[int], risk: float, error: float) -> int | None:
    """The level from which on a rule rejects, given good and bad documents per level."""
    best, gain = None, 0
    rejected_good = rejected_bad = 0
    for level in range(LEVELS, 0, -1):
        rejected_good += good[level]
        rejected_bad += bad[level]
        if not certified(rejected_good, sum(good), risk, error):
            break
        if rejected_bad - rejected_good > gain:
            best, gain = level, rejected_bad - rejected_good
    return best


def judge_quality(docs: DataFrame, labels: DataFrame, risk: float = 0.05,
                  error: float = 0.05) -> DataFrame:
    """Measures and verdict of each document (doc_id, text, lang): doc_id, the measures,
    base_failed and kept.

    base_failed: fewer than 10 words, or more than a fifth of the words in repeated windows. The
    rules judge the others. ``labels`` (doc_id, quality 1 or 0) should be a random sample. In each
    language, with a chance of 1 - ``error`` for all together, the rules reject at most ``risk`` of
    the good documents. A null text has no words. Documents without lang are a stratum of their
    own; a stratum without enough labels rejects nothing beyond the base. Repeated rows are judged
    each, of repeated labels the worst counts, and an empty table gives no rows.
    """
    measures = F.arrow_udf(_measures, "struct<" + ",".join(f"{n}:long" for n in _MEASURED) + ">")
    measured = staged(docs.select("doc_id", "lang", measures.asNondeterministic()("text")
                                  .alias("found")).select("doc_id", "lang", "found.*"), "quality")
    levels = [F.floor(_share(*_SHARES[rule]) * LEVELS).cast("int").alias(rule) for rule in _SHARES]
    failed = ((F.col("n_words") < 10)
              | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))).alias("base_failed")
    judged = measured.select("*", failed, *levels)

    known = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("good"))
    rules = F.explode(F.array(*[F.struct(F.lit(rule).alias("rule"), F.col(rule).alias("level"))
                                for rule in _SHARES])).alias("at")
    counts = (judged.where("not base_failed").join(known, "doc_id").select("lang", "good", rules)
              .groupBy("lang", "at.rule", "at.level", "good").count().collect())
    tables = defaultdict(lambda: ([0] * (LEVELS + 1), [0] * (LEVELS + 1)))
    for lang, rule, level, good, count in counts:
        tables[lang, rule][0 if good else 1][level] += count
    strata = max(1, len({lang for lang, _ in tables}))
    rejected = F.lit(False)
    for (lang, rule), (good, bad) in tables.items():
        cutoff = choose_cutoff(good, bad, risk / len(_SHARES), error / (strata * len(_SHARES)))
        if cutoff is not None:
            rejected |= F.col("lang").eqNullSafe(F.lit(lang)) & (F.col(rule) >= cutoff)
    return judged.select("doc_id", *_MEASURED, "base_failed",
                         (~F.col("base_failed") & ~rejected).alias("kept"))
