"""Language identification with a string kernel.

Two texts are as similar as the number of distinct letter sequences of one to three characters
that they share (the blended-spectrum presence kernel, scaled to unit length). Kernel ridge
regression learns one score per language against the rest, over Nyström landmarks: sampled
texts that stand for the whole feature space.

The kernel is a dot product of presence vectors. So the landmarks and their weights fold into
one matrix with a row per letter sequence and a column per language, and a batch of texts is
scored by one product of matrices. Letter sequences that no landmark holds do not count.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effort_ledger.llm.frames import with_results

UNDETERMINED = "und"
LONGEST_SEQUENCE = 3
FEATURE_BITS = 20
ROWS_AT_ONCE = 128


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """By code point: the lower-case letter, or 0 for what is not a letter."""
    table = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        if chr(code).isalpha():
            table[code] = ord(chr(code).lower()[0])
    return table


def features(text: str | None) -> np.ndarray:
    """Hashed letter sequences of a text, repeats included; empty if it has no letter. Anything
    between letters counts as one gap."""
    codes = np.frombuffer((text or "").encode("utf-32-le", "replace"), np.uint32)
    letters = _letters()[codes]
    inside = letters > 0
    if not inside.any():
        return np.zeros(0, np.uint32)
    inside[1:] |= inside[:-1].copy()  # keep the first character of each gap
    letters = letters[inside]
    found, code = [], np.zeros(len(letters), np.uint32)
    for size in range(1, min(LONGEST_SEQUENCE, len(letters)) + 1):
        code = code[: len(letters) - size + 1] * np.uint32(0x01000193) + letters[size - 1:]
        mixed = (code ^ (code >> np.uint32(15))) * np.uint32(0x9E3779B1) + np.uint32(size)
        found.append(mixed >> np.uint32(32 - FEATURE_BITS))
    return np.concatenate(found)


@dataclass
class LanguageModel:
    """``columns`` maps a hashed sequence to its row in ``weights``; the last row is unused."""

    languages: list[str]
    columns: np.ndarray
    weights: np.ndarray

    def scores(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """One row per text with a score per language, and whether the text has a letter."""
        present = np.zeros((len(texts), len(self.weights)), np.float32)
        lettered = np.zeros(len(texts), bool)
        for row, text in enumerate(texts):
            found = features(text)
            lettered[row] = len(found) > 0
            present[row, self.columns[found]] = 1
        return _unit_rows(present) @ self.weights, lettered


def _unit_rows(present: np.ndarray) -> np.ndarray:
    present[:, -1] = 0
    return present / np.sqrt(np.maximum(present.sum(axis=1, keepdims=True), 1))


def _distinct_features(texts: pa.Array) -> pa.Array:
    return pa.array([np.unique(features(text)).astype(np.int32) for text in texts.to_pylist()],
                    pa.list_(pa.int32()))


def fit_languages(labelled: DataFrame, sample_rows: int = 2000, landmarks: int = 400,
                  ridge: float = 1e-3) -> LanguageModel:
    """Learn from ``labelled`` (text, lang), rows without text or lang aside.

    The model is fitted on about ``sample_rows`` rows, drawn evenly per language by a hash of
    the row, and holds at most ``landmarks`` of them as landmarks. Both bounds are independent
    of the number of rows. Without a labelled row that has a letter, the model knows no language.
    """
    rows = labelled.where("lang is not null and text is not null")
    counts = {row["lang"]: row["count"] for row in rows.groupBy("lang").count().collect()}
    share = max(1, sample_rows // max(1, len(counts)))
    scale = 1 << 30
    chosen = F.lit(False)
    for lang, count in counts.items():
        limit = scale if count <= share else int(scale * share / count)
        chosen |= (F.col("lang") == lang) & (F.pmod(F.xxhash64(*rows.columns), F.lit(scale)) < limit)
    distinct = F.arrow_udf(_distinct_features, "array<int>")
    sample = [(row["lang"], np.array(row["found"], np.int64)) for row in
              rows.where(chosen).limit(2 * sample_rows)
              .select("lang", distinct("text").alias("found")).toLocalIterator()
              if row["found"]]
    if not sample:
        return LanguageModel([], np.zeros(1 << FEATURE_BITS, np.int32), np.zeros((1, 0), np.float32))
    languages = sorted({lang for lang, _ in sample})
    sample.sort(key=lambda item: item[0])
    marks = np.unique(np.linspace(0, len(sample) - 1, min(landmarks, len(sample))).astype(int))
    known = np.unique(np.concatenate([sample[at][1] for at in marks]))
    columns = np.full(1 << FEATURE_BITS, len(known), np.int32)
    columns[known] = np.arange(len(known))
    present = np.zeros((len(sample), len(known) + 1), np.float32)
    for row, (_, found) in enumerate(sample):
        present[row, columns[found]] = 1
    present = _unit_rows(present)
    targets = np.array([[1.0 if lang == name else -1.0 for name in languages]
                        for lang, _ in sample])
    kernel = (present @ present[marks].T).astype(np.float64)
    penalty = ridge * len(sample) * kernel[marks] + 1e-6 * np.eye(len(marks))
    dual = np.linalg.solve(kernel.T @ kernel + penalty, kernel.T @ targets)
    return LanguageModel(languages, columns, (present[marks].T @ dual).astype(np.float32))


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` (text, any others) with the columns lang_pred and score.

    Only the text, all of it, decides. lang_pred is a language the model learned, or ``und`` if
    the text is null or has no letter, or if the model knows no language; score is 0 for those and
    else lies between 0 and 1. Of languages with equal scores the first in text order is taken, and
    equal texts get the same language. An empty table gives an empty table. Existing columns with
    these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for at in range(0, len(texts), ROWS_AT_ONCE):
            values, lettered = shared.value.scores(texts[at: at + ROWS_AT_ONCE].to_pylist())
            if not shared.value.languages:
                names += [UNDETERMINED] * len(values)
                scores.append(np.zeros(len(values)))
                continue
            best = values.argmax(axis=1)
            names += [shared.value.languages[b] if has else UNDETERMINED
                      for b, has in zip(best, lettered, strict=True)]
            scores.append(np.where(lettered, np.clip((values.max(axis=1) + 1) / 2, 0, 1), 0))
        score = np.concatenate(scores) if scores else np.zeros(0)
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(score, pa.float64())], ["lang", "score"])

    guess = F.arrow_udf(predict, "lang string, score double").asNondeterministic()
    found = docs.select(F.struct("*").alias("doc"), guess("text").alias("guess"))
    return with_results(found.select("doc", F.col("guess.lang").alias("lang_pred"),
                                     F.col("guess.score").alias("score")),
                        "doc", ["lang_pred", "score"])
