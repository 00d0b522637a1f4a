"""Prepare a document table for language-model training, stage by stage.

``run(spark, data_dir)`` applies the stages to ``documents``. Each stage reads what the one
before it kept, as a written table, and its decisions take effect.

Every stage takes rows with nulls in any column, repeated rows, texts of any length and empty tables;
what becomes of them is said where its operator is defined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from effort_ledger.llm.frames import staged
from effort_ledger.llm.language import UNDETERMINED, fit_languages, identify_language
from effort_ledger.llm.mixing import mix_sources, take_mix
from effort_ledger.llm.pieces import encode_pieces
from effort_ledger.llm.repeated_passages import remove_repeated_passages
from effort_ledger.llm.simhash import without_near_duplicates


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without text in any language; ``lang`` becomes the identified language.
    Without a single labelled text there is nothing to learn, and all documents stay."""
    model = fit_languages(docs.select("doc_id", "text", "lang"))
    if not model.languages:
        return docs
    found = identify_language(docs, model).where(F.col("lang_pred") != UNDETERMINED)
    return found.withColumn("lang", F.col("lang_pred")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id."""
    return without_near_duplicates(docs, shingle_words=4, distance=4)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document holds. Documents of which
    nothing stays go; ``n_chars`` follows the text."""
    left = remove_repeated_passages(docs, window=50).where("n_removed < n_words or n_removed = 0")
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and leave out documents so that the sources reach their target sizes."""
    return take_mix(docs, mix_sources(docs))


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the SentencePiece ids of each document."""
    return encode_pieces(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("repeated passage removal", cut_repeated_passages),
    ("source mixing", mix_to_weights),
    ("piece encoding", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, writing and rereading the table after each but the last."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, data_dir), "corpus_pipeline")
    return STAGES[-1][1](spark, docs, data_dir)
