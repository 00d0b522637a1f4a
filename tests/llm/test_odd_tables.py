"""Every operator takes an empty table; the pipeline takes odd rows."""

import os

import pytest

from effort_ledger.llm import (
    hamming_search, language, mixing, pages, quality, repeated_passages, simhash)

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.mark.parametrize("operator", [
    lambda docs: language.identify_language(docs, language.fit_languages(docs)),
    simhash.near_duplicates, repeated_passages.remove_repeated_passages, mixing.mix_sources,
    lambda docs: mixing.take_mix(docs, mixing.mix_sources(docs)),
    lambda docs: quality.judge_quality(docs, docs.selectExpr("doc_id", "1 as quality")),
    lambda docs: pages.extract_pages(docs.selectExpr("text as url", "text as html")),
    lambda docs: hamming_search.nearest_embeddings(
        docs.selectExpr("doc_id as vec_id", "array(1.0D) as embedding"), "vec_id % 50 = 0"),
])
def test_empty_table(spark, operator):
    assert operator(spark.createDataFrame([], DOCS)).collect() == []


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="needs the tokenizer files")
def test_pipeline_keeps_clean_documents_and_drops_copies(spark, scratch):
    import corpus_pipeline

    rows = [(at, " ".join(f"word{at}x{step}" for step in range(60)), "en", "s", 1) for at in range(30)]
    rows += [(100, rows[3][1], "en", "s", 1), (101, None, "en", "s", 1), (102, "", None, None, None),
             (103, "own start " + rows[4][1] + " own end", "en", "t", 1)]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{scratch}/documents.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    left = {row["doc_id"]: row for row in docs.collect()}
    assert set(range(30)) <= set(left) and not {100, 101, 102} & set(left)
    if 103 in left:
        assert left[103]["text"].split() == "own start own end".split()
    final = corpus_pipeline.run(spark, scratch)
    assert final.columns[-1] == "piece_ids"
    assert {row["doc_id"] for row in final.collect()} <= set(left)
