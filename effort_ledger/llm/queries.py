"""One function of (spark, data_dir) per operator, each over its whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from effort_ledger.llm.clustering import cluster_vectors
from effort_ledger.llm.filter_audit import audit_filters
from effort_ledger.llm.hamming_search import nearest_embeddings
from effort_ledger.llm.language import fit_languages, identify_language
from effort_ledger.llm.mixing import mix_sources
from effort_ledger.llm.packing import pack_documents
from effort_ledger.llm.pages import extract_pages
from effort_ledger.llm.pieces import decode_pieces, encode_pieces
from effort_ledger.llm.quality import judge_quality
from effort_ledger.llm.repeated_passages import remove_repeated_passages
from effort_ledger.llm.simhash import near_duplicates
from effort_ledger.llm.token_files import read_token_digests, write_token_files
from effort_ledger.session import new_run_dir

#: Listed sections of the web: what to block, and exceptions to it.
URL_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"),
             ("allow", "org/fr/"))


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(doc_id: Column) -> Column:
    """The quarter of the documents that no model learns from, chosen by a hash of the id."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string")), F.lit(4)) == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from the documents that are not held out."""
    docs = _table(spark, data_dir, "documents").withColumn("held_out", held_out(F.col("doc_id")))
    model = fit_languages(docs.where("not held_out and doc_id is not null")
                          .select("doc_id", "text", "lang"))
    return (identify_language(docs.select("doc_id", "text", "held_out"), model)
            .select("doc_id", "held_out", "lang_pred", "score"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    return near_duplicates(_table(spark, data_dir, "documents"), shingle_words=4, distance=4)


def document_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of each document once passages of earlier documents are cut, as a digest."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    words = F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    return remove_repeated_passages(docs, window=50).select(
        "doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources to target weights takes from each document."""
    mix = mix_sources(_table(spark, data_dir, "documents"), weights=(5, 2, 1), total_share=1.5,
                      most_repeats=2)
    return mix.select("doc_id", "size", "source_size", "target",
                      (F.col("copies") * F.col("size")).alias("taken"), "source")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document as SentencePiece ids, and the text that those ids decode to."""
    ids = encode_pieces(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return decode_pieces(ids.select("doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token-id files and return what the files hold, as digests."""
    path = new_run_dir(spark, "token_files")
    write_token_files(_table(spark, data_dir, "documents"), path,
                      os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=0)
    return read_token_digests(spark, path)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and quality verdict of each document."""
    return judge_quality(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of each page."""
    return (extract_pages(_table(spark, data_dir, "pages"))
            .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars")))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every fiftieth one, by Hamming distance of sign codes."""
    return nearest_embeddings(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=10)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the ids of each document lie in the packed training sequences, as digests."""
    sequences = pack_documents(
        _table(spark, data_dir, "documents"),
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=0, size=1024)

    def digest(piece: Column) -> Column:
        ids = F.substring("ids", (piece["offset"] * 4 + 1).cast("int"),
                          (piece["length"] * 4).cast("int"))
        return F.struct(piece["doc_id"].alias("doc_id"), piece["start"].alias("start"),
                        piece["length"].alias("length"), F.crc32(ids).alias("ids_crc32"),
                        piece["doc_tokens"].alias("doc_tokens"), F.col("sequence_id"),
                        piece["offset"].alias("offset"))
    return sequences.select(F.inline(F.transform("pieces", digest)))


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five filters remove from each source, in every order."""
    return audit_filters(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight clusters of the embeddings, with a digest of each centroid."""
    found = cluster_vectors(_table(spark, data_dir, "embeddings"), clusters=8, rounds=10, seed=3)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                        F.sha2(F.concat_ws(",", F.col("centroid").cast("array<string>")), 256)
                        .alias("centroid_sha256"))
