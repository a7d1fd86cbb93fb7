"""One function per corpus job: (session, folder with one Parquet table per name) to a result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablespoon.llm.benchmark_leaks import find_leaks
from tablespoon.llm.byte_pairs import decode_tokens, encode_texts
from tablespoon.llm.line_quality import held_out, learn_quality, with_quality_score
from tablespoon.llm.main_text import extract_main_text
from tablespoon.llm.mixing import mix_sources
from tablespoon.llm.near_duplicates import near_duplicate_groups
from tablespoon.llm.pseudonyms import pseudonymise_texts
from tablespoon.llm.repeated_lines import drop_repeated_lines
from tablespoon.llm.secrets import scan_secrets
from tablespoon.llm.sharding import assign_shards
from tablespoon.llm.source_divergence import audit_sources
from tablespoon.llm.vector_codes import compress_vectors
from tablespoon.llm.vector_search import integer_vector, top_matches

GOOD_ENOUGH = 0.3


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, and whether its label was kept out of the fit."""
    docs = _table(spark, folder, "documents")
    field = learn_quality(docs, _table(spark, folder, "labels"))
    scored = with_quality_score(docs.select("doc_id", "text"), field)
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= GOOD_ENOUGH).cast("int").alias("predicted"),
    )


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the runs of three lines that an earlier one has."""
    return drop_repeated_lines(_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page."""
    return extract_main_text(_table(spark, folder, "pages"))


def pseudonymised_documents(spark: SparkSession, folder: str, key: str = "set a key of your own") -> DataFrame:
    """Every document with its personal values replaced by pseudonyms under ``key``."""
    return pseudonymise_texts(_table(spark, folder, "documents"), key)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often the training mix takes each document."""
    return mix_sources(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others."""
    vectors = _table(spark, folder, "embeddings")
    vectors = vectors.select("vec_id", integer_vector(F.col("embedding")).alias("vector"))
    return top_matches(vectors, F.col("vec_id") % 20 == 0)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return near_duplicate_groups(_table(spark, folder, "documents"), width=3, percent=90)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark passage, with the passage."""
    return find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document among eight equal shards."""
    return assign_shards(_table(spark, folder, "documents"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document; those found with one source only look live."""
    return scan_secrets(_table(spark, folder, "documents"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Number and hash of every document's tokens, and the hash of what they decode to."""
    decoded = decode_tokens(encode_texts(_table(spark, folder, "documents")))
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Four-byte code of every vector, with the error that it leaves."""
    return compress_vectors(_table(spark, folder, "embeddings"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ, and the terms that mark each source."""
    return audit_sources(_table(spark, folder, "documents"))
