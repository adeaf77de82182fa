"""The operators applied to whole landed tables: one function per job, (spark, data_dir) -> DataFrame."""

from __future__ import annotations

import os
import pkgutil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsledger.llm import (byte_bpe, centroids, exact_dedup, language_id, license_scan, packing, sentence_pieces, simhash,
                            source_divergence, token_files, url_reputation, vector_dedup)
from opsledger.llm.batches import prepare_workers
from opsledger.session import run_dir, table_path

PACK_END_ID = 2
FILE_END_ID = 1
#: What :func:`source_differences` returns, for DuckDB over the same tables.
SOURCE_DIFFERENCES_SQL = pkgutil.get_data(__package__, "source_divergence.sql").decode()


def word_vocabulary(folder: str | None = None) -> str:
    """The word-level BPE vocabulary, read once where the session runs and sent to the tasks."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def byte_vocabulary(folder: str | None = None) -> bytes:
    """The ranks of the multilingual byte-level vocabulary."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        return file.read()


def piece_model(folder: str | None = None) -> bytes:
    """The SentencePiece model of merges with byte fallback."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    prepare_workers(spark)
    return spark.read.parquet(table_path(data_dir, name))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies of whole texts among all documents, and which one stays."""
    return exact_dedup.exact_duplicates(table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4096 tokens."""
    pieces = packing.pack(table(spark, data_dir, "documents"), word_vocabulary(), PACK_END_ID)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(spark, table(spark, data_dir, "documents"))


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token-id files, read them back and describe each document found there."""
    path = run_dir(spark, "token-files")
    token_files.write_token_files(table(spark, data_dir, "documents"), path, word_vocabulary(), FILE_END_ID)
    found = token_files.read_token_files(spark, path)
    return found.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, by profiles learned from three quarters of the labelled ones."""
    docs = table(spark, data_dir, "documents")
    profiles = language_id.learn_profiles(docs.where(~language_id.held_out()))
    found = language_id.identify(docs.select(F.struct("doc_id").alias("document"), "text"), profiles)
    return found.select("document.doc_id", language_id.held_out("document.doc_id").alias("held_out"), "lang_pred",
                        "score")


def license_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence names and statements in every document."""
    return license_scan.scan(table(spark, data_dir, "documents"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page; labels of low quality or toxicity count against a page's host."""
    labels = table(spark, data_dir, "labels")
    bad = labels.select(F.col("doc_id").alias("page_id"), ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    return url_reputation.judge(table(spark, data_dir, "pages"), bad)


def byte_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-level BPE ids of every document and the digest of what they decode to."""
    coded = byte_bpe.encode_and_decode(table(spark, data_dir, "documents"), byte_vocabulary())
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of at least 0.9."""
    return vector_dedup.near_duplicates(spark, table(spark, data_dir, "embeddings"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every embedding of 64 dimensions around 8 centroids, after 10 rounds."""
    vectors = centroids.whole_numbers(table(spark, data_dir, "embeddings"))
    found = centroids.cluster(spark, vectors, k=8, rounds=10, seed=3)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                        centroids.sha256_text("centroid").alias("centroid_sha256"))


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much the wording of each source departs from the others of its language, and by which terms."""
    return source_divergence.audit(table(spark, data_dir, "documents"))


def piece_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document and the digest of what they decode to."""
    coded = sentence_pieces.encode_and_decode(table(spark, data_dir, "documents"), piece_model())
    spelled = F.array_join(F.col("ids").cast("array<string>"), " ")
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(spelled.cast("binary"), 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
