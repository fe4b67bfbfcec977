"""Jobs over a folder of tables, each a function of (spark, tables_dir) that returns its result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm import (bpe, language, mixing, ngram_model, passage_dedup, quality, secrets, sharding, simhash, source_audit, topk,
                            vector_dedup)
from fleetscope.llm.common import in_training, read_table

VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def vocabulary_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts by pattern and spans."""
    return secrets.secret_report(read_table(spark, tables_dir, "documents"))


def language_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from the training part of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    profiles = language.learn_profiles(docs.where(in_training()))
    return language.identify(docs.select("doc_id", "text"), profiles).select(
        "doc_id", (~in_training()).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), "lang_spans")


def near_duplicate_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, with hashes of its ids and of what they decode to."""
    path = vocabulary_path()
    tokens = bpe.encode(read_table(spark, tables_dir, "documents").select("doc_id", "text"), path)
    hashed = tokens.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                           F.sha2("token_ids", 256).alias("ids_sha256"), "token_ids")
    return bpe.decode(hashed, path).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of the sources takes of every document."""
    return mixing.mix(read_table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return topk.top_k(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and near-duplicate group of every vector, within its label."""
    return vector_dedup.near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))


def text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from the training part of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "quality")
    model = quality.learn_quality(docs.join(F.broadcast(quality.draw_labels(labels.where(in_training()))), "doc_id"))
    return quality.score_quality(docs, model).select(
        "doc_id", (~in_training()).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well an n-gram model of all documents foresees each of them."""
    return ngram_model.score_texts(read_table(spark, tables_dir, "documents"))


def without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats earlier passages, and a hash of what is left."""
    found = passage_dedup.remove_repeats(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard of every document, equal texts together, sizes nearly equal."""
    return sharding.assign_shards(read_table(spark, tables_dir, "documents"))


def source_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ, and in which words."""
    return source_audit.audit_sources(read_table(spark, tables_dir, "documents"))
