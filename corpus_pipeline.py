"""Prepare a corpus for training: from raw documents to token ids.

Each stage reads what the one before it wrote.  All but the last return the columns of
``documents``; ``run`` writes every stage's result as Parquet in the shared checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm import bpe, language, mixing, secrets, simhash
from fleetscope.llm.common import in_training
from fleetscope.llm.jobs import vocabulary_path
from fleetscope.session import scratch_path

#: Share of a text's letters that must be in languages of the corpus, in one or in several.
LEAST_LANGUAGE_SHARE = 0.5


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters and those that are mostly in no language of the corpus."""
    profiles = language.learn_profiles(docs.where(in_training()))
    found = language.identify(docs, profiles)
    return found.where(F.col("lang_known") >= LEAST_LANGUAGE_SHARE).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of every group of near-duplicates, the one with the smallest id."""
    return simhash.one_of_each(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mask secrets in the texts; ``n_chars`` follows the new text."""
    masked = secrets.mask_secrets(docs)
    return masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources have their target weights."""
    return mixing.mixed_documents(docs)


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the texts; ``token_ids`` packs little-endian unsigned 32-bit integers."""
    tokens = bpe.encode(docs, vocabulary_path())
    return tokens.select("doc_id", "source", "lang", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", known_language),
    ("near_duplicates", without_near_duplicates),
    ("secrets", without_secrets),
    ("mix", mixed_sources),
    ("tokens", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's result."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
