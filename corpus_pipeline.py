"""Prepare a document corpus for training a language model, stage by stage.

Each stage takes all rows that its predecessor kept and is written as a Parquet
table before the next one reads it, so a lost executor never costs more than the
stage it worked on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.byte_pairs import encode_texts
from starloom.llm.contamination import without_test_items
from starloom.llm.near_duplicates import one_of_each
from starloom.llm.personal_data import fit_secrets, redact_texts
from starloom.llm.quality_votes import fit_quality, keep_good_texts
from starloom.llm.queries import benchmark_items, table, tokenizer_definition
from starloom.session import scratch_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that look like those labelled as bad."""
    return keep_good_texts(docs, fit_quality(docs, table(spark, root, "labels")))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that contain test items of the benchmark."""
    return without_test_items(docs, benchmark_items(spark, root))


def redact_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data and credentials by their kind."""
    return redact_texts(docs, fit_secrets(docs)).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document: doc_id, n_tokens and token_ids (little-endian unsigned 32-bit integers)."""
    encoded = encode_texts(docs, tokenizer_definition())
    return encoded.select("doc_id", (F.length("token_ids") / 4).cast("bigint").alias("n_tokens"), "token_ids")


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_similar),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("tokens", encode_documents),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root`` and return the last one's table."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
