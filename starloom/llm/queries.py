"""The operators applied to the stored tables, one function of (spark, root) each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.byte_pairs import decode_texts, encode_texts
from starloom.llm.contamination import contaminated_documents
from starloom.llm.divergence import audit_sources
from starloom.llm.fingerprints import linked_fingerprints
from starloom.llm.manifest import folded, prove_rows, row_digest
from starloom.llm.near_duplicates import similar_documents
from starloom.llm.page_text import extract_pages
from starloom.llm.personal_data import fit_secrets, find_personal_data
from starloom.llm.quality_rules import judge_quality
from starloom.llm.quality_votes import fit_quality, score_quality
from starloom.llm.repeated_passages import remove_repeated_passages
from starloom.llm.token_files import read_token_files, write_token_files
from starloom.session import scratch_path


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def tokenizer_definition(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The content of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document; a fifth of the labels, chosen by doc_id, is held out for judging the scores."""
    docs = table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_quality(docs, table(spark, root, "labels").where(~held_out))
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def passages_removed(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how many words belong to passages of 50 words that an earlier document has, and the rest's digest."""
    return remove_repeated_passages(table(spark, root, "documents"), window=50).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data and credentials in every document: counts by kind, and the spans."""
    docs = table(spark, root, "documents")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return find_personal_data(docs, fit_secrets(docs)).select(
        "doc_id", count("email"), count("ip"), count("card"), count("phone"),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "secret")), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files and read them back: place, length and checksum of each document's ids."""
    manifest = write_token_files(
        table(spark, root, "documents"), scratch_path(spark, "tokens"), tokenizer_definition(), end_id=0
    )
    return read_token_files(manifest).select(
        "doc_id", "start", (F.length("token_ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("token_ids").alias("ids_crc32")
    )


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Per document, its class of near duplicates (five words, similarity 0.8) and how many documents are linked to it."""
    return similar_documents(table(spark, root, "documents"), threshold=0.8, size=5)


def byte_pair_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode all documents and decode them again: length and digests of ids and text."""
    definition = tokenizer_definition()
    return decode_texts(encode_texts(table(spark, root, "documents"), definition), definition).select(
        "doc_id", (F.length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"),
    )


def benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """The benchmark's test items; each is one text, without an answer of its own."""
    return table(spark, root, "benchmark").select(
        "item_id", F.col("text").alias("question"), F.lit(None).cast("string").alias("answer")
    )


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain test items of the benchmark, with the items."""
    return contaminated_documents(table(spark, root, "documents"), benchmark_items(spark, root))


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Counts, rule failures and language divergence of every document, and whether it is kept."""
    return judge_quality(table(spark, root, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "divergence"
    )


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page and its length."""
    return extract_pages(table(spark, root, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def manifest_proofs(spark: SparkSession, root: str) -> DataFrame:
    """Prove every document against the root of the whole table.

    To show that the proofs tell changed rows from others, the texts of a third of the
    documents, chosen by doc_id, are folded as if their capitals had been lost.
    """
    changed = F.when(
        F.crc32(F.col("doc_id").cast("string")) % 3 == 0,
        F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
    ).otherwise(F.col("text"))
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    rows = table(spark, root, "documents").select(
        "doc_id", "lang", row_digest(*fields, F.col("text")).alias("leaf"), row_digest(*fields, changed).alias("received")
    )
    siblings = F.array_join(F.transform("proof", lambda step: F.concat(step["before"], step["after"])), "")
    return (
        prove_rows(rows)
        .select(
            "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
            folded(F.col("received"), F.col("proof")).alias("folded_root"),
        )
        .withColumn("verified", F.col("folded_root") == F.col("root"))
    )


def fingerprint_classes(spark: SparkSession, root: str) -> DataFrame:
    """Per document, its SimHash fingerprint and the smallest doc_id that links between similar fingerprints lead to."""
    return linked_fingerprints(table(spark, root, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How far the vocabulary of each source is from other sources of its language, and the terms that set it apart."""
    return audit_sources(table(spark, root, "documents"))
