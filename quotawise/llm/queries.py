"""The operators applied to the tables of a data folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import bpe, licenses, packing, pages, passages, quality, sharding, simhash, token_files, tokens, topk


def _documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def _vocabulary(name: str) -> str:
    """A public tokenizer's definition from the folder that TOKENIZER_DIR names."""
    return tokens.read_definition(os.path.join(os.environ["TOKENIZER_DIR"], name))


def license_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License phrases and notices of every document."""
    return licenses.scan_licenses(_documents(spark, sf_dir))


def simhash_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate group of every document: 3-word shingles, at most 3 differing bits."""
    return simhash.simhash_groups(_documents(spark, sf_dir), shingle=3, radius=3)


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Eight equal shards by document id, and where each document goes with a ninth."""
    shards = sharding.shard_records(_documents(spark, sf_dir), [1.0] * 8, grown_by=1.0)
    return shards.select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )


def quality_decisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measurements of every document and the verdict of the base and the prose policy."""
    ledger = quality.quality_ledger(_documents(spark, sf_dir).select("doc_id", "text"))
    return ledger.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality.passes(quality.BASE)).alias("base_failed"),
        quality.passes(quality.PROSE).alias("kept"),
        "failed_rules",
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in as few sequences of 2048 tokens as best-fit packing finds."""
    return packing.pack_documents(_documents(spark, sf_dir), _vocabulary("word_bpe_49k.json"), end_id=0, capacity=2048)


def token_file_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents' ids as compact token files and read every document back."""
    folder = token_files.write_tokens(_documents(spark, sf_dir), _vocabulary("word_bpe_49k.json"), end_id=2)
    return token_files.read_tokens(spark, folder).withColumnRenamed("doc", "doc_id")


def byte_pair_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Byte-level ids of every document, and the text that they decode to."""
    return bpe.round_trip(_documents(spark, sf_dir), _vocabulary("byte_bpe_50k.json"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without the passages that occur again.

    The counts and the checksum are about strings of 400 bytes.  ``text`` also lacks shorter
    passages of more than 50 words.
    """
    found = passages.repeated_spans(_documents(spark, sf_dir).select("doc_id", "text"), 400, words=51)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    kept = found.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        passages.without_spans(F.col("text"), F.col("spans")).alias("kept"),
        passages.without_spans(F.col("text"), F.col("passages")).alias("rest"),
    )
    # A cut may split a character; its rest is replaced in the text, not in the checksum.
    return kept.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("rest").cast("string")).alias("text"),
    )


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, in steps of 1/64 per component.

    Vectors with a null, infinite or undefined component take no part.
    """
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64))
    return topk.top_k(
        vectors.where(finite).select("vec_id", steps.alias("steps")), F.col("vec_id") % 20 == 0, 20, "vec_id", "steps"
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every web page."""
    found = pages.extract_pages(spark.read.parquet(f"{sf_dir}/pages.parquet"))
    return found.select("page_id", "url", "text", "n_chars")
