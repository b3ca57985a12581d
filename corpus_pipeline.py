"""Training-data pipeline over the ``documents`` table.

Bad texts go first, near duplicates next, then passages that many documents share, and what
is left is packed into sequences for training.  Every stage takes the documents that the
one before it kept; all but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotawise.llm import packing, passages, quality, simhash, tokens
from quotawise.llm.storage import written

# A shared passage is boilerplate from so many bytes on, or from so many words if they are short.
PASSAGE_BYTES = 256
PASSAGE_WORDS = 51
SEQUENCE_TOKENS = 2048


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass every rule for prose; null and empty texts don't."""
    whole = docs.select(F.struct("*").alias("document"), "text")
    return quality.quality_ledger(whole).where(quality.passes(quality.PROSE)).select("document.*")


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that of the smallest id, of each group of near duplicates.

    Ids may be null or repeat: texts under one id are told apart, and copies under one id
    leave one row.
    """
    # 128 bits, so equal only for rows with the same id and text.
    identity = ("doc_id", F.col("doc_id").isNull(), "text")
    own = F.struct(F.xxhash64(*identity).alias("one"), F.xxhash64(F.lit("two"), *identity).alias("two"))
    named = docs.select(F.struct("doc_id", own.alias("own")).alias("name"), "text")
    groups = simhash.simhash_groups(named, key="name", shingle=3, radius=3)
    first = groups.where("name.own = component_id.own").select(F.col("name.own").alias("own"))
    whole = docs.select(F.struct("*").alias("document"), own.alias("own"))
    return whole.join(first, "own", "left_semi").dropDuplicates(["own"]).select("document.*")


def shared_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take passages that occur more than once out of the texts; all documents stay."""
    cut = passages.cut_repeats(docs, PASSAGE_BYTES, words=PASSAGE_WORDS)
    return cut.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cut


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token ids of all documents into sequences of bounded length."""
    definition = tokens.read_definition(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return packing.pack_documents(docs, definition, end_id=0, capacity=SEQUENCE_TOKENS)


STAGES = [
    ("quality rules", quality_rules),
    ("SimHash near-dedup", near_duplicates),
    ("suffix-array dedup", shared_passages),
    ("best-fit packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written and read again before the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
