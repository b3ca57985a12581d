"""Rendezvous hashing of record keys over weighted shards.

Each record scores every shard from a hash of its key and the shard number and goes to
the best one.  The choice needs no shared state, and adding a shard only moves the
records that score best there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows numbered in one task.
ROWS_PER_BLOCK = 200_000


def _score(key: Column, shard: int, weight: float) -> Column:
    # A uniform draw in (0, 1) from the hash's upper 53 bits; -w / ln(u) makes a
    # shard win in proportion to its weight.
    draw = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11).cast("double") + 0.5) / float(2**53)
    return F.struct((F.lit(-float(weight)) / F.log(draw)).alias("score"), F.lit(shard).alias("shard"))


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard (from 0) of a key; a null key has a shard of its own like any other value."""
    if not weights or min(weights) <= 0:
        raise ValueError("weights must be positive, one for each shard")
    scores = [_score(key, shard, weight) for shard, weight in enumerate(weights)]
    return (F.greatest(*scores) if len(scores) > 1 else scores[0])["shard"]


def shard_records(docs: DataFrame, weights: Sequence[float], key: str = "doc_id", text: str = "text", grown_by: float | None = None) -> DataFrame:
    """Deal rows out to shards and number them gaplessly inside each shard.

    Returns the key, ``size`` (UTF-8 bytes of the text plus 1; a null text has none),
    ``text_crc32``, ``shard``, ``slot`` and ``grown_shard``, the shard of the row after
    one shard of weight ``grown_by`` is added (null without it).  Repeated rows are
    numbered one by one; an empty table gives an empty result.
    """
    k = F.col(f"`{key}`")
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    blocks = max(1, docs.count() // (ROWS_PER_BLOCK * len(weights)))
    block = F.pmod(F.xxhash64(k), F.lit(blocks))
    shard = rendezvous_shard(k, weights)
    grown = rendezvous_shard(k, [*weights, grown_by]) if grown_by else F.lit(None).cast("int")
    rows = docs.select(
        k.alias("key"),
        (F.octet_length(body) + 1).cast("long").alias("size"),
        F.crc32(body).alias("text_crc32"),
        shard.alias("shard"),
        grown.alias("grown_shard"),
        block.alias("block"),
    )
    # Slots before a block: one count per shard and block, from the key column alone.
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        docs.select(shard.alias("shard"), block.alias("block"))
        .groupBy("shard", "block")
        .agg(F.count("*").alias("n"))
        .select("shard", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    )
    place = F.row_number().over(Window.partitionBy("shard", "block").orderBy("key", "text_crc32", "size"))
    return (
        rows.withColumn("place", place)
        .join(offsets, ["shard", "block"])
        .select(
            F.col("key").alias(key),
            "size",
            "text_crc32",
            "shard",
            (F.col("offset") + F.col("place") - 1).cast("long").alias("slot"),
            "grown_shard",
        )
    )
