"""Near-duplicate documents by SimHash fingerprints and covering bit masks.

A fingerprint has a bit set where more than half of the shingle hashes have it.  To find
all fingerprints within a given number of bits, every bit gets a non-zero vector of
``radius + 1`` bits; each non-zero vector ``v`` then defines a mask that keeps the bits
whose vector has an odd product with ``v``.  The vectors of up to ``radius`` differing
bits never span the whole space, so some mask leaves all of them out: every pair within
the radius agrees under at least one mask.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .storage import written

SEED = 42
# Fingerprints of one bucket that are compared in one task.
BUCKET_ROWS = 8192
# Shingle hashes whose bits are counted at once.
_BLOCK = 1 << 16


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash over word shingles, as a signed 64-bit integer; 0 without words.

    Words are split at ASCII white space after lower-casing A-Z.  A text of fewer words
    than a shingle counts as one shingle.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate((len(w) + 1 for w in words), initial=-1))[1:]
    starts = [0, *(e + 1 for e in ends[:-1])]
    last = ends[min(shingle, len(words)) - 1 :]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s:e], SEED) for s, e in zip(starts, last)], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), _BLOCK):
        bits = np.unpackbits(hashes[at : at + _BLOCK].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    value = int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])
    return value - (1 << 64) if value >= 1 << 63 else value


def covering_masks(radius: int) -> list[int]:
    """Bit masks such that any two 64-bit values within ``radius`` bits agree under one."""
    size = (1 << (radius + 1)) - 1
    masks = []
    for v in range(1, size + 1):
        mask = sum(1 << bit for bit in range(64) if ((bit % size + 1) & v).bit_count() % 2)
        masks.append(mask - (1 << 64) if mask >= 1 << 63 else mask)
    return masks


def _links(bucket: np.ndarray, prints: np.ndarray, radius: int) -> tuple[list[int], list[int]]:
    """Links that join what lies within the radius inside each bucket, as places in the arrays.

    Rows are sorted by bucket.  Row ``i`` is compared with row ``i + d`` for growing
    distances ``d`` until no bucket is that long; a pair already joined adds no link.
    """
    parent = np.arange(len(prints))
    left: list[int] = []
    right: list[int] = []
    at, step = np.arange(len(prints)), 1
    while True:
        at = at[at + step < len(prints)]
        at = at[bucket[at] == bucket[at + step]]
        if not len(at):
            return left, right
        near = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= radius]
        near = near[parent[near] != parent[near + step]]
        for i in near.tolist():
            a, b = i, i + step
            while parent[a] != a:
                a = parent[a]
            while parent[b] != b:
                b = parent[b]
            if a != b:
                parent[max(a, b)] = min(a, b)
                left.append(i)
                right.append(i + step)
        if len(near):
            while not np.array_equal(parent, above := parent[parent]):
                parent = above
        step += 1


def _link_buckets(radius: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            key = pd.util.hash_pandas_object(rows[["mask", "masked", "one", "two"]], index=False).to_numpy()
            # The last bucket may go on in the next batch.
            cut = len(key) - int(np.argmax(key[::-1] != key[-1])) if (key != key[-1]).any() else 0
            yield _as_links(key[:cut], rows["print"].to_numpy()[:cut], radius)
            rest = rows.iloc[cut:]
        if rest is not None and len(rest):
            yield _as_links(np.zeros(len(rest), dtype=np.uint64), rest["print"].to_numpy(), radius)

    return run


def _as_links(key: np.ndarray, prints: np.ndarray, radius: int) -> pd.DataFrame:
    left, right = _links(key, prints, radius)
    return pd.DataFrame({"a": prints[left], "b": prints[right]})


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links between distinct 64-bit ``print`` values that join all within ``radius`` bits.

    Values that can be reached from each other in steps of at most ``radius`` bits are
    joined by the links; pairs that add nothing to that are left out.  A bucket of more
    than ``BUCKET_ROWS`` values is split into parts, and every two parts meet in a task.
    """
    masks = F.array(
        *[
            F.struct(F.lit(i).alias("mask"), F.col("print").bitwiseAND(F.lit(m)).alias("masked"))
            for i, m in enumerate(covering_masks(radius))
        ]
    )
    rows = prints.select("print", F.inline(masks))
    large = (
        rows.groupBy("mask", "masked")
        .agg(F.count("*").alias("n"))
        .where(F.col("n") > BUCKET_ROWS)
        .select("mask", "masked", F.ceil(F.col("n") / BUCKET_ROWS).cast("int").alias("parts"))
    )
    dealt = (
        rows.join(large, ["mask", "masked"], "left")
        .withColumn("parts", F.coalesce("parts", F.lit(1)))
        .withColumn("part", F.pmod(F.xxhash64("print"), F.col("parts")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("print", "mask", "masked", F.least("part", "other").alias("one"), F.greatest("part", "other").alias("two"))
    )
    bucket = ["mask", "masked", "one", "two"]
    return (
        dealt.repartition(*bucket)
        .sortWithinPartitions(*bucket)
        .mapInPandas(_link_buckets(radius), "a long, b long")
    )


def simhash_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, radius: int = 3) -> DataFrame:
    """One row per row of ``docs``: key, fingerprint (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest key that can be reached over links of at most
    ``radius`` differing bits.  Texts without words have the fingerprint 0 and are linked
    like any other; repeated rows share a component; an empty table gives no rows.
    """

    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    marked = written(docs.select(F.col(f"`{key}`").alias("key"), prints(F.col(f"`{text}`")).alias("print")), "fingerprints")
    distinct = marked.groupBy("print").agg(F.min("key").alias("first"))
    groups = connected_components(near_links(distinct.select("print"), radius))
    # The smallest key of a group, from one row per distinct fingerprint.
    members = distinct.join(groups, F.col("print") == F.col("node"), "left").withColumn(
        "root", F.coalesce("root", "print")
    )
    smallest = members.groupBy("root").agg(F.min("first").alias("component_id"))
    named = members.select("print", "root").join(smallest, "root").select("print", "component_id")
    return marked.join(named, "print").select(
        F.col("key").alias(key),
        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        "component_id",
    )
