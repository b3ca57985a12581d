"""Token ids in a compact binary table, sorted by document.

Ids are replaced by their frequency rank in the corpus, so that common ids are small
numbers.  A number takes one to four bytes; the lengths of four numbers share one
control byte, and control and data bytes lie in separate columns.  A reader finds the
place of every number with one table lookup per control byte.

A folder of token files holds two tables: ``blocks``, and ``vocabulary`` with the id of
every rank.  It can be read with nothing else at hand.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotawise.session import checkpoint_root

from . import tokens
from .storage import written

# Ids of one stored block, unless a single document has more.
BLOCK_IDS = 1 << 20

_BLOCKS = "shard int, place long, docs array<long>, sizes array<long>, n_ids long, control binary, data binary"

_CODES = np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3
# Of every control byte: bytes of its four numbers, and where each begins.
_TOTAL = (_CODES + 1).sum(axis=1)
_BEGINS = np.cumsum(_CODES + 1, axis=1) - (_CODES + 1)
_MASKS = np.array([0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], dtype=np.uint32)


def encode_numbers(values: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit numbers."""
    values = values.astype("<u4")
    codes = (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    data = values.view(np.uint8).reshape(-1, 4)[np.arange(4) <= codes[:, None]]
    codes = np.append(codes, np.zeros(-len(codes) % 4, dtype=np.uint8)).reshape(-1, 4)
    control = codes[:, 0] | codes[:, 1] << 2 | codes[:, 2] << 4 | codes[:, 3] << 6
    return control.astype(np.uint8).tobytes(), data.tobytes()


def decode_numbers(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The numbers that ``encode_numbers`` stored."""
    quads = np.frombuffer(control, dtype=np.uint8)
    ends = np.cumsum(_TOTAL[quads])
    begins = ((ends - _TOTAL[quads])[:, None] + _BEGINS[quads]).ravel()[:count]
    # Four bytes from each place on, of which the number's own are kept.
    raw = np.frombuffer(data + bytes(8), dtype=np.uint8)
    words = np.lib.stride_tricks.as_strided(raw[: len(raw) - 3], shape=(len(raw) - 3, 4), strides=(1, 1))
    found = words[begins].view("<u4").ravel()
    return found & _MASKS[_CODES[quads].ravel()[:count]]


def write_tokens(
    docs: DataFrame, definition: str, end_id: int, key: str = "doc_id", text: str = "text", folder: str | None = None
) -> str:
    """Store all texts' ids in ascending key order; returns the folder of the token files.

    A block row has its shard and number in it, the documents' keys and id counts, and the
    control and data bytes.  Shards are ranges of the key.  ``folder`` must be new; without
    it, one is made below ``spark.checkpoint.dir``.

    Null and empty texts are stored as the end id alone, repeated rows and keys one by one,
    null keys first.  Other columns are left out, and an empty table gives files without rows.
    """
    folder = folder or f"{checkpoint_root(docs.sparkSession)}/corpus/token-files-{uuid.uuid4().hex}"
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = tokens.encoder(shared.value)
        shard = TaskContext.get().partitionId()
        place = 0
        for batch in batches:
            ids = [np.append(found, end_id).astype(encoder.dtype).tobytes() for found in encoder.encode(batch["body"])]
            yield pd.DataFrame({"shard": shard, "place": range(place, place + len(ids)), "doc": batch["doc"].astype("Int64"), "ids": ids})
            place += len(ids)

    width = tokens.WordEncoder(definition).dtype
    size = int(np.iinfo(width).max) + 1 if width.itemsize == 2 else 1 << 20

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(size, dtype=np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch["ids"]), dtype=width), minlength=size)
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"id": seen, "n": total[seen]})

    rows = docs.select(F.col(f"`{key}`").cast("long").alias("doc"), F.col(f"`{text}`").alias("body"))
    coded = written(
        rows.repartitionByRange("doc").sortWithinPartitions("doc").mapInPandas(encode, "shard int, place long, doc long, ids binary"),
        "ids",
    )
    # One row per id of the vocabulary, whatever the size of the corpus.
    counts = coded.select("ids").mapInPandas(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    by_rank = counts.sort_values(["n", "id"], ascending=[False, True])["id"].to_numpy().astype(np.uint32)
    ranks = np.zeros(int(by_rank.max(initial=0)) + 1, dtype=np.uint32)
    ranks[by_rank] = np.arange(len(by_rank), dtype=np.uint32)

    def store(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes = batch["ids"].str.len().to_numpy() // width.itemsize
            # A block ends at a document, at a new shard, or with the batch.
            number = (np.cumsum(sizes) - sizes) // BLOCK_IDS
            for (shard, _), part in batch.groupby(["shard", number], sort=False):
                control, data = encode_numbers(ranks[np.frombuffer(b"".join(part["ids"]), dtype=width)])
                yield pd.DataFrame(
                    {
                        "shard": [shard],
                        "place": [part["place"].iloc[0]],
                        "docs": [[None if pd.isna(d) else int(d) for d in part["doc"]]],
                        "sizes": [sizes[part.index - batch.index[0]].astype(np.int64)],
                        "n_ids": [int(sizes[part.index - batch.index[0]].sum())],
                        "control": [control],
                        "data": [data],
                    }
                )

    vocabulary = pd.DataFrame({"rank": np.arange(len(by_rank)), "id": by_rank.astype(np.int64)})
    docs.sparkSession.createDataFrame(vocabulary, "rank long, id long").coalesce(1).write.parquet(f"{folder}/vocabulary")
    coded.mapInPandas(store, _BLOCKS).write.parquet(f"{folder}/blocks")
    return folder


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored document: key, ids of all documents before it, id count and checksum.

    The folder is one that ``write_tokens`` made; every stored document has its row, those
    with a null or repeated key too.
    """
    blocks = spark.read.schema(_BLOCKS).parquet(f"{folder}/blocks")
    # At most one row per id of the tokenizer.
    vocabulary = spark.read.schema("rank long, id long").parquet(f"{folder}/vocabulary").toPandas()
    by_rank = vocabulary.sort_values("rank")["id"].to_numpy().astype(np.uint32)
    inside = Window.partitionBy("shard").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    # One row per shard, of which there are as many as write tasks.
    before = shards.select(
        "shard", F.coalesce(F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before")
    )
    starts = (
        blocks.select("shard", "place", F.coalesce(F.sum("n_ids").over(inside), F.lit(0)).alias("inside"))
        .join(before, "shard")
        .select("shard", "place", (F.col("inside") + F.col("before")).alias("start"))
    )

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids = by_rank[decode_numbers(row.control, row.data, row.n_ids)].astype("<u4")
                ends = np.cumsum(row.sizes)
                begins = ends - row.sizes
                yield pd.DataFrame(
                    {
                        "shard": row.shard,
                        "place": row.place,
                        "doc": pd.array(row.docs, dtype="Int64") if not np.issubdtype(np.asarray(row.docs).dtype, np.floating) else pd.Series(row.docs).astype("Int64"),
                        "at": begins,
                        "n_tokens": row.sizes,
                        "crc": [zlib.crc32(ids[a:b]) for a, b in zip(begins, ends)],
                    }
                )

    read = blocks.mapInPandas(decode, "shard int, place long, doc long, at long, n_tokens long, crc long")
    return read.join(starts, ["shard", "place"]).select(
        "doc", (F.col("start") + F.col("at")).alias("start"), "n_tokens", F.col("crc").alias("ids_crc32")
    )
