"""Best-fit packing of tokenized documents into sequences of bounded length.

Documents longer than a sequence are cut into full sequences and a rest.  The rests are
packed best-fit, largest first, inside each partition.  Sequences that are nearly full are
done; the others go on as items to the next round, on fewer partitions, until all
that is left has been packed together or a round joins nothing more.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import tokens
from .storage import written

# Items packed in one task.
ITEMS_PER_TASK = 100_000
# Partitions whose leftovers meet in the next round.
FAN_IN = 4
# A sequence with at most this share of its room free is done.
SLACK = 1 / 256

# One packed piece of a document inside a sequence.
_PIECE = np.dtype([("doc", "<i8"), ("null", "i1"), ("piece", "<i4"), ("start", "<i8"), ("length", "<i4"), ("crc", "<u4")])


def token_pieces(docs: DataFrame, definition: str, end_id: int, capacity: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut every document's ids and one ``end_id`` into pieces of at most ``capacity``."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = tokens.encoder(shared.value).encode
        for batch in batches:
            rows = []
            for doc, found in zip(batch["doc"], encode(batch["body"])):
                ids = np.append(found, end_id).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start : start + capacity]
                    rows.append((doc, piece, start, len(part), zlib.crc32(part)))
            out = pd.DataFrame(rows, columns=["doc", "piece", "start", "length", "crc"])
            yield out.astype({"doc": "Int64"})

    return docs.select(F.col(f"`{key}`").cast("long").alias("doc"), F.col(f"`{text}`").alias("body")).mapInPandas(
        cut, "doc long, piece int, start long, length long, crc long"
    )


def best_fit(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of every item: largest items first, each to the fullest bin that has room."""
    bins = np.empty(len(sizes), dtype=np.int64)
    rooms: list[list[int]] = [[] for _ in range(capacity + 1)]
    free = 0  # bit r is set while some bin has exactly r left
    count = 0
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        fits = free >> size
        if fits:
            room = size + (fits & -fits).bit_length() - 1
            target = rooms[room].pop()
            if not rooms[room]:
                free ^= 1 << room
        else:
            room, target = capacity, count
            count += 1
        bins[item] = target
        room -= size
        rooms[room].append(target)
        free |= 1 << room
    return bins


def _round(capacity: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = list(batches)
        items = pd.concat(parts, ignore_index=True) if parts else pd.DataFrame()
        if not len(items):
            return
        sizes = items["fill"].to_numpy()
        bins = best_fit(sizes, capacity)
        members: list[list[bytes]] = [[] for _ in range(int(bins.max()) + 1)]
        for target, content in zip(bins.tolist(), items["members"]):
            members[target].append(bytes(content))
        yield pd.DataFrame(
            {"fill": np.bincount(bins, weights=sizes).astype(np.int64), "members": [b"".join(m) for m in members]}
        )

    return run


def _as_items(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = np.zeros(len(batch), dtype=_PIECE)
        rows["doc"], rows["null"] = batch["doc"].fillna(0), batch["doc"].isna()
        for name in ("piece", "start", "length", "crc"):
            rows[name] = batch[name]
        yield pd.DataFrame({"fill": batch["length"], "members": [r.tobytes() for r in rows]})


def _as_pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at in range(0, len(batch), 4096):
            part = batch.iloc[at : at + 4096]
            found = [np.frombuffer(m, dtype=_PIECE) for m in part["members"]]
            rows = np.concatenate(found)
            offsets = np.concatenate([np.cumsum(m["length"]) - m["length"] for m in found])
            yield pd.DataFrame(
                {
                    "doc": pd.Series(rows["doc"]).astype("Int64").mask(rows["null"] == 1),
                    "piece": rows["piece"],
                    "start": rows["start"],
                    "length": rows["length"].astype(np.int64),
                    "crc": rows["crc"].astype(np.int64),
                    "sequence_id": np.repeat(part["sequence_id"].to_numpy(), [len(m) for m in found]),
                    "offset": offsets.astype(np.int64),
                }
            )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Give every piece a ``sequence_id`` and its ``offset`` there; sequences have no gaps."""
    pieces = written(pieces, "pieces")
    full = pieces.where(F.col("length") == capacity).select(
        "*", (F.monotonically_increasing_id() * 2 + 1).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    bins = "fill long, members binary"
    items = pieces.where(F.col("length") < capacity).mapInPandas(_as_items, bins)
    left = pieces.where(F.col("length") < capacity).count()
    tasks = max(1, -(-left // ITEMS_PER_TASK))
    nearly_full = capacity - int(capacity * SLACK)
    done = []
    while left:
        packed = written(items.repartition(tasks).mapInPandas(_round(capacity), bins), "sequences")
        items = packed.where(F.col("fill") < nearly_full)
        before, left = left, items.count()
        if tasks == 1 or left > 0.999 * before:
            done.append(packed)
            break
        done.append(packed.where(F.col("fill") >= nearly_full))
        tasks = max(-(-tasks // FAN_IN), -(-left // ITEMS_PER_TASK))
    schema = "doc long, piece int, start long, length long, crc long, sequence_id long, offset long"
    for number, packed in enumerate(done):
        ids = (F.monotonically_increasing_id() * len(done) + number) * 2
        full = full.union(packed.select("members", ids.alias("sequence_id")).mapInPandas(_as_pieces, schema))
    return full


def pack_documents(docs: DataFrame, definition: str, end_id: int, capacity: int = 2048, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece of every document and its place in a sequence.

    ``definition`` is the content of a tokenizer's JSON file.  A null or empty text is a
    document of its end id alone; repeated rows are packed one by one; an empty table
    gives no sequences; columns other than the key and the text are left out.
    """
    return pack_pieces(token_pieces(docs, definition, end_id, capacity, key, text), capacity).select(
        F.col("doc").alias(key), "piece", "start", "length", F.col("crc").alias("ids_crc32"), "sequence_id", "offset"
    )
