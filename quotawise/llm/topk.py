"""Exact top-k inner products by distributed histogram selection.

Vectors are stored in blocks, and every group of queries meets every block.  All scores are
computed, but only histograms of them leave a task: each round narrows, for every query,
the score range that holds its k-th best value, until that value is known.  A last round
returns the scores from there on, with ties broken by the smaller key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import written

BLOCK_ROWS = 8192
QUERY_ROWS = 1024
BINS = 2048
# Queries scored at once against a block.
_STEP = 128



def _matrix(vectors: pd.Series) -> tuple[np.ndarray, int]:
    """Vectors as the smallest integer type that holds them, filled with zeros to one length."""
    size = max(map(len, vectors), default=0)
    rows = np.zeros((len(vectors), size), dtype=np.int64)
    for i, v in enumerate(vectors):
        rows[i, : len(v)] = v
    most = max(int(rows.max(initial=0)), -int(rows.min(initial=0)) - 1)
    return rows.astype(next(t for t in ("<i1", "<i2", "<i4", "<i8") if most <= np.iinfo(t).max)), size


def _pack(names: list[str]):
    """Join the rows of a partition to blocks: the vectors and the named number columns."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part = TaskContext.get().partitionId()
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                rows = batch.iloc[at : at + BLOCK_ROWS]
                matrix, size = _matrix(rows["vector"])
                numbers = {n: [rows[n].to_numpy().astype("<i8").tobytes()] for n in names}
                yield pd.DataFrame({"part": part, "size": size, "kind": matrix.dtype.str, "matrix": [matrix.tobytes()], **numbers})

    return run


def _packed_schema(names: list[str]) -> str:
    return ", ".join(["part int, size int, kind string, matrix binary", *(f"{n} binary" for n in names)])


def _unpack(row, side: str, names: list[str]) -> tuple[np.ndarray, ...]:
    matrix = np.frombuffer(getattr(row, f"{side}_matrix"), dtype=getattr(row, f"{side}_kind"))
    numbers = [np.frombuffer(getattr(row, f"{side}_{n}"), dtype="<i8") for n in names]
    return matrix.reshape(len(numbers[0]), getattr(row, f"{side}_size")), *numbers


def _scores(queries: np.ndarray, vectors: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """Integer inner products of a few queries at a time with all vectors."""
    size = max(queries.shape[1], vectors.shape[1])
    queries, vectors = (np.pad(m, ((0, 0), (0, size - m.shape[1]))) for m in (queries, vectors))
    most = [max(abs(int(m.max(initial=0))), abs(int(m.min(initial=0)))) for m in (queries, vectors)]
    # Floating point is exact, and much faster, while all sums stay below 2^53.
    kind = np.float64 if most[0] * most[1] * size < 1 << 53 else np.int64
    right = vectors.T.astype(kind)
    for at in range(0, len(queries), _STEP):
        rows = slice(at, at + _STEP)
        yield rows, (queries[rows].astype(kind) @ right).astype(np.int64)


def _histograms(k: int):
    """Counts of each query's scores in its range, from the top down to the block's own k-th."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                queries, uid, low, span, above = _unpack(row, "q", ["uid", "low", "span", "above"])
                width = -(-span // BINS)
                vectors, own = _unpack(row, "v", ["uid"])
                for part, scores in _scores(queries, vectors):
                    scores -= low[part, None]
                    used = (scores >= 0) & (scores < span[part, None]) & (own != uid[part, None])
                    place = scores // width[part, None] + np.arange(len(scores))[:, None] * BINS
                    counts = np.bincount(place[used], minlength=len(scores) * BINS).reshape(-1, BINS)
                    higher = np.cumsum(counts[:, ::-1], axis=1)[:, ::-1] - counts
                    of, bins = np.nonzero((counts > 0) & (higher < k - above[part, None]))
                    yield pd.DataFrame({"uid": uid[part][of], "bin": bins, "n": counts[of, bins]})

    return run


def _winners(k: int):
    """Scores at or above each query's k-th best value; of ties there, the k smallest keys."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                queries, uid, low, key = _unpack(row, "q", ["uid", "low", "key"])
                vectors, own, keys = _unpack(row, "v", ["uid", "key"])
                by_key = np.argsort(keys, kind="stable")
                for part, scores in _scores(queries, vectors[by_key]):
                    used = (scores >= low[part, None]) & (own[by_key] != uid[part, None])
                    tied = used & (scores == low[part, None])
                    used &= ~tied | (np.cumsum(tied, axis=1) <= k)
                    of, at = np.nonzero(used)
                    yield pd.DataFrame(
                        {"uid": uid[part][of], "query_id": key[part][of], "vec_id": keys[by_key][at], "score": scores[of, at]}
                    )

    return run


def _meet(queries: DataFrame, blocks: DataFrame, groups: int, parts: int, names: list[str]) -> DataFrame:
    """Every packed group of queries beside every block of vectors, one pair a row."""
    packed = queries.repartition(groups).mapInPandas(_pack(names), _packed_schema(names))
    left = packed.select(*[F.col(c).alias(f"q_{c}") for c in packed.columns]).withColumn(
        "v_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    )
    right = blocks.select(*[F.col(c).alias(f"v_{c}") for c in blocks.columns]).withColumn(
        "q_part", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))
    )
    return left.join(right, ["q_part", "v_part"])


def top_k(vectors: DataFrame, is_query: Column, k: int, key: str, vector: str) -> DataFrame:
    """The ``k`` highest inner products of every query row with all other rows.

    ``vector`` holds whole numbers; missing components of a shorter vector count as 0.
    Rows with a null key, a null vector or a null component take no part.  Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the smaller
    ``vec_id``.  A query with fewer other rows returns them all.  Rows that repeat are
    candidates of their own, and queries of their own.
    """
    spark = vectors.sparkSession
    v = F.col(f"`{vector}`")
    rows = vectors.select(
        F.col(f"`{key}`").cast("long").alias("key"), v.cast("array<long>").alias("vector"), is_query.alias("is_query")
    ).where(F.col("key").isNotNull() & F.col("vector").isNotNull() & F.forall("vector", lambda x: x.isNotNull()))
    rows = written(rows.withColumn("uid", F.monotonically_increasing_id()), "vectors")
    asked = rows.where("is_query").select("uid", "key", "vector")
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    n, n_queries, longest = rows.agg(F.count("*"), F.count_if("is_query"), F.max(F.sqrt(square))).first()
    result = "query_id long, rank int, vec_id long, score long"
    if not n_queries:
        return spark.createDataFrame([], result)
    parts, groups = -(-n // BLOCK_ROWS), -(-n_queries // QUERY_ROWS)
    names = ["uid", "key"]
    blocks = written(rows.repartition(parts).mapInPandas(_pack(names), _packed_schema(names)), "vector-blocks")
    # No inner product exceeds the product of the lengths.
    bound = F.ceil(F.sqrt(square) * longest * 1.000001).cast("long") + 1
    state = asked.select(
        "uid", (-bound).alias("low"), (2 * bound + 1).alias("span"), F.lit(0).cast("long").alias("above")
    )
    state = written(state, "score-ranges")
    best_first = Window.partitionBy("uid").orderBy(F.desc("bin"))
    while state.where("span > 0").limit(1).count():
        open_ = asked.join(state.where("span > 0"), "uid")
        counts = (
            _meet(open_, blocks, groups, parts, ["uid", "low", "span", "above"])
            .mapInPandas(_histograms(k), "uid long, bin long, n long")
            .groupBy("uid", "bin")
            .agg(F.sum("n").alias("n"))
            .withColumn("reached", F.sum("n").over(best_first))
            .join(state.select("uid", "above"), "uid")
        )
        # The highest bin at which k scores are reached holds the k-th best value.
        holds = (
            counts.where(F.col("above") + F.col("reached") >= k)
            .groupBy("uid")
            .agg(F.max_by(F.struct("bin", (F.col("reached") - F.col("n")).alias("over")), "bin").alias("h"))
        )
        # A query without such a bin has fewer than k candidates and takes them all.
        width = F.ceil(F.col("span") / BINS)
        state = written(
            state.join(holds, "uid", "left").select(
                "uid",
                (F.col("low") + F.coalesce(F.col("h.bin"), F.lit(0)) * width).alias("low"),
                F.when(F.col("h").isNotNull() & (width > 1), width).otherwise(0).cast("long").alias("span"),
                (F.col("above") + F.coalesce(F.col("h.over"), F.lit(0))).alias("above"),
            ),
            "score-ranges",
        )
    found = _meet(asked.join(state, "uid"), blocks, groups, parts, ["uid", "low", "key"]).mapInPandas(
        _winners(k), "uid long, query_id long, vec_id long, score long"
    )
    rank = F.row_number().over(Window.partitionBy("uid").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
