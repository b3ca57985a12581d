"""Hard negatives: vectors of another label that score just below an anchor's own positives.

Vectors are cut into two halves, each with a small codebook; a pair of codewords is a cell.
A row scores no more with an anchor than the two half scores of its codewords, each raised
by the codeword's radius.  The highest sum of such bounds comes first, from a heap over the two
sorted lists, so the cells are visited in falling order of what they can hold.  A search
ends when its score window is certified: no cell that is left can hold a better row.

Rows are dealt evenly over blocks, and every block is an index of its own.  The best rows of
all blocks hold the best rows overall, so the result is exact and no cell can grow too large
for a task.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import written

BLOCK_ROWS = 8192
ANCHOR_ROWS = 16384
# The codebooks are fitted on so many rows at most; radii cover every row.
SAMPLE_ROWS = 20_000
CODEWORDS = 16
# Rows scored at once.
_STEP = 512


def _codebook(half: np.ndarray) -> np.ndarray:
    """Codewords of the half vectors by a few rounds of k-means, the same for the same rows."""
    centres = np.unique(half, axis=0)
    centres = centres[np.linspace(0, len(centres) - 1, min(CODEWORDS, len(centres))).astype(int)]
    for _ in range(8):
        own = _nearest(half, centres)
        for k in np.unique(own):
            centres[k] = half[own == k].mean(axis=0)
    return centres


def _nearest(half: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(axis=1) - 2 * half @ centres.T, axis=1)


def _falling(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[float, int, int]]:
    """Sums of one value of each list with their places, the highest first."""
    a, b = np.argsort(-first), np.argsort(-second)
    heap = [(-first[a[0]] - second[b[0]], 0, 0)]
    while heap:
        total, i, j = heapq.heappop(heap)
        yield -total, int(a[i]), int(b[j])
        # Each pair is reached once: along a row, and down from its first place.
        if j + 1 < len(b):
            heapq.heappush(heap, (-first[a[i]] - second[b[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (-first[a[i + 1]] - second[b[0]], i + 1, 0))


class _Block:
    """Rows sorted by cell, with the reach of every codeword."""

    def __init__(self, rows: pd.DataFrame, books: tuple[np.ndarray, np.ndarray]):
        vectors = np.stack(rows["vector"].to_list()).astype(np.int64)
        self.cut = vectors.shape[1] // 2
        parts = vectors[:, : self.cut].astype(float), vectors[:, self.cut :].astype(float)
        codes = [_nearest(p, b) for p, b in zip(parts, books)]
        self.books, self.reach = books, []
        for part, book, own in zip(parts, books, codes):
            reach = np.full(len(book), -np.inf)
            np.maximum.at(reach, own, np.linalg.norm(part - book[own], axis=1))
            self.reach.append(reach)
        cell = codes[0] * len(books[1]) + codes[1]
        order = np.lexsort((rows["key"].to_numpy(), cell))
        self.places = np.searchsorted(cell[order], np.arange(len(books[0]) * len(books[1]) + 1))
        self.vectors = vectors[order]
        self.uid, self.key = (rows[c].to_numpy()[order] for c in ("uid", "key"))
        self.labels, label = np.unique(rows["label"].to_numpy().astype(str), return_inverse=True)
        self.label = label[order]
        self.most = int(np.abs(vectors).max(initial=0))

    def bounds(self, anchor: np.ndarray) -> list[np.ndarray]:
        halves = anchor[: self.cut].astype(float), anchor[self.cut :].astype(float)
        return [b @ h + np.linalg.norm(h) * r for b, h, r in zip(self.books, halves, self.reach)]

    def search(self, anchor: np.ndarray, allowed: np.ndarray, windows: list[tuple[int, int]], k: int) -> list[np.ndarray]:
        """For each score window (lowest, highest), places of the best ``k`` allowed rows, then their scores."""
        exact = self.most * int(np.abs(anchor).max(initial=0)) * len(anchor) < 1 << 53
        anchor_ = anchor.astype(float) if exact else anchor
        best = [np.empty((2, 0), dtype=np.int64) for _ in windows]
        open_ = [i for i, (low, high) in enumerate(windows) if low <= high]
        waiting: list[np.ndarray] = []
        size = 0
        first, second = self.bounds(anchor)
        present = np.isfinite(first), np.isfinite(second)
        names = [np.flatnonzero(p) for p in present]
        cells = _falling(first[present[0]], second[present[1]])
        while open_:
            bound, i, j = next(cells, (-np.inf, -1, -1))
            if i >= 0:
                # Rounding may lower a bound by less than this.
                bound += 1e-6 + 1e-9 * abs(bound)
                cell = names[0][i] * len(self.books[1]) + names[1][j]
                rows = np.arange(self.places[cell], self.places[cell + 1])
                rows = rows[allowed[rows]]
                waiting.append(rows)
                size += len(rows)
                if size < _STEP:
                    continue
            rows = np.concatenate(waiting) if waiting else np.empty(0, dtype=np.int64)
            waiting, size = [], 0
            scores = (self.vectors[rows].astype(anchor_.dtype) @ anchor_).astype(np.int64)
            for w in list(open_):
                low, high = windows[w]
                fits = (scores >= low) & (scores <= high)
                found = np.concatenate([best[w], np.stack([rows[fits], scores[fits]])], axis=1)
                best[w] = found[:, np.lexsort((self.key[found[0]], -found[1]))[:k]]
                # Ties are decided by key, so an equal bound keeps a window open.
                if bound < low or (best[w].shape[1] == k and best[w][1, -1] > bound):
                    open_.remove(w)
        return best


_FOUND = "anchor long, positive long, uid long, key long, score long"


def _search(books: tuple[np.ndarray, np.ndarray], k: int, window: tuple[int, int] | None):
    """Search a block for a group of anchors: their positives, or negatives for each positive."""

    def run(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(anchors) and len(rows):
            block = _Block(rows, books)
            for a in anchors.itertuples():
                same = block.label == np.searchsorted(block.labels, str(a.label))
                same &= bool(np.isin(str(a.label), block.labels))
                vector = np.asarray(a.vector, dtype=np.int64)
                if window is None:
                    whole = np.iinfo(np.int64)
                    names, windows, allowed = [-1], [(whole.min, whole.max)], same & (block.uid != a.uid)
                else:
                    names, allowed = [p["uid"] for p in a.positives], ~same
                    scores = [int(p["score"]) for p in a.positives]
                    windows = [(-(-window[0] * s // 100), window[1] * s // 100) for s in scores]
                for name, (at, scores) in zip(names, block.search(vector, allowed, windows, k)):
                    found.append((np.full(len(at), a.uid), np.full(len(at), name), block.uid[at], block.key[at], scores))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.empty(0, dtype=np.int64)] * 5
        return pd.DataFrame(dict(zip(["anchor", "positive", "uid", "key", "score"], columns)))

    return run


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    key: str,
    vector: str,
    label: str,
    positives: int = 5,
    negatives: int = 10,
    window: tuple[int, int] = (30, 90),
) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id`` and the two scores.

    An anchor's positives are the other rows of its label with the highest inner products.
    For each, the ``negatives`` best rows of other labels follow whose score lies in
    ``window``, in per cent of the positive's score.  Ties go to the smaller key.

    ``vector`` holds whole numbers; missing components of a shorter vector count as 0.  Rows
    with a null key, label, vector or component take no part.  Repeated rows are rows of
    their own.  Anchors without positives or fitting negatives, and empty tables, give no
    rows.  Other columns are ignored.
    """
    if not 0 <= window[0] <= window[1]:
        raise ValueError("window must ascend from 0")
    rows = vectors.select(
        F.col(f"`{key}`").cast("long").alias("key"),
        F.col(f"`{label}`").cast("string").alias("label"),
        F.col(f"`{vector}`").cast("array<long>").alias("vector"),
        is_anchor.alias("is_anchor"),
    ).where("key IS NOT NULL AND label IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
    rows = written(rows.withColumn("uid", F.monotonically_increasing_id()), "vectors")
    n, n_anchors, size = rows.agg(F.count("*"), F.count_if("is_anchor"), F.max(F.size("vector"))).first()
    if not n_anchors:
        return vectors.sparkSession.createDataFrame(
            [], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
        )
    # Two components at least, so that both halves have some.
    missing = F.array_repeat(F.lit(0).cast("long"), F.lit(max(size, 2)) - F.size("vector"))
    rows = rows.withColumn("vector", F.concat("vector", missing))
    sample = rows.select("uid", "vector").orderBy(F.xxhash64("uid"), "uid").limit(SAMPLE_ROWS).toPandas()
    matrix = np.stack(sample["vector"].to_list()).astype(float)
    cut = matrix.shape[1] // 2
    books = _codebook(matrix[:, :cut]), _codebook(matrix[:, cut:])

    parts, groups = -(-n // BLOCK_ROWS), -(-n_anchors // ANCHOR_ROWS)

    def dealt(column: str, count: int) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(count)).cast("int")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    blocks = rows.select("uid", "key", "label", "vector", dealt("uid", parts).alias("part"), every(groups).alias("group"))

    def meet(anchors: DataFrame, k: int, within: tuple[int, int] | None) -> DataFrame:
        asked = anchors.select("*", dealt("uid", groups).alias("group"), every(parts).alias("part"))
        found = asked.groupBy("group", "part").cogroup(blocks.groupBy("group", "part")).applyInPandas(
            _search(books, k, within), _FOUND
        )
        best = Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "key", "uid")
        return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)

    anchors = written(rows.where("is_anchor").select("uid", "key", "label", "vector"), "anchors")
    own = written(meet(anchors, positives, None), "positives")
    asked = own.groupBy(F.col("anchor").alias("uid")).agg(F.collect_list(F.struct("uid", "score")).alias("positives"))
    found = meet(anchors.join(asked, "uid"), negatives, window)
    names = anchors.select(F.col("uid").alias("anchor"), F.col("key").alias("anchor_id"))
    pairs = own.select(
        "anchor", F.col("uid").alias("positive"), F.col("key").alias("positive_id"), F.col("score").alias("positive_score")
    )
    return (
        found.join(pairs, ["anchor", "positive"])
        .join(names, "anchor")
        .select(
            "anchor_id", "positive_id", "rank", F.col("key").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
        )
    )
