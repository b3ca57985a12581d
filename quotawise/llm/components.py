"""Connected components of a large graph by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import written


def _to_smallest(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest node around it.

    With ``both_ways`` a node sees all its neighbours and moves the larger ones; else it
    sees the smaller ones only and moves them and itself.
    """
    seen = edges.select("a", "b")
    if both_ways:
        seen = seen.union(edges.select("b", "a"))
    # The minimum is combined in every map task; the join back can split a hot node.
    least = seen.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("k"), F.least("a", "m").alias("m"))
    joined = seen.join(least, F.col("a") == F.col("k"))
    if both_ways:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            least.select(F.col("k").alias("a"), F.col("m").alias("b"))
        )
    return moved.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it reaches, for every linked node.

    ``links`` has two columns of any orderable type.  Every round writes the links to the
    shared folder, which keeps the lineage short, and stops when a round changes nothing.
    The number of rounds grows with the logarithm of the longest chain.  No links give no
    rows; loops and repeated links change nothing.
    """
    a, b = links.columns
    edges = written(
        links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(),
        "links",
    )
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or now[0] == 0:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select("b", "b").distinct()
            )
        state = now
        edges = written(_to_smallest(_to_smallest(edges, True), False), "links")
