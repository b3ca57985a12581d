"""Consecutive row numbers that stay distributed under skew.

``row_number() OVER (PARTITION BY g ORDER BY k)`` sends every row of a group
to one task.  When one group holds a large share of the table (one agent's
sales, or the whole table for an identity column) that task becomes the
whole job.  ``number_rows`` computes the same numbers in three steps:

1. Range-partition the rows on ``(group, order)`` into a fixed number of
   partitions and sort each partition; a hot group spreads over many
   consecutive partitions.  ``monotonically_increasing_id`` then encodes
   (partition, position in partition) in sorted order.
2. Count the rows of each (partition, group) block.  This table has at most
   one row per group plus one per partition boundary, and a running sum over
   it gives each block's offset within its group.
3. Join the offsets back on (partition, group): number = start + offset +
   position - first position of the block.

Steps 2 and 3 both read the positions of step 1, and the range bounds of
step 1 come from sampling its input, so the sorted, tagged rows are cut off
from their lineage with a reliable ``checkpoint()`` (written to the shared
``spark.checkpoint.dir``) before they are read twice.  Both reads then see
the same partitions, also when an executor is lost and a task re-runs.
Rows that tie on every order key take consecutive numbers in no fixed order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotawise.session import require_checkpoint_dir

_POSITION_BITS = 33


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    partition_by: Sequence[str] = (),
    *,
    start: int = 1,
    name: str = "row_no",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: start, start+1, ... per ``partition_by`` group in ``order_by`` order.

    ``order_by`` entries are columns or sort orders (``F.desc_nulls_last``);
    plain names sort ascending with NULLs last.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    groups = list(partition_by)
    orders = [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in order_by]
    sort_spec = [F.col(g).asc_nulls_last() for g in groups] + orders

    ranged = (
        df.repartitionByRange(n, *sort_spec)
        .sortWithinPartitions(*sort_spec)
        .withColumn("_qw_mid", F.monotonically_increasing_id())
        .withColumn("_qw_part", F.shiftright("_qw_mid", _POSITION_BITS))
    )
    require_checkpoint_dir(spark)
    ranged = ranged.checkpoint(eager=True)
    blocks = ranged.groupBy("_qw_part", *groups).agg(
        F.min("_qw_mid").alias("_qw_first"), F.count(F.lit(1)).alias("_qw_rows")
    )
    running = Window.partitionBy(*groups).orderBy("_qw_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    blocks = blocks.withColumn(
        "_qw_before", F.coalesce(F.sum("_qw_rows").over(running), F.lit(0)).cast("long")
    ).drop("_qw_rows")
    b = blocks.alias("_qw_b")
    r = ranged.alias("_qw_r")
    cond = F.col("_qw_r._qw_part") == F.col("_qw_b._qw_part")
    for g in groups:
        cond = cond & F.col(f"_qw_r.{g}").eqNullSafe(F.col(f"_qw_b.{g}"))
    if not groups:
        # At most one block per partition: a size bound known up front.
        b = F.broadcast(b)
    joined = r.join(b, cond, "inner")
    number = (
        F.lit(start).cast("long")
        + F.col("_qw_b._qw_before")
        + F.col("_qw_r._qw_mid")
        - F.col("_qw_b._qw_first")
    )
    keep = [F.col(f"_qw_r.{c}") for c in df.columns]
    return joined.select(*keep, number.alias(name))
