"""A dashboard kept current while the sales feed streams in.

Each micro-batch prices its sales against the catalog, finds the agents' target
periods that they fall in, and sums them per period (the same plan as the batch
dashboard).  These per-period partial sums are added to the sums
of all earlier batches:

    sums after batch n = sum by (agent, period) of (sums after n - 1, partial sums of n)

A late sale lands in the period its sale time falls in, however late it
arrives, and so also changes the next period's previous-period revenue.
The stored dashboard is rebuilt from the newest sums after every batch; both
tables are as small as the number of periods, not the number of sales.

Two folders take turns: a batch reads the one of the batch before it and writes
the other, with its batch id.  A batch that runs again finds its predecessor
untouched and writes the same rows, so nothing is counted twice and nothing
piles up.  If the predecessor's sums are missing the batch fails, since going
on would lose sales.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from quotawise.operators.metrics import (
    add_sums,
    assemble_dashboard,
    period_sums,
    sales_lines,
)
from quotawise.operators.periods import target_periods
from quotawise.schema import AGENT_SALES


@dataclass(frozen=True)
class DashboardLayout:
    root: str

    @property
    def sums(self) -> str:
        return f"{self.root}/period_sums"

    @property
    def dashboard(self) -> str:
        return f"{self.root}/dashboard"


def _slot(layout: DashboardLayout, batch_id: int) -> str:
    return f"{layout.sums}/slot_{batch_id % 2}"


def _stored_sums(spark: SparkSession, layout: DashboardLayout, batch_id: int) -> DataFrame:
    """The sums after ``batch_id``; raises when they are not there."""
    missing = f"the sums of batch {batch_id} are missing from {layout.sums}"
    try:
        stored = spark.read.parquet(_slot(layout, batch_id))
    except AnalysisException as error:
        raise RuntimeError(missing) from error
    if stored.where(F.col("batch") == batch_id).limit(1).count() == 0:
        raise RuntimeError(missing)
    return stored.where(F.col("agent_id").isNotNull()).drop("batch")


def update_batch(
    batch: DataFrame,
    batch_id: int,
    agents: DataFrame,
    products: DataFrame,
    periods: DataFrame,
    layout: DashboardLayout,
) -> None:
    spark = batch.sparkSession
    partial = period_sums(sales_lines(batch, products), periods)
    combined = partial
    if batch_id > 0:
        combined = _stored_sums(spark, layout, batch_id - 1).unionByName(partial)
    sums = add_sums(combined)
    # One row without an agent carries the batch id, also when no sale fell in a period.
    nobody = [F.lit(None).cast(f.dataType).alias(f.name) for f in sums.schema.fields]
    (
        sums.union(spark.range(1).select(*nobody))
        .withColumn("batch", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .parquet(_slot(layout, batch_id))
    )
    stored_sums = _stored_sums(spark, layout, batch_id)
    assemble_dashboard(agents, periods, stored_sums).write.mode("overwrite").parquet(layout.dashboard)


def start_dashboard_stream(
    spark: SparkSession,
    landing: str,
    agents: DataFrame,
    products: DataFrame,
    targets: DataFrame,
    layout: DashboardLayout,
    checkpoint: str,
    *,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    periods = target_periods(targets)
    reader = spark.readStream.schema(AGENT_SALES.schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    feed = reader.parquet(landing)
    writer = feed.writeStream.foreachBatch(
        lambda df, batch_id: update_batch(df, batch_id, agents, products, periods, layout)
    ).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def stored_dashboard(
    spark: SparkSession, layout: DashboardLayout, agents: DataFrame, targets: DataFrame
) -> DataFrame:
    """The stored dashboard; before the first batch, every period with NULL sales."""
    try:
        return spark.read.parquet(layout.dashboard)
    except AnalysisException:
        empty = spark.createDataFrame([], "agent_id bigint, from_date date, sales decimal(35,4), gross decimal(38,4), markdown decimal(38,4)")
        return assemble_dashboard(agents, target_periods(targets), empty)
