"""Continuous ingest of the sales feed with exactly the batch admission rules.

The feed arrives as Parquet files in a landing folder and is read as a
stream with the declared schema.  The stream applies the row rules
(``null``, ``unknown_agent``, ``unknown_product``) with stream-static joins
against the agent and product tables and appends every row, with its reason
(NULL when it passes), to a Parquet file sink.  The sink's commit log in the
checkpoint makes each micro-batch's rows visible exactly once, across stops,
restarts and lost executors, and nothing already written is ever replaced.
Per-batch work is proportional to the batch.

Collapsing copies and rejecting key clashes needs every row of a sale key,
however far apart the copies arrived, so it runs on the checked rows stored
so far, with the same function as the batch ingest: one aggregate per sale
key (map-side combined, keyed by a sale key that spreads even the busiest
agent).  The result is therefore the same however the stream was cut into
batches.

The checked rows are stored by month of sale.  ``publish`` resolves only the months that have
received rows since it last ran and writes them to new folders; a log names the latest folder
of every month.  Nothing published is ever changed, and readers see whole months.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from quotawise.operators.ingest import resolve_checked, row_rejections
from quotawise.schema import AGENT_SALES, SALES_QUARANTINE, TableSpec

_LOG = "number long, folder string, sale_month string, rows long"


@dataclass(frozen=True)
class IngestLayout:
    """Folders of one continuous ingest."""

    root: str

    @property
    def checked(self) -> str:
        return f"{self.root}/checked"

    @property
    def published(self) -> str:
        return f"{self.root}/published"

    @property
    def log(self) -> str:
        return f"{self.root}/publish_log"


def start_sales_ingest(
    spark: SparkSession,
    landing: str,
    agents: DataFrame,
    products: DataFrame,
    layout: IngestLayout,
    checkpoint: str,
    *,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingest stream over the landing folder."""
    reader = spark.readStream.schema(AGENT_SALES.schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    feed = reader.parquet(landing)
    writer = (
        row_rejections(feed, agents, products)
        .withColumn("sale_month", _month())
        .writeStream.format("parquet")
        .option("path", layout.checked)
        .option("checkpointLocation", checkpoint)
        .partitionBy("sale_month")
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _month() -> F.Column:
    """The sale's month as text; sales without a time have one of their own."""
    return F.coalesce(F.substring(F.col("sale_ts").cast("string"), 1, 7), F.lit("none"))


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A stored table, or no rows where none has been written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def _columns(spec: TableSpec, *more: str) -> str:
    return ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in spec.schema.fields), *more])


def _checked(spark: SparkSession, layout: IngestLayout) -> DataFrame:
    return _stored(spark, layout.checked, _columns(SALES_QUARANTINE, "sale_month string"))


def checked_rows(spark: SparkSession, layout: IngestLayout) -> DataFrame:
    """Every row the stream has committed so far, with its row-rule reason."""
    return _checked(spark, layout).drop("sale_month")


def clean_sales(spark: SparkSession, layout: IngestLayout) -> DataFrame:
    """The accepted sales so far: one row per sale key without a clash."""
    return resolve_checked(checked_rows(spark, layout))[0]


def quarantined_sales(spark: SparkSession, layout: IngestLayout) -> DataFrame:
    """The rejected rows so far, with their reason."""
    return resolve_checked(checked_rows(spark, layout))[1]


def publish(spark: SparkSession, layout: IngestLayout) -> list[str]:
    """Bring the clean and quarantine tables up to date; returns the months that were written.

    Rows are only ever added, so a month has changed exactly if it holds more of them than
    when it was last published.
    """
    log = _stored(spark, layout.log, _LOG)
    seen = log.groupBy("sale_month").agg(F.max("rows").alias("seen"))
    rows = _checked(spark, layout).groupBy("sale_month").agg(F.count("*").alias("rows"))
    # One row per month.
    changed = rows.join(seen, "sale_month", "left").where("seen IS NULL OR rows > seen").select("sale_month", "rows").collect()
    if not changed:
        return []
    months = sorted(r.sale_month for r in changed)
    number = (log.agg(F.max("number")).first()[0] or 0) + 1
    folder = uuid.uuid4().hex
    accepted, rejected = resolve_checked(_checked(spark, layout).where(F.col("sale_month").isin(months)).drop("sale_month"))
    for table, found in (("clean", accepted), ("quarantine", rejected)):
        by_month = found.withColumn("sale_month", _month())
        by_month.write.partitionBy("sale_month").parquet(f"{layout.published}/{table}/folder={folder}")
    lines = [(number, folder, r.sale_month, r.rows) for r in changed]
    spark.createDataFrame(lines, _LOG).coalesce(1).write.mode("append").parquet(layout.log)
    return months


def _published(spark: SparkSession, layout: IngestLayout, table: str, spec: TableSpec) -> DataFrame:
    latest = _stored(spark, layout.log, _LOG).groupBy("sale_month").agg(F.max_by("folder", "number").alias("folder"))
    rows = _stored(spark, f"{layout.published}/{table}", _columns(spec, "folder string", "sale_month string"))
    return rows.join(latest, ["folder", "sale_month"], "left_semi").select(*spec.columns)


def published_sales(spark: SparkSession, layout: IngestLayout) -> DataFrame:
    """The clean sales table as of the last ``publish``."""
    return _published(spark, layout, "clean", AGENT_SALES)


def published_quarantine(spark: SparkSession, layout: IngestLayout) -> DataFrame:
    """The rejected rows with their reason as of the last ``publish``."""
    return _published(spark, layout, "quarantine", SALES_QUARANTINE)
