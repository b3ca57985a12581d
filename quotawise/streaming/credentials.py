"""Login attempts resolved as they arrive.

Attempts stream in from a landing folder; the agent table is static.  Each
attempt is matched with a stream-static left join against the agent table
reduced to one row per (folded name, secret), so every attempt yields exactly
one outcome row.  The outcomes go to a Parquet file sink, whose commit log
in the checkpoint makes each attempt's outcome written exactly once across
stops and restarts.  No secret is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quotawise.operators.credentials import match_credentials
from quotawise.schema import LOGIN_ATTEMPTS


def start_credential_stream(
    spark: SparkSession,
    landing: str,
    agents: DataFrame,
    output: str,
    checkpoint: str,
    *,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    reader = spark.readStream.schema(LOGIN_ATTEMPTS.schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    attempts = reader.parquet(landing)
    outcomes = match_credentials(attempts, agents)
    writer = (
        outcomes.writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def stored_outcomes(spark: SparkSession, output: str) -> DataFrame:
    """Outcomes committed by the stream (reads the sink's log, not stray files)."""
    return spark.read.parquet(output)
