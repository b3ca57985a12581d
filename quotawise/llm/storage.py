"""Intermediate tables in the cluster's shared folder.

A table written here is read back from shared storage, so losing an executor
never repeats the work before it, and two readers always see the same rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from quotawise.session import checkpoint_root


def written(df: DataFrame, name: str, codec: str | None = None) -> DataFrame:
    """Write ``df`` to a new folder below ``spark.checkpoint.dir`` and return the stored table."""
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/corpus/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path, compression=codec)
    return spark.read.schema(df.schema).parquet(path)
