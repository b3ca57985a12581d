"""Login names and identity numbers for agents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotawise.functions.text import fold
from quotawise.operators.numbering import number_rows


def derive_usernames(agents: DataFrame) -> DataFrame:
    """agent_id and derived_user_name: first name alone when unique, else first.last.

    First names are the same when equal after folding (lower case, trailing
    spaces removed).  The name counts are an aggregate joined back, not a
    window, so a very common first name is combined map-side instead of
    gathered into one task.
    """
    keyed = agents.withColumn("_first_key", fold("first_name"))
    counts = keyed.where(F.col("_first_key").isNotNull()).groupBy("_first_key").agg(
        F.count(F.lit(1)).alias("_holders")
    )
    joined = keyed.join(counts, "_first_key", "left")
    first = F.lower(F.col("first_name"))
    derived = F.when(
        F.col("_holders") > 1, F.concat(first, F.lit("."), F.lower(F.col("last_name")))
    ).otherwise(first)
    return joined.select("agent_id", derived.alias("derived_user_name"))


def assign_ids(df: DataFrame, order_by: list, start: int, name: str = "new_id") -> DataFrame:
    """Consecutive ids from ``start`` in ``order_by`` order, with no gaps or repeats."""
    return number_rows(df, order_by, start=start, name=name)


def agent_identity_order() -> list:
    """Agents by last name, first name, then old id; code-point order, NULLs last."""
    return [
        F.col("last_name").asc_nulls_last(),
        F.col("first_name").asc_nulls_last(),
        F.col("agent_id").asc_nulls_last(),
    ]
