"""Taking on new agents in later loads: ids that go on, login names and first targets."""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotawise.functions.text import fold
from quotawise.functions.time import date_literal
from quotawise.operators.identity import agent_identity_order, assign_ids
from quotawise.schema import AGENTS, SALES_TARGETS, SET_ASIDE, TableSpec
from quotawise.session import require_checkpoint_dir
from quotawise.sources.store import TableStore

FIRST_ID = 1000

# The highest number that each table has given out, one row per reserved range.
IDENTITY = TableSpec(
    name="identity_numbers",
    schema=T.StructType([T.StructField("table_name", T.StringType()), T.StructField("highest", T.LongType())]),
)


def reserve_ids(store: TableStore, spec: TableSpec, count: int, first: int = FIRST_ID) -> int:
    """The first of ``count`` ids that no row of the table has ever had.

    The range is stored before it is used.  A load that fails afterwards leaves a gap, as an
    identity column does, but never a number that is given out twice.
    """
    store.ensure(IDENTITY)
    store.ensure(spec)
    given = store.read(IDENTITY).where(F.col("table_name") == spec.name).agg(F.max("highest")).first()[0]
    stored = store.read(spec).agg(F.max(spec.id_column)).first()[0]
    start = max(first - 1, given or 0, stored or 0) + 1
    if count:
        reserved = store.spark.createDataFrame([(spec.name, start + count - 1)], IDENTITY.schema)
        store.write(reserved, IDENTITY, overwrite=False)
    return start


def login_names(people: DataFrame, stored: DataFrame) -> DataFrame:
    """``people`` (with their new ``agent_id``) with a ``user_name`` that nobody has.

    The first name alone if no stored agent and nobody else among the people shares it,
    else first and last name; a name that is taken even so gets the id appended.  Names
    compare in lower case without trailing spaces.
    """

    def held(rows: DataFrame, column: str, name: str) -> DataFrame:
        return rows.groupBy(fold(column).alias(name)).agg(F.count("*").alias(f"{name}_holders"))

    everybody = people.select("first_name").union(stored.select("first_name"))
    first = F.lower("first_name")
    full = F.concat(first, F.lit("."), F.lower("last_name"))
    named = (
        people.withColumn("first_key", fold("first_name"))
        .join(held(everybody, "first_name", "first_key"), "first_key", "left")
        .withColumn("wanted", F.when(F.col("first_key_holders") > 1, full).otherwise(first))
        .withColumn("name_key", fold("wanted"))
    )
    taken = named.select("wanted").union(stored.select("user_name"))
    user_name = F.when(F.col("name_key_holders") > 1, F.concat("wanted", F.col("agent_id").cast("string"))).otherwise(F.col("wanted"))
    return named.join(held(taken, "wanted", "name_key"), "name_key", "left").select(*people.columns, user_name.alias("user_name"))


def take_on_agents(store: TableStore, people: DataFrame, first_target: Decimal, year: int) -> DataFrame:
    """Append people to the stored agents and give each a target for ``year``.

    ``people`` have ``source_id``, ``first_name``, ``last_name`` and ``secret``.  Those without a
    first or last name are set aside with the reason.  Stored agents stay as they are.  Returns
    ``source_id``, ``agent_id`` and ``user_name`` of the people taken on.
    """
    for spec in (AGENTS, SALES_TARGETS, SET_ASIDE["agents"]):
        store.ensure(spec)
    missing = F.when(F.col("last_name").isNull(), "not_null:last_name").when(F.col("first_name").isNull(), "not_null:first_name")
    judged = people.withColumn("reason", missing)
    aside = judged.where("reason IS NOT NULL").withColumn("user_name", F.lit(None).cast("string"))
    store.write(aside.withColumn("agent_id", F.col("source_id")), SET_ASIDE["agents"], overwrite=False)
    valid = judged.where("reason IS NULL").drop("reason")
    start = reserve_ids(store, AGENTS, valid.count())
    numbered = assign_ids(valid.withColumn("agent_id", F.col("source_id")), agent_identity_order(), start).drop("agent_id")
    require_checkpoint_dir(store.spark)
    # Names depend on the agents stored before, so they are fixed before the table grows.
    named = login_names(numbered.withColumnRenamed("new_id", "agent_id"), store.read(AGENTS)).checkpoint()
    store.write(named, AGENTS, overwrite=False)
    targets = named.select(
        "agent_id", date_literal(_dt.date(year, 1, 1)).alias("target_year"), F.lit(first_target).alias("target_amount")
    )
    store.write(targets, SALES_TARGETS, overwrite=False)
    return named.select("source_id", "agent_id", "user_name")
