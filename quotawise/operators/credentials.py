"""Bulk resolution of login attempts against the agent table.

Checking one typed name and secret at a time by splicing them into SQL
text invites injection.  Here a whole table of attempts is resolved with
equi-joins on column values, so quotes and SQL fragments are only data.
Names compare folded (lower case, trailing spaces removed); secrets compare
exactly.  NULL never equals anything in a join key, so NULL names or secrets
never match.

The agent side is first reduced to one row per join key (the smallest
agent_id wins), which makes every join at most one match per attempt and
keeps the busiest agent's attempts a plain probe, with no fan-out.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotawise.functions.text import fold, has_sql_metacharacters


def _credential_keys(agents: DataFrame) -> DataFrame:
    """(name_key, secret) -> the agent with the smallest id holding them."""
    return (
        agents.where(F.col("user_name").isNotNull() & F.col("secret").isNotNull())
        .groupBy(fold("user_name").alias("name_key"), "secret")
        .agg(F.min(F.struct("agent_id", "user_name")).alias("owner"))
    )


def match_credentials(attempts: DataFrame, agents: DataFrame) -> DataFrame:
    """attempt_id, matched, agent_id, user_name (stored) for every attempt.

    No secret is part of the output.
    """
    typed = attempts.select("attempt_id", fold("user_name").alias("name_key"), "secret")
    hit = typed.join(_credential_keys(agents), ["name_key", "secret"], "left")
    return hit.select(
        "attempt_id",
        F.col("owner").isNotNull().alias("matched"),
        F.col("owner.agent_id").alias("agent_id"),
        F.col("owner.user_name").alias("user_name"),
    )


def matched_attempts(attempts: DataFrame, agents: DataFrame) -> DataFrame:
    """The attempts for which some agent has the typed name and secret (a semi-join)."""
    keyed = attempts.withColumn("name_key", fold("user_name"))
    keys = _credential_keys(agents).select("name_key", "secret")
    return keyed.join(keys, ["name_key", "secret"], "left_semi").drop("name_key")


def unmatched_attempts(attempts: DataFrame, agents: DataFrame) -> DataFrame:
    """The attempts no agent matches (an anti-join); NULL names or secrets included."""
    keyed = attempts.withColumn("name_key", fold("user_name"))
    keys = _credential_keys(agents).select("name_key", "secret")
    return keyed.join(keys, ["name_key", "secret"], "left_anti").drop("name_key")


def failed_logins_by_user(attempts: DataFrame, agents: DataFrame) -> DataFrame:
    """Per agent: attempts that named it but had no matching secret.

    An attempt is charged to the smallest agent_id among the agents whose
    folded name it matches, and fails when none of those agents has its
    secret.  A NULL secret always fails.
    """
    owners = (
        agents.where(F.col("user_name").isNotNull())
        .groupBy(fold("user_name").alias("name_key"))
        .agg(F.min(F.struct("agent_id", "user_name")).alias("owner"))
    )
    good = _credential_keys(agents).select("name_key", "secret", F.lit(True).alias("_ok"))
    typed = attempts.where(F.col("user_name").isNotNull()).select(
        "attempted_at", fold("user_name").alias("name_key"), "secret"
    )
    failed = typed.join(good, ["name_key", "secret"], "left").where(F.col("_ok").isNull())
    charged = failed.join(owners, "name_key", "inner")
    return charged.groupBy(
        F.col("owner.agent_id").alias("agent_id"), F.col("owner.user_name").alias("user_name")
    ).agg(
        F.count(F.lit(1)).alias("failed_attempts"),
        F.min("attempted_at").alias("first_failed_at"),
        F.max("attempted_at").alias("last_failed_at"),
    )


def suspicious_login_inputs(attempts: DataFrame) -> DataFrame:
    """Attempts whose typed name or secret carries SQL metacharacters."""
    flagged = attempts.select(
        "attempt_id",
        "attempted_at",
        has_sql_metacharacters("user_name").alias("in_name"),
        has_sql_metacharacters("secret").alias("in_secret"),
    )
    return flagged.where(F.col("in_name") | F.col("in_secret"))


def _name_owners(agents: DataFrame) -> DataFrame:
    """name_key -> the agent with the smallest id that has this name."""
    return (
        agents.where(F.col("user_name").isNotNull())
        .groupBy(fold("user_name").alias("name_key"))
        .agg(F.min(F.struct("agent_id", "user_name")).alias("named"))
    )


def sign_ins_after_failures(attempts: DataFrame, agents: DataFrame) -> DataFrame:
    """Sign-ins that ended a run of failed attempts on the same agent.

    A run is everything after the agent's previous sign-in.  Runs are counted within an
    agent's days first; the sign-ins of earlier days then give each run its number over the
    whole time, so a run that spans many days is added up from one row per day, and a
    busy agent's attempts are never in one task.  Attempts without a time are left out.
    """
    typed = attempts.where("user_name IS NOT NULL AND attempted_at IS NOT NULL").select(
        "attempt_id", "attempted_at", fold("user_name").alias("name_key"), "secret"
    )
    owner = F.coalesce("owner", "named")
    events = (
        typed.join(_name_owners(agents), "name_key")
        .join(_credential_keys(agents), ["name_key", "secret"], "left")
        .select(
            owner["agent_id"].alias("agent_id"),
            F.to_date("attempted_at").alias("day"),
            "attempted_at",
            F.when(F.col("owner").isNotNull(), F.struct("attempted_at", "attempt_id", owner["user_name"].alias("user_name"))).alias(
                "sign_in"
            ),
            "attempt_id",
        )
    )
    earlier = Window.partitionBy("agent_id", "day").orderBy("attempted_at", "attempt_id")
    in_day = events.withColumn("run", F.count("sign_in").over(earlier.rowsBetween(Window.unboundedPreceding, -1)))
    failed = F.when(F.col("sign_in").isNull(), F.col("attempted_at"))
    parts = in_day.groupBy("agent_id", "day", "run").agg(
        F.count(failed).alias("failures"), F.min(failed).alias("first_failed_at"), F.max("sign_in").alias("sign_in")
    )
    days_before = Window.partitionBy("agent_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = parts.groupBy("agent_id", "day").agg(F.count("sign_in").alias("sign_ins"))
    offsets = days.select("agent_id", "day", F.coalesce(F.sum("sign_ins").over(days_before), F.lit(0)).alias("before"))
    runs = (
        parts.join(offsets, ["agent_id", "day"])
        .groupBy("agent_id", (F.col("before") + F.col("run")).alias("run"))
        .agg(
            F.sum("failures").alias("failures"),
            F.min("first_failed_at").alias("first_failed_at"),
            F.max("sign_in").alias("sign_in"),
        )
    )
    return runs.where("sign_in IS NOT NULL AND failures > 0").select(
        "sign_in.attempt_id",
        "agent_id",
        "sign_in.user_name",
        F.col("sign_in.attempted_at").alias("signed_in_at"),
        "failures",
        "first_failed_at",
    )


def secret_spraying(
    attempts: DataFrame, agents: DataFrame, max_gap: _dt.timedelta = _dt.timedelta(days=7), min_accounts: int = 3
) -> DataFrame:
    """Runs of attempts with one secret on at least ``min_accounts`` accounts, and what they opened.

    A run goes on while each attempt comes at most ``max_gap`` (a day or more) after the one
    before.  Attempts within one stretch of so many days always share a run, so they are
    summed per account and stretch first; only one row per stretch is then put in order,
    however often a shared default secret was tried.  Names that no agent has, and attempts
    without a name, secret or time, are left out.  No secret is part of the output.
    """
    if max_gap < _dt.timedelta(days=1):
        raise ValueError("max_gap must be at least one day")
    accounts = _name_owners(agents).select("name_key")
    stretch = F.floor(F.unix_date(F.to_date("attempted_at")) / max_gap.days)
    tried = (
        attempts.where("user_name IS NOT NULL AND secret IS NOT NULL AND attempted_at IS NOT NULL")
        .groupBy("secret", stretch.alias("stretch"), fold("user_name").alias("name_key"))
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.min(F.struct("attempted_at", "attempt_id")).alias("first"),
            F.max("attempted_at").alias("last"),
        )
        .join(accounts, "name_key", "left_semi")
    )
    by_time = Window.partitionBy("secret").orderBy("stretch")
    new = F.col("first.attempted_at") > F.lag("last").over(by_time) + F.lit(max_gap)
    runs = (
        tried.groupBy("secret", "stretch")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .withColumn("new", F.when(new, 1).otherwise(0))
        .select("secret", "stretch", F.sum("new").over(by_time).alias("run"))
    )
    per_account = (
        tried.join(runs, ["secret", "stretch"])
        .groupBy("secret", "run", "name_key")
        .agg(F.sum("attempts").alias("attempts"), F.min("first").alias("first"), F.max("last").alias("last"))
        .join(_credential_keys(agents), ["name_key", "secret"], "left")
    )
    found = per_account.groupBy("secret", "run").agg(
        F.min("first").alias("first"),
        F.max("last").alias("ended_at"),
        F.sum("attempts").alias("attempts"),
        F.count(F.lit(1)).alias("accounts_tried"),
        F.sort_array(F.collect_set("owner.agent_id")).alias("opened_agents"),
    )
    return found.where(F.col("accounts_tried") >= min_accounts).select(
        F.col("first.attempt_id").alias("first_attempt_id"),
        F.col("first.attempted_at").alias("started_at"),
        "ended_at",
        "attempts",
        "accounts_tried",
        "opened_agents",
    )
