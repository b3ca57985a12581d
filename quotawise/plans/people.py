"""Jobs on agents and logins: user names, ids, credential matching, login screening."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotawise.operators import credentials as cr
from quotawise.operators import identity as idn
from quotawise.sources.tables import load_tables

AGENT_ID_START = 1000


def derive_usernames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Login name per agent derived from first and last name."""
    return idn.derive_usernames(load_tables(spark, data_dir).agents)


def assign_ids(spark: SparkSession, data_dir: str, *, start: int = AGENT_ID_START) -> DataFrame:
    """agent_id (old) and new_id: consecutive from ``start`` by last, first name and old id."""
    agents = load_tables(spark, data_dir).agents.select("agent_id", "first_name", "last_name")
    numbered = idn.assign_ids(agents, idn.agent_identity_order(), start)
    return numbered.select("agent_id", "new_id")


def match_credentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome of every login attempt; no secret in the output."""
    t = load_tables(spark, data_dir)
    return cr.match_credentials(t.login_attempts, t.agents)


def failed_logins_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed attempts per correctly named agent, with first and last time."""
    t = load_tables(spark, data_dir)
    return cr.failed_logins_by_user(t.login_attempts, t.agents)


def sign_ins_after_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sign-ins right after failed attempts on the same agent, the trace of a guessed secret."""
    t = load_tables(spark, data_dir)
    return cr.sign_ins_after_failures(t.login_attempts, t.agents)


def secret_spraying(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets tried on many accounts in a row, and the accounts they opened."""
    t = load_tables(spark, data_dir)
    return cr.secret_spraying(t.login_attempts, t.agents)


def suspicious_login_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempts whose typed name or secret carries SQL metacharacters."""
    return cr.suspicious_login_inputs(load_tables(spark, data_dir).login_attempts)


DERIVE_USERNAMES_SQL = """
SELECT agent_id,
       CASE WHEN first_name IS NOT NULL
             AND count(*) OVER (PARTITION BY lower(rtrim(first_name, ' '))) > 1
            THEN lower(first_name) || '.' || lower(last_name)
            ELSE lower(first_name) END AS derived_user_name
FROM agents
"""

ASSIGN_IDS_SQL = """
SELECT agent_id,
       999 + row_number() OVER (ORDER BY last_name ASC NULLS LAST, first_name ASC NULLS LAST,
                                         agent_id ASC NULLS LAST) AS new_id
FROM agents
"""

MATCH_CREDENTIALS_SQL = """
WITH keys AS (
    SELECT lower(rtrim(user_name, ' ')) AS k, secret, min(agent_id) AS agent_id
    FROM agents WHERE user_name IS NOT NULL AND secret IS NOT NULL
    GROUP BY 1, 2
)
SELECT t.attempt_id, m.agent_id IS NOT NULL AS matched, m.agent_id, a.user_name
FROM login_attempts t
LEFT JOIN keys m ON lower(rtrim(t.user_name, ' ')) = m.k AND t.secret = m.secret
LEFT JOIN agents a ON a.agent_id = m.agent_id
"""

FAILED_LOGINS_BY_USER_SQL = """
WITH owners AS (
    SELECT lower(rtrim(user_name, ' ')) AS k, min(agent_id) AS agent_id
    FROM agents WHERE user_name IS NOT NULL GROUP BY 1
),
good AS (
    SELECT DISTINCT lower(rtrim(user_name, ' ')) AS k, secret
    FROM agents WHERE user_name IS NOT NULL AND secret IS NOT NULL
),
f AS (
    SELECT t.attempted_at, o.agent_id
    FROM login_attempts t JOIN owners o ON lower(rtrim(t.user_name, ' ')) = o.k
    WHERE NOT EXISTS (SELECT 1 FROM good g WHERE g.k = o.k AND g.secret = t.secret)
)
SELECT f.agent_id, a.user_name, count(*) AS failed_attempts,
       min(f.attempted_at) AS first_failed_at, max(f.attempted_at) AS last_failed_at
FROM f JOIN agents a ON a.agent_id = f.agent_id
GROUP BY f.agent_id, a.user_name
"""

SIGN_INS_AFTER_FAILURES_SQL = f"""
WITH m AS ({MATCH_CREDENTIALS_SQL}),
owners AS (
    SELECT lower(rtrim(user_name, ' ')) AS k, min(agent_id) AS agent_id
    FROM agents WHERE user_name IS NOT NULL GROUP BY 1
),
e AS (
    SELECT t.attempt_id, t.attempted_at, m.matched, coalesce(m.agent_id, o.agent_id) AS agent_id
    FROM login_attempts t JOIN m ON m.attempt_id = t.attempt_id
    JOIN owners o ON o.k = lower(rtrim(t.user_name, ' '))
),
r AS (
    SELECT *, count(*) FILTER (matched) OVER (PARTITION BY agent_id ORDER BY attempted_at, attempt_id
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS run
    FROM e
),
g AS (
    SELECT agent_id, run, max(attempt_id) FILTER (matched) AS attempt_id, max(attempted_at) FILTER (matched) AS signed_in_at,
           count(*) FILTER (NOT matched) AS failures, min(attempted_at) FILTER (NOT matched) AS first_failed_at
    FROM r GROUP BY agent_id, run
)
SELECT g.attempt_id, g.agent_id, a.user_name, g.signed_in_at, g.failures, g.first_failed_at
FROM g JOIN agents a ON a.agent_id = g.agent_id
WHERE g.attempt_id IS NOT NULL AND g.failures > 0
"""

SECRET_SPRAYING_SQL = f"""
WITH m AS ({MATCH_CREDENTIALS_SQL}),
e AS (
    SELECT t.attempt_id, t.attempted_at, t.secret, lower(rtrim(t.user_name, ' ')) AS k, m.agent_id
    FROM login_attempts t JOIN m ON m.attempt_id = t.attempt_id
    WHERE t.secret IS NOT NULL AND lower(rtrim(t.user_name, ' ')) IN (SELECT lower(rtrim(user_name, ' ')) FROM agents)
),
g AS (
    SELECT *, attempted_at > lag(attempted_at) OVER w + INTERVAL 7 DAY AS starts
    FROM e WINDOW w AS (PARTITION BY secret ORDER BY attempted_at, attempt_id)
),
r AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY secret ORDER BY attempted_at, attempt_id
                                             ROWS UNBOUNDED PRECEDING) AS run
    FROM g
)
SELECT first(attempt_id ORDER BY attempted_at, attempt_id) AS first_attempt_id, min(attempted_at) AS started_at,
       max(attempted_at) AS ended_at, count(*) AS attempts, count(DISTINCT k) AS accounts_tried,
       coalesce(list(DISTINCT agent_id ORDER BY agent_id) FILTER (agent_id IS NOT NULL), []) AS opened_agents
FROM r GROUP BY secret, run HAVING count(DISTINCT k) >= 3
"""

SUSPICIOUS_LOGIN_INPUTS_SQL = """
SELECT * FROM (
    SELECT attempt_id, attempted_at,
           coalesce(contains(user_name, '''') OR contains(user_name, '--')
                    OR contains(user_name, ';') OR contains(user_name, '/*'), false) AS in_name,
           coalesce(contains(secret, '''') OR contains(secret, '--')
                    OR contains(secret, ';') OR contains(secret, '/*'), false) AS in_secret
    FROM login_attempts
) WHERE in_name OR in_secret
"""
