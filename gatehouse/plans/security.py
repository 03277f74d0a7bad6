"""Login queries and access reviews that cross-check logins, badge swipes and accounts."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from gatehouse.jobs.activity import audit_leavers, store_activity
from gatehouse.jobs.logins import audit_logins
from gatehouse.operators import access_review, logins
from gatehouse.plans.shared_sql import (
    LOGIN_ATTEMPTS_CTE,
    USER_CHANGES_CTE,
    DECISIONS_CTE,
    LOGIN_REQUESTS_CTE,
    VALID_SWIPES_CTE,
    strip_sql,
)
from gatehouse.sources.scratch import new_scratch_path
from gatehouse.sources.tables import Tables

DORMANT_SINCE = datetime(2025, 3, 1, tzinfo=UTC)


def login_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw login request with the outcome and HTTP status assigned by the login endpoint."""
    return audit_logins(Tables(spark, data_dir), new_scratch_path(spark, "logins"))


_ID_AS_TEXT_SQL = """CASE json_type(id_value) WHEN 'NULL' THEN 'None' WHEN 'ARRAY' THEN '[...]' WHEN 'OBJECT' THEN '{...}'
    WHEN 'BOOLEAN' THEN if(id_value::TEXT = 'true', 'True', 'False') ELSE json_extract_string(id_value, '$') END"""

LOGIN_AUDIT_SQL = f"""WITH {LOGIN_REQUESTS_CTE},
claimed AS (SELECT *, nullif({strip_sql(_ID_AS_TEXT_SQL)}, '') AS employee_id FROM requests)
SELECT request_id, ts, employee_id,
    CASE WHEN doc IS NULL THEN 'INVALID_JSON' WHEN json_type(doc) <> 'OBJECT' THEN 'NOT_AN_OBJECT'
        WHEN employee_id IS NULL OR password_value IS NULL OR password_value::TEXT = '""' THEN 'MISSING_FIELD'
        WHEN credential_ok AND is_active THEN 'OK' ELSE 'REJECTED' END AS outcome,
    CASE outcome WHEN 'OK' THEN 200 WHEN 'REJECTED' THEN 401 WHEN 'NOT_AN_OBJECT' THEN 500 ELSE 400 END AS status,
    CASE WHEN outcome = 'OK' THEN is_staff END AS is_staff
FROM claimed LEFT JOIN auth_users ON username = employee_id"""


def login_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the login endpoint's HTTP status and JSON body for each request, to replay a log against a client."""
    tables = Tables(spark, data_dir)
    requests = logins.classify_logins(
        logins.parse_logins(tables.login_log), tables.auth_users
    )
    return requests.select(
        "request_id", "status", logins.login_response().alias("response")
    )


_MESSAGE_VALUES_SQL = ", ".join(
    f"('{outcome}', '{message}')"
    for outcome, message in logins.MESSAGE_BY_OUTCOME.items()
)

LOGIN_RESPONSES_SQL = f"""
SELECT request_id, status,
    CASE WHEN outcome = 'OK' THEN to_json({{message: message, user: {{username: employee_id, isStaff: is_staff}}}})
        WHEN message IS NOT NULL THEN to_json({{message: message}}) END::TEXT AS response
FROM ({LOGIN_AUDIT_SQL}) LEFT JOIN (VALUES {_MESSAGE_VALUES_SQL}) AS replies (outcome, message) USING (outcome)"""


def login_failure_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect brute-force login bursts against individual accounts and flag those followed by a successful login."""
    return logins.find_failure_bursts(_load_login_attempts(Tables(spark, data_dir)))


FAILURE_BURSTS_SQL = f"""WITH {LOGIN_ATTEMPTS_CTE},
failed AS (
    SELECT *, (ts <= lag(ts) OVER (PARTITION BY employee_id ORDER BY ts) + INTERVAL 5 MINUTES) IS NOT TRUE AS opens
    FROM attempts WHERE NOT succeeded),
bursts AS (
    SELECT employee_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS failures,
        count(DISTINCT terminal) AS terminals
    FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY employee_id ORDER BY ts) AS burst FROM failed)
    GROUP BY employee_id, burst HAVING failures >= 5)
SELECT *, EXISTS (FROM attempts a WHERE succeeded AND a.employee_id = b.employee_id
    AND ts BETWEEN first_ts AND last_ts + INTERVAL 5 MINUTES) AS then_succeeded
FROM bursts b"""


def login_spraying_terminals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect password spraying: terminals that try many accounts in an hour and mostly fail."""
    return logins.find_spraying_terminals(_load_login_attempts(Tables(spark, data_dir)))


SPRAYING_TERMINALS_SQL = f"""WITH {LOGIN_ATTEMPTS_CTE}
SELECT terminal, date_trunc('hour', ts) AS hour_start,
    count(*) AS attempts, count(*) FILTER (NOT succeeded) AS failures,
    count(DISTINCT employee_id) FILTER (NOT succeeded) AS failed_ids
FROM attempts WHERE terminal IS NOT NULL GROUP BY 1, 2 HAVING failed_ids >= 8 AND failures > count(*) / 2"""


def dormant_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active accounts with no login or badge activity since `DORMANT_SINCE`, for an access review."""
    tables = Tables(spark, data_dir)
    return access_review.find_dormant_accounts(
        tables.auth_users,
        _load_login_attempts(tables),
        tables.swipes,
        tables.employees,
        DORMANT_SINCE,
    )


DORMANT_ACCOUNTS_SQL = f"""WITH {VALID_SWIPES_CTE}, {LOGIN_ATTEMPTS_CTE}
SELECT * FROM (
    SELECT id, username, is_staff OR is_superuser AS privileged,
        greatest(date_joined, last_login, (SELECT max(ts) FROM valid WHERE employee_id = username),
            (SELECT max(ts) FROM attempts WHERE succeeded AND employee_id = username)) AS last_activity
    FROM auth_users WHERE is_active)
WHERE last_activity < '{DORMANT_SINCE}'"""


def offsite_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return successful logins by employees who were off site according to their badge swipes."""
    tables = Tables(spark, data_dir)
    return access_review.find_offsite_logins(
        _load_login_attempts(tables), tables.swipes, tables.employees
    )


OFFSITE_LOGINS_SQL = f"""WITH {VALID_SWIPES_CTE}, {LOGIN_ATTEMPTS_CTE}
SELECT request_id, a.employee_id, a.ts, terminal, v.ts AS last_exit_ts
FROM attempts a JOIN employees USING (employee_id) LEFT JOIN valid v ON v.employee_id = a.employee_id AND v.ts <= a.ts
WHERE succeeded
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY v.ts DESC, event_id DESC) = 1
    AND direction IS DISTINCT FROM 'IN'"""


def disabled_account_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return badge entries made while the employee's account was disabled or deleted."""
    tables = Tables(spark, data_dir)
    return access_review.find_disabled_account_entries(
        tables.swipes, tables.employees, tables.auth_users, tables.admin_changes
    )


DISABLED_ACCOUNT_ENTRIES_SQL = f"""WITH {VALID_SWIPES_CTE}, {USER_CHANGES_CTE}
SELECT event_id, employee_id, ts, id AS user_id,
    CASE WHEN op = 'delete' THEN 'DELETED'
        WHEN if(op IS NULL, u.is_active, c.account.is_active) IS NOT TRUE THEN 'INACTIVE' END AS account_state,
    change_id
FROM valid JOIN auth_users u ON username = employee_id LEFT JOIN changes c ON c.user_id = id AND changed_at <= ts
WHERE direction = 'IN'
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY change_id DESC) = 1 AND account_state IS NOT NULL"""


def leaver_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all user activity, then return each deleted account's records for the week before and after deletion."""
    tables = Tables(spark, data_dir)
    output_path = new_scratch_path(spark, "leavers")
    store_activity(tables, output_path)
    return audit_leavers(tables, output_path)


ACTIVITY_RECORDS_SQL = f"""WITH {DECISIONS_CTE}, {LOGIN_ATTEMPTS_CTE},
records AS (
    SELECT id, username, ts, 'door' AS kind, event_id AS record_id, decision AS detail
    FROM auth_users JOIN decided ON employee_id = username
    UNION ALL
    SELECT id, username, ts, 'login', request_id, terminal FROM auth_users JOIN attempts ON employee_id = username
    UNION ALL
    SELECT DISTINCT id, username, changed_at, 'edit', change_id, op FROM auth_users JOIN admin_changes ON actor_id = id)
SELECT id AS user_id, username AS employee_id, ts, kind, record_id, detail,
    row_number() OVER (PARTITION BY id ORDER BY ts, kind, record_id) AS seq_no
FROM records"""

LEAVER_RECORDS_SQL = f"""WITH
cases AS (SELECT DISTINCT change_id, changed_at, user_id FROM admin_changes WHERE entity = 'user' AND op = 'delete')
SELECT change_id AS case_id, employee_id, seq_no, ts, kind, record_id, detail
FROM cases JOIN ({ACTIVITY_RECORDS_SQL}) USING (user_id)
WHERE ts >= changed_at - INTERVAL 168 HOURS AND ts < changed_at + INTERVAL 168 HOURS"""


def _load_login_attempts(tables: Tables) -> DataFrame:
    return logins.extract_login_attempts(tables.login_log, tables.auth_users)
