"""Queries that update the account directory from baseline files or admin site edits."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.jobs.directory import (
    apply_all_edits,
    apply_group_edits,
    apply_membership_edits,
    apply_user_edits,
    publish_user_history,
)
from gatehouse.jobs.seeding import seed_admins, seed_directory
from gatehouse.operators.changes import privilege_changes
from gatehouse.operators.seeding import prepare_seed
from gatehouse.plans.shared_sql import (
    USER_CHANGES_CTE,
    parse_json_sql,
    json_member_sql,
    json_string_sql,
    strip_sql,
)
from gatehouse.sources.scratch import new_scratch_path
from gatehouse.sources.tables import Tables

SEEDED_AT = datetime(2025, 3, 31, tzinfo=UTC)


def _flag_sql(name: str) -> str:
    value = json_member_sql("admin_record", name)
    return f"""coalesce({value}::TEXT NOT IN ('false', 'null', '0', '0.0', '""', '[]', '{{}}'), true)"""


_SEED_CTES = f"""
seed_documents AS (SELECT file_name, {parse_json_sql("content")} AS doc FROM baseline_files),
seed_members AS (
    SELECT *, coalesce({json_member_sql("doc", "groups")}, '[]') AS group_list,
        {json_member_sql("doc", "default_superuser")} AS admin_record
    FROM seed_documents),
seed AS (
    SELECT file_name, json_extract_string(group_list, '$[*]') AS group_names,
        {strip_sql(json_string_sql(json_member_sql("admin_record", "username")))} AS username,
        coalesce({strip_sql(json_string_sql(json_member_sql("admin_record", "email")))}, '') AS email,
        {_flag_sql("is_staff")} AS is_staff, {_flag_sql("is_superuser")} AS is_superuser,
        CASE WHEN doc IS NULL THEN 'INVALID_JSON' WHEN json_type(doc) <> 'OBJECT' THEN 'NOT_AN_OBJECT'
            WHEN json_type(group_list) <> 'ARRAY'
                OR NOT list_has_all(['VARCHAR'], json_type(group_list, '$[*]')) THEN 'BAD_GROUPS'
            WHEN coalesce(len(json_keys(admin_record)), 0) = 0 THEN 'NO_ADMIN'
            WHEN coalesce(username, '') = '' THEN 'NO_USERNAME' ELSE 'OK' END AS status,
        status IN ('NO_ADMIN', 'NO_USERNAME', 'OK') AS readable
    FROM seed_members)"""

_ENTRIES_CTES = f"""{USER_CHANGES_CTE},
entries AS (
    SELECT id AS user_id, 'stored' AS op, * EXCLUDE (id) FROM auth_users
    UNION ALL BY NAME SELECT user_id, op, change_id, changed_at, actor_id, account.* FROM changes)"""


def validate_baseline_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each baseline file before loading and normalise its admin record."""
    seed_df = prepare_seed(Tables(spark, data_dir).baseline_files)
    return seed_df.withColumn("groups", F.array_size("groups")).withColumnRenamed(
        "groups", "group_count"
    )


BASELINE_STATUS_SQL = f"""WITH {_SEED_CTES}
SELECT file_name, s.status, CASE WHEN s.readable THEN len(s.group_names)::INT END AS group_count,
    ok.username, ok.email, ok.is_staff, ok.is_superuser
FROM seed s LEFT JOIN (FROM seed WHERE status = 'OK') ok USING (file_name)"""


def seed_directory_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the baseline files: create missing groups, upsert admin users, and report each action."""
    return seed_directory(
        Tables(spark, data_dir),
        new_scratch_path(spark, "seeding"),
        SEEDED_AT,
        create_admins=True,
    )


SEED_ACTIONS_SQL = f"""WITH {_SEED_CTES},
mentions AS (
    SELECT file_name, 'group' AS kind, (generate_subscripts(group_names, 1) - 1)::INT AS pos,
        unnest(group_names) AS name
    FROM seed WHERE readable
    UNION ALL SELECT file_name, if(readable, 'admin', 'file'), 0, if(status = 'OK', username, NULL) FROM seed),
known AS (SELECT 'group' AS kind, group_name AS name FROM auth_groups UNION SELECT 'admin', username FROM auth_users)
SELECT m.*, CASE WHEN m.name IS NULL THEN 'rejected'
    WHEN k.name IS NULL AND row_number() OVER (PARTITION BY m.kind, m.name ORDER BY file_name, pos) = 1 THEN 'created'
    WHEN m.kind = 'group' THEN 'exists' ELSE 'updated' END AS outcome
FROM mentions m LEFT JOIN known k ON k.kind = m.kind AND k.name = m.name"""


def upsert_admin_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the admin users from the baseline files into the user table, keyed by username."""
    return seed_admins(
        Tables(spark, data_dir), new_scratch_path(spark, "admins"), SEEDED_AT
    )


UPSERTED_USERS_SQL = f"""WITH {_SEED_CTES},
admins AS (FROM seed WHERE status = 'OK' QUALIFY file_name = max(file_name) OVER (PARTITION BY username))
SELECT coalesce(id, greatest(max(id) OVER (), 0) + row_number() OVER (PARTITION BY id ORDER BY username)) AS id,
    username,
    coalesce(a.email, u.email) AS email, coalesce(first_name, '') AS first_name, coalesce(last_name, '') AS last_name,
    coalesce(a.is_staff, u.is_staff) AS is_staff, coalesce(a.is_superuser, u.is_superuser) AS is_superuser,
    file_name IS NOT NULL OR is_active AS is_active, last_login, coalesce(date_joined, '{SEEDED_AT}') AS date_joined,
    CASE WHEN u.id IS NULL THEN 'created' WHEN file_name IS NULL THEN 'unchanged' ELSE 'updated' END AS outcome
FROM auth_users u FULL JOIN admins a USING (username)"""


def admin_change_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a batch of account inserts, updates and deletes, and publish the updated directory."""
    return apply_user_edits(
        Tables(spark, data_dir), new_scratch_path(spark, "user-edits")
    )


EDITED_USERS_SQL = f"""WITH {_ENTRIES_CTES}
SELECT user_id AS id, username, email, first_name, last_name,
    is_staff, is_superuser, is_active, last_login, date_joined,
    CASE WHEN op = 'stored' THEN 'unchanged' WHEN user_id IN (SELECT id FROM auth_users) THEN 'updated'
        ELSE 'created' END AS outcome
FROM entries
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY change_id DESC NULLS LAST) = 1 AND op <> 'delete'"""


def apply_group_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply group inserts and deletes, cascading deletes to memberships and permission grants."""
    return apply_group_edits(
        Tables(spark, data_dir), new_scratch_path(spark, "group-edits")
    )


EDITED_GROUPS_SQL = """WITH
edits AS (
    SELECT group_name, list(op ORDER BY change_id) AS ops FROM admin_changes
    WHERE entity = 'group' AND op IN ('add', 'delete') AND group_name IS NOT NULL GROUP BY group_name),
fates AS (
    SELECT *, CASE WHEN ops[-1] = 'delete' THEN 'deleted' WHEN codenames IS NULL THEN 'created'
        WHEN list_contains(ops, 'delete') THEN 'recreated' ELSE 'kept' END AS outcome
    FROM auth_groups FULL JOIN edits USING (group_name))
SELECT group_name, outcome, if(outcome = 'kept', count(user_id), 0) AS members,
    if(outcome = 'kept', len(codenames), 0) AS grants,
    if(outcome <> 'kept' AND (codenames IS NOT NULL OR list_contains(ops, 'add')), count(user_id), 0) AS links_removed
FROM fates LEFT JOIN user_groups USING (group_name) GROUP BY group_name, outcome, codenames, ops"""


def entitlement_change_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all admin edits, publish a consistent directory snapshot, and return the permissions granted or revoked."""
    return apply_all_edits(
        Tables(spark, data_dir), new_scratch_path(spark, "entitlements")
    )


def set_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each edited user's groups and report the memberships added, removed and kept."""
    return apply_membership_edits(
        Tables(spark, data_dir), new_scratch_path(spark, "memberships")
    )


EDITED_MEMBERSHIPS_SQL = """WITH
edits AS (
    SELECT user_id, arg_max(group_names, change_id) AS group_names FROM admin_changes
    WHERE entity = 'user' AND op IN ('add', 'change') AND user_id IS NOT NULL AND group_names IS NOT NULL
    GROUP BY user_id),
wanted AS (SELECT user_id, group_name FROM edits JOIN auth_groups ON list_contains(group_names, group_name))
SELECT *, 'added' AS outcome FROM (FROM wanted EXCEPT FROM user_groups)
UNION ALL SELECT *, 'kept' FROM (FROM wanted INTERSECT FROM user_groups)
UNION ALL SELECT *, if(user_id IN (SELECT user_id FROM edits), 'removed', 'untouched')
FROM (FROM user_groups EXCEPT FROM wanted)"""


def user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every account version with its validity interval (SCD Type 2) for point-in-time audits."""
    return publish_user_history(
        Tables(spark, data_dir), new_scratch_path(spark, "history")
    )


USER_HISTORY_SQL = f"""WITH {_ENTRIES_CTES},
spans AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY user_id ORDER BY change_id NULLS FIRST) AS valid_to FROM entries)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY change_id NULLS FIRST) AS version_no, change_id,
    changed_at AS valid_from, valid_to, username, email, is_staff, is_superuser, is_active
FROM spans WHERE op <> 'delete'"""


def privilege_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each edit that granted or revoked staff, superuser or active status, with the user who made it."""
    tables = Tables(spark, data_dir)
    return privilege_changes(tables.auth_users, tables.admin_changes)


PRIVILEGE_CHANGES_SQL = f"""WITH {_ENTRIES_CTES},
flags AS (
    SELECT change_id, unnest(['is_staff', 'is_superuser', 'is_active']) AS flag, user_id, actor_id, changed_at,
        unnest([is_staff, is_superuser, is_active]) IS TRUE AND op <> 'delete' AS new_value
    FROM entries)
SELECT *, (actor_id = user_id) IS TRUE AS self_made FROM flags
QUALIFY change_id IS NOT NULL
    AND new_value <> lag(new_value, 1, false) OVER (PARTITION BY user_id, flag ORDER BY change_id NULLS FIRST)"""
