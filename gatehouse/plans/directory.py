"""Queries that read the account directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gatehouse.jobs.directory import list_accounts, publish_directory
from gatehouse.operators import directory, entitlements
from gatehouse.operators.changes import FLAGS
from gatehouse.operators.directory import UserFilter
from gatehouse.sources.scratch import new_scratch_path
from gatehouse.sources.tables import Tables

REPORTING_STAFF_FILTER = UserFilter(
    is_staff=True,
    is_active=True,
    groups=("Team Leads", "Report Readers"),
    search="WORKS n",
)
REPORT_READERS_FILTER = UserFilter(
    is_staff=True, is_active=True, groups=("Report Readers",), search="works"
)
SEARCHES = ("REN", "mi plant", '"zu ka"', "_", "%", "É", "嵐", "")


def _search_predicate_sql(*terms: str) -> str:
    search_text_sql = (
        "lower(concat_ws(chr(10), username, email, first_name, last_name))"
    )
    return " AND ".join(
        ["true", *[f"contains({search_text_sql}, lower('{term}'))" for term in terms]]
    )


def admin_user_list_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pages of the admin site's user list for `REPORTING_STAFF_FILTER`, newest first."""
    return list_accounts(Tables(spark, data_dir), REPORTING_STAFF_FILTER)


USER_LIST_SQL = f"""
SELECT row_number() OVER (ORDER BY date_joined DESC, id DESC) AS row_no, (row_no + 99) // 100 AS page_no, * EXCLUDE (id)
FROM auth_users WHERE is_staff AND is_active AND {_search_predicate_sql("WORKS", "n")}
    AND id IN (SELECT user_id FROM user_groups WHERE group_name IN ('Team Leads', 'Report Readers'))"""


def user_page_by_last_login(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the second page of the user list by ascending last login. Users who never logged in sort last."""
    page = directory.get_user_page(
        Tables(spark, data_dir).auth_users, ["last_login", "-date_joined"], page=2
    )
    return page.select("row_no", "id", "username", "last_login", "date_joined")


USER_PAGE_SQL = """
SELECT row_number() OVER (ORDER BY last_login NULLS LAST, date_joined DESC, id DESC) AS row_no,
    id, username, last_login, date_joined
FROM auth_users QUALIFY row_no BETWEEN 101 AND 200"""


def users_without_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts that do not belong to any group."""
    tables = Tables(spark, data_dir)
    return directory.find_users_without_group(
        tables.auth_users, tables.user_groups
    ).select("id", "username", *FLAGS)


USERS_WITHOUT_GROUP_SQL = """
SELECT id, username, is_staff, is_superuser, is_active
FROM auth_users WHERE id NOT IN (SELECT user_id FROM user_groups)"""


def search_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users whose username, email or name matches each admin search in `SEARCHES`."""
    return directory.run_searches(Tables(spark, data_dir).auth_users, SEARCHES).select(
        "search_no", "id", "username"
    )


SEARCH_HITS_SQL = "\nUNION ALL ".join(
    f"SELECT {search_no} AS search_no, id, username FROM auth_users WHERE {_search_predicate_sql(*terms)}"
    for search_no, terms in enumerate(
        [["REN"], ["mi", "plant"], ["zu ka"], ["_"], ["%"], ["É"], ["嵐"], []], 1
    )
)


def user_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users per facet value of the admin list with `REPORT_READERS_FILTER` applied."""
    tables = Tables(spark, data_dir)
    return directory.count_user_facets(
        tables.auth_users, tables.user_groups, tables.auth_groups, REPORT_READERS_FILTER
    )


USER_FACETS_SQL = f"""WITH
hits AS (SELECT * FROM auth_users WHERE {_search_predicate_sql("works")}),
readers AS (SELECT * FROM hits WHERE id IN (SELECT user_id FROM user_groups WHERE group_name = 'Report Readers')),
staff AS (SELECT DISTINCT id, group_name FROM hits LEFT JOIN user_groups ON user_id = id WHERE is_staff AND is_active),
answers AS (SELECT unnest([true, false]) AS answer)
SELECT 'all' AS facet, 'total' AS choice, count(*) AS user_count FROM auth_users
UNION ALL SELECT 'all', 'matching', count(*) FROM readers WHERE is_staff AND is_active
UNION ALL SELECT 'is_staff', answer::TEXT,
    (SELECT count(*) FROM readers WHERE is_staff = answer AND is_active) FROM answers
UNION ALL SELECT 'is_active', answer::TEXT,
    (SELECT count(*) FROM readers WHERE is_active = answer AND is_staff) FROM answers
UNION ALL SELECT 'is_superuser', answer::TEXT,
    (SELECT count(*) FROM readers WHERE is_superuser = answer AND is_staff AND is_active) FROM answers
UNION ALL SELECT 'groups', group_name, (SELECT count(*) FROM staff WHERE group_name = g.group_name) FROM auth_groups g
UNION ALL SELECT 'groups', NULL, count(*) FROM staff WHERE group_name IS NULL"""


def latest_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recently created accounts."""
    return directory.get_latest_users(Tables(spark, data_dir).auth_users)


LATEST_USERS_SQL = "SELECT id, username, is_superuser, date_joined FROM auth_users ORDER BY id DESC LIMIT 20"


def list_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the groups matching the search term `RE`, sorted by name, with their member counts."""
    tables = Tables(spark, data_dir)
    return directory.list_groups(tables.auth_groups, tables.user_groups, "RE")


GROUP_LIST_SQL = """
SELECT row_number() OVER (ORDER BY group_name) AS row_no, group_name, count(user_id) AS members
FROM auth_groups LEFT JOIN user_groups USING (group_name) WHERE contains(lower(group_name), 're') GROUP BY group_name"""


def directory_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a directory snapshot with one record per account, including its groups and direct grants."""
    return publish_directory(
        Tables(spark, data_dir), new_scratch_path(spark, "directory")
    )


NESTED_DIRECTORY_SQL = """
SELECT *, ARRAY(SELECT DISTINCT group_name FROM user_groups WHERE user_id = id ORDER BY 1) AS group_names,
    ARRAY(SELECT DISTINCT codename FROM user_permissions WHERE user_id = id ORDER BY 1) AS codenames
FROM auth_users"""


def effective_permissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the entitlement table: each account's effective permissions and how they were granted."""
    tables = Tables(spark, data_dir)
    return entitlements.resolve_effective_permissions(
        tables.auth_users,
        tables.user_groups,
        tables.auth_groups,
        tables.user_permissions,
        tables.auth_permissions,
    )


EFFECTIVE_PERMISSIONS_SQL = """
SELECT * FROM (
    SELECT id AS user_id, p.codename,
        EXISTS (FROM user_permissions d WHERE d.user_id = id AND d.codename = p.codename) AS via_direct,
        EXISTS (FROM user_groups m JOIN auth_groups USING (group_name)
            WHERE m.user_id = id AND list_contains(codenames, p.codename)) AS via_group,
        is_superuser AS via_superuser
    FROM auth_users, auth_permissions p WHERE is_active)
WHERE via_direct OR via_group OR via_superuser"""


def roster_directory_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find employees without an active account, and active accounts without a matching employee."""
    tables = Tables(spark, data_dir)
    return directory.find_roster_mismatches(tables.employees, tables.auth_users)


ROSTER_MISMATCHES_SQL = """
SELECT coalesce(employee_id, username) AS person_id,
    CASE WHEN username IS NULL THEN 'NO_ACCOUNT' WHEN employee_id IS NULL THEN 'NOT_ON_ROSTER'
        ELSE 'ACCOUNT_DISABLED' END AS finding,
    id AS user_id, unit_id
FROM employees FULL JOIN auth_users ON username = employee_id WHERE (employee_id IS NOT NULL) <> (is_active IS TRUE)"""


def frequent_group_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four groups in user memberships, as candidates for consolidated roles."""
    return entitlements.find_frequent_group_sets(Tables(spark, data_dir).user_groups)


FREQUENT_GROUP_SETS_SQL = """WITH RECURSIVE
held AS (
    SELECT user_id, [group_name] AS group_names FROM user_groups
    UNION
    SELECT user_id, list_append(group_names, group_name) FROM held JOIN user_groups USING (user_id)
    WHERE group_name > group_names[-1] AND len(group_names) < 4),
members AS (SELECT count(DISTINCT user_id) AS total FROM user_groups)
SELECT group_names, count(*) AS user_count, count(*) / total AS support
FROM held, members WHERE len(group_names) > 1
GROUP BY group_names, total HAVING user_count >= 3 AND user_count * 50 >= total"""
