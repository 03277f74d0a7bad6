"""Jobs that list, publish and update the account directory.

Updated tables are published under their input names, so `Tables(spark, target, source)` reads the new directory.
`apply_all_edits` applies a whole batch at once and publishes a bundle, which can itself be used as a source folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.operators import changes
from gatehouse.operators.directory import (
    NEWEST_FIRST,
    PAGE_SIZE,
    UserFilter,
    filter_users,
    list_users,
    build_nested_directory,
)
from gatehouse.operators.entitlements import (
    resolve_effective_permissions,
    diff_permissions,
)
from gatehouse.sources.snapshots import write_bundle, write_snapshot, write_snapshots
from gatehouse.sources.tables import Tables


class DanglingReferenceError(RuntimeError):
    """A membership or grant references a user or group that does not exist in the directory."""


def list_accounts(
    tables: Tables,
    chosen: UserFilter = UserFilter(),
    order: Sequence[str] = NEWEST_FIRST,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return all pages of the admin site's user list, filtered by the flags, groups and search in `chosen`."""
    return list_users(
        filter_users(tables.auth_users, tables.user_groups, chosen), order, page_size
    )


def publish_directory(tables: Tables, target: str) -> DataFrame:
    """Publish a new version of `directory`: one record per account, with its groups and direct grants."""
    directory_df = build_nested_directory(
        tables.auth_users, tables.user_groups, tables.user_permissions
    )
    return write_snapshot(directory_df, f"{target}/directory")


def apply_user_edits(tables: Tables, target: str) -> DataFrame:
    """Apply account inserts, updates and deletes, and return the resulting users with their `outcome`.

    Publishes `auth_users`, `user_groups` and `user_permissions`, and the invalid edits as `change_quarantine`.
    """
    edits_df = tables.admin_changes
    users_df = changes.apply_changes(tables.auth_users, edits_df)
    write_snapshots(
        target,
        auth_users=users_df.drop("outcome"),
        user_groups=changes.drop_links_of_deleted(tables.user_groups, edits_df),
        user_permissions=changes.drop_links_of_deleted(
            tables.user_permissions, edits_df
        ),
        change_quarantine=changes.rejected_changes(edits_df),
    )
    return users_df


def apply_group_edits(tables: Tables, target: str) -> DataFrame:
    """Apply group inserts and deletes, publish `auth_groups` and `user_groups`, and return a per-group report."""
    result = changes.apply_group_changes(
        tables.auth_groups, tables.user_groups, tables.admin_changes
    )
    write_snapshots(target, auth_groups=result.groups, user_groups=result.user_groups)
    return result.report


def apply_membership_edits(tables: Tables, target: str) -> DataFrame:
    """Replace the groups of every edited user, publish `user_groups`, and return each membership's `outcome`."""
    memberships_df = changes.set_memberships(
        tables.user_groups, tables.admin_changes, tables.auth_groups
    )
    write_snapshot(
        memberships_df.where(F.col("outcome") != "removed").drop("outcome"),
        f"{target}/user_groups",
    )
    return memberships_df


def apply_all_edits(tables: Tables, target: str) -> DataFrame:
    """Apply account, group and membership edits together, and publish the permission diff as `permission_changes`.

    Users, groups, memberships, direct grants and `change_quarantine` are committed as one version of the
    `edited_directory` bundle, and only after the referential integrity check passes.
    """
    users_df = tables.auth_users
    groups_df = tables.auth_groups
    memberships_df = tables.user_groups
    grants_df = tables.user_permissions
    edits_df = tables.admin_changes
    permissions_df = tables.auth_permissions
    bundle = write_bundle(
        f"{target}/edited_directory",
        check_links,
        auth_users=changes.apply_changes(users_df, edits_df).drop("outcome"),
        auth_groups=changes.apply_group_changes(
            groups_df, memberships_df, edits_df
        ).groups,
        user_groups=changes.edited_memberships(
            users_df, groups_df, memberships_df, edits_df
        ),
        user_permissions=changes.drop_links_of_deleted(
            changes.of_known_users(grants_df, users_df), edits_df
        ),
        change_quarantine=changes.unusable_edits(edits_df),
    )
    updated_dfs = [
        bundle[name]
        for name in ("auth_users", "user_groups", "auth_groups", "user_permissions")
    ]
    effective_permissions = [
        resolve_effective_permissions(*dfs, permissions_df)
        for dfs in ([users_df, memberships_df, groups_df, grants_df], updated_dfs)
    ]
    return write_snapshot(
        diff_permissions(*effective_permissions), f"{target}/permission_changes"
    )


def check_links(
    auth_users: DataFrame,
    auth_groups: DataFrame,
    user_groups: DataFrame,
    user_permissions: DataFrame,
    **_: DataFrame,
) -> None:
    """Raise `DanglingReferenceError` if a membership or grant references a missing user or group."""
    user_ids_df = (
        user_groups.select("user_id")
        .union(user_permissions.select("user_id"))
        .distinct()
        .toDF("id")
    )
    for foreign_keys_df, parent_df in [
        (user_ids_df, auth_users),
        (user_groups.select("group_name").distinct(), auth_groups),
    ]:
        if missing_key := foreign_keys_df.join(
            parent_df, foreign_keys_df.columns, "left_anti"
        ).first():
            raise DanglingReferenceError(
                f"Links name {missing_key.asDict()}, which does not exist"
            )


def publish_user_history(tables: Tables, target: str) -> DataFrame:
    """Publish `user_history`: every version of each account's identity and privileges, with its validity interval."""
    history_df = changes.user_history(tables.auth_users, tables.admin_changes)
    audit_df = history_df.drop("first_name", "last_name", "last_login", "date_joined")
    return write_snapshot(audit_df, f"{target}/user_history")
