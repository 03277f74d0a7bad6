"""Tests that applying admin edits in one batch matches replaying them sequentially."""

from __future__ import annotations

from random import Random

import pytest

from gatehouse.jobs.directory import (
    DanglingReferenceError,
    apply_all_edits,
    check_links,
)
from gatehouse.sources.tables import Tables
from tests.support.rows import account, sorted_tuples, user, write_tables

GRANTS = {"a": ["view", "edit"], "b": ["view", "unknown"], "c": ["export"], "d": []}
PERMISSIONS = ["view", "edit", "export", "audit"]


def random_directory(rng):
    def random_flags():
        return {
            "is_active": rng.choice([True] * 5 + [False]),
            "is_superuser": rng.random() < 0.1,
        }

    def random_edit(change_id):
        entity = rng.choices(["user", "group", "door", None], [20, 2, 1, 1])[0]
        return {
            "change_id": change_id,
            "entity": entity,
            "op": rng.choice(["add", "add", "change", "delete", None]),
            "user_id": rng.choice([None, *range(60)]),
            "account": rng.choice([None, *[account("someone", **random_flags())] * 4]),
            "group_names": rng.choice([None, rng.choices([None, *"abcdxy"], k=3)]),
            "group_name": rng.choice([None, *"cdxxy"]),
        }

    edits = [random_edit(change_id) for change_id in range(-50, 150)]
    return {
        "auth_users": [
            user(user_id, f"u{user_id}", **random_flags()) for user_id in range(50)
        ],
        "auth_groups": [
            {"group_name": name, "codenames": codenames}
            for name, codenames in GRANTS.items()
        ],
        "auth_permissions": [{"codename": codename} for codename in PERMISSIONS],
        "user_groups": [
            {"user_id": user_id, "group_name": name}
            for user_id in range(60)
            for name in rng.sample("abcdxy", 2)
        ],
        "user_permissions": [
            {"user_id": user_id, "codename": rng.choice(PERMISSIONS)}
            for user_id in range(0, 60, 2)
        ],
        "admin_changes": rng.sample(edits + edits[:20], 220),
    }


def replay(tables):
    """Apply the edits sequentially and return the effective permissions before and after, plus the final memberships.

    Each permission maps to its (direct, group, superuser) grant source flags.
    """
    users = {row["id"]: row for row in tables["auth_users"]}
    groups = dict(GRANTS)
    memberships = {
        (user_id, name)
        for user_id, name in map(dict.values, tables["user_groups"])
        if user_id in users and name in groups
    }
    direct_grants = {
        (user_id, codename)
        for user_id, codename in map(dict.values, tables["user_permissions"])
        if user_id in users
    }

    def resolve_permissions():
        group_grants = {
            (user_id, codename)
            for user_id, name in memberships
            for codename in groups[name]
        }
        pairs = [
            (user_id, codename)
            for user_id in users
            if users[user_id]["is_active"]
            for codename in PERMISSIONS
        ]
        grant_sources = {
            pair: (
                pair in direct_grants,
                pair in group_grants,
                users[pair[0]]["is_superuser"],
            )
            for pair in pairs
        }
        return {
            pair: sources for pair, sources in grant_sources.items() if any(sources)
        }

    before = resolve_permissions()
    for _, row in sorted(
        {row["change_id"]: row for row in tables["admin_changes"]}.items()
    ):
        user_id, name = row["user_id"], row["group_name"]
        match row["entity"], row["op"]:
            case "user", "delete" if user_id is not None:
                users.pop(user_id, None)
                memberships, direct_grants = (
                    {link for link in links if link[0] != user_id}
                    for links in (memberships, direct_grants)
                )
            case "user", "add" | "change" if user_id is not None and row["account"]:
                users[user_id] = row["account"]
                if row["group_names"] is not None:
                    memberships = {link for link in memberships if link[0] != user_id}
                    memberships |= {
                        (user_id, group_name)
                        for group_name in row["group_names"]
                        if group_name in groups
                    }
            case "group", "add" if name is not None:
                groups.setdefault(name, [])
            case "group", "delete":
                groups.pop(name, None)
                memberships = {link for link in memberships if link[1] != name}
    return before, resolve_permissions(), memberships


@pytest.mark.parametrize("seed", [1, 2])
def test_permission_changes_and_published_memberships_match_sequential_replay(
    spark, tmp_path, target, seed
):
    tables = random_directory(Random(seed))
    before, after, memberships = replay(tables)
    changes_df = apply_all_edits(
        Tables(spark, write_tables(tmp_path / "source", **tables)), target
    )

    lost = [
        (*pair, "lost", *sources)
        for pair, sources in before.items()
        if pair not in after
    ]
    gained = [
        (*pair, "gained", *sources)
        for pair, sources in after.items()
        if pair not in before
    ]
    assert lost and gained and sorted_tuples(changes_df) == sorted(lost + gained)
    published = Tables(spark, f"{target}/edited_directory")
    assert sorted_tuples(published.user_groups) == sorted(memberships)
    reasons = {
        reason
        for (reason,) in sorted_tuples(
            spark.read.parquet(published.path("change_quarantine")), "reject_reason"
        )
    }
    assert reasons >= {"BAD_ENTITY", "BAD_OP", "NO_ACCOUNT"}


def test_dangling_reference_raises_and_empty_input_produces_no_changes(
    spark, awkward_dir, empty_dir, target
):
    populated_tables = Tables(spark, awkward_dir)
    empty_tables = Tables(spark, empty_dir)
    with pytest.raises(DanglingReferenceError):
        check_links(
            populated_tables.auth_users,
            empty_tables.auth_groups,
            populated_tables.user_groups,
            populated_tables.user_permissions,
        )
    assert apply_all_edits(empty_tables, target).isEmpty()
