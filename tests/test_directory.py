"""Tests for user listing, facets and entitlements."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from gatehouse.operators.directory import (
    UserFilter,
    get_accounts_by_badge,
    filter_users,
    list_users,
    get_user_page,
    count_user_facets,
)
from gatehouse.operators.entitlements import (
    resolve_effective_permissions,
    find_frequent_group_sets,
)
from tests.support.rows import at, make_df, collect_as_map, records, sorted_tuples, user


def links(spark, *pairs):
    return make_df(
        spark,
        "user_groups",
        [{"user_id": user_id, "group_name": name} for user_id, name in pairs],
    )


def groups(spark, **grants):
    return make_df(
        spark,
        "auth_groups",
        [
            {"group_name": name, "codenames": codenames}
            for name, codenames in grants.items()
        ],
    )


def test_search_terms_match_across_columns_but_phrases_do_not(spark):
    user_rows = [
        user(1, "u1", first_name="Ada", last_name="King"),
        user(2, "u2", last_name="ADA KING"),
    ]
    users_df = make_df(spark, "auth_users", user_rows)
    empty_memberships_df = links(spark)
    assert sorted_tuples(
        filter_users(users_df, empty_memberships_df, UserFilter(search="king ada")),
        "id",
    ) == [(1,), (2,)]
    assert sorted_tuples(
        filter_users(users_df, empty_memberships_df, UserFilter(search='"ada king"')),
        "id",
    ) == [(2,)]


def test_group_filter_does_not_duplicate_users_in_multiple_groups(spark):
    users_df = make_df(
        spark, "auth_users", [user(1, "a"), user(2, "b"), user(3, "c", is_staff=True)]
    )
    memberships_df = links(spark, (1, "X"), (1, "Y"), (2, "x"), (3, "X"))
    assert sorted_tuples(
        filter_users(
            users_df, memberships_df, UserFilter(is_staff=False, groups=["X", "Y"])
        ),
        "id",
    ) == [(1,)]


def test_list_users_sorts_by_date_joined_then_id_descending(spark):
    users_df = make_df(
        spark,
        "auth_users",
        [user(1, "new", date_joined=at("1 08:00")), user(2, "b"), user(3, "c")],
    )
    result_df = list_users(users_df, page_size=2)
    assert sorted_tuples(result_df, "row_no", "page_no", "username") == [
        (1, 1, "new"),
        (2, 1, "c"),
        (3, 2, "b"),
    ]


@pytest.mark.parametrize(
    ("page", "first_row", "rows"),
    [(1, 1, 100), (101, 10_001, 100), (103, 10_201, 5), (104, 0, 0)],
)
def test_paginates_at_shallow_and_deep_offsets(strained, page, first_row, rows):
    users_df = strained.range(10_205).withColumn("date_joined", F.lit(at("1 08:00")))
    expected = {
        row_no: 10_205 - row_no for row_no in range(first_row, first_row + rows)
    }
    assert (
        collect_as_map(get_user_page(users_df, page=page), "row_no", "id") == expected
    )


def test_rejects_page_zero(spark):
    with pytest.raises(ValueError, match="count from 1"):
        get_user_page(make_df(spark, "auth_users", []), page=0)


def test_badge_lookup_prefers_active_account_for_duplicate_username(spark):
    users_df = make_df(
        spark, "auth_users", [user(1, "A", is_active=False), user(2, "A"), user(3, "A")]
    )
    assert sorted_tuples(get_accounts_by_badge(users_df, "id")) == [("A", 2)]


def test_resolves_direct_group_and_superuser_permissions_for_active_users_only(spark):
    user_rows = [
        user(1, "plain"),
        user(2, "root", is_superuser=True),
        user(3, "off", is_superuser=True, is_active=False),
    ]
    permissions_df = resolve_effective_permissions(
        make_df(spark, "auth_users", user_rows),
        links(spark, (1, "Readers"), (1, ""), (3, "Readers")),
        groups(spark, Readers=["view", "view", "retired", None]),
        make_df(
            spark,
            "user_permissions",
            [{"user_id": user_id, "codename": "view"} for user_id in (1, 3, 9)],
        ),
        make_df(
            spark, "auth_permissions", [{"codename": "view"}, {"codename": "edit"}]
        ),
    )
    assert sorted_tuples(permissions_df) == [
        (1, "view", True, True, False),
        (2, "edit", False, False, True),
        (2, "view", False, False, True),
    ]


def test_frequent_group_sets_avoid_enumerating_all_subsets_for_users_in_many_groups(
    spark,
):
    memberships_df = links(
        spark,
        *[(user_id, f"G{number:02d}") for user_id in range(3) for number in range(40)],
    )
    size_counts_df = (
        find_frequent_group_sets(memberships_df, max_size=3)
        .groupBy(F.size("group_names").alias("size"))
        .count()
    )
    assert collect_as_map(size_counts_df, "size", "count") == {2: 780, 3: 9_880}
