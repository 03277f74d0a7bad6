"""Account directory queries that mirror the admin site: filtering, search, sorting, pagination and facets."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehouse.functions.columns import all_of, is_true, coalesce_zero
from gatehouse.functions.rows import select_row_per_key
from gatehouse.functions.text import matches_search
from gatehouse.operators.changes import FLAGS
from gatehouse.operators.ranking import add_row_numbers, get_top_n
from gatehouse.sources.schemas import ACCOUNT_COLUMNS

# Search columns, default sort order and page size of the admin site's user list.
SEARCH_COLUMNS = ("username", "email", "first_name", "last_name")
NEWEST_FIRST = ("-date_joined",)
PAGE_SIZE = 100

_MAX_TOP_K_ROWS = 1_000


@dataclass(frozen=True)
class UserFilter:
    """Filter criteria for the admin user list. A user must match every criterion that is set.

    `groups` matches members of any of the named groups.
    """

    is_staff: bool | None = None
    is_superuser: bool | None = None
    is_active: bool | None = None
    groups: Sequence[str] = ()
    search: str = ""

    def passes_flags(self) -> Column:
        """Return a predicate that is true for users who match every flag filter that is set."""
        return all_of(
            F.col(flag) == getattr(self, flag)
            for flag in FLAGS
            if getattr(self, flag) is not None
        )


def search_users(users: DataFrame, query: str) -> DataFrame:
    """Return users for whom every term or quoted phrase in `query` occurs in the username, email or a name."""
    return users.where(matches_search(query, SEARCH_COLUMNS))


def run_searches(users: DataFrame, queries: Sequence[str]) -> DataFrame:
    """Run all queries in a single pass, returning one row per user and matching query with a 1-based `search_no`."""
    hits = [
        F.when(matches_search(query, SEARCH_COLUMNS), search_no)
        for search_no, query in enumerate(queries, 1)
    ]
    exploded = users.select(
        F.explode(F.array(*hits).cast("array<int>")).alias("search_no"), "*"
    )
    return exploded.where(F.col("search_no").isNotNull())


def filter_users_in_groups(
    users: DataFrame, user_groups: DataFrame, group_names: Sequence[str]
) -> DataFrame:
    """Return users who belong to any of the named groups, without duplicating them."""
    memberships = user_groups.where(F.col("group_name").isin(list(group_names)))
    return users.join(
        memberships.select(F.col("user_id").alias("id")), "id", "left_semi"
    )


def find_users_without_group(users: DataFrame, user_groups: DataFrame) -> DataFrame:
    """Return users who do not belong to any group."""
    return users.join(
        user_groups.select(F.col("user_id").alias("id")).distinct(), "id", "left_anti"
    )


def filter_users(
    users: DataFrame, user_groups: DataFrame, user_filter: UserFilter
) -> DataFrame:
    """Return users who match the flag filters, the group filter and the search query."""
    matched = search_users(users.where(user_filter.passes_flags()), user_filter.search)
    return (
        filter_users_in_groups(matched, user_groups, user_filter.groups)
        if user_filter.groups
        else matched
    )


def list_users(
    users: DataFrame, order_by: Sequence[str] = NEWEST_FIRST, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return the full user list with `row_no`, `page_no` and the account columns. Ties are broken by descending id."""
    if page_size < 1:
        raise ValueError("A page holds at least one row")
    page_no = F.call_function("div", F.col("row_no") - 1, F.lit(page_size)) + 1
    return add_row_numbers(users, [*order_by, "-id"]).select(
        "row_no", page_no.alias("page_no"), *ACCOUNT_COLUMNS
    )


def get_user_page(
    users: DataFrame,
    order_by: Sequence[str] = NEWEST_FIRST,
    page: int = 1,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return one page of users, with `row_no` as the global position. Ties are broken by descending id.

    Early pages use a top-k query to avoid a full sort. For deep pages that would pull too many rows into one task,
    so they are filtered from the fully numbered list instead.
    """
    if page < 1 or page_size < 1:
        raise ValueError("Pages count from 1 and hold at least one row")
    order_by = [*order_by, "-id"]
    last_row = page * page_size
    ranked = (
        get_top_n(users, order_by, last_row)
        if last_row <= _MAX_TOP_K_ROWS
        else add_row_numbers(users, order_by)
    )
    page_rows = ranked.where(
        F.col("row_no").between(last_row - page_size + 1, last_row)
    )
    return page_rows.select(F.col("row_no").cast("long"), *users.columns)


def get_latest_users(users: DataFrame, limit: int = 20) -> DataFrame:
    """Return the `limit` most recently created accounts, i.e. those with the highest ids."""
    return (
        users.select("id", "username", "is_superuser", "date_joined")
        .orderBy(F.desc("id"))
        .limit(limit)
    )


def count_user_facets(
    users: DataFrame, user_groups: DataFrame, groups: DataFrame, user_filter: UserFilter
) -> DataFrame:
    """Return `facet`, `choice` and `user_count` for every filter choice in the user list, including zero counts.

    Each choice counts the users who have that value and match the search and the filters of all other facets.
    The `all` facet has the choices `total` and `matching`; the null choice of `groups` counts users with no group.
    """
    in_selected_group = F.bool_or(
        F.col("group_name").isin(list(user_filter.groups))
    ).alias("in_chosen")
    with_membership = users.join(
        user_groups.groupBy(F.col("user_id").alias("id")).agg(in_selected_group),
        "id",
        "left",
    )
    segment_counts = with_membership.groupBy(
        *FLAGS,
        "in_chosen",
        matches_search(user_filter.search, SEARCH_COLUMNS).alias("found"),
    ).count()

    def matches_filter(criteria: UserFilter) -> Column:
        return (
            F.col("found")
            & criteria.passes_flags()
            & (is_true("in_chosen") | F.lit(not criteria.groups))
        )

    conditions = {
        ("all", "total"): F.lit(True),
        ("all", "matching"): matches_filter(user_filter),
        ("groups", None): matches_filter(replace(user_filter, groups=()))
        & F.col("in_chosen").isNull(),
    }
    for flag in FLAGS:
        conditions[flag, "true"] = matches_filter(replace(user_filter, **{flag: True}))
        conditions[flag, "false"] = matches_filter(
            replace(user_filter, **{flag: False})
        )
    count_structs = [
        F.struct(
            F.lit(facet).alias("facet"),
            F.lit(choice).cast("string").alias("choice"),
            coalesce_zero(F.sum(F.when(condition, F.col("count")))).alias("user_count"),
        )
        for (facet, choice), condition in conditions.items()
    ]
    fixed_choices = segment_counts.agg(F.array(*count_structs).alias("counts")).select(
        F.inline("counts")
    )

    eligible_ids = filter_users(
        users, user_groups, replace(user_filter, groups=())
    ).select(F.col("id").alias("user_id"))
    eligible_memberships = user_groups.join(
        eligible_ids, "user_id", "left_semi"
    ).distinct()
    group_choices = _with_member_counts(
        groups.select("group_name"), eligible_memberships
    )
    return fixed_choices.union(
        group_choices.select(F.lit("groups"), "group_name", "members")
    )


def list_groups(
    groups: DataFrame, user_groups: DataFrame, query: str = ""
) -> DataFrame:
    """Return groups whose name matches `query`, numbered in name order, with their member count (`members`)."""
    matched_groups = add_row_numbers(
        groups.select("group_name").where(matches_search(query, ["group_name"])),
        ["group_name"],
    )
    memberships = user_groups.where(matches_search(query, ["group_name"]))
    return _with_member_counts(matched_groups, memberships).select(
        "row_no", "group_name", "members"
    )


def build_nested_directory(
    users: DataFrame, user_groups: DataFrame, user_permissions: DataFrame
) -> DataFrame:
    """Return one record per account, with sorted arrays of its `group_names` and directly granted `codenames`.

    Array sizes are bounded by the total number of groups or permissions.
    """
    assignments = user_groups.unionByName(user_permissions, allowMissingColumns=True)
    user_arrays = assignments.groupBy(F.col("user_id").alias("id")).agg(
        F.sort_array(F.collect_set("group_name")).alias("group_names"),
        F.sort_array(F.collect_set("codename")).alias("codenames"),
    )
    nested = users.join(user_arrays, "id", "left")
    return nested.withColumns(
        {name: F.coalesce(name, F.array()) for name in ("group_names", "codenames")}
    )


def get_accounts_by_badge(users: DataFrame, *columns: str) -> DataFrame:
    """Return a lookup table of account `columns` with one row per `employee_id` (the username).

    Duplicate usernames are resolved by preferring active accounts, then the oldest.
    """
    precedence = F.struct(~is_true("is_active"), "id").alias("precedence")
    accounts = users.select(
        F.col("username").alias("employee_id"), *columns, precedence
    )
    return select_row_per_key(accounts, ["employee_id"], F.min_by, "precedence").drop(
        "precedence"
    )


def find_roster_mismatches(employees: DataFrame, users: DataFrame) -> DataFrame:
    """Return roster/directory mismatches, with a `finding` of `NO_ACCOUNT`, `ACCOUNT_DISABLED` or `NOT_ON_ROSTER`."""
    on_roster = F.col("on_roster")
    finding = (
        F.when(F.col("id").isNull(), "NO_ACCOUNT")
        .when(on_roster & ~is_true("is_active"), "ACCOUNT_DISABLED")
        .when(on_roster.isNull() & F.col("is_active"), "NOT_ON_ROSTER")
    )
    roster = employees.withColumn("on_roster", F.lit(True))
    joined = roster.join(
        get_accounts_by_badge(users, "id", "is_active"), "employee_id", "full"
    )
    return joined.where(finding.isNotNull()).select(
        F.col("employee_id").alias("person_id"),
        finding.alias("finding"),
        F.col("id").alias("user_id"),
        "unit_id",
    )


def _with_member_counts(groups: DataFrame, memberships: DataFrame) -> DataFrame:
    member_counts = memberships.groupBy("group_name").agg(F.count("*").alias("members"))
    return groups.join(member_counts, "group_name", "left").fillna(0, ["members"])
