"""Effective permission resolution and frequent itemset mining over group memberships."""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.operators.skew import skew_aware_join
from gatehouse.sources.scratch import materialize

_GRANT_SOURCES = ("direct", "group", "superuser")


def resolve_effective_permissions(
    users: DataFrame,
    user_groups: DataFrame,
    groups: DataFrame,
    user_permissions: DataFrame,
    permissions: DataFrame,
) -> DataFrame:
    """Return each active user's known permissions, flagged with `via_direct`, `via_group` and `via_superuser`.

    Groups and superuser status are both modelled as roles; the superuser role grants every known permission.
    Inactive users have no permissions.
    """
    active_users = users.where("is_active").select(
        F.col("id").alias("user_id"), "is_superuser"
    )
    superuser_role = [F.lit("superuser").alias("route"), F.lit("").alias("role")]
    group_role = [F.lit("group").alias("route"), F.col("group_name").alias("role")]

    user_roles = user_groups.join(active_users, "user_id", "left_semi").select(
        "user_id", *group_role
    )
    user_roles = user_roles.unionByName(
        active_users.where("is_superuser").select("user_id", *superuser_role)
    )
    role_grants = groups.select(*group_role, F.explode("codenames").alias("codename"))
    role_grants = role_grants.join(permissions, "codename", "left_semi")
    role_grants = role_grants.unionByName(
        permissions.select("codename", *superuser_role)
    )
    direct_grants = user_permissions.join(permissions, "codename", "left_semi").join(
        active_users, "user_id", "left_semi"
    )

    inherited_grants = skew_aware_join(
        user_roles, role_grants, ["route", "role"], "inner"
    ).drop("role")
    all_grants = inherited_grants.unionByName(
        direct_grants.withColumn("route", F.lit("direct"))
    )
    source_flags = [
        F.bool_or(F.col("route") == source).alias(f"via_{source}")
        for source in _GRANT_SOURCES
    ]
    return all_grants.groupBy("user_id", "codename").agg(*source_flags)


def diff_permissions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return permissions present in only one input, with their source flags and an `effect` of `lost` or `gained`."""
    combined = before.withColumn("effect", F.lit("lost")).unionByName(
        after.withColumn("effect", F.lit("gained"))
    )
    source_flags = [
        F.bool_or(f"via_{source}").alias(f"via_{source}") for source in _GRANT_SOURCES
    ]
    is_gained = F.col("effect") == "gained"
    effect = F.when(F.bool_and(is_gained), "gained").when(~F.bool_or(is_gained), "lost")
    return (
        combined.groupBy("user_id", "codename")
        .agg(effect.alias("effect"), *source_flags)
        .where(F.col("effect").isNotNull())
    )


def find_frequent_group_sets(
    user_groups: DataFrame,
    min_support: float = 0.02,
    min_users: int = 3,
    max_size: int = 4,
) -> DataFrame:
    """Return frequent itemsets of two to `max_size` groups, as `group_names`, `user_count` and `support`.

    Uses Apriori: only frequent itemsets are extended, and only with frequent groups. Users with the same frequent
    groups are collapsed into one weighted basket. Unlike FP-growth, the search stops at `max_size`, so a few users
    in dozens of groups cannot cause a combinatorial explosion of subsets.
    """
    if max_size < 2:
        raise ValueError("A set holds at least two groups")
    total_users = user_groups.select("user_id").distinct().count()
    min_count = max(min_users, math.ceil(Fraction(str(min_support)) * total_users))
    frequent_groups = (
        user_groups.groupBy("group_name").count().where(F.col("count") >= min_count)
    )
    baskets = materialize(
        skew_aware_join(
            user_groups,
            frequent_groups.select("group_name"),
            ["group_name"],
            "left_semi",
        )
        .groupBy("user_id")
        .agg(F.sort_array(F.collect_set("group_name")).alias("rest"))
        .where(F.size("rest") > 1)
        .groupBy("rest")
        .agg(F.count("*").alias("users")),
        "baskets",
    )

    candidates = _extend_candidates(
        baskets.withColumn("group_names", F.array().cast("array<string>"))
    )
    itemsets = []
    for size in range(2, max_size + 1):
        candidates = _extend_candidates(
            candidates.join(itemsets[-1], "group_names", "left_semi")
            if itemsets
            else candidates
        )
        support_counts = candidates.groupBy("group_names").agg(
            F.sum("users").alias("user_count")
        )
        frequent_sets = support_counts.where(F.col("user_count") >= min_count)
        itemsets.append(
            materialize(frequent_sets, "group-sets")
            if size < max_size
            else frequent_sets
        )
    return reduce(DataFrame.unionByName, itemsets).withColumn(
        "support", F.try_divide("user_count", F.lit(total_users))
    )


def _extend_candidates(candidates: DataFrame) -> DataFrame:
    """Emit one row per group in `rest`, appending it to `group_names` and keeping only the later groups in `rest`."""
    return candidates.select(
        "*", F.posexplode("rest").alias("index", "next_name")
    ).select(
        "users",
        F.array_append("group_names", F.col("next_name")).alias("group_names"),
        F.slice("rest", F.col("index") + 2, F.size("rest")).alias("rest"),
    )
