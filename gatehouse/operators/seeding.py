"""Load seed documents into the user directory.

Each document is a JSON object with `groups` (an array of names) and `default_superuser` (an administrator's `username`,
`email`, `is_staff` and `is_superuser`). Documents are applied in file name order. Passwords are not handled here, so
that secrets are never written to shuffle files.
"""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.functions.clock import timestamp_lit
from gatehouse.functions.columns import is_true
from gatehouse.functions.rows import select_row_per_key
from gatehouse.functions.strict_json import (
    as_boolean,
    as_object,
    as_string,
    as_string_array,
    is_non_object_json,
    with_json_object,
)
from gatehouse.functions.text import strip
from gatehouse.operators.ranking import add_row_numbers

_ADMIN_FIELDS = ("username", "email", "is_staff", "is_superuser")


class EnsureGroupsResult(NamedTuple):
    """The group table with missing groups added, and a report with the outcome of each group reference in the seed."""

    groups: DataFrame
    report: DataFrame


def prepare_seed(files: DataFrame) -> DataFrame:
    """Validate each document (`file_name`, `content`) and normalise its administrator record.

    `status` is the first match among `INVALID_JSON`, `NOT_AN_OBJECT`, `BAD_GROUPS`, `NO_ADMIN`, `NO_USERNAME` and `OK`.
    The first three mean the file is unreadable and its `groups` is null. Administrator fields are null unless the status
    is `OK`. `username` and `email` are stripped, and a flag is true unless it is false, null, zero or empty.
    """
    document = F.col("document")
    raw_admin = F.col("document.default_superuser")
    parsed_df = with_json_object(
        files, "document", F.col("content"), ["groups", "default_superuser"]
    ).withColumns(
        {
            "groups": F.when(
                document.isNotNull(),
                as_string_array(F.coalesce(document["groups"], F.lit("[]"))),
            ),
            "admin": F.when(as_boolean(raw_admin), as_object(raw_admin, _ADMIN_FIELDS)),
        }
    )
    admin = F.col("admin")
    fields = {
        "username": F.nullif(strip(as_string(admin["username"])), F.lit("")),
        "email": F.coalesce(strip(as_string(admin["email"])), F.lit("")),
        "is_staff": F.coalesce(as_boolean(admin["is_staff"]), F.lit(True)),
        "is_superuser": F.coalesce(as_boolean(admin["is_superuser"]), F.lit(True)),
    }
    status = (
        F.when(
            document.isNull(),
            F.when(is_non_object_json(F.col("content")), "NOT_AN_OBJECT").otherwise(
                "INVALID_JSON"
            ),
        )
        .when(F.col("groups").isNull(), "BAD_GROUPS")
        .when(admin.isNull(), "NO_ADMIN")
        .when(fields["username"].isNull(), "NO_USERNAME")
        .otherwise("OK")
    )
    admin_columns = [
        F.when(F.col("status") == "OK", value).alias(name)
        for name, value in fields.items()
    ]
    return parsed_df.withColumn("status", status).select(
        "file_name", "status", "groups", *admin_columns
    )


def ensure_groups(groups: DataFrame, seed: DataFrame) -> EnsureGroupsResult:
    """Create the groups listed in `seed` that are missing from `groups`, with no permissions. Names must match exactly.

    The report has `file_name`, `pos`, `name` and `outcome`: `created` for a new name's first occurrence, else `exists`.
    """
    references = seed.select("file_name", F.posexplode("groups").alias("pos", "name"))
    existing_names = groups.select(F.col("group_name").alias("name"))
    new_names = (
        references.select("name").distinct().join(existing_names, "name", "left_anti")
    )
    new_groups = new_names.select(
        F.col("name").alias("group_name"),
        F.array().cast("array<string>").alias("codenames"),
    )
    return EnsureGroupsResult(
        groups.unionByName(new_groups), _outcomes(references, existing_names, "exists")
    )


def get_admin_outcomes(users: DataFrame, seed: DataFrame) -> DataFrame:
    """Report each valid administrator in the group report's schema: `created` when first added, else `updated`."""
    valid_records = seed.where(F.col("status") == "OK")
    references = valid_records.select(
        "file_name", F.lit(0).alias("pos"), F.col("username").alias("name")
    )
    return _outcomes(
        references, users.select(F.col("username").alias("name")), "updated"
    )


def upsert_users(users: DataFrame, seed: DataFrame, as_of: datetime) -> DataFrame:
    """Upsert the administrators in `seed` into `users` by username, using the record from the last file.

    Existing users get the seed's email and both flags and are activated (`outcome` is `updated`). New users (`created`)
    get empty names, `as_of` as `date_joined` and the next available ids in username order. All others are `unchanged`.
    """
    valid_records = seed.where(F.col("status") == "OK").select(
        "file_name", *_ADMIN_FIELDS
    )
    admins = select_row_per_key(
        valid_records, ["username"], F.max_by, "file_name"
    ).withColumn("is_active", F.lit(True))
    update_columns = ["email", "is_staff", "is_superuser", "is_active"]

    joined_df = users.join(
        admins.select("username", F.struct(*update_columns).alias("admin")),
        "username",
        "left",
    )
    existing_users = joined_df.withColumns(
        {name: F.coalesce(F.col("admin")[name], name) for name in update_columns}
    ).select(
        *users.columns,
        F.when(F.col("admin").isNull(), "unchanged")
        .otherwise("updated")
        .alias("outcome"),
    )
    max_id = users.agg(F.greatest(F.max("id"), F.lit(0))).scalar()
    new_users = add_row_numbers(
        admins.join(users, "username", "left_anti"), ["username"]
    ).select(
        (max_id + F.col("row_no")).alias("id"),
        "username",
        *update_columns,
        F.lit("").alias("first_name"),
        F.lit("").alias("last_name"),
        timestamp_lit(as_of).alias("date_joined"),
        F.lit("created").alias("outcome"),
    )
    return existing_users.unionByName(new_users, allowMissingColumns=True)


def _outcomes(
    references: DataFrame, existing_names: DataFrame, default_outcome: str
) -> DataFrame:
    """Mark each new name's first occurrence as `created`. Joining on file and position avoids skew on frequent names."""
    first_references = references.groupBy("name").agg(
        F.min(F.struct("file_name", "pos")).alias("first")
    )
    new_references = first_references.join(existing_names, "name", "left_anti").select(
        "first.*", F.lit(True).alias("creates")
    )
    outcome = (
        F.when(is_true("creates"), "created")
        .otherwise(default_outcome)
        .alias("outcome")
    )
    return references.join(new_references, ["file_name", "pos"], "left").select(
        "file_name", "pos", "name", outcome
    )
