"""Jobs that load baseline documents into the directory."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.operators.seeding import (
    get_admin_outcomes,
    ensure_groups,
    prepare_seed,
    upsert_users,
)
from gatehouse.sources.documents import read_seed
from gatehouse.sources.scratch import materialize
from gatehouse.sources.snapshots import write_snapshot, write_snapshots
from gatehouse.sources.tables import Tables


def seed_directory(
    tables: Tables,
    target: str,
    as_of: datetime,
    create_admins: bool = False,
    documents: str | None = None,
) -> DataFrame:
    """Create missing groups and optionally upsert administrators. Return one row per action.

    `documents` is a JSON file or a folder of JSON files, and defaults to the `baseline_files` table. Publishes
    `auth_groups`, `auth_users` (if `create_admins` is set), and `seed_rejects` with the rejected files and records.
    The result has `file_name`, `kind` (`file`, `group` or `admin`), `pos`, `name` and `outcome`.
    """
    seed_df = _load_seed(tables, documents)
    kind = F.when(F.col("groups").isNull(), "file").otherwise("admin").alias("kind")
    rejects_df = seed_df.where(F.col("status") != "OK").select(
        "file_name", kind, F.col("status").alias("reject_reason")
    )
    groups_df, group_actions_df = ensure_groups(tables.auth_groups, seed_df)
    outputs = {"auth_groups": groups_df}
    action_dfs = [group_actions_df.withColumn("kind", F.lit("group"))]

    if create_admins:
        outputs["auth_users"] = upsert_users(tables.auth_users, seed_df, as_of).drop(
            "outcome"
        )
        action_dfs.append(
            get_admin_outcomes(tables.auth_users, seed_df).withColumn(
                "kind", F.lit("admin")
            )
        )
    else:
        rejects_df = rejects_df.where(F.col("kind") == "file")
    write_snapshots(target, seed_rejects=rejects_df, **outputs)

    reject_columns = {
        "pos": F.lit(0),
        "name": F.lit(None).cast("string"),
        "outcome": F.lit("rejected"),
    }
    action_dfs.append(rejects_df.drop("reject_reason").withColumns(reject_columns))
    return reduce(DataFrame.unionByName, action_dfs).select(
        "file_name", "kind", "pos", "name", "outcome"
    )


def seed_admins(
    tables: Tables, target: str, as_of: datetime, documents: str | None = None
) -> DataFrame:
    """Upsert the documents' administrators into `auth_users`, publish it, and return each user's `outcome`.

    Groups and memberships are not modified.
    """
    users_df = upsert_users(tables.auth_users, _load_seed(tables, documents), as_of)
    write_snapshot(users_df.drop("outcome"), f"{target}/auth_users")
    return users_df


def _load_seed(tables: Tables, documents: str | None) -> DataFrame:
    files_df = (
        tables.baseline_files
        if documents is None
        else read_seed(tables.spark, documents)
    )
    return materialize(prepare_seed(files_df), "seed")
