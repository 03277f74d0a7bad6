"""Account version history (SCD Type 2) that supports out-of-order changes.

At any point in time, the current version of an account is the one with the highest `change_id` made so far. A
version's validity interval, or *tenure*, therefore runs from `valid_from`, the time of its change, to `valid_to`, the
earliest time of any change with a higher `change_id`. A null bound is open-ended. A deletion is a tenure with a null
username. Tenures only ever shrink, so empty ones can be dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehouse.functions.columns import is_true
from gatehouse.operators.skew import null_safe_left_join
from gatehouse.operators.timeline import PrecedingMin, Timeline
from gatehouse.sources.scratch import Materializer

STATUS_COLUMNS = ("username", "is_active", "is_staff")
TENURE_KEY = ["user_id", "change_id"]
TENURE_DDL = (
    "user_id bigint, change_id bigint, valid_from timestamp, valid_to timestamp, "
    "username string, is_active boolean, is_staff boolean"
)


def build_initial_tenures(users: DataFrame) -> DataFrame:
    """Build the tenures of unchanged accounts, with null `change_id`, `valid_from` and `valid_to`."""
    null_column_types = {
        "change_id": "bigint",
        "valid_from": "timestamp",
        "valid_to": "timestamp",
    }
    null_columns = [
        F.lit(None).cast(data_type).alias(name)
        for name, data_type in null_column_types.items()
    ]
    return users.select(F.col("id").alias("user_id"), *null_columns, *STATUS_COLUMNS)


def is_empty_tenure() -> Column:
    """Return whether a tenure is empty, i.e. superseded by a higher `change_id` at or before its start."""
    return is_true(F.col("valid_to") <= F.col("valid_from"))


def compute_revised_tenures(
    existing: DataFrame, changes: DataFrame, materializer: Materializer
) -> DataFrame:
    """Return the tenures that `changes` insert or shorten, with the affected time range in `since` and `until`.

    `existing` holds the stored tenures of the changed users. `changes` may contain duplicates and already applied changes.
    """
    earliest_changes = changes.groupBy("user_id").agg(
        F.min("changed_at").alias("earliest")
    )
    candidates = null_safe_left_join(existing, earliest_changes, ["user_id"]).where(
        ~is_true(F.col("valid_to") <= F.col("earliest"))
    )
    old_versions = candidates.withColumn("before", F.struct("valid_to")).drop(
        "valid_to", "earliest"
    )
    new_versions = changes.select(
        *TENURE_KEY, F.col("changed_at").alias("valid_from"), *STATUS_COLUMNS
    ).join(existing, TENURE_KEY, "anti")
    sort_keys = {
        "is_unedited": F.col("change_id").isNull(),
        "descending": F.bitwise_not("change_id"),
    }
    versions = materializer(
        old_versions.unionByName(new_versions, allowMissingColumns=True).withColumns(
            sort_keys
        ),
        "versions",
    )

    timeline = Timeline.of(versions, ["user_id"], list(sort_keys)).distinct()
    tenures = timeline.scan(valid_to=PrecedingMin(F.col("valid_from")))
    is_new = F.col("before").isNull()
    is_revised = F.when(is_new, ~is_empty_tenure()).otherwise(
        ~F.equal_null("valid_to", "before.valid_to")
    )
    affected_range = {
        "since": F.when(is_new, F.col("valid_from")).otherwise(
            F.greatest("valid_from", "valid_to")
        ),
        "until": F.when(is_new, F.col("valid_to")).otherwise(F.col("before.valid_to")),
    }
    return (
        tenures.where(is_revised).withColumns(affected_range).drop("before", *sort_keys)
    )
