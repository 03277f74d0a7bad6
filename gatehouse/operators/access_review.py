"""Access review checks that cross-reference badge activity, logins and account status."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.functions.clock import (
    MINUTE,
    time_bucket_index,
    timestamp_lit,
    add_micros,
)
from gatehouse.functions.columns import is_true
from gatehouse.operators.changes import account_changes
from gatehouse.operators.directory import get_accounts_by_badge
from gatehouse.operators.skew import null_safe_left_join, skew_aware_join
from gatehouse.operators.swipes import is_entry, is_well_formed
from gatehouse.operators.tenures import STATUS_COLUMNS
from gatehouse.operators.timeline import PreviousNonNull, RunningMax, Timeline
from gatehouse.sources.scratch import materialize

LOGIN_WINDOW = 30 * MINUTE


def find_dormant_accounts(
    users: DataFrame,
    attempts: DataFrame,
    swipes: DataFrame,
    employees: DataFrame,
    since: datetime,
) -> DataFrame:
    """Return active accounts whose `last_activity` (account creation, login or valid swipe) is before `since`."""
    last_swipes = (
        swipes.where(is_well_formed())
        .groupBy("employee_id")
        .agg(F.max("ts").alias("ts"))
    )
    activity = last_swipes.join(employees, "employee_id", "left_semi").unionByName(
        attempts.where("succeeded").select("employee_id", "ts")
    )
    last_seen = activity.groupBy(F.col("employee_id").alias("username")).agg(
        F.max("ts").alias("last_seen")
    )
    accounts = users.where("is_active").join(last_seen, "username", "left")
    return accounts.select(
        "id",
        "username",
        (F.col("is_staff") | F.col("is_superuser")).alias("privileged"),
        F.greatest("date_joined", "last_login", "last_seen").alias("last_activity"),
    ).where(F.col("last_activity") < timestamp_lit(since))


def find_offsite_logins(
    attempts: DataFrame, swipes: DataFrame, employees: DataFrame
) -> DataFrame:
    """Return successful logins where the employee's latest prior swipe is an exit (`last_exit_ts`) or does not exist."""
    logins = materialize(attempts.where("succeeded").drop("succeeded"), "logins")
    swipe_events = swipes.where(is_well_formed()).select(
        "employee_id", "ts", "event_id", is_entry().alias("entered")
    )
    timeline = _build_as_of_timeline(
        logins, "request_id", swipe_events, "event_id"
    ).join(employees.select("employee_id"))
    matched = timeline.scan(
        inside=PreviousNonNull(F.col("entered")),
        last_exit_ts=PreviousNonNull(F.when(~F.col("entered"), F.col("ts"))),
    )
    return matched.where(F.col("is_question") & ~is_true("inside")).select(
        F.col("row_id").alias("request_id"),
        "employee_id",
        "ts",
        "terminal",
        "last_exit_ts",
    )


def find_disabled_account_entries(
    swipes: DataFrame, employees: DataFrame, users: DataFrame, admin_changes: DataFrame
) -> DataFrame:
    """Return valid entries made while the account was `DELETED` or `INACTIVE`, regardless of the access decision.

    The account state comes from the highest `change_id` as of the entry, falling back to `users`. Badges are mapped
    to accounts by the usernames in `users`, ignoring later renames. Only badges whose account was ever disabled
    are sorted.
    """
    is_disabled = ~is_true("is_active")
    changes = account_changes(admin_changes)
    ever_disabled = (
        changes.where(is_disabled)
        .select("user_id", F.lit(True).alias("ever_off"))
        .distinct()
    )
    candidate_accounts = materialize(
        get_accounts_by_badge(users, "id", "is_active")
        .join(employees, "employee_id", "left_semi")
        .withColumnRenamed("id", "user_id")
        .join(ever_disabled, "user_id", "left")
        .where(is_disabled | F.col("ever_off"))
        .select(
            "employee_id",
            "user_id",
            F.when(is_disabled, "INACTIVE").alias("stored_state"),
        ),
        "suspects",
    )
    new_state = (
        F.when(F.col("deleted"), "DELETED").when(is_disabled, "INACTIVE").alias("state")
    )
    state_changes = changes.join(candidate_accounts, "user_id").select(
        "employee_id",
        F.col("changed_at").alias("ts"),
        "change_id",
        F.struct("change_id", new_state).alias("edit"),
    )
    entries = swipes.where(is_well_formed() & is_entry())
    entries = skew_aware_join(
        entries, candidate_accounts.select("employee_id"), ["employee_id"], "left_semi"
    )
    timeline = _build_as_of_timeline(
        entries.select("employee_id", "ts", "event_id"),
        "event_id",
        state_changes,
        "change_id",
    )
    matched = timeline.join(candidate_accounts).scan(latest=RunningMax(F.col("edit")))
    state = F.when(F.col("latest").isNull(), F.col("stored_state")).otherwise(
        F.col("latest.state")
    )
    return matched.where(F.col("is_question") & state.isNotNull()).select(
        F.col("row_id").alias("event_id"),
        "employee_id",
        "ts",
        "user_id",
        state.alias("account_state"),
        "latest.change_id",
    )


def classify_attempts_as_of(attempts: DataFrame, tenures: DataFrame) -> DataFrame:
    """Assign each login attempt an `outcome` using a point-in-time lookup of the user directory.

    `attempts` has one row per `request_id`, with `ts`, `employee_id` and `credential_ok`. `tenures` must include every
    tenure with one of those usernames. `user_id` is the lowest id holding the username at that time, and `change_id`
    identifies the change that produced that version of the account. The outcome is `UNKNOWN_USER`, `INACTIVE`,
    `BAD_CREDENTIAL` or `OK`; `is_staff` is set only for `OK`.
    """
    attempt_columns = ["request_id", "ts", "employee_id", "credential_ok"]
    # Pair each attempt with every user who ever held its username, then as-of join to each user's tenures.
    username_holders = tenures.select(
        F.col("username").alias("employee_id"), "user_id"
    ).distinct()
    candidates = null_safe_left_join(attempts, username_holders, ["employee_id"]).where(
        F.col("user_id").isNotNull()
    )
    tenure = F.struct("change_id", "valid_to", *STATUS_COLUMNS).alias("tenure")
    versions = tenures.select(
        "user_id", F.col("valid_from").alias("ts"), "change_id", tenure
    )
    timeline = _build_as_of_timeline(
        candidates, "request_id", versions, "change_id", key="user_id"
    )
    as_of_rows = timeline.scan(then=RunningMax(F.col("tenure"))).withColumnRenamed(
        "row_id", "request_id"
    )
    holds_username = (F.col("then.username") == F.col("employee_id")) & ~is_true(
        F.col("then.valid_to") <= F.col("ts")
    )
    matches = as_of_rows.where(holds_username).select("request_id", "user_id", "then.*")
    resolved_users = matches.groupBy("request_id").agg(
        F.min(F.struct("user_id", "change_id", *STATUS_COLUMNS)).alias("user")
    )

    outcome = (
        F.when(F.col("user").isNull(), "UNKNOWN_USER")
        .when(~is_true("user.is_active"), "INACTIVE")
        .when(~is_true("credential_ok"), "BAD_CREDENTIAL")
        .otherwise("OK")
    )
    is_staff = F.when(outcome == "OK", F.col("user.is_staff")).alias("is_staff")
    enriched = attempts.join(resolved_users, "request_id", "left")
    return enriched.select(
        *attempt_columns,
        "user.user_id",
        "user.change_id",
        outcome.alias("outcome"),
        is_staff,
    )


def match_entries_to_logins(
    entries: DataFrame, logins: DataFrame, window: int = LOGIN_WINDOW
) -> DataFrame:
    """Join each entry to every login by the same `employee_id` up to `window` microseconds later.

    The two `ts` columns are renamed to `entry_ts` and `login_ts`; all other columns are kept. A login can only match
    entries in its own time bucket of size `window` or the previous one, so the range join runs as an equi-join.
    """
    bucket = time_bucket_index("ts", window)
    bucketed_entries = entries.withColumn("cell", bucket).withColumnRenamed(
        "ts", "entry_ts"
    )
    bucketed_logins = logins.withColumn(
        "cell", F.explode(F.array(bucket - 1, bucket))
    ).withColumnRenamed("ts", "login_ts")
    candidates = bucketed_entries.join(bucketed_logins, ["employee_id", "cell"]).drop(
        "cell"
    )
    return candidates.where(
        F.col("login_ts").between(F.col("entry_ts"), add_micros("entry_ts", window))
    )


def _build_as_of_timeline(
    left: DataFrame,
    left_id_col: str,
    right: DataFrame,
    right_id_col: str,
    key: str = "employee_id",
) -> Timeline:
    """Union both tables into one timeline per `key`, with `right` rows sorting before `left` rows on equal `ts`.

    This implements an as-of join without generating row pairs: a window step forward-fills values from `right` onto
    the `left` rows, which are flagged with `is_question`.
    """
    left_rows = left.withColumnRenamed(left_id_col, "row_id").withColumn(
        "is_question", F.lit(True)
    )
    right_rows = right.withColumnRenamed(right_id_col, "row_id").withColumn(
        "is_question", F.lit(False)
    )
    combined = left_rows.unionByName(right_rows, allowMissingColumns=True)
    return Timeline.of(combined, [key], ["ts", "is_question", "row_id"]).distinct()
