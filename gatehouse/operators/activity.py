"""Per-user activity history that combines swipes, login attempts and admin changes into one numbered sequence.

Each user is one row of the directory. Swipes and logins are joined on the username in that row, ignoring later
renames, and admin changes are joined on the user id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehouse.functions.clock import add_micros
from gatehouse.operators.access import apply_anti_passback
from gatehouse.operators.skew import skew_aware_join
from gatehouse.operators.timeline import RunningSum, Timeline
from gatehouse.sources.scratch import Materializer

RECORD_COLUMNS = ("ts", "kind", "record_id", "detail")


def build_activity_records(
    users: DataFrame,
    swipes: DataFrame,
    employees: DataFrame,
    logins: DataFrame,
    admin_changes: DataFrame,
    materializer: Materializer,
) -> DataFrame:
    """Return the records of each `user_id` and `employee_id`, numbered by `seq_no` in (`ts`, `kind`, `record_id`) order.

    `kind` is `door` for a valid swipe, `login` for a successful or failed attempt in the parsed `logins`, and `edit`
    for an admin change made by the user. `detail` is the decision, terminal or operation, respectively. Records are
    deduplicated.
    """
    user_keys = _select_user_keys(users)
    decisions = apply_anti_passback(
        swipes, user_keys.join(employees, "employee_id", "left_semi")
    )
    attempts = materializer(
        logins.where("is_attempt").select(
            "employee_id", "ts", "request_id", "terminal"
        ),
        "attempts",
    )
    edits = admin_changes.select(
        F.col("actor_id").alias("user_id"), "changed_at", "change_id", "op"
    )
    attempts = skew_aware_join(attempts, user_keys, ["employee_id"], "inner")
    edits = skew_aware_join(edits, user_keys, ["user_id"], "inner")
    records = (
        decisions.select(*_record_columns("door", "ts", "event_id", "decision"))
        .union(
            attempts.select(*_record_columns("login", "ts", "request_id", "terminal"))
        )
        .union(edits.select(*_record_columns("edit", "changed_at", "change_id", "op")))
    )
    timeline = Timeline.of(
        materializer(records, "records"), ["user_id"], ["ts", "kind", "record_id"]
    )
    return timeline.distinct().scan(seq_no=RunningSum(F.lit(1)))


def build_deletion_cases(
    users: DataFrame, admin_changes: DataFrame, margin_us: int
) -> DataFrame:
    """Return one `case_id` per account deletion, with `start` and `end` set `margin_us` before and after it."""
    deletions = admin_changes.where(
        (F.col("entity") == "user") & (F.col("op") == "delete")
    )
    time_bounds = [
        add_micros("changed_at", -margin_us).alias("start"),
        add_micros("changed_at", margin_us).alias("end"),
    ]
    cases = deletions.select(
        F.col("change_id").alias("case_id"), "user_id", *time_bounds
    ).distinct()
    return cases.join(_select_user_keys(users), "user_id")


def _select_user_keys(users: DataFrame) -> DataFrame:
    return users.select(
        F.col("id").alias("user_id"), F.col("username").alias("employee_id")
    )


def _record_columns(
    kind: str, ts_col: str, record_id_col: str, detail_col: str
) -> list[Column | str]:
    values = [F.col(ts_col), F.lit(kind), F.col(record_id_col), F.col(detail_col)]
    return [
        "user_id",
        "employee_id",
        *(
            value.alias(name)
            for value, name in zip(values, RECORD_COLUMNS, strict=True)
        ),
    ]
