"""Anti-passback rule: an employee cannot re-enter without exiting first.

Every employee starts outside, all gates form one zone, and state never expires. Any `IN`, granted or not, sets the
state to inside, and any `OUT` sets it to outside. The state before a swipe therefore depends only on the direction of
the previous swipe, so the sequential rule can be evaluated as a window function.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehouse.functions.clock import elapsed_micros, timestamp_lit
from gatehouse.functions.columns import is_true
from gatehouse.operators.swipes import (
    build_badge_timeline,
    is_entry,
    is_well_formed,
    scan_and_validate,
)
from gatehouse.operators.timeline import NextNonNull, PreviousNonNull, WindowStep

GRANTED = "GRANTED"
DENIED_PASSBACK = "DENIED_PASSBACK"
UNMATCHED_EXIT = "UNMATCHED_EXIT"


def apply_anti_passback(
    swipes: DataFrame,
    employees: DataFrame | None,
    initial: DataFrame | None = None,
    clock: str = "ts",
) -> DataFrame:
    """Return the deduplicated valid swipes with the roster columns and an access `decision`.

    `initial` is a presence table (`employee_id`, `inside`) holding each employee's state before the first swipe.
    Apply date filters to the result rather than to `swipes`, unless `initial` accounts for the excluded history.
    """
    timeline = build_badge_timeline(swipes, employees, clock).distinct()
    was_inside = F.col("was_inside")
    if initial is not None:
        timeline = timeline.join(
            initial.select("employee_id", F.col("inside").alias("began_inside")), "left"
        )
        was_inside = F.coalesce(was_inside, "began_inside")
    windowed = timeline.scan(was_inside=PreviousNonNull(is_entry()))
    return windowed.withColumn("decision", access_decision(was_inside)).drop(
        "was_inside", "began_inside"
    )


def decide_or_reject(
    swipes: DataFrame, employees: DataFrame, **steps: WindowStep
) -> DataFrame:
    """Return one row per event with either a `decision` or a `reject_reason`. See `scan_and_validate` for `steps`."""
    validated = scan_and_validate(
        swipes,
        employees,
        was_inside=PreviousNonNull(F.when(is_well_formed(), is_entry())),
        **steps,
    )
    decision = F.when(
        F.col("reject_reason").isNull(), access_decision(F.col("was_inside"))
    )
    return validated.withColumn("decision", decision).drop("was_inside")


def access_decision(was_inside: Column) -> Column:
    """Return the access decision for a swipe. An exit without a matching entry is allowed but flagged."""
    changes_state = is_entry() != is_true(was_inside)
    return (
        F.when(changes_state, GRANTED)
        .when(is_entry(), DENIED_PASSBACK)
        .otherwise(UNMATCHED_EXIT)
    )


def is_violation() -> Column:
    """Return whether a swipe's decision is a denied entry or an unmatched exit."""
    return F.col("decision") != GRANTED


def headcount_delta() -> Column:
    """Return the change in on-site headcount for a swipe, based on its decision: 1, -1 or 0."""
    return F.when(is_violation(), 0).when(is_entry(), 1).otherwise(-1)


def pair_visits(swipes: DataFrame, employees: DataFrame | None) -> DataFrame:
    """Pair each granted entry with the next exit, returning one row per visit.

    The result has the roster columns, `in_` and `out_` versions of `event_id`, `ts` and `gate_id`, and
    `duration_us`. Exit columns are null for an open visit; only an employee's last visit can be open.
    """
    is_exit = ~is_entry()
    # No deduplication needed: a duplicate entry sees the employee as inside, and a duplicate exit is never the next exit.
    windowed = (
        build_badge_timeline(swipes, employees)
        .regardless_of_copies()
        .scan(
            was_inside=PreviousNonNull(is_entry()),
            out_event_id=NextNonNull(F.when(is_exit, F.col("event_id"))),
            out_ts=NextNonNull(F.when(is_exit, F.col("ts"))),
            # Wrap in a struct so that an exit with a null gate_id is not skipped.
            out_gate=NextNonNull(F.when(is_exit, F.struct("gate_id"))),
        )
    )
    return windowed.where(is_entry() & ~is_true("was_inside")).select(
        *(["employee_id"] if employees is None else employees.columns),
        F.col("event_id").alias("in_event_id"),
        F.col("ts").alias("in_ts"),
        F.col("gate_id").alias("in_gate_id"),
        "out_event_id",
        "out_ts",
        F.col("out_gate.gate_id").alias("out_gate_id"),
        elapsed_micros("ts", "out_ts").alias("duration_us"),
    )


def get_latest_swipes(swipes: DataFrame) -> DataFrame:
    """Return `inside`, `last_event_id`, `last_ts` and `last_gate_id` of each badge's latest swipe (batch or stream)."""
    latest = F.max(
        F.struct("ts", "event_id", is_entry().alias("inside"), "gate_id")
    ).alias("latest")
    return (
        swipes.where(is_well_formed())
        .groupBy("employee_id")
        .agg(latest)
        .select(
            "employee_id",
            "latest.inside",
            *[
                F.col("latest")[name].alias(f"last_{name}")
                for name in ("event_id", "ts", "gate_id")
            ],
        )
    )


def get_presence(swipes: DataFrame, employees: DataFrame, as_of: datetime) -> DataFrame:
    """Return whether each employee on the roster is inside at `as_of`, with their latest swipe up to that time."""
    latest_swipes = get_latest_swipes(swipes.where(F.col("ts") <= timestamp_lit(as_of)))
    return (
        employees.select("employee_id")
        .join(latest_swipes, "employee_id", "left")
        .withColumn("inside", is_true("inside"))
    )
