"""Validate the swipe log and deduplicate redelivered events.

A swipe is *valid* if it has a timestamp, a direction of exactly `IN` or `OUT`, and a badge that is on the roster.
Values are not trimmed or case-folded, and a missing gate is allowed. Operators that take `swipes` and `employees`
expect the raw log and process its valid, deduplicated swipes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehouse.functions.clock import to_local_date
from gatehouse.functions.columns import is_true
from gatehouse.functions.rows import deduplicate_by_key
from gatehouse.operators.period import Period
from gatehouse.operators.skew import skew_aware_join
from gatehouse.operators.timeline import WindowStep, Timeline
from gatehouse.sources.scratch import Materializer, materialize

IN, OUT = "IN", "OUT"
UNKNOWN_EMPLOYEE = "UNKNOWN_EMPLOYEE"
SWIPE_COLUMNS = ("event_id", "employee_id", "ts", "direction", "gate_id")
SWIPE_DDL = "event_id bigint, employee_id string, ts timestamp, direction string, gate_id string"
QUEUED_SWIPE_DDL = f"{SWIPE_DDL}, queued_at timestamp"


def is_entry() -> Column:
    """Return whether the swipe's direction is `IN`."""
    return F.col("direction") == IN


def is_well_formed() -> Column:
    """Return the validity checks that need no roster. As a filter, this is pushed down to the Parquet scan."""
    return (
        F.col("employee_id").isNotNull()
        & F.col("ts").isNotNull()
        & F.col("direction").isin(IN, OUT)
    )


def dedupe_swipes(swipes: DataFrame, partitioned_by: Sequence[str] = ()) -> DataFrame:
    """Deduplicate a batch DataFrame by `event_id`.

    Duplicates are identical in every column, so input already `partitioned_by` some columns needs no extra shuffle.

    Spark's built-in streaming deduplication must either drop late events or keep every id in state, so streaming jobs
    use `EventLog.add_unseen`, which does neither. `CleanFeed` publishes a feed deduplicated this way.
    """
    return deduplicate_by_key(swipes, *partitioned_by, "event_id")


def deduplicate_with_counts(swipes: DataFrame) -> DataFrame:
    """Return one row per event, with its delivery count as `copies`."""
    return swipes.groupBy(*swipes.columns).agg(F.count("*").alias("copies"))


def reject_reason(on_roster: Column) -> Column:
    """Return the first match among `NULL_KEY`, `BAD_TIME`, `BAD_DIRECTION` and `UNKNOWN_EMPLOYEE`, or null if valid."""
    return (
        F.when(F.col("employee_id").isNull(), "NULL_KEY")
        .when(F.col("ts").isNull(), "BAD_TIME")
        .when(
            F.col("direction").isNull() | ~F.col("direction").isin(IN, OUT),
            "BAD_DIRECTION",
        )
        .when(~is_true(on_roster), UNKNOWN_EMPLOYEE)
    )


def validate_swipes(
    swipes: DataFrame,
    employees: DataFrame,
    with_units: bool = True,
    materializer: Materializer = materialize,
    badges: DataFrame | None = None,
) -> DataFrame:
    """Add the employee's `unit_id` and a `reject_reason` to every row of a batch or streaming DataFrame.

    With `with_units=False`, `unit_id` is omitted and batch input is not shuffled, regardless of roster size. It is
    joined to the much smaller set of badges missing from the roster, which `materializer` stores. If given, `badges` is
    used to find them, which saves a scan. It must contain the `employee_id` of every well-formed swipe.
    """
    if with_units:
        joined_df = skew_aware_join(
            swipes, _build_roster_lookup(employees), ["employee_id"], "left"
        )
        return joined_df.select(
            *swipes.columns,
            "unit_id",
            reject_reason(F.col("on_roster")).alias("reject_reason"),
        )
    seen_badges = (
        (swipes if badges is None else badges).select("employee_id").distinct()
    )
    unknown_badges = seen_badges.join(employees, "employee_id", "left_anti")
    unknown_badges = materializer(
        unknown_badges.withColumn("is_unknown", F.lit(True)), "unknown-badges"
    )
    reason = reject_reason(F.col("is_unknown").isNull()).alias("reject_reason")
    return skew_aware_join(swipes, unknown_badges, ["employee_id"], "left").select(
        *swipes.columns, reason
    )


def get_rejected_swipes(swipes: DataFrame, employees: DataFrame) -> DataFrame:
    """Return the deduplicated invalid events with their `reject_reason`."""
    validated_df = validate_swipes(
        swipes.select(*SWIPE_COLUMNS), employees, with_units=False
    )
    return validated_df.where(F.col("reject_reason").isNotNull()).distinct()


def filter_valid_deliveries(swipes: DataFrame, employees: DataFrame) -> DataFrame:
    """Return the valid rows of a batch or streaming DataFrame, including duplicates."""
    badges = employees.select("employee_id")
    return skew_aware_join(swipes, badges, ["employee_id"], "left_semi").where(
        is_well_formed()
    )


def get_valid_swipes(swipes: DataFrame, employees: DataFrame) -> DataFrame:
    """Return the deduplicated valid swipes. Deduplication and the roster join share one shuffle at any roster size."""
    return (
        build_badge_timeline(swipes, employees.select("employee_id"))
        .distinct()
        .scan()
        .select(*swipes.columns)
    )


def build_badge_timeline(
    swipes: DataFrame, employees: DataFrame | None, time_col: str = "ts"
) -> Timeline:
    """Return each employee's valid swipes in (`time_col`, `event_id`) order, including duplicates and roster columns.

    Pass None for `employees` if the badges have already been validated.
    """
    timeline = Timeline.of(swipes, ["employee_id"], [time_col, "event_id"]).where(
        is_well_formed()
    )
    return timeline if employees is None else timeline.join(employees)


def scan_and_validate(
    swipes: DataFrame, employees: DataFrame, **steps: WindowStep
) -> DataFrame:
    """Return all events, deduplicated, with `unit_id`, `reject_reason` and a column per step, evaluated per badge.

    Invalid events are kept, so a job gets its quarantined rows from the same shuffle as its result. Steps must ignore
    malformed rows.
    """
    timeline = (
        Timeline.of(swipes, ["employee_id"], ["ts", "event_id"])
        .distinct()
        .join(_build_roster_lookup(employees), "left")
    )
    return (
        timeline.scan(**steps)
        .withColumn("reject_reason", reject_reason(F.col("on_roster")))
        .drop("on_roster")
    )


def get_swipe_period(
    swipes: DataFrame, employees: DataFrame, time_zone: str = "UTC"
) -> Period:
    """Return the date range from the first to the last valid swipe."""
    badge_ranges = (
        swipes.where(is_well_formed())
        .groupBy("employee_id")
        .agg(F.array(F.min("ts"), F.max("ts")).alias("ends"))
    )
    endpoints = badge_ranges.join(employees, "employee_id", "left_semi").select(
        F.explode("ends").alias("ts")
    )
    return Period.spanning(endpoints, to_local_date("ts", time_zone))


def get_entry_days(swipes: DataFrame, employees: DataFrame) -> DataFrame:
    """Return `employee_id`, `unit_id` and `work_date` for each UTC day on which an employee has a valid entry."""
    entries = swipes.where(is_well_formed() & is_entry())
    entry_days = entries.select(
        "employee_id", to_local_date("ts").alias("work_date")
    ).distinct()
    return entry_days.join(employees.select("employee_id", "unit_id"), "employee_id")


def _build_roster_lookup(employees: DataFrame) -> DataFrame:
    return employees.select("employee_id", "unit_id", F.lit(True).alias("on_roster"))
