"""Audit reports on the access decisions produced by `access.apply_anti_passback`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from gatehouse.functions.clock import to_local_date, start_of_day
from gatehouse.functions.columns import coalesce_zero, sum_columns
from gatehouse.operators.access import (
    DENIED_PASSBACK,
    GRANTED,
    UNMATCHED_EXIT,
    apply_anti_passback,
    access_decision,
    is_violation,
)
from gatehouse.operators.directory import get_accounts_by_badge
from gatehouse.operators.hierarchy import roll_up
from gatehouse.operators.period import Period
from gatehouse.operators.ranking import get_top_n
from gatehouse.operators.skew import null_safe_left_join
from gatehouse.operators.swipes import build_badge_timeline, is_entry
from gatehouse.operators.timeline import PreviousNonNull, RunningSum
from gatehouse.sources.scratch import materialize

_COUNT_COLUMNS = ("swipe_count", "denied", "unmatched_exits")


def build_audit_trail(
    swipes: DataFrame,
    employees: DataFrame,
    users: DataFrame,
    period: Period = Period(),
    employee_id: str | None = None,
    opening_balances: DataFrame | None = None,
) -> DataFrame:
    """Return each valid swipe with its per-employee `seq_no`, its access decision and the employee's name.

    Swipes before `period` (UTC days) are still read, so the filter does not affect decisions or sequence numbers.
    Later swipes are skipped. If `swipes` omits the start of the log, `opening_balances` must hold each badge's
    balance for the omitted part.
    """
    if period.last:
        swipes = swipes.where(
            F.col("ts") < start_of_day(F.date_add(period.last_day, 1))
        )
    roster = employees.select("employee_id")
    if employee_id is not None:
        swipes, roster = (
            df.where(F.col("employee_id") == employee_id) for df in (swipes, roster)
        )
    enriched_roster = roster.join(
        get_accounts_by_badge(users, "first_name", "last_name"), "employee_id", "left"
    )
    seq_no = F.col("seq_no")
    was_inside = F.col("was_inside")
    if opening_balances is not None:
        initial_state = opening_balances.select(
            "employee_id", "swipe_count", is_entry().alias("began_inside")
        )
        enriched_roster = enriched_roster.join(initial_state, "employee_id", "left")
        seq_no = seq_no + coalesce_zero("swipe_count")
        was_inside = F.coalesce(was_inside, "began_inside")
    timeline = build_badge_timeline(swipes, enriched_roster).distinct()
    windowed = timeline.scan(
        was_inside=PreviousNonNull(is_entry()), seq_no=RunningSum(F.lit(1))
    )
    return windowed.where(period.holds(to_local_date("ts"))).select(
        "employee_id",
        seq_no.alias("seq_no"),
        "event_id",
        "ts",
        "direction",
        "gate_id",
        access_decision(was_inside).alias("decision"),
        "first_name",
        "last_name",
    )


def summarize_violations(decisions: DataFrame, by: str) -> DataFrame:
    """Return `swipe_count`, `denied`, `unmatched_exits`, distinct `violators` and `violation_rate`, grouped by `by`."""
    grouped = _count_per_employee(decisions, by).groupBy(by)
    summary = grouped.agg(
        *sum_columns(*_COUNT_COLUMNS),
        F.count_if(_violation_count() > 0).alias("violators"),
    )
    return _with_violation_rate(summary)


def get_top_violators(decisions: DataFrame, limit: int) -> DataFrame:
    """Return the top `limit` employees by denials, then by unmatched exits, numbered by `row_no`."""
    violators = _count_per_employee(decisions).where(_violation_count() > 0)
    ranked = get_top_n(violators, ["-denied", "-unmatched_exits", "employee_id"], limit)
    return ranked.select("row_no", "employee_id", *_COUNT_COLUMNS)


def roll_up_violations(decisions: DataFrame, tree: DataFrame) -> DataFrame:
    """Roll up `summarize_violations` to every unit in `tree`, including sub-units. The rate is null without swipes."""
    metric_columns = (*_COUNT_COLUMNS, "violators")
    totals = roll_up(summarize_violations(decisions, "unit_id"), tree).agg(
        *sum_columns(*metric_columns)
    )
    units = tree.select("unit_id").join(totals, "unit_id", "left")
    return _with_violation_rate(
        units.withColumns({name: coalesce_zero(name) for name in metric_columns})
    )


def sample_decisions(
    decisions: DataFrame, sample_size: int, seed: int = 0
) -> DataFrame:
    """Return a stratified sample of up to `sample_size` swipes per gate and decision, with a sampling `weight`.

    Rows are selected by a seeded hash of `event_id`, so the sample does not depend on row order or task retries.
    Spark limits each task to `sample_size` rows per stratum before the shuffle, which keeps high-volume gates cheap.
    """
    stratum_keys = ["gate_id", "decision"]
    decisions = materialize(decisions.select(*stratum_keys, "event_id"), "strata")
    sample_window = W.partitionBy(*stratum_keys).orderBy(
        F.xxhash64(F.lit(seed), "event_id"), "event_id"
    )
    ranked = decisions.select(
        *stratum_keys, F.row_number().over(sample_window).alias("pick_no"), "event_id"
    )
    stratum_sizes = decisions.groupBy(*stratum_keys).agg(
        F.count("*").alias("stratum_size")
    )
    weight = F.col("stratum_size") / F.least("stratum_size", F.lit(sample_size))
    return null_safe_left_join(
        ranked.where(F.col("pick_no") <= sample_size), stratum_sizes, stratum_keys
    ).withColumn("weight", weight)


def find_late_decision_changes(swipes: DataFrame, employees: DataFrame) -> DataFrame:
    """Return swipes whose `arrival_decision` (broker order) differs from their `final_decision` (event-time order).

    Each swipe has only one possible violation type, so its decision changed if it is a violation in exactly one of
    the two orderings. Only violations, a small fraction of the log, therefore need to be joined.
    """
    join_keys = ["event_id", "employee_id", "ts", "queued_at"]

    def get_violations(clock: str, output_col: str) -> DataFrame:
        decisions = apply_anti_passback(swipes, employees, clock=clock)
        return decisions.where(is_violation()).select(
            *join_keys, F.col("decision").alias(output_col)
        )

    joined = get_violations("queued_at", "arrival_decision").join(
        get_violations("ts", "final_decision"), join_keys, "full"
    )
    changed = joined.where(
        F.col("arrival_decision").isNull() | F.col("final_decision").isNull()
    )
    return changed.fillna(GRANTED, ["arrival_decision", "final_decision"])


def _count_per_employee(decisions: DataFrame, *by: str) -> DataFrame:
    return decisions.groupBy(*dict.fromkeys(["employee_id", *by])).agg(
        F.count("*").alias("swipe_count"),
        F.count_if(F.col("decision") == DENIED_PASSBACK).alias("denied"),
        F.count_if(F.col("decision") == UNMATCHED_EXIT).alias("unmatched_exits"),
    )


def _violation_count() -> Column:
    return F.col("denied") + F.col("unmatched_exits")


def _with_violation_rate(summary: DataFrame) -> DataFrame:
    return summary.withColumn(
        "violation_rate", F.try_divide(_violation_count(), "swipe_count")
    )
