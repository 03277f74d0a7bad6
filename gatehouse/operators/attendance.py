"""Daily, monthly and per-shift attendance, computed from the output of `access.pair_visits`.

A closed visit spans [entry, exit) and is split at midnight. An open or zero-length visit counts only toward its
entry day and adds no time. Durations are elapsed microseconds, so totals do not depend on the time zone.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from gatehouse.functions.clock import (
    HOUR,
    to_local_date,
    elapsed_micros,
    start_of_day,
    start_of_week,
    add_micros,
)
from gatehouse.functions.columns import any_of, is_true, coalesce_zero, sum_columns
from gatehouse.operators.access import GRANTED, decide_or_reject
from gatehouse.operators.hierarchy import (
    headcounts,
    manager_reach,
    org_closure,
    roll_up,
)
from gatehouse.operators.period import GRAINS, Period, start_of
from gatehouse.operators.sessions import sessionize
from gatehouse.operators.skew import null_safe_left_join
from gatehouse.operators.swipes import SWIPE_COLUMNS, is_entry, is_well_formed
from gatehouse.operators.timeline import NextNonNull, RunningSum, Timeline
from gatehouse.sources.scratch import materialize

SCOPE_KEY = ["unit_id", "manager_id", "grain", "period_start"]


class LogSummary(NamedTuple):
    """A swipe log's daily attendance, rejected events, and date range from the first valid swipe to the last."""

    daily: DataFrame
    rejected: DataFrame
    period: Period


def daily_attendance(
    visits: DataFrame, timezone: str = "UTC", by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate visits to one row per employee and `work_date` in `timezone`, keeping `unit_id` if present.

    `first_in` and `last_out` are clipped to the day; `visits`, `open_visits` and `onsite_us` cover that day only.
    `by` lists additional grouping columns.
    """
    group_keys = [
        name for name in ("employee_id", "unit_id") if name in visits.columns
    ] + list(by)
    inclusive_end = F.greatest("in_ts", add_micros("out_ts", -1))
    day_numbers = F.sequence(
        F.unix_date(to_local_date("in_ts", timezone)),
        F.unix_date(to_local_date(inclusive_end, timezone)),
    )
    day = F.date_from_unix_date("day_number")
    segments = visits.withColumn("day_number", F.explode(day_numbers)).select(
        *group_keys,
        day.alias("work_date"),
        F.greatest("in_ts", start_of_day(day, timezone)).alias("start"),
        F.when(
            F.col("out_ts").isNotNull(),
            F.least("out_ts", start_of_day(F.date_add(day, 1), timezone)),
        ).alias("end"),
    )
    return segments.groupBy(*group_keys, "work_date").agg(
        F.min("start").alias("first_in"),
        F.max("end").alias("last_out"),
        F.count("*").alias("visits"),
        F.count_if(F.col("end").isNull()).alias("open_visits"),
        coalesce_zero(F.sum(elapsed_micros("start", "end"))).alias("onsite_us"),
    )


def summarize_log(
    swipes: DataFrame, employees: DataFrame, timezone: str = "UTC"
) -> LogSummary:
    """Compute the inputs for the attendance reports with a single shuffle of the raw log.

    Events that do not start a visit go through the same aggregation as visits, with no duration and in separate
    groups: one per rejected event, and one per day for valid events that may fall outside every visit's days and
    therefore extend the period.
    """
    validated = decide_or_reject(
        swipes,
        employees,
        out_ts=NextNonNull(F.when(is_well_formed() & ~is_entry(), F.col("ts"))),
    )
    is_granted = is_true(F.col("decision") == GRANTED)
    rejected = F.col("rejected")
    is_visit = is_granted & is_entry()
    events = validated.where(is_visit | ~is_granted | F.col("out_ts").isNull()).select(
        "employee_id",
        "unit_id",
        F.coalesce("ts", F.timestamp_micros(F.lit(0))).alias("in_ts"),
        F.when(is_visit, F.col("out_ts")).alias("out_ts"),
        is_visit.alias("is_visit"),
        F.when(
            F.col("decision").isNull(), F.struct(*SWIPE_COLUMNS, "reject_reason")
        ).alias("rejected"),
    )
    daily_summary = materialize(
        daily_attendance(events, timezone, by=["is_visit", "rejected"]), "digest"
    )
    return LogSummary(
        daily_summary.where("is_visit").drop("is_visit", "rejected"),
        daily_summary.where(rejected.isNotNull()).select("rejected.*"),
        Period.spanning(daily_summary.where(rejected.isNull()), F.col("work_date")),
    )


def compute_attendance_totals(visits: DataFrame, employees: DataFrame) -> DataFrame:
    """Return `unit_id`, `days_present` (UTC), `visits` and `onsite_us` for every employee on the roster."""
    first_day = to_local_date("in_ts")
    last_day = to_local_date(F.greatest("in_ts", add_micros("out_ts", -1)))
    exploded_days = F.posexplode(
        F.sequence(F.unix_date(first_day), F.unix_date(last_day))
    ).alias("night", "day_number")
    is_entry_day = F.col("night") == 0
    totals = (
        visits.select("employee_id", "duration_us", exploded_days)
        .groupBy("employee_id")
        .agg(
            F.count_distinct("day_number").alias("days_present"),
            F.count_if(is_entry_day).alias("visits"),
            F.sum(F.when(is_entry_day, F.col("duration_us"))).alias("onsite_us"),
        )
    )
    roster_totals = employees.select("employee_id", "unit_id").join(
        totals, "employee_id", "left"
    )
    return roster_totals.fillna(0, ["days_present", "visits", "onsite_us"])


def build_hierarchy_report(
    daily: DataFrame, employees: DataFrame, tree: DataFrame, period: Period
) -> DataFrame:
    """Return `headcount`, `present`, `absent` and `onsite_us` per unit and day of `period`, including sub-units."""
    direct_totals = daily.groupBy("unit_id", "work_date").agg(
        F.count("*").alias("present"), *sum_columns("onsite_us")
    )
    subtree_totals = roll_up(direct_totals, tree, "work_date").agg(
        *sum_columns("present", "onsite_us")
    )
    units = tree.select("unit_id").join(headcounts(employees, tree), "unit_id", "left")
    unit_days = units.withColumn("work_date", F.explode(period.days()))
    return unit_days.join(subtree_totals, ["unit_id", "work_date"], "left").select(
        "unit_id",
        "work_date",
        coalesce_zero("headcount").alias("headcount"),
        coalesce_zero("present").alias("present"),
        (coalesce_zero("headcount") - coalesce_zero("present")).alias("absent"),
        coalesce_zero("onsite_us").alias("onsite_us"),
    )


def build_scope_report(
    daily: DataFrame,
    employees: DataFrame,
    tree: DataFrame,
    period: Period,
    grains: Sequence[str],
    manager_id: str | None = None,
) -> DataFrame:
    """Return attendance metrics per scope and per day, week or month overlapping `period`.

    The metrics are `headcount`, `people` (distinct employees present), `person_days` and `onsite_us`. A scope is the
    subtree of a `unit_id` or all subtrees of a `manager_id`; the other column is null. If `manager_id` is given, only
    that scope is reported. Employees are attributed to their unit on the current roster and counted once per scope.
    """
    daily_in_range = daily.where(
        any_of(period.rounded_out(grain).holds(F.col("work_date")) for grain in grains)
    )
    return compute_scope_metrics(
        daily_in_range, employees, tree, period.starts(grains), manager_id
    )


def compute_scope_metrics(
    daily: DataFrame,
    employees: DataFrame,
    tree: DataFrame,
    periods: Column,
    manager_id: str | None = None,
) -> DataFrame:
    """Compute the `build_scope_report` metrics for `periods`, which need not be contiguous.

    `periods` is a constant array of (`grain`, `period_start`) structs.
    """
    day = F.col("work_date")
    metric_columns = ["people", "person_days", "onsite_us"]
    period_starts = [
        F.struct(
            F.lit(grain).alias("grain"), start_of(day, grain).alias("period_start")
        )
        for grain in GRAINS
    ]
    # Count each employee on their first day in a period to avoid grouping by employee and period.
    is_first_in_period = ~is_true(F.col("last_seen") >= F.col("period_start"))
    # Safe to broadcast: at most about 430 rows per year.
    requested_periods = F.broadcast(
        daily.sparkSession.range(1).select(F.inline(periods))
    )
    direct_totals = (
        daily.select("employee_id", "work_date", "onsite_us")
        .join(employees, "employee_id")
        .withColumn(
            "last_seen",
            F.lag(day).over(W.partitionBy("employee_id", "unit_id").orderBy(day)),
        )
        .select("unit_id", "last_seen", "onsite_us", F.inline(F.array(*period_starts)))
        .join(requested_periods, ["grain", "period_start"], "left_semi")
        .groupBy("unit_id", "grain", "period_start")
        .agg(
            F.count_if(is_first_in_period).alias("people"),
            F.count("*").alias("person_days"),
            *sum_columns("onsite_us"),
        )
    )

    scopes = (
        manager_reach(tree, manager_id)
        .drop("levels_up")
        .withColumn("ancestor_id", F.lit(None).cast("long"))
    )
    if manager_id is None:
        scopes = scopes.unionByName(
            org_closure(tree).drop("depth"), allowMissingColumns=True
        )
    scope_columns = [F.col("ancestor_id").alias("unit_id"), "manager_id"]
    scope_attendance = scopes.join(direct_totals, "unit_id").select(
        *scope_columns, "grain", "period_start", *metric_columns
    )
    unit_headcounts = scopes.join(
        employees.groupBy("unit_id").count(), "unit_id", "left"
    )
    scope_headcounts = unit_headcounts.groupBy(*scope_columns).agg(
        coalesce_zero(F.sum("count")).alias("headcount")
    )
    scope_periods = scope_headcounts.select("*", F.inline(periods))
    grouped = scope_periods.unionByName(
        scope_attendance, allowMissingColumns=True
    ).groupBy(*SCOPE_KEY)
    return grouped.agg(
        coalesce_zero(F.max("headcount")).alias("headcount"),
        *sum_columns(*metric_columns),
    ).fillna(0, metric_columns)


def rank_units_by_week(
    entry_days: DataFrame, employees: DataFrame, tree: DataFrame, period: Period
) -> DataFrame:
    """Return entry days per employee, week-over-week change in entry days and sibling rank per staffed unit and week."""
    direct_totals = entry_days.groupBy(
        "unit_id", start_of_week("work_date").alias("week_start")
    ).count()
    subtree_totals = roll_up(direct_totals, tree, "week_start").agg(
        F.sum("count").alias("entry_days")
    )
    units = headcounts(employees, tree).join(
        tree.select("unit_id", "parent_id"), "unit_id"
    )
    previous_entry_days = F.lag("entry_days").over(
        W.partitionBy("unit_id").orderBy("week_start")
    )
    weekly_metrics = materialize(
        units.withColumn("week_start", F.explode(period.weeks()))
        .join(subtree_totals, ["unit_id", "week_start"], "left")
        .fillna(0, ["entry_days"])
        .withColumn("days_per_head", F.col("entry_days") / F.col("headcount"))
        .withColumn("entry_days_change", F.col("entry_days") - previous_entry_days)
        .withColumn("shortfall", -F.col("days_per_head")),
        "turnout",
    )

    # parent_id can be heavily skewed, so aggregate ties first and rank the distinct values in slices.
    partition_keys = ["week_start", "parent_id"]
    tie_counts = weekly_metrics.groupBy(*partition_keys, "shortfall").agg(
        F.count("*").alias("tied")
    )
    ranks = Timeline.of(
        tie_counts, partition_keys, ["shortfall"], like=weekly_metrics
    ).scan(not_behind=RunningSum(F.col("tied")))
    return null_safe_left_join(
        weekly_metrics, ranks, [*partition_keys, "shortfall"]
    ).select(
        "unit_id",
        "week_start",
        "headcount",
        "entry_days",
        "days_per_head",
        "entry_days_change",
        (F.col("not_behind") - F.col("tied") + 1).cast("int").alias("sibling_rank"),
    )


def build_monthly_timesheet(
    daily: DataFrame, employees: DataFrame, period: Period, full_day_us: int = 8 * HOUR
) -> DataFrame:
    """Return daily time on site (`daily_us`) and overtime beyond `full_day_us` per employee and month of `period`."""
    monthly_totals = daily.groupBy(
        "employee_id", F.trunc("work_date", "month").alias("month_start")
    ).agg(
        F.count("*").cast("int").alias("days_present"),
        *sum_columns("onsite_us"),
        F.sum(F.greatest(F.col("onsite_us") - full_day_us, F.lit(0))).alias("extra_us"),
        F.map_from_entries(
            F.collect_list(F.struct(F.dayofmonth("work_date"), "onsite_us"))
        ).alias("by_day"),
    )
    days_of_month = F.sequence(F.lit(1), F.dayofmonth(F.last_day("month_start")))
    return (
        employees.select("employee_id", F.explode(period.months()).alias("month_start"))
        .join(monthly_totals, ["employee_id", "month_start"], "left")
        .fillna(0, ["days_present", "onsite_us", "extra_us"])
        .withColumn(
            "daily_us",
            F.transform(
                days_of_month,
                lambda day: coalesce_zero(F.try_element_at("by_day", day)),
            ),
        )
        .drop("by_day")
    )


def find_absence_streaks(
    daily: DataFrame, employees: DataFrame, period: Period, min_days: int = 5
) -> DataFrame:
    """Return each streak of at least `min_days` consecutive days in `period` on which an employee was absent.

    Streaks are derived from the gaps between days present, which avoids generating a row per absent day.
    """
    present_days = daily.select("employee_id", "work_date").where(
        period.holds(F.col("work_date"))
    )
    end_sentinels = employees.select(
        "employee_id", F.date_add(period.last_day, 1).alias("work_date")
    )
    previous_date = F.lag("work_date").over(
        W.partitionBy("employee_id").orderBy("work_date")
    )
    return (
        present_days.unionByName(end_sentinels)
        .select(
            "employee_id",
            F.coalesce(F.date_add(previous_date, 1), period.first_day).alias(
                "first_date"
            ),
            F.date_sub("work_date", 1).alias("last_date"),
        )
        .withColumn("absent_days", F.datediff("last_date", "first_date") + 1)
        .withColumn("ongoing", F.col("last_date") == period.last_day)
        .where(F.col("absent_days") >= max(min_days, 1))
    )


def merge_visits_into_shifts(
    visits: DataFrame, max_break_us: int = 2 * HOUR
) -> DataFrame:
    """Sessionize closed visits into shifts across breaks of up to `max_break_us`, so night shifts are not split."""
    closed_visits = visits.where(F.col("out_ts").isNotNull())
    sessions = sessionize(
        closed_visits,
        ["employee_id"],
        "in_ts",
        "out_ts",
        max_break_us,
        visits=F.lit(1),
        onsite_us=F.col("duration_us"),
    )
    return sessions.select(
        "employee_id",
        F.col("session_no").alias("shift_no"),
        F.col("first_ts").alias("start_ts"),
        F.col("last_ts").alias("end_ts"),
        "visits",
        "onsite_us",
        (elapsed_micros("first_ts", "last_ts") - F.col("onsite_us")).alias("break_us"),
        F.col("pause_us").alias("rest_before_us"),
    )
