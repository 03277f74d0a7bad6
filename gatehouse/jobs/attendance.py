"""Jobs that publish attendance for executives and managers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.concurrency import run_concurrently
from gatehouse.jobs.stored_days import StoredDays
from gatehouse.operators.access import pair_visits
from gatehouse.operators.attendance import (
    compute_attendance_totals,
    summarize_log,
    build_hierarchy_report,
)
from gatehouse.operators.hierarchy import resolve_tree, scope_to_managers
from gatehouse.operators.period import Period
from gatehouse.sources.scratch import materialize
from gatehouse.sources.snapshots import read_snapshot, write_snapshot
from gatehouse.sources.tables import Tables


def report_attendance(
    tables: Tables, target: str, period: Period = Period(), zone: str = "UTC"
) -> DataFrame:
    """Publish `attendance_report`: daily headcount, presence and time on site per unit, including sub-teams.

    Days are calendar days in `zone`. Open bounds of `period` default to the log's date range. Visits are paired over
    the full log before filtering, so `period` never affects a day's metrics. Also publishes `daily_attendance` (per
    employee, always for the full log), `swipe_quarantine` and `tree_faults` (units at or below a cycle or a missing
    parent). Prefer `stored_days.report_periods` to report other periods from the stored daily attendance, and
    `refresh.refresh_attendance` to add new swipes incrementally.
    """
    spark = tables.spark
    swipes = tables.swipes
    employees = tables.employees

    def resolve_and_validate_tree() -> DataFrame:
        tree = resolve_tree(tables.org_units)
        invalid_units = tree.where(F.col("tree_status") != "OK").select(
            "unit_id", "parent_id", "tree_status"
        )
        write_snapshot(invalid_units, f"{target}/tree_faults")
        return tree

    log_summary, tree = run_concurrently(
        spark, lambda: summarize_log(swipes, employees, zone), resolve_and_validate_tree
    )
    report = build_hierarchy_report(
        log_summary.daily, employees, tree, period.closed_by(log_summary.period)
    )
    published_report, _, _ = run_concurrently(
        spark,
        lambda: write_snapshot(report, f"{target}/attendance_report"),
        lambda: StoredDays.publish(log_summary.daily, target, zone),
        lambda: write_snapshot(log_summary.rejected, f"{target}/swipe_quarantine"),
    )
    return published_report


def publish_manager_views(tables: Tables, target: str) -> DataFrame:
    """Publish `manager_views`: for each manager, the attendance totals of everyone in their teams and sub-teams."""
    swipes = tables.swipes
    employees = tables.employees
    totals, tree = run_concurrently(
        tables.spark,
        lambda: materialize(
            compute_attendance_totals(pair_visits(swipes, employees), employees),
            "totals",
        ),
        lambda: resolve_tree(tables.org_units),
    )
    views = scope_to_managers(totals, tree).select("manager_id", *totals.columns)
    # Sort within files so that `manager_view` can skip other managers' row groups.
    return write_snapshot(
        views.sortWithinPartitions("manager_id"), f"{target}/manager_views"
    )


def manager_view(spark: SparkSession, target: str, manager_id: str) -> DataFrame:
    """Read one manager's rows from `manager_views`. The result is empty if they do not manage any unit."""
    return read_snapshot(spark, f"{target}/manager_views").where(
        F.col("manager_id") == manager_id
    )
