"""Jobs that publish anti-passback decisions."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.functions.columns import is_true
from gatehouse.jobs.terms import load_swipe_history
from gatehouse.operators.access import (
    DENIED_PASSBACK,
    GRANTED,
    UNMATCHED_EXIT,
    apply_anti_passback,
    decide_or_reject,
    headcount_delta,
    get_presence,
)
from gatehouse.operators.audit import build_audit_trail
from gatehouse.operators.period import Period
from gatehouse.operators.swipes import SWIPE_COLUMNS, SWIPE_DDL
from gatehouse.sources.covers import PruningFilter
from gatehouse.sources.increments import EventLog
from gatehouse.sources.person_records import PersonRecords
from gatehouse.sources.snapshots import write_snapshot, write_split
from gatehouse.sources.tables import Tables

_OUTCOME_BY_METRIC = {
    "granted": GRANTED,
    "denied": DENIED_PASSBACK,
    "unmatched_exits": UNMATCHED_EXIT,
}
_AUDIT_TRAIL_SOURCES = ("swipes", "employees", "auth_users")


def decide_access(tables: Tables, target: str) -> DataFrame:
    """Publish the authoritative `decisions` for the whole log, and `swipe_quarantine` with the invalid swipes."""
    outputs = write_split(
        decide_or_reject(tables.swipes, tables.employees).select(
            *SWIPE_COLUMNS, "decision", "reject_reason"
        ),
        target,
        F.when(F.col("reject_reason").isNull(), "decisions").otherwise(
            "swipe_quarantine"
        ),
        decisions=[*SWIPE_COLUMNS, "decision"],
        swipe_quarantine=[*SWIPE_COLUMNS, "reject_reason"],
    )
    return outputs["decisions"]


def export_audit_trail(
    tables: Tables,
    target: str,
    period: Period = Period(),
    employee_id: str | None = None,
) -> DataFrame:
    """Publish `audit_trail`, the numbered swipe history, optionally filtered by employee and period.

    If `store_audit_trail` has run on the same source table versions, its precomputed rows are used. Otherwise the trail
    is computed from the log up to the end of the period. For a date-partitioned log, this reads only the pages that
    hold the employee's rows and skips earlier terms that `close_terms` has closed.
    """
    start, end = period.instants()
    stored_trail = PersonRecords.find(tables.spark, f"{target}/stored_trail")
    if stored_trail and stored_trail.table.notes["sources"] == tables.stamp(
        *_AUDIT_TRAIL_SOURCES
    ):
        trail_df = stored_trail.request(employee_id, start, end)
    else:
        swipes_df, opening_balances_df = load_swipe_history(tables, target, start, end)
        trail_df = build_audit_trail(
            swipes_df,
            tables.employees,
            tables.auth_users,
            period,
            employee_id,
            opening_balances_df,
        )
    return write_snapshot(trail_df, f"{target}/audit_trail")


def store_audit_trail(tables: Tables, target: str) -> DataFrame:
    """Publish `stored_trail`, the full audit trail organized by week and employee so that exports can prune reads."""
    source_stamp = tables.stamp(*_AUDIT_TRAIL_SOURCES)
    trail_df = build_audit_trail(tables.swipes, tables.employees, tables.auth_users)
    return PersonRecords.publish(
        trail_df, f"{target}/stored_trail", sources=source_stamp
    ).request()


def publish_presence(tables: Tables, target: str, as_of: datetime) -> DataFrame:
    """Publish `presence`: who is inside or outside at `as_of`, to rebuild the doors' anti-passback cache.

    For terms before `as_of` that `close_terms` has closed, only the precomputed balances are read.
    """
    swipes_df, opening_balances_df = load_swipe_history(
        tables, target, as_of, as_of + timedelta.resolution
    )
    history_df = (
        swipes_df
        if opening_balances_df is None
        else swipes_df.unionByName(opening_balances_df, allowMissingColumns=True)
    )
    return write_snapshot(
        get_presence(history_df, tables.employees, as_of), f"{target}/presence"
    )


@dataclass(frozen=True)
class ScheduledDecisions:
    """Incremental anti-passback processing. Each run reads only its own swipes and the previous run's state."""

    spark: SparkSession
    target: str

    @property
    def decisions(self) -> EventLog:
        """The decisions of all runs."""
        return EventLog(
            self.spark,
            f"{self.target}/decisions_by_run",
            f"{SWIPE_DDL}, decision string",
        )

    @property
    def states(self) -> EventLog:
        """One row per run and employee seen so far, with presence before and after the run and decision counts."""
        schema_ddl = (
            "run_no int, employee_id string, inside_before boolean, "
            "granted bigint, denied bigint, unmatched_exits bigint, inside_after boolean"
        )
        return EventLog(self.spark, f"{self.target}/state_by_run", schema_ddl)

    def run(
        self, tables: Tables, run_no: int, start: datetime | None, end: datetime | None
    ) -> DataFrame:
        """Process the swipes with `ts` in [`start`, `end`) and return the new state. Reruns are idempotent.

        Run numbers start at 1, and each run must begin where the previous one ended. Allow time for late-arriving
        swipes before starting a run: a swipe that arrives after its run is processed only by `decide_access`.
        """
        if (self.states.last_number(before=run_no) or 0) != run_no - 1:
            raise ValueError(f"Run {run_no} needs the state of run {run_no - 1}")
        swipes_df = tables.within("swipes", "ts", PruningFilter.between(start, end))
        previous_state_df = self.states.latest(before=run_no).select(
            "employee_id", F.col("inside_after").alias("inside")
        )
        decisions_df = self.decisions.add(
            apply_anti_passback(
                swipes_df, tables.employees, initial=previous_state_df.where("inside")
            ),
            run_no,
        )
        counts_df = decisions_df.groupBy("employee_id").agg(
            F.sum(headcount_delta()).alias("change"),
            *[
                F.count_if(F.col("decision") == decision).alias(metric)
                for metric, decision in _OUTCOME_BY_METRIC.items()
            ],
        )
        joined_df = previous_state_df.join(counts_df, "employee_id", "full").fillna(
            0, ["change", *_OUTCOME_BY_METRIC]
        )
        state_columns = {
            "run_no": F.lit(run_no),
            "inside_before": is_true("inside"),
            "inside_after": is_true("inside").cast("int") + F.col("change") > 0,
        }
        return self.states.add(joined_df.withColumns(state_columns), run_no)
