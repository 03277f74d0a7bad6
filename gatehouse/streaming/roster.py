"""Validate streaming swipes against a versioned roster that is republished while the job runs."""

from __future__ import annotations

from datetime import datetime
from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gatehouse.functions.clock import END_OF_TIME, to_epoch_micros
from gatehouse.functions.rows import deduplicate_by_key
from gatehouse.operators.skew import skew_aware_join
from gatehouse.operators.swipes import (
    QUEUED_SWIPE_DDL,
    SWIPE_COLUMNS,
    UNKNOWN_EMPLOYEE,
    reject_reason,
)
from gatehouse.sources.covers import PruningFilter
from gatehouse.sources.expiry import pin
from gatehouse.sources.increments import EventLog, KeyedTable
from gatehouse.sources.scratch import Materializer
from gatehouse.sources.snapshots import find_version, read_snapshot, write_snapshot
from gatehouse.streaming.base import LiveJob

ACCEPTED = "ACCEPTED"
RELEASED = "RELEASED"
QUARANTINED = "QUARANTINED"

_VALIDATED_SWIPE_DDL = f"{QUEUED_SWIPE_DDL}, roster_version int"


def publish_roster(
    employees: DataFrame, target: str, effective_from: datetime | None = None
) -> DataFrame:
    """Publish a version of `roster` that applies to swipes queued at or after `effective_from` (by default, to all).

    The version is pinned, because a late swipe is validated against the roster in effect when it was queued.
    """
    effective_micros = (
        -END_OF_TIME if effective_from is None else to_epoch_micros(effective_from)
    )
    spark = employees.sparkSession
    table_path = f"{target}/roster"
    snapshot_df = write_snapshot(employees, table_path, effective_from=effective_micros)
    pin(spark, table_path, find_version(spark, table_path).number)
    return snapshot_df


class RosterFeed(LiveJob):
    """Maintains `rostered_swipes` and its quarantine table as new roster versions take effect.

    A swipe is `ACCEPTED` if its badge is in the roster in effect at its `queued_at`, so a former employee's earlier
    swipes are retained. It is `RELEASED`, immediately or from quarantine, if the badge is only in a later roster, which
    recovers a new hire's first days. The first roster applies to all time before the second. Publish a roster before it
    takes effect: swipes that were already accepted are not revalidated.
    """

    def start(self, swipes: DataFrame) -> StreamingQuery:
        """Consume raw swipes in any order, using the rosters that `publish_roster` writes to the target."""

        def get_latest_version() -> int:
            if (current := find_version(self.spark, self._rosters)) is None:
                raise FileNotFoundError(f"No roster was published in {self.target}")
            return current.number

        def process_batch(
            batch_df: DataFrame, batch_id: int, materialize: Materializer
        ) -> None:
            version = self._pinned("roster", batch_id, get_latest_version)
            previous_version = (
                self._pinned("roster", batch_id - 1, get_latest_version)
                if batch_id
                else version
            )
            validated_df = self._judged(batch_df, version)
            if previous_version < version:
                validated_df = validated_df.unionByName(
                    self._released(
                        self._members(previous_version + 1, version), batch_id
                    )
                )
            self._store(materialize(validated_df, "judged"), batch_id)

        return self._each_batch(
            swipes.select(*SWIPE_COLUMNS, "queued_at"), process_batch
        )

    def result(self) -> DataFrame:
        """Return each accepted or released swipe once, with its effective `roster_version` and its `outcome`."""
        return self._clean.read()

    def quarantine(self) -> DataFrame:
        """Return each quarantined swipe once, with its `reject_reason`."""
        return self._rejected.read()

    def _judged(self, swipes: DataFrame, max_version: int) -> DataFrame:
        min_queued_at = swipes.agg(F.unix_micros(F.min("queued_at"))).first()[0]
        min_version, version_cases = max_version, []
        while min_version > 1 and min_queued_at is not None:
            effective_from = find_version(self.spark, self._rosters, min_version).notes[
                "effective_from"
            ]
            if effective_from <= min_queued_at:
                break
            version_cases.append(
                F.when(F.unix_micros("queued_at") >= effective_from, min_version)
            )
            min_version -= 1

        effective_version = F.coalesce(*version_cases, F.lit(min_version))
        member_versions = F.col("versions")
        joined_df = skew_aware_join(
            swipes, self._members(min_version, max_version), ["employee_id"], "left"
        )
        return joined_df.select(
            *swipes.columns,
            effective_version.alias("roster_version"),
            reject_reason(F.array_max(member_versions) >= effective_version).alias(
                "reject_reason"
            ),
            F.when(F.array_contains(member_versions, effective_version), ACCEPTED)
            .otherwise(RELEASED)
            .alias("outcome"),
        )

    def _released(self, members: DataFrame, batch_id: int) -> DataFrame:
        quarantined_df = self._rejected.read(before=batch_id).where(
            F.col("reject_reason") == UNKNOWN_EMPLOYEE
        )
        matched_df = skew_aware_join(
            quarantined_df, members.select("employee_id"), ["employee_id"], "left_semi"
        )
        return matched_df.withColumns(
            {"reject_reason": F.lit(None).cast("string"), "outcome": F.lit(RELEASED)}
        )

    def _store(self, validated_df: DataFrame, batch_id: int) -> None:
        pruning_filter = PruningFilter.of(validated_df, "queued_at")
        is_valid = F.col("reject_reason").isNull()
        self._clean.add_unseen(
            validated_df.where(is_valid), batch_id, pruning_filter, "event_id"
        )
        # Never quarantine a duplicate of a swipe accepted under an earlier roster, even if the current one rejects it.
        quarantine_updates = validated_df.where(
            ~is_valid | (F.col("outcome") == RELEASED)
        )
        quarantine_updates = deduplicate_by_key(quarantine_updates, "event_id").join(
            self._clean.read(batch_id, pruning_filter), "event_id", "left_anti"
        )
        self._rejected.upsert(
            quarantine_updates, batch_id, removed=is_valid, cover=pruning_filter
        )

    def _members(self, min_version: int, max_version: int) -> DataFrame:
        """Return each `employee_id` with the roster `versions` in [`min_version`, `max_version`] that contain it."""
        snapshots = [
            read_snapshot(self.spark, self._rosters, version).select(
                "employee_id", F.lit(version).alias("version")
            )
            for version in range(min_version, max_version + 1)
        ]
        return (
            reduce(DataFrame.union, snapshots)
            .groupBy("employee_id")
            .agg(F.collect_set("version").alias("versions"))
        )

    @property
    def _rosters(self) -> str:
        return f"{self.target}/roster"

    @cached_property
    def _clean(self) -> EventLog:
        return EventLog(
            self.spark,
            f"{self.target}/rostered_swipes",
            f"{_VALIDATED_SWIPE_DDL}, outcome string",
            "queued_at",
        )

    @cached_property
    def _rejected(self) -> KeyedTable:
        schema = f"{_VALIDATED_SWIPE_DDL}, reject_reason string"
        return KeyedTable(
            self.spark,
            f"{self.target}/roster_quarantine",
            schema,
            ["event_id"],
            "queued_at",
        )
