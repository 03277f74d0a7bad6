"""Streaming jobs over requests to the login endpoint.

Requests have no arrival timestamp, so a watermark could not drop duplicates without also dropping late originals.
Instead, these jobs deduplicate against an `EventLog` of the requests seen so far, stored without their bodies.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gatehouse.concurrency import run_concurrently
from gatehouse.functions.clock import END_OF_TIME, HOUR, timestamp_lit_from_micros
from gatehouse.functions.rows import deduplicate_by_key
from gatehouse.operators.access_review import (
    LOGIN_WINDOW,
    match_entries_to_logins,
    classify_attempts_as_of,
)
from gatehouse.operators.changes import account_changes
from gatehouse.operators.logins import (
    classify_logins,
    count_hourly_outcomes,
    parse_logins,
)
from gatehouse.operators.skew import skew_aware_join
from gatehouse.operators.swipes import is_entry, is_well_formed
from gatehouse.operators.tenures import (
    STATUS_COLUMNS,
    TENURE_DDL,
    TENURE_KEY,
    build_initial_tenures,
    is_empty_tenure,
    compute_revised_tenures,
)
from gatehouse.sources.covers import PruningFilter
from gatehouse.sources.increments import EventLog, KeyedTable, LookupTable
from gatehouse.sources.scratch import Materializer
from gatehouse.streaming.base import ReferenceTable, LiveJob

_ATTEMPT_COLUMNS = ("request_id", "ts", "employee_id", "credential_ok")


class LoginOutcomes(LiveJob):
    """Maintains `login_outcomes`: counts of total, succeeded, failed and malformed requests per UTC hour."""

    def start(self, login_log: DataFrame, users: ReferenceTable) -> StreamingQuery:
        """Consume raw requests, which may arrive in any order."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            requests = classify_logins(
                parse_logins(batch_df), self._as_of(users, batch_id)
            )
            pruning_filter = PruningFilter.of(batch_df, "ts")
            new_requests = self._counted.add_unseen(
                requests, batch_id, pruning_filter, "request_id"
            )
            self._hours.accumulate(
                count_hourly_outcomes(new_requests),
                batch_id,
                pruning_filter.widened(HOUR),
            )

        return self._launch(login_log.writeStream.foreachBatch(process_batch))

    def result(self) -> DataFrame:
        return self._hours.read()

    @cached_property
    def _hours(self) -> KeyedTable:
        schema = "hour_start timestamp, requests bigint, succeeded bigint, failed bigint, malformed bigint"
        return KeyedTable(
            self.spark,
            f"{self.target}/login_outcomes",
            schema,
            ["hour_start"],
            "hour_start",
        )

    @cached_property
    def _counted(self) -> EventLog:
        schema = "request_id bigint, ts timestamp, is_attempt boolean, outcome string"
        return EventLog(self.spark, self._own("counted"), schema, "ts")


class LiveLogins(LiveJob):
    """Maintains `live_logins`: each attempt's outcome, based on the user directory as of the time of the attempt.

    The directory is stored as account tenures (validity intervals), indexed both by user ID and by username. A
    micro-batch fetches only the tenures of the users it changes and of the usernames it classifies. A late-arriving
    change reclassifies the attempts made under the affected usernames during the affected time range.
    """

    def start(
        self, login_log: DataFrame, admin_changes: DataFrame, users: ReferenceTable
    ) -> StreamingQuery:
        """Consume raw requests and account changes, each in any order. `users` is the directory before any change."""
        attempts = parse_logins(login_log).where("is_attempt").select(*_ATTEMPT_COLUMNS)
        changes = account_changes(admin_changes).select(
            *TENURE_KEY, "changed_at", *STATUS_COLUMNS
        )
        # The initial directory is increment 0 of the tenure tables, so micro-batch N writes increment N + 1.
        if any(table.last_number() is None for table in self._tenures):
            initial_tenures = build_initial_tenures(self._as_of(users, 0))
            self._on_tenures(
                lambda table: table.upsert(
                    initial_tenures.repartitionByRange(table.indexed_by), 0
                )
            )

        def process_batch(
            batch_df: DataFrame, batch_id: int, materialize: Materializer
        ) -> None:
            parsed_df = materialize(batch_df, "parsed")
            is_change = F.col("change_id").isNotNull()
            pending_attempts = parsed_df.where(~is_change).select(*_ATTEMPT_COLUMNS)
            new_changes = parsed_df.where(is_change)
            if not new_changes.isEmpty():
                pending_attempts = pending_attempts.union(
                    self._apply(new_changes, batch_id, materialize)
                )
            pending_attempts = materialize(
                deduplicate_by_key(pending_attempts, "request_id"), "due"
            )
            tenures = materialize(
                self._tenures.by_name.fetch(
                    pending_attempts.select("employee_id"), before=batch_id + 2
                ),
                "tenures",
            )
            self._outcomes.upsert(
                classify_attempts_as_of(pending_attempts, tenures),
                batch_id,
                cover=PruningFilter.of(pending_attempts, "ts"),
            )

        return self._each_batch(
            attempts.unionByName(changes, allowMissingColumns=True), process_batch
        )

    def result(self) -> DataFrame:
        return self._outcomes.read().drop("credential_ok")

    def _apply(
        self, changes: DataFrame, batch_id: int, materialize: Materializer
    ) -> DataFrame:
        """Upsert the tenures affected by `changes`, and return the earlier attempts that must be reclassified."""
        existing_tenures = self._tenures.by_user.fetch(
            changes.select("user_id"), before=batch_id + 1
        )
        revised_tenures = materialize(
            compute_revised_tenures(existing_tenures, changes, materialize), "changed"
        )
        self._on_tenures(
            lambda table: table.upsert(
                revised_tenures.dropna(subset=table.indexed_by),
                batch_id + 1,
                is_empty_tenure(),
            )
        )

        max_until = F.max(
            F.coalesce("until", timestamp_lit_from_micros(END_OF_TIME))
        ).alias("until")
        affected_ranges = revised_tenures.dropna(subset="username").groupBy(
            F.col("username").alias("employee_id")
        )
        affected_ranges = affected_ranges.agg(F.min("since").alias("since"), max_until)
        prior_attempts = self._outcomes.read(
            batch_id,
            PruningFilter.of(affected_ranges, "since", "until", key="employee_id"),
        )
        candidates = skew_aware_join(
            prior_attempts, affected_ranges, ["employee_id"], "inner"
        )
        return candidates.where(
            (F.col("ts") >= F.col("since")) & (F.col("ts") < F.col("until"))
        ).select(*_ATTEMPT_COLUMNS)

    def _on_tenures(self, write: Callable[[LookupTable], None]) -> None:
        run_concurrently(
            self.spark, *[partial(write, table) for table in self._tenures]
        )

    @cached_property
    def _outcomes(self) -> KeyedTable:
        schema = (
            "request_id bigint, ts timestamp, employee_id string, credential_ok boolean, "
            "user_id bigint, change_id bigint, outcome string, is_staff boolean"
        )
        path = f"{self.target}/live_logins"
        return KeyedTable(
            self.spark, path, schema, ["request_id"], "ts", bucket_by="employee_id"
        )

    @cached_property
    def _tenures(self) -> _AccountHistory:
        return _AccountHistory(
            LookupTable(
                self.spark, self._own("tenures_by_user"), TENURE_DDL, TENURE_KEY
            ),
            LookupTable(
                self.spark,
                self._own("tenures_by_name"),
                TENURE_DDL,
                ["username", *TENURE_KEY],
            ),
        )


class _AccountHistory(NamedTuple):
    by_user: LookupTable
    by_name: LookupTable


@dataclass
class EntryLoginMatches(LiveJob):
    """Joins each valid entry to that employee's successful logins within `window` after it.

    A pair is appended to `entry_login_matches` by the micro-batch in which its second record arrives, whichever side
    that is and however late.
    """

    window: int = LOGIN_WINDOW

    def start(
        self,
        swipes: DataFrame,
        login_log: DataFrame,
        employees: ReferenceTable,
        users: ReferenceTable,
    ) -> StreamingQuery:
        """Consume raw swipes and raw requests, each of which may arrive in any order."""
        entries = swipes.where(is_well_formed() & is_entry())
        logins = parse_logins(login_log.where("credential_ok")).where("is_attempt")

        def process_batch(
            batch_df: DataFrame, batch_id: int, materialize: Materializer
        ) -> None:
            # Only an employee on the roster with an active account can have both a valid entry and a successful login.
            active_users = (
                self._as_of(users, batch_id)
                .where("is_active")
                .select(F.col("username").alias("employee_id"))
            )
            eligible_employees = (
                self._as_of(employees, batch_id)
                .select("employee_id")
                .join(active_users, "employee_id", "left_semi")
            )
            parsed_df = materialize(batch_df, "parsed")
            pruning_filter = PruningFilter.of(parsed_df, "ts", key="employee_id")
            eligible_df = skew_aware_join(
                parsed_df, eligible_employees, ["employee_id"], "left_semi"
            )
            new_df = self._activity.add_unseen(
                eligible_df, batch_id, pruning_filter, "kind", "id"
            )
            prior_df = self._activity.read(
                batch_id, pruning_filter.widened(self.window)
            )
            self._matches.add(
                self._pairs(new_df, new_df.unionByName(prior_df)).unionByName(
                    self._pairs(prior_df, new_df)
                ),
                batch_id,
            )

        activity = _to_activity(entries, "event_id").unionByName(
            _to_activity(logins, "request_id")
        )
        return self._each_batch(activity, process_batch)

    def result(self) -> DataFrame:
        return self._matches.read()

    def _pairs(self, entry_source: DataFrame, login_source: DataFrame) -> DataFrame:
        return match_entries_to_logins(
            _filter_by_kind(entry_source, "event_id"),
            _filter_by_kind(login_source, "request_id"),
            self.window,
        )

    @cached_property
    def _matches(self) -> EventLog:
        schema = "event_id bigint, request_id bigint, employee_id string, entry_ts timestamp, login_ts timestamp"
        return EventLog(self.spark, f"{self.target}/entry_login_matches", schema)

    @cached_property
    def _activity(self) -> EventLog:
        schema = "kind string, id bigint, employee_id string, ts timestamp"
        return EventLog(
            self.spark, self._own("activity"), schema, "ts", bucket_by="employee_id"
        )


def _to_activity(df: DataFrame, id_column: str) -> DataFrame:
    """Project entries or logins to a common schema, with the name of their ID column as the `kind` discriminator."""
    return df.select(
        F.lit(id_column).alias("kind"),
        F.col(id_column).alias("id"),
        "employee_id",
        "ts",
    )


def _filter_by_kind(activity: DataFrame, id_column: str) -> DataFrame:
    return activity.where(F.col("kind") == id_column).select(
        F.col("id").alias(id_column), "employee_id", "ts"
    )
