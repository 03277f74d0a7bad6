"""Streaming jobs that ingest broker messages into a durable raw log and validate raw swipes into a clean feed."""

from __future__ import annotations

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gatehouse.concurrency import run_concurrently
from gatehouse.operators.backlog import parse_messages
from gatehouse.operators.swipes import QUEUED_SWIPE_DDL, validate_swipes
from gatehouse.sources.covers import PruningFilter
from gatehouse.sources.feeds import FileFeed
from gatehouse.sources.increments import EventLog
from gatehouse.streaming.base import ReferenceTable, LiveJob

_MESSAGE_DDL = (
    "message_id bigint, event_id bigint, queued_at timestamp, payload string, parsed boolean, "
    "employee_id string, ts timestamp, direction string, gate_id string, latency_ms int"
)


class SwipeIngest(LiveJob):
    """Appends every buffered message to `raw_log` exactly once, even if late or malformed, with its parsed fields.

    The log is partitioned by the day of `queued_at`. A redelivered message, such as one in a file restored from an
    archive, is deduplicated against its own day, so the job does not rely on any record of which files it has read.
    """

    def start(self, messages: FileFeed | DataFrame) -> StreamingQuery:
        """Consume files, which may be archived as they are read, or any stream with the `swipe_backlog` schema."""
        feed = messages if isinstance(messages, FileFeed) else None

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._raw_log.add_unseen(
                parse_messages(batch_df),
                batch_id,
                PruningFilter.of(batch_df, "queued_at"),
                "message_id",
            )
            if feed:
                feed.revive_old_files()

        if feed:
            feed.revive_old_files()
        return self._launch(
            (feed.stream() if feed else messages).writeStream.foreachBatch(
                process_batch
            )
        )

    def result(self) -> DataFrame:
        return self._raw_log.read()

    def queued_between(self, start: datetime | None, end: datetime | None) -> DataFrame:
        """Return the messages queued in [`start`, `end`), such as during an outage, without scanning other days."""
        return self._raw_log.read(within=PruningFilter.between(start, end))

    @cached_property
    def _raw_log(self) -> EventLog:
        return EventLog(self.spark, f"{self.target}/raw_log", _MESSAGE_DDL, "queued_at")


class CleanFeed(LiveJob):
    """Appends each valid swipe once to `clean_swipes` with the employee's unit, and quarantines the invalid ones."""

    def start(self, swipes: DataFrame, employees: ReferenceTable) -> StreamingQuery:
        """Consume raw swipes, which may arrive in any order."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            validated_df = validate_swipes(batch_df, self._as_of(employees, batch_id))
            pruning_filter = PruningFilter.of(batch_df, "queued_at")
            is_valid = F.col("reject_reason").isNull()
            run_concurrently(
                self.spark,
                lambda: self._clean.add_unseen(
                    validated_df.where(is_valid), batch_id, pruning_filter, "event_id"
                ),
                lambda: self._rejected.add_unseen(
                    validated_df.where(~is_valid), batch_id, pruning_filter, "event_id"
                ),
            )

        return self._launch(swipes.writeStream.foreachBatch(process_batch))

    def result(self) -> DataFrame:
        return self._clean.read()

    def quarantine(self) -> DataFrame:
        """Return the invalid swipes with their `reject_reason`."""
        return self._rejected.read()

    @cached_property
    def _clean(self) -> EventLog:
        return EventLog(
            self.spark,
            f"{self.target}/clean_swipes",
            f"{QUEUED_SWIPE_DDL}, unit_id bigint",
            "queued_at",
        )

    @cached_property
    def _rejected(self) -> EventLog:
        schema = f"{QUEUED_SWIPE_DDL}, reject_reason string"
        return EventLog(
            self.spark, f"{self.target}/live_quarantine", schema, "queued_at"
        )
