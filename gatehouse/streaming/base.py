"""Shared infrastructure for streaming jobs: output directory, checkpoint location and query startup."""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gatehouse.session import SQL_DEFAULTS, temporary_settings, get_unset_defaults
from gatehouse.sources import commits, files
from gatehouse.sources.expiry import expire_now_and_then
from gatehouse.sources.increments import StateTable
from gatehouse.sources.scratch import Materializer, short_lived_scratch
from gatehouse.sources.tables import RefreshableTable

# A lookup table: either a static DataFrame, or whichever version is current when a micro-batch starts.
ReferenceTable = DataFrame | RefreshableTable

_START_LOCK = threading.Lock()


@dataclass
class LiveJob(ABC):
    """Base class for a streaming query that keeps tables in `target` up to date.

    Subclasses define a `start` method that takes their inputs and returns the running query. The `checkpoint` location
    defaults to a path inside `target`; a job restarted with the same paths resumes where it stopped. If the trigger
    interval `every` is set, e.g. "1 minute", the query runs until stopped. Otherwise it processes all available data
    and terminates.

    State is kept in tables rather than in Spark's state store, so the number of partitions can change between runs.
    """

    spark: SparkSession
    target: str
    checkpoint: str | None = None
    every: str | None = None

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    def _own(self, name: str) -> str:
        """Return a path in this job's private state directory."""
        return f"{self.target}/state/{type(self).__name__}/{name}"

    def _as_of(self, table: ReferenceTable, batch_id: int) -> DataFrame:
        """Return the version of `table` to use for a micro-batch."""
        if isinstance(table, DataFrame):
            return table
        return table.read(self._pinned(table.name, batch_id, table.current_path))

    def _pinned[T](self, name: str, batch_id: int, get_current: Callable[[], T]) -> T:
        """Return what `get_current` returned on this micro-batch's first attempt, so a crash replay is deterministic."""
        return self._recorded(f"{name}_used", batch_id, get_current)

    def _recorded[T](self, name: str, entry_id: int, compute: Callable[[], T]) -> T:
        """Return the value at `entry_id` in the named commit log, computing and committing it if it is missing."""
        log_path = self._own(name)
        commit = commits.find(self.spark, log_path, entry_id) or commits.publish(
            self.spark, log_path, entry_id, used=compute()
        )
        expire_now_and_then(self.spark, log_path, StateTable.kept_commits)
        return commit.notes["used"]

    def _launch(self, writer: DataStreamWriter) -> StreamingQuery:
        checkpoint_path = self.checkpoint or self._own("progress")
        marker_path = self._own("started")
        has_run_before = files.exists(self.spark, marker_path)
        # With a fresh checkpoint, batch ids would restart at 0 and the batches would be skipped as already committed.
        if has_run_before and not files.child_names(self.spark, checkpoint_path):
            raise RuntimeError(
                f"The job in {self.target} has run before, but its progress is not in {checkpoint_path}"
            )

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        # A query copies the session config on startup, so these settings only need to last for this call.
        with (
            _START_LOCK,
            temporary_settings(
                self.spark, get_unset_defaults(self.spark, SQL_DEFAULTS)
            ),
        ):
            query = (
                writer.option("checkpointLocation", checkpoint_path)
                .trigger(**trigger)
                .start()
            )
        if not has_run_before:
            files.create(self.spark, marker_path, "")
        return query

    def _each_batch(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, int, Materializer], None],
    ) -> StreamingQuery:
        """Start a query that calls `process_batch` with each micro-batch, its id, and a batch-scoped materializer."""

        def process_with_scratch(batch_df: DataFrame, batch_id: int) -> None:
            with short_lived_scratch(self.spark) as materialize:
                process_batch(batch_df, batch_id, materialize)

        return self._launch(stream_df.writeStream.foreachBatch(process_with_scratch))


@contextmanager
def running(query: StreamingQuery) -> Iterator[None]:
    """Let a query with a processing-time trigger catch up before and after the block, then stop it."""
    try:
        query.processAllAvailable()
        yield
        # Call twice: the first call may be satisfied by a trigger that listed files before the block ended.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
