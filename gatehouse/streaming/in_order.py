"""Streaming jobs that need each employee's swipes in event-time order: anti-passback decisions and overstay alerts.

Swipes must be delivered in broker order (`queued_at`). A swipe is *on time* if its event time is within the tolerance
of its `queued_at`. Once everything queued before `T` has been read, no on-time swipe older than `T` minus the tolerance
can follow, so everything before that *watermark* is released and the rest stays buffered. The watermark is global and
advances only with swipes, never with processing time, so a replay gives the same result.

Files that are available at the same time may hold their swipes in any order. A micro-batch reads a bounded subset of
them, and the watermark is held before the earliest swipe in the unread files. When it then jumps over a backlog, the
backlog is released in steps of about one micro-batch in size, each committed before the next begins.

A source that violates broker order can still deliver an on-time swipe behind the watermark. That swipe can no longer be
processed in order, so it affects no employee's state and is reported by the job's `missed_turns`. If that is not empty,
run the batch job.

State is stored in tables and released swipes go through the batch operators. Keyed state would send all swipes of a
shared badge through one task and hold them in one state row; this way they are split like any other hot key.
"""

from __future__ import annotations

import math
from abc import abstractmethod
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import ClassVar, NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gatehouse.concurrency import run_concurrently
from gatehouse.functions.clock import (
    HOUR,
    MINUTE,
    timestamp_lit_from_micros,
    elapsed_micros,
    add_micros,
)
from gatehouse.functions.columns import is_true
from gatehouse.operators.access import apply_anti_passback, headcount_delta, pair_visits
from gatehouse.operators.swipes import (
    IN,
    QUEUED_SWIPE_DDL,
    SWIPE_COLUMNS,
    SWIPE_DDL,
    filter_valid_deliveries,
)
from gatehouse.sources import commits
from gatehouse.sources.covers import PruningFilter
from gatehouse.sources.feeds import FileFeed, source_file_column
from gatehouse.sources.increments import (
    EventLog,
    KeyedTable,
    StateTable,
    WatermarkBuffer,
)
from gatehouse.sources.scratch import Materializer
from gatehouse.streaming.admission import LEDGER_DDL, PendingFileTracker
from gatehouse.streaming.base import ReferenceTable, LiveJob

OUT_OF_TIME = "OUT_OF_TIME"
MISSED_TURN = "MISSED_TURN"

_FINAL_BATCH_ID = commits.MAX_COMMIT_NUMBER
# A release is not split if it exceeds the step size by no more than this fraction.
_STEP_SLACK = 0.5
_CUTOFF_PRECISION = 100


class ReleasedBatch(NamedTuple):
    """The swipes released by one step. Both DataFrames may contain duplicates."""

    due: DataFrame  # on-time swipes between the previous watermark and the new one
    set_aside: DataFrame  # arrivals excluded from ordered processing, with the `reason`: OUT_OF_TIME or MISSED_TURN
    last_mark: Column  # previous watermark; null until an on-time swipe has arrived
    mark: Column  # new watermark; on close, the event time of the latest swipe
    queued: PruningFilter  # covers the queued_at of every swipe in either DataFrame


class _Progress(NamedTuple):
    """Job progress after a micro-batch. Timestamps are in microseconds and come only from swipes processed in order."""

    marks: Sequence[int | None] = (
        None,
    )  # the watermark at the start of the batch, then after each step
    steps: int = 0  # cumulative over all batches
    last_ts: int | None = None
    last_queued: int | None = None
    largest_batch: int = 0


@dataclass
class InOrderJob(LiveJob):
    """Reorders valid swipes by event time, allowing them to be out of order by `tolerance` microseconds.

    Each step releases about as many swipes as the largest micro-batch so far, or `least_step_rows` if that is larger.
    """

    tolerance: int = 10 * MINUTE
    least_step_rows: ClassVar[int] = 1_000_000

    def start(
        self, swipes: FileFeed | DataFrame, employees: ReferenceTable
    ) -> StreamingQuery:
        """Consume raw swipes from files, or from a non-file stream whose micro-batches are in `queued_at` order."""
        if commits.find(self.spark, self._own("marks"), _FINAL_BATCH_ID):
            raise RuntimeError(
                f"The job in {self.target} was closed and cannot take more swipes"
            )
        columns, file_tracker = [*SWIPE_COLUMNS, "queued_at"], None
        if isinstance(swipes, FileFeed):
            swipes.revive_old_files()
            file_tracker = PendingFileTracker(swipes, self._files, "queued_at")
            stream = swipes.stream().select(*columns, source_file_column())
        elif _is_file_source(swipes):
            raise TypeError(
                "Spark takes files in no useful order, so pass their FileFeed rather than its stream"
            )
        else:
            stream = swipes.select(*columns)

        def process_batch(
            batch_df: DataFrame, batch_id: int, materialize: Materializer
        ) -> None:
            arrivals = filter_valid_deliveries(
                batch_df.select(*columns), self._as_of(employees, batch_id)
            )
            self._advance(
                arrivals,
                batch_id,
                lambda: file_tracker
                and file_tracker.frontier(batch_df, batch_id, materialize),
            )

        return self._each_batch(stream, process_batch)

    def close(self) -> None:
        """End the stream permanently and flush buffered swipes. Call only after the query has caught up and stopped."""
        self._advance(
            self._waiting(None).latest(before=0), _FINAL_BATCH_ID, lambda: None
        )

    def unread_files(self) -> DataFrame:
        """Return each `file` the last micro-batch deferred, with the `earliest` swipe holding back the watermark."""
        return self._files.latest().where(F.col("earliest").isNotNull())

    @abstractmethod
    def missed_turns(self) -> DataFrame:
        """Return the on-time swipes first delivered behind the watermark. Empty if the source keeps broker order."""

    @abstractmethod
    def _process(self, release: ReleasedBatch, step: int) -> None:
        """Process a release and write its results. Must be idempotent, as a step may be retried."""

    def _advance(
        self,
        arrivals: DataFrame,
        batch_id: int,
        find_frontier: Callable[[], int | None],
    ) -> None:
        last_commit = commits.last(self.spark, self._own("marks"), before=batch_id)
        previous = _Progress(*last_commit.notes["used"]) if last_commit else _Progress()
        buffer = self._waiting(previous.marks[-1])
        last_step_commit = commits.last(self.spark, self._own("steps_done"))
        next_step = last_step_commit.number + 1 if last_step_commit else 0
        if next_step < previous.steps:
            raise RuntimeError(
                f"The job in {self.target} stopped within a micro-batch, and has to finish that first"
            )

        arrivals, frontier = run_concurrently(
            self.spark, lambda: buffer.add(arrivals, batch_id), find_frontier
        )
        planned = _Progress(
            *self._recorded(
                "marks",
                batch_id,
                lambda: self._planned(previous, arrivals, frontier, batch_id),
            )
        )
        for step, release in enumerate(
            self._releases(previous, planned, arrivals, batch_id), previous.steps
        ):
            if step >= next_step:
                self._process(release, step)
                self._recorded("steps_done", step, lambda: batch_id)

    def _planned(
        self,
        previous: _Progress,
        arrivals: DataFrame,
        frontier: int | None,
        batch_id: int,
    ) -> _Progress:
        """Compute how far a batch advances the watermark, and split that range into steps."""
        start = previous.marks[-1]
        row_count, first_ts, last_ts, last_queued = (
            arrivals.where(self._takes_turn(start))
            .agg(
                F.count("*"),
                F.unix_micros(F.min("ts")),
                F.unix_micros(
                    F.greatest(F.max("ts"), timestamp_lit_from_micros(previous.last_ts))
                ),
                F.unix_micros(
                    F.greatest(
                        F.max("queued_at"),
                        timestamp_lit_from_micros(previous.last_queued),
                    )
                ),
            )
            .first()
        )
        if last_queued is None:
            return _Progress([None, None], previous.steps + 1)

        read_up_to = last_queued if frontier is None else min(last_queued, frontier)
        watermark = (
            last_ts if batch_id == _FINAL_BATCH_ID else read_up_to - self.tolerance
        )
        start = min(first_ts, watermark) if start is None else start
        watermark = max(watermark, start)
        max_batch_rows = max(previous.largest_batch, row_count)
        cutoffs = []
        ready_df = self._due(start, watermark, batch_id)
        num_steps = math.ceil(
            ready_df.count() / max(max_batch_rows, self.least_step_rows) - _STEP_SLACK
        )
        if num_steps > 1:
            quantiles = [step / num_steps for step in range(1, num_steps)]
            cutoffs = ready_df.agg(
                F.percentile_approx(
                    F.unix_micros("ts"), quantiles, _CUTOFF_PRECISION * num_steps
                )
            ).first()[0]
        watermarks = [start, *sorted(set(cutoffs) - {start}), watermark]
        return _Progress(
            watermarks,
            previous.steps + len(watermarks) - 1,
            last_ts,
            last_queued,
            max_batch_rows,
        )

    def _releases(
        self,
        previous: _Progress,
        planned: _Progress,
        arrivals: DataFrame,
        batch_id: int,
    ) -> Iterator[ReleasedBatch]:
        """Yield one release per step of a batch. The first also holds the arrivals excluded from ordered processing."""
        reason = F.when(self._is_timely, MISSED_TURN).otherwise(OUT_OF_TIME)
        excluded_df = arrivals.where(~self._takes_turn(previous.marks[-1])).withColumn(
            "reason", reason
        )
        queued_bounds = self._waiting(None).cover(batch_id).bounds
        for start, watermark in pairwise(planned.marks):
            ready_df = arrivals.limit(0)
            if watermark is not None:
                end = (
                    watermark + 1
                    if batch_id == _FINAL_BATCH_ID and watermark == planned.marks[-1]
                    else watermark
                )
                ready_df = self._due(start, end, batch_id)
                queued_bounds = [
                    *queued_bounds,
                    (start - self.tolerance, end + self.tolerance),
                ]
            yield ReleasedBatch(
                ready_df,
                excluded_df,
                timestamp_lit_from_micros(start),
                timestamp_lit_from_micros(watermark),
                PruningFilter.from_bounds(queued_bounds),
            )
            excluded_df = excluded_df.limit(0)
            queued_bounds = []

    def _due(self, start: int, end: int, batch_id: int) -> DataFrame:
        """Return the on-time swipes buffered up to and including `batch_id` whose `ts` is in [`start`, `end`)."""
        pruning_filter = PruningFilter.from_bounds([(start, end)]).widened(
            self.tolerance
        )
        buffered_df = self._waiting(None).read(batch_id + 1, pruning_filter)
        return buffered_df.where(
            self._takes_turn(start) & (F.col("ts") < timestamp_lit_from_micros(end))
        )

    def _takes_turn(self, watermark: int | None) -> Column:
        return (
            self._is_timely
            if watermark is None
            else self._is_timely & (F.col("ts") >= timestamp_lit_from_micros(watermark))
        )

    @property
    def _is_timely(self) -> Column:
        return F.abs(elapsed_micros("ts", "queued_at")) <= self.tolerance

    @cached_property
    def _files(self) -> StateTable:
        return StateTable(self.spark, self._own("files"), LEDGER_DDL)

    def _waiting(self, watermark: int | None) -> WatermarkBuffer:
        queued_watermark = None if watermark is None else watermark - self.tolerance
        return WatermarkBuffer(
            self.spark,
            self._own("waiting"),
            QUEUED_SWIPE_DDL,
            "queued_at",
            queued_watermark,
        )


class LiveAccess(InOrderJob):
    """Appends one anti-passback decision per valid swipe to `live_decisions`.

    Decisions are based only on the on-time swipes. The others are marked `OUT_OF_TIME`, or `MISSED_TURN` if they
    violated broker order, and affect no employee's state; the batch job sees the full log and is authoritative for them.
    """

    def result(self) -> DataFrame:
        return self._decisions.read()

    def missed_turns(self) -> DataFrame:
        return self.result().where(F.col("decision") == MISSED_TURN).drop("decision")

    def _process(self, release: ReleasedBatch, step: int) -> None:
        occupants = self._inside.read(before=step)
        in_order_decisions = apply_anti_passback(
            release.due, None, initial=occupants.withColumn("inside", F.lit(True))
        )
        # A duplicate of a previously released swipe is behind the watermark, so only `set_aside` needs this anti-join.
        new_excluded = release.set_aside.distinct().join(
            self._decisions.read(step, release.queued), "event_id", "left_anti"
        )
        excluded_decisions = new_excluded.withColumnRenamed("reason", "decision")
        decisions = self._decisions.add(
            in_order_decisions.unionByName(excluded_decisions), step, release.queued
        )

        deltas = decisions.groupBy("employee_id").agg(
            F.sum(headcount_delta()).alias("change")
        )
        self._inside.upsert(
            deltas.where(F.col("change") != 0), step, removed=F.col("change") < 0
        )

    @cached_property
    def _decisions(self) -> EventLog:
        schema = f"{QUEUED_SWIPE_DDL}, decision string"
        return EventLog(
            self.spark, f"{self.target}/live_decisions", schema, "queued_at"
        )

    @cached_property
    def _inside(self) -> KeyedTable:
        return KeyedTable(
            self.spark, self._own("inside"), "employee_id string", ["employee_id"]
        )


@dataclass
class OverstayAlerts(InOrderJob):
    """Appends one alert to `overstay_alerts` for each visit longer than `longest_stay` microseconds.

    The alert is raised as soon as the watermark passes its `due_ts`, whether or not the employee ever swipes again.
    Swipes that are not on time are ignored.
    """

    longest_stay: int = 16 * HOUR

    def result(self) -> DataFrame:
        return self._alerts.read()

    def missed_turns(self) -> DataFrame:
        return (
            self._seen.read()
            .where(F.col("missed").isNotNull())
            .select("missed.*", "queued_at")
        )

    def _process(self, release: ReleasedBatch, step: int) -> None:
        run_concurrently(
            self.spark,
            lambda: self._raise_alerts(release, step),
            lambda: self._note_seen(release, step),
        )

    def _note_seen(self, release: ReleasedBatch, step: int) -> None:
        """Record the processed swipes, which is the only way to tell a late duplicate from a late first delivery."""
        late_df = release.set_aside.where(F.col("reason") == MISSED_TURN).distinct()
        unseen_df = late_df.join(
            self._seen.read(step, release.queued), "event_id", "left_anti"
        )
        missed_df = unseen_df.withColumn("missed", F.struct(*SWIPE_COLUMNS))
        self._seen.add(
            release.due.unionByName(missed_df, allowMissingColumns=True),
            step,
            release.queued,
        )

    def _raise_alerts(self, release: ReleasedBatch, step: int) -> None:
        is_open = F.col("out_ts").isNull()
        due_ts = add_micros("in_ts", self.longest_stay)
        open_entries = (
            self._watched.latest(before=step)
            .where(is_open)
            .select(
                F.col("in_event_id").alias("event_id"),
                "employee_id",
                F.col("in_ts").alias("ts"),
                F.lit(IN).alias("direction"),
            )
        )
        visits = pair_visits(
            release.due.unionByName(open_entries, allowMissingColumns=True), None
        )
        tracked_visits = self._watched.add(
            visits.where(is_open | (F.col("out_ts") > due_ts)), step
        )

        already_alerted = is_true(due_ts < release.last_mark)
        overdue_visits = tracked_visits.where(
            (F.coalesce("out_ts", release.mark) > due_ts) & ~already_alerted
        )
        self._alerts.add(overdue_visits.withColumn("due_ts", due_ts), step)

    @cached_property
    def _seen(self) -> EventLog:
        schema = f"event_id bigint, queued_at timestamp, missed struct<{SWIPE_DDL}>"
        return EventLog(self.spark, self._own("seen"), schema, "queued_at")

    @cached_property
    def _alerts(self) -> EventLog:
        schema = (
            "in_event_id bigint, employee_id string, in_ts timestamp, due_ts timestamp"
        )
        return EventLog(self.spark, f"{self.target}/overstay_alerts", schema)

    @cached_property
    def _watched(self) -> StateTable:
        """State table of the visits that are still open after a step, or that ended overdue during it."""
        schema = (
            "in_event_id bigint, employee_id string, in_ts timestamp, out_ts timestamp"
        )
        return StateTable(self.spark, self._own("watched"), schema)


def _is_file_source(stream: DataFrame) -> bool:
    try:
        stream.metadataColumn("_metadata")
    except AnalysisException:
        return False
    return True
