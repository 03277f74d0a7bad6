"""Streaming monitor of door response latency."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gatehouse.functions.clock import QUARTER_HOUR, floor_time
from gatehouse.sources.covers import PruningFilter
from gatehouse.sources.increments import EventLog, KeyedTable
from gatehouse.streaming.base import LiveJob


@dataclass
class SlowDoors(LiveJob):
    """Maintains `slow_doors`: responses that took `target_ms` or longer, aggregated per gate and 15-minute window.

    Windows use the broker timestamp. Each swipe is counted exactly once, even if it arrives late or out of order.
    """

    target_ms: int = 50

    def start(self, swipes: DataFrame) -> StreamingQuery:
        """Start consuming raw swipes, including invalid ones."""

        def aggregate_batch(batch_df: DataFrame, batch_id: int) -> None:
            queued_at_filter = PruningFilter.of(batch_df, "queued_at")
            new_swipes_df = self._counted.add_unseen(
                batch_df, batch_id, queued_at_filter, "event_id"
            )
            window_stats_df = new_swipes_df.groupBy(
                "gate_id", floor_time("queued_at", QUARTER_HOUR).alias("window_start")
            ).agg(F.count("*").alias("missed"), F.max("latency_ms").alias("max_ms"))
            self._windows.accumulate(
                window_stats_df,
                batch_id,
                queued_at_filter.widened(QUARTER_HOUR),
                maxima=["max_ms"],
            )

        return self._launch(
            swipes.where(
                F.col("latency_ms") >= self.target_ms
            ).writeStream.foreachBatch(aggregate_batch)
        )

    def result(self) -> DataFrame:
        return self._windows.read()

    @cached_property
    def _windows(self) -> KeyedTable:
        schema = "gate_id string, window_start timestamp, missed bigint, max_ms int"
        return KeyedTable(
            self.spark,
            f"{self.target}/slow_doors",
            schema,
            ["gate_id", "window_start"],
            "window_start",
        )

    @cached_property
    def _counted(self) -> EventLog:
        schema = "event_id bigint, queued_at timestamp, gate_id string, latency_ms int"
        return EventLog(self.spark, self._own("counted"), schema, "queued_at")
