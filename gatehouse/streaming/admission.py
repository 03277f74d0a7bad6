"""Tracks how far the watermark can safely advance in a job that reads a limited number of files per micro-batch."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.functions.columns import is_true
from gatehouse.sources.feeds import FileFeed
from gatehouse.sources.increments import StateTable
from gatehouse.sources.scratch import Materializer

# One row per existing source file. `earliest` is null if the file was already processed or is empty.
LEDGER_DDL = "file string, earliest timestamp"


@dataclass(frozen=True)
class PendingFileTracker:
    """Records in `ledger` the minimum of the `clock` timestamp column for each unprocessed file in `feed`.

    Spark selects a batch's files by modification time and size, so a deferred file may contain rows of any age. That
    one column is scanned when such a file is first seen. A job with no backlog never scans a file twice.
    """

    feed: FileFeed
    ledger: StateTable
    clock: str

    def frontier(
        self, batch_df: DataFrame, batch_id: int, materialize: Materializer
    ) -> int | None:
        """Return the earliest epoch microsecond in files still pending after `batch_df`, which needs a `file` column."""
        ledger, earliest = self.ledger, F.col("earliest")
        self.feed.revive_old_files()
        file_entries_df = (
            self.feed.listing()
            .unionByName(
                ledger.latest(before=batch_id).withColumn("is_known", F.lit(True)),
                allowMissingColumns=True,
            )
            .unionByName(
                batch_df.select("file", F.lit(True).alias("is_taken")),
                allowMissingColumns=True,
            )
        )
        is_in_batch = is_true(F.bool_or("is_taken"))
        files_df = file_entries_df.groupBy("file").agg(
            F.max("modified").alias("modified"),
            F.when(~is_in_batch, F.min(earliest)).alias("earliest"),
            (~is_in_batch & ~is_true(F.bool_or("is_known"))).alias("is_new"),
        )
        files_df = materialize(files_df.where(F.col("modified").isNotNull()), "files")

        is_new = F.col("is_new")
        min_pending_micros = F.unix_micros(F.min(earliest))
        modified_since, known_min_micros = files_df.agg(
            F.unix_micros(F.min(F.when(is_new, F.col("modified")))), min_pending_micros
        ).first()
        if modified_since is None:
            ledger.add(files_df, batch_id)
            return known_min_micros
        new_files_df = (
            files_df.where(is_new)
            .drop("earliest")
            .join(self.feed.earliest(self.clock, modified_since), "file", "left")
        )
        return (
            ledger.add(files_df.where(~is_new).unionByName(new_files_df), batch_id)
            .agg(min_pending_micros)
            .first()[0]
        )
