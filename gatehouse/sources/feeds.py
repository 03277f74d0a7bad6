"""Streaming sources: incoming Parquet files, Kafka records and historical backfills."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gatehouse.functions.clock import (
    DAY,
    TimeRange,
    timestamp_lit_from_micros,
    add_micros,
)
from gatehouse.sources import files

BATCH_BYTES = 4 << 30

# Values for `maxFileAge`: Spark stops tracking, and then ignores, files this much older than the newest file.
_REMEMBERED_DAYS, _FOR_EVER_DAYS = 8, 36_500


@dataclass(frozen=True)
class FileFeed:
    """A streaming source over a directory of incoming Parquet files, or a single file, with an explicit schema.

    `options` are passed to Spark's file source. Unless they limit the micro-batch size, it is capped at `BATCH_BYTES`.

    Spark lists the whole directory for every micro-batch and tracks every file it has seen. An `archive` on the same
    file system bounds both costs: processed files are moved there and expire from tracking after a few days. Only one
    job can consume such a directory. It must call `revive_old_files` and tolerate receiving a file more than once.
    """

    spark: SparkSession
    path: str
    schema: StructType
    options: Mapping[str, str] = field(default_factory=dict)
    archive: str | None = None

    def stream(self) -> DataFrame:
        """Stream all existing and future files. Spark processes them by modification time, not event time."""
        path = self.path
        options = {
            "maxFileAge": f"{_REMEMBERED_DAYS if self.archive else _FOR_EVER_DAYS}d"
        }
        if not files.exists(self.spark, path):
            raise FileNotFoundError(f"Nothing to stream at {path}")
        if files.is_file(self.spark, path):
            # The file source requires a directory or a glob, so pass a single file as a glob that matches only it.
            folder, separator, name = path.rpartition("/")
            path = f"{folder}{separator}{{{name}}}"
        if "maxFilesPerTrigger" not in self.options:
            options["maxBytesPerTrigger"] = str(BATCH_BYTES)
        if self.archive:
            options |= {"cleanSource": "archive", "sourceArchiveDir": self.archive}
        return (
            self.spark.readStream.schema(self.schema)
            .options(**options | dict(self.options))
            .parquet(path)
        )

    def listing(self) -> DataFrame:
        """List each current `file`, as identified by `source_file_column`, with its `modified` timestamp."""
        return self._entries().select(
            source_file_column(), F.col("modificationTime").alias("modified")
        )

    def earliest(self, clock: str, modified_since_us: int) -> DataFrame:
        """Return the minimum of `clock`, as `earliest`, for each `file` modified at or after `modified_since_us`."""
        df = self._reader().schema(self.schema).parquet(self.path)
        recent_df = df.where(
            F.col("_metadata.file_modification_time")
            >= timestamp_lit_from_micros(modified_since_us)
        )
        return recent_df.groupBy(source_file_column()).agg(
            F.min(clock).alias("earliest")
        )

    def revive_old_files(self) -> None:
        """If archiving is enabled, touch files Spark might skip as too old, such as those restored after an outage."""
        if self.archive:
            is_old = F.col("modificationTime") < add_micros(
                F.current_timestamp(), -_REMEMBERED_DAYS * DAY // 2
            )
            for (path,) in (
                self._entries().where(is_old).select("path").toLocalIterator()
            ):
                files.touch(self.spark, path)

    def _entries(self) -> DataFrame:
        return self._reader().format("binaryFile").load(self.path)

    def _reader(self) -> DataFrameReader:
        return self.spark.read.options(**{**self.options, "ignoreMissingFiles": "true"})


class LandingZone(FileFeed):
    """A staging directory that feeds batch data to a streaming job, whether it is already running or starts later."""

    def deliver(self, rows: DataFrame) -> None:
        """Append `rows` as new Parquet files."""
        rows.write.mode("append").parquet(self.path)

    def stream(self) -> DataFrame:
        files.ensure_folder(self.spark, self.path)
        return super().stream()


def source_file_column() -> Column:
    """Return a `file` column with the source file path of each row in a batch or streaming read."""
    return F.col("_metadata.file_path").alias("file")


def kafka_to_backlog(records_df: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to the `swipe_backlog` schema.

    The record key is the event ID as a string. The message ID packs the offset and partition (up to 65,536
    partitions), so the earlier of two messages with the same key has the lower ID.
    """
    return records_df.select(
        (F.shiftleft("offset", 16) + F.col("partition")).alias("message_id"),
        F.col("key").cast("string").try_cast("bigint").alias("event_id"),
        F.col("timestamp").alias("queued_at"),
        F.col("value").cast("string").alias("payload"),
    )


def backfill(
    history_df: DataFrame, clock: str, landing_dir: str, num_chunks: int
) -> Iterator[FileFeed]:
    """Replay historical rows to a streaming job, unchanged and in order of the event-time column `clock`.

    Each iteration copies the next of `num_chunks` equal time intervals to `landing_dir` and yields a feed for that
    directory. Run the job until it has caught up before advancing the iterator.
    """
    full_range = TimeRange.of(history_df, clock)
    landing_zone = LandingZone(history_df.sparkSession, landing_dir, history_df.schema)
    chunk_us = (full_range.last - full_range.first) // num_chunks + 1
    for start in range(
        full_range.first, full_range.first + chunk_us * num_chunks, chunk_us
    ):
        landing_zone.deliver(
            history_df.where(TimeRange(start, start + chunk_us - 1).holds(clock))
        )
        yield landing_zone
