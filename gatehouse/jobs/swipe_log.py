"""Jobs that compact the swipe log into daily partitions and backfill it after an outage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from gatehouse.concurrency import run_concurrently
from gatehouse.functions.clock import to_local_date
from gatehouse.operators.backlog import (
    missing_events,
    replay_backlog,
    unusable_messages,
)
from gatehouse.operators.swipes import deduplicate_with_counts
from gatehouse.sources.covers import PruningFilter
from gatehouse.sources.partitions import MAIN_DATASET, WriteLayout, PartitionedTable
from gatehouse.sources.schemas import SCHEMAS
from gatehouse.sources.snapshots import write_snapshot, write_snapshots
from gatehouse.sources.tables import Tables

LOG_SCHEMA = StructType([*SCHEMAS["swipes"], StructField("log_date", DateType())])
# Partition by broker time, which is monotonic. Filters on badge reader time and event id prune by min/max statistics.
LOG_LAYOUT = WriteLayout(
    ["log_date"],
    clustered=["employee_id", "ts"],
    ranged=["ts", "queued_at", "event_id"],
)


class DataLossError(RuntimeError):
    """A rewritten log does not account for every row of its source."""


def with_log_date(df: DataFrame) -> DataFrame:
    """Add `log_date`, the UTC date on which the broker received the row."""
    return df.withColumn("log_date", to_local_date("queued_at"))


def compact_log(tables: Tables, target: str) -> DataFrame:
    """Publish `swipes` deduplicated by event, with a count of `copies`, and partitioned by UTC `log_date`.

    Jobs that filter by period, id range or employee can then skip most other data. The new version is committed only
    after it has been reconciled against the source. The source is not modified.
    """
    source_df = tables.swipes
    table = PartitionedTable.open(tables.spark, f"{target}/swipes")
    events_df = with_log_date(deduplicate_with_counts(source_df))
    staged_partitions = (
        table.cleared()
        .partitions(MAIN_DATASET, events_df.schema)
        .plus(events_df, LOG_LAYOUT)
    )
    validate_no_data_loss(source_df, compacted_df := staged_partitions.read())
    # In-place compaction preserves the log's delivery history.
    in_place_table = _get_target_log_table(tables, target)
    (in_place_table or table.cleared()).publish({MAIN_DATASET: staged_partitions})
    return compacted_df


def validate_no_data_loss(source_df: DataFrame, compacted_df: DataFrame) -> None:
    """Raise `DataLossError` unless the row counts and event id checksums match, including duplicates."""

    def compute_totals(df: DataFrame) -> Row:
        checksum = F.sum(F.hash("event_id").cast("decimal(10, 0)") * F.col("copies"))
        return df.agg(F.sum("copies").alias("rows"), checksum.alias("checksum")).first()

    expected, actual = run_concurrently(
        source_df.sparkSession,
        lambda: compute_totals(source_df.withColumn("copies", F.lit(1))),
        lambda: compute_totals(compacted_df),
    )
    if expected != actual:
        raise DataLossError(
            f"The source has {expected.asDict()} but the compacted log {actual.asDict()}"
        )


def replay_outage(tables: Tables, target: str) -> DataFrame:
    """Backfill `swipes` with the buffered events that never reached the store, and publish `backlog_quarantine`.

    The replay is idempotent: repeating it, retrying after an interruption or running it on its own output yields the
    same events. If the input is the target's own date-partitioned log, only the missing events are written, and only
    the partitions that may contain the backlog's ids are scanned to find them.
    """
    stored_df = tables.swipes
    backlog_df = tables.swipe_backlog
    log_table = _get_target_log_table(tables, target)
    if log_table is None:
        merged_df = replay_backlog(stored_df, backlog_df)
        return write_snapshots(
            target, swipes=merged_df, backlog_quarantine=unusable_messages(backlog_df)
        )["swipes"]

    write_snapshot(unusable_messages(backlog_df), f"{target}/backlog_quarantine")
    missing_df = missing_events(
        tables.within(
            "swipes", "event_id", PruningFilter.of_ids(backlog_df, "event_id")
        ),
        backlog_df,
    )
    updated_partitions = log_table.partitions().plus(
        with_log_date(missing_df), LOG_LAYOUT
    )
    log_table.publish({MAIN_DATASET: updated_partitions})
    replayed_df = (
        updated_partitions.only(lambda segment: segment.version > log_table.version)
        .read()
        .select(*stored_df.columns, F.lit("replayed"))
    )
    return stored_df.withColumn("origin", F.lit("stored")).union(replayed_df)


def _get_target_log_table(tables: Tables, target: str) -> PartitionedTable | None:
    """Return the log that `tables` reads if it is the date-partitioned log in `target`, otherwise None."""
    log_table = tables.version("swipes")
    return (
        log_table
        if log_table.is_partitioned and log_table.path == f"{target.rstrip('/')}/swipes"
        else None
    )
