"""Gap-based sessionization of events and intervals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from gatehouse.functions.clock import time_bucket_index, elapsed_micros
from gatehouse.functions.columns import is_true, sum_columns


def sessionize(
    df: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap_us: int,
    **measures: Column,
) -> DataFrame:
    """Group each key's rows into sessions, starting a new one after a gap of more than `max_gap_us` microseconds.

    Rows of a key must not overlap. For point events, `start_col` and `end_col` are the same column. The result has the
    keys, `session_no` (from 1), `first_ts`, `last_ts`, `pause_us` since the previous session, and each measure's sum.

    Rows that start in the same time bucket of width `max_gap_us` always share a session, so they are pre-aggregated
    before the shuffle. The window then processes at most one row per key and bucket, even for a hot key.
    """
    buckets = df.groupBy(
        *keys, time_bucket_index(start_col, max_gap_us).alias("cell")
    ).agg(
        F.min(start_col).alias("first_ts"),
        F.max(end_col).alias("last_ts"),
        *[F.sum(value).alias(name) for name, value in measures.items()],
    )
    window = W.partitionBy(*keys).orderBy("cell")
    is_session_start = ~is_true(F.col("pause_us") <= max_gap_us)
    return (
        buckets.withColumn(
            "pause_us", elapsed_micros(F.lag("last_ts").over(window), "first_ts")
        )
        .withColumn(
            "session_no",
            F.count_if(is_session_start).over(
                window.rowsBetween(W.unboundedPreceding, 0)
            ),
        )
        .groupBy(*keys, "session_no")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.max(F.when(is_session_start, F.col("pause_us"))).alias("pause_us"),
            *sum_columns(*measures),
        )
    )
