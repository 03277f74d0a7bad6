"""Approximate aggregates using fixed-size mergeable sketches, where exact results would sort or replicate the whole log."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from gatehouse.functions.clock import to_local_date, elapsed_micros
from gatehouse.functions.columns import sum_columns
from gatehouse.operators.hierarchy import roll_up
from gatehouse.operators.swipes import dedupe_swipes

_HLL_BITS = 14  # standard error 0.8%
_KLL_SIZE = 800  # rank error about 0.35%
_PERCENTILE_ACCURACY = 2_000  # rank error at most 0.05%
_FREQUENT_ITEMS_ERROR = 3.5  # error bound = this factor * row count / items tracked
_MERGE_FAN_IN = 512


def estimate_rolling_gate_users(valid_swipes: DataFrame, days: int = 7) -> DataFrame:
    """Return the exact `swipe_count` and approximate distinct `people` over the last `days` days, per gate and UTC day.

    Only days with swipes appear. The trailing window merges one HyperLogLog sketch per gate and day, not raw swipes.
    """
    daily_sketches = (
        valid_swipes.where(F.col("gate_id").isNotNull())
        .groupBy("gate_id", to_local_date("ts").alias("work_date"))
        .agg(
            F.count("*").alias("swipe_count"),
            F.hll_sketch_agg(F.xxhash64("employee_id"), _HLL_BITS).alias("sketch"),
        )
    )
    trailing_window = (
        W.partitionBy("gate_id")
        .orderBy(F.unix_date("work_date"))
        .rangeBetween(1 - days, 0)
    )
    return daily_sketches.withColumn(
        "people", F.hll_sketch_estimate(F.hll_union_agg("sketch").over(trailing_window))
    ).drop("sketch")


def estimate_visit_quantiles(visits: DataFrame, tree: DataFrame) -> DataFrame:
    """Return the count of closed `visits` and approximate `p50_us` and `p90_us` durations per unit, including sub-teams.

    One KLL sketch is built per unit, and only the sketches are rolled up the hierarchy.
    """
    unit_sketches = (
        visits.where(F.col("duration_us").isNotNull())
        .groupBy("unit_id")
        .agg(
            F.count("*").alias("visits"),
            F.kll_sketch_agg_bigint("duration_us", _KLL_SIZE).alias("sketch"),
        )
    )
    merged_df = roll_up(unit_sketches, tree).agg(
        *sum_columns("visits"),
        F.kll_merge_agg_bigint("sketch", _KLL_SIZE).alias("sketch"),
    )
    quantiles = F.kll_sketch_get_quantile_bigint("sketch", F.lit([0.5, 0.9]))
    return merged_df.select(
        "unit_id", "visits", quantiles[0].alias("p50_us"), quantiles[1].alias("p90_us")
    )


def estimate_delivery_lag(swipes: DataFrame) -> DataFrame:
    """Return the timestamped event count and approximate `p50_us`, `p95_us` and `p99_us` broker delivery lag per gate."""
    events = dedupe_swipes(swipes.where(F.col("ts").isNotNull())).withColumn(
        "lag", elapsed_micros("ts", "queued_at")
    )
    gate_stats = events.groupBy("gate_id").agg(
        F.count("*").alias("event_count"),
        F.percentile_approx("lag", [0.5, 0.95, 0.99], _PERCENTILE_ACCURACY).alias(
            "lags"
        ),
    )
    quantiles = [
        F.col("lags")[index].alias(name)
        for index, name in enumerate(["p50_us", "p95_us", "p99_us"])
    ]
    return gate_stats.select("gate_id", "event_count", *quantiles)


def find_heavy_hitter_badges(
    swipes: DataFrame, min_fraction: float = 0.002
) -> DataFrame:
    """Return `estimated_rows` for every badge with at least `min_fraction` of the raw rows, and none below half of that.

    A single pass builds a frequent-items sketch per task. These are merged in two stages, so no input rows are shuffled.
    """
    max_items_tracked = 1 << math.ceil(
        math.log2(_FREQUENT_ITEMS_ERROR / (min_fraction / 8))
    )
    partial_sketches = (
        swipes.where(F.col("employee_id").isNotNull())
        .select(
            "employee_id",
            F.floor(F.spark_partition_id() / _MERGE_FAN_IN).alias("merge_group"),
        )
        .groupBy("merge_group")
        .agg(
            F.count("*").alias("row_count"),
            F.call_function(
                "approx_top_k_accumulate",
                F.col("employee_id"),
                F.lit(max_items_tracked),
            ).alias("sketch"),
        )
    )
    # Group by a constant so that empty input produces no rows: Spark cannot serialise an empty sketch.
    merged_df = partial_sketches.groupBy(F.lit(True)).agg(
        *sum_columns("row_count"),
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), F.lit(max_items_tracked)
        ).alias("sketch"),
    )
    top_k = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(math.ceil(2 / min_fraction))
    )
    return (
        merged_df.select(
            "row_count", F.inline(top_k).alias("employee_id", "estimated_rows")
        )
        .where(F.col("estimated_rows") >= F.col("row_count") * min_fraction * 0.75)
        .drop("row_count")
    )
