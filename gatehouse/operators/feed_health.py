"""Reader and feed health metrics from the raw log. Invalid swipes are included; duplicates are counted once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from gatehouse.functions.clock import (
    HOUR,
    MINUTE,
    QUARTER_HOUR,
    time_bucket_index,
    to_local_date,
    elapsed_micros,
    floor_time,
)
from gatehouse.functions.columns import sum_columns
from gatehouse.operators.skew import skew_aware_join
from gatehouse.operators.swipes import (
    deduplicate_with_counts,
    dedupe_swipes,
    validate_swipes,
)
from gatehouse.sources.scratch import materialize


def compute_feed_quality(
    swipes: DataFrame, employees: DataFrame, late_threshold_us: int = 10 * MINUTE
) -> DataFrame:
    """Count events, and how many were `redelivered`, `invalid`, `late` or `ahead` of the broker's clock.

    `grain` is the aggregation level of each row: `gate_day`, `gate`, `day` (UTC date of `queued_at`) or `all`.
    """
    lag = elapsed_micros("ts", "queued_at")
    events = deduplicate_with_counts(
        validate_swipes(swipes, employees).select(
            "event_id",
            "gate_id",
            to_local_date("queued_at").alias("log_date"),
            F.col("reject_reason").isNotNull().alias("invalid"),
            (lag > late_threshold_us).alias("late"),
            (lag < 0).alias("ahead"),
        )
    )
    quality_flags = ("invalid", "late", "ahead")
    # Pre-aggregate to the finest grain so the cube expands gate-day rows rather than individual events.
    gate_days = events.groupBy("gate_id", "log_date").agg(
        F.count("*").alias("event_count"),
        F.sum(F.col("copies") - 1).alias("redelivered"),
        *[F.count_if(name).alias(name) for name in quality_flags],
    )
    grain = F.get(
        F.lit(["gate_day", "gate", "day", "all"]), F.grouping_id().cast("int")
    ).alias("grain")
    measures = ("event_count", "redelivered", *quality_flags)
    report = gate_days.cube("gate_id", "log_date").agg(grain, *sum_columns(*measures))
    return report.select("grain", "gate_id", "log_date", *measures)


def find_gate_silences(
    swipes: DataFrame, gap_threshold_us: int = 3 * HOUR
) -> DataFrame:
    """Return gaps longer than `gap_threshold_us` microseconds in which the broker received no events from a gate.

    `held_back` counts swipes made during the gap and delivered after it; a positive count means the reader was offline
    rather than the door unused. No such gap fits inside a time bucket as wide as the threshold, so the window function
    only needs the first and last arrival of each bucket.
    """
    gate_swipes = swipes.where(F.col("gate_id").isNotNull())
    buckets = gate_swipes.groupBy(
        "gate_id", time_bucket_index("queued_at", gap_threshold_us).alias("cell")
    ).agg(F.min("queued_at").alias("silent_to"), F.max("queued_at").alias("last_heard"))
    previous_arrival = F.lag("last_heard").over(
        W.partitionBy("gate_id").orderBy("cell")
    )
    gaps = materialize(
        buckets.select("gate_id", previous_arrival.alias("silent_from"), "silent_to")
        .withColumn("silence_us", elapsed_micros("silent_from", "silent_to"))
        .where(F.col("silence_us") > gap_threshold_us),
        "silences",
    )
    covered_buckets = F.explode(
        F.sequence(
            time_bucket_index("silent_from", gap_threshold_us),
            time_bucket_index("silent_to", gap_threshold_us),
        )
    )
    bucketed_swipes = gate_swipes.where(F.col("ts").isNotNull()).withColumn(
        "cell", time_bucket_index("ts", gap_threshold_us)
    )
    delayed_counts = (
        skew_aware_join(
            bucketed_swipes,
            gaps.withColumn("cell", covered_buckets),
            ["gate_id", "cell"],
            "inner",
        )
        .where(
            (F.col("silent_from") < F.col("ts")) & (F.col("ts") < F.col("silent_to"))
        )
        .where(F.col("queued_at") >= F.col("silent_to"))
        .groupBy("gate_id", "silent_from")
        .agg(F.count_distinct("event_id").alias("held_back"))
    )
    return gaps.join(delayed_counts, ["gate_id", "silent_from"], "left").fillna(
        0, ["held_back"]
    )


def compute_door_latency(
    swipes: DataFrame, target_ms: int = 50, window_us: int = QUARTER_HOUR
) -> DataFrame:
    """Compute responses `measured`, those that `missed` the target, and the exact `p95_ms` per `queued_at` window.

    The percentile is computed from a histogram with one row per distinct latency, which avoids sorting the swipes.
    """
    window_spec = W.partitionBy("window_start")
    histogram = (
        dedupe_swipes(swipes.where(F.col("latency_ms").isNotNull()))
        .groupBy(floor_time("queued_at", window_us).alias("window_start"), "latency_ms")
        .agg(F.count("*").alias("answers"))
        .withColumn(
            "no_slower", F.sum("answers").over(window_spec.orderBy("latency_ms"))
        )
        .withColumn("measured", F.sum("answers").over(window_spec))
    )
    missed_count = F.sum(
        F.when(F.col("latency_ms") >= target_ms, F.col("answers")).otherwise(0)
    )
    return histogram.groupBy("window_start", "measured").agg(
        missed_count.alias("missed"),
        (missed_count / F.col("measured")).alias("missed_share"),
        F.min(
            F.when(
                F.col("no_slower") * 100 >= F.col("measured") * 95, F.col("latency_ms")
            )
        ).alias("p95_ms"),
        F.max("latency_ms").alias("max_ms"),
    )
