"""Co-occurrence analysis: employees who pass gates together, and on-site overlap between teammates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehouse.functions.clock import (
    SECOND,
    time_bucket_index,
    to_local_date,
    elapsed_micros,
    add_micros,
)
from gatehouse.operators.components import connected_components
from gatehouse.operators.skew import null_safe_left_join, skew_aware_join
from gatehouse.operators.swipes import filter_valid_deliveries
from gatehouse.operators.timeline import PreviousNonNull, Timeline
from gatehouse.sources.scratch import materialize

_BITS_PER_DURATION_CLASS = 3
_MAX_BIN_WIDTH_BITS = 62


def find_close_followers(
    swipes: DataFrame,
    employees: DataFrame,
    max_gap_us: int = 5 * SECOND,
    min_days: int = 5,
) -> DataFrame:
    """Return employee pairs with joint passages on at least `min_days` UTC days.

    A joint passage is two consecutive swipes at the same gate and direction, at most `max_gap_us` microseconds apart.
    `employee_a` is the smaller id; `a_first` counts the `passages` in which that employee swiped first.
    """
    gate_swipes = filter_valid_deliveries(swipes, employees).where(
        F.col("gate_id").isNotNull()
    )
    timeline = Timeline.of(
        gate_swipes, ["gate_id", "direction"], ["ts", "event_id"], like=swipes
    ).distinct()
    joint_passages = timeline.scan(
        leader=PreviousNonNull(F.col("employee_id")),
        leader_ts=PreviousNonNull(F.col("ts")),
    ).where(
        (F.col("leader") != F.col("employee_id"))
        & (elapsed_micros("leader_ts", "ts") <= max_gap_us)
    )
    id_cols = ("leader", "employee_id")
    pair_key = [
        F.least(*id_cols).alias("employee_a"),
        F.greatest(*id_cols).alias("employee_b"),
    ]
    pairs = joint_passages.groupBy(*pair_key).agg(
        F.count("*").alias("passages"),
        F.count_distinct(to_local_date("ts")).alias("day_count"),
        F.count_if(F.col("leader") < F.col("employee_id")).alias("a_first"),
    )
    return pairs.where(F.col("day_count") >= min_days)


def find_companion_clusters(pairs: DataFrame) -> DataFrame:
    """Return each employee in `pairs` with their connected component, its size and their degree (`links`)."""
    pairs = materialize(pairs.select("employee_a", "employee_b"), "companions")
    members = connected_components(pairs, "employee_a", "employee_b").toDF(
        "employee_id", "cluster_id"
    )
    cluster_sizes = members.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_size")
    )
    endpoints = pairs.select(
        F.explode(F.array("employee_a", "employee_b")).alias("employee_id")
    )
    degrees = endpoints.groupBy("employee_id").agg(F.count("*").alias("links"))
    enriched = null_safe_left_join(
        members.join(degrees, "employee_id"), cluster_sizes, ["cluster_id"]
    )
    return enriched.select("employee_id", "cluster_id", "cluster_size", "links")


def compute_teammate_overlap(
    visits: DataFrame, employees: DataFrame, lane_size: int = 128
) -> DataFrame:
    """Compute `meetings`, `overlap_us` and `last_together` per same-unit employee pair with overlapping closed visits.

    Two visits overlap if one starts during the other, so this is a binned range join of start times to intervals.
    Each visit is assigned to time bins slightly wider than its duration. A bin then holds only a few visits per
    employee, whether they last seconds or years, which keeps candidate pairs proportional to the true overlaps.
    Large units are salted into buckets (`lane`) of about `lane_size` employees to spread their work across tasks.
    """
    eligible_visits = visits.where(
        F.col("unit_id").isNotNull() & (F.col("duration_us") > 0)
    )
    with_bin_width = eligible_visits.withColumn(
        "width", _bin_width(F.col("duration_us"))
    )
    intervals = materialize(
        with_bin_width.select(
            "unit_id", "employee_id", "in_event_id", "in_ts", "out_ts", "width"
        ),
        "stays",
    )
    unit_sizes = employees.groupBy("unit_id").count().where(F.col("count") > 1)
    unit_bucketing = (
        intervals.groupBy("unit_id")
        .agg(F.collect_set("width").alias("widths"))
        .join(
            unit_sizes.select(
                "unit_id", F.ceil(F.col("count") / lane_size).alias("lanes")
            ),
            "unit_id",
        )
    )
    intervals = skew_aware_join(
        intervals, materialize(unit_bucketing, "team-layout"), ["unit_id"], "inner"
    )

    width = F.col("width")
    binned_intervals = intervals.select(
        "unit_id",
        "width",
        F.pmod(F.xxhash64("employee_id"), "lanes").alias("lane"),
        F.explode(
            F.sequence(
                time_bucket_index("in_ts", width),
                time_bucket_index(add_micros("out_ts", -1), width),
            )
        ).alias("cell"),
        F.col("employee_id").alias("host"),
        F.col("in_ts").alias("host_in"),
        F.col("out_ts").alias("host_out"),
    )
    arrivals = (
        intervals.withColumn("width", F.explode("widths"))
        .withColumn("lane", F.explode(F.sequence(F.lit(0), F.col("lanes") - 1)))
        .select(
            "unit_id",
            "width",
            "lane",
            time_bucket_index("in_ts", width).alias("cell"),
            "employee_id",
            "in_ts",
            "out_ts",
        )
    )

    starts_later = (F.col("host_in") < F.col("in_ts")) | (
        (F.col("host_in") == F.col("in_ts")) & (F.col("host") < F.col("employee_id"))
    )
    # Force a sort-merge join: both sides grow with the log and the join is many-to-many.
    candidates = arrivals.join(
        binned_intervals.hint("merge"), ["unit_id", "width", "lane", "cell"]
    )
    overlap_end = F.least("out_ts", "host_out")
    return (
        candidates.where(starts_later & (F.col("in_ts") < F.col("host_out")))
        .groupBy(
            F.least("host", "employee_id").alias("employee_a"),
            F.greatest("host", "employee_id").alias("employee_b"),
            "unit_id",
        )
        .agg(
            F.count("*").alias("meetings"),
            F.sum(elapsed_micros("in_ts", overlap_end)).alias("overlap_us"),
            F.max(overlap_end).alias("last_together"),
        )
    )


def _bin_width(duration: Column) -> Column:
    """Return the smallest power of eight that is at least `duration`."""
    bits = (
        F.ceil(F.log2(duration) / _BITS_PER_DURATION_CLASS) * _BITS_PER_DURATION_CLASS
    )
    return F.pow(2, F.least(bits, F.lit(_MAX_BIN_WIDTH_BITS))).cast("long")
