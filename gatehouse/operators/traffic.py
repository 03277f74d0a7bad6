"""Door traffic: windowed counts, peaks, weekly profiles, gate-to-gate flows and repeated taps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from gatehouse.functions.clock import (
    DAY,
    QUARTER_HOUR,
    SECOND,
    to_local_date,
    elapsed_micros,
    slot_of_day,
)
from gatehouse.functions.columns import coalesce_zero, sum_columns
from gatehouse.operators.period import Period
from gatehouse.operators.sessions import sessionize
from gatehouse.operators.skew import null_safe_left_join
from gatehouse.operators.swipes import is_entry
from gatehouse.operators.timeline import NextNonNull, PreviousNonNull, Timeline
from gatehouse.sources.scratch import materialize


def aggregate_traffic_windows(
    valid_swipes: DataFrame, keys: Sequence[str] = (), window_us: int = QUARTER_HOUR
) -> DataFrame:
    """Count `entries` and `exits` per `keys` and `window_start` in a batch or stream of valid, deduplicated swipes.

    Uses tumbling windows of `window_us` microseconds, aligned to UTC.
    """
    counts = valid_swipes.groupBy(
        *keys, F.window("ts", f"{window_us} microseconds")
    ).agg(
        F.count_if(is_entry()).alias("entries"), F.count_if(~is_entry()).alias("exits")
    )
    return counts.select(
        *keys, F.col("window.start").alias("window_start"), "entries", "exits"
    )


def aggregate_sliding_windows(
    panes: DataFrame, keys: Sequence[str], window_us: int, slide_us: int
) -> DataFrame:
    """Roll up tumbling windows of `slide_us` into sliding windows of `window_us`, summing all non-key columns."""
    if window_us % slide_us:
        raise ValueError("A window must be a whole number of slides long")
    count_cols = [name for name in panes.columns if name not in (*keys, "window_start")]
    windows = panes.groupBy(
        *keys,
        F.window(
            "window_start", f"{window_us} microseconds", f"{slide_us} microseconds"
        ),
    )
    return windows.agg(*sum_columns(*count_cols)).select(
        *keys, F.col("window.start").alias("window_start"), *count_cols
    )


def passage_count() -> Column:
    """Return the sum of a traffic window's entries and exits."""
    return F.col("entries") + F.col("exits")


def rank_within_day(traffic: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add each window's `day_rank` (busiest first, earliest on ties) and `day_share` of the UTC day's swipes."""
    day_window = W.partitionBy(*keys, "day")
    return (
        traffic.withColumn("day", to_local_date("window_start"))
        .withColumn(
            "day_rank",
            F.row_number().over(
                day_window.orderBy(passage_count().desc(), "window_start")
            ),
        )
        .withColumn(
            "day_share", passage_count() / F.sum(passage_count()).over(day_window)
        )
        .drop("day")
    )


def find_traffic_peaks(
    traffic: DataFrame, keys: Sequence[str] = (), top_n: int = 3
) -> DataFrame:
    """Return the `top_n` busiest windows per `keys` and UTC day, which indicate shift changes."""
    return rank_within_day(traffic, keys).where(F.col("day_rank") <= top_n)


def build_weekly_profile(
    traffic: DataFrame, period: Period, window_us: int = QUARTER_HOUR
) -> DataFrame:
    """Compute mean and max traffic per weekday (1 is Monday) and time slot. Days in `period` without traffic count as zero."""
    day = to_local_date("window_start")
    slot_totals = (
        traffic.where(period.holds(day))
        .groupBy(
            (F.weekday(day) + 1).alias("weekday_no"),
            slot_of_day("window_start", window_us).alias("slot_no"),
        )
        .agg(
            *sum_columns("entries", "exits"), F.max(passage_count()).alias("max_swipes")
        )
    )
    slot_grid = (
        traffic.sparkSession.tvf.explode(period.days())
        .groupBy((F.weekday("col") + 1).alias("weekday_no"))
        .agg(F.count("*").cast("int").alias("day_count"))
        .withColumn(
            "slot_no", F.explode(F.sequence(F.lit(0), F.lit(DAY // window_us - 1)))
        )
    )
    return slot_grid.join(slot_totals, ["weekday_no", "slot_no"], "left").select(
        "weekday_no",
        "slot_no",
        "day_count",
        (coalesce_zero("entries") / F.col("day_count")).alias("mean_entries"),
        (coalesce_zero("exits") / F.col("day_count")).alias("mean_exits"),
        coalesce_zero("max_swipes").alias("max_swipes"),
    )


def compute_gate_flows(visits: DataFrame) -> DataFrame:
    """Aggregate closed visits per entry and exit gate: count, distinct employees, mean duration and entry gate share."""
    route_keys = ["in_gate_id", "out_gate_id"]
    closed_visits = visits.where(F.col("out_ts").isNotNull())
    per_employee = closed_visits.groupBy("employee_id", *route_keys).agg(
        F.count("*").alias("visits"), *sum_columns("duration_us")
    )
    total_seconds = (
        F.sum(F.col("duration_us").cast("decimal(28, 0)")).cast("double") / SECOND
    )
    measures = [
        *sum_columns("visits"),
        F.count("*").alias("people"),
        (total_seconds / F.sum("visits")).alias("mean_duration_s"),
    ]
    flows = materialize(per_employee.groupBy(*route_keys).agg(*measures), "flows")
    # Aggregate and join because a window would be skewed: a main entrance has a flow to every gate.
    entry_totals = flows.groupBy("in_gate_id").agg(F.sum("visits").alias("entered"))
    entry_share = (F.col("visits") / F.col("entered")).alias("entry_share")
    return null_safe_left_join(flows, entry_totals, ["in_gate_id"]).select(
        *flows.columns, entry_share
    )


def find_repeated_taps(
    valid_swipes: DataFrame, max_gap_us: int, min_taps: int
) -> DataFrame:
    """Find runs of at least `min_taps` swipes per badge and gate, each within `max_gap_us` microseconds of the previous one.

    `valid_swipes` may contain duplicates. Most swipes are isolated and are filtered out before sessionization.
    """
    if min_taps < 2:
        raise ValueError("A run has at least two taps")
    keys = ["employee_id", "gate_id"]
    timeline = (
        Timeline.of(valid_swipes, keys, ["ts", "event_id"])
        .distinct()
        .where(F.col("gate_id").isNotNull())
    )
    with_neighbors = timeline.scan(
        before=PreviousNonNull(F.col("ts")), after=NextNonNull(F.col("ts"))
    )
    candidates = with_neighbors.where(
        (elapsed_micros("before", "ts") <= max_gap_us)
        | (elapsed_micros("ts", "after") <= max_gap_us)
    )
    sessions = sessionize(
        candidates,
        keys,
        "ts",
        "ts",
        max_gap_us,
        taps=F.lit(1),
        entries=is_entry().cast("int"),
    )
    return sessions.where(F.col("taps") >= min_taps).select(
        *keys, "first_ts", "last_ts", "taps", "entries"
    )
