"""Compute occupancy over time.

Each granted swipe changes the headcount by one, so occupancy is a running sum. Swipes with the same timestamp are
applied together, and people count as inside until they swipe out.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from gatehouse.functions.clock import (
    DAY,
    QUARTER_HOUR,
    time_bucket_index,
    to_local_date,
    elapsed_micros,
    start_of_day,
    add_micros,
)
from gatehouse.functions.columns import coalesce_zero
from gatehouse.operators.access import apply_anti_passback, headcount_delta
from gatehouse.operators.hierarchy import with_ancestors
from gatehouse.operators.ranking import scan_in_order
from gatehouse.operators.skew import HotKeySlicing
from gatehouse.operators.timeline import NextNonNull, RunningSum, Timeline
from gatehouse.sources.scratch import materialize

_UNIT_DAY_KEY = ["unit_id", "work_date"]
_MOVES_PER_CHUNK = 1024
# Each move uses about 100 bytes during the sort.
_MOVES_PER_TASK = 500_000


def build_occupancy_timeline(
    decisions: DataFrame, interval_us: int = QUARTER_HOUR
) -> DataFrame:
    """Return `inside` and `net_change` at each multiple of `interval_us` (`at_ts`), from before the first swipe to the last."""
    ceil_bucket = time_bucket_index(
        add_micros("ts", interval_us - 1), interval_us
    ).alias("mark")
    bucket_totals = decisions.groupBy(ceil_bucket).agg(
        F.sum(headcount_delta()).alias("change"), F.min("ts").alias("first_ts")
    )
    buckets = materialize(bucket_totals, "occupancy")
    running_totals = scan_in_order(
        buckets,
        ["mark"],
        level=RunningSum(F.col("change")),
        row_no=RunningSum(F.lit(1)),
        next=NextNonNull(F.col("mark")),
    )

    # Forward-fill occupancy up to the next bucket with swipes. The first row also emits the empty bucket before it.
    fill_start = F.when(
        F.col("row_no") == 1, time_bucket_index("first_ts", interval_us)
    ).otherwise(F.col("mark"))
    fill_end = F.coalesce(F.col("next") - 1, "mark")
    return running_totals.withColumn(
        "at", F.explode(F.sequence(fill_start, fill_end))
    ).select(
        F.timestamp_micros(F.col("at") * interval_us).alias("at_ts"),
        F.when(F.col("at") >= F.col("mark"), F.col("level"))
        .otherwise(0)
        .alias("inside"),
        F.when(F.col("at") == F.col("mark"), F.col("change"))
        .otherwise(0)
        .alias("net_change"),
    )


def compute_peak_occupancy(
    swipes: DataFrame, employees: DataFrame, tree: DataFrame
) -> DataFrame:
    """Return `peak_inside` and its earliest time, `peak_at`, per unit (including sub-teams) and UTC day with swipes.

    Peaks are not additive across the hierarchy, so each unit needs a running sum over its whole subtree. The sum
    restarts at zero each day and is then offset by the occupancy carried over from earlier days. Swipes are encoded as
    integers and rolled up in arrays rather than as one row per ancestor. Only hot unit-day keys, such as the root's,
    use individual rows so that they can be sliced.
    """
    unit_day = _UNIT_DAY_KEY
    order = ["ts", "change", "event_id"]
    change = F.col("change")
    # Attach ancestors to the roster so that the swipe log is never joined by unit.
    decisions = apply_anti_passback(swipes, with_ancestors(employees, tree)).withColumn(
        "change", headcount_delta()
    )
    moves = materialize(
        decisions.select("unit_id", "ancestors", *order), "moves"
    ).withColumn("work_date", to_local_date("ts"))
    exploded_moves, packed_moves = (
        df.withColumn("unit_id", F.explode("ancestors"))
        for df in (moves, _pack_moves(moves))
    )
    # Exits sort before entries at the same timestamp, so the running sum never overshoots the true occupancy.
    slicing = HotKeySlicing.measure(exploded_moves, unit_day, order)
    num_partitions = _estimate_sort_partitions(moves)
    if slicing.cuts is None:
        running_totals = _unpack_with_running_totals(packed_moves, num_partitions)
    else:
        hot_keys = F.broadcast(slicing.cuts.select(*unit_day))
        hot_timeline = Timeline(
            slicing.assign(exploded_moves.join(hot_keys, unit_day, "left_semi")),
            slicing,
        )
        running_totals = _unpack_with_running_totals(
            packed_moves.join(hot_keys, unit_day, "left_anti"), num_partitions
        )
        running_totals = running_totals.union(
            hot_timeline.scan(gain=RunningSum(change)).select(*running_totals.columns)
        )

    day_start = start_of_day("work_date")
    # Rank by highest gain, then earliest time, using a single number so that Spark can use a hash aggregate.
    peak_sort_key = F.col("gain").cast("decimal(19, 0)") * DAY - elapsed_micros(
        day_start, "ts"
    )
    daily_stats = running_totals.groupBy(*unit_day).agg(
        F.max(F.when(change > 0, F.col("gain"))).alias("best_gain"),
        F.max_by("ts", F.when(change > 0, peak_sort_key)).alias("best_at"),
        F.sum(F.when(F.col("ts") == day_start, change).otherwise(0)).alias(
            "opening_gain"
        ),
        F.sum(change).alias("net"),
    )
    carryover = F.sum("net").over(
        W.partitionBy("unit_id").orderBy("work_date")
    ) - F.col("net")
    return daily_stats.select(
        *unit_day,
        (carryover + F.greatest("opening_gain", "best_gain")).alias("peak_inside"),
        F.when(F.col("best_gain") > F.col("opening_gain"), F.col("best_at"))
        .otherwise(day_start)
        .alias("peak_at"),
    )


def _pack_moves(moves: DataFrame) -> DataFrame:
    """Pack each unit's own moves per day into arrays, encoded as twice the time of day plus one for an entry."""
    numbered_moves = Timeline.of(moves, _UNIT_DAY_KEY, ["event_id"]).scan(
        move_no=RunningSum(F.lit(1))
    )
    change = F.col("change")
    chunk_id = F.floor(F.col("move_no") / _MOVES_PER_CHUNK)
    encoded_move = F.when(
        change != 0,
        elapsed_micros(start_of_day("work_date"), "ts") * 2 + (change > 0).cast("int"),
    )
    return numbered_moves.groupBy(*_UNIT_DAY_KEY, "ancestors", chunk_id).agg(
        F.collect_list(encoded_move).alias("codes")
    )


def _estimate_sort_partitions(moves: DataFrame) -> int:
    """Return a partition count based on one row per move and ancestor, since Spark would only see the packed size."""
    exploded_count = moves.agg(coalesce_zero(F.sum(F.size("ancestors")))).first()[0]
    return max(
        int(moves.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(exploded_count / _MOVES_PER_TASK),
    )


def _unpack_with_running_totals(
    packed_moves: DataFrame, num_partitions: int
) -> DataFrame:
    """Decode each move's `ts` and `change` and add `gain`, the running sum per unit and day. Empty arrays add zero."""
    encoded_move = F.col("code")
    moves = packed_moves.repartition(num_partitions, *_UNIT_DAY_KEY).select(
        *_UNIT_DAY_KEY, F.explode_outer("codes").alias("code")
    )
    change = coalesce_zero(encoded_move % 2 * 2 - 1)
    running_total = F.sum(change).over(
        W.partitionBy(*_UNIT_DAY_KEY)
        .orderBy(encoded_move)
        .rowsBetween(W.unboundedPreceding, W.currentRow)
    )
    ts = add_micros(start_of_day("work_date"), F.shiftright(encoded_move, 1))
    return moves.select(
        *_UNIT_DAY_KEY,
        ts.alias("ts"),
        change.alias("change"),
        running_total.alias("gain"),
    )
