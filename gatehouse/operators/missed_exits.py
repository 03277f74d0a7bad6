"""Estimate exit times for stays with a missing exit swipe."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.functions.clock import (
    HOUR,
    MINUTE,
    to_local_date,
    elapsed_micros,
    add_micros,
    slot_of_day,
)
from gatehouse.functions.columns import is_true, coalesce_zero
from gatehouse.operators.skew import null_safe_left_join
from gatehouse.operators.swipes import build_badge_timeline, is_entry
from gatehouse.operators.timeline import (
    NextNonNull,
    PreviousNonNull,
    RunningMax,
    Timeline,
)
from gatehouse.sources.scratch import materialize

_DOUBLE_TAP_WINDOW = 15 * MINUTE
_SAME_SHIFT_WINDOW = 12 * HOUR
_TIME_OF_DAY_BUCKET_WIDTH = 3 * HOUR

# Grouping keys for the median durations, in priority order, and the minimum number of complete stays per group.
_GROUP_KEYS_BY_BASIS = {
    "OWN_TIME_OF_DAY": ["employee_id", "came_back", "part_of_day"],
    "OWN": ["employee_id", "came_back"],
    "EVERYONE": ["came_back", "part_of_day"],
}
_MIN_STAYS = 2

# Thresholds for flagging a badge as shared, and the minimum number of entries needed to apply them.
_MAX_DAILY_ENTRIES = 8
_MAX_OVERLAP_RATIO = 0.2
_MIN_ENTRIES = 10


def estimate_missed_exits(
    swipes: DataFrame, employees: DataFrame, max_stay_us: int = 16 * HOUR
) -> DataFrame:
    """Estimate the time of each missing exit in a visit.

    `in_event_id` identifies the visit, as in `pair_visits`. A *stay* begins with an entry (`entry_event_id` at
    `entry_ts`) and includes any double taps right after it. Its exit is missing if the next swipe is another entry, or
    if no swipe follows and the log continues for more than `max_stay_us`. One visit can contain several such stays.

    An employee who re-enters within the shift is assumed to have left one typical break before `next_entry_ts`;
    otherwise they are assumed to have worked a typical shift. Typical durations are medians over complete stays, and
    `basis` identifies the group used: `OWN_TIME_OF_DAY`, `OWN`, `EVERYONE`, or `NONE` when no median is available and
    no time is credited. A visit's corrected duration is its `duration_us` minus the sum of its `excess_us`. On a shared
    badge, a second entry belongs to another person, so its rows have basis `SHARED_BADGE`, no estimate and no excess.
    """
    stays = materialize(_build_stays(swipes, employees), "stays")
    time_to_next_entry = elapsed_micros("ts", "next_entry_ts")
    is_shared = F.col("is_shared")
    log_end = stays.agg(F.max(F.greatest("ts", "next_exit_ts"))).scalar()
    is_timed_out = F.col("next_is_entry").isNull() & (
        elapsed_micros("ts", log_end) > max_stay_us
    )
    incomplete_stays = stays.where(F.col("next_is_entry") | is_timed_out)
    complete_stays = stays.where(
        ~is_shared
        & ~F.col("next_is_entry")
        & (elapsed_micros("ts", "next_exit_ts") <= max_stay_us)
    )

    median_us = F.coalesce(*_GROUP_KEYS_BY_BASIS)
    raw_estimate = F.when(F.col("came_back"), time_to_next_entry - median_us).otherwise(
        median_us - elapsed_micros("shift_start", "ts")
    )
    estimate = F.when(
        ~is_shared, F.least(F.greatest(raw_estimate, F.lit(0)), time_to_next_entry)
    )
    basis_candidates = [
        F.when(is_shared, "SHARED_BADGE"),
        *[F.when(F.col(basis).isNotNull(), basis) for basis in _GROUP_KEYS_BY_BASIS],
    ]
    return _with_median_durations(incomplete_stays, complete_stays).select(
        "in_event_id",
        "employee_id",
        F.col("event_id").alias("entry_event_id"),
        F.col("ts").alias("entry_ts"),
        "next_entry_ts",
        add_micros("ts", estimate).alias("estimated_out_ts"),
        estimate.alias("estimated_us"),
        coalesce_zero(
            F.when(F.col("next_exit_ts").isNotNull(), time_to_next_entry - estimate)
        ).alias("excess_us"),
        F.coalesce(*basis_candidates, F.lit("NONE")).alias("basis"),
    )


def _build_stays(swipes: DataFrame, employees: DataFrame) -> DataFrame:
    """Return one row per stay with its first tap, its visit, the swipes after its last tap and a `came_back` flag."""
    entries = materialize(
        _get_entries_with_adjacent_swipes(swipes, employees), "entries"
    )
    is_visit_start = ~is_true("previous_is_entry")
    tap = F.struct("ts", "event_id", "previous_entry_ts")
    annotated_entries = (
        Timeline.of(entries, ["employee_id"], ["ts", "event_id"])
        .join(_flag_shared_badges(entries))
        .scan(
            opening=RunningMax(F.when(is_visit_start, tap)),
            first_tap=RunningMax(
                F.when(
                    is_visit_start
                    | (elapsed_micros("previous_entry_ts", "ts") > _DOUBLE_TAP_WINDOW),
                    tap,
                )
            ),
        )
    )
    next_is_double_tap = is_true(
        F.col("next_is_entry")
        & (elapsed_micros("ts", "next_entry_ts") <= _DOUBLE_TAP_WINDOW)
    )
    stays = annotated_entries.where(~next_is_double_tap).select(
        F.col("opening.event_id").alias("in_event_id"),
        "first_tap.*",
        "employee_id",
        "is_shared",
        "next_is_entry",
        "next_entry_ts",
        "next_exit_ts",
    )
    is_back_from_break = elapsed_micros("previous_entry_ts", "ts") <= _SAME_SHIFT_WINDOW
    shift_start = F.when(is_back_from_break, F.col("previous_entry_ts")).otherwise(
        F.col("ts")
    )
    return stays.withColumns(
        {
            "came_back": is_true(
                elapsed_micros("ts", "next_entry_ts") <= _SAME_SHIFT_WINDOW
            ),
            "shift_start": shift_start,
            "part_of_day": slot_of_day(shift_start, _TIME_OF_DAY_BUCKET_WIDTH),
        }
    )


def _get_entries_with_adjacent_swipes(
    swipes: DataFrame, employees: DataFrame
) -> DataFrame:
    """Return each valid entry with columns describing the previous and next swipes."""
    entry_ts = F.when(is_entry(), F.col("ts"))
    steps = {
        "previous_is_entry": PreviousNonNull(is_entry()),
        "previous_entry_ts": PreviousNonNull(entry_ts),
        "next_is_entry": NextNonNull(is_entry()),
        "next_entry_ts": NextNonNull(entry_ts),
        "next_exit_ts": NextNonNull(F.when(~is_entry(), F.col("ts"))),
    }
    annotated_swipes = build_badge_timeline(swipes, employees).distinct().scan(**steps)
    return annotated_swipes.where(is_entry()).select(
        "event_id", "employee_id", "ts", *steps
    )


def _flag_shared_badges(entries: DataFrame) -> DataFrame:
    """Flag a badge as `is_shared` if it has too many entries per day or often re-enters while still inside."""
    entry_count = F.count("*")
    entry_gap = elapsed_micros("previous_entry_ts", "ts")
    day_count = F.count_if(
        ~to_local_date("ts").eqNullSafe(to_local_date("previous_entry_ts"))
    )
    overlap_count = F.count_if(
        F.col("previous_is_entry")
        & (entry_gap > _DOUBLE_TAP_WINDOW)
        & (entry_gap <= _SAME_SHIFT_WINDOW)
    )
    exceeds_daily_limit = entry_count > _MAX_DAILY_ENTRIES * day_count
    exceeds_overlap_limit = overlap_count > _MAX_OVERLAP_RATIO * entry_count
    return entries.groupBy("employee_id").agg(
        (
            (entry_count >= _MIN_ENTRIES)
            & (exceeds_daily_limit | exceeds_overlap_limit)
        ).alias("is_shared")
    )


def _with_median_durations(
    incomplete_stays: DataFrame, complete_stays: DataFrame
) -> DataFrame:
    """Add one column per basis with the median break length if `came_back`, otherwise the median shift length."""
    break_length = elapsed_micros("next_exit_ts", "next_entry_ts")
    shift_length = elapsed_micros("shift_start", "next_exit_ts")
    duration = F.when(F.col("came_back"), break_length).otherwise(shift_length)
    median = F.when(F.count("*") >= _MIN_STAYS, F.percentile_approx(duration, 0.5))
    for basis, keys in _GROUP_KEYS_BY_BASIS.items():
        incomplete_stays = null_safe_left_join(
            incomplete_stays,
            complete_stays.groupBy(*keys).agg(median.alias(basis)),
            keys,
        )
    return incomplete_stays
