"""Tests for swipe validation, anti-passback, visit pairing and attendance, using hand-written swipes."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta
from itertools import count, product

import pytest

from gatehouse.functions.clock import DAY, HOUR
from gatehouse.operators.access import apply_anti_passback, pair_visits, get_presence
from gatehouse.operators.attendance import daily_attendance, merge_visits_into_shifts
from gatehouse.operators.companions import compute_teammate_overlap
from gatehouse.operators.occupancy import build_occupancy_timeline
from gatehouse.plans.attendance import TEAMMATE_OVERLAP_SQL
from gatehouse.sources.tables import Tables
from tests.support.compare import assert_matches_sql
from tests.support.rows import at, make_df, collect_as_map, roster, swipe, sorted_tuples

WORKING_DAY = [
    swipe(1, "A", "1 08:00", "IN"),
    swipe(2, "A", "1 08:05", "IN"),
    swipe(3, "A", "1 08:06", "IN"),
    swipe(4, "A", "1 12:00", "OUT", gate_id=None),
    swipe(5, "A", "1 12:01", "OUT"),
    swipe(6, "A", "1 22:00", "IN"),
    swipe(7, "A", "2 06:00", "OUT"),
    swipe(8, "B", "1 09:00", "OUT"),
    swipe(9, "B", "1 09:00", "IN"),
    swipe(10, "C", "1 16:00", "IN"),
    swipe(11, "C", "2 00:00", "OUT"),
]


def log(spark, swipes, employee_ids="ABC"):
    return make_df(spark, "swipes", swipes), make_df(
        spark, "employees", roster(*employee_ids)
    )


def test_denies_repeat_entry_and_breaks_ties_by_event_id(spark):
    violations_df = apply_anti_passback(*log(spark, WORKING_DAY * 2)).where(
        "decision <> 'GRANTED'"
    )
    assert collect_as_map(violations_df, "event_id", "decision") == {
        2: "DENIED_PASSBACK",
        3: "DENIED_PASSBACK",
        5: "UNMATCHED_EXIT",
        8: "UNMATCHED_EXIT",
    }


@pytest.mark.parametrize(
    "one_badge", [False, True], ids=["own badges", "one hot badge"]
)
def test_decisions_and_visits_match_state_machine_for_all_short_sequences(
    strained, one_badge
):
    swipes = []
    expected_decisions = {}
    expected_visits = {}
    open_visits = {}
    event_ids = count(1)
    for sequence in product(["IN", "OUT"], repeat=7):
        badge = "HOT" if one_badge else "-".join(sequence)
        for direction in sequence:
            event_id = next(event_ids)
            is_inside = badge in open_visits
            swipes.append(
                swipe(
                    event_id,
                    badge,
                    at("1 08:00") + timedelta(seconds=event_id // 3),
                    direction,
                )
            )
            expected_decisions[event_id] = "GRANTED"
            if direction == "IN" and not is_inside:
                open_visits[badge], expected_visits[event_id] = event_id, None
            elif direction == "OUT" and is_inside:
                expected_visits[open_visits.pop(badge)] = event_id
            else:
                expected_decisions[event_id] = (
                    "DENIED_PASSBACK" if is_inside else "UNMATCHED_EXIT"
                )

    input_dfs = log(
        strained, swipes[::-1] + swipes[::5], {row["employee_id"] for row in swipes}
    )
    assert (
        collect_as_map(apply_anti_passback(*input_dfs), "event_id", "decision")
        == expected_decisions
    )
    assert (
        collect_as_map(pair_visits(*input_dfs), "in_event_id", "out_event_id")
        == expected_visits
    )


def test_resuming_from_presence_snapshot_matches_full_recompute(spark):
    swipes_df, employees_df = log(spark, WORKING_DAY)
    snapshot_df = get_presence(swipes_df, employees_df, at("1 08:00"))
    assert sorted_tuples(snapshot_df, "employee_id", "inside", "last_event_id") == [
        ("A", True, 1),
        ("B", False, None),
        ("C", False, None),
    ]
    resumed_df = apply_anti_passback(
        swipes_df.where("event_id > 1"), employees_df, initial=snapshot_df
    )
    full_df = apply_anti_passback(swipes_df, employees_df)
    assert (
        sorted_tuples(resumed_df, "event_id", "decision")
        == sorted_tuples(full_df, "event_id", "decision")[1:]
    )


def test_exit_with_null_gate_closes_visit(spark):
    visits_df = pair_visits(*log(spark, WORKING_DAY))
    assert sorted_tuples(visits_df, "in_event_id", "out_event_id", "out_gate_id")[
        :2
    ] == [(1, 4, None), (6, 7, "G1")]


def test_visits_split_at_midnight_and_open_visits_add_no_time(strained):
    daily_df = daily_attendance(pair_visits(*log(strained, WORKING_DAY))).drop(
        "unit_id"
    )
    assert sorted_tuples(daily_df) == [
        ("A", date(2025, 3, 1), at("1 08:00"), at("2 00:00"), 2, 0, 6 * HOUR),
        ("A", date(2025, 3, 2), at("2 00:00"), at("2 06:00"), 1, 0, 6 * HOUR),
        ("B", date(2025, 3, 1), at("1 09:00"), None, 1, 1, 0),
        ("C", date(2025, 3, 1), at("1 16:00"), at("2 00:00"), 1, 0, 8 * HOUR),
    ]


def test_daily_attendance_handles_dst_transition(strained):
    visits_df = pair_visits(
        *log(
            strained, [swipe(1, "A", "8 06:00", "IN"), swipe(2, "A", "11 05:00", "OUT")]
        )
    )
    onsite_by_date = collect_as_map(
        daily_attendance(visits_df, "America/Chicago"), "work_date", "onsite_us"
    )
    assert onsite_by_date == {
        date(2025, 3, 8): 24 * HOUR,
        date(2025, 3, 9): 23 * HOUR,
        date(2025, 3, 10): 24 * HOUR,
    }


def test_clock_reset_by_decades_produces_one_long_visit(spark):
    reset_ts = datetime(2000, 1, 1, tzinfo=UTC)
    swipes = [
        swipe(20, "A", reset_ts, "IN"),
        swipe(21, "A", "3 00:00", "OUT"),
        *WORKING_DAY[-2:],
    ]
    swipes, employees = log(spark, swipes)
    visits_df = pair_visits(swipes, employees)
    daily_onsite = sorted_tuples(
        daily_attendance(visits_df).where("employee_id = 'A'"), "onsite_us"
    )
    assert daily_onsite == [(DAY,)] * (at("3 00:00") - reset_ts).days
    assert sorted_tuples(compute_teammate_overlap(visits_df, employees)) == [
        ("A", "C", 1, 1, 8 * HOUR, at("2 00:00"))
    ]


def test_break_of_exactly_two_hours_does_not_end_shift(spark):
    timestamps = [
        "1 20:00",
        "1 23:00",
        "2 01:00",
        "2 05:00",
        "2 07:00:00.000001",
        "2 08:00",
    ]
    swipes = [
        swipe(event_id, "A", ts, ["IN", "OUT"][event_id % 2])
        for event_id, ts in enumerate(timestamps)
    ]
    shifts_df = merge_visits_into_shifts(pair_visits(*log(spark, swipes)))
    assert sorted_tuples(
        shifts_df, "shift_no", "visits", "break_us", "rest_before_us"
    ) == [
        (1, 2, 2 * HOUR, None),
        (2, 1, 0, 2 * HOUR + 1),
    ]


def test_splitting_units_into_buckets_preserves_overlaps(spark, awkward_dir):
    tables = Tables(spark, awkward_dir)
    overlaps_df = compute_teammate_overlap(
        pair_visits(tables.swipes, tables.employees), tables.employees, lane_size=2
    )
    assert assert_matches_sql(overlaps_df, awkward_dir, TEAMMATE_OVERLAP_SQL) > 0


def test_occupancy_starts_at_interval_boundary_before_first_swipe(spark):
    swipes = [
        swipe(1, "A", "1 08:01", "IN"),
        swipe(2, "B", "1 08:15", "IN"),
        swipe(3, "A", "1 08:45:01", "OUT"),
    ]
    assert sorted_tuples(
        build_occupancy_timeline(apply_anti_passback(*log(spark, swipes)))
    ) == [
        (at("1 08:00"), 0, 0),
        (at("1 08:15"), 2, 2),
        (at("1 08:30"), 2, 0),
        (at("1 08:45"), 2, 0),
        (at("1 09:00"), 1, -1),
    ]
