"""Tests for the ML models, evaluated on held-out data."""

from __future__ import annotations

from datetime import timedelta
from itertools import count
from pathlib import Path
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F

from gatehouse.functions.clock import HOUR, MINUTE
from gatehouse.operators import anomalies, missed_exits, shift_patterns
from gatehouse.operators.access import apply_anti_passback, pair_visits
from gatehouse.operators.swipes import get_valid_swipes
from gatehouse.plans import models
from gatehouse.plans.shared_sql import CALENDAR_CTE, VALID_SWIPES_CTE
from gatehouse.sources.tables import Tables
from tests.support.compare import assert_matches_sql, run_sql
from tests.support.rows import (
    at,
    make_df,
    collect_as_map,
    records,
    roster,
    swipe,
    sorted_tuples,
    write_tables,
)

TRAIN_TEST_SPLIT_CTE = f"""WITH {VALID_SWIPES_CTE}, {CALENDAR_CTE},
days AS (SELECT work_date, work_date > max(work_date) OVER () - 7 AS held_out FROM calendar)"""

GATE_HOURS_SQL = f"""{TRAIN_TEST_SPLIT_CTE},
gates AS (SELECT DISTINCT gate_id FROM valid JOIN days ON ts::DATE = work_date WHERE NOT held_out AND gate_id NOTNULL),
hours AS (SELECT work_date::TIMESTAMPTZ + to_hours(unnest(range(24))) AS hour_start FROM days WHERE held_out)
SELECT g.gate_id, hour_start,
    (SELECT count(*) FROM valid WHERE gate_id = g.gate_id AND date_trunc('hour', ts) = hour_start) AS actual,
    (SELECT count(*) FROM valid WHERE gate_id = g.gate_id AND date_trunc('hour', ts) = hour_start - INTERVAL 7 DAYS)
        AS naive
FROM gates g, hours ORDER BY 1, 2"""

EMPLOYEE_DAYS_SQL = f"""{TRAIN_TEST_SPLIT_CTE}
SELECT e.employee_id, work_date,
    EXISTS (FROM valid WHERE employee_id = e.employee_id AND ts::DATE = work_date AND direction = 'IN') AS came,
    held_out
FROM employees e, days"""

PROFILES_SQL = f"""WITH {VALID_SWIPES_CTE} SELECT employee_id, list(hour(ts)) AS hours FROM valid WHERE direction = 'IN'
GROUP BY 1 HAVING count(*) >= 5 ORDER BY 1"""


@pytest.fixture(params=["sf0.001", "sf0.01"])
def data_dir(request, sample_dir):
    return str(Path(sample_dir).with_name(request.param))


def make_workday_swipes(
    employee_id, days, start="08:00", hours=8, ids=count(1), **kwargs
):
    entry_times = [at(f"{day} {start}") for day in days]
    events = [
        (ts + timedelta(hours=hours * is_exit), ["IN", "OUT"][is_exit])
        for ts in entry_times
        for is_exit in (0, 1)
    ]
    return [
        swipe(next(ids), employee_id, ts, direction, **kwargs)
        for ts, direction in events
    ]


def test_gate_forecast_beats_seasonal_naive_baseline(spark, data_dir):
    forecast_df = models.gate_traffic_forecast(spark, data_dir)
    assert_matches_sql(
        forecast_df.drop("predicted"),
        data_dir,
        f"SELECT * EXCLUDE (naive) FROM ({GATE_HOURS_SQL})",
    )
    result = forecast_df.toArrow().to_pandas()
    reference = run_sql(data_dir, GATE_HOURS_SQL).to_pandas()
    assert (result.predicted >= 0).all()
    assert ((result.predicted - result.actual) ** 2).sum() <= 0.7 * (
        (reference.naive - reference.actual) ** 2
    ).sum()


def test_attendance_forecast_beats_base_rate(spark, data_dir):
    forecast_df = models.attendance_forecast(spark, data_dir)
    sql = f"SELECT * EXCLUDE (held_out) FROM ({EMPLOYEE_DAYS_SQL}) WHERE held_out"
    assert_matches_sql(forecast_df.drop("probability"), data_dir, sql)
    result = forecast_df.toArrow().to_pandas()
    reference = run_sql(data_dir, EMPLOYEE_DAYS_SQL).to_pandas()
    base_rate = reference.came[~reference.held_out].mean()
    assert result.probability.between(0, 1).all()
    assert ((result.probability - result.came) ** 2).mean() <= 0.65 * (
        (base_rate - result.came) ** 2
    ).mean()


def test_shift_pattern_clusters_are_compact_and_converged(spark, data_dir):
    result = (
        models.shift_pattern_clusters(spark, data_dir)
        .orderBy("employee_id")
        .toArrow()
        .to_pandas()
    )
    reference = run_sql(data_dir, PROFILES_SQL).to_pandas()
    assert list(result.employee_id) == list(reference.employee_id)
    assert list(result.entries) == list(map(len, reference.hours))
    assert set(result.cluster_no) == {0, 1, 2, 3}

    profiles = np.array(
        [np.bincount(hours, minlength=24) / len(hours) for hours in reference.hours]
    )
    centroids = np.array(
        [
            profiles[result.cluster_no == cluster_no].mean(axis=0)
            for cluster_no in range(4)
        ]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        result.distance, distances[np.arange(len(result)), result.cluster_no], atol=1e-9
    )
    assert (distances.argmin(axis=1) == result.cluster_no).mean() >= 0.99
    assert (result.distance**2).sum() <= 0.4 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


def test_shift_patterns_do_not_depend_on_row_order(spark, awkward_dir):
    tables = Tables(spark, awkward_dir)
    valid_df = get_valid_swipes(tables.swipes, tables.employees)
    original_df, reordered_df = map(
        shift_patterns.shift_patterns,
        (valid_df, valid_df.repartition(5).orderBy(F.desc("ts"))),
    )
    assert collect_as_map(original_df, "employee_id", "cluster_no") == collect_as_map(
        reordered_df, "employee_id", "cluster_no"
    )


@pytest.mark.parametrize("sizes", [[1], [3, 2], [200, 200, 1, 1]])
def test_cluster_count_matches_distinct_profiles_up_to_four(spark, sizes):
    shift_starts = [
        (f"P{group}-{member}", f"0{group}:00")
        for group, size in enumerate(sizes)
        for member in range(size)
    ]
    swipes = [
        row
        for employee_id, start in shift_starts
        for row in make_workday_swipes(employee_id, range(1, 6), start)
    ]
    patterns_df = shift_patterns.shift_patterns(make_df(spark, "swipes", swipes))
    assert sorted_tuples(patterns_df.select("cluster_no", "distance").distinct()) == [
        (i, 0) for i in range(len(sizes))
    ]


def test_held_out_exit_estimates_beat_median_duration_baseline(spark, sample_dir):
    tables = Tables(spark, sample_dir)
    sql = f"""WITH {VALID_SWIPES_CTE}
        SELECT event_id, lead(event_id) OVER w AS exit_id, epoch_us(lead(ts) OVER w) - epoch_us(ts) AS stay FROM valid
        WINDOW w AS (PARTITION BY employee_id ORDER BY ts, event_id)
        QUALIFY [direction, lead(direction) OVER w, lead(direction, 2) OVER w] = ['IN', 'OUT', 'IN']
            AND lag(direction, 1, 'OUT') OVER w = 'OUT' AND stay BETWEEN {HOUR} AND {16 * HOUR} AND event_id % 20 = 0
            AND employee_id NOT LIKE 'V%'"""
    held_out = run_sql(sample_dir, sql).to_pydict()
    remaining_df = tables.swipes.where(~F.col("event_id").isin(held_out["exit_id"]))

    true_durations = dict(zip(held_out["event_id"], held_out["stay"], strict=True))
    estimates_df = missed_exits.estimate_missed_exits(remaining_df, tables.employees)
    estimates = collect_as_map(estimates_df, "entry_event_id", "estimated_us")
    errors = [
        abs(estimates[entry_id] - duration)
        for entry_id, duration in true_durations.items()
    ]
    median_duration = median(true_durations.values())
    assert median(errors) < 15 * MINUTE
    assert np.mean(errors) < 0.35 * np.mean(
        [abs(duration - median_duration) for duration in true_durations.values()]
    )


def test_missed_exits_are_estimated_from_history_and_exclude_double_taps(strained):
    swipes = make_workday_swipes("A", [1, 2, 3, 5]) + make_workday_swipes("B", [6])
    swipes += [
        swipe(-1, "A", "4 08:00", "IN"),
        swipe(-2, "A", "5 07:59", "IN"),
        swipe(-3, "B", "1 23:00", "IN"),
    ]
    swipes += [swipe(-4, "C", "2 08:30", "IN"), swipe(-5, "A", "6 08:00", "IN")]
    employees_df = make_df(strained, "employees", roster("A", "B", "C"))
    estimates_df = missed_exits.estimate_missed_exits(
        make_df(strained, "swipes", swipes), employees_df
    )
    assert sorted_tuples(
        estimates_df, "in_event_id", "estimated_out_ts", "excess_us", "basis"
    ) == [
        (-4, at("2 16:30"), 0, "EVERYONE"),
        (-3, at("1 23:00"), 105 * HOUR, "NONE"),
        (-1, at("4 16:00"), 16 * HOUR - MINUTE, "OWN_TIME_OF_DAY"),
    ]


def test_estimates_join_to_visits_and_correct_durations_except_for_shared_badges(
    strained,
):
    # Employee A double-taps on day 4 and has no exit swipe on days 4 and 5.
    swipes = make_workday_swipes("A", [1, 2, 3, 6]) + [
        swipe(-1, "A", "4 08:00", "IN"),
        swipe(-2, "A", "4 08:01", "IN"),
    ]
    swipes += [swipe(-3, "A", "5 08:00", "IN"), swipe(-4, "LOBBY", "1 23:00", "OUT")]
    swipes += [swipe(-hour, "LOBBY", f"1 {hour}:00", "IN") for hour in range(10, 22)]
    input_dfs = make_df(strained, "swipes", swipes), make_df(
        strained, "employees", roster("A", "LOBBY")
    )
    estimates_df = missed_exits.estimate_missed_exits(*input_dfs)

    personal_df = estimates_df.where("employee_id = 'A'")
    shared_df = estimates_df.where("employee_id = 'LOBBY'")
    assert sorted_tuples(
        personal_df, "in_event_id", "entry_event_id", "estimated_us"
    ) == [(-1, -3, 8 * HOUR), (-1, -1, 8 * HOUR)]
    assert (
        sorted_tuples(shared_df, "in_event_id", "basis", "estimated_us")
        == [(-10, "SHARED_BADGE", None)] * 11
    )
    excess_df = estimates_df.groupBy("in_event_id").agg(
        F.sum("excess_us").alias("excess_us")
    )
    visits_df = excess_df.join(pair_visits(*input_dfs), "in_event_id", "left")
    corrected_df = visits_df.withColumn(
        "hours", (F.col("duration_us") - F.col("excess_us")) / HOUR
    )
    assert collect_as_map(corrected_df, "in_event_id", "hours") == {-1: 24, -10: 13}


def test_injected_anomalies_score_highest_with_expected_reasons(spark):
    employee_ids = ["HOUR", "GATE", "LENGTH", "VIOLATION", "STEADY"]
    swipes = [
        row
        for employee_id in employee_ids
        for row in make_workday_swipes(employee_id, range(1, 20))
    ]
    swipes += make_workday_swipes("NIGHT", range(1, 20), "01:00", gate_id="DOCK")
    swipes += make_workday_swipes("HOUR", [20], "03:00") + make_workday_swipes(
        "GATE", [20], gate_id="VAULT"
    )
    swipes += make_workday_swipes("LENGTH", [20], hours=0.5) + make_workday_swipes(
        "VIOLATION", [20] * 4
    )
    employees_df = make_df(
        spark, "employees", roster(*employee_ids, "NIGHT", unit_id=None)
    )
    scores_df = anomalies.compute_anomaly_scores(
        apply_anti_passback(make_df(spark, "swipes", swipes), employees_df)
    )

    ranked_days = sorted(records(scores_df), key=lambda day: -day["score"])
    assert {
        (day["employee_id"], day["work_date"].day, day["main_reason"])
        for day in ranked_days[:4]
    } == {(employee_id, 20, employee_id) for employee_id in employee_ids[:4]}
    assert ranked_days[3]["score"] > 5 * ranked_days[4]["score"]


def test_every_employee_day_gets_a_finite_score(strained, awkward_dir):
    scores_df = models.badge_anomaly_scores(strained, awkward_dir)
    sql = f"WITH {VALID_SWIPES_CTE} SELECT employee_id, ts::DATE AS work_date, count(*) AS swipe_count FROM valid GROUP BY 1, 2"
    finite_df = scores_df.where(F.col("score").between(0, 1e6))
    assert_matches_sql(
        finite_df.select("employee_id", "work_date", "swipe_count"), awkward_dir, sql
    )


@pytest.mark.parametrize(
    "query",
    [
        models.shift_pattern_clusters,
        models.gate_traffic_forecast,
        models.attendance_forecast,
        models.missed_exit_estimates,
        models.badge_anomaly_scores,
    ],
)
def test_empty_input_returns_empty_result(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()


@pytest.mark.parametrize(("days", "gate_hours"), [(2, 0), (8, 168)])
def test_forecasts_handle_little_or_no_training_data(spark, tmp_path, days, gate_hours):
    source_dir = write_tables(
        tmp_path,
        swipes=make_workday_swipes("A", range(1, days + 1)),
        employees=roster("A"),
    )
    assert (
        models.gate_traffic_forecast(spark, source_dir)
        .where("predicted BETWEEN 0 AND 1")
        .count()
        == gate_hours
    )
    assert models.attendance_forecast(spark, source_dir).where(
        "probability BETWEEN 0 AND 1"
    ).count() == min(days, 7)
