"""Tests for sketch estimates and the audit sample, compared with exact results."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from gatehouse.operators.audit import sample_decisions
from gatehouse.operators.sketches import (
    find_heavy_hitter_badges,
    estimate_rolling_gate_users,
)
from gatehouse.plans.access import audit_sample
from gatehouse.plans.feed import approx_delivery_lag, approx_heavy_badges
from gatehouse.plans.shared_sql import DECISIONS_CTE, VALID_SWIPES_CTE
from gatehouse.plans.traffic import approx_rolling_gate_users
from tests.support.compare import run_sql
from tests.support.rows import collect_as_map, records, sorted_tuples


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_exact_values(data_dir, sql):
    """Run a SQL query and return its last column, keyed by a tuple of the other columns."""
    rows = [tuple(row.values()) for row in run_sql(data_dir, sql).to_pylist()]
    return {row[:-1]: row[-1] for row in rows}


def assert_quantiles(estimates, sorted_values, quantiles, rank_error):
    assert {(key,) for key, *_ in estimates} == set(sorted_values)
    for key, count, *quantile_estimates in estimates:
        values = sorted_values[key,]
        assert count == len(values)
        assert quantile_estimates == sorted(quantile_estimates)
        for quantile, estimate in zip(quantiles, quantile_estimates, strict=True):
            min_rank = max(math.floor((quantile - rank_error) * count), 1)
            max_rank = min(math.ceil((quantile + rank_error) * count), count)
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_delivery_lag_rank_error_is_within_half_a_percent(spark, data_dir):
    sql = """SELECT gate_id, list_sort(list(epoch_us(queued_at) - epoch_us(ts)))
        FROM (SELECT DISTINCT * FROM swipes WHERE ts IS NOT NULL) GROUP BY 1"""
    assert_quantiles(
        sorted_tuples(approx_delivery_lag(spark, data_dir)),
        query_exact_values(data_dir, sql),
        [0.5, 0.95, 0.99],
        0.005,
    )


def test_rolling_gate_users_are_within_five_percent(spark, data_dir):
    sql = f"""WITH {VALID_SWIPES_CTE}, days AS (SELECT gate_id, ts::DATE AS work_date, count(*) AS total FROM valid GROUP BY ALL)
        SELECT gate_id, work_date, total, count(DISTINCT employee_id)
        FROM days JOIN valid USING (gate_id) WHERE ts::DATE BETWEEN work_date - 6 AND work_date GROUP BY ALL"""
    exact_counts = query_exact_values(data_dir, sql)
    estimates = {
        row[:-1]: row[-1]
        for row in sorted_tuples(approx_rolling_gate_users(spark, data_dir))
    }
    assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_rolling_gate_users_are_accurate_at_high_cardinality(spark):
    day = F.col("id") % 10
    valid_df = spark.range(500_000).select(
        F.lit("G").alias("gate_id"),
        F.timestamp_seconds(day * 86_400).alias("ts"),
        F.hex("id").alias("employee_id"),
    )
    estimates = list(
        collect_as_map(
            estimate_rolling_gate_users(valid_df), "work_date", "people"
        ).values()
    )
    assert estimates == pytest.approx(
        [50_000 * min(days, 7) for days in range(1, 11)], rel=0.05
    )


def assert_heavy_hitters(estimates, counts):
    total = sum(counts.values())
    assert {badge for badge, count in counts.items() if count >= 0.002 * total} <= set(
        estimates
    )
    for badge, estimate in estimates.items():
        assert counts[badge] >= 0.001 * total
        assert abs(estimate - counts[badge]) <= 0.001 * total


def test_heavy_hitters_include_all_frequent_badges_and_no_rare_ones(spark, data_dir):
    counts = query_exact_values(
        data_dir,
        "SELECT employee_id, count(*) FROM swipes WHERE employee_id IS NOT NULL GROUP BY 1",
    )
    estimates = collect_as_map(
        approx_heavy_badges(spark, data_dir), "employee_id", "estimated_rows"
    )
    assert_heavy_hitters(
        estimates, {badge: count for (badge,), count in counts.items()}
    )


def test_heavy_hitters_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    badge = (
        F.when(row_id % 500 == 0, "just enough")
        .when(row_id % 1_100 == 1, "too few")
        .when(row_id < 9_000, "early")
    )
    swipes_df = spark.range(400_000).select(
        badge.otherwise(F.hex(row_id)).alias("employee_id")
    )
    counts = Counter(swipes_df.toArrow()["employee_id"].to_pylist())
    assert_heavy_hitters(
        collect_as_map(
            find_heavy_hitter_badges(swipes_df), "employee_id", "estimated_rows"
        ),
        counts,
    )


def test_audit_sample_draws_up_to_ten_swipes_per_stratum(spark, data_dir):
    strata = query_exact_values(
        data_dir,
        f"WITH {DECISIONS_CTE} SELECT gate_id, decision, list(event_id) FROM decided GROUP BY 1, 2",
    )
    samples_by_stratum = defaultdict(list)
    for row in records(audit_sample(spark, data_dir)):
        samples_by_stratum[row["gate_id"], row["decision"]].append(row)
    assert set(samples_by_stratum) == set(strata)
    for stratum, sample in samples_by_stratum.items():
        size = len(strata[stratum])
        assert sorted(row["pick_no"] for row in sample) == list(
            range(1, min(size, 10) + 1)
        )
        assert len({row["event_id"] for row in sample} & set(strata[stratum])) == len(
            sample
        )
        assert {(row["stratum_size"], row["weight"]) for row in sample} == {
            (size, size / len(sample))
        }


def test_audit_sample_is_uniform_and_independent_of_row_order(spark):
    decisions_df = spark.range(40_000).selectExpr(
        "id event_id", "string(id DIV 40) gate_id", "'GRANTED' decision"
    )
    sample = sorted_tuples(sample_decisions(decisions_df, 10), "event_id", "pick_no")
    assert sample == sorted_tuples(
        sample_decisions(decisions_df.orderBy(F.desc("event_id")), 10),
        "event_id",
        "pick_no",
    )
    position_counts = Counter(event_id % 40 for event_id, _ in sample)
    assert list(position_counts.values()) == pytest.approx([250] * 40, abs=55)
