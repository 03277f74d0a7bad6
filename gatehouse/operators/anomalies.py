"""Anomaly scoring of daily badge usage against employee and team baselines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from gatehouse.functions.clock import (
    DAY,
    HOUR,
    to_local_date,
    elapsed_micros,
    floor_time,
    slot_of_day,
)
from gatehouse.functions.columns import coalesce_zero
from gatehouse.operators.access import headcount_delta, is_violation
from gatehouse.operators.skew import null_safe_left_join
from gatehouse.sources.scratch import materialize

_TEAM_PRIOR_DAYS = 3
_DAY_COLUMNS = (
    "employee_id",
    "unit_id",
    "work_date",
    "swipe_count",
    "violations",
    "onsite_hours",
)
_HOURS = range(DAY // HOUR)


def compute_anomaly_scores(decisions: DataFrame) -> DataFrame:
    """Score each employee's UTC days with swipes by their deviation from the employee and unit baselines.

    `hour_score` and `gate_score` are the negative log-probability, in nats, of the day's least likely hour and gate.
    `length_score` and `violation_score` are z-scores of the time on site (two-sided) and the violation count
    (positive only). `score` is their sum and `main_reason` names the largest. The employee baseline is leave-one-out,
    so an outlier cannot mask itself, and is smoothed with a unit-level prior to handle employees with little history.
    """
    employee_days = materialize(_aggregate_employee_days(decisions), "badge-days")
    baselines = materialize(_compute_baselines(employee_days), "badge-habits")

    scores = {
        "hour_score": F.log(1 / _min_hour_probability()),
        "gate_score": coalesce_zero(F.log(1 / _min_gate_probability())),
        "length_score": F.abs(_z_score("onsite_hours")),
        "violation_score": F.greatest(_z_score("violations"), F.lit(0.0)),
    }
    reasons = [
        F.struct(
            F.col(name).alias("score"),
            F.lit(name.removesuffix("_score").upper()).alias("reason"),
        )
        for name in scores
    ]
    return (
        employee_days.join(baselines.drop("unit_id"), "employee_id")
        .join(
            _compute_gate_probabilities(employee_days, baselines), "employee_id", "left"
        )
        .select(*_DAY_COLUMNS, *[value.alias(name) for name, value in scores.items()])
        .withColumns(
            {
                "score": sum(map(F.col, scores)),
                "main_reason": F.greatest(*reasons)["reason"],
            }
        )
    )


def _aggregate_employee_days(decisions: DataFrame) -> DataFrame:
    """Aggregate swipe and violation counts, the `hours` and `gates` used, and hours on site per employee and day.

    An open visit is counted until midnight.
    """
    micros_to_midnight = DAY - elapsed_micros(floor_time("ts", DAY), "ts")
    inside_at_day_start = F.sum("change").over(
        W.partitionBy("employee_id").orderBy("work_date")
    ) - F.col("change")
    return (
        decisions.groupBy(
            "employee_id", "unit_id", to_local_date("ts").alias("work_date")
        )
        .agg(
            F.count("*").alias("swipe_count"),
            F.count_if(is_violation()).alias("violations"),
            F.sum(headcount_delta()).alias("change"),
            F.sum(headcount_delta() * micros_to_midnight).alias("gained_us"),
            F.collect_set(slot_of_day("ts", HOUR).cast("tinyint")).alias("hours"),
            F.collect_set("gate_id").alias("gates"),
        )
        .withColumn(
            "onsite_hours", (inside_at_day_start * DAY + F.col("gained_us")) / HOUR
        )
        .drop("change", "gained_us")
    )


def _compute_baselines(employee_days: DataFrame) -> DataFrame:
    """Return `own` and `team` structs per employee, holding the day count and each metric's sum and sum of squares.

    The `hours` field of each struct is a histogram: the number of days with a swipe in each hour of the day.
    """
    moments = {"days": F.lit(1)}
    for metric in ("onsite_hours", "violations"):
        moments |= {metric: F.col(metric), f"{metric}_squared": F.pow(metric, 2)}
    own_hours = F.array(
        *[
            F.count_if(F.array_contains("hours", F.lit(hour).cast("tinyint")))
            for hour in _HOURS
        ]
    )
    own_stats = F.struct(
        *[F.sum(value).alias(name) for name, value in moments.items()],
        own_hours.alias("hours"),
    )
    baselines = employee_days.groupBy("employee_id", "unit_id").agg(
        own_stats.alias("own")
    )
    team_hours = F.array(*[F.sum(F.col("own.hours")[hour]) for hour in _HOURS])
    team_stats = F.struct(
        *[F.sum(F.col("own")[name]).alias(name) for name in moments],
        team_hours.alias("hours"),
    )
    return null_safe_left_join(
        baselines,
        baselines.groupBy("unit_id").agg(team_stats.alias("team")),
        ["unit_id"],
    )


def _smoothed_mean(leave_one_out_total: Column, team_total: Column) -> Column:
    """Return the employee's leave-one-out mean, smoothed with the team mean weighted as `_TEAM_PRIOR_DAYS` days."""
    team_mean = team_total / F.col("team.days")
    return (leave_one_out_total + _TEAM_PRIOR_DAYS * team_mean) / (
        F.col("own.days") - 1 + _TEAM_PRIOR_DAYS
    )


def _z_score(metric: str) -> Column:
    """Return the day's z-score for `metric`. Adding 1 to the variance keeps it stable for low-variance employees."""
    observed = F.col(metric)
    own_stats = F.col("own")
    team_stats = F.col("team")
    squared_field = f"{metric}_squared"
    mean = _smoothed_mean(own_stats[metric] - observed, team_stats[metric])
    mean_square = _smoothed_mean(
        own_stats[squared_field] - F.pow(observed, 2), team_stats[squared_field]
    )
    return (observed - mean) / F.sqrt(
        F.greatest(mean_square - mean * mean, F.lit(0.0)) + 1
    )


def _min_hour_probability() -> Column:
    """Return the employee's lowest daily usage probability among the day's hours."""
    own_hours = F.col("own.hours")
    team_hours = F.col("team.hours")
    return F.array_min(
        F.transform(
            "hours", lambda hour: _smoothed_mean(own_hours[hour] - 1, team_hours[hour])
        )
    )


def _min_gate_probability() -> Column:
    """Return the lowest usage probability among the day's gates, or null if none. Cost is linear in the gate count."""
    # array_intersect preserves the order of its first argument.
    rarest_gate = F.get(F.array_intersect("known_gates", "gates"), 0)
    return F.get(
        "gate_chances", F.array_position("known_gates", rarest_gate).cast("int") - 1
    )


def _compute_gate_probabilities(
    employee_days: DataFrame, baselines: DataFrame
) -> DataFrame:
    """Return each employee's `known_gates`, rarest first, and their daily usage probabilities in `gate_chances`."""
    gate_days = employee_days.select(
        "employee_id", "unit_id", F.explode("gates").alias("gate_id")
    )
    own_counts = materialize(
        gate_days.groupBy(*gate_days.columns).agg(F.count("*").alias("uses")),
        "badge-gates",
    )
    team_counts = own_counts.groupBy("unit_id", "gate_id").agg(
        F.sum("uses").alias("team_uses")
    )
    probability = _smoothed_mean(F.col("uses") - 1, F.col("team_uses")).alias("chance")
    return (
        null_safe_left_join(own_counts, team_counts, ["unit_id", "gate_id"])
        .join(baselines.drop("unit_id"), "employee_id")
        .groupBy("employee_id")
        .agg(
            F.sort_array(F.collect_list(F.struct(probability, "gate_id"))).alias(
                "ranked"
            )
        )
        .withColumns(
            {
                "known_gates": F.col("ranked.gate_id"),
                "gate_chances": F.col("ranked.chance"),
            }
        )
        .drop("ranked")
    )
