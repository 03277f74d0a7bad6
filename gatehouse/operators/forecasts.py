"""Gate traffic and attendance forecasts. Each model is fitted on a `training` period and predicts a later one."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from gatehouse.functions.clock import (
    HOUR,
    to_local_date,
    start_of_day,
    add_micros,
    slot_of_day,
)
from gatehouse.functions.columns import coalesce_zero
from gatehouse.operators.period import Period
from gatehouse.sources.scratch import materialize

_SATURDAY = 5
_HISTORY_DAYS = 28
_SHIFT_CYCLE_DAYS = range(3, 10)
_MAX_ITERATIONS = 30
_BITMASKS_PER_TASK = 50_000


def forecast_gate_traffic(
    valid_swipes: DataFrame, training: Period, target: Period
) -> DataFrame:
    """Return `predicted` and to-date `actual` swipe counts per gate seen in `training` and UTC hour of `target`.

    A gate's hour-of-week mean is based on few samples, so it is shrunk towards the gate's pooled mean for that hour
    over all working days or all weekend days. The shrinkage is estimated per gate, as in a James-Stein estimator: each
    weekday's own mean is weighted by how far the variance between weekdays exceeds the week-to-week variance.
    """
    hours = F.explode(F.sequence(F.lit(0), F.lit(23)))
    hourly_counts = materialize(
        valid_swipes.where(F.col("gate_id").isNotNull())
        .groupBy(
            "gate_id",
            to_local_date("ts").alias("day"),
            slot_of_day("ts", HOUR).alias("hour"),
        )
        .agg(F.count("*").alias("actual")),
        "gate-hours",
    )
    training_counts = hourly_counts.where(training.holds(F.col("day")))
    weekday_counts = (
        valid_swipes.sparkSession.tvf.explode(training.days())
        .groupBy(F.weekday("col").alias("weekday"))
        .count()
    )
    observed = training_counts.groupBy(
        "gate_id", F.weekday("day").alias("weekday"), "hour"
    ).agg(
        F.sum(F.col("actual").cast("double")).alias("total"),
        F.sum(F.pow("actual", 2)).alias("squares"),
    )
    weekly_grid = (
        training_counts.select("gate_id")
        .distinct()
        .withColumn("weekday", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .join(weekday_counts.withColumnRenamed("count", "days"), "weekday", "left")
        .withColumn("hour", hours)
        .join(observed, ["gate_id", "weekday", "hour"], "left")
        .fillna(0, ["days", "total", "squares"])
    )

    days, total = F.col("days"), F.col("total")
    gate_window = W.partitionBy("gate_id")
    pool_window = W.partitionBy("gate_id", "hour", F.col("weekday") >= _SATURDAY)
    pooled_mean = F.col("pooled")
    weekday_mean = F.coalesce(F.try_divide(total, days), "pooled")
    weekly_grid = weekly_grid.repartition("gate_id").withColumns(
        {
            "pooled": coalesce_zero(
                F.try_divide(
                    F.sum(total).over(pool_window), F.sum(days).over(pool_window)
                )
            ),
            "freedom": F.when(
                days > 0, 1 - F.try_divide(days, F.sum(days).over(pool_window))
            ),
        }
    )
    residual_sum_squares = F.col("squares") - total * weekday_mean
    within_variance = F.try_divide(
        F.sum(residual_sum_squares).over(gate_window),
        F.sum(F.when(days > 0, days - 1)).over(gate_window),
    )
    between_variance = F.try_divide(
        F.sum(days * F.pow(weekday_mean - pooled_mean, 2)).over(gate_window),
        F.sum("freedom").over(gate_window),
    )
    weight = F.least(
        F.greatest(1 - F.try_divide(within_variance, between_variance), F.lit(0.0)),
        F.lit(1.0),
    )
    profile = weekly_grid.select(
        "gate_id",
        "weekday",
        "hour",
        (weight * weekday_mean + (1 - weight) * pooled_mean).alias("predicted"),
    )

    target_days = F.explode(
        F.filter(target.days(), lambda day: F.weekday(day) == F.col("weekday"))
    )
    return (
        profile.withColumn("day", target_days)
        .join(hourly_counts, ["gate_id", "day", "hour"], "left")
        .select(
            "gate_id",
            add_micros(start_of_day("day"), F.col("hour") * HOUR).alias("hour_start"),
            coalesce_zero("actual").alias("actual"),
            "predicted",
        )
    )


def forecast_attendance(
    entry_days: DataFrame, employees: DataFrame, training: Period, target: Period
) -> DataFrame:
    """Return the day-ahead attendance `probability` and the actual outcome (`came`) per employee and day of `target`.

    A single logistic regression is fitted on `training` for all employees. Features use only the employee's preceding
    four weeks: attendance rate, signs of being on leave, and the prediction of each plausible shift cycle length,
    weighted by how well that cycle fits their history.
    """
    employee_days = _with_history(
        entry_days, employees, Period(training.first, target.last)
    )
    examples = employee_days.withColumn(
        "features", array_to_vector(F.array(*_history_features()))
    )
    training_set = examples.where(training.holds(F.col("work_date"))).withColumn(
        "label", F.col("came").cast("double")
    )
    scoring_set = examples.where(target.holds(F.col("work_date")))
    if training_set.isEmpty():
        return scoring_set.select(
            "employee_id", "work_date", "came", F.lit(0.5).alias("probability")
        )
    model = LogisticRegression(regParam=1e-3, maxIter=_MAX_ITERATIONS, tol=1e-4).fit(
        training_set
    )
    probability = vector_to_array(F.col("probability"))[1].alias("probability")
    return model.transform(scoring_set).select(
        "employee_id", "work_date", "came", probability
    )


def _with_history(
    entry_days: DataFrame, employees: DataFrame, period: Period
) -> DataFrame:
    """Return `came` and the bitmasks `history` and `known` per employee and day. Bit 0 is the previous day.

    Attendance is packed into one bitmask per employee and block of days, which also covers the preceding block.
    """
    day_offset = F.datediff("work_date", period.first_day)
    block_index = F.floor(day_offset / _HISTORY_DAYS)
    bit_index = ((F.col("block") + 1) * _HISTORY_DAYS - 1 - day_offset).cast("int")
    packed = (
        entry_days.where(period.holds(F.col("work_date")))
        .withColumn("block", F.explode(F.array(block_index, block_index + 1)))
        .groupBy("employee_id", "block")
        .agg(F.bit_or(_power_of_two(bit_index)).alias("word"))
    )
    blocks = F.sequence(F.lit(0), F.floor(F.size(period.days()) / _HISTORY_DAYS))
    employee_blocks = employees.select("employee_id", F.explode(blocks).alias("block"))
    bitmasks = employee_blocks.join(packed, ["employee_id", "block"], "left")
    # The bitmask table is small but explodes about 30x below, so repartition it first for parallelism.
    bitmasks = materialize(bitmasks.fillna(0, ["word"]), "attendance-words")
    num_partitions = max(
        bitmasks.count() // _BITMASKS_PER_TASK,
        bitmasks.sparkSession.sparkContext.defaultParallelism,
    )
    bitmasks = bitmasks.repartition(num_partitions, "employee_id")
    block_days = F.slice(
        period.days(), (F.col("block") * _HISTORY_DAYS + 1).cast("int"), _HISTORY_DAYS
    )
    return bitmasks.withColumn("work_date", F.explode(block_days)).select(
        "employee_id",
        "work_date",
        (F.getbit("word", bit_index) == 1).alias("came"),
        F.call_function("shiftright", F.col("word"), bit_index + 1).alias("history"),
        (_power_of_two(F.least(day_offset, F.lit(_HISTORY_DAYS))) - 1).alias("known"),
    )


def _history_features() -> list[Column]:
    """Build a day's feature columns from the bitmasks `history` and `known` (the days covered by the log)."""
    history, known = F.col("history"), F.col("known")

    def smoothed_rate(hits: Column, day_mask: Column | int) -> Column:
        """Return the hit rate scaled from -1 (never) to 1 (always), shrunk towards 0 when few days are known."""
        known_days = known.bitwiseAND(day_mask)
        return (
            2 * F.bit_count(hits.bitwiseAND(known_days)) - F.bit_count(known_days)
        ) / (F.bit_count(known_days) + 1)

    def lag_mask(lags: list[int]) -> int:
        return sum(1 << (lag - 1) for lag in lags)

    all_lags = range(1, _HISTORY_DAYS + 1)
    is_weekend = [day >= _SATURDAY for day in range(7)]
    day_type_masks = [
        lag_mask(
            [lag for lag in all_lags if is_weekend[(day - lag) % 7] == is_weekend[day]]
        )
        for day in range(7)
    ]
    base_rate = smoothed_rate(history, known)
    features = [
        base_rate,
        smoothed_rate(history, F.lit(day_type_masks)[F.weekday("work_date")]),
        (F.weekday("work_date") >= _SATURDAY).cast("double"),
        smoothed_rate(history, lag_mask([1])),
        smoothed_rate(history, lag_mask([2, 3])),
        (
            (history.bitwiseAND(lag_mask([1, 2, 3, 4])) == 0)
            & (known >= lag_mask([1, 2, 3, 4]))
        ).cast("double"),
    ]
    for cycle_days in _SHIFT_CYCLE_DAYS:
        cycle_matches = F.bitwise_not(
            history.bitwiseXOR(F.shiftright(history, cycle_days))
        )
        cycle_fit = F.greatest(
            smoothed_rate(cycle_matches, F.shiftright(known, cycle_days)), F.lit(0.0)
        )
        features.append(
            cycle_fit
            * (
                smoothed_rate(
                    history, lag_mask(list(all_lags[cycle_days - 1 :: cycle_days]))
                )
                - base_rate
            )
        )
    return features


def _power_of_two(exponent: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), exponent)
