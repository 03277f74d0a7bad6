"""Tests that skew handling splits hot keys into slices without changing results."""

from __future__ import annotations

from itertools import accumulate, groupby
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gatehouse.operators.components import connected_components
from gatehouse.operators.ranking import add_row_numbers, get_top_n
from gatehouse.operators.skew import MIN_HOT_KEY_ROWS, HotKeySlicing, skew_aware_join
from gatehouse.operators.timeline import (
    NextNonNull,
    PreviousNonNull,
    RunningMax,
    RunningSum,
    Timeline,
)
from gatehouse.session import temporary_settings
from tests.support.rows import collect_as_map, sorted_tuples

NUM_ROWS = 60_000
MANY_FIXED_PARTITIONS = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def make_skewed_log(spark):
    """Build a log in which a third of the rows share one key and timestamp, simulating a stuck clock."""
    is_hot = F.col("id") % 3 == 0
    key = F.when(is_hot, -1).otherwise(F.col("id") % 5_000)
    event_time = F.when(is_hot, 0).otherwise(F.col("id"))
    return spark.range(NUM_ROWS).select(
        "id", key.alias("key"), event_time.alias("clock")
    )


def max_group_size(df, *group_cols):
    return df.groupBy(*group_cols).count().agg(F.max("count")).first()[0]


def max_partition_size(df):
    return max_group_size(df.withColumn("task", F.spark_partition_id()), "task")


def test_unskewed_table_is_not_sliced(spark):
    with temporary_settings(spark, {MIN_HOT_KEY_ROWS: "100"}):
        assert (
            HotKeySlicing.measure(
                make_skewed_log(spark).where("key >= 0"), ["key"], ["clock", "id"]
            ).cuts
            is None
        )


def test_hot_key_is_split_into_balanced_slices(strained):
    log_df = make_skewed_log(strained)
    slicing = HotKeySlicing.measure(log_df, ["key"], ["clock", "id"])
    assert sorted_tuples(slicing.cuts, "key") == [(-1,)]
    assert not slicing.flooded
    assert max_group_size(slicing.assign(log_df), *slicing.partition) < NUM_ROWS / 16


def test_hot_key_is_spread_across_tasks_when_input_is_partitioned_by_key(strained):
    with temporary_settings(strained, MANY_FIXED_PARTITIONS):
        log_df = make_skewed_log(strained).repartition("key")
        keys_df = strained.range(-1, 5_000).toDF("key")
        result_df = (
            Timeline.of(log_df, ["key"], ["clock", "id"])
            .join(keys_df)
            .scan(before=PreviousNonNull(F.col("id")))
        )
        assert max_partition_size(result_df.where("before IS NOT NULL")) < NUM_ROWS / 10


def test_heavily_duplicated_rows_are_detected_and_deduplicated(strained):
    log_df = make_skewed_log(strained).withColumn(
        "id", F.when(F.col("key") >= 0, F.col("id")).otherwise(0)
    )
    timeline = Timeline.of(log_df, ["key"], ["clock", "id"]).distinct()
    assert timeline.slicing.flooded
    assert sorted_tuples(
        timeline.scan(number=RunningSum(F.lit(1))).where("key < 0"), "number"
    ) == [(1,)]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
@pytest.mark.parametrize("hot_key", [-1, None])
def test_skew_aware_join_spreads_hot_key_when_lookup_is_too_large_to_broadcast(
    strained, how, hot_key
):
    with temporary_settings(strained, MANY_FIXED_PARTITIONS):
        log_df = (
            make_skewed_log(strained).repartition(16, "id").replace(-1, hot_key, "key")
        )
        lookup_df = strained.range(-1, 4_000).selectExpr("id AS key", "id * 2 AS value")
        joined_df = skew_aware_join(log_df, lookup_df, ["key"], how)
        assert sorted_tuples(joined_df) == sorted_tuples(
            log_df.join(lookup_df, "key", how)
        )
        assert max_partition_size(joined_df) < NUM_ROWS / 10


def test_heavily_duplicated_rows_are_preserved_by_default(strained):
    log_df = make_skewed_log(strained).withColumn(
        "id", F.when(F.col("key") >= 0, F.col("id")).otherwise(0)
    )
    numbered_df = Timeline.of(log_df, ["key"], ["clock", "id"]).scan(
        number=RunningSum(F.lit(1))
    )
    assert sorted_tuples(numbered_df.where("key < 0"), "number") == [
        (i + 1,) for i in range(NUM_ROWS // 3)
    ]


@pytest.mark.parametrize("min_hot_key_rows", [1, 25, 10_000])
def test_scan_operations_match_python_reference(spark, min_hot_key_rows):
    rng = Random(min_hot_key_rows)
    values = [None] * 12 + [-3, 1, 4, 9]
    keys = ["hot"] * 18 + [None, ""] * 9 + [f"k{i}" for i in range(9)]
    rows = [(rng.choice(keys), i // 4, i, rng.choice(values)) for i in range(400)]
    expected = []
    for _, group in groupby(
        sorted(rows, key=lambda row: (str(row[0]), row[1:3])), key=lambda row: row[0]
    ):
        ids, group_values = zip(*[row[2:] for row in group], strict=True)
        for index, total in enumerate(accumulate(value or 0 for value in group_values)):
            prefix_values = [value for value in group_values[: index + 1] if value]
            prev_value = next(filter(None, reversed(group_values[:index])), None)
            next_value = next(filter(None, group_values[index + 1 :]), None)
            expected.append(
                (
                    ids[index],
                    prev_value,
                    next_value,
                    total,
                    max(prefix_values, default=None),
                )
            )

    rows_with_duplicates = rows + rng.choices(rows, k=100)
    df = spark.createDataFrame(
        pa.table(
            list(zip(*rows_with_duplicates, strict=True)),
            ["key", "clock", "id", "value"],
        )
    )
    value = F.col("value")
    with temporary_settings(
        spark,
        {MIN_HOT_KEY_ROWS: str(min_hot_key_rows), "spark.sql.shuffle.partitions": "64"},
    ):
        result_df = (
            Timeline.of(df, ["key"], ["clock", "id"])
            .distinct()
            .scan(
                before=PreviousNonNull(value),
                after=NextNonNull(value),
                total=RunningSum(value),
                highest=RunningMax(value),
            )
        )
        assert sorted_tuples(
            result_df, "id", "before", "after", "total", "highest"
        ) == sorted(expected)


@pytest.mark.parametrize(
    "order",
    [["text"], ["-text"], ["-flag", "ts"], ["-ts"], ["-number", "flag"]],
    ids=",".join,
)
def test_sliced_row_numbers_match_global_sort(strained, order):
    rng = Random(3)
    columns = {
        "text": (pa.string(), ["", "a", "ab", "a\x00", "B", "é", "\uffee", "😀"]),
        "flag": (pa.bool_(), [True, False]),
        "ts": (pa.timestamp("us", "UTC"), [-1, 0, 1]),
        "number": (pa.int64(), [-(2**63), 0, 2**63 - 1]),
    }
    data = {
        name: pa.array(rng.choices([*choices, None], k=200), dtype)
        for name, (dtype, choices) in columns.items()
    }
    df = strained.createDataFrame(pa.table({"id": range(200), **data}))
    order = [*order, "id"]
    assert collect_as_map(add_row_numbers(df, order), "row_no", "id") == collect_as_map(
        get_top_n(df, order, 200), "row_no", "id"
    )


def test_connected_components_on_chain_star_and_ring_graphs(spark):
    chain = Random(5).sample(range(300), 300)
    spokes = range(1_000, 1_200)
    ring = range(2_000, 2_007)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *[(1_200, spoke) for spoke in spokes],
    ]
    edges += [
        *zip(ring, [*ring[1:], ring[0]], strict=True),
        (2_001, 2_000),
        (3_000, 3_000),
    ]
    edges_df = spark.createDataFrame(
        pa.table(list(zip(*edges, strict=True)), ["a", "b"])
    )
    expected = (
        dict.fromkeys(chain, 0)
        | dict.fromkeys([*spokes, 1_200], 1_000)
        | dict.fromkeys(ring, 2_000)
    )
    assert (
        collect_as_map(connected_components(edges_df, "a", "b"), "node", "component")
        == expected
    )
