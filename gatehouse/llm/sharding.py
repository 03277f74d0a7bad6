"""Assign documents to shards with jump consistent hashing, implemented in pure Spark SQL.

The algorithm is from Lamping and Veach, "A Fast, Minimal Memory, Consistent Hash Algorithm" (2014). It needs no hash
ring or lookup table, and growing from n to n + 1 shards moves only 1 / (n + 1) of the keys, all to the new shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehouse.functions.columns import evaluate_once
from gatehouse.llm.frames import (
    hash_range_bucket,
    with_running_total,
    get_unused_column_prefix,
)
from gatehouse.llm.repeats import add_disambiguation_key

# The multiplier of the paper's 64-bit linear congruential generator.
_LCG_MULTIPLIER = 2862933555777941757
_UINT32_MODULUS = 1 << 32
# A key jumps about ln(shards) times. The probability of exceeding this limit is below 1e-50 for any shard count.
_MAX_JUMPS = 128


def jump_hash(key: Column, shards: int) -> Column:
    """Return the zero-based shard for a bigint `key`, matching other implementations given the same 64 bits."""
    if not 1 <= shards < 1 << 31:
        raise ValueError("There must be at least one shard, and fewer than 2^31")

    def jump(state: Column, _: Column) -> Column:
        high, low = _next_lcg_state(state["high"], state["low"])
        target = F.floor(
            (state["target"] + 1) * (float(1 << 31) / (F.shiftright(high, 1) + 1))
        )
        return F.when(
            state["target"] < shards,
            _build_jump_state(high, low, state["target"], target),
        ).otherwise(state)

    zero = F.lit(0).cast("bigint")
    initial_state = _build_jump_state(
        F.shiftrightunsigned(key, 32), _low_32_bits(key), zero, zero
    )
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(min(shards, _MAX_JUMPS))), initial_state, jump
    )["shard"].cast("int")


def compute_shard_id(key: str, shards: int) -> Column:
    """Return the shard id for column `key`, based only on its value cast to string. All nulls map to one shard."""
    return jump_hash(F.xxhash64(F.col(key).cast("string")), shards)


def assign_shards(
    docs: DataFrame, shards: int, key: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Add `shard`, derived from `key`, and `slot`, a contiguous zero-based row index within the shard.

    Slots follow a pseudorandom order set by `seed` that is reproducible on any cluster. Rows with duplicate or null ids
    are permuted like any others, even if identical in every column, so upsampled copies in a data mix are spread apart.
    Slots are computed over many hash ranges in parallel, so no shard or key has to fit in a single task.
    """
    order_col = get_unused_column_prefix(docs)
    sort_key = F.struct(
        F.xxhash64(F.lit(seed), "doc_id", order_col).alias("shuffled"),
        "doc_id",
        order_col,
    )
    sharded_df = add_disambiguation_key(docs.drop("slot"), order_col).withColumn(
        order_col, sort_key
    )
    sharded_df = sharded_df.withColumn(
        "shard", evaluate_once(compute_shard_id(key, shards))
    )
    range_bucket = hash_range_bucket(
        docs.sparkSession, F.col(order_col)["shuffled"], groups=shards
    )
    numbered_df = with_running_total(
        sharded_df, "slot", F.lit(1), ["shard"], range_bucket, [order_col]
    )
    return numbered_df.withColumn("slot", F.col("slot") - 1).drop(order_col)


def write_shards(
    sharded_df: DataFrame, output_dir: str, rows_per_file: int = 1_000_000
) -> None:
    """Write the output of `assign_shards` as Parquet to a new `output_dir`, partitioned by shard and sorted by slot."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(output_dir)


def _next_lcg_state(high: Column, low: Column) -> tuple[Column, Column]:
    """Return the high and low 32 bits of `state * _LCG_MULTIPLIER + 1` modulo 2^64.

    Spark raises an error on overflow, so each intermediate product is kept below 2^63.
    """
    multiplier_high = (_LCG_MULTIPLIER + _UINT32_MODULUS // 2) // _UINT32_MODULUS
    multiplier_low = _LCG_MULTIPLIER - multiplier_high * _UINT32_MODULUS
    low_product = low * multiplier_low + 1
    high_sum = (
        F.shiftright(low_product, 32)
        + _low_32_bits(high * multiplier_low)
        + _low_32_bits(low * multiplier_high)
    )
    return _low_32_bits(high_sum), _low_32_bits(low_product)


def _low_32_bits(value: Column) -> Column:
    return value.bitwiseAND(_UINT32_MODULUS - 1)


def _build_jump_state(
    high: Column, low: Column, shard: Column, target: Column
) -> Column:
    return F.struct(
        high.alias("high"),
        low.alias("low"),
        shard.alias("shard"),
        target.alias("target"),
    )
