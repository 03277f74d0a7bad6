"""Mitigate data skew by splitting hot keys across tasks.

A shared visitor badge, a lobby gate or a service account can account for a third of a log. `HotKeySlicing` detects such
keys in a sample and splits each into contiguous ranges (slices) of a given sort order. Work is then partitioned by key
*and* slice. Sampling affects only the slice boundaries: every row is processed, and any boundaries give the same result.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from gatehouse.functions.columns import all_of, evaluate_once, coalesce_zero

SLICE_COLUMN = "_slice"

# Spark session config keys and their defaults.
MIN_HOT_KEY_ROWS = "spark.gatehouse.minHotKeyRows"
MAX_BROADCAST_BYTES = "spark.gatehouse.maxBroadcastBytes"
_DEFAULTS = {MIN_HOT_KEY_ROWS: 100_000, MAX_BROADCAST_BYTES: 64 << 20}

_MAX_HOT_KEYS = 25_000
_SLICES_PER_PARTITION = 8
_SAMPLES_PER_SLICE = 32
_SAMPLE_SEED = 1
_BYTES_PER_FIELD = 24
_BYTES_PER_BLOOM_WORD = 64


@dataclass(frozen=True)
class HotKeySlicing:
    """Slice boundaries for the hot keys of a table.

    A key is hot if it has more rows than an average shuffle partition. `cuts` has one row per hot key with its sorted
    boundaries, and is None when no key is hot. Each slice is a fixed fraction of the table, so regardless of table size
    there are at most about `_SLICES_PER_PARTITION` times `_MAX_HOT_KEYS` slices. This bound makes `cuts`, and any other
    DataFrame with one row per hot slice, safe to collect and broadcast.
    `flooded` indicates that rows with identical key and order values fill entire slices and cannot be split further.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    cuts: DataFrame | None = None
    most_cuts: int = 0
    flooded: bool = False

    @classmethod
    def measure(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> HotKeySlicing:
        """Eagerly count and sample `df`. Both passes read only the key and order columns and avoid a full shuffle."""
        no_slicing = cls(tuple(keys), tuple(order))
        spark = df.sparkSession
        row_count = df.count()
        hot_key_threshold = max(
            _get_int_conf(df, MIN_HOT_KEY_ROWS),
            row_count / min(_get_shuffle_partitions(spark), _MAX_HOT_KEYS),
        )
        if row_count <= hot_key_threshold:
            return no_slicing

        rows_per_slice = math.ceil(hot_key_threshold / _SLICES_PER_PARTITION)
        stride = min(_SAMPLES_PER_SLICE, rows_per_slice)
        hot_key_table = (
            df.sample(stride / rows_per_slice, _SAMPLE_SEED)
            .select(*keys, F.struct(*order).alias("_cut"))
            .withColumn(
                "_rank", F.row_number().over(W.partitionBy(*keys).orderBy("_cut"))
            )
            .where(F.col("_rank") % stride == 0)
            .groupBy(*keys)
            .agg(
                F.sort_array(F.collect_set("_cut")).alias("_cuts"),
                F.count("*").alias("_picks"),
            )
            .where(F.col("_picks") * rows_per_slice >= hot_key_threshold)
            .toArrow()
        )
        if not hot_key_table.num_rows:
            return no_slicing
        # Use a local table so that boundaries stay stable across task retries; a recomputed sample could differ.
        cuts = spark.createDataFrame(hot_key_table.drop_columns("_picks"))
        cut_counts = pc.list_value_length(hot_key_table["_cuts"])
        has_duplicate_cuts = pc.any(
            pc.less(cut_counts, hot_key_table["_picks"])
        ).as_py()
        return cls(
            no_slicing.keys,
            no_slicing.order,
            cuts,
            pc.max(cut_counts).as_py(),
            has_duplicate_cuts,
        )

    @property
    def partition(self) -> list[str]:
        """The partition columns for joins, aggregations and windows."""
        return [*self.keys] if self.cuts is None else [*self.keys, SLICE_COLUMN]

    def assign(self, df: DataFrame) -> DataFrame:
        """Assign each row a slice id by binary search over the boundaries: 0 for regular keys, from 1 for hot keys."""
        if self.cuts is None:
            return df
        is_hot = F.col("_cuts").isNotNull()
        sort_key = F.col("_position")
        slice_id = F.col(SLICE_COLUMN)
        df = null_safe_left_join(df, F.broadcast(self.cuts), self.keys)
        df = df.withColumns(
            {
                SLICE_COLUMN: is_hot.cast("int"),
                "_position": F.when(is_hot, F.struct(*self.order)),
            }
        )
        for power in reversed(range(self.most_cuts.bit_length())):
            candidate_id = slice_id + (1 << power)
            df = df.withColumn(
                SLICE_COLUMN,
                F.when(
                    F.get("_cuts", candidate_id - 2) <= sort_key, candidate_id
                ).otherwise(slice_id),
            )
        return df.drop("_cuts", "_position").withColumn(
            SLICE_COLUMN, evaluate_once(slice_id)
        )

    def replicate(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate the rows of hot keys once per slice, so that `lookup_df` can be joined on `partition`."""
        if self.cuts is None:
            return lookup_df
        slice_counts = self.cuts.select(
            *self.keys, (F.size("_cuts") + 1).alias("_slices")
        )
        slice_ids = F.coalesce(F.sequence(F.lit(1), "_slices"), F.array(F.lit(0)))
        return (
            null_safe_left_join(lookup_df, F.broadcast(slice_counts), self.keys)
            .withColumn(SLICE_COLUMN, F.explode(slice_ids))
            .drop("_slices")
        )


def null_safe_left_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join `lookup_df` on `keys` using null-safe equality.

    Also use this to join an aggregate back to rows with a hot key. A plain join would reuse the aggregate's
    partitioning, and adaptive query execution splits a skewed join only if both sides come directly from a shuffle.
    """
    right_keys = {key: f"_their_{key}" for key in keys}
    join_condition = all_of(
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    )
    return df.join(
        lookup_df.withColumnsRenamed(right_keys), join_condition, "left"
    ).drop(*right_keys.values())


def skew_aware_join(
    df: DataFrame, lookup_df: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Join a possibly skewed `df` to a `lookup_df` with few rows per key. `how` must only preserve or filter `df` rows.

    `lookup_df` is broadcast if its estimated size is small enough. Otherwise only its hot-key rows are broadcast, and
    the other keys use a shuffle join. A streaming `df` cannot be sampled and falls back to a plain join in that case,
    so streaming jobs call this per micro-batch.
    """
    if _fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), keys, how)
    cuts = None if df.isStreaming else HotKeySlicing.measure(df, keys, order=keys).cuts
    if cuts is None:
        return df.join(lookup_df, keys, how)
    hot_keys = F.broadcast(cuts.select(*keys, F.lit(True).alias("_is_hot")))
    flagged_df = null_safe_left_join(df, hot_keys, keys)
    hot_joined_df = flagged_df.where("_is_hot").join(
        F.broadcast(lookup_df.join(hot_keys, keys, "left_semi")), keys, how
    )
    return (
        flagged_df.where(F.col("_is_hot").isNull())
        .join(lookup_df, keys, how)
        .unionByName(hot_joined_df)
        .drop("_is_hot")
    )


class BloomFilterSplit(NamedTuple):
    """Rows that may have a match in the lookup table (`candidates`) and rows that definitely do not (`rest`)."""

    candidates: DataFrame
    rest: DataFrame


def split_by_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> BloomFilterSplit:
    """Split `df` without shuffling it, so that only the candidates need to be joined to `lookup_df` on `keys`.

    The keys of `lookup_df` are broadcast as a Bloom filter capped at `MAX_BROADCAST_BYTES`. A table too large for the
    cap produces more false positives, but there are never false negatives.
    """
    num_words = max(
        1,
        min(
            lookup_df.count(),
            _get_int_conf(lookup_df, MAX_BROADCAST_BYTES) // _BYTES_PER_BLOOM_WORD,
        ),
    )
    key_hash = F.xxhash64(*[F.col(key).cast(df.schema[key].dataType) for key in keys])

    def bit_mask(offset: int) -> Column:
        bit_index = F.shiftright("_digest", offset).bitwiseAND(63).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)

    word_index = F.pmod(F.shiftright("_digest", 12), F.lit(num_words))
    mask = bit_mask(0).bitwiseOR(bit_mask(6))
    bloom_filter = (
        lookup_df.select(key_hash.alias("_digest"))
        .groupBy(word_index.alias("_word"))
        .agg(F.bit_or(mask).alias("_bits"))
    )
    probed_df = df.withColumn("_digest", key_hash).join(
        F.broadcast(bloom_filter), word_index == F.col("_word"), "left"
    )
    may_match = coalesce_zero("_bits").bitwiseAND(mask) == mask
    return BloomFilterSplit(
        *(
            probed_df.where(condition).select(*df.columns)
            for condition in (may_match, ~may_match)
        )
    )


def _get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before adaptive coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def _fits_broadcast(df: DataFrame) -> bool:
    row_bytes = sum(
        coalesce_zero(F.octet_length(F.col(name).cast("string"))) + _BYTES_PER_FIELD
        for name in df.columns
    )
    return df.agg(coalesce_zero(F.sum(row_bytes))).first()[0] <= _get_int_conf(
        df, MAX_BROADCAST_BYTES
    )


def _get_int_conf(df: DataFrame, conf_key: str) -> int:
    return int(df.sparkSession.conf.get(conf_key, str(_DEFAULTS[conf_key])))
