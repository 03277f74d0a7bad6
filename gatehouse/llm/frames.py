"""Shared DataFrame helpers for the corpus operators, implemented in plain Spark SQL."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from gatehouse.functions.columns import ColumnOrName, all_of, coalesce_zero
from gatehouse.functions.rows import deduplicate_by_key
from gatehouse.session import temporary_settings
from gatehouse.sources.scratch import Materializer, short_lived_scratch

ROW_KEY = ["doc_id", "text_hash"]

_BUCKETS_PER_PARTITION = 8
_RUNTIME_SPARK_CONF = {
    # Once a step is materialized to a table, its shuffle files are no longer needed.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def row_key_columns() -> dict[str, Column]:
    """Return the `ROW_KEY` expressions. The hash only distinguishes rows with the same id but different texts."""
    return {"doc_id": F.col("doc_id").cast("bigint"), "text_hash": F.xxhash64("text")}


def text_bytes() -> Column:
    """Return the `text` column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col("text").cast("string").cast("binary"), F.lit(b"")).alias(
        "text"
    )


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column to its key in the mapping, for use in `select`."""
    return [column.alias(name) for name, column in columns.items()]


def get_unused_column_prefix(df: DataFrame) -> str:
    """Return a prefix that no column name in `df` starts with."""
    prefix = "_spare_"
    while any(column.lower().startswith(prefix) for column in df.columns):
        prefix += "_"
    return prefix


def join_annotations(
    df: DataFrame, annotations_df: DataFrame, join_keys: Mapping[str, Column]
) -> DataFrame:
    """Left join the non-key columns of `annotations_df`, which must have one row per key. Unmatched rows get nulls.

    `join_keys` maps the key columns of `annotations_df` to expressions over `df`. The join is null-safe.
    """
    prefix = get_unused_column_prefix(df)
    left_keys = {f"{prefix}own_{name}": expr for name, expr in join_keys.items()}
    right_df = annotations_df.toDF(*[prefix + name for name in annotations_df.columns])
    join_condition = all_of(
        F.col(left_key).eqNullSafe(F.col(prefix + name))
        for left_key, name in zip(left_keys, join_keys, strict=True)
    )
    annotation_columns = {
        name: F.col(prefix + name)
        for name in annotations_df.columns
        if name not in join_keys
    }
    return (
        df.withColumns(left_keys)
        .join(right_df, join_condition, "left")
        .withColumns(annotation_columns)
        .drop(*left_keys, *right_df.columns)
    )


def select_docs_by_key(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one row of `docs` for each `ROW_KEY` in `keys_df`."""
    join_keys = {
        get_unused_column_prefix(docs) + name: expr
        for name, expr in row_key_columns().items()
    }
    matched_df = docs.withColumns(join_keys).join(
        keys_df.select(*ROW_KEY).toDF(*join_keys), list(join_keys), "left_semi"
    )
    return deduplicate_by_key(matched_df, *join_keys).drop(*join_keys)


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a materializer that stores intermediate tables in the shared checkpoint directory until the context exits.

    This limits disk usage to those tables and the current step's shuffle files, rather than those of every step.
    """
    with temporary_settings(spark, _RUNTIME_SPARK_CONF), short_lived_scratch(
        spark
    ) as materialize:
        yield materialize


def hash_range_bucket(
    spark: SparkSession, hash_column: Column, groups: int = 1
) -> Column:
    """Return the equal-width range bucket of a 64-bit hash. The target bucket count is divided among `groups`."""
    num_buckets = (
        int(spark.conf.get("spark.sql.shuffle.partitions"))
        * _BUCKETS_PER_PARTITION
        // groups
    )
    return F.shiftright(hash_column, 64 - max(1, num_buckets).bit_length())


def with_running_total(
    df: DataFrame,
    output_col: str,
    amount: Column,
    groups: Sequence[str],
    bucket: Column,
    order_by: Sequence[ColumnOrName],
) -> DataFrame:
    """Add `output_col`, the inclusive running sum of `amount`, partitioned by `groups` and ordered by `order_by`.

    `bucket` must split the sort order into contiguous ranges. Each bucket is summed independently and offset by the
    total of the preceding buckets, so a group may be as large as the table. `bucket` and `groups` must not be null.
    """
    prefix = get_unused_column_prefix(df)
    bucket_col = f"{prefix}cell"
    offset_col = f"{prefix}before"
    df = df.withColumn(bucket_col, bucket)
    partition_cols = [*groups, bucket_col]
    preceding_window = (
        W.partitionBy(*groups).orderBy(bucket_col).rowsBetween(W.unboundedPreceding, -1)
    )
    offsets_df = df.groupBy(*partition_cols).agg(F.sum(amount).alias(offset_col))
    offsets_df = offsets_df.withColumn(
        offset_col, coalesce_zero(F.sum(offset_col).over(preceding_window))
    )

    right_keys = {column: f"{prefix}their_{column}" for column in partition_cols}
    join_condition = all_of(
        F.col(left_key) == F.col(right_key)
        for left_key, right_key in right_keys.items()
    )
    running_window = (
        W.partitionBy(*partition_cols)
        .orderBy(*order_by)
        .rowsBetween(W.unboundedPreceding, W.currentRow)
    )
    joined_df = df.join(offsets_df.withColumnsRenamed(right_keys), join_condition)
    return joined_df.withColumn(
        output_col, F.col(offset_col) + F.sum(amount).over(running_window)
    ).drop(bucket_col, offset_col, *right_keys.values())


def with_global_running_total(
    df: DataFrame,
    output_col: str,
    amount: Column,
    order_by: Sequence[ColumnOrName],
    materialize: Materializer,
) -> DataFrame:
    """Range-partition `df` by `order_by` and add `output_col`, the running sum of `amount` over the whole table.

    Spark samples the data to choose range boundaries, so the partition ids are materialized first to keep them stable.
    """
    partition_id_col = get_unused_column_prefix(df)
    partitioned_df = materialize(
        df.repartitionByRange(*order_by).withColumn(
            partition_id_col, F.spark_partition_id()
        ),
        output_col,
    )
    return with_running_total(
        partitioned_df, output_col, amount, [], F.col(partition_id_col), order_by
    ).drop(partition_id_col)
