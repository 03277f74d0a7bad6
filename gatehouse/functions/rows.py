"""Helpers that keep one row per key. Both reduce map-side first, so a hot key's rows are never all sent to one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def deduplicate_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Keep one row per key, assuming that rows with equal `keys` are duplicates.

    Spark plans this as a window group limit before and after the shuffle. Unlike `distinct`, it compares only the key
    columns and allows column pruning.
    """
    row_num = F.row_number().over(W.partitionBy(*keys).orderBy(*keys))
    return (
        df.withColumn("_copy_no", row_num)
        .where(F.col("_copy_no") == 1)
        .drop("_copy_no")
    )


def select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    agg_fn: Callable[[Column, str], Column],
    order_col: str,
) -> DataFrame:
    """Select one full row per key using `agg_fn` (`min_by` or `max_by`) on `order_col`, in batch or streaming."""
    value_cols = [name for name in df.columns if name not in keys]
    aggregated = df.groupBy(*keys).agg(
        agg_fn(F.struct(*value_cols), order_col).alias("_picked")
    )
    return aggregated.select(*keys, "_picked.*").select(*df.columns)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimiser knows is empty, so joins against it are eliminated."""
    return (
        spark.range(0)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )
