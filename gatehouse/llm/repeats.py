"""Disambiguation of exact duplicate rows, using only Spark SQL.

Neither hash nor range partitioning can spread identical rows across tasks. They are instead counted, which benefits from
map-side aggregation, and then regenerated from the count with a sequence number each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.sources.scratch import materialize

_MAX_DUPLICATES_PER_CHUNK = 4_096
_MICROS_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
_LOSSLESS_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": _MICROS_TIMESTAMP_FORMAT,
    "timestampNTZFormat": _MICROS_TIMESTAMP_FORMAT,
}


def add_disambiguation_key(docs: DataFrame, key_col: str) -> DataFrame:
    """Add a column `key_col` that forms a unique key together with `doc_id` and is deterministic across clusters.

    For a row with a unique id, the value is an empty string regardless of other rows, and only the id is read.
    Columns may have any type, but no column name may start with `key_col`.
    """
    id_count_col = f"{key_col}sharing"
    occurrence_col = f"{key_col}repeat"
    id_counts = docs.groupBy("doc_id").agg(F.count("*").alias(id_count_col))
    duplicate_ids = materialize(
        id_counts.where(F.col(id_count_col) > 1), "repeated_ids"
    )
    if duplicate_ids.isEmpty():
        return docs.withColumn(key_col, F.lit(""))

    right_id_col = f"{key_col}id"
    joined = docs.join(
        duplicate_ids.withColumnRenamed("doc_id", right_id_col),
        F.equal_null("doc_id", right_id_col),
        "left",
    )
    unique, duplicates = (
        joined.where(predicate(id_count_col)).drop(right_id_col, id_count_col)
        for predicate in (F.isnull, F.isnotnull)
    )
    digest = F.sha2(F.to_json("row", _LOSSLESS_JSON_OPTIONS), 256).alias(key_col)
    distinct = duplicates.select(F.struct("*").alias("row")).groupBy(digest)
    distinct = materialize(
        distinct.agg(F.first("row").alias("row"), F.count("*").alias(occurrence_col)),
        "distinct_rows",
    )
    numbered = expand_duplicates(distinct, occurrence_col).select(
        "row.*", F.concat_ws("-", key_col, occurrence_col)
    )
    return unique.withColumn(key_col, F.lit("")).union(numbered)


def collapse_duplicates(df: DataFrame, count_col: str) -> DataFrame:
    """Return the distinct rows, with each row's number of occurrences in the new column `count_col`."""
    row_counts = df.select(F.struct("*").alias("row")).groupBy("row").count()
    return row_counts.select("row.*", F.col("count").alias(count_col))


def expand_duplicates(collapsed: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row `count_col` times, replacing that column with a zero-based occurrence index.

    Very frequent rows are expanded across many tasks. `collapsed` is read twice, so it should be materialized.
    """
    count = F.col(count_col)
    offset_col = f"{count_col}_first"
    num_partitions = int(
        collapsed.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    chunks = collapsed.withColumn(
        offset_col,
        F.explode(F.sequence(F.lit(0), count - 1, F.lit(_MAX_DUPLICATES_PER_CHUNK))),
    )
    is_frequent = count > _MAX_DUPLICATES_PER_CHUNK
    rebalanced = chunks.where(~is_frequent).union(
        chunks.where(is_frequent).repartition(num_partitions)
    )
    indices = F.sequence(
        offset_col, F.least(F.col(offset_col) + _MAX_DUPLICATES_PER_CHUNK, count) - 1
    )
    return rebalanced.withColumn(count_col, F.explode(indices)).drop(offset_col)
