"""Helpers for running NumPy code on the executors, over chunks of a table that hold about 1 MB of text each.

A *transform* takes one chunk, an Arrow batch with a binary `text` column, and returns columns by name. Python worker
memory therefore scales with the longest document rather than with the partition size.
"""

from __future__ import annotations

import shutil
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gatehouse.functions.columns import evaluate_once
from gatehouse.llm.frames import alias_columns, get_unused_column_prefix, text_bytes

ColumnBatch = Mapping[str, Any]
BatchTransform = Callable[[pa.RecordBatch], ColumnBatch]

MAX_CHUNK_BYTES = 1 << 20
_ROW_BYTES = 32
_PACKAGE_UPLOAD_LOCK = threading.Lock()


def annotate(
    docs: DataFrame, transform: BatchTransform, schema: str, **inputs: Column
) -> DataFrame:
    """Add the columns in `schema`, which `transform` computes for each row from `text` and any extra `inputs`."""
    arrow_schema = prepare_arrow_udf(docs.sparkSession, schema)

    @F.arrow_udf(StructType.fromDDL(schema))
    def evaluate(rows: pa.Array) -> pa.Array:
        results = [
            pa.record_batch(transform(chunk), arrow_schema)
            for chunk in iter_chunks([pa.RecordBatch.from_struct_array(rows)])
        ]
        return pa.concat_batches(results).to_struct_array()

    result_col = get_unused_column_prefix(docs)
    evaluated = docs.withColumn(
        result_col,
        evaluate_once(evaluate(F.struct(text_bytes(), *alias_columns(inputs)))),
    )
    return evaluated.withColumns(
        {name: F.col(result_col)[name] for name in arrow_schema.names}
    ).drop(result_col)


def map_chunks(df: DataFrame, transform: BatchTransform, schema: str) -> DataFrame:
    """Apply `transform` to each chunk and return the resulting rows."""
    return map_partitions(df, lambda chunks: map(transform, chunks), schema)


def map_groups(
    df: DataFrame, key: str, transform: BatchTransform, schema: str
) -> DataFrame:
    """Repartition by the bigint `key` and apply `transform` to chunks of whole groups. The caller must bound group size."""
    grouped = df.repartition(key).sortWithinPartitions(key)
    return map_partitions(
        grouped,
        lambda chunks: map(transform, _align_chunks_to_groups(chunks, key)),
        schema,
    )


def map_partitions(
    df: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], Iterable[ColumnBatch]],
    schema: str,
) -> DataFrame:
    """Apply `partition_fn` to an iterator over each partition's chunks and return the resulting rows."""
    arrow_schema = prepare_arrow_udf(df.sparkSession, schema)

    def evaluate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in partition_fn(iter_chunks(batches)):
            yield pa.record_batch(columns, arrow_schema)

    return df.mapInArrow(evaluate, schema)


def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks at row boundaries. A text longer than `MAX_CHUNK_BYTES` gets its own chunk."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
            + _ROW_BYTES
        )
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        start = 0
        while start < batch.num_rows:
            stop = max(
                start + 1,
                int(np.searchsorted(offsets, offsets[start] + MAX_CHUNK_BYTES, "right"))
                - 1,
            )
            yield batch.slice(start, stop - start)
            start = stop


def prepare_arrow_udf(spark: SparkSession, schema: str) -> pa.Schema:
    """Make this package importable on the executors and convert the DDL result `schema` to an Arrow schema."""
    package = Path(__file__).parents[1]
    archive = Path(
        SparkFiles.getRootDirectory(),
        f"{package.name}-source",
        f"{package.name}-source.zip",
    )
    with _PACKAGE_UPLOAD_LOCK:
        # If the package is not a directory, it was loaded from an archive that Spark has already distributed.
        if package.is_dir() and not archive.exists():
            shutil.make_archive(
                str(archive.with_suffix("")), "zip", package.parent, package.name
            )
            spark.sparkContext.addPyFile(str(archive))
    return to_arrow_schema(StructType.fromDDL(schema))


def _align_chunks_to_groups(
    chunks: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Carry each chunk's last group, which may be incomplete, over to the next chunk. Input must be sorted by `key`."""
    pending: list[pa.RecordBatch] = []
    for chunk in chunks:
        combined = pa.concat_batches([*pending, chunk])
        keys = combined[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start:
            yield combined.slice(0, last_group_start)
        pending = [combined.slice(last_group_start)]
    yield from pending
