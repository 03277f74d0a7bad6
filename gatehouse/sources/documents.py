"""Reader for baseline documents stored as JSON files."""

from __future__ import annotations

from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.functions.rows import create_empty_df
from gatehouse.sources import files
from gatehouse.sources.schemas import SCHEMAS


def read_seed(spark: SparkSession, path: str) -> DataFrame:
    """Read one document, or all `*.json` files in a directory, into the `baseline_files` schema.

    A file that is empty or not valid UTF-8 gets null content, so it is reported rather than skipped. Raises
    `FileNotFoundError` if `path` does not exist.
    """
    if not files.exists(spark, path):
        raise FileNotFoundError(f"No baseline documents at {path}")
    pattern = "*" if files.is_file(spark, path) else "*.json"
    files_df = spark.read.load(path, format="binaryFile", pathGlobFilter=pattern)
    # The scan returns no row for an empty file, so take the file names from Spark's input file listing.
    file_names = [unquote(uri.rpartition("/")[2]) for uri in files_df.inputFiles()]
    if not file_names:
        return create_empty_df(spark, SCHEMAS["baseline_files"])
    contents_df = files_df.select(
        F.substring_index("path", "/", -1).alias("file_name"),
        F.nullif(F.try_validate_utf8(F.col("content").cast("string")), F.lit("")).alias(
            "content"
        ),
    )
    return spark.createDataFrame(pa.table({"file_name": file_names})).join(
        contents_df, "file_name", "left"
    )
