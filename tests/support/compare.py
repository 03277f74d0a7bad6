"""Helpers for comparing a Spark result with reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection in UTC with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
    return connection


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run `sql` on the tables in `data_dir` and return the result as an Arrow table."""
    return connect(data_dir).sql(sql).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> int:
    """Assert that `result_df` has the same schema and rows as the result of `sql`, and return the row count.

    Row order is ignored, and doubles are compared with a tolerance for rounding error.
    """
    connection = connect(data_dir)
    connection.register("from_spark", result_df.toArrow())
    connection.execute(f"CREATE TABLE from_sql AS {sql}")
    actual_schema, expected_schema = (
        [column[:2] for column in connection.execute(f"DESCRIBE {name}").fetchall()]
        for name in ("from_spark", "from_sql")
    )
    assert actual_schema == expected_schema

    double_cols = [name for name, dtype in result_df.dtypes if dtype == "double"]
    exact_cols = ", ".join(
        f'"{name}"' for name in result_df.columns if name not in double_cols
    )
    actual, expected = (
        connection.sql(f"FROM {name} ORDER BY {exact_cols}").to_arrow_table()
        for name in ("from_spark", "from_sql")
    )
    for left, right in [("from_spark", "from_sql"), ("from_sql", "from_spark")]:
        extra_rows = connection.sql(
            f"SELECT {exact_cols} FROM {left} EXCEPT ALL SELECT {exact_cols} FROM {right} LIMIT 3"
        )
        assert extra_rows.to_arrow_table().to_pylist() == [], f"rows only in {left}"
    for name in double_cols:
        np.testing.assert_allclose(
            actual[name].to_numpy(), expected[name].to_numpy(), rtol=1e-12, err_msg=name
        )
    return actual.num_rows
