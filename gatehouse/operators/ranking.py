"""Global ordering and row numbering without moving the whole table into a single partition.

A sort order is a list of column names, where a leading `-` means descending. As in PostgreSQL, null is larger than
any other value. The sort columns together must uniquely identify a row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegralType, StringType, TimestampType

from gatehouse.functions.columns import evaluate_once
from gatehouse.operators.timeline import RunningSum, WindowStep, Timeline

_CONSTANT_KEY = "_whole_table"


def scan_in_order(
    df: DataFrame, order: Sequence[str], **steps: WindowStep
) -> DataFrame:
    """Evaluate window steps over the whole table, treating it as a single key that is sliced like any hot key."""
    sort_exprs = [
        expr for sort_spec in order for expr in _ascending_sort_keys(df, sort_spec)
    ]
    sort_keys = {f"_sort_{index}": expr for index, expr in enumerate(sort_exprs)}
    keyed_df = _with_constant_key(df).withColumns(sort_keys)
    return (
        Timeline.of(keyed_df, [_CONSTANT_KEY], list(sort_keys))
        .scan(**steps)
        .drop(_CONSTANT_KEY, *sort_keys)
    )


def add_row_numbers(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add `row_no`, a consecutive bigint row number starting at 1."""
    return scan_in_order(df, order, row_no=RunningSum(F.lit(1)))


def get_top_n(df: DataFrame, order: Sequence[str], n: int) -> DataFrame:
    """Return the first `n` rows with an int `row_no`. Each task emits only its local top `n` rows."""
    sort_exprs = [
        (
            F.desc_nulls_first(sort_spec[1:])
            if sort_spec.startswith("-")
            else F.asc_nulls_last(sort_spec)
        )
        for sort_spec in order
    ]
    top_df = _with_constant_key(df.orderBy(*sort_exprs).limit(n))
    return top_df.withColumn(
        "row_no", F.row_number().over(W.partitionBy(_CONSTANT_KEY).orderBy(*sort_exprs))
    ).drop(_CONSTANT_KEY)


def _with_constant_key(df: DataFrame) -> DataFrame:
    return df.withColumn(_CONSTANT_KEY, evaluate_once(F.lit(0)))


def _ascending_sort_keys(df: DataFrame, sort_spec: str) -> list[Column]:
    """Return expressions that, sorted ascending, produce the order specified by `sort_spec`."""
    name = sort_spec.removeprefix("-")
    column = F.col(name)
    data_type = df.schema[name].dataType
    if not sort_spec.startswith("-"):
        return [column.isNull(), column]
    if isinstance(data_type, BooleanType):
        inverted = ~column
    elif isinstance(data_type, IntegralType):
        inverted = F.bitwise_not(column)
    elif isinstance(data_type, TimestampType):
        inverted = F.bitwise_not(F.unix_micros(column))
    elif isinstance(data_type, StringType):
        # Complement every byte. The trailing "G" makes a prefix sort after the longer strings that start with it.
        inverted = F.concat(
            F.translate(F.hex(column), "0123456789ABCDEF", "FEDCBA9876543210"),
            F.lit("G"),
        )
    else:
        raise TypeError(
            f"Cannot number rows by descending {name} of type {data_type.simpleString()}"
        )
    return [column.isNotNull(), inverted]
