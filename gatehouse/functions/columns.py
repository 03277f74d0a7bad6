"""General column helpers."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine `conditions` with AND. An empty input evaluates to true."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine `conditions` with OR. An empty input evaluates to false."""
    return reduce(operator.or_, conditions, F.lit(False))


def is_true(flag: ColumnOrName) -> Column:
    """Return `flag`, treating null as false."""
    return F.coalesce(flag, F.lit(False))


def coalesce_zero(col: ColumnOrName) -> Column:
    """Return `col`, replacing null with zero."""
    return F.coalesce(col, F.lit(0))


def sum_columns(*col_names: str) -> list[Column]:
    """Return a `sum` aggregate for each column, aliased to the original name."""
    return [F.sum(name).alias(name) for name in col_names]


def evaluate_once(expr: Column) -> Column:
    """Wrap `expr` so that downstream filters and joins reuse its result instead of recomputing it.

    Catalyst inlines a column's expression into every predicate it pushes past the projection. A single-row
    generator prevents this while still allowing predicate pushdown on other columns. Use it as a top-level
    expression in `select` or `withColumn`.
    """
    return F.explode(F.array(expr))
