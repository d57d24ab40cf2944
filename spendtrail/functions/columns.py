"""Small helpers for naming and comparing columns."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return col(column) if isinstance(column, str) else column


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND."""
    return reduce(and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR."""
    return reduce(or_, conditions, lit(False))


def all_not_null(*names: str) -> Column:
    """Check that all the columns are non-null. Unlike ``dropna``, this predicate is pushed down to the Parquet scan."""
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in names))


def not_null_flag(column: ColumnOrName) -> Column:
    """Return 1 if the column is non-null and 0 otherwise."""
    return as_column(column).isNotNull().cast("int")


def evaluate_once(expr: Column) -> Column:
    """Wrap an expression in a single-row generator so Spark does not inline and recompute it in each filter."""
    return explode(array(expr))


def fill_nulls_with_zero(*names: str) -> list[Column]:
    """Replace nulls with zero in each column, preserving the column names."""
    return [F.expr(f"coalesce(`{name}`, 0) AS `{name}`") for name in names]


def sum_columns(*names: str) -> list[Column]:
    """Return a sum aggregate for each column, preserving the column names."""
    return [F.expr(f"sum(`{name}`) AS `{name}`") for name in names]
