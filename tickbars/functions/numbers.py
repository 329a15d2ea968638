"""Numeric helpers for feeds that contain nulls, NaN, infinities and non-positive prices."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    try_divide,
    when,
)

from tickbars.functions.columns import ColumnOrName, as_column

# Spark orders NaN above infinity, so one comparison excludes both.
_IS_FINITE_SQL = "abs({0}) < double('inf')"
_IS_POSITIVE_SQL = "{0} > 0 and {0} < double('inf')"


def is_finite(name: str) -> Column:
    """Return true where the named column is finite, false for NaN and infinities, and null for null."""
    return expr(_IS_FINITE_SQL.format(name))


def finite(name: str) -> Column:
    """Return the named column where it is finite, otherwise null."""
    return expr(f"if({_IS_FINITE_SQL.format(name)}, {name}, null)")


def is_positive(name: str) -> Column:
    """Return true where the named column is finite and greater than zero."""
    return expr(_IS_POSITIVE_SQL.format(name))


def positive_or_null(name: str) -> Column:
    """Return the named column where it is finite and greater than zero, otherwise null."""
    return expr(f"if({_IS_POSITIVE_SQL.format(name)}, {name}, null)")


def clamp(value: ColumnOrName, low: float | Column, high: float | Column) -> Column:
    """Clamp a non-null value to the range from ``low`` to ``high``."""
    return least(greatest(as_column(value), lit(low)), lit(high))


def weighted_mean(value: Column, weight: Column) -> Column:
    """Aggregate the weighted mean over rows where both inputs are non-null, or return null if there are none."""
    return try_divide(F.sum(value * weight), F.sum(when(isnotnull(value), weight)))
