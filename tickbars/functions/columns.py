"""General-purpose column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, when

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, returning an existing ``Column`` unchanged."""
    return col(column) if isinstance(column, str) else column


def condition_labels(conditions: dict[str, Column]) -> list[Column]:
    """Return one column per condition, holding its name where it is true and null otherwise."""
    return [when(condition, name) for name, condition in conditions.items()]
