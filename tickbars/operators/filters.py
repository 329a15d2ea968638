"""Filters on columns that are expensive to parse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def filter_without_pushdown(df: DataFrame, condition: str) -> DataFrame:
    """Filter like ``where``, but prevent predicate pushdown.

    A pushed-down filter inlines a column's expression at every reference; for a parsed CSV line that means
    thirty splits instead of one. A generator is used because it is never pushed below a projection.
    """
    return df.withColumn(
        "_kept", expr(f"explode(if({condition}, array(true), null))")
    ).drop("_kept")


def split_rejects(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split parsed lines into ``(accepted, rejected)``, where rejected lines have a non-null ``reason``."""
    return filter_without_pushdown(parsed, "reason is null"), filter_without_pushdown(
        parsed, "reason is not null"
    )


def drop_accepted_line_text(parsed: DataFrame) -> DataFrame:
    """Set ``line_text`` to null for accepted lines, which halves the cached size."""
    return parsed.withColumn("line_text", expr("if(reason is null, null, line_text)"))
