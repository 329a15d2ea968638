"""Format and parse InfluxDB line protocol: ``measurement,symbol=TAG name=value,... NANOSECONDS``."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    contains,
    lit,
    regexp_replace,
    replace,
    substring_index,
    try_multiply,
    unix_micros,
    when,
)

from tickbars.functions.columns import ColumnOrName, as_column
from tickbars.schemas import FLOAT_MEASURES

# The measurement that the dashboard reads, and the tag value for bars without a symbol.
MEASUREMENT = "crypto_agg"
UNKNOWN_SYMBOL = "None"

_FLOAT = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"
_INTEGER = r"[+-]?+\d++"
_FIELD = rf"(?:(?:{'|'.join(FLOAT_MEASURES)})={_FLOAT}|count_trades={_INTEGER}i)"


def series_prefix(measurement: str) -> str:
    """Return the escaped measurement and tag key that precede the tag value."""
    return re.sub("([ ,])", r"\\\1", measurement) + ",symbol="


def escape_tag(symbol: ColumnOrName) -> Column:
    """Escape delimiters and line breaks in a symbol for use as a tag value."""
    escaped = regexp_replace(symbol, "([ ,=])", r"\\$1")
    return replace(replace(escaped, lit("\n"), lit(r"\n")), lit("\r"), lit(r"\r"))


def unescape_tag(tag: Column) -> Column:
    """Unescape the delimiters in a tag value, or return null if it is empty or has an unescaped delimiter."""
    return when(
        ~tag.rlike(r"\A\z|(?<!\\)[ ,=]"), regexp_replace(tag, r"\\([ ,=])", "$1")
    )


def to_epoch_nanos(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to epoch nanoseconds, or return null on 64-bit overflow."""
    return try_multiply(unix_micros(timestamp), lit(1000))


def format_fields() -> Column:
    """Format the row's non-null measures as ``name=value`` pairs, with the integer suffix on the count."""
    float_fields = [
        concat(lit(f"{name}="), col(name).cast("string")) for name in FLOAT_MEASURES
    ]
    count_field = concat(
        lit("count_trades="), col("count_trades").cast("string"), lit("i")
    )
    return concat_ws(",", *float_fields, count_field)


def is_valid_field_set(field_set: ColumnOrName) -> Column:
    """Return true for one to five well-formed fields. Duplicates and out-of-range values are not checked."""
    return as_column(field_set).rlike(rf"\A{_FIELD}(?:,{_FIELD}){{0,4}}+\z")


def parse_fields(field_set: ColumnOrName) -> dict[str, Column]:
    """Parse each measure from a field set validated by :func:`is_valid_field_set`; missing measures are null.

    On overflow, a float becomes infinite and the count becomes null.
    """

    def extract_value(name: str, terminator: str, data_type: str) -> Column:
        raw_value = substring_index(
            substring_index(field_set, f"{name}=", -1), terminator, 1
        )
        return when(contains(field_set, lit(name)), raw_value.try_cast(data_type))

    float_fields = {name: extract_value(name, ",", "double") for name in FLOAT_MEASURES}
    return {
        **float_fields,
        "count_trades": extract_value("count_trades", "i", "bigint"),
    }


def parse_nanos(text: Column) -> Column:
    """Parse a line's nanosecond timestamp, or return null if it is not a 64-bit integer."""
    return when(text.rlike(rf"\A{_INTEGER}\z"), text.try_cast("bigint"))
