"""Split, validate and parse the cells of a candle CSV line. Quotes are treated as literal characters."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat_ws,
    lit,
    regexp_replace,
    split,
    when,
)

from tickbars.functions.columns import ColumnOrName, as_column

_SPACE = r"\p{IsWhite_Space}"
# Match a whitespace run only from its start to keep matching linear on long runs.
_PADDING = rf"(?<![^,]){_SPACE}++|(?<!{_SPACE}){_SPACE}++(?![^,])"

# Stricter than Spark's cast, which also accepts 1d and 0x1p3. Possessive quantifiers reject invalid input in linear time.
_NUMBER = r"[+-]?+(?:(?:\d++\.?+\d*+|\.\d++)(?:e[+-]?+\d++)?+|nan|inf(?:inity)?+)"
_NUMBER_LIST = rf"(?i)\A(?:{_NUMBER})?+(?:,(?:{_NUMBER})?+)*+\z"


def is_non_blank(line: ColumnOrName) -> Column:
    """Return true unless the line is empty or contains only Unicode whitespace."""
    return as_column(line).rlike(f"[^{_SPACE}]")


def split_cells(line: ColumnOrName, limit: int) -> Column:
    """Split a line into at most ``limit`` cells, trimming Unicode whitespace from each."""
    without_cr = btrim(line, lit("\r"))
    # Fast path: nearly all lines are printable ASCII without spaces, which is much cheaper to check than matching padding.
    trimmed = when(without_cr.rlike(r"\A[!-~]*+\z"), without_cr).otherwise(
        regexp_replace(line, _PADDING, "")
    )
    return split(trimmed, ",", limit)


def all_numeric(*cells: ColumnOrName) -> Column:
    """Return true if every trimmed cell is null, empty, an ASCII decimal, ``nan``, ``inf`` or ``infinity``."""
    return concat_ws(",", *cells).rlike(_NUMBER_LIST)


def parse_numeric_cell(cell: ColumnOrName) -> Column:
    """Parse a cell validated by :func:`all_numeric` as a double, or return null if it is empty."""
    cell = as_column(cell)
    # A signed nan is the only valid format that the cast does not support.
    return when(cell != "", coalesce(cell.try_cast("double"), lit(math.nan)))
