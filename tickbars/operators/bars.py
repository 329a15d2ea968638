"""Build price bars and convert them to their two storage formats: keyed documents and time-series points."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    max_by,
    nullif,
    struct,
)

from tickbars.functions.line_protocol import UNKNOWN_SYMBOL
from tickbars.functions.numbers import finite
from tickbars.functions.times import (
    MINUTE,
    floor_time,
    shift_time,
    format_utc_timestamp,
)
from tickbars.schemas import FLOAT_MEASURES, MEASURES

BAR_KEY = ("symbol", "window_start")
BAR_COLUMNS = (*BAR_KEY, "window_end", *MEASURES)
POINT_KEY = ("symbol", "point_ts")


def bar_aggregates() -> list[Column]:
    """Return the five aggregate expressions of a bar. The count includes ticks without a price; the others skip nulls."""
    return [
        avg("close_price").alias("avg_price"),
        F.max("close_price").alias("max_price"),
        F.min("close_price").alias("min_price"),
        F.sum("volume").alias("sum_volume"),
        count("*").alias("count_trades"),
    ]


def build_price_bars(ticks: DataFrame, width_s: int = MINUTE) -> DataFrame:
    """Aggregate ticks into one bar per symbol and non-empty, epoch-aligned window.

    Every measure is partially aggregated before the single shuffle, so high-volume symbols do not skew it.
    """
    return (
        ticks.groupBy("symbol", floor_time("event_ts", width_s).alias("window_start"))
        .agg(*bar_aggregates())
        .withColumn("window_end", shift_time("window_start", width_s))
        .select(*BAR_COLUMNS)
    )


def flatten_window(bars: DataFrame, window_column: str = "window") -> DataFrame:
    """Flatten a two-field window struct into ``window_start`` and ``window_end`` columns."""
    start, end = bars.schema[window_column].dataType.fieldNames()
    bounds = {
        "window_start": col(f"{window_column}.{start}"),
        "window_end": col(f"{window_column}.{end}"),
    }
    return bars.withColumns(bounds).drop(window_column)


def to_bar_documents(bars: DataFrame) -> DataFrame:
    """Convert bars to keyed-table documents with the bounds as UTC strings. Bars with a null start are dropped."""
    bounds = {
        name: format_utc_timestamp(name) for name in ("window_start", "window_end")
    }
    return bars.filter(isnotnull("window_start")).withColumns(bounds)


def to_bar_points(bars: DataFrame) -> DataFrame:
    """Convert bars to time-series points timestamped at the window start, with non-finite measures set to null.

    Bars with a null start or no finite measure are dropped.
    """
    return to_ordered_points(bars).drop("turn")


def to_ordered_points(bars: DataFrame, order: Sequence[str] = ()) -> DataFrame:
    """Like :func:`to_bar_points`, plus a ``turn`` sort key: the ``order`` columns, then the bar's original symbol."""
    valid_bars = nullify_non_finite_measures(
        bars.filter(isnotnull("window_start") & has_finite_measure())
    )
    sort_key = struct(*order, "symbol").alias("turn")
    return valid_bars.select(
        series_symbol().alias("symbol"),
        col("window_start").alias("point_ts"),
        *MEASURES,
        sort_key,
    )


def series_symbol() -> Column:
    """Return the symbol, or ``UNKNOWN_SYMBOL`` if null or empty, since the time-series store has no such tags."""
    return coalesce(nullif(col("symbol"), lit("")), lit(UNKNOWN_SYMBOL))


def nullify_non_finite_measures(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite measures with null."""
    return df.withColumns({name: finite(name) for name in FLOAT_MEASURES})


def has_finite_measure() -> Column:
    """Return a predicate that is true if at least one of the row's five measures is finite."""
    return isnotnull(coalesce("count_trades", *map(finite, FLOAT_MEASURES)))


def keep_latest(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate on ``key``, keeping the row that sorts last by ``order``. Null keys compare equal.

    Uses an aggregation rather than a window so that duplicates of a hot key are reduced before the shuffle.
    """
    value_types = {name: data_type for name, data_type in df.dtypes if name not in key}
    if len(order) == 1 and set(value_types.values()) <= {
        "double",
        "bigint",
        "timestamp",
    }:
        # Aggregate fixed-width columns individually: max_by over a struct cannot use hash aggregation.
        latest = struct(*(max_by(name, *order).alias(name) for name in value_types))
    else:
        latest = max_by(struct(*value_types), struct(*order))
    return (
        df.groupBy(*key)
        .agg(latest.alias("latest"))
        .select(*key, "latest.*")
        .select(df.columns)
    )
