"""Resampling of sparse time series onto a regular grid.

Instead of joining against a full grid, each observed row is exploded into the slots up to the next one, so
only observed rows are shuffled. Long ranges are split into pages that each start with a marker row, which
bounds both the window partition size and the fan-out of any single row.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    lag,
    last,
    lead,
    lit,
    timestamp_seconds,
    unix_micros,
)

from tickbars.functions.numbers import is_finite
from tickbars.functions.times import (
    MICROS_PER_SECOND,
    MINUTE,
    floor_div,
    time_bucket_index,
)

SLOTS_PER_PAGE = 1_024

_PAGE_EXPR = f"(slot - first_slot) div {SLOTS_PER_PAGE}"
_PAGE_START_EXPR = f"first_slot + page * {SLOTS_PER_PAGE}"


def fill_time_gaps(
    series: DataFrame,
    start: datetime,
    end: datetime,
    interval_s: int,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Fill each series' missing buckets, from the ``bucket`` containing ``start`` to the one containing ``end``.

    ``series`` must have at most one row per key and bucket. Added rows have null measures, and a series with
    no rows in range is omitted.
    """
    bucket_count = (
        int(end.timestamp() // interval_s - start.timestamp() // interval_s) + 1
    )
    return fill_time_gaps_per_series(
        series, lit(start), lit(end), lit(interval_s), keys, bucket_count
    )


def fill_time_gaps_per_series(
    series: DataFrame,
    start: Column,
    end: Column,
    interval_s: Column,
    keys: Sequence[str],
    max_buckets: int,
) -> DataFrame:
    """Fill gaps like :func:`fill_time_gaps`, with each series' range and interval as expressions over ``keys``.

    ``max_buckets`` is the length of the longest range. If it fits in one page, ``series`` is scanned only once.
    """
    columns = series.columns
    bounds = {
        "first_slot": time_bucket_index(start, interval_s),
        "last_slot": time_bucket_index(end, interval_s),
    }
    observed = series.withColumns(
        {"slot": time_bucket_index("bucket", interval_s), **bounds}
    )
    observed = observed.filter("slot between first_slot and last_slot")
    grid = _expand_to_grid(
        observed,
        _build_page_markers(observed, keys) if max_buckets > SLOTS_PER_PAGE else None,
        keys,
    )
    masked_cols = {
        name: expr(f"if(grid_slot = slot, {name}, null)")
        for name in columns
        if name not in keys
    }
    return grid.withColumns(
        {**masked_cols, "bucket": timestamp_seconds(interval_s * col("grid_slot"))}
    ).select(columns)


def forward_fill_prices(
    points: DataFrame, start: datetime, end: datetime, step_s: int = MINUTE
) -> DataFrame:
    """Forward-fill each symbol's last known price and its source timestamp to every whole step in the range.

    Points before the range are used regardless of age. Both values are null before a symbol's first point.
    """

    def slot_at_or_after(timestamp: Column) -> Column:
        return floor_div(unix_micros(timestamp) - 1, step_s * MICROS_PER_SECOND) + 1

    valid_points = (
        points.filter(is_finite("avg_price") & (col("point_ts") <= end))
        .withColumns(
            {
                "first_slot": slot_at_or_after(lit(start)),
                "last_slot": time_bucket_index(lit(end), step_s),
            }
        )
        .withColumn("slot", greatest(slot_at_or_after(col("point_ts")), "first_slot"))
    )
    latest_aggs = [
        expr("max_by(avg_price, point_ts) as price"),
        expr("max(point_ts) as source_ts"),
    ]
    observed = valid_points.groupBy("symbol", "first_slot", "last_slot", "slot").agg(
        *latest_aggs
    )
    latest_per_page = valid_points.groupBy("symbol", expr(f"{_PAGE_EXPR} as page")).agg(
        *latest_aggs
    )

    preceding_pages = (
        Window.partitionBy("symbol")
        .orderBy("page")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    filled_cols = {
        name: last(name, ignorenulls=True).over(preceding_pages)
        for name in ("price", "source_ts")
    }
    markers = (
        _build_page_markers(valid_points, ["symbol"])
        .join(latest_per_page, ["symbol", "page"], "left")
        .withColumns(filled_cols)
    )
    return _expand_to_grid(observed, markers, ["symbol"]).selectExpr(
        "symbol",
        f"timestamp_seconds(grid_slot * {step_s:d}) as grid_ts",
        "price",
        "source_ts",
    )


def _build_page_markers(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build one marker row per series and page, at the page's first slot."""
    series = (
        df.select(*keys, "first_slot", "last_slot")
        .distinct()
        .filter("first_slot <= last_slot")
    )
    pages = series.selectExpr(
        "*",
        f"explode(sequence(0, (last_slot - first_slot) div {SLOTS_PER_PAGE})) as page",
    )
    return pages.selectExpr("*", f"{_PAGE_START_EXPR} as slot")


def _expand_to_grid(
    observed: DataFrame, markers: DataFrame | None, keys: Sequence[str]
) -> DataFrame:
    """Repeat each row for every ``grid_slot`` before the next row. A page's first row also covers the page start."""
    df = observed.selectExpr("*", f"{_PAGE_EXPR} as page", "true as observed")
    if markers is not None:
        df = df.unionByName(markers, allowMissingColumns=True)
    # A marker sorts before an observed row in the same slot, so it produces no output rows.
    page_window = Window.partitionBy(*keys, "page").orderBy("slot", "observed")
    return (
        df.withColumns(
            {
                "slot_before": lag("slot").over(page_window),
                "slot_after": lead("slot").over(page_window),
            }
        )
        .selectExpr(
            "*",
            f"if(slot_before is null, {_PAGE_START_EXPR}, slot) as from_slot",
            f"least(slot_after - 1, {_PAGE_START_EXPR} + {SLOTS_PER_PAGE - 1}, last_slot) as to_slot",
        )
        .filter("from_slot <= to_slot")
        .selectExpr("*", "explode(sequence(from_slot, to_slot)) as grid_slot")
    )
