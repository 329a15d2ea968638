"""Dashboard aggregations over time-series points, and downsampled rollups for long time ranges."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial, reduce
from math import gcd
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, explode, expr, lit

from tickbars.functions.numbers import finite, is_finite
from tickbars.functions.times import DAY, HOUR, MINUTE, floor_time
from tickbars.operators.bars import nullify_non_finite_measures
from tickbars.operators.grid import fill_time_gaps


def filter_time_range(points: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Keep points between ``start`` and ``end``, inclusive."""
    return points.filter(col("point_ts").between(start, end))


def mean_price_series(points: DataFrame, interval_s: int) -> DataFrame:
    """Compute the unweighted mean of finite ``avg_price`` values per bucket and symbol."""
    valid_points = points.filter(is_finite("avg_price"))
    return valid_points.groupBy(_bucket(interval_s), "symbol").agg(
        avg("avg_price").alias("mean_price")
    )


def volume_series(points: DataFrame, interval_s: int) -> DataFrame:
    """Sum the finite volumes per bucket and symbol."""
    valid_points = points.filter(is_finite("sum_volume"))
    return valid_points.groupBy(_bucket(interval_s), "symbol").agg(
        F.sum("sum_volume").alias("sum_volume")
    )


def price_range_series(points: DataFrame, interval_s: int) -> DataFrame:
    """Compute the minimum and maximum finite price per bucket across all symbols."""
    valid_points = points.filter(is_finite("min_price") | is_finite("max_price"))
    return valid_points.groupBy(_bucket(interval_s)).agg(
        F.min(finite("min_price")).alias("min_price"),
        F.max(finite("max_price")).alias("max_price"),
    )


class Panel(NamedTuple):
    """A dashboard panel's aggregation function and the key columns that identify its series."""

    series: Callable[[DataFrame, int], DataFrame]
    keys: Sequence[str]


PANELS = {
    "mean_price": Panel(mean_price_series, ["symbol"]),
    "volume": Panel(volume_series, ["symbol"]),
    "price_range": Panel(price_range_series, []),
}


def query_panel(
    points: DataFrame, name: str, start: datetime, end: datetime, interval_s: int
) -> DataFrame:
    """Query one of the :data:`PANELS` over a time range, including empty buckets."""
    if interval_s <= 0:
        raise ValueError("the interval must be positive")
    panel = PANELS[name]
    series = panel.series(filter_time_range(points, start, end), interval_s)
    return fill_time_gaps(series, start, end, interval_s, panel.keys)


def union_panels(
    points: DataFrame, start: datetime, end: datetime, interval_s: int
) -> DataFrame:
    """Union the three panels, labelling each row in ``panel``. Columns that belong to other panels are null."""
    results = {
        name: query_panel(points, name, start, end, interval_s) for name in PANELS
    }
    labelled = [
        df.select(lit(name).alias("panel"), "*") for name, df in results.items()
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), labelled)


def query_all_panels(
    points: DataFrame, start: datetime, end: datetime, interval_s: int
) -> DataFrame:
    """Return the three panels in wide format: mean price, volume and market price range per bucket and symbol."""
    in_range = nullify_non_finite_measures(filter_time_range(points, start, end))
    by_symbol = (
        in_range.filter("avg_price is not null or sum_volume is not null")
        .groupBy(_bucket(interval_s), "symbol")
        .agg(
            avg("avg_price").alias("mean_price"),
            F.sum("sum_volume").alias("sum_volume"),
        )
    )
    market_range = price_range_series(in_range, interval_s).toDF(
        "bucket", "market_min", "market_max"
    )
    return fill_time_gaps(by_symbol, start, end, interval_s, ["symbol"]).join(
        market_range, "bucket", "left"
    )


def rollup_aggregates() -> list[Column]:
    """Return aggregate expressions that merge minute bars as the dashboard does, ignoring non-finite values."""
    return [
        avg(finite("avg_price")).alias("avg_price"),
        F.max(finite("max_price")).alias("max_price"),
        F.min(finite("min_price")).alias("min_price"),
        F.sum(finite("sum_volume")).alias("sum_volume"),
        F.sum("count_trades").alias("count_trades"),
    ]


def rollup_points(
    points: DataFrame, widths_s: Sequence[int] = (5 * MINUTE, HOUR, DAY)
) -> DataFrame:
    """Downsample minute points to bars of each width, weighting the mean price by trade count.

    The points are scanned once and pre-aggregated at the GCD of the widths; only that result is exploded per width.
    """
    weight = expr("if(avg_price is not null and count_trades > 0, count_trades, null)")
    mergeable_aggs = [
        F.max("max_price").alias("max_price"),
        F.min("min_price").alias("min_price"),
        *(
            F.sum(name).alias(name)
            for name in (
                "weighted",
                "weight",
                "sum_volume",
                "count_trades",
                "point_count",
            )
        ),
    ]
    return (
        nullify_non_finite_measures(points)
        .withColumns(
            {
                "weight": weight,
                "weighted": col("avg_price") * weight,
                "point_count": lit(1),
            }
        )
        .groupBy("symbol", floor_time("point_ts", gcd(*widths_s)).alias("point_ts"))
        .agg(*mergeable_aggs)
        .withColumn("width_s", explode(lit(sorted(set(widths_s)))))
        .groupBy("width_s", "symbol", _bucket(col("width_s")))
        .agg(*mergeable_aggs)
        .selectExpr(
            "width_s",
            "symbol",
            "bucket",
            "weighted / weight as avg_price",
            "max_price",
            "min_price",
            "sum_volume",
            "count_trades",
            "point_count",
        )
    )


def _bucket(interval_s: int | Column) -> Column:
    return floor_time("point_ts", interval_s).alias("bucket")
