"""Evaluate a batch of dashboard requests, each with its own panel, range and interval, in one pass over the points."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    timestamp_micros,
    when,
)

from tickbars.functions.numbers import finite
from tickbars.functions.times import HOUR, floor_time, time_bucket_index
from tickbars.operators.grid import fill_time_gaps_per_series
from tickbars.operators.joins import MAX_BROADCAST_ROWS, broadcast_if_small
from tickbars.operators.series import PANELS

_RANGE_COLUMNS = ("range_start", "range_end", "interval_s")


def answer_requests(points: DataFrame, requests: DataFrame) -> DataFrame:
    """Return one row per request, bucket and series, with the measures of the request's panel.

    Requests with an unknown panel, an inverted range or no positive interval produce no rows. Only the overall
    time range of the requests is scanned. Each point is joined only to the requests that overlap its hour, so the
    range join runs as an equi-join.
    """
    valid_requests = (
        requests.filter(col("panel").isin(*PANELS))
        .filter("range_start <= range_end and interval_s > 0")
        .withColumns(
            {
                "first_hour": time_bucket_index("range_start", HOUR),
                "last_hour": time_bucket_index("range_end", HOUR),
            }
        )
    )
    stats = valid_requests.selectExpr(
        "zeroifnull(min(unix_micros(range_start))) as start",
        "zeroifnull(max(unix_micros(range_end))) as end",
        "zeroifnull(sum(last_hour - first_hour + 1)) as hours",
        "zeroifnull(max((unix_seconds(range_end) - unix_seconds(range_start)) div interval_s + 2)) as buckets",
    ).first()
    time_bounds = (timestamp_micros(lit(bound)) for bound in (stats.start, stats.end))
    in_range = points.filter(col("point_ts").between(*time_bounds)).withColumn(
        "hour", time_bucket_index("point_ts", HOUR)
    )

    series = _select_panel_series(
        in_range.join(
            _explode_request_hours(valid_requests, in_range, stats.hours), "hour"
        )
    )
    filled = fill_time_gaps_per_series(
        series,
        *map(col, _RANGE_COLUMNS),
        ["request_id", *_RANGE_COLUMNS, "symbol"],
        stats.buckets,
    )
    return filled.drop(*_RANGE_COLUMNS)


def _explode_request_hours(
    requests: DataFrame, points: DataFrame, hour_count: int
) -> DataFrame:
    """Explode each request into one row per ``hour`` it overlaps, with a broadcast hint if the result is small."""
    hours = expr(
        "explode(if(first_hour <= last_hour, sequence(first_hour, last_hour), null)) as hour"
    )
    if hour_count <= MAX_BROADCAST_ROWS:
        return broadcast(requests.select("*", hours))
    # Clip to the data's time range, since open-ended requests would explode into many empty hours.
    min_hour, max_hour = points.selectExpr(
        "zeroifnull(min(hour))", "zeroifnull(max(hour))"
    ).first()
    clipped = {
        "first_hour": greatest("first_hour", lit(min_hour)),
        "last_hour": least("last_hour", lit(max_hour)),
    }
    return broadcast_if_small(requests.withColumns(clipped).select("*", hours))


def _select_panel_series(joined: DataFrame) -> DataFrame:
    def measure_for_panel(panel: str, measure: str) -> Column:
        return when(col("panel") == panel, finite(measure))

    measures = {
        "avg_price": measure_for_panel("mean_price", "avg_price"),
        "sum_volume": measure_for_panel("volume", "sum_volume"),
        "min_price": measure_for_panel("price_range", "min_price"),
        "max_price": measure_for_panel("price_range", "max_price"),
    }
    return (
        joined.filter("point_ts between range_start and range_end")
        .withColumns(
            {"symbol": expr("if(panel = 'price_range', null, symbol)"), **measures}
        )
        .filter(isnotnull(coalesce(*measures)))
        .groupBy(
            "request_id",
            *_RANGE_COLUMNS,
            floor_time("point_ts", col("interval_s")).alias("bucket"),
            "symbol",
        )
        .agg(
            avg("avg_price").alias("mean_price"),
            F.sum("sum_volume").alias("sum_volume"),
            F.min("min_price").alias("min_price"),
            F.max("max_price").alias("max_price"),
        )
    )
