"""Approximate aggregations using mergeable sketches: one pass over the ticks, with bounded state per group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    isnotnull,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    unix_micros,
    xxhash64,
)

from tickbars.functions.times import (
    HOUR,
    MINUTE,
    floor_div,
    floor_time,
    time_bucket_index,
)
from tickbars.operators.ticks import filter_priced_ticks


def estimate_series_cardinality(ticks: DataFrame, lg_entries: int = 14) -> DataFrame:
    """Count ticks and estimate distinct symbols and bars per hour, plus a grand total with a null ``hour_start``.

    Theta sketches are exact up to ``2 ** lg_entries`` values. Beyond that, their relative standard error is
    ``1 / sqrt(2 ** lg_entries)``, 0.8% by default. Row order and duplicates do not affect the estimates.
    """
    # Hash first so that the empty symbol is counted; the sketch ignores empty strings.
    sketch_inputs = {
        "symbol_count": xxhash64("symbol"),
        "bar_count": xxhash64("symbol", time_bucket_index("event_ts", MINUTE)),
    }
    hourly = (
        ticks.filter(isnotnull("symbol"))
        .groupBy(floor_time("event_ts", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("tick_count"),
            *(
                theta_sketch_agg(value, lg_entries).alias(name)
                for name, value in sketch_inputs.items()
            ),
        )
    )
    overall = hourly.agg(
        expr("coalesce(sum(tick_count), 0) as tick_count"),
        *(theta_union_agg(name, lg_entries).alias(name) for name in sketch_inputs),
    )
    combined = hourly.unionByName(overall, allowMissingColumns=True)
    return combined.withColumns(
        {name: theta_sketch_estimate(name) for name in sketch_inputs}
    )


def estimate_price_quantiles(ticks: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Estimate the p5, p50 and p95 price per symbol and hour, with a rank error of at most ``1 / accuracy``."""
    return (
        filter_priced_ticks(ticks)
        .groupBy("symbol", floor_time("event_ts", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("tick_count"),
            percentile_approx("close_price", [0.05, 0.5, 0.95], accuracy).alias("q"),
        )
        .selectExpr(
            "symbol",
            "hour_start",
            "tick_count",
            "q[0] as p05",
            "q[1] as p50",
            "q[2] as p95",
        )
    )


def estimate_delay_quantiles(ticks: DataFrame, accuracy: int = 5_000) -> DataFrame:
    """Compute the maximum and the approximate p50, p95 and p99 delay in milliseconds, per hour of arrival."""
    delay_ms = floor_div(unix_micros("arrived_at") - unix_micros("event_ts"), 1_000)
    return (
        ticks.groupBy(floor_time("arrived_at", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("tick_count"),
            F.max(delay_ms).alias("max_delay_ms"),
            percentile_approx(delay_ms, [0.5, 0.95, 0.99], accuracy).alias("q"),
        )
        .selectExpr(
            "hour_start",
            "tick_count",
            "max_delay_ms",
            "q[0] as p50_ms",
            "q[1] as p95_ms",
            "q[2] as p99_ms",
        )
    )
