"""Batch analysis of the late data a watermark would drop, based on arrival times in the tick archive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    unix_seconds,
)

from tickbars.functions.times import (
    DAY,
    MINUTE,
    floor_div,
    floor_time,
    time_bucket_index,
)
from tickbars.operators.bars import BAR_KEY, bar_aggregates
from tickbars.operators.joins import broadcast_if_small
from tickbars.operators.ordered import Timeline, highest, with_preceding_aggregates
from tickbars.scratch import materialize


def simulate_watermark_loss(
    ticks: DataFrame,
    delays_s: Sequence[int] = (0, 30, 120, 600, 3600),
    batch_s: int = 10,
) -> DataFrame:
    """Count the ticks a stream would drop, and the bars affected or lost entirely, per watermark delay and symbol."""
    late_counts = [
        expr(
            f"struct({delay:d} as delay_s, count_if(overdue_s >= {delay:d}) as late_ticks)"
        )
        for delay in sorted(set(delays_s))
    ]
    return (
        with_lateness(ticks, batch_s)
        .groupBy(*BAR_KEY)
        .agg(count("*").alias("tick_count"), array(*late_counts).alias("by_delay"))
        .select("symbol", "tick_count", inline("by_delay"))
        .groupBy("delay_s", "symbol")
        .agg(
            expr("sum(tick_count) as tick_count"),
            expr("sum(late_ticks) as late_ticks"),
            expr("count_if(late_ticks > 0) as damaged_bars"),
            expr("count_if(late_ticks = tick_count) as lost_bars"),
        )
    )


def repaired_bars(
    ticks: DataFrame, delay_s: int = 2 * MINUTE, batch_s: int = 10
) -> DataFrame:
    """Recompute only the bars from which a stream dropped late ticks, and add their ``late_ticks`` count."""
    late_count = count_if(col("overdue_s") >= delay_s).alias("late_ticks")
    return (
        with_lateness(ticks, batch_s)
        .groupBy(*BAR_KEY)
        .agg(*bar_aggregates(), late_count)
        .filter("late_ticks > 0")
    )


def with_lateness(ticks: DataFrame, batch_s: int) -> DataFrame:
    """Add each tick's ``window_start`` and ``overdue_s``, assuming micro-batches of ``batch_s`` seconds of arrivals.

    ``overdue_s`` is how far the maximum event time of all earlier batches is past the end of the tick's bar, so
    the tick is late for any watermark delay up to that value. It is null in the first batch. The running maximum
    is computed over one row per batch rather than over all ticks.
    """
    batched = ticks.withColumns(
        {
            "batch": time_bucket_index("arrived_at", batch_s),
            "window_start": floor_time("event_ts", MINUTE),
        }
    )
    max_event_times = batched.groupBy("batch").agg(F.max("event_ts").alias("seen"))
    timeline = Timeline([], ["batch"], floor_div(col("batch"), max(1, DAY // batch_s)))
    watermarks = materialize(
        with_preceding_aggregates(max_event_times, timeline, seen=highest("seen")),
        "watermarks",
    )
    overdue_s = unix_seconds("seen") - unix_seconds("window_start") - MINUTE
    return (
        batched.join(broadcast_if_small(watermarks), "batch")
        .withColumn("overdue_s", overdue_s)
        .drop("batch", "seen")
    )
