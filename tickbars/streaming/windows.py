"""Stateful operators on tick streams.

All use built-in aggregations, which partially aggregate before the shuffle and keep one small state row per
active key. All symbols share one watermark: the maximum event time seen so far minus the allowed ``delay``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    isnotnull,
    max_by,
    min_by,
    session_window,
    struct,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

from tickbars.functions.numbers import finite
from tickbars.functions.payload import message_digest
from tickbars.functions.times import MINUTE
from tickbars.operators.bars import BAR_COLUMNS, bar_aggregates, flatten_window
from tickbars.operators.ticks import normalize_ticks, filter_priced_ticks, tick_sort_key

BAR_WIDTH = "1 minute"
WATERMARK_DELAY = "2 minutes"


def apply_watermark(ticks: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Apply an event-time watermark. Late ticks are dropped once it reaches the end of their window."""
    return ticks.withWatermark("event_ts", delay)


def stream_bars(
    ticks: DataFrame, width: str = BAR_WIDTH, delay: str = WATERMARK_DELAY
) -> DataFrame:
    """Aggregate ticks into bars per symbol.

    In append mode, each bar is emitted once, when the watermark reaches the end of its window.
    """
    return _aggregate_bars(apply_watermark(ticks, delay), F.window("event_ts", width))


def sliding_bars(
    ticks: DataFrame,
    width: str = "5 minutes",
    slide: str = BAR_WIDTH,
    delay: str = WATERMARK_DELAY,
) -> DataFrame:
    """Aggregate bars over sliding windows of ``width`` that start every ``slide``. Use in append mode."""
    return _aggregate_bars(
        apply_watermark(_drop_pre_epoch_ticks(ticks), delay),
        F.window("event_ts", width, slide),
    )


def deduplicated_bars(
    messages: DataFrame, width: str = BAR_WIDTH, delay: str = WATERMARK_DELAY
) -> DataFrame:
    """Deduplicate messages by key, value and event time, then aggregate them into bars. Use in append mode.

    A message stays in state exactly as long as its bar is open, so this accepts every late tick that
    :func:`stream_bars` would. Duplicates are removed with an aggregation because a streaming
    ``dropDuplicates`` would shuffle every copy in a retry storm to a single task.
    """
    ticks = apply_watermark(normalize_ticks(messages, keep=[message_digest()]), delay)
    deduplicated_ticks = ticks.groupBy(
        F.window("event_ts", width), "symbol", unix_micros("event_ts"), "digest"
    ).agg(F.max("close_price").alias("close_price"), F.max("volume").alias("volume"))
    return _aggregate_bars(deduplicated_ticks, col("window"))


def live_bars(
    ticks: DataFrame, width: str = BAR_WIDTH, delay: str = WATERMARK_DELAY
) -> DataFrame:
    """Aggregate bars with their ``last_price``. In update mode, a bar is emitted whenever a tick changes it."""
    priced_sort_key = when(isnotnull("close_price"), tick_sort_key())
    return _aggregate_bars(
        apply_watermark(ticks, delay),
        F.window("event_ts", width),
        last_price=max_by("close_price", priced_sort_key),
    )


def latest_prices(ticks: DataFrame) -> DataFrame:
    """Return each symbol's latest priced tick and its all-time high and low. Use in update mode.

    Ticks are ordered by event time, so a late tick cannot overwrite a newer price and no watermark is needed.
    """
    return (
        filter_priced_ticks(ticks)
        .groupBy("symbol")
        .agg(
            F.max(struct("event_ts", "tick_id", "close_price")).alias("newest"),
            F.max("close_price").alias("high_price"),
            F.min("close_price").alias("low_price"),
        )
        .select(
            "symbol",
            "newest.tick_id",
            "newest.event_ts",
            "newest.close_price",
            "high_price",
            "low_price",
        )
    )


def activity_sessions(
    ticks: DataFrame, gap: str = "2 minutes", delay: str = WATERMARK_DELAY
) -> DataFrame:
    """Aggregate each symbol's ticks into session windows. Use in append mode.

    Ticks at most ``gap`` apart belong to the same session, which ends ``gap`` after its last tick.
    """
    sessions = (
        apply_watermark(_drop_pre_epoch_ticks(ticks), delay)
        .groupBy("symbol", session_window("event_ts", gap))
        .agg(
            count("*").alias("tick_count"), F.sum(finite("volume")).alias("sum_volume")
        )
    )
    return sessions.selectExpr(
        "symbol",
        "session_window.start as session_start",
        "session_window.end as session_end",
        "tick_count",
        "sum_volume",
    )


def price_alerts(
    ticks: DataFrame,
    threshold: float = 0.01,
    width_s: int = MINUTE,
    delay: str = WATERMARK_DELAY,
) -> DataFrame:
    """Return bars whose average price changed by more than ``threshold`` from the preceding bar. Use in append mode.

    Closed bars feed a sliding window that spans two bars. That window ends with the later bar, so the alert
    is emitted in the same micro-batch that closes the bar.
    """
    width = f"{width_s} seconds"
    pair_width = f"{2 * width_s} seconds"
    avg_prices = (
        apply_watermark(filter_priced_ticks(ticks), delay)
        .groupBy("symbol", F.window("event_ts", width))
        .agg(avg("close_price").alias("price"))
        .withColumn("start_s", unix_seconds("window.start"))
    )
    bar_pairs = avg_prices.groupBy("symbol", F.window("window", pair_width, width)).agg(
        count("*").alias("bar_count"),
        timestamp_seconds(F.max("start_s")).alias("window_start"),
        max_by("price", "start_s").alias("avg_price"),
        min_by("price", "start_s").alias("previous_price"),
    )
    return (
        bar_pairs.withColumn("price_change", expr("avg_price / previous_price - 1"))
        .filter((col("bar_count") == 2) & (F.abs("price_change") > threshold))
        .select("symbol", "window_start", "avg_price", "previous_price", "price_change")
    )


def _aggregate_bars(
    ticks: DataFrame, window: Column, **extra_aggs: Column
) -> DataFrame:
    aliased_aggs = [aggregate.alias(name) for name, aggregate in extra_aggs.items()]
    return flatten_window(
        ticks.groupBy(window, "symbol").agg(*bar_aggregates(), *aliased_aggs)
    ).select(*BAR_COLUMNS, *extra_aggs)


def _drop_pre_epoch_ticks(ticks: DataFrame) -> DataFrame:
    """Drop ticks before the Unix epoch (the initial watermark), which could otherwise enter windows that span it."""
    return ticks.filter("event_ts >= timestamp_seconds(0)")
