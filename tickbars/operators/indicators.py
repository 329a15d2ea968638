"""Technical indicators computed in time order over each asset's full history of clean candles.

:mod:`tickbars.operators.ordered` splits each history across tasks; indicators do not reset at slice boundaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    expr,
    isnotnull,
    lag,
    least,
    lit,
    stddev_pop,
    when,
)

from tickbars.functions.numbers import clamp
from tickbars.functions.times import HOUR, time_bucket_index
from tickbars.operators.joins import join_summary
from tickbars.operators.ordered import (
    Timeline,
    highest,
    latest,
    total,
    with_decayed_sums,
    with_preceding_aggregates,
    with_trailing_window,
)
from tickbars.operators.returns import CANDLE_KEY

# Differences within this fraction of the slow average are floating-point error and are treated as ties.
CROSSOVER_TOLERANCE = 1e-9


def asset_timeline() -> Timeline:
    """Return a timeline that orders each asset's candles by time, in six-hour slices."""
    return Timeline(
        ["asset_id"], ["candle_ts"], time_bucket_index("candle_ts", 6 * HOUR)
    )


def compute_moving_average_bands(
    candles: DataFrame, length: int = 20, num_stddevs: float = 2.0
) -> DataFrame:
    """Compute Bollinger Bands: the mean of the last ``length`` closes +/- ``num_stddevs`` population std devs."""

    def build_band_columns(window: WindowSpec) -> dict[str, Column]:
        stddev = stddev_pop("close_price").over(window.rowsBetween(1 - length, 0))
        return {
            "moving_avg": _full_window_mean(window, length),
            "spread": stddev * num_stddevs,
        }

    return with_trailing_window(
        candles, asset_timeline(), "close_price", length, build_band_columns
    ).selectExpr(
        *CANDLE_KEY,
        "close_price",
        "moving_avg",
        "moving_avg + spread as upper_band",
        "moving_avg - spread as lower_band",
    )


def find_moving_average_crossovers(
    candles: DataFrame, fast: int = 5, slow: int = 20
) -> DataFrame:
    """Return the candles at which the fast moving average crosses the slow one."""

    def build_average_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "fast_avg": _full_window_mean(window, fast),
            "slow_avg": _full_window_mean(window, slow),
        }

    trends = (
        with_trailing_window(
            candles,
            asset_timeline(),
            "close_price",
            max(fast, slow),
            build_average_columns,
        )
        .filter(f"abs(fast_avg - slow_avg) > {CROSSOVER_TOLERANCE}d * slow_avg")
        .withColumn("above", expr("fast_avg > slow_avg"))
    )
    return (
        with_preceding_aggregates(trends, asset_timeline(), was_above=latest("above"))
        .filter("above != was_above")
        .selectExpr(
            *CANDLE_KEY, "if(above, 'up', 'down') as direction", "fast_avg", "slow_avg"
        )
    )


def max_drawdown(candles: DataFrame) -> DataFrame:
    """Compute each asset's maximum drawdown, with its peak, trough and recovery timestamps."""
    drawdowns = with_preceding_aggregates(
        candles, asset_timeline(), peak=highest("close_price")
    ).selectExpr(
        "asset_id",
        "candle_ts",
        "peak",
        "1 - close_price / greatest(peak, close_price) as drawdown",
    )
    max_drawdowns = (
        drawdowns.groupBy("asset_id")
        .agg(
            expr(
                "min_by(struct(drawdown, peak, candle_ts), struct(-drawdown, candle_ts)) as fall"
            )
        )
        .selectExpr(
            "asset_id",
            "fall.drawdown as max_drawdown",
            "if(fall.drawdown > 0, fall.peak, null) as peak",
            "if(fall.drawdown > 0, fall.candle_ts, null) as trough_ts",
        )
    )
    return (
        join_summary(candles, max_drawdowns, ["asset_id"])
        .groupBy("asset_id")
        .agg(
            expr("max(max_drawdown) as max_drawdown"),
            expr("min(candle_ts) filter (where close_price = peak) as peak_ts"),
            expr("max(trough_ts) as trough_ts"),
            expr(
                "min(candle_ts) filter (where close_price >= peak and candle_ts > trough_ts) as recovered_ts"
            ),
        )
    )


def compute_ema_macd(
    candles: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9
) -> DataFrame:
    """Compute the fast and slow EMAs of the close, their difference ``macd``, and its EMA ``macd_signal``.

    Spans must be at least 2. Each EMA is tracked as its lag behind the price, which is a decayed sum of
    price changes and exactly zero while the price is flat.
    """
    decays = {
        "fast": 1 - 2 / (fast + 1),
        "slow": 1 - 2 / (slow + 1),
        "signal": 1 - 2 / (signal + 1),
    }
    lags = {
        f"{name}_lag": (col("change") * decay, decay) for name, decay in decays.items()
    }
    emas = with_decayed_sums(
        _with_price_changes(candles), ["asset_id"], "position", **lags
    ).selectExpr(
        "*",
        "close_price - fast_lag as ema_fast",
        "close_price - slow_lag as ema_slow",
        "slow_lag - fast_lag as macd",
    )

    def smoothed_lag(name: str) -> Column:
        # An EMA of an EMA is a fixed linear combination of the two single EMAs, unless their spans are equal.
        weight = (
            (1 - decays["signal"]) * decays[name] / (decays[name] - decays["signal"])
        )
        return col(f"{name}_lag") * weight + col("signal_lag") * (1 - weight)

    if signal in (fast, slow):
        second_pass = (col("macd") * (1 - decays["signal"]), decays["signal"])
        emas = with_decayed_sums(
            emas, ["asset_id"], "position", macd_signal=second_pass
        )
    else:
        emas = emas.withColumn(
            "macd_signal", smoothed_lag("slow") - smoothed_lag("fast")
        )
    return emas.select(*CANDLE_KEY, "ema_fast", "ema_slow", "macd", "macd_signal")


def compute_rsi(candles: DataFrame, period: int = 14) -> DataFrame:
    """Compute Wilder's relative strength index (0 to 100), which is null until there are ``period`` price changes."""
    decay = 1 - 1 / period
    # Scale up the initial changes to cancel their later decay, so the average is seeded with a simple mean.
    weight = F.pow(lit(decay), least(col("position") - period, lit(0))) / period
    smoothed = with_decayed_sums(
        _with_price_changes(candles),
        ["asset_id"],
        "position",
        gain=(expr("greatest(change, 0d)") * weight, decay),
        loss=(expr("greatest(-change, 0d)") * weight, decay),
    )
    rsi = clamp(expr("coalesce(100 * try_divide(gain, gain + loss), 50d)"), 0.0, 100.0)
    return smoothed.select(
        *CANDLE_KEY, when(col("position") >= period, rsi).alias("rsi")
    )


def _full_window_mean(window: WindowSpec, length: int) -> Column:
    """Return the mean of the last ``length`` closes, or null if there are fewer."""
    is_full = isnotnull(lag("close_price", length - 1).over(window))
    return when(is_full, avg("close_price").over(window.rowsBetween(1 - length, 0)))


def _with_price_changes(candles: DataFrame) -> DataFrame:
    """Add each candle's zero-based ``position`` in the asset's history and its ``change`` from the previous close."""
    lagged = with_preceding_aggregates(
        candles, asset_timeline(), earlier=total(lit(1)), before=latest("close_price")
    )
    return lagged.selectExpr(
        *CANDLE_KEY,
        "close_price",
        "coalesce(earlier, 0) as position",
        "coalesce(close_price - before, 0d) as change",
    )
