"""Forecast hourly volume as a per-symbol level multiplied by an hour-of-day seasonality.

The model is additive in log space and fitted with group means. Seasonality is the market-wide effect plus the
symbol's own deviation from it, shrunk toward zero when the symbol has little history.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, expr, log

from tickbars.functions.times import HOUR, utc_hour_of_day
from tickbars.operators.activity import aggregate_hourly_volumes

# Shrinkage priors: an effect observed over this many hours is halved; with far more data it is barely shrunk.
_MARKET_PRIOR_HOURS = 10
_SYMBOL_PRIOR_HOURS = 20


def forecast_volume(points: DataFrame, cutoff: datetime, hours: int = 24) -> DataFrame:
    """Return forecast and actual hourly volume from ``cutoff`` onward for each symbol seen before it.

    The model is fitted only on points before the cutoff, which must fall on an hour boundary.
    """
    first_hour, remainder_s = divmod(int(cutoff.timestamp()), HOUR)
    if remainder_s or cutoff.microsecond or hours < 1:
        raise ValueError(
            "the cutoff must be a whole hour, and there must be an hour to forecast"
        )
    hourly_stats = (
        aggregate_hourly_volumes(points.filter(col("point_ts") < cutoff))
        .groupBy("symbol", utc_hour_of_day("hour_start").alias("hour_of_day"))
        .agg(avg(log("volume")).alias("log_volume"), count("*").alias("hour_count"))
    )
    market_seasonality = (
        hourly_stats.withColumn(
            "excess", col("log_volume") - _symbol_mean("log_volume")
        )
        .groupBy("hour_of_day")
        .agg(
            expr(
                f"sum(excess * hour_count) / (sum(hour_count) + {_MARKET_PRIOR_HOURS}) as rhythm"
            )
        )
    )
    symbol_seasonality_sql = f"(log_volume - rhythm - level) * hour_count / (hour_count + {_SYMBOL_PRIOR_HOURS})"
    # The broadcast table and each symbol's collected list are both bounded at 24 entries.
    symbol_effects = (
        hourly_stats.join(broadcast(market_seasonality), "hour_of_day")
        .withColumn("level", _symbol_mean("log_volume - rhythm"))
        .groupBy("symbol")
        .agg(
            F.max("level").alias("level"),
            expr(
                f"map_from_entries(collect_list(struct(hour_of_day, {symbol_seasonality_sql}))) as own_rhythm"
            ),
        )
    )
    actuals = aggregate_hourly_volumes(points.filter(col("point_ts") >= cutoff))
    return (
        symbol_effects.withColumn(
            "hour", expr(f"explode(sequence({first_hour}L, {first_hour + hours - 1}L))")
        )
        .selectExpr(
            "*",
            f"timestamp_seconds(hour * {HOUR}) as hour_start",
            "int(pmod(hour, 24)) as hour_of_day",
        )
        .join(broadcast(market_seasonality), "hour_of_day", "left")
        .join(actuals, ["symbol", "hour_start"], "left")
        .selectExpr(
            "symbol",
            "hour_start",
            "volume as actual_volume",
            "exp(level + zeroifnull(rhythm) + zeroifnull(try_element_at(own_rhythm, hour_of_day))) as forecast_volume",
        )
    )


def _symbol_mean(value_sql: str) -> Column:
    symbol_window = Window.partitionBy("symbol")
    return expr(f"sum(({value_sql}) * hour_count)").over(symbol_window) / F.sum(
        "hour_count"
    ).over(symbol_window)
