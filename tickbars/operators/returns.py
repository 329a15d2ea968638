"""Candle cleaning, log returns, and derived asset-level and market-level metrics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    expr,
    isnotnull,
    lead,
    lit,
    max_by,
    regr_slope,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from tickbars.functions.numbers import is_positive, positive_or_null, weighted_mean
from tickbars.functions.times import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    floor_time,
    time_bucket_index,
    utc_date,
)
from tickbars.operators.joins import join_summary
from tickbars.operators.ordered import Timeline, total, with_preceding_aggregates
from tickbars.schemas import CANDLE_MEASURES

CANDLE_KEY = ("asset_id", "candle_ts")
RETURN_HORIZONS = {"return_1m": MINUTE, "return_15m": 15 * MINUTE, "return_1d": DAY}


def filter_valid_candles(history: DataFrame) -> DataFrame:
    """Keep rows with a non-null asset and timestamp and a finite positive close."""
    return history.filter("asset_id is not null and candle_ts is not null").filter(
        is_positive("close_price")
    )


def deduplicate_candles(history: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Return the key, close and ``extra`` columns of the last-loaded valid candle per asset and timestamp."""
    latest_values = [
        expr(f"max_by({name}, row_id) as {name}") for name in ("close_price", *extra)
    ]
    return filter_valid_candles(history).groupBy(*CANDLE_KEY).agg(*latest_values)


def with_lagged_closes(
    history: DataFrame,
    lags_s: Mapping[str, int],
    extra: Sequence[str] = (),
    period: str | None = None,
) -> DataFrame:
    """Return deduplicated candles with one lagged close per named lag, null if no candle exists at exactly that lag.

    Each row is exploded to its own timestamp and to that timestamp plus each lag. A single aggregation then picks
    the last-loaded row for every lag, which avoids a separate deduplication and one self-join per lag.

    If a ``period`` column is given, it is retained and lags do not cross period boundaries. This path needs only one
    sort by period, asset and timestamp, and the result keeps the partitioning of that sort.
    """
    if period is not None:
        return _with_lagged_closes_by_period(
            filter_valid_candles(history), lags_s, extra, period
        )

    def latest_at_lag(column: str, lag_s: int, name: str) -> Column:
        return expr(f"max_by({column}, if(lag_s = {lag_s:d}, row_id, null)) as {name}")

    current_values = [latest_at_lag(name, 0, name) for name in ("close_price", *extra)]
    lagged_closes = [
        latest_at_lag("close_price", lag_s, name) for name, lag_s in lags_s.items()
    ]
    shifted_ts = f"timestamp_micros(unix_micros(candle_ts) + lag_s * {MICROS_PER_SECOND}L) as candle_ts"
    return (
        filter_valid_candles(history)
        .withColumn("lag_s", explode(lit(sorted({0, *lags_s.values()}))))
        .groupBy("asset_id", expr(shifted_ts))
        .agg(*current_values, *lagged_closes)
        .filter(isnotnull("close_price"))
    )


def compute_candle_returns(
    history: DataFrame,
    horizons_s: Mapping[str, int] = RETURN_HORIZONS,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Return deduplicated candles with one log return per named horizon. Gaps are not filled and yield nulls."""
    returns = {name: expr(f"ln(close_price / {name})") for name in horizons_s}
    return with_lagged_closes(history, horizons_s, extra).withColumns(returns)


def compute_minute_returns(history: DataFrame, period: str | None = None) -> DataFrame:
    """Return ``asset_id``, ``candle_ts`` and ``log_return`` for each candle with a predecessor one minute earlier.

    See :func:`with_lagged_closes` for ``period``.
    """
    lagged = with_lagged_closes(history, {"before": MINUTE}, period=period).filter(
        isnotnull("before")
    )
    return lagged.withColumn("log_return", expr("ln(close_price / before)")).drop(
        "close_price", "before"
    )


def resample_candles(history: DataFrame, width_s: int = HOUR) -> DataFrame:
    """Resample deduplicated candles to one per asset and ``period_start``, using only finite positive values."""
    other_measures = [name for name in CANDLE_MEASURES if name != "close_price"]
    return (
        deduplicate_candles(history, other_measures)
        .withColumns({name: positive_or_null(name) for name in other_measures})
        .groupBy("asset_id", floor_time("candle_ts", width_s).alias("period_start"))
        .agg(
            expr(
                "min_by(open_price, if(open_price is null, null, candle_ts)) as open_price"
            ),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            max_by("close_price", "candle_ts").alias("close_price"),
            weighted_mean(col("vwap"), col("volume")).alias("vwap"),
            zeroifnull(F.sum("volume")).alias("volume"),
            zeroifnull(F.sum("trade_count")).alias("trade_count"),
            count("*").alias("candle_count"),
        )
    )


def compute_realized_volatility(returns: DataFrame) -> DataFrame:
    """Compute the square root of the sum of squared minute returns per asset and UTC day."""
    return returns.groupBy("asset_id", utc_date("candle_ts").alias("trade_date")).agg(
        count("*").alias("return_count"),
        expr("sqrt(sum(log_return * log_return)) as volatility"),
    )


def compute_market_returns(returns: DataFrame) -> DataFrame:
    """Compute the equal-weighted ``market_return`` and total, advancing and declining asset counts per timestamp."""
    return returns.groupBy("candle_ts").agg(
        count("*").alias("asset_count"),
        expr("count_if(log_return > 0) as advancing"),
        expr("count_if(log_return < 0) as declining"),
        avg("log_return").alias("market_return"),
    )


def compute_market_index(returns: DataFrame, base_level: float = 100.0) -> DataFrame:
    """Compound the market returns into an ``index_level``."""
    timeline = Timeline([], ["candle_ts"], time_bucket_index("candle_ts", DAY))
    cumulative = with_preceding_aggregates(
        compute_market_returns(returns), timeline, earlier=total("market_return")
    )
    level = expr("exp(coalesce(earlier, 0) + market_return)") * base_level
    return cumulative.withColumn("index_level", level).drop("earlier", "market_return")


def compute_asset_beta(returns: DataFrame, min_returns: int = 30) -> DataFrame:
    """Compute each asset's beta and R squared against the market; null where zero variance leaves them undefined."""

    def has_variance(name: str) -> Column:
        return F.min(name) < F.max(name)

    market = compute_market_returns(returns).select("candle_ts", "market_return")
    beta = when(
        has_variance("market_return"), regr_slope("log_return", "market_return")
    )
    r_squared = when(
        has_variance("log_return"), beta * regr_slope("market_return", "log_return")
    )
    return (
        join_summary(returns, market, ["candle_ts"])
        .groupBy("asset_id")
        .agg(
            count("*").alias("return_count"),
            beta.alias("beta"),
            r_squared.alias("r_squared"),
        )
        .filter(col("return_count") >= min_returns)
    )


def _with_lagged_closes_by_period(
    candles: DataFrame, lags_s: Mapping[str, int], extra: Sequence[str], period: str
) -> DataFrame:
    window = Window.partitionBy(period, "asset_id")

    def lagged_close(lag_s: int) -> Column:
        offset = -lag_s * MICROS_PER_SECOND
        return F.max("close_price").over(
            window.orderBy("micros").rangeBetween(offset, offset)
        )

    return (
        candles.filter(isnotnull("row_id"))
        .withColumn("micros", unix_micros("candle_ts"))
        .withColumn(
            "next_micros", lead("micros").over(window.orderBy("micros", "row_id"))
        )
        .filter("next_micros is distinct from micros")
        .withColumns({name: lagged_close(lag_s) for name, lag_s in lags_s.items()})
        .select(
            "asset_id",
            timestamp_micros("micros").alias("candle_ts"),
            "close_price",
            *extra,
            *lags_s,
            period,
        )
    )
