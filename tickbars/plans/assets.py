"""Plans for returns, technical indicators and correlations from the candle history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickbars.jobs.backtest import backtest
from tickbars.operators import correlation, indicators, patterns, returns, risk
from tickbars.plans import sql_parts as sql
from tickbars.schemas import CANDLE_MEASURES
from tickbars.scratch import materialize, new_scratch_path
from tickbars.sources.tables import load_table

_HISTORY_WINDOW = "window history as (partition by asset_id order by candle_ts)"
_NUMBERED_CANDLES = f"""(
    select asset_id, candle_ts, close_price, row_number() over history as n,
           close_price - lag(close_price) over history as change
    from {sql.CLEAN_CANDLES} {_HISTORY_WINDOW}
)"""


def resample_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each asset's history to hourly candles."""
    return returns.resample_candles(_load_history(spark, data_dir)).withColumnRenamed(
        "period_start", "hour_start"
    )


HOURLY_CANDLES_SQL = f"""
with counted as (
    select asset_id, candle_ts, {", ".join(f"{sql.positive(name)} as {name}" for name in CANDLE_MEASURES)}
    from {sql.CLEAN_CANDLES}
)
select asset_id, date_trunc('hour', candle_ts) as hour_start, arg_min(open_price, candle_ts) as open_price,
       max(high_price) as high_price, min(low_price) as low_price, arg_max(close_price, candle_ts) as close_price,
       sum(vwap * volume) / sum(volume) filter (vwap is not null) as vwap, coalesce(sum(volume), 0) as volume,
       coalesce(sum(trade_count), 0) as trade_count, count(*) as candle_count
from counted group by all
"""


def candle_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log returns over one minute, fifteen minutes and one day."""
    return returns.compute_candle_returns(_load_history(spark, data_dir))


def log_return_sql(seconds: int) -> str:
    """Build the SQL expression for a clean candle's log return against the candle exactly ``seconds`` earlier."""
    frame = f"range between interval {seconds} second preceding and interval {seconds} second preceding"
    return f"ln(close_price / max(close_price) over (partition by asset_id order by candle_ts {frame}))"


CANDLE_RETURNS_SQL = f"""
select asset_id, candle_ts, close_price, {log_return_sql(60)} as return_1m,
       {log_return_sql(900)} as return_15m, {log_return_sql(86_400)} as return_1d
from {sql.CLEAN_CANDLES}
"""


def moving_average_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20-candle moving average with Bollinger Bands at two standard deviations."""
    return indicators.compute_moving_average_bands(_load_clean_candles(spark, data_dir))


MOVING_AVERAGE_BANDS_SQL = f"""
with moving as (
    select asset_id, candle_ts, close_price, if(n >= 20, avg(close_price) over last_20, null) as moving_avg,
           stddev_pop(close_price) over last_20 as deviation
    from {_NUMBERED_CANDLES} window last_20 as (partition by asset_id order by n rows 19 preceding)
)
select * exclude (deviation), moving_avg + 2 * deviation as upper_band, moving_avg - 2 * deviation as lower_band
from moving
"""


def moving_average_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find crossovers between the 5-candle and 20-candle moving averages."""
    return indicators.find_moving_average_crossovers(
        _load_clean_candles(spark, data_dir)
    )


CROSSOVERS_SQL = f"""
with averages as (
    select *, avg(close_price) over (history rows 4 preceding) as fast_avg,
           avg(close_price) over (history rows 19 preceding) as slow_avg
    from {_NUMBERED_CANDLES} {_HISTORY_WINDOW}
), sided as (
    select asset_id, candle_ts, if(fast_avg > slow_avg, 'up', 'down') as direction, fast_avg, slow_avg
    from averages where n >= 20 and abs(fast_avg - slow_avg) > 1e-9 * slow_avg
)
select * from sided {_HISTORY_WINDOW} qualify direction != lag(direction) over history
"""


def strategy_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the crossover strategy with a 0.1% fee and return daily results per asset against buy-and-hold."""
    candles = materialize(_load_clean_candles(spark, data_dir), "candles")
    signals = materialize(indicators.find_moving_average_crossovers(candles), "signals")
    return backtest(candles, signals, new_scratch_path(spark, "ledger"), fee=0.001)


BACKTEST_SQL = f"""
with recursive steps as materialized (
    select asset_id, candle_ts, close_price, n, lag(direction) over history as due
    from {_NUMBERED_CANDLES} left join ({CROSSOVERS_SQL}) using (asset_id, candle_ts) {_HISTORY_WINDOW}
), walk as (
    select distinct asset_id, 0::bigint as n, false as filled, false as holding, 1::double as balance from steps
    union all
    select s.asset_id, s.n, coalesce((due = 'up') != w.holding, false) as trades, w.holding != trades,
           case when not trades then balance when w.holding then 0.999::double * balance * close_price
                else 0.999::double * balance / close_price end
    from walk w join steps s on s.asset_id = w.asset_id and s.n = w.n + 1
)
select asset_id, candle_ts::date as trade_date, count(*) filter (filled) as fill_count, arg_max(holding, n) as holding,
       arg_max(if(walk.holding, balance * close_price, balance), n) as equity,
       arg_max(close_price, n) / any_value(first_close) as buy_hold_equity
from steps join walk using (asset_id, n)
join (select asset_id, close_price as first_close from steps where n = 1) using (asset_id)
group by asset_id, trade_date
"""


def value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95% one-minute VaR, expected shortfall and breach counts per day for each asset and the market."""
    return risk.value_at_risk(
        returns.compute_minute_returns(_load_history(spark, data_dir))
    )


VALUE_AT_RISK_SQL = f"""
with returns as materialized {sql.MINUTE_RETURNS}, losses as materialized (
    select asset_id, candle_ts::date as trade_date, -r as loss from returns
    union all
    select null, candle_ts::date, -avg(r) from returns group by candle_ts
), histories as (
    select d.asset_id, d.trade_date, count(*) as history_count,
           list(loss order by loss desc)[:(count(*) + 19) // 20] as worst
    from (select distinct asset_id, trade_date from losses) d
    join losses l on l.asset_id is not distinct from d.asset_id and l.trade_date < d.trade_date
    group by d.asset_id, d.trade_date having count(*) >= 20
)
select h.asset_id, h.trade_date, history_count, worst[-1] as value_at_risk, list_avg(worst) as expected_shortfall,
       count(*) as return_count, count(*) filter (loss - worst[-1] > 1e-12) as breach_count
from histories h join losses l on l.asset_id is not distinct from h.asset_id and l.trade_date = h.trade_date
group by all
"""


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's maximum drawdown with its peak, trough and recovery timestamps."""
    return indicators.max_drawdown(_load_clean_candles(spark, data_dir))


MAX_DRAWDOWN_SQL = f"""
with peaks as (
    select asset_id, candle_ts, close_price, max(close_price) over history as peak
    from {sql.CLEAN_CANDLES} {_HISTORY_WINDOW}
), deepest as (
    select *, 1 - close_price / peak as drawdown from peaks
    qualify row_number() over (partition by asset_id order by drawdown desc, candle_ts) = 1
)
select asset_id, drawdown as max_drawdown,
       (select min(c.candle_ts) from peaks c
        where c.asset_id = d.asset_id and d.drawdown > 0 and c.close_price = d.peak) as peak_ts,
       if(drawdown > 0, candle_ts, null) as trough_ts,
       (select min(c.candle_ts) from peaks c
        where c.asset_id = d.asset_id and d.drawdown > 0 and c.close_price >= d.peak
          and c.candle_ts > d.candle_ts) as recovered_ts
from deepest d
"""


def ema_macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12- and 26-period EMAs, the MACD and its 9-period signal line."""
    return indicators.compute_ema_macd(_load_clean_candles(spark, data_dir))


EMA_MACD_SQL = f"""
with recursive numbered as materialized {_NUMBERED_CANDLES}, walk as (
    select asset_id, candle_ts, n, close_price as ema_fast, close_price as ema_slow, 0::double as macd_signal
    from numbered where n = 1
    union all
    select c.asset_id, c.candle_ts, c.n,
           w.ema_fast + (c.close_price - w.ema_fast) * 2 / 13 as fast,
           w.ema_slow + (c.close_price - w.ema_slow) * 2 / 27 as slow,
           w.macd_signal + (fast - slow - w.macd_signal) * 2 / 10
    from walk w join numbered c on c.asset_id = w.asset_id and c.n = w.n + 1
)
select asset_id, candle_ts, ema_fast, ema_slow, ema_fast - ema_slow as macd, macd_signal from walk
"""


def relative_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-period relative strength index (RSI)."""
    return indicators.compute_rsi(_load_clean_candles(spark, data_dir))


RELATIVE_STRENGTH_SQL = f"""
with recursive numbered as materialized {_NUMBERED_CANDLES}, walk as (
    select asset_id, 15::bigint as n, avg(greatest(change, 0)) as gain, avg(greatest(-change, 0)) as loss
    from numbered where n between 2 and 15 group by asset_id
    union all
    select c.asset_id, c.n, (13 * gain + greatest(change, 0)) / 14, (13 * loss + greatest(-change, 0)) / 14
    from walk w join numbered c on c.asset_id = w.asset_id and c.n = w.n + 1
)
select asset_id, candle_ts, if(gain + loss = 0, 50, 100 * gain / (gain + loss)) as rsi
from numbered left join walk using (asset_id, n)
"""


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's daily realized volatility."""
    return returns.compute_realized_volatility(_load_minute_returns(spark, data_dir))


REALIZED_VOLATILITY_SQL = f"""
select asset_id, candle_ts::date as trade_date, count(*) as return_count, sqrt(sum(r * r)) as volatility
from {sql.MINUTE_RETURNS} group by all
"""


def market_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an equal-weighted market index with counts of advancing and declining assets."""
    return returns.compute_market_index(_load_minute_returns(spark, data_dir))


MARKET_INDEX_SQL = f"""
select candle_ts, count(*) as asset_count, count(*) filter (r > 0) as advancing,
       count(*) filter (r < 0) as declining, 100 * exp(sum(avg(r)) over (order by candle_ts)) as index_level
from {sql.MINUTE_RETURNS} group by candle_ts
"""


def asset_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's beta and R-squared against the market."""
    return returns.compute_asset_beta(_load_minute_returns(spark, data_dir))


ASSET_BETA_SQL = f"""
select asset_id, count(*) as return_count, if(min(m) < max(m), regr_slope(r, m), null) as beta,
       if(min(m) < max(m) and min(r) < max(r), corr(r, m) ^ 2, null) as r_squared
from (select *, avg(r) over (partition by candle_ts) as m from {sql.MINUTE_RETURNS})
group by asset_id having count(*) >= 30
"""


def return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of minute returns for each asset pair with at least 30 shared timestamps."""
    return correlation.compute_return_correlation(_load_history(spark, data_dir))


RETURN_CORRELATION_SQL = f"""
select a.asset_id as asset_a, b.asset_id as asset_b, count(*) as shared_count,
       if(min(a.r) < max(a.r) and min(b.r) < max(b.r), corr(a.r, b.r), null) as correlation
from {sql.MINUTE_RETURNS} a join {sql.MINUTE_RETURNS} b on a.candle_ts = b.candle_ts and a.asset_id < b.asset_id
group by all having count(*) >= 30
"""


def correlation_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group assets into connected components, linking pairs with a correlation of at least 0.5."""
    return correlation.find_correlation_groups(_load_history(spark, data_dir))


CORRELATION_GROUPS_SQL = f"""
with recursive links as materialized (
    select unnest([asset_a, asset_b]) as a, unnest([asset_b, asset_a]) as b
    from ({RETURN_CORRELATION_SQL}) where correlation >= 0.5
), reach as (
    select distinct asset_id as a, asset_id as b from {sql.CLEAN_CANDLES}
    union
    select reach.a, links.b from reach join links on links.a = reach.b
)
select a as asset_id, min(b) as group_id, count(*) as group_size from reach group by a
"""


def similar_price_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five historical windows across the market most similar to each asset's last ten returns."""
    return patterns.find_similar_patterns(_load_history(spark, data_dir))


def _load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "candle_history")


def _load_clean_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    return returns.deduplicate_candles(_load_history(spark, data_dir))


def _load_minute_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return returns.compute_minute_returns(_load_history(spark, data_dir))
