"""Plans that compute analytics on the tick archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickbars.operators import sketches, trades
from tickbars.plans import sql_parts as sql
from tickbars.sources.tables import load_table

_DISTINCT_PRICED_TICKS = f"(select distinct * from {sql.PRICED_TICKS})"


def ohlcv_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ticks into one-minute OHLCV bars."""
    return trades.ohlcv_bars(load_table(spark, data_dir, "ticks"))


OHLCV_BARS_SQL = f"""
select symbol, date_trunc('minute', event_ts) as window_start,
       first(close_price order by event_ts, tick_id) as open_price, max(close_price) as high_price,
       min(close_price) as low_price, last(close_price order by event_ts, tick_id) as close_price,
       coalesce(sum(size), 0) as volume, sum(close_price * size) / sum(size) as vwap, count(*) as trade_count
from (select *, {sql.positive("volume")} as size from {_DISTINCT_PRICED_TICKS}) group by all
"""


def turnover_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ticks into turnover (dollar) bars of 10,000 in traded value each."""
    return trades.turnover_bars(load_table(spark, data_dir, "ticks"))


TURNOVER_BARS_SQL = f"""
with valued as (
    select *, case when close_price * volume > 0 and close_price * volume < 1e12
                   then floor(close_price * volume)::bigint else 0 end as value
    from {_DISTINCT_PRICED_TICKS}
), numbered as (
    select *, ((sum(value) over (partition by symbol order by event_ts, tick_id) - value) // 10000)::bigint
               as bar_no
    from valued
)
select symbol, bar_no, min(event_ts) as first_ts, max(event_ts) as last_ts,
       first(close_price order by event_ts, tick_id) as open_price, max(close_price) as high_price,
       min(close_price) as low_price, last(close_price order by event_ts, tick_id) as close_price,
       sum(value)::bigint as turnover, count(*) as tick_count
from numbered group by all
"""


def outlier_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outlier ticks priced at more than twice or less than half their five-minute median."""
    return trades.outlier_ticks(load_table(spark, data_dir, "ticks"))


OUTLIER_TICKS_SQL = f"""
select tick_id, symbol, event_ts, close_price, median(close_price) over neighbours as median_price
from {_DISTINCT_PRICED_TICKS} window neighbours as (partition by symbol, {sql.bucket("event_ts", 300)})
qualify count(*) over neighbours >= 5 and (close_price > 2 * median_price or close_price < median_price / 2)
"""


def cross_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tick's cross rate against the most traded symbol."""
    return trades.compute_cross_rates(load_table(spark, data_dir, "ticks"))


CROSS_RATES_SQL = f"""
with used as (
    select *, (select symbol from {_DISTINCT_PRICED_TICKS} group by symbol order by count(*) desc, symbol limit 1) as base_symbol
    from {_DISTINCT_PRICED_TICKS}
), quotes as (
    select * from used where symbol = base_symbol
    qualify row_number() over (partition by event_ts order by tick_id desc) = 1
)
select t.tick_id, t.symbol, t.event_ts, t.base_symbol,
       if(q.event_ts >= t.event_ts - interval 60 second, q.tick_id, null) as base_tick_id,
       if(base_tick_id is null, null, t.close_price / q.close_price) as rate
from used t asof left join quotes q on t.event_ts >= q.event_ts
where t.symbol != t.base_symbol
"""


def chart_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample to the first, last, low and high ticks per symbol and 15-minute bucket, preserving chart extremes."""
    return trades.downsample_chart_points(load_table(spark, data_dir, "ticks"))


CHART_POINTS_SQL = f"""
select tick_id, symbol, event_ts, close_price, concat_ws(',',
    if(row_number() over (bucket order by event_ts, tick_id) = 1, 'first', null),
    if(row_number() over (bucket order by event_ts desc, tick_id desc) = 1, 'last', null),
    if(row_number() over (bucket order by close_price, event_ts, tick_id) = 1, 'low', null),
    if(row_number() over (bucket order by close_price desc, event_ts, tick_id) = 1, 'high', null)
) as roles
from {_DISTINCT_PRICED_TICKS} window bucket as (partition by symbol, {sql.bucket("event_ts", 900)})
qualify roles != ''
"""


def approx_series_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct symbols and bars, per hour and overall."""
    return sketches.estimate_series_cardinality(load_table(spark, data_dir, "ticks"))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each symbol's hourly median price and a price range that is robust to outliers."""
    return sketches.estimate_price_quantiles(load_table(spark, data_dir, "ticks"))


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate typical and tail arrival latency per hour."""
    return sketches.estimate_delay_quantiles(load_table(spark, data_dir, "ticks"))
