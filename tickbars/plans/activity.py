"""Plans for top movers, volume leaders and volume patterns from the time-series store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickbars.operators import activity
from tickbars.plans import sql_parts as sql
from tickbars.sources.tables import load_table

_TRADED_POINTS = (
    f"(select * from {sql.POINTS} where isfinite(sum_volume) and sum_volume > 0)"
)


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five gainers and top five losers per day."""
    return activity.rank_top_movers(load_table(spark, data_dir, "series_points"))


TOP_MOVERS_SQL = f"""
with moves as (
    select point_ts::date as trade_date, symbol, arg_min(avg_price, point_ts) as first_price,
           arg_max(avg_price, point_ts) as last_price, last_price / first_price - 1 as price_change
    from {sql.POINTS} where isfinite(avg_price) and avg_price > 0 group by trade_date, symbol
)
select trade_date, if(price_change > 0, 'gainer', 'loser') as direction,
       (row_number() over (
           partition by trade_date, price_change > 0 order by abs(price_change) desc, symbol))::int as rank_no,
       symbol, first_price, last_price, price_change
from moves where price_change != 0 qualify rank_no <= 5
"""


def volume_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten symbols by turnover per hour."""
    return activity.rank_volume_leaders(load_table(spark, data_dir, "series_points"))


VOLUME_LEADERS_SQL = f"""
with hourly as (
    select date_trunc('hour', point_ts) as hour_start, symbol,
           list_reduce(list_sort(list(avg_price * sum_volume)), lambda total, value: total + value) as turnover
    from {_TRADED_POINTS} where isfinite(avg_price) and avg_price > 0 group by all
)
select hour_start,
       (row_number() over (partition by hour_start order by turnover desc, symbol))::int as rank_no,
       symbol, turnover, turnover / sum(turnover) over (partition by hour_start) as market_share
from hourly qualify rank_no <= 10
"""


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minutes in which a symbol's volume exceeded five times its trailing 24-hour average."""
    return activity.detect_volume_spikes(load_table(spark, data_dir, "series_points"))


VOLUME_SPIKES_SQL = f"""
select symbol, point_ts, sum_volume, avg(sum_volume) over past_day as usual_volume,
       count(*) over past_day as history_count
from {_TRADED_POINTS}
window past_day as (
    partition by symbol order by point_ts
    range between interval 24 hour preceding and interval 1 microsecond preceding
)
qualify history_count >= 10 and sum_volume > 5 * usual_volume
"""


def intraday_volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's mean share of daily volume by hour of day."""
    return activity.compute_intraday_volume_profile(
        load_table(spark, data_dir, "series_points")
    )


VOLUME_PROFILE_SQL = f"""
with shares as (
    select symbol, hour(point_ts)::int as hour_of_day, point_ts::date as day,
           sum_volume / sum(sum_volume) over (partition by symbol, point_ts::date) as share,
           count(distinct point_ts::date) over (partition by symbol) as trading_days
    from {_TRADED_POINTS}
)
select symbol, hour_of_day, sum(share / trading_days) as mean_share, count(distinct day) as active_days
from shares group by all
"""
