"""Plans for dashboard queries against the time-series store."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tickbars.functions.times import MINUTE, floor_time
from tickbars.operators import grid, requests, series
from tickbars.plans import sql_parts as sql
from tickbars.sources.tables import load_table

TIME_RANGE = (
    datetime(2024, 3, 3, 0, 1, tzinfo=UTC),
    datetime(2024, 3, 6, 5, 58, tzinfo=UTC),
)
INTERVAL_S = 10 * MINUTE

_START, _END = (f"timestamp '{bound:%Y-%m-%d %H:%M:%S}'" for bound in TIME_RANGE)
_BUCKET = sql.bucket("point_ts", INTERVAL_S)


def _gap_fill_sql(sparse_sql: str, key: str) -> str:
    buckets = f"generate_series({sql.bucket(_START, INTERVAL_S)}, {_END}, to_seconds({INTERVAL_S}))"
    return f"""
    with sparse as ({sparse_sql})
    select * from (select unnest({buckets}) as bucket, {key} from (select distinct {key} from sparse))
    left join sparse using (bucket, {key})
    """


def time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points in the dashboard's time range."""
    return series.filter_time_range(_load_points(spark, data_dir), *TIME_RANGE)


TIME_RANGE_SQL = (
    f"select * from {sql.POINTS} where point_ts between {_START} and {_END}"
)


def mean_price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean price per symbol and bucket, omitting buckets with no price."""
    return series.mean_price_series(time_range(spark, data_dir), INTERVAL_S)


MEAN_PRICE_SERIES_SQL = f"""
select {_BUCKET} as bucket, symbol, avg(avg_price) as mean_price
from ({TIME_RANGE_SQL}) where isfinite(avg_price) group by all
"""


def volume_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the traded volume per symbol and bucket, omitting buckets with no volume data."""
    return series.volume_series(time_range(spark, data_dir), INTERVAL_S)


VOLUME_SERIES_SQL = f"""
select {_BUCKET} as bucket, symbol, sum(sum_volume) as sum_volume
from ({TIME_RANGE_SQL}) where isfinite(sum_volume) group by all
"""


def price_range_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum and maximum price per bucket across all symbols, omitting buckets with neither."""
    return series.price_range_series(time_range(spark, data_dir), INTERVAL_S)


PRICE_RANGE_SERIES_SQL = f"""
select {_BUCKET} as bucket, min({sql.finite("min_price")}) as min_price,
       max({sql.finite("max_price")}) as max_price
from ({TIME_RANGE_SQL}) where isfinite(min_price) or isfinite(max_price) group by all
"""


def fill_time_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all five measures for every symbol and bucket, filling gaps with nulls."""
    bucket = floor_time("point_ts", INTERVAL_S).alias("bucket")
    sparse = (
        time_range(spark, data_dir)
        .groupBy(bucket, "symbol")
        .agg(*series.rollup_aggregates())
    )
    return grid.fill_time_gaps(sparse, *TIME_RANGE, INTERVAL_S, ["symbol"])


FILLED_MEASURES_SQL = _gap_fill_sql(
    f"select {_BUCKET} as bucket, symbol, {sql.ROLLUP_MEASURES} from ({TIME_RANGE_SQL}) group by all",
    "symbol",
)


def dashboard_mean_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel data for mean price per symbol."""
    return series.query_panel(
        _load_points(spark, data_dir), "mean_price", *TIME_RANGE, INTERVAL_S
    )


MEAN_PRICE_PANEL_SQL = _gap_fill_sql(MEAN_PRICE_SERIES_SQL, "symbol")


def dashboard_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel data for traded volume per symbol."""
    return series.query_panel(
        _load_points(spark, data_dir), "volume", *TIME_RANGE, INTERVAL_S
    )


VOLUME_PANEL_SQL = _gap_fill_sql(VOLUME_SERIES_SQL, "symbol")


def dashboard_price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel data for minimum and maximum price across all symbols."""
    return series.query_panel(
        _load_points(spark, data_dir), "price_range", *TIME_RANGE, INTERVAL_S
    )


PRICE_RANGE_PANEL_SQL = f"""
select * exclude (market)
from ({_gap_fill_sql(f"select *, true as market from ({PRICE_RANGE_SERIES_SQL})", "market")})
"""


def dashboard_request_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of all stored panel requests."""
    return requests.answer_requests(
        _load_points(spark, data_dir), load_table(spark, data_dir, "panel_requests")
    )


ANSWERS_SQL_TEMPLATE = f"""
with requests as materialized (
    select * from {{requests}}
    where panel in ('mean_price', 'volume', 'price_range') and range_start <= range_end and interval_s > 0
), sparse as (
    select request_id, {sql.bucket("point_ts", "interval_s")} as bucket,
           if(panel = 'price_range', null, symbol) as symbol,
           avg({sql.finite("avg_price")}) filter (panel = 'mean_price') as mean_price,
           sum({sql.finite("sum_volume")}) filter (panel = 'volume') as sum_volume,
           min({sql.finite("min_price")}) filter (panel = 'price_range') as min_price,
           max({sql.finite("max_price")}) filter (panel = 'price_range') as max_price
    from requests join {{points}} on point_ts between range_start and range_end
    group by all
), shown as (
    select distinct request_id, symbol from sparse
    where coalesce(mean_price, sum_volume, min_price, max_price) is not null
), grid as (
    select request_id,
           unnest(generate_series({sql.bucket("range_start", "interval_s")}, range_end, to_seconds(interval_s)))
               as bucket,
           symbol
    from shown join requests using (request_id)
)
select grid.*, mean_price, sum_volume, min_price, max_price
from grid left join sparse on sparse.request_id = grid.request_id and sparse.bucket = grid.bucket
    and sparse.symbol is not distinct from grid.symbol
"""
REQUEST_ANSWERS_SQL = ANSWERS_SQL_TEMPLATE.format(
    requests=sql.REQUESTS, points=sql.POINTS
)


def forward_fill_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each symbol's last known price to every minute of the time range."""
    return grid.forward_fill_prices(_load_points(spark, data_dir), *TIME_RANGE)


FORWARD_FILL_SQL = f"""
with priced as (
    select * from {sql.POINTS} where isfinite(avg_price) and point_ts <= {_END}
), grid as (
    select symbol, unnest(generate_series({_START}, {_END}, interval 1 minute)) as grid_ts
    from (select distinct symbol from priced)
)
select grid.symbol, grid_ts, avg_price as price, point_ts as source_ts
from grid asof left join priced on priced.symbol = grid.symbol and grid_ts >= point_ts
"""


def _load_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "series_points")
