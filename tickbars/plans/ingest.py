"""Plans that parse CSV candle lines, publish them and load them into the candle history."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickbars.functions.times import HOUR
from tickbars.jobs.end_to_end import run_csv_to_dashboard
from tickbars.jobs.history import CandleHistory, load_candles
from tickbars.jobs.publish import publish_lines
from tickbars.operators import candles
from tickbars.operators.filters import split_rejects
from tickbars.operators.messages import parse_published_candles
from tickbars.plans import sql_parts as sql
from tickbars.schemas import CANDLE_MEASURES
from tickbars.scratch import new_scratch_path
from tickbars.sources.tables import load_table
from tickbars.sources.topic import read_message_snapshot

PUBLISHING_DAY = (
    datetime(2024, 3, 7, tzinfo=UTC),
    datetime(2024, 3, 7, 23, 59, 59, 999_999, tzinfo=UTC),
)

_LINE_KEY = ("file_id", "line_no")
_NUMBER_NAMES = ", ".join(CANDLE_MEASURES)
_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"
_NUMBER_PATTERN = r"[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf|infinity))"
_TYPED_NUMBERS = ", ".join(
    f"if(reason is null, try_cast(numbers[{index}] as double), null) as {name}"
    for index, name in enumerate(CANDLE_MEASURES, 1)
)

ROUTED_LINES = f"""(
    with split as (
        select *, [regexp_replace(cell, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')
                   for cell in string_split(line_text, ',')] as cells
        from {sql.LINES}
        qualify line_no > min(line_no) over (partition by file_id) and cells != ['']
    ), placed as (
        select *, case len(cells) when 10 then 'asset' when 7 then 'symbol' end as layout,
               if(len(cells) = 10, cells[3:9], [''] || cells[2:6] || ['']) as numbers
        from split
    ), checked as (
        select *, case
            when layout is null then 'bad_length'
            when len([n for n in numbers if n != '' and not regexp_full_match(n, '{_NUMBER_PATTERN}')]) > 0
                then 'bad_number'
        end as reason
        from placed
    )
    select file_id, line_no, read_at, cells, layout, reason,
           if(reason is null, cells[if(layout = 'asset', 2, 7)], null) as symbol,
           {_TYPED_NUMBERS}
    from checked
)"""


def _load_data_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return candles.filter_data_lines(load_table(spark, data_dir, "candle_lines"))


def route_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each data line into a typed candle, or tag it with a rejection reason."""
    routed_df = candles.route_candles(_load_data_lines(spark, data_dir))
    return routed_df.select(*_LINE_KEY, "layout", "reason", "symbol", *CANDLE_MEASURES)


ROUTE_CANDLES_SQL = f"select file_id, line_no, layout, reason, symbol, {_NUMBER_NAMES} from {ROUTED_LINES}"


def asset_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid candles in the ten-column asset layout."""
    return candles.parse_asset_candles(_load_data_lines(spark, data_dir)).select(
        *_LINE_KEY, "symbol", *CANDLE_MEASURES
    )


ASSET_CANDLES_SQL = f"""
select file_id, line_no, symbol, {_NUMBER_NAMES} from {ROUTED_LINES} where layout = 'asset' and reason is null
"""


def symbol_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid candles in the seven-column symbol layout."""
    return candles.parse_symbol_candles(_load_data_lines(spark, data_dir)).select(
        *_LINE_KEY, *candles.LAYOUTS["symbol"][1:]
    )


SYMBOL_CANDLES_SQL = f"""
select file_id, line_no, open_price, high_price, low_price, close_price, volume, symbol
from {ROUTED_LINES} where layout = 'symbol' and reason is null
"""


def stamp_ingest_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid line's ingestion time in epoch seconds, which replaces the source timestamp."""
    valid_df, _ = split_rejects(
        candles.route_candles(_load_data_lines(spark, data_dir))
    )
    return candles.stamp_ingest_time(valid_df, col("read_at")).select(
        *_LINE_KEY, "symbol", "ingest_s"
    )


STAMP_INGEST_TIME_SQL = f"""
select file_id, line_no, symbol, floor(epoch(read_at))::bigint as ingest_s
from {ROUTED_LINES} where reason is null
"""


def publish_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the valid lines with their ingestion time and return the topic's parsed messages."""
    scratch_dir = new_scratch_path(spark, "publish")
    publish_lines(
        _load_data_lines(spark, data_dir),
        f"{scratch_dir}/topic",
        f"{scratch_dir}/quarantine",
        col("read_at"),
    )
    return parse_published_candles(read_message_snapshot(spark, f"{scratch_dir}/topic"))


PUBLISH_MESSAGES_SQL = f"""
select null::varchar as msg_key,
       if(layout = 'asset', 'Asset_ID,close,count,high,low,open,symbol,timestamp,volume,vwap',
          'close,high,low,open,symbol,timestamp,volume') as member_names,
       if(layout = 'asset', symbol, null) as asset_id, symbol,
       {", ".join(f"{sql.finite(name)} as {name}" for name in CANDLE_MEASURES)},
       floor(epoch(read_at))::bigint as ingest_s
from {ROUTED_LINES} where reason is null
"""


def candle_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the CSV lines into the candle history and return it with each row's merge outcome."""
    scratch_dir = new_scratch_path(spark, "history")
    history = CandleHistory(spark, f"{scratch_dir}/history")
    history.take_over(load_table(spark, data_dir, "candle_history"))
    return load_candles(
        _load_data_lines(spark, data_dir), history, f"{scratch_dir}/quarantine"
    )


CANDLE_HISTORY_MERGE_SQL = f"""
with stored as (
    select asset_id, candle_ts, {_NUMBER_NAMES}, target, false as is_new
    from {sql.HISTORY} where asset_id is not null and candle_ts is not null
    qualify row_number() over (partition by asset_id, candle_ts order by row_id desc) = 1
), delivered as (
    select symbol as asset_id, make_timestamp(cells[1]::bigint * 1000000) as candle_ts, {_NUMBER_NAMES},
           if(regexp_full_match(cells[10], '{_NUMBER_PATTERN}'), try_cast(cells[10] as double), null), true
    from {ROUTED_LINES} where reason is null and regexp_full_match(cells[1], '[0-9]{{1,10}}')
    qualify row_number() over (
        partition by asset_id, candle_ts order by read_at desc, file_id desc, line_no desc) = 1
)
select * exclude (is_new),
       case when not is_new then 'kept' when count(*) over same_key = 2 then 'replaced' else 'inserted' end
           as outcome
from (from stored union all from delivered)
window same_key as (partition by asset_id, candle_ts)
qualify is_new = max(is_new) over same_key
"""


def csv_to_dashboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline on the CSV lines and return the three hourly panels for the publishing day."""
    scratch_dir = new_scratch_path(spark, "dashboard")
    return run_csv_to_dashboard(
        _load_data_lines(spark, data_dir),
        scratch_dir,
        *PUBLISHING_DAY,
        HOUR,
        clock=col("read_at"),
    )


CSV_TO_DASHBOARD_SQL = f"""
with published as (
    select symbol, date_trunc('second', read_at) as event_ts,
           {sql.finite("close_price")} as close_price, {sql.finite("volume")} as volume
    from {ROUTED_LINES} where reason is null
), points as (
    select if(symbol = '', 'None', symbol) as symbol, date_trunc('hour', window_start) as bucket,
           {sql.FINITE_MEASURES}
    from {sql.closed_bars("published")} where window_start::date = date '2024-03-07'
), grid as (
    select unnest(range(timestamp '2024-03-07', timestamp '2024-03-08', interval 1 hour)) as bucket, symbol
    from (select distinct symbol from points where coalesce(avg_price, sum_volume) is not null)
)
select * from grid
left join (select bucket, symbol, avg(avg_price) as mean_price, sum(sum_volume) as sum_volume
           from points group by all) using (bucket, symbol)
left join (select bucket, min(min_price) as market_min, max(max_price) as market_max
           from points group by all) using (bucket)
"""
