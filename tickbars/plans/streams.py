"""Streaming plans. Each processes its source table as a single backlog and stops once caught up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickbars.operators.bars import BAR_COLUMNS
from tickbars.operators.messages import partition_totals
from tickbars.plans import sql_parts as sql
from tickbars.plans.topic import TOPIC_TICKS, as_hex
from tickbars.scratch import new_scratch_path
from tickbars.sinks.bar_table import BarTable
from tickbars.sources import topic
from tickbars.sources.tables import stream_table, table_path
from tickbars.streaming.bar_job import BarJobConfig, start_bar_job
from tickbars.streaming.runner import AVAILABLE_NOW
from tickbars.streaming.views import TICK_VIEWS, StreamingView
from tickbars.streaming.windows import deduplicated_bars

STARTING_OFFSETS = '{"0": 1050, "1": -1, "2": 5, "3": -2}'

_TICKS_SINCE_EPOCH = (
    f"(select * from {sql.TICKS} where event_ts >= timestamp '1970-01-01')"
)


def stream_bars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main streaming job over the entire topic and return the resulting bar table."""
    config = BarJobConfig.in_folder(
        new_scratch_path(spark, "bar-job"),
        table_path(data_dir, "topic_messages"),
        starting_offsets="earliest",
        trigger=AVAILABLE_NOW,
    )
    start_bar_job(spark, config).awaitTermination()
    return BarTable(spark, config.table).read().select(*BAR_COLUMNS)


CLOSED_TOPIC_BARS_SQL = f"""
with topic_ticks as materialized {TOPIC_TICKS}
select * from {sql.as_documents(sql.closed_bars("topic_ticks"))}
"""


def read_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic from the earliest offsets and return the messages with hex-encoded keys and values."""
    return _run_topic_view(StreamingView(as_hex), spark, data_dir, "earliest")


def stream_from_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic from explicit starting offsets and return totals per partition."""
    return _run_topic_view(
        StreamingView(partition_totals, key=["partition_id"]),
        spark,
        data_dir,
        STARTING_OFFSETS,
    )


READ_FROM_OFFSETS_SQL = """
select partition_id, count(*) as message_count, min(msg_offset) as first_offset, max(msg_offset) as last_offset,
       coalesce(sum(octet_length(msg_value)), 0)::bigint as value_bytes
from topic_messages
where case partition_id when 0 then msg_offset >= 1050 when 1 then false when 2 then msg_offset >= 5 else true end
group by partition_id
"""


def stream_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the tick archive and return the one-minute bars closed by the watermark."""
    return _run_tick_view("bars", spark, data_dir)


CLOSED_BARS_SQL = f"select * from {sql.closed_bars(sql.TICKS)}"


def stream_dedup_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the topic's messages and return the closed bars."""
    return _run_topic_view(
        StreamingView(deduplicated_bars), spark, data_dir, "earliest", spread=True
    ).drop("window_end")


DEDUPLICATED_BARS_SQL = f"""
with once as materialized (select distinct on (msg_key, msg_value, event_ts) * from {TOPIC_TICKS})
select * exclude (window_end) from {sql.closed_bars("once")}
"""


def stream_live_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live one-minute bars, including windows that are still open."""
    return _run_tick_view("live_bars", spark, data_dir).drop("window_end")


LIVE_BARS_SQL = f"""
select symbol, date_trunc('minute', event_ts) as window_start, {sql.BAR_MEASURES},
       last(close_price order by event_ts, tick_id) filter (close_price is not null) as last_price
from {_TICKS_SINCE_EPOCH} group by all
"""


def stream_sliding_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's closed bars over five-minute windows that slide by one minute."""
    return _run_tick_view("sliding_bars", spark, data_dir)


SLIDING_BARS_SQL = f"""
with placed as (
    select *, date_trunc('minute', event_ts) - to_minutes(unnest(range(5))) as window_start from {_TICKS_SINCE_EPOCH}
)
select symbol, window_start, window_start + interval 5 minute as window_end, {sql.BAR_MEASURES}
from placed where window_start + interval 5 minute <= {sql.watermark(sql.TICKS)} group by all
"""


def stream_activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's closed session windows."""
    return _run_tick_view("sessions", spark, data_dir)


ACTIVITY_SESSIONS_SQL = f"""
with marked as (
    select *, event_ts > lag(event_ts) over (partition by symbol order by event_ts) + interval 2 minute as opens
    from {_TICKS_SINCE_EPOCH}
), numbered as (
    select *, count(*) filter (opens) over (partition by symbol order by event_ts) as session_no from marked
)
select symbol, min(event_ts) as session_start, max(event_ts) + interval 2 minute as session_end,
       count(*) as tick_count, sum({sql.finite("volume")}) as sum_volume
from numbered group by symbol, session_no having session_end <= {sql.watermark(sql.TICKS)}
"""


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closed bars whose average price moved more than 1% from the symbol's previous minute."""
    return _run_tick_view("alerts", spark, data_dir)


PRICE_ALERTS_SQL = f"""
with bars as {sql.closed_bars(sql.PRICED_TICKS)}
select bar.symbol, bar.window_start, bar.avg_price, earlier.avg_price as previous_price,
       bar.avg_price / earlier.avg_price - 1 as price_change
from bars bar join bars earlier on earlier.symbol = bar.symbol and earlier.window_end = bar.window_start
where abs(price_change) > 0.01
"""


def _run_topic_view(
    view: StreamingView,
    spark: SparkSession,
    data_dir: str,
    starting_offsets: str,
    spread: bool = False,
) -> DataFrame:
    scratch_dir = new_scratch_path(spark, "view")
    topic_path = table_path(data_dir, "topic_messages")
    messages_df = topic.read_message_stream(
        spark, topic_path, f"{scratch_dir}/checkpoint", starting_offsets, spread=spread
    )
    return _run_view_to_completion(view, messages_df, scratch_dir)


def _run_tick_view(view_name: str, spark: SparkSession, data_dir: str) -> DataFrame:
    return _run_view_to_completion(
        TICK_VIEWS[view_name],
        stream_table(spark, data_dir, "ticks"),
        new_scratch_path(spark, "view"),
    )


def _run_view_to_completion(
    view: StreamingView, stream_df: DataFrame, scratch_dir: str
) -> DataFrame:
    view.start(
        stream_df, f"{scratch_dir}/output", f"{scratch_dir}/checkpoint", AVAILABLE_NOW
    ).awaitTermination()
    return view.read(stream_df, f"{scratch_dir}/output")
