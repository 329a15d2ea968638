"""DuckDB SQL fragments shared across plans. Timestamps are naive UTC."""

from __future__ import annotations

from tickbars.schemas import FLOAT_MEASURES, MEASURES

MEASURE_NAMES = ", ".join(MEASURES)


def _select_in_utc(table: str, *timestamp_columns: str) -> str:
    replacements = ", ".join(
        f"make_timestamp(epoch_us({name})) as {name}" for name in timestamp_columns
    )
    return f"(select * replace ({replacements}) from {table})"


def bucket(timestamp: str, width_s: int | str) -> str:
    """Return SQL for the start of the epoch-aligned bucket containing ``timestamp``."""
    return f"time_bucket(to_seconds({width_s}), {timestamp}, timestamp '1970-01-01')"


def finite(value: str) -> str:
    """Return SQL that yields ``value`` if it is finite, otherwise null."""
    return f"if(isfinite({value}), {value}, null)"


def positive(value: str) -> str:
    """Return SQL that yields ``value`` if it is finite and positive, otherwise null."""
    return f"if(isfinite({value}) and {value} > 0, {value}, null)"


def format_bound(timestamp: str) -> str:
    """Return SQL that formats a timestamp as a window bound string."""
    return f"strftime({timestamp}, '%Y-%m-%dT%H:%M:%S')"


def parse_bound(text: str) -> str:
    """Return SQL that parses a window bound string, yielding null unless the format matches exactly."""
    return f"if({format_bound(f'try_cast({text} as timestamp)')} = {text}, try_cast({text} as timestamp), null)"


LINES = _select_in_utc("candle_lines", "read_at")
MESSAGES = _select_in_utc("topic_messages", "arrived_at")
TICKS = _select_in_utc("ticks", "event_ts", "arrived_at")
HISTORY = _select_in_utc("candle_history", "candle_ts")
POINTS = _select_in_utc("series_points", "point_ts")
REQUESTS = _select_in_utc("panel_requests", "range_start", "range_end")
WRITES = """(
    select * exclude (bar_window),
           make_timestamp(epoch_us(bar_window.start_ts)) as window_start,
           make_timestamp(epoch_us(bar_window.end_ts)) as window_end
    from bar_batches
)"""

PRICED_TICKS = f"(select * from {TICKS} where symbol is not null and isfinite(close_price) and close_price > 0)"

CLEAN_CANDLES = f"""(
    select * from {HISTORY}
    where asset_id is not null and candle_ts is not null and isfinite(close_price) and close_price > 0
    qualify row_number() over (partition by asset_id, candle_ts order by row_id desc) = 1
)"""

MINUTE_RETURNS = f"""(
    select c.asset_id, c.candle_ts, ln(c.close_price / p.close_price) as r
    from {CLEAN_CANDLES} c
    join {CLEAN_CANDLES} p on p.asset_id = c.asset_id and p.candle_ts = c.candle_ts - interval 60 second
)"""

BAR_MEASURES = """
    avg(close_price) as avg_price, max(close_price) as max_price, min(close_price) as min_price,
    sum(volume) as sum_volume, count(*) as count_trades
"""

ROLLUP_MEASURES = f"""
    avg({finite("avg_price")}) as avg_price, max({finite("max_price")}) as max_price,
    min({finite("min_price")}) as min_price, sum({finite("sum_volume")}) as sum_volume,
    sum(count_trades)::bigint as count_trades
"""

FINITE_MEASURES = (
    ", ".join(f"{finite(name)} as {name}" for name in FLOAT_MEASURES) + ", count_trades"
)
HAS_FINITE_MEASURE = (
    f"(coalesce({', '.join(map(finite, FLOAT_MEASURES))}, count_trades) is not null)"
)


def minute_bars(ticks: str) -> str:
    """Return SQL that aggregates the ``ticks`` relation into one-minute bars."""
    return f"""(
        select symbol, date_trunc('minute', event_ts) as window_start,
               date_trunc('minute', event_ts) + interval 1 minute as window_end, {BAR_MEASURES}
        from {ticks} group by all
    )"""


def watermark(ticks: str) -> str:
    """Return SQL for the watermark after a stream has processed ``ticks``."""
    return f"(select max(event_ts) - interval 2 minute from {ticks})"


def closed_bars(ticks: str) -> str:
    """Return SQL for the one-minute bars a stream emits after processing ``ticks`` as a single backlog."""
    return f"""(
        select * from {minute_bars(ticks)}
        where window_start >= timestamp '1970-01-01' and window_end <= {watermark(ticks)}
    )"""


def as_documents(bars: str) -> str:
    """Return SQL that formats the window bounds of ``bars`` as strings."""
    return f"""(
        select * replace ({format_bound("window_start")} as window_start, {format_bound("window_end")} as window_end)
        from {bars}
    )"""


def upserted_points(bars: str, order: str) -> str:
    """Return SQL for the stored points after upserting the finite measures of ``bars``.

    Bars are applied in ``order``. The ``written`` column flags inserted or updated points.
    """
    return f"""(
        select symbol, point_ts, {", ".join(f"arg_max({name}, turn) as {name}" for name in MEASURES)},
               max(turn) > 0 as written
        from (
            select *, 0 as turn from {POINTS}
            union all by name
            select coalesce(nullif(symbol, ''), 'None') as symbol, window_start as point_ts, {FINITE_MEASURES}, turn
            from (select *, row_number() over (order by {order}) as turn from {bars})
            where abs(epoch_us(window_start)) <= {2**63 // 1000} and {HAS_FINITE_MEASURE}
        ) group by symbol, point_ts
    )"""
