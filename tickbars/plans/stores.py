"""Plans that query, validate and maintain the stored tables."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tickbars.jobs import bar_upkeep
from tickbars.jobs.history import validate_and_write_candles
from tickbars.jobs.points import PointRetentionTable, import_points, write_rollups
from tickbars.operators import documents, quality
from tickbars.operators.quality import CANDLE_PRICE_COLUMNS, CANDLE_SIZE_COLUMNS
from tickbars.plans import sql_parts as sql
from tickbars.schemas import FLOAT_MEASURES, MEASURES
from tickbars.scratch import new_scratch_path
from tickbars.sinks.export import FileExport
from tickbars.sources.tables import load_table

RETENTION_CUTOFF = datetime(2024, 3, 5, tzinfo=UTC)

_DATED_DOCUMENTS = (
    f"(select *, {sql.parse_bound('window_start')} as point_ts from stored_bars)"
)


def latest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most recently inserted bars in the bar table."""
    return documents.latest_bars(load_table(spark, data_dir, "stored_bars"))


LATEST_BARS_SQL = """
select (row_number() over (order by doc_id desc))::int as rank_no, * from stored_bars qualify rank_no <= 5
"""


def latest_bar_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's latest stored bar and its lag behind the latest bar overall."""
    return documents.get_latest_bar_per_symbol(
        load_table(spark, data_dir, "stored_bars")
    )


PRICE_BOARD_SQL = f"""
select symbol, doc_id, window_start, {sql.MEASURE_NAMES},
       date_diff('second', point_ts, max(point_ts) over ()) as behind_s
from {_DATED_DOCUMENTS} where point_ts is not null
qualify row_number() over (partition by symbol order by point_ts desc, doc_id desc) = 1
"""


def validate_bar_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the bar table and return one row per document and rule violation."""
    validated_df = quality.with_document_faults(
        load_table(spark, data_dir, "stored_bars")
    )
    return quality.explode_faults(validated_df).select(
        "doc_id", "fault", "symbol", "window_start"
    )


DOCUMENT_VIOLATIONS_SQL = f"""
with checked as (
    select *, coalesce(second(point_ts) = 0, false) as sound_start,
           max(doc_id) over (partition by symbol, window_start) as newest
    from {_DATED_DOCUMENTS}
), faults as (
    select doc_id, unnest([
        if(not sound_start, 'bad_start', null),
        if(sound_start and window_end is distinct from {sql.format_bound("point_ts + interval 1 minute")},
           'bad_end', null),
        if(doc_id < newest, 'repeated_key', null),
        if({" or ".join(f"not isfinite({name})" for name in FLOAT_MEASURES)}, 'non_finite', null),
        if(isfinite(avg_price) and isfinite(max_price) and isfinite(min_price)
           and (min_price - avg_price > 1e-9 * abs(avg_price) or avg_price - max_price > 1e-9 * abs(avg_price)),
           'price_order', null),
        if(count_trades is null or count_trades < 1, 'bad_count', null)
    ]) as fault, symbol, window_start
    from checked
)
select * from faults where fault is not null
"""


def validate_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the candle history into clean and quarantine tables and return the quarantined rows' violations."""
    scratch_dir = new_scratch_path(spark, "validated")
    history_df = load_table(spark, data_dir, "candle_history")
    _, invalid_df = validate_and_write_candles(
        history_df, f"{scratch_dir}/clean", f"{scratch_dir}/quarantine"
    )
    return quality.explode_faults(invalid_df).select(
        "row_id", "fault", "asset_id", "candle_ts"
    )


CANDLE_VIOLATIONS_SQL = f"""
with checked as (
    select *, [{", ".join(CANDLE_PRICE_COLUMNS)}] as prices, [{", ".join(CANDLE_SIZE_COLUMNS)}] as sizes,
           max(row_id) over (partition by asset_id, candle_ts) as newest
    from {sql.HISTORY}
), faults as (
    select row_id, unnest([
        if(asset_id is null or candle_ts is null, 'no_key', null),
        if(candle_ts != date_trunc('minute', candle_ts), 'off_minute', null),
        if(asset_id is not null and candle_ts is not null and row_id < newest, 'superseded', null),
        if(list_count(prices || sizes) < 7, 'missing_value', null),
        if(len([v for v in prices || sizes if not isfinite(v)]) > 0, 'non_finite', null),
        if(len([v for v in prices if isfinite(v) and v <= 0] || [v for v in sizes if isfinite(v) and v < 0]) > 0,
           'bad_sign', null),
        if(isfinite(low_price) and isfinite(high_price)
           and len([v for v in prices if isfinite(v) and (v < low_price or v > high_price)]) > 0,
           'price_order', null)
    ]) as fault, asset_id, candle_ts
    from checked
)
select * from faults where fault is not null
"""


def reconcile_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mismatches between the bar table and the time-series store."""
    return quality.reconcile_stores(
        load_table(spark, data_dir, "stored_bars"),
        load_table(spark, data_dir, "series_points"),
    )


_MISMATCHED_MEASURES = ", ".join(
    f"if(d.{name} is distinct from p.{name}, '{name}', null)" for name in MEASURES
)

STORE_DIFFERENCES_SQL = f"""
with newest as (
    select * replace (coalesce(nullif(symbol, ''), 'None') as symbol)
    from {_DATED_DOCUMENTS} stored where point_ts is not null
    qualify row_number() over (
        partition by coalesce(nullif(stored.symbol, ''), 'None'), point_ts order by doc_id desc) = 1
), d as (
    select symbol, point_ts, doc_id, {sql.FINITE_MEASURES} from newest where {sql.HAS_FINITE_MEASURE}
), p as (
    select symbol, point_ts, {sql.FINITE_MEASURES} from {sql.POINTS} where {sql.HAS_FINITE_MEASURE}
)
select symbol, point_ts,
       case when p.symbol is null then 'missing_point' when d.symbol is null then 'missing_document'
            else 'different' end as finding,
       if(finding = 'different', concat_ws(',', {_MISMATCHED_MEASURES}), null) as differing, doc_id
from d full join p using (symbol, point_ts)
where differing is distinct from ''
"""


def export_missed_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-export bars that are missing or mismatched in the time-series store and return the exported points."""
    sink = FileExport(spark, new_scratch_path(spark, "missed"))
    bars_df, points_df = (
        load_table(spark, data_dir, name) for name in ("stored_bars", "series_points")
    )
    bar_upkeep.export_missed_points(bars_df, points_df, sink)
    return sink.read_points()


MISSING_POINTS_SQL = f"""
select differences.symbol, point_ts, {sql.FINITE_MEASURES}
from ({STORE_DIFFERENCES_SQL}) differences join stored_bars using (doc_id)
"""


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect gaps of more than five minutes between a symbol's consecutive bars."""
    return quality.detect_feed_outages(load_table(spark, data_dir, "series_points"))


FEED_OUTAGES_SQL = f"""
with gaps as (
    select symbol, lag(point_ts) over (partition by symbol order by point_ts) as last_seen,
           point_ts as resumed_at
    from {sql.POINTS} qualify resumed_at > last_seen + interval 5 minute
)
select *, (epoch_us(resumed_at) - epoch_us(last_seen)) // 1000000 as gap_s,
       exists (from {sql.POINTS} p
               where p.symbol != gaps.symbol and p.point_ts > last_seen and p.point_ts < resumed_at)
           as others_active
from gaps
"""


def import_line_protocol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the posted line-protocol records and return the resulting point table."""
    scratch_dir = new_scratch_path(spark, "imported")
    table = import_points(
        load_table(spark, data_dir, "protocol_lines"),
        f"{scratch_dir}/points",
        f"{scratch_dir}/quarantine",
    )
    return table.read().select("symbol", "time_ns", *MEASURES)


_FIELD_PATTERN = rf"(({'|'.join(FLOAT_MEASURES)})=[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|count_trades=[+-]?\d+i)"
_LATEST_FLOAT_MEASURES = ", ".join(
    f"(arg_max(value, line_id) filter (name = '{name}'))::double as {name}"
    for name in FLOAT_MEASURES
)

IMPORTED_POINTS_SQL = rf"""
with parts as (
    select line_id, unnest(regexp_extract(
        line_text, '^crypto_agg,symbol=((?:\\[ ,=]|[^ ,=])+) ([^ ]+) ([+-]?\d+)$', ['tag', 'fields', 'time']))
    from protocol_lines
), fields as (
    select line_id, regexp_replace(tag, '\\([ ,=])', '\1', 'g') as symbol, try_cast(time as bigint) as time_ns,
           unnest(string_split(fields, ',')) as field
    from parts where regexp_full_match(fields, '{_FIELD_PATTERN}(,{_FIELD_PATTERN})*')
), named as (
    select *, split_part(field, '=', 1) as name, rtrim(split_part(field, '=', 2), 'i') as value
    from fields where time_ns is not null
), valid as (
    select * from named window line as (partition by line_id)
    qualify count(distinct name) over line = count(*) over line and bool_and(coalesce(if(
        name = 'count_trades', try_cast(value as bigint) is not null, isfinite(try_cast(value as double))
    ), false)) over line
)
select symbol, time_ns, {_LATEST_FLOAT_MEASURES},
       (arg_max(value, line_id) filter (name = 'count_trades'))::bigint as count_trades
from valid group by symbol, time_ns
"""


def rollup_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return five-minute, hourly and daily bars."""
    points_df = load_table(spark, data_dir, "series_points")
    return (
        write_rollups(points_df, new_scratch_path(spark, "rollups")).read().drop("day")
    )


ROLLUP_BARS_SQL = f"""
with points as (
    select unnest([300, 3600, 86400]) as width_s, symbol, point_ts, {sql.FINITE_MEASURES} from {sql.POINTS}
)
select width_s, symbol, {sql.bucket("point_ts", "width_s")} as bucket,
       sum(avg_price * count_trades) filter (count_trades > 0)
           / sum(count_trades) filter (count_trades > 0 and avg_price is not null) as avg_price,
       max(max_price) as max_price, min(min_price) as min_price, sum(sum_volume) as sum_volume,
       sum(count_trades)::bigint as count_trades, count(*) as point_count
from points group by all
"""


def expire_old_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of the time-series table with points before the cutoff downsampled to hourly resolution."""
    table = PointRetentionTable(spark, new_scratch_path(spark, "retained"))
    table.store_days(load_table(spark, data_dir, "series_points"))
    table.expire(RETENTION_CUTOFF)
    return table.read().drop("day")


RETAINED_POINTS_SQL = f"""
select symbol, point_ts, 60 as width_s, {sql.MEASURE_NAMES}
from {sql.POINTS} where point_ts >= timestamp '2024-03-05'
union all
select symbol, date_trunc('hour', point_ts), 3600, {sql.ROLLUP_MEASURES}
from {sql.POINTS} where point_ts < timestamp '2024-03-05' group by all
"""
