"""Plans that read the message topic, parse its messages into ticks and audit its health."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickbars.functions.payload import PRICE_KEYS, SYMBOL_FALLBACK_KEYS, VOLUME_KEYS
from tickbars.operators import messages, ticks
from tickbars.operators.ticks import MESSAGE_KEY
from tickbars.plans import sql_parts as sql
from tickbars.sources import topic
from tickbars.sources.tables import table_path


def _json_field(name: str) -> str:
    return f"""json_extract_string(body, '$."{name}"')"""


def _numeric_field(name: str) -> str:
    value = f"try_cast({_json_field(name)} as double)"
    json_type = f"""json_type(body, '$."{name}"')"""
    return f"if({json_type} = 'VARCHAR' or isfinite({value}), {value}, null)"


def _numeric_fields(names: Sequence[str]) -> dict[str, str]:
    return {name: _numeric_field(name) for name in names}


def _coalesce_with_source(
    candidates: dict[str, str], value_alias: str, source_alias: str
) -> str:
    when_clauses = " ".join(
        f"when {expr} is not null then '{name}'" for name, expr in candidates.items()
    )
    return f"coalesce({', '.join(candidates.values())}) as {value_alias}, case {when_clauses} else 'none' end as {source_alias}"


_RAW_TIMESTAMP = _json_field("timestamp")
_EPOCH_SECONDS = f"try_cast(split_part({_RAW_TIMESTAMP}, '.', 1) as bigint)"
_EVENT_TIME_CANDIDATES = {
    "epoch": rf"""case
        when json_type(body, '$.timestamp') != 'DOUBLE' and regexp_full_match({_RAW_TIMESTAMP}, '[+-]?\d+(\.\d*)?')
             and {_EPOCH_SECONDS} between -62135596800 and 253402300799
        then make_timestamp({_EPOCH_SECONDS} * 1000000) end""",
    "iso": rf"""case
        when regexp_full_match({_RAW_TIMESTAMP}, '\d{{4}}-\d\d-\d\d([T ][\d:.]+)?') then try_cast({_RAW_TIMESTAMP} as timestamp)
        when regexp_full_match({_RAW_TIMESTAMP}, '\d{{4}}-\d\d-\d\d[T ][\d:.]+(Z|[+-][\d:]+)')
        then make_timestamp(epoch_us(try_cast({_RAW_TIMESTAMP} as timestamptz))) end""",
    "arrival": "arrived_at",
}
_SYMBOL_CANDIDATES = {
    "symbol": _json_field("symbol"),
    "key": "key_text",
    **{name: _json_field(name) for name in SYMBOL_FALLBACK_KEYS},
}

_DECODED_MESSAGES = f"""(
    select *, case when json_valid(value_text) then if(json_type(value_text) = 'OBJECT', value_text, null) end
               as body
    from (select *, try(decode(msg_key)) as key_text, try(decode(msg_value)) as value_text from {sql.MESSAGES})
)"""

TOPIC_TICKS = f"""(
    select *, {_coalesce_with_source(_EVENT_TIME_CANDIDATES, "event_ts", "time_source")},
           {_coalesce_with_source(_numeric_fields(PRICE_KEYS), "close_price", "price_source")},
           {_coalesce_with_source(_numeric_fields(VOLUME_KEYS), "volume", "volume_source")},
           {_coalesce_with_source(_SYMBOL_CANDIDATES, "symbol", "symbol_source")}
    from {_DECODED_MESSAGES}
)"""


def as_hex(rows: DataFrame) -> DataFrame:
    """Hex-encode message keys and values so that arbitrary bytes display losslessly."""
    return rows.selectExpr(
        *MESSAGE_KEY,
        "hex(msg_key) as key_hex",
        "hex(msg_value) as value_hex",
        "arrived_at",
    )


def read_message_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all messages retained in the topic, with hex-encoded keys and values."""
    return as_hex(_read_snapshot(spark, data_dir))


MESSAGE_SNAPSHOT_SQL = f"""
select partition_id, msg_offset, hex(msg_key) as key_hex, hex(msg_value) as value_hex, arrived_at
from {sql.MESSAGES}
"""


def first_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic's first ten messages."""
    return messages.get_first_messages(_read_snapshot(spark, data_dir))


FIRST_MESSAGES_SQL = """
select (row_number() over (order by msg_offset, partition_id))::int as rank_no, partition_id, msg_offset,
       try(decode(msg_value)) as value_text
from topic_messages qualify rank_no <= 10
"""


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's decoded key and payload field names (null if the payload is not a JSON object)."""
    return ticks.decode_messages(
        _read_snapshot(spark, data_dir, spread=True)
    ).selectExpr(
        *MESSAGE_KEY, "key_text", "array_join(map_keys(members), ',') as member_names"
    )


DECODE_MESSAGES_SQL = f"""
select partition_id, msg_offset, key_text,
       if(body is null, null, coalesce(array_to_string(json_keys(body), ','), '')) as member_names
from {_DECODED_MESSAGES}
"""


def normalize_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each message into one tick."""
    return ticks.normalize_ticks(_read_snapshot(spark, data_dir, spread=True))


NORMALIZE_TICKS_SQL = f"select partition_id, msg_offset, event_ts, close_price, volume, symbol from {TOPIC_TICKS}"


def resolve_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's event time and its source: epoch seconds, ISO timestamp or arrival time."""
    return _select_tick_lineage(spark, data_dir, "event_ts", "time_source")


EVENT_TIME_SQL = (
    f"select partition_id, msg_offset, event_ts, time_source from {TOPIC_TICKS}"
)


def resolve_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's price and the payload field it came from."""
    return _select_tick_lineage(spark, data_dir, "close_price", "price_source")


PRICE_SQL = (
    f"select partition_id, msg_offset, close_price, price_source from {TOPIC_TICKS}"
)


def resolve_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's volume and the payload field it came from."""
    return _select_tick_lineage(spark, data_dir, "volume", "volume_source")


VOLUME_SQL = (
    f"select partition_id, msg_offset, volume, volume_source from {TOPIC_TICKS}"
)


def resolve_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's symbol and its source: a payload field or the message key."""
    return _select_tick_lineage(spark, data_dir, "symbol", "symbol_source")


SYMBOL_SQL = (
    f"select partition_id, msg_offset, symbol, symbol_source from {TOPIC_TICKS}"
)


def message_fallback_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per hour, grouped by payload validity and the fallback used for each field."""
    return messages.fallback_report(_read_snapshot(spark, data_dir, spread=True))


FALLBACK_REPORT_SQL = f"""
select date_trunc('hour', arrived_at) as hour_start, body is not null as is_object,
       time_source, price_source, volume_source, symbol_source, count(*) as message_count
from {TOPIC_TICKS} group by all
"""


def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the payload fields sent by the feeds to detect schema drift."""
    return messages.field_census(_read_snapshot(spark, data_dir, spread=True))


FIELD_PROFILE_SQL = f"""
select member_name, count(*) as message_count,
       count(*) filter (json_type(body, '$."' || member_name || '"') = 'NULL') as null_count,
       min(arrived_at) as first_seen, max(arrived_at) as last_seen
from (select body, arrived_at, unnest(list_distinct(json_keys(body))) as member_name from {_DECODED_MESSAGES})
group by all
"""


def topic_partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each partition's missing offsets, duplicate messages and share of the load."""
    return messages.audit_partitions(_read_snapshot(spark, data_dir))


PARTITION_AUDIT_SQL = """
with walked as (
    select *, msg_offset - lag(msg_offset) over (partition by partition_id order by msg_offset) - 1 as skipped,
           row_number() over (partition by partition_id, msg_key, msg_value order by msg_offset) as copy_no
    from topic_messages
)
select partition_id, count(*) as message_count, min(msg_offset) as first_offset,
       max(msg_offset) as last_offset, coalesce(sum(skipped), 0)::bigint as missing_offsets,
       count(*) filter (skipped > 0) as hole_count, count(*) filter (copy_no > 1) as resent_count,
       count(*) / (select count(*) from topic_messages) as load_share
from walked group by partition_id
"""


def symbol_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the symbols, message keys and asset IDs that refer to the same instrument."""
    return messages.find_symbol_alias_groups(
        _read_snapshot(spark, data_dir, spread=True)
    )


ALIAS_GROUPS_SQL = f"""
with recursive mentions as (
    select distinct [name for name in [{", ".join(_SYMBOL_CANDIDATES.values())}] if name not in ('', 'None')] as names
    from {_DECODED_MESSAGES}
), links as (
    select distinct a, unnest(names) as b from (select names, unnest(names) as a from mentions)
), reach as (
    select a, b from links union select reach.a, links.b from reach join links on links.a = reach.b
)
select a as alias_name, min(b) as group_name, count(*) as group_size from reach group by a
"""


def _read_snapshot(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> DataFrame:
    return topic.read_message_snapshot(
        spark, table_path(data_dir, "topic_messages"), spread
    )


def _select_tick_lineage(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return messages.parse_ticks_with_lineage(
        _read_snapshot(spark, data_dir, spread=True)
    ).select(*MESSAGE_KEY, *columns)
