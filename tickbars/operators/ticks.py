"""Parse topic messages into ticks, and filter and deduplicate ticks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    from_json,
    isnotnull,
    lit,
    md5,
    row_number,
    shiftleft,
    try_validate_utf8,
)

from tickbars.functions.numbers import is_positive
from tickbars.functions.payload import (
    resolve_event_time,
    resolve_price,
    resolve_symbol,
    resolve_volume,
)

MESSAGE_KEY = ("partition_id", "msg_offset")

_PARTITION_BITS = 16


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add ``key_text``, ``value_text`` and ``members``, a map of the top-level JSON members as strings.

    ``members`` is null unless the value is exactly one UTF-8 JSON object. Malformed rows are retained.
    """
    # from_json ignores trailing content, so wrap the value in an array and require a sentinel right after it.
    # The sentinel is the message's own hash, which the message cannot contain.
    wrapped = concat(lit("["), "value_text", lit(',{"'), "end_mark", lit('":null}]'))
    is_single_object = "size(parsed) = 2 and map_contains_key(get(parsed, 1), end_mark)"
    parsed = from_json(
        wrapped, "array<map<string, string>>", {"allowSingleQuotes": "false"}
    )
    return (
        messages.withColumns(
            {
                "key_text": _try_decode_utf8("msg_key"),
                "value_text": _try_decode_utf8("msg_value"),
            }
        )
        .withColumn("end_mark", md5("msg_value"))
        .withColumn("parsed", parsed)
        .withColumn("members", expr(f"if({is_single_object}, parsed[0], null)"))
        .drop("parsed", "end_mark")
    )


def normalize_ticks(
    messages: DataFrame,
    fallback: Column | None = None,
    keep: Sequence[str | Column] = MESSAGE_KEY,
) -> DataFrame:
    """Return one tick per message: the ``keep`` columns, ``event_ts``, ``close_price``, ``volume`` and ``symbol``.

    Messages without a valid event time use ``fallback``. It defaults to the broker arrival time, which keeps
    batch replays deterministic. Malformed messages become ticks with null measures.
    """
    members = col("members")
    fallback = col("arrived_at") if fallback is None else fallback
    return decode_messages(messages).select(
        *keep,
        resolve_event_time(members, col("value_text"), fallback).alias("event_ts"),
        resolve_price(members).alias("close_price"),
        resolve_volume(members).alias("volume"),
        resolve_symbol(members, col("key_text")).alias("symbol"),
    )


def message_tick_id() -> Column:
    """Build a ``tick_id`` that increases with the offset and is unique across a topic of up to 65,536 partitions."""
    return (shiftleft("msg_offset", _PARTITION_BITS) + col("partition_id")).alias(
        "tick_id"
    )


def filter_priced_ticks(ticks: DataFrame) -> DataFrame:
    """Keep ticks with a non-null symbol and a finite positive price."""
    return ticks.filter(isnotnull("symbol") & is_positive("close_price"))


def deduplicate_priced_ticks(
    ticks: DataFrame, *extra: str, period: str | None = None
) -> DataFrame:
    """Return the distinct priced ticks, with their id, symbol, event time, price and ``extra`` columns.

    If the ticks are partitioned by symbol and a period column, pass that column as ``period`` to retain it.
    Deduplication then uses a sort that downstream windows and aggregations on symbol and period can reuse.
    """
    columns = ["tick_id", "symbol", "event_ts", "close_price", *extra]
    if period is None:
        return filter_priced_ticks(ticks).select(columns).distinct()
    dedup_window = Window.partitionBy(
        "symbol", period, "event_ts", "tick_id", "close_price", *extra
    ).orderBy(lit(0))
    numbered = filter_priced_ticks(ticks).withColumn(
        "_copy", row_number().over(dedup_window)
    )
    return numbered.filter("_copy = 1").select(*columns, period)


def tick_sort_key(presorted: bool = False) -> Column:
    """Build a sort key that orders ticks by ``event_ts``, then ``tick_id``; null if either is null.

    A struct key forces a sort-based aggregation, so the default key is numeric. Ticks that are ``presorted`` by
    group use the struct, which lets the aggregation hold one group in memory at a time instead of all groups.
    """
    if presorted:
        return expr(
            "if(event_ts is null or tick_id is null, null, struct(event_ts, tick_id))"
        )
    return expr(f"cast(unix_micros(event_ts) as decimal(18, 0)) * {2**64} + tick_id")


def _try_decode_utf8(name: str) -> Column:
    return try_validate_utf8(col(name).cast("string"))
