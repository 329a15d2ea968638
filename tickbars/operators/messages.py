"""Topic inspection: message previews, partition health checks and payload profiling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    expr,
    from_json,
    isnotnull,
    lit,
    map_keys,
    octet_length,
    row_number,
    shiftright,
    when,
)

from tickbars.functions import payload
from tickbars.functions.line_protocol import UNKNOWN_SYMBOL
from tickbars.functions.times import HOUR, floor_time
from tickbars.operators.candles import ASSET_MESSAGE_FIELDS
from tickbars.operators.graph import connected_components
from tickbars.operators.ordered import Timeline, total, with_preceding_aggregates
from tickbars.operators.ticks import MESSAGE_KEY, decode_messages, normalize_ticks
from tickbars.schemas import CANDLE_MEASURES
from tickbars.scratch import materialize

_OFFSET_SLICE_BITS = 16


def get_first_messages(messages: DataFrame, n: int = 10) -> DataFrame:
    """Return the first ``n`` messages by offset and then partition, ranked from 1, or all of them if ``n <= 0``."""
    order = ["msg_offset", "partition_id"]
    if n > 0:
        ranked = (
            messages.orderBy(order)
            .limit(n)
            .withColumn("rank_no", row_number().over(Window.orderBy(order)))
        )
    else:
        timeline = Timeline([], order, shiftright("msg_offset", _OFFSET_SLICE_BITS))
        counted = with_preceding_aggregates(messages, timeline, earlier=total(lit(1)))
        ranked = counted.withColumn("rank_no", expr("coalesce(earlier, 0) + 1"))
    return ranked.selectExpr(
        "rank_no",
        "partition_id",
        "msg_offset",
        "try_validate_utf8(string(msg_value)) as value_text",
    )


def parse_published_candles(messages: DataFrame) -> DataFrame:
    """Parse published candle messages into their key, sorted JSON field names and typed field values."""
    column_types = {
        "symbol": "string",
        **dict.fromkeys(CANDLE_MEASURES, "double"),
        "ingest_s": "bigint",
    }
    schema = ", ".join(
        f"{field} {column_types[column]}"
        for field, column in ASSET_MESSAGE_FIELDS.items()
    )
    field_by_column = {column: field for field, column in ASSET_MESSAGE_FIELDS.items()}
    return messages.withColumn(
        "candle", from_json(col("msg_value").cast("string"), schema)
    ).selectExpr(
        "string(msg_key) as msg_key",
        "array_join(sort_array(json_object_keys(string(msg_value))), ',') as member_names",
        "candle.Asset_ID as asset_id",
        *(f"candle.{field_by_column[column]} as {column}" for column in column_types),
    )


def partition_totals(messages: DataFrame) -> DataFrame:
    """Return the message count, first and last offset, and total payload bytes for each partition."""
    return messages.groupBy("partition_id").agg(
        count("*").alias("message_count"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.sum(coalesce(octet_length("msg_value"), lit(0))).alias("value_bytes"),
    )


def audit_partitions(messages: DataFrame) -> DataFrame:
    """Report each partition's missing offsets, offset gaps, resent messages and share of the topic's messages.

    To avoid sorting partitions, offsets are packed into 64-bit bitmaps. A contiguous run of offsets starts at
    every offset that is present while its predecessor is not.
    """
    offset_marks = messages.selectExpr(
        "partition_id", "stack(2, msg_offset, 1L, msg_offset + 1, 0L) as (mark, own)"
    )
    bitmaps = offset_marks.groupBy("partition_id", shiftright("mark", 6)).agg(
        expr("bit_or(shiftleft(own, int(mark & 63))) as present"),
        expr("bit_or(shiftleft(1 - own, int(mark & 63))) as follows"),
        expr("min(mark) as first_mark"),
        expr("max(mark) as last_mark"),
    )
    offset_stats = bitmaps.groupBy("partition_id").agg(
        expr("sum(bit_count(present)) as message_count"),
        expr("min(first_mark) as first_offset"),
        expr("max(last_mark) - 1 as last_offset"),
        expr("sum(bit_count(present & ~follows)) - 1 as hole_count"),
    )
    distinct_digests = messages.select(
        "partition_id", payload.message_digest()
    ).distinct()
    distinct_counts = distinct_digests.groupBy("partition_id").agg(
        count("*").alias("original_count")
    )
    return (
        offset_stats.join(distinct_counts, "partition_id")
        .withColumn("topic_count", messages.agg(count("*")).scalar())
        .selectExpr(
            "partition_id",
            "message_count",
            "first_offset",
            "last_offset",
            "last_offset - first_offset + 1 - message_count as missing_offsets",
            "hole_count",
            "message_count - original_count as resent_count",
            "message_count / topic_count as load_share",
        )
    )


def parse_ticks_with_lineage(messages: DataFrame) -> DataFrame:
    """Parse ticks, adding the message's ``arrived_at`` and ``is_object`` and the source of each tick field."""
    members = col("members")
    time_candidates = payload.time_candidates(members, col("value_text"))
    lineage = {
        "is_object": isnotnull(members),
        "time_source": payload.first_non_null_name(time_candidates, default="arrival"),
        "price_source": payload.first_numeric_key(members, payload.PRICE_KEYS),
        "volume_source": payload.first_numeric_key(members, payload.VOLUME_KEYS),
        "symbol_source": payload.first_non_null_name(
            payload.symbol_candidates(members, col("key_text"))
        ),
    }
    lineage_cols = [column.alias(name) for name, column in lineage.items()]
    return normalize_ticks(messages, keep=[*MESSAGE_KEY, "arrived_at", *lineage_cols])


def fallback_report(messages: DataFrame) -> DataFrame:
    """Count messages by arrival hour, whether they are JSON objects, and the source of each tick field."""
    lineage_cols = (
        "is_object",
        "time_source",
        "price_source",
        "volume_source",
        "symbol_source",
    )
    hour = floor_time("arrived_at", HOUR).alias("hour_start")
    return (
        parse_ticks_with_lineage(messages)
        .groupBy(hour, *lineage_cols)
        .agg(count("*").alias("message_count"))
    )


def field_census(messages: DataFrame) -> DataFrame:
    """Profile each top-level JSON field: its message count, null count, and first and last arrival time."""
    field_names = explode(array_distinct(map_keys("members")))
    return (
        decode_messages(messages)
        .withColumn("member_name", field_names)
        .groupBy("member_name")
        .agg(
            count("*").alias("message_count"),
            expr("count_if(members[member_name] is null) as null_count"),
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
        )
    )


def find_symbol_alias_groups(messages: DataFrame) -> DataFrame:
    """Group the symbols, keys and asset ids that are linked, directly or transitively, by sharing a message.

    Each alias gets an edge only to the smallest alias in its message, which avoids generating every pair.
    """
    candidates = payload.symbol_candidates(col("members"), col("key_text")).values()
    alias_cols = [
        when(~candidate.isin("", UNKNOWN_SYMBOL), candidate) for candidate in candidates
    ]
    message_aliases = decode_messages(messages).select(
        array(*alias_cols).alias("names")
    )
    # explode_outer stops Spark from inferring a non-empty filter that would decode each message again.
    exploded = message_aliases.select(
        array_min("names").alias("least_name"), explode_outer("names").alias("name")
    )
    edges = materialize(exploded.filter(isnotnull("name")).distinct(), "aliases")
    components = connected_components(edges.select("name").distinct(), edges)
    return components.toDF("alias_name", "group_name", "group_size")
