"""Archive topic messages as typed ticks so that bars can be rebuilt after the messages expire."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr
from pyspark.sql.streaming import StreamingQuery

from tickbars.functions.times import utc_date
from tickbars.operators.ticks import MESSAGE_KEY, normalize_ticks
from tickbars.schemas import MESSAGE_DDL
from tickbars.sinks.tables import AppendTable
from tickbars.streaming.runner import (
    MicroBatch,
    build_foreach_batch_writer,
    start_checkpointed_query,
)


def open_tick_archive(spark: SparkSession, path: str) -> AppendTable:
    """Open the tick archive table, partitioned by UTC ``event_date``."""
    schema = (
        "partition_id bigint, msg_offset bigint, event_ts timestamp, close_price double, volume double, "
        "symbol string, event_date date"
    )
    return AppendTable(spark, path, schema, partition_by=["event_date"])


def open_message_quarantine(spark: SparkSession, path: str) -> AppendTable:
    """Open the quarantine table, which stores the raw bytes of messages that are not JSON objects."""
    return AppendTable(spark, path, MESSAGE_DDL)


def start_tick_archive(
    messages: DataFrame,
    *,
    archive: str,
    quarantine: str,
    checkpoint: str,
    trigger: str | None = None,
) -> StreamingQuery:
    """Write each message exactly once to the archive or the quarantine, however late it is, without a shuffle."""
    spark = messages.sparkSession
    archive_table = open_tick_archive(spark, archive)
    quarantine_table = open_message_quarantine(spark, quarantine)

    def write_batch(batch: MicroBatch) -> None:
        if batch.row_count:
            ticks = batch.rows.filter("broken is null").withColumn(
                "event_date", utc_date("event_ts")
            )
            archive_table.append(ticks, batch.token)
            quarantine_table.append(
                batch.rows.filter("broken is not null").select(
                    *MESSAGE_KEY, "broken.*"
                ),
                batch.token,
            )

    malformed_message = expr(
        "if(members is null, struct(msg_key, msg_value, arrived_at), null) as broken"
    )
    parsed_df = normalize_ticks(messages, keep=[*MESSAGE_KEY, malformed_message])
    return start_checkpointed_query(
        spark, build_foreach_batch_writer(parsed_df, write_batch), checkpoint, trigger
    )


def summarize_archive(ticks: DataFrame) -> DataFrame:
    """Return tick counts and the event time range for each date and symbol."""
    return ticks.groupBy("event_date", "symbol").agg(
        count("*").alias("tick_count"),
        count("close_price").alias("priced_count"),
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
    )
