"""Incrementally maintain an hourly rollup as minute bars are inserted and updated.

A replaced value cannot be retracted from a maximum, so the rollup is not kept as streaming state. Instead,
writes go to a log partitioned by hour, and each micro-batch reads and recomputes only the affected hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, isnotnull, struct
from pyspark.sql.streaming import StreamingQuery

from tickbars.functions.times import HOUR, floor_time, time_bucket_index
from tickbars.operators.bars import BAR_KEY, keep_latest
from tickbars.operators.series import rollup_aggregates
from tickbars.schemas import MEASURES_DDL
from tickbars.sinks.tables import AppendTable, KeyedTable
from tickbars.streaming.runner import (
    MicroBatch,
    build_foreach_batch_writer,
    start_checkpointed_query,
)

_WRITE_ORDER = ("batch_id", "write_id")
_LOG_DDL = f"symbol string, window_start timestamp, batch_id bigint, write_id bigint, {MEASURES_DDL}, hour_no bigint"


def open_hourly_rollup_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the hourly rollup table, keyed by symbol and hour."""
    schema = f"symbol string, hour_start timestamp, {MEASURES_DDL}, bar_count bigint"
    return KeyedTable(
        spark, path, schema, key=("symbol", "hour_start"), dated_by="hour_start"
    )


def start_hourly_rollup(
    bars: DataFrame,
    *,
    write_log: str,
    rollup: str,
    checkpoint: str,
    trigger: str | None = None,
) -> StreamingQuery:
    """Keep ``rollup`` up to date using the latest version of each bar, by ``batch_id`` and then ``write_id``."""
    spark = bars.sparkSession
    log_table = AppendTable(spark, write_log, _LOG_DDL, partition_by=["hour_no"])
    rollup_table = open_hourly_rollup_table(spark, rollup)
    hour_key = struct(
        "symbol", floor_time("window_start", HOUR).alias("hour_start")
    ).alias("hour")
    aggregates = [*rollup_aggregates(), count("*").alias("bar_count")]

    def update_rollup(batch: MicroBatch) -> None:
        if batch.row_count:
            log_table.append(
                keep_latest(batch.rows, BAR_KEY, _WRITE_ORDER).hint(
                    "rebalance", "hour_no"
                ),
                batch.token,
            )
            affected_hours = [
                row.hour_no for row in batch.rows.select("hour_no").distinct().collect()
            ]
            logged_bars = log_table.read_partitions(affected_hours).select(
                "*", hour_key
            )
            affected_bars = logged_bars.join(
                batch.rows.select(hour_key).distinct(), "hour", "left_semi"
            )
            latest_bars = keep_latest(affected_bars, BAR_KEY, _WRITE_ORDER)
            rollup_table.upsert(
                latest_bars.groupBy("hour").agg(*aggregates).select("hour.*", "*"),
                batch.token,
            )
        if batch.compaction_due:
            rollup_table.compact()

    bars_with_hour = bars.filter(isnotnull("window_start")).withColumn(
        "hour_no", time_bucket_index("window_start", HOUR)
    )
    return start_checkpointed_query(
        spark,
        build_foreach_batch_writer(bars_with_hour, update_rollup),
        checkpoint,
        trigger,
    )
