"""Main job: aggregate ticks into one-minute bars, upsert them into a keyed table and export them as a time series."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickbars.functions.line_protocol import MEASUREMENT
from tickbars.operators.ticks import normalize_ticks
from tickbars.sinks.fan_out import BarSinks
from tickbars.sinks.point_table import PointTable
from tickbars.sources.topic import read_message_stream
from tickbars.streaming.runner import (
    MicroBatch,
    build_foreach_batch_writer,
    start_checkpointed_query,
)
from tickbars.streaming.windows import (
    WATERMARK_DELAY,
    BAR_WIDTH,
    deduplicated_bars,
    stream_bars,
)

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class BarJobConfig:
    """Source, sink and windowing configuration for the bar job.

    Attributes:
        source: the topic, as ``kafka://host:9092/name`` or a directory.
        checkpoint: shared directory for offsets, the watermark and the state of open bars.
        table: the keyed table, as a MongoDB URI or a directory.
        export: the time-series store, as ``http://host:8086?db=name`` or a directory.
        audit: directory for the audit log, which has one row per micro-batch.
        points: optional directory for the dashboard's point table.
        starting_offsets: offsets for the first run; restarts resume from the checkpoint.
        deduplicate: drop duplicate messages, at the cost of per-message state for open bars.
        trigger: see :mod:`tickbars.streaming.runner`.
        batch_limit: maximum number of messages (Kafka) or files (directory) per micro-batch.
    """

    source: str
    checkpoint: str
    table: str
    export: str
    audit: str
    points: str | None = None
    starting_offsets: str = "latest"
    width: str = BAR_WIDTH
    delay: str = WATERMARK_DELAY
    measurement: str = MEASUREMENT
    deduplicate: bool = False
    trigger: str | None = None
    batch_limit: int | None = None

    @classmethod
    def in_folder(cls, folder: str, source: str, **overrides) -> BarJobConfig:
        """Build a config whose checkpoint and sink paths default to subdirectories of ``folder``."""
        default_paths = {
            name: f"{folder}/{name}"
            for name in ("checkpoint", "table", "export", "audit")
        }
        return cls(source=source, **{**default_paths, **overrides})

    def open_sinks(self, spark: SparkSession) -> BarSinks:
        """Open the job's sinks for reading or writing."""
        return BarSinks.open(
            spark, self.table, self.export, self.audit, self.measurement, self.points
        )


def start_bar_job(spark: SparkSession, config: BarJobConfig) -> StreamingQuery:
    """Start the job, or resume it from its checkpoint. Each closed bar is written to the table exactly once."""
    messages = read_message_stream(
        spark,
        config.source,
        config.checkpoint,
        config.starting_offsets,
        config.batch_limit,
        spread=True,
    )
    if config.deduplicate:
        bars = deduplicated_bars(messages, config.width, config.delay)
    else:
        bars = stream_bars(
            normalize_ticks(messages, keep=()), config.width, config.delay
        )
    return start_checkpointed_query(
        spark,
        build_fan_out_writer(bars, config.open_sinks(spark)),
        config.checkpoint,
        config.trigger,
    )


def build_fan_out_writer(bars: DataFrame, sinks: BarSinks) -> DataStreamWriter:
    """Build a writer that sends each micro-batch of closed bars to both sinks and records it in the audit log."""

    def write_batch(batch: MicroBatch) -> None:
        if batch.row_count:
            sinks.deliver(batch.numbered_rows, batch.query_id, token=batch.token)
        else:
            sinks.audit.record_empty(batch.batch_id, batch.query_id, batch.token)
        logger.info("batch %d closed %d bars", batch.batch_id, batch.row_count)
        if batch.compaction_due:
            sinks.compact()

    return build_foreach_batch_writer(bars, write_batch)


def start_point_feed(
    bars: DataFrame,
    point_table: PointTable,
    checkpoint: str,
    trigger: str | None = None,
) -> StreamingQuery:
    """Update the dashboard's point table from bars that arrive in ``batch_id``, ``write_id`` order."""

    def write_batch(batch: MicroBatch) -> None:
        if batch.row_count:
            point_table.write_bars(batch.rows, ["batch_id", "write_id"], batch.token)
        if batch.compaction_due:
            point_table.compact()

    return start_checkpointed_query(
        bars.sparkSession,
        build_foreach_batch_writer(bars, write_batch),
        checkpoint,
        trigger,
    )
