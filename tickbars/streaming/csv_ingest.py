"""Watch a directory for CSV candle files and publish each file exactly once."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickbars.jobs.publish import publish_routed
from tickbars.operators.candles import build_load_report, route_candles
from tickbars.operators.filters import drop_accepted_line_text
from tickbars.sinks.tables import AppendTable
from tickbars.sources.candle_files import stream_candle_lines
from tickbars.streaming.runner import (
    MicroBatch,
    build_foreach_batch_writer,
    start_checkpointed_query,
)


def open_load_report_table(spark: SparkSession, path: str) -> AppendTable:
    """Open the load report table: per-file counts of accepted lines by layout and rejected lines by reason."""
    schema = "file_path string, asset_lines bigint, symbol_lines bigint, bad_length bigint, bad_number bigint"
    return AppendTable(spark, path, schema)


def start_csv_ingest(
    spark: SparkSession,
    input_dir: str,
    *,
    topic: str,
    quarantine: str,
    report: str,
    checkpoint: str,
    clock: Column | None = None,
    trigger: str | None = None,
    batch_limit: int | None = None,
) -> StreamingQuery:
    """Publish each new file in ``input_dir``, quarantine its rejected lines and add it to the load report.

    Files must appear atomically, so write them elsewhere and move them in. A restart does not republish files.
    ``batch_limit`` caps the number of files per micro-batch; the remainder is deferred to later batches.
    """
    report_table = open_load_report_table(spark, report)

    def publish_batch(batch: MicroBatch) -> None:
        if batch.row_count:
            publish_routed(batch.rows, topic, quarantine, clock, batch.token)
            report_table.append(build_load_report(batch.rows, "file_path"), batch.token)

    routed_df = drop_accepted_line_text(
        route_candles(stream_candle_lines(spark, input_dir, batch_limit))
    )
    return start_checkpointed_query(
        spark, build_foreach_batch_writer(routed_df, publish_batch), checkpoint, trigger
    )
