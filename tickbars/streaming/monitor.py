"""Record a streaming query's progress and consumer lag for each micro-batch and partition."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from queue import Empty, SimpleQueue

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)

from tickbars.operators.ordered import Timeline, highest, with_preceding_aggregates
from tickbars.sinks.tables import KeyedTable
from tickbars.sources.topic import open_topic
from tickbars.streaming.runner import COMPACTION_PERIOD

logger = logging.getLogger(__name__)

_BATCH_DDL = (
    "batch_id bigint, started_at timestamp, duration_ms bigint, input_rows bigint, input_rate double, "
    "processing_rate double, watermark timestamp, state_rows bigint, state_bytes bigint, dropped_rows bigint"
)
_PARTITION_DDL = (
    "batch_id bigint, partition_id bigint, next_offset bigint, backlog bigint"
)
# How long to wait for a terminated query's final events, in case Spark dropped them.
_TIMEOUT_S = 30


class LagMonitor:
    """Writes a query's progress reports to one table, and each partition's backlog to another.

    ``backlog`` is the partition's unprocessed messages after the batch, starting at ``next_offset``. Rates are
    in rows per second. ``dropped_rows`` is Spark's count of late rows, taken after partial aggregation, so one
    dropped row can represent several ticks of the same bar.
    """

    def __init__(self, spark: SparkSession, source: str, checkpoint: str, path: str):
        self._spark = spark
        self._topic = open_topic(spark, source)
        self._checkpoint = checkpoint
        self._batches = KeyedTable(
            spark, f"{path}/batches", _BATCH_DDL, key=["batch_id"]
        )
        self._backlogs = KeyedTable(
            spark, f"{path}/backlogs", _PARTITION_DDL, key=["batch_id", "partition_id"]
        )

    def watch(self, start_query: Callable[[], StreamingQuery]) -> None:
        """Start a query and record metrics for each micro-batch until it terminates.

        Progress reports are queued by a listener and written immediately. Computing backlogs may require a
        topic scan, so it runs on a background thread to avoid blocking those writes.
        """
        listener = _ProgressListener()
        pending_reports = SimpleQueue()
        self._spark.streams.addListener(listener)
        try:
            query = start_query()
            with ThreadPoolExecutor(1) as executor:
                while reports := listener.take(query):
                    metrics = pa.Table.from_pylist(
                        list(map(_extract_batch_metrics, reports))
                    )
                    _upsert_and_compact(
                        self._batches,
                        self._spark.createDataFrame(metrics, _BATCH_DDL).coalesce(1),
                    )
                    pending_reports.put(reports)
                    executor.submit(self._record_backlogs, pending_reports)
        finally:
            self._spark.streams.removeListener(listener)
        query.awaitTermination()

    def read(self) -> DataFrame:
        """Return the recorded metrics, with one row per batch and partition.

        ``missed_batches`` counts the immediately preceding batch IDs that have no report. Such gaps occur
        only if the process crashed or the query ran unmonitored for a while.
        """
        batch_timeline = Timeline([], ["batch_id"], expr("batch_id div 50000"))
        batches = with_preceding_aggregates(
            self._batches.read(), batch_timeline, missed_batches=highest("batch_id")
        )
        missed_count = expr("batch_id - coalesce(missed_batches, -1) - 1")
        return batches.withColumn("missed_batches", missed_count).join(
            self._backlogs.read(), "batch_id", "left"
        )

    def _record_backlogs(self, pending_reports: SimpleQueue) -> None:
        if reports := [
            report
            for _ in range(pending_reports.qsize())
            for report in pending_reports.get()
        ]:
            try:
                _upsert_and_compact(
                    self._backlogs, self._topic.backlog(reports, self._checkpoint)
                )
            except Exception:
                logger.exception(
                    "the backlog from batch %d on could not be measured",
                    reports[0]["batchId"],
                )


class _ProgressListener(StreamingQueryListener):
    """Queues ``(run_id, report)`` pairs, where a ``None`` report signals that the run has terminated."""

    def __init__(self) -> None:
        self._events: SimpleQueue[tuple[str, dict | None]] = SimpleQueue()
        self._ended = False

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        """Ignore start events, which carry no metrics."""

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        self._events.put((str(event.progress.runId), json.loads(event.progress.json)))

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        self._events.put((str(event.runId), None))

    def take(self, query: StreamingQuery) -> list[dict]:
        """Block until the query's next progress reports arrive. Return an empty list only after it terminates."""
        reports = []
        while not self._ended and not (reports and self._events.empty()):
            was_active = query.isActive
            try:
                run_id, report = self._events.get(timeout=_TIMEOUT_S)
            except Empty:
                self._ended = not was_active
                continue
            if run_id == str(query.runId):
                self._ended = report is None
                # Skip the progress reports that an idle query emits without running a batch.
                reports += (
                    [report] if report and "addBatch" in report["durationMs"] else []
                )
        return reports


def _upsert_and_compact(table: KeyedTable, df: DataFrame) -> None:
    if table.upsert(df) % COMPACTION_PERIOD == 0:
        table.compact()


def _extract_batch_metrics(report: dict) -> dict:
    watermark = report.get("eventTime", {}).get("watermark")
    state_operators = report["stateOperators"]
    return {
        "batch_id": report["batchId"],
        "started_at": datetime.fromisoformat(report["timestamp"]),
        "duration_ms": report["batchDuration"],
        "input_rows": report["numInputRows"],
        "input_rate": report.get("inputRowsPerSecond"),
        "processing_rate": report.get("processedRowsPerSecond"),
        "watermark": watermark and datetime.fromisoformat(watermark),
        "state_rows": sum(operator["numRowsTotal"] for operator in state_operators),
        "state_bytes": sum(operator["memoryUsedBytes"] for operator in state_operators),
        "dropped_rows": sum(
            operator["numRowsDroppedByWatermark"] for operator in state_operators
        ),
    }
