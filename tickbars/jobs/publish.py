"""Publish CSV candles to the message topic and quarantine malformed lines."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession

from tickbars.operators.candles import encode_messages, route_candles, stamp_ingest_time
from tickbars.operators.filters import split_rejects, drop_accepted_line_text
from tickbars.scratch import cached
from tickbars.sinks.tables import AppendTable
from tickbars.sources.candle_files import read_candle_lines
from tickbars.sources.topic import open_topic

logger = logging.getLogger(__name__)


def open_line_quarantine(spark: SparkSession, path: str) -> AppendTable:
    """Open the table of rejected CSV lines and reasons. Scanned files are identified by path, captured ones by id."""
    return AppendTable(
        spark,
        path,
        "file_path string, file_id bigint, line_no bigint, line_text string, reason string",
    )


def publish_csv_folder(
    spark: SparkSession,
    csv_dir: str,
    topic: str,
    quarantine: str,
    clock: Column | None = None,
    token: str | None = None,
) -> None:
    """Publish one JSON message per valid line of the CSV files in ``csv_dir``, without a shuffle.

    Message timestamps come from ``clock`` (the current time by default), never from the file. ``token`` is an
    idempotency key: a rerun with the same token completes any unfinished writes without creating duplicates.
    """
    publish_lines(read_candle_lines(spark, csv_dir), topic, quarantine, clock, token)


def publish_lines(
    lines: DataFrame,
    topic: str,
    quarantine: str,
    clock: Column | None = None,
    token: str | None = None,
) -> None:
    """Publish CSV data lines that have already been read. See :func:`publish_csv_folder`."""
    with cached(drop_accepted_line_text(route_candles(lines))) as routed:
        publish_routed(routed, topic, quarantine, clock, token)


def publish_routed(
    routed: DataFrame,
    topic: str,
    quarantine: str,
    clock: Column | None,
    token: str | None,
) -> None:
    """Publish accepted lines to the topic and append rejected lines to the quarantine table."""
    candles, rejects = split_rejects(routed)
    open_line_quarantine(routed.sparkSession, quarantine).append(rejects, token)
    publish_messages(stamp_ingest_time(candles, clock), topic, token)
    if logger.isEnabledFor(logging.INFO):
        logger.info(
            "this load has %d published and %d quarantined lines",
            candles.count(),
            rejects.count(),
        )


def publish_messages(candles: DataFrame, topic: str, token: str | None = None) -> None:
    """Write each timestamped candle to the topic as one message."""
    open_topic(candles.sparkSession, topic).publish(encode_messages(candles), token)
