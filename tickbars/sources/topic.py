"""Readers for the message topic, backed by either Kafka or a directory of Parquet files.

Both backends return messages with the :data:`tickbars.schemas.MESSAGE_DDL` schema. An address of the form
``kafka://host:9092,other:9092/name`` selects Kafka; anything else is treated as a path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickbars.sources.file_topic import FileTopic
from tickbars.sources.kafka_topic import DEFAULT_TOPIC, KafkaTopic
from tickbars.sources.offsets import parse_starting_offsets


def open_topic(spark: SparkSession, address: str) -> KafkaTopic | FileTopic:
    """Return the Kafka or file-backed topic at ``address``."""
    if address.startswith("kafka://"):
        bootstrap_servers, _, topic_name = address.removeprefix("kafka://").partition(
            "/"
        )
        return KafkaTopic(spark, bootstrap_servers, topic_name or DEFAULT_TOPIC)
    return FileTopic(spark, address)


def read_message_snapshot(
    spark: SparkSession, source: str, spread: bool = False
) -> DataFrame:
    """Read all retained messages as a batch, without reading or committing consumer offsets.

    ``spread`` distributes a Kafka topic with few partitions across all cores, which speeds up JSON parsing.
    """
    return open_topic(spark, source).snapshot(spread)


def read_message_stream(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    starting_offsets: str = "latest",
    batch_limit: int | None = None,
    spread: bool = False,
) -> DataFrame:
    """Read the topic as a stream for the query that uses ``checkpoint``.

    ``starting_offsets`` (see :mod:`tickbars.sources.offsets`) applies only to the first run; restarts resume
    from the checkpoint. Missing offsets do not fail the query. ``batch_limit`` caps the micro-batch size,
    in messages for Kafka and in files for a directory; the remainder is deferred to later batches.
    """
    return open_topic(spark, source).stream(
        parse_starting_offsets(starting_offsets), checkpoint, batch_limit, spread
    )
