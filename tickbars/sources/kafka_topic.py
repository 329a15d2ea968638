"""A Kafka-backed topic. Requires the ``spark-sql-kafka-0-10`` package on the classpath."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickbars.sources.offsets import StartingOffsets

# The topic used when an address does not specify one, and the number of retries for a failed send.
DEFAULT_TOPIC = "crypto-topic"
SEND_RETRIES = 5

# A partition with more unread messages than this is split across tasks.
MESSAGES_PER_TASK = 500_000


class KafkaTopic:
    """Wrapper around Spark's Kafka connector that uses this library's message schema."""

    def __init__(self, spark: SparkSession, servers: str, name: str):
        self.spark = spark
        self.servers = servers
        self.name = name

    def snapshot(self, spread: bool = False) -> DataFrame:
        """Read all retained messages."""
        options = self.read_options("earliest", spread=spread)
        return self.as_messages(
            self.spark.read.format("kafka").options(**options).load()
        )

    def stream(
        self,
        start: StartingOffsets,
        checkpoint: str,
        batch_limit: int | None,
        spread: bool,
    ) -> DataFrame:
        """Stream messages from ``start``. The connector saves the starting offsets in the query's checkpoint."""
        options = self.read_options(start, batch_limit, spread)
        return self.as_messages(
            self.spark.readStream.format("kafka").options(**options).load()
        )

    def publish(self, messages_df: DataFrame, token: str | None = None) -> None:
        """Publish ``msg_key`` and ``msg_value`` at least once; the broker cannot deduplicate by ``token``."""
        records_df = messages_df.selectExpr("msg_key as key", "msg_value as value")
        records_df.write.format("kafka").options(**self.write_options()).save()

    def backlog(self, reports: Sequence[dict], checkpoint: str) -> DataFrame:
        """Return the consumer lag per progress report and partition: latest offset minus the batch's end offset."""
        rows = []
        for report in reports:
            source = report["sources"][0]
            end_offsets, latest_offsets = source["endOffset"][self.name], (
                source["latestOffset"] or {}
            ).get(self.name, {})
            rows += [
                (
                    report["batchId"],
                    int(partition),
                    end,
                    latest_offsets.get(partition, end) - end,
                )
                for partition, end in end_offsets.items()
            ]
        return self.spark.createDataFrame(
            rows, "batch_id long, partition_id long, next_offset long, backlog long"
        )

    def read_options(
        self,
        start: StartingOffsets,
        batch_limit: int | None = None,
        spread: bool = False,
    ) -> dict[str, str]:
        """Build the connector's read options. The connector requires per-partition offsets to cover every partition."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": (
                json.dumps({self.name: start}) if isinstance(start, dict) else start
            ),
            "failOnDataLoss": "false",
            "maxRecordsPerPartition": str(MESSAGES_PER_TASK),
        }
        if batch_limit is not None:
            options["maxOffsetsPerTrigger"] = str(batch_limit)
        if spread:
            options["minPartitions"] = str(self.spark.sparkContext.defaultParallelism)
        return options

    def write_options(self) -> dict[str, str]:
        """Build the connector's write options."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.retries": str(SEND_RETRIES),
        }

    @staticmethod
    def as_messages(records_df: DataFrame) -> DataFrame:
        """Map Kafka records to this library's message schema."""
        return records_df.selectExpr(
            "bigint(partition) as partition_id",
            "offset as msg_offset",
            "key as msg_key",
            "value as msg_value",
            "timestamp as arrived_at",
        )
