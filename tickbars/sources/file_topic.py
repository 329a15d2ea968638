"""A Parquet-backed topic that supports one producer at a time and any number of consumers."""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    regexp_replace,
    timestamp_millis,
)

from tickbars.files import SharedPath
from tickbars.schemas import MESSAGE_DDL
from tickbars.sinks.commits import OrderedCommitLog
from tickbars.sources.offsets import LATEST, StartingOffsets
from tickbars.sources.tables import stream_parquet

_STARTING_OFFSETS_FILE = "starting_offsets.json"

# Number of low bits in which monotonically_increasing_id stores the row index within a partition.
_ROW_INDEX_BITS = 33


class FileTopic:
    """A topic backed by a single Parquet file or by all files under a directory."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.location = SharedPath(spark, path)

    def snapshot(self, spread: bool = False) -> DataFrame:
        """Read all retained messages. ``spread`` is ignored because Spark already splits files across tasks."""
        return self.spark.read.schema(MESSAGE_DDL).parquet(
            str(self.location), recursiveFileLookup=True
        )

    def stream(
        self,
        start: StartingOffsets,
        checkpoint: str,
        batch_limit: int | None,
        spread: bool,
    ) -> DataFrame:
        """Stream messages from ``start``, which is saved in the checkpoint. Unlisted partitions are read in full."""
        if not self.location.exists():
            self.location.make_folder()
        offsets_path = SharedPath(self.spark, checkpoint) / _STARTING_OFFSETS_FILE
        if not offsets_path.exists():
            offsets_path.create_text(json.dumps(self._first_offsets(start)))
        messages_df = stream_parquet(
            self.spark, str(self.location), MESSAGE_DDL, batch_limit
        )
        return self._subscribed(messages_df, checkpoint)

    def publish(self, messages_df: DataFrame, token: str | None = None) -> None:
        """Append ``msg_key`` and ``msg_value`` atomically. Idempotent per token.

        Each task writes one partition and each commit has its own offset range, so assigning
        offsets needs no shuffle.
        """
        commit_log = OrderedCommitLog(self.spark, str(self.location))
        base_offset = commit_log.last_number() << _ROW_INDEX_BITS
        records_df = messages_df.selectExpr(
            "bigint(spark_partition_id()) as partition_id",
            f"{base_offset}L + (monotonically_increasing_id() & {(1 << _ROW_INDEX_BITS) - 1}L) as msg_offset",
            "msg_key",
            "msg_value",
            "current_timestamp() as arrived_at",
        )
        commit_log.add(records_df.write.parquet, token)

    def backlog(self, reports: Sequence[dict], checkpoint: str) -> DataFrame:
        """Return the consumer lag per progress report and partition: messages available but unread at batch end."""
        # The file source numbers only batches with new files, so its log is not keyed by the query's batch IDs.
        log_offsets = [
            (report["sources"][0]["endOffset"] or {}).get("logOffset", -1)
            for report in reports
        ]
        source_log_df = self.spark.read.json(
            f"{checkpoint}/sources/0", "path string, timestamp bigint, batchId bigint"
        )
        processed_files_df = source_log_df.groupBy(_strip_uri_scheme("path")).agg(
            F.min("batchId").alias("read_in")
        )
        # Files are processed oldest first, so any older than an earlier batch's files can be skipped.
        cutoff_ms = (
            source_log_df.filter(col("batchId") < log_offsets[0])
            .agg(F.max("timestamp"))
            .first()[0]
            or 0
        )
        messages_df = self.snapshot().select(
            "*",
            _strip_uri_scheme("_metadata.file_path"),
            col("_metadata.file_modification_time").alias("written_at"),
        )
        file_stats_df = (
            self._subscribed(messages_df, checkpoint)
            .filter(col("written_at") >= timestamp_millis(lit(cutoff_ms)))
            .groupBy("file", "written_at", "partition_id")
            .agg(
                count("*").alias("size"),
                F.min("msg_offset").alias("first"),
                F.max("msg_offset").alias("last"),
            )
        )
        batch_end_exprs = [
            f"struct({r['batchId']}L, {_get_batch_end_millis(r)}L, {offset}L)"
            for r, offset in zip(reports, log_offsets)
        ]
        return (
            file_stats_df.join(processed_files_df, "file", "left")
            .selectExpr(
                "*",
                f"inline(array({', '.join(batch_end_exprs)})) as (batch_id, ended_at, reached)",
            )
            .filter("unix_millis(written_at) <= ended_at")
            .withColumn("waiting", expr("read_in is null or read_in > reached"))
            .groupBy("batch_id", "partition_id")
            .agg(
                expr(
                    "coalesce(min(first) filter (where waiting), max(last) + 1) as next_offset"
                ),
                expr("sum(if(waiting, size, 0)) as backlog"),
            )
        )

    def _subscribed(self, messages_df: DataFrame, checkpoint: str) -> DataFrame:
        """Filter to messages at or after the starting offsets saved in the checkpoint on the query's first run."""
        starting_offsets = json.loads(
            (SharedPath(self.spark, checkpoint) / _STARTING_OFFSETS_FILE).read_text()
        )
        when_clauses = " ".join(
            f"when {int(partition)} then msg_offset >= {offset:d}"
            for partition, offset in starting_offsets.items()
        )
        return (
            messages_df.filter(f"case partition_id {when_clauses} else true end")
            if starting_offsets
            else messages_df
        )

    def _first_offsets(self, start: StartingOffsets) -> dict[int, int]:
        """Resolve ``start`` to a starting offset per partition, omitting partitions that are read in full."""
        if start == "earliest":
            return {}
        if start == "latest":
            return self._end_offsets()
        end_offsets = self._end_offsets() if LATEST in start.values() else {}
        explicit_offsets = {
            partition: offset for partition, offset in start.items() if offset >= 0
        }
        return explicit_offsets | {
            partition: end
            for partition, end in end_offsets.items()
            if start.get(partition) == LATEST
        }

    def _end_offsets(self) -> dict[int, int]:
        """Return the offset after each partition's last message. Collects only one small row per partition."""
        return dict(
            self.snapshot()
            .groupBy("partition_id")
            .agg(F.max("msg_offset") + 1)
            .collect()
        )


def _strip_uri_scheme(path_column: str) -> Column:
    return regexp_replace(path_column, r"^\w+:/+", "").alias("file")


def _get_batch_end_millis(report: dict) -> int:
    return (
        round(datetime.fromisoformat(report["timestamp"]).timestamp() * 1000)
        + report["batchDuration"]
    )
