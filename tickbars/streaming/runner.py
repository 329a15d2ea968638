"""Start checkpointed queries and write their micro-batches to idempotent sinks."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickbars.files import SharedPath
from tickbars.scratch import cached
from tickbars.session import is_local_mode, scoped_settings
from tickbars.sinks.tables import AppendTable, KeyedTable, to_schema_ddl

# Trigger that processes all available data and then stops. Any other string is a processing-time interval
# such as "10 seconds", and None starts each micro-batch as soon as the previous one finishes.
AVAILABLE_NOW = "available-now"

# Coalesce small batches to avoid writing one tiny file per state partition.
_MIN_ROWS_PER_FILE = 10_000
COMPACTION_PERIOD = 100

_MAX_PARTITIONS = 2**31 - 1
_FS_CHECKPOINT_FILE_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"

# Unless the session overrides these, keep state off-heap in RocksDB and checkpoint only each batch's changes.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class MicroBatch:
    """A materialized and cached micro-batch."""

    rows: DataFrame
    row_count: int
    query_id: str
    batch_id: int

    @property
    def token(self) -> str:
        """Idempotency token that is stable across replays and unique per batch and checkpoint."""
        return f"{self.query_id}-{self.batch_id}"

    @property
    def compaction_due(self) -> bool:
        """Whether the job should compact its keyed tables after this batch."""
        return (self.batch_id + 1) % COMPACTION_PERIOD == 0

    @property
    def numbered_rows(self) -> DataFrame:
        """The rows with a ``batch_id`` column."""
        return self.rows.withColumn("batch_id", lit(self.batch_id).cast("bigint"))


def build_foreach_batch_writer(
    df: DataFrame, handler: Callable[[MicroBatch], None], mode: str = "append"
) -> DataStreamWriter:
    """Build a writer that calls ``handler`` for every micro-batch, including empty ones."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        # This coalesce moves no rows. It hides the output ordering of a sort-based aggregate,
        # which Spark 4.1 fails to propagate to the cache.
        with cached(batch_df.coalesce(_MAX_PARTITIONS)) as cached_df:
            # count() evaluates every partition, which stateful operators require even if a sink skips the batch.
            row_count = cached_df.count()
            handler(
                MicroBatch(
                    cached_df.coalesce(row_count // _MIN_ROWS_PER_FILE + 1),
                    row_count,
                    query_id,
                    batch_id,
                )
            )

    return df.writeStream.outputMode(mode).foreachBatch(process_batch)


def start_checkpointed_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    trigger: str | None = None,
) -> StreamingQuery:
    """Start or resume a query that stores its offsets, watermark and state in ``checkpoint``."""
    if trigger == AVAILABLE_NOW:
        writer = writer.trigger(availableNow=True)
    elif trigger is not None:
        writer = writer.trigger(processingTime=trigger)
    # A query copies the session config at startup, so these settings apply only to this query.
    with scoped_settings(spark, _build_stream_settings(spark, checkpoint)):
        return writer.option("checkpointLocation", checkpoint).start()


def start_append_query(
    df: DataFrame, path: str, checkpoint: str, trigger: str | None = None
) -> StreamingQuery:
    """Append each finalized row exactly once to a Parquet directory."""
    writer = df.writeStream.format("parquet").option("path", path)
    return start_checkpointed_query(df.sparkSession, writer, checkpoint, trigger)


def open_batch_log(df: DataFrame, path: str) -> AppendTable:
    """Open the output table for :func:`start_batch_log_query`, using the stream's schema plus ``batch_id``."""
    return AppendTable(df.sparkSession, path, f"{to_schema_ddl(df)}, batch_id bigint")


def start_batch_log_query(
    df: DataFrame, log_table: AppendTable, checkpoint: str, trigger: str | None = None
) -> StreamingQuery:
    """Append each finalized row exactly once, with the ID of the micro-batch that emitted it."""

    def append_batch(batch: MicroBatch) -> None:
        if batch.row_count:
            log_table.append(batch.numbered_rows, batch.token)

    return start_checkpointed_query(
        df.sparkSession,
        build_foreach_batch_writer(df, append_batch),
        checkpoint,
        trigger,
    )


def start_upsert_query(
    df: DataFrame, table: KeyedTable, checkpoint: str, trigger: str | None = None
) -> StreamingQuery:
    """Upsert the aggregate rows updated by each micro-batch."""

    def upsert_batch(batch: MicroBatch) -> None:
        if batch.row_count:
            table.upsert(batch.rows, batch.token)
        if batch.compaction_due:
            table.compact()

    return start_checkpointed_query(
        df.sparkSession,
        build_foreach_batch_writer(df, upsert_batch, "update"),
        checkpoint,
        trigger,
    )


def _build_stream_settings(spark: SparkSession, checkpoint: str) -> dict[str, str]:
    # Merge sessions before the shuffle; otherwise a session window sends all of a symbol's ticks to one task.
    settings = {
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
    }
    settings |= {
        key: value
        for key, value in _STATE_STORE_DEFAULTS.items()
        if spark.conf.get(key, None) is None
    }
    if is_local_mode(spark):
        # State partitions are never coalesced, so having more partitions than cores only adds files to each batch.
        partitions_key = "spark.sql.shuffle.partitions"
        settings[partitions_key] = str(
            min(
                int(spark.conf.get(partitions_key)),
                spark.sparkContext.defaultParallelism,
            )
        )
    file_manager_key = "spark.sql.streaming.checkpointFileManagerClass"
    if (
        SharedPath(spark, checkpoint).scheme == "file"
        and spark.conf.get(file_manager_key, None) is None
    ):
        # POSIX renames are already atomic, and the default file manager forks a process for each rename.
        settings[file_manager_key] = _FS_CHECKPOINT_FILE_MANAGER
    return settings
