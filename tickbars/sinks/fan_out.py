"""Fan-out of bars to the keyed table and the time-series export, with an audit record for every batch."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, lit

from tickbars.functions.line_protocol import MEASUREMENT
from tickbars.operators.bars import keep_latest
from tickbars.operators.documents import audit_batches
from tickbars.sinks.bar_table import BarTable, open_bar_table, upsert_bars
from tickbars.sinks.export import FileExport, HttpExport, export_bars, open_export
from tickbars.sinks.mongo import MongoBarTable
from tickbars.sinks.point_table import PointTable
from tickbars.sinks.tables import AppendTable, KeyedTable

logger = logging.getLogger(__name__)


class AuditTable(AppendTable):
    """Audit log with one row per batch. Batch IDs restart with each checkpoint, so rows also store the ``writer``."""

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            "writer string, batch_id bigint, processed bigint, skipped bigint, exported bigint, "
            "sample_symbol string, sample_window_start string, export_failed boolean, audited_at timestamp"
        )
        super().__init__(spark, path, schema)

    def record(
        self, counts_df: DataFrame, writer: str, export_failed: bool, token: str | None
    ) -> None:
        """Append the row counts of one or more batches."""
        audit_columns = {
            "writer": lit(writer),
            "export_failed": lit(export_failed),
            "audited_at": current_timestamp(),
        }
        self.append(counts_df.withColumns(audit_columns), token)

    def record_empty(self, batch_id: int, writer: str, token: str | None) -> None:
        """Append zero counts for a batch that finalized no bars."""
        zero_counts_df = self.spark.range(
            batch_id, batch_id + 1, numPartitions=1
        ).selectExpr(
            "id as batch_id", "0L as processed", "0L as skipped", "0L as exported"
        )
        self.record(zero_counts_df, writer, False, token)

    def read(self) -> DataFrame:
        """Return the latest row per writer and batch, deduplicating batches redelivered under another token."""
        return keep_latest(super().read(), ["writer", "batch_id"], ["audited_at"])


class Delivery(NamedTuple):
    """The number of the table's commit, if it is a table in a folder, and whether any export failed."""

    commit: int | None
    export_failed: bool


@dataclass(frozen=True)
class BarSinks:
    """Sinks for bars. Writes to ``table``, the source of truth, must succeed; export and points are best-effort."""

    table: MongoBarTable | BarTable
    export: HttpExport | FileExport
    audit: AuditTable
    measurement: str = MEASUREMENT
    points: PointTable | None = None

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        table: str,
        export: str,
        audit: str,
        measurement: str = MEASUREMENT,
        points: str | None = None,
    ) -> BarSinks:
        """Open the sinks at the given addresses. Without ``points``, no dashboard table is maintained."""
        required_sinks = (
            open_bar_table(spark, table),
            open_export(spark, export),
            AuditTable(spark, audit),
        )
        return cls(
            *required_sinks, measurement, PointTable(spark, points) if points else None
        )

    def deliver(
        self,
        bars_df: DataFrame,
        writer: str,
        write_order: Sequence[str] = (),
        token: str | None = None,
    ) -> Delivery:
        """Write one or more batches of bars to the bar table, the export, the point table and the audit, in order.

        ``bars_df`` is evaluated for each sink, so cache or materialize it first. ``write_order`` is required if
        keys can be duplicated. A failed upsert raises, which makes a streaming query replay the batch. A failed
        export is logged and flagged in the audit table; redelivering the bars completes it.
        """
        commit_number = upsert_bars(bars_df, self.table, write_order, token)
        order = ["batch_id", *write_order]
        failures = [
            _try_export_failed(
                lambda: export_bars(
                    bars_df, self.export, order, self.measurement, token
                )
            )
        ]
        if self.points:
            failures.append(
                _try_export_failed(
                    lambda: self.points.write_bars(bars_df, order, token)
                )
            )
        self.audit.record(
            audit_batches(bars_df, write_order or ("window_start", "symbol")),
            writer,
            any(failures),
            token,
        )
        return Delivery(commit_number, any(failures))

    def compact(self) -> None:
        """Compact the sinks that are keyed Parquet tables."""
        for table in (self.table, self.points):
            if isinstance(table, KeyedTable):
                table.compact()


def _try_export_failed(export: Callable[[], None]) -> bool:
    try:
        export()
    except Exception:
        logger.exception(
            "the time-series export failed; the bars are in the keyed table"
        )
        return True
    return False
