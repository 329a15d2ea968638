"""The dashboard's point table, with the upsert semantics of a time-series database."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, max_by, when

from tickbars.functions.line_protocol import to_epoch_nanos
from tickbars.operators.bars import POINT_KEY, to_ordered_points
from tickbars.schemas import MEASURES, POINT_DDL
from tickbars.sinks.tables import KeyedTable


class PointTable(KeyedTable):
    """One point per symbol and timestamp, partitioned by UTC day. A write updates only its non-null measures."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, POINT_DDL, POINT_KEY, patched=MEASURES, dated_by="point_ts"
        )

    def write_bars(
        self, bars_df: DataFrame, order: Sequence[str] = (), token: str | None = None
    ) -> None:
        """Upsert the points that exporting ``bars_df`` would produce, applied in ``order``."""
        exportable_df = to_ordered_points(bars_df, order).filter(
            isnotnull(to_epoch_nanos("point_ts"))
        )
        latest_measures = [
            max_by(name, when(isnotnull(name), col("turn"))).alias(name)
            for name in MEASURES
        ]
        self.upsert(exportable_df.groupBy(*POINT_KEY).agg(*latest_measures), token)
