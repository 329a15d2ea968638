"""Maintain the typed candle history: load incoming data and quarantine invalid rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickbars.jobs.publish import open_line_quarantine
from tickbars.operators.bars import keep_latest
from tickbars.operators.candles import route_dated_candles
from tickbars.operators.filters import split_rejects, drop_accepted_line_text
from tickbars.operators.quality import with_candle_faults
from tickbars.operators.returns import CANDLE_KEY
from tickbars.schemas import CANDLE_MEASURES_DDL, TABLES
from tickbars.scratch import cached
from tickbars.sinks.tables import AppendTable, KeyedTable


class CandleHistory(KeyedTable):
    """Candle table keyed by asset and timestamp."""

    def __init__(self, spark: SparkSession, path: str):
        schema = f"asset_id string, candle_ts timestamp, {CANDLE_MEASURES_DDL}, target double"
        super().__init__(spark, path, schema, CANDLE_KEY, dated_by="candle_ts")

    def take_over(self, df: DataFrame) -> None:
        """Initialize the history from loaded rows, dropping null keys and keeping the highest ``row_id`` per key."""
        self.start_from(
            keep_latest(df.dropna(subset=list(CANDLE_KEY)), CANDLE_KEY, ["row_id"])
        )


def load_candles(
    lines: DataFrame,
    history: CandleHistory,
    quarantine_path: str,
    order_by: Sequence[str] = ("read_at", "file_id", "line_no"),
    token: str | None = None,
) -> DataFrame:
    """Upsert CSV data lines into the history using their source timestamps.

    Lines are deduplicated by asset and timestamp, keeping the last by the ``order_by`` columns. Rejected lines and
    lines without a valid timestamp are quarantined. Returns the history with each candle's ``outcome``.
    """
    with cached(drop_accepted_line_text(route_dated_candles(lines))) as routed:
        accepted, rejects = split_rejects(routed)
        open_line_quarantine(history.spark, quarantine_path).append(rejects, token)
        candles = accepted.withColumnRenamed("symbol", "asset_id").select(
            *history.columns, *order_by
        )
        commit = history.upsert(keep_latest(candles, CANDLE_KEY, order_by), token)
    return history.read_with_outcome(commit)


def validate_and_write_candles(
    df: DataFrame, clean_path: str, quarantine_path: str, token: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Append valid rows to the clean table and invalid rows, with their ``faults``, to the quarantine table.

    Returns the contents of both tables after the write.
    """
    schema = TABLES["candle_history"]
    clean_table = AppendTable(df.sparkSession, clean_path, schema)
    quarantine_table = AppendTable(
        df.sparkSession, quarantine_path, f"{schema}, faults array<string>"
    )
    with cached(with_candle_faults(df)) as checked:
        clean_table.append(checked.filter("size(faults) = 0"), token)
        quarantine_table.append(checked.filter("size(faults) > 0"), token)
    return clean_table.read(), quarantine_table.read()
