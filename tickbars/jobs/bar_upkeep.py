"""Mending the bar stores after the stream missed ticks or an export failed, and keeping the bars' history."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, percentile_approx

from tickbars.functions.line_protocol import MEASUREMENT
from tickbars.functions.times import MINUTE, shift_time
from tickbars.operators.bars import POINT_KEY, build_price_bars
from tickbars.operators.documents import build_bar_revisions
from tickbars.operators.lateness import repaired_bars
from tickbars.operators.quality import find_store_mismatches
from tickbars.operators.ticks import normalize_ticks
from tickbars.schemas import MEASURES_DDL
from tickbars.scratch import materialize
from tickbars.sinks.bar_table import BarTable, upsert_bars
from tickbars.sinks.export import FileExport, HttpExport, export_line_protocol
from tickbars.sinks.fan_out import BarSinks, Delivery
from tickbars.sinks.point_table import PointTable
from tickbars.sinks.tables import KeyedTable
from tickbars.sources.topic import read_message_snapshot

_REVISION_DDL = (
    f"symbol string, window_start timestamp, version_no int, {MEASURES_DDL}, "
    "from_batch_id bigint, to_batch_id bigint"
)


def backfill_bars(
    spark: SparkSession, source: str, sinks: BarSinks, token: str | None = None
) -> Delivery:
    """Rebuild complete bars from all retained topic messages and write them to the table and time-series sinks.

    Uses no watermark or checkpoint, so late ticks are included and a running stream is unaffected.
    The job is idempotent: a rerun produces the same bars and points, and completes a failed export.
    """
    bars = build_price_bars(
        normalize_ticks(read_message_snapshot(spark, source, spread=True))
    )
    return _write_corrections(
        materialize(bars, "corrections"), sinks, "backfill", token
    )


def repair_late_bars(
    ticks: DataFrame,
    sinks: BarSinks,
    delay_s: int = 2 * MINUTE,
    batch_s: int = 10,
    token: str | None = None,
) -> tuple[DataFrame, Delivery]:
    """Recompute the bars whose late ticks were dropped by the watermark and write them as a backfill does."""
    corrections = materialize(repaired_bars(ticks, delay_s, batch_s), "corrections")
    with_window_end = corrections.withColumn(
        "window_end", shift_time("window_start", MINUTE)
    )
    return corrections, _write_corrections(with_window_end, sinks, "repair", token)


def export_missed_points(
    documents: DataFrame,
    points: DataFrame,
    target: HttpExport | FileExport | PointTable,
    token: str | None = None,
    measurement: str = MEASUREMENT,
) -> None:
    """Re-export documents that are missing from the time-series store or have different values there.

    The streaming export is best-effort, so this recovers any writes it lost.
    """
    missed = (
        find_store_mismatches(documents, points)
        .filter(isnotnull("document"))
        .select(*POINT_KEY, "document.*")
    )
    if isinstance(target, PointTable):
        target.upsert(missed, token)
    else:
        export_line_protocol(missed, target, measurement, token)


def replay_batches(
    bars: DataFrame, table: BarTable, steps: int = 8, run_name: str = "replay"
) -> None:
    """Replay a batch log as ``steps`` upserts with similar batch counts, or one per batch if there are fewer batches.

    Restarting an interrupted replay with the same ``run_name`` skips the completed steps.
    """
    quantiles = [step / steps for step in range(1, steps + 1)]
    end_ids = (
        bars.select("batch_id")
        .distinct()
        .agg(percentile_approx("batch_id", quantiles))
        .first()[0]
    )
    for prev_id, end_id in pairwise([None, *sorted(set(end_ids or []))]):
        step_bars = bars.filter(
            (col("batch_id") <= end_id) & (prev_id is None or col("batch_id") > prev_id)
        )
        upsert_bars(step_bars, table, ["write_id"], f"{run_name}-{prev_id}-{end_id}")


def open_revision_history(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table of all bar versions, each with the batch range in which it was current."""
    return KeyedTable(
        spark,
        path,
        _REVISION_DDL,
        ("symbol", "window_start", "version_no"),
        dated_by="window_start",
    )


def write_revision_history(bars: DataFrame, path: str) -> KeyedTable:
    """Upsert every bar version from a batch log into the revision history. Rerun to pick up new batches."""
    table = open_revision_history(bars.sparkSession, path)
    table.upsert(build_bar_revisions(bars))
    return table


def _write_corrections(
    bars: DataFrame, sinks: BarSinks, writer: str, token: str | None
) -> Delivery:
    """Write corrected bars with a null ``batch_id``, since they do not come from a micro-batch."""
    return sinks.deliver(
        bars.withColumn("batch_id", lit(None).cast("bigint")), writer, token=token
    )
