"""Queries over the keyed table's bar documents and the batches that write them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    unix_seconds,
    when,
)

from tickbars.functions.times import parse_utc_timestamp, format_utc_timestamp
from tickbars.operators.bars import (
    BAR_KEY,
    to_bar_documents,
    has_finite_measure,
    keep_latest,
)
from tickbars.schemas import MEASURES


def latest_bars(
    documents: DataFrame, n: int = 5, insert_order: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``n`` most recently inserted documents, ranked from 1. Each task keeps only ``n`` rows."""
    newest_first = [desc(name) for name in insert_order]
    top_n = documents.orderBy(*newest_first).limit(n)
    return top_n.select(
        row_number().over(Window.orderBy(*newest_first)).alias("rank_no"), "*"
    )


def parse_document_timestamps(documents: DataFrame) -> DataFrame:
    """Parse ``window_start`` into the timestamp ``point_ts``, dropping documents where parsing fails."""
    return documents.withColumn("point_ts", parse_utc_timestamp("window_start")).filter(
        isnotnull("point_ts")
    )


def get_latest_bar_per_symbol(documents: DataFrame) -> DataFrame:
    """Return each symbol's latest document and its lag, in seconds, behind the latest document overall."""
    parsed = parse_document_timestamps(
        documents.select("symbol", "doc_id", "window_start", *MEASURES)
    )
    latest_per_symbol = keep_latest(parsed, ["symbol"], ["point_ts", "doc_id"])
    lag_s = unix_seconds(
        latest_per_symbol.agg(F.max("point_ts")).scalar()
    ) - unix_seconds("point_ts")
    return latest_per_symbol.withColumn("behind_s", lag_s).drop("point_ts")


def compact_writes(bars: DataFrame, write_order: Sequence[str]) -> DataFrame:
    """Compact batches of bars to the latest document per key, with the first and last batch that wrote it."""
    values = struct("window_end", *MEASURES)
    return (
        to_bar_documents(bars)
        .groupBy(*BAR_KEY)
        .agg(
            max_by(values, struct("batch_id", *write_order)).alias("last"),
            F.min("batch_id").alias("first_batch_id"),
            F.max("batch_id").alias("last_batch_id"),
        )
        .select(*BAR_KEY, "last.*", "first_batch_id", "last_batch_id")
    )


def audit_batches(bars: DataFrame, write_order: Sequence[str]) -> DataFrame:
    """Count the processed, skipped and exportable bars per ``batch_id``, with its first key as a sample."""
    has_window_start = isnotnull("window_start")
    sample_key = min_by(struct(*BAR_KEY), when(has_window_start, struct(*write_order)))
    return bars.groupBy("batch_id").agg(
        count("window_start").alias("processed"),
        count_if(isnull("window_start")).alias("skipped"),
        count_if(has_window_start & has_finite_measure()).alias("exported"),
        sample_key["symbol"].alias("sample_symbol"),
        format_utc_timestamp(sample_key["window_start"]).alias("sample_window_start"),
    )


def build_bar_revisions(bars: DataFrame) -> DataFrame:
    """Build each bar's version history (SCD type 2), with the batches that created and superseded each version.

    A write creates a version only if it changes a measure. Writes are first deduplicated per bar and batch,
    so a bar's window partition has at most one row per batch, however often the batches were replayed.
    """
    writes = bars.filter(isnotnull("window_start")).select(
        *BAR_KEY, "batch_id", "write_id", struct(*MEASURES).alias("measures")
    )
    version_window = Window.partitionBy(*BAR_KEY).orderBy("batch_id")
    return (
        keep_latest(writes, [*BAR_KEY, "batch_id"], ["write_id"])
        .withColumn("before", lag("measures").over(version_window))
        .filter("measures is distinct from before")
        .select(
            *BAR_KEY,
            row_number().over(version_window).alias("version_no"),
            "measures.*",
            col("batch_id").alias("from_batch_id"),
            lead("batch_id").over(version_window).alias("to_batch_id"),
        )
    )


def get_bars_as_of(revisions: DataFrame, batch_id: int) -> DataFrame:
    """Return the bar versions that were current after ``batch_id`` was written."""
    is_superseded = coalesce(col("to_batch_id") <= batch_id, lit(False))
    return revisions.filter((col("from_batch_id") <= batch_id) & ~is_superseded)
