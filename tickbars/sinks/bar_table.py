"""The keyed table of bars: one document per symbol and window start."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickbars.operators.bars import BAR_KEY, to_bar_documents, keep_latest
from tickbars.operators.documents import compact_writes
from tickbars.schemas import DOCUMENT_DDL
from tickbars.sinks.mongo import MongoBarTable
from tickbars.sinks.tables import KeyedTable

# Sorting read_with_commits() by these columns gives insertion order; updates do not change a bar's position.
INSERTION_ORDER = ("first_commit", "first_batch_id", "doc_id", "window_start", "symbol")


class BarTable(KeyedTable):
    """Parquet table of bar documents that tracks the first and last batch to write each one.

    ``doc_id`` is set only for documents migrated from another store.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{DOCUMENT_DDL}, doc_id bigint, first_batch_id bigint, last_batch_id bigint"
        insert_only = ("doc_id", "first_batch_id")
        super().__init__(
            spark, path, schema, BAR_KEY, insert_only, dated_by="window_start"
        )

    def take_over(self, documents_df: DataFrame) -> None:
        """Seed a new table from another store's documents, keeping the highest ``doc_id`` per key."""
        self.start_from(keep_latest(documents_df, BAR_KEY, ["doc_id"]))


def open_bar_table(spark: SparkSession, address: str) -> MongoBarTable | BarTable:
    """Return the bar table at ``address``, which is a MongoDB URI or a directory path."""
    if address.startswith(("mongodb://", "mongodb+srv://")):
        return MongoBarTable(address)
    return BarTable(spark, address)


def upsert_bars(
    bars_df: DataFrame,
    table: MongoBarTable | BarTable,
    write_order: Sequence[str] = (),
    token: str | None = None,
) -> int | None:
    """Upsert bars that have a ``batch_id`` in one write, updating the window end and measures of existing keys.

    If keys can be duplicated, ``write_order`` names the columns that order writes within a batch, and the last
    write wins. Without it, keys must be unique, as in one micro-batch of an aggregation, and no shuffle occurs.
    Returns the commit number for a Parquet table, or None for MongoDB.
    """
    if write_order:
        documents_df = compact_writes(bars_df, write_order)
    else:
        documents_df = to_bar_documents(bars_df).selectExpr(
            "*", "batch_id as first_batch_id", "batch_id as last_batch_id"
        )
    return table.upsert(documents_df, token)
