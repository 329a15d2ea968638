"""Upsert bar documents into MongoDB directly from the executors, which must have ``pymongo`` installed."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

from pyspark.sql import DataFrame, Row

from tickbars.operators.bars import BAR_COLUMNS, BAR_KEY


@dataclass(frozen=True)
class MongoBarTable:
    """A collection with one document per symbol and window start. Create a unique index on those two fields."""

    uri: str
    database: str = "crypto"
    collection: str = "realtime"
    chunk: int = 500
    timeout_ms: int = 5_000

    def upsert(self, documents_df: DataFrame, token: str | None = None) -> None:
        """Set all eight fields for each key, including nulls. Upserts are idempotent, so ``token`` is ignored."""
        documents_df.select(*BAR_COLUMNS).foreachPartition(self._write_partition)

    def _write_partition(self, rows: Iterator[Row]) -> None:
        import pymongo

        updates = (
            pymongo.UpdateOne(
                {name: row[name] for name in BAR_KEY},
                {"$set": row.asDict()},
                upsert=True,
            )
            for row in rows
        )
        with pymongo.MongoClient(
            self.uri, serverSelectionTimeoutMS=self.timeout_ms, connect=False
        ) as client:
            while batch := list(islice(updates, self.chunk)):
                client[self.database][self.collection].bulk_write(batch, ordered=False)
