"""Join helpers that handle skewed keys and inputs too large to broadcast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, struct, xxhash64

MAX_BROADCAST_ROWS = 500_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast join if a narrow, fixed-width ``df`` has at most ``max_rows`` rows, else a sort-merge join.

    Spark cannot estimate the size of an aggregate or an explode before it runs. Counting first avoids
    shuffling the large side when a broadcast is safe, and prevents the broadcast when it is not.
    """
    return broadcast(df) if df.count() <= max_rows else df.hint("merge")


def join_summary(
    df: DataFrame, summary: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join each row to the ``summary`` row for its key. The join is null-safe and tolerates skewed keys.

    Adaptive query execution splits a skewed key across tasks only when both sides come directly from a shuffle
    and nothing downstream relies on that shuffle. Aggregations on the same key break both conditions. Adding
    the key's hash to the join keys gives the join its own shuffles.
    """
    join_keys = {"_hash": xxhash64(*key), "_key": struct(*key)}
    return (
        df.withColumns(join_keys)
        .join(summary.withColumns(join_keys).drop(*key), list(join_keys), how)
        .drop(*join_keys)
    )
