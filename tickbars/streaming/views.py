"""Materialized views over a tick stream, each maintained in a directory by its own checkpointed query."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickbars.operators.bars import BAR_KEY
from tickbars.sinks.tables import KeyedTable, to_schema_ddl
from tickbars.streaming import windows
from tickbars.streaming.runner import start_append_query, start_upsert_query


@dataclass(frozen=True)
class StreamingView:
    """A stateful operator and the write mode for its output.

    If ``key`` is set, each micro-batch upserts its updated rows. Otherwise, each row is appended once,
    when the watermark finalizes it.
    """

    operator: Callable[[DataFrame], DataFrame]
    key: Sequence[str] = ()

    def start(
        self,
        stream_df: DataFrame,
        path: str,
        checkpoint: str,
        trigger: str | None = None,
    ) -> StreamingQuery:
        """Start materializing the view of ``stream_df`` to ``path``, or resume from the checkpoint."""
        view_df = self.operator(stream_df)
        if self.key:
            return start_upsert_query(
                view_df,
                KeyedTable.shaped_like(view_df, path, self.key),
                checkpoint,
                trigger,
            )
        return start_append_query(view_df, path, checkpoint, trigger)

    def read(self, stream_df: DataFrame, path: str) -> DataFrame:
        """Read the view's current contents from ``path``. ``stream_df`` is only used to derive the schema."""
        view_df = self.operator(stream_df)
        if self.key:
            return KeyedTable.shaped_like(view_df, path, self.key).read()
        return view_df.sparkSession.read.schema(to_schema_ddl(view_df)).parquet(path)


TICK_VIEWS = {
    "bars": StreamingView(windows.stream_bars),
    "sliding_bars": StreamingView(windows.sliding_bars),
    "sessions": StreamingView(windows.activity_sessions),
    "alerts": StreamingView(windows.price_alerts),
    "live_bars": StreamingView(windows.live_bars, BAR_KEY),
    "latest_prices": StreamingView(windows.latest_prices, ("symbol",)),
}
