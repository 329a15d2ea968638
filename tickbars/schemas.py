"""Schemas for each pipeline stage, as DDL strings."""

PRICE_MEASURES = ("avg_price", "max_price", "min_price")
FLOAT_MEASURES = (*PRICE_MEASURES, "sum_volume")
MEASURES = (*FLOAT_MEASURES, "count_trades")
MEASURES_DDL = "avg_price double, max_price double, min_price double, sum_volume double, count_trades bigint"

CANDLE_MEASURES = (
    "trade_count",
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "volume",
    "vwap",
)
CANDLE_MEASURES_DDL = ", ".join(f"{name} double" for name in CANDLE_MEASURES)

MESSAGE_DDL = "partition_id bigint, msg_offset bigint, msg_key binary, msg_value binary, arrived_at timestamp"
DOCUMENT_DDL = f"symbol string, window_start string, window_end string, {MEASURES_DDL}"
POINT_DDL = f"symbol string, point_ts timestamp, {MEASURES_DDL}"

# Schemas of the tables in a data directory. Each table is stored at <name>.parquet, either a file or a directory.
TABLES = {
    "candle_lines": "file_id bigint, line_no bigint, line_text string, read_at timestamp",
    "topic_messages": MESSAGE_DDL,
    "ticks": (
        "tick_id bigint, symbol string, event_ts timestamp, close_price double, volume double, "
        "arrived_at timestamp"
    ),
    "candle_history": (
        f"row_id bigint, candle_ts timestamp, asset_id string, {CANDLE_MEASURES_DDL}, target double"
    ),
    "bar_batches": (
        "write_id bigint, batch_id bigint, bar_window struct<start_ts: timestamp, end_ts: timestamp>, "
        f"symbol string, {MEASURES_DDL}"
    ),
    "stored_bars": f"doc_id bigint, {DOCUMENT_DDL}",
    "series_points": POINT_DDL,
    "protocol_lines": "line_id bigint, line_text string",
    "panel_requests": (
        "request_id bigint, panel string, range_start timestamp, range_end timestamp, interval_s int"
    ),
}
