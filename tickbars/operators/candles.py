"""Parse raw CSV lines into typed candles and serialize candles as JSON messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    current_timestamp,
    expr,
    isnull,
    lit,
    timestamp_seconds,
    to_json,
    unix_seconds,
    when,
)

from tickbars.functions.cells import (
    all_numeric,
    parse_numeric_cell,
    is_non_blank,
    split_cells,
)
from tickbars.functions.numbers import finite
from tickbars.operators.filters import filter_without_pushdown
from tickbars.operators.joins import broadcast_if_small
from tickbars.schemas import CANDLE_MEASURES

# Fields of each CSV layout, in file order. A line's field count determines its layout.
LAYOUTS = {
    "asset": (
        "time",
        "symbol",
        "trade_count",
        "open_price",
        "high_price",
        "low_price",
        "close_price",
        "volume",
        "vwap",
        "target",
    ),
    "symbol": (
        "time",
        "open_price",
        "high_price",
        "low_price",
        "close_price",
        "volume",
        "symbol",
    ),
}

# Maps the JSON fields of a published message to their source columns. The asset layout adds three fields.
SYMBOL_MESSAGE_FIELDS = {
    "open": "open_price",
    "high": "high_price",
    "low": "low_price",
    "close": "close_price",
    "volume": "volume",
    "symbol": "symbol",
    "timestamp": "ingest_s",
}
ASSET_MESSAGE_FIELDS = {
    "Asset_ID": "symbol",
    "count": "trade_count",
    "vwap": "vwap",
    **SYMBOL_MESSAGE_FIELDS,
}


def filter_data_lines(raw_lines: DataFrame) -> DataFrame:
    """Drop each file's header (its lowest ``line_no``) and all blank lines."""
    header_lines = raw_lines.groupBy("file_id").agg(F.min("line_no").alias("line_no"))
    data_lines = raw_lines.join(
        broadcast_if_small(header_lines), ["file_id", "line_no"], "left_anti"
    )
    return data_lines.filter(is_non_blank("line_text"))


def route_candles(lines: DataFrame, keep_cells: Sequence[str] = ()) -> DataFrame:
    """Parse and validate ``line_text``, adding ``layout``, ``reason``, ``symbol`` and the numeric candle columns.

    ``reason`` is null for an accepted line, ``bad_length`` if its field count matches no layout, and
    ``bad_number`` if any numeric field is malformed. Rejected lines have a null symbol and null measures. The
    ``time`` and ``target`` fields are not validated, but ``keep_cells`` can pass them through as strings.
    """
    layout_cases = " ".join(
        f"when {len(fields)} then '{layout}'" for layout, fields in LAYOUTS.items()
    )
    # Splitting into one more field than the widest layout is enough to detect lines with too many fields.
    split_limit = max(map(len, LAYOUTS.values())) + 1
    reason = when(isnull("layout"), "bad_length").when(
        ~all_numeric(*CANDLE_MEASURES), "bad_number"
    )
    typed_columns = {
        "symbol": col("symbol"),
        **{name: parse_numeric_cell(name) for name in CANDLE_MEASURES},
    }
    return (
        lines.withColumn("cells", split_cells("line_text", split_limit))
        .withColumn("layout", expr(f"case size(cells) {layout_cases} end"))
        .withColumns(
            {name: _get_layout_field(name) for name in (*typed_columns, *keep_cells)}
        )
        .withColumn("reason", reason)
        .withColumns(
            {
                name: when(isnull("reason"), value)
                for name, value in typed_columns.items()
            }
        )
        .drop("cells")
    )


def parse_asset_candles(lines: DataFrame) -> DataFrame:
    """Parse the valid ten-field lines, using the asset ID as the symbol."""
    return filter_without_pushdown(
        route_candles(lines), "layout = 'asset' and reason is null"
    )


def parse_symbol_candles(lines: DataFrame) -> DataFrame:
    """Parse the valid seven-field lines."""
    return filter_without_pushdown(
        route_candles(lines), "layout = 'symbol' and reason is null"
    )


def route_dated_candles(lines: DataFrame) -> DataFrame:
    """Like :func:`route_candles`, but also parse ``candle_ts`` and, if it is numeric, ``target``.

    A line whose time field is not one to ten digits of epoch seconds is rejected with reason ``bad_time``.
    """
    epoch_seconds = when(
        col("time").rlike(r"\A\d{1,10}\z"), col("time").try_cast("bigint")
    )
    target = when(all_numeric("target"), parse_numeric_cell("target"))
    return (
        route_candles(lines, keep_cells=["time", "target"])
        .withColumns({"candle_ts": timestamp_seconds(epoch_seconds), "target": target})
        .withColumn("reason", coalesce("reason", when(isnull("candle_ts"), "bad_time")))
        .drop("time")
    )


def stamp_ingest_time(candles: DataFrame, clock: Column | None = None) -> DataFrame:
    """Add ``ingest_s``, the ``clock`` timestamp in whole epoch seconds. Defaults to the current time."""
    return candles.withColumn(
        "ingest_s", unix_seconds(current_timestamp() if clock is None else clock)
    )


def encode_messages(candles: DataFrame) -> DataFrame:
    """Serialize each candle, which must have ``ingest_s``, as a JSON ``msg_value`` with a null ``msg_key``.

    Non-finite numbers are sent as nulls, because a NaN would propagate through its bar's aggregates.
    """

    def as_json(fields: dict[str, str]) -> Column:
        struct_args = ", ".join(
            f"'{field}', {column}" for field, column in fields.items()
        )
        return to_json(
            expr(f"named_struct({struct_args})"), {"ignoreNullFields": "false"}
        )

    payload = when(col("layout") == "asset", as_json(ASSET_MESSAGE_FIELDS)).otherwise(
        as_json(SYMBOL_MESSAGE_FIELDS)
    )
    return candles.withColumns({name: finite(name) for name in CANDLE_MEASURES}).select(
        lit(None).cast("binary").alias("msg_key"),
        payload.cast("binary").alias("msg_value"),
    )


def build_load_report(routed: DataFrame, file_column: str) -> DataFrame:
    """Count each file's accepted lines by layout and rejected lines by reason."""
    outcome = coalesce("reason", "layout")
    return routed.groupBy(file_column).agg(
        *(count_if(outcome == layout).alias(f"{layout}_lines") for layout in LAYOUTS),
        *(
            count_if(outcome == reason).alias(reason)
            for reason in ("bad_length", "bad_number")
        ),
    )


def _get_layout_field(name: str) -> Column:
    """Return the line's ``name`` field, or null if its layout has no such field."""
    branches = " ".join(
        f"when {len(fields)} then cells[{fields.index(name)}]"
        for fields in LAYOUTS.values()
        if name in fields
    )
    return expr(f"case size(cells) {branches} end")
