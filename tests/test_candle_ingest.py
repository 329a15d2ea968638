"""Tests for parsing CSV lines into candles and publishing them as messages. Malformed lines are synthetic."""

from __future__ import annotations

import json

from pyspark.sql.functions import lit, spark_partition_id

from tests.support import (
    INF,
    NAN,
    BASE_EPOCH_S,
    assert_rows_equal,
    ts_at,
    make_df,
    get_explain_output,
    rows,
)
from tickbars.jobs.history import (
    CandleHistory,
    load_candles,
    validate_and_write_candles,
)
from tickbars.jobs.publish import open_line_quarantine, publish_csv_folder
from tickbars.operators.candles import (
    parse_asset_candles,
    filter_data_lines,
    route_candles,
)
from tickbars.operators.ticks import normalize_ticks
from tickbars.session import scoped_settings
from tickbars.sources.candle_files import read_candle_lines
from tickbars.sources.topic import read_message_snapshot

# Input line -> expected (layout, reason, symbol, close_price, volume)
ROUTING_CASES = {
    "1,07,40,10,12,9,11,2.5,10.5,0.01": ("asset", None, "07", 11.0, 2.5),
    "junk,7,,,,,,,,junk": ("asset", None, "7", None, None),
    "1, 10 , 12 , 9 ,\u300011\u00a0, 3 , BTC\r": ("symbol", None, "BTC", 11.0, 3.0),
    "1,10,12,9,11,3,": ("symbol", None, "", 11.0, 3.0),
    "1,10,12,9,-NaN,+Inf,BTC": ("symbol", None, "BTC", NAN, INF),
    "1,10,12,2E3,.5,7.,BTC": ("symbol", None, "BTC", 0.5, 7.0),
    "1,2,3": (None, "bad_length", None, None, None),
    '1,10,12,9,11,3,"BTC,USD"': (None, "bad_length", None, None, None),
    "1," * 30: (None, "bad_length", None, None, None),
    "1,abc,12,9,11,3,BTC": ("symbol", "bad_number", None, None, None),
    "1,10,12,9,1d,3,BTC": ("symbol", "bad_number", None, None, None),
    "1,10,12,9,0x1p3,3,BTC": ("symbol", "bad_number", None, None, None),
    "1,10,12,9,1_000,3,BTC": ("symbol", "bad_number", None, None, None),
    f"1,10,12,9,{'1' * 200_000}x,3,BTC": ("symbol", "bad_number", None, None, None),
}


def test_routing_assigns_layout_or_rejection_reason(spark):
    routed = route_candles(
        make_df(spark, "line_no bigint, line_text string", enumerate(ROUTING_CASES))
    )
    assert_rows_equal(
        routed.select("line_no", "layout", "reason", "symbol", "close_price", "volume"),
        [
            (line_no, *expected)
            for line_no, expected in enumerate(ROUTING_CASES.values())
        ],
    )


def test_line_is_split_once_when_filtering_on_parse_result(spark):
    lines = spark.range(1).selectExpr("string(id) as line_text")
    assert get_explain_output(parse_asset_candles(lines)).count("split(") == 1


def test_filter_data_lines_drops_headers_and_blank_lines(spark):
    records = [
        (1, 5, ""),
        (1, 6, "kept"),
        (1, 7, " \u2003"),
        (2, 1, "header"),
        (2, 2, "header"),
        (3, 9, "alone"),
    ]
    assert rows(
        filter_data_lines(make_df(spark, "candle_lines", records)), "file_id", "line_no"
    ) == [(1, 6), (2, 2)]


def test_reader_treats_only_first_line_of_each_file_as_header(spark, tmp_path):
    (tmp_path / "blank_first.csv").write_bytes(b"\nkept\n\n \nlast")
    (tmp_path / "repeats.csv").write_bytes("\ufeffsame\r\nsame\r\nsame\r\n".encode())
    (tmp_path / "header_only.csv").write_text("header\n")
    (tmp_path / "empty.csv").write_text("")
    lines = read_candle_lines(spark, str(tmp_path))
    assert rows(lines, "line_text", "line_no") == [
        ("kept", 2),
        ("last", 5),
        ("same", 2),
        ("same", 3),
    ]


def test_large_file_is_split_across_partitions_without_shuffle(spark, tmp_path):
    (tmp_path / "large.csv").write_text(
        "".join(f"{number}\n" for number in range(5_000))
    )
    small_partition_conf = {
        "spark.sql.files.maxPartitionBytes": "4000",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "100",
    }
    with scoped_settings(spark, small_partition_conf):
        lines = read_candle_lines(spark, str(tmp_path)).withColumn(
            "task", spark_partition_id()
        )
        actual = rows(lines, "line_no", "line_text", "task")
    assert [text for _, text, _ in actual] == [
        str(number) for number in range(1, 5_000)
    ]
    assert len({partition_id for _, _, partition_id in actual}) > 3
    assert "Exchange" not in get_explain_output(lines)


def test_publish_sends_valid_lines_as_json_and_quarantines_invalid_lines(
    spark, tmp_path
):
    (tmp_path / "csv").mkdir()
    lines = [
        "header",
        "9,07,40,10,12,9,nan,,1e-7,0.5",
        *2 * ['9,1,2,3,0.1,inf,"币\\"'],
        "short",
        "9,x,2,3,4,5,B",
    ]
    (tmp_path / "csv" / "a.csv").write_text("\n".join(lines), encoding="utf-8")
    csv, topic, quarantine = (
        str(tmp_path / name) for name in ("csv", "topic", "quarantine")
    )
    for _ in range(2):
        publish_csv_folder(
            spark, csv, topic, quarantine, lit(ts_at(5.9)), token="same-load"
        )

    messages = read_message_snapshot(spark, topic)
    asset_fields = {
        "Asset_ID": "07",
        "count": 40,
        "vwap": 1e-7,
        "open": 10,
        "high": 12,
        "low": 9,
        "close": None,
    }
    symbol_fields = {"open": 1, "high": 2, "low": 3, "close": 0.1, "symbol": '"币\\"'}
    common_fields = {"volume": None, "timestamp": BASE_EPOCH_S + 5}
    assert [
        (key, json.loads(value))
        for key, value in rows(messages, "msg_key", "msg_value")
    ] == [
        (None, {**asset_fields, "symbol": "07", **common_fields}),
        *2 * [(None, {**symbol_fields, **common_fields})],
    ]
    assert rows(
        open_line_quarantine(spark, quarantine).read(), "line_no", "line_text", "reason"
    ) == [
        (5, "short", "bad_length"),
        (6, "9,x,2,3,4,5,B", "bad_number"),
    ]
    assert rows(normalize_ticks(messages), "symbol", "close_price", "event_ts") == [
        *2 * [('"币\\"', 0.1, ts_at(5))],
        ("07", None, ts_at(5)),
    ]

    publish_csv_folder(spark, csv, topic, quarantine)
    assert (
        len(
            set(rows(read_message_snapshot(spark, topic), "partition_id", "msg_offset"))
        )
        == 6
    )


def test_load_candles_is_idempotent(spark, tmp_path):
    def make_history_row(row_id, asset_id, close):
        return {
            "row_id": row_id,
            "asset_id": asset_id,
            "candle_ts": ts_at(0),
            "close_price": close,
            "vwap": 1.0,
        }

    history = CandleHistory(spark, str(tmp_path / "history"))
    quarantine = str(tmp_path / "quarantine")
    existing_rows = [
        make_history_row(1, "A", 1.0),
        make_history_row(2, "K", 2.0),
        make_history_row(3, "K", 3.0),
        make_history_row(4, None, 4.0),
    ]
    history.take_over(make_df(spark, "candle_history", existing_rows))
    incoming_rows = [
        (2, 9, f"{BASE_EPOCH_S},1,1,1,5,1,A", ts_at(0)),
        (1, 2, f"{BASE_EPOCH_S},1,1,1,6,1,A", ts_at(1)),
        (1, 3, f"{BASE_EPOCH_S},B,1,1,1,1,7,1,8,oops", ts_at(1)),
        (1, 4, f"{BASE_EPOCH_S}000,1,1,1,8,1,C", ts_at(1)),
    ]
    lines = make_df(spark, "candle_lines", incoming_rows)
    columns = ("asset_id", "close_price", "vwap", "target")

    first_load = rows(load_candles(lines, history, quarantine), *columns, "outcome")
    assert first_load == [
        ("A", 6, None, None, "replaced"),
        ("B", 7, 8, None, "inserted"),
        ("K", 3, 1, None, "kept"),
    ]
    assert rows(
        open_line_quarantine(spark, quarantine).read(), "line_no", "reason"
    ) == [(4, "bad_time")]
    assert rows(load_candles(lines, history, quarantine), *columns) == [
        row[:-1] for row in first_load
    ]


def test_validation_routes_every_candle_to_clean_table_or_quarantine(spark, tmp_path):
    valid_values = (3.0, 10.0, 12.0, 9.0, 11.0, 0.0, 10.5, NAN)
    records = [
        (1, ts_at(0), "A", *valid_values),
        (2, ts_at(0), "A", *valid_values),
        (3, ts_at(30), None, -1.0, 13.0, 12.0, 9.0, NAN),
    ]
    valid_df, invalid_df = validate_and_write_candles(
        make_df(spark, "candle_history", records), f"{tmp_path}/ok", f"{tmp_path}/bad"
    )
    assert rows(valid_df, "row_id") == [(2,)]
    assert rows(invalid_df, "row_id", "faults") == [
        (1, ["superseded"]),
        (
            3,
            [
                "no_key",
                "off_minute",
                "missing_value",
                "non_finite",
                "bad_sign",
                "price_order",
            ],
        ),
    ]
