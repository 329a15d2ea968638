"""Property-based tests on generated text and numbers. Each Hypothesis example is an entire table."""

from __future__ import annotations

import json

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from tests.support import assert_rows_equal, ts_at, make_df, rows
from tickbars.operators.bars import build_price_bars
from tickbars.operators.candles import encode_messages, route_candles, stamp_ingest_time
from tickbars.operators.point_lines import parse_lines, render_lines
from tickbars.operators.ticks import decode_messages, normalize_ticks
from tickbars.schemas import CANDLE_MEASURES_DDL

large_example_settings = settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)

FINITE_FLOATS = st.floats(allow_nan=False, allow_infinity=False)
CELL_FRAGMENTS = [
    "1",
    "07",
    ".",
    "e",
    "E",
    "-",
    "+",
    "nan",
    "INF",
    "inity",
    " ",
    "\t",
    "\u3000",
    "d",
    "0x",
]
JSON_FRAGMENTS = [
    "",
    "",
    "",
    " ",
    ",",
    "}",
    "]",
    "{",
    '"',
    "\\",
    "0",
    "null",
    ",null]",
    "\n",
]


def table_strategy(row_strategy: st.SearchStrategy) -> st.SearchStrategy:
    return st.lists(row_strategy, min_size=80, max_size=80)


def is_json_object(text: str) -> bool:
    try:
        return isinstance(json.loads(text), dict)
    except ValueError:
        return False


@large_example_settings
@given(
    table_strategy(st.lists(st.sampled_from(CELL_FRAGMENTS), max_size=4).map("".join))
)
def test_numeric_cell_parsing_matches_python_float(spark, cells):
    def parse_expected(cell):
        try:
            return None, float(cell) if cell.strip() else None
        except ValueError:
            return "bad_number", None

    lines = make_df(
        spark,
        "cell string, line_text string",
        [(cell, f"0,1,1,1,{cell},1,A") for cell in cells],
    )
    assert_rows_equal(
        rows(route_candles(lines), "cell", "reason", "close_price"),
        [(c, *parse_expected(c)) for c in cells],
    )


@large_example_settings
@given(table_strategy(st.tuples(st.text(max_size=8), FINITE_FLOATS, FINITE_FLOATS)))
def test_candle_to_tick_round_trip_preserves_values(spark, candles):
    records = [
        {"layout": "symbol", "symbol": symbol, "close_price": price, "volume": volume}
        for symbol, price, volume in candles
    ]
    candles_df = make_df(
        spark, f"layout string, symbol string, {CANDLE_MEASURES_DDL}", records
    )
    ticks = normalize_ticks(
        encode_messages(stamp_ingest_time(candles_df)).selectExpr(
            "*", "null as arrived_at"
        ),
        keep=(),
    )
    assert rows(ticks, "symbol", "close_price", "volume") == sorted(candles)


@large_example_settings
@given(
    table_strategy(
        st.tuples(
            st.integers(0, 30), st.integers(0, 2), st.sampled_from(JSON_FRAGMENTS)
        )
    )
)
def test_mutated_json_decoding_matches_python_and_all_messages_are_counted(
    spark, edits
):
    valid_json = '{"close": 1.5, "a": [{}]}'
    payloads = [
        valid_json[:pos] + fragment + valid_json[pos + num_deleted :]
        for pos, num_deleted, fragment in edits
    ]
    messages = make_df(
        spark,
        "topic_messages",
        [(0, i, None, text.encode(), ts_at(i)) for i, text in enumerate(payloads)],
    )
    decoded = decode_messages(messages).selectExpr("value_text", "members is not null")
    assert_rows_equal(decoded, [(text, is_json_object(text)) for text in payloads])
    assert sum(
        count
        for (count,) in rows(
            build_price_bars(normalize_ticks(messages)), "count_trades"
        )
    ) == len(payloads)


@large_example_settings
@given(
    table_strategy(
        st.tuples(
            st.text('a\\ ,="é', min_size=1, max_size=6),
            FINITE_FLOATS,
            st.none() | FINITE_FLOATS,
        )
    )
)
def test_line_protocol_round_trip_preserves_points(spark, records):
    points = make_df(
        spark,
        "series_points",
        [(symbol, ts_at(0), *prices) for symbol, *prices in records],
    )
    assert rows(
        parse_lines(render_lines(points)).filter("reason is null"), *points.columns
    ) == rows(points)
