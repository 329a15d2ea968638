"""Hand-computed test cases covering each query's ties, boundaries and null handling."""

from __future__ import annotations

from datetime import date
from math import exp, log, sqrt

from tests.support import INF, NAN, assert_rows_equal, ts_at, make_df, rows
from tickbars.jobs.backtest import backtest, open_trade_ledger
from tickbars.jobs.bar_upkeep import export_missed_points
from tickbars.operators import activity, indicators, messages, quality, returns, risk
from tickbars.operators.documents import get_latest_bar_per_symbol
from tickbars.operators.requests import answer_requests
from tickbars.operators.trades import ohlcv_bars
from tickbars.sinks.export import FileExport

DAY = 86_400
JAN_1, JAN_2, JAN_3 = (date(2024, 1, day) for day in (1, 2, 3))
START, END, LATER = (f"2024-01-01T00:0{minute}:00" for minute in range(3))


def history(spark, *candles):
    """Build a candle history from (asset, second, close) tuples, with row IDs in input order."""
    columns = ("row_id", "asset_id", "candle_ts", "close_price")
    records = [
        (row_id, asset, ts_at(second), close)
        for row_id, (asset, second, close) in enumerate(candles)
    ]
    return make_df(
        spark, "candle_history", [dict(zip(columns, record)) for record in records]
    )


def make_minute_returns_df(spark, *records):
    data = [(asset, ts_at(second), float(value)) for asset, second, value in records]
    return make_df(
        spark, "asset_id string, candle_ts timestamp, log_return double", data
    )


def points(spark, *records):
    """Build time-series points from (symbol, second, price, volume) tuples."""
    return make_df(
        spark,
        "series_points",
        [(symbol, ts_at(time), p, p, p, volume) for symbol, time, p, volume in records],
    )


def test_ohlcv_bars(spark):
    ticks = [
        (2, "A", ts_at(0), 4.0, 1.0),
        (1, "A", ts_at(0), 2.0, 3.0),
        (1, "A", ts_at(0), 2.0, 3.0),
    ]
    ticks += [
        (0, "A", ts_at(59.9), 3.0, NAN),
        (5, "A", ts_at(60), 7.0, -1.0),
        (6, "A", ts_at(1), INF),
        (7, None, ts_at(1), 1.0),
    ]
    assert rows(ohlcv_bars(make_df(spark, "ticks", ticks))) == [
        ("A", ts_at(0), 2, 4, 2, 3, 4, 2.5, 3),
        ("A", ts_at(60), 7, 7, 7, 7, 0, None, 1),
    ]


def test_resample_candles(spark):
    candles = [
        (1, ts_at(0), "A", 2.0, NAN, 9.0, 0.0, 5.0, 1.0, 4.0),
        (2, ts_at(60), "A", 99.0, 99.0, 99.0, 0.1, 99.0, 99.0, 99.0),
        (3, ts_at(60), "A", 3.0, 6.0, 7.0, 2.0, 6.0, 3.0, 8.0),
        (4, ts_at(3_540), "A", None, 1.0, INF, 3.0, 7.0, 6.0, None),
        (5, ts_at(3_600), "A", None, None, None, None, 8.0),
        (6, ts_at(3_600), "A", 1.0, 1.0, 1.0, 1.0, -1.0),
    ]
    assert rows(
        returns.resample_candles(make_df(spark, "candle_history", candles))
    ) == [
        ("A", ts_at(0), 6, 9, 2, 7, 7, 10, 5, 3),
        ("A", ts_at(3_600), None, None, None, 8, None, 0, 0, 1),
    ]


def test_returns_are_null_when_lagged_candle_is_missing(spark):
    closes = {0: 1.0, 60: 2.0, 121: 3.0, 900: 1.0, DAY + 60: 8.0}
    result_df = returns.compute_candle_returns(
        history(
            spark, ("7", 0, 9.0), *(("7", *c) for c in closes.items()), ("07", 60, 5.0)
        )
    )
    expected_returns = [
        (None,) * 3,
        (log(2), None, None),
        (None,) * 3,
        (None, 0, None),
        (None, None, log(4)),
    ]
    expected_rows = [
        ("7", ts_at(second), close, *values)
        for (second, close), values in zip(closes.items(), expected_returns)
    ]
    assert_rows_equal(
        result_df, [*expected_rows, ("07", ts_at(60), 5, None, None, None)]
    )


def test_realized_volatility_groups_returns_by_end_date(spark):
    candles = [
        ("A", DAY - 60, 1.0),
        ("A", DAY, exp(3)),
        ("A", DAY + 60, exp(-1)),
        ("B", 0, 2.0),
        ("B", 60, 2.0),
    ]
    result_df = returns.compute_realized_volatility(
        returns.compute_minute_returns(history(spark, *candles))
    )
    assert_rows_equal(result_df, [("A", JAN_2, 2, 5.0), ("B", JAN_1, 1, 0.0)])


def test_market_index_carries_forward_across_gaps_and_ignores_first_candles(spark):
    candles = [
        ("A", 0, 1.0),
        ("A", 60, 2.0),
        ("B", 0, 5.0),
        ("B", 60, 5.0),
        ("C", 60, 9.0),
    ]
    candles += [("A", 3 * DAY, 8.0), ("A", 3 * DAY + 60, 4.0)]
    result_df = returns.compute_market_index(
        returns.compute_minute_returns(history(spark, *candles))
    )
    assert_rows_equal(
        result_df,
        [
            (ts_at(60), 2, 1, 0, 100 * sqrt(2)),
            (ts_at(3 * DAY + 60), 1, 0, 1, 50 * sqrt(2)),
        ],
    )


def test_beta_requires_thirty_returns_and_nonzero_market_variance(spark):
    overlapping = [
        (asset, i, scale * (i % 3) + 1)
        for i in range(30)
        for asset, scale in [("A", 2), ("flat", 0)]
    ]
    non_overlapping = [("alone", 100 + i, 1) for i in range(30)] + [
        ("short", 200 + i, i) for i in range(29)
    ]
    result_df = returns.compute_asset_beta(
        make_minute_returns_df(spark, *overlapping, *non_overlapping)
    )
    assert_rows_equal(
        result_df,
        [("A", 30, 2.0, 1.0), ("flat", 30, 0.0, None), ("alone", 30, None, None)],
    )


def test_crossovers_ignore_initial_direction_and_equal_averages(spark):
    closes = [10.0] * 20 + [15.0, 5.0, 5.0, 30.0]
    candles_df = returns.deduplicate_candles(
        history(spark, *(("A", 7_000 * i, close) for i, close in enumerate(closes)))
    )
    expected = [
        ("A", ts_at(7_000 * 22), "down", 9.0, 9.75),
        ("A", ts_at(7_000 * 23), "up", 13.0, 10.75),
    ]
    assert_rows_equal(indicators.find_moving_average_crossovers(candles_df), expected)


def test_backtest_fills_signals_at_next_close_and_holds_positions_overnight(
    spark, tmp_path
):
    steps = [
        (0, 4.0, "down"),
        (60, 5.0, "up"),
        (DAY, 2.0, "up"),
        (DAY + 60, 8.0, "down"),
        (2 * DAY, 16.0, "up"),
    ]
    candles_df = history(
        spark, ("B", 0, 3.0), *(("A", second, close) for second, close, _ in steps)
    )
    signals = [("A", ts_at(second), direction) for second, _, direction in steps]
    signals = make_df(
        spark, "asset_id string, candle_ts timestamp, direction string", signals
    )
    expected_daily = [
        ("A", JAN_1, 0, False, 1.0, 1.25),
        ("A", JAN_2, 1, True, 3.0, 2.0),
        ("A", JAN_3, 1, False, 4.5, 4.0),
    ]
    assert_rows_equal(
        backtest(candles_df, signals, str(tmp_path), fee=0.25),
        [*expected_daily, ("B", JAN_1, 0, False, 1.0, 1.0)],
    )
    expected_trades = [
        ("A", ts_at(DAY), "buy", 2.0, 0.25),
        ("A", ts_at(2 * DAY), "sell", 16.0, 1.5),
    ]
    assert_rows_equal(open_trade_ledger(spark, str(tmp_path)).read(), expected_trades)


def test_value_at_risk_ranks_tied_losses_separately_without_lookahead(spark):
    losses = {0: [5, 3, 3] + [-1] * 18, DAY: [3, 9, 0], 2 * DAY: [5.001, 5]}
    records = [
        ("A", start + i, -loss)
        for start, day_losses in losses.items()
        for i, loss in enumerate(day_losses)
    ]
    expected_daily = [(JAN_2, 21, 3.0, 4.0, 3, 1), (JAN_3, 24, 5.0, 7.0, 2, 1)]
    result_df = risk.value_at_risk(make_minute_returns_df(spark, *records))
    assert_rows_equal(
        result_df, [(asset, *day) for asset in ("A", None) for day in expected_daily]
    )


def test_top_movers_break_ties_by_symbol_and_exclude_unchanged_prices(spark):
    last_prices = {"b": 4.0, "B": 4.0, "c": 3.0, "flat": 2.0, "down": 1.0}
    records = [
        (symbol, *point, None)
        for symbol, last in last_prices.items()
        for point in [(0, 2.0), (DAY - 60, last)]
    ]
    result_df = activity.rank_top_movers(
        points(spark, *records, ("c", DAY, 99.0, None), ("c", DAY - 1, INF, None)), k=2
    )
    assert rows(result_df) == [
        (JAN_1, "gainer", 1, "B", 2, 4, 1),
        (JAN_1, "gainer", 2, "b", 2, 4, 1),
        (JAN_1, "loser", 1, "down", 2, 1, -0.5),
    ]


def test_volume_leaders_are_ranked_by_exact_turnover(spark):
    points_df = points(
        spark,
        ("A", 0, 1.0, 1e12),
        ("B", 0, 1.0, 1e12),
        ("B", 60, 1.0, 2.0),
        ("C", 0, 2.0, 5e11),
    )
    assert rows(activity.rank_volume_leaders(points_df), "rank_no", "symbol") == [
        (1, "B"),
        (2, "A"),
        (3, "C"),
    ]


def test_volume_profile_counts_empty_hours_as_zero_on_trading_days_only(spark):
    volumes = {
        0: 1.0,
        3_599: 2.0,
        3_600: 1.0,
        DAY: 100.0,
        2 * DAY: 0.0,
        2 * DAY + 7_200: NAN,
    }
    result_df = activity.compute_intraday_volume_profile(
        points(spark, *(("A", time, None, v) for time, v in volumes.items()))
    )
    assert rows(result_df) == [("A", 0, 0.875, 2), ("A", 1, 0.125, 1)]


def test_detects_faults_in_stored_documents(spark):
    stored_bars = [
        (1, None, START, END, None, None, None, None, 1),
        (2, None, START, END, 1.0, 1.0, 1 + 1e-10, None, 1),
        (3, "", START, None, 1.0, 1.0, 1 + 1e-8, None, 0),
        (4, "A", "2024-01-01T00:00:30", None, 3.0, 2.0, NAN, None, 1),
        (5, "A", START, LATER, None, None, None, -INF, None),
    ]
    result_df = quality.explode_faults(
        quality.with_document_faults(make_df(spark, "stored_bars", stored_bars))
    )
    faults = {
        1: "repeated_key",
        3: "bad_count bad_end price_order",
        4: "bad_start non_finite",
    }
    faults[5] = "bad_count bad_end non_finite"
    assert rows(result_df, "doc_id", "fault") == [
        (doc_id, fault) for doc_id, names in faults.items() for fault in names.split()
    ]


def test_latest_well_formed_bar_per_symbol_is_returned_unmodified(spark):
    stored_bars = [
        (9, None, START, None, 5.0),
        (1, None, LATER, None, 6.0),
        (2, None, LATER),
        (3, "", START, None, 7.0),
    ]
    latest_df = get_latest_bar_per_symbol(
        make_df(spark, "stored_bars", [*stored_bars, (4, "", "2024-01-01 00:09:00")])
    )
    assert rows(latest_df, "symbol", "doc_id", "avg_price", "behind_s") == [
        (None, 2, None, 0),
        ("", 3, 7, 120),
    ]


def test_stores_are_reconciled_and_repaired_using_export_rules(spark, tmp_path):
    prices = [
        (None, 1.0),
        ("", 2.0),
        ("lost", 3.0),
        ("changed", 4.0),
        ("unusable", NAN),
    ]
    bars_df = make_df(
        spark,
        "stored_bars",
        [
            (doc_id, symbol, START, END, price)
            for doc_id, (symbol, price) in enumerate(prices)
        ],
    )
    points_df = make_df(
        spark,
        "series_points",
        [
            ("None", ts_at(0), 2.0),
            ("changed", ts_at(0), 5.0, 5.0),
            ("unusable", ts_at(0), 1.0),
        ],
    )
    assert rows(quality.reconcile_stores(bars_df, points_df)) == [
        ("changed", ts_at(0), "different", "avg_price,max_price", 3),
        ("lost", ts_at(0), "missing_point", None, 2),
        ("unusable", ts_at(0), "missing_document", None, None),
    ]
    target = FileExport(spark, str(tmp_path))
    export_missed_points(bars_df, points_df, target)
    assert rows(target.read_points(), "symbol", "avg_price") == [
        ("changed", 4),
        ("lost", 3),
    ]


def test_request_bounds_are_inclusive_and_invalid_requests_return_no_rows(spark):
    points_df = points(
        spark,
        ("A", 0, 9.0, 9.0),
        ("A", 60, 1.0, None),
        ("B", 60, NAN, 2.0),
        ("A", 240, 3.0, None),
    )
    requests = [
        (i, panel, ts_at(60), ts_at(240), 120)
        for i, panel in enumerate(["mean_price", "volume", "Volume"])
    ]
    requests.append((3, "price_range", ts_at(0), ts_at(60), 600))
    requests += [
        (4, "volume", ts_at(1), ts_at(0), 60),
        (5, "volume", ts_at(0), ts_at(1), 0),
    ]
    assert rows(
        answer_requests(points_df, make_df(spark, "panel_requests", requests))
    ) == [
        *(
            (0, ts_at(bucket), "A", mean, None, None, None)
            for bucket, mean in [(0, 1), (120, None), (240, 3)]
        ),
        *(
            (1, ts_at(bucket), "B", None, volume, None, None)
            for bucket, volume in [(0, 2), (120, None), (240, None)]
        ),
        (3, ts_at(0), None, None, None, 1, 9),
    ]


def topic(spark):
    """Build sample topic messages, the last of which contains truncated JSON."""
    values = [
        b'{"close":null,"close":1,"Close":"2","book":{"vol":1}}',
        b'{"close":NaN,"timestamp":"2024-01-01"}',
    ]
    values += [b'{"close":"","vol":3,"timestamp":7,"target":""}', b"{}", b'{"close":1']
    records = [
        (0, offset, b"K" if offset == 4 else None, value, ts_at(1_200 * offset))
        for offset, value in enumerate(values)
    ]
    return make_df(spark, "topic_messages", records)


def test_field_census_counts_first_occurrence_of_top_level_keys(spark):
    actual = rows(messages.field_census(topic(spark)))
    seen_once = [
        (name, 1, 0, ts_at(time), ts_at(time))
        for name, time in [("Close", 0), ("book", 0), ("target", 2_400)]
    ]
    recurring = [
        ("close", 3, 1, ts_at(0), ts_at(2_400)),
        ("timestamp", 2, 0, ts_at(1_200), ts_at(2_400)),
    ]
    assert_rows_equal(
        actual, [*seen_once, *recurring, ("vol", 1, 0, ts_at(2_400), ts_at(2_400))]
    )


def test_fallback_report_lists_only_keys_with_valid_values(spark):
    assert rows(messages.fallback_report(topic(spark))) == [
        (ts_at(0), True, "arrival", "Close", "none", "none", 1),
        (ts_at(0), True, "epoch", "none", "vol", "target", 1),
        (ts_at(0), True, "iso", "none", "none", "none", 1),
        (ts_at(3_600), False, "arrival", "none", "none", "key", 1),
        (ts_at(3_600), True, "arrival", "none", "none", "none", 1),
    ]
