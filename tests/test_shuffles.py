"""Tests for shuffle volume, data skew and edge cases in the large-table analytics.

All ticks and candles are synthetic.
"""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import explode, lit, sequence

from tests.support import (
    INF,
    NAN,
    BASE_EPOCH_S,
    assert_rows_equal,
    ts_at,
    make_df,
    get_explain_output,
    rows,
    count_shuffled_rows,
)
from tickbars.operators.correlation import count_blocks, compute_return_correlation
from tickbars.operators.returns import RETURN_HORIZONS, with_lagged_closes
from tickbars.operators.trades import ohlcv_bars, turnover_bars
from tickbars.scratch import materialize
from tickbars.sources.tables import load_table

EDGE_CASE_TICKS = [
    (1, "A", ts_at(0), 2.0, 3_000.0, ts_at(1)),
    # A duplicate that arrives later is dropped, but the same id with a different time, volume or symbol is distinct.
    (1, "A", ts_at(0), 2.0, 3_000.0, ts_at(9)),
    (1, "A", ts_at(400), 4.0, 1_000.0),
    (1, "A", ts_at(400), 4.0, 1_000.25),
    (1, "", ts_at(-1), 1.0, 5.0),
    *(
        (2, "A", ts_at(10), 3.0, volume)
        for volume in (NAN, -NAN, None, None, 0.0, -0.0)
    ),
    *[(3, "A", None, 5.0, 1_000.0)] * 2,
    (None, "A", ts_at(10), 7.0, 1.0),
    (4, None, ts_at(0), 1.0, 1.0),
    *((5, "A", ts_at(0), price, 1.0) for price in (None, NAN, INF, 0.0, -1.0)),
]


@pytest.fixture(scope="module")
def ticks(spark):
    """Return 12,000 ticks, one second apart, alternating between two symbols, each with a turnover of 100."""
    ticks_df = spark.range(12_000).selectExpr(
        "id as tick_id",
        "string(id % 2) as symbol",
        "timestamp_seconds(id) as event_ts",
        "10d as close_price",
        "10d as volume",
    )
    return materialize(ticks_df, "ticks")


@pytest.fixture(scope="module")
def candles(spark):
    """Return 12,000 one-minute candles: six assets over 2,000 minutes."""
    candles_df = spark.range(12_000).selectExpr(
        "id as row_id",
        "string(id % 6) as asset_id",
        "timestamp_seconds(id div 6 * 60) as candle_ts",
        "10d + pmod(hash(id), 100) as close_price",
    )
    return materialize(candles_df, "candles")


def with_timestamp_skew(ticks):
    """Assign the same timestamp to ticks 3,000 to 3,999 and vary the price across all ticks."""
    return ticks.selectExpr(
        "tick_id",
        "symbol",
        "if(tick_id div 1000 = 3, timestamp_seconds(3500), event_ts) as event_ts",
        "close_price + tick_id % 7 as close_price",
        "volume",
    )


def test_turnover_bars_shuffle_ticks_once_without_broadcast(ticks):
    bars = turnover_bars(ticks)
    assert 12_000 <= count_shuffled_rows(bars) < 13_000
    assert "Broadcast" not in get_explain_output(bars)
    assert rows(bars, "turnover", "tick_count") == [(10_000, 100)] * 120


def test_turnover_bars_handle_skew_and_duplicates(ticks):
    skewed_df = with_timestamp_skew(ticks)
    assert rows(turnover_bars(skewed_df.union(skewed_df), max_group_rows=400)) == rows(
        turnover_bars(skewed_df)
    )


@pytest.mark.parametrize("max_group_rows", [1, 5, 1_000])
def test_turnover_bars_handle_edge_cases(spark, max_group_rows):
    expected = [
        ("", 0, ts_at(-1), ts_at(-1), 1, 1, 1, 1, 5, 1),
        ("A", 0, ts_at(0), ts_at(0), 5, 5, 2, 2, 11_000, 2),
        ("A", 1, ts_at(10), ts_at(400), 7, 7, 3, 4, 8_008, 4),
    ]
    assert_rows_equal(
        turnover_bars(
            make_df(spark, "ticks", EDGE_CASE_TICKS), max_group_rows=max_group_rows
        ),
        expected,
    )
    assert (
        rows(turnover_bars(make_df(spark, "ticks", []), max_group_rows=max_group_rows))
        == []
    )


def test_ohlcv_bars_shuffle_ticks_once_and_no_partial_aggregates(ticks):
    bars = ohlcv_bars(ticks)
    assert count_shuffled_rows(bars) == 12_000
    assert rows(bars, "volume", "trade_count") == [(300, 30)] * 400


def test_ohlcv_bars_plan_has_one_sort_and_no_hash_aggregate_or_broadcast(ticks):
    plan = get_explain_output(ohlcv_bars(ticks))
    assert [
        plan.count(operator) for operator in ("Sort [", "HashAggregate", "Broadcast")
    ] == [1, 0, 0]


@pytest.mark.parametrize("width_s", [7, 60, 600])
def test_ohlcv_bars_handle_skew_and_duplicates(ticks, width_s):
    skewed_df = with_timestamp_skew(ticks)
    bars = ohlcv_bars(skewed_df.union(skewed_df), width_s, max_group_rows=700)
    assert rows(bars) == rows(ohlcv_bars(skewed_df, width_s))


@pytest.mark.parametrize("operator", [ohlcv_bars, turnover_bars])
def test_heavily_duplicated_tick_is_deduplicated_before_shuffle(ticks, operator):
    duplicates_df = (
        ticks.filter("tick_id = 0")
        .withColumn("copy", explode(sequence(lit(1), lit(20_000))))
        .drop("copy")
    )
    bars = operator(ticks.union(duplicates_df), max_group_rows=1_000)
    assert count_shuffled_rows(bars) < 13_000
    assert rows(bars) == rows(operator(ticks))


@pytest.mark.parametrize("limit", [{}, {"max_group_rows": 1}, {"max_group_rows": 5}])
def test_ohlcv_bars_handle_edge_cases(spark, limit):
    expected = [
        ("", ts_at(-60), 1, 1, 1, 1, 5, 1, 1),
        ("A", None, None, 5, 5, None, 1_000, 5, 1),
        ("A", ts_at(0), 2, 7, 2, 3, 3_001, 6_007 / 3_001, 5),
        ("A", ts_at(360), 4, 4, 4, 4, 2_000.25, 4, 2),
    ]
    assert_rows_equal(
        ohlcv_bars(make_df(spark, "ticks", EDGE_CASE_TICKS), **limit), expected
    )
    assert rows(ohlcv_bars(make_df(spark, "ticks", []), **limit)) == []


@pytest.mark.parametrize(
    ("block_assets", "blocks", "shuffles"), [(6, 1, 1), (3, 2, 1), (2, 3, 3)]
)
def test_correlation_shuffles_candles_once_and_no_returns_within_a_block(
    candles, block_assets, blocks, shuffles
):
    assert count_blocks(candles, block_assets) == blocks
    pairs = compute_return_correlation(candles, block_assets=block_assets)
    assert count_shuffled_rows(pairs) == pytest.approx(12_000 * shuffles, abs=50)
    assert "Broadcast" not in get_explain_output(pairs)
    assert rows(pairs, "shared_count") == [(1_999,)] * 15


def test_heavily_duplicated_candle_is_deduplicated_before_shuffle(candles):
    superseded = candles.filter("row_id = 600").withColumns(
        {"row_id": explode(sequence(lit(-20_000), lit(-1))), "close_price": lit(1.0)}
    )
    pairs = compute_return_correlation(candles.union(superseded))
    assert count_shuffled_rows(pairs) < 14_000
    assert_rows_equal(pairs, rows(compute_return_correlation(candles)))


@pytest.mark.parametrize("block_assets", [1, 256])
@pytest.mark.parametrize("midnight_s", [0, 30, -BASE_EPOCH_S])
def test_correlation_handles_edge_cases_across_midnight(
    spark, block_assets, midnight_s
):
    def make_candle(row_id, asset_id, minute, price):
        candle_ts = None if minute is None else ts_at(midnight_s + 60 * (minute - 20))
        return {
            "row_id": row_id,
            "asset_id": asset_id,
            "candle_ts": candle_ts,
            "close_price": price,
        }

    prices = np.exp(np.random.default_rng(7).normal(size=(40, 2)))
    valid = [
        make_candle(minute, ["", "B"][asset_idx], minute, price)
        for (minute, asset_idx), price in np.ndenumerate(prices)
    ]
    ignored = [
        *valid[30:50],
        make_candle(-1, "B", 19, 99.0),
        *(
            make_candle(None, asset_id, minute, 99.0)
            for asset_id in ("", "B")
            for minute in (5, 40)
        ),
        *(make_candle(100, "B", 20, price) for price in (None, NAN, INF, 0.0, -1.0)),
        *(make_candle(100, None, minute, 1.0 + minute) for minute in range(40)),
        make_candle(100, "B", None, 99.0),
        make_candle(100, "B", 19.75, 99.0),
        make_candle(100, "lone", 20, 99.0),
    ]
    expected = np.corrcoef(np.log(prices[1:] / prices[:-1]).T)[0, 1]
    actual = compute_return_correlation(
        make_df(spark, "candle_history", valid + ignored), block_assets=block_assets
    )
    assert_rows_equal(actual, [("", "B", 39, expected)])


def test_correlation_is_empty_for_empty_input(spark):
    assert rows(compute_return_correlation(make_df(spark, "candle_history", []))) == []


def test_lagged_closes_with_single_period_match_default(spark, tables):
    history = load_table(spark, tables, "candle_history").withColumn("era", lit(0))
    single_period_df = with_lagged_closes(
        history, RETURN_HORIZONS, ["volume"], period="era"
    )
    assert_rows_equal(
        single_period_df.drop("era"),
        rows(with_lagged_closes(history, RETURN_HORIZONS, ["volume"])),
    )
