"""Edge-case tests for the tick and point analytics: ties, thresholds and boundaries."""

from __future__ import annotations

from tests.support import assert_rows_equal, ts_at, make_df, rows
from tickbars.operators import activity, quality, trades
from tickbars.operators.lateness import simulate_watermark_loss


def ticks(spark, *records):
    return make_df(
        spark,
        "ticks",
        [
            (tick_id, symbol, ts_at(time), *rest)
            for tick_id, (symbol, time, *rest) in enumerate(records)
        ],
    )


def points(spark, *records):
    schema = "symbol string, point_ts timestamp, avg_price double, sum_volume double"
    return make_df(
        spark, schema, [(symbol, ts_at(time), *rest) for symbol, time, *rest in records]
    )


def test_cross_rates_expire_quotes_after_one_minute_and_break_ties_by_highest_id(spark):
    base_quotes = [("A", 59, 2.0), ("A", 59, 4.0), ("A", 500, 1.0), ("A", 501, 1.0)]
    other_ticks = [("B", time, 8.0) for time in (58.999, 59, 119, 119.001)]
    rates = trades.compute_cross_rates(ticks(spark, *base_quotes, *other_ticks))
    assert rows(rates, "tick_id", "base_tick_id", "rate") == [
        (4, None, None),
        (5, 1, 2),
        (6, 1, 2),
        (7, None, None),
    ]


def test_large_trade_is_not_split_and_skips_bar_numbers(spark):
    volumes = [9_999.9, 25_000.0, None, 1e12, 5_001.0, 1.0]
    bars = trades.turnover_bars(
        ticks(spark, *(("A", 200 * i, 1.0, volume) for i, volume in enumerate(volumes)))
    )
    assert rows(bars, "bar_no", "turnover", "tick_count") == [
        (0, 34_999, 2),
        (3, 5_001, 3),
        (4, 1, 1),
    ]


def test_outlier_threshold_is_exclusive_and_small_groups_are_skipped(spark):
    large_group = [("A", 0, price) for price in (4.9, 5.0, 9.0, 11.0, 20.0, 20.1)]
    small_group = [("B", 0, price) for price in (1.0, 1.0, 1.0, 99.0)]
    outliers = trades.outlier_ticks(ticks(spark, *large_group, *small_group))
    assert rows(outliers, "close_price", "median_price") == [(4.9, 10), (20.1, 10)]


def test_downsampling_keeps_earliest_of_tied_extremes(spark):
    series = [
        ("A", time, price) for time, price in enumerate([5.0, 9.0, 5.0, 9.0, 7.0])
    ]
    assert rows(
        trades.downsample_chart_points(ticks(spark, *series, ("A", 900, 1.0))),
        "tick_id",
        "roles",
    ) == [
        (0, "first,low"),
        (1, "high"),
        (4, "last"),
        (5, "first,last,low,high"),
    ]


def test_watermark_depends_only_on_earlier_batches(spark):
    arrivals = [("A", 90, 0), ("A", 0, 9), ("A", 1, 10), ("B", 2, 10)]
    ticks_df = ticks(
        spark,
        *(
            (symbol, time, None, None, ts_at(arrival))
            for symbol, time, arrival in arrivals
        ),
    )
    assert rows(simulate_watermark_loss(ticks_df, delays_s=[30, 31])) == [
        (30, "A", 3, 1, 1, 0),
        (30, "B", 1, 1, 1, 1),
        (31, "A", 3, 0, 0, 0),
        (31, "B", 1, 0, 0, 0),
    ]


def test_equal_turnovers_tie_regardless_of_summation_order(spark):
    volumes_by_symbol = {"A": (0.3, 0.2, 0.1), "B": (0.1, 0.2, 0.3), "C": (0.3,)}
    points_df = points(
        spark,
        *(
            (symbol, 60 * i, 1.0, v)
            for symbol, volumes in volumes_by_symbol.items()
            for i, v in enumerate(volumes)
        ),
    )
    leaders = activity.rank_volume_leaders(points_df, k=2)
    assert_rows_equal(
        rows(leaders, "rank_no", "symbol", "market_share"),
        [(1, "A", 0.4), (2, "B", 0.4)],
    )


def test_spike_lookback_includes_point_exactly_one_day_earlier(spark):
    volumes = {59: 1_000.0, 60: 1.0, 86_400: 3.0, 86_460: 11.0}
    series = points(
        spark, *(("A", time, None, volume) for time, volume in volumes.items())
    )
    assert rows(activity.detect_volume_spikes(series, least_history=2)) == [
        ("A", ts_at(86_460), 11, 2, 2)
    ]


def test_outage_is_feed_wide_unless_another_point_lies_strictly_inside(spark):
    series = points(
        spark, ("A", 0), ("A", 300), ("A", 900), ("A", 200_000), ("B", 900), ("B", 960)
    )
    assert rows(quality.detect_feed_outages(series)) == [
        ("A", ts_at(300), ts_at(900), 600, False),
        ("A", ts_at(900), ts_at(200_000), 199_100, True),
    ]
