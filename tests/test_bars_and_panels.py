"""Tests for turning ticks into bars, points and dashboard panels, using one small worked example."""

from __future__ import annotations

import pytest

from tests.support import (
    NAN,
    assert_rows_equal,
    ts_at,
    sample_data_dir,
    make_df,
    get_explain_output,
    rows,
)
from tickbars.operators.bars import to_bar_documents, to_bar_points, build_price_bars
from tickbars.operators.grid import SLOTS_PER_PAGE, fill_time_gaps, forward_fill_prices
from tickbars.operators.series import query_panel
from tickbars.plans import bars, dashboard
from tickbars.session import scoped_settings

TICK_DDL = "event_ts timestamp, symbol string, close_price double, volume double"
TICKS = [
    (ts_at(0), "A", 10.0, 1.0),
    (ts_at(30), "A", 20.0, 2.0),
    (ts_at(59.999), "A", None, None),
    (ts_at(60), "A", 40.0, 4.0),
    (ts_at(185), "A", 50.0, 5.0),
    (ts_at(10), "B", None, None),
    (ts_at(70), None, 7.0, 1.0),
]


@pytest.fixture
def points(spark):
    return to_bar_points(build_price_bars(make_df(spark, TICK_DDL, TICKS)))


def test_bars_count_all_ticks_and_ignore_nulls_in_other_aggregates(spark):
    assert_rows_equal(
        build_price_bars(make_df(spark, TICK_DDL, TICKS)),
        [
            ("A", ts_at(0), ts_at(60), 15, 20, 10, 3, 3),
            ("B", ts_at(0), ts_at(60), None, None, None, None, 1),
            ("A", ts_at(60), ts_at(120), 40, 40, 40, 4, 1),
            (None, ts_at(60), ts_at(120), 7, 7, 7, 1, 1),
            ("A", ts_at(180), ts_at(240), 50, 50, 50, 5, 1),
        ],
    )


def test_document_window_bounds_are_utc_during_session_dst_gap(spark):
    dst_gap_ts = ts_at(69 * 86_400 + 9_000)
    documents = to_bar_documents(
        build_price_bars(make_df(spark, TICK_DDL, [(dst_gap_ts, "A")]))
    )
    assert rows(documents, "window_start", "window_end") == [
        ("2024-03-10T02:30:00", "2024-03-10T02:31:00")
    ]


@pytest.mark.parametrize(
    ("panel", "series"),
    [
        ("mean_price", {"A": [27.5, 50, None], "None": [7, None, None]}),
        ("volume", {"A": [7, 5, None], "None": [1, None, None]}),
    ],
)
def test_symbol_panels_include_empty_buckets_and_omit_empty_series(
    points, panel, series
):
    expected = [
        (ts_at(120 * i), name, value)
        for name, values in series.items()
        for i, value in enumerate(values)
    ]
    assert_rows_equal(query_panel(points, panel, ts_at(0), ts_at(359), 120), expected)


def test_price_range_aggregates_all_symbols_within_time_range(points):
    assert rows(query_panel(points, "price_range", ts_at(0), ts_at(359), 120)) == [
        (ts_at(0), 7, 40),
        (ts_at(120), 50, 50),
        (ts_at(240), None, None),
    ]
    assert rows(query_panel(points, "price_range", ts_at(61), ts_at(180), 120)) == [
        (ts_at(0), None, None),
        (ts_at(120), 50, 50),
    ]
    assert rows(query_panel(points, "price_range", ts_at(400), ts_at(900), 120)) == []


def test_gaps_are_filled_across_pages(spark):
    span = 3 * SLOTS_PER_PAGE
    values = {0: 1.0, 700: NAN, span: 3.0}
    records = [
        (ts_at(second), None, value)
        for second, value in {**values, -1: 9.0, span + 1: 9.0}.items()
    ]
    series = make_df(spark, "bucket timestamp, symbol string, value double", records)
    filled = fill_time_gaps(series, ts_at(0), ts_at(span), 1, ["symbol"])
    assert_rows_equal(
        filled,
        [(ts_at(second), None, values.get(second)) for second in range(span + 1)],
    )


def test_prices_are_forward_filled_but_not_backfilled(spark):
    records = [
        ("A", ts_at(-9_000), 1.0),
        ("A", ts_at(60.5), 2.0),
        ("A", ts_at(120), NAN),
    ]
    records += [("B", ts_at(180), 3.0), ("C", ts_at(185), 4.0)]
    filled = rows(
        forward_fill_prices(
            make_df(spark, "series_points", records), ts_at(30), ts_at(190)
        )
    )
    assert [(symbol, price) for symbol, _, price, _ in filled] == [
        *[("A", 1), ("A", 2), ("A", 2)],
        *[("B", None), ("B", None), ("B", 3)],
        *[("C", None)] * 3,
    ]


def test_bars_plan_shuffles_once_and_prunes_unused_columns(spark):
    plan = get_explain_output(bars.price_bars(spark, sample_data_dir("sf0.001")))
    assert plan.count("Exchange") == 1
    assert "partial_avg" in plan
    assert "arrived_at" not in plan


def test_panel_time_range_is_pushed_down_to_scan(spark):
    with scoped_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_explain_output(
            dashboard.dashboard_volume(spark, sample_data_dir("sf0.001"))
        )
    assert "GreaterThanOrEqual(point_ts" in plan
    assert "LessThanOrEqual(point_ts" in plan
    assert "avg_price" not in plan
    assert plan.count("FileScan") == 1
