"""Test sliced running aggregates and connected components against sequential reference implementations."""

from __future__ import annotations

import random
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, lag, lit, spark_partition_id

from tests.support import (
    as_pandas,
    assert_matches_sql,
    assert_rows_equal,
    ts_at,
    make_df,
    rows,
)
from tickbars.operators import indicators
from tickbars.operators.graph import connected_components
from tickbars.operators.ordered import (
    Timeline,
    highest,
    latest,
    split_oversized_groups,
    total,
    choose_slice_width,
    with_decayed_sums,
    with_preceding_aggregates,
    with_trailing_window,
)
from tickbars.operators.trades import outlier_ticks, turnover_bars
from tickbars.plans import trades
from tickbars.session import scoped_settings
from tickbars.sources.tables import load_table

SCHEMA = "key string, step bigint, value bigint"


def make_histories() -> dict[str | None, list[tuple[int, int | None]]]:
    """Return a dense history, a sparse history with a null key, and a single-row history."""
    rng = random.Random(1)
    steps_by_key = {
        "dense": range(150),
        None: sorted(rng.sample(range(5_000), 40)),
        "single": [7],
    }
    return {
        key: [(step, rng.choice([None, *range(-5, 6)])) for step in steps]
        for key, steps in steps_by_key.items()
    }


def make_sliced_timeline(spark, slice_steps):
    records = [
        (key, *row) for key, history in make_histories().items() for row in history
    ]
    return make_df(spark, SCHEMA, records), Timeline(
        ["key"], ["step"], expr(f"step div {slice_steps}")
    )


def candles(spark, prices, apart_s=3_000):
    records = [
        ("A", ts_at(apart_s * i), float(price)) for i, price in enumerate(prices)
    ]
    return make_df(
        spark, "asset_id string, candle_ts timestamp, close_price double", records
    )


@pytest.mark.parametrize("slice_steps", [1, 16, 10_000])
def test_preceding_aggregates_are_independent_of_slice_width(spark, slice_steps):
    expected = []
    for key, history in make_histories().items():
        for index, (step, value) in enumerate(history):
            preceding = [v for _, v in history[:index] if v is not None]
            aggregates = (
                (sum(preceding), max(preceding), preceding[-1])
                if preceding
                else (None,) * 3
            )
            expected.append((key, step, value, *aggregates))
    result = with_preceding_aggregates(
        *make_sliced_timeline(spark, slice_steps),
        a=total("value"),
        b=highest("value"),
        c=latest("value"),
    )
    assert_rows_equal(result, expected)


@pytest.mark.parametrize("slice_steps", [1, 16, 10_000])
def test_prepartitioned_input_gives_same_aggregates(spark, slice_steps):
    df, timeline = make_sliced_timeline(spark, slice_steps)
    partitioned_df = df.fillna({"key": "sparse"}).repartition("key", timeline.slice)
    aggregates = {"a": total("value"), "b": highest("value"), "c": latest("value")}
    result = with_preceding_aggregates(
        partitioned_df, replace(timeline, partitioned=True), **aggregates
    )
    assert rows(result) == rows(
        with_preceding_aggregates(partitioned_df, timeline, **aggregates)
    )


def test_oversized_groups_are_separated_intact_including_null_key(spark):
    regular_df, oversized_df = split_oversized_groups(
        make_sliced_timeline(spark, 1)[0], ["key"], max_rows=1
    )
    assert rows(regular_df.groupBy("key").count()) == [("single", 1)]
    assert rows(oversized_df.groupBy("key").count()) == [(None, 40), ("dense", 150)]


@pytest.mark.parametrize("slice_steps", [1, 16])
def test_trailing_window_spans_multiple_slices(spark, slice_steps):
    def build_lag_columns(window):
        return {f"lag_{offset}": lag("value", offset).over(window) for offset in (1, 5)}

    expected = [
        (
            key,
            step,
            value,
            *(
                history[index - offset][1] if index >= offset else None
                for offset in (1, 5)
            ),
        )
        for key, history in make_histories().items()
        for index, (step, value) in enumerate(history)
    ]
    assert_rows_equal(
        with_trailing_window(
            *make_sliced_timeline(spark, slice_steps), "value", 5, build_lag_columns
        ),
        expected,
    )


def test_hot_key_is_distributed_across_partitions(spark):
    skewed_df = spark.range(40_000).selectExpr("'hot' as key", "id as step")
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        counted_df = with_preceding_aggregates(
            skewed_df,
            Timeline(["key"], ["step"], expr("step div 100")),
            n=total(lit(1)),
        )
        partition_sizes = rows(
            counted_df.where("n = step").groupBy(spark_partition_id()).count(), "count"
        )
    assert sum(size for (size,) in partition_sizes) == 39_999
    assert max(partition_sizes)[0] < 8_000


@pytest.mark.parametrize(
    ("operator", "statement"),
    [
        (turnover_bars, trades.TURNOVER_BARS_SQL),
        (outlier_ticks, trades.OUTLIER_TICKS_SQL),
    ],
    ids=["turnover", "outliers"],
)
def test_slicing_oversized_groups_by_row_count_preserves_results(
    spark, tables, operator, statement
):
    many_slices_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "24",
    }
    with scoped_settings(spark, many_slices_conf):
        result = operator(
            load_table(spark, tables, "ticks"), max_group_rows=10
        ).toArrow()
    assert_matches_sql(result, tables, statement)


def test_slice_width_shrinks_until_no_slice_is_oversized(spark):
    dense_df = spark.range(100_000).selectExpr(
        "'A' as key", "timestamp_seconds(id) as time"
    )
    assert [
        choose_slice_width(dense_df, ["key"], "time", width_s)
        for width_s in (50_000, 640_000)
    ] == [50_000, 10_000]


def test_decayed_sums_stay_accurate_until_double_underflow(spark):
    decays = {"quick": 0.5, "slow": 0.9}
    impulse = spark.range(6_000).selectExpr("id", "if(id = 3, 1d, 0d) as value")
    sums = with_decayed_sums(
        impulse,
        [],
        "id",
        **{name: (col("value"), decay) for name, decay in decays.items()},
    )
    actual = as_pandas(sums).sort_values("id")
    for name, decay in decays.items():
        np.testing.assert_allclose(
            actual[name], [0, 0, 0, *decay ** np.arange(5_997)], rtol=1e-10, atol=1e-300
        )


@pytest.mark.parametrize(("fast", "slow", "signal"), [(12, 26, 9), (5, 35, 5)])
def test_macd_matches_pandas_ewm_over_long_history(spark, fast, slow, signal):
    def ema(series, span):
        return series.ewm(span=span, adjust=False).mean()

    prices = pd.Series(
        100 * np.exp(np.random.default_rng(2).normal(0, 0.01, 3_000).cumsum())
    )
    actual = as_pandas(
        indicators.compute_ema_macd(candles(spark, prices), fast, slow, signal)
    ).sort_values("candle_ts")
    macd = ema(prices, fast) - ema(prices, slow)
    expected = np.column_stack(
        [ema(prices, fast), ema(prices, slow), macd, ema(macd, signal)]
    )
    np.testing.assert_allclose(
        actual[["ema_fast", "ema_slow", "macd", "macd_signal"]], expected, atol=1e-10
    )


def test_rsi_stays_constant_over_long_flat_period(spark):
    actual = rows(
        indicators.compute_rsi(candles(spark, [5] * 20 + [8, 7] + [7] * 4_000)),
        "candle_ts",
        "rsi",
    )
    rsi_after_drop = 100 * 39 / (39 + 14)
    assert [rsi for _, rsi in actual] == pytest.approx(
        [None] * 14 + [50] * 6 + [100] + [rsi_after_drop] * 4_001
    )


def test_constant_prices_give_zero_width_bands_and_no_drawdown(spark):
    flat_candles = candles(spark, [0.1] * 20)
    bands = indicators.compute_moving_average_bands(flat_candles).where(
        "moving_avg is not null"
    )
    assert [
        len(set(row)) for row in rows(bands, "moving_avg", "upper_band", "lower_band")
    ] == [1]
    assert rows(indicators.max_drawdown(flat_candles)) == [("A", 0, None, None, None)]


def test_max_drawdown_breaks_ties_by_earliest_candle(spark):
    drawdown = indicators.max_drawdown(
        candles(spark, [2, 4, 3, 4, 2, 3, 2, 4, 8, 4], apart_s=50_000)
    )
    assert rows(drawdown) == [("A", 0.5, ts_at(50_000), ts_at(200_000), ts_at(350_000))]


def test_long_chains_and_star_graphs_each_form_one_component(spark):
    chain = [f"c{number:03d}" for number in random.Random(3).sample(range(200), 200)]
    spokes = [f"s{number:03d}" for number in range(100)]
    edges = [
        *zip(chain, chain[1:]),
        *(("z", spoke) for spoke in spokes),
        ("alone", "alone"),
        ("\U0001f319", "Ａ"),
    ]
    components = [chain, [*spokes, "z"], ["alone"], ["unlinked"], ["Ａ", "\U0001f319"]]
    nodes = make_df(
        spark,
        "name string",
        [(name,) for component in components for name in component],
    )
    # Tiny Arrow batches leave nearly all the merging to the iterations over the full graph.
    with scoped_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        actual = rows(
            connected_components(nodes, make_df(spark, "a string, b string", edges * 2))
        )
    assert_rows_equal(
        actual,
        [
            (name, min(component), len(component))
            for component in components
            for name in component
        ],
    )
