"""Tests for sketches, correlations and pattern search against exact brute-force results."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    as_pandas,
    assert_matches_sql,
    assert_rows_equal,
    ts_at,
    sample_data_dir,
    make_df,
    rows,
    run_duckdb_sql,
)
from tickbars.operators.boxes import PointCellIndex
from tickbars.operators.correlation import compute_return_correlation
from tickbars.operators.patterns import find_similar_patterns
from tickbars.operators.sketches import estimate_series_cardinality
from tickbars.plans import assets, trades
from tickbars.plans import sql_parts as sql
from tickbars.sources.tables import load_table


def assert_ranks_close(
    values: pd.Series, estimates: dict[float, float], tolerance: float
) -> None:
    sorted_values = np.sort(values)
    max_rank_error = tolerance * len(sorted_values) + 1
    for quantile, estimate in estimates.items():
        min_rank = np.searchsorted(sorted_values, estimate) + 1
        max_rank = np.searchsorted(sorted_values, estimate, side="right")
        assert min_rank <= max_rank, "the estimate is not one of the values"
        assert (
            min_rank - max_rank_error
            <= quantile * len(sorted_values)
            <= max_rank + max_rank_error
        )


def test_price_quantile_rank_error_is_within_one_percent(spark, tables):
    ticks = run_duckdb_sql(
        tables,
        f"select *, date_trunc('hour', event_ts) as hour from {sql.PRICED_TICKS}",
    ).to_pandas()
    groups = ticks.groupby(["symbol", "hour"])["close_price"]
    actual = rows(trades.approx_price_quantiles(spark, tables))
    assert len(actual) == groups.ngroups
    for symbol, hour, tick_count, *estimates in actual:
        prices = groups.get_group((symbol, hour.replace(tzinfo=None)))
        assert tick_count == len(prices)
        assert_ranks_close(prices, dict(zip((0.05, 0.5, 0.95), estimates)), 0.01)


def test_delay_quantile_rank_error_is_within_tenth_of_a_percent(spark, tables):
    ticks = run_duckdb_sql(tables, f"from {sql.TICKS}").to_pandas()
    delays = (ticks["arrived_at"] - ticks["event_ts"]) // pd.Timedelta(milliseconds=1)
    groups = delays.groupby(ticks["arrived_at"].dt.floor("h"))
    actual = rows(trades.approx_delay_quantiles(spark, tables))
    assert len(actual) == groups.ngroups
    for hour, tick_count, max_delay, *estimates in actual:
        hour_delays = groups.get_group(hour.replace(tzinfo=None))
        assert (tick_count, max_delay) == (len(hour_delays), hour_delays.max())
        assert_ranks_close(hour_delays, dict(zip((0.5, 0.95, 0.99), estimates)), 0.001)


def test_small_cardinalities_are_exact(spark, tables):
    exact_sql = f"""
        select date_trunc('hour', event_ts) as hour_start, count(*) as tick_count,
               count(distinct symbol) as symbol_count,
               count(distinct (symbol, date_trunc('minute', event_ts))) as bar_count
        from {sql.TICKS} where symbol is not null group by rollup (hour_start)
    """
    assert_matches_sql(
        trades.approx_series_cardinality(spark, tables).toArrow(), tables, exact_sql
    )


def test_large_cardinalities_are_within_tolerance_and_ignore_duplicates(spark):
    ticks = spark.range(240_000).selectExpr(
        "string(id div 3) as symbol", "timestamp_seconds(id % 3 * 1800) as event_ts"
    )
    baseline = rows(
        estimate_series_cardinality(ticks), "hour_start", "symbol_count", "bar_count"
    )
    np.testing.assert_allclose(
        [row[1:] for row in baseline], [(8e4, 24e4), (8e4, 16e4), (8e4, 8e4)], rtol=0.05
    )
    with_duplicates_df = estimate_series_cardinality(ticks.union(ticks).repartition(3))
    assert (
        rows(with_duplicates_df, "hour_start", "symbol_count", "bar_count") == baseline
    )


def test_correlations_are_independent_of_asset_block_size(spark, tables):
    result_df = compute_return_correlation(
        load_table(spark, tables, "candle_history"), block_assets=3
    )
    assert_matches_sql(result_df.toArrow(), tables, assets.RETURN_CORRELATION_SQL)


def test_correlations_handle_dense_timestamps_not_aligned_to_minutes(spark):
    prices = np.exp(np.random.default_rng(4).normal(size=(1_000, 2)).cumsum(axis=1))
    records = [
        {
            "row_id": 2 * second + asset_idx,
            "asset_id": "AB"[asset_idx],
            "candle_ts": ts_at(second),
            "close_price": price,
        }
        for (second, asset_idx), price in np.ndenumerate(prices)
    ]
    expected = np.corrcoef(np.log(prices[60:] / prices[:-60]).T)[0, 1]
    assert_rows_equal(
        compute_return_correlation(make_df(spark, "candle_history", records)),
        [("A", "B", 940, expected)],
    )


def test_correlation_is_null_for_constant_returns(spark):
    price_fns = {
        "doubles": lambda minute: 2.0**minute,
        "wobbles": lambda minute: 5.0 + minute % 3,
    }
    records = [
        {
            "row_id": 2 * minute + asset_idx,
            "asset_id": asset,
            "candle_ts": ts_at(60 * minute),
            "close_price": price_fn(minute),
        }
        for asset_idx, (asset, price_fn) in enumerate(price_fns.items())
        for minute in range(500)
    ]
    assert rows(
        compute_return_correlation(make_df(spark, "candle_history", records))
    ) == [("doubles", "wobbles", 499, None)]


@pytest.mark.parametrize("wobble", [1e-8, 1e-10])
def test_correlation_is_numerically_stable_for_low_variance_returns_across_days(
    spark, wobble
):
    noise = np.random.default_rng(6).normal(size=(3_000, 2)) @ [[1, 0.8], [0, 0.6]]
    returns = 1e-3 + wobble * noise
    returns[:50, 0] = noise[:50, 0] / 100
    prices = np.exp(returns.cumsum(axis=0))
    records = [
        {
            "row_id": 2 * minute + asset_idx,
            "asset_id": "AB"[asset_idx],
            "candle_ts": ts_at(60 * minute),
            "close_price": price,
        }
        for (minute, asset_idx), price in np.ndenumerate(prices)
        if minute >= 50 * asset_idx
    ]
    expected = np.corrcoef(np.log(prices[51:] / prices[50:-1]).T)[0, 1]
    assert_rows_equal(
        compute_return_correlation(make_df(spark, "candle_history", records)),
        [("A", "B", 2_949, expected)],
        1e-9,
    )


def test_pattern_query_cost_grows_sublinearly_with_history_size():
    rng = np.random.default_rng(0)
    comparison_counts = []
    for size in (2**15, 2**18):
        patterns = rng.normal(size=(size + 60, 10)) * rng.lognormal(
            0, 0.5, (size + 60, 1)
        )
        index = PointCellIndex(patterns[60:], np.zeros(size))
        hits = 0
        for query in patterns[:60]:
            distances = np.linalg.norm(index.points - query, axis=1)
            hits += (
                distances[index.nearest(query, 0, 5, np.inf)]
                <= np.partition(distances, 4)[4]
            ).sum()
        assert hits == 5 * 60
        comparison_counts.append(index.compared)
    assert comparison_counts[1] < 2 * comparison_counts[0]


def test_pattern_search_finds_neighbours_across_regions(spark):
    history = load_table(spark, sample_data_dir("sf0.01"), "candle_history")
    single_region_df, multi_region_df = (
        find_similar_patterns(history, region_patterns=size) for size in (10**6, 200)
    )
    assert_rows_equal(
        multi_region_df.select("asset_id", "rank_no", "distance"),
        rows(single_region_df, "asset_id", "rank_no", "distance"),
    )


def test_pattern_search_finds_exact_nearest_neighbours(spark, tables):
    statement = f"""
        select asset_id, candle_ts, list(r) over ten as returns from {sql.MINUTE_RETURNS}
        window ten as (partition by asset_id, epoch_us(candle_ts) % 60000000 order by candle_ts
                       range interval 9 minute preceding)
        qualify len(returns) = 10
    """
    patterns = {
        (asset, end_ts): np.array(returns)
        for asset, end_ts, returns in rows(run_duckdb_sql(tables, statement))
    }
    latest_ts_by_asset = dict(sorted(patterns))
    matches_by_asset = (
        as_pandas(assets.similar_price_patterns(spark, tables))
        .sort_values("rank_no")
        .groupby("asset_id")
    )
    assert set(matches_by_asset.groups) == set(latest_ts_by_asset)
    for asset, matches in matches_by_asset:
        query, cutoff_ts = patterns[
            asset, latest_ts_by_asset[asset]
        ], latest_ts_by_asset[asset] - pd.Timedelta(minutes=10)
        distances = {
            key: np.linalg.norm(candidate - query)
            for key, candidate in patterns.items()
            if key[1] <= cutoff_ts
        }
        keys = list(zip(matches["match_asset_id"], matches["match_ts"]))
        assert list(matches["rank_no"]) == list(range(1, len(set(keys)) + 1))
        np.testing.assert_allclose(
            matches["distance"], [distances[key] for key in keys], rtol=1e-9
        )
        np.testing.assert_allclose(
            matches["distance"], sorted(distances.values())[:5], rtol=1e-9
        )


def test_pattern_search_returns_all_candidates_for_short_history(spark):
    records = [
        {
            "row_id": minute,
            "asset_id": "A",
            "candle_ts": ts_at(60 * minute),
            "close_price": 1.0 + minute**2,
        }
        for minute in range(22)
    ]
    matches = find_similar_patterns(make_df(spark, "candle_history", records))
    assert rows(matches, "rank_no", "match_ts") == [(1, ts_at(660)), (2, ts_at(600))]
