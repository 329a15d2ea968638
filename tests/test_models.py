"""Test the models against brute-force fits, held-out data and synthetic data with known effects."""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, when

from tests.support import (
    as_pandas,
    assert_rows_equal,
    ts_at,
    sample_data_dir,
    make_df,
    rows,
    run_duckdb_sql,
)
from tickbars.models import (
    anomalies,
    clusters,
    factor,
    garch,
    regimes,
    target,
    volume,
    walk_forward,
)
from tickbars.plans import learning
from tickbars.plans import sql_parts as sql
from tickbars.sources.tables import load_table


def make_returns_df(spark, returns_by_asset: dict[str, np.ndarray]):
    records = [
        (asset, ts_at(60 * i), float(r))
        for asset, returns in returns_by_asset.items()
        for i, r in enumerate(returns)
    ]
    return make_df(
        spark, "asset_id string, candle_ts timestamp, log_return double", records
    )


def make_history_df(spark, candles: pd.DataFrame):
    history = candles.assign(
        row_id=candles.index,
        asset_id="A",
        candle_ts=[ts_at(60 * i) for i in candles.index],
    )
    return make_df(spark, "candle_history", history.to_dict("records"))


def test_market_factor_is_leading_eigenvector(spark, tables):
    wide = (
        run_duckdb_sql(tables, f"from {sql.MINUTE_RETURNS}")
        .to_pandas()
        .pivot(index="candle_ts", columns="asset_id")["r"]
    )
    wide = wide.loc[:, (wide.count() >= 30) & (wide.nunique() > 1)]
    centred = (wide - wide.mean()).fillna(0)
    _, singular_values, components = np.linalg.svd(
        centred / np.sqrt((centred**2).sum()), full_matrices=False
    )
    loadings = components[0] * np.sign(components[0].sum())
    expected = [
        (asset, loading, singular_values[0] ** 2 / len(loadings))
        for asset, loading in zip(wide, loadings)
    ]
    assert_rows_equal(learning.market_factor(spark, tables), expected, abs_tol=1e-9)


def assert_leading_eigenvector(spark, returns: np.ndarray, only_one: bool = True):
    actual = rows(
        factor.fit_market_factor(
            make_returns_df(
                spark,
                {f"{i:04d}": asset_returns for i, asset_returns in enumerate(returns)},
            )
        )
    )
    loadings = np.array([row[1] for row in actual])
    corr_matrix = np.corrcoef(returns)
    eigenvalues, eigenvectors = np.linalg.eigh(corr_matrix)
    assert (np.linalg.norm(loadings), actual[0][2] * len(returns)) == pytest.approx(
        (1, eigenvalues[-1]), rel=1e-9
    )
    np.testing.assert_allclose(
        corr_matrix @ loadings, eigenvalues[-1] * loadings, atol=1e-7
    )
    if only_one:
        np.testing.assert_allclose(
            loadings,
            eigenvectors[:, -1] * np.sign(eigenvectors[:, -1].sum()),
            atol=1e-7,
        )
    return eigenvalues[-1] / eigenvalues[-2] - 1


def test_market_factor_converges_with_many_assets_and_small_eigengap(spark):
    rng = np.random.default_rng(0)
    _, *basis = np.linalg.qr(np.column_stack([np.ones(90), rng.normal(size=(90, 89))]))[
        0
    ].T
    noise = rng.normal(0, 0.1, (1_601, 87)) @ basis[2:]
    assert (
        assert_leading_eigenvector(spark, np.array(basis)[np.arange(1_601) % 2] + noise)
        < 0.005
    )


def test_market_factor_handles_tied_leading_eigenvalues(spark):
    angles = np.arange(32) * np.pi / 2
    assert (
        assert_leading_eigenvector(
            spark, np.array([np.sin(angles), np.cos(angles)] * 3), only_one=False
        )
        < 1e-12
    )


def reference_garch_recursion(returns, omega, alpha, beta):
    """Return the log-likelihood and next variance from the sequential GARCH recursion. The parameters may be arrays."""
    variance = np.mean(returns**2) + 0 * omega
    log_likelihood = 0.0
    for r in returns:
        log_likelihood = log_likelihood - 0.5 * (
            np.log(2 * np.pi * variance) + r * r / variance
        )
        variance = omega + alpha * r * r + beta * variance
    return log_likelihood, variance


def search_max_garch_likelihood(returns):
    """Return the highest log-likelihood found by a random search that narrows around the best candidate."""
    rng, search_scale = np.random.default_rng(0), 4.0
    best = np.array([-2.0, 0.0, 0.0])
    for _ in range(8):
        candidates = np.vstack([best, best + rng.normal(0, search_scale, (3_000, 3))])
        persistence = 0.999 / (1 + np.exp(-candidates[:, 1]))
        alpha_share = 1 / (1 + np.exp(-candidates[:, 2]))
        omega = np.exp(candidates[:, 0]) * np.mean(returns**2)
        log_likelihoods, _ = reference_garch_recursion(
            returns, omega, persistence * alpha_share, persistence * (1 - alpha_share)
        )
        best = candidates[log_likelihoods.argmax()]
        search_scale = search_scale / 2
    return log_likelihoods.max()


def assert_good_garch_fits(fits, returns_by_asset):
    assert [fit[0] for fit in fits] == sorted(
        asset for asset, r in returns_by_asset.items() if len(r) >= 50 and r.any()
    )
    for (
        asset,
        return_count,
        omega,
        alpha,
        beta,
        log_likelihood,
        next_volatility,
    ) in fits:
        returns = returns_by_asset[asset]
        assert return_count == len(returns)
        assert omega > 0 and alpha >= 0 and beta >= 0 and alpha + beta <= 0.999
        assert (log_likelihood, next_volatility**2) == pytest.approx(
            reference_garch_recursion(returns, omega, alpha, beta), rel=1e-9
        )
        assert (
            search_max_garch_likelihood(returns) - log_likelihood
        ) / return_count < 0.005, asset


def test_garch_likelihood_matches_brute_force_search(spark, tables):
    returns = run_duckdb_sql(
        tables, f"from {sql.MINUTE_RETURNS} order by candle_ts"
    ).to_pandas()
    returns_by_asset = {
        asset: group.to_numpy() for asset, group in returns.groupby("asset_id")["r"]
    }
    assert_good_garch_fits(
        rows(learning.garch_volatility(spark, tables)), returns_by_asset
    )


def test_garch_fits_edge_case_series_spanning_many_slices(spark):
    rng = np.random.default_rng(5)
    steps = np.arange(600)
    scales = {
        "steady": np.ones(600),
        "bursts": np.where(steps % 200 < 30, 10, 1),
        "one bad print": np.where(np.isin(steps, [300, 301]), 3_000, 1),
        "bad first print": np.where(steps == 0, 3_000, 1),
        "fading": 0.99**steps,
        "growing": 1.01**steps,
        "mostly flat": rng.random(600) < 0.2,
        "heavy tails": rng.standard_cauchy(600),
        "just enough": np.ones(50),
        "too short": np.ones(49),
        "all zero": np.zeros(80),
    }
    returns_by_asset = {
        name: scale * rng.normal(0, 0.001, len(scale)) for name, scale in scales.items()
    }
    assert_good_garch_fits(
        rows(
            garch.fit_garch_volatility(
                make_returns_df(spark, returns_by_asset), slice_s=5_000
            )
        ),
        returns_by_asset,
    )


def test_garch_finds_narrow_likelihood_peak_caused_by_early_outlier(spark):
    returns_by_asset = {}
    for seed, outlier_index in product(range(3), (10, 15, 20)):
        returns = returns_by_asset[f"{seed} {outlier_index}"] = np.random.default_rng(
            seed
        ).normal(0, 1e-3, 300)
        returns[outlier_index : outlier_index + 2] += np.log([100, 0.01])
    assert_good_garch_fits(
        rows(garch.fit_garch_volatility(make_returns_df(spark, returns_by_asset))),
        returns_by_asset,
    )


def test_clustering_converges_to_near_optimal_cost(spark, tables):
    actual = as_pandas(learning.asset_clusters(spark, tables))
    log_features = np.log(actual[["volatility", "turnover"]].to_numpy())
    features = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    labels = actual["cluster_no"].to_numpy()
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(4)])
    distances = np.linalg.norm(features[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(labels)), labels]
    assert (assigned_distances - distances.min(axis=1)).max() <= 0.01

    def cluster_cost(mask):
        return (
            ((features[mask] - features[mask].mean(axis=0)) ** 2).sum()
            if any(mask)
            else 0.0
        )

    # Use dynamic programming to find the minimum cost of each asset subset with one cluster, then two, three and four.
    single_cluster_costs = np.array(
        [
            cluster_cost(list(mask))
            for mask in product([False, True], repeat=len(labels))
        ]
    )
    subsets, min_costs = np.arange(len(single_cluster_costs)), single_cluster_costs
    for _ in range(3):
        min_costs = np.array(
            [
                (
                    single_cluster_costs[subsets & subset]
                    + min_costs[subset & ~subsets]
                ).min()
                for subset in subsets
            ]
        )
    assert (assigned_distances**2).sum() <= 1.05 * min_costs[-1]


@pytest.mark.parametrize(
    ("volatilities", "cluster_count"),
    [
        ([0.1] * 5, 1),
        ([0.1, 0.1, 0.1, 0.3], 2),
        ([1.0, 1.000001, 1.000002, 1.000003, 1.000004, 50.0], 4),
    ],
)
def test_cluster_count_is_capped_by_distinct_profiles(
    spark, volatilities, cluster_count
):
    profiles = make_df(
        spark,
        "volatility double, turnover double",
        [(value, 7.0) for value in volatilities],
    )
    assert set(rows(clusters.cluster_assets(profiles), "cluster_no")) == {
        (i,) for i in range(cluster_count)
    }


def test_target_forecast_beats_baseline_without_lookahead(spark, tmp_path):
    history = load_table(spark, sample_data_dir("sf0.1"), "candle_history")
    scored = target.forecast_target(
        history, learning.SCORING_START, f"{tmp_path}/model"
    )
    actual = as_pandas(scored)
    holdout = spark.read.parquet(f"{tmp_path}/model/holdout").first()
    assert np.isfinite(actual["prediction"]).all()
    assert actual["prediction"].corr(actual["target"]) == pytest.approx(
        holdout.model_correlation
    )
    assert holdout.model_correlation > holdout.baseline_correlation
    assert holdout.model_mse < holdout.zero_mse

    before_noon = expr("candle_ts < timestamp '2024-03-04 12:00:00Z'")
    tampered = history.withColumns(
        {
            "target": expr(
                "if(candle_ts < timestamp '2024-03-03 23:45:00Z', target, 0.1d)"
            ),
            "close_price": when(before_noon, col("close_price")).otherwise(1.0),
        }
    )
    rescored = target.forecast_target(
        tampered, learning.SCORING_START, f"{tmp_path}/tampered"
    )
    assert rows(rescored.where(before_noon).drop("target")) == rows(
        scored.where(before_noon).drop("target")
    )


@pytest.mark.parametrize(
    ("price_step", "label"), [(0.0, 0.01), (0.1, 0.0), (0.1, np.nan)]
)
def test_target_forecast_is_zero_for_degenerate_training_data(
    spark, tmp_path, price_step, label
):
    candles = pd.DataFrame(
        {"close_price": 1 + price_step * np.arange(40), "target": label}
    )
    actual = as_pandas(
        target.forecast_target(
            make_history_df(spark, candles), ts_at(1_800), str(tmp_path)
        )
    )
    assert list(actual["prediction"]) == [0.0] * 10


def test_walk_forward_handles_collinear_features(spark):
    # Prices alternate, so the one-minute and five-minute returns are equal.
    is_up = np.arange(1_500) % 2
    candles = pd.DataFrame({"close_price": 1.0 + is_up, "target": 0.5 + 0.25 * is_up})
    actual = rows(
        walk_forward.evaluate_walk_forward(make_history_df(spark, candles)),
        "train_count",
        "test_count",
        "rmse",
    )
    assert_rows_equal(actual, [(1_420, 60, 0.0)], abs_tol=1e-9)


def test_volume_forecast_beats_baseline_without_lookahead(spark):
    data_dir = sample_data_dir("sf0.1")
    baseline_sql = f"""
        select symbol, geomean(volume) as baseline
        from (select symbol, sum(sum_volume) as volume from {sql.POINTS}
              where isfinite(sum_volume) and sum_volume > 0 and point_ts < timestamp '2024-03-05 06:00'
              group by symbol, date_trunc('hour', point_ts))
        group by symbol
    """
    baselines = run_duckdb_sql(data_dir, baseline_sql).to_pandas()
    forecast = learning.volume_forecast(spark, data_dir)
    actual = as_pandas(forecast).merge(baselines)
    assert len(actual) == 24 * len(baselines)
    assert np.isfinite(np.log(actual["forecast_volume"])).all()
    errors = (
        np.log(
            actual[["forecast_volume", "baseline"]].div(actual["actual_volume"], axis=0)
        )
        .abs()
        .mean()
    )
    assert errors["forecast_volume"] < errors["baseline"]

    pre_cutoff_points = load_table(spark, data_dir, "series_points").where(
        col("point_ts") < learning.VOLUME_CUTOFF
    )
    pre_cutoff_forecast = volume.forecast_volume(
        pre_cutoff_points, learning.VOLUME_CUTOFF
    )
    assert_rows_equal(
        pre_cutoff_forecast.drop("actual_volume"), rows(forecast.drop("actual_volume"))
    )


def test_regimes_detect_injected_turbulent_periods(spark):
    rng = np.random.default_rng(1)
    is_turbulent = np.arange(3_000) % 1_000 >= 700
    scale = np.where(is_turbulent, 4.0, 1.0)
    candles = pd.DataFrame(
        {
            "close_price": np.exp(rng.normal(0, 0.001 * scale).cumsum()),
            "volume": rng.lognormal(np.log(scale)),
        }
    )
    actual = as_pandas(
        regimes.label_volatility_regimes(make_history_df(spark, candles))
    ).sort_values("candle_ts")
    assert np.mean((actual["regime"] == "turbulent") == is_turbulent) > 0.95
    assert actual["turbulent_probability"].between(0, 1).all()


def test_regimes_track_volatility_not_daily_volume_seasonality(spark):
    actual = as_pandas(learning.volatility_regimes(spark, sample_data_dir("sf0.01")))
    relative_volatility = actual["volatility"] / actual.groupby("asset_id")[
        "volatility"
    ].transform("mean")
    mean_by_regime = relative_volatility.groupby(actual["regime"]).mean()
    assert mean_by_regime["turbulent"] > 1.4 * mean_by_regime["calm"]
    assert actual["regime"].value_counts(normalize=True).min() > 0.2


def test_constant_prices_are_labelled_calm(spark):
    candles = pd.DataFrame({"close_price": [2.0] * 30})
    assert set(
        rows(
            regimes.label_volatility_regimes(make_history_df(spark, candles)), "regime"
        )
    ) == {("calm",)}


def test_steady_trading_stays_calm_despite_period_of_stale_prices(spark):
    rng = np.random.default_rng(3)
    returns = np.where(np.arange(5_000) // 300 == 7, 0, rng.normal(0, 0.001, 5_000))
    candles = pd.DataFrame(
        {"close_price": np.exp(returns.cumsum()), "volume": rng.lognormal(size=5_000)}
    )
    assert set(
        rows(
            regimes.label_volatility_regimes(make_history_df(spark, candles)), "regime"
        )
    ) == {("calm",)}


def make_normal_candles() -> pd.DataFrame:
    rng = np.random.default_rng(2)
    activity = rng.lognormal(0, 0.5, 2_000)
    half_range = 0.001 * activity * rng.lognormal(0, 0.1, 2_000)
    return pd.DataFrame(
        {
            "open_price": 1.0,
            "high_price": 1 + half_range,
            "low_price": 1 - half_range,
            "close_price": 1 + half_range * rng.uniform(-1, 1, 2_000),
            "vwap": 1.0,
            "volume": activity * rng.lognormal(0, 0.1, 2_000),
            "trade_count": 100 * activity,
        }
    )


def test_anomaly_detection_flags_mispriced_candle_but_not_zero_trade_candle(spark):
    candles = make_normal_candles()
    candles.loc[
        700, ["open_price", "high_price", "low_price", "close_price", "vwap"]
    ] *= 100
    no_trades_index = candles["trade_count"].argmin()
    candles.loc[no_trades_index] = 1.0
    candles.loc[no_trades_index, ["volume", "trade_count", "vwap"]] = 0.0
    scores = as_pandas(
        anomalies.score_candle_anomalies(make_history_df(spark, candles))
    )
    actual = scores.sort_values("candle_ts", ignore_index=True)
    assert list(actual.loc[700, ["is_anomaly", "main_feature"]]) == [True, "price_jump"]
    assert list(actual.loc[no_trades_index, ["is_anomaly", "unusable_features"]]) == [
        False,
        0,
    ]


def test_injected_anomalies_get_highest_scores(spark):
    candles = make_normal_candles()
    # Give the candle with the fewest trades a volume that is normal on its own but anomalous for its trade count.
    inflated_volume_index = int(candles["trade_count"].argmin())
    inverted_range_index = 5
    candles.loc[inflated_volume_index, "volume"] = 2.0
    candles.loc[inverted_range_index, "high_price"] = 0.5

    scores = as_pandas(
        anomalies.score_candle_anomalies(make_history_df(spark, candles))
    )
    actual = scores.sort_values("candle_ts", ignore_index=True)
    assert set(actual["score"].nlargest(2).index) == {
        inflated_volume_index,
        inverted_range_index,
    }
    assert list(
        actual.loc[[inflated_volume_index, inverted_range_index], "main_feature"]
    ) == ["volume", "price_range"]
    assert actual.loc[[inflated_volume_index, inverted_range_index], "is_anomaly"].all()
    assert actual["is_anomaly"].mean() < 0.01
