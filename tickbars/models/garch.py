"""Per-asset GARCH(1,1) fitting that never loads an asset's full history into a single task.

Unrolling the recursion, the variance of the return at zero-based position ``t`` is::

    omega * (1 - beta**t) / (1 - beta)  +  alpha * shocks  +  beta**t * mean_square

where ``shocks`` is the sum of the earlier squared returns, decayed by ``beta``. For a fixed ``beta`` this is
linear in ``omega`` and ``alpha``, and ``shocks`` carries over from one time slice to the next as a single scalar.
The fit therefore takes three passes over time slices of the history:

1. Compute each slice's contribution to ``shocks`` for a grid of betas, and accumulate these into each slice's
   initial state.
2. Build a histogram of ``shocks`` with the sum of squared returns in each bin. It is additive across slices and
   sufficient for optimizing ``omega`` and ``alpha`` for each beta.
3. Compute the exact likelihood and next variance of those candidates, and select the maximum-likelihood fit.

If the likelihood could still peak between two adjacent betas, the passes are repeated for that asset
with a finer grid over that interval.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, struct, unix_micros

from tickbars.functions.times import WEEK, time_bucket_index
from tickbars.operators.ordered import choose_slice_width
from tickbars.scratch import materialize

MAX_PERSISTENCE = 0.999

# Evenly spaced in log odds, so the grid is dense near both ends, where the likelihood changes fastest.
_BETA_GRID = np.array(
    [0.0, *(1 / (1 + np.exp(-np.linspace(-4.5, 6.3, 38)))), MAX_PERSISTENCE]
)
# Histogram bin width in log space. Variances are normalized by the asset's mean squared return.
_BIN_WIDTH = 0.2
_EPSILON = 1e-12
# Optimizer starting points: alpha as a fraction of its upper bound given beta, and level relative to the mean square.
# A single bad tick can put the best level many orders of magnitude below the mean square, in a separate local optimum.
_STARTING_SHARES, _STARTING_LEVELS = np.array(
    [(0.1, 1), (0.9, 1), (0.9, 1e-7), (1e-3, 1e-7), (1e-7, 1e-4)]
).T
# Tolerances in log-likelihood per return: the optimizer stops once a step gains less than the first, and a beta
# interval is refined if it could gain more than the second.
_SETTLED_STEP, _SETTLED_GAP = 2e-6, 1e-3
_GAP_PARTS, _NARROWEST_GAP = 16, 1e-7

_SLICE_KEY = ["asset_id", "slice"]
_SLICE_DDL = "asset_id string, slice bigint"
_FIT_COLUMNS = ("return_count", "omega", "alpha", "beta")
_BIN_SUM_COLUMNS = ("return_count", "squares", "shocks", "settled")


def fit_garch_volatility(
    returns: DataFrame, min_returns: int = 50, slice_s: int = WEEK
) -> DataFrame:
    """Estimate ``omega``, ``alpha`` and ``beta`` per asset by maximum likelihood, and forecast ``next_volatility``.

    Returns are modelled as zero-mean normal and processed in time order, ignoring gaps. The initial variance is the
    mean squared return. Assets with fewer than ``min_returns`` returns, or only zero returns, are excluded.
    """
    squares = materialize(
        returns.selectExpr(
            "asset_id", "candle_ts", "log_return * log_return as square"
        ),
        "squares",
    )
    slice_index = time_bucket_index(
        "candle_ts", choose_slice_width(squares, ["asset_id"], "candle_ts", slice_s)
    )
    sliced = squares.select(
        "asset_id",
        slice_index.alias("slice"),
        unix_micros("candle_ts").alias("time"),
        "square",
    )
    grids = (
        sliced.select("asset_id")
        .distinct()
        .withColumn("betas", lit(_BETA_GRID.tolist()))
    )
    fits = materialize(_fit_beta_grid(sliced, grids, min_returns), "garch-fits")
    while True:
        refined_grids = fits.groupBy("asset_id").applyInPandas(
            _refine_beta_grid, "asset_id string, betas array<double>"
        )
        grids = materialize(refined_grids, "garch-grids")
        if grids.isEmpty():
            break
        refined_fits = _fit_beta_grid(
            sliced.join(grids, "asset_id", "left_semi"), grids, min_returns
        )
        fits = fits.union(materialize(refined_fits, "garch-fits"))
    best = fits.groupBy("asset_id").agg(
        F.max(struct("log_likelihood", *_FIT_COLUMNS, "next_volatility")).alias("best")
    )
    return best.select(
        "asset_id",
        *(
            f"best.{name}"
            for name in (*_FIT_COLUMNS, "log_likelihood", "next_volatility")
        ),
    )


def _fit_beta_grid(sliced: DataFrame, grids: DataFrame, min_returns: int) -> DataFrame:
    """Return the best fit for each of the ``betas`` in each asset's grid."""
    slices = sliced.groupBy(_SLICE_KEY)
    slice_grids = sliced.select(_SLICE_KEY).distinct().join(grids, "asset_id")
    effect_ddl = f"{_SLICE_DDL}, betas array<double>, length bigint, total double, effect array<double>"
    effects = slices.cogroup(
        materialize(slice_grids, "slices").groupBy(_SLICE_KEY)
    ).applyInPandas(_summarize_slice, effect_ddl)
    state_ddl = "betas array<double>, position bigint, inherited array<double>, return_count bigint, mean_square double"
    states = effects.groupBy("asset_id").applyInPandas(
        _propagate_slice_state, f"{_SLICE_DDL}, {state_ddl}"
    )
    states = materialize(
        states.where(f"return_count >= {min_returns:d} and mean_square > 0"), "starts"
    )

    bin_ddl = "asset_id string, beta double, bin bigint, " + ", ".join(
        f"{name} double" for name in _BIN_SUM_COLUMNS
    )
    candidates = (
        slices.cogroup(states.groupBy(_SLICE_KEY))
        .applyInPandas(_build_slice_histogram, bin_ddl)
        .groupBy("asset_id", "beta", "bin")
        .agg(*(expr(f"sum({name}) as {name}") for name in _BIN_SUM_COLUMNS))
        .groupBy("asset_id")
        .applyInPandas(
            _fit_candidate_params,
            "asset_id string, levels array<double>, alphas array<double>",
        )
    )

    fit_ddl = "return_count bigint, omega double, alpha double, beta double, likelihood double, variance double"
    return (
        slices.cogroup(states.join(candidates, "asset_id").groupBy(_SLICE_KEY))
        .applyInPandas(_compute_slice_likelihoods, f"{_SLICE_DDL}, {fit_ddl}")
        .groupBy("asset_id", *_FIT_COLUMNS)
        .agg(
            expr("sum(likelihood) as log_likelihood"),
            expr("sqrt(max_by(variance, slice)) as next_volatility"),
        )
    )


def _refine_beta_grid(key: tuple, fits: pd.DataFrame) -> pd.DataFrame:
    """Return new betas for any grid intervals that could contain a better fit.

    The likelihood is concave near a peak, so within an interval it is bounded by the adjacent intervals' secant lines.
    """
    fits = fits.sort_values("beta")
    betas = fits["beta"].to_numpy()
    likelihood = (fits["log_likelihood"] / fits["return_count"]).to_numpy()
    widths = np.diff(betas)
    slopes = np.diff(likelihood) / np.diff(betas)
    offsets = widths * np.linspace(0, 1, _GAP_PARTS + 1)[1:-1, None]
    left_bound = likelihood[:-1] + np.append(np.inf, slopes[:-1]) * offsets
    right_bound = likelihood[1:] - np.append(slopes[1:], -np.inf) * (widths - offsets)
    max_gain = np.minimum(left_bound, right_bound).max(axis=0) - likelihood.max()
    new_betas = (betas[:-1] + offsets)[
        :, (max_gain > _SETTLED_GAP) & (widths > _NARROWEST_GAP)
    ]
    return pd.DataFrame([(*key, np.sort(new_betas.ravel()))] if new_betas.size else [])


def _sorted_squared_returns(rows: pd.DataFrame) -> np.ndarray:
    return rows["square"].to_numpy()[np.argsort(rows["time"].to_numpy())]


def _decayed_shock_sums(
    squares: np.ndarray, betas: np.ndarray, initial_shocks: np.ndarray
) -> np.ndarray:
    """Return the decayed sum before each return and after the last, with a row per position and a column per beta."""
    sums = np.vstack([initial_shocks, np.repeat(squares[:, None], len(betas), axis=1)])
    stride = 1
    while stride < len(sums):
        sums[stride:] += sums[:-stride] * betas**stride
        stride *= 2
    return sums


def _initial_variance_weights(
    betas: np.ndarray, position: int, length: int
) -> np.ndarray:
    """Return the remaining weight of the initial variance, with a row per position and a column per beta."""
    return betas ** (position + np.arange(length))[:, None]


def _summarize_slice(
    key: tuple, rows: pd.DataFrame, grid: pd.DataFrame
) -> pd.DataFrame:
    squares = _sorted_squared_returns(rows)
    betas = grid["betas"][0]
    return pd.DataFrame(
        [
            (
                *key,
                betas,
                len(squares),
                squares.sum(),
                _decayed_shock_sums(squares, betas, 0 * betas)[-1],
            )
        ]
    )


def _propagate_slice_state(key: tuple, effects: pd.DataFrame) -> pd.DataFrame:
    """Compute the initial state of each of an asset's slices. The input has only one row per slice."""
    betas = effects["betas"][0]
    count = effects["length"].sum()
    mean_square = effects["total"].sum() / count
    states, position, shocks = [], 0, 0 * betas
    for row in effects.sort_values("slice").itertuples():
        states.append((*key, row.slice, betas, position, shocks, count, mean_square))
        position = position + row.length
        shocks = shocks * betas**row.length + row.effect
    return pd.DataFrame(states)


def _build_slice_histogram(rows: pd.DataFrame, starts: pd.DataFrame) -> pd.DataFrame:
    """For each beta, bin the slice's returns by ``shocks`` and by the remaining weight of the initial variance."""
    if starts.empty:
        return pd.DataFrame()
    state = starts.iloc[0]
    squares = _sorted_squared_returns(rows) / state.mean_square
    shocks = _decayed_shock_sums(
        squares, state.betas, state.inherited / state.mean_square
    )[:-1]
    decay = _initial_variance_weights(state.betas, state.position, len(squares))
    level_weight = 1 - decay

    shock_bin = np.floor(np.log(shocks + _EPSILON) / _BIN_WIDTH)
    decay_bin = np.floor(
        np.log((decay + _EPSILON) / (level_weight + _EPSILON)) / (3 * _BIN_WIDTH)
    )
    codes = (shock_bin * 1_000 + decay_bin).astype(np.int64) * len(
        state.betas
    ) + np.arange(len(state.betas))
    bin_indices, unique_codes = pd.factorize(codes.ravel())
    weights = (
        np.ones(codes.size),
        np.repeat(squares, len(state.betas)),
        shocks.ravel(),
        level_weight.ravel(),
    )
    sums = {
        name: np.bincount(bin_indices, weight)
        for name, weight in zip(_BIN_SUM_COLUMNS, weights)
    }
    bins, beta_idx = np.divmod(unique_codes, len(state.betas))
    return pd.DataFrame(
        {"asset_id": state.asset_id, "beta": state.betas[beta_idx], "bin": bins, **sums}
    )


def _fit_candidate_params(key: tuple, bins: pd.DataFrame) -> pd.DataFrame:
    """Optimize ``level = omega / (1 - beta)`` and ``alpha`` for all betas at once.

    Uses the multiplicative updates of Itakura-Saito factorization (Fevotte and Idier, 2011), which keep
    both parameters positive and need no step size.
    """
    bins = bins.sort_values(["beta", "bin"])
    betas, beta_offsets, beta_idx = np.unique(
        bins["beta"], return_index=True, return_inverse=True
    )
    count = bins["return_count"].to_numpy()
    squares = bins["squares"].to_numpy()
    shocks = bins["shocks"].to_numpy() / count
    level_weight = bins["settled"].to_numpy() / count

    def sum_by_beta(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, beta_offsets, axis=1)

    def compute_variances() -> np.ndarray:
        return (
            level[:, beta_idx] * level_weight
            + alpha[:, beta_idx] * shocks
            + (1 - level_weight)
        )

    max_alpha = (MAX_PERSISTENCE - betas) * (1 - _EPSILON)
    alpha = _STARTING_SHARES[:, None] * max_alpha
    level = _STARTING_LEVELS[:, None] * (1 - alpha / (1 - betas))
    cost = np.inf
    while True:
        variance = compute_variances()
        previous_cost = cost
        cost = sum_by_beta(count * np.log(variance) + squares / variance) / (
            2 * sum_by_beta(count[None])
        )
        if not (previous_cost - cost > _SETTLED_STEP).any():
            break
        observed = squares / variance**2
        expected = count / variance
        level = np.maximum(
            level
            * sum_by_beta(level_weight * observed)
            / (sum_by_beta(level_weight * expected) + _EPSILON),
            _EPSILON,
        )
        alpha = np.minimum(
            alpha
            * sum_by_beta(shocks * observed)
            / (sum_by_beta(shocks * expected) + _EPSILON),
            max_alpha,
        )
    best_start = (cost.argmin(axis=0), np.arange(len(betas)))
    return pd.DataFrame([(*key, level[best_start], alpha[best_start])])


def _compute_slice_likelihoods(
    rows: pd.DataFrame, starts: pd.DataFrame
) -> pd.DataFrame:
    """For each candidate, compute the slice's log-likelihood contribution and the variance after its last return."""
    if starts.empty:
        return pd.DataFrame()
    state = starts.iloc[0]
    squares = _sorted_squared_returns(rows)
    shocks = _decayed_shock_sums(squares, state.betas, state.inherited)
    decay = _initial_variance_weights(state.betas, state.position, len(shocks))
    variance = (
        state.mean_square * (state.levels * (1 - decay) + decay) + state.alphas * shocks
    )
    log_densities = -0.5 * (
        np.log(2 * np.pi * variance[:-1]) + squares[:, None] / variance[:-1]
    )
    return pd.DataFrame(
        {
            **state[[*_SLICE_KEY, "return_count"]],
            "omega": state.levels * (1 - state.betas) * state.mean_square,
            "alpha": state.alphas,
            "beta": state.betas,
            "likelihood": log_densities.sum(axis=0),
            "variance": variance[-1],
        }
    )
