"""Classify candles into calm and turbulent regimes from recent volatility and volume.

The regimes are a two-component Gaussian mixture over log volatility. Volume contributes to the log odds only to
the extent that it differs between the components; clustering on it would separate night from day instead. The
model is fitted on a density grid, so it needs one pass over the data regardless of the iteration count, and is
applied as a logistic column expression.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    exp,
    expr,
    log,
    sqrt,
    struct,
    try_divide,
    when,
)

from tickbars.functions.numbers import positive_or_null
from tickbars.functions.times import MINUTE, utc_hour_of_day
from tickbars.models.density import build_density_grid
from tickbars.operators.indicators import asset_timeline
from tickbars.operators.ordered import with_trailing_window
from tickbars.operators.returns import CANDLE_KEY, compute_candle_returns
from tickbars.scratch import materialize

# Fraction of the asset's mean volatility added before taking the log, so flat periods stay bounded.
_VOLATILITY_FLOOR = 0.1
# Below this volatility ratio or this calm-regime weight, the fit is treated as a single regime with a tail.
_LEAST_CONTRAST, _LEAST_CALM_SHARE = 1.4, 0.1
_RIDGE = 1e-3
_CONVERGENCE_TOLERANCE = 1e-4
_MAX_ITERATIONS = 500


def label_volatility_regimes(history: DataFrame, window_size: int = 15) -> DataFrame:
    """Label every clean candle ``calm`` or ``turbulent`` based on a trailing window that ends at the candle.

    ``volatility`` is the root mean square return of the last ``window_size`` candles. Volatility is normalized per
    asset, and volume per asset and hour of day, so one model serves all assets. Mostly flat windows, such as those
    from a stale feed, are excluded from the fit, and completely flat windows are labelled calm.
    """
    features = _build_features(history, window_size)
    (slope_x, slope_y), intercept = _fit_log_odds(
        *build_density_grid(features.filter("moving")), window_size
    )
    linear_score = col("x") * float(slope_x) + col("y") * float(slope_y) + intercept
    log_odds = when(col("volatility") > 0, linear_score).otherwise(-math.inf)
    return features.select(
        *CANDLE_KEY,
        when(log_odds > 0, "turbulent").otherwise("calm").alias("regime"),
        (1 / (1 + exp(-log_odds))).alias("turbulent_probability"),
        "volatility",
        exp("y").alias("relative_volume"),
    )


def _build_features(history: DataFrame, window_size: int) -> DataFrame:
    def rolling_aggregates(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(1 - window_size, 0)
        return {
            "volatility": sqrt(avg("minute.square").over(frame)),
            "moving": 2 * count_if(col("minute.square") > 0).over(frame) >= window_size,
            "log_volume": avg("minute.log_volume").over(frame),
        }

    minute = struct(
        F.pow("log_return", 2).alias("square"),
        log(positive_or_null("volume")).alias("log_volume"),
    )
    minutes = compute_candle_returns(
        history, {"log_return": MINUTE}, ["volume"]
    ).select(*CANDLE_KEY, minute.alias("minute"))
    smoothed = materialize(
        with_trailing_window(
            minutes, asset_timeline(), "minute", window_size, rolling_aggregates
        ).drop("minute"),
        "regimes",
    )
    with_hour = smoothed.withColumn("hour_of_day", utc_hour_of_day("candle_ts"))
    asset_window = Window.partitionBy("asset_id")
    baselines = (
        with_hour.groupBy("asset_id", "hour_of_day")
        .agg(
            expr("sum(volatility) filter (where moving) as total"),
            count_if("moving").alias("count"),
            avg("log_volume").alias("usual_log_volume"),
        )
        .withColumn(
            "usual_volatility",
            try_divide(
                F.sum("total").over(asset_window), F.sum("count").over(asset_window)
            ),
        )
    )
    return with_hour.join(
        materialize(baselines, "norms"), ["asset_id", "hour_of_day"]
    ).selectExpr(
        *CANDLE_KEY,
        "volatility",
        "moving",
        f"coalesce(ln(try_divide(volatility, usual_volatility) + {_VOLATILITY_FLOOR}d), 0d) as x",
        "coalesce(log_volume - usual_log_volume, 0d) as y",
    )


def _fit_log_odds(
    cells: np.ndarray, weights: np.ndarray, window_size: int
) -> tuple[np.ndarray, float]:
    """Fit the mixture by expectation-maximization and return the slopes and intercept of the turbulent log odds.

    The within-regime variance of log volatility is fixed at the sampling variance for ``window_size`` normal
    returns. Estimating it as well would let one wide component absorb the other.
    """
    if len(cells) < 2 or np.ptp(cells[:, 0]) < _RIDGE:
        return np.zeros(2), -math.inf
    weights = weights / weights.sum()
    turbulent_prob = (cells[:, 0] > weights @ cells[:, 0]).astype(float)
    for _ in range(_MAX_ITERATIONS):
        responsibilities = (
            np.stack([1 - turbulent_prob, turbulent_prob]).clip(min=1e-12) * weights
        )
        mixture_weights = responsibilities.sum(axis=1)
        means = responsibilities @ cells / mixture_weights[:, None]
        variances = (
            1 / (2 * window_size),
            weights @ cells[:, 1] ** 2 - mixture_weights @ means[:, 1] ** 2 + _RIDGE,
        )
        slopes = (means[1] - means[0]) / variances
        midpoints = means.mean(axis=0)
        prior_log_odds = math.log(mixture_weights[1] / mixture_weights[0])
        previous_prob = turbulent_prob
        turbulent_prob = (
            1 + np.tanh((prior_log_odds + slopes[0] * (cells[:, 0] - midpoints[0])) / 2)
        ) / 2
        if np.abs(turbulent_prob - previous_prob).max() < _CONVERGENCE_TOLERANCE:
            break
    if (
        means[1, 0] - means[0, 0] < math.log(_LEAST_CONTRAST)
        or mixture_weights[0] < _LEAST_CALM_SHARE
    ):
        return np.zeros(2), -math.inf
    return slopes, float(prior_log_odds - slopes @ midpoints)
