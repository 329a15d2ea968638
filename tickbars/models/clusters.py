"""K-means clustering of assets into peer groups by volatility and turnover.

K-means needs many restarts to avoid poor local optima. The restarts run on a density grid of bounded size, and
only the best result is then run to convergence over all assets in Spark.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lit, stddev_pop, struct

from tickbars.functions.numbers import is_positive, positive_or_null
from tickbars.functions.times import MINUTE
from tickbars.models.density import build_density_grid
from tickbars.operators.returns import compute_candle_returns
from tickbars.scratch import materialize

_NUM_RESTARTS = 40
_MAX_ITERATIONS_PER_RESTART = 100
# In standard deviations. No asset ends up closer to another cluster's mean than to its own by more than twice this.
_CONVERGENCE_TOLERANCE = 0.002


def build_asset_profiles(history: DataFrame, min_returns: int = 30) -> DataFrame:
    """Compute volatility (RMS log return) and turnover (mean traded value per candle) per asset with enough returns."""
    return (
        compute_candle_returns(history, {"log_return": MINUTE}, extra=["volume"])
        .groupBy("asset_id")
        .agg(
            count("log_return").alias("return_count"),
            expr("sqrt(avg(log_return * log_return)) as volatility"),
            avg(col("close_price") * positive_or_null("volume")).alias("turnover"),
        )
        .filter(
            (col("return_count") >= min_returns)
            & is_positive("volatility")
            & is_positive("turnover")
        )
        .drop("return_count")
    )


def cluster_assets(profiles: DataFrame, k: int = 4, seed: int = 0) -> DataFrame:
    """Add a zero-based ``cluster_no`` by clustering on standardized log ``volatility`` and log ``turnover``.

    Produces ``k`` non-empty clusters, or one per distinct profile if there are fewer, numbered by ascending volatility.
    """
    profiles = materialize(profiles, "profiles")
    logs = {"x": F.log("volatility"), "y": F.log("turnover")}
    moments = profiles.agg(
        *(struct(avg(log), stddev_pop(log)) for log in logs.values())
    ).first()
    points = profiles.withColumns(
        {
            axis: (logs[axis] - mean) / stddev if stddev else lit(0.0)
            for axis, (mean, stddev) in zip(logs, moments)
        }
    )
    cells, weights = build_density_grid(points)
    if not len(cells):
        return profiles.withColumn("cluster_no", lit(0))
    centroids = _run_lloyd_iterations(
        points,
        _select_initial_centroids(cells, weights, k, np.random.default_rng(seed)),
        k,
    )
    return points.withColumn("cluster_no", _nearest_centroid(centroids)).drop(*logs)


def _nearest_centroid(centroids: np.ndarray) -> Column:
    distances = (
        "array("
        + ", ".join(f"hypot(x - {x!r}d, y - {y!r}d)" for x, y in centroids.tolist())
        + ")"
    )
    return expr(f"int(array_position({distances}, array_min({distances})) - 1)")


def _run_lloyd_iterations(
    points: DataFrame, centroids: np.ndarray, k: int
) -> np.ndarray:
    """Run Lloyd's algorithm over all assets. Each iteration collects one row per cluster to the driver."""
    while True:
        centroids = np.array(sorted(centroids.tolist()))
        clusters = sorted(
            points.groupBy(_nearest_centroid(centroids))
            .agg(
                expr("array(avg(x), avg(y)) as mean"),
                expr("min(array(x, y)) as lowest"),
                expr("max(array(x, y)) as highest"),
            )
            .collect()
        )
        means = np.array([cluster.mean for cluster in clusters])
        splittable = next(
            (cluster for cluster in clusters if cluster.lowest != cluster.highest), None
        )
        if len(clusters) < k and splittable:
            other_means = [
                cluster.mean for cluster in clusters if cluster is not splittable
            ]
            centroids = np.array([*other_means, splittable.lowest, splittable.highest])
        elif (
            len(means) == len(centroids)
            and np.linalg.norm(means - centroids, axis=1).max()
            <= _CONVERGENCE_TOLERANCE
        ):
            return centroids
        else:
            centroids = means


def _select_initial_centroids(
    cells: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    fits = [
        _fit_weighted_kmeans(cells, weights, min(k, len(cells)), rng)
        for _ in range(_NUM_RESTARTS)
    ]
    return min(
        fits,
        key=lambda centroids: weights
        @ _squared_distances(cells, centroids).min(axis=1),
    )


def _fit_weighted_kmeans(
    cells: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Fit weighted k-means with k-means++ initialization."""
    centroids = np.empty((0, 2))
    sampling_weights = weights
    for _ in range(k):
        centroids = np.vstack(
            [centroids, rng.choice(cells, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * _squared_distances(cells, centroids).min(axis=1)
    for _ in range(_MAX_ITERATIONS_PER_RESTART):
        labels = _squared_distances(cells, centroids).argmin(axis=1)
        member_weights = (labels == np.unique(labels)[:, None]) * weights
        previous = centroids
        centroids = member_weights @ cells / member_weights.sum(axis=1, keepdims=True)
        if np.array_equal(previous, centroids):
            break
    return centroids


def _squared_distances(cells: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((cells[:, None] - centroids) ** 2).sum(axis=2)
