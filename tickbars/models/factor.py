"""The dominant common factor of asset returns: the leading eigenvector of their correlation matrix.

The solver is matrix-free. With X the scaled returns, the matrix is applied to a block of vectors as X'(Xv), which
takes two joins and two aggregations. The vectors are held in a DataFrame with one row per asset and form a block
Krylov basis with thick restarts (Wu and Simon, 2000). Only the basis's small Gram matrix is collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, count, expr, lit, xxhash64

from tickbars.operators.joins import join_summary
from tickbars.scratch import materialize

# Number of vectors added to the basis per iteration, and number of Ritz vectors retained at each restart.
_BLOCK, _KEPT = 16, 48
# Convergence tolerances for the residual (relative to the eigenvalue) and the loadings. Meeting either is enough.
_RESIDUAL, _ACCURACY = 1e-11, 1e-10


def fit_market_factor(returns: DataFrame, min_returns: int = 30) -> DataFrame:
    """Return each asset's ``loading`` on the first principal component, and the ``explained_share`` of variance.

    Assets need at least ``min_returns`` returns and non-zero variance. Missing returns are imputed with the asset's
    mean. The loadings have unit norm and a non-negative sum. If the leading eigenvalue is repeated,
    any one of its eigenvectors may be returned.
    """
    returns = materialize(returns, "returns")
    asset_stats = returns.groupBy("asset_id").agg(
        count("*").alias("return_count"),
        avg("log_return").alias("mean"),
        expr("sqrt(var_pop(log_return) * count(*)) as length"),
        expr("min(log_return) < max(log_return) as varies"),
    )
    assets = materialize(
        asset_stats.filter(f"varies and return_count >= {min_returns:d}"), "assets"
    )
    asset_count = assets.count()
    if not asset_count:
        return assets.selectExpr("asset_id", "0d as loading", "0d as explained_share")

    scaled = returns.join(assets, "asset_id").selectExpr(
        "asset_id", "candle_ts", "(log_return - mean) / length as x"
    )
    initial_block = array(
        lit(1.0), *(xxhash64("asset_id", lit(i)) / 2.0**63 for i in range(1, _BLOCK))
    )
    empty = array().cast("array<double>")
    vectors = assets.select(
        "asset_id",
        empty.alias("basis"),
        empty.alias("images"),
        initial_block.alias("new"),
    )
    while True:
        extended = materialize(_extend_basis(scaled, vectors), "krylov-basis")
        ritz_values, coefficients = _compute_ritz_pairs(extended)
        vectors = _restart_basis(extended, ritz_values, coefficients)
        first_residual, second_residual, loading_sum = vectors.selectExpr(
            "sqrt(sum(new[0] * new[0]))", "sqrt(sum(new[1] * new[1]))", "sum(basis[0])"
        ).first()
        eigengap = (
            ritz_values[0] - ritz_values[1] - second_residual
            if len(ritz_values) > 1
            else 0.0
        )
        if not first_residual > max(_RESIDUAL * ritz_values[0], _ACCURACY * eigengap):
            loading = (col("basis")[0] * math.copysign(1, loading_sum)).alias("loading")
            return vectors.select(
                "asset_id",
                loading,
                lit(ritz_values[0].item() / asset_count).alias("explained_share"),
            )


def _extend_basis(scaled: DataFrame, vectors: DataFrame) -> DataFrame:
    """Append the ``new`` vectors to ``basis``, and their products with the correlation matrix to ``images``."""

    def weighted_sums(column: str) -> Column:
        return expr(
            f"array({', '.join(f'sum(x * {column}[{i}])' for i in range(_BLOCK))})"
        )

    # Materialize the vectors so Spark knows their size and can decide whether to broadcast them.
    weighted = scaled.join(
        materialize(vectors.select("asset_id", "new"), "new-vectors"), "asset_id"
    )
    scores = weighted.groupBy("candle_ts").agg(weighted_sums("new").alias("scores"))
    images = (
        join_summary(scaled, scores, ["candle_ts"])
        .groupBy("asset_id")
        .agg(weighted_sums("scores").alias("more"))
    )
    return vectors.join(images, "asset_id").selectExpr(
        "asset_id", "basis || new as basis", "images || more as images"
    )


def _compute_ritz_pairs(extended: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the leading Ritz values in descending order, and the basis coefficients of their Ritz vectors."""

    def compute_partial_products(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            basis = _to_matrix(batch["basis"])
            entries = (basis.T @ np.stack([basis, _to_matrix(batch["images"])])).ravel()
            yield pa.record_batch({"cell": np.arange(len(entries)), "product": entries})

    sums = (
        extended.mapInArrow(compute_partial_products, "cell long, product double")
        .groupBy("cell")
        .sum("product")
        .toArrow()
    )
    basis_size = math.isqrt(len(sums) // 2)
    gram, projected = (
        sums.sort_by("cell")[1].to_numpy().reshape(2, basis_size, basis_size)
    )
    norms = np.sqrt(np.diag(gram)).clip(min=1e-150)
    gram_eigvals, gram_eigvecs = np.linalg.eigh(gram / np.outer(norms, norms))
    independent = gram_eigvals > 1e-6
    orthonormal = (
        gram_eigvecs[:, independent]
        / np.sqrt(gram_eigvals[independent])
        / norms[:, None]
    )
    ritz_values, rotations = np.linalg.eigh(
        orthonormal.T @ (projected + projected.T) @ orthonormal / 2
    )
    return ritz_values[::-1][:_KEPT], (orthonormal @ rotations[:, ::-1])[:, :_KEPT]


def _restart_basis(
    extended: DataFrame, ritz_values: np.ndarray, coefficients: np.ndarray
) -> DataFrame:
    """Restart with the Ritz vectors as ``basis`` and the residuals of the leading ones as the ``new`` vectors."""

    def restart(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            basis = _to_matrix(batch["basis"]) @ coefficients
            images = _to_matrix(batch["images"]) @ coefficients
            residuals = (images - basis * ritz_values) @ np.eye(
                len(ritz_values), _BLOCK
            )
            columns = {
                "basis": list(basis),
                "images": list(images),
                "new": list(residuals),
            }
            yield pa.record_batch({"asset_id": batch["asset_id"], **columns})

    return extended.mapInArrow(
        restart,
        "asset_id string, basis array<double>, images array<double>, new array<double>",
    )


def _to_matrix(list_array: pa.ListArray) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)
