"""Multivariate anomaly detection for candles, based on price, range, volume and trade count.

Features are standardized per asset and share one covariance matrix. The score is the Mahalanobis distance,
so high volume with a wide range and many trades is normal, while the same volume in a few trades
at a flat price is anomalous, as is a large price jump from the previous candle.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, sqrt, struct, when

from tickbars.functions.numbers import positive_or_null
from tickbars.operators.indicators import asset_timeline
from tickbars.operators.joins import join_summary
from tickbars.operators.ordered import latest, with_preceding_aggregates
from tickbars.operators.returns import (
    CANDLE_KEY,
    deduplicate_candles,
    filter_valid_candles,
)
from tickbars.schemas import CANDLE_MEASURES
from tickbars.scratch import materialize

# A feature is null if an input is missing or invalid. Square root and log transforms compress the heavy tails.
FEATURES = {
    "price_move": "sqrt(abs(ln(close_price) - ln(open_price)))",
    "price_jump": "sqrt(abs(ln(close_price) - ln(previous_close)) / sqrt(minutes_passed))",
    "price_range": "if(high_price >= low_price, sqrt(ln(high_price) - ln(low_price)), null)",
    "vwap_gap": "if(vwap < low_price or vwap > high_price, null, sqrt(abs(ln(vwap) - ln(close_price))))",
    "volume": "ln(volume)",
    "trade_count": "ln(trade_count)",
}

# With six independent normal features, about 1 in 3,000 candles exceeds this distance.
THRESHOLD = 5.0
_RIDGE = 0.01
_SIZE_COLUMNS = ("volume", "trade_count")


def score_candle_anomalies(
    history: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each valid candle's ``score``, whether it reaches ``threshold``, and its most anomalous feature.

    ``main_feature`` is the feature least well predicted by the others. Each of the ``unusable_features`` indicates
    a feed error and adds ``threshold**2`` to the squared score. The covariance is fitted twice, the second time
    excluding the outliers found by the first fit.
    """
    standardized = _standardize_features(history)
    complete_cases = standardized.filter("unusable_features = 0")
    initial_precision = _fit_precision_matrix(complete_cases)
    precision = _fit_precision_matrix(
        complete_cases.filter(
            _squared_mahalanobis_distance(initial_precision) <= threshold**2
        )
    )

    score = sqrt(
        _squared_mahalanobis_distance(precision)
        + col("unusable_features") * threshold**2
    )
    residual_weights = precision / np.sqrt(np.diag(precision))[:, None]
    residuals_sql = ", ".join(
        f"struct(abs({_linear_combination_sql(row)}) as surprise, '{name}' as name)"
        for name, row in zip(FEATURES, residual_weights)
    )
    return standardized.withColumn("score", score).select(
        *CANDLE_KEY,
        "score",
        (col("score") >= threshold).alias("is_anomaly"),
        F.expr(
            f"coalesce(first_unusable, greatest({residuals_sql}).name) as main_feature"
        ),
        "unusable_features",
    )


def _prepare_inputs(history: DataFrame) -> DataFrame:
    """Deduplicate candles, set invalid values to null, and add the previous close (the open for the first candle).

    A minute without trades is valid: its zero volume, trade count and range are imputed with the asset's smallest
    positive values, and a missing vwap defaults to the close.
    """
    measures = [name for name in CANDLE_MEASURES if name != "close_price"]
    high_low_ratio = positive_or_null("high_price") / positive_or_null("low_price")
    minimums = (
        filter_valid_candles(history)
        .groupBy("asset_id")
        .agg(
            *(
                coalesce(F.min(positive_or_null(name)), lit(1.0)).alias(f"least_{name}")
                for name in _SIZE_COLUMNS
            ),
            coalesce(F.min(when(high_low_ratio > 1, high_low_ratio)), lit(1.0)).alias(
                "least_span"
            ),
        )
    )
    previous = latest(struct("candle_ts", "close_price"))
    candles = with_preceding_aggregates(
        deduplicate_candles(history, measures), asset_timeline(), previous=previous
    )
    inputs = {name: positive_or_null(name) for name in measures}
    inputs |= {
        name: when(col(name) == 0, col(f"least_{name}")).otherwise(inputs[name])
        for name in _SIZE_COLUMNS
    }
    inputs["high_price"] *= F.expr(
        "if(volume = 0 and high_price = low_price, least_span, 1)"
    )
    inputs["vwap"] = coalesce(
        inputs["vwap"], F.expr("if(volume = 0, close_price, null)")
    )
    inputs["previous_close"] = coalesce(
        "previous.close_price", positive_or_null("open_price"), "close_price"
    )
    inputs["minutes_passed"] = F.expr(
        "greatest((unix_seconds(candle_ts) - unix_seconds(previous.candle_ts)) / 60, 1)"
    )
    return join_summary(candles, minimums, ["asset_id"]).withColumns(inputs)


def _standardize_features(history: DataFrame) -> DataFrame:
    """Convert each feature to a per-asset z-score, using 0 where the feature is null."""
    feature_exprs = [f"{expr} as {name}" for name, expr in FEATURES.items()]
    features = materialize(
        _prepare_inputs(history).selectExpr(*CANDLE_KEY, *feature_exprs), "features"
    )
    asset_stats = features.groupBy("asset_id").agg(
        *(
            F.expr(
                f"struct(avg({name}) as mean, stddev_pop({name}) as spread) as usual_{name}"
            )
            for name in FEATURES
        )
    )
    # Materialize the statistics so all three passes reuse them and Spark can use their size to choose a broadcast join.
    return features.join(materialize(asset_stats, "norms"), "asset_id").selectExpr(
        *CANDLE_KEY,
        *(
            f"coalesce(try_divide({name} - usual_{name}.mean, usual_{name}.spread), 0d) as {name}"
            for name in FEATURES
        ),
        " + ".join(f"int({name} is null)" for name in FEATURES)
        + " as unusable_features",
        "case "
        + " ".join(f"when {name} is null then '{name}'" for name in FEATURES)
        + " end as first_unusable",
    )


def _fit_precision_matrix(standardized: DataFrame) -> np.ndarray:
    """Return the regularized inverse covariance of the features, assuming independence if there are no rows."""
    covariance_exprs = [
        f"coalesce(avg({a} * {b}), {float(a == b)}d)"
        for a in FEATURES
        for b in FEATURES
    ]
    covariance = np.array(standardized.selectExpr(*covariance_exprs).first()).reshape(
        len(FEATURES), -1
    )
    return np.linalg.inv(covariance + _RIDGE * np.eye(len(FEATURES)))


def _linear_combination_sql(weights: np.ndarray) -> str:
    return " + ".join(
        f"{weight!r}d * {name}" for name, weight in zip(FEATURES, weights.tolist())
    )


def _squared_mahalanobis_distance(precision: np.ndarray) -> Column:
    terms = " + ".join(
        f"{name} * ({_linear_combination_sql(row)})"
        for name, row in zip(FEATURES, precision)
    )
    return F.expr(f"greatest({terms}, 0d)")
