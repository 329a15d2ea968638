"""Predict the data provider's ``target`` label, the log return over the 15 minutes after a candle."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    isnotnull,
    lit,
    map_from_arrays,
)

from tickbars.functions.numbers import finite
from tickbars.functions.times import MINUTE
from tickbars.operators.returns import CANDLE_KEY, compute_candle_returns
from tickbars.scratch import materialize

LABEL_HORIZON_S = 15 * MINUTE

# Model features: the asset's own returns over these horizons, shortest first.
MOMENTUM_HORIZONS = {
    f"return_{minutes}m": minutes * MINUTE for minutes in (1, 3, 5, 10, 15, 30)
}
BASELINE_FEATURE = "return_5m"

# A larger move within half an hour is most likely a bad print and would skew a least-squares fit.
_MAX_ABS_RETURN = 0.2


def forecast_target(
    history: DataFrame, score_from: datetime, model_dir: str
) -> DataFrame:
    """Train and save a model on earlier candles, then score every clean candle from ``score_from`` onward.

    Training data ends one label horizon before ``score_from`` to prevent label leakage from the scoring period.
    ``model_dir`` must be new. The ``weights`` and the ``holdout`` metrics of the model and baseline are written to it.
    """
    examples = materialize(build_momentum_features(history), "examples")
    train_df = examples.filter(
        col("candle_ts") < score_from - timedelta(seconds=LABEL_HORIZON_S)
    )
    fit_momentum_model(train_df).write.parquet(f"{model_dir}/weights")

    prediction = load_momentum_model(history.sparkSession, f"{model_dir}/weights")
    scored = examples.filter(col("candle_ts") >= score_from).withColumn(
        "prediction", prediction
    )
    compute_holdout_metrics(scored).write.parquet(f"{model_dir}/holdout")
    return scored.select(*CANDLE_KEY, "target", "prediction")


def build_momentum_features(history: DataFrame) -> DataFrame:
    """Return clean candles with their finite ``target``, the ``baseline`` forecast and the momentum features.

    A missing return falls back to the next shorter horizon. No feature depends on a later candle or on a label.
    """
    names = list(MOMENTUM_HORIZONS)
    features = [
        f"{_clipped_return_sql(', '.join([*names[index::-1], '0d']))} as {name}"
        for index, name in enumerate(names)
    ]
    returns = compute_candle_returns(
        history, MOMENTUM_HORIZONS, extra=["target"]
    ).withColumn("target", finite("target"))
    return returns.selectExpr(
        *CANDLE_KEY,
        "target",
        f"coalesce({BASELINE_FEATURE}, 0d) as baseline",
        *features,
    )


def fit_momentum_model(examples: DataFrame) -> DataFrame:
    """Fit a linear model across all assets and return one ``weight`` per ``feature``, all zero without labels."""
    labelled = examples.filter(isnotnull("target")).select(
        array_to_vector(array(*MOMENTUM_HORIZONS)).alias("features"),
        expr(f"{_clipped_return_sql('target')} as label"),
    )
    weights = [0.0] * len(MOMENTUM_HORIZONS)
    if not labelled.isEmpty():
        # No intercept: drift estimated from a few days does not predict future drift.
        model = LinearRegression(solver="normal", fitIntercept=False).fit(labelled)
        # Round for reproducibility: the last digits depend on task completion order.
        weights = model.coefficients.toArray().round(8).tolist()
    weight_map = map_from_arrays(lit(list(MOMENTUM_HORIZONS)), lit(weights))
    return examples.sparkSession.range(1, numPartitions=1).select(
        explode(weight_map).alias("feature", "weight")
    )


def load_momentum_model(spark: SparkSession, path: str) -> Column:
    """Load saved weights as a prediction expression over the output of :func:`build_momentum_features`."""
    weights = sorted(
        spark.read.schema("feature string, weight double").parquet(path).collect()
    )
    return sum((col(feature) * weight for feature, weight in weights), lit(0.0))


def compute_holdout_metrics(scored: DataFrame) -> DataFrame:
    """Return one row with the model's and baseline's label correlation, and the MSE of the model and of predicting 0."""

    def correlation_sql(name: str) -> str:
        return f"try_divide(covar_pop({name}, target), stddev_pop({name}) * stddev_pop(target))"

    return scored.filter(isnotnull("target")).selectExpr(
        "count(*) as labelled_count",
        f"{correlation_sql('prediction')} as model_correlation",
        f"{correlation_sql('baseline')} as baseline_correlation",
        "avg(pow(prediction - target, 2)) as model_mse",
        "avg(pow(target, 2)) as zero_mse",
    )


def _clipped_return_sql(candidates: str) -> str:
    return f"least(greatest(coalesce({candidates}), -{_MAX_ABS_RETURN}d), {_MAX_ABS_RETURN}d)"
