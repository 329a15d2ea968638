"""Walk-forward evaluation of a linear model of the ``target`` label, refitted per asset and day on past data only.

The model is a least-squares regression of the label ``y`` on the one-minute return ``a`` and the five-minute
return ``b``. Its sufficient statistics are sums of products, which are aggregated once per asset and day and then
accumulated. All fits therefore share one pass, instead of rereading each example for every later day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, date_add, expr

from tickbars.functions.numbers import is_finite
from tickbars.functions.times import MINUTE, shift_time, utc_date
from tickbars.models.target import LABEL_HORIZON_S
from tickbars.operators.joins import join_summary
from tickbars.operators.returns import compute_candle_returns

_PRODUCT_TERMS = ("aa", "ab", "bb", "ay", "by")
_SUM_TERMS = {
    "n": "1",
    "a": "a",
    "b": "b",
    "y": "y",
    **{name: " * ".join(name) for name in _PRODUCT_TERMS},
}

# Features whose covariance matrix is this close to singular are treated as collinear.
_COLLINEARITY_TOLERANCE = 1e-12


def evaluate_walk_forward(history: DataFrame, min_examples: int = 20) -> DataFrame:
    """Return the RMSE of the model and of predicting 0 for each asset and day with enough earlier examples."""
    examples = (
        compute_candle_returns(
            history, {"a": MINUTE, "b": 5 * MINUTE}, extra=["target"]
        )
        .filter(is_finite("target") & expr("a is not null and b is not null"))
        .withColumns({"trade_date": utc_date("candle_ts"), "y": col("target")})
    )
    coefficients = _solve_least_squares(
        _cumulative_training_sums(examples).filter(col("n") >= min_examples)
    )
    return (
        join_summary(examples, coefficients, ["asset_id", "trade_date"])
        .groupBy("asset_id", "trade_date", "train_count")
        .agg(
            count("*").alias("test_count"),
            expr(
                "sqrt(avg(pow(y - intercept - slope_a * a - slope_b * b, 2))) as rmse"
            ),
            expr("sqrt(avg(y * y)) as baseline_rmse"),
        )
    )


def _cumulative_training_sums(examples: DataFrame) -> DataFrame:
    """For each asset and day with examples, sum over all examples whose label was available at the start of that day."""
    usable_from = date_add(utc_date(shift_time("candle_ts", LABEL_HORIZON_S)), 1)
    daily_sums = examples.groupBy(
        "asset_id", "trade_date", usable_from.alias("usable_from")
    ).agg(*(expr(f"sum({term}) as {name}") for name, term in _SUM_TERMS.items()))
    # Emit two events per row: a lookup on its trade date, and an increment on the day its labels become available.
    events = daily_sums.selectExpr(
        "asset_id",
        *_SUM_TERMS,
        "stack(2, trade_date, false, usable_from, true) as (day, adds)",
    )
    cumulative_window = Window.partitionBy("asset_id").orderBy("day")
    running_sums = events.withColumns(
        {
            name: expr(f"sum(if(adds, {name}, null))").over(cumulative_window)
            for name in _SUM_TERMS
        }
    )
    return (
        running_sums.filter("not adds")
        .selectExpr("asset_id", "day as trade_date", *_SUM_TERMS)
        .distinct()
    )


def _solve_least_squares(sums: DataFrame) -> DataFrame:
    """Solve the normal equations, using the minimum-norm slopes when features are collinear or constant."""
    determinant = "(c_aa * c_bb - c_ab * c_ab)"
    trace = "(c_aa + c_bb)"

    def slope_sql(feature: str, other: str) -> str:
        return f"""case
            when {trace} <= {_COLLINEARITY_TOLERANCE}d * (aa + bb) then 0d
            when {determinant} <= {_COLLINEARITY_TOLERANCE}d * {trace} * {trace} then c_{feature}y / {trace}
            else (c_{feature}y * c_{other}{other} - c_{other}y * c_ab) / {determinant}
        end as slope_{feature}"""

    centred = sums.selectExpr(
        "*", *(f"{x}{y} - {x} * {y} / n as c_{x}{y}" for x, y in _PRODUCT_TERMS)
    )
    return centred.selectExpr("*", slope_sql("a", "b"), slope_sql("b", "a")).selectExpr(
        "asset_id",
        "trade_date",
        "n as train_count",
        "slope_a",
        "slope_b",
        "(y - slope_a * a - slope_b * b) / n as intercept",
    )
