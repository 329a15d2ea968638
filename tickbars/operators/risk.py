"""Historical value at risk (VaR) and expected shortfall, backtested daily over an expanding window.

Sorting a series' full history for every day would be quadratic. Instead, losses are counted in a fine-grained
histogram that accumulates from day to day. The histogram identifies the bin containing each day's quantile, and only
the losses in that bin are ranked. The result is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    lead,
    lit,
    row_number,
    struct,
)

from tickbars.functions.times import utc_date
from tickbars.operators.returns import compute_market_returns
from tickbars.scratch import materialize

# A loss must exceed the estimate by this margin to count as a breach, so rounding error cannot trigger one.
BREACH_MARGIN = 1e-12
# Monotonically non-decreasing in the loss. Beyond 0.001%, each bin is about 6% wide.
_LOSS_BIN_EXPR = "bigint(signum(loss) * floor(16 * log1p(abs(loss) * 1e5)))"


def value_at_risk(
    returns: DataFrame, tail_denominator: int = 20, min_history: int = 20
) -> DataFrame:
    """Compute one-minute VaR, expected shortfall and the VaR breach count per asset and UTC day.

    The tail probability is ``1 / tail_denominator``. With ``k = ceil(history_count / tail_denominator)``,
    ``value_at_risk`` is the k-th largest loss of all prior days and ``expected_shortfall`` is the mean of the k largest.
    The market series, the mean return across assets at each timestamp, has a null ``asset_id``. Days with fewer than
    ``min_history`` prior returns are excluded.
    """
    asset_returns = materialize(returns, "returns")
    # Materialize because recomputing a floating-point mean can change its last digit.
    market_returns = materialize(
        compute_market_returns(asset_returns).selectExpr(
            "candle_ts", "market_return as log_return"
        ),
        "market",
    )
    losses = asset_returns.unionByName(market_returns, allowMissingColumns=True).select(
        struct("asset_id").alias("series"),
        utc_date("candle_ts").alias("day"),
        expr("0 - log_return as loss"),
    )
    losses = losses.withColumn("bin", expr(_LOSS_BIN_EXPR))

    bins = materialize(
        _find_quantile_bins(losses, tail_denominator).filter(
            col("history_count") >= min_history
        ),
        "quantile-bins",
    )
    bin_losses = losses.join(bins, ["series", "bin"]).filter("day < trade_date")
    loss_counts = bin_losses.groupBy(*bins.columns, "loss").agg(
        count("*").alias("count"), F.sum("loss").alias("total")
    )
    loss_desc_window = Window.partitionBy("series", "trade_date").orderBy(desc("loss"))
    estimates = _find_kth_row(loss_counts, loss_desc_window).selectExpr(
        "series",
        "trade_date",
        "history_count",
        "loss as value_at_risk",
        "(total_above + (k - above) * loss) / k as expected_shortfall",
    )
    estimates = materialize(estimates, "risk")
    backtest = losses.withColumnRenamed("day", "trade_date").join(
        estimates, ["series", "trade_date"]
    )
    breach_count = count_if(col("loss") - col("value_at_risk") > BREACH_MARGIN)
    return backtest.groupBy("series.asset_id", *estimates.columns[1:]).agg(
        count("*").alias("return_count"), breach_count.alias("breach_count")
    )


def _find_quantile_bins(losses: DataFrame, tail_denominator: int) -> DataFrame:
    """Find the ``bin`` containing the k-th largest loss of all prior days, per series and ``trade_date``."""
    daily_bins = losses.groupBy("series", "day", "bin").agg(
        count("*").alias("count"), F.sum("loss").alias("total")
    )
    daily_bins = materialize(daily_bins, "loss-bins")
    series_window = Window.partitionBy("series").orderBy("day")
    day_columns = {
        "day_no": row_number().over(series_window),
        "day_count": count("*").over(Window.partitionBy("series")),
    }
    days = daily_bins.select("series", "day").distinct().withColumns(day_columns)

    # Forward-fill each bin's running totals over the series' later days, up to and including the next that updates it.
    bin_window = Window.partitionBy("series", "bin").orderBy("day_no")
    running_totals = {name: F.sum(name).over(bin_window) for name in ("count", "total")}
    forward_filled = (
        daily_bins.join(days, ["series", "day"])
        .withColumns(
            {
                **running_totals,
                "until": coalesce(lead("day_no").over(bin_window), "day_count"),
            }
        )
        .filter("day_no < until")
        .selectExpr(
            "series",
            "bin",
            "count",
            "total",
            "explode(sequence(day_no + 1, until)) as day_no",
        )
        .join(
            days.selectExpr("series", "day_no", "day as trade_date"),
            ["series", "day_no"],
        )
    )
    day_window = Window.partitionBy("series", "trade_date")
    histograms = forward_filled.withColumn(
        "history_count", F.sum("count").over(day_window)
    ).selectExpr(
        "*",
        f"(history_count + {tail_denominator - 1:d}) div {tail_denominator:d} as k",
        "0L as above",
        "0d as total_above",
    )
    return _find_kth_row(histograms, day_window.orderBy(desc("bin"))).drop(
        "day_no", "count", "total"
    )


def _find_kth_row(df: DataFrame, desc_window: WindowSpec) -> DataFrame:
    """Find the row where the running ``count`` reaches ``k``, adding prior rows to ``above`` and ``total_above``."""
    preceding = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    source_cols = {"above": "count", "total_above": "total"}
    running_totals = {
        name: col(name) + coalesce(F.sum(source).over(preceding), lit(0))
        for name, source in source_cols.items()
    }
    return df.withColumns(running_totals).filter("above < k and k <= above + count")
