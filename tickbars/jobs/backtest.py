"""Backtest an all-in, long-only strategy over each asset's full history.

An account that is either all cash or all asset needs no step-by-step simulation. It holds the asset exactly when the
last signal before a candle was ``up``, and its log balance, in cash or in asset units, is a sum over its trades.
Both are running aggregates, which :mod:`tickbars.operators.ordered` parallelizes across tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, expr, first, max_by, min_by

from tickbars.functions.times import utc_date
from tickbars.operators.indicators import asset_timeline
from tickbars.operators.ordered import latest, total, with_preceding_aggregates
from tickbars.operators.returns import CANDLE_KEY
from tickbars.scratch import materialize
from tickbars.sinks.tables import AppendTable


def open_trade_ledger(spark: SparkSession, path: str) -> AppendTable:
    """Open the ledger table, with one row per trade. ``fee`` is in cash; each account starts with a balance of 1."""
    return AppendTable(
        spark,
        path,
        "asset_id string, trade_ts timestamp, side string, price double, fee double",
    )


def backtest(
    candles: DataFrame,
    signals: DataFrame,
    ledger_path: str,
    fee: float = 0.001,
    token: str | None = None,
) -> DataFrame:
    """Simulate trading on ``signals``, append the trades to the ledger, and return a report per asset and UTC day.

    ``candles`` must be validated. Each signal gives a ``direction``, ``up`` or ``down``, for one candle and is filled
    at the close of the asset's next candle. ``fee`` is the fraction of the account charged per trade. The report has
    the day's ``fill_count`` and, as of its last candle, whether the account is ``holding``, its ``equity``, and the
    ``buy_hold_equity`` benchmark of buying at the first close without a fee.
    """
    if not 0 <= fee < 1:
        raise ValueError("the fee must be at least 0 and below 1")
    with_signals = candles.select(*CANDLE_KEY, "close_price").join(
        signals.select(*CANDLE_KEY, "direction"), list(CANDLE_KEY), "left"
    )
    positions = with_preceding_aggregates(
        with_signals, asset_timeline(), holding=latest(col("direction") == "up")
    )
    positions = materialize(
        positions.drop("direction").fillna({"holding": False}), "positions"
    )
    changes = with_preceding_aggregates(
        positions, asset_timeline(), held=latest("holding")
    ).filter("holding != (held is true)")
    log_growth = expr("if(holding, -1, 1) * ln(close_price)") + math.log1p(-fee)
    trades = materialize(changes.withColumn("growth", log_growth), "trades")
    open_trade_ledger(candles.sparkSession, ledger_path).append(
        _build_ledger_rows(trades, fee), token
    )

    daily_key = ["asset_id", utc_date("candle_ts").alias("trade_date")]
    closes = positions.groupBy(daily_key).agg(
        min_by("close_price", "candle_ts").alias("first_close"),
        max_by("close_price", "candle_ts").alias("last_close"),
        max_by("holding", "candle_ts").alias("holding"),
    )
    fills = trades.groupBy(daily_key).agg(
        count("*").alias("fill_count"), F.sum("growth").alias("growth")
    )
    daily_stats = closes.join(fills, ["asset_id", "trade_date"], "left").fillna(
        {"fill_count": 0, "growth": 0.0}
    )
    running_window = Window.partitionBy("asset_id").orderBy("trade_date")
    return daily_stats.select(
        "asset_id",
        "trade_date",
        "fill_count",
        "holding",
        exp(
            F.sum("growth").over(running_window)
            + expr("if(holding, ln(last_close), 0)")
        ).alias("equity"),
        (col("last_close") / first("first_close").over(running_window)).alias(
            "buy_hold_equity"
        ),
    )


def _build_ledger_rows(trades: DataFrame, fee: float) -> DataFrame:
    return with_preceding_aggregates(
        trades, asset_timeline(), balance=total("growth")
    ).selectExpr(
        "asset_id",
        "candle_ts as trade_ts",
        "if(holding, 'buy', 'sell') as side",
        "close_price as price",
        f"{float(fee)!r}d * exp(coalesce(balance, 0)) * if(holding, 1, close_price) as fee",
    )
