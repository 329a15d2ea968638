"""Plans that fit models to the candle history and the time-series store."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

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
from tickbars.operators.returns import compute_minute_returns
from tickbars.plans import sql_parts as sql
from tickbars.plans.assets import log_return_sql
from tickbars.scratch import new_scratch_path
from tickbars.sources.tables import load_table

SCORING_START = datetime(2024, 3, 4, tzinfo=UTC)
VOLUME_CUTOFF = datetime(2024, 3, 5, 6, tzinfo=UTC)


def target_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the target label for the last day using a model trained on the preceding days."""
    return target.forecast_target(
        _load_history(spark, data_dir),
        SCORING_START,
        new_scratch_path(spark, "target-model"),
    )


def target_walk_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the out-of-sample error of a small target model refitted per asset and day."""
    return walk_forward.evaluate_walk_forward(_load_history(spark, data_dir))


WALK_FORWARD_SQL = f"""
with examples as (
    select asset_id, candle_ts, candle_ts::date as trade_date, target as y,
           {log_return_sql(60)} as a, {log_return_sql(300)} as b
    from {sql.CLEAN_CANDLES} qualify isfinite(y) and a is not null and b is not null
), fits as (
    select d.asset_id, d.trade_date, count(*) as train_count,
           nullif(var_pop(a) * var_pop(b) - covar_pop(a, b) ^ 2, 0) as det,
           ifnull((covar_pop(a, y) * var_pop(b) - covar_pop(b, y) * covar_pop(a, b)) / det, 0) as slope_a,
           ifnull((covar_pop(b, y) * var_pop(a) - covar_pop(a, y) * covar_pop(a, b)) / det, 0) as slope_b,
           avg(y) - slope_a * avg(a) - slope_b * avg(b) as intercept
    from (select distinct asset_id, trade_date from examples) d
    join examples e on e.asset_id = d.asset_id and e.candle_ts < d.trade_date - interval 15 minute
    group by d.asset_id, d.trade_date having count(*) >= 20
)
select asset_id, trade_date, train_count, count(*) as test_count,
       sqrt(avg((y - intercept - slope_a * a - slope_b * b) ^ 2)) as rmse, sqrt(avg(y * y)) as baseline_rmse
from examples join fits using (asset_id, trade_date) group by all
"""


def volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's forecast and actual hourly volume for the day after the cutoff."""
    return volume.forecast_volume(
        load_table(spark, data_dir, "series_points"), VOLUME_CUTOFF
    )


def market_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each asset's loading on the dominant common factor of returns."""
    return factor.fit_market_factor(
        compute_minute_returns(_load_history(spark, data_dir))
    )


def asset_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster assets into four peer groups by volatility and turnover."""
    return clusters.cluster_assets(
        clusters.build_asset_profiles(_load_history(spark, data_dir))
    )


def garch_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH(1,1) model per asset and forecast the next minute's volatility."""
    return garch.fit_garch_volatility(
        compute_minute_returns(_load_history(spark, data_dir))
    )


def volatility_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each asset's volatility regime per minute as calm or turbulent."""
    return regimes.label_volatility_regimes(_load_history(spark, data_dir))


def candle_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each candle for anomalies that suggest manipulation or feed errors."""
    return anomalies.score_candle_anomalies(_load_history(spark, data_dir))


def _load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "candle_history")
