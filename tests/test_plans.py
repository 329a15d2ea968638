"""Test each predefined query against its reference SQL on sample, edge-case and empty tables."""

from __future__ import annotations

import pytest

from tests.support import assert_matches_sql, run_queries_concurrently
from tickbars.plans import (
    activity,
    discover_plans,
    assets,
    bars,
    dashboard,
    ingest,
    learning,
    stores,
    streams,
    topic,
    trades,
)

SQL_BY_TRANSFORM = {
    ingest.route_candles: ingest.ROUTE_CANDLES_SQL,
    ingest.asset_candles: ingest.ASSET_CANDLES_SQL,
    ingest.symbol_candles: ingest.SYMBOL_CANDLES_SQL,
    ingest.stamp_ingest_time: ingest.STAMP_INGEST_TIME_SQL,
    ingest.publish_messages: ingest.PUBLISH_MESSAGES_SQL,
    ingest.candle_history_merge: ingest.CANDLE_HISTORY_MERGE_SQL,
    ingest.csv_to_dashboard_job: ingest.CSV_TO_DASHBOARD_SQL,
    topic.read_message_snapshot: topic.MESSAGE_SNAPSHOT_SQL,
    topic.first_messages: topic.FIRST_MESSAGES_SQL,
    topic.decode_messages: topic.DECODE_MESSAGES_SQL,
    topic.normalize_ticks: topic.NORMALIZE_TICKS_SQL,
    topic.resolve_event_time: topic.EVENT_TIME_SQL,
    topic.resolve_price: topic.PRICE_SQL,
    topic.resolve_volume: topic.VOLUME_SQL,
    topic.resolve_symbol: topic.SYMBOL_SQL,
    topic.message_fallback_report: topic.FALLBACK_REPORT_SQL,
    topic.payload_field_census: topic.FIELD_PROFILE_SQL,
    topic.topic_partition_audit: topic.PARTITION_AUDIT_SQL,
    topic.symbol_alias_groups: topic.ALIAS_GROUPS_SQL,
    bars.price_bars: bars.PRICE_BARS_SQL,
    bars.bar_documents: bars.BAR_DOCUMENTS_SQL,
    bars.bar_points: bars.BAR_POINTS_SQL,
    bars.upsert_bars: bars.UPSERT_BARS_SQL,
    bars.batch_audit: bars.BATCH_AUDIT_SQL,
    bars.fan_out_bars: bars.FAN_OUT_AUDIT_SQL,
    bars.topic_backfill_bars: bars.BACKFILL_BARS_SQL,
    bars.bar_revision_history: bars.REVISION_HISTORY_SQL,
    bars.watermark_loss_sweep: bars.WATERMARK_LOSS_SQL,
    bars.late_bar_repair: bars.REPAIRED_BARS_SQL,
    bars.correct_both_stores_job: bars.CORRECTED_STORES_SQL,
    bars.compact_bar_table: bars.UPSERT_BARS_SQL,
    bars.bars_as_of: bars.BARS_AS_OF_SQL,
    stores.latest_bars: stores.LATEST_BARS_SQL,
    stores.latest_bar_per_symbol: stores.PRICE_BOARD_SQL,
    stores.validate_bar_store: stores.DOCUMENT_VIOLATIONS_SQL,
    stores.validate_candles: stores.CANDLE_VIOLATIONS_SQL,
    stores.reconcile_stores: stores.STORE_DIFFERENCES_SQL,
    stores.export_missed_points: stores.MISSING_POINTS_SQL,
    stores.feed_outages: stores.FEED_OUTAGES_SQL,
    stores.import_line_protocol: stores.IMPORTED_POINTS_SQL,
    stores.rollup_bars: stores.ROLLUP_BARS_SQL,
    stores.expire_old_points: stores.RETAINED_POINTS_SQL,
    dashboard.time_range: dashboard.TIME_RANGE_SQL,
    dashboard.mean_price_series: dashboard.MEAN_PRICE_SERIES_SQL,
    dashboard.volume_series: dashboard.VOLUME_SERIES_SQL,
    dashboard.price_range_series: dashboard.PRICE_RANGE_SERIES_SQL,
    dashboard.fill_time_gaps: dashboard.FILLED_MEASURES_SQL,
    dashboard.dashboard_mean_price: dashboard.MEAN_PRICE_PANEL_SQL,
    dashboard.dashboard_volume: dashboard.VOLUME_PANEL_SQL,
    dashboard.dashboard_price_range: dashboard.PRICE_RANGE_PANEL_SQL,
    dashboard.dashboard_request_batch: dashboard.REQUEST_ANSWERS_SQL,
    dashboard.forward_fill_prices: dashboard.FORWARD_FILL_SQL,
    streams.stream_bars_job: streams.CLOSED_TOPIC_BARS_SQL,
    streams.read_message_stream: topic.MESSAGE_SNAPSHOT_SQL,
    streams.stream_from_offsets: streams.READ_FROM_OFFSETS_SQL,
    streams.stream_bars: streams.CLOSED_BARS_SQL,
    streams.stream_dedup_bars: streams.DEDUPLICATED_BARS_SQL,
    streams.stream_live_bars: streams.LIVE_BARS_SQL,
    streams.stream_sliding_bars: streams.SLIDING_BARS_SQL,
    streams.stream_activity_sessions: streams.ACTIVITY_SESSIONS_SQL,
    streams.stream_price_alerts: streams.PRICE_ALERTS_SQL,
    trades.ohlcv_bars: trades.OHLCV_BARS_SQL,
    trades.turnover_bars: trades.TURNOVER_BARS_SQL,
    trades.outlier_ticks: trades.OUTLIER_TICKS_SQL,
    trades.cross_rates: trades.CROSS_RATES_SQL,
    trades.chart_points: trades.CHART_POINTS_SQL,
    activity.top_movers: activity.TOP_MOVERS_SQL,
    activity.volume_leaders: activity.VOLUME_LEADERS_SQL,
    activity.volume_spikes: activity.VOLUME_SPIKES_SQL,
    activity.intraday_volume_profile: activity.VOLUME_PROFILE_SQL,
    assets.resample_candles: assets.HOURLY_CANDLES_SQL,
    assets.candle_returns: assets.CANDLE_RETURNS_SQL,
    assets.moving_average_bands: assets.MOVING_AVERAGE_BANDS_SQL,
    assets.moving_average_crossovers: assets.CROSSOVERS_SQL,
    assets.strategy_backtest_job: assets.BACKTEST_SQL,
    assets.value_at_risk: assets.VALUE_AT_RISK_SQL,
    assets.max_drawdown: assets.MAX_DRAWDOWN_SQL,
    assets.ema_macd: assets.EMA_MACD_SQL,
    assets.relative_strength: assets.RELATIVE_STRENGTH_SQL,
    assets.realized_volatility: assets.REALIZED_VOLATILITY_SQL,
    assets.market_index: assets.MARKET_INDEX_SQL,
    assets.asset_beta: assets.ASSET_BETA_SQL,
    assets.return_correlation: assets.RETURN_CORRELATION_SQL,
    assets.correlation_groups: assets.CORRELATION_GROUPS_SQL,
    learning.target_walk_forward: learning.WALK_FORWARD_SQL,
}
PLANS = discover_plans()


@pytest.fixture(scope="module")
def outcomes(request, spark, folders):
    yield from run_queries_concurrently(request, spark, PLANS, folders)


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", PLANS)
def test_plan_avoids_nested_loop_joins_and_matches_reference_sql(
    outcomes, folders, name, data
):
    result, physical_plan = outcomes[name, data].result()
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in physical_plan
    if PLANS[name] in SQL_BY_TRANSFORM:
        assert_matches_sql(result, folders[data], SQL_BY_TRANSFORM[PLANS[name]])
    if data != "empty":
        assert result.num_rows
