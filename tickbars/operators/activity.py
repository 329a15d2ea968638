"""Rankings and volume patterns computed from time-series points."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    count_if,
    desc,
    expr,
    isnotnull,
    lit,
    max_by,
    min_by,
    row_number,
    sort_array,
    try_divide,
    zeroifnull,
)

from tickbars.functions.numbers import is_positive
from tickbars.functions.times import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    floor_time,
    time_bucket_index,
    utc_date,
    utc_hour_of_day,
)


def rank_top_movers(points: DataFrame, k: int = 5) -> DataFrame:
    """Return each day's top ``k`` gainers and losers by the change from a symbol's first to last price of the day."""
    daily_changes = (
        points.filter(is_positive("avg_price"))
        .groupBy(utc_date("point_ts").alias("trade_date"), "symbol")
        .agg(
            min_by("avg_price", "point_ts").alias("first_price"),
            max_by("avg_price", "point_ts").alias("last_price"),
        )
        .withColumn("price_change", expr("last_price / first_price - 1"))
        .filter("price_change != 0")
        .withColumn("direction", expr("if(price_change > 0, 'gainer', 'loser')"))
    )
    rank_window = Window.partitionBy("trade_date", "direction").orderBy(
        F.abs("price_change").desc(), "symbol"
    )
    # Spark also applies the row_number limit within each task before the shuffle.
    ranked = daily_changes.withColumn("rank_no", row_number().over(rank_window)).filter(
        col("rank_no") <= k
    )
    return ranked.select(
        "trade_date",
        "direction",
        "rank_no",
        "symbol",
        "first_price",
        "last_price",
        "price_change",
    )


def rank_volume_leaders(points: DataFrame, k: int = 10) -> DataFrame:
    """Return each hour's top ``k`` symbols by turnover, with their share of total market turnover."""
    # Floating-point addition is order-dependent, so sum each hour's values in ascending order for reproducibility.
    sorted_values = sort_array(collect_list(col("avg_price") * col("sum_volume")))
    turnover = (
        points.filter(is_positive("avg_price") & is_positive("sum_volume"))
        .groupBy(floor_time("point_ts", HOUR).alias("hour_start"), "symbol")
        .agg(
            aggregate(sorted_values, lit(0.0), lambda acc, x: acc + x).alias("turnover")
        )
    )
    market_turnover = turnover.groupBy("hour_start").agg(
        F.sum("turnover").alias("market")
    )
    rank_window = Window.partitionBy("hour_start").orderBy(desc("turnover"), "symbol")
    leaders = turnover.withColumn("rank_no", row_number().over(rank_window)).filter(
        col("rank_no") <= k
    )
    return leaders.join(market_turnover, "hour_start").selectExpr(
        "hour_start",
        "rank_no",
        "symbol",
        "turnover",
        "try_divide(turnover, market) as market_share",
    )


def detect_volume_spikes(
    points: DataFrame, factor: float = 5.0, least_history: int = 10, hours: int = 24
) -> DataFrame:
    """Return points whose volume exceeds ``factor`` times their symbol's mean over the preceding ``hours``."""
    return (
        _with_volume_history(points.filter(is_positive("sum_volume")), hours)
        .withColumn("usual_volume", try_divide("history_volume", "history_count"))
        .filter(
            (col("history_count") >= least_history)
            & (col("sum_volume") > col("usual_volume") * factor)
        )
        .select("symbol", "point_ts", "sum_volume", "usual_volume", "history_count")
    )


def aggregate_hourly_volumes(points: DataFrame) -> DataFrame:
    """Sum the finite, positive volumes per symbol and ``hour_start``."""
    valid_points = points.filter(is_positive("sum_volume"))
    return valid_points.groupBy(
        "symbol", floor_time("point_ts", HOUR).alias("hour_start")
    ).agg(F.sum("sum_volume").alias("volume"))


def compute_intraday_volume_profile(points: DataFrame) -> DataFrame:
    """Return the mean share of a trading day's volume for each symbol and UTC hour of day."""
    # Both window partitions hold at most 24 rows. Each day is counted once, in its first active hour.
    day_window = Window.partitionBy("symbol", "day")
    shares = (
        aggregate_hourly_volumes(points)
        .withColumn("day", time_bucket_index("hour_start", DAY))
        .withColumns(
            {
                "share": col("volume") / F.sum("volume").over(day_window),
                "opens_day": col("hour_start") == F.min("hour_start").over(day_window),
            }
        )
        .groupBy("symbol", utc_hour_of_day("hour_start").alias("hour_of_day"))
        .agg(
            F.sum("share").alias("share"),
            count_if("opens_day").alias("days_opened"),
            count("*").alias("active_days"),
        )
    )
    trading_days = F.sum("days_opened").over(Window.partitionBy("symbol"))
    return shares.select(
        "symbol",
        "hour_of_day",
        (col("share") / trading_days).alias("mean_share"),
        "active_days",
    )


def _with_volume_history(points: DataFrame, hours: int) -> DataFrame:
    """Add each point's per-symbol ``history_count`` and ``history_volume`` over the preceding ``hours``.

    The lookback is split into the end of the oldest clock hour, the full hours in between, and the start of the
    current hour. The two partial hours use running sums; a sliding frame would recompute the whole sum for every row.
    """
    if hours < 2:
        raise ValueError("the history must span at least two hours")
    aggregates = {"history_count": count, "history_volume": F.sum}
    bucketed = points.select(
        "symbol",
        "point_ts",
        "sum_volume",
        time_bucket_index("point_ts", HOUR).alias("hour"),
    )

    full_hours_window = (
        Window.partitionBy("symbol").orderBy("hour").rangeBetween(1 - hours, -1)
    )
    full_hour_totals = (
        bucketed.groupBy("symbol", "hour")
        .agg(*(agg_fn("sum_volume").alias(name) for name, agg_fn in aggregates.items()))
        .withColumns({name: F.sum(name).over(full_hours_window) for name in aggregates})
    )

    # Copy each point into the bucket `hours` later, where it falls in the oldest partial hour of the lookback.
    replicated = bucketed.selectExpr(
        "symbol",
        "point_ts",
        f"pmod(unix_micros(point_ts), {HOUR * MICROS_PER_SECOND}) as phase",
        f"stack(2, hour, sum_volume, null, hour + {hours:d}, null, sum_volume) as (hour, sum_volume, far_volume)",
    )
    hour_window = Window.partitionBy("symbol", "hour")
    current_hour_window = hour_window.orderBy("phase").rowsBetween(
        Window.unboundedPreceding, -1
    )
    oldest_hour_window = hour_window.orderBy(desc("phase")).rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    def lookback_total(name: str) -> Column:
        oldest = aggregates[name]("far_volume").over(oldest_hour_window)
        current = aggregates[name]("sum_volume").over(current_hour_window)
        return zeroifnull(oldest) + zeroifnull(name) + zeroifnull(current)

    with_totals = replicated.join(full_hour_totals, ["symbol", "hour"]).withColumns(
        {name: lookback_total(name) for name in aggregates}
    )
    return with_totals.filter(isnotnull("sum_volume"))
