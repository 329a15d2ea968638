"""Analytics on the tick archive. All operators use priced ticks only and count duplicate rows once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    explode,
    expr,
    last,
    lit,
    max_by,
    min_by,
    negate,
    struct,
    when,
    zeroifnull,
)

from tickbars.functions.columns import condition_labels
from tickbars.functions.numbers import positive_or_null, weighted_mean
from tickbars.functions.times import (
    MICROS_PER_SECOND,
    MINUTE,
    floor_time,
    time_bucket_index,
)
from tickbars.operators.filters import filter_without_pushdown
from tickbars.operators.joins import join_summary
from tickbars.operators.ordered import (
    MAX_GROUP_ROWS,
    Timeline,
    has_oversized_group,
    assign_balanced_slices,
    split_oversized_groups,
    total,
    with_preceding_aggregates,
)
from tickbars.operators.ticks import (
    deduplicate_priced_ticks,
    filter_priced_ticks,
    tick_sort_key,
)
from tickbars.scratch import materialize
from tickbars.session import get_shuffle_partitions

TICK_ORDER = ("event_ts", "tick_id")

# A single trade at or above this value is treated as a feed error and excluded from turnover.
IMPLAUSIBLE_TURNOVER = 1e12

_SLICE_S = 5 * MINUTE
# Sentinel slot that sorts ticks with a null timestamp first.
_NULL_TIME_SLOT = -(2**63)


def ohlcv_bars(
    ticks: DataFrame, width_s: int = MINUTE, max_group_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Aggregate ticks into OHLCV bars with volume-weighted average price (VWAP) and trade count.

    A single shuffle co-locates each bar's ticks for both deduplication and aggregation. To handle skew,
    oversized bars are instead distributed across all tasks and merged from partial aggregates.
    """
    bar_keys = ["symbol", "window_start"]
    window_start = floor_time("event_ts", width_s)

    def aggregate_bars(deduped: DataFrame, sort_key: Column) -> DataFrame:
        return deduped.groupBy(bar_keys).agg(
            *_ohlc_aggregates(sort_key),
            coalesce(F.sum(positive_or_null("volume")), lit(0.0)).alias("volume"),
            weighted_mean(col("close_price"), positive_or_null("volume")).alias("vwap"),
            count("*").alias("trade_count"),
        )

    def build_regular_bars(df: DataFrame) -> DataFrame:
        partitioned = df.repartition("symbol", window_start).withColumn(
            "window_start", window_start
        )
        return aggregate_bars(
            deduplicate_priced_ticks(partitioned, "volume", period="window_start"),
            tick_sort_key(presorted=True),
        )

    # Check for skew on slices of several whole bars: they are cheaper to count and bound each bar's row count.
    slice_s = width_s * max(1, _SLICE_S // width_s)
    if not has_oversized_group(
        ticks, ["symbol", time_bucket_index("event_ts", slice_s)], max_group_rows
    ):
        return build_regular_bars(ticks)
    regular, oversized = split_oversized_groups(
        ticks.withColumn("window_start", window_start), bar_keys, max_group_rows
    )
    deduped_oversized = deduplicate_priced_ticks(oversized, "volume", "window_start")
    return build_regular_bars(regular).unionByName(
        aggregate_bars(deduped_oversized, tick_sort_key())
    )


def turnover_bars(
    ticks: DataFrame, bar_size: int = 10_000, max_group_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Aggregate ticks into bars of equal traded value.

    A tick's bar number is its symbol's preceding cumulative turnover divided by ``bar_size``. Each symbol's
    ticks are partitioned by time slice, and oversized slices are split further by row count. The same shuffle
    is reused for deduplication, per-slice totals and the running totals within each slice.
    """
    trade_value = "close_price * volume"
    turnover = expr(
        f"if({trade_value} > 0 and {trade_value} < {IMPLAUSIBLE_TURNOVER}d, floor({trade_value}), 0)"
    )
    with_turnover = ticks.withColumn("turnover", turnover)
    period = coalesce(time_bucket_index("event_ts", _SLICE_S), lit(_NULL_TIME_SLOT))
    if has_oversized_group(ticks, ["symbol", period], max_group_rows):
        with_turnover, period = _split_oversized_slots(
            with_turnover, period, max_group_rows
        )
    # Double the partition count because each task holds its slices' totals as well as their ticks.
    partitioned = with_turnover.repartition(
        2 * get_shuffle_partitions(ticks.sparkSession), "symbol", period
    )
    deduped = deduplicate_priced_ticks(
        partitioned.withColumn("period", period), "turnover", period="period"
    )
    timeline = Timeline(["symbol"], TICK_ORDER, col("period"), partitioned=True)
    return (
        with_preceding_aggregates(
            deduped, timeline, traded=total("turnover"), position=total(lit(1))
        )
        .groupBy("symbol", expr(f"coalesce(traded, 0) div {bar_size:d} as bar_no"))
        .agg(
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
            *_ohlc_aggregates(zeroifnull("position")),
            F.sum("turnover").alias("turnover"),
            count("*").alias("tick_count"),
        )
    )


def outlier_ticks(
    ticks: DataFrame,
    factor: float = 2.0,
    width_s: int = 5 * MINUTE,
    least_ticks: int = 5,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Return ticks priced more than ``factor`` times above or below the exact median of their symbol and interval.

    Only groups whose max/min price ratio reaches ``factor`` can contain an outlier, so only those need a median.
    If any of them is oversized, medians are computed by rank across many tasks instead of one task per group.
    """
    group_keys = ["symbol", "slot"]
    bucketed = filter_priced_ticks(ticks).withColumn(
        "slot", time_bucket_index("event_ts", width_s)
    )
    has_wide_range = F.max("close_price") >= F.min("close_price") * factor
    group_stats = bucketed.groupBy(group_keys).agg(
        has_wide_range.alias("is_wide"), count("*").alias("row_count")
    )
    candidate_groups = materialize(group_stats.filter("is_wide"), "wide-groups")
    candidates = bucketed.join(candidate_groups, group_keys, "left_semi")

    if candidate_groups.filter(col("row_count") > max_group_rows).isEmpty():
        window = Window.partitionBy(group_keys)
        with_medians = deduplicate_priced_ticks(
            candidates.repartition(*group_keys), "slot"
        ).withColumns(
            {
                "median_price": F.median("close_price").over(window),
                "tick_count": count("*").over(window),
            }
        )
    else:
        with_medians = _with_medians_by_rank(
            deduplicate_priced_ticks(candidates, "slot"), group_keys
        )
    price = col("close_price")
    median = col("median_price")
    outliers = with_medians.filter(
        (col("tick_count") >= least_ticks)
        & ~price.between(median / factor, median * factor)
    )
    return outliers.select(
        "tick_id", "symbol", "event_ts", "close_price", "median_price"
    )


def compute_cross_rates(ticks: DataFrame, max_age_s: int = MINUTE) -> DataFrame:
    """Price each non-base tick in units of the base (most traded) symbol, using its latest quote within ``max_age_s``.

    The as-of lookup runs once per distinct timestamp, in time slices of ``max_age_s``, and is attached with an
    equi-join. This avoids sending the base symbol or a hot timestamp to a single task.
    """
    deduped = deduplicate_priced_ticks(ticks)
    base_symbol = (
        deduped.groupBy("symbol")
        .count()
        .orderBy(desc("count"), "symbol")
        .limit(1)
        .select("symbol")
        .scalar()
    )

    quote_id = when(col("symbol") == col("base_symbol"), col("tick_id"))
    quotes_by_ts = (
        filter_priced_ticks(ticks)
        .withColumn("base_symbol", base_symbol)
        .groupBy("event_ts")
        .agg(
            F.max(quote_id).alias("tick_id"),
            max_by("close_price", quote_id).alias("close_price"),
        )
    )
    # Replicate each quote into the next slice, where it may still be within max_age_s.
    replicated = quotes_by_ts.selectExpr(
        "event_ts",
        "if(tick_id is null, null, struct(event_ts, tick_id, close_price)) as quote",
        "explode(if(tick_id is null, array(0), array(0, 1))) as slices_ahead",
    )
    as_of_window = Window.partitionBy(
        time_bucket_index("event_ts", max(1, max_age_s)) + col("slices_ahead")
    ).orderBy("event_ts")
    matches = (
        replicated.withColumn(
            "quote", last("quote", ignorenulls=True).over(as_of_window)
        )
        .filter("slices_ahead = 0")
        .filter(
            f"unix_micros(event_ts) - unix_micros(quote.event_ts) <= {max_age_s * MICROS_PER_SECOND:d}"
        )
    )
    # Prevent predicate pushdown so this branch reuses the shuffle that selected the base symbol.
    non_base_ticks = filter_without_pushdown(
        deduped.withColumn("base_symbol", base_symbol), "symbol != base_symbol"
    )
    return non_base_ticks.join(matches, "event_ts", "left").selectExpr(
        "tick_id",
        "symbol",
        "event_ts",
        "base_symbol",
        "quote.tick_id as base_tick_id",
        "close_price / quote.close_price as rate",
    )


def downsample_chart_points(ticks: DataFrame, bucket_s: int = 15 * MINUTE) -> DataFrame:
    """Return the first, last, lowest and highest tick per symbol and bucket, labeled in a ``roles`` column.

    At one bucket per pixel, these render the same line chart as the full data (Jugel et al., "M4", 2014).
    Duplicates cannot change a minimum or maximum, so a single aggregation without deduplication is enough.
    """
    tick = struct(*TICK_ORDER, "close_price")
    aggs_by_role = {
        "first": F.min(tick),
        "last": F.max(tick),
        "low": min_by(tick, struct("close_price", *TICK_ORDER)),
        "high": min_by(tick, struct(negate("close_price"), *TICK_ORDER)),
    }
    roles = condition_labels(
        {role: expr(f"chosen.tick_id = {role}.tick_id") for role in aggs_by_role}
    )
    return (
        filter_priced_ticks(ticks)
        .groupBy("symbol", time_bucket_index("event_ts", bucket_s))
        .agg(*(agg.alias(role) for role, agg in aggs_by_role.items()))
        .withColumn("chosen", explode(array_distinct(array(*aggs_by_role))))
        .select(
            "chosen.tick_id",
            "symbol",
            "chosen.event_ts",
            "chosen.close_price",
            concat_ws(",", *roles).alias("roles"),
        )
    )


def _split_oversized_slots(
    ticks: DataFrame, slot: Column, max_group_rows: int
) -> tuple[DataFrame, Column]:
    """Return the ticks with their turnover, and a period column that splits each oversized ``slot`` evenly."""
    regular, oversized = split_oversized_groups(
        ticks.withColumn("slot", slot), ["symbol", "slot"], max_group_rows
    )
    oversized, timeline = assign_balanced_slices(
        deduplicate_priced_ticks(oversized, "turnover", "slot"), ["symbol"], TICK_ORDER
    )
    combined = regular.unionByName(oversized, allowMissingColumns=True)
    return combined.withColumn("period", struct("slot", timeline.slice)), col("period")


def _with_medians_by_rank(ticks: DataFrame, group_keys: list[str]) -> DataFrame:
    """Add each group's ``tick_count`` and exact ``median_price``, for groups of any size."""
    ticks, price_order = assign_balanced_slices(
        ticks, group_keys, ["close_price", "tick_id"]
    )
    group_sizes = ticks.groupBy(group_keys).agg(count("*").alias("tick_count"))
    median_ranks = group_sizes.withColumn(
        "cheaper", expr("explode(array((tick_count - 1) div 2, tick_count div 2))")
    )
    medians = (
        with_preceding_aggregates(ticks, price_order, cheaper=total(lit(1)))
        .fillna({"cheaper": 0})
        .join(median_ranks, [*group_keys, "cheaper"])
        .groupBy(*group_keys, "tick_count")
        .agg(avg("close_price").alias("median_price"))
    )
    return join_summary(ticks, medians, group_keys)


def _ohlc_aggregates(order: Column) -> list[Column]:
    return [
        min_by("close_price", order).alias("open_price"),
        F.max("close_price").alias("high_price"),
        F.min("close_price").alias("low_price"),
        max_by("close_price", order).alias("close_price"),
    ]
