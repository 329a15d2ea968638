"""Data quality checks: row validation, store reconciliation and feed outage detection."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    equal_null,
    explode_outer,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    regexp_extract_all,
    struct,
    unix_micros,
    unix_seconds,
    when,
)

from tickbars.functions.columns import condition_labels
from tickbars.functions.numbers import finite, is_finite
from tickbars.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    floor_time,
    parse_utc_timestamp,
    time_bucket_index,
)
from tickbars.operators.bars import (
    BAR_KEY,
    POINT_KEY,
    nullify_non_finite_measures,
    has_finite_measure,
    keep_latest,
    series_symbol,
)
from tickbars.operators.documents import parse_document_timestamps
from tickbars.operators.joins import join_summary
from tickbars.operators.ordered import Timeline, highest, with_preceding_aggregates
from tickbars.schemas import CANDLE_MEASURES, FLOAT_MEASURES, MEASURES, PRICE_MEASURES

CANDLE_PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price", "vwap")
CANDLE_SIZE_COLUMNS = ("trade_count", "volume")

# Floating-point rounding can put the mean of equal prices a few ULPs outside their min/max range.
PRICE_ORDER_TOLERANCE = 1e-9


def with_document_faults(documents: DataFrame) -> DataFrame:
    """Add ``faults``, an array naming the checks that each document in the keyed table fails."""
    start_s, end_s = (
        unix_seconds(parse_utc_timestamp(name))
        for name in ("window_start", "window_end")
    )
    has_valid_start = equal_null(start_s % MINUTE, lit(0))
    range_violation = expr("greatest(min_price - avg_price, avg_price - max_price)")
    faults = {
        "bad_start": ~has_valid_start,
        "bad_end": has_valid_start & ~equal_null(end_s, start_s + MINUTE),
        "repeated_key": col("superseded"),
        "non_finite": _any_non_finite(FLOAT_MEASURES),
        "price_order": ~_any(isnull(finite(name)) for name in PRICE_MEASURES)
        & (range_violation > F.abs("avg_price") * PRICE_ORDER_TOLERANCE),
        "bad_count": expr("count_trades is null or count_trades < 1"),
    }
    return _with_faults(_mark_superseded(documents, BAR_KEY, "doc_id"), faults)


def with_candle_faults(history: DataFrame) -> DataFrame:
    """Add ``faults``, an array naming the checks that each row of the candle history fails."""
    has_key = expr("asset_id is not null and candle_ts is not null")
    prices = [finite(name) for name in CANDLE_PRICE_COLUMNS]
    out_of_range = (least(*prices) < col("low_price")) | (
        greatest(*prices) > col("high_price")
    )
    faults = {
        "no_key": ~has_key,
        "off_minute": col("candle_ts") != floor_time("candle_ts", MINUTE),
        "superseded": has_key & col("superseded"),
        "missing_value": _any(map(isnull, CANDLE_MEASURES)),
        "non_finite": _any_non_finite(CANDLE_MEASURES),
        "bad_sign": (least(*prices) <= 0)
        | (least(*map(finite, CANDLE_SIZE_COLUMNS)) < 0),
        "price_order": is_finite("low_price") & is_finite("high_price") & out_of_range,
    }
    return _with_faults(
        _mark_superseded(history, ("asset_id", "candle_ts"), "row_id"), faults
    )


def explode_faults(df: DataFrame) -> DataFrame:
    """Explode ``faults`` into one row per ``fault``, dropping rows that passed every check."""
    # explode_outer prevents Spark from inferring a non-empty filter that would evaluate every check twice.
    return (
        df.withColumn("fault", explode_outer("faults"))
        .filter(isnotnull("fault"))
        .drop("faults")
    )


def reconcile_stores(documents: DataFrame, points: DataFrame) -> DataFrame:
    """Report mismatches between the keyed table and the time-series store, listing the measures that differ.

    Documents are compared as the export would have written them.
    """
    finding = (
        when(isnull("point"), "missing_point")
        .when(isnull("document"), "missing_document")
        .otherwise("different")
    )
    differing = condition_labels(
        {
            name: expr(f"document.{name} is distinct from point.{name}")
            for name in MEASURES
        }
    )
    return find_store_mismatches(documents, points).select(
        *POINT_KEY,
        finding.alias("finding"),
        when(finding == "different", concat_ws(",", *differing)).alias("differing"),
        "doc_id",
    )


def find_store_mismatches(documents: DataFrame, points: DataFrame) -> DataFrame:
    """Return the ``document`` and ``point`` measures for each key where they differ; a missing side is null.

    Documents that map to the same point are deduplicated by highest ``doc_id``. Streamed bars have no ``doc_id``
    and are ranked by symbol, as in their export.
    """

    def pack_measures(df: DataFrame, struct_name: str, *extra_cols: str) -> DataFrame:
        cleaned = nullify_non_finite_measures(df.filter(has_finite_measure()))
        return cleaned.select(
            *POINT_KEY, *extra_cols, struct(*MEASURES).alias(struct_name)
        )

    normalized = parse_document_timestamps(documents).select(
        series_symbol().alias("symbol"),
        "point_ts",
        "doc_id",
        col("symbol").alias("own_symbol"),
        *MEASURES,
    )
    expected = pack_measures(
        keep_latest(normalized, POINT_KEY, ["doc_id", "own_symbol"]),
        "document",
        "doc_id",
    )
    return expected.join(
        pack_measures(points, "point"), list(POINT_KEY), "full"
    ).filter("document is distinct from point")


def detect_feed_outages(points: DataFrame, max_gap_s: int = 5 * MINUTE) -> DataFrame:
    """Find gaps longer than ``max_gap_s`` between a symbol's consecutive points.

    ``others_active`` distinguishes a single-symbol outage from a feed-wide one. It is true if the feed's last
    point before the symbol resumed is newer than the symbol's last point, which avoids a range join.
    """
    feed_timeline = Timeline([], ["point_ts"], time_bucket_index("point_ts", 6 * HOUR))
    symbol_timeline = replace(feed_timeline, keys=["symbol"])
    symbol_times = with_preceding_aggregates(
        points.select("symbol", "point_ts"),
        symbol_timeline,
        last_seen=highest("point_ts"),
    )
    feed_times = with_preceding_aggregates(
        points.select("point_ts").distinct(),
        feed_timeline,
        feed_seen=highest("point_ts"),
    )
    return (
        symbol_times.withColumn(
            "gap", unix_micros("point_ts") - unix_micros("last_seen")
        )
        .filter(col("gap") > max_gap_s * MICROS_PER_SECOND)
        .join(feed_times, "point_ts")
        .selectExpr(
            "symbol",
            "last_seen",
            "point_ts as resumed_at",
            f"gap div {MICROS_PER_SECOND} as gap_s",
            "feed_seen > last_seen as others_active",
        )
    )


def _mark_superseded(df: DataFrame, key: Sequence[str], id_column: str) -> DataFrame:
    """Add ``superseded``, true if a row with the same key has a higher id. Only duplicate keys are joined back."""
    key_stats = df.groupBy(*key).agg(
        F.max(id_column).alias("newest_id"), count("*").alias("copies")
    )
    joined = join_summary(
        df, key_stats.filter("copies > 1").drop("copies"), key, "left"
    )
    return joined.withColumn("superseded", col(id_column) < col("newest_id")).drop(
        "newest_id"
    )


def _with_faults(df: DataFrame, faults: dict[str, Column]) -> DataFrame:
    # Concatenating and splitting strings supports whole-stage codegen, whereas filtering an array does not.
    fault_names = regexp_extract_all(
        concat_ws(" ", *condition_labels(faults)), lit(r"\S+"), 0
    )
    return df.withColumn("faults", fault_names).drop("superseded")


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)


def _any_non_finite(names: Iterable[str]) -> Column:
    return _any(~is_finite(name) for name in names)
