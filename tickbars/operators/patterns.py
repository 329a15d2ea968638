"""Exact k-nearest-neighbour search over sliding windows of consecutive minute returns.

Patterns are indexed in one k-d tree whose depth grows with their count. The upper levels, fitted on a sample, define
the regions that Spark distributes across tasks, and each task builds the lower levels. A query searches its own region
to get an upper bound on neighbour distance, then searches the other regions within that bound. The cells shrink as
history grows, so a query compares a few thousand patterns whether there are thirty thousand or a million.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    col,
    explode,
    expr,
    lit,
    pmod,
    struct,
    unix_micros,
    xxhash64,
)

from tickbars.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    shift_time,
    time_bucket_index,
)
from tickbars.operators.bars import keep_latest
from tickbars.operators.boxes import KDTree, PointCellIndex
from tickbars.operators.ordered import Timeline, with_trailing_window
from tickbars.operators.returns import CANDLE_KEY, deduplicate_candles
from tickbars.scratch import materialize

PATTERNS_PER_REGION = 65_536
# Sample size per region for fitting the upper levels. Beyond the maximum depth, regions are hash-partitioned.
_SAMPLE_PER_REGION, _MAX_DEPTH = 32, 15
# Keeps floating-point error from excluding a pattern that lies exactly on a bound.
_RADIUS_MARGIN = 1 + 1e-9


def extract_price_patterns(history: DataFrame, length: int = 10) -> DataFrame:
    """Return each gap-free window of ``length`` minute returns as columns ``r0`` (most recent), ``r1``, etc."""
    minute_us = MINUTE * MICROS_PER_SECOND

    def lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            f"back_{lag}": F.lag("back_0", lag).over(window)
            for lag in range(1, length + 1)
        }

    # Partition by offset within the minute, so unaligned candles form separate series.
    timeline = Timeline(
        ["asset_id", "phase"], ["candle_ts"], time_bucket_index("candle_ts", 6 * HOUR)
    )
    time_us = unix_micros("candle_ts").alias("time")
    candles = deduplicate_candles(history).select(
        *CANDLE_KEY,
        pmod(time_us, lit(minute_us)).alias("phase"),
        struct(time_us, "close_price").alias("back_0"),
    )
    return_exprs = [
        f"ln(back_{lag}.close_price / back_{lag + 1}.close_price) as r{lag}"
        for lag in range(length)
    ]
    lagged = with_trailing_window(candles, timeline, "back_0", length, lag_columns)
    return lagged.filter(
        f"back_0.time - back_{length}.time = {length * minute_us}"
    ).selectExpr(*CANDLE_KEY, *return_exprs)


def find_similar_patterns(
    history: DataFrame,
    length: int = 10,
    k: int = 5,
    region_patterns: int = PATTERNS_PER_REGION,
) -> DataFrame:
    """For each asset's latest pattern, find the ``k`` nearest patterns of any asset that ended before it began."""
    return_cols = [f"r{i}" for i in range(length)]
    patterns = materialize(extract_price_patterns(history, length), "patterns")
    pruned = _limit_duplicate_patterns(patterns, return_cols, k)
    pattern_count = pruned.count()
    key_hash = xxhash64(*CANDLE_KEY)
    depth = min((pattern_count // max(region_patterns, 2)).bit_length(), _MAX_DEPTH)
    num_splits = pattern_count // (region_patterns << depth) + 1
    tree = KDTree(
        _rotate_patterns(
            pruned.orderBy(key_hash)
            .limit(_SAMPLE_PER_REGION << depth)
            .select(return_cols)
            .toArrow()
        ),
        depth,
    )

    @arrow_udf("long")
    def assign_region(*returns: pa.Array) -> pa.Array:
        return pa.array(tree.locate(_rotate_patterns(returns)))

    @arrow_udf("array<long>")
    def regions_within(*columns: pa.Array) -> pa.Array:
        pairs = zip(columns[0].to_numpy(), _rotate_patterns(columns[1:]))
        return pa.array(
            [np.flatnonzero(tree.gaps(point) <= radius) for radius, point in pairs]
        )

    candidates = pruned.select(
        *CANDLE_KEY,
        *return_cols,
        assign_region(*return_cols).alias("region"),
        pmod(key_hash, lit(num_splits)).alias("part"),
    )
    queries = keep_latest(patterns, ["asset_id"], ["candle_ts"]).withColumn(
        "region", assign_region(*return_cols)
    )
    queries = materialize(
        queries.withColumn("candle_ts", shift_time("candle_ts", -length * MINUTE)),
        "queries",
    )
    matches = _search_regions(
        queries.withColumn("radius", lit(math.inf)),
        candidates,
        return_cols,
        k,
        num_splits,
    )
    matches = materialize(_top_k_matches(matches, k), "matches")
    bounds = matches.filter(col("rank_no") == k).select(
        "asset_id", (col("distance") * _RADIUS_MARGIN).alias("radius")
    )
    bounded = queries.join(bounds, "asset_id", "left").fillna({"radius": math.inf})
    expanded = bounded.withColumn(
        "region",
        explode(array_remove(regions_within("radius", *return_cols), col("region"))),
    )
    return _top_k_matches(
        matches.drop("rank_no").union(
            _search_regions(expanded, candidates, return_cols, k, num_splits)
        ),
        k,
    )


def _limit_duplicate_patterns(
    patterns: DataFrame, return_cols: list[str], k: int
) -> DataFrame:
    """Keep the earliest ``k`` duplicates of each pattern (e.g. flat prices); later ones can never rank in the top k."""
    hashed = patterns.withColumn("fingerprint", xxhash64(*return_cols))
    frequent = materialize(
        hashed.groupBy("fingerprint").count().filter(col("count") > k), "copies"
    )
    if frequent.isEmpty():
        return patterns
    row_number = F.row_number().over(
        Window.partitionBy(*return_cols).orderBy("candle_ts", "asset_id")
    )
    duplicates = hashed.join(frequent, "fingerprint", "left_semi").withColumn(
        "copy_no", row_number
    )
    earliest = duplicates.filter(col("copy_no") <= k).drop("copy_no")
    return hashed.join(frequent, "fingerprint", "left_anti").unionByName(earliest)


def _rotate_patterns(returns: pa.Table | tuple[pa.Array, ...]) -> np.ndarray:
    """Apply a fixed rotation that preserves distances but spreads the many zero returns along every axis."""
    matrix = np.column_stack([column.to_numpy() for column in returns])
    rotation, _ = np.linalg.qr(
        np.random.default_rng(0).normal(size=(matrix.shape[1],) * 2)
    )
    return matrix @ rotation


def _search_regions(
    queries: DataFrame,
    candidates: DataFrame,
    return_cols: list[str],
    k: int,
    num_splits: int,
) -> DataFrame:
    """Search each query's ``region`` for patterns within its ``radius`` that ended at or before its ``candle_ts``."""

    def search_group(query_table: pa.Table, pattern_table: pa.Table) -> pa.Table:
        match_indices = [np.empty(0, np.int64)] * len(query_table)
        if len(query_table) and len(pattern_table):
            pattern_table = pattern_table.sort_by(
                [(name, "ascending") for name in CANDLE_KEY]
            )
            index = PointCellIndex(
                _rotate_patterns(pattern_table.select(return_cols)),
                pattern_table["candle_ts"].to_numpy(),
            )
            query_args = zip(
                _rotate_patterns(query_table.select(return_cols)),
                query_table["candle_ts"].to_numpy(),
                query_table["radius"].to_numpy(),
            )
            match_indices = [
                index.nearest(point, cutoff_ts, k, radius)
                for point, cutoff_ts, radius in query_args
            ]
        query_table = query_table.take(
            np.repeat(
                np.arange(len(query_table)),
                np.fromiter(map(len, match_indices), np.int64),
            )
        )
        pattern_table = pattern_table.take(
            np.concatenate([np.empty(0, np.int64), *match_indices])
        )
        distances = np.linalg.norm(
            [
                query_table[name].to_numpy() - pattern_table[name].to_numpy()
                for name in return_cols
            ],
            axis=0,
        )
        columns = [
            query_table["asset_id"],
            pattern_table["asset_id"],
            pattern_table["candle_ts"].cast(pa.timestamp("us", "UTC")),
            distances,
        ]
        return pa.table(columns, ["asset_id", "match_asset_id", "match_ts", "distance"])

    replicated = queries.withColumn(
        "part", expr(f"explode(sequence(0L, {num_splits - 1:d}L))")
    )
    cogrouped = replicated.groupBy("region", "part").cogroup(
        candidates.groupBy("region", "part")
    )
    return cogrouped.applyInArrow(
        search_group,
        "asset_id string, match_asset_id string, match_ts timestamp, distance double",
    )


def _top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("asset_id").orderBy("distance", "match_ts", "match_asset_id")
    )
    ranked = matches.select(
        "asset_id", rank.alias("rank_no"), "match_asset_id", "match_ts", "distance"
    )
    return ranked.filter(col("rank_no") <= k)
