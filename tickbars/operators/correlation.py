"""Pairwise correlation of asset returns.

A self-join on time would produce a row for every asset pair in every minute. Instead, assets are hash-partitioned
into blocks and time is bucketed into slices. Each task processes a tile (two blocks over one slice) and computes the
moments of all its pairs with a few matrix products. Pairs within a block are computed in one of the tiles that
already contain that block. The tiles of each block pair are merged as matrices, and only the asset pairs that pass
the filters are then emitted as rows.

The moments are means and sums of squared deviations, merged using the method of Chan, Golub and LeVeque (1979), so
near-constant returns lose no precision and constant returns have a variance of exactly zero.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_distinct,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    unix_micros,
)

from tickbars.functions.times import DAY, MINUTE, shift_time, time_bucket_index
from tickbars.operators.graph import connected_components
from tickbars.operators.ordered import has_oversized_group, split_oversized_groups
from tickbars.operators.returns import (
    CANDLE_KEY,
    deduplicate_candles,
    compute_minute_returns,
    filter_valid_candles,
)
from tickbars.session import get_shuffle_partitions

ASSETS_PER_BLOCK = 256
SLICE_S = DAY
# An asset's slice with more than two rows per minute is deduplicated before it is shuffled to a single task.
_MAX_SLICE_ROWS = 2 * SLICE_S // MINUTE
# A slice of minute-aligned timestamps fits in one dense matrix; unaligned timestamps need additional ones.
_DENSE_ROWS = 1_536
# A centred sum of squares below this fraction of the uncorrected sum has lost digits to cancellation and is recomputed.
_CANCELLATION_TOLERANCE = 1e-4
_DIRECT_PAIR_BATCH_SIZE = 1_024

_TILE_DDL = "low int, high int, low_assets array<string>, high_assets array<string>, moments binary"
_PAIR_DDL = "asset_a string, asset_b string, shared_count bigint, correlation double"


def count_blocks(history: DataFrame, block_assets: int = ASSETS_PER_BLOCK) -> int:
    """Return the number of blocks needed for about ``block_assets`` assets per block."""
    return max(
        1,
        math.ceil(
            history.agg(approx_count_distinct("asset_id", 0.1)).first()[0]
            / block_assets
        ),
    )


def compute_return_correlation(
    history: DataFrame,
    min_overlap: int = 30,
    block_assets: int = ASSETS_PER_BLOCK,
    at_least: float | None = None,
) -> DataFrame:
    """Compute the Pearson correlation of each asset pair's minute returns over their shared timestamps.

    The correlation is null if either series is constant. ``asset_a`` sorts before ``asset_b``. If ``at_least`` is
    set, pairs below it are filtered out before rows are created.
    """
    num_blocks = max(2, count_blocks(history, block_assets))
    tiles = _group_returns_by_tile(_assign_slices(history), num_blocks).applyInArrow(
        _compute_tile_moments, _TILE_DDL
    )

    def correlate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _to_correlation_batch(
            reduce(_merge_tiles, _deserialize_tiles(batches)),
            max(min_overlap, 1),
            at_least,
        )

    return tiles.groupBy("low", "high").applyInArrow(correlate, _PAIR_DDL)


def find_correlation_groups(
    history: DataFrame, threshold: float = 0.5, min_overlap: int = 30
) -> DataFrame:
    """Group assets into connected components, with an edge for each correlation of at least ``threshold``."""
    edges = compute_return_correlation(history, min_overlap, at_least=threshold)
    assets = filter_valid_candles(history).select("asset_id").distinct()
    return connected_components(assets, edges.select("asset_a", "asset_b")).toDF(
        "asset_id", "group_id", "group_size"
    )


def _assign_slices(history: DataFrame) -> DataFrame:
    """Add a ``slice`` column, copying each slice's last minute into the next slice for its lookback."""
    group_key = ["asset_id", "slice"]
    candles = history.dropna(subset=CANDLE_KEY).withColumn(
        "slice", time_bucket_index("candle_ts", SLICE_S)
    )
    if has_oversized_group(candles, group_key, _MAX_SLICE_ROWS):
        regular, oversized = split_oversized_groups(candles, group_key, _MAX_SLICE_ROWS)
        deduplicated = deduplicate_candles(oversized, ["row_id"])
        candles = regular.select(deduplicated.columns).unionByName(deduplicated)
    slices = array(
        time_bucket_index("candle_ts", SLICE_S),
        time_bucket_index(shift_time("candle_ts", MINUTE), SLICE_S),
    )
    return candles.withColumn("slice", explode(array_distinct(slices)))


def _group_returns_by_tile(sliced: DataFrame, num_blocks: int) -> GroupedData:
    """Compute minute returns and group them by slice and pair of distinct blocks."""

    def compute_block_returns(candles: DataFrame) -> DataFrame:
        return compute_minute_returns(candles, period="slice").select(
            "asset_id",
            "log_return",
            unix_micros("candle_ts").alias("time"),
            "slice",
            expr(f"int(pmod(xxhash64(asset_id), {num_blocks:d})) as block"),
        )

    if num_blocks == 2:
        # Each slice is a single tile, so partitioning the candles by slice avoids a shuffle of the returns.
        # Slices are few and large, so assign them to partitions round-robin; hash collisions would cause skew.
        with_int_slice = sliced.withColumn("slice", col("slice").cast("int"))
        repartitioned = with_int_slice.repartitionById(
            get_shuffle_partitions(sliced.sparkSession), "slice"
        )
        return (
            compute_block_returns(repartitioned)
            .withColumns({"low": lit(0), "high": lit(1)})
            .groupBy("slice")
        )
    replicated = compute_block_returns(sliced).withColumn(
        "partner",
        expr(f"explode(array_remove(sequence(0, {num_blocks - 1:d}), block))"),
    )
    paired = replicated.withColumns(
        {"low": least("block", "partner"), "high": greatest("block", "partner")}
    )
    return paired.drop("partner").groupBy("low", "high", "slice")


def _compute_tile_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a tile's cross-block moments. Tile (n - 1, n) also yields those within block n, and (0, 1) within block 0."""
    tile = pa.Table.from_batches(batches)
    low, high = tile["low"][0], tile["high"][0]
    yield _compute_block_moments(tile, low, high)
    if high.as_py() == low.as_py() + 1:
        yield _compute_block_moments(tile, high, high)
    if high.as_py() == 1:
        yield _compute_block_moments(tile, low, low)


def _compute_block_moments(
    tile: pa.Table, low: pa.Scalar, high: pa.Scalar
) -> pa.RecordBatch:
    """Return one row with the assets of blocks ``low`` and ``high``, which may be equal, and their pairwise moments."""
    asset_ids = [
        tile["asset_id"].filter(pc.equal(tile["block"], block)).unique()
        for block in (low, high)
    ]
    column_indices = [
        pc.index_in(tile["asset_id"], assets).fill_null(-1).to_numpy()
        for assets in asset_ids
    ]
    chunk_ids, row_indices = np.divmod(
        pc.index_in(tile["time"], tile["time"].unique()).to_numpy(), _DENSE_ROWS
    )
    returns = tile["log_return"].to_numpy()

    def to_dense(side: int, chunk_id: int) -> np.ndarray:
        mask = (chunk_ids == chunk_id) & (column_indices[side] >= 0)
        matrix = np.full((row_indices.max() + 1, len(asset_ids[side])), np.nan)
        matrix[row_indices[mask], column_indices[side][mask]] = returns[mask]
        return matrix

    moments = reduce(
        _merge_moments,
        (
            _compute_pairwise_moments(to_dense(0, chunk_id), to_dense(1, chunk_id))
            for chunk_id in range(chunk_ids.max() + 1)
        ),
    )
    asset_lists = [
        pa.ListArray.from_arrays([0, len(assets)], assets) for assets in asset_ids
    ]
    fields = ["low", "high", "low_assets", "high_assets", "moments"]
    return pa.record_batch([[low], [high], *asset_lists, [moments.tobytes()]], fields)


def _compute_pairwise_moments(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the count, means and centred sums of squares and products per column pair, skipping rows with a NaN."""
    left_mask, right_mask = (np.isfinite(side).astype(float) for side in (left, right))
    left_mean = np.nansum(left, axis=0) / left_mask.sum(axis=0).clip(min=1)
    right_mean = np.nansum(right, axis=0) / right_mask.sum(axis=0).clip(min=1)
    x = np.nan_to_num(left - left_mean)
    y = np.nan_to_num(right - right_mean)
    count = left_mask.T @ right_mask
    x_shift = x.T @ right_mask / count.clip(min=1)
    y_shift = left_mask.T @ y / count.clip(min=1)
    x_squares = (x * x).T @ right_mask
    y_squares = left_mask.T @ (y * y)
    centred_sums = [
        x_squares - count * x_shift**2,
        y_squares - count * y_shift**2,
        x.T @ y - count * x_shift * y_shift,
    ]
    moments = np.array(
        [count, left_mean[:, None] + x_shift, right_mean + y_shift, *centred_sums]
    )
    unstable_pairs = np.argwhere(
        (centred_sums[0] < _CANCELLATION_TOLERANCE * x_squares)
        | (centred_sums[1] < _CANCELLATION_TOLERANCE * y_squares)
    )
    for start in range(0, len(unstable_pairs), _DIRECT_PAIR_BATCH_SIZE):
        a, b = unstable_pairs[start : start + _DIRECT_PAIR_BATCH_SIZE].T
        moments[1:, a, b] = _compute_direct_moments(np.array([left[:, a], right[:, b]]))
    return np.where(count > 0, moments, 0.0)


def _compute_direct_moments(pairs: np.ndarray) -> list[np.ndarray]:
    """Return the means and centred sums of paired columns, shifting each by its minimum for numerical stability."""
    shared = np.where(np.isfinite(pairs).all(axis=0), pairs, np.nan)
    minima = np.nanmin(shared, axis=1, keepdims=True)
    shifted_means = np.nanmean(shared - minima, axis=1, keepdims=True)
    x, y = np.nan_to_num(shared - minima - shifted_means)
    return [
        *(minima + shifted_means)[:, 0],
        (x * x).sum(axis=0),
        (y * y).sum(axis=0),
        (x * y).sum(axis=0),
    ]


def _merge_moments(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    count, (dx, dy) = first[0] + second[0], second[1:3] - first[1:3]
    weight = second[0] / count.clip(min=1)
    centred_sums = (
        first[3:]
        + second[3:]
        + first[0] * weight * np.array([dx * dx, dy * dy, dx * dy])
    )
    return np.array(
        [count, first[1] + weight * dx, first[2] + weight * dy, *centred_sums]
    )


def _deserialize_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, pa.Array, np.ndarray]]:
    for batch in batches:
        for low, high, moments in zip(
            batch["low_assets"], batch["high_assets"], batch["moments"]
        ):
            yield low.values, high.values, np.frombuffer(moments.as_py()).reshape(
                6, len(low), len(high)
            )


def _merge_tiles(
    *tiles: tuple[pa.Array, pa.Array, np.ndarray]
) -> tuple[pa.Array, pa.Array, np.ndarray]:
    low_assets, high_assets = (
        pa.concat_arrays([tile[side] for tile in tiles]).unique() for side in (0, 1)
    )
    aligned = np.zeros((len(tiles), 6, len(low_assets), len(high_assets)))
    for target, (low, high, moments) in zip(aligned, tiles):
        target[
            :,
            pc.index_in(low, low_assets).to_numpy()[:, None],
            pc.index_in(high, high_assets).to_numpy(),
        ] = moments
    return low_assets, high_assets, _merge_moments(*aligned)


def _to_correlation_batch(
    tile: tuple[pa.Array, pa.Array, np.ndarray],
    min_overlap: int,
    at_least: float | None,
) -> pa.RecordBatch:
    low_assets, high_assets, (count, _, _, sum_xx, sum_yy, sum_xy) = tile
    denominator = np.sqrt(sum_xx) * np.sqrt(sum_yy)
    correlation = np.divide(
        sum_xy,
        denominator,
        out=np.full(denominator.shape, np.nan),
        where=denominator > 0,
    ).clip(-1, 1)
    mask = (count >= min_overlap) & (at_least is None or correlation >= at_least)
    a, b = np.nonzero(np.triu(mask, 1) if low_assets.equals(high_assets) else mask)
    asset_ids = [
        compute_fn(low_assets.take(a), high_assets.take(b))
        for compute_fn in (pc.min_element_wise, pc.max_element_wise)
    ]
    values = [
        count[a, b].astype(np.int64),
        pa.array(correlation[a, b], from_pandas=True),
    ]
    return pa.record_batch(
        [*asset_ids, *values], ["asset_a", "asset_b", "shared_count", "correlation"]
    )
