"""Skew-resistant running computations that split each key's history across tasks.

``Window.partitionBy("symbol")`` sorts all rows of a hot symbol in a single task. This module splits each
history into slices instead. Each slice is aggregated to one summary row, a window over those summaries computes
every slice's carry-in from the earlier slices, and the carry-in is prepended to the slice as an extra row. An
ordinary window per slice then gives the same result as a window over the full history.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    flatten,
    greatest,
    isnotnull,
    isnull,
    last,
    lit,
    max_by,
    pmod,
    posexplode,
    reverse,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tickbars.functions.columns import ColumnOrName, as_column
from tickbars.functions.times import time_bucket_index
from tickbars.scratch import materialize

# Groups with more rows than this are too large for a single task.
MAX_GROUP_ROWS = 50_000
_SKEW_HASH_BUCKETS = 65_536

_SLICE_COL = "_slice"
# Null for input rows; for carry-in rows, their sort position at the start of the slice.
_CARRY_IN_COL = "_inherited"

# exp(-746) underflows to zero as a double, and exp(200) is well below overflow.
_UNDERFLOW_EXPONENT = 746
_SAFE_EXPONENT = 200
_MAX_BLOCK_ROWS = 65_536


@dataclass(frozen=True)
class Timeline:
    """Defines histories grouped by ``keys``, totally ordered by ``order`` and split by a non-decreasing ``slice``.

    Set ``partitioned`` only if the input is already partitioned by keys and slice, and none of those is null.
    """

    keys: Sequence[str]
    order: Sequence[str]
    slice: Column
    partitioned: bool = False


def has_oversized_group(
    df: DataFrame, group_cols: Sequence[ColumnOrName], max_rows: int = MAX_GROUP_ROWS
) -> bool:
    """Return True if any group has more than ``max_rows`` rows. Only the grouping columns are scanned."""
    return not _find_oversized_groups(df, group_cols, max_rows).isEmpty()


def split_oversized_groups(
    df: DataFrame, group_cols: Sequence[str], max_rows: int = MAX_GROUP_ROWS
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into two sets of whole groups, with every group of more than ``max_rows`` rows in the second.

    Groups are hashed into a fixed number of buckets, so the broadcast stays small at any input size. A small
    group that shares a bucket with an oversized one also ends up in the second set.
    """
    bucket = pmod(xxhash64(*group_cols), lit(_SKEW_HASH_BUCKETS))
    buckets = (
        _find_oversized_groups(df, group_cols, max_rows)
        .select(bucket.alias("_bucket"))
        .distinct()
    )
    skewed_buckets = broadcast(materialize(buckets, "crowded-buckets"))
    join_condition = bucket == col("_bucket")
    return df.join(skewed_buckets, join_condition, "left_anti"), df.join(
        skewed_buckets, join_condition, "left_semi"
    )


def choose_slice_width(
    df: DataFrame, keys: Sequence[str], time_col: str, width_s: int
) -> int:
    """Reduce ``width_s``, to a minimum of one second, until no key has an oversized time slice."""
    while width_s > 1 and has_oversized_group(
        df, [*keys, time_bucket_index(time_col, width_s)]
    ):
        width_s = math.ceil(width_s / 8)
    return width_s


def assign_balanced_slices(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> tuple[DataFrame, Timeline]:
    """Assign rows to evenly sized slices regardless of skew in ``order``, and return them with their timeline.

    This costs one more shuffle than slicing by time. Range boundaries come from sampling, so the result is
    materialized; a retried task could not reproduce them.
    """
    range_partitioned = df.repartitionByRange(*keys, *order).withColumn(
        _SLICE_COL, spark_partition_id()
    )
    return materialize(range_partitioned, "slices"), Timeline(
        keys, order, col(_SLICE_COL)
    )


@dataclass(frozen=True)
class RunningAggregate:
    """An associative aggregate of ``value`` that skips nulls. ``merge`` combines an earlier and a later result."""

    value: Column
    aggregate: Callable[[str], Column]
    merge: Callable[[Column, Column], Column]
    depends_on_order: bool = False


def total(value: ColumnOrName) -> RunningAggregate:
    """Return a running sum of ``value``."""
    return RunningAggregate(
        as_column(value),
        F.sum,
        lambda earlier, later: coalesce(earlier + later, earlier, later),
    )


def highest(value: ColumnOrName) -> RunningAggregate:
    """Return a running maximum of ``value``."""
    return RunningAggregate(as_column(value), F.max, greatest)


def latest(value: ColumnOrName) -> RunningAggregate:
    """Return a running aggregate that keeps the last non-null ``value``."""
    last_non_null = partial(last, ignorenulls=True)
    return RunningAggregate(
        as_column(value),
        last_non_null,
        lambda earlier, later: coalesce(later, earlier),
        depends_on_order=True,
    )


def with_preceding_aggregates(
    df: DataFrame, timeline: Timeline, **aggs: RunningAggregate
) -> DataFrame:
    """Add one column per aggregate, computed over all preceding rows with the same keys, or null if there are none."""

    def summarize_slice(name: str, agg: RunningAggregate) -> Column:
        if not agg.depends_on_order:
            return agg.aggregate(name)
        return max_by(name, when(isnotnull(name), _sort_key(timeline)))

    inputs = df.withColumns(
        {_SLICE_COL: timeline.slice, **{name: agg.value for name, agg in aggs.items()}}
    )
    summaries = inputs.groupBy(*timeline.keys, _SLICE_COL).agg(
        *(summarize_slice(name, agg).alias(name) for name, agg in aggs.items())
    )
    preceding_slices = _cross_slice_window(timeline).rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry_in = summaries.withColumns(
        {
            _CARRY_IN_COL: lit(0),
            **{
                name: agg.aggregate(name).over(preceding_slices)
                for name, agg in aggs.items()
            },
        }
    )
    if timeline.partitioned:
        return _aggregate_prepartitioned(inputs, carry_in, timeline, aggs)
    preceding_rows = _within_slice_window(timeline).rowsBetween(
        Window.unboundedPreceding, -1
    )
    result_cols = {
        name: agg.aggregate(name).over(preceding_rows) for name, agg in aggs.items()
    }
    return _evaluate_with_carry_in(inputs, carry_in, result_cols)


def with_trailing_window(
    df: DataFrame,
    timeline: Timeline,
    value_col: str,
    lookback: int,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
) -> DataFrame:
    """Add window columns that read ``value_col`` from the current row and at most ``lookback`` preceding rows.

    ``build_columns`` receives the ordered window and sets its own row frames. The lookback may span any
    number of slices.
    """
    inputs = df.withColumn(_SLICE_COL, timeline.slice)
    newest_first = Window.partitionBy(*timeline.keys, _SLICE_COL).orderBy(
        *map(desc, timeline.order)
    )
    tails = (
        inputs.withColumn("_age", row_number().over(newest_first))
        .filter(col("_age") <= lookback)
        .groupBy(*timeline.keys, _SLICE_COL)
        .agg(
            sort_array(collect_list(struct("_age", value_col)), asc=False)[
                value_col
            ].alias("_tail")
        )
    )
    # Every slice has at least one row, so the last `lookback` slices always cover the lookback.
    preceding_values = flatten(
        collect_list("_tail").over(
            _cross_slice_window(timeline).rowsBetween(-lookback, -1)
        )
    )
    carry_in = tails.withColumn(
        "_tail", reverse(F.slice(reverse(preceding_values), 1, lookback))
    ).select(
        *timeline.keys, _SLICE_COL, posexplode("_tail").alias(_CARRY_IN_COL, value_col)
    )
    return _evaluate_with_carry_in(
        inputs, carry_in, build_columns(_within_slice_window(timeline))
    )


def with_decayed_sums(
    df: DataFrame, keys: Sequence[str], position: str, **sums: tuple[Column, float]
) -> DataFrame:
    """Add an exponentially decayed sum, ``name = decay * previous name + value``, for each ``name=(value, decay)``.

    ``position`` must number each key's rows consecutively from 0, and ``0 < decay < 1``. Within a block of
    positions, the recurrence is a running sum of rescaled values. A block's carry-in includes every earlier block
    whose weight does not underflow to zero as a double, so there is no truncation error.
    """
    if not all(0 < decay < 1 for _, decay in sums.values()):
        raise ValueError("every decay must lie strictly between 0 and 1")
    decay_rates = {name: -math.log(decay) for name, (_, decay) in sums.items()}
    block_size = max(
        1, min(_MAX_BLOCK_ROWS, int(_SAFE_EXPONENT / max(decay_rates.values())))
    )
    lookback_blocks = math.ceil(
        _UNDERFLOW_EXPONENT / (block_size * min(decay_rates.values()))
    )
    block_timeline = Timeline(keys, [position], expr(f"{position} div {block_size}"))

    def decay_factor(name: str) -> Column:
        """Return the fraction of the block's carry-in that remains at the current row."""
        return expr(f"exp(-{decay_rates[name]!r}d * ({position} % {block_size} + 1))")

    def compute_carry_in(name: str) -> Column:
        block_decay = math.exp(-decay_rates[name] * block_size)
        return F.aggregate(
            name, lit(0.0), lambda acc, block_sum: (acc + block_sum) * block_decay
        )

    rescaled = {name: value / decay_factor(name) for name, (value, _) in sums.items()}
    inputs = df.withColumns({_SLICE_COL: block_timeline.slice, **rescaled})
    preceding_blocks = _cross_slice_window(block_timeline).rowsBetween(
        -lookback_blocks, -1
    )
    carry_in = (
        inputs.groupBy(*keys, _SLICE_COL)
        .agg(*(F.sum(name).alias(name) for name in sums))
        .withColumns({name: collect_list(name).over(preceding_blocks) for name in sums})
        .withColumns(
            {_CARRY_IN_COL: lit(0), **{name: compute_carry_in(name) for name in sums}}
        )
    )
    running_window = _within_slice_window(block_timeline).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return _evaluate_with_carry_in(
        inputs,
        carry_in,
        {name: F.sum(name).over(running_window) * decay_factor(name) for name in sums},
    )


def _find_oversized_groups(
    df: DataFrame, group_cols: Sequence[ColumnOrName], max_rows: int
) -> DataFrame:
    return df.groupBy(*group_cols).count().filter(col("count") > max_rows)


def _aggregate_prepartitioned(
    inputs: DataFrame,
    carry_in: DataFrame,
    timeline: Timeline,
    aggs: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Aggregate each slice in its existing partition, then join its carry-in. A union would reshuffle every row."""
    group_cols = [*timeline.keys, _SLICE_COL]
    preceding_rows = (
        Window.partitionBy(*group_cols)
        .orderBy(*timeline.order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    partial_aggs = inputs.withColumns(
        {name: agg.aggregate(name).over(preceding_rows) for name, agg in aggs.items()}
    )
    prefixed_carry_in = carry_in.select(
        *group_cols, *(col(name).alias(_CARRY_IN_COL + name) for name in aggs)
    )
    merged_cols = {
        name: agg.merge(col(_CARRY_IN_COL + name), col(name))
        for name, agg in aggs.items()
    }
    # The number of slices grows with the input, so the carry-in is never broadcast.
    return (
        partial_aggs.join(prefixed_carry_in.hint("merge"), group_cols)
        .withColumns(merged_cols)
        .select(inputs.columns)
        .drop(_SLICE_COL)
    )


def _sort_key(timeline: Timeline) -> Column:
    # A plain column allows hash aggregation, whereas a struct would force sort-based aggregation.
    return (
        col(timeline.order[0]) if len(timeline.order) == 1 else struct(*timeline.order)
    )


def _cross_slice_window(timeline: Timeline) -> WindowSpec:
    return Window.partitionBy(*timeline.keys).orderBy(_SLICE_COL)


def _within_slice_window(timeline: Timeline) -> WindowSpec:
    return Window.partitionBy(*timeline.keys, _SLICE_COL).orderBy(
        asc_nulls_last(_CARRY_IN_COL), *timeline.order
    )


def _evaluate_with_carry_in(
    inputs: DataFrame, carry_in: DataFrame, result_cols: Mapping[str, Column]
) -> DataFrame:
    combined = inputs.unionByName(carry_in, allowMissingColumns=True)
    return (
        combined.withColumns(dict(result_cols))
        .filter(isnull(_CARRY_IN_COL))
        .drop(_SLICE_COL, _CARRY_IN_COL)
    )
