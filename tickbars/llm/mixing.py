"""Mix sources to target weights by systematic sampling, using only built-in Spark functions.

Within a source, each document gets an interval of the cumulative sum of expected copies. The intervals are shifted
by a single random offset, and a document is emitted once per integer in its interval (Madow, "On the Theory of
Systematic Sampling, II", 1949). Sorting by size keeps each source's deviation from its target below the size of its
longest document.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    spark_partition_id,
    try_divide,
    when,
    xxhash64,
)

from tickbars.llm.corpus import quoted_column_names, deduplicate_documents
from tickbars.llm.tasks import unique_column_name
from tickbars.llm.words import WORD_PATTERN
from tickbars.operators.joins import broadcast_if_small, join_summary
from tickbars.scratch import materialize

# Adds a ``weight`` column to a DataFrame of distinct sources.
Weighting = Callable[[DataFrame], DataFrame]

# Expected copies and weights are summed as decimals so that the results do not depend on partitioning.
_COPIES = "decimal(24, 12)"
_SUM = "decimal(32, 12)"
_WEIGHT = "decimal(38, 20)"


def weight_by_name(weights: Mapping[str | None, float]) -> Weighting:
    """Assign weights by source name. Sources missing from ``weights`` get a weight of 0."""
    cases = [
        when(col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn("weight", coalesce(*cases, lit(0.0)))


def weight_round_robin(weights: Sequence[float]) -> Weighting:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = _with_exclusive_prefix_sum(
            sources, lit(1), [], [asc_nulls_last("source")]
        )
        weight_index = col("before").cast("long") % len(weights)
        return ranked.select(
            *sources.columns,
            lit([float(weight) for weight in weights])[weight_index].alias("weight"),
        )

    return assign_weights


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    volume: float = 1.0,
    max_repeats: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Compute how many ``copies`` of each document to include in the mix.

    A budget of ``volume`` times the corpus word count is allocated to sources by weight. Each source's ``target`` is
    capped at ``max_repeats`` times its ``source_size``, and the excess is redistributed to the other sources. Returns
    ``doc_id``, ``source``, ``size`` (in words), ``source_size``, ``target`` and ``copies``. The plan is deterministic
    for a given ``seed``.

    Null is treated as a separate source. Null and empty texts have size 0 and are sampled normally, but a source with
    no words contributes no copies. Ties in size are broken by a hash of the id. Ids are handled as in
    :func:`deduplicate_documents`, other columns are ignored, and empty input returns an empty plan.
    """
    word_count = (
        coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0))
        .cast("long")
        .alias("size")
    )
    doc_sizes = deduplicate_documents(docs.select("doc_id", "text", "source")).select(
        "doc_id", "source", word_count
    )
    doc_sizes = materialize(doc_sizes, "sizes")
    sources = materialize(
        weighting(doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))),
        "sources",
    )
    sampling_rate = coalesce(try_divide("target", "source_size"), lit(0.0)).cast(
        _COPIES
    )
    targets = _with_targets(sources, volume, max_repeats).select(
        "source", "source_size", "target", sampling_rate.alias("rate")
    )
    doc_rates = join_summary(doc_sizes, materialize(targets, "targets"), ["source"])
    intervals = _with_exclusive_prefix_sum(
        doc_rates,
        col("rate"),
        ["source"],
        ["size", xxhash64("doc_id", lit(seed)), "doc_id"],
    )
    start = col("before") + _hash_to_uniform(xxhash64("source", lit(seed)))
    copies = (floor(start + col("rate")) - floor(start)).cast("long")
    return intervals.select(
        "doc_id", "source", "size", "source_size", "target", copies.alias("copies")
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each document according to ``plan``, preserving its columns and adding a 1-based ``copy`` number.

    An existing ``copy`` column is overwritten.
    """
    copies_col = unique_column_name(docs, "copies")
    sampled = materialize(
        plan.filter("copies > 0").select("doc_id", col("copies").alias(copies_col)),
        "mix",
    )
    joined = deduplicate_documents(docs).join(broadcast_if_small(sampled), "doc_id")
    return joined.select(
        *quoted_column_names(docs.drop("copy")),
        explode(sequence(lit(1), copies_col)).alias("copy"),
    )


def _with_targets(sources: DataFrame, volume: float, max_repeats: float) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit weight until uncapped sources use the remaining budget.

    Each iteration is a single aggregation, so this scales to as many sources as documents. It is Newton's method on a
    concave function, so it never overshoots and converges exactly, usually within a few iterations.
    """
    capacity = col("source_size") * float(max_repeats)
    weight = col("weight")
    budget = F.sum("source_size") * float(volume)
    words_per_weight = 0.0
    while True:
        is_capped = capacity < weight * words_per_weight
        remaining_budget = budget - F.sum(
            when(is_capped, col("source_size")).otherwise(0)
        ) * float(max_repeats)
        next_words_per_weight = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight.cast(_WEIGHT))))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target", least(capacity, weight * words_per_weight)
            )
        words_per_weight = next_words_per_weight


def _with_exclusive_prefix_sum(
    df: DataFrame, value: Column, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Add ``before``, the sum of ``value`` over earlier rows with the same ``key``. Skewed keys span partitions."""
    partitioned = materialize(
        df.repartitionByRange(*key, *order).withColumn("slice", spark_partition_id()),
        "slices",
    )
    partition_totals = partitioned.groupBy(*key, "slice").agg(
        F.sum(value).alias("total")
    )
    offset = F.sum("total").over(Window.partitionBy(*key).orderBy("slice")).cast(
        _SUM
    ) - col("total")
    partition_offsets = partition_totals.select(
        *key, "slice", offset.cast(_SUM).alias("carried")
    )
    local_window = (
        Window.partitionBy(*key, "slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_sums = partitioned.withColumn(
        "within", (F.sum(value).over(local_window) - value).cast(_SUM)
    )
    return join_summary(local_sums, partition_offsets, [*key, "slice"]).withColumn(
        "before", col("carried") + col("within")
    )


def _hash_to_uniform(hash_col: Column) -> Column:
    return (pmod(hash_col, lit(10**9)) / 10**9).cast(_COPIES)
