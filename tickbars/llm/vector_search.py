"""Exact top-k inner product search on a pivot-distance index.

As in iDistance (Jagadish et al., 2005), each vector is keyed by its nearest pivot and its distance to it. By the
triangle inequality, a vector at distance r from a pivot p is at least ``|d(q, p) - r|`` from a query q. Since
``2 q.x = |q|^2 + |x|^2 - d(q, x)^2``, this gives an upper bound on its score. The search expands through a pivot's
annuli, starting from the query's own radius, until the bound falls below the k-th best score so far.

Each query first searches one shard of its nearest pivot, then any other shards that the resulting score threshold
cannot prune. Pruning effectiveness depends on how clustered the vectors are; the result is always exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    shiftleft,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from tickbars.llm.tasks import ColumnArrays, map_groups, share
from tickbars.operators.joins import join_summary
from tickbars.scratch import materialize

_ANNULUS_ROWS = 256
_QUERY_ROWS = 256
# Bounds are relaxed by this fraction of the squared norms involved, which far exceeds any rounding error.
_BOUND_TOLERANCE = 1e-6


@dataclass(frozen=True)
class PivotIndex:
    """A vector index. ``entries`` has each vector with its pivot and radius; ``regions`` has statistics per pivot."""

    pivots: Broadcast
    entries: DataFrame
    regions: DataFrame


def build_index(
    vectors: DataFrame,
    max_pivots: int = 1024,
    sample_rows: int = 16_384,
    shard_rows: int = 32_768,
) -> PivotIndex:
    """Build a pivot index from a DataFrame of ``vec_id`` and ``embedding``.

    Up to ``max_pivots`` pivots are fitted by k-means on at most ``sample_rows`` vectors; they only affect performance.
    A pivot with more than ``shard_rows`` vectors is split into shards by a hash of the id.

    Rows with a null id, a null vector or a null or non-finite component are dropped. Rows are deduplicated by id,
    keeping the lexicographically greatest vector. Shorter vectors, including empty ones, are zero-padded, and other
    columns are ignored.
    """
    valid_vectors = materialize(_clean_vectors(vectors), "vectors")
    sample = _to_matrix(
        valid_vectors.orderBy(xxhash64("id"))
        .limit(sample_rows)
        .toArrow()["vector"]
        .combine_chunks()
    )
    pivots = share(
        vectors.sparkSession,
        _fit_pivots(
            sample, min(max_pivots, math.isqrt(valid_vectors.count() // 16) + 1)
        ),
    )
    entries = materialize(_with_nearest_pivot(valid_vectors, pivots), "pivot-index")
    regions = entries.groupBy("pivot").agg(
        ceil(count("*") / shard_rows).alias("shards"),
        F.min("radius").alias("inner"),
        F.max("radius").alias("outer"),
        F.max("square").alias("longest"),
    )
    return PivotIndex(pivots, entries, materialize(regions, "pivot-regions"))


def search_top_k(
    index: PivotIndex, queries: DataFrame, k: int = 10, skip_own: bool = True
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Queries have the same columns as the indexed table and are cleaned the same way. Ties go to the smaller id, and
    ``skip_own`` excludes the vector with the query's id. Integer vectors are scored exactly, provided the score fits
    in 64 bits. If there are fewer than ``k`` candidates, all are returned, so an empty table gives no rows.
    """
    with_pivot = _with_nearest_pivot(_clean_vectors(queries), index.pivots)
    with_home_shard = materialize(
        _with_shard(with_pivot, index).withColumnRenamed("shard", "home"), "queries"
    )
    initial_probes = with_home_shard.select(
        "id", "vector", col("home").alias("shard"), lit(-math.inf).alias("floor")
    )
    initial_hits = materialize(
        _search_shards(index, initial_probes.dropna(subset="shard"), k, skip_own),
        "nearby",
    )
    thresholds = initial_hits.groupBy(col("query_id").alias("id")).agg(
        when(count("*") == k, F.min("score")).alias("floor")
    )
    with_threshold = join_summary(
        with_home_shard, thresholds, ["id"], "left"
    ).withColumn("floor", coalesce("floor", lit(-math.inf)))
    candidates = initial_hits.union(
        _search_shards(
            index, _route_to_candidate_shards(index, with_threshold), k, skip_own
        )
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


class AnnulusIndex:
    """In-memory index of one shard's vectors, sorted by distance to the pivot and split into annuli."""

    def __init__(
        self, pivot: np.ndarray, ids: np.ndarray, vectors: np.ndarray, radii: np.ndarray
    ):
        self.pivot = pivot
        self.ids = ids
        self.vectors = vectors
        self.starts = np.arange(0, len(ids), _ANNULUS_ROWS)
        self.inner, self.outer = radii[self.starts], np.maximum.reduceat(
            radii, self.starts
        )
        self.longest = np.maximum.reduceat(_squared_norms(vectors), self.starts)
        self.scored = 0

    def search(
        self,
        queries: np.ndarray,
        thresholds: np.ndarray,
        k: int,
        excluded_ids: np.ndarray | None,
    ) -> list[np.ndarray]:
        """Return query row indices, vector ids and scores for each query's top ``k`` hits that meet its threshold."""
        distances = _pivot_distances(queries, self.pivot[None])
        bounds = _score_upper_bounds(
            _squared_norms(queries), distances, self.inner, self.outer, self.longest
        )
        thresholds = thresholds.copy()
        all_rows = np.arange(len(queries))
        top_k = [
            all_rows[:0],
            self.ids[:0],
            _inner_products(queries[:0], self.vectors[:0]).ravel(),
        ]
        for annuli in np.argsort(-bounds, axis=1).T:
            is_active = bounds[all_rows, annuli] >= thresholds
            if not is_active.any():
                break
            candidates = [top_k]
            for annulus in np.unique(annuli[is_active]):
                candidates.append(
                    self._scan(
                        annulus,
                        np.flatnonzero(is_active & (annuli == annulus)),
                        queries,
                        thresholds,
                        k,
                        excluded_ids,
                    )
                )
            rows, ids, scores = map(np.concatenate, zip(*candidates))
            order = np.lexsort((ids, -scores, rows))
            ranks = np.arange(len(order)) - np.searchsorted(rows[order], rows[order])
            thresholds[rows[order[ranks == k - 1]]] = scores[order[ranks == k - 1]]
            top_k = [values[order[ranks < k]] for values in (rows, ids, scores)]
        return top_k

    def _scan(
        self,
        annulus: int,
        rows: np.ndarray,
        queries: np.ndarray,
        thresholds: np.ndarray,
        k: int,
        excluded_ids: np.ndarray | None,
    ) -> list[np.ndarray]:
        annulus_slice = slice(
            self.starts[annulus], self.starts[annulus] + _ANNULUS_ROWS
        )
        scores = _inner_products(queries[rows], self.vectors[annulus_slice])
        ids = self.ids[annulus_slice]
        self.scored += scores.size
        # Keep the top k + 1, since one of them may be the query itself.
        cutoff_idx = max(len(ids) - k - 1, 0)
        keep_mask = (scores >= thresholds[rows, None]) & (
            scores >= np.partition(scores, cutoff_idx, axis=1)[:, cutoff_idx, None]
        )
        if excluded_ids is not None:
            keep_mask &= ids != excluded_ids[rows, None]
        query_idx, vector_idx = np.nonzero(keep_mask)
        return [rows[query_idx], ids[vector_idx], scores[keep_mask]]


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    element_type = (
        "long"
        if isinstance(vectors.schema["embedding"].dataType.elementType, IntegralType)
        else "double"
    )
    typed_df = vectors.select(
        col("vec_id").cast("long").alias("id"),
        col("embedding").cast(f"array<{element_type}>"),
    )
    is_finite = forall(
        "embedding", lambda component: F.abs(component.cast("double")) < math.inf
    )
    return (
        typed_df.filter(col("id").isNotNull() & is_finite)
        .groupBy("id")
        .agg(F.max("embedding").alias("vector"))
    )


def _fit_pivots(
    sample: np.ndarray, num_pivots: int, num_iterations: int = 8
) -> np.ndarray:
    pivots = sample[:num_pivots].astype(np.float64) if len(sample) else np.zeros((1, 0))
    for _ in range(num_iterations):
        nearest = _pivot_distances(sample, pivots).argmin(axis=1)
        for pivot in np.unique(nearest):
            pivots[pivot] = sample[nearest == pivot].mean(axis=0)
    return pivots


def _with_nearest_pivot(df: DataFrame, pivots: Broadcast) -> DataFrame:
    def assign_pivots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _iter_query_blocks(batches):
            vectors = _to_matrix(batch["vector"])
            distances = _pivot_distances(vectors, pivots.value)
            index_columns = [
                distances.argmin(axis=1),
                distances.min(axis=1),
                _squared_norms(vectors),
            ]
            yield pa.record_batch(
                [*batch.columns, *index_columns],
                [*batch.schema.names, "pivot", "radius", "square"],
            )

    return df.mapInArrow(
        assign_pivots, f"{df.schema.toDDL()}, pivot long, radius double, square double"
    )


def _shard_key(shard_idx: Column) -> Column:
    return shiftleft("pivot", 32) + shard_idx


def _with_shard(df: DataFrame, index: PivotIndex) -> DataFrame:
    joined = df.join(
        broadcast(index.regions.select("pivot", "shards")), "pivot", "left"
    )
    return joined.withColumn("shard", _shard_key(pmod(xxhash64("id"), "shards")))


def _route_to_candidate_shards(index: PivotIndex, queries: DataFrame) -> DataFrame:
    """Route each query to all shards, except its home shard, of the pivots whose score bound meets its threshold."""
    regions_table = index.regions.toArrow()
    regions = {
        name: regions_table[name].to_numpy() for name in regions_table.column_names
    }
    pivots = index.pivots

    def find_candidate_pivots(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _iter_query_blocks(batches):
            vectors = _to_matrix(batch["vector"])
            distances = _pivot_distances(vectors, pivots.value[regions["pivot"]])
            bounds = _score_upper_bounds(
                _squared_norms(vectors),
                distances,
                regions["inner"],
                regions["outer"],
                regions["longest"],
            )
            candidate_pivots = [
                regions["pivot"][mask]
                for mask in bounds >= batch["floor"].to_numpy()[:, None]
            ]
            yield batch.append_column(
                "pivots", pa.array(candidate_pivots, pa.list_(pa.int64()))
            )

    input_df = queries.select("id", "vector", "home", "floor")
    routed = input_df.mapInArrow(
        find_candidate_pivots, f"{input_df.schema.toDDL()}, pivots array<long>"
    )
    probes = routed.withColumn("pivot", explode("pivots")).join(
        broadcast(index.regions), "pivot"
    )
    probes = probes.withColumn(
        "shard", explode(sequence(_shard_key(lit(0)), _shard_key(col("shards") - 1)))
    )
    return probes.filter(~col("shard").eqNullSafe(col("home"))).select(
        "id", "vector", "shard", "floor"
    )


def _search_shards(
    index: PivotIndex, probes: DataFrame, k: int, skip_own: bool
) -> DataFrame:
    """Load each shard's entries, which sort first because their ``floor`` is null, then run its queries in blocks."""
    pivots = index.pivots

    def search_shard(group: Iterator[pa.RecordBatch]) -> Iterator[ColumnArrays]:
        entry_batches, shard_index = [], None
        for batch in _iter_query_blocks(group):
            entry_count = batch["floor"].null_count
            if entry_count:
                entry_batches.append(batch[:entry_count])
            if entry_count == len(batch) or not entry_batches:
                continue
            if shard_index is None:
                shard = pa.concat_batches(entry_batches)
                pivot = pivots.value[batch["shard"][0].as_py() >> 32]
                shard_index = AnnulusIndex(
                    pivot,
                    shard["id"].to_numpy(),
                    _to_matrix(shard["vector"]),
                    shard["radius"].to_numpy(),
                )
            query_batch = batch[entry_count:]
            query_ids = query_batch["id"].to_numpy()
            thresholds = query_batch["floor"].to_numpy()
            rows, ids, scores = shard_index.search(
                _to_matrix(query_batch["vector"]),
                thresholds,
                k,
                query_ids if skip_own else None,
            )
            yield {"query_id": query_ids[rows], "vec_id": ids, "score": scores}

    entries = _with_shard(index.entries, index).select(
        "id", "vector", "shard", "radius"
    )
    combined = entries.unionByName(probes, allowMissingColumns=True)
    score_type = combined.schema["vector"].dataType.elementType.simpleString()
    return map_groups(
        combined,
        "shard",
        ["floor", "radius"],
        search_shard,
        f"query_id long, vec_id long, score {score_type}",
    )


def _score_upper_bounds(
    query_sq_norms: np.ndarray,
    distances: np.ndarray,
    inner_radii: np.ndarray,
    outer_radii: np.ndarray,
    max_sq_norms: np.ndarray,
) -> np.ndarray:
    """Return an upper bound on each query's score in each annulus, given the annulus's maximum squared norm."""
    min_distances = np.maximum(
        0, np.maximum(distances - outer_radii, inner_radii - distances)
    )
    sq_norm_sums = query_sq_norms[:, None] + max_sq_norms
    return (sq_norm_sums - min_distances**2) / 2 + _BOUND_TOLERANCE * (
        sq_norm_sums + distances**2 + outer_radii**2
    )


def _iter_query_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, _QUERY_ROWS)
        for batch in batches
        for start in range(0, len(batch), _QUERY_ROWS)
    )


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    components = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=0)), components.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = components
    return matrix


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.square(vectors, dtype=np.float64).sum(axis=1)


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return all pairwise inner products. Integers are multiplied as doubles when that is exact, as it is much faster."""
    dim = min(left.shape[1], right.shape[1])
    left, right = left[:, :dim], right[:, :dim]
    if (
        left.dtype.kind == "i"
        and _squared_norms(left).max(initial=0) * _squared_norms(right).max(initial=0)
        < 2.0**104
    ):
        return (left.astype(np.float64) @ right.T.astype(np.float64)).astype(np.int64)
    return left @ right.T


def _pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    products = _inner_products(vectors.astype(np.float64), pivots)
    return np.sqrt(
        np.maximum(
            0, _squared_norms(vectors)[:, None] + _squared_norms(pivots) - 2 * products
        )
    )
