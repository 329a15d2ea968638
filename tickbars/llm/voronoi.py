"""Exact set similarity self-join under Jaccard distance, using recursive Voronoi partitioning.

A few members of a region are sampled as pivots, and every member is assigned to the home cell of its nearest pivot.
If x and y are within the join radius r and have different home cells, the triangle inequality puts y's pivot at most
2r further from x than x's own. So x is also replicated to every higher-indexed cell within that window, and the pair
is compared in exactly one cell (Jacox and Samet, "Metric Space Similarity Joins", 2008). Cells are split recursively:
by Spark while they are too large for a task, and then locally within the task.

When nearly all members fall inside the windows, as with thousands of near-duplicates, no choice of pivots helps.
However, by the triangle inequality all members within r/2 of the region's centre match each other, so this clique
is counted without pairwise comparisons. The remaining members are compared in tiles, each a task with two blocks.

Members carry ``marks``. A pair that shares a mark is handled elsewhere and skipped, so every link is counted once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    length,
    lit,
    max_by,
    min_by,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from tickbars.llm.arrays import lengths_to_offsets, offsets_to_parent_indices
from tickbars.llm.tasks import ColumnArrays, map_groups
from tickbars.operators.graph import find_local_component_roots
from tickbars.operators.joins import broadcast_if_small, join_summary
from tickbars.scratch import materialize

NUM_PIVOTS = 8
# A member adds one unit of load to its region per this many elements, with a minimum of one unit.
ELEMENTS_PER_LOAD_UNIT = 2048
# Split a region only if at most this fraction of the comparisons remains afterwards.
_MAX_SPLIT_RATIO = 0.75
_LEAF_SIZE = 32
_BLOCK_COLUMNS = 2048

_MEMBER_COLUMNS = ["region", "node", "copies", "marks", "elements"]
_LINKS_DDL = "node long, root long, links long"


class RegionMember(NamedTuple):
    """A set within a task: its index in the region, its elements and its marks."""

    number: int
    elements: np.ndarray
    marks: np.ndarray


def join_regions(members: DataFrame, threshold: Fraction, max_load: int) -> DataFrame:
    """Link the members of each region whose similarity is at least ``threshold``, without emitting every pair.

    ``members`` is a materialized DataFrame with ``region``, ``node``, ``copies``, ``marks`` and ``elements``
    (distinct 64-bit integers packed as bytes). Each output row means that, in some cell, ``node`` was connected to
    ``root`` and had ``links`` matches, weighted by their copies. Each task's load is roughly bounded by ``max_load``.
    """
    leaf_regions, cliques = [], None
    while not (oversized := _find_oversized_regions(members, max_load)).isEmpty():
        leaf_regions.append(members.join(oversized, "region", "anti"))
        assigned = materialize(
            _assign_cells(members.join(oversized, "region"), threshold, max_load),
            "voronoi-cells",
        )
        cell_members = assigned.withColumn("cell", explode("cells"))
        cell_loads = cell_members.groupBy("region", "cell").agg(
            F.sum(_member_load_weight()).alias("load")
        )
        costs = cell_loads.groupBy("region").agg(
            F.sum(F.pow("load", 2)).alias("comparisons")
        )
        assigned = assigned.join(
            broadcast_if_small(materialize(costs.join(oversized, "region"), "splits")),
            "region",
        )
        should_split = col("comparisons") <= _MAX_SPLIT_RATIO * F.pow("load", 2)
        cliques = _add_new_cliques(cliques, assigned.filter(~should_split))
        leaf_regions.append(
            _explode_to_tiles(
                assigned.filter(~should_split).join(cliques, "node", "left"), max_load
            )
        )
        members = _explode_to_cells(assigned.filter(should_split))
    regions = reduce(DataFrame.unionByName, leaf_regions, members)
    self_join = partial(
        map_groups,
        key="region",
        order=["node"],
        function=partial(_self_join_region, threshold),
        ddl=_LINKS_DDL,
    )
    if cliques is None:
        return self_join(regions)
    marks = array_compact(array_append("marks", col("clique")))
    links = self_join(
        regions.join(cliques, "node", "left")
        .withColumn("marks", marks)
        .select(_MEMBER_COLUMNS)
    )
    totals = cliques.groupBy("clique").agg(
        F.min("node").alias("root"), F.sum("weight").alias("total")
    )
    return links.union(
        join_summary(cliques, totals, ["clique"]).selectExpr(
            "node", "root", "total - weight"
        )
    )


def find_similar_pairs(
    members: Sequence[RegionMember], threshold: Fraction, depth: int = 0
) -> Iterator[np.ndarray]:
    """Yield each similar pair within a task exactly once, in 2 x N arrays of member numbers."""
    sets = [member.elements for member in members]
    if len(members) > _LEAF_SIZE:
        pivot_indices = np.random.default_rng(depth).choice(
            len(sets), NUM_PIVOTS, replace=False
        )
        home_cells, membership = voronoi_cells(
            [sets[i] for i in pivot_indices], sets, threshold
        )
        if (
            np.square(membership.sum(axis=0)).sum()
            <= _MAX_SPLIT_RATIO * len(members) ** 2
        ):
            replicas = [
                member._replace(marks=np.append(member.marks, depth))
                for member in members
            ]
            for cell, in_cell in enumerate(membership.T):
                cell_members = [
                    (members if home_cells[i] == cell else replicas)[i]
                    for i in np.flatnonzero(in_cell)
                ]
                yield from find_similar_pairs(cell_members, threshold, depth + 1)
            return
    if len(members) > 1:
        overlap = _overlaps(sets, len(sets))
        sizes = np.array(list(map(len, sets)))
        similar = (
            overlap * threshold.denominator
            >= (sizes[:, None] + sizes - overlap) * threshold.numerator
        )
        if np.triu(similar, 1).any():
            no_shared_mark = (
                _overlaps([member.marks for member in members], len(sets)) == 0
            )
            yield np.array([member.number for member in members])[
                np.argwhere(np.triu(similar & no_shared_mark, 1)).T
            ]


def voronoi_cells(
    pivots: list[np.ndarray], sets: list[np.ndarray], threshold: Fraction
) -> tuple[np.ndarray, ...]:
    """Return each set's home cell, and a boolean mask of that cell and the cells the set is replicated to."""
    num_pivots = len(pivots)
    sizes = np.array(list(map(len, pivots + sets)))
    overlap = _overlaps(pivots + sets, num_pivots)[:, num_pivots:].T
    distances = 1 - overlap / (sizes[num_pivots:, None] + sizes[:num_pivots] - overlap)
    home_cells = distances.argmin(axis=1)
    in_window = (
        distances
        <= distances.min(axis=1, keepdims=True) + 2 * float(1 - threshold) + 1e-9
    )
    return home_cells, in_window & (np.arange(num_pivots) >= home_cells[:, None])


def _is_near_centre(
    pivots: list[np.ndarray], sets: list[np.ndarray], threshold: Fraction
) -> np.ndarray:
    """Return whether each set is within half the join radius of the centre (the elements found in most pivots)."""
    elements, counts = np.unique_counts(np.concatenate(pivots))
    centre = elements[2 * counts > len(pivots)]
    overlap = _overlaps([centre, *sets], 1)[0, 1:]
    union_sizes = len(centre) + np.array(list(map(len, sets)), np.int64) - overlap
    return 2 * overlap * threshold.denominator >= union_sizes * (
        threshold.numerator + threshold.denominator
    )


def _overlaps(sets: list[np.ndarray], rows: int) -> np.ndarray:
    """Return the intersection size of each of the first ``rows`` sets with every other set."""
    elements = np.concatenate(sets)
    set_indices = offsets_to_parent_indices(lengths_to_offsets(list(map(len, sets))))
    order = np.argsort(elements, kind="stable")
    counts = np.unique_counts(elements).counts
    set_indices = set_indices[order][np.repeat(counts > 1, counts)]
    offsets = lengths_to_offsets(counts[counts > 1])
    overlap = np.zeros((rows, len(sets)), np.int64)
    for start in range(0, len(offsets) - 1, _BLOCK_COLUMNS):
        block = offsets[start : start + _BLOCK_COLUMNS + 1]
        incidence = np.zeros((len(sets), len(block) - 1), np.float32)
        incidence[
            set_indices[block[0] : block[-1]], offsets_to_parent_indices(block)
        ] = 1
        overlap += (incidence[:rows] @ incidence.T).astype(np.int64)
    return overlap


def _decode_sets(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [
        np.frombuffer(elements, np.int64) for elements in batch["elements"].to_pylist()
    ]


def _self_join_region(
    threshold: Fraction, group: Iterator[pa.RecordBatch]
) -> Iterator[ColumnArrays]:
    region = pa.concat_batches(list(group))
    nodes = region["node"].to_numpy()
    copies = region["copies"].to_numpy()
    marks = [np.array(row_marks, np.int64) for row_marks in region["marks"].to_pylist()]
    pairs = list(
        find_similar_pairs(
            list(map(RegionMember, range(len(nodes)), _decode_sets(region), marks)),
            threshold,
        )
    )
    if pairs:
        left, right = np.concatenate(pairs, axis=1)
        links = np.bincount(left, copies[right], len(nodes)) + np.bincount(
            right, copies[left], len(nodes)
        )
        roots = nodes[find_local_component_roots(len(nodes), left, right)]
        yield {
            "node": nodes[links > 0],
            "root": roots[links > 0],
            "links": links[links > 0].astype(np.int64),
        }


def _member_load_weight() -> Column:
    return greatest(lit(1.0), length("elements") / (8 * ELEMENTS_PER_LOAD_UNIT))


def _find_oversized_regions(members: DataFrame, max_load: int) -> DataFrame:
    loads = members.groupBy("region").agg(
        F.sum(_member_load_weight()).alias("load"), count("*").alias("size")
    )
    # A region with only two members cannot be split further, however large they are.
    oversized = loads.filter((col("load") > max_load) & (col("size") > 2)).drop("size")
    return broadcast_if_small(materialize(oversized, "crowded-regions"))


def _assign_cells(members: DataFrame, threshold: Fraction, max_load: int) -> DataFrame:
    """Add each member's ``cells`` (home cell first) and a ``central`` flag.

    Each region is salted into buckets (``lane``), and its pivots are replicated to every bucket.
    """
    num_buckets = ceil(col("load") / max_load)
    member_hash = xxhash64("region", "node")
    pivot_groups = members.groupBy(
        "region", "load", pmod(member_hash, lit(NUM_PIVOTS)).alias("pivot")
    )
    pivots = pivot_groups.agg(min_by("elements", member_hash).alias("elements"))
    pivots = pivots.withColumn("lane", explode(sequence(lit(0), num_buckets - 1)))
    salted = members.withColumn("lane", pmod(member_hash, num_buckets)).unionByName(
        pivots, allowMissingColumns=True
    )

    def assign_bucket(group: Iterator[pa.RecordBatch]) -> Iterator[ColumnArrays]:
        pivot_sets = []
        for batch in group:
            first_member = len(batch) - batch["pivot"].null_count
            pivot_sets += _decode_sets(batch[:first_member])
            rows, sets = batch[first_member:], _decode_sets(batch[first_member:])
            cells = list(
                map(np.flatnonzero, voronoi_cells(pivot_sets, sets, threshold)[1])
            )
            is_central = _is_near_centre(pivot_sets, sets, threshold)
            yield {
                **{name: rows[name] for name in _MEMBER_COLUMNS},
                "cells": cells,
                "central": is_central,
            }

    ddl = "region long, node long, copies long, marks array<long>, elements binary, cells array<long>, central boolean"
    salted = salted.withColumn("lane", xxhash64("region", "lane"))
    return map_groups(salted, "lane", [asc_nulls_last("pivot")], assign_bucket, ddl)


def _explode_to_cells(assigned: DataFrame) -> DataFrame:
    """Emit a row per member and cell, marking replicas because two replicas are compared in the home cell of one."""
    cell_id = xxhash64("region", "cell")
    marks = when(col("visit") == 0, col("marks")).otherwise(
        array_append("marks", cell_id)
    )
    cell_members = assigned.select("*", posexplode("cells").alias("visit", "cell"))
    return cell_members.withColumns({"region": cell_id, "marks": marks}).select(
        _MEMBER_COLUMNS
    )


def _add_new_cliques(existing: DataFrame | None, assigned: DataFrame) -> DataFrame:
    """Add each new central ``node``, with its copies as ``weight`` and the ``clique`` of its largest region.

    A node belongs to only one clique, so existing assignments take precedence.
    """
    clique = max_by(xxhash64("region"), struct("load", "region")).alias("clique")
    central = (
        assigned.filter("central")
        .groupBy("node", col("copies").alias("weight"))
        .agg(clique)
    )
    return materialize(
        (
            central
            if existing is None
            else existing.union(central.join(existing, "node", "anti"))
        ),
        "cliques",
    )


def _explode_to_tiles(members: DataFrame, max_load: int) -> DataFrame:
    """Split each region into blocks and emit a tile per block pair, skipping pairs within the core (largest clique).

    In a tile of two different blocks, members are marked by block, since same-block pairs are handled elsewhere.
    """
    loads = members.groupBy("region", "clique").agg(
        F.sum(_member_load_weight()).alias("part")
    )
    largest = F.max(when(col("clique").isNotNull(), struct("part", "clique"))).alias(
        "core"
    )
    with_core = members.join(
        broadcast_if_small(materialize(loads.groupBy("region").agg(largest), "cores")),
        "region",
    )
    core_load = coalesce("core.part", lit(0.0))
    core_blocks, outer_blocks = (
        ceil(2 * load / max_load) for load in (core_load, col("load") - core_load)
    )
    in_core = col("clique") == col("core.clique")
    salt = xxhash64("node", "region")
    block = when(in_core, outer_blocks + pmod(salt, core_blocks)).otherwise(
        pmod(salt, outer_blocks)
    )
    num_tiles = when(in_core, outer_blocks).otherwise(outer_blocks + core_blocks)
    paired = with_core.withColumn(
        "other", explode(when(num_tiles > 0, sequence(lit(0), num_tiles - 1)))
    )
    tile = xxhash64("region", least(block, "other"), greatest(block, "other"))
    marks = when(block == col("other"), col("marks")).otherwise(
        array_append("marks", xxhash64(tile, block))
    )
    return paired.withColumns({"region": tile, "marks": marks}).select(_MEMBER_COLUMNS)
