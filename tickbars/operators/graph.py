"""Connected components of a graph with string or numeric node IDs.

Implements the alternating large-star/small-star algorithm of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014), whose iteration count is at most polylogarithmic in the length of the longest
path. Every step is an aggregation or an equi-join, so no node's adjacency list is ever collected.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count

from tickbars.operators.joins import join_summary
from tickbars.scratch import materialize


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``group`` (the smallest node ID in its component) and ``group_size``.

    ``nodes`` has one string column of distinct IDs. ``edges`` has two string columns and is undirected.
    """
    roots = find_component_roots(edges)
    sizes = roots.groupBy(col("lower").alias("group")).agg(
        (count("*") + 1).alias("group_size")
    )
    members = (
        nodes.toDF("node")
        .join(roots, "node", "left")
        .selectExpr("node", "coalesce(lower, node) as group")
    )
    return join_summary(members, sizes, ["group"], "left").fillna({"group_size": 1})


def find_component_roots(input_edges: DataFrame) -> DataFrame:
    """Map each connected ``node`` to its root ``lower``, the smallest node in its component. Roots get no row."""
    oriented = (
        input_edges.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) as node", "least(a, b) as lower")
    )
    edges = _compact_edges(oriented)
    while not _is_star_forest(edges):
        edges = _compact_edges(_small_star(_large_star(edges)))
    return edges


def find_local_component_roots(
    node_count: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's component, using in-memory union-find on ``left``-``right`` edges."""
    root = np.arange(node_count)
    while (unmerged := root[left] != root[right]).any():
        left = root[left[unmerged]]
        right = root[right[unmerged]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root[root], root):
            root = root[root]
    return root


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("lower").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "lower")
    return join_summary(edges, min_neighbours, ["lower"], "left").selectExpr(
        "node", "coalesce(lowest, lower) as lower"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = join_summary(edges, _min_neighbours(edges), ["node"])
    return joined.selectExpr(
        "if(lower = lowest, node, lower) as node", "lowest as lower"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if every node is either the root of its component or connected only to that root."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, lower, false) as (name, attached)"
    )
    degrees = endpoints.groupBy("name").agg(
        bool_or("attached").alias("attached"), count("*").alias("degree")
    )
    return degrees.filter("attached and degree > 1").isEmpty()


def _compact_edges(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.distinct().mapInArrow(_compress_paths, edges.schema), "links"
    )


def _compress_paths(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress the paths within each Arrow batch into stars to reduce the number of distributed iterations."""
    for batch in batches:
        nodes = pa.concat_arrays(batch.columns).unique().sort()
        root = find_local_component_roots(
            len(nodes),
            *(pc.index_in(column, nodes).to_numpy() for column in batch.columns),
        )
        non_roots = np.flatnonzero(root != np.arange(len(nodes)))
        yield pa.record_batch(
            [nodes.take(non_roots), nodes.take(root[non_roots])], schema=batch.schema
        )
