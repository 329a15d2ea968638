"""Tests for exact top-k vector search against a brute-force reference."""

from __future__ import annotations

import numpy as np
import pytest

from tests.support import INF, NAN, assert_rows_equal, make_df
from tickbars.llm.vector_search import AnnulusIndex, build_index, search_top_k


def brute_force_top_k(vectors, query_ids, k):
    for query_id in query_ids:
        scores = [
            (-sum(a * b for a, b in zip(vectors[query_id], v)), vec_id)
            for vec_id, v in vectors.items()
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        )


@pytest.mark.parametrize("kind", ["long", "double"])
def test_top_k_is_exact_with_clusters_duplicates_and_varying_lengths(spark, kind):
    rng = np.random.default_rng(0)
    points = rng.normal(0, 8, (6, 5))[rng.integers(0, 6, 1_500)] + rng.normal(
        0, 1, (1_500, 5)
    )
    points[::3], points[5::50] = points[0], 0
    points = (points * rng.choice([1, 1, 1, 3], (1_500, 1))).astype(
        np.int64 if kind == "long" else float
    )
    vectors = dict(enumerate(points.round().tolist())) | {
        1_520: points[1, :2].round().tolist(),
        1_540: [],
    }
    vectors_df = make_df(
        spark, f"vec_id long, embedding array<{kind}>", vectors.items()
    )
    result_df = search_top_k(
        build_index(vectors_df, shard_rows=300),
        vectors_df.filter("vec_id % 20 = 0"),
        k=7,
    )
    assert_rows_equal(
        result_df,
        brute_force_top_k(
            vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 7
        ),
    )


def test_ignores_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    records = [
        (0, [1.0]),
        (1, [2.0]),
        (1, [0.5]),
        (2, [2.0]),
        (2, [2.0]),
        (None, [9.0]),
    ]
    records += [(3, None), (4, [None]), (5, [NAN]), (6, [-INF])]
    vectors_df = make_df(
        spark, "vec_id long, embedding array<float>, pivot string, id int", records
    )
    result_df = search_top_k(
        build_index(vectors_df),
        vectors_df.filter("vec_id != 1 and vec_id != 2"),
        skip_own=False,
    )
    assert_rows_equal(result_df, [(0, 1, 1, 2.0), (0, 2, 2, 2.0), (0, 3, 0, 1.0)])


def test_large_integers_are_scored_without_precision_loss(spark):
    vectors = {0: [2**30, 1], 1: [2**30, 1], 2: [2**30, 2], 3: [2**30, 0]}
    vectors_df = make_df(spark, "vec_id long, embedding array<long>", vectors.items())
    assert_rows_equal(
        search_top_k(build_index(vectors_df), vectors_df, k=2),
        brute_force_top_k(vectors, vectors, 2),
    )


def test_score_bounds_prune_distant_annuli():
    angles = np.linspace(0, np.pi, 20_000)
    circle = np.column_stack([np.cos(angles), np.sin(angles)])
    index = AnnulusIndex(
        circle[0], np.arange(20_000), circle, np.linalg.norm(circle - circle[0], axis=1)
    )
    _, ids, _ = index.search(circle[[5_000]], np.array([-np.inf]), 3, None)
    assert sorted(ids) == [4_999, 5_000, 5_001]
    assert index.scored < 1_000
