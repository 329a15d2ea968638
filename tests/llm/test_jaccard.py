"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpora import (
    DOCS_DDL,
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    random_words,
    word_ngrams,
    words_of,
)
from tests.support import make_df, rows
from tickbars.llm import voronoi
from tickbars.llm.jaccard import drop_near_duplicates, jaccard_join


def brute_force_similar_pairs(sets, threshold):
    pairs = combinations(enumerate(sets), 2)
    return [
        (a, b) for (a, x), (b, y) in pairs if x and len(x & y) >= threshold * len(x | y)
    ]


def brute_force_groups(texts, shingle_size, threshold):
    sets = [
        set(word_ngrams(words, min(shingle_size, len(words)))) if words else set()
        for words in map(words_of, texts)
    ]
    edges, groups = brute_force_similar_pairs(sets, threshold), list(range(len(sets)))
    for a, b in edges:
        low, high = sorted((groups[a], groups[b]))
        groups = [low if group == high else group for group in groups]
    return [
        (doc_id, len(shingles), groups[doc_id], sum(doc_id in edge for edge in edges))
        for doc_id, shingles in enumerate(sets)
    ]


def make_overlapping_sets(count):
    """Return sliding-window integer sets, each wide enough to overlap a pivot so that pivots can partition them."""
    return [set(range(start, start + count // 4)) for start in range(count)]


@pytest.mark.parametrize(
    ("length", "threshold", "max_load"),
    [(3, "0.9", 1024), (5, "0.8", 12), (1, "0.4", 1024)],
)
def test_groups_and_edge_counts_match_brute_force(spark, length, threshold, max_load):
    boilerplate = random_words(1, 60)
    texts = [
        apply_random_edits(
            random_words(seed % 6, 60 + 150 * (seed % 6)), seed, seed % 13
        )
        for seed in range(60)
    ]
    texts += [apply_random_edits(random_words(7, 200), seed, 1) for seed in range(40)]
    texts += [boilerplate + random_words(100 + seed, seed) for seed in range(25)]
    texts = [
        *map(" ".join, texts),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE TWO",
        "la " * 9_000,
        "la la la la la",
    ]
    result_df = jaccard_join(
        documents(spark, texts), length, float(threshold), max_load, cell_bits=12
    )
    assert rows(result_df) == brute_force_groups(texts, length, Fraction(threshold))


def test_dedup_uses_inclusive_threshold_and_keeps_one_row_per_group(spark):
    words = [f"w{i}" for i in range(10)]
    records = [
        (5, " ".join(words)),
        (9, " ".join(words[:8])),
        (7, " ".join(words[3:])),
        (5, "a"),
        (None, "b"),
        (3, None),
    ]
    docs = make_df(
        spark,
        f"{DOCS_DDL}, component_id string, `node.copies` int",
        [(*row, "own", 1) for row in records * 2],
    )
    deduped_df = drop_near_duplicates(docs, shingle_words=1, threshold=0.8)
    assert deduped_df.columns == docs.columns
    assert rows(deduped_df, "doc_id", "component_id") == [
        (3, "own"),
        (5, "own"),
        (7, "own"),
    ]


def test_in_task_partitioning_finds_each_pair_once_with_fewer_comparisons(monkeypatch):
    sets = make_overlapping_sets(400)
    comparison_counts = []
    original_overlaps = voronoi._overlaps
    monkeypatch.setattr(
        voronoi,
        "_overlaps",
        lambda batch, n: comparison_counts.append(n * len(batch))
        or original_overlaps(batch, n),
    )
    members = [
        voronoi.RegionMember(node, np.array(sorted(elements)), np.empty(0, np.int64))
        for node, elements in enumerate(sets)
    ]
    pairs = np.concatenate(
        list(voronoi.find_similar_pairs(members, Fraction(9, 10))), axis=1
    )
    assert sorted(map(tuple, pairs.T.tolist())) == brute_force_similar_pairs(
        sets, Fraction(9, 10)
    )
    assert sum(comparison_counts) < len(sets) ** 2


def join_single_region(spark, sets):
    records = [
        (1, node, 1, [], np.array(sorted(elements)).tobytes())
        for node, elements in enumerate(sets)
    ]
    members_df = make_df(
        spark,
        "region long, node long, copies long, marks array<long>, elements binary",
        records,
    )
    return rows(voronoi.join_regions(members_df, Fraction(9, 10), max_load=25))


def test_large_near_duplicate_group_emits_one_row_per_node(spark):
    sets = [set(range(100)) - {i % 100} | {1_000 + i} for i in range(3_000)]
    assert join_single_region(spark, sets) == [
        (node, 0, 2_999) for node in range(3_000)
    ]


def test_oversized_regions_are_split_without_missing_or_duplicate_edges(spark):
    sets = make_overlapping_sets(150)
    result = join_single_region(spark, sets)
    degrees = np.bincount(
        [node for node, _, _ in result], [num_edges for _, _, num_edges in result]
    )
    assert (
        degrees.tolist()
        == np.bincount(
            np.ravel(brute_force_similar_pairs(sets, Fraction(9, 10)))
        ).tolist()
    )
    assert len({root for _, root, _ in result}) > 5


def test_rejects_invalid_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        jaccard_join(documents(spark, []), threshold=0)
