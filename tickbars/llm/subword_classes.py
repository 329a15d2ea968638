"""Clustering of subwords into the classes predicted by the class-based language model.

A subword's probability depends on context only through its class, so each class should group subwords with similar
predecessors.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

# Number of most frequent subwords to recluster, and number of buckets their predecessors are mapped to.
_REGROUPED, _PREDECESSORS = 4096, 1024
_SMOOTHING = 0.01


def assign_frequency_classes(
    unigram_probs: np.ndarray, is_word_start: np.ndarray, n_classes: int
) -> np.ndarray:
    """Bin subwords into ``n_classes`` by frequency, sorting word-initial and continuation subwords separately.

    Each class gets an equal share of the remaining probability mass, so a very frequent subword gets its own class.
    """
    order = np.lexsort((-unigram_probs, is_word_start))
    cdf = np.cumulative_sum(unigram_probs[order], include_initial=True)
    classes = np.zeros(len(order), np.int32)
    n_assigned = 0
    for class_id in range(1, n_classes):
        target_mass = cdf[n_assigned] + (1 - cdf[n_assigned]) / (
            n_classes - class_id + 1
        )
        n_assigned = np.clip(
            np.searchsorted(cdf, target_mass) - 1,
            n_assigned + 1,
            len(order) - n_classes + class_id,
        )
        classes[order[n_assigned:]] = class_id
    return classes


def count_bigrams(
    sequences: Iterable[np.ndarray], ranks: np.ndarray
) -> dict[str, np.ndarray]:
    """Return the ``count`` of each (``previous``, ``following``) bigram, bucketed as in :func:`refine_classes`.

    Each predecessor bucket is represented by its most frequent subword, so the output size is bounded for any input.
    """
    # An extra overflow row collects the subwords that are too rare to be reclustered.
    row_offsets = np.minimum(ranks, _REGROUPED) * _PREDECESSORS
    buckets = ranks % _PREDECESSORS
    counts = np.zeros((_REGROUPED + 1) * _PREDECESSORS, np.int64)
    ids_by_rank = np.argsort(ranks).astype(np.int32)
    for ids in sequences:
        np.add.at(counts, row_offsets.take(ids[1:]) + buckets.take(ids[:-1]), 1)
    nonzero_indices = np.flatnonzero(counts[:-_PREDECESSORS] > 0)
    following, previous = np.divmod(nonzero_indices, _PREDECESSORS)
    return {
        "previous": ids_by_rank[previous],
        "following": ids_by_rank[following],
        "count": counts[nonzero_indices],
    }


def refine_classes(
    classes: np.ndarray,
    ranks: np.ndarray,
    ids: np.ndarray,
    passes: int = 3,
    repeats: np.ndarray | int = 1,
) -> np.ndarray:
    """Reassign subwords among ``classes`` so that each subword in ``ids`` best predicts the class of the next.

    ``ids`` is a single sequence, or a matrix whose columns are sequences that each occur ``repeats`` times.

    Implements the one-sided exchange algorithm (Uszkoreit and Brants, 2008): in order of frequency ``ranks``, each
    subword moves to the class that maximizes the sequence likelihood. Subwords absent from ``ids`` keep their class.
    """
    previous = ranks[ids[:-1]] % _PREDECESSORS
    following = ranks[ids[1:]]
    bigram_counts = np.zeros((_REGROUPED, _PREDECESSORS))
    is_frequent = following < _REGROUPED
    np.add.at(
        bigram_counts,
        (following[is_frequent], previous[is_frequent]),
        np.broadcast_to(repeats, is_frequent.shape)[is_frequent],
    )
    classes = classes.copy()
    ids_by_rank = np.argsort(ranks)
    observed_ranks = np.flatnonzero(bigram_counts.any(axis=1))
    class_counts = np.full((classes.max() + 1, _PREDECESSORS), _SMOOTHING)
    np.add.at(
        class_counts,
        classes[ids_by_rank[observed_ranks]],
        bigram_counts[observed_ranks],
    )
    class_totals = class_counts.sum(axis=1)
    class_sizes = np.bincount(classes)
    for rank in np.tile(observed_ranks, passes):
        old_class = classes[ids_by_rank[rank]]
        buckets = np.flatnonzero(bigram_counts[rank])
        if class_sizes[old_class] == 1:
            continue
        counts = bigram_counts[rank, buckets]
        class_counts[old_class, buckets] -= counts
        class_totals[old_class] -= counts.sum()
        new_class = np.argmax(
            _n_log_n_delta(class_counts[:, buckets], counts).sum(axis=1)
            - _n_log_n_delta(class_totals, counts.sum())
        )
        class_counts[new_class, buckets] += counts
        class_totals[new_class] += counts.sum()
        class_sizes[old_class] -= 1
        class_sizes[new_class] += 1
        classes[ids_by_rank[rank]] = new_class
    return classes


def _n_log_n_delta(counts: np.ndarray, increments: np.ndarray) -> np.ndarray:
    """Return the change in ``n log n`` when ``increments`` are added to ``counts``."""
    return (counts + increments) * np.log(counts + increments) - counts * np.log(counts)
