"""Feature selection for identifying toxic words from document-level labels."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from tickbars.llm.arrays import combine_hashes, ngram_hashes, lookup_sorted
from tickbars.llm.words import TokenizedTexts, hash_words

_PREFIX_BYTES = (4, 5, 6, 7)
_SKETCH_SIZE = 8
_MIN_DOC_FREQUENCY = 3
_MAX_WORD_FORMS = 4


def spelling_features(words: TokenizedTexts) -> np.ndarray:
    """Return one row per distinct word, with the hashes of the word and of its 4- to 7-byte prefixes."""
    spellings = words.spellings()
    leading_bytes = np.array(spellings, "S8").view("<u8")
    prefix_hashes = [
        combine_hashes(leading_bytes & np.uint64((1 << 8 * size) - 1), size)
        for size in _PREFIX_BYTES
    ]
    return np.column_stack([hash_words(spellings), *prefix_hashes])


def select_toxic_features(
    chunks: Sequence[tuple[TokenizedTexts, np.ndarray]],
    min_lift: float = 10.0,
    max_false_positives: float = 0.01,
) -> np.ndarray:
    """Select the spelling features that indicate toxicity. Each chunk pairs texts with their boolean toxic labels.

    A selected feature is over ``min_lift`` times as frequent in toxic texts as in clean ones, and is statistically
    significant: among equally frequent features, fewer than ``max_false_positives`` are expected to be as skewed by
    chance. A stem is counted once per distinct word form in a text, up to a cap, so inflected insults are detected
    even with few labels. Exact and near duplicates are counted once; otherwise every rare word of a heavily
    duplicated toxic text would be selected. Selection repeats on the toxic texts that contain no selected feature
    yet, which surfaces features of less common languages and topics.
    """
    seen_hashes: set[int] = set()
    features = selected_features = np.empty(0, np.uint64)
    for words, _ in chunks:
        features = np.unique_counts(
            np.append(features, spelling_features(words))
        ).values
    clean_counts, toxic_docs = np.zeros(len(features), np.int32), []
    for words, is_toxic in chunks:
        word_feature_ids = np.searchsorted(features, spelling_features(words)).astype(
            np.int32
        )
        for doc_idx in np.flatnonzero(_near_dedup_mask(words, seen_hashes)):
            word_ids = np.unique_counts(
                words.ids[words.bounds[doc_idx] : words.bounds[doc_idx + 1]]
            ).values
            feature_ids, form_counts = np.unique_counts(word_feature_ids[word_ids])
            form_counts = np.minimum(form_counts, _MAX_WORD_FORMS).astype(np.int8)
            if is_toxic[doc_idx]:
                toxic_docs.append((feature_ids, form_counts))
            else:
                clean_counts[feature_ids] += form_counts

    doc_freq, toxic_counts = _count_features(toxic_docs, len(features))
    candidates = np.flatnonzero(doc_freq >= _MIN_DOC_FREQUENCY)
    candidates = candidates[
        toxic_counts[candidates] * clean_counts.sum()
        > min_lift * clean_counts[candidates] * toxic_counts.sum()
    ]
    while len(
        significant := candidates[
            _false_positive_bound(toxic_counts, clean_counts, candidates)
            < max_false_positives
        ]
    ):
        selected_features = np.append(selected_features, features[significant])
        toxic_docs = [
            (ids, counts)
            for ids, counts in toxic_docs
            if (lookup_sorted(significant, ids) == len(significant)).all()
        ]
        doc_freq, toxic_counts = _count_features(toxic_docs, len(features))
        candidates = candidates[doc_freq[candidates] >= _MIN_DOC_FREQUENCY]
    return selected_features


def _count_features(
    docs: list[tuple[np.ndarray, np.ndarray]], num_features: int
) -> np.ndarray:
    """Return each feature's document frequency and total word form count."""
    counts = np.zeros((2, num_features), np.int32)
    for feature_ids, form_counts in docs:
        counts[0, feature_ids] += 1
        counts[1, feature_ids] += form_counts
    return counts


def _false_positive_bound(
    toxic_counts: np.ndarray, clean_counts: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """Return the Chernoff bound on the expected number of equally frequent features that are as skewed by chance."""
    total_counts = toxic_counts + clean_counts
    log_likelihood_ratio = 0.0
    for counts in (toxic_counts, clean_counts):
        expected = total_counts[candidates] * (
            counts.sum() / max(total_counts.sum(), 1)
        )
        log_likelihood_ratio += counts[candidates] * np.log(
            counts[candidates].clip(min=1) / expected.clip(min=1e-300)
        )
    return np.bincount(total_counts)[total_counts[candidates]] * np.exp(
        -log_likelihood_ratio
    )


def _near_dedup_mask(words: TokenizedTexts, seen_hashes: set[int]) -> np.ndarray:
    """Return False for texts with at least half their MinHash sketch in ``seen_hashes``, adding each sketch to it."""
    shingle_hashes = ngram_hashes(words.hashes(), 4)
    keep_mask = []
    for start, stop in zip(words.bounds, words.bounds[1:]):
        sketch = set(
            np.unique_counts(shingle_hashes[start : max(start, stop - 3)])
            .values[:_SKETCH_SIZE]
            .tolist()
        )
        keep_mask.append(2 * len(sketch & seen_hashes) < max(len(sketch), 1))
        seen_hashes |= sketch
    return np.array(keep_mask)
