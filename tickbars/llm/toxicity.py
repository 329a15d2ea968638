"""Toxic span tagging with a linear-chain conditional random field (CRF).

Each word is labelled clean or toxic. The score of a label sequence sums, for every toxic word, the weights of the
word, its prefixes and its two neighbours, plus a transition weight for each pair of adjacent toxic words (Lafferty,
McCallum and Pereira, 2001). The forward-backward algorithm gives each word's marginal probability of being toxic.

:func:`fit_tagger_on_spans` trains on texts with annotated toxic spans. When only document-level labels are
available, :func:`fit_tagger_on_document_labels` first derives word labels through feature selection.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tickbars.llm.arrays import (
    combine_hashes,
    make_list_array,
    lookup_sorted,
    concat_ranges,
    reduce_lists,
    find_runs,
    make_struct_array,
)
from tickbars.llm.corpus import collect_labelled_sample
from tickbars.llm.fitting import minimize
from tickbars.llm.tasks import ColumnArrays, with_text_annotations, chunk_slices, share
from tickbars.llm.toxic_cues import select_toxic_features, spelling_features
from tickbars.llm.words import NON_ALPHANUMERIC, TokenizedTexts, split_words

MAX_DOCUMENTS = 8_000
MAX_BYTES = 16 << 20
# Training keeps _CONTEXT_WORDS on each side of any word spelled like a toxic word. The remaining text carries
# little signal, so it is downsampled to one in every _STRETCH_PERIOD segments of _STRETCH_WORDS words.
_CONTEXT_WORDS = 2
_STRETCH_WORDS = 16
_STRETCH_PERIOD = 32
_AS_PREVIOUS, _AS_NEXT = 1, 2


@dataclass(frozen=True)
class SpanTagger:
    """A fitted CRF. ``weights`` aligns with the sorted ``features`` and has a trailing zero for unknown features."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    stickiness: float

    def marginals(self, words: TokenizedTexts) -> np.ndarray:
        """Return each word's marginal probability of being toxic."""
        chain = _LinearChain(
            lookup_sorted(self.features, _word_features(words)),
            words.ids,
            _continuation_mask(words),
        )
        return chain.forward_backward(
            chain.scores(self.weights) + self.bias, self.stickiness
        )[0]

    def tag(self, texts: list[bytes]) -> ColumnArrays:
        """Compute the ``toxicity`` and ``toxic_spans`` of each text."""
        words = split_words(texts, NON_ALPHANUMERIC)
        marginals = self.marginals(words)
        run_starts, run_stops = find_runs(marginals >= 0.5, words.bounds)
        char_starts, char_stops = words.character_spans(run_starts, run_stops)
        spans = make_struct_array(
            start=char_starts,
            stop=char_stops,
            probability=np.maximum.reduceat(marginals, run_starts),
        )
        toxicity = reduce_lists(np.maximum, marginals, words.bounds)
        return {
            "toxicity": toxicity,
            "toxic_spans": make_list_array(
                spans, words.owners_at(run_starts), len(texts)
            ),
        }


def tag_toxicity(docs: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Add ``toxicity``, the maximum marginal over each row's words, and ``toxic_spans``.

    A span is a run of words with marginals of at least 0.5. It has zero-based ``start`` and ``stop`` code point
    offsets and its peak ``probability``. Using the maximum prevents long clean texts from accumulating a high score.

    Null and empty texts score 0 and have no spans, and long texts are not truncated. Only ``text`` is read, so
    duplicate rows and null ids are scored normally. Existing columns with the output names are replaced, other
    columns are preserved, and empty input gives empty output.
    """
    broadcast_tagger = share(docs.sparkSession, tagger)
    ddl = "toxicity double, toxic_spans array<struct<start: long, stop: long, probability: double>>"
    return with_text_annotations(
        docs, lambda texts: broadcast_tagger.value.tag(texts), ddl
    )


def fit_tagger_on_spans(
    docs: DataFrame,
    spans: DataFrame,
    max_documents: int = MAX_DOCUMENTS,
    max_bytes: int = MAX_BYTES,
) -> SpanTagger:
    """Fit a tagger on ``spans``, which has ``doc_id`` and ``toxic_spans`` (``start`` and ``stop`` in code points).

    An empty list means the text is clean; null means it is unlabelled. Training samples whole texts, up to
    ``max_documents`` and ``max_bytes``. If the sample has no toxic words, the tagger scores everything near 0.
    """
    labels = spans.select("doc_id", col("toxic_spans").alias("label"))
    sample = collect_labelled_sample(docs, [labels], max_documents, max_bytes)

    def label_words(rows: Sequence) -> tuple[TokenizedTexts, np.ndarray]:
        words = split_words([row.text for row in rows], NON_ALPHANUMERIC)
        positions = np.arange(len(words.ids))
        char_starts, char_stops = words.character_spans(positions, positions + 1)
        is_toxic = np.zeros(len(positions), bool)
        for row, start, stop in zip(rows, words.bounds, words.bounds[1:]):
            for span in row.label:
                is_toxic[start:stop] |= (char_starts[start:stop] < span.stop) & (
                    char_stops[start:stop] > span.start
                )
        return words, is_toxic

    return _fit_crf(
        [
            label_words(sample[chunk])
            for chunk in chunk_slices([len(row.text) for row in sample])
        ]
    )


def fit_tagger_on_document_labels(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_DOCUMENTS,
    max_bytes: int = MAX_BYTES,
) -> SpanTagger:
    """Fit a tagger on ``labels``, which has ``doc_id`` and ``toxic`` (0 or 1).

    Sample limits match :func:`fit_tagger_on_spans`, with half of the row limit allotted to each class. A word in a
    toxic document is labelled toxic if it has a feature selected by :func:`select_toxic_features`.
    """
    class_dfs = [
        labels.filter(col("toxic") == label).select("doc_id", lit(label).alias("label"))
        for label in (0, 1)
    ]
    sample = collect_labelled_sample(docs, class_dfs, max_documents // 2, max_bytes)
    chunks = [
        (
            split_words([row.text for row in rows], NON_ALPHANUMERIC),
            np.array([row.label == 1 for row in rows]),
        )
        for rows in (
            sample[chunk] for chunk in chunk_slices([len(row.text) for row in sample])
        )
    ]
    toxic_features = select_toxic_features(chunks)

    def label_words(
        words: TokenizedTexts, is_toxic_doc: np.ndarray
    ) -> tuple[TokenizedTexts, np.ndarray]:
        return (
            words,
            np.isin(spelling_features(words), toxic_features).any(axis=1)[words.ids]
            & is_toxic_doc[words.owners()],
        )

    return _fit_crf([label_words(*chunk) for chunk in chunks])


@dataclass(frozen=True)
class _LinearChain:
    """A word sequence. ``slots`` holds the feature indices of each distinct word, with the neighbour features last.

    ``continues`` is false where a word has no predecessor.
    """

    slots: np.ndarray
    ids: np.ndarray
    continues: np.ndarray

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return the emission score of the toxic label at each position."""
        word_weights = weights[self.slots]
        scores = word_weights[:, :-2].sum(axis=1).take(self.ids)
        scores[1:] += word_weights[:, -2].take(self.ids[:-1]) * self.continues[1:]
        scores[:-1] += word_weights[:, -1].take(self.ids[1:]) * self.continues[1:]
        return scores

    def weight_gradient(self, score_grads: np.ndarray, num_weights: int) -> np.ndarray:
        """Backpropagate the gradient of :meth:`scores` to the weights."""
        word_grads = np.empty(self.slots.shape)
        word_grads[:, :-2] = np.bincount(self.ids, score_grads, len(word_grads))[
            :, None
        ]
        word_grads[:, -2] = np.bincount(
            self.ids[:-1], score_grads[1:] * self.continues[1:], len(word_grads)
        )
        word_grads[:, -1] = np.bincount(
            self.ids[1:], score_grads[:-1] * self.continues[1:], len(word_grads)
        )
        return np.bincount(self.slots.ravel(), word_grads.ravel(), num_weights)

    def forward_backward(
        self, scores: np.ndarray, transition_weight: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's marginal and its forward odds (the odds of being toxic given only the words up to it)."""
        odds = np.exp(np.clip(scores, -40, 40))
        transitions = np.where(
            self.continues, math.exp(min(transition_weight, 40)), 1.0
        )
        forward = _compute_forward_odds(odds, transitions)
        backward = _compute_forward_odds(odds[::-1], np.roll(transitions, -1)[::-1])[
            ::-1
        ]
        marginal_odds = forward * backward / odds
        return marginal_odds / (1 + marginal_odds), forward


def _compute_forward_odds(odds: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Solve ``r[t] = odds[t] * (1 + transitions[t] * r[t - 1]) / (1 + r[t - 1])`` exactly, vectorized across blocks.

    Each block maps its input odds to its output odds through a 2 x 2 transfer matrix. The first pass computes all
    the matrices, a short sequential scan chains them, and the second pass computes the values within each block.
    """
    block_size = math.isqrt(len(odds)) // 8 + 1
    steps = [
        np.pad(values, (0, -len(odds) % block_size)).reshape(-1, block_size).T.copy()
        for values in (odds, transitions)
    ]
    clean, toxic = np.eye(2)[:, :, None] * np.ones(steps[0].shape[1])
    for step_odds, step_transitions in zip(*steps):
        scale = 1 / (clean[0] + toxic[0])
        clean, toxic = (clean + toxic) * scale, (clean + step_transitions * toxic) * (
            step_odds * scale
        )
    input_odds = [0.0]
    for clean_to_clean, toxic_to_clean, clean_to_toxic, toxic_to_toxic in zip(
        *clean.tolist(), *toxic.tolist()
    ):
        input_odds.append(
            (clean_to_toxic + toxic_to_toxic * input_odds[-1])
            / (clean_to_clean + toxic_to_clean * input_odds[-1])
        )
    current = np.array(input_odds[:-1])
    result = np.empty(steps[0].shape)
    for row, step_odds, step_transitions in zip(result, *steps):
        current = row[:] = step_odds * (1 + step_transitions * current) / (1 + current)
    return result.T.ravel()[: len(odds)]


def _word_features(words: TokenizedTexts) -> np.ndarray:
    features = spelling_features(words)
    return np.column_stack(
        [
            features,
            combine_hashes(features[:, 0], _AS_PREVIOUS),
            combine_hashes(features[:, 0], _AS_NEXT),
        ]
    )


def _continuation_mask(words: TokenizedTexts) -> np.ndarray:
    has_previous = np.ones(len(words.ids) + 1, bool)
    has_previous[words.bounds] = False
    return has_previous[:-1]


def _fit_crf(
    examples: Sequence[tuple[TokenizedTexts, np.ndarray]], l2_penalty: float = 0.05
) -> SpanTagger:
    """Fit the CRF by maximizing the L2-regularized conditional likelihood of the word labels.

    Weights are learned for the features observed on toxic words, and for clean words that share a prefix with them.
    """
    toxic_features = [
        features
        for words, is_toxic in examples
        for features in _toxic_word_features(words, is_toxic)
    ]
    features = np.unique(np.concatenate([np.empty(0, np.uint64), *toxic_features]))
    if not len(features):
        return SpanTagger(features, np.zeros(1), -20.0, 0.0)
    spelling_hashes = (spelling_features(words) for words, _ in examples)
    prefix_matches = [
        hashes[lookup_sorted(features, hashes[:, 1]) < len(features), 0]
        for hashes in spelling_hashes
    ]
    features = np.unique(np.concatenate([features, *prefix_matches]))
    chain, is_toxic = _select_training_segments(examples, features)
    num_toxic_pairs = np.count_nonzero(
        is_toxic[1:] & is_toxic[:-1] & chain.continues[1:]
    )

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        bias, transition_weight = params[-2:]
        scores = chain.scores(np.append(params[:-2], 0)) + bias
        marginals, forward = chain.forward_backward(scores, transition_weight)
        prev_toxic_odds = (
            forward[:-1] * math.exp(min(transition_weight, 40)) * chain.continues[1:]
        )
        residuals = marginals - is_toxic
        loss = (
            np.log1p(forward).sum()
            - np.clip(scores[is_toxic], None, 40).sum()
            - min(transition_weight, 40) * num_toxic_pairs
        )
        bias_transition_grads = [
            residuals.sum(),
            (marginals[1:] * prev_toxic_odds / (1 + prev_toxic_odds)).sum()
            - num_toxic_pairs,
        ]
        gradient = np.append(
            chain.weight_gradient(residuals, len(features) + 1)[:-1],
            bias_transition_grads,
        )
        return (
            loss + l2_penalty / 2 * np.square(params).sum(),
            gradient + l2_penalty * params,
        )

    fitted_params = minimize(
        loss_and_gradient,
        np.append(np.zeros(len(features)), [math.log(is_toxic.mean()), 0]),
        60,
        1e-4,
    )
    return SpanTagger(
        features, np.append(fitted_params[:-2], 0), *fitted_params[-2:].tolist()
    )


def _toxic_word_features(
    words: TokenizedTexts, is_toxic: np.ndarray
) -> Iterable[np.ndarray]:
    features = _word_features(words)
    same_text = _continuation_mask(words)[1:]
    yield features[words.ids[is_toxic], :-2].ravel()
    yield features[words.ids[:-1][is_toxic[1:] & same_text], -2]
    yield features[words.ids[1:][is_toxic[:-1] & same_text], -1]


def _select_training_segments(
    examples: Sequence[tuple[TokenizedTexts, np.ndarray]], features: np.ndarray
) -> tuple[_LinearChain, np.ndarray]:
    parts, id_offset = [], 0
    for words, is_toxic in examples:
        feature_ids = lookup_sorted(features, _word_features(words))
        num_words = len(words.ids)
        match_positions = np.flatnonzero(
            (feature_ids[:, :-2] < len(features)).any(axis=1)[words.ids]
        )
        keep_mask = np.arange(num_words) // _STRETCH_WORDS % _STRETCH_PERIOD == 0
        keep_mask[
            concat_ranges(
                match_positions - _CONTEXT_WORDS,
                np.full(len(match_positions), 2 * _CONTEXT_WORDS + 1),
            ).clip(0, num_words - 1)
        ] = True
        unique_ids, ids = np.unique(words.ids[keep_mask], return_inverse=True)
        parts.append(
            (
                feature_ids[unique_ids],
                ids + id_offset,
                (_continuation_mask(words) & np.roll(keep_mask, 1))[keep_mask],
                is_toxic[keep_mask],
            )
        )
        id_offset += len(unique_ids)
    feature_ids, ids, has_previous, is_toxic = map(np.concatenate, zip(*parts))
    return _LinearChain(feature_ids, ids, has_previous), is_toxic
