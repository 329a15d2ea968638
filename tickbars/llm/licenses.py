"""Detect license notices with a paragraph classifier and confirm them by template matching.

A multinomial logistic regression over unigrams and bigrams labels each paragraph with a license family or
``unknown``. Families are trained on augmented copies of their notices, and ``unknown`` on paragraphs sampled from
the corpus. Probabilities are calibrated with a temperature and an ``unknown`` offset fitted on held-out paragraphs.
"""

from __future__ import annotations

import random
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, array_sort, lit

from tickbars.llm.arrays import (
    ngram_hashes,
    make_list_array,
    offsets_to_parent_indices,
    lookup_sorted,
    reduce_lists,
    make_struct_array,
)
from tickbars.llm.corpus import collect_labelled_sample
from tickbars.llm.fitting import minimize, softmax
from tickbars.llm.license_notices import (
    LICENSE_NOTICES,
    NOTICE_PREFIXES,
    OTHER_LICENSE_NOTICES,
)
from tickbars.llm.tasks import ColumnArrays, with_text_annotations, share
from tickbars.llm.words import NON_ALPHANUMERIC, TokenizedTexts, hash_words, split_words

UNKNOWN = "unknown"
# A paragraph with this many bigrams, all from one template, is a full match even if the template is longer.
_CONFIRMATION_BIGRAMS = 8
_VARIANTS_PER_FAMILY = 200

_FINDING_DDL = "start: long, stop: long, family: string, probability: double, similarity: double, confirmed: boolean"


@dataclass(frozen=True)
class LicenseModel:
    """License classifier. ``weights`` has one column per entry in ``families``, with ``unknown`` first.

    Its rows correspond to the sorted n-gram hashes in ``grams``, then the out-of-vocabulary count, then the bias.
    ``templates`` stores each family's notices as bigram sets.
    """

    families: tuple[str, ...]
    grams: np.ndarray
    weights: np.ndarray
    templates: tuple[list[set[int]], ...]

    def probabilities(self, words: TokenizedTexts, offsets: np.ndarray) -> np.ndarray:
        """Return the probability of each family for the paragraphs delimited by ``offsets``."""
        return softmax(_DesignMatrix(words, offsets, self.grams).logits(self.weights))

    def similarity(self, family_index: int, bigrams: set[int]) -> float:
        """Return the overlap coefficient between a paragraph's bigrams and the family's closest template."""
        effective_size = max(len(bigrams), _CONFIRMATION_BIGRAMS)
        return max(
            (
                len(bigrams & template) / min(len(template), effective_size)
                for template in self.templates[family_index]
            ),
            default=0.0,
        )

    def scan(
        self, texts: list[bytes], min_probability: float, min_similarity: float
    ) -> ColumnArrays:
        """Return the ``license_findings`` column for ``texts``."""
        words = split_words(texts, NON_ALPHANUMERIC)
        offsets = _paragraph_offsets(words)
        probabilities = self.probabilities(words, offsets)
        predictions = probabilities.argmax(axis=1)
        confidences = probabilities.max(axis=1)
        candidates = np.flatnonzero(
            (predictions > 0) & (confidences >= min_probability)
        )
        word_starts = offsets[candidates]
        word_ends = offsets[candidates + 1]
        hashes = words.hashes()
        similarities = np.array(
            [
                self.similarity(label, _bigram_set(hashes[start:end]))
                for label, start, end in zip(
                    predictions[candidates], word_starts, word_ends
                )
            ]
        )
        char_starts, char_ends = words.character_spans(word_starts, word_ends)
        findings = make_struct_array(
            start=char_starts,
            stop=char_ends,
            family=pa.array(self.families).take(predictions[candidates]),
            probability=confidences[candidates],
            similarity=similarities,
            confirmed=similarities >= min_similarity,
        )
        return {
            "license_findings": make_list_array(
                findings, words.owners_at(word_starts), len(texts)
            )
        }


def fit_license_model(
    docs: DataFrame,
    notices: Mapping[str, Sequence[str]] = LICENSE_NOTICES,
    max_documents: int = 1_000,
    max_bytes: int = 1 << 20,
    seed: int = 0,
) -> LicenseModel:
    """Train a classifier on ``notices``, with negatives sampled from at most ``max_documents`` and ``max_bytes``.

    Sampled paragraphs that resemble a notice are excluded from the ``unknown`` examples. ``docs`` may be empty.
    """
    sample = collect_labelled_sample(
        docs, [docs.select("doc_id", lit(0).alias("label"))], max_documents, max_bytes
    )
    variants = [
        list(_iter_notice_variants(family))
        for family in (OTHER_LICENSE_NOTICES, *notices.values())
    ]
    notice_words = split_words(
        [text for family in variants for text in family], NON_ALPHANUMERIC
    )
    vocabulary = np.union1d(
        notice_words.hashes(),
        ngram_hashes(notice_words.hashes(), 2)[notice_words.remaining()[:-1] > 1],
    )
    templates = (
        [],
        *(
            [bigrams for bigrams in _text_bigram_sets(family) if bigrams]
            for family in variants[1:]
        ),
    )
    model = LicenseModel((UNKNOWN, *notices), vocabulary, np.empty(0), templates)

    paragraphs = sorted({line for row in sample for line in row.text.split(b"\n")})
    negatives = [
        paragraph
        for paragraph, bigrams in zip(paragraphs, _text_bigram_sets(paragraphs))
        if all(
            model.similarity(family_index, bigrams) < 0.5
            for family_index in range(len(templates))
        )
    ]
    rng = random.Random(seed)
    examples = [(paragraph, 0) for paragraph in negatives]
    for family_index, texts in enumerate(variants):
        examples += [
            (_augment_notice(rng.choice(texts), negatives, rng), family_index)
            for _ in range(_VARIANTS_PER_FAMILY)
        ]
    # Add hard negatives: a single word from a notice, alone or embedded in other text, does not declare a license.
    examples += [
        (_augment_notice(word, negatives, rng), 0)
        for word in notice_words.spellings()
        for _ in range(3)
    ]
    rng.shuffle(examples)
    holdout_size = len(examples) // 5
    weights = _fit_softmax_regression(
        *_build_training_data(examples[holdout_size:], vocabulary, len(templates))
    )
    return replace(
        model,
        weights=_calibrate(
            weights,
            *_build_training_data(examples[:holdout_size], vocabulary, len(templates)),
        ),
    )


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel,
    min_probability: float = 0.5,
    min_similarity: float = 0.6,
) -> DataFrame:
    """Add ``license_findings`` and ``licenses`` (the sorted families of the confirmed findings) to each row.

    Each line is treated as a paragraph. A finding is a paragraph assigned to a family with at least
    ``min_probability``. It has ``start`` and ``stop`` (0-based code point offsets), ``family``, ``probability``,
    template ``similarity`` and ``confirmed``, which is true if the similarity is at least ``min_similarity``. Ties
    resolve to ``unknown``, then to the earlier family.

    Null and empty texts have no findings, and long texts are not truncated. Only ``text`` is read, so duplicate rows
    and null ids get no special handling. Existing columns with either output name are overwritten, other columns are
    preserved, and empty input returns no rows.
    """
    broadcast_model = share(docs.sparkSession, model)
    schema = f"license_findings array<struct<{_FINDING_DDL}>>"
    scanned = with_text_annotations(
        docs,
        lambda texts: broadcast_model.value.scan(
            texts, min_probability, min_similarity
        ),
        schema,
    )
    confirmed = F.filter("license_findings", lambda finding: finding["confirmed"])
    return scanned.withColumn(
        "licenses", array_sort(array_distinct(confirmed["family"]))
    )


class _DesignMatrix:
    """Sparse paragraph-by-feature matrix: n-gram indicators, a log-scaled out-of-vocabulary count and a bias term."""

    def __init__(
        self, words: TokenizedTexts, offsets: np.ndarray, vocabulary: np.ndarray
    ):
        hashes = hash_words(words.spellings())
        paragraph_ids = offsets_to_parent_indices(offsets)
        unigram_ids = lookup_sorted(vocabulary, hashes).take(words.ids)
        in_vocabulary = unigram_ids < len(vocabulary)
        bigram_starts = np.flatnonzero(
            in_vocabulary[:-1]
            & in_vocabulary[1:]
            & (paragraph_ids[:-1] == paragraph_ids[1:])
        )
        bigram_ids = lookup_sorted(
            vocabulary,
            ngram_hashes(hashes[words.ids[[bigram_starts, bigram_starts + 1]]], 2)[0],
        )
        flat_indices = [
            paragraph_ids[in_vocabulary] * len(vocabulary) + unigram_ids[in_vocabulary],
            paragraph_ids[bigram_starts] * len(vocabulary) + bigram_ids,
        ]
        nonzero_indices = np.unique_counts(
            np.append(flat_indices[0], flat_indices[1][bigram_ids < len(vocabulary)])
        ).values
        self.rows, self.columns = np.divmod(nonzero_indices, len(vocabulary))
        self.row_bounds = np.searchsorted(self.rows, np.arange(len(offsets)))
        oov_counts = np.bincount(
            paragraph_ids[~in_vocabulary], minlength=len(offsets) - 1
        )
        self.dense = np.column_stack(
            [np.log1p(oov_counts) / 4, np.ones(len(oov_counts))]
        )
        self.gram_count = len(vocabulary)

    def logits(self, weights: np.ndarray) -> np.ndarray:
        sparse_logits = [
            reduce_lists(np.add, column.take(self.columns), self.row_bounds)
            for column in weights.T.copy()
        ]
        return np.column_stack(sparse_logits) + self.dense @ weights[-2:]

    def weight_gradient(self, errors: np.ndarray) -> np.ndarray:
        sparse_gradient = [
            np.bincount(self.columns, column.take(self.rows), self.gram_count)
            for column in errors.T.copy()
        ]
        return np.vstack([np.column_stack(sparse_gradient), self.dense.T @ errors])


def _paragraph_offsets(words: TokenizedTexts) -> np.ndarray:
    newline_positions = np.flatnonzero(
        np.frombuffer(b"\n".join(words.texts), np.uint8) == ord("\n")
    )
    return np.union1d(np.searchsorted(words.starts, newline_positions), words.bounds)


def _bigram_set(hashes: np.ndarray) -> set[int]:
    return set(ngram_hashes(hashes, 2).tolist())


def _text_bigram_sets(texts: Sequence[bytes]) -> list[set[int]]:
    words = split_words(texts, NON_ALPHANUMERIC)
    hashes = words.hashes()
    return [_bigram_set(hashes[start:end]) for start, end in pairwise(words.bounds)]


def _iter_notice_variants(notices: Sequence[str]) -> Iterator[bytes]:
    for notice in notices:
        yield notice.encode()
        if notice.startswith("Licensed under"):
            yield from (
                notice.replace("Licensed under", prefix).encode()
                for prefix in NOTICE_PREFIXES
            )


def _augment_notice(
    notice: bytes, paragraphs: Sequence[bytes], rng: random.Random
) -> bytes:
    """Apply random word dropout to a notice and, with probability 0.5, insert it into one of ``paragraphs``."""
    tokens = [word for word in notice.split() if rng.random() > 0.04]
    if paragraphs and rng.random() < 0.5:
        context = rng.choice(paragraphs).split()
        insert_at = rng.randint(0, len(context))
        tokens = context[:insert_at] + tokens + context[insert_at:]
    return b" ".join(tokens)


def _build_training_data(
    examples: Sequence[tuple[bytes, int]], vocabulary: np.ndarray, num_classes: int
) -> tuple[_DesignMatrix, np.ndarray]:
    texts, labels = zip(*examples)
    words = split_words(texts, NON_ALPHANUMERIC)
    return (
        _DesignMatrix(words, words.bounds, vocabulary),
        np.eye(num_classes)[list(labels)],
    )


def _cross_entropy(logits: np.ndarray, targets: np.ndarray) -> tuple[float, np.ndarray]:
    probabilities = softmax(logits)
    return (
        -np.log((probabilities * targets).sum(axis=1) + 1e-300).sum(),
        probabilities - targets,
    )


def _fit_softmax_regression(
    features: _DesignMatrix, targets: np.ndarray, l2_penalty: float = 0.1
) -> np.ndarray:
    shape = (features.gram_count + 2, targets.shape[1])

    def loss_fn(weights: np.ndarray) -> tuple[float, np.ndarray]:
        loss, errors = _cross_entropy(features.logits(weights.reshape(shape)), targets)
        gradient = features.weight_gradient(errors).ravel() + l2_penalty * weights
        return loss + l2_penalty / 2 * np.square(weights).sum(), gradient

    return minimize(loss_fn, np.zeros(shape).ravel(), 80, 1e-4).reshape(shape)


def _calibrate(
    weights: np.ndarray, features: _DesignMatrix, targets: np.ndarray
) -> np.ndarray:
    """Fit a logit scale and an ``unknown`` offset on held-out paragraphs, and return ``weights`` with both applied."""
    logits = features.logits(weights)
    unknown_one_hot = np.eye(targets.shape[1])[0]

    def loss_fn(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, errors = _cross_entropy(
            (1 + params[0]) * logits + params[1] * unknown_one_hot, targets
        )
        return (
            loss + params @ params / 2,
            np.array([(errors * logits).sum(), errors[:, 0].sum()]) + params,
        )

    scale_delta, offset = minimize(loss_fn, np.zeros(2))
    calibrated = (1 + scale_delta) * weights
    calibrated[-1, 0] += offset
    return calibrated
