"""Document quality grading with an ordinal cumulative-link model (McCullagh, 1980).

A single weight vector over hashed text features gives each document a latent score. Increasing thresholds convert
that score to cumulative probabilities, ``P(grade >= g) = sigmoid(score - threshold[g])``, so all grades share the
same weights and the probabilities are always monotonic in the grade.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickbars.llm.arrays import combine_hashes, reduce_lists
from tickbars.llm.corpus import collect_labelled_sample
from tickbars.llm.fitting import minimize, sigmoid
from tickbars.llm.tasks import ColumnArrays, with_text_annotations, chunk_slices, share
from tickbars.llm.words import hash_words, split_words

FEATURE_HASH_BITS = 18

# Byte classes used for word shape features. All remaining ASCII bytes form one additional class.
_BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".,;:'\"-()",
)
_CLASS_BITS = np.array([1 << len(_BYTE_CLASSES)] * 128 + [0] * 128, np.uint8)
for _bit, _members in enumerate(_BYTE_CLASSES):
    _CLASS_BITS[list(_members.encode())] = 1 << _bit


@dataclass(frozen=True)
class GradeModel:
    """Ordinal model: ascending training ``grades``, ``thresholds`` for all but the lowest, and shared ``weights``."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def tails(self, texts: list[bytes]) -> np.ndarray:
        """Return the tail probability ``P(grade >= g)`` for each text and grade ``g``."""
        rows, cols, values = extract_text_features(texts)
        scores = np.bincount(rows, self.weights[cols] * values, len(texts))
        return sigmoid(scores[:, None] - np.append(-np.inf, self.thresholds))


def fit_grade_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_documents: int = 8_000,
    max_bytes: int = 16 << 20,
    penalty: float = 0.1,
) -> GradeModel:
    """Fit a grade model on ``ratings``, which has a ``doc_id`` and an integer ``grade`` (higher is better).

    Training uses a sample of untruncated texts, capped at ``max_documents`` and ``max_bytes``. Null grades are
    ignored, and a document with several ratings uses the highest. With only one distinct grade the model always
    predicts that grade; with none it predicts 0.
    """
    labels = ratings.select("doc_id", col("grade").alias("label"))
    sample = collect_labelled_sample(docs, [labels], max_documents, max_bytes)
    grades, ranks = np.unique([row.label for row in sample] or [0], return_inverse=True)
    weights = np.zeros(1 << FEATURE_HASH_BITS)
    if len(grades) == 1:
        return GradeModel(grades, np.empty(0), weights)
    texts = [row.text for row in sample]
    feature_chunks = []
    for chunk in chunk_slices(list(map(len, texts))):
        rows, cols, values = extract_text_features(texts[chunk])
        feature_chunks.append((rows + chunk.start, cols, values))
    rows, cols, values = map(np.concatenate, zip(*feature_chunks))
    n_thresholds = len(grades) - 1

    def loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        raw_thresholds = parameters[:n_thresholds]
        weights = parameters[n_thresholds:]
        scores = np.bincount(rows, weights[cols] * values, len(texts))
        cutpoints = np.concatenate(
            [[-np.inf], _decode_thresholds(raw_thresholds), [np.inf]]
        )
        p_at_least = sigmoid(scores - cutpoints[ranks])
        p_above = sigmoid(scores - cutpoints[ranks + 1])
        likelihoods = np.maximum(p_at_least - p_above, 1e-300)
        lower = p_at_least * (1 - p_at_least) / likelihoods
        upper = p_above * (1 - p_above) / likelihoods
        grad_cutpoints = (
            np.bincount(ranks, lower, len(cutpoints))
            - np.bincount(ranks + 1, upper, len(cutpoints))
        )[1:-1]
        grad_raw = np.cumsum(grad_cutpoints[::-1])[::-1] * np.append(
            1, sigmoid(raw_thresholds[1:])
        )
        grad_weights = (
            np.bincount(cols, (upper - lower)[rows] * values, len(weights))
            + penalty * weights
        )
        return penalty / 2 * np.square(weights).sum() - np.log(
            likelihoods
        ).sum(), np.append(grad_raw, grad_weights)

    fitted = minimize(loss_and_gradient, np.append(np.zeros(n_thresholds), weights), 60)
    return GradeModel(
        grades, _decode_thresholds(fitted[:n_thresholds]), fitted[n_thresholds:]
    )


def grade_documents(
    docs: DataFrame, model: GradeModel, min_grade: int, min_probability: float = 0.5
) -> DataFrame:
    """Add ``expected_grade``, ``tail_probability`` (``P(grade >= min_grade)``) and a boolean ``keep`` column.

    ``keep`` is true when the tail probability is at least ``min_probability``. Null texts are treated as empty, and
    empty texts are graded on the length feature alone; long texts are not truncated. Only ``text`` is read, so
    duplicate rows and null ids are graded normally. Existing columns with the output names are overwritten, other
    columns are preserved, and empty input gives empty output.
    """
    broadcast_model = share(docs.sparkSession, model)

    def grade_batch(texts: list[bytes]) -> ColumnArrays:
        grades = broadcast_model.value.grades
        tail_probs = broadcast_model.value.tails(texts)
        tail_prob = tail_probs[:, grades >= min_grade].max(axis=1, initial=0)
        expected = tail_probs @ np.diff(grades, prepend=0)
        return {
            "expected_grade": expected,
            "tail_probability": tail_prob,
            "keep": tail_prob >= min_probability,
        }

    return with_text_annotations(
        docs,
        grade_batch,
        "expected_grade double, tail_probability double, keep boolean",
    )


def extract_text_features(
    texts: list[bytes],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a sparse matrix of texts by hashed features in COO format: row indices, column indices and values.

    The features are lowercased words, word shape bigrams with a flag for whether the two words are identical, and
    the log2 bucket of the word count. Word and bigram values are the square root of the feature's relative
    frequency, so that long and short texts have vectors of comparable norm.
    """
    words = split_words(texts, lower=False)
    text_indices = words.owners()
    word_counts = words.counts()
    shapes = _word_shape_masks(words.vocabulary).take(words.ids)
    ids = words.ids
    bigrams = (shapes[:-1] << 9 | shapes[1:] << 1 | (ids[:-1] == ids[1:])).astype(
        np.uint64
    )
    word_keys = text_indices << FEATURE_HASH_BITS | _cells(
        hash_words(map(bytes.lower, words.spellings()))
    ).take(ids)
    bigram_keys = (
        text_indices[1:] << FEATURE_HASH_BITS | _cells(combine_hashes(bigrams, 1))
    )[text_indices[1:] == text_indices[:-1]]
    keys, occurrences = np.unique_counts(np.concatenate([word_keys, bigram_keys]))
    rows = keys >> FEATURE_HASH_BITS
    length_cols = _cells(combine_hashes(np.log2(word_counts + 1).astype(np.uint64), 2))
    return (
        np.append(rows, np.arange(len(texts))),
        np.append(_cells(keys), length_cols),
        np.append(np.sqrt(occurrences / word_counts[rows]), np.ones(len(texts))),
    )


def _word_shape_masks(vocabulary: pa.LargeBinaryArray) -> np.ndarray:
    """Return a bitmask of the byte classes present in each word."""
    _, offsets_buffer, data_buffer = vocabulary.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(vocabulary) + 1)
    class_bits = _CLASS_BITS[np.frombuffer(data_buffer, np.uint8, offsets[-1])]
    return reduce_lists(np.bitwise_or, class_bits, offsets).astype(np.int32)


def _cells(hashes: np.ndarray) -> np.ndarray:
    return (hashes & ((1 << FEATURE_HASH_BITS) - 1)).astype(np.int64)


def _decode_thresholds(raw_thresholds: np.ndarray) -> np.ndarray:
    """Map unconstrained parameters to increasing thresholds: the first as is, the rest as softplus increments."""
    return np.cumsum(np.append(raw_thresholds[0], np.logaddexp(0, raw_thresholds[1:])))
