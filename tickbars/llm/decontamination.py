"""Detect benchmark contamination in documents with word-level multi-pattern matching.

Implements Wu and Manber, "A Fast Algorithm for Multi-Pattern Searching" (1994). A shift table maps the block of
words at a cursor to the distance the cursor can advance without skipping the end of a pattern. When the shift is
zero, the block's hash selects a bucket of candidate patterns, which are verified word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_sort,
    col,
    collect_list,
    flatten,
    lit,
    pmod,
    size,
    xxhash64,
)

from tickbars.llm.arrays import (
    lengths_to_offsets,
    combine_hashes,
    make_list_array,
    concat_ranges,
)
from tickbars.llm.corpus import quoted_column_names, deduplicate_documents
from tickbars.llm.tasks import (
    ColumnArrays,
    with_text_annotations,
    map_text_chunks,
    share,
    text_bytes,
    unique_column_name,
)
from tickbars.llm.words import NON_ALPHANUMERIC, split_words
from tickbars.scratch import materialize

WINDOW_WORDS = 10
SHARD_BYTES = 4 << 20
# Number of words each cursor scans. All cursors in a chunk of texts advance in one vectorized step.
_LANE_WORDS = 128
# Maximum number of (position, pattern) candidates to verify per batch.
_MAX_COMPARISONS = 1 << 20


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return ``n_words``, ``hit_words`` (0-based positions) and matched ``item_ids`` (as strings) per ``doc_id``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each n-gram of
    ``window_words`` words in an item is a pattern; a shorter item is a single pattern. The benchmark is broadcast in
    shards of about ``shard_bytes`` of text, and the documents are scanned once per shard.

    Null and empty texts have no words in either input, and long texts are not truncated. Duplicate items count once.
    An item with a null id contributes to ``hit_words`` but not to ``item_ids``. Document ids are handled as in
    :func:`deduplicate_documents`, other columns are ignored, and an empty benchmark produces no matches.
    """
    texts = deduplicate_documents(docs.select("doc_id", "text"))

    def scan_shard(shard: BenchmarkShard) -> DataFrame:
        broadcast_shard = share(docs.sparkSession, shard)
        schema = (
            "doc_id long, n_words long, hit_words array<int>, item_ids array<string>"
        )
        matches = map_text_chunks(
            texts,
            lambda chunk, batch: {
                "doc_id": batch["doc_id"],
                **broadcast_shard.value.search(chunk),
            },
            schema,
        )
        matches = materialize(matches, "benchmark-hits")
        broadcast_shard.destroy()
        return matches

    matches = reduce(
        DataFrame.union,
        map(scan_shard, _iter_benchmark_shards(benchmark, window_words, shard_bytes)),
    )
    merge_exprs = [
        array_sort(array_distinct(flatten(collect_list(c)))).alias(c)
        for c in ("hit_words", "item_ids")
    ]
    return matches.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"), *merge_exprs
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Filter ``docs`` to the rows in which :func:`find_contamination` would find no match, leaving them unchanged.

    Each row is evaluated on its text alone, regardless of its id, so the documents are not shuffled.
    """
    hits_col = unique_column_name(docs, "contaminated")
    columns = quoted_column_names(docs)

    def drop_matches(df: DataFrame, shard: BenchmarkShard) -> DataFrame:
        broadcast_shard = share(docs.sparkSession, shard)
        annotated = with_text_annotations(
            df,
            lambda chunk: {hits_col: broadcast_shard.value.search(chunk)["hit_words"]},
            f"{hits_col} array<int>",
        )
        return annotated.filter(size(hits_col) == 0).select(columns)

    for shard_index, shard in enumerate(
        _iter_benchmark_shards(benchmark, window_words, shard_bytes)
    ):
        docs = drop_matches(
            materialize(docs, "decontaminated") if shard_index else docs, shard
        )
    return docs


class BenchmarkShard:
    """Pattern index for one benchmark shard, with a matcher per length so short patterns don't limit long shifts."""

    def __init__(self, item_ids: pa.StringArray, texts: list[bytes], window_words: int):
        words = split_words(texts, NON_ALPHANUMERIC)
        self.item_ids = item_ids
        self.vocabulary = words.vocabulary
        item_indices = words.owners()
        pattern_lengths = np.minimum(words.counts(), window_words)[item_indices]
        is_valid_start = words.remaining() >= pattern_lengths
        self.searches = []
        for length in np.unique(pattern_lengths):
            starts = np.flatnonzero(is_valid_start & (pattern_lengths == length))
            windows = np.lib.stride_tricks.sliding_window_view(words.ids, length)[
                starts
            ]
            self.searches.append(ShiftTableMatcher(windows, item_indices[starts]))

    def search(self, texts: list[bytes]) -> ColumnArrays:
        """Return the ``n_words``, ``hit_words`` and ``item_ids`` columns for ``texts``."""
        words = split_words(texts, NON_ALPHANUMERIC)
        shard_word_ids = pc.index_in(words.vocabulary, self.vocabulary).fill_null(
            len(self.vocabulary)
        )
        sequence = shard_word_ids.to_numpy().take(words.ids)
        hit_mask = np.zeros(len(sequence), bool)
        text_item_pairs = [np.empty((0, 2), np.int64)]
        for matcher in self.searches:
            starts, pattern_ids = matcher.occurrences(sequence)
            text_indices = words.owners_at(starts)
            in_bounds = starts + matcher.length <= words.bounds[text_indices + 1]
            hit_mask[starts[in_bounds, None] + np.arange(matcher.length)] = True
            text_item_pairs.append(
                matcher.items_of(
                    *np.unique(
                        [text_indices[in_bounds], pattern_ids[in_bounds]], axis=1
                    )
                )
            )
        matched_text_indices, item_indices = np.unique(
            np.concatenate(text_item_pairs), axis=0
        ).T
        matched_ids = self.item_ids.take(item_indices)
        positions = np.flatnonzero(hit_mask)
        text_indices = words.owners_at(positions)
        return {
            "n_words": words.counts(),
            "hit_words": make_list_array(
                positions - words.bounds[text_indices], text_indices, len(texts)
            ),
            "item_ids": make_list_array(
                matched_ids.drop_null(),
                matched_text_indices[np.asarray(matched_ids.is_valid())],
                len(texts),
            ),
        }


class ShiftTableMatcher:
    """Wu-Manber shift table and suffix buckets for equal-length patterns, given as rows of word ids."""

    def __init__(self, windows: np.ndarray, item_indices: np.ndarray):
        self.patterns, window_pattern_ids = np.unique(
            windows, axis=0, return_inverse=True
        )
        num_patterns, self.length = self.patterns.shape
        pattern_ids, self.items = np.unique([window_pattern_ids, item_indices], axis=1)
        self.item_bounds = lengths_to_offsets(np.bincount(pattern_ids))
        self.block = min(3, (self.length + 1) // 2)
        self.slots = 1 << (16 * num_patterns + 1024).bit_length()
        max_shift = self.length - self.block + 1
        self.shifts = np.full(self.slots, max_shift, np.min_scalar_type(max_shift))
        ends = np.arange(1, num_patterns + 1) * self.length - 1
        for shift in reversed(range(max_shift)):
            self.shifts[self._slots_at(self.patterns.ravel(), ends - shift)] = shift
        suffixes = self._slots_at(self.patterns.ravel(), ends)
        self.bucketed = np.argsort(suffixes)
        self.suffixes = suffixes[self.bucketed]

    def occurrences(self, sequence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern id of every match in ``sequence``."""
        ends = self.possible_ends(sequence)
        slots = self._slots_at(sequence, ends)
        bucket_starts = np.searchsorted(self.suffixes, slots)
        bucket_sizes = (
            np.searchsorted(self.suffixes, slots, side="right") - bucket_starts
        )
        split_points = (
            np.flatnonzero(np.diff(np.cumsum(bucket_sizes) // _MAX_COMPARISONS)) + 1
        )
        matches = []
        for batch in np.split(np.arange(len(ends)), split_points):
            starts = np.repeat(ends[batch] - self.length + 1, bucket_sizes[batch])
            pattern_ids = self.bucketed[
                concat_ranges(bucket_starts[batch], bucket_sizes[batch])
            ]
            for offset in range(self.length):
                is_match = (
                    sequence[starts + offset] == self.patterns[pattern_ids, offset]
                )
                starts = starts[is_match]
                pattern_ids = pattern_ids[is_match]
            matches.append([starts, pattern_ids])
        return tuple(np.concatenate(matches, axis=1))

    def possible_ends(self, sequence: np.ndarray) -> np.ndarray:
        """Return the candidate match end positions, where the shift is zero."""
        cursors = np.arange(self.length - 1, len(sequence), _LANE_WORDS)
        limits = np.minimum(cursors + _LANE_WORDS, len(sequence))
        ends = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[self._slots_at(sequence, cursors)]
            ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < limits
            cursors = cursors[is_active]
            limits = limits[is_active]
        return np.concatenate(ends)

    def items_of(self, text_indices: np.ndarray, pattern_ids: np.ndarray) -> np.ndarray:
        """Expand (text, pattern) pairs into (text, item) rows, one for each item that contains the pattern."""
        item_starts = self.item_bounds[pattern_ids]
        item_counts = self.item_bounds[pattern_ids + 1] - item_starts
        return np.column_stack(
            [
                np.repeat(text_indices, item_counts),
                self.items[concat_ranges(item_starts, item_counts)],
            ]
        )

    def _slots_at(self, sequence: np.ndarray, ends: np.ndarray) -> np.ndarray:
        hashes = np.ones(len(ends), np.uint64)
        for offset in range(self.block):
            hashes = combine_hashes(hashes, sequence[ends - offset].astype(np.uint64))
        return (hashes & (self.slots - 1)).astype(np.int64)


def _iter_benchmark_shards(
    benchmark: DataFrame, window_words: int, shard_bytes: int
) -> Iterator[BenchmarkShard]:
    """Hash-partition the items into shards of about ``shard_bytes`` and collect one shard at a time."""
    items = benchmark.select(
        col("item_id").cast("string"), text_bytes().alias("text")
    ).distinct()
    total_bytes = items.agg(F.sum(F.length("text"))).first()[0] or 0
    num_shards = total_bytes // shard_bytes + 1
    for shard_index in range(num_shards):
        rows = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_shards)) == shard_index
        ).collect()
        item_ids = pa.array([row.item_id for row in rows], pa.string())
        yield BenchmarkShard(item_ids, [row.text for row in rows], window_words)
