"""Tests for the helpers shared by the LLM operators."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import DOCS_DDL, words_of
from tests.support import make_df, rows
from tickbars.llm.arrays import ngram_hashes, find_runs, sliding_minimum
from tickbars.llm.corpus import deduplicate_documents, collect_labelled_sample
from tickbars.llm.fitting import minimize
from tickbars.llm.tasks import CHUNK_BYTES, chunk_slices, sum_partition_vectors
from tickbars.llm.words import NON_ALPHANUMERIC, split_words


@settings(deadline=None)
@given(st.lists(st.text("aBé币 \t\n.\x00\x85", max_size=12), max_size=5))
def test_words_and_offsets_match_regex_tokenizer(texts):
    words = split_words([text.encode() for text in texts], NON_ALPHANUMERIC)
    expected = [words_of(text, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+") for text in texts]
    assert words.counts().tolist() == list(map(len, expected))
    assert [
        word.decode() for word in words.vocabulary.take(words.ids).to_pylist()
    ] == sum(expected, [])
    positions = np.arange(len(words.ids))
    spans = zip(words.owners(), *words.character_spans(positions, positions + 1))
    assert [
        texts[text_idx][start:stop].replace("B", "b") for text_idx, start, stop in spans
    ] == sum(expected, [])


@settings(deadline=None)
@given(st.lists(st.integers(1, 3), max_size=30), st.integers(1, 9))
def test_ngram_hashes_and_sliding_minimum_match_explicit_windows(values, window_size):
    windows = [
        tuple(values[start : start + window_size])
        for start in range(len(values) - window_size + 1)
    ]
    hashes = ngram_hashes(np.array(values, np.uint64), window_size).tolist()
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )
    assert sliding_minimum(np.array(values), window_size).tolist() == list(
        map(min, windows)
    )


def test_runs_do_not_cross_list_boundaries():
    starts, stops = find_runs(np.array([1, 1, 1, 0, 1], bool), np.array([0, 2, 2, 5]))
    assert (starts.tolist(), stops.tolist()) == ([0, 2, 4], [2, 3, 5])


def test_chunks_cover_all_texts_without_splitting_any():
    assert chunk_slices([]) == []
    assert chunk_slices([1, 3 * CHUNK_BYTES, 0, 1]) == [slice(0, 2), slice(2, 4)]


def test_vectors_are_summed_across_partitions(spark):
    def count_last_digits(batches):
        return np.bincount(
            np.concatenate([batch["id"] for batch in batches]) % 10, minlength=10
        )

    assert (
        sum_partition_vectors(
            spark.range(1_000, numPartitions=4), count_last_digits, 10, stripe=3
        ).tolist()
        == [100] * 10
    )


def test_minimize_converges_on_ill_conditioned_quadratic():
    scales = np.array([1, 100, 10_000])
    solution = minimize(
        lambda x: (scales @ (x - 2) ** 2, 2 * scales * (x - 2)), np.zeros(3)
    )
    np.testing.assert_allclose(solution, 2, atol=1e-4)


def test_deduplication_keeps_row_with_max_text_per_id(spark):
    records = [
        (1, "a", 0),
        (1, "b", 1),
        (1, None, 2),
        (2, None, 3),
        (2, None, 3),
        (None, "c", 4),
        (3, "d", 5),
    ]
    deduplicated_df = deduplicate_documents(
        make_df(spark, f"{DOCS_DDL}, winner int", records)
    )
    assert rows(deduplicated_df) == [(1, "b", 1), (2, None, 3), (3, "d", 5)]


def test_sample_respects_size_limits_and_draws_from_each_stratum(spark):
    docs = spark.range(200).selectExpr(
        "id as doc_id", "repeat('x', if(id = 0, 5000, 10)) as text"
    )
    strata = [
        docs.filter(predicate).selectExpr("doc_id", f"{predicate} as label")
        for predicate in ("doc_id < 8", "doc_id >= 8")
    ]
    assert len(collect_labelled_sample(docs, strata, 20, 10**6)) == 28
    assert [
        len(row.text) for row in collect_labelled_sample(docs, strata, 20, 105)
    ] == [10] * 10
