"""Test substring deduplication against a brute-force lookup of all word n-grams."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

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
from tickbars.llm.substrings import remove_repeated_substrings
from tickbars.llm.suffix_automaton import SuffixAutomaton


def brute_force_dedup(texts, min_words):
    seen, result = set(), []
    for doc_id, text in enumerate(texts):
        words = words_of(text, lower=False)
        ngrams = word_ngrams(words, min_words)
        removed = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(min_words)
        }
        result.append(
            (
                doc_id,
                len(words),
                len(removed),
                [w for i, w in enumerate(words) if i not in removed],
            )
        )
        seen.update(ngrams)
    return result


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.tuples(st.integers(0, 4), st.text("abc", max_size=12))),
    st.text("abc"),
    st.integers(0, 5),
)
def test_matching_statistics_return_longest_matches_in_earlier_documents(
    passages, query, query_doc_id
):
    def occurs_earlier(substring):
        return not substring or any(
            substring in text for doc_id, text in passages if doc_id < query_doc_id
        )

    expected = [
        max(n for n in range(end + 1) if occurs_earlier(query[end - n : end]))
        for end in range(1, len(query) + 1)
    ]
    automaton = SuffixAutomaton((doc_id, text.encode()) for doc_id, text in passages)
    assert automaton.matching_statistics(query.encode(), query_doc_id) == expected


@pytest.mark.parametrize(
    ("length", "piece_words", "broadcast_pieces"),
    [(50, 1024, 256), (6, 16, 0), (9, 40, 5)],
)
def test_remove_repeated_substrings_matches_brute_force(
    spark, length, piece_words, broadcast_pieces
):
    passage = random_words(0, 120)
    texts = [
        random_words(seed, seed)
        + passage[seed % 40 : 60 + 2 * seed]
        + random_words(-seed, 5)
        for seed in range(1, 30)
    ]
    texts += [
        apply_random_edits(random_words(77, 3_000), seed, 25) for seed in range(3)
    ] + [random_words(seed, 150, 2) for seed in range(8)]
    texts += (
        [random_words(99, length)] * 300
        + [random_words(98, length - 1)] * 2
        + [random_words(97, 80) * 2, ["la"] * 5_000, ["la"] * 70]
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *map(" ".join, texts),
        " ".join(passage).upper(),
        "\n\t".join(passage),
    ]
    deduped_df = remove_repeated_substrings(
        documents(spark, texts), length, piece_words, 4, broadcast_pieces
    )
    actual = rows(deduped_df, "doc_id", "n_words", "n_removed", "text")
    assert [
        (*id_and_counts, words_of(text, lower=False)) for *id_and_counts, text in actual
    ] == brute_force_dedup(texts, length)


def test_preserves_remaining_text_and_extra_columns(spark):
    texts = {
        1: "a b c",
        2: " é\n\na  b c\ty \n",
        3: "x\na b c\n",
        4: "a b c",
        5: None,
        6: " ",
        None: "a b c",
    }
    docs = make_df(
        spark,
        f"{DOCS_DDL}, found string, n_words string",
        [(*row, "own", "old") for row in texts.items()] * 2,
    )
    assert rows(
        remove_repeated_substrings(docs, 3),
        "doc_id",
        "text",
        "found",
        "n_words",
        "removed_spans",
    ) == [
        (1, "a b c", "own", 3, []),
        (2, " é\n\ny \n", "own", 5, [{"start": 1, "stop": 4}]),
        (3, "x", "own", 4, [{"start": 1, "stop": 4}]),
        (4, "", "own", 3, [{"start": 0, "stop": 3}]),
        (5, None, "own", 0, []),
        (6, " ", "own", 0, []),
    ]
