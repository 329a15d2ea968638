"""Test benchmark decontamination against a brute-force search for every pattern at every position."""

from __future__ import annotations

import numpy as np
import pytest

from tests.llm.corpora import (
    DOCS_DDL,
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    word_ngrams,
    words_of,
)
from tests.support import make_df, get_explain_output, rows
from tickbars.llm.decontamination import (
    ShiftTableMatcher,
    drop_contaminated,
    find_contamination,
)

ITEMS_DDL = "item_id bigint, text string"
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def brute_force_contamination(text, items):
    words = words_of(text, WORD_PATTERN)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = words_of(item_text, WORD_PATTERN)
        ngram_size = min(len(item_words), 10)
        patterns = set(word_ngrams(item_words, ngram_size)) if item_words else set()
        for start in (
            start
            for start, ngram in enumerate(word_ngrams(words, ngram_size))
            if ngram in patterns
        ):
            matched_positions.update(range(start, start + ngram_size))
            matched_ids.add(item_id)
    return len(words), sorted(matched_positions), sorted(map(str, matched_ids - {None}))


@pytest.mark.parametrize("shard_bytes", [10**6, 250])
def test_find_contamination_matches_brute_force(spark, shard_bytes):
    long_item = random_words(1, 30)
    repetitive_item = random_words(2, 60, 2)
    items = [
        (2, " ".join(long_item)),
        (10, ", ".join(long_item[15:]).upper()),
        (3, " ".join(repetitive_item)),
        (4, "Two!"),
    ]
    items += [
        (5, None),
        (6, "?!"),
        (None, "no id"),
        (7, "w1 w1 w0"),
        (7, "w1 w1 w0"),
        (8, "É é"),
    ]
    texts = [
        random_words(seed, 120 + seed) + long_item[seed : seed + 8 + seed % 5]
        for seed in range(22)
    ]
    texts += [
        long_item[:5],
        long_item[5:10],
        long_item * 400,
        random_words(3, 2_000, 2),
        ["no", "id"],
        ["é", "é"],
        ["É-é"],
    ]
    texts = [*map(" ".join, texts), *EDGE_CASE_TEXTS]
    result_df = find_contamination(
        documents(spark, texts),
        make_df(spark, ITEMS_DDL, items),
        shard_bytes=shard_bytes,
    )
    assert rows(result_df) == [
        (doc_id, *brute_force_contamination(text, items))
        for doc_id, text in enumerate(texts)
    ]


def test_shift_table_prunes_most_candidate_positions():
    rng = np.random.default_rng(0)
    matcher = ShiftTableMatcher(rng.integers(0, 1_000, (500, 10)), np.arange(500))
    assert len(matcher.possible_ends(rng.integers(0, 1_000, 100_000))) < 1_000


def test_drop_contaminated_preserves_clean_rows_without_shuffle(spark):
    records = [
        (1, "the leak"),
        (2, "clean"),
        (2, "clean"),
        (None, None),
        (None, "another secret"),
    ]
    docs = make_df(
        spark,
        f"{DOCS_DDL}, contaminated int, computed int",
        [(*row, 1, 2) for row in records],
    )
    benchmark_df = make_df(spark, ITEMS_DDL, [(1, "leak"), (2, "secret")])
    assert "Exchange" not in get_explain_output(drop_contaminated(docs, benchmark_df))
    expected = [(None, None, 1, 2), (2, "clean", 1, 2), (2, "clean", 1, 2)]
    assert rows(drop_contaminated(docs, benchmark_df, shard_bytes=5)) == expected
    assert rows(drop_contaminated(docs, make_df(spark, ITEMS_DDL, []))) == rows(docs)
