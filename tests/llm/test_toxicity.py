"""Test the toxic span tagger. The insults and surrounding texts are synthetic test data."""

from __future__ import annotations

import random
from itertools import product

import numpy as np
import pytest

from tests.llm.corpora import (
    DOCS_DDL,
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    random_words,
)
from tests.support import make_df, get_explain_output, rows
from tickbars.llm.toxic_cues import spelling_features
from tickbars.llm.toxicity import (
    SpanTagger,
    fit_tagger_on_spans,
    tag_toxicity,
    fit_tagger_on_document_labels,
)
from tickbars.llm.words import split_words

INSULTS = ["blockhead", "nitwit", "dümmling"]


def generate_text(seed: int, toxic: bool) -> str:
    words = random_words(seed, 60, 300)
    if toxic:
        words.insert(seed % 60, random.Random(seed).choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def tagger(spark):
    # Near-duplicates of one toxic text must not cause its benign words to be learned as toxic.
    base_words = ["harmless", *random_words(-1, 80, 300), "nitwit"]
    texts = [generate_text(seed, seed % 4 == 0) for seed in range(400)] + [
        " ".join(apply_random_edits(base_words, seed, 1)) for seed in range(40)
    ]
    labels = [
        (doc_id, int(any(insult in text for insult in INSULTS)))
        for doc_id, text in enumerate(texts)
    ]
    labels = make_df(
        spark,
        "doc_id bigint, toxic int",
        [*labels, labels[0], (1, None), (None, 1), (9_999, 1)],
    )
    return fit_tagger_on_document_labels(documents(spark, texts), labels)


@pytest.mark.parametrize("stickiness", [-3.0, 0.0, 2.5])
def test_marginals_match_brute_force_enumeration(stickiness):
    lines = [b"a b b c a a b c b", b"", b"c", b"b a c c"] * 40
    words = split_words(lines)
    weight_by_word = {b"a": 2.0, b"b": -1.0, b"c": 0.5}
    feature_keys = spelling_features(words)[:, 0]
    weights = np.array([weight_by_word[word] for word in words.vocabulary.to_pylist()])[
        np.argsort(feature_keys)
    ]
    expected = []
    for line in filter(None, lines):
        tag_sequences = np.array(list(product([0, 1], repeat=len(line.split()))))
        adjacent_toxic_pairs = (tag_sequences[:, 1:] & tag_sequences[:, :-1]).sum(
            axis=1
        )
        potentials = np.exp(
            tag_sequences @ [weight_by_word[word] - 0.7 for word in line.split()]
            + stickiness * adjacent_toxic_pairs
        )
        expected.extend(potentials @ tag_sequences / potentials.sum())
    actual = SpanTagger(
        np.sort(feature_keys), np.append(weights, 0), -0.7, stickiness
    ).marginals(words)
    np.testing.assert_allclose(actual, expected, rtol=1e-9)


def test_classifies_held_out_documents(spark, tagger):
    texts = [generate_text(seed, seed % 2 == 1) for seed in range(1_000, 1_200)]
    toxic_df = tag_toxicity(documents(spark, texts), tagger).filter("toxicity >= 0.5")
    assert rows(toxic_df, "doc_id") == [(doc_id,) for doc_id in range(1, 200, 2)]
    assert (
        get_explain_output(toxic_df).count("ArrowEvalPython"),
        get_explain_output(toxic_df).count("Exchange"),
    ) == (1, 0)


def test_span_offsets_locate_insult_even_at_end_of_long_text(spark, tagger):
    clean_text = " ".join(random_words(5, 600_000, 300))
    texts = ["harmless w1", clean_text, "币é w1, Dümmling!", f"{clean_text} nitwit"]
    result = rows(
        tag_toxicity(documents(spark, texts), tagger), "doc_id", "toxic_spans"
    )
    span_texts = [
        [texts[doc_id][span["start"] : span["stop"]] for span in spans]
        for doc_id, spans in result
    ]
    assert span_texts == [[], [], ["Dümmling"], ["nitwit"]]


def test_edge_case_rows_are_scored_and_preserve_extra_columns(spark, tagger):
    docs = make_df(
        spark,
        f"{DOCS_DDL}, toxicity string, computed int",
        [(None, text, "old", 7) for text in EDGE_CASE_TEXTS * 2],
    )
    result = rows(tag_toxicity(docs, tagger), "toxicity", "computed")
    assert result[:6] == [(0, 7)] * 6
    assert len(result) == 2 * len(EDGE_CASE_TEXTS) and result[-1][0] < 0.1


def test_generalizes_to_unseen_inflection_from_three_toxic_texts(spark):
    suffixes = ["s", "ed", "ish", "ery", "ism", "ly", "ing", "dom", "ess"]
    insults = [
        [f"nincompoop{suffix}" for suffix in suffixes[i::3]] if i < 3 else []
        for i in range(40)
    ]
    texts = [
        " ".join(random_words(i, 30, 300) + doc_insults + random_words(-i, 30, 300))
        for i, doc_insults in enumerate(insults)
    ]
    labels_df = make_df(
        spark,
        "doc_id bigint, toxic int",
        [(doc_id, int(doc_id < 3)) for doc_id in range(40)],
    )
    result = fit_tagger_on_document_labels(documents(spark, texts), labels_df).tag(
        [b"w1 nincompoopy w2", b"w1 w3 w2"]
    )
    assert (result["toxicity"] >= 0.5).tolist() == [True, False]


def test_learns_context_dependent_toxicity_from_span_labels(spark):
    phrases = ["you rotten egg", "a boiled egg", "a rotten plank", "the egg"]
    texts = [
        f"é {' '.join(random_words(i, 8, 50))} {phrases[i % 4]}" for i in range(200)
    ]
    spans = [
        [] if i % 4 else [{"start": len(text) - 10, "stop": len(text)}]
        for i, text in enumerate(texts)
    ]
    span_labels_df = make_df(
        spark,
        "doc_id bigint, toxic_spans array<struct<start: int, stop: int>>",
        enumerate(spans),
    )
    predicted_spans = fit_tagger_on_spans(documents(spark, texts), span_labels_df).tag(
        [phrase.encode() for phrase in phrases]
    )["toxic_spans"]
    assert [
        [(span["start"], span["stop"]) for span in doc_spans]
        for doc_spans in predicted_spans.to_pylist()
    ] == [[(4, 14)], [], [], []]
