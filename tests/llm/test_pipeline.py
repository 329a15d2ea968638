"""Test the corpus pipeline end to end on a synthetic corpus with a targeted test case for each stage."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.llm.corpora import apply_random_edits, random_words
from tests.support import make_df, rows
from tickbars.llm.corpus import read_table
from tickbars.scratch import materialize

DOCUMENTS_DDL = "doc_id bigint, text string, source string, n_chars bigint, toxicity int, `row` int, `n.removed` int"
TOXIC, COPY, NEAR_COPY, QUOTING, QUOTE, LEAK, NULL, EMPTY, LONG = range(200, 209)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    words_by_id = {
        doc_id: random_words(doc_id, 150, 400) + ["nitwit"] * (doc_id % 5 == 0)
        for doc_id in range(100)
    }
    words_by_id |= {
        TOXIC: ["nitwit", *random_words(TOXIC, 50, 400)],
        COPY: words_by_id[1],
        NEAR_COPY: apply_random_edits(words_by_id[2], 0, 1),
        QUOTING: ["quoting", *words_by_id[3][:60], "it"],
        QUOTE: words_by_id[4][:60],
        LEAK: random_words(LEAK, 40) + random_words(999, 10),
        EMPTY: [],
        LONG: random_words(LONG, 60_000, 400),
    }
    texts = {doc_id: " ".join(words) for doc_id, words in words_by_id.items()} | {
        NULL: None,
        None: "no id",
    }
    records = [
        (
            doc_id,
            text,
            doc_id and "ab"[doc_id % 2] or None,
            text and len(text) or 0,
            1,
            2,
            3,
        )
        for doc_id, text in texts.items()
    ]
    tables = {
        "documents": make_df(spark, DOCUMENTS_DDL, [*records, records[6]]),
        "labels": make_df(
            spark,
            "doc_id bigint, toxic int",
            [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(100)],
        ),
        "benchmark": make_df(
            spark, "item_id bigint, text string", [(0, " ".join(random_words(999, 30)))]
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_each_stage_drops_or_modifies_only_expected_rows(spark, folder):
    docs, affected_ids = read_table(spark, folder, "documents"), []
    *cleaning_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for name, stage in cleaning_stages:
        input_df, docs = docs, materialize(stage(spark, docs, folder), name)
        assert docs.dtypes == input_df.dtypes
        affected_ids.append({row[0] for row in set(rows(input_df)) - set(rows(docs))})
    assert affected_ids == [
        {TOXIC, *range(0, 100, 5)},
        {None, COPY, NEAR_COPY},
        {QUOTING, QUOTE},
        {LEAK},
    ]
    assert rows(docs.filter(f"doc_id = {QUOTING}")) == [
        (QUOTING, "quoting it", "b", 10, 1, 2, 3)
    ]

    mixed_rows = rows(mix_stage(spark, docs, folder))
    assert {row[:-1] for row in mixed_rows} <= set(rows(docs))
    assert len(set(mixed_rows)) == len(mixed_rows) > docs.count()


def test_empty_corpus_returns_empty_mix(spark, folder, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        read_table(spark, folder, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    mixed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (mixed_df.count(), mixed_df.columns) == (
        0,
        [*read_table(spark, folder, "documents").columns, "copy"],
    )
