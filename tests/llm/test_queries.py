"""Test the predefined corpus queries on sample, edge-case and empty tables. The edge-case rows are synthetic."""

from __future__ import annotations

import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, random_words
from tests.support import INF, NAN, make_arrow_table, as_pandas, sample_data_dir, rows
from tickbars.llm import queries
from tickbars.llm.corpus import read_table

# The extra columns deliberately collide with column names that the operators use internally.
TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, source string, score int, size int, label int, start int",
    "labels": "doc_id bigint, quality int, toxic int, grade int",
    "benchmark": "item_id bigint, text string, doc_id int",
    "embeddings": "vec_id bigint, embedding array<float>, score int",
    "pages": "page_id bigint, url string, rule int",
}


def write_corpus(data_dir, records):
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, records.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def corpora(tmp_path_factory):
    texts = [*EDGE_CASE_TEXTS, " ".join(random_words(0, 70))] * 2
    vectors = [
        [1.0, -0.0001],
        [1.0, -0.0001],
        [0.0, 0.0],
        [NAN, 1.0],
        [None, 1.0],
        [INF, 1.0],
        None,
        [-3.5, 900.0],
    ]
    edge_case_records = {
        "documents": [
            (i - 3, text, [None, "a", ""][i % 3]) for i, text in enumerate(texts)
        ],
        "labels": [
            (i, [None, 0, 1][i % 3], [1, None, 0, 0][i % 4]) for i in range(-3, 20)
        ],
        "benchmark": [
            (10, "ONE"),
            (9, "one"),
            (8, None),
            (7, " ".join(random_words(0, 12))),
        ],
        "embeddings": [(50 * i, vector) for i, vector in enumerate(vectors)],
        "pages": list(
            enumerate(
                [
                    None,
                    "",
                    "x://",
                    "x://A.NET",
                    "x://A.NET/",
                    "x://spam.org/fr/",
                    "x://ads.org/",
                ]
            )
        ),
    }
    return {
        "sample": sample_data_dir("sf0.01"),
        "awkward": write_corpus(tmp_path_factory.mktemp("awkward"), edge_case_records),
        "empty": write_corpus(tmp_path_factory.mktemp("empty"), {}),
    }


def held_out(spark, query):
    data_dir = sample_data_dir("sf0.1")
    return as_pandas(
        query(spark, data_dir)
        .where("held_out")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
    )


def test_toxicity_precision_and_recall_on_held_out_documents(spark):
    result_pdf = held_out(spark, queries.toxicity_scores)
    assert result_pdf["score"].between(0, 1).all()
    true_positives = (result_pdf["predicted"] & result_pdf["toxic"]).sum()
    assert (
        true_positives > 0.85 * result_pdf["toxic"].sum()
        and true_positives > 0.9 * result_pdf["predicted"].sum()
    )


def test_quality_filter_accuracy_on_held_out_documents(spark):
    result_pdf = held_out(spark, queries.quality_grades)
    assert (result_pdf["keep"] == result_pdf["quality"]).mean() > 0.98
