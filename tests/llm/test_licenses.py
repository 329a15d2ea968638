"""Test license detection on phrasings not seen in training. The works and their owners are fictional."""

from __future__ import annotations

import numpy as np
import pytest

from tests.llm.corpora import DOCS_DDL, EDGE_CASE_TEXTS, documents, random_words
from tests.support import make_df, rows
from tickbars.llm.licenses import fit_license_model, scan_licenses
from tickbars.llm.words import NON_ALPHANUMERIC, split_words

LICENSE_CASES = {
    "# This library is distributed under the MIT license": ["MIT"],
    "(c) 2020 Example Ltd. ALL RIGHTS RESERVED": ["proprietary"],
    "The photos are available under CC BY-SA 4.0": ["CC-BY-SA"],
    "The photos are available under CC BY-NC 4.0": ["CC-BY-NC"],
    "The photos are available under CC BY 4.0": ["CC-BY"],
    "Code released under the GNU Lesser General Public License version 3 or later": [
        "LGPL"
    ],
    "Code released under the GNU General Public License version 3 or later": ["GPL"],
    "// SPDX-License-Identifier: Apache-2.0\nint main;\n// SPDX-License-Identifier: MIT": [
        "Apache",
        "MIT",
    ],
    "She studied at MIT and lost her driving license.": [],
    "All seats are reserved, and we know our rights.": [],
    "Licensed under the Imaginary Widget License.": [],
}


@pytest.fixture(scope="module")
def model(spark):
    lines = [" the ".join(random_words(seed, 2 + seed % 30)) for seed in range(300)]
    return fit_license_model(
        documents(
            spark,
            [*lines, *(f"{line}\nReleased under the MIT License." for line in lines)],
        )
    )


def test_detects_license_statements_and_ignores_incidental_mentions(spark, model):
    result_df = scan_licenses(documents(spark, LICENSE_CASES), model)
    assert rows(result_df, "doc_id", "licenses") == list(
        enumerate(LICENSE_CASES.values())
    )


def test_finding_offsets_locate_paragraph_in_long_text(model):
    text = "币 w1 w2\n" * 300_000 + "  Released under the MIT License.\nw3"
    ((finding,),) = model.scan([text.encode()], 0.5, 0.6)[
        "license_findings"
    ].to_pylist()
    assert text[finding["start"] : finding["stop"]] == "Released under the MIT License"
    assert (
        finding["probability"] > 0.9
        and finding["similarity"] == 1
        and finding["confirmed"]
    )


def test_unseen_text_is_classified_as_unknown_with_high_confidence(model):
    words = split_words(
        [" of ".join(random_words(-i, i)).encode() for i in range(1, 200)],
        NON_ALPHANUMERIC,
    )
    probabilities = model.probabilities(words, words.bounds)
    np.testing.assert_allclose(probabilities.sum(axis=1), 1)
    assert probabilities[:, 0].min() > 0.9


def test_edge_case_rows_have_no_findings_and_preserve_extra_columns(spark, model):
    docs = make_df(
        spark,
        f"{DOCS_DDL}, licenses int, family int",
        [(None, text, 1, 7) for text in EDGE_CASE_TEXTS * 2],
    )
    assert (
        rows(scan_licenses(docs, model), "family", "licenses", "license_findings")
        == [(7, [], [])] * 14
    )


def test_fits_custom_license_families_with_empty_corpus(spark):
    model = fit_license_model(
        documents(spark, []), {"house": ["For use within the Example Club only."]}
    )
    docs = documents(spark, ["for use within the example club only", "for use"])
    assert rows(scan_licenses(docs, model), "doc_id", "licenses") == [
        (0, ["house"]),
        (1, []),
    ]
