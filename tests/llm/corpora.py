"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df

DOCS_DDL = "doc_id bigint, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One  two",
    "É\u00a0é 币\U0001f319\x00 x\x1fy",
    "z" * 50_000,
]


def random_words(seed: int, count: int, vocab_size: int = 5_000) -> list[str]:
    """Return ``count`` words sampled from a synthetic vocabulary of ``vocab_size`` words."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def apply_random_edits(words: list[str], seed: int, num_edits: int) -> list[str]:
    """Return a copy of ``words`` with ``num_edits`` random replacements, deletions or duplications."""
    rng, result = random.Random(seed), list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(result))
        result[index : index + 1] = rng.choice(
            [[f"new{rng.randrange(50)}"], [], [result[index]] * 2]
        )
    return result


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with sequential IDs starting at 0."""
    return make_df(spark, DOCS_DDL, enumerate(texts))


def words_of(
    text: str | None, pattern: str = r"[^\x20\x09-\x0D]+", lower: bool = True
) -> list[str]:
    """Tokenize ``text`` into words matching ``pattern``, optionally lowercasing ASCII letters first."""
    return re.findall(
        pattern, (text or "").encode().lower().decode() if lower else text or ""
    )


def word_ngrams(words: list[str], n: int) -> list[tuple[str, ...]]:
    """Return all n-grams of ``words`` in order."""
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]
