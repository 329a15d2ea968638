"""Commit logs for atomic, idempotent writes.

Spark writes each *commit* to a hidden staging directory, which is then renamed to ``commit=...`` with the writer's
idempotency token in its name. A write whose token is already committed is skipped. Like a streaming checkpoint, this
requires a file system with atomic renames. Nothing is overwritten or deleted; failed attempts remain in ``_staging``.
"""

from __future__ import annotations

import re
import uuid
from bisect import bisect_left
from collections.abc import Callable
from itertools import count

from pyspark.sql import SparkSession

from tickbars.files import SharedPath

COMMIT_NUMBER_WIDTH = 10


class UnorderedCommitLog:
    """Commit log for a directory where commit order is irrelevant. Adding a commit never lists existing ones."""

    def __init__(self, spark: SparkSession, path: str):
        self.root = SharedPath(spark, path)

    def folders(self) -> list[str]:
        """Return the sorted directory names of completed commits."""
        return self.root.glob("commit=*")

    def add(self, write_fn: Callable[[str], None], token: str | None = None) -> str:
        """Commit the files written by ``write_fn(path)`` and return the commit's directory name.

        The write is idempotent per token. Without a token it always runs.
        """
        attempt_id = uuid.uuid4().hex
        if token is not None:
            if not re.fullmatch(r"[\w.-]+", token):
                raise ValueError(
                    f"a token may hold only letters, digits, dots, dashes and underscores: {token!r}"
                )
            if existing_commits := self._find(token):
                return existing_commits[0]
        staging_path = self.root / f"_staging/{attempt_id}"
        write_fn(str(staging_path))
        folder = self._claim_name(token or attempt_id)
        staging_path.rename(self.root / folder)
        return folder

    def _find(self, token: str) -> list[str]:
        return self.root.glob(f"commit={token}")

    def _claim_name(self, token: str) -> str:
        return f"commit={token}"


class OrderedCommitLog(UnorderedCommitLog):
    """Commit log with commits named ``commit=<number>_<token>``, numbered from 1 in completion order.

    A writer reserves a unique number by creating an empty marker file in ``_numbers`` and records it in
    ``_tokens``, so adding a commit never lists existing ones.
    """

    def last_number(self) -> int:
        """Return the highest reserved commit number, or 0. Numbers are contiguous, so binary search finds it."""
        upper_bound = 1
        while self._claim(upper_bound).exists():
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound),
                True,
                upper_bound // 2 + 1,
                key=lambda n: not self._claim(n).exists(),
            )
            - 1
        )

    def _find(self, token: str) -> list[str]:
        return [
            folder
            for folder in (self.root / f"_tokens/{token}").glob("*")
            if (self.root / folder).exists()
        ]

    def _claim_name(self, token: str) -> str:
        commit_number = next(
            n for n in count(self.last_number() + 1) if self._claim(n).create_empty()
        )
        folder = f"commit={commit_number:0{COMMIT_NUMBER_WIDTH}d}_{token}"
        (self.root / f"_tokens/{token}/{folder}").create_empty()
        return folder

    def _claim(self, commit_number: int) -> SharedPath:
        return self.root / f"_numbers/{commit_number}"


def parse_commit_number(folder: str) -> int:
    """Extract the commit number from an ordered commit's directory name."""
    return int(folder.removeprefix("commit=")[:COMMIT_NUMBER_WIDTH])
