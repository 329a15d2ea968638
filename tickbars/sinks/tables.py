"""Parquet tables whose writes can be retried after a failure without duplicating or losing rows.

Every write is one atomic commit (see :mod:`tickbars.sinks.commits`). ``superseded()`` lists the directories that
reads no longer need, so the table owner can apply a retention policy.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, inline, lit, nullif, regexp_extract
from pyspark.sql.types import StructType

from tickbars.files import SharedPath
from tickbars.functions.times import prune_day_partitions, utc_date
from tickbars.sinks.commits import (
    COMMIT_NUMBER_WIDTH,
    UnorderedCommitLog,
    OrderedCommitLog,
    parse_commit_number,
)

# The token prefix of a compaction commit, and the name of its manifest file listing the directories it replaces.
_COMPACTION = "compacted-to-"
_ABSORBED = "_absorbed"
_UNDATED_PARTITION = "undated"


def to_schema_ddl(df: DataFrame) -> str:
    """Return the column names and types of ``df`` as a DDL string, without constraints or metadata."""
    return ", ".join(f"{name} {data_type}" for name, data_type in df.dtypes)


class _ParquetTable:
    """Base class for tables whose commits share a schema. Columns omitted from a write are read as null."""

    def __init__(
        self,
        spark: SparkSession,
        commits: UnorderedCommitLog,
        schema: str,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.commits = commits
        self.schema = schema
        self.columns = StructType.fromDDL(schema).fieldNames()
        self.partition_by = list(partition_by)

    def _write(self, df: DataFrame, token: str | None = None) -> str:
        input_columns = df.columns
        projected_df = df.select(
            [name for name in self.columns if name in input_columns]
        )
        return self.commits.add(
            projected_df.write.partitionBy(self.partition_by).parquet, token
        )

    def _scan(
        self, folders: Sequence[str] | set[str], *extra_columns: str
    ) -> DataFrame:
        schema = ", ".join([self.schema, *extra_columns, "commit string"])
        if not folders:
            return self.spark.range(0).select(
                inline(lit(None).cast(f"array<struct<{schema}>>"))
            )
        reader = self.spark.read.schema(schema).option(
            "basePath", str(self.commits.root)
        )
        return reader.parquet(*self._paths(folders))

    def _paths(self, folders: Sequence[str] | set[str]) -> list[str]:
        return [f"{self.commits.root}/{folder}" for folder in sorted(folders)]


class AppendTable(_ParquetTable):
    """An append-only table."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ):
        super().__init__(spark, UnorderedCommitLog(spark, path), schema, partition_by)

    def append(self, df: DataFrame, token: str | None = None) -> None:
        """Append ``df``. Idempotent per token."""
        self._write(df, token)

    def read(self) -> DataFrame:
        """Read all committed rows."""
        return self._scan(self.commits.folders()).select(self.columns)

    def read_partitions(self, values: Sequence[int]) -> DataFrame:
        """Read rows whose first partition column is in ``values``, without listing files in other partitions."""
        partitions = {f"{self.partition_by[0]}={value}" for value in values}
        folders = self.commits.root.glob(f"commit=*/{self.partition_by[0]}=*")
        return self._scan(
            [
                folder
                for folder in folders
                if _parse_partition_name(folder) in partitions
            ]
        ).select(self.columns)


class PartitionedTable(_ParquetTable):
    """A table with dynamic partition overwrite: a write replaces only the partitions it has rows for."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, partition_by: Sequence[str]
    ):
        super().__init__(spark, OrderedCommitLog(spark, path), schema, partition_by)

    def replace_partitions(self, df: DataFrame, regroup: bool = True) -> None:
        """Atomically overwrite the partitions present in ``df``.

        Without ``regroup``, every task writes a file for each partition it has rows for. With it, Spark first
        rebalances by the partition columns, splitting large partitions across tasks.
        """
        self._write(df.hint("rebalance", *self.partition_by) if regroup else df)

    def read(self) -> DataFrame:
        """Read the latest version of every partition. Filters on partition columns prune whole directories."""
        return self._scan(self._newest(self._partition_folders())).select(self.columns)

    def superseded(self) -> list[str]:
        """Return the paths of overwritten partition versions."""
        folders = self._partition_folders()
        return self._paths(set(folders) - set(self._newest(folders)))

    def _partition_folders(self) -> list[str]:
        return self.commits.root.glob(
            "/".join(f"{name}=*" for name in ["commit", *self.partition_by])
        )

    @staticmethod
    def _newest(folders: Sequence[str]) -> list[str]:
        return list(
            {
                _parse_partition_name(folder): folder for folder in sorted(folders)
            }.values()
        )


class KeyedTable(_ParquetTable):
    """A merge-on-read table with one row per key, using null-safe key equality.

    An upsert writes only its own rows, so its cost is independent of table size. Rows are partitioned by the UTC day
    of the key column ``dated_by``, a timestamp or ISO string; keys without a date share one partition. A read merges
    only the day partitions written more than once, and :meth:`compact` persists the merged result.

    The ``insert_only`` columns keep the values from the key's first write, and the ``patched`` columns keep the
    latest non-null value. For all other columns the last write wins, including nulls.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        insert_only: Sequence[str] = (),
        patched: Sequence[str] = (),
        dated_by: str | None = None,
    ):
        super().__init__(spark, OrderedCommitLog(spark, path), schema)
        self.key = list(key)
        self.insert_only = list(insert_only)
        self.patched = list(patched)
        self.dated_by = dated_by

    @staticmethod
    def shaped_like(df: DataFrame, path: str, key: Sequence[str]) -> KeyedTable:
        """Open a table with the schema of ``df`` (batch or streaming), partitioned by the day of its timestamp key."""
        dated_by = next(
            (
                name
                for name, data_type in df.dtypes
                if name in key and data_type == "timestamp"
            ),
            None,
        )
        return KeyedTable(
            df.sparkSession, path, to_schema_ddl(df), key, dated_by=dated_by
        )

    def upsert(self, df: DataFrame, token: str | None = None) -> int:
        """Upsert ``df``, which must have unique keys, and return the commit number."""
        column_types = dict(df.dtypes)
        dated_df = df.select(
            *(name for name in self.columns if name in column_types),
            self._day(column_types).alias("day"),
        )
        return parse_commit_number(
            self.commits.add(dated_df.write.partitionBy("day").parquet, token)
        )

    def start_from(self, df: DataFrame) -> None:
        """Seed the table with ``df``. This is a no-op once the table has a commit, so later writes are preserved."""
        if not self.commits.folders():
            self.upsert(df)

    def read(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        """Read the current row for every key, pruning to the UTC days that overlap the range if one is given."""
        return self.read_with_commits(start, end).select(self.columns)

    def read_with_commits(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        """Like :meth:`read`, adding each key's ``first_commit`` and ``last_commit`` numbers."""
        active_folders = prune_day_partitions(
            self._needed(self._day_folders()), start, end
        )
        folders_to_merge = _find_rewritten_day_folders(active_folders)
        single_version_df = self._versions(set(active_folders) - set(folders_to_merge))
        return (
            single_version_df.unionByName(self._merged(folders_to_merge))
            if folders_to_merge
            else single_version_df
        ).drop("day")

    def read_with_outcome(self, commit_number: int) -> DataFrame:
        """Like :meth:`read`, adding the given commit's outcome per key: ``inserted``, ``replaced`` or ``kept``."""
        outcome_sql = f"case {commit_number:d} when first_commit then 'inserted' when last_commit then 'replaced' else 'kept' end"
        return self.read_with_commits().select(
            *self.columns, F.expr(outcome_sql).alias("outcome")
        )

    def compact(self) -> None:
        """Compact every day partition that has multiple writes, in a single commit. Other days are unchanged."""
        folders_to_merge = _find_rewritten_day_folders(
            self._needed(self._day_folders())
        )

        def write_compacted(path: str) -> None:
            self._merged(folders_to_merge).write.partitionBy("day").parquet(path)
            (SharedPath(self.spark, path) / _ABSORBED).create_text(
                "\n".join(folders_to_merge)
            )

        if folders_to_merge:
            self.commits.add(
                write_compacted,
                f"{_COMPACTION}{parse_commit_number(folders_to_merge[-1])}",
            )

    def superseded(self) -> list[str]:
        """Return the paths replaced by compactions, oldest first, which is the safe deletion order.

        The whole commit directory is listed once all of its day partitions are superseded.
        """
        folders = self._day_folders()
        active_folders = set(self._needed(folders))
        active_commits = set(map(_parse_commit_name, active_folders))
        return self._paths(
            {
                (
                    folder
                    if _parse_commit_name(folder) in active_commits
                    else _parse_commit_name(folder)
                )
                for folder in set(folders) - active_folders
            }
        )

    def _day(self, column_types: dict[str, str]) -> Column:
        if self.dated_by is None:
            return lit(_UNDATED_PARTITION)
        if column_types[self.dated_by] == "string":
            day = nullif(
                regexp_extract(self.dated_by, r"\A\d{4}-\d\d-\d\d", 0), lit("")
            )
        else:
            day = utc_date(self.dated_by).cast("string")
        return coalesce(day, lit(_UNDATED_PARTITION))

    def _day_folders(self) -> list[str]:
        return self.commits.root.glob("commit=*/day=*")

    def _needed(self, folders: Sequence[str]) -> list[str]:
        compaction_commits = {
            _parse_commit_name(folder)
            for folder in folders
            if f"_{_COMPACTION}" in folder
        }
        manifests = (
            (self.commits.root / f"{commit}/{_ABSORBED}").read_text()
            for commit in compaction_commits
        )
        superseded_folders = {
            folder for manifest in manifests for folder in manifest.split("\n")
        }
        return [folder for folder in folders if folder not in superseded_folders]

    def _versions(self, folders: Sequence[str] | set[str]) -> DataFrame:
        # Only compacted rows store their commit numbers; other rows derive them from the commit directory name.
        commit_number_sql = f"bigint(left(commit, {COMMIT_NUMBER_WIDTH}))"
        commit_exprs = [
            f"coalesce({name}, {commit_number_sql}) as {name}"
            for name in ("first_commit", "last_commit")
        ]
        raw_df = self._scan(
            folders, "first_commit bigint", "last_commit bigint", "day string"
        )
        return raw_df.selectExpr(*self.columns, *commit_exprs, "day")

    def _merged(self, folders: Sequence[str]) -> DataFrame:
        overwrite_columns = [
            name
            for name in self.columns
            if name not in self.key + self.insert_only + self.patched
        ]
        agg_exprs = {
            "first_commit": "min(first_commit)",
            "last_commit": "max(last_commit)",
            **{name: f"min_by({name}, first_commit)" for name in self.insert_only},
            **{name: f"max_by({name}, last_commit)" for name in overwrite_columns},
            **{
                name: f"max_by({name}, if({name} is null, null, last_commit))"
                for name in self.patched
            },
        }
        grouped_versions = self._versions(folders).groupBy(*self.key, "day")
        return grouped_versions.agg(
            *(F.expr(f"{expr} as {name}") for name, expr in agg_exprs.items())
        )


def _parse_commit_name(folder: str) -> str:
    return folder.partition("/")[0]


def _parse_partition_name(folder: str) -> str:
    return folder.partition("/")[2]


def _find_rewritten_day_folders(folders: Sequence[str]) -> list[str]:
    write_counts = Counter(map(_parse_partition_name, folders))
    return [
        folder for folder in folders if write_counts[_parse_partition_name(folder)] > 1
    ]
