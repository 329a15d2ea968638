"""DataFrame helpers for document tables, shared by several operators."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    crc32,
    length,
    lit,
    max_by,
    struct,
    to_json,
    xxhash64,
)

from tickbars.llm.tasks import text_bytes
from tickbars.operators.joins import MAX_BROADCAST_ROWS, broadcast_if_small
from tickbars.scratch import materialize
from tickbars.sources.tables import table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, name))


def in_fold(fold: int, num_folds: int = 5) -> Column:
    """Return a predicate for the documents in ``fold``. Folds are assigned by a hash of ``doc_id`` alone."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, for operators that use it as a unique key.

    Among duplicates, a row with the maximum ``text`` is kept. Rows with a null id are dropped.
    Only the ids are shuffled unless duplicates exist.
    """
    keyed_docs = docs.filter(col("doc_id").isNotNull())
    duplicate_ids = (
        keyed_docs.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return keyed_docs
    duplicate_ids = broadcast_if_small(materialize(duplicate_ids, "repeated-ids"))
    max_row = max_by(struct("*"), struct("text", to_json(struct("*")))).alias("winner")
    deduplicated = (
        keyed_docs.join(duplicate_ids, "doc_id", "semi")
        .groupBy("doc_id")
        .agg(max_row)
        .select("winner.*")
    )
    return (
        keyed_docs.join(duplicate_ids, "doc_id", "anti")
        .unionByName(deduplicated)
        .select(quoted_column_names(docs))
    )


def quoted_column_names(df: DataFrame) -> list[str]:
    """Return the column names, backtick-quoted so that dots are not parsed as nested field access."""
    return ["`" + name.replace("`", "``") + "`" for name in df.columns]


def join_entry_lists(
    docs: DataFrame, entries: DataFrame, output_col: str, how: str = "inner"
) -> DataFrame:
    """Join each document to an array of its narrow ``entries`` rows, broadcasting only if their count is small."""
    fields = [column for column in entries.columns if column != "doc_id"]
    lists = entries.groupBy("doc_id").agg(
        collect_list(struct(*fields)).alias(output_col)
    )
    return docs.join(
        (
            broadcast(lists)
            if entries.count() <= MAX_BROADCAST_ROWS
            else lists.hint("merge")
        ),
        "doc_id",
        how,
    )


def collect_labelled_sample(
    docs: DataFrame, strata: Sequence[DataFrame], max_rows: int, max_bytes: int
) -> list[Row]:
    """Collect a stratified sample for classifier training, as rows of untruncated binary ``text`` and ``label``.

    Each of the ``strata`` has ``doc_id`` and ``label`` columns and contributes at most ``max_rows`` rows, sampled by
    a hash of the id. Texts are then taken round-robin across strata, up to a total of ``max_bytes``. Null labels are
    ignored, and a document with several labels gets the maximum.
    """

    def sample_stratum(labels: DataFrame) -> DataFrame:
        doc_labels = (
            labels.dropna(subset=["doc_id", "label"])
            .groupBy("doc_id")
            .agg(F.max("label").alias("label"))
        )
        return doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows)

    sampled = reduce(
        DataFrame.union,
        [
            sample_stratum(labels).withColumn("stratum", lit(n))
            for n, labels in enumerate(strata)
        ],
    )
    texts = docs.select("doc_id", text_bytes().alias("text")).join(
        broadcast(sampled), "doc_id"
    )
    texts = materialize(
        texts.withColumn("draw", xxhash64("doc_id", "stratum", "text")), "sample"
    )
    sizes = (
        texts.groupBy("doc_id", "stratum")
        .agg(F.max(struct("draw", length("text"))).alias("size"))
        .collect()
    )
    queues = [
        sorted(row.size for row in sizes if row.stratum == n)
        for n in range(len(strata))
    ]
    rank_by_hash: dict[int, int] = {}
    for _, (row_hash, size) in sorted(
        entry for queue in queues for entry in enumerate(queue)
    ):
        if size <= max_bytes:
            max_bytes -= size
            rank_by_hash[row_hash] = len(rank_by_hash)
    if not rank_by_hash:
        return []
    selected = texts.filter(
        f"draw in ({', '.join(map(str, rank_by_hash))})"
    ).dropDuplicates(["draw"])
    return sorted(
        selected.select("draw", "text", "label").toLocalIterator(),
        key=lambda row: rank_by_hash[row.draw],
    )
