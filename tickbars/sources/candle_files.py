"""Read directories of UTF-8 CSV candle files as numbered lines."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickbars.functions.cells import is_non_blank
from tickbars.sources.tables import FILE_STREAM_OPTIONS


def read_candle_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``file_path``, ``line_no`` and ``line_text`` of every data line under ``path``.

    Each file's first line is skipped regardless of its content, as are whitespace-only lines.
    Large files are split across tasks without a shuffle. ``line_no`` is the actual line number in a
    file's first split; later splits count from their byte offset, so it is unique and increasing per file.
    """
    return _extract_data_lines(
        spark.read.option("recursiveFileLookup", "true").text(path)
    )


def stream_candle_lines(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Streaming version of :func:`read_candle_lines` that reads at most ``files_per_batch`` files per micro-batch."""
    rate_limit_options = (
        {} if files_per_batch is None else {"maxFilesPerTrigger": files_per_batch}
    )
    return _extract_data_lines(
        spark.readStream.options(**FILE_STREAM_OPTIONS, **rate_limit_options).text(path)
    )


def _extract_data_lines(text_df: DataFrame) -> DataFrame:
    # The CSV reader's header option would drop the first non-blank line instead of the first line.
    lines_df = text_df.selectExpr(
        "_metadata.file_path",
        "_metadata.file_block_start as split_start",
        "value as line_text",
    )
    numbered_df = lines_df.mapInArrow(
        _add_line_numbers, "file_path string, line_no bigint, line_text string"
    )
    return numbered_df.filter((col("line_no") > 1) & is_non_blank("line_text"))


def _add_line_numbers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the lines of each file split. Relies on a task reading its splits sequentially, each in line order."""
    current_split, next_line_no = None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        paths = batch["file_path"]
        split_starts = batch["split_start"]
        split_changed = pc.or_(
            pc.not_equal(paths[1:], paths[:-1]),
            pc.not_equal(split_starts[1:], split_starts[:-1]),
        )
        boundaries = [
            0,
            *(index + 1 for index in pc.indices_nonzero(split_changed).to_pylist()),
            batch.num_rows,
        ]
        line_nos = []
        for start, end in zip(boundaries, boundaries[1:]):
            split = (paths[start].as_py(), split_starts[start].as_py())
            if split != current_split:
                current_split, next_line_no = split, split[1] + 1
            line_nos.append(next_line_no + np.arange(end - start))
            next_line_no += end - start
        yield batch.set_column(1, "line_no", pa.array(np.concatenate(line_nos)))
