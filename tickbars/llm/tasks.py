"""Helpers for running NumPy code inside Spark tasks on size-bounded chunks of data.

Spark's default Arrow batch limit is meant for narrow rows. Unless the session already sets a limit, these helpers
set a smaller one on the session, because several copies of each batch of full texts are held in off-heap memory.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickbars.llm.arrays import lengths_to_offsets

# Approximate chunk size for text processing. A text longer than this is never split.
CHUNK_BYTES = 2 << 20
_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

ColumnArrays = Mapping[str, ArrayLike]


def chunk_slices(lengths: ArrayLike) -> list[slice]:
    """Return consecutive slices that group texts of the given lengths into chunks of about ``CHUNK_BYTES``."""
    chunk_ids = lengths_to_offsets(lengths)[:-1] // CHUNK_BYTES
    boundaries = [*np.unique(chunk_ids, return_index=True)[1].tolist(), len(chunk_ids)]
    return [slice(start, stop) for start, stop in pairwise(boundaries)]


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text").cast("binary"), lit(b""))


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[list[bytes], pa.RecordBatch]]:
    """Yield each chunk of the binary ``text`` column along with the corresponding rows."""
    for batch in batches:
        for chunk in chunk_slices(pc.binary_length(batch["text"])):
            yield batch["text"][chunk].to_pylist(), batch[chunk]


def map_text_chunks(
    rows: DataFrame,
    function: Callable[[list[bytes], pa.RecordBatch], ColumnArrays],
    ddl: str,
) -> DataFrame:
    """Apply ``function`` to each chunk of texts and its rows, returning a DataFrame with the schema ``ddl``."""
    schema = _ddl_to_arrow_schema(ddl)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _to_record_batch(function(*chunk), schema)
            for chunk in iter_text_chunks(batches)
        )

    return (
        _limit_arrow_batch_size(rows)
        .withColumn("text", text_bytes())
        .mapInArrow(process_partition, ddl)
    )


def with_text_annotations(
    rows: DataFrame,
    function: Callable[..., ColumnArrays],
    ddl: str,
    *extra_cols: Column,
) -> DataFrame:
    """Add the columns that ``function`` computes from each chunk of texts and ``extra_cols``.

    Existing columns with the same names are replaced. Other columns stay in the JVM, and no shuffle is needed.
    """
    schema = _ddl_to_arrow_schema(ddl)

    def annotate_batch(*columns: pa.Array) -> pa.Array:
        texts, *extra_arrays = columns
        chunks = chunk_slices(pc.binary_length(texts))
        results = [
            function(
                texts[chunk].to_pylist(), *(array[chunk] for array in extra_arrays)
            )
            for chunk in chunks
        ]
        return pa.concat_batches(
            [_to_record_batch(result, schema) for result in results]
        ).to_struct_array()

    # Mark the UDF nondeterministic so that a filter on its result does not evaluate it a second time.
    annotations = arrow_udf(annotate_batch, ddl).asNondeterministic()(
        text_bytes(), *extra_cols
    )
    temp_col = unique_column_name(rows, "computed")
    annotated_df = _limit_arrow_batch_size(rows).withColumn(temp_col, annotations)
    return annotated_df.withColumns(
        {name: col(temp_col)[name] for name in schema.names}
    ).drop(temp_col)


def map_groups(
    rows: DataFrame,
    key: str,
    order: Sequence[Column | str],
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[ColumnArrays]],
    ddl: str,
) -> DataFrame:
    """Group by the integer column ``key`` and stream each group's batches, sorted by ``order``, through ``function``."""
    schema = _ddl_to_arrow_schema(ddl)

    def split_by_key(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            boundaries = np.flatnonzero(np.diff(batch[key].to_numpy())) + 1
            yield from (
                batch[start:stop]
                for start, stop in pairwise([0, *boundaries.tolist(), len(batch)])
            )

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, group in groupby(
            split_by_key(batches), lambda batch: batch[key][0].as_py()
        ):
            yield from (
                _to_record_batch(columns, schema) for columns in function(group)
            )

    # An explicit partition count stops AQE from coalescing partitions that are small but expensive to process.
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        _limit_arrow_batch_size(rows)
        .repartition(num_partitions, key)
        .sortWithinPartitions(key, *order)
        .mapInArrow(process_partition, ddl)
    )


def sum_partition_vectors(
    rows: DataFrame,
    function: Callable[[Iterable[pa.RecordBatch]], np.ndarray],
    size: int,
    stripe: int = 4096,
) -> np.ndarray:
    """Sum the vectors of length ``size`` that ``function`` returns, one per partition.

    The sum runs on the executors in stripes of ``stripe`` elements, so only the final vector is collected.
    """

    def emit_stripes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = function(batches).astype(np.float64)
        starts = np.arange(0, size, stripe)
        yield pa.record_batch(
            {
                "start": starts,
                "numbers": [
                    vector[offset : offset + stripe].tobytes() for offset in starts
                ],
            }
        )

    def sum_stripes(group: Iterator[pa.RecordBatch]) -> Iterator[ColumnArrays]:
        total = 0.0
        for batch in group:
            total = sum(map(np.frombuffer, batch["numbers"].to_pylist()), total)
        yield {"start": batch["start"][:1], "numbers": [total.tobytes()]}

    ddl = "start long, numbers binary"
    result = np.zeros(size)
    for start, stripe_bytes in map_groups(
        rows.mapInArrow(emit_stripes, ddl), "start", [], sum_stripes, ddl
    ).collect():
        result[start : start + stripe] = np.frombuffer(stripe_bytes)
    return result


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a model of bounded size. Uses cloudpickle, as task closures do, so its class can be serialized too."""
    return spark.sparkContext.broadcast(_PrePickled(cloudpickle.dumps(value)))


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with any column of ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


class _PrePickled:
    def __init__(self, payload: bytes):
        self.payload = payload

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.payload,)


def _limit_arrow_batch_size(rows: DataFrame) -> DataFrame:
    if rows.sparkSession.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        rows.sparkSession.conf.set(_MAX_BATCH_BYTES_KEY, CHUNK_BYTES)
    return rows


def _ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def _to_record_batch(columns: ColumnArrays, schema: pa.Schema) -> pa.RecordBatch:
    def to_arrow_array(values: ArrayLike, data_type: pa.DataType) -> pa.Array:
        return (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )

    return pa.record_batch(
        [to_arrow_array(columns[field.name], field.type) for field in schema],
        schema=schema,
    )
