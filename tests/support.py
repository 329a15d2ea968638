"""Test helpers for building small inputs and comparing results."""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickbars.schemas import MEASURES_DDL, TABLES
from tickbars.session import get_session
from tickbars.sources.tables import table_path

BASE_TIME = datetime(2024, 1, 1, tzinfo=UTC)
BASE_EPOCH_S = 1_704_067_200
NAN, INF = math.nan, math.inf

BAR_DDL = f"symbol string, window_start timestamp, window_end timestamp, {MEASURES_DDL}"


def create_spark_session(checkpoint_dir: Path) -> SparkSession:
    """Create a local session whose time zone has a half-hour offset and DST, neither of which may affect results."""
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.ui.showConsoleProgress": "false",
        "spark.executorEnv.PYTHONPATH": str(Path(__file__).resolve().parents[1]),
    }
    spark = get_session("tickbars-tests", settings)
    spark.sparkContext.setLogLevel("OFF")
    if not spark.conf.get("spark.checkpoint.dir", None):
        spark.sparkContext.setCheckpointDir(str(checkpoint_dir))
    return spark


def sample_data_dir(name: str) -> str:
    """Return the directory of the named sample dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def ts_at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after 2024-01-01 00:00 UTC."""
    return BASE_TIME + timedelta(seconds=seconds)


def make_arrow_table(schema: str, records: Iterable[Sequence | dict]) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Omitted fields are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(TABLES.get(schema, schema)))
    row_dicts = [
        record if isinstance(record, dict) else dict(zip(arrow_schema.names, record))
        for record in records
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, records: Iterable[Sequence | dict]
) -> DataFrame:
    """Build a DataFrame from records. ``schema`` is a DDL string or the name of a table in ``TABLES``."""
    return spark.createDataFrame(make_arrow_table(schema, records))


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect all rows as sorted tuples, with timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    values = [
        _cast_to_utc(table[name]).to_pylist() for name in columns or table.column_names
    ]
    return sorted(zip(*values), key=_sort_key)


def as_pandas(df: DataFrame) -> pd.DataFrame:
    """Collect all rows into a pandas DataFrame, with timestamps in UTC."""
    return df.toArrow().to_pandas()


def assert_rows_equal(
    actual: DataFrame | list[tuple], expected: Iterable[tuple], abs_tol: float = 1e-12
) -> None:
    """Assert that rows match in any order. Floats use a relative tolerance of 1e-9, and NaN equals NaN."""
    actual_rows = (
        rows(actual) if isinstance(actual, DataFrame) else sorted(actual, key=_sort_key)
    )
    expected_rows = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        is_equal = len(row) == len(expected_row) and all(
            _is_close(a, b, abs_tol) for a, b in zip(row, expected_row)
        )
        assert (
            is_equal
        ), f"got {row}, wanted {expected_row} ({len(actual_rows)} and {len(expected_rows)} rows)"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, wanted {len(expected_rows)}"


def run_duckdb_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB SQL statement against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return pa.table(connection.sql(statement))


def assert_matches_sql(result: pa.Table, data_dir: str, statement: str) -> None:
    """Assert that ``result`` has the same schema and rows as the output of the DuckDB statement."""
    actual = _sort_table(result)
    expected = _sort_table(run_duckdb_sql(data_dir, statement))
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    for name, column, expected_column in zip(actual.column_names, actual, expected):
        if pa.types.is_floating(column.type):
            assert column.is_null().equals(
                expected_column.is_null()
            ), f"{name} is null in other rows"
            np.testing.assert_allclose(
                column, expected_column, rtol=1e-9, atol=1e-10, err_msg=name
            )
        elif not column.equals(expected_column):
            assert_rows_equal(rows(actual), rows(expected))


def run_queries_concurrently(
    request: pytest.FixtureRequest,
    spark: SparkSession,
    queries: Mapping[str, Callable],
    data_dirs: Mapping[str, str],
) -> Iterator[dict[tuple[str, str], Future]]:
    """Submit the query of each selected test, parametrized by ``name`` and ``data``, to a thread pool.

    Spark is mostly idle on small tables, so this is much faster than running sequentially. Each future
    returns the query result and its physical plan.
    """

    def run_query(query_name: str, dataset: str) -> tuple[pa.Table, str]:
        result_df = queries[query_name](spark.newSession(), data_dirs[dataset])
        return result_df.toArrow(), get_explain_output(result_df)

    tests = [
        item
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    ]
    cases = [
        (test.callspec.params["name"], test.callspec.params["data"]) for test in tests
    ]
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


def get_explain_output(df: DataFrame, mode: str = "simple") -> str:
    """Return the output of ``DataFrame.explain`` as a string."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the query and return the total number of shuffle records written."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        node_records = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return node_records + sum(
            sum_shuffle_records(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan().executedPlan())


def _cast_to_utc(column: pa.ChunkedArray) -> pa.ChunkedArray:
    return (
        column.cast(pa.timestamp("us", "UTC"))
        if pa.types.is_timestamp(column.type)
        else column
    )


def _sort_table(table: pa.Table) -> pa.Table:
    utc_table = pa.table(
        {name: _cast_to_utc(table[name]) for name in table.column_names}
    )
    sort_fields = sorted(
        utc_table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return utc_table.sort_by([(field.name, "ascending") for field in sort_fields])


def _is_close(a: object, b: object, abs_tol: float) -> bool:
    if isinstance(a, float) and isinstance(b, int | float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=abs_tol) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def _sort_key(row: tuple) -> tuple:
    def value_key(value: object) -> tuple:
        if value is None or value != value:
            return (value is not None, 0)
        return (2, float(f"{value:.9g}") if isinstance(value, float) else value)

    return tuple(map(value_key, row))
