"""Intermediate results, kept in the cluster's shared folder so that they outlive any executor."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import ParamSpec

from pyspark.sql import DataFrame, SparkSession

from tickbars.session import is_local_mode

Arguments = ParamSpec("Arguments")

# The tables that :func:`materialize` has written during the innermost running :func:`tidied` call.
_scratch_paths: ContextVar[list[str]] = ContextVar("written")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A path that nobody has used yet, below ``spark.checkpoint.dir``."""
    return f"{_get_scratch_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a scratch table and read them back.

    This cuts the lineage, spares later steps from computing the rows again, and gives the optimizer
    their true size.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, label)
    rows.write.parquet(path)
    _scratch_paths.get([]).append(path)
    return spark.read.schema(rows.schema).parquet(path)


def tidied(build: Callable[Arguments, DataFrame]) -> Callable[Arguments, DataFrame]:
    """Make a function store its result, and then remove the scratch tables that this very call wrote on the way."""

    @wraps(build)
    def run(*arguments: Arguments.args, **options: Arguments.kwargs) -> DataFrame:
        steps: list[str] = []
        outer = _scratch_paths.set(steps)
        try:
            result = materialize(
                build(*arguments, **options), build.__name__.strip("_")
            )
        finally:
            _scratch_paths.reset(outer)
        _scratch_paths.get([]).append(steps.pop())
        spark = result.sparkSession
        for step in map(spark._jvm.org.apache.hadoop.fs.Path, steps):
            step.getFileSystem(spark._jsc.hadoopConfiguration()).delete(step, True)
        return result

    return run


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Keep ``rows`` at hand while a ``with`` block writes them to several places.

    The lineage stays, so whatever a lost executor held is computed again.
    """
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _get_scratch_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    configured = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if configured:
        return configured
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tickbars-"))
    return context.getCheckpointDir()
