"""Scratch space in the cluster's shared checkpoint directory.

Intermediate results are materialized there as Parquet. Unlike cached blocks, they survive executor
loss, and downstream query plans start with accurate size statistics and no lineage.
"""

import functools
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from loadbay.errors import InvalidArgumentError
from loadbay.sources.files import HadoopFileSystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[list[str]] = ContextVar("scratch_scope")


@functools.cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="loadbay-", ignore_cleanup_errors=True)


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise InvalidArgumentError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return _get_local_temp_dir().name


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path under ``spark.checkpoint.dir``, which is optional only in local mode."""
    path = HadoopFileSystem.new_path(_get_scratch_root(spark), prefix="loadbay-")
    _scope.get([]).append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch paths this thread created in the block. Consume any results inside the block."""
    created_paths: list[str] = []
    token = _scope.set(created_paths)
    try:
        yield
    finally:
        _scope.reset(token)
        for path in created_paths:
            HadoopFileSystem(spark).discard(path)


def write_parquet(
    rows: DataFrame, path: str, *partition_by: str, **options: str
) -> None:
    """Write Parquet to a new directory. The ``_SUCCESS`` marker is omitted because callers know when the write ends."""
    writer = rows.write.options(**options).option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer.parquet(path, partitionBy=list(partition_by) or None)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch space and read them back, so they are computed only once."""
    path = scratch_path(rows.sparkSession)
    write_parquet(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and also return the aggregate metrics observed during the write."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in measures.items())
        )
    )
    return materialized_df, observation.get
