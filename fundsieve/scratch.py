"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names.

A result that is read twice, or that feeds the next step of a loop, is written there as Parquet.
That cuts its lineage, survives the loss of any executor and tells the optimizer its true size.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from fundsieve.sources.files import Location

_current_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors; only local mode falls back to a temp dir."""
    spark_context = spark.sparkContext
    root = (
        spark.conf.get("spark.checkpoint.dir", None) or spark_context.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if not spark_context.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    spark_context.setCheckpointDir(tempfile.mkdtemp(prefix="fundsieve-"))
    return spark_context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared root."""
    return f"{get_shared_root(spark)}/fundsieve/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[str]:
    """Yield a new directory for the tables materialized inside the block, and delete it on exit.

    Intended for jobs that write their results before returning. Outside a scope, intermediate
    tables are kept until the application exits, because a returned DataFrame may still read them.
    """
    scope_dir = new_scratch_path(spark, "scope")
    token = _current_scope.set(scope_dir)
    try:
        yield scope_dir
    finally:
        _current_scope.reset(token)
        Location(spark, scope_dir).delete()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch storage and return a DataFrame that reads it back."""
    return _materialize_in_scope(df, _current_scope.get())


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build`` and delete the intermediate tables it created."""
    outer_scope = _current_scope.get()
    with scratch_scope(spark):
        return _materialize_in_scope(build(), outer_scope)


def drop_materialized(df: DataFrame) -> None:
    """Delete the files of a DataFrame returned by ``materialize``; a no-op for other DataFrames.

    Call this only once nothing will read the table again.
    """
    if path := _materialized_paths.pop(df, None):
        Location(df.sparkSession, path).delete()


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and return it with the aggregate metrics observed during the write."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(df.observe(observation, *metric_cols)), observation.get


def _materialize_in_scope(df: DataFrame, scope: str | None) -> DataFrame:
    spark = df.sparkSession
    path = f"{scope}/{uuid4().hex}" if scope else new_scratch_path(spark, "table")
    df.write.parquet(path)
    if not scope:
        Location(spark, path).delete_on_exit()
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    return materialized_df
