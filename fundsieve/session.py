"""SparkSession setup with the configuration that the jobs are tuned for."""

import re
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager, nullcontext

from pyspark.sql import SparkSession

# Filings decompress to about 20x their stored size, and a task may hold its whole split in memory.
SPLIT_BYTES = 16 << 20

SPARK_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let one task write a year of partitions without sorting its rows first.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    # Micro-batches and loops reuse more plans than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing a Python call site for every expression slows plan building for wide models.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session; omit ``master`` to use the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName("fundsieve").config(
        map={**SPARK_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def _override_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def use_small_splits(spark: SparkSession) -> AbstractContextManager:
    """Temporarily cap input splits at ``SPLIT_BYTES``, so the task count scales with input size."""
    conf_key = "spark.sql.files.maxPartitionBytes"
    size, unit = re.search(
        r"([0-9]+)([kmgtp]?)", spark.conf.get(conf_key).lower()
    ).groups()
    is_within_limit = int(size) * 1024 ** "bkmgtp".index(unit or "b") <= SPLIT_BYTES
    return (
        nullcontext()
        if is_within_limit
        else _override_conf(spark, conf_key, str(SPLIT_BYTES))
    )


def use_concurrent_writers(spark: SparkSession) -> AbstractContextManager:
    """Temporarily enable concurrent output file writers, unless the session already sets a limit."""
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    return (
        nullcontext()
        if spark.conf.get(conf_key, None)
        else _override_conf(spark, conf_key, SPARK_SETTINGS[conf_key])
    )
