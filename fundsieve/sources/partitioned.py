"""Merge rows into a partitioned table by rewriting only the affected partitions."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fundsieve.columns import PERIOD
from fundsieve.functions.names import quoted
from fundsieve.scratch import new_scratch_path
from fundsieve.sources.datasets import read_dataset, list_partitions
from fundsieve.sources.files import Location
from fundsieve.sources.tables import (
    rebalance_for_write,
    create_literal_df,
    reader,
    overwrite_partitions,
)

log = logging.getLogger(__name__)


def get_partition_values(df: DataFrame, column: str = PERIOD) -> list[str]:
    """Collect the sorted distinct non-null values of a low-cardinality column, such as a month."""
    return sorted(df.agg(F.collect_set(column)).first()[0])


@dataclass(frozen=True)
class PartitionedTable:
    """A table partitioned by a non-null string column. Concurrent writers are not supported.

    With a ``schema``, the columns are fixed and a missing table reads as empty. Without one, the
    schema is inferred from the files and may gain columns between writes. Disable ``rebalance``
    for bulk loads where each task covers few partitions and writes well-sized files without a
    shuffle.
    """

    spark: SparkSession
    path: str
    partition_column: str = PERIOD
    schema: StructType | None = None
    storage: str = "parquet"
    rebalance: bool = True

    def exists(self) -> bool:
        """Return whether the table has any partitions."""
        return bool(list_partitions(self.spark, self.path, self.partition_column))

    def read(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read the given partitions, or all partitions by default."""
        partition_paths = list_partitions(self.spark, self.path, self.partition_column)
        # Pass explicit directories to avoid listing files in the other partitions.
        selected_dirs = [
            partition_paths[value]
            for value in partition_paths
            if partitions is None or value in partitions
        ]
        if self.schema is None:
            fallback_dirs = list(partition_paths.values())[-1:]
            df = read_dataset(
                self.spark,
                self.path,
                self.partition_column,
                selected_dirs or fallback_dirs,
            )
            return df if selected_dirs else df.limit(0)
        if not selected_dirs:
            return create_literal_df(self.spark, [], self.schema)
        df_reader = (
            reader(self.spark, self.storage)
            .schema(self.schema)
            .option("basePath", self.path)
        )
        return df_reader.load(selected_dirs).select(*quoted(self.schema.names))

    def replace_partitions(self, df: DataFrame) -> int:
        """Overwrite the partitions present in ``df`` and return the number of rows written."""
        partition_by = [self.partition_column]
        if self.rebalance:
            df = rebalance_for_write(df, partition_by)
        return overwrite_partitions(df, self.path, partition_by, self.storage)

    def upsert(self, updates_df: DataFrame, key: Sequence[str]) -> None:
        """Upsert ``updates_df``, replacing all existing rows with the same ``key``.

        The key must determine the partition. ``updates_df`` is read three times, so materialize
        it first.
        """

        def merge_updates(existing_df: DataFrame) -> DataFrame:
            unchanged_df = existing_df.join(updates_df, list(key), "anti").select(
                *quoted(existing_df.columns)
            )
            return unchanged_df.unionByName(updates_df, allowMissingColumns=True)

        self.recover()
        if self.exists():
            self.rewrite(
                get_partition_values(updates_df, self.partition_column), merge_updates
            )
        else:
            self.replace_partitions(updates_df)

    def rewrite(
        self, partitions: Sequence[str], transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Overwrite the partitions with the result of applying ``transform`` to their rows.

        ``transform`` must return at least one row per partition. Spark commits partition
        directories one at a time, so the existing rows are first backed up to the shared scratch
        directory. If the application fails mid-commit, the next write restores them.
        """
        self.recover()
        existing_df = self.read(partitions)
        backup_path = new_scratch_path(self.spark, "backup")
        existing_partitions = list_partitions(
            self.spark, self.path, self.partition_column
        )
        if existing_partitions.keys().isdisjoint(partitions):
            self.replace_partitions(transform(existing_df))
            return
        existing_df.write.parquet(backup_path)
        self._backup_marker().write_text(backup_path)
        self.replace_partitions(
            transform(self.spark.read.schema(existing_df.schema).parquet(backup_path))
        )
        self._backup_marker().write_text("")
        Location(self.spark, backup_path).delete()

    def recover(self) -> None:
        """Roll back an interrupted ``rewrite``, if any."""
        marker = self._backup_marker()
        if marker.exists() and (backup_path := marker.read_text()):
            log.warning("Restoring partitions of %s from %s.", self.path, backup_path)
            self.replace_partitions(self.spark.read.parquet(backup_path))
            marker.write_text("")

    def _backup_marker(self) -> Location:
        return Location(self.spark, f"{self.path}/_backup")
