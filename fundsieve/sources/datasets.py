"""Read datasets partitioned by period, whose files may differ in format and schema."""

import csv
import io
import re
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from fundsieve.columns import PERIOD
from fundsieve.functions.names import quoted_col
from fundsieve.sources.files import Location, encode_folder_name, task_filesystem
from fundsieve.sources.tables import reader, with_string_columns

# Suffix of a Parquet field description for an all-null column that was written without a type.
_NULL_TYPE_SUFFIX = f": {pa.null()}"


def dataset_path(base_dir: str, dataset: str) -> str:
    """Return the path of a dataset under ``base_dir``."""
    return f"{base_dir}/{encode_folder_name(dataset)}"


def list_partitions(
    spark: SparkSession, path: str, partition_column: str = PERIOD
) -> dict[str, str]:
    """Map each partition value to its ``<partition_column>=<value>`` directory, sorted by value."""
    prefix = f"{partition_column}="
    names = (name for name in Location(spark, path).names() if name.startswith(prefix))
    return dict(
        sorted((unquote(name.removeprefix(prefix)), f"{path}/{name}") for name in names)
    )


def read_dataset(
    spark: SparkSession,
    path: str,
    partition_column: str = PERIOD,
    partition_dirs: Sequence[str] = (),
) -> DataFrame:
    """Read all Parquet and CSV files under ``path``, or only ``partition_dirs``, as one DataFrame.

    Schemas are aligned with ``union_by_name``. CSV columns and the partition column are strings,
    and filters on the partition column prune partitions. If a directory contains both formats,
    only its Parquet files are read, to avoid duplicate rows.
    """
    if not Location(spark, path).exists():
        raise FileNotFoundError(f"There is no dataset folder at {path}.")
    partition_cols = (
        [partition_column] if list_partitions(spark, path, partition_column) else []
    )
    files = _DatasetFiles(spark, path, list(partition_dirs) or [path], partition_cols)
    dfs = [*files.parquet_parts(), *files.csv_parts()]
    if not dfs:
        raise FileNotFoundError(f"The dataset folder {path} has no data files.")
    return union_by_name(dfs)


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    A column with conflicting types is cast to string, or widened if all its types are numeric.
    """
    column_types = defaultdict(dict)
    for df in dfs:
        for name, dtype in df.dtypes:
            column_types[name][dtype] = isinstance(
                df.schema[name].dataType, NumericType
            )
    conflicting_cols = {
        name
        for name, dtypes in column_types.items()
        if len(dtypes) > 1 and not all(dtypes.values())
    }
    aligned_dfs = [
        df.withColumns(
            {
                n: quoted_col(n).cast("string")
                for n in df.columns
                if n in conflicting_cols
            }
        )
        for df in dfs
    ]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), aligned_dfs)


@dataclass(frozen=True)
class _DatasetFiles:
    """The data files under the ``roots`` directories of the dataset at ``base``."""

    spark: SparkSession
    base: str
    roots: list[str]
    partitions: list[str]

    def parquet_parts(self) -> list[DataFrame]:
        """Return one DataFrame if Spark can merge the schemas, else one per distinct schema."""
        try:
            return [self._parquet(self.roots)]
        except (PySparkException, Py4JJavaError) as error:
            if "UNABLE_TO_INFER_SCHEMA" in str(error):
                return []
            if "CANNOT_MERGE" not in str(error):
                raise
        dfs, untyped_cols = [], set()
        for fields, paths in self._by_layout(
            self._listing("parquet"), _read_parquet_fields
        ).items():
            null_cols = {
                field.removesuffix(_NULL_TYPE_SUFFIX)
                for field in fields
                if field.endswith(_NULL_TYPE_SUFFIX)
            }
            dfs.append(self._parquet(paths).drop(*null_cols))
            untyped_cols |= null_cols
        always_null_cols = sorted(untyped_cols.difference(*(df.columns for df in dfs)))
        null_exprs = dict.fromkeys(always_null_cols, F.lit(None).cast("string"))
        return [df.withColumns(null_exprs) for df in dfs]

    def csv_parts(self) -> list[DataFrame]:
        """Return one DataFrame per distinct header, since Spark matches CSV fields by position."""
        files = self._listing("csv")
        if files.isEmpty():
            return []
        dfs = []
        csv_only_files = files.join(self._listing("parquet"), "folder", "anti")
        for header, paths in self._by_layout(csv_only_files, _read_csv_header).items():
            # Partition values come from the directory name; an in-file copy is only a placeholder.
            names = ["_in_file" if name in self.partitions else name for name in header]
            schema = StructType(
                [StructField(n, StringType()) for n in (*names, *self.partitions)]
            )
            dfs.append(self._reader("csv").schema(schema).load(paths).drop("_in_file"))
        return dfs

    def _reader(self, storage: str) -> DataFrameReader:
        discovery_options = (
            {"basePath": self.base}
            if self.partitions
            else {"recursiveFileLookup": True}
        )
        return reader(self.spark, storage).options(
            **discovery_options, pathGlobFilter=f"*.{storage}"
        )

    def _parquet(self, paths: list[str]) -> DataFrame:
        merged_schema = (
            self._reader("parquet").option("mergeSchema", True).load(paths).schema
        )
        schema = with_string_columns(merged_schema, self.partitions)
        return self._reader("parquet").schema(schema).load(paths)

    def _listing(self, storage: str) -> DataFrame:
        options = {"recursiveFileLookup": True, "pathGlobFilter": f"*.{storage}"}
        files = self.spark.read.format("binaryFile").options(**options).load(self.roots)
        folder = F.regexp_replace("path", "/[^/]*$", "")
        return files.select(
            "path", folder.alias("folder"), F.lit(storage).alias("storage")
        )

    @staticmethod
    def _by_layout(
        files: DataFrame, read_schema: Callable[[pa.NativeFile], list[str]]
    ) -> dict[tuple[str, ...], list[str]]:
        """Map each non-empty file schema to glob patterns matching the files that have it.

        Schemas are read on the executors, and the driver collects one row per directory.
        Individual files are listed only for directories with mixed schemas.
        """

        def read_file_schema(path: str) -> list[str]:
            filesystem, fs_path = task_filesystem(path)
            with filesystem.open_input_file(fs_path) as file:
                return read_schema(file)

        def read_file_schemas(paths: pd.Series) -> pd.Series:
            return paths.map(read_file_schema)

        schema_col = F.pandas_udf(read_file_schemas, ArrayType(StringType()))("path")
        patterns, mixed_dirs = defaultdict(list), []
        schemas_by_dir = files.groupBy("folder", "storage").agg(
            F.collect_set(schema_col)
        )
        for directory, storage, schemas in schemas_by_dir.collect():
            schemas = list(filter(None, schemas))
            if len(schemas) == 1:
                patterns[tuple(schemas[0])].append(
                    f"{_escape_glob(directory)}/*.{storage}"
                )
            elif schemas:
                mixed_dirs.append(directory)
        if mixed_dirs:
            file_schemas = files.where(F.col("folder").isin(mixed_dirs)).select(
                "path", schema_col.alias("layout")
            )
            for schema, paths in (
                file_schemas.groupBy("layout").agg(F.collect_list("path")).collect()
            ):
                patterns[tuple(schema)] += map(_escape_glob, paths)
        return {schema: paths for schema, paths in sorted(patterns.items()) if schema}


def _escape_glob(path: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _read_csv_header(file: pa.NativeFile) -> list[str]:
    text = io.TextIOWrapper(file, encoding="utf-8-sig", errors="replace", newline="")
    return next(csv.reader(text), [])


def _read_parquet_fields(file: pa.NativeFile) -> list[str]:
    return [f"{field.name}: {field.type}" for field in pq.read_schema(file)]
