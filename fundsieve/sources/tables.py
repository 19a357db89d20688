"""Read and write whole tables as Parquet, or as CSV that round-trips losslessly."""

import json
import logging
from collections.abc import Collection, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from fundsieve.session import SPLIT_BYTES, use_small_splits, use_concurrent_writers
from fundsieve.sources.files import Location

log = logging.getLogger(__name__)

_CSV_DIALECT = {"header": True, "escape": '"', "charToEscapeQuoteEscaping": '"'}

# Null is written as an empty field and an empty string as "". Spark's reader only distinguishes
# them if nullValue is something else, so use Unicode noncharacters that real data does not contain.
_CSV_READ_OPTIONS = {**_CSV_DIALECT, "multiLine": True, "nullValue": chr(0xFFFF) * 3}

_WRITE_OPTIONS = {
    # A row group is the smallest unit that a task can read.
    "parquet": {"parquet.block.size": SPLIT_BYTES},
    "csv": {
        **_CSV_DIALECT,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "lineSep": "\n",
        # Multiline CSV files are not splittable, so keep each file small.
        "maxRecordsPerFile": 500_000,
    },
}
STORAGE_FORMATS = tuple(_WRITE_OPTIONS)

_SCHEMA_FILE = "_schema.json"


def infer_storage_format(path: str) -> str:
    """Infer the storage format from a path: CSV if it ends in ``.csv``, otherwise Parquet."""
    return "csv" if path.rstrip("/").lower().endswith(".csv") else "parquet"


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> int:
    """Write a table, overwriting any existing one, then log and return the row count."""
    spark = df.sparkSession
    storage = infer_storage_format(path)
    _check_safe_to_overwrite(spark, path)
    n_rows = _write(df, path, storage, partition_by, "static")
    if storage == "csv":
        Location(spark, f"{path}/{_SCHEMA_FILE}").write_text(df.schema.json())
    return n_rows


def overwrite_partitions(
    df: DataFrame, path: str, partition_by: Sequence[str], storage: str = "parquet"
) -> int:
    """Overwrite only the partitions present in ``df``, using dynamic partition overwrite."""
    return _write(df, path, storage, partition_by, "dynamic")


def write_and_reload(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a table and read it back from storage."""
    write_table(df, path, partition_by)
    return (
        reader(df.sparkSession, infer_storage_format(path)).schema(df.schema).load(path)
    )


def read_table(
    spark: SparkSession,
    path: str,
    string_columns: Collection[str] = (),
    measure_columns: Collection[str] | None = None,
) -> DataFrame:
    """Read a Parquet or CSV table from a directory or file, with ``string_columns`` as strings.

    CSV written by ``write_table`` is read with its saved schema. For any other CSV, types are
    inferred, except for ``string_columns`` and partition columns. If ``measure_columns`` is given,
    only those are inferred. This prevents IDs and months from being parsed as numbers.
    """
    entries = Location(spark, path).names()
    if not entries:
        raise FileNotFoundError(f"There is no table at {path}.")
    if "_temporary" in entries:
        raise FileNotFoundError(f"The table at {path} has not been written to its end.")
    storage = (
        "csv"
        if any(infer_storage_format(name) == "csv" for name in (path, *entries))
        else "parquet"
    )
    if _SCHEMA_FILE in entries:
        schema_json = Location(spark, f"{path}/{_SCHEMA_FILE}").read_text()
        schema = StructType.fromJson(json.loads(schema_json))
    else:
        inferred_schema = (
            reader(spark, storage).option("inferSchema", True).load(path).schema
        )
        string_overrides = [name.partition("=")[0] for name in entries if "=" in name]
        if storage == "csv":
            string_overrides += string_columns
            string_overrides += (
                []
                if measure_columns is None
                else set(inferred_schema.names).difference(measure_columns)
            )
        schema = with_string_columns(inferred_schema, string_overrides)
    df = reader(spark, storage).schema(schema).load(path)
    return df.to(with_string_columns(df.schema, string_columns))


def reader(spark: SparkSession, storage: str) -> DataFrameReader:
    """Return a reader configured for one of ``STORAGE_FORMATS``."""
    return spark.read.format(storage).options(
        **(_CSV_READ_OPTIONS if storage == "csv" else {})
    )


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the table's write was committed, based on its ``_SUCCESS`` marker."""
    return Location(spark, f"{path}/_SUCCESS").exists()


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small or empty DataFrame embedded in the query plan, avoiding Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def with_string_columns(schema: StructType, names: Collection[str]) -> StructType:
    """Return ``schema`` with the named columns (case-insensitive) changed to string type."""
    lowercase_names = {name.lower() for name in names}
    return StructType(
        [
            (
                StructField(f.name, StringType())
                if f.name.lower() in lowercase_names
                else f
            )
            for f in schema
        ]
    )


def rebalance_for_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance rows into a few evenly sized files per partition, splitting skewed partitions."""
    return df.hint("rebalance", *partition_by)


def _write(
    df: DataFrame,
    path: str,
    storage: str,
    partition_by: Sequence[str],
    overwrite_mode: str,
) -> int:
    if storage not in STORAGE_FORMATS:
        raise ValueError(
            f"Unknown storage format {storage!r}; use one of {STORAGE_FORMATS}."
        )
    observation = Observation()
    writer = df.observe(observation, F.count("*").alias("n_rows")).write
    writer = writer.options(
        **_WRITE_OPTIONS[storage], partitionOverwriteMode=overwrite_mode
    )
    with use_small_splits(df.sparkSession), use_concurrent_writers(df.sparkSession):
        writer.save(path, storage, "overwrite", list(partition_by) or None)
    n_rows = observation.get["n_rows"]
    log.info("Wrote %d rows to %s.", n_rows, path)
    return n_rows


def _check_safe_to_overwrite(spark: SparkSession, path: str) -> None:
    """Raise if ``path`` holds non-table data, so a mistyped path is not wiped by an overwrite."""
    location = Location(spark, path)
    if location.is_file():
        is_table = path.lower().endswith(STORAGE_FORMATS)
    else:
        is_table = all(
            n.startswith(("part-", "_", ".")) or "=" in n for n in location.names()
        )
    if not is_table:
        raise FileExistsError(
            f"{path} holds something other than a table; not replacing it."
        )
