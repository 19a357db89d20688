"""Read the corpus input tables, ``documents`` and ``pages``, from Parquet in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from fundsieve.sources.catalog import table_path
from fundsieve.sources.files import Location

_SMALL_FILE_BYTES = 128 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, repartitioning a single small file so it is not processed by just one task."""
    path = table_path(data_dir, name)
    df = spark.read.parquet(path)
    location = Location(spark, path)
    if location.is_file() and location.file_size() < _SMALL_FILE_BYTES:
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df
