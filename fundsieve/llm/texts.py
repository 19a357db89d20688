"""Arrow UDF helpers that apply Python functions to a text column in size-bounded slices."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from fundsieve.functions.names import as_column
from fundsieve.llm.arrays import sizes_to_offsets

BATCH_BYTES = 4 << 20
SLICE_BYTES = 1 << 20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the maximum Arrow batch size, unless the session already configures it.

    Text data fills the default 64 MiB batch, and both the JVM and the Python worker hold several
    copies of a batch per task.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)


def text_or_empty(text: Column | str) -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return F.coalesce(as_column(text).cast("string"), F.lit(""))


def utf8(text: Column | str) -> Column:
    """Return a text column as UTF-8 bytes, treating null as empty."""
    return text_or_empty(text).cast("binary")


def iter_text_slices(
    encoded: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[list[str]]:
    """Yield decoded ``utf8`` values in consecutive lists of at most ``slice_bytes`` plus one text."""
    byte_offsets = sizes_to_offsets(pc.binary_length(encoded).to_numpy())[:-1]
    slice_starts = np.unique(byte_offsets // slice_bytes, return_index=True)[1]
    for start, end in pairwise([*slice_starts.tolist(), len(encoded)]):
        yield [data.decode(errors="replace") for data in encoded[start:end].to_pylist()]


def map_text_slices(
    text: Column | str,
    func_factory: Callable[[], Callable[[list[str]], list]],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply a batch function to a text column. The function must return one result per text.

    ``func_factory`` creates the function once per task, so it can load a model or set up a cache.
    """
    limit_arrow_batch_size(SparkSession.active())
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def map_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for batch in batches:
            for texts in iter_text_slices(batch, slice_bytes):
                yield pa.array(func(texts), arrow_type)

    # Mark the UDF nondeterministic so the optimizer does not evaluate it again inside a filter.
    return F.arrow_udf(map_texts, spark_type).asNondeterministic()(utf8(text))


def map_text(
    text: Column | str, func: Callable[[str], Any], result_type: str
) -> Column:
    """Apply ``func`` to each value of a text column."""
    return map_text_slices(
        text, lambda: lambda texts: list(map(func, texts)), result_type
    )
