"""Helpers for identifying wide rows by a compact hash key and deduplicating on that key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from fundsieve.functions.names import quoted_col, quoted
from fundsieve.llm.bloom import MAYBE_MEMBER, BlockedBloomFilter
from fundsieve.scratch import materialize_with_metrics

ROW = "row"
ROW_KEY = "row_key"


def row_key(df: DataFrame) -> Column:
    """Return a 128-bit hash of all columns, identifying rows even with null or duplicate ids."""
    hash_inputs = []
    for field in df.schema:
        value = quoted_col(field.name)
        is_nested = isinstance(field.dataType, ArrayType | MapType | StructType)
        hash_inputs += [
            value.isNull(),
            F.to_json(value) if is_nested else value.cast("string"),
        ]
    return F.struct(
        *(F.xxhash64(F.lit(half), *hash_inputs).alias(half) for half in ("high", "low"))
    )


def with_row_key(df: DataFrame) -> DataFrame:
    """Return ``row_key`` plus the input columns, nested in a ``row`` struct to avoid name clashes."""
    return df.select(
        row_key(df).alias(ROW_KEY), F.struct(*quoted(df.columns)).alias(ROW)
    )


def id_sort_fields(doc_id: Column) -> list[Column]:
    """Return struct fields that sort by id, nulls last."""
    return [doc_id.isNull().alias("has_no_id"), doc_id.alias("id")]


def keep_representatives(df: DataFrame, candidates: DataFrame) -> DataFrame:
    """Deduplicate ``df``, keeping a single copy of each duplicate group's representative row.

    ``candidates`` has a ``row_key`` and a ``won`` flag (true for representatives) for every row
    that has a duplicate. A Bloom filter on these keys lets the other rows skip the shuffle.
    """
    candidates, metrics = materialize_with_metrics(candidates, n_rows=F.count("*"))
    if not metrics["n_rows"]:
        return df
    key = F.col(ROW_KEY)
    probed = BlockedBloomFilter(candidates, key, metrics["n_rows"]).probe(
        with_row_key(df), key
    )
    deduplicated = (
        probed.where(MAYBE_MEMBER)
        .select(ROW_KEY, ROW)
        .dropDuplicates([ROW_KEY])
        .join(
            candidates.where(~F.col("won")).select(ROW_KEY).distinct(),
            ROW_KEY,
            "left_anti",
        )
    )
    unique_rows = probed.where(~F.col(MAYBE_MEMBER))
    return unique_rows.select(f"{ROW}.*").union(deduplicated.select(f"{ROW}.*"))
