"""Exact deduplication by tree-merging sorted runs of digests, using only DataFrame functions.

Each input partition produces one run: its sorted digests, each with its best row and a count. Each
level of a binomial tree of radix ``fan_in`` merges that many runs into one. Merged runs are
partitioned across all tasks by digest, so even the root has no single-task bottleneck. A text
reaches a merge as one entry per run however many copies it has, which avoids skew.

Hash collisions are checked twice. At every level, entries merge only if both the SHA-256 and a
secondary key match (the ``witness`` column: the length and an independent hash). At the root, the
texts in each duplicate group are compared byte for byte. If any differ, the tree is rebuilt with
the full text as the secondary key.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundsieve.functions.names import quoted_col
from fundsieve.llm.bloom import MAYBE_MEMBER, BlockedBloomFilter
from fundsieve.llm.rows import ROW_KEY, id_sort_fields, keep_representatives, row_key
from fundsieve.llm.texts import text_or_empty
from fundsieve.operators.joins import lookup_join
from fundsieve.scratch import materialize_with_metrics

FAN_IN = 8
ASCII_WHITESPACE = " \t\n\x0b\x0c\r"

_DEDUP_KEYS = ["digest", "witness"]


def mark_duplicates(
    docs_df: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Return each input row's id, ``keep_id``, ``group_size``, ``kept`` and binary ``digest``.

    Texts are duplicates if they are identical after removing ASCII whitespace; null is treated as
    empty. Each group keeps the text with the most code points, breaking ties by smallest id, nulls
    last. Repeated rows are all counted and returned, and exactly one row per group is ``kept``.
    Texts are compared in full regardless of length, other columns are ignored, and an empty table
    returns no rows.
    """
    normalized_df = _select_dedup_columns(docs_df, id_column, text_column)
    members_df = _build_verified_groups(
        normalized_df, F.monotonically_increasing_id(), fan_in
    )
    return members_df.select(
        F.col("entry.id").alias(id_column),
        F.col("best.id").alias("keep_id"),
        "group_size",
        _is_group_representative().alias("kept"),
        "digest",
    )


def drop_duplicates(
    docs_df: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Return the rows that ``mark_duplicates`` flags as ``kept``, with all their columns."""
    normalized_df = _select_dedup_columns(
        docs_df, id_column, text_column, row_key(docs_df).alias(ROW_KEY)
    )
    duplicates_df = _build_verified_groups(normalized_df, F.col(ROW_KEY), fan_in).where(
        F.col("group_size") > 1
    )
    keep_flags_df = duplicates_df.select(
        F.col("entry.tiebreak").alias(ROW_KEY), _is_group_representative().alias("won")
    )
    return keep_representatives(docs_df, keep_flags_df)


def merge_runs(entries_df: DataFrame, n_runs: int, fan_in: int = FAN_IN) -> DataFrame:
    """Merge runs 0 to ``n_runs - 1``, returning ``best`` and ``group_size`` per deduplication key.

    The struct aggregation buffer makes Spark use a sort-based aggregate: map tasks sort and
    pre-aggregate their runs, and each reduce task makes a single pass over its sorted input.
    """
    if fan_in < 2:
        raise ValueError("A merge needs a fan-in of at least 2.")
    runs_df = entries_df.withColumnRenamed("entry", "best").withColumn(
        "group_size", F.lit(1)
    )
    stride = 1
    while stride == 1 or stride < n_runs:
        stride *= fan_in
        parent_run = F.col("run") - F.col("run") % stride
        runs_df = runs_df.groupBy(parent_run.alias("run"), *_DEDUP_KEYS).agg(
            F.min("best").alias("best"), F.sum("group_size").alias("group_size")
        )
    return runs_df.drop("run")


def _select_dedup_columns(
    docs_df: DataFrame, id_column: str, text_column: str, *extra_columns: Column
) -> DataFrame:
    text = text_or_empty(text_column)
    normalized_text = reduce(
        lambda acc, char: F.replace(acc, F.lit(char)), ASCII_WHITESPACE, text
    )
    return docs_df.select(
        quoted_col(id_column).alias("id"),
        F.length(text).alias("length"),
        normalized_text.alias("text"),
        *extra_columns
    )


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _short_witness(text: Column) -> Column:
    return F.struct(F.octet_length(text).alias("size"), F.xxhash64(text).alias("hash"))


def _is_group_representative() -> Column:
    return F.col("entry.tiebreak") == F.col("best.tiebreak")


def _build_verified_groups(df: DataFrame, tiebreak: Column, fan_in: int) -> DataFrame:
    """Return each row's ``entry`` with its duplicate group's ``best`` entry and ``group_size``."""
    entries_df, groups_df, n_shared = _build_merge_tree(
        df, tiebreak, _short_witness, fan_in
    )
    if n_shared and not _is_collision_free(
        df, groups_df.where(F.col("group_size") > 1), n_shared
    ):
        entries_df, groups_df, _ = _build_merge_tree(
            df, tiebreak, lambda text: text, fan_in
        )
    duplicate_groups_df = groups_df.where(F.col("group_size") > 1)
    return lookup_join(
        entries_df, duplicate_groups_df, _DEDUP_KEYS, "left"
    ).withColumns(
        {
            "best": F.coalesce("best", "entry"),
            "group_size": F.coalesce("group_size", F.lit(1)),
        }
    )


def _build_merge_tree(
    df: DataFrame,
    tiebreak: Column,
    secondary_key_fn: Callable[[Column], Column],
    fan_in: int,
) -> tuple[DataFrame, DataFrame, int]:
    """Return the tree's materialized leaves and root, and the number of groups with duplicates."""
    entry = F.struct(
        (-F.col("length")).alias("shortness"),
        *id_sort_fields(F.col("id")),
        tiebreak.alias("tiebreak")
    )
    leaves_df = df.select(
        F.spark_partition_id().alias("run"),
        _digest(F.col("text")).alias("digest"),
        secondary_key_fn(F.col("text")).alias("witness"),
        entry.alias("entry"),
    )
    entries_df, run_metrics = materialize_with_metrics(leaves_df, last=F.max("run"))
    root_df = merge_runs(entries_df, (run_metrics["last"] or 0) + 1, fan_in)
    groups_df, group_metrics = materialize_with_metrics(
        root_df, n_shared=F.count_if(F.col("group_size") > 1)
    )
    return entries_df, groups_df, group_metrics["n_shared"]


def _is_collision_free(
    df: DataFrame, duplicate_groups_df: DataFrame, n_shared: int
) -> bool:
    """Check that each duplicate group contains exactly one distinct text.

    Only texts that pass the Bloom filter are shuffled, at most once per partition.
    """
    secondary_key = _short_witness(F.col("text"))
    probed_df = BlockedBloomFilter(
        duplicate_groups_df, F.col("witness"), n_shared
    ).probe(df, secondary_key)
    distinct_texts_df = probed_df.where(MAYBE_MEMBER).select("text").distinct()
    text_counts_df = distinct_texts_df.groupBy(
        _digest(F.col("text")), secondary_key
    ).count()
    return text_counts_df.where(F.col("count") > 1).isEmpty()
