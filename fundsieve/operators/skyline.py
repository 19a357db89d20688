"""Skyline (Pareto frontier) queries: the non-dominated rows of each group."""

from collections.abc import Sequence
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundsieve.scratch import materialize, materialize_with_metrics

# Approximate number of points that one task compares pairwise.
POINTS_PER_BLOCK = 20_000

_COMPARISON_BATCH_SIZE = 256


def skyline(
    df: DataFrame,
    partition_by: Sequence[str],
    measures: Sequence[str],
    points_per_block: int = POINTS_PER_BLOCK,
) -> DataFrame:
    """Return the distinct non-dominated points of each group.

    A point dominates another if it is at least as high on all ``measures``, which must be non-null,
    and higher on at least one. Groups are hash-partitioned into blocks of bounded size and each
    block is reduced to its local skyline, repeating until every group fits in one block. If an
    iteration fails to halve the points, because the skyline itself is large, the remaining blocks
    are compared pairwise.
    """
    columns, measures = [*partition_by, *measures], list(measures)

    def compute_local_skyline(block_pdf: pd.DataFrame) -> pd.DataFrame:
        return block_pdf[columns].iloc[
            _find_skyline_indices(block_pdf[measures].to_numpy())
        ]

    points, metrics = materialize_with_metrics(
        df.select(*columns).distinct(), n=F.count("*")
    )
    for iteration in count():
        blocks = _assign_blocks(points, partition_by, points_per_block, iteration)
        local_skylines = blocks.groupBy(*partition_by, "block").applyInPandas(
            compute_local_skyline, points.schema
        )
        if metrics["n"] <= points_per_block or blocks.where("n_blocks > 1").isEmpty():
            return local_skylines
        n_before = metrics["n"]
        points, metrics = materialize_with_metrics(local_skylines, n=F.count("*"))
        if metrics["n"] > n_before / 2:
            break
    blocks = materialize(
        _assign_blocks(points, partition_by, points_per_block, iteration)
    )
    return points.join(
        _find_dominated_across_blocks(blocks, partition_by, measures), columns, "anti"
    )


def _assign_blocks(
    points: DataFrame, partition_by: Sequence[str], block_size: int, seed: int
) -> DataFrame:
    block_counts = points.groupBy(*partition_by).agg(
        F.ceil(F.count("*") / block_size).alias("n_blocks")
    )
    block_id = F.pmod(F.xxhash64(F.lit(seed), *points.columns), "n_blocks") + 1
    return points.join(materialize(block_counts), list(partition_by)).withColumn(
        "block", block_id
    )


def _find_dominated_across_blocks(
    blocks: DataFrame, partition_by: Sequence[str], measures: list[str]
) -> DataFrame:
    """Return the dominated points, found by comparing every pair of blocks within a group."""
    columns = [*partition_by, *measures]

    def find_dominated(pair_pdf: pd.DataFrame) -> pd.DataFrame:
        skyline_index = pair_pdf.index[
            _find_skyline_indices(pair_pdf[measures].to_numpy())
        ]
        return pair_pdf[columns].drop(skyline_index)

    block_pairs = blocks.withColumn(
        "other", F.explode(F.sequence(F.lit(1), "n_blocks"))
    ).withColumns(
        {"block": F.least("block", "other"), "other": F.greatest("block", "other")}
    )
    schema = blocks.select(*columns).schema
    return block_pairs.groupBy(*partition_by, "block", "other").applyInPandas(
        find_dominated, schema
    )


def _find_skyline_indices(points: np.ndarray) -> np.ndarray:
    """Return the row indices of the skyline.

    Points with the highest coordinate sums are compared first, as they prune the most candidates.
    """
    candidates = np.argsort(-points.sum(axis=1))
    processed = np.zeros(len(points), dtype=bool)
    while len(batch := candidates[~processed[candidates]][:_COMPARISON_BATCH_SIZE]):
        processed[batch] = True
        dominates = batch != candidates[:, None]
        for values in points.T:
            dominates &= values[batch] >= values[candidates, None]
        candidates = candidates[~dominates.any(axis=1)]
    return candidates
