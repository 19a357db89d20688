"""Top-k candidates for each of many weightings, without a cross join."""

from collections.abc import Iterator, Sequence
from functools import reduce
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from fundsieve.functions.arithmetic import TIE_DECIMALS, round_for_comparison
from fundsieve.operators.ordering import descending_sort_key, top_per_group
from fundsieve.scratch import materialize, materialize_with_metrics

# Approximate number of weightings broadcast in one pass over the candidates.
WEIGHTINGS_PER_PASS = 100_000

_WEIGHTINGS_PER_BATCH = 128


def top_k_per_weighting(
    candidates: DataFrame,
    candidate_id: str,
    weightings: DataFrame,
    weighting_id: str,
    metrics: Sequence[str],
    k: int,
) -> DataFrame:
    """Return the ``k`` candidates with the highest ``utility`` per weighting, ranked in ``place``.

    Both DataFrames must have non-null ``metrics`` columns, and utility is their dot product. Ties
    go to the smaller candidate id. Each task multiplies its partition of the candidates by the
    weight matrix and emits only its local top k, so the result is exact for any number of
    candidates. Large sets of weightings are processed in several passes.
    """
    metrics = list(metrics)
    parallelism = candidates.sparkSession.sparkContext.defaultParallelism
    candidates_df = candidates.select(candidate_id, *metrics).repartition(
        parallelism, candidate_id
    )
    weightings_df, observed = materialize_with_metrics(
        weightings.select(weighting_id, *metrics), n=F.count("*")
    )
    n_passes = max(1, ceil(observed["n"] / WEIGHTINGS_PER_PASS))
    pass_index = F.pmod(F.xxhash64(weighting_id), F.lit(n_passes))
    pass_results = (
        _top_k_per_partition(candidates_df, weightings_df.where(pass_index == n), k)
        for n in range(n_passes)
    )
    order_by = [descending_sort_key(round_for_comparison("utility")), candidate_id]
    return top_per_group(
        reduce(lambda a, b: a.union(b), pass_results), [weighting_id], order_by, k
    )


def _top_k_per_partition(
    candidates: DataFrame, weightings: DataFrame, k: int
) -> DataFrame:
    """Return each partition's top ``k`` per weighting. Both inputs have an id column, then the metrics."""
    (candidate_id, *metrics), weighting_id = candidates.columns, weightings.columns[0]
    weightings_bc = candidates.sparkSession.sparkContext.broadcast(
        weightings.toArrow().to_pandas()
    )

    def score_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights = weightings_bc.value[metrics].to_numpy()
        top_candidates = None
        for batch in batches:
            pool = pd.concat([top_candidates, batch]).sort_values(candidate_id)
            top_indices, utilities = _select_top_k(weights, pool[metrics].to_numpy(), k)
            top_candidates = pool.iloc[np.unique(top_indices)]
        if top_candidates is not None:
            yield pd.DataFrame(
                {
                    weighting_id: weightings_bc.value[weighting_id]
                    .to_numpy()
                    .repeat(top_indices.shape[1]),
                    candidate_id: pool[candidate_id].to_numpy()[top_indices.ravel()],
                    "utility": utilities.ravel(),
                }
            )

    id_fields = [weightings.schema[weighting_id], candidates.schema[candidate_id]]
    schema = StructType([*id_fields, StructField("utility", DoubleType())])
    local_top_k = materialize(candidates.mapInPandas(score_partition, schema))
    weightings_bc.unpersist()
    return local_top_k


def _select_top_k(
    weights: np.ndarray, points: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and utilities of the top ``k`` points per weighting; earlier rows win ties."""
    top_indices = np.empty((len(weights), min(k, len(points))), dtype=np.intp)
    for start in range(0, len(weights), _WEIGHTINGS_PER_BATCH):
        batch_slice = slice(start, start + _WEIGHTINGS_PER_BATCH)
        utilities = np.einsum("wm,mp->wp", weights[batch_slice], points.T.copy()).round(
            TIE_DECIMALS
        )
        for rank in range(top_indices.shape[1]):
            top_indices[batch_slice, rank] = best = utilities.argmax(axis=1)
            utilities[np.arange(len(best)), best] = -np.inf
    return top_indices, np.einsum("wm,wkm->wk", weights, points[top_indices])
