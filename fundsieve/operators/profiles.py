"""Profile scores (weighted sums of metrics) and the ranks derived from them."""

import logging
import math
from collections.abc import Collection, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame

from fundsieve.functions.arithmetic import (
    TIE_DECIMALS,
    round_for_comparison,
    weighted_sum,
)
from fundsieve.functions.names import quoted_col, quoted
from fundsieve.functions.parsing import nan_to_null, parse_numeric_column
from fundsieve.manifest import ProfileSpec
from fundsieve.operators.ordering import top_rows, with_dense_rank, with_dense_ranks
from fundsieve.operators.reshape import melt

log = logging.getLogger(__name__)

# Weights whose sum is within this tolerance of 0 cannot be normalized.
_ZERO_WEIGHT_SUM = 1e-12

Profiles = Sequence[ProfileSpec]


def add_profile_scores(df: DataFrame, profiles: Profiles) -> DataFrame:
    """Append ``score_<profile>``, the weighted sum of its metrics, for each profile.

    A metric must exactly match a column or an earlier profile's score; others are ignored.
    Any null metric makes the score null, even at weight 0. With no valid metrics the score is 0.
    """
    pending_scores: dict[str, Column] = {}
    metric_cols: dict[str, Column] = {}
    for profile in profiles:
        if any(metric in pending_scores for metric, _ in profile.weights):
            df, pending_scores, metric_cols = df.withColumns(pending_scores), {}, {}
        weights = get_valid_weights(profile, df.columns)
        metric_cols |= {
            metric: parse_numeric_column(df, metric)
            for metric, _ in weights
            if metric not in metric_cols
        }
        terms = [(metric_cols[metric], weight) for metric, weight in weights]
        pending_scores[profile.score_column] = nan_to_null(weighted_sum(terms))
    return df.withColumns(pending_scores)


def add_profile_ranks(
    df: DataFrame,
    profiles: Profiles,
    rank_within: Sequence[str] = (),
    decimals: int | None = TIE_DECIMALS,
) -> DataFrame:
    """Append ``score_<profile>`` and its dense rank ``rank_<profile>`` for each profile.

    The highest score has rank 1 and a null score rank 0. Ranks are global unless ``rank_within``
    lists partition columns. Scores tie if they are equal when rounded to ``decimals`` places;
    ``None`` compares them exactly.
    """
    new_cols = [
        name
        for profile in profiles
        for name in (profile.score_column, profile.rank_column)
    ]
    output_cols = dict.fromkeys([*df.columns, *new_cols])
    for layer in _split_profiles_by_dependency(profiles):
        rounded_scores = {
            p.rank_column: round_for_comparison(p.score_column, decimals) for p in layer
        }
        df = with_dense_ranks(
            add_profile_scores(df, layer), rounded_scores, rank_within
        )
    return df.select(*quoted(output_cols))


def compute_profile_scores_long(
    df: DataFrame, keys: Sequence[str], profiles: Profiles
) -> DataFrame:
    """Return one row per input row and profile, with ``keys``, ``profile`` and ``profile_score``."""
    scores = {profile.name: quoted_col(profile.score_column) for profile in profiles}
    return melt(
        add_profile_scores(df, profiles), keys, scores, "profile", "profile_score"
    )


def compute_profile_ranks_long(
    df: DataFrame,
    keys: Sequence[str],
    profiles: Profiles,
    rank_within: Sequence[str] = (),
) -> DataFrame:
    """Add ``profile_rank`` to ``compute_profile_scores_long``, with one sort for all profiles."""
    score = round_for_comparison("profile_score")
    scores_df = compute_profile_scores_long(df, keys, profiles)
    return with_dense_rank(scores_df, "profile_rank", score, [*rank_within, "profile"])


def top_k_by_rank(
    df: DataFrame, rank_col: str, keys: Sequence[str], k: int
) -> DataFrame:
    """Return the top ``k`` rows by rank, then ``keys``, numbered in ``place``. Excludes rank 0."""
    return top_rows(df.where(quoted_col(rank_col) > 0), quoted([rank_col, *keys]), k)


def get_valid_weights(
    profile: ProfileSpec, metrics: Collection[str]
) -> list[tuple[str, float]]:
    """Return the profile's ``(metric, weight)`` pairs whose metric is in ``metrics``."""
    return [(metric, weight) for metric, weight in profile.weights if metric in metrics]


def weight_sum(profile: ProfileSpec, metrics: Collection[str]) -> float:
    """Return the signed sum of the profile's valid weights."""
    return sum((weight for _, weight in get_valid_weights(profile, metrics)), 0.0)


def normalize_profiles(
    profiles: Profiles, metrics: Collection[str]
) -> tuple[list[ProfileSpec], list[ProfileSpec]]:
    """Normalize each profile's valid weights to sum to 1.

    Returns the normalized profiles, and those rejected because their weights sum to 0.
    """
    normalized, rejected = [], []
    for profile in profiles:
        total = weight_sum(profile, metrics)
        if math.isclose(total, 0.0, abs_tol=_ZERO_WEIGHT_SUM):
            log.warning(
                "Refused profile %r: its usable weights add up to 0.", profile.name
            )
            rejected.append(profile)
        else:
            weights = tuple(
                (m, weight / total) for m, weight in get_valid_weights(profile, metrics)
            )
            normalized.append(replace(profile, weights=weights))
    return normalized, rejected


def _split_profiles_by_dependency(profiles: Profiles) -> list[list[ProfileSpec]]:
    """Split profiles into layers, starting a new one when a profile uses a current-layer rank."""
    layers: list[list[ProfileSpec]] = []
    for profile in profiles:
        metrics = {metric for metric, _ in profile.weights}
        if not layers or any(earlier.rank_column in metrics for earlier in layers[-1]):
            layers.append([])
        layers[-1].append(profile)
    return layers
