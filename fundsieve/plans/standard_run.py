"""Run the standard model on stored holdings, persisting each stage, and query the results."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fundsieve.columns import PERIOD
from fundsieve.operators.features import compute_features
from fundsieve.operators.profiles import top_k_by_rank
from fundsieve.operators.reshape import select_matching_columns
from fundsieve.operators.scores import add_scores
from fundsieve.plans.stages import (
    FEATURE_TABLE,
    RANK_TABLE,
    SCORE_TABLE,
    rank_by_manifest,
    read_stage,
    stage_path,
    write_features,
    write_ranks,
    write_scores,
)
from fundsieve.scratch import materialize, new_scratch_path
from fundsieve.session import use_small_splits
from fundsieve.sources.catalog import load
from fundsieve.sources.datasets import dataset_path
from fundsieve.sources.tables import overwrite_partitions, write_table
from fundsieve.standard import CRITERIA, HOLDINGS, STANDARD_MODEL

_GROUP_KEYS = STANDARD_MODEL.group_keys


def run_on_holdings(
    holdings: DataFrame,
    output: str,
    up_to: str = RANK_TABLE,
    storage: str = "parquet",
    keep_holdings: bool = False,
) -> DataFrame:
    """Write the stage tables through ``up_to`` into ``output``, and read the last one back.

    With ``keep_holdings``, the holdings are first written to ``output``, partitioned by period,
    and the features are computed from that copy.
    """
    spark = holdings.sparkSession
    get_path = partial(stage_path, output, storage=storage)
    if keep_holdings:
        overwrite_partitions(
            holdings, dataset_path(output, HOLDINGS), [PERIOD], storage
        )
        write_features(spark, output, STANDARD_MODEL, get_path(FEATURE_TABLE))
    else:
        write_table(_compute_standard_features(holdings), get_path(FEATURE_TABLE))
    if up_to != FEATURE_TABLE:
        write_scores(
            spark, get_path(FEATURE_TABLE), STANDARD_MODEL, get_path(SCORE_TABLE)
        )
    if up_to == RANK_TABLE:
        write_ranks(spark, get_path(SCORE_TABLE), STANDARD_MODEL, get_path(RANK_TABLE))
    return read_stage(spark, get_path(up_to), STANDARD_MODEL)


def compute_standard_scores(holdings: DataFrame) -> DataFrame:
    """Compute the standard features and scores without persisting any stage tables."""
    with use_small_splits(holdings.sparkSession):
        features = materialize(_compute_standard_features(holdings))
    return add_scores(features, STANDARD_MODEL.scores, STANDARD_MODEL.cross_section)


def _compute_standard_features(holdings: DataFrame) -> DataFrame:
    return compute_features(holdings, _GROUP_KEYS, STANDARD_MODEL.features[HOLDINGS])


def _run_from_data_dir(
    spark: SparkSession, data_dir: str, output: str | None, **options
) -> DataFrame:
    holdings = load(spark, data_dir, "fund_holdings")
    return run_on_holdings(
        holdings, output or new_scratch_path(spark, "standard_run"), **options
    )


def build_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build size, diversification, credit, related-party and concentration features per fund and fetch date."""
    return _run_from_data_dir(
        spark, data_dir, output, up_to=FEATURE_TABLE, keep_holdings=True
    )


def score_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the feature table with six scores, each standardised across funds per fetch date."""
    return _run_from_data_dir(spark, data_dir, output, up_to=SCORE_TABLE)


def rank_profiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the scored table with a weighted score and overall rank for each standard profile."""
    return _run_from_data_dir(spark, data_dir, output)


def rankings_through_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the same result as ``rank_profiles``, storing the holdings and every stage as CSV."""
    return _run_from_data_dir(
        spark, data_dir, output, storage="csv", keep_holdings=True
    )


def score_preview(spark: SparkSession, data_dir: str, n_rows: int = 5) -> DataFrame:
    """Return the key and score columns of the first ``n_rows`` scored rows, ordered by key."""
    scored_df = compute_standard_scores(load(spark, data_dir, "fund_holdings"))
    return (
        select_matching_columns(scored_df, _GROUP_KEYS, "score")
        .orderBy(*_GROUP_KEYS)
        .limit(n_rows)
    )


def shortlist_with_gaps_filled(
    spark: SparkSession, data_dir: str, profile: str = "conservative", k: int = 5
) -> DataFrame:
    """Return a profile's top ``k`` funds, imputing missing scores with the mean so all are ranked."""
    scores = compute_standard_scores(load(spark, data_dir, "fund_holdings")).select(
        *_GROUP_KEYS, *CRITERIA
    )
    ranked_df = rank_by_manifest(scores, replace(STANDARD_MODEL, fill_missing=True))
    rank_columns = [spec.rank_column for spec in STANDARD_MODEL.profiles]
    return top_k_by_rank(ranked_df, f"rank_{profile}", _GROUP_KEYS, k).select(
        *_GROUP_KEYS, "place", *rank_columns
    )
