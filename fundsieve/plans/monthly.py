"""The monthly model, which compares each fund with the other funds in the same month.

Tables are keyed by fund and period, so months are not mixed and a renamed fund is not split into
multiple rows. Most reports and recommendations build on these tables.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundsieve.columns import FUND, FUND_MONTH, PERIOD
from fundsieve.operators.features import compute_features
from fundsieve.operators.profiles import add_profile_ranks
from fundsieve.operators.reshape import filter_non_null
from fundsieve.operators.scores import add_scores
from fundsieve.plans.stages import FEATURE_TABLE, RANK_TABLE, SCORE_TABLE, stage_path
from fundsieve.scratch import materialize, new_scratch_path, scratch_scope
from fundsieve.session import use_small_splits
from fundsieve.sources.catalog import load
from fundsieve.sources.partitioned import PartitionedTable
from fundsieve.sources.tables import write_and_reload
from fundsieve.standard import CRITERIA, FEATURES, MONTHLY_MODEL, get_standard_features


def compute_monthly_features(
    holdings: DataFrame, feature_names: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute the standard features, or the named subset, per fund and period."""
    return compute_features(
        holdings, MONTHLY_MODEL.group_keys, get_standard_features(*feature_names)
    )


def add_criteria_scores(
    features: DataFrame, cross_section: Sequence[str] = (PERIOD,)
) -> DataFrame:
    """Materialize the standard feature table and append the six criteria scores."""
    with use_small_splits(features.sparkSession):
        materialized_df = materialize(features)
    return add_scores(materialized_df, MONTHLY_MODEL.scores, cross_section)


def rank_features(
    features: DataFrame,
    cross_section: Sequence[str] = MONTHLY_MODEL.cross_section,
    rank_within: Sequence[str] = MONTHLY_MODEL.rank_within,
) -> DataFrame:
    """Replace the standard features with the six scores and each profile's score and rank."""
    scored_df = add_criteria_scores(features, cross_section).drop(*FEATURES)
    return add_profile_ranks(scored_df, MONTHLY_MODEL.profiles, rank_within)


def get_rankable_funds(holdings: DataFrame) -> DataFrame:
    """Return fund, period and scores for funds that have all six scores and can be ranked."""
    return (
        add_criteria_scores(compute_monthly_features(holdings))
        .select(*FUND_MONTH, *CRITERIA)
        .dropna()
    )


def get_latest_rankable_funds(holdings: DataFrame) -> DataFrame:
    """Apply ``get_rankable_funds`` to only the latest period that has a non-null fund."""
    _, latest_df = split_at_latest_period(filter_non_null(holdings, FUND))
    return get_rankable_funds(latest_df).drop(PERIOD)


def split_at_latest_period(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into earlier periods and the latest one, using filters that can be pushed down."""
    latest_period = df.agg(F.max(PERIOD)).first()[0]
    return df.where(F.col(PERIOD) < latest_period), df.where(
        F.col(PERIOD) == latest_period
    )


@dataclass(frozen=True)
class MonthlyStore:
    """Feature and score tables partitioned by period, and a ranked table across all periods."""

    spark: SparkSession
    folder: str

    def add_periods(self, holdings: DataFrame) -> DataFrame:
        """Add or overwrite the periods in ``holdings``, then rebuild and return the ranked table.

        Scores depend only on their own month, so no other period is recomputed or rewritten.
        """
        with scratch_scope(self.spark), use_small_splits(self.spark):
            features = materialize(compute_monthly_features(holdings))
            scores = add_scores(
                features, MONTHLY_MODEL.scores, MONTHLY_MODEL.cross_section
            )
            self._table(FEATURE_TABLE, features).replace_partitions(features)
            score_table = self._table(SCORE_TABLE, scores)
            score_table.replace_partitions(scores)
            ranked_df = add_profile_ranks(score_table.read(), MONTHLY_MODEL.profiles)
            return write_and_reload(ranked_df, stage_path(self.folder, RANK_TABLE))

    def _table(self, name: str, template_df: DataFrame) -> PartitionedTable:
        return PartitionedTable(
            self.spark, stage_path(self.folder, name), schema=template_df.schema
        )


def features_monthly(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the standard features per fund and month."""
    features = compute_monthly_features(load(spark, data_dir, "fund_holdings"))
    return write_and_reload(
        features, output or new_scratch_path(spark, "features_monthly")
    )


def rankings_monthly(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cross_section: Sequence[str] = MONTHLY_MODEL.cross_section,
    rank_within: Sequence[str] = MONTHLY_MODEL.rank_within,
) -> DataFrame:
    """Write and return each fund's scores and its rank within the month for every profile."""
    features = compute_monthly_features(load(spark, data_dir, "fund_holdings"))
    ranked_df = rank_features(features, cross_section, rank_within)
    return write_and_reload(
        ranked_df, output or new_scratch_path(spark, "rankings_monthly")
    )


def refresh_latest_month(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the latest month incrementally and return the all-time ranks before and after."""
    history_df, latest_df = split_at_latest_period(
        load(spark, data_dir, "fund_holdings")
    )
    store = MonthlyStore(spark, output or new_scratch_path(spark, "monthly_store"))
    rank = F.col("rank_balanced")
    previous_ranks = materialize(
        store.add_periods(history_df).select(*FUND_MONTH, rank.alias("rank_before"))
    )
    return (
        store.add_periods(latest_df)
        .join(previous_ranks, FUND_MONTH, "left")
        .select(*FUND_MONTH, "score_balanced", "rank_before", rank.alias("rank_after"))
    )
