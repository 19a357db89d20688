"""Peer-group rankings: fixed-income funds, funds within a category, and managers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundsieve.columns import FUND, FUND_MONTH, PERIOD
from fundsieve.operators.joins import as_of_join
from fundsieve.operators.profiles import add_profile_ranks
from fundsieve.operators.reshape import filter_non_null
from fundsieve.plans.monthly import (
    compute_monthly_features,
    rank_features,
    add_criteria_scores,
)
from fundsieve.portfolios.entities import compute_manager_features
from fundsieve.portfolios.identity import (
    FIXED_INCOME,
    normalized_category,
    latest_sheets,
)
from fundsieve.scratch import materialize
from fundsieve.sources.catalog import load
from fundsieve.standard import CRITERIA, get_standard_profile


def filter_by_category(
    features: DataFrame, factsheets: DataFrame, category: str
) -> DataFrame:
    """Keep fund-months whose last known category is ``category``, adding its ``sheet_period``."""
    categories = latest_sheets(filter_non_null(factsheets, "classe"), "classe")
    category_history = categories.withColumn("sheet_period", F.col(PERIOD))
    return (
        as_of_join(features, category_history, [FUND], PERIOD)
        .where(normalized_category() == category)
        .drop("classe")
    )


def compute_peer_scores(features: DataFrame, factsheets: DataFrame) -> DataFrame:
    """Compute the six criteria scores per period and category; null for uncategorized funds."""
    peer_keys = [PERIOD, "classe"]
    categories = latest_sheets(factsheets, "classe").withColumn(
        "classe", normalized_category()
    )
    scored = add_criteria_scores(
        features.join(categories, FUND_MONTH, "left"), peer_keys
    )
    peer_counts = scored.groupBy(*peer_keys).agg(F.count("*").alias("n_peers"))
    with_peer_counts = scored.join(materialize(peer_counts), peer_keys, "left")
    return with_peer_counts.select(*FUND_MONTH, "classe", "n_peers", *CRITERIA)


def fixed_income_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank only fixed-income funds each month, so other categories do not distort their scores."""
    features = compute_monthly_features(load(spark, data_dir, "fund_holdings"))
    fixed_income_features = filter_by_category(
        features, load(spark, data_dir, "fund_factsheets"), FIXED_INCOME
    )
    return rank_features(fixed_income_features).drop(*CRITERIA)


def peer_group_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each fund against its own category instead of the whole market."""
    features = compute_monthly_features(load(spark, data_dir, "fund_holdings"))
    return compute_peer_scores(features, load(spark, data_dir, "fund_factsheets"))


def manager_rankings(
    spark: SparkSession, data_dir: str, profile: str = "institutional"
) -> DataFrame:
    """Rank managers each month on the combined holdings of their funds."""
    holdings, factsheets = (
        load(spark, data_dir, table) for table in ("fund_holdings", "fund_factsheets")
    )
    scored = add_criteria_scores(compute_manager_features(holdings, factsheets))
    return add_profile_ranks(scored, [get_standard_profile(profile)], [PERIOD]).drop(
        *CRITERIA
    )
