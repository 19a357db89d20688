"""Find related funds for shortlist deduplication: fund families and near-duplicate portfolios."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundsieve.columns import ASSET, ASSET_CLASS, FUND, FUND_MONTH, ISSUER, PERIOD
from fundsieve.functions.arithmetic import round_for_comparison
from fundsieve.operators.components import find_connected_components
from fundsieve.operators.joins import lookup_join
from fundsieve.operators.ordering import descending_sort_key, top_per_group
from fundsieve.operators.profiles import compute_profile_scores_long
from fundsieve.operators.similarity import find_similar_sets
from fundsieve.plans.monthly import compute_monthly_features, add_criteria_scores
from fundsieve.scratch import materialize
from fundsieve.sources.catalog import load
from fundsieve.standard import FUND_SHARES_CLASS, get_standard_profile


def find_fund_families(
    holdings: DataFrame, scored: DataFrame, score_column: str
) -> DataFrame:
    """Group the funds in ``scored`` into families: connected components of holdings per period.

    A family's id is its smallest fund id, and ``is_best`` flags its highest ``score_column``.
    """
    scored_funds = scored.select(F.col(FUND).alias(ISSUER), PERIOD)
    fund_positions = holdings.where(F.col(ASSET_CLASS) == FUND_SHARES_CLASS).select(
        *FUND_MONTH, ISSUER
    )
    links = lookup_join(
        fund_positions.dropna().distinct(), scored_funds, [ISSUER, PERIOD], "semi"
    )
    components = find_connected_components(
        links, FUND, ISSUER, [PERIOD]
    ).withColumnRenamed("node", FUND)
    members = materialize(
        scored.join(components, FUND_MONTH, "left").select(
            *FUND_MONTH, F.coalesce("root", FUND).alias("family_id"), score_column
        )
    )
    sort_key = F.when(
        F.col(score_column).isNotNull(),
        F.struct(round_for_comparison(-F.col(score_column)), FUND),
    )
    family_keys = [PERIOD, "family_id"]
    family_stats = members.groupBy(*family_keys).agg(
        F.count("*").alias("family_size"), F.min(sort_key)[FUND].alias("best")
    )
    is_best = F.col(FUND).eqNullSafe(F.col("best")).alias("is_best")
    joined = lookup_join(members, family_stats, family_keys)
    return joined.select(*members.columns, "family_size", is_best)


def _build_scored_families(holdings: DataFrame, profile: str) -> DataFrame:
    scores = add_criteria_scores(compute_monthly_features(holdings))
    scored = compute_profile_scores_long(
        scores, FUND_MONTH, [get_standard_profile(profile)]
    )
    return find_fund_families(holdings, scored, "profile_score")


def fund_families(
    spark: SparkSession, data_dir: str, profile: str = "balanced"
) -> DataFrame:
    """Return each fund's family per month, flagging the top-scoring member for a profile."""
    return _build_scored_families(load(spark, data_dir, "fund_holdings"), profile).drop(
        "profile_score"
    )


def shortlist_one_per_family(
    spark: SparkSession, data_dir: str, profile: str = "balanced", k: int = 5
) -> DataFrame:
    """Return each month's top ``k`` funds for a profile, with at most one per family."""
    members = _build_scored_families(load(spark, data_dir, "fund_holdings"), profile)
    order_by = [descending_sort_key(round_for_comparison("profile_score")), FUND]
    top_funds = top_per_group(members.where("is_best"), [PERIOD], order_by, k)
    return top_funds.select(PERIOD, "place", FUND, "profile_score", "family_size")


def similar_portfolios(
    spark: SparkSession, data_dir: str, threshold: float = 0.6, min_assets: int = 5
) -> DataFrame:
    """Return all pairs of funds that hold nearly the same assets in a month."""
    holdings = load(spark, data_dir, "fund_holdings")
    pairs = find_similar_sets(holdings, PERIOD, FUND, ASSET, threshold, min_assets)
    return pairs.withColumnsRenamed({"owner_a": "fund_a", "owner_b": "fund_b"})
