"""Performance-based analysis: Sharpe-blended rankings and ranking backtests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundsieve.columns import FUND, FUND_MONTH, PERIOD
from fundsieve.functions.dates import shift_month
from fundsieve.manifest import ProfileSpec, ScoreSpec
from fundsieve.operators.ordering import GROUP_SIZE, POSITION
from fundsieve.operators.profiles import Profiles, add_profile_ranks
from fundsieve.operators.scores import add_scores
from fundsieve.plans.monthly import compute_monthly_features, get_rankable_funds
from fundsieve.plans.quotes import QUOTE_MONTH
from fundsieve.portfolios.returns import monthly_sharpe
from fundsieve.rankings.stability import compute_ranking_positions
from fundsieve.scratch import materialize
from fundsieve.sources.catalog import load
from fundsieve.standard import MONTHLY_MODEL, get_standard_profile

SHARPE_SCORE = ScoreSpec("sharpe_score", "sharpe", ("coalesce",))
BLENDED_PROFILE = ProfileSpec(
    "blended", (("score_balanced", 0.8), ("sharpe_score", 0.2))
)


def compute_sharpe_blended_ranks(
    features: DataFrame, performance: DataFrame
) -> DataFrame:
    """Return the balanced rank and a rank that blends in the month's realized Sharpe ratio."""
    sharpe_ratios = performance.select(FUND, F.col(QUOTE_MONTH).alias(PERIOD), "sharpe")
    features_with_sharpe = materialize(features.join(sharpe_ratios, FUND_MONTH, "left"))
    scored = add_scores(
        features_with_sharpe, [*MONTHLY_MODEL.scores, SHARPE_SCORE], [PERIOD]
    )
    return add_profile_ranks(
        scored, [get_standard_profile("balanced"), BLENDED_PROFILE], [PERIOD]
    ).select(
        *FUND_MONTH,
        "sharpe",
        SHARPE_SCORE.name,
        F.col(BLENDED_PROFILE.score_column).alias("blended_score"),
        F.col(BLENDED_PROFILE.rank_column).alias("blended_rank"),
        "rank_balanced",
    )


def compute_forward_performance_by_quintile(
    scores: DataFrame, profiles: Profiles, performance: DataFrame
) -> DataFrame:
    """Compute the next month's mean return and volatility per period, profile and quintile."""
    quintile = F.expr(f"CAST(5 * {POSITION} DIV {GROUP_SIZE} AS INT) + 1")
    return (
        compute_ranking_positions(scores, profiles)
        .withColumns({"quintile": quintile, QUOTE_MONTH: shift_month(F.col(PERIOD), 1)})
        .join(performance, [FUND, QUOTE_MONTH], "left")
        .groupBy(PERIOD, "profile", "quintile")
        .agg(
            F.count("*").alias("n_funds"),
            F.count("n_returns").alias("n_quoted"),
            F.avg("month_return").alias("mean_return"),
            F.avg("volatility").alias("mean_volatility"),
        )
    )


def rankings_with_sharpe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the monthly balanced ranking with the Sharpe ratio computed from daily quotes."""
    features = compute_monthly_features(load(spark, data_dir, "fund_holdings"))
    return compute_sharpe_blended_ranks(features, monthly_sharpe(spark, data_dir))


def ranking_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the standard profiles' rankings against the following month's performance."""
    scores = get_rankable_funds(load(spark, data_dir, "fund_holdings"))
    return compute_forward_performance_by_quintile(
        scores, MONTHLY_MODEL.profiles, monthly_sharpe(spark, data_dir)
    )
