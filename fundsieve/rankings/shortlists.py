"""Monthly fund shortlists: the top k per profile and the Pareto front."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundsieve.columns import FUND, FUND_MONTH, FUND_NAME, PERIOD
from fundsieve.functions.arithmetic import round_for_comparison
from fundsieve.operators.joins import lookup_join
from fundsieve.operators.ordering import descending_sort_key, top_per_group
from fundsieve.operators.profiles import Profiles, compute_profile_scores_long
from fundsieve.operators.skyline import skyline
from fundsieve.plans.monthly import get_rankable_funds
from fundsieve.portfolios.identity import get_most_frequent_names
from fundsieve.scratch import materialize, new_scratch_path
from fundsieve.sources.catalog import load
from fundsieve.sources.tables import write_and_reload
from fundsieve.standard import CRITERIA, MONTHLY_MODEL


def get_top_funds(scores: DataFrame, profiles: Profiles, k: int) -> DataFrame:
    """Return the top ``k`` funds per period and profile, with ``place``, score and rank.

    Any fund that outranks a top-k fund is also in the top k, so dense ranks can be computed
    without sorting the remaining funds.
    """
    group_keys = [PERIOD, "profile"]
    score_desc = descending_sort_key(round_for_comparison("profile_score"))
    scored = compute_profile_scores_long(scores, FUND_MONTH, profiles)
    rank = F.dense_rank().over(Window.partitionBy(*group_keys).orderBy(score_desc))
    top_funds = top_per_group(scored, group_keys, [score_desc, FUND], k)
    return top_funds.withColumn("profile_rank", rank.cast("long"))


def filter_pareto_optimal(scores: DataFrame) -> DataFrame:
    """Keep the funds that are not dominated within their period.

    A fund is dominated if another is at least as good on all six scores and better on one.
    """
    rounded_scores = {
        f"compared_{name}": round_for_comparison(name) for name in CRITERIA
    }
    points = materialize(scores.withColumns(rounded_scores))
    pareto_front = skyline(points, [PERIOD], list(rounded_scores))
    return lookup_join(points, pareto_front, [PERIOD, *rounded_scores], "semi").select(
        *scores.columns
    )


def top_funds_per_month(
    spark: SparkSession, data_dir: str, output: str | None = None, k: int = 5
) -> DataFrame:
    """Write and return the top ``k`` funds, with names, for each month and standard profile."""
    holdings = load(spark, data_dir, "fund_holdings")
    top_funds = materialize(
        get_top_funds(get_rankable_funds(holdings), MONTHLY_MODEL.profiles, k)
    )
    fund_names = get_most_frequent_names(holdings.join(top_funds, FUND_MONTH, "semi"))
    shortlist = top_funds.join(fund_names, FUND_MONTH, "left").select(
        PERIOD, "profile", "place", FUND, FUND_NAME, "profile_score", "profile_rank"
    )
    return write_and_reload(shortlist, output or new_scratch_path(spark, "shortlist"))


def undominated_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's Pareto-optimal funds; no other can rank first under positive weights."""
    return filter_pareto_optimal(
        get_rankable_funds(load(spark, data_dir, "fund_holdings"))
    )
