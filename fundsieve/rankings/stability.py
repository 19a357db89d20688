"""Rank stability over time, across profiles and under small weight perturbations."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundsieve.columns import FUND, FUND_MONTH, PERIOD
from fundsieve.functions.arithmetic import round_for_comparison, correlation
from fundsieve.manifest import ProfileSpec
from fundsieve.operators.joins import lookup_join
from fundsieve.operators.ordering import (
    POSITION,
    descending_sort_key,
    cumulative_frame,
    with_position,
)
from fundsieve.operators.profiles import (
    Profiles,
    compute_profile_ranks_long,
    compute_profile_scores_long,
)
from fundsieve.plans.monthly import (
    compute_monthly_features,
    get_rankable_funds,
    add_criteria_scores,
)
from fundsieve.sources.catalog import load
from fundsieve.sources.partitioned import get_partition_values
from fundsieve.standard import MONTHLY_MODEL, get_standard_profile


def compute_ranking_positions(scores: DataFrame, profiles: Profiles) -> DataFrame:
    """Compute each fund's ``position`` per period and profile, best first, breaking ties by ID."""
    scored = compute_profile_scores_long(scores, FUND_MONTH, profiles)
    rounded = scored.withColumn("profile_score", round_for_comparison("profile_score"))
    return with_position(
        rounded, [PERIOD, "profile"], [descending_sort_key("profile_score"), FUND]
    )


def compute_rank_movements(ranks: DataFrame, top: int = 10) -> DataFrame:
    """Compute rank change, best rank to date and top-N streak per ranked fund, period and profile.

    ``ranks`` must include the unranked rows, because the list of periods is derived from it.
    """
    periods = F.lit(get_partition_values(ranks)).cast("array<string>")
    fund_window = Window.partitionBy(FUND, "profile").orderBy(PERIOD)
    rank = F.col("profile_rank")
    previous_rank = F.col("previous_rank")
    month_no = F.col("month_no")
    is_consecutive = F.lag(month_no).over(fund_window) == month_no - 1
    streak_start = F.when(previous_rank.isNull() | (previous_rank > top), month_no)
    streak = month_no - F.max(streak_start).over(cumulative_frame(fund_window)) + 1
    return (
        ranks.where(rank > 0)
        .withColumn("month_no", F.array_position(periods, F.col(PERIOD)))
        .withColumn(
            "previous_rank", F.when(is_consecutive, F.lag(rank).over(fund_window))
        )
        .select(
            *FUND_MONTH,
            "profile",
            rank,
            previous_rank,
            (previous_rank - rank).alias("places_gained"),
            F.min(rank).over(cumulative_frame(fund_window)).alias("best_rank"),
            F.when(rank <= top, streak).otherwise(0).alias("top_streak"),
        )
    )


def compute_profile_agreement(
    scores: DataFrame, profiles: Profiles, top: int = 20
) -> DataFrame:
    """Compute the Spearman correlation and top-N overlap per period and pair of profiles."""
    positions = compute_ranking_positions(scores, profiles)
    tie_keys = [PERIOD, "profile", "profile_score"]
    ties = positions.groupBy(*tie_keys).agg(
        F.avg(POSITION).alias("shared"), F.count("*").alias("n")
    )
    with_ties = lookup_join(positions, ties.where("n > 1"), tie_keys, "left")
    profile_names = sorted(profile.name for profile in profiles)

    def pivot_by_profile(value: Column) -> Column:
        return F.array(
            *(F.max(F.when(F.col("profile") == name, value)) for name in profile_names)
        )

    pivoted = with_ties.groupBy(*FUND_MONTH).agg(
        pivot_by_profile(F.coalesce("shared", POSITION)).alias("places"),
        pivot_by_profile(F.col(POSITION) < top).alias("in_top"),
    )

    def compare_profiles(a: int, b: int) -> Column:
        return F.struct(
            F.lit(profile_names[a]).alias("profile_a"),
            F.lit(profile_names[b]).alias("profile_b"),
            F.count("*").alias("n_funds"),
            correlation(F.col("places")[a], F.col("places")[b]).alias(
                "rank_correlation"
            ),
            F.count_if(F.col("in_top")[a] & F.col("in_top")[b]).alias("top_overlap"),
        )

    pair_stats = F.array(
        *(compare_profiles(a, b) for a, b in combinations(range(len(profile_names)), 2))
    )
    return (
        pivoted.groupBy(PERIOD)
        .agg(pair_stats.alias("pairs"))
        .select(PERIOD, F.inline("pairs"))
    )


def compute_rank_ranges(
    scores: DataFrame, profile: ProfileSpec, weight_step: float = 0.05, top: int = 5
) -> DataFrame:
    """Compute each fund's best and worst monthly rank when perturbing one weight at a time."""
    variants = [ProfileSpec("base", profile.weights)]
    for perturbed_metric, _ in profile.weights:
        for delta in (weight_step, -weight_step):
            weights = tuple(
                (m, w + delta if m == perturbed_metric else w)
                for m, w in profile.weights
            )
            variants.append(ProfileSpec(str(len(variants)), weights))
    rank = F.col("profile_rank")
    return (
        compute_profile_ranks_long(scores, FUND_MONTH, variants, [PERIOD])
        .groupBy(*FUND_MONTH)
        .agg(
            F.max(F.when(F.col("profile") == "base", rank)).alias("base_rank"),
            F.min(rank).alias("best_rank"),
            F.max(rank).alias("worst_rank"),
            F.count_if(rank <= top).alias("n_top"),
        )
    )


def rank_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fund's month-over-month rank changes under the standard profiles."""
    scores = add_criteria_scores(
        compute_monthly_features(load(spark, data_dir, "fund_holdings"))
    )
    return compute_rank_movements(
        compute_profile_ranks_long(scores, FUND_MONTH, MONTHLY_MODEL.profiles, [PERIOD])
    )


def profile_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the pairwise agreement between the standard profiles' rankings."""
    return compute_profile_agreement(
        get_rankable_funds(load(spark, data_dir, "fund_holdings")),
        MONTHLY_MODEL.profiles,
    )


def weight_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how sensitive each fund's conservative rank is to the manually chosen weights."""
    scores = get_rankable_funds(load(spark, data_dir, "fund_holdings"))
    rank_ranges = compute_rank_ranges(
        scores, get_standard_profile("conservative"), top=5
    )
    return rank_ranges.withColumnRenamed("n_top", "n_top_five")
