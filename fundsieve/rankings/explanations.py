"""Ranking diagnostics: score contributions, missing-rank reasons, drift and correlations."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundsieve.columns import FUND_MONTH, PERIOD
from fundsieve.functions.arithmetic import (
    round_for_comparison,
    correlation,
    exact_mean,
    zscore,
)
from fundsieve.manifest import ProfileSpec
from fundsieve.operators.ordering import GROUP_SIZE, POSITION, quantile, with_position
from fundsieve.operators.profiles import Profiles
from fundsieve.operators.reshape import melt
from fundsieve.plans.monthly import compute_monthly_features, get_rankable_funds
from fundsieve.scratch import materialize
from fundsieve.sources.catalog import load
from fundsieve.standard import CRITERIA, FEATURES, MONTHLY_MODEL


def compute_contributions(scores: DataFrame, profiles: Profiles) -> DataFrame:
    """Compute weight times score per fund, period, profile and metric, ranked largest first."""

    def build_term(metric: str, weight: float) -> Column:
        contribution = F.col(metric) * weight
        return F.struct(
            round_for_comparison(-contribution).alias("order"),
            F.lit(metric).alias("metric"),
            F.lit(weight).alias("weight"),
            contribution.alias("contribution"),
        )

    def build_sorted_terms(profile: ProfileSpec) -> Column:
        return F.sort_array(F.array(*(build_term(*entry) for entry in profile.weights)))

    terms = {profile.name: build_sorted_terms(profile) for profile in profiles}
    return (
        melt(scores, FUND_MONTH, terms, "profile", "terms")
        .select(*FUND_MONTH, "profile", F.posexplode("terms").alias("index", "term"))
        .select(
            *FUND_MONTH, "profile", "term.*", (F.col("index") + 1).alias("driver_no")
        )
        .drop("order")
    )


def get_missing_rank_reasons(features: DataFrame) -> DataFrame:
    """Return one row per unrankable fund-month and applicable ``reason``."""
    features = materialize(features)
    scored_cols = [spec.feature for spec in MONTHLY_MODEL.scores]
    count_exprs = [F.count(name).alias(f"n_{name}") for name in scored_cols]
    counts = materialize(features.groupBy(PERIOD).agg(*count_exprs))
    is_only_value = [
        F.col(name).isNotNull() & (F.col(f"n_{name}") == 1) for name in scored_cols
    ]
    reasons = {
        "no_net_assets": F.isnull("patrimonio_liq"),
        "negative_net_assets": F.col("patrimonio_liq") <= -1,
        "zero_total": F.isnull("credito_share") | F.isnull("related_party_share"),
        "no_issuer": F.isnull("issuer_hhi"),
        "no_peers": F.greatest(*is_only_value),
    }
    amount_cols = ["patrimonio_liq", "total_posicao"]
    return (
        melt(
            features.join(counts, PERIOD),
            [*FUND_MONTH, *amount_cols],
            reasons,
            "reason",
            "applies",
        )
        .where("applies")
        .select(*FUND_MONTH, "reason", *amount_cols)
    )


def compute_monthly_statistics(features: DataFrame) -> DataFrame:
    """Compute statistics per period and feature, and the mean's z-score versus the prior period."""
    values = {name: F.col(name).cast("double") for name in FEATURES}
    long_df = melt(materialize(features), [PERIOD], values, "feature", "value")
    value = F.col("value")
    group_keys = [PERIOD, "feature"]
    # Group nulls separately, so that they do not shift the positions of non-null values.
    ordered_df = with_position(
        long_df.withColumn("is_missing", value.isNull()),
        [*group_keys, "is_missing"],
        [value],
    )
    stats_df = ordered_df.groupBy(*group_keys).agg(
        F.count(value).alias("n_values"),
        F.count_if("is_missing").alias("n_missing"),
        exact_mean(value).alias("mean"),
        F.stddev_samp(value).alias("deviation"),
        quantile(value, F.col(POSITION), F.col(GROUP_SIZE), 0.5).alias("median"),
    )
    window = Window.partitionBy("feature").orderBy(PERIOD)
    previous_stats = [F.lag(name).over(window) for name in ("mean", "deviation")]
    return stats_df.withColumn("mean_shift", zscore(F.col("mean"), *previous_stats))


def compute_monthly_correlations(scores: DataFrame) -> DataFrame:
    """Compute the correlation of scores across funds for each period and pair of criteria."""
    pairs = [
        F.struct(
            F.lit(a).alias("metric_a"),
            F.lit(b).alias("metric_b"),
            F.count("*").alias("n_funds"),
            correlation(a, b).alias("correlation"),
        )
        for a, b in combinations(sorted(CRITERIA), 2)
    ]
    correlations_df = scores.groupBy(PERIOD).agg(F.array(*pairs).alias("pairs"))
    return correlations_df.select(PERIOD, F.inline("pairs"))


def score_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each criterion's contribution to each ranked fund's profile scores."""
    scores = get_rankable_funds(load(spark, data_dir, "fund_holdings"))
    return compute_contributions(scores, MONTHLY_MODEL.profiles)


def unranked_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the funds assigned rank 0 and the data issues that cause it."""
    return get_missing_rank_reasons(
        compute_monthly_features(load(spark, data_dir, "fund_holdings"))
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly statistics used to standardise scores, and their drift between periods."""
    return compute_monthly_statistics(
        compute_monthly_features(load(spark, data_dir, "fund_holdings"))
    )


def criteria_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise correlations, to find redundant criteria that a profile double-counts."""
    return compute_monthly_correlations(
        get_rankable_funds(load(spark, data_dir, "fund_holdings"))
    )
