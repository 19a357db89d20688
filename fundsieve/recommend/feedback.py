"""Conversion attribution and personalized reranking based on investor feedback events."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundsieve.columns import FUND, INVESTOR
from fundsieve.functions.arithmetic import round_for_comparison, or_zero, weighted_sum
from fundsieve.functions.dates import MICROS_PER_HOUR, to_year_month, utc_day
from fundsieve.functions.parsing import nan_to_null
from fundsieve.manifest import ProfileSpec
from fundsieve.operators.joins import lookup_join
from fundsieve.operators.ordering import (
    descending_sort_key,
    running_max,
    top_rows,
    with_running_aggregates,
)
from fundsieve.operators.profiles import add_profile_scores
from fundsieve.plans.monthly import get_latest_rankable_funds
from fundsieve.scratch import materialize
from fundsieve.sources.catalog import load
from fundsieve.standard import CRITERIA, get_standard_profile

SHOWN, OPENED, INVESTED, DISMISSED = EVENT_KINDS = (
    "shown",
    "opened",
    "invested",
    "dismissed",
)

# Maximum delay (inclusive) between an impression and an investment attributed to it.
CONVERSION_WINDOW_MICROS = 168 * MICROS_PER_HOUR


def is_event_kind(*kinds: str) -> Column:
    """Return whether ``event_kind`` exactly matches one of ``kinds``."""
    return F.col("event_kind").isin(*kinds)


def traceable_events(feedback: DataFrame, *kinds: str) -> DataFrame:
    """Return deduplicated events of the given kinds that have an investor, fund and event time.

    The event time is returned as epoch microseconds in ``micros``.
    """
    return (
        feedback.where(is_event_kind(*kinds))
        .dropna(subset=[INVESTOR, FUND, "event_time"])
        .withColumn("micros", F.unix_micros("event_time"))
        .select(
            "event_id",
            INVESTOR,
            FUND,
            "event_kind",
            "micros",
            "profile",
            "slot",
            "amount",
        )
        .distinct()
    )


def count_conversions_by_slot(feedback: DataFrame) -> DataFrame:
    """Count impressions and converted impressions per month, profile and slot.

    Uses last-touch attribution: an investment is credited to the latest impression for the same
    investor and fund within the conversion window. Events are matched in a single distributed
    sort, which tolerates skewed investors and funds.
    """
    dimensions = {
        "event_month": to_year_month(utc_day(F.col("micros"))),
        "profile": F.coalesce("profile", F.lit("unknown")),
        "slot": or_zero("slot"),
    }
    impression = F.struct(
        "micros", "event_id", *(value.alias(name) for name, value in dimensions.items())
    )
    events = with_running_aggregates(
        traceable_events(feedback, SHOWN, INVESTED),
        [INVESTOR, FUND],
        ["micros", is_event_kind(INVESTED), "event_id"],
        showing=running_max(F.when(is_event_kind(SHOWN), impression)),
    )
    n_shown = F.count_if(is_event_kind(SHOWN))
    n_converted = F.count_distinct(
        F.when(is_event_kind(INVESTED), F.col("showing.event_id"))
    )
    return (
        events.where(
            F.col("micros") - F.col("showing.micros") <= CONVERSION_WINDOW_MICROS
        )
        .groupBy(*(f"showing.{name}" for name in dimensions))
        .agg(
            n_shown.alias("n_shown"),
            n_converted.alias("n_converted"),
            (n_converted / n_shown).alias("conversion_rate"),
            or_zero(
                F.sum(F.when(is_event_kind(INVESTED), nan_to_null(F.col("amount"))))
            ).alias("amount"),
        )
    )


def rerank_by_preference(
    feedback: DataFrame,
    funds: DataFrame,
    profile: ProfileSpec,
    n_candidates: int = 50,
    k: int = 5,
    preference_weight: float = 0.1,
) -> DataFrame:
    """Rerank the profile's top candidates by investor preference and return ``k`` per investor.

    An investor's preference vector is the mean scores of the ``funds`` they invested in.
    Candidates they already hold or have dismissed are excluded. The candidates are attached as
    one fixed-length array, so each investor stays a single row until the top ``k`` are selected.
    """
    funds = materialize(funds)
    scored = add_profile_scores(funds, [profile]).withColumnRenamed(
        profile.score_column, "base"
    )
    sort_keys = [descending_sort_key(round_for_comparison("base")), FUND]
    candidates = materialize(top_rows(scored, sort_keys, n_candidates, "base_place"))
    preferences = _compute_investor_preferences(
        feedback, funds.join(candidates.select(FUND, "base_place"), FUND, "left")
    )

    def is_eligible(candidate: Column) -> Column:
        return ~F.array_contains("decided", candidate["base_place"])

    def rescore(candidate: Column) -> Column:
        affinity = weighted_sum((candidate[name], F.col(name)) for name in CRITERIA)
        score = candidate["base"] + preference_weight * affinity
        return F.struct(
            round_for_comparison(-score).alias("order"),
            candidate["base_place"].alias("base_place"),
            candidate[FUND].alias(FUND),
            score.alias("adjusted_score"),
        )

    with_candidates = preferences.withColumn(
        "offer", candidates.agg(F.collect_list(F.struct("*"))).scalar()
    )
    top_k = F.slice(
        F.sort_array(F.transform(F.filter("offer", is_eligible), rescore)), 1, k
    )
    return with_candidates.select(
        INVESTOR, F.posexplode(top_k).alias("index", "pick")
    ).select(
        INVESTOR,
        (F.col("index") + 1).alias("place"),
        *(f"pick.{name}" for name in (FUND, "base_place", "adjusted_score")),
    )


def _compute_investor_preferences(feedback: DataFrame, funds: DataFrame) -> DataFrame:
    """Compute the mean scores of the held funds for each investor who holds any of ``funds``.

    ``decided`` contains the ``base_place`` of every candidate they invested in or dismissed.
    """
    interactions = (
        feedback.where(is_event_kind(INVESTED, DISMISSED) & F.col(INVESTOR).isNotNull())
        .groupBy(INVESTOR, FUND)
        .agg(F.bool_or(is_event_kind(INVESTED)).alias("holds"))
    )
    mean_scores = [
        F.avg(F.when(F.col("holds"), F.col(name))).alias(name) for name in CRITERIA
    ]
    return (
        lookup_join(interactions, funds, [FUND])
        .groupBy(INVESTOR)
        .agg(*mean_scores, F.collect_set("base_place").alias("decided"))
        .dropna()
    )


def recommendation_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report impression-to-investment conversion rates by month, profile and slot."""
    return count_conversions_by_slot(load(spark, data_dir, "fund_feedback"))


def feedback_rerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerank the current balanced shortlist for each investor based on their past investments."""
    funds = get_latest_rankable_funds(load(spark, data_dir, "fund_holdings"))
    feedback = load(spark, data_dir, "fund_feedback")
    return rerank_by_preference(feedback, funds, get_standard_profile("balanced"))
